"""Compute user-defined segment features and evaluate whether they improve a model."""

from __future__ import annotations

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seisframe.columns import LABEL
from seisframe.config import Settings
from seisframe.deployment.pipelines import (
    prepend_featurizer,
    fit_feature_scorer,
    save_pipeline,
)
from seisframe.jobs.failure_time import split_segments
from seisframe.operators.feature_definitions import SHAPE_DEFINITIONS, parse_aggregates
from seisframe.operators.metrics import holdout_metrics
from seisframe.operators.splits import training
from seisframe.session import run_in_parallel
from seisframe.sources.samples import read_features
from seisframe.storage.tables import write_table

_SHAPE_FEATURE_SETTINGS = Settings(extra_features=SHAPE_DEFINITIONS)


def read_extended_features(
    spark: SparkSession, input_path: str, settings: Settings
) -> DataFrame:
    """Read a signal as one row per complete segment with the seven standard features, ``extra_features`` and label."""
    extra_aggs = parse_aggregates(spark, settings.extra_features)
    return read_features(
        spark, input_path, settings.segment_size, extra_aggs, strict=settings.strict
    )


def extend_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = _SHAPE_FEATURE_SETTINGS,
) -> DataFrame:
    """Compute the seven standard features and ``extra_features`` in a single pass and write ``extended_features``."""
    return write_table(
        read_extended_features(spark, input_path, settings),
        output_dir,
        "extended_features",
    )


def try_features(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = _SHAPE_FEATURE_SETTINGS,
) -> DataFrame:
    """Fit boosted trees with and without ``extra_features`` on the same split and compare their test errors.

    Writes and returns ``comparison``, with a 'standard' and an 'extended' row. Also writes ``extended_features``
    and saves both models as ``standard_pipeline`` and ``extended_pipeline``, so either can be deployed directly.
    """
    split = split_segments(
        extend_features(spark, input_path, output_dir, settings), settings
    )

    def run_trial(name: str, trial_settings: Settings) -> DataFrame:
        scorer = fit_feature_scorer(training(split), trial_settings)
        save_pipeline(
            spark,
            prepend_featurizer(scorer, trial_settings),
            output_dir,
            f"{name}_pipeline",
        )
        test_metrics = holdout_metrics(scorer.transform(split), LABEL, "predicted")
        return test_metrics.select(lit(name).alias("feature_set"), "*")

    variants = {"standard": replace(settings, extra_features=()), "extended": settings}
    results = run_in_parallel(
        spark, [partial(run_trial, *variant) for variant in variants.items()]
    )
    return write_table(reduce(DataFrame.union, results), output_dir, "comparison")
