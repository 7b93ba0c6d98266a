"""A user's SQL aggregates, from their definition to a live model. The planted signal is made up for the test."""

from dataclasses import replace

import numpy as np
import pytest

from seisframe.config import BoostingSettings
from seisframe.deployment.pipelines import get_extra_features, load_pipeline
from seisframe.errors import InvalidSettingsError, StorageError
from seisframe.jobs.deployment import deploy_boosting
from seisframe.jobs.extended_features import try_features
from seisframe.operators.feature_definitions import parse_aggregates
from seisframe.plans import failure_time, live_sql
from seisframe.plans.defaults import EXTENDED_SETTINGS
from seisframe.sources.tables import read_table, table_path
from seisframe.streaming.extended import live_extended_features
from seisframe.streaming.feeds import read_parquet_stream
from seisframe.streaming.scoring import live_pipeline_scores
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted, run_sql

FEW_TREES_SETTINGS = replace(EXTENDED_SETTINGS, boosting=BoostingSettings(n_rounds=2))


@pytest.fixture
def feed(spark, odd_tables, tmp_path, conf):
    conf("spark.sql.shuffle.partitions", 3)
    read_table(spark, odd_tables, "signal_chunks").repartition(2).write.parquet(
        str(tmp_path / "feed")
    )
    return read_parquet_stream(spark, str(tmp_path / "feed"), "signal_chunks", 1)


@pytest.mark.parametrize(
    ("definitions", "message"),
    [
        (["max(CAST(acoustic_data AS int))"], "Write the feature"),
        (["avg(acoustic_data) AS STD"], "is taken"),
        (["count(*) AS n", "sum(1) as N"], "is taken"),
        (["min(time_to_failure) AS leak"], "not an aggregate"),
        (["abs(acoustic_data) AS size"], "not an aggregate"),
        (["avg( AS broken"], "not an aggregate"),
        (["collect_list(acoustic_data) AS wave"], "must be a number"),
    ],
)
def test_rejects_invalid_feature_definitions(spark, definitions, message):
    with pytest.raises(InvalidSettingsError, match=message):
        parse_aggregates(spark, definitions)


def test_feature_trial_detects_signal_missed_by_standard_features(spark, tmp_path):
    # Segments ascend or descend through the same values. Every fifth is constant, so its trend is undefined.
    samples = spark.range(2_000).selectExpr(
        "1L AS run_id",
        "id AS sample_idx",
        "smallint(CASE WHEN id div 10 % 5 = 0 THEN 3 WHEN id div 10 % 2 = 0 THEN id % 10 ELSE 9 - id % 10 END)"
        " AS acoustic_data",
        "double(CASE WHEN id div 10 % 5 = 0 THEN 5 WHEN id div 10 % 2 = 0 THEN 1 ELSE 9 END) AS time_to_failure",
    )
    samples.write.parquet(source_path := str(tmp_path / "samples.parquet"))
    trend_expr = "try_divide(covar_pop(acoustic_data, sample_idx), var_pop(acoustic_data)) AS trend"
    settings = replace(
        FEW_TREES_SETTINGS,
        segment_size=10,
        extra_features=(trend_expr, "sqrt(-count(*)) AS never"),
    )
    extended, standard = (
        try_features(spark, source_path, str(tmp_path), settings)
        .orderBy("feature_set")
        .collect()
    )
    assert (
        (extended.n_train, extended.n_test)
        == (standard.n_train, standard.n_test)
        == (160, 40)
    )
    assert extended.mae < 1e-9 and standard.mae > 2

    scored_df = load_pipeline(spark, str(tmp_path / "extended_pipeline")).transform(
        samples
    )
    rows = scored_df.toPandas()
    np.testing.assert_allclose(rows.predicted, rows.time_to_failure)
    assert (
        rows.trend.isna() == (rows.segment_id % 5 == 0)
    ).all() and rows.never.isna().all()
    assert "Python" not in get_physical_plan(scored_df)


def test_feature_trial_returns_null_mae_for_empty_input(spark, empty_tables):
    result = failure_time.feature_trial_job(spark, empty_tables).select(
        "feature_set", "n_train", "n_test", "mae"
    )
    assert collect_sorted(result) == [
        ("extended", 0, 0, None),
        ("standard", 0, 0, None),
    ]


def test_saved_pipeline_computes_extra_features_in_batch_and_streaming(
    spark, tiny_tables, odd_tables, feed, tmp_path
):
    deploy_boosting(
        spark,
        table_path(tiny_tables, "signal_files"),
        str(tmp_path),
        FEW_TREES_SETTINGS,
    )
    pipeline = load_pipeline(spark, str(tmp_path / "pipeline"))
    assert get_extra_features(pipeline) == FEW_TREES_SETTINGS.extra_features
    batch_result = pipeline.transform(
        read_table(spark, odd_tables, "signal_chunks")
    ).toArrow()
    assert_same_rows(
        batch_result.drop_columns("predicted"),
        run_sql(live_sql.EXTENDED_FEATURES, odd_tables),
    )
    assert len(batch_result) > batch_result["predicted"].null_count == 0

    job = live_pipeline_scores(feed, str(tmp_path / "live"), pipeline)
    job.catch_up()
    assert_same_rows(job.result().toArrow(), batch_result)
    with pytest.raises(InvalidSettingsError, match="live_pipeline_scores"):
        pipeline.transform(feed)


def test_streaming_job_accepts_horizon_and_rejects_changed_definitions(
    spark, odd_tables, feed, tmp_path
):
    settings = replace(EXTENDED_SETTINGS, horizon="3650 days")
    job = live_extended_features(feed, str(tmp_path), settings)
    job.catch_up()
    assert_same_rows(
        job.result().toArrow(), run_sql(live_sql.EXTENDED_FEATURES, odd_tables)
    )
    with pytest.raises(StorageError, match="extra_features"):
        live_extended_features(
            feed,
            str(tmp_path),
            replace(settings, extra_features=("count(*) AS kurtosis",)),
        )
