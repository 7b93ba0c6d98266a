"""Fit and tune random forests for magnitude and depth, one forest per target.

The training data is prepared once, and its partitioning depends only on the row count and keys, so a seed
gives the same forest on any cluster. All fits in a grid search then run in parallel on this data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, xxhash64

from seisframe.columns import EVENT_FEATURES, EVENT_TARGETS
from seisframe.config import Settings
from seisframe.models import trees
from seisframe.models.forest import (
    FOREST_LAYOUT,
    PREDICTION_COLUMNS,
    with_forest_predictions,
)
from seisframe.models.forest_growth import (
    BinnedEvents,
    GrowthParams,
    bin_events,
    grow_forest,
)
from seisframe.operators.metrics import error_metrics
from seisframe.operators.partitioning import repartition_for_training
from seisframe.session import run_in_parallel, create_local_df
from seisframe.storage.scratch import materialize, scratch_scope

# Each task shuffles one histogram per node regardless of its event count, so use a few large tasks.
_EVENTS_PER_TASK = (250_000, 1_000_000)


class ForestFit(NamedTuple):
    """A fitted forest, its feature importances averaged over the targets, and the training set size."""

    forest: trees.Trees
    importances: dict[str, float]
    n_train: int


def fit_forest(train: DataFrame, key: Sequence[str], settings: Settings) -> ForestFit:
    """Fit ``settings.forest.n_trees`` trees per target on materialized events identified by ``key``."""
    with _prepare_training_data(train, key, lit(0), settings) as (rows, binned):
        return _fit(rows, binned, settings.forest.n_trees, settings)


def tune_forest(
    train: DataFrame, key: Sequence[str], settings: Settings
) -> tuple[DataFrame, int, ForestFit]:
    """Select the forest size by cross-validation on the ``fold`` column, then refit on the full training set.

    Each size is fitted from scratch for each held-out fold. Returns the score table in ascending size, the best
    size and the refitted model. The score is R2 averaged over the targets; ties go to the smallest forest.
    """
    sizes = sorted(set(settings.forest.candidate_sizes))
    with _prepare_training_data(train, key, col("fold"), settings) as (rows, binned):
        scores = _cross_validate(rows, binned, sizes, settings)
        best_size = max(
            sorted(scores), key=lambda size: scores[size][0], default=sizes[0]
        )
        refit = _fit(rows, binned, best_size, settings)
    scores_df = create_local_df(
        train.sparkSession,
        [
            (size, refit.n_train, *scores.get(size, (None, None)), size == best_size)
            for size in sizes
        ],
        "n_trees int, n_train long, mean_r2 double, std_r2 double, is_best boolean",
    )
    return scores_df, best_size, refit


@contextmanager
def _prepare_training_data(
    train: DataFrame, key: Sequence[str], fold: Column, settings: Settings
) -> Iterator[tuple[DataFrame, BinnedEvents]]:
    """Yield the training rows and binned blocks, checkpointed until the context exits to survive executor loss."""
    value_cols = [
        col(name).cast("double") for name in (*EVENT_FEATURES, *EVENT_TARGETS)
    ]
    partitioned = repartition_for_training(
        train.select(*key, *value_cols, fold.alias("fold")),
        key,
        train.count(),
        _EVENTS_PER_TASK,
    )
    bootstrap_hash = xxhash64(lit("bootstrap"), lit(settings.seed), *key).alias("draw")
    with scratch_scope():
        rows = materialize(
            partitioned.select(*EVENT_FEATURES, *EVENT_TARGETS, "fold", bootstrap_hash)
        )
        yield rows, bin_events(rows, settings.forest.max_bins)


def _cross_validate(
    rows: DataFrame, binned: BinnedEvents, sizes: list[int], settings: Settings
) -> dict[int, tuple[float, float]]:
    """Return the mean and standard deviation of R2 per size, skipping folds with no training or validation rows."""
    spark = rows.sparkSession
    all_folds = range(settings.forest.folds)
    train_dfs = [rows.filter(col("fold") != fold) for fold in all_folds]
    full_summary, *summaries = run_in_parallel(
        spark, [partial(_summarize_targets, df) for df in (rows, *train_dfs)]
    )
    folds = [
        fold
        for fold in all_folds
        if 0 < summaries[fold].n_events < full_summary.n_events
    ]
    if not folds:
        return {}

    def fit_and_score(size: int, fold: int, target: str) -> float:
        forest, _ = _fit_target(
            binned.without(fold), summaries[fold], target, size, settings
        )
        predictions = with_forest_predictions(rows.filter(col("fold") == fold), forest)
        # R2 is undefined for a constant target (e.g. a single-event fold), so use 0 to keep candidates comparable.
        return (
            predictions.agg(*error_metrics(target, PREDICTION_COLUMNS[target]))
            .first()
            .r2
            or 0.0
        )

    sizes_desc = sizes[::-1]
    scores = run_in_parallel(
        spark,
        [
            partial(fit_and_score, *args)
            for args in product(sizes_desc, folds, EVENT_TARGETS)
        ],
    )
    fold_scores = np.reshape(scores, (len(sizes), len(folds), -1)).mean(axis=2)
    return {
        size: (float(row.mean()), float(row.std()))
        for size, row in zip(sizes_desc, fold_scores)
    }


def _fit(
    rows: DataFrame, binned: BinnedEvents, n_trees: int, settings: Settings
) -> ForestFit:
    """Fit ``n_trees`` trees per target and concatenate them into one forest in target order."""
    spark = rows.sparkSession
    summary = _summarize_targets(rows)
    if not summary.n_events:
        forest = trees.make_untrained_trees(FOREST_LAYOUT, n_trees * len(EVENT_TARGETS))
        return ForestFit(forest, dict.fromkeys(EVENT_FEATURES, 0.0), 0)

    fit_jobs = [
        partial(_fit_target, binned, summary, target, n_trees, settings)
        for target in EVENT_TARGETS
    ]
    forests, target_importances = zip(*run_in_parallel(spark, fit_jobs))
    importances = np.sum(target_importances, axis=0) / (
        np.sum(target_importances) or 1.0
    )
    return ForestFit(
        trees.concat_trees(list(forests)),
        dict(zip(EVENT_FEATURES, importances.tolist())),
        summary.n_events,
    )


def _fit_target(
    binned: BinnedEvents, summary: Row, target: str, n_trees: int, settings: Settings
) -> tuple[trees.Trees, np.ndarray]:
    options = settings.forest
    growth_params = GrowthParams(
        target,
        low=summary[target].low,
        high=summary[target].high,
        levels={"magnitude": options.magnitude_levels, "depth": options.depth_levels}[
            target
        ],
        min_leaf_events=options.min_leaf_events,
        min_gain=options.min_gain_share * summary[target].variance,
        seed=settings.seed,
    )
    return grow_forest(binned, n_trees, growth_params)


def _summarize_targets(rows: DataFrame) -> Row:
    """Return the event count and, for each target, a struct of the same name with its min, max and variance."""
    stats_template = (
        "(min({0}) AS low, max({0}) AS high, var_pop({0}) AS variance) AS {0}"
    )
    return rows.selectExpr(
        "count(*) AS n_events", *map(stats_template.format, EVENT_TARGETS)
    ).first()
