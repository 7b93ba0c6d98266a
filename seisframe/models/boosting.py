"""Boosted trees that predict a segment's time to failure from its seven statistical features."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, posexplode

from seisframe.columns import LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import Settings
from seisframe.models import trees
from seisframe.models.spark_ml import GBTRegressor, extract_trees_with_counts
from seisframe.operators.arrays import sum_over_partitions
from seisframe.operators.partitioning import repartition_for_training
from seisframe.session import create_local_df

BOOSTING_LAYOUT = trees.TreeLayout("round_no", SEGMENT_FEATURES, ("amount",))

_SEGMENTS_PER_TASK = (10_000, 2_000_000)
_LEAVES_PER_PASS = 512


class BoostingFit(NamedTuple):
    """A fitted model, its gain-based feature importances and the number of training segments."""

    model: trees.Trees
    importances: dict[str, float]
    n_train: int


def load_boosting(spark: SparkSession, path: str) -> trees.Trees:
    """Read a stored boosted model."""
    return trees.load_trees(spark, path, BOOSTING_LAYOUT)


def fit_boosting(train: DataFrame, settings: Settings) -> BoostingFit:
    """Fit squared-error boosting with Spark ML, without early stopping. The first tree is the initial prediction."""
    options = settings.boosting
    n_train = train.count()
    if not n_train:
        return BoostingFit(
            trees.make_untrained_trees(BOOSTING_LAYOUT, options.n_rounds),
            dict.fromkeys(SEGMENT_FEATURES, 0.0),
            0,
        )

    spark_model = fit_regressor(train, n_train, settings)
    unweighted, counts = extract_trees_with_counts(
        train.sparkSession, spark_model, BOOSTING_LAYOUT, "amount"
    )
    tree_of_node = unweighted.tree_of_node()
    # Rescale so gains are comparable: the first tree is fitted to the label, the others to twice the residual.
    _, gains = _gains_by_feature(
        unweighted, counts, unweighted.values[:, 0] / np.where(tree_of_node == 0, 1, 2)
    )
    model = replace(
        unweighted,
        values=unweighted.values
        * np.array(spark_model.treeWeights)[tree_of_node, None],
    )
    return BoostingFit(
        model,
        dict(zip(SEGMENT_FEATURES, _normalize_to_shares(gains).tolist())),
        n_train,
    )


def fit_regressor(
    train: DataFrame, n_train: int, settings: Settings, extra: Sequence[str] = ()
) -> GBTRegressionModel:
    """Fit a native Spark ML model on ``n_train`` segments (at least one). It scores ``feature_assembler`` output."""
    options = settings.boosting
    training_data = train.select(*SEGMENT_KEY, *SEGMENT_FEATURES, *extra, LABEL)
    return GBTRegressor(
        labelCol=LABEL,
        predictionCol="predicted",
        lossType="squared",
        maxIter=options.n_rounds,
        # Spark ML fits each tree to twice the residual, so halve the step to get the configured learning rate.
        stepSize=options.learning_rate / 2,
        maxDepth=options.max_depth,
        maxBins=options.max_bins,
        seed=settings.seed,
    ).fit(
        feature_assembler(extra).transform(
            repartition_for_training(
                training_data, SEGMENT_KEY, n_train, _SEGMENTS_PER_TASK
            )
        )
    )


def feature_assembler(extra: Sequence[str] = ()) -> VectorAssembler:
    """Return an assembler that combines the seven segment features, in model order, and ``extra`` into ``features``."""
    return VectorAssembler(inputCols=[*SEGMENT_FEATURES, *extra], outputCol="features")


def measure_gains(segments: DataFrame, model: trees.Trees) -> DataFrame:
    """Compute each feature's split gain (squared-error reduction) on labelled segments, most important first.

    Each tree is evaluated on the residuals of the preceding trees, and a split counts only if segments
    reach both its children. ``importance`` is the normalized ``mean_gain`` per split, which, unlike
    ``total_gain``, does not favour frequently split features. Residuals are summed per node in one pass.
    """
    route = model.router()
    node_values = model.values[:, 0]
    n_nodes = len(model.feature)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros((2, n_nodes))
        for batch in batches:
            leaves = route(np.column_stack(batch.columns[:-1]))
            prior_predictions = np.pad(
                node_values.take(leaves), ((0, 0), (1, 0))
            ).cumsum(axis=1)[:, :-1]
            residuals = batch.column(LABEL).to_numpy()[:, None] - prior_predictions
            sums += [
                np.bincount(leaves.ravel(), weights, n_nodes)
                for weights in (None, residuals.ravel())
            ]
        return sums

    sums = sum_over_partitions(
        segments.select(*SEGMENT_FEATURES, LABEL), sum_partition, 2 * n_nodes
    ).reshape(2, n_nodes)
    for nodes in reversed(model.split_levels()):
        sums[:, nodes] = sums[:, model.children[nodes]].sum(axis=2)
    n_splits, total_gain = _gains_by_feature(
        model, sums[0], sums[1] / np.maximum(sums[0], 1)
    )
    mean_gain = total_gain / np.maximum(n_splits, 1)
    rows = sorted(
        zip(
            SEGMENT_FEATURES,
            n_splits,
            total_gain,
            mean_gain,
            _normalize_to_shares(mean_gain),
        ),
        key=lambda row: (-row[-1], row[0]),
    )
    schema = "feature string, n_splits long, total_gain double, mean_gain double, importance double"
    return create_local_df(segments.sparkSession, rows, schema)


def boosting_prediction(model: trees.Trees) -> Column:
    """Return the prediction column: the sum of each row's leaf values across all trees."""
    node_values = model.values[:, 0]
    return model.map_leaves(
        lambda leaves: node_values.take(leaves).sum(axis=1), "double"
    )


def error_curve(
    segments: DataFrame, model: trees.Trees, subsets: Mapping[tuple[str, str], str]
) -> DataFrame:
    """Compute the model's RMSE after each ``round_no``, in one pass over labelled segments.

    ``subsets`` maps each (count column, RMSE column) pair to the SQL condition that selects its segments.
    """
    node_values = model.values[:, 0]
    staged_predictions = model.map_leaves(
        lambda leaves: node_values.take(leaves).cumsum(axis=1), "array<double>"
    )
    count_exprs = {
        count_col: f"count_if({condition})"
        for (count_col, _), condition in subsets.items()
    }
    rmse_exprs = {
        rmse_col: f"sqrt(avg(error * error) FILTER (WHERE {condition}))"
        for (_, rmse_col), condition in subsets.items()
    }
    metrics = (
        segments.select("*", posexplode(staged_predictions).alias("place", "staged"))
        .withColumn("error", col(LABEL) - col("staged"))
        .groupBy("place")
        .agg(
            *[
                F.expr(expr).alias(name)
                for name, expr in (count_exprs | rmse_exprs).items()
            ]
        )
    )
    rounds = create_local_df(
        segments.sparkSession,
        enumerate(model.numbers.tolist()),
        "place int, round_no long",
    )
    return (
        rounds.join(broadcast(metrics), "place", "left")
        .drop("place")
        .fillna(0, list(count_exprs))
    )


def learning_curve(split_segments: DataFrame, model: trees.Trees) -> DataFrame:
    """Compute ``error_curve`` for the train and test splits."""
    subsets = {
        (f"n_{split}", f"{split}_rmse"): f"split = '{split}'"
        for split in ("train", "test")
    }
    return error_curve(split_segments, model, subsets)


def refit_leaves(
    train: DataFrame, model: trees.Trees, learning_rate: float
) -> trees.Trees:
    """Keep a model's splits and refit its leaf values tree by tree, starting from the mean training label.

    A leaf with k segments gets ``learning_rate`` times their residual sum, divided by k + 1. The
    effect on a later leaf depends only on how many segments the two share. One pass counts these
    overlaps for a group of trees, so the data is scanned once per group instead of once per tree.
    """
    mean_label = train.agg(avg(LABEL)).first()[0]
    if mean_label is None:
        return replace(model, values=np.full_like(model.values, np.nan))

    examples = train.select(*SEGMENT_FEATURES, LABEL)
    leaves = np.flatnonzero(model.feature == trees.LEAF)
    tree_of_leaf = model.tree_of_node()[leaves]
    node_values = np.zeros(len(model.feature))
    node_values[leaves[tree_of_leaf == 0]] = mean_label
    group_of_leaf = tree_of_leaf // max(
        1, _LEAVES_PER_PASS // np.bincount(tree_of_leaf).max(initial=1)
    )
    for group in np.unique(group_of_leaf):
        group_leaves = leaves[group_of_leaf == group]
        tree_indices = tree_of_leaf[group_of_leaf == group]
        overlaps, residuals = _leaf_overlaps(
            examples, model, node_values, group_leaves, tree_indices
        )
        for tree in np.unique(tree_indices):
            in_tree = tree_indices == tree
            step = (
                learning_rate * residuals[in_tree] / (overlaps.diagonal()[in_tree] + 1)
            )
            node_values[group_leaves[in_tree]] += step
            residuals -= overlaps[:, in_tree] @ step
    return replace(model, values=node_values[:, None])


def _gains_by_feature(
    model: trees.Trees, counts: np.ndarray, means: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's split count and total gain, given per-node example counts and mean residuals."""
    splits = np.flatnonzero(
        (model.feature != trees.LEAF) & (counts[model.children] > 0).all(axis=1)
    )
    left, right = model.children[splits].T
    # Means of equal residuals can differ by rounding error, which must not count as gain.
    mean_diff = np.where(
        np.isclose(means[left], means[right], rtol=1e-12, atol=0),
        0,
        means[left] - means[right],
    )
    gains = counts[left] * counts[right] / counts[splits] * mean_diff**2
    features = model.feature[splits]
    n_features = len(SEGMENT_FEATURES)
    return np.bincount(features, minlength=n_features), np.bincount(
        features, gains, n_features
    ).astype(np.float64)


def _normalize_to_shares(values: np.ndarray) -> np.ndarray:
    return values / (values.sum() or 1)


def _leaf_overlaps(
    examples: DataFrame,
    model: trees.Trees,
    node_values: np.ndarray,
    leaves: np.ndarray,
    tree_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Count the examples shared by each pair of ``leaves``, and sum each leaf's residuals under ``node_values``."""
    route = model.router()
    shape = (len(leaves), len(leaves) + 1)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        sums = np.zeros(shape)
        for batch in batches:
            assigned_leaves = route(np.column_stack(batch.columns[:-1]))
            residual = batch.column(LABEL).to_numpy() - node_values.take(
                assigned_leaves
            ).sum(axis=1)
            membership = (assigned_leaves[:, tree_indices] == leaves).astype(np.float64)
            sums[:, :-1] += membership.T @ membership
            sums[:, -1] += residual @ membership
        return sums

    sums = sum_over_partitions(examples, sum_partition, shape[0] * shape[1]).reshape(
        shape
    )
    return sums[:, :-1], sums[:, -1]
