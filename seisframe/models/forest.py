"""Inference and feature importances for a forest that predicts event magnitude and depth from time and location."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr

from seisframe.columns import EVENT_FEATURES, EVENT_TARGETS
from seisframe.models.trees import TreeLayout, Trees, load_trees

FOREST_LAYOUT = TreeLayout("tree_no", EVENT_FEATURES, EVENT_TARGETS)
PREDICTION_COLUMNS = {target: f"predicted_{target}" for target in EVENT_TARGETS}


def load_forest(spark: SparkSession, path: str) -> Trees:
    """Load a saved forest from ``path``."""
    return load_trees(spark, path, FOREST_LAYOUT)


def with_forest_predictions(events: DataFrame, forest: Trees) -> DataFrame:
    """Add ``predicted_magnitude`` and ``predicted_depth``, each averaged over the trees that predict that target."""
    has_value = ~np.isnan(forest.values)
    trees_per_target = np.logical_or.reduceat(has_value, forest.roots).sum(axis=0)
    values = np.where(has_value, forest.values, 0.0).T.copy()
    divisors = np.where(trees_per_target > 0, trees_per_target, np.nan)
    means = forest.map_leaves(
        lambda leaves: values.take(leaves, axis=1).sum(axis=2).T / divisors,
        "array<double>",
    )
    return (
        events.withColumn("_means", means)
        .withColumns(
            {
                name: col("_means")[i]
                for i, name in enumerate(PREDICTION_COLUMNS.values())
            }
        )
        .drop("_means")
    )


def with_residuals(predictions: DataFrame) -> DataFrame:
    """Add ``magnitude_residual`` and ``depth_residual`` (actual minus predicted)."""
    return predictions.withColumns(
        {
            f"{target}_residual": col(target) - col(predicted)
            for target, predicted in PREDICTION_COLUMNS.items()
        }
    )


def split_importances(events: DataFrame, forest: Trees) -> dict[str, float]:
    """Compute feature importances as each feature's share of the squared error reduction on ``events``.

    Errors are summed over both targets without scaling, and importances are averaged over the trees with
    positive gain. Spark aggregates the events per leaf; internal node statistics are derived bottom-up.
    """
    count, total, low, high = _leaf_summaries(events, forest)
    gains = np.zeros((len(forest.roots), len(EVENT_FEATURES)))
    tree_of_node = forest.tree_of_node()
    for nodes in reversed(forest.split_levels()):
        left, right = forest.children[nodes].T
        count[nodes], total[nodes] = (
            count[left] + count[right],
            total[left] + total[right],
        )
        low[nodes], high[nodes] = np.minimum(low[left], low[right]), np.maximum(
            high[left], high[right]
        )
        diff = total[left] / np.maximum(count[left], 1) - total[right] / np.maximum(
            count[right], 1
        )
        # A constant target has zero gain, even if floating-point error makes the child means differ.
        gain = (
            np.where(low[nodes] < high[nodes], diff**2, 0)
            * count[left]
            * count[right]
            / np.maximum(count[nodes], 1)
        )
        np.add.at(gains, (tree_of_node[nodes], forest.feature[nodes]), gain.sum(axis=1))

    nonzero_gains = gains[gains.sum(axis=1) > 0]
    importances = (nonzero_gains / nonzero_gains.sum(axis=1, keepdims=True)).sum(
        axis=0
    ) / max(len(nonzero_gains), 1)
    return dict(zip(EVENT_FEATURES, importances.tolist()))


def _leaf_summaries(events: DataFrame, forest: Trees) -> list[np.ndarray]:
    """Return count, sum, min and max arrays of shape (node, target), with only the leaf rows populated."""
    fill_values = {"count": 0.0, "sum": 0.0, "min": np.inf, "max": -np.inf}
    leaves = (
        events.select(
            *EVENT_TARGETS,
            explode(forest.map_leaves(np.asarray, "array<long>")).alias("leaf"),
        )
        .groupBy("leaf")
        .agg(
            *[
                expr(f"{stat}({target}) AS {stat}_{target}")
                for stat in fill_values
                for target in EVENT_TARGETS
            ]
        )
        .toArrow()
    )
    summaries = []
    for stat, fill_value in fill_values.items():
        summary = np.full((len(forest.feature), len(EVENT_TARGETS)), fill_value)
        summary[leaves["leaf"].to_numpy()] = np.column_stack(
            [leaves[f"{stat}_{target}"] for target in EVENT_TARGETS]
        )
        summaries.append(summary)
    return summaries
