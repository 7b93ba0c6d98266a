"""Fit tree ensembles with Spark ML and convert their trees to the library's own format."""

from __future__ import annotations

import numpy as np
from pyspark.ml import regression
from pyspark.ml.util import MLWritable
from pyspark.sql import SparkSession

from seisframe.models.store import read_model_table
from seisframe.models.trees import LEAF, TreeLayout, Trees, link_nodes
from seisframe.storage import files
from seisframe.storage.scratch import create_scratch_folder

_SAVED_NODES_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurityStats: array<double>, leftChild: int,"
    " rightChild: int, split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


# When PySpark lists a model's parameters it evaluates every attribute that is not a plain property,
# which wraps every tree at about fifty JVM calls each. Declaring ``trees`` a property avoids that.
class _ForestModel(regression.RandomForestRegressionModel):
    trees = property(lambda self: super().trees)


class _BoostedModel(regression.GBTRegressionModel):
    trees = property(lambda self: super().trees)


class RandomForestRegressor(regression.RandomForestRegressor):
    """Spark ML's random forest, with a model that wraps its trees lazily."""

    def _create_model(self, java_model):
        return _ForestModel(java_model)


class GBTRegressor(regression.GBTRegressor):
    """Spark ML's gradient boosting, with a model that wraps its trees lazily."""

    def _create_model(self, java_model):
        return _BoostedModel(java_model)


def extract_trees(
    spark: SparkSession, model: MLWritable, layout: TreeLayout, output_name: str
) -> Trees:
    """Extract the trees of a fitted ensemble that predicts ``output_name`` by saving it and reading the nodes back."""
    return extract_trees_with_counts(spark, model, layout, output_name)[0]


def extract_trees_with_counts(
    spark: SparkSession, model: MLWritable, layout: TreeLayout, output_name: str
) -> tuple[Trees, np.ndarray]:
    """Like ``extract_trees``, but also return the number of training examples that reached each node."""
    path = files.join(create_scratch_folder(spark, "ensemble"), "model")
    model.save(path)
    nodes = (
        read_model_table(spark, files.join(path, "data"), _SAVED_NODES_SCHEMA)
        .select("treeID", "nodeData.*")
        .selectExpr(
            "* EXCEPT (prediction, impurityStats, split)",
            # A bootstrap sample of very few rows can be empty. Spark ML's tree then predicts 0; ours predicts null.
            "if(impurityStats[0] > 0, prediction, NULL) AS prediction",
            "impurityStats[0] AS n_cases",
            f"bigint(if(leftChild < 0, {LEAF}, split.featureIndex)) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), 0D) AS threshold",
        )
        .toArrow()
        .sort_by([("treeID", "ascending"), ("id", "ascending")])
    )
    sizes = np.bincount(nodes["treeID"].to_numpy())
    values = np.full((len(nodes), len(layout.outputs)), np.nan)
    values[:, layout.outputs.index(output_name)] = nodes["prediction"].to_numpy()
    trees = link_nodes(
        layout,
        numbers=np.arange(1, len(sizes) + 1),
        sizes=sizes,
        feature=nodes["feature"].to_numpy(),
        threshold=nodes["threshold"].to_numpy(),
        children=np.column_stack(
            [nodes["leftChild"].to_numpy(), nodes["rightChild"].to_numpy()]
        ),
        values=values,
    )
    return trees, nodes["n_cases"].to_numpy()
