"""Shared utilities for the document classifiers: bounded sampling, gradient-boosted trees and calibration."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from seisframe.session import create_local_df
from seisframe.storage import files
from seisframe.storage.scratch import create_scratch_folder, stage

_LOGISTIC_PRIOR_WEIGHT = 0.001


@dataclass(frozen=True)
class ClassifierSettings:
    """Hyperparameters for histogram-based gradient boosting on at most ``max_rows`` labelled documents."""

    max_rows: int = 30_000
    n_rounds: int = 20
    learning_rate: float = 0.3
    max_depth: int = 4
    max_bins: int = 128
    min_leaf_rows: int = 3
    seed: int = 42


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble in binary heap layout, one tree per row: node ``i`` has children ``2i + 1`` and ``2i + 2``.

    Shallow branches are padded with nodes that always go left, so that every traversal takes the
    same number of steps. ``value`` holds the weighted predictions in the last level.
    """

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    @classmethod
    def constant(cls, log_odds: float) -> FlatTrees:
        """Build a single-leaf model that always predicts ``log_odds``."""
        return cls(
            np.zeros((1, 1), np.int64), np.zeros((1, 1)), np.full((1, 1), log_odds)
        )

    @classmethod
    def of(cls, spark: SparkSession, model: GBTClassificationModel) -> FlatTrees:
        """Flatten a fitted Spark ML model, saving it first because only the saved format exposes its nodes."""
        path = files.join(create_scratch_folder(spark, "classifier"), "model")
        model.save(path)
        node_rows = (
            spark.read.parquet(files.join(path, "data"))
            .select("treeID", "nodeData.*")
            .collect()
        )
        nodes = {(node.treeID, node.id): node for node in node_rows}
        weights = model.treeWeights
        n_nodes = 2 ** (model.getMaxDepth() + 1) - 1
        shape = (len(weights), n_nodes)
        trees = cls(np.zeros(shape, np.int64), np.full(shape, np.inf), np.zeros(shape))

        stack = [(tree_id, 0, 0) for tree_id in range(len(weights))]
        while stack:
            tree_id, node_id, heap_idx = stack.pop()
            node = nodes[tree_id, node_id]
            if node.leftChild >= 0:
                trees.feature[tree_id, heap_idx] = node.split.featureIndex
                trees.threshold[tree_id, heap_idx] = (
                    node.split.leftCategoriesOrThreshold[0]
                )
                stack += [
                    (tree_id, node.leftChild, 2 * heap_idx + 1),
                    (tree_id, node.rightChild, 2 * heap_idx + 2),
                ]
            elif 2 * heap_idx + 1 < n_nodes:
                stack.append((tree_id, node_id, 2 * heap_idx + 1))
            else:
                # Spark ML's margin is half the log odds.
                trees.value[tree_id, heap_idx] = 2 * weights[tree_id] * node.prediction
        return trees

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Predict log odds per row by summing leaf values from a vectorized, level-by-level traversal of all trees."""
        n_trees, n_nodes = self.feature.shape
        tree_ids = np.arange(n_trees)
        heap_indices = np.zeros((len(features), n_trees), np.int64)
        for _ in range(n_nodes.bit_length() - 1):
            feature_values = np.take_along_axis(
                features, self.feature[tree_ids, heap_indices], axis=1
            )
            heap_indices = (
                2 * heap_indices
                + 1
                + (feature_values > self.threshold[tree_ids, heap_indices])
            )
        return self.value[tree_ids, heap_indices].sum(axis=1)


def probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities with an overflow-safe logistic function."""
    return (1 + np.tanh(log_odds / 2)) / 2


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, settings: ClassifierSettings
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents by id hash, returning ``doc_id``, ``label`` and ``text``.

    ``labels`` has ``doc_id`` and ``label``; labels other than 0 and 1 are ignored. Rows are
    deduplicated by ``doc_id``, keeping the maximum label and text.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND int(label) IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("label").cast("int")).alias("label")
    )
    hash_bucket = pmod(
        xxhash64("doc_id", lit(settings.seed)), lit(max(1, valid_labels.count()))
    )
    sampled_labels = (
        valid_labels.filter(hash_bucket < 2 * settings.max_rows)
        .orderBy(hash_bucket, "doc_id")
        .limit(settings.max_rows)
    )
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(sampled_labels), "doc_id"
    )
    return stage(
        sampled_docs.groupBy("doc_id", "label").agg(F.max("text").alias("text"))
    )


def fit_trees(train_df: DataFrame, settings: ClassifierSettings) -> FlatTrees:
    """Fit on ``doc_id``, ``features`` and ``label``. If either class is missing, predict the smoothed class prior."""
    n_positive, n_negative = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not n_positive or not n_negative:
        return FlatTrees.constant(np.log((n_positive + 1) / (n_negative + 1)))
    return FlatTrees.of(train_df.sparkSession, fit_spark_model(train_df, settings))


def fit_spark_model(
    train_df: DataFrame, settings: ClassifierSettings
) -> GBTClassificationModel:
    """Fit a Spark ML ``GBTClassifier``.

    A single sorted partition makes the fit reproducible on any cluster, and is safe because the sample is bounded.
    """
    sorted_df = train_df.repartition(1).sortWithinPartitions("doc_id")
    return GBTClassifier(
        maxIter=settings.n_rounds,
        stepSize=settings.learning_rate,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        minInstancesPerNode=settings.min_leaf_rows,
        seed=settings.seed,
    ).fit(sorted_df.select(array_to_vector(col("features")).alias("features"), "label"))


def fit_calibration(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Fit an isotonic regression from ``log_odds`` to the probability of ``label`` 1, as points for ``np.interp``.

    A few pseudo-observations from the logistic curve act as a prior that dominates where data is sparse.
    That curve is also blended in with a small weight, so that flat steps preserve the trees' ranking.
    """
    grid = np.arange(-6.0, 6.5, 1.0)
    prior_df = create_local_df(
        scored_df.sparkSession,
        zip(grid, probability(grid)),
        "log_odds double, label double",
    )
    train_df = (
        scored_df.selectExpr("log_odds", "double(label) AS label")
        .union(prior_df)
        .repartition(1)
    )
    model = IsotonicRegression(featuresCol="log_odds").fit(train_df)
    log_odds = model.boundaries.toArray()
    calibrated_probs = model.predictions.toArray()
    return log_odds, calibrated_probs + _LOGISTIC_PRIOR_WEIGHT * (
        probability(log_odds) - calibrated_probs
    )


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide counts, clamping the denominator to at least 1 so that 0 / 0 returns 0."""
    return numerator / np.maximum(denominator, 1)
