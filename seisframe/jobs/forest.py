"""Tune, evaluate and save the random forest that predicts magnitude and depth."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from seisframe.columns import EVENT_TARGETS, RECORD_KEY
from seisframe.config import Settings
from seisframe.jobs.catalog import load_catalog
from seisframe.models.forest import (
    PREDICTION_COLUMNS,
    load_forest,
    with_forest_predictions,
)
from seisframe.models.forest_training import ForestFit, fit_forest, tune_forest
from seisframe.models.trees import Trees, save_trees
from seisframe.operators import metrics, splits
from seisframe.storage.tables import write_table, write_tables


def train_tuned_forest(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Run the catalog job end to end: load CSV files, tune the number of trees, refit, save and evaluate.

    Returns ``predictions``, one row per cleaned event with its split. Also writes the output tables of
    ``load_catalog``, ``search_forest_size`` and ``evaluate_forest``.
    """
    events = load_catalog(spark, input_path, output_dir, settings)
    split_df = splits.split_with_folds(
        events, RECORD_KEY, settings.forest.folds, settings.test_share, settings.seed
    )
    _, n_trees, forest = search_forest_size(
        splits.training(split_df), RECORD_KEY, output_dir, settings
    )
    scored_df = with_forest_predictions(split_df, forest).select(
        *RECORD_KEY,
        *EVENT_TARGETS,
        "split",
        lit(n_trees).alias("n_trees"),
        *PREDICTION_COLUMNS.values(),
    )
    predictions = write_table(scored_df, output_dir, "predictions")
    evaluate_forest(splits.held_out(predictions), RECORD_KEY, output_dir)
    return predictions


def search_forest_size(
    train_df: DataFrame, key_cols: Sequence[str], output_dir: str, settings: Settings
) -> tuple[DataFrame, int, Trees]:
    """Cross-validate the candidate forest sizes and return the scores, the best size and the refitted forest.

    ``train_df`` must have a ``fold`` column. Writes ``cross_validation``, ``importances`` and ``model``.
    """
    scores, n_trees, fit = tune_forest(train_df, key_cols, settings)
    saved_scores = write_table(scores.coalesce(1), output_dir, "cross_validation")
    return (
        saved_scores,
        n_trees,
        _save_and_reload(train_df.sparkSession, fit, output_dir),
    )


def train_fixed_forest(
    events: DataFrame, key_cols: Sequence[str], output_dir: str, settings: Settings
) -> DataFrame:
    """Fit a forest of the configured size on stored, cleaned events and return its test metrics.

    Writes ``importances``, ``model`` and the output tables of ``evaluate_forest``.
    """
    split_df = splits.random_split(events, key_cols, settings.test_share, settings.seed)
    forest = _save_and_reload(
        events.sparkSession,
        fit_forest(splits.training(split_df), key_cols, settings),
        output_dir,
    )
    return evaluate_forest(
        with_forest_predictions(splits.held_out(split_df), forest), key_cols, output_dir
    )


def evaluate_forest(
    scored_test_df: DataFrame, key_cols: Sequence[str], output_dir: str
) -> DataFrame:
    """Write ``test_predictions``, ``actual_vs_predicted`` and ``test_metrics``, and return the metrics."""
    test_df = write_table(
        scored_test_df.select(*key_cols, *EVENT_TARGETS, *PREDICTION_COLUMNS.values()),
        output_dir,
        "test_predictions",
    )
    return write_tables(
        test_df.sparkSession,
        output_dir,
        test_metrics=metrics.target_metrics(test_df, EVENT_TARGETS, n_test=count("*")),
        actual_vs_predicted=lambda: metrics.actual_vs_predicted_grid(
            test_df, PREDICTION_COLUMNS, "n_events"
        ),
    )["test_metrics"]


def _save_and_reload(spark: SparkSession, fit: ForestFit, output_dir: str) -> Trees:
    """Save the forest and its feature importances, then reload it so all predictions come from the saved model."""
    write_table(
        metrics.ranked_importances(spark, fit.importances, fit.n_train).coalesce(1),
        output_dir,
        "importances",
    )
    return load_forest(spark, save_trees(spark, fit.forest, output_dir, "model"))
