"""Tests for random forest training, tuning, persistence and feature importances."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.feature import VectorAssembler
from pyspark.sql.functions import expr, lit

from seisframe.columns import EVENT_FEATURES, EVENT_TARGETS, RECORD_KEY, REPORT_KEY
from seisframe.config import ForestSettings, Settings
from seisframe.errors import InvalidModelError
from seisframe.jobs.forest import train_fixed_forest
from seisframe.models import forest_training, store
from seisframe.models.boosting import load_boosting
from seisframe.models.forest import (
    FOREST_LAYOUT,
    PREDICTION_COLUMNS,
    load_forest,
    split_importances,
    with_forest_predictions,
)
from seisframe.models.forest_training import fit_forest, tune_forest
from seisframe.models.spark_ml import RandomForestRegressor, extract_trees
from seisframe.models.trees import save_trees
from seisframe.operators.splits import random_split
from seisframe.plans import forest as queries
from seisframe.plans.defaults import load_stored_forest, load_events
from seisframe.sources.tables import table_path
from tests.helpers import collect_sorted

SMALL_GRID_SETTINGS = Settings(forest=ForestSettings(candidate_sizes=(8, 2), folds=3))
FEW_TREES_SETTINGS = Settings(forest=ForestSettings(n_trees=5))


def make_step_events(spark, n_events: int):
    """Generate events with noisy step-function targets: depth steps at latitude 0 and magnitude at longitude 0."""
    return spark.range(n_events).selectExpr(
        "id AS row_id",
        "double(id) AS epoch_seconds",
        "double(id % 8 - 4) AS latitude",
        "double(id div 8 % 6 - 3) AS longitude",
        "if(longitude < 0, 6, 7) + sin(id) / 5 AS magnitude",
        "if(latitude < 0, 10, 500) + cos(id) * 90 AS depth",
        "int(id div 48 % 3) AS fold",
    )


def test_forest_job_learns_depth_and_saved_model_reproduces_predictions(
    spark, small_tables, tmp_path
):
    predictions = queries.catalog_forest_job(
        spark, small_tables, output_dir=str(tmp_path), settings=SMALL_GRID_SETTINGS
    )
    outputs = {path.name: spark.read.parquet(str(path)) for path in tmp_path.iterdir()}
    rows = predictions.toPandas()
    train = rows[rows.split == "train"]
    test = rows[rows.split == "test"]

    assert len(rows) == outputs["clean_events"].count() and len(test) == -(
        -len(rows) // 5
    )
    for target, prediction_col in PREDICTION_COLUMNS.items():
        assert (
            rows[prediction_col].between(train[target].min(), train[target].max()).all()
        )
    depth_r2 = 1 - ((test.depth - test.predicted_depth) ** 2).mean() / test.depth.var(
        ddof=0
    )
    assert (
        0.7
        < depth_r2
        == pytest.approx(outputs["test_metrics"].where("target = 'depth'").first().r2)
    )

    scores = outputs["cross_validation"].collect()
    assert [row.n_trees for row in scores] == [2, 8] and scores[0].n_train == len(train)
    assert [row for row in scores if row.is_best] == [
        max(scores, key=lambda row: row.mean_r2)
    ]
    assert set(rows.n_trees) == {row.n_trees for row in scores if row.is_best}
    assert [row.importance_rank for row in outputs["importances"].collect()] == [
        1,
        2,
        3,
    ]
    assert outputs["test_predictions"].count() == len(test)

    rescored_df = with_forest_predictions(
        outputs["clean_events"], load_forest(spark, str(tmp_path / "model"))
    )
    columns = [*RECORD_KEY, *PREDICTION_COLUMNS.values()]
    assert collect_sorted(rescored_df.select(columns)) == collect_sorted(
        predictions.select(columns)
    )


def test_cross_validation_explains_all_variance_except_noise(spark):
    events = make_step_events(spark, 14_400)
    scores, _, fit = tune_forest(events, REPORT_KEY, SMALL_GRID_SETTINGS)
    noise_fraction = np.mean([0.02 / (0.25 + 0.02), 4_050 / (245**2 + 4_050)])
    assert [row.mean_r2 for row in scores.collect()] == pytest.approx(
        [1 - noise_fraction] * 2, abs=0.002
    )

    scored_df = with_forest_predictions(events, fit.forest)
    assert scored_df.where(
        "abs(predicted_depth - if(latitude < 0, 10, 500)) > 5"
    ).isEmpty()
    assert scored_df.where(
        "abs(predicted_magnitude - if(longitude < 0, 6, 7)) > 0.02"
    ).isEmpty()
    assert fit.importances == pytest.approx(
        {"epoch_seconds": 0, "latitude": 0.5, "longitude": 0.5}
    )


def test_grid_search_fits_each_forest_size_for_each_fold(
    spark, small_tables, monkeypatch
):
    fitted_sizes = []
    fit_target = forest_training._fit_target

    def fit_target_spy(rows, summary, target, n_trees, settings):
        fitted_sizes.append(n_trees)
        return fit_target(rows, summary, target, n_trees, settings)

    monkeypatch.setattr(forest_training, "_fit_target", fit_target_spy)
    scores = queries.forest_grid_search(spark, small_tables).collect()
    sizes, (best,) = [row.n_trees for row in scores], [
        row for row in scores if row.is_best
    ]
    assert sizes == [10, 20, 50, 100, 200, 500]
    assert sorted(fitted_sizes) == sorted(
        (sizes * 5 + [best.n_trees]) * len(EVENT_TARGETS)
    )
    assert (
        best.n_train > 5_000
        and 0.2 < best.mean_r2 == max(row.mean_r2 for row in scores) <= 1
    )
    assert all(row.std_r2 > 0 for row in scores)


def test_forest_learns_depth_that_alternates_over_time(spark):
    events = make_step_events(spark, 8_000).withColumn(
        "depth", expr("row_id div 1000 % 2 * 400 + cos(row_id) * 50")
    )
    events = events.withColumn("magnitude", lit(6.0))
    fit = fit_forest(events.where("row_id % 5 > 0"), REPORT_KEY, FEW_TREES_SETTINGS)
    holdout_df = with_forest_predictions(events.where("row_id % 5 = 0"), fit.forest)
    assert (
        holdout_df.selectExpr(
            "1 - avg(pow(depth - predicted_depth, 2)) / var_pop(depth)"
        ).first()[0]
        > 0.8
    )
    assert max(fit.importances, key=fit.importances.get) == "epoch_seconds"


def test_forest_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    def fit_and_predict(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        events = make_step_events(spark, 20_000).repartition(parallelism)
        forest = fit_forest(events, REPORT_KEY, FEW_TREES_SETTINGS).forest
        return collect_sorted(
            with_forest_predictions(events, forest).select(
                *REPORT_KEY, *PREDICTION_COLUMNS.values()
            )
        )

    np.testing.assert_allclose(fit_and_predict(1), fit_and_predict(4), rtol=1e-12)


def test_holdout_targets_do_not_leak_into_training(spark, tmp_path):
    events = random_split(make_step_events(spark, 2_000), REPORT_KEY)
    perturbed_df = events.withColumns(
        {name: expr(f"if(split = 'test', -99, {name})") for name in EVENT_TARGETS}
    )
    for name, df in {"plain": events, "tampered": perturbed_df}.items():
        train_fixed_forest(
            df.drop("split"), REPORT_KEY, str(tmp_path / name), FEW_TREES_SETTINGS
        )
    model, perturbed_model = (
        spark.read.parquet(str(tmp_path / name / "model"))
        for name in ("plain", "tampered")
    )
    assert collect_sorted(model) == collect_sorted(perturbed_model)


def test_extracted_trees_match_spark_ml_predictions(spark):
    events = VectorAssembler(
        inputCols=list(EVENT_FEATURES), outputCol="features"
    ).transform(make_step_events(spark, 900))
    model = RandomForestRegressor(labelCol="depth", numTrees=4, maxDepth=6, seed=1).fit(
        events
    )
    scored_df = with_forest_predictions(
        model.transform(events), extract_trees(spark, model, FOREST_LAYOUT, "depth")
    )
    assert scored_df.where("abs(prediction - predicted_depth) < 1e-9").count() == 900


def test_fixed_size_forest_is_accurate_and_relies_on_location_features(
    spark, small_tables
):
    metrics_by_target = {
        row.target: row
        for row in queries.forest_test_metrics(spark, small_tables).collect()
    }
    assert metrics_by_target["depth"].r2 > 0.8 and metrics_by_target["magnitude"].r2 > 0
    for target in EVENT_TARGETS:
        row = metrics_by_target[target]
        assert row.mae <= row.rmse and row.r2 == pytest.approx(
            1 - row.rmse**2 / row.actual_variance
        )

    importances = {
        row.feature: row.importance
        for row in queries.forest_importances(spark, small_tables).collect()
    }
    assert (
        sum(importances.values()) == pytest.approx(1)
        and importances["latitude"] + importances["longitude"] > 0.8
    )


def test_forest_fits_single_event(spark):
    event = make_step_events(spark, 1)
    fit = fit_forest(event, REPORT_KEY, Settings(forest=ForestSettings(n_trees=10)))
    row = with_forest_predictions(event, fit.forest).first()
    assert (row.predicted_magnitude, row.predicted_depth) == pytest.approx(
        (row.magnitude, row.depth)
    )
    assert set(fit.importances.values()) == {0}


def test_grid_search_returns_null_scores_for_empty_input(spark, empty_tables):
    scores = queries.forest_grid_search(
        spark, empty_tables, settings=SMALL_GRID_SETTINGS
    )
    assert collect_sorted(scores) == [
        (2, 0, None, None, True),
        (8, 0, None, None, False),
    ]


def test_importances_are_zero_for_constant_targets(spark, tiny_tables):
    events = load_events(spark, tiny_tables).withColumns(
        {"magnitude": lit(6.1), "depth": lit(33.3)}
    )
    assert set(
        split_importances(events, load_stored_forest(spark, tiny_tables)).values()
    ) == {0}


def test_forest_load_save_round_trip(spark, tiny_tables, tmp_path):
    path = save_trees(
        spark, load_stored_forest(spark, tiny_tables), str(tmp_path), "copy"
    )
    original_df = spark.read.parquet(table_path(tiny_tables, "forest_trees"))
    assert collect_sorted(spark.read.parquet(path)) == collect_sorted(original_df)


def test_rejects_cyclic_incompatible_and_oversized_models(
    spark, tiny_tables, monkeypatch
):
    forest = load_stored_forest(spark, tiny_tables)
    with pytest.raises(InvalidModelError, match="do not form trees"):
        replace(forest, children=np.zeros_like(forest.children)).router()
    with pytest.raises(InvalidModelError, match="unknown features"):
        load_boosting(spark, table_path(tiny_tables, "forest_trees"))
    monkeypatch.setattr(store, "MAX_MODEL_BYTES", 100)
    with pytest.raises(InvalidModelError, match="at most 100"):
        load_stored_forest(spark, tiny_tables)
