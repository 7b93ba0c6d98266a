"""Tests that saved pipelines match their underlying models in both batch and streaming scoring."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.regression import LinearRegression

from seisframe.cli import main
from seisframe.columns import LABEL, SEGMENT_FEATURES
from seisframe.config import BoostingSettings
from seisframe.deployment import pipelines
from seisframe.deployment.stages import SegmentFeaturizer
from seisframe.errors import InvalidModelError, MissingInputError, StorageError
from seisframe.models.boosting import feature_assembler
from seisframe.plans import failure_time, live_sql, signal_sql
from seisframe.plans.defaults import TABLE_SETTINGS, load_samples
from seisframe.sources.tables import table_path
from tests.awkward_tables import write_test_tables
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted, run_sql

FEW_TREES_SETTINGS = replace(TABLE_SETTINGS, boosting=BoostingSettings(n_rounds=6))


@pytest.fixture(autouse=True)
def few_state_partitions(conf):
    conf("spark.sql.shuffle.partitions", 3)


def test_new_model_beats_mean_baseline_in_batch_and_streaming(
    spark, large_tables, tmp_path
):
    result = failure_time.model_deployment_job(
        spark, large_tables, output_dir=str(tmp_path), settings=FEW_TREES_SETTINGS
    )
    stored_model_scores = result.selectExpr(
        "run_id", "segment_id", "stored_predicted AS predicted"
    ).toArrow()
    assert_same_rows(
        stored_model_scores,
        run_sql(live_sql.BOOSTING_SCORES, large_tables).drop_columns("ready_at"),
    )
    result_pdf = result.toPandas()
    assert set(result_pdf.n_train) == {
        len(run_sql(signal_sql.FEATURES, large_tables).drop_null())
    }
    np.testing.assert_allclose(
        result_pdf.table_predicted,
        result_pdf.stream_predicted,
        atol=1e-9,
        equal_nan=False,
    )

    labelled_pdf = result_pdf.dropna()
    metrics = spark.read.parquet(str(tmp_path / "rehearsals" / "*" / "feed_metrics"))
    mae_by_model = {
        name: (labelled_pdf[LABEL] - labelled_pdf[f"{name}_predicted"]).abs().mean()
        for name in ("table", "stored")
    }
    assert (
        mae_by_model["table"]
        < 0.8 * (labelled_pdf[LABEL] - labelled_pdf[LABEL].mean()).abs().mean()
    )
    assert [
        mae for _, mae in collect_sorted(metrics.select("model", "mae"))
    ] == pytest.approx(list(mae_by_model.values()))

    pipeline = PipelineModel.load(str(tmp_path / "pipeline"))
    assert (
        pipelines.get_segment_size(pipeline),
        pipeline.stages[1].getInputCols(),
    ) == (1_500, list(SEGMENT_FEATURES))
    assert "Python" not in get_physical_plan(
        pipeline.transform(load_samples(spark, large_tables))
    )


def test_new_model_predictions_are_null_without_training_segments(
    spark, odd_tables, tmp_path
):
    tables_dir = write_test_tables(tmp_path, models_from=odd_tables)
    pq.write_table(
        pq.read_table(table_path(odd_tables, "signal_chunks")),
        table_path(tables_dir, "signal_chunks"),
    )
    rows = failure_time.model_deployment_job(spark, tables_dir).collect()
    assert len(rows) == len(run_sql(live_sql.FEATURES, tables_dir)) > 0 and all(
        row.stored_predicted for row in rows
    )
    assert {
        (row.n_train, row.table_predicted, row.stream_predicted) for row in rows
    } == {(0, None, None)}


@pytest.mark.parametrize(
    ("model", "table", "sql"),
    [
        ("boosted_trees", "signal_chunks", live_sql.BOOSTING_SCORES),
        ("saved_network", "signal_chunks", live_sql.NETWORK_SCORES),
        ("forest_trees", "quake_catalog", live_sql.FOREST_SCORES),
    ],
    ids=["boosting", "network", "forest"],
)
def test_packaged_model_is_self_contained(
    spark, odd_tables, tmp_path, model, table, sql
):
    feed_path = str(tmp_path / "feed.parquet")
    model_path = table_path(odd_tables, model)
    spark.read.parquet(table_path(odd_tables, table)).repartition(2).write.parquet(
        feed_path
    )
    assert (
        main(
            [
                "package-model",
                "--input",
                model_path,
                "--output",
                str(tmp_path),
                "--segment-size",
                "1500",
            ]
        )
        == 0
    )

    expected = run_sql(sql, odd_tables)
    expected = expected.select(
        [name for name in expected.column_names if name != "ready_at"]
    )
    for command in (["score"], ["stream", "scores", "--files-per-batch", "1"]):
        output_dir = tmp_path / command[0]
        assert (
            main(
                [
                    *command,
                    "--input",
                    feed_path,
                    "--output",
                    str(output_dir),
                    "--model",
                    str(tmp_path / "pipeline"),
                ]
            )
            == 0
        )
        predictions = spark.read.parquet(str(output_dir / "predictions"))
        assert_same_rows(predictions.select(expected.column_names).toArrow(), expected)


def test_custom_stages_compose_with_spark_ml_estimators(spark, tiny_tables, tmp_path):
    label_filter = SQLTransformer(
        statement=f"SELECT * FROM __THIS__ WHERE {LABEL} IS NOT NULL"
    )
    stages = [
        SegmentFeaturizer(),
        label_filter,
        feature_assembler(),
        LinearRegression(labelCol=LABEL, regParam=0.1),
    ]
    samples = load_samples(spark, tiny_tables)
    fitted_model = Pipeline(stages=stages).fit(samples, {stages[0].segmentSize: 500})
    for _ in range(2):
        path = pipelines.save_pipeline(spark, fitted_model, str(tmp_path), "linear")
    reloaded_model = pipelines.load_pipeline(spark, path)
    before, after = (
        collect_sorted(model.transform(samples).drop("features"))
        for model in (fitted_model, reloaded_model)
    )
    assert before == after != [] and pipelines.get_segment_size(reloaded_model) == 500


def test_rejects_invalid_paths(spark, tiny_tables, tmp_path):
    with pytest.raises(MissingInputError, match="saved pipeline"):
        pipelines.load_pipeline(spark, str(tmp_path))
    with pytest.raises(InvalidModelError, match="neither"):
        pipelines.build_pipeline_from_saved_model(
            spark, table_path(tiny_tables, "signal_chunks"), TABLE_SETTINGS
        )
    (tmp_path / "letters").mkdir()
    (tmp_path / "letters" / "draft.txt").write_text("keep me")
    with pytest.raises(StorageError, match="letters"):
        pipelines.save_pipeline(
            spark, PipelineModel([SegmentFeaturizer()]), str(tmp_path), "letters"
        )
