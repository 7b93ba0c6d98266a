"""Tests for training and fine-tuning the waveform models."""

from dataclasses import replace
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from seisframe.columns import LABEL, SEGMENT_KEY
from seisframe.config import BoostingSettings, KernelSettings, NetworkSettings
from seisframe.errors import InvalidModelError, NotEnoughDataError
from seisframe.jobs.failure_time import split_segments, split_waveforms
from seisframe.jobs.scoring import score_waveforms
from seisframe.models.network import Network, load_network, save_network
from seisframe.models.network_training import fit_network, loss_gradients
from seisframe.operators.splits import held_out, training
from seisframe.plans import failure_time
from seisframe.plans.defaults import (
    TABLE_SETTINGS,
    load_labelled_totals,
    load_stored_network,
    table_waveforms,
)
from seisframe.plans.shared_sql import build_query
from seisframe.plans.signal_sql import SPLIT_SEGMENTS
from seisframe.sources.tables import table_path
from tests.helpers import collect_sorted, run_sql

FEW_TREES_SETTINGS = replace(TABLE_SETTINGS, boosting=BoostingSettings(n_rounds=3))
FEW_EPOCHS_SETTINGS = replace(FEW_TREES_SETTINGS, network=NetworkSettings(epochs=2))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(5)
    shapes = {"conv1": (3, 4), "conv2": (5, 2 * 3), "dense": (6, 5 * 5)}
    weights = {
        f"{layer}_weight": rng.normal(size=shape) for layer, shape in shapes.items()
    }
    weights |= {
        f"{layer}_bias": rng.normal(size=shape[0]) for layer, shape in shapes.items()
    }
    weights |= {"out_weight": rng.normal(size=6), "out_bias": rng.normal(size=1)}
    network = Network("toy", 0.5, 2.0, (3, 2), weights)
    waveforms = np.vstack([rng.normal(size=(6, 40)), np.ones(40)])
    batch = waveforms, rng.normal(size=7), (rng.random((7, 6)) > 0.3) / 0.7

    loss, gradients = loss_gradients(network, *batch)
    for name, weight in weights.items():
        for idx in np.ndindex(weight.shape):
            weight[idx] += 1e-7
            numerical_gradient = (loss_gradients(network, *batch)[0] - loss) / 1e-7
            weight[idx] -= 1e-7
            assert gradients[name][idx] == pytest.approx(
                numerical_gradient, abs=1e-5
            ), name


def test_both_models_beat_mean_baseline_on_same_test_set(spark, large_tables, tmp_path):
    comparison = failure_time.model_comparison_job(
        spark, large_tables, output_dir=str(tmp_path), settings=FEW_TREES_SETTINGS
    )
    rows = comparison.collect()
    assert {row.model for row in rows} == {"boosting", "network"} and len(
        {row[1:3] for row in rows}
    ) == 1
    predictions = spark.read.parquet(str(tmp_path / "test_predictions")).toPandas()
    reported_mae = {
        row.model: row.mae
        for row in spark.read.parquet(str(tmp_path / "comparison")).collect()
    }
    for row in rows:
        assert row.mae == pytest.approx(
            (predictions[LABEL] - predictions[row.model]).abs().mean()
        )
        assert row.mae < 0.6 * row.baseline_mae and reported_mae[row.model] == Decimal(
            f"{row.mae:.4f}"
        )


def test_network_job_matches_boosting_split_and_saved_model_reproduces_predictions(
    spark, small_tables, tmp_path
):
    output = tmp_path / "trained"
    predictions = failure_time.waveform_network_job(
        spark, small_tables, output_dir=str(output), settings=FEW_EPOCHS_SETTINGS
    )
    boosting_predictions = failure_time.signal_boosting_job(
        spark, small_tables, settings=FEW_EPOCHS_SETTINGS
    )
    assert collect_sorted(predictions.drop("predicted")) == collect_sorted(
        boosting_predictions.drop("predicted")
    )
    assert predictions.select("predicted").distinct().count() > 1
    expected_counts = {
        "example_waveforms": 3_000,
        "learning_curve": 2,
        "test_metrics": 1,
        "model": 1,
    }
    assert {
        name: spark.read.parquet(str(output / name)).count() for name in expected_counts
    } == expected_counts

    source_path = table_path(small_tables, "signal_files")
    rescored_df = score_waveforms(
        spark,
        source_path,
        str(tmp_path / "scored"),
        FEW_EPOCHS_SETTINGS,
        str(output / "model"),
    )
    np.testing.assert_allclose(
        collect_sorted(rescored_df.dropna()),
        collect_sorted(predictions.drop("split")),
        rtol=1e-12,
    )


def test_network_is_independent_of_test_segments_and_partitioning(spark, small_tables):
    split_df = split_waveforms(
        table_waveforms(spark, small_tables, FEW_EPOCHS_SETTINGS), FEW_EPOCHS_SETTINGS
    )
    overrides = {"wave": "reverse(wave)", LABEL: "99D", "total": "0L"}
    perturbed_df = split_df.withColumns(
        {
            name: F.expr(f"if(split = 'test', {expr}, {name})")
            for name, expr in overrides.items()
        }
    )
    (model, curve), (perturbed_model, _) = (
        fit_network(df, FEW_EPOCHS_SETTINGS)
        for df in (split_df, perturbed_df.repartition(5))
    )

    assert (model.scale_mean, model.scale_std) == (
        perturbed_model.scale_mean,
        perturbed_model.scale_std,
    )
    np.testing.assert_equal(model.weights, perturbed_model.weights)
    assert all(
        model.weights[f"{layer}_bias"].any() for layer in ("conv1", "conv2", "dense")
    )
    losses = [row.train_mae for row in curve.orderBy("epoch").collect()]
    assert losses[1] < losses[0]


def test_learning_curve_reports_mae_of_unclipped_linear_output(
    spark, small_tables, tmp_path
):
    split_df = split_waveforms(
        table_waveforms(spark, small_tables, FEW_EPOCHS_SETTINGS), FEW_EPOCHS_SETTINGS
    )
    saturated_expr = (
        "transform(wave, (value, i) -> smallint(if(i % 3 = 0, 32767, -32768)))"
    )
    split_df = split_df.withColumn(
        "wave",
        F.expr(f"if(split = 'test' AND segment_id % 2 = 0, {saturated_expr}, wave)"),
    )
    fitted, curve = fit_network(split_df, FEW_EPOCHS_SETTINGS)
    network = load_network(spark, save_network(spark, fitted, str(tmp_path), "model"))

    test = held_out(split_df).toPandas()
    linear_output = (
        network.hidden(np.stack(test.wave)) @ network.weights["out_weight"]
        + network.weights["out_bias"]
    )
    assert np.abs(linear_output).max() > training(split_df).agg(F.max(LABEL)).first()[0]
    np.testing.assert_array_equal(network.predict(np.stack(test.wave)), linear_output)
    assert collect_sorted(curve)[-1][-1] == pytest.approx(
        np.abs(linear_output - test[LABEL]).mean()
    )


def test_ten_epochs_reduce_loss_and_beat_mean_baseline(spark, large_tables):
    curve = (
        failure_time.network_learning_curve(spark, large_tables)
        .orderBy("epoch")
        .toPandas()
    )
    segments = split_segments(
        load_labelled_totals(spark, large_tables, TABLE_SETTINGS), TABLE_SETTINGS
    ).toPandas()
    train_labels, test_labels = (
        segments[LABEL][segments.split == split_name]
        for split_name in ("train", "test")
    )
    assert list(curve.epoch) == list(range(1, 11)) and set(curve.n_train) == {
        len(train_labels)
    }
    assert curve.train_mae.iloc[-1] < curve.train_mae.iloc[0]
    assert curve.test_mae.iloc[-1] < (test_labels - train_labels.mean()).abs().mean()


def test_head_refit_matches_full_batch_adam(spark, odd_tables, tmp_path):
    sql = build_query(
        SPLIT_SEGMENTS, f"SELECT wave, {LABEL}, split FROM split_segments"
    )
    rows = run_sql(sql, odd_tables).to_pandas()
    pretrained = load_stored_network(spark, odd_tables)
    inputs = np.column_stack(
        [pretrained.hidden(np.stack(rows.wave)), np.ones(len(rows))]
    )
    labels = rows[LABEL].to_numpy()
    train_mask = (rows.split == "train").to_numpy()
    head = np.append(pretrained.weights["out_weight"], pretrained.weights["out_bias"])
    m = 0
    v = 0
    expected = []
    for t in range(1, 11):
        gradient = (np.sign(inputs @ head - labels)[:, None] * inputs)[train_mask].mean(
            axis=0
        )
        m = 0.9 * m + 0.1 * gradient
        v = 0.999 * v + 0.001 * gradient**2
        head -= 0.001 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-7)
        errors = np.abs(inputs @ head - labels)
        expected.append([t, errors[train_mask].mean(), errors[~train_mask].mean()])

    curve = failure_time.network_head_refit(spark, odd_tables, output_dir=str(tmp_path))
    np.testing.assert_allclose(collect_sorted(curve), expected, rtol=1e-9)
    fine_tuned = load_network(spark, str(tmp_path / "model"))
    np.testing.assert_allclose(
        fine_tuned.predict(np.stack(rows.wave)), inputs @ head, rtol=1e-9
    )


def test_random_kernel_regression_beats_constant_baseline(
    spark, large_tables, tmp_path
):
    test = failure_time.random_kernel_regression(
        spark, large_tables, output_dir=str(tmp_path)
    ).toPandas()
    assert list(test.columns) == [*SEGMENT_KEY, LABEL, "predicted"]
    assert (test[LABEL] - test.predicted).abs().mean() < 0.6 * (
        test[LABEL] - test[LABEL].median()
    ).abs().mean()
    losses = (
        spark.read.parquet(str(tmp_path / "learning_curve"))
        .orderBy("iteration")
        .toPandas()
        .loss
    )
    assert (
        1 < len(losses) < KernelSettings.max_iterations
        and losses.is_monotonic_decreasing
    )
    assert losses.iloc[-1] == pytest.approx(losses.iloc[-2], rel=1e-4)


def test_random_kernel_regression_warns_when_not_converged(spark, small_tables, caplog):
    settings = replace(TABLE_SETTINGS, kernels=KernelSettings(max_iterations=2))
    failure_time.random_kernel_regression(spark, small_tables, settings=settings)
    assert "had not converged after 2 iterations" in caplog.text


def test_rejects_incompatible_segment_size(spark, tiny_tables):
    with pytest.raises(InvalidModelError, match="segment size"):
        load_stored_network(spark, tiny_tables).predict(np.zeros((1, 3_000)))
    with pytest.raises(NotEnoughDataError, match="too short"):
        failure_time.network_learning_curve(
            spark, tiny_tables, settings=replace(TABLE_SETTINGS, segment_size=100)
        )


def test_error_metrics_are_null_for_empty_input(spark, empty_tables):
    assert collect_sorted(failure_time.network_learning_curve(spark, empty_tables))[
        -1
    ] == (10, 0, 0, None, None)
    assert collect_sorted(failure_time.network_head_refit(spark, empty_tables))[-1] == (
        10,
        None,
        None,
    )
    assert collect_sorted(failure_time.model_comparison_job(spark, empty_tables))[
        -1
    ] == ("network", 0, 0, *[None] * 4)
    assert failure_time.random_kernel_regression(spark, empty_tables).isEmpty()
