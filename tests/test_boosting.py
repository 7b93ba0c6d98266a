"""Test training, refitting and evaluation of gradient-boosted models."""

from dataclasses import replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark import SparkContext
from pyspark.sql.functions import expr, lit

from seisframe.columns import LABEL, SEGMENT_FEATURES, SEGMENT_KEY
from seisframe.config import BoostingSettings
from seisframe.jobs.failure_time import train_boosting
from seisframe.jobs.scoring import score_features
from seisframe.models import boosting
from seisframe.plans import failure_time, signal_sql
from seisframe.plans.defaults import TABLE_SETTINGS, load_features, load_samples
from seisframe.sources.tables import table_path
from tests.helpers import collect_sorted, run_sql

FEW_TREES_SETTINGS = replace(TABLE_SETTINGS, boosting=BoostingSettings(n_rounds=6))


def test_job_beats_mean_baseline_and_saved_model_reproduces_predictions(
    spark, large_tables, tmp_path
):
    output_dir = tmp_path / "trained"
    predictions_df = failure_time.signal_boosting_job(
        spark, large_tables, output_dir=str(output_dir), settings=FEW_TREES_SETTINGS
    )
    pdf = predictions_df.toPandas()
    train = pdf[pdf.split == "train"]
    test = pdf[pdf.split == "test"]
    errors = test[LABEL] - test.predicted
    metrics = spark.read.parquet(str(output_dir / "test_metrics")).first()

    assert (metrics.n_train, metrics.n_test) == (len(train), -(-len(pdf) // 5))
    assert metrics.baseline_mae == pytest.approx(
        (test[LABEL] - train[LABEL].mean()).abs().mean()
    )
    assert (
        metrics.mae == pytest.approx(errors.abs().mean())
        and metrics.mae < 0.6 * metrics.baseline_mae
    )
    curve_pdf = (
        spark.read.parquet(str(output_dir / "learning_curve"))
        .orderBy("round_no")
        .toPandas()
    )
    assert curve_pdf.train_rmse.is_monotonic_decreasing and curve_pdf.test_rmse.iloc[
        -1
    ] == pytest.approx(metrics.rmse)
    assert (
        spark.read.parquet(str(output_dir / "importances"))
        .toPandas()
        .importance.is_monotonic_decreasing
    )

    source_path = table_path(large_tables, "signal_files")
    rescored_df = score_features(
        spark,
        source_path,
        str(tmp_path / "scored"),
        FEW_TREES_SETTINGS,
        str(output_dir / "model"),
    )
    assert collect_sorted(rescored_df.dropna()) == collect_sorted(
        predictions_df.drop("split")
    )


def test_each_tree_after_the_first_reduces_residual_by_ten_percent(spark):
    feature_exprs = [
        "id div 2 AS mean",
        "id % 2 AS std",
        *(f"0D AS {name}" for name in SEGMENT_FEATURES[2:]),
    ]
    label_expr = f"10D * mean + 2 * std AS {LABEL}"
    segments_df = spark.range(4).selectExpr(
        "0 AS run_id", "id AS segment_id", *feature_exprs, label_expr
    )
    stump_settings = replace(
        TABLE_SETTINGS, boosting=BoostingSettings(n_rounds=3, max_depth=1)
    )
    curve_df = boosting.error_curve(
        segments_df,
        boosting.fit_boosting(segments_df, stump_settings).model,
        {("n", "rmse"): "true"},
    )
    assert [rmse for _, _, rmse in collect_sorted(curve_df)] == pytest.approx(
        [1, 0.9, 0.81]
    )


def test_fit_is_independent_of_parallelism_and_partitioning(spark, monkeypatch):
    feature_exprs = [
        f"sin(id * {i + 1.5}) AS {name}" for i, name in enumerate(SEGMENT_FEATURES)
    ]
    segments_df = spark.range(20_000).selectExpr(
        "0 AS run_id", "id AS segment_id", *feature_exprs, f"mean * std AS {LABEL}"
    )

    def fit_and_predict(parallelism: int) -> list[tuple]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        model = boosting.fit_boosting(
            segments_df.repartition(parallelism), FEW_TREES_SETTINGS
        ).model
        return collect_sorted(
            segments_df.select(
                "segment_id", boosting.boosting_prediction(model).alias("predicted")
            )
        )

    np.testing.assert_allclose(fit_and_predict(1), fit_and_predict(4), atol=1e-12)


def test_held_out_labels_do_not_leak_into_model(spark, small_tables, tmp_path):
    original_df = train_boosting(
        spark,
        table_path(small_tables, "acoustic_samples"),
        str(tmp_path / "plain"),
        FEW_TREES_SETTINGS,
    )
    samples_df = load_samples(spark, small_tables).withColumn(
        "segment_id", expr("sample_idx div 1500")
    )
    samples_df = samples_df.join(
        original_df.select(*SEGMENT_KEY, "split"), list(SEGMENT_KEY), "left"
    )
    source_path = str(tmp_path / "tampered.parquet")
    samples_df.withColumn(
        LABEL, expr(f"if(split = 'test', 99, {LABEL})")
    ).write.parquet(source_path)
    tampered_df = train_boosting(
        spark, source_path, str(tmp_path / "tampered"), FEW_TREES_SETTINGS
    )
    assert collect_sorted(tampered_df.drop(LABEL)) == collect_sorted(
        original_df.drop(LABEL)
    ) and collect_sorted(tampered_df) != collect_sorted(original_df)


def test_full_model_train_rmse_decreases_monotonically(spark, small_tables):
    curve_pdf = (
        failure_time.boosting_learning_curve(spark, small_tables)
        .orderBy("round_no")
        .toPandas()
    )
    assert (
        curve_pdf.round_no.tolist() == list(range(1, 101))
        and curve_pdf.train_rmse.is_monotonic_decreasing
    )


def test_volatility_features_are_more_important_than_mean_and_median(
    spark, large_tables
):
    rows = failure_time.boosting_importances(
        spark, large_tables, settings=FEW_TREES_SETTINGS
    ).collect()
    importances = {row.feature: row.importance for row in rows}
    assert set(importances) == set(SEGMENT_FEATURES) and sum(
        importances.values()
    ) == pytest.approx(1)
    assert importances["mean"] + importances["median"] < 0.2


def test_importances_equal_normalized_total_split_gain(spark):
    feature_exprs = [
        f"sin(id * {i + 1.5}) AS {name}" for i, name in enumerate(SEGMENT_FEATURES)
    ]
    label_expr = f"5 * sign(std) + 2 * sign(max) + mean * p99 + min AS {LABEL}"
    segments_df = spark.range(600).selectExpr(
        "0 AS run_id", "id AS segment_id", *feature_exprs, label_expr
    )
    fit = boosting.fit_boosting(
        segments_df,
        replace(FEW_TREES_SETTINGS, boosting=BoostingSettings(n_rounds=6, max_depth=2)),
    )
    pdf, model = segments_df.toPandas(), fit.model
    feature_matrix = pdf[list(SEGMENT_FEATURES)].to_numpy()
    residuals = pdf[LABEL].to_numpy().copy()
    gains = np.zeros(7)

    def accumulate_gains(node: int, row_indices: np.ndarray) -> None:
        if (feature := model.feature[node]) < 0:
            residuals[row_indices] -= model.values[node, 0]
            return
        left_mask = feature_matrix[row_indices, feature] <= model.threshold[node]
        partitions = row_indices[left_mask], row_indices[~left_mask]
        gains[feature] += len(row_indices) * residuals[row_indices].var() - sum(
            len(p) * residuals[p].var() for p in partitions
        )
        for child, partition in zip(model.children[node], partitions):
            accumulate_gains(child, partition)

    for root in model.roots:
        accumulate_gains(root, np.arange(len(pdf)))
    assert (
        list(fit.importances.values()) == pytest.approx(gains / gains.sum())
        and np.count_nonzero(gains) > 2
    )
    measured_gains = dict(
        boosting.measure_gains(segments_df, model)
        .select("feature", "total_gain")
        .collect()
    )
    assert [measured_gains[name] for name in SEGMENT_FEATURES] == pytest.approx(gains)


def test_zero_gain_splits_have_zero_importance(spark, small_tables):
    model = boosting.load_boosting(spark, table_path(small_tables, "boosted_trees"))
    constant_label_df = load_features(spark, small_tables, TABLE_SETTINGS).withColumn(
        LABEL, lit(0.1)
    )
    rows = boosting.measure_gains(
        constant_label_df, replace(model, values=np.zeros_like(model.values))
    ).collect()
    assert all(row.total_gain == row.importance == 0 for row in rows) and any(
        row.n_splits for row in rows
    )


def test_predicted_time_to_failure_decreases_with_std_for_unlabelled_segments(
    spark, large_tables
):
    scored_pdf = failure_time.boosting_score_unlabelled(
        spark, large_tables, settings=FEW_TREES_SETTINGS
    ).toPandas()
    assert (
        len(scored_pdf) == run_sql(signal_sql.FEATURES, large_tables)[LABEL].null_count
    )
    inliers_pdf = scored_pdf[scored_pdf["std"].between(1, 6)]
    assert (
        np.isfinite(scored_pdf.predicted).all()
        and inliers_pdf.predicted.corr(inliers_pdf["std"]) < -0.5
    )


def test_both_split_schemes_use_all_segments_and_beat_mean_baseline(
    spark, large_tables
):
    rows = failure_time.split_leakage_check(
        spark, large_tables, settings=FEW_TREES_SETTINGS
    ).collect()
    assert {row.scheme for row in rows} == {"random", "ordered"}
    assert len({row.n_train + row.n_test for row in rows}) == 1
    assert all(row.mae <= row.rmse and row.mae < 0.6 * row.baseline_mae for row in rows)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables"])
def test_leaf_refit_matches_sequential_reference(spark, request, tmp_path, tables):
    tables_dir = request.getfixturevalue(tables)
    features_pdf, split_pdf = (
        run_sql(sql, tables_dir).to_pandas()
        for sql in (signal_sql.FEATURES, signal_sql.SPLIT)
    )
    pdf = features_pdf.merge(split_pdf, on=list(SEGMENT_KEY))
    records = pdf.to_dict("records")
    is_train = (pdf.split == "train").to_numpy()
    residuals = pdf[LABEL].to_numpy() - pdf[LABEL][is_train].mean()
    expected = []

    def find_leaf(record: dict, nodes: list[dict], node_index: int = 0) -> int:
        while (node := nodes[node_index])["feature"] != "leaf":
            node_index = node[
                (
                    "left_node"
                    if record[node["feature"]] <= node["threshold"]
                    else "right_node"
                )
            ]
        return node_index

    for tree in (
        pq.read_table(table_path(tables_dir, "boosted_trees"))
        .sort_by("round_no")
        .to_pylist()
    ):
        leaves = np.array([find_leaf(record, tree["nodes"]) for record in records])
        for leaf in set(leaves):
            leaf_train_mask = (leaves == leaf) & is_train
            residuals[leaves == leaf] -= (
                0.1 * residuals[leaf_train_mask].sum() / (leaf_train_mask.sum() + 1)
            )
        expected.append(
            [
                tree["round_no"],
                *(
                    np.sqrt(np.mean(residuals[mask] ** 2))
                    for mask in (is_train, ~is_train)
                ),
            ]
        )

    curve_df = failure_time.boosting_leaf_refit(
        spark, tables_dir, output_dir=str(tmp_path)
    )
    np.testing.assert_allclose(collect_sorted(curve_df), expected, rtol=1e-10)
    saved_model_curve_df = boosting.learning_curve(
        spark.createDataFrame(pdf),
        boosting.load_boosting(spark, str(tmp_path / "model")),
    )
    np.testing.assert_allclose(
        collect_sorted(saved_model_curve_df.drop("n_train", "n_test")),
        expected,
        rtol=1e-10,
    )


def test_empty_input_returns_null_metrics_and_zero_importances(spark, empty_tables):
    assert collect_sorted(failure_time.boosting_leaf_refit(spark, empty_tables))[
        -1
    ] == (100, None, None)
    assert collect_sorted(failure_time.boosting_learning_curve(spark, empty_tables))[
        -1
    ] == (100, 0, 0, None, None)
    assert {
        row[1:3]
        for row in failure_time.boosting_importances(spark, empty_tables).collect()
    } == {(0, 0)}
    assert failure_time.boosting_score_unlabelled(spark, empty_tables).isEmpty()
    assert collect_sorted(failure_time.split_leakage_check(spark, empty_tables))[0] == (
        "ordered",
        0,
        0,
        None,
        None,
        None,
    )
