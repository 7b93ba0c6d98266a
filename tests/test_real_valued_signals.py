"""A caller's aggregates, detrending and quantile sketches, against NumPy. The signals are made up for the tests."""

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from seisframe.columns import AMPLITUDE, LABEL
from seisframe.errors import InvalidSettingsError
from seisframe.jobs.detrended import quantiles_by_second
from seisframe.operators import segments, sketches
from seisframe.operators.bursts import find_bursts
from seisframe.operators.trailing import BLOCK, detrend
from seisframe.plans import signal, signal_sql
from seisframe.plans.shared_sql import build_query
from seisframe.session import create_local_df
from seisframe.sources.samples import read_features
from tests.helpers import get_physical_plan, collect_sorted, run_sql


def make_signal_df(spark, values, amplitude_type="double", positions=None):
    rows = [
        (7, int(i), value, i / 10)
        for i, value in zip(positions or range(len(values)), values)
    ]
    schema = (
        f"run_id long, sample_idx long, {AMPLITUDE} {amplitude_type}, {LABEL} double"
    )
    return create_local_df(spark, rows, schema).repartition(3)


def assert_rank_error(
    values: np.ndarray, estimate: float, quantile: float, rank_error: float
) -> None:
    assert np.sum(values < estimate - 1e-9) <= (quantile + rank_error) * len(values) + 1
    assert (
        np.sum(values <= estimate + 1e-9) >= (quantile - rank_error) * len(values) - 1
    )


@pytest.mark.parametrize("amplitude_type", ["smallint", "double"])
def test_custom_aggregates_match_numpy(spark, amplitude_type):
    values = np.random.default_rng(1).uniform(-32_768, 32_767, 1_050)
    values = np.append(
        -32_768, values if amplitude_type == "double" else values.astype(int)
    )
    aggs = {
        "power": F.sum(col(AMPLITUDE) * col(AMPLITUDE)),
        "n_samples": max_by("sample_idx", F.abs(AMPLITUDE)),
    }
    features = segments.segment_features(
        make_signal_df(spark, values.tolist(), amplitude_type), 100, aggs
    )
    waves = values[:1_000].reshape(10, 100).astype(float)
    stats = [
        waves.mean(1),
        waves.std(1),
        waves.max(1),
        waves.min(1),
        *np.quantile(waves, [0.5, 0.01, 0.99], axis=1),
    ]
    starts = 100 * np.arange(10)
    expected = [
        *stats,
        (waves**2).sum(1),
        starts + np.abs(waves).argmax(1),
        (starts + 99) / 10,
    ]
    assert features.columns[-3:] == [*aggs, LABEL]
    np.testing.assert_allclose(
        np.array(collect_sorted(features))[:, 2:], np.column_stack(expected), rtol=1e-9
    )


def test_features_preserve_fractional_values_and_drop_non_finite_segments(
    spark, tmp_path
):
    make_signal_df(
        spark, [0.25, 0.5, math.nan, 1.0, 1.0, math.inf, None, 1.0]
    ).write.parquet(str(tmp_path / "x.parquet"))
    features = read_features(spark, str(tmp_path / "x.parquet"), 2)
    assert collect_sorted(features.select("segment_id", "mean", "min")) == [
        (0, 0.375, 0.25)
    ]


@pytest.mark.parametrize("operator", [segments.segment_waveforms, find_bursts])
def test_integer_operators_reject_float_amplitudes(spark, operator):
    with pytest.raises(TypeError, match="whole-number"):
        operator(make_signal_df(spark, [0.5]))


def test_rejects_aggregate_name_that_collides_with_standard_column(spark):
    with pytest.raises(ValueError, match="Median"):
        segments.segment_features(
            make_signal_df(spark, [0.5]), 1, {"Median": F.max(AMPLITUDE)}
        )


@pytest.mark.parametrize(
    "query", [signal.segment_shape_features, signal.detrended_segment_features]
)
def test_aggregates_use_one_scan_one_shuffle_and_no_python_udfs(
    spark, tiny_tables, query
):
    plan = get_physical_plan(query(spark, tiny_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1 and not re.search(
        "Python|Arrow|collect_list", plan
    )


@pytest.mark.parametrize(
    ("length", "amplitude_type"), [(1, "smallint"), (7, "double"), (40, "smallint")]
)
def test_detrend_window_spans_blocks_and_gaps(spark, length, amplitude_type):
    rng = np.random.default_rng(length)
    values = pd.Series(
        rng.integers(-32_768, 32_768, 3_000) / (4 if amplitude_type == "double" else 1)
    )
    values[rng.random(3_000) < 0.2] = values[630:700] = np.nan
    amplitudes = [
        None if np.isnan(value) else value if amplitude_type == "double" else int(value)
        for value in values
    ]
    result = (
        detrend(make_signal_df(spark, amplitudes, amplitude_type), length)
        .orderBy("sample_idx")
        .toPandas()
    )
    expected = (values - values.rolling(length, min_periods=1).mean()).dropna()
    assert (
        result.sample_idx.tolist() == expected.index.tolist()
        and result[BLOCK].nunique() > 4
    )
    np.testing.assert_allclose(result[AMPLITUDE], expected, atol=1e-8)


@pytest.mark.parametrize("tables", ["small_tables", "odd_tables", "empty_tables"])
def test_stored_sketch_estimates_are_within_rank_error(
    request, spark, tmp_path, tables
):
    tables_dir = request.getfixturevalue(tables)
    exact = run_sql(
        build_query(signal_sql.DETRENDED_SEGMENTS, "FROM detrended_segments"),
        tables_dir,
    ).to_pandas()
    result = signal.failure_quantiles_approx(
        spark, tables_dir, output_dir=str(tmp_path)
    )
    assert result.dtypes[:2] == [("seconds_left", "bigint"), ("percent", "int")]

    groups = dict(list(exact.groupby(np.floor(exact[LABEL])).wave))
    rows = collect_sorted(result)
    assert [row[:2] for row in rows] == [
        (seconds, percent) for seconds in groups for percent in (1, 50, 99)
    ]
    for seconds, percent, n_segments, n_samples, estimate in rows:
        assert (n_segments, n_samples) == (
            len(groups[seconds]),
            1_500 * len(groups[seconds]),
        )
        assert_rank_error(
            np.concatenate(groups[seconds].tolist()), estimate, percent / 100, 0.005
        )

    segment_quantiles = collect_sorted(
        spark.read.parquet(str(tmp_path / "segment_quantiles"))
    )
    for row, wave in zip(
        segment_quantiles, exact.sort_values(["run_id", "segment_id"]).wave, strict=True
    ):
        for estimate, quantile in zip(row[2:5], segments.QUANTILES.values()):
            assert_rank_error(wave, estimate, quantile, 0.005)
    recomputed_df = quantiles_by_second(
        spark.read.parquet(str(tmp_path / "sketches")), 0.005
    )
    assert collect_sorted(recomputed_df.drop("estimate")) == [row[:-1] for row in rows]


@pytest.mark.parametrize("rank_error", [0.05, 0.005])
def test_full_size_segment_sketches_are_compact_and_merge_into_pooled_quantiles(
    spark, rank_error
):
    skewed_expr = f"exp(3 * sin(id * 1.7)) * (1 + id div 150000) AS {AMPLITUDE}"
    samples = spark.range(900_000, numPartitions=7).selectExpr(
        "0L AS run_id", "id AS sample_idx", skewed_expr
    )
    sketches_df = sketches.segment_sketches(
        samples.withColumn(LABEL, lit(1.0)), 150_000, rank_error
    ).cache()
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 8 * 150_000 / 40

    values = samples.toArrow()[AMPLITUDE].to_numpy()
    percents = range(0, 101, 5)
    rows = collect_sorted(
        sketches.pooled_quantiles(sketches_df, [], percents, rank_error)
    )
    assert [row[-1] for row in rows] == sorted(row[-1] for row in rows) and {
        row[2] for row in rows
    } == {900_000}
    for percent, *_, estimate in rows:
        assert_rank_error(values, estimate, percent / 100, rank_error)
    sketches_df.unpersist()


def test_rejects_unachievable_rank_error():
    assert sketches.sketch_size(0.0001) <= 65_535
    with pytest.raises(InvalidSettingsError, match="rank error"):
        sketches.sketch_size(1e-6)
