"""Test segment statistics and waveforms against NumPy, with segment sizes that do not divide the signal evenly."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, lit

from seisframe.columns import SEGMENT_FEATURES
from seisframe.functions.waves import max_pool, standardize
from seisframe.operators import partitioning, runs, segments
from seisframe.operators.statistics import custom_statistics, standard_features
from seisframe.plans import signal
from seisframe.plans.defaults import load_samples
from seisframe.sources.tables import SCHEMAS
from tests.helpers import collect_sorted

AMPLITUDES = np.random.default_rng(1).integers(-32768, 32768, 1_003).astype(np.int16)


def make_samples_df(spark, amplitudes, positions=None, run_ids=4):
    positions = np.arange(len(amplitudes)) if positions is None else positions
    pdf = pd.DataFrame(
        {
            "run_id": run_ids,
            "idx": positions,
            "value": amplitudes,
            "label": positions / 8,
        }
    )
    return spark.createDataFrame(
        pdf.sample(frac=1, random_state=0), SCHEMAS["acoustic_samples"]
    )


def reference_features(wave):
    wave = wave.astype(float)
    return [
        wave.mean(),
        wave.std(),
        wave.max(),
        wave.min(),
        *np.percentile(wave, [50, 1, 99]),
    ]


@pytest.mark.parametrize("size", [1, 33, 500, 1_004])
def test_all_feature_implementations_match_numpy(spark, size):
    waves = AMPLITUDES[: len(AMPLITUDES) // size * size].reshape(-1, size)
    expected = [reference_features(wave) for wave in waves]
    samples = make_samples_df(spark, AMPLITUDES)
    from_counts = (
        segments.segment_features(samples, size).orderBy("segment_id").collect()
    )
    from_waves = (
        segments.with_wave_features(segments.segment_waveforms(samples, size))
        .orderBy("segment_id")
        .collect()
    )

    for rows in (from_counts, from_waves):
        np.testing.assert_allclose(
            [[row[name] for name in SEGMENT_FEATURES] for row in rows],
            expected,
            rtol=1e-12,
        )
        assert [row.time_to_failure for row in rows] == [
            ((i + 1) * size - 1) / 8 for i in range(len(waves))
        ]
    np.testing.assert_allclose(
        [standard_features(wave) for wave in waves], expected, rtol=1e-12
    )
    assert [row.wave for row in from_waves] == waves.tolist()


def test_segment_sizes_need_not_be_multiples_of_each_other(spark):
    samples = make_samples_df(spark, AMPLITUDES)
    all_sizes_df = segments.segment_features_by_size(samples, [300, 70, 70])
    for size in (70, 300):
        single_size_df = all_sizes_df.where(col("segment_size") == size).drop(
            "segment_size"
        )
        assert collect_sorted(single_size_df) == collect_sorted(
            segments.segment_features(samples, size)
        )


def test_saturated_production_size_segment_does_not_overflow(spark):
    samples = spark.range(300_000).selectExpr(
        "0L AS run_id",
        "id AS sample_idx",
        "smallint(if(id < 150000 OR id % 2 = 0, -32768, 32766)) AS acoustic_data",
        "1D AS time_to_failure",
    )
    assert collect_sorted(
        segments.segment_features(samples, 150_000).select("mean", "std")
    ) == [(-32768, 0), (-1, 32767)]


def test_concat_runs_assigns_contiguous_indices_without_broadcast(
    spark, many_partitions, monkeypatch
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(2)
    positions = np.cumsum(
        rng.choice([1, 2, 9_000], len(AMPLITUDES), p=[0.9, 0.05, 0.05])
    )
    run_ids = np.sort(rng.integers(-3, 3, len(AMPLITUDES)))
    concatenated_df = runs.concat_runs(
        make_samples_df(spark, AMPLITUDES, positions, run_ids)
    )
    assert collect_sorted(concatenated_df) == [
        (0, i, value, positions[i] / 8) for i, value in enumerate(AMPLITUDES)
    ]


def test_computes_custom_statistics(spark):
    statistics = {
        "range": lambda waves: np.ptp(waves, axis=1),
        "undefined": lambda waves: waves[:, 0] / 0,
    }
    stats_df = custom_statistics(
        segments.segment_waveforms(make_samples_df(spark, AMPLITUDES), 500), statistics
    )
    ranges = np.ptp(AMPLITUDES[:1_000].reshape(2, 500).astype(int), axis=1)
    assert collect_sorted(stats_df) == [
        (4, 0, ranges[0], None),
        (4, 1, ranges[1], None),
    ]


def test_max_pool_drops_remainder_and_standardize_returns_null_for_zero_std(spark):
    wave = lit([1, -2, -5, -3, 9])
    df = spark.range(1).select(
        max_pool(wave, 2),
        max_pool(wave, 6),
        standardize(wave, 1, 2),
        standardize(wave, 1, 0),
    )
    assert tuple(df.first()) == ([1, -3], [], [0, -1.5, -3, -2, 4], None)


def test_max_pool_handles_production_size_waveform(spark):
    amplitudes = np.resize(AMPLITUDES, 150_000)
    pooled = (
        segments.segment_waveforms(make_samples_df(spark, amplitudes))
        .select(max_pool(col("wave"), 10))
        .first()[0]
    )
    assert pooled == amplitudes.reshape(-1, 10).max(axis=1).tolist()


def test_run_percentiles_match_exact_order_statistics(spark, odd_tables):
    samples = (
        load_samples(spark, odd_tables)
        .toArrow()
        .to_pandas()
        .dropna(subset="acoustic_data")
    )
    expected = [
        (
            run_id,
            percent,
            len(values),
            np.sort(values)[-(-len(values) * percent // 100) - 1],
        )
        for run_id, values in samples.groupby("run_id")["acoustic_data"]
        for percent in (1, 50, 99)
    ]
    assert collect_sorted(signal.run_percentiles_approx(spark, odd_tables)) == expected
