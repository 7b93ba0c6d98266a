"""Queries against results worked out by hand, on tables and models that are made up for the tests."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seisframe.config import Settings
from seisframe.models.cell_means import with_cell_mean_predictions
from seisframe.operators.cycles import failure_cycles, warning_outcomes
from seisframe.plans import failure_time, forest, signal, waveforms
from seisframe.session import create_local_df
from seisframe.sources.tables import SCHEMAS, table_path
from tests.awkward_tables import START_TIME, write_test_tables
from tests.helpers import collect_sorted

FOUR_SAMPLE_SETTINGS = Settings(segment_size=4)


@pytest.fixture
def tables(tmp_path, tiny_tables):
    """Return a function that writes data rows and model records as tables and returns their folder."""

    def write_tables(models: dict | None = None, **rows_by_table) -> str:
        folder = write_test_tables(tmp_path, models_from=tiny_tables, **rows_by_table)
        for table_name, records in (models or {}).items():
            path = table_path(folder, table_name)
            pq.write_table(pa.Table.from_pylist(records, pq.read_schema(path)), path)
        return folder

    return write_tables


def make_run_rows(run_id: int, amplitudes, label: float | None = 1.5) -> list[tuple]:
    return [
        (run_id, sample_idx, amplitude, label)
        for sample_idx, amplitude in enumerate(amplitudes)
    ]


def test_saved_forest_averages_trees_and_takes_left_branch_at_threshold(spark, tables):
    def node(feature, threshold=0.0, magnitude=0.0, depth=0.0):
        return dict(
            feature=feature,
            threshold=threshold,
            left_node=1,
            right_node=2,
            magnitude=magnitude,
            depth=depth,
        )

    nodes = [
        node("latitude", 10.0),
        node("leaf", magnitude=5.0, depth=10.0),
        node("leaf", magnitude=7.0, depth=90.0),
    ]
    trees = [
        {"tree_no": 1, "nodes": nodes},
        {"tree_no": 2, "nodes": [node("leaf", magnitude=6.0, depth=30.0)]},
    ]
    reports = [
        (i, "1/2/1965", "0:0:0", latitude, 0.0, 6.0, 50.0, None, START_TIME)
        for i, latitude in enumerate([10, 11])
    ]
    scores = forest.saved_forest_scores(
        spark, tables({"forest_trees": trees}, quake_catalog=reports)
    )
    assert collect_sorted(scores) == [
        (0, 5.5, 20.0, 0.5, 30.0),
        (1, 6.5, 60.0, -0.5, -10.0),
    ]


def test_saved_network_propagates_spike_along_single_path(spark, tables):
    def one_hot(length: int, index: int, value: float) -> list[float]:
        return [value * (i == index) for i in range(length)]

    # The spike at index 253 standardizes to 5. Conv1 filter 3, tap 4 doubles it at index 249 (pooling window 24). Conv2
    # filter 7, tap 2 triples that at index 22 (pooling window 2). Dense unit 9 halves it and subtracts 1, giving 14.
    network = {
        "model_name": "one path",
        "scale_mean": 2.0,
        "scale_std": 4.0,
        "conv1_weight": one_hot(160, 10 * 3 + 4, 2.0),
        "conv1_bias": one_hot(16, 0, -1.0),
        "conv2_weight": one_hot(5_120, 160 * 7 + 16 * 2 + 3, 3.0),
        "conv2_bias": [0.0] * 32,
        "dense_weight": one_hot(28_672, 448 * 9 + 32 * 2 + 7, 0.5),
        "dense_bias": [-1.0] * 64,
        "out_weight": [0.25] * 64,
        "out_bias": 1.0,
    }
    samples = make_run_rows(
        1, [22 if i == 253 else 2 for i in range(1_500)]
    ) + make_run_rows(2, [-9] * 1_500)
    folder = tables({"saved_network": [network]}, acoustic_samples=samples)
    assert collect_sorted(failure_time.saved_network_scores(spark, folder)) == [
        (1, 0, 4.5),
        (2, 0, 1.0),
    ]
    feature_maps = waveforms.waveform_convolution(spark, folder)
    assert feature_maps.count() == 32
    assert collect_sorted(
        feature_maps.where("exists(pooled, value -> value != 0)")
    ) == [(1, 0, 3, one_hot(149, 24, 10.0))]


def test_cell_means_fall_back_to_global_training_mean(spark):
    schema = "latitude double, longitude double, magnitude double, depth double"
    train_df = create_local_df(
        spark,
        [(0.1, 0.9, 5.0, 10.0), (0.9, 0.0, 6.0, 20.0), (-0.1, 0.5, 7.0, 90.0)],
        schema,
    )
    test_df = create_local_df(
        spark,
        [(-1.0, 0.0, 0.0, 0.0), (0.5, 0.5, 0.0, 0.0), (1.0, 0.5, 0.0, 0.0)],
        schema,
    )
    predictions = [
        row[4:] for row in collect_sorted(with_cell_mean_predictions(test_df, train_df))
    ]
    assert predictions == [(7.0, 90.0, False), (5.5, 15.0, False), (6.0, 40.0, True)]


def test_spikes_and_run_checks_count_only_complete_segments(spark, tables):
    first_run = make_run_rows(1, [1, -7, 7, 2, 3, None, 900, 4, 5, -32768, 0, 0, 800])
    second_run = [
        row
        for row in make_run_rows(2, [9, 9, 9, 9, 7, 0, 0, 0], math.nan)
        if row[1] != 2
    ]
    folder = tables(acoustic_samples=first_run + second_run)
    spikes = signal.top_spike_segments(spark, folder, settings=FOUR_SAMPLE_SETTINGS)
    assert collect_sorted(spikes) == [
        (1, 1, 2, 32768, 9, 1.5),
        (2, 1, 0, 7, 1, 1.5),
        (3, 2, 1, 7, 4, None),
    ]
    checks = signal.signal_run_check(spark, folder, settings=FOUR_SAMPLE_SETTINGS)
    assert collect_sorted(checks) == [
        (1, 13, 0, 1, 0, 2, 5, True),
        (2, 7, 1, 0, 7, 1, 3, True),
    ]


@pytest.mark.parametrize("partitions", [1, 5])
def test_cycle_starts_on_label_increase_regardless_of_partitioning(
    spark, many_partitions, partitions
):
    rows = [(0, 4, 2.0), (1, 99, None), (2, -4, 2.0), (50, 1, 0.5), (51, 99, math.inf)]
    rows += [(52, None, 9.0), (53, None, 8.0), (10**15, -32768, 8.5)]
    rows = [(1, *row) for row in rows] + [(2, 0, 1, math.nan), (3, 7, 0, 99.0)]
    cycles = failure_cycles(
        create_local_df(spark, rows[::-1], SCHEMAS["acoustic_samples"]).repartition(
            partitions
        )
    )
    assert collect_sorted(cycles) == [
        (1, 0, 0, 50, 2.0, 0.5, 3, 4, 0, True),
        (1, 1, 52, 53, 9.0, 8.0, 2, None, None, True),
        (1, 2, 10**15, 10**15, 8.5, 8.5, 1, 32768, 10**15, False),
        (3, 0, 7, 7, 99.0, 99.0, 1, 0, 7, False),
    ]


def test_warning_outcomes_cover_all_categories(spark):
    cycle_rows = [
        (1, cycle_no, 100 * cycle_no + 9, cycle_no < 3) for cycle_no in range(4)
    ]
    cycles = create_local_df(
        spark,
        cycle_rows,
        "run_id long, cycle_no long, first_idx long, ends_in_failure boolean",
    )
    segment_rows = [
        (1, 0, 5.0, 1.0),
        (1, 8, 2.0, 2.0),
        (1, 9, 0.5, 0.0),
        (1, 10, 1.0, 2.5),
        (1, 30, 1.0, 1.0),
    ]
    scored = create_local_df(
        spark,
        segment_rows,
        "run_id long, segment_id long, time_to_failure double, guess double",
    )
    assert [
        row[2:]
        for row in collect_sorted(warning_outcomes(scored, cycles, ["guess"], 10, 2.0))
    ] == [
        (0, 3, 2, 1, 2.0, "warned"),
        (1, 1, 0, 0, None, "missed"),
        (2, 0, 0, 0, None, "unobserved"),
        (3, 1, 1, 0, 1.0, "open"),
    ]


def test_spectrogram_of_pure_tones_and_constant_signal(spark, tables):
    samples = (
        make_run_rows(1, [8, 5, 2, 5], 1.9)
        + make_run_rows(2, [2, -2, 2, -2], 1.0)
        + make_run_rows(3, [7] * 4, 0.0)
    )
    folder = tables(acoustic_samples=samples + make_run_rows(4, [9, 0, 0, 0], None))
    assert collect_sorted(
        signal.failure_spectrogram(spark, folder, settings=FOUR_SAMPLE_SETTINGS)
    ) == [
        (0, 1, 500.0, 1, 0.0),
        (0, 2, 1000.0, 1, 0.0),
        (1, 1, 500.0, 2, 2.25),
        (1, 2, 1000.0, 2, 2.0),
    ]


def test_total_spectral_power_equals_mean_variance(spark, small_tables):
    spectra = signal.failure_spectrogram(spark, small_tables).toPandas()
    features = signal.segment_features(spark, small_tables).toPandas().dropna()
    mean_variances = (
        (features["std"] ** 2).groupby(np.floor(features.time_to_failure)).mean()
    )
    assert len(spectra) == 750 * len(mean_variances)
    np.testing.assert_allclose(
        spectra.groupby("seconds_left").mean_power.sum(), mean_variances, rtol=1e-9
    )
