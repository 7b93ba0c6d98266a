"""Bursts and aftershock sequences against plain loops. The signals and events are made up for the tests."""

import math
import re
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from seisframe.config import AftershockSettings, BurstSettings
from seisframe.operators import aftershocks, bursts, partitioning
from seisframe.operators.bursts import find_bursts
from seisframe.plans import catalog
from seisframe.session import create_local_df
from seisframe.sources.tables import SCHEMAS
from seisframe.storage import scratch
from seisframe.storage.scratch import stage
from tests.helpers import get_physical_plan, collect_sorted

EVENTS_SCHEMA = "row_id long, epoch_seconds double, latitude double, longitude double, magnitude double"
LINEAGE_COLUMNS = ("row_id", "parent_id", "mainshock_id", "generation", "sequence_size")
SECONDS_PER_DAY = 86_400.0


def reference_bursts(
    amplitudes: dict[int, int], settings: BurstSettings
) -> list[tuple]:
    def compute_window_power(sample_idx: int, window_size: int) -> tuple[Fraction, int]:
        squares = [
            amplitudes[i] ** 2
            for i in range(sample_idx - window_size + 1, sample_idx + 1)
            if i in amplitudes
        ]
        return Fraction(sum(squares), len(squares)), len(squares)

    segments, prev_idx = [], None
    for sample_idx in sorted(amplitudes):
        (sta, _), (lta, n_long) = compute_window_power(
            sample_idx, settings.short_window
        ), compute_window_power(sample_idx, settings.long_window)
        if (
            2 * n_long < settings.long_window
            or sta <= Fraction(str(settings.active_ratio)) * lta
        ):
            prev_idx = None
            continue
        if prev_idx is None or sample_idx - prev_idx > settings.short_window:
            segments.append({})
        segments[-1][sample_idx], prev_idx = (
            sta > Fraction(str(settings.burst_ratio)) * lta,
            sample_idx,
        )

    rows = []
    for burst in (segment for segment in segments if any(segment.values())):
        peak_idx = max(burst, key=lambda i: abs(amplitudes[i]))
        energy = sum(amplitudes[i] ** 2 for i in burst)
        rows.append(
            (
                1,
                min(burst),
                max(burst),
                len(burst),
                energy,
                abs(amplitudes[peak_idx]),
                peak_idx,
                float(min(burst)),
            )
        )
    return rows


def reference_lineage(events: list[tuple], settings: AftershockSettings) -> list[tuple]:
    ids, times, lat, lon, magnitudes = map(
        np.array, zip(*sorted(events, key=lambda event: (event[1], event[0])))
    )
    lat = np.radians(lat)
    lon = np.radians(lon)
    rows = []
    for i, row_id in enumerate(ids):
        lon_term = (
            np.cos(lat[:i]) * np.cos(lat[i]) * np.sin((lon[:i] - lon[i]) / 2) ** 2
        )
        distance = (
            2
            * 6_371
            * np.arcsin(
                np.sqrt(np.clip(np.sin((lat[:i] - lat[i]) / 2) ** 2 + lon_term, 0, 1))
            )
        )
        in_window = (distance <= settings.kilometres) & (
            times[i] - times[:i] <= settings.days * SECONDS_PER_DAY
        )
        if len(
            candidates := np.flatnonzero(in_window & (magnitudes[:i] >= magnitudes[i]))
        ):
            parent = rows[candidates[magnitudes[candidates].argmax()]]
            rows.append((row_id, parent[0], parent[2], parent[3] + 1))
        else:
            rows.append((row_id, None, row_id, 0))
    sizes = Counter(row[2] for row in rows)
    return sorted((*row, sizes[row[2]]) for row in rows)


@pytest.mark.parametrize(
    "settings", [BurstSettings(2, 5, 1.01, 1.6), BurstSettings(3, 9, 1.000000001, 2)]
)
def test_bursts_match_reference_across_blocks_and_gaps(
    spark, many_partitions, settings
):
    rng = np.random.default_rng(3)
    ramp = np.rint(100 * 1.02 ** np.arange(270))
    values = [
        *rng.standard_t(2, 3_000).clip(-99, 99) * 9,
        *ramp,
        -32_768,
        -32_768,
        *[4] * 50,
        *[0] * 20,
        1,
    ]
    amplitudes = {
        i: int(value)
        for i, value in enumerate(values)
        if i > 2_990 or rng.random() > 0.15
    }
    rows = [
        (1, i, amplitudes.get(i), float(i))
        for i in range(len(values))
        if i in amplitudes or i % 2
    ]
    samples_df = create_local_df(spark, rows, SCHEMAS["acoustic_samples"]).repartition(
        5
    )
    expected = reference_bursts(amplitudes, settings)
    assert len(expected) > 50 and max(row[3] for row in expected) > 250
    assert collect_sorted(find_bursts(samples_df, settings)) == expected


def test_bursts_shuffle_once_without_derived_columns_and_preserve_partition_count(
    spark, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain("formatted")
        return stage(df)

    monkeypatch.setattr(bursts, "stage", explain_and_stage)
    columns = [
        "id % 2 AS run_id",
        "id AS sample_idx",
        "smallint(id % 7) AS acoustic_data",
        "id / 9 AS time_to_failure",
    ]
    find_bursts(spark.range(0, 2_000, numPartitions=23).selectExpr(*columns))
    ((shuffle_input, shuffle_args),) = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+)#", shuffle_input)) == {
        "run_id",
        "block",
        "sample_idx",
        "acoustic_data",
        "time_to_failure",
    }
    assert ", 23)" in shuffle_args


def test_bursts_handle_null_keys_duplicate_samples_and_empty_input(
    spark, many_partitions
):
    settings = BurstSettings(2, 6, 1.5, 2)
    signal = list(enumerate([*[1] * 8, 9, 9, *[1] * 4]))
    rows = [
        (run, i, amplitude, math.nan if run == 2 else float(i))
        for run in (None, 1, 2)
        for i, amplitude in signal
    ]
    rows += [(1, 9, 9, 9.0), (2, None, 99, 1.0), (2, 14, None, 1.0)]
    samples_df = create_local_df(spark, rows, SCHEMAS["acoustic_samples"]).repartition(
        3
    )
    assert collect_sorted(find_bursts(samples_df, settings)) == [
        (None, 8, 9, 2, 162, 9, 8, 8.0),
        (1, 8, 10, 4, 244, 9, 8, 8.0),
        (2, 8, 9, 2, 162, 9, 8, None),
    ]
    assert find_bursts(samples_df.limit(0), settings).isEmpty()


@pytest.mark.parametrize(
    "settings", [AftershockSettings(), AftershockSettings(days=0.5, kilometres=30_000)]
)
def test_sequences_match_reference_for_swarms_poles_and_antimeridian(
    spark, monkeypatch, settings
):
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    rng = np.random.default_rng(8)
    swarms = [((-5, -22), (0.1, 0.1), 1_500), ((-5, -22), (2, 2), 400)]
    swarms += [((90, 0), (1, 200), 300), ((0, 180), (1, 1), 300)]
    coords = np.vstack(
        [rng.normal(centre, spread, (count, 2)) for centre, spread, count in swarms]
    )
    coords[::2, 1] -= 360
    times = rng.integers(-70, 70, 2_500) * SECONDS_PER_DAY
    magnitudes = (5.5 + rng.exponential(0.4, 2_500)).round(1)
    events = list(zip(rng.permutation(2_500), times, *coords.T, magnitudes))
    lineage_df = aftershocks.trace_sequences(
        create_local_df(spark, events, EVENTS_SCHEMA), settings
    )
    assert collect_sorted(lineage_df.select(*LINEAGE_COLUMNS)) == reference_lineage(
        events, settings
    )


def test_globe_spanning_chain_has_single_mainshock(spark):
    events = [
        (i, 30 * SECONDS_PER_DAY * i, 0.0, i * math.degrees(99 / 6_371), 6.0)
        for i in range(500)
    ]
    lineage_df = aftershocks.trace_sequences(
        create_local_df(spark, events, EVENTS_SCHEMA)
    )
    assert collect_sorted(lineage_df.select(*LINEAGE_COLUMNS)) == [
        (i, i - 1 if i else None, 0, i, 500) for i in range(500)
    ]
    assert collect_sorted(aftershocks.summarize_sequences(lineage_df)) == [
        (0, 0, 0, 0, 6, 500, 499 * 30 * SECONDS_PER_DAY, 499, 6)
    ]


def test_candidate_scans_are_pruned_by_band_and_only_multi_hop_chains_are_traversed(
    spark, monkeypatch
):
    write_and_read = scratch._write_and_read
    partition_filters = []
    traversal_counts = []

    def spy_write_and_read(df, *args):
        partition_filters.extend(
            re.findall(
                r"FileScan parquet \[.*place#.*PartitionFilters: \[(.*?)\]",
                get_physical_plan(df),
            )
        )
        staged_df = write_and_read(df, *args)
        if "further" in staged_df.columns:
            traversal_counts.append(staged_df.count())
        return staged_df

    monkeypatch.setattr(scratch, "_write_and_read", spy_write_and_read)
    # Events with strictly increasing magnitudes have no parent, so the weakest are checked against three bands.
    increasing = [(i, float(i), 40.0, 40.0, 3 + i / 100) for i in range(300)]
    swarm = [(1_000 + i, float(i), -40.0, 40.0, 6 - i / 100) for i in range(100)]
    chain = [(2_000 + i, 30 * SECONDS_PER_DAY * i, 0.0, 0.0, 6.0) for i in range(5)]
    events = [*increasing, *swarm, *chain]
    lineage_df = aftershocks.trace_sequences(
        create_local_df(spark, events, EVENTS_SCHEMA)
    )
    assert collect_sorted(lineage_df.select(*LINEAGE_COLUMNS)) == reference_lineage(
        events, AftershockSettings()
    )
    assert set(traversal_counts) == {len(chain) - 1}
    assert re.findall(r"band#\w+ = (\d+)", " ".join(partition_filters)) == [
        "0",
        "1",
        "2",
    ]


def test_sequences_handle_null_ids_duplicate_ids_and_empty_input(
    spark, many_partitions
):
    chain = [(i, 30 * SECONDS_PER_DAY * i, 0.0, 0.0, 6.0) for i in (1, 2, 2, 3)]
    null_id_cases = [
        (None, 0.0, 40.0, 0.0, 6.0),
        (4, SECONDS_PER_DAY, 40.0, 0.0, 5.0),
        (None, 91 * SECONDS_PER_DAY, 0.0, 0.0, 5.0),
    ]
    events_df = create_local_df(
        spark,
        [
            *chain,
            *null_id_cases,
            (5, None, 0.0, 0.0, 5.0),
            (6, 31 * SECONDS_PER_DAY, None, 0.0, 5.0),
        ],
        EVENTS_SCHEMA,
    )
    assert collect_sorted(
        aftershocks.trace_sequences(events_df).select(*LINEAGE_COLUMNS)
    ) == [
        *[(None, None, None, 0, 1)] * 2,
        (1, None, 1, 0, 4),
        *[(2, 1, 1, 1, 4)] * 2,
        (3, 2, 1, 2, 4),
        (4, None, 4, 1, 1),
        (5, None, 5, 0, 1),
        (6, None, 6, 0, 1),
    ]
    assert aftershocks.trace_sequences(events_df.limit(0)).isEmpty()


def test_job_writes_sequences_and_mainshock_catalog(spark, odd_tables, tmp_path):
    lineage_df = catalog.aftershock_sequence_job(
        spark, odd_tables, output_dir=str(tmp_path)
    )
    mainshocks_df, sequences_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("mainshocks", "sequences")
    )
    expected_df = catalog.catalog_clean(spark, odd_tables).join(
        lineage_df.filter("parent_id IS NULL"), "row_id", "semi"
    )
    assert mainshocks_df.columns == expected_df.columns and collect_sorted(
        mainshocks_df
    ) == collect_sorted(expected_df)
    size_columns = ("mainshock_id", "sequence_size")
    assert collect_sorted(sequences_df.select(*size_columns)) == collect_sorted(
        lineage_df.select(*size_columns).distinct()
    )
