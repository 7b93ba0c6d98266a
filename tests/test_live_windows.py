"""Tests for event-time window aggregations and for reading streaming state from checkpoints."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from seisframe.cli import main
from seisframe.config import MonitorSettings, Settings
from seisframe.errors import MissingInputError, StorageError
from seisframe.plans import live_sql, signal_sql
from seisframe.session import create_local_df
from seisframe.sources.tables import SCHEMAS, table_path
from seisframe.streaming import signal, state, windows
from seisframe.streaming.feeds import read_parquet_stream
from seisframe.streaming.segmenter import saved_open_segments
from tests.helpers import assert_same_rows, collect_sorted, run_sql
from tests.test_streaming import (
    chunks,
    simulate_crash_before_commit,
    deliver_and_process,
)


@pytest.fixture
def feed(tmp_path, conf):
    conf("spark.sql.shuffle.partitions", 2)
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


@pytest.fixture
def output(tmp_path):
    return tmp_path / "out"


def test_window_features_match_batch_after_crash_and_evict_state(
    spark, odd_tables, feed, output
):
    rows = pq.read_table(table_path(odd_tables, "acoustic_samples"))
    key_counts = []
    for start, stop in ((0, 4_000), (4_000, 100_001), (100_001, 2**62)):
        stream = read_parquet_stream(spark, str(feed), "acoustic_samples")
        job = windows.live_window_features(
            stream, str(output), Settings(segment_size=1_500)
        )
        deliver_and_process(
            job,
            feed,
            rows.filter(
                (pc.field("sample_idx") >= start) & (pc.field("sample_idx") < stop)
            ),
        )
        key_counts.append(
            state.state_sizes(spark, str(output), "window_features").first().n_keys
        )
        if not start:
            simulate_crash_before_commit(output)
    assert_same_rows(job.result().toArrow(), run_sql(signal_sql.FEATURES, odd_tables))
    # Initially five runs each have three segments within the watermark delay; later only the longest run has any.
    assert key_counts == [5 * 3, 3, 1] and job.losses.read().isEmpty()


def test_window_features_drop_samples_beyond_max_lag_and_use_no_python_udfs(
    spark, feed, output, capsys
):
    def make_samples(*sample_indices: int) -> pa.Table:
        return create_local_df(
            spark, [(1, i, 3, 1.0) for i in sample_indices], SCHEMAS["acoustic_samples"]
        ).toArrow()

    stream = read_parquet_stream(spark, str(feed), "acoustic_samples")
    job = windows.live_window_features(
        stream, str(output), Settings(segment_size=4, max_lag=2_000)
    )
    deliver_and_process(job, feed, make_samples(2_996, 2_997, 3_000, 3_001, 5_000))
    pq.write_table(make_samples(2_998, 2_999, 3_002, 3_003), feed / "later.parquet")
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    assert "StateStoreSave" in (plan := capsys.readouterr().out) and not re.search(
        "Python|Pandas|Arrow", plan
    )
    assert collect_sorted(job.result().select("segment_id")) == [(750,)]
    assert collect_sorted(job.losses.details().drop("batch_no")) == [
        ("late", 1, 2_996, 2, 2)
    ]


def test_monitor_handles_cross_batch_duplicates_crash_recovery_and_compaction(
    spark, odd_tables, feed, output
):
    rows = pq.read_table(table_path(odd_tables, "signal_chunks")).sort_by("received_at")
    for batch_idx, row_indices in enumerate(
        np.split(np.arange(len(rows)), [3, 30, len(rows) - 5])
    ):
        job = windows.live_monitor(
            read_parquet_stream(spark, str(feed), "signal_chunks"),
            str(output),
            Settings(max_pieces=2),
        )
        deliver_and_process(job, feed, rows.take(row_indices))
        if batch_idx == 1:
            simulate_crash_before_commit(output)
    assert_same_rows(
        job.result().toArrow(), run_sql(live_sql.MONITOR_WINDOWS, odd_tables)
    )
    assert (
        len(list((output / "windows").glob("[0-9]*"))) == 2
        and job.losses.read().isEmpty()
    )

    feed.rename(feed.with_name("unreachable"))
    assert collect_sorted(state.state_sizes(spark, str(output), "windows")) == [
        ("dedupe", 1),
        (state.AGGREGATION, 5),
    ]
    assert (
        main(["state", "open-windows", "--input", str(output), "--output", str(output)])
        == 0
    )
    latest_windows = job.result().orderBy(desc("window_start")).limit(5)
    assert collect_sorted(
        spark.read.parquet(str(output / "state_open_windows"))
    ) == collect_sorted(latest_windows)


def test_monitor_supports_custom_windows_reports_late_chunks_and_rejects_changed_settings(
    spark, feed, output
):
    stream = read_parquet_stream(spark, str(feed), "signal_chunks")
    job = windows.live_monitor(
        stream,
        str(output),
        Settings(monitor=MonitorSettings(60, 30, patience="10 seconds")),
    )
    deliver_and_process(
        job, feed, chunks(spark, (0, 2, 0), (2, 3, 45), amplitude=-32_768)
    )
    deliver_and_process(
        job, feed, chunks(spark, (5, 7, 36), (12, 100, 35), amplitude=None)
    )
    expected = [(1, 2, 2), (3, 12, 5), (2, 10, 3)]
    assert [row[2:] for row in collect_sorted(job.result())] == [
        (*counts, -32_768, 0, 32_768) for counts in expected
    ]
    assert collect_sorted(job.losses.details().drop("batch_no")) == [
        ("late", 1, 12, 1, 100)
    ]
    with pytest.raises(StorageError, match="window_micros"):
        windows.live_monitor(stream, str(output), Settings())


def test_checkpoint_reports_first_gap_per_open_segment_for_any_batch(
    spark, feed, output
):
    job = signal.live_features(
        read_parquet_stream(spark, str(feed), "signal_chunks"),
        str(output),
        Settings(segment_size=21),
    )
    with pytest.raises(MissingInputError, match="No saved state"):
        saved_open_segments(spark, str(output))
    deliver_and_process(
        job, feed, chunks(spark, (20, 1, 0), *[(21 * n, n, 0) for n in range(1, 22)])
    )
    deliver_and_process(job, feed, chunks(spark, (0, 20, 1), (22, 9, 1)))

    def read_gaps(batch_id: int | None) -> list[tuple]:
        open_segments = saved_open_segments(spark, str(output), batch=batch_id)
        return collect_sorted(
            open_segments.selectExpr(
                "segment_id", "n_received", "first_missing_idx % 21 AS gap"
            )
        )

    assert read_gaps(0) == [(0, 1, 0), *[(n, n, n) for n in range(1, 21)]]
    assert read_gaps(None) == [(1, 10, 10), *[(n, n, n) for n in range(2, 21)]]
