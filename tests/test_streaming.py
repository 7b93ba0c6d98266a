"""Test that streaming jobs produce the same tables regardless of arrival order, batch boundaries and crashes."""

from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from seisframe.config import Settings
from seisframe.errors import InvalidSettingsError, StorageError
from seisframe.plans import catalog_sql, live, live_sql
from seisframe.plans.defaults import (
    load_stored_boosting,
    load_stored_forest,
    load_stored_network,
)
from seisframe.session import create_local_df
from seisframe.sources.tables import SCHEMAS, table_path
from seisframe.streaming import catalog, signal
from seisframe.streaming.bounded_wait import BoundedWaitSegmenter, live_lateness
from seisframe.streaming.feeds import (
    read_csv_file_stream,
    read_parquet_stream,
    pre_deduplicate_chunks,
)
from seisframe.streaming.live_job import LiveJob
from seisframe.streaming.losses import DroppedRowsLog
from tests.awkward_tables import START_TIME
from tests.helpers import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    list_scratch_entries,
)

SETTINGS = Settings(segment_size=1_500)
LONG_HORIZON_SETTINGS = Settings(segment_size=1_500, horizon="30 days")

# Job name -> (source table, job factory taking a stream, output directory and model directory, expected-result SQL).
JOBS = {
    "features": (
        "signal_chunks",
        lambda stream, out, _: signal.live_features(stream, out, SETTINGS),
        live_sql.FEATURES,
    ),
    "open": (
        "signal_chunks",
        lambda stream, out, _: signal.live_open_segments(stream, out, SETTINGS),
        live_sql.OPEN_SEGMENTS,
    ),
    "archive": (
        "signal_chunks",
        lambda stream, out, _: signal.live_archive(stream, out, LONG_HORIZON_SETTINGS),
        live_sql.ARCHIVE,
    ),
    "boosting": (
        "signal_chunks",
        lambda stream, out, model_dir: signal.live_boosting_scores(
            stream,
            out,
            LONG_HORIZON_SETTINGS,
            load_stored_boosting(stream.sparkSession, model_dir),
        ),
        live_sql.BOOSTING_SCORES,
    ),
    "network": (
        "signal_chunks",
        lambda stream, out, model_dir: signal.live_network_scores(
            stream, out, SETTINGS, load_stored_network(stream.sparkSession, model_dir)
        ),
        live_sql.NETWORK_SCORES,
    ),
    "errors": (
        "signal_chunks",
        lambda stream, out, model_dir: signal.live_error_monitor(
            stream, out, SETTINGS, load_stored_boosting(stream.sparkSession, model_dir)
        ),
        live_sql.RUN_ERRORS,
    ),
    "drops": (
        "quake_catalog",
        lambda stream, out, _: catalog.live_drop_report(stream, out),
        live_sql.MONTHLY_DROP_REPORT,
    ),
    "forest": (
        "quake_catalog",
        lambda stream, out, model_dir: catalog.live_forest_scores(
            stream, out, load_stored_forest(stream.sparkSession, model_dir)
        ),
        live_sql.FOREST_SCORES,
    ),
    "events": (
        "catalog_files",
        lambda stream, out, _: catalog.live_clean_events(stream, out),
        catalog_sql.FILE_EVENTS,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(conf):
    conf("spark.sql.shuffle.partitions", 3)


@pytest.fixture
def feed(tmp_path) -> Path:
    (tmp_path / "feed").mkdir()
    return tmp_path / "feed"


def deliver_and_process(job: LiveJob, source_dir: Path, rows: pa.Table) -> None:
    pq.write_table(rows, source_dir / f"{len(list(source_dir.iterdir()))}.parquet")
    job.catch_up()


def chunks(
    spark, *specs: tuple[int, int, int], run: int = 1, amplitude: int | None = 3
) -> pa.Table:
    """Build chunks for one run from (first sample index, length, arrival offset in seconds) tuples."""
    rows = [
        (
            run,
            first_idx,
            START_TIME + timedelta(seconds=offset),
            [amplitude] * n,
            [1.0] * n,
        )
        for first_idx, n, offset in specs
    ]
    return create_local_df(spark, rows, SCHEMAS["signal_chunks"]).toArrow()


def simulate_crash_before_commit(output_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between writing a batch and committing it."""
    commits_dir = next(output_dir.glob("checkpoints/*/commits"))
    last_batch_no = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    for name in (str(last_batch_no), f".{last_batch_no}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unaffected_by_out_of_order_arrival_and_batch_replay(
    spark, odd_tables, feed, tmp_path, name
):
    table, build_job, expected_sql = JOBS[name]
    rows = pq.read_table(table_path(odd_tables, table))
    for batch_no, indices in enumerate(
        np.array_split(np.random.default_rng(6).permutation(len(rows)), 3)
    ):
        job = build_job(
            read_parquet_stream(spark, str(feed), table),
            str(tmp_path / "out"),
            odd_tables,
        )
        deliver_and_process(job, feed, rows.take(indices))
        if batch_no == 1:
            simulate_crash_before_commit(tmp_path / "out")
    assert_same_rows(job.result().toArrow(), run_sql(expected_sql, odd_tables))
    if name == "archive":
        assert (
            spark.read.parquet(
                str(tmp_path / "out" / "quarantined_chunks" / "*-rows")
            ).count()
            == 4
        )


def test_lateness_is_unchanged_when_tied_timestamps_span_batches(
    spark, odd_tables, feed, tmp_path
):
    rows = pq.read_table(table_path(odd_tables, "signal_chunks"))
    rows = rows.sort_by([("received_at", "ascending"), ("first_idx", "descending")])
    keys = list(zip(rows["run_id"].to_pylist(), rows["first_idx"].to_pylist()))
    duplicate_split_idx = (
        next(i for i, key in enumerate(keys) if keys.count(key) > 10) + 5
    )
    batch_boundaries = sorted([keys.index((5, 9_000)) + 1, duplicate_split_idx])

    for batch_no, indices in enumerate(
        np.split(np.arange(len(rows)), batch_boundaries)
    ):
        job = live_lateness(
            read_parquet_stream(spark, str(feed), "signal_chunks"),
            str(tmp_path / "out"),
            SETTINGS,
        )
        deliver_and_process(job, feed, rows.take(indices))
        if batch_no == 1:
            simulate_crash_before_commit(tmp_path / "out")

    expected = run_sql(live_sql.LATE_CHUNKS, odd_tables)
    assert sum(expected["n_late_chunks"].to_pylist()) > 0
    assert_same_rows(job.result().toArrow(), expected)
    features = BoundedWaitSegmenter(spark, str(tmp_path / "out"), SETTINGS).features()
    assert features.count() == sum(expected["n_segments"].to_pylist())


def test_samples_are_evicted_only_when_segment_cannot_complete(spark, feed, tmp_path):
    settings = Settings(segment_size=10, max_lag=20)
    segmenter = BoundedWaitSegmenter(spark, str(tmp_path / "out"), settings)
    job = live_lateness(
        read_parquet_stream(spark, str(feed), "signal_chunks"),
        str(tmp_path / "out"),
        settings,
    )
    deliver_and_process(
        job, feed, chunks(spark, (0, 4, 0), (10, 5, 1), (35, 1, 2), (36, 1, 3))
    )
    assert collect_sorted(segmenter.open_segments().select("segment_id")) == [
        (1,),
        (3,),
    ]
    deliver_and_process(job, feed, chunks(spark, (15, 5, 3), (4, 6, 3)))
    assert collect_sorted(segmenter.open_segments().select("segment_id")) == [(3,)]
    assert collect_sorted(segmenter.lateness()) == [(1, 6, 1, 6, 1)]


def test_null_amplitude_evicts_segment_and_idle_runs_are_not_rewritten(
    spark, feed, tmp_path
):
    settings = Settings(segment_size=10, max_lag=100)
    segmenter = BoundedWaitSegmenter(spark, str(tmp_path / "out"), settings)
    job = live_lateness(
        read_parquet_stream(spark, str(feed), "signal_chunks"),
        str(tmp_path / "out"),
        settings,
    )
    invalid_segment_chunks = [
        chunks(spark, (0, 4, 0)),
        chunks(spark, (4, 1, 0), amplitude=None),
    ]
    deliver_and_process(
        job,
        feed,
        pa.concat_tables([*invalid_segment_chunks, chunks(spark, (0, 4, 0), run=2)]),
    )
    assert collect_sorted(segmenter.open_segments().select("run_id")) == [(2,)]
    deliver_and_process(job, feed, chunks(spark, (5, 3, 1)))
    assert collect_sorted(segmenter.open_segments().select("run_id")) == [(2,)]
    state_changes = spark.read.parquet(
        str(tmp_path / "out" / "waiting" / "000000000001-changes")
    )
    assert collect_sorted(state_changes.select("run_id", "pieces")) == [(1, [])]


def test_watermark_expires_idle_segments_and_drops_late_duplicates(
    spark, feed, tmp_path
):
    settings = Settings(segment_size=10, horizon="1 minute")
    stream = read_parquet_stream(spark, str(feed), "signal_chunks")
    output_dir = str(tmp_path / "out")
    jobs = [
        signal.live_features(stream, output_dir, settings),
        signal.live_open_segments(stream, output_dir, settings),
    ]

    def process_and_get_segment_ids(*specs: tuple[int, int, int]) -> list[list[int]]:
        deliver_and_process(jobs[0], feed, chunks(spark, *specs))
        jobs[1].catch_up()
        return [
            sorted(row.segment_id for row in job.result().collect()) for job in jobs
        ]

    assert process_and_get_segment_ids((0, 15, 0)) == [[0], [1]]
    assert process_and_get_segment_ids((900_000, 5, 100)) == [[0], [90_000]]
    assert process_and_get_segment_ids((0, 15, 0), (900_005, 5, 101)) == [
        [0, 90_000],
        [],
    ]
    for job in jobs:
        assert collect_sorted(job.losses.read().drop("batch_no")) == [
            (0, 1, 5),
            (2, 0, 0),
        ]


@pytest.mark.parametrize("build", [signal.live_features, signal.live_archive])
def test_dropped_rows_are_logged_before_commit_and_survive_batch_replay(
    spark, feed, tmp_path, monkeypatch, build
):
    def create_job() -> LiveJob:
        settings = Settings(segment_size=10, horizon="1 minute")
        return build(
            read_parquet_stream(spark, str(feed), "signal_chunks"),
            str(tmp_path / "out"),
            settings,
        )

    def raise_disk_full(*_):
        raise OSError("the disk is full on purpose")

    deliver_and_process(create_job(), feed, chunks(spark, (100, 10, 100)))
    with monkeypatch.context() as patch, pytest.raises(Exception, match="on purpose"):
        patch.setattr(DroppedRowsLog, "_record", raise_disk_full)
        deliver_and_process(
            create_job(), feed, chunks(spark, (0, 10, 0), (10, 7, 40), (20, 10, 41))
        )
    job = create_job()
    query = job.writer.trigger(availableNow=True).start()
    query.awaitTermination()
    assert (
        sum(
            progress.stateOperators[0].numRowsDroppedByWatermark
            for progress in query.recentProgress
        )
        == 2
    )

    simulate_crash_before_commit(tmp_path / "out")
    job.catch_up()
    assert collect_sorted(job.losses.details().drop("batch_no")) == [
        ("late", 1, 0, 1, 10),
        ("late", 1, 10, 1, 7),
    ]
    assert job.result().count() == (2 if build is signal.live_features else 20)


def test_csv_stream_cleans_up_scratch_data_and_bounds_output_directory_count(
    spark, feed, tmp_path
):
    # The files contain synthetic data.
    for day in range(1, 11):
        (feed / f"{day}.csv").write_text(
            f"Date,Time,Latitude,Longitude,Magnitude,Depth\nJan {day} 1970,,1,2,3,4\n"
        )
    scratch_before = list_scratch_entries(spark)
    settings = Settings(loose_dates=True, max_pieces=3)
    stream = read_csv_file_stream(spark, str(feed), files_per_batch=1)
    job = catalog.live_clean_events(stream, str(tmp_path / "out"), str(feed), settings)
    job.catch_up()
    assert collect_sorted(job.result().select("epoch_seconds")) == [
        (day * 86_400,) for day in range(10)
    ]
    assert (
        list_scratch_entries(spark) <= scratch_before
        and len(list((tmp_path / "out" / "clean_events").iterdir())) <= 3
    )


def test_error_monitor_rejects_horizon_setting(spark, tiny_tables, feed, tmp_path):
    stream = read_parquet_stream(spark, str(feed), "signal_chunks")
    model = load_stored_boosting(spark, tiny_tables)
    with pytest.raises(InvalidSettingsError, match="without a horizon"):
        signal.live_error_monitor(
            stream, str(tmp_path / "out"), LONG_HORIZON_SETTINGS, model
        )


def test_backfill_writes_to_output_dir_and_is_idempotent(spark, odd_tables, tmp_path):
    for _ in range(2):
        events = live.stream_catalog_clean(spark, odd_tables, output_dir=str(tmp_path))
        assert_same_rows(events.toArrow(), run_sql(catalog_sql.FILE_EVENTS, odd_tables))
    assert spark.read.parquet(str(tmp_path / "rejected_files" / "*")).count() == 4


def test_csv_stream_cleans_valid_files_and_rejects_invalid_files_without_failing(
    spark, feed, tmp_path
):
    # Both files contain synthetic data.
    stream = read_csv_file_stream(spark, str(feed), files_per_batch=1)
    job = catalog.live_clean_events(stream, str(tmp_path / "out"), csv_folder=str(feed))
    (feed / "bad.csv").write_text(
        "Date,Time,Latitude,Longitude,Depth\n1/1/1970,0:0:1,1,2,3\n"
    )
    (feed / "good [1].csv").write_text(
        "Depth,Magnitude,Longitude,Latitude,Time,Date\n4,3,2,1,0:0:9,1/1/1970\n"
    )
    query = job.follow("100 milliseconds")
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted(job.result().drop("file_id")) == [
        (1, 9.0, 1.0, 2.0, 3.0, 4.0)
    ]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "rejected_files" / "*"))
    assert collect_sorted(rejected_df.select("file_name", "missing_columns")) == [
        ("bad.csv", "Magnitude")
    ]


def test_restart_rejects_changed_segment_size(spark, feed, tmp_path):
    stream = read_parquet_stream(spark, str(feed), "signal_chunks")
    signal.live_features(stream, str(tmp_path / "out"), SETTINGS)
    with pytest.raises(StorageError, match="segment_size=1500, not 500"):
        signal.live_features(stream, str(tmp_path / "out"), Settings(segment_size=500))


def test_chunks_are_deduplicated_within_partitions_before_shuffle(spark):
    duplicates = spark.range(60_000, numPartitions=2).selectExpr(
        "1L AS run_id", "id % 3 AS first_idx"
    )
    assert pre_deduplicate_chunks(duplicates).count() == 2 * 3
