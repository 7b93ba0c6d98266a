"""Test table storage, caches and incremental loads, including failure recovery and idempotency."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession
from pyspark.sql.functions import expr, isnull

from seisframe.config import Settings
from seisframe.errors import MissingInputError, NotEnoughDataError, StorageError
from seisframe.jobs.catalog import upsert_revisions
from seisframe.jobs.daily_features import DailyFeatureCache
from seisframe.jobs.signal import cached_features
from seisframe.plans import catalog, catalog_sql, signal, signal_sql
from seisframe.session import create_local_df, clone_session
from seisframe.sources.tables import read_table, table_path
from seisframe.storage.batches import KeyedTable
from seisframe.storage.scratch import (
    materialize,
    create_scratch_folder,
    scratch_scope,
    stage,
    stage_and_cleanup,
)
from seisframe.storage.tables import write_table
from tests.helpers import (
    assert_same_rows,
    collect_sorted,
    run_sql,
    list_scratch_entries,
    with_row_counter,
)


def test_overwrite_backs_up_previous_table_and_rejects_non_table_directory(
    spark, tmp_path
):
    write_table(spark.range(5), str(tmp_path), "numbers")
    assert collect_sorted(write_table(spark.range(2), str(tmp_path), "numbers")) == [
        (0,),
        (1,),
    ]
    (backup_path,) = (tmp_path / "_replaced").iterdir()
    assert spark.read.parquet(str(backup_path)).count() == 5
    (tmp_path / "letters").mkdir()
    (tmp_path / "letters" / "draft.txt").write_text("keep me")
    with pytest.raises(StorageError, match="letters"):
        write_table(spark.range(2), str(tmp_path), "letters")
    assert (tmp_path / "letters" / "draft.txt").exists()


def test_failed_write_preserves_existing_table(spark, tmp_path):
    stored_df = write_table(spark.range(3), str(tmp_path), "numbers")
    with pytest.raises(Exception, match="on purpose"):
        write_table(
            stored_df.selectExpr("if(id < 2, id, raise_error('on purpose')) AS id"),
            str(tmp_path),
            "numbers",
        )
    assert [path.name for path in tmp_path.iterdir()] == ["numbers"]
    assert collect_sorted(
        write_table(stored_df.filter("id > 0"), str(tmp_path), "numbers")
    ) == [(1,), (2,)]


def test_csv_table_round_trip(spark, tmp_path):
    rows = [(1, 'a, "b"', 0.1 + 0.2), (2, None, None), (3, " spaced ", -1e-300)]
    df = create_local_df(spark, rows, "id long, text string, value double")
    assert (
        collect_sorted(write_table(df, str(tmp_path), "flat", file_format="csv"))
        == rows
    )


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    scratch_dir = Path(create_scratch_folder(spark, "trial"))
    assert scratch_dir.is_dir() and str(scratch_dir.parent) == spark.conf.get(
        "spark.checkpoint.dir"
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    existing_df = stage(spark.range(3))
    scratch_before = list_scratch_entries(spark)
    with scratch_scope():
        result = stage_and_cleanup(spark, lambda: materialize(stage(existing_df)))
        assert (
            len(list_scratch_entries(spark) - scratch_before) == 1
            and result.count() == 3
        )
    assert list_scratch_entries(spark) <= scratch_before and existing_df.count() == 3


def test_clone_session_tolerates_startup_configs_set_by_second_builder(spark, conf):
    conf("spark.sql.shuffle.partitions", 5)
    session = SparkSession.builder.config("spark.executor.memory", "3g").getOrCreate()
    clone = clone_session(session, {"spark.sql.caseSensitive": "true"})
    assert [
        clone.conf.get(f"spark.sql.{name}")
        for name in ("shuffle.partitions", "caseSensitive")
    ] == ["5", "true"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "trial")


def test_keyed_table_upserts_and_deletes_are_idempotent_across_snapshots(
    spark, tmp_path
):
    table = KeyedTable(
        spark, str(tmp_path), "key int, value int", ["key"], max_batches=2
    )
    expected = {}
    for batch_no, changes in enumerate(
        [{1: 10, 2: 20}, {2: None, 3: 30}, {1: 11, 9: None}, {2: 22, 3: None}]
    ):
        previous_rows = sorted(expected.items())
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        for _ in range(2):
            table.upsert(
                create_local_df(spark, changes.items(), "key int, value int"),
                batch_no,
                isnull("value"),
            )
        assert collect_sorted(table.read()) == sorted(expected.items())
        assert collect_sorted(table.read(before=batch_no)) == previous_rows
    assert [path.name for path in tmp_path.glob("*-snapshot")] == [
        "000000000002-snapshot"
    ]


def test_feature_cache_is_reused_per_size_and_only_when_complete(
    spark, odd_tables, tmp_path
):
    source = table_path(odd_tables, "signal_files")
    missing_path = str(tmp_path / "gone")
    output_dir = str(tmp_path)
    settings = Settings(segment_size=1_000)
    initial_rows = collect_sorted(cached_features(spark, source, output_dir, settings))
    assert (
        initial_rows
        and collect_sorted(cached_features(spark, missing_path, output_dir, settings))
        == initial_rows
    )
    with pytest.raises(MissingInputError, match="segment_size=500.*gone"):
        cached_features(spark, missing_path, output_dir, Settings(segment_size=500))

    (tmp_path / "feature_cache" / "segment_size=1000" / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError):
        cached_features(spark, missing_path, output_dir, settings)
    assert (
        collect_sorted(cached_features(spark, source, output_dir, settings))
        == initial_rows
    )


def test_cached_features_raises_on_every_call_without_a_complete_segment(
    spark, odd_tables, tmp_path
):
    for _ in range(2):
        with pytest.raises(NotEnoughDataError, match="150000 samples"):
            cached_features(
                spark, table_path(odd_tables, "signal_files"), str(tmp_path)
            )


def test_daily_cache_resumes_from_first_incomplete_day(spark, odd_tables, tmp_path):
    chunks = read_table(spark, odd_tables, "signal_chunks")
    cache = DailyFeatureCache(spark, str(tmp_path), 1_500)
    cache.refresh(chunks, before=date(2024, 3, 1))
    next(tmp_path.rglob("*-2024-02-29/_SUCCESS")).unlink()
    assert cache.loaded_days() == {date(2024, 2, 28)}

    resumed_df = DailyFeatureCache(spark, str(tmp_path), 1_500).refresh(chunks)
    assert_same_rows(
        resumed_df.toArrow(), run_sql(signal_sql.DAILY_FEATURES, odd_tables)
    )
    written_paths = sorted(tmp_path.rglob("part-*"))
    cache.refresh(chunks)
    assert sorted(tmp_path.rglob("part-*")) == written_paths

    redelivered_chunks = chunks.withColumn(
        "received_at", expr("timestamp'2024-04-01 00:00:00Z'")
    )
    assert collect_sorted(cache.refresh(redelivered_chunks)) == collect_sorted(
        resumed_df
    )


def test_refresh_with_late_chunks_for_loaded_days_matches_full_build(
    spark, odd_tables, tmp_path
):
    chunks = read_table(spark, odd_tables, "signal_chunks")
    cache = DailyFeatureCache(spark, str(tmp_path), 1_500)
    expected = run_sql(signal_sql.DAILY_FEATURES, odd_tables)
    assert cache.refresh(
        chunks.filter("xxhash64(run_id, first_idx) % 3 != 0")
    ).count() < len(expected)

    instrumented_df, n_rows_read = with_row_counter(chunks)
    assert_same_rows(cache.refresh(instrumented_df).toArrow(), expected)
    assert len(cache.loaded_days()) > 2 and n_rows_read.value == 2 * chunks.count()


def test_upsert_revisions_is_order_independent_and_idempotent(
    spark, odd_tables, tmp_path
):
    reports = read_table(spark, odd_tables, "quake_catalog")
    for load_no in (2, 0, 2, 1):
        current_events = upsert_revisions(
            reports.filter(expr("pmod(row_id, 3)") == load_no), str(tmp_path)
        )
    assert_same_rows(
        current_events.toArrow(), run_sql(catalog_sql.LATEST_REVISIONS, odd_tables)
    )
    assert spark.read.parquet(
        str(tmp_path / "current_events" / "000000000002-changes")
    ).isEmpty()


def test_misaligned_chunks_are_quarantined_once(spark, odd_tables, tmp_path):
    signal.chunk_length_check(spark, odd_tables, output_dir=str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "quarantined_chunks")).select(
            "first_idx", "status"
        )
    ) == [
        (0, "missing_list"),
        (90_000, "missing_list"),
        (91_000, "missing_list"),
        (92_000, "length_mismatch"),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            catalog.catalog_exploration_job,
            {"summary": 5, "preview": 5, "histograms": 80, "densities": 400},
        ),
        (
            signal.signal_exploration_job,
            {"summary": 8, "preview": 5, "label_histogram": 40, "label_density": 200},
        ),
    ],
)
def test_exploration_jobs_write_plot_data_tables(
    spark, odd_tables, tmp_path, job, expected
):
    job(spark, odd_tables, output_dir=str(tmp_path))
    assert {
        name: spark.read.parquet(str(tmp_path / name)).count() for name in expected
    } == expected
    assert not spark.read.parquet(str(next(tmp_path.glob("*_grid")))).isEmpty()
