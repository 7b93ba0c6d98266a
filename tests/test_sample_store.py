"""Loading raw files into the sample store and reading it. The files' contents are made up for the tests."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from seisframe.config import Settings
from seisframe.errors import InvalidFileError, MissingInputError, StorageError
from seisframe.jobs import ingest
from seisframe.jobs.ingest import ingest_new_files, ingest_signal, repack_store
from seisframe.plans import signal, signal_sql, waveforms_sql
from seisframe.session import create_local_df
from seisframe.sources.samples import read_features, read_samples, read_waveforms
from seisframe.sources.tables import SCHEMAS, table_path
from seisframe.storage import files
from seisframe.storage.sample_store import SampleStore
from tests.helpers import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted,
    run_sql,
    list_scratch_entries,
)
from tests.test_csv_sources import HEADER, write

SETTINGS = Settings(segment_size=1_500, store_buckets=3)


def test_store_features_and_waveforms_match_source_without_shuffle(
    spark, odd_tables, tmp_path
):
    inventory = signal.sample_store_job(spark, odd_tables, output_dir=str(tmp_path))
    assert (
        len(list((tmp_path / "loads").iterdir())) == 2
        and not spark.catalog.listTables()
    )
    for name, sql in {
        "features": signal_sql.FILE_FEATURES,
        "waveforms": waveforms_sql.FILE_WAVEFORMS,
    }.items():
        assert_same_rows(
            spark.read.parquet(str(tmp_path / name)).toArrow(), run_sql(sql, odd_tables)
        )

    custom_features = SampleStore.find(spark, str(tmp_path)).features(
        {"total": F.sum("acoustic_data")}
    )
    reader_dfs = [
        reader(spark, str(tmp_path), 1_500)
        for reader in (read_features, read_waveforms)
    ]
    for df in (inventory, custom_features, *reader_dfs):
        assert "Exchange" not in get_physical_plan(
            df
        ) and "Bucketed: true" in get_physical_plan(df)
    sources = str(tmp_path), table_path(odd_tables, "signal_files")
    assert_same_rows(
        *(read_features(spark, source, 700).toArrow() for source in sources)
    )


def test_incremental_ingest_appends_plain_and_compressed_files_to_existing_runs(
    spark, odd_tables, tmp_path
):
    raw_rows = sorted(
        pq.read_table(table_path(odd_tables, "signal_files")).to_pylist(),
        key=lambda row: row["file_no"],
    )
    scratch_before = list_scratch_entries(spark)
    store_path = str(tmp_path / "store")
    # The second delivery contains a compressed duplicate of one file from the first and omits the earlier files.
    for name, suffix, rows in (
        ("day 1 [a]", "", raw_rows[:4]),
        ("day+2", ".gz", raw_rows[3:8]),
        ("day%3", "", raw_rows[8:]),
    ):
        for row in rows:
            write(
                tmp_path
                / name
                / f"run-{row['run_id']}"
                / f"{row['file_no'] + 1}.csv{suffix}",
                row["content"],
            )
        store = ingest_new_files(spark, str(tmp_path / name), store_path, SETTINGS)
    assert list_scratch_entries(
        spark
    ) <= scratch_before and store.loaded_files().count() == len(raw_rows)
    assert_same_rows(
        read_samples(spark, store_path).toArrow(),
        run_sql(signal_sql.INDEXED_SAMPLES, odd_tables),
    )

    file_no_cols = ["first_file_no", "last_file_no"]
    expected = run_sql(signal_sql.STORE_INVENTORY, odd_tables).drop_columns(
        file_no_cols
    )
    assert_same_rows(store.inventory().drop(*file_no_cols).toArrow(), expected)
    assert collect_sorted(
        store.inventory().filter("run_id > 8").select(file_no_cols)
    ) == [(0, 1), (1, 1), (1, 6), (6, 6), (6, 6)]


def test_loads_are_atomic_and_idempotent(spark, odd_tables, tmp_path, monkeypatch):
    source = table_path(odd_tables, "signal_files")
    original_move = files.move

    def fail_second_load(session, src: str, dst: str) -> None:
        if dst.endswith("1"):
            raise OSError("stopped on purpose")
        original_move(session, src, dst)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="on purpose"):
        patch.setattr(files, "move", fail_second_load)
        ingest_new_files(spark, source, str(tmp_path), SETTINGS, n_loads=2)
    store = SampleStore.find(spark, str(tmp_path))
    assert (
        0
        < store.samples().count()
        == store.loaded_files().agg(F.sum("n_samples")).first()[0]
    )

    ingest_new_files(spark, source, str(tmp_path), SETTINGS)
    written_paths = sorted(tmp_path.rglob("*"))
    ingest_new_files(spark, source, str(tmp_path), SETTINGS, n_loads=2)
    assert sorted(tmp_path.rglob("*")) == written_paths
    assert_same_rows(
        store.inventory().toArrow(), run_sql(signal_sql.STORE_INVENTORY, odd_tables)
    )


@pytest.mark.parametrize("source", ["raw", "raw.parquet"])
def test_ingest_counts_samples_per_file_without_reading_samples_table(
    spark, tmp_path, monkeypatch, source
):
    original_read = SampleStore._read
    tables_read = set()

    def record_read(store: SampleStore, schema: str, loads: list[str], table: str):
        tables_read.add(table)
        return original_read(store, schema, loads, table)

    monkeypatch.setattr(SampleStore, "_read", record_read)
    contents = [
        f"{HEADER}\n1,1\n\nbad,\r\n3,1",
        "",
        "wrong,header\n1,1\n",
        f"{HEADER}\n" + "12,0.25\n" * 40_000,
    ]
    if source == "raw":
        for file_no, content in enumerate(contents):
            write(tmp_path / source / f"{file_no}.csv", content)
    else:
        rows = [
            (file_no, 0, file_no, content) for file_no, content in enumerate(contents)
        ]
        create_local_df(spark, rows, SCHEMAS["signal_files"]).write.parquet(
            str(tmp_path / source)
        )
    store = ingest_new_files(
        spark, str(tmp_path / source), str(tmp_path / "store"), SETTINGS
    )
    assert collect_sorted(store.loaded_files().select("file_no", "n_samples")) == [
        (0, 3),
        (1, 0),
        (2, 0),
        (3, 40_000),
    ]
    assert tables_read == {"files"}


def test_sample_counts_and_indices_with_null_keys_null_content_and_duplicate_ids(
    spark, tmp_path
):
    text = f"{HEADER}\n1,1\n2,1\n"
    source = str(tmp_path / "raw.parquet")
    rows = [
        (1, 1, 0, text),
        (1, 1, 0, text),
        (2, None, 0, text),
        (None, 2, 0, text),
        (3, 3, 0, None),
    ]
    rows += [(4, 3, None, text), (5, 1, 1, text), (6, 3, 1, text)]
    create_local_df(spark, rows, SCHEMAS["signal_files"]).write.parquet(source)
    store = ingest_new_files(
        spark, source, str(tmp_path / "store"), SETTINGS, n_loads=2
    )
    sample_counts = collect_sorted(
        store.loaded_files().select("run_id", "file_no", "n_samples")
    )
    assert sample_counts == [
        (None, 0, 0),
        (1, 0, 8),
        (1, 1, 2),
        (2, 0, 0),
        (3, 0, 0),
        (3, 1, 2),
    ]
    second_load = store.samples().filter("file_no = 1").select("run_id", "sample_idx")
    assert collect_sorted(second_load) == [(1, 8), (1, 9), (3, 0), (3, 1)]


def test_ingest_rejects_missing_input_segment_size_mismatch_and_out_of_order_files(
    spark, tmp_path
):
    source = tmp_path / "raw"
    store_path = str(tmp_path / "store")
    with pytest.raises(MissingInputError, match="raw"):
        ingest_signal(spark, str(source), store_path)
    write(source / "part-10.csv", f"{HEADER}\n1,1\n")
    ingest_new_files(spark, str(source), store_path, SETTINGS)
    with pytest.raises(StorageError, match="segments of 1500, not 150000"):
        ingest_new_files(spark, str(source), store_path)
    write(source / "part-9.csv", f"{HEADER}\n1,1\n")
    with pytest.raises(
        InvalidFileError, match="'part-9.csv' belongs before the loaded 'part-10.csv'"
    ):
        ingest_new_files(spark, str(source), store_path, SETTINGS)


def test_repacked_store_has_more_buckets_and_accepts_new_files(
    spark, tmp_path, monkeypatch, caplog
):
    monkeypatch.setattr(ingest, "_STORED_BYTES_PER_BUCKET", 400)
    source, old_path, new_path = (
        str(tmp_path / name) for name in ("raw", "old", "new")
    )
    settings = Settings(segment_size=4, store_buckets=1)

    def write_and_ingest(file_no: int, store_path: str) -> SampleStore:
        lines = "".join(
            f"{value},1\n" for value in range(101 * file_no, 101 * (file_no + 1))
        )
        write(tmp_path / "raw" / f"part-{file_no}.csv", f"{HEADER}\n{lines}")
        return ingest_new_files(spark, source, store_path, settings)

    write_and_ingest(0, old_path)
    oversized_store = write_and_ingest(1, old_path)
    assert "outgrown its 1 buckets" in caplog.text
    assert collect_sorted(repack_store(spark, old_path, new_path)) == collect_sorted(
        oversized_store.inventory()
    )
    bucket_ids = [
        path.name.split("_")[-1][:5]
        for path in (tmp_path / "new").glob("loads/*/samples/*.parquet")
    ]
    assert len(set(bucket_ids)) == len(bucket_ids) > 1

    store = write_and_ingest(2, new_path)
    assert store.n_buckets > 16 and "Exchange" not in get_physical_plan(
        store.waveforms()
    )
    assert collect_sorted(store.waveforms().select("wave")) == [
        (list(range(start, start + 4)),) for start in range(0, 300, 4)
    ]
    for target in (old_path, new_path):
        with pytest.raises(StorageError, match="new folder"):
            repack_store(spark, old_path, target)
    with pytest.raises(MissingInputError, match="No sample store"):
        repack_store(spark, source, new_path)
