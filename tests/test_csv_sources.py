"""Reading folders of raw CSV files. All file contents are made up for the tests."""

import gzip
import random
import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from seisframe.config import Settings
from seisframe.errors import InvalidFileError, MissingInputError
from seisframe.jobs.catalog import load_catalog
from seisframe.jobs.signal import index_signal, load_waveforms
from seisframe.operators import partitioning
from seisframe.plans import catalog, catalog_sql, signal, signal_sql
from seisframe.session import create_local_df
from seisframe.sources import text_blocks
from seisframe.sources.catalog_csv import check_headers, read_catalog_blocks
from seisframe.sources.samples import read_samples
from seisframe.sources.signal_csv import check_signal_files, read_signal_blocks
from seisframe.sources.tables import SCHEMAS, table_path
from tests.helpers import assert_same_rows, get_physical_plan, collect_sorted, run_sql

HEADER = "acoustic_data,time_to_failure"


def write(path: Path, text: str | None) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    data = (text or "").encode()
    path.write_bytes(gzip.compress(data) if path.suffix == ".gz" else data)


def test_loading_catalog_from_folder_matches_table_source(spark, odd_tables, tmp_path):
    input_dir = tmp_path / "raw 100% + more"
    output_dir = str(tmp_path / "out")
    for row in pq.read_table(table_path(odd_tables, "catalog_files")).to_pylist():
        write(input_dir / "agência a+b" / f"{row['file_id']}.csv", row["content"])
    write(input_dir / "notes.txt", "not a catalog")

    first_run_rows = collect_sorted(load_catalog(spark, str(input_dir), output_dir))
    events = load_catalog(spark, str(input_dir), output_dir)
    assert collect_sorted(events) == first_run_rows

    original_id_expr = "bigint(regexp_extract(file_name, '^agência a.b/([0-9]+).csv$'))"
    input_files = spark.read.parquet(f"{output_dir}/input_files")
    assert_same_rows(
        events.join(input_files, "file_id")
        .selectExpr(f"{original_id_expr} AS file_id", *events.columns[1:])
        .toArrow(),
        run_sql(catalog_sql.FILE_EVENTS, odd_tables),
    )
    assert_same_rows(
        input_files.selectExpr(
            f"{original_id_expr} AS file_id", "missing_columns", "is_valid", "n_records"
        ).toArrow(),
        run_sql(catalog_sql.HEADER_CHECK, odd_tables),
    )
    assert collect_sorted(spark.read.parquet(f"{output_dir}/drop_report")) == [
        (4, 16, 6, 10, 62.5)
    ]
    assert sorted(
        row.missing_columns
        for row in spark.read.parquet(f"{output_dir}/rejected_files").collect()
    ) == [
        "Date,Depth,Latitude",
        *["Date,Depth,Latitude,Longitude,Magnitude,Time"] * 3,
    ]


def test_indexing_signal_from_folder_matches_table_source(
    spark, odd_tables, tmp_path, caplog
):
    for row in pq.read_table(table_path(odd_tables, "signal_files")).to_pylist():
        write(
            tmp_path
            / "raw"
            / f"run_id={row['run_id']}"
            / f"rig2-part{row['file_no'] + 1}.csv",
            row["content"],
        )
    samples = index_signal(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert_same_rows(samples.toArrow(), run_sql(signal_sql.INDEXED_SAMPLES, odd_tables))
    assert "wrong or missing header, such as 'run_id=8/rig2-part2.csv'" in caplog.text
    assert collect_sorted(
        read_samples(spark, str(tmp_path / "out" / "acoustic_samples.parquet"))
    ) == collect_sorted(samples)


def test_sample_indices_are_exact_across_splits_and_compressed_files(
    spark, conf, many_partitions, monkeypatch, tmp_path
):
    conf("spark.sql.files.maxPartitionBytes", 20_000)
    conf("spark.sql.files.openCostInBytes", 1)
    conf("spark.sql.execution.arrow.maxRecordsPerBatch", 700)
    monkeypatch.setattr(partitioning, "MAX_BROADCAST_BYTES", 0)
    offset = 0
    for file_name, n_samples in {
        "1.csv": 137,
        "2.csv": 14_000,
        "9.csv": 1,
        "10.csv.gz": 5_000,
        "11.csv": 1_200,
    }.items():
        lines = [
            f"{i},{i}.5" + "\n" * (i % 97 == 0)
            for i in range(offset, offset + n_samples)
        ]
        write(tmp_path / file_name, "\r\n".join([HEADER, *lines]))
        offset += n_samples
    assert collect_sorted(read_samples(spark, str(tmp_path))) == [
        (0, i, i, i + 0.5) for i in range(offset)
    ]


def test_folder_scan_avoids_python_and_shuffle_and_tolerates_split_size_change(
    spark, conf, tmp_path
):
    conf("spark.sql.files.maxPartitionBytes", 3_000)
    write(
        tmp_path / "train.csv",
        "\n".join(
            ["time_to_failure,acoustic_data", *(f"0.5,{i}" for i in range(5_000))]
        ),
    )
    samples = read_samples(spark, str(tmp_path))
    conf("spark.sql.files.maxPartitionBytes", 7_001)
    assert not re.search(
        "Python|Arrow|Exchange (hash|range)|Sort", get_physical_plan(samples)
    )
    assert collect_sorted(samples) == [(0, i, i, 0.5) for i in range(5_000)]


def test_folder_scan_matches_table_parser_on_malformed_lines(spark, tmp_path):
    rng = random.Random(4)
    tokens = [*"0123456789" * 3, *",,,,,,..+-eE \t\r\x7fxXpdfN٣", "0x", "inf", "NaN"]
    lines = ["".join(rng.choices(tokens, k=rng.randint(0, 7))) for _ in range(30_000)]
    content = "\n".join(
        [HEADER, *lines, "1,0x1p3", "5\r\r", "1,-Infinity", "32768,1", "-32768,-.0"]
    )
    write(tmp_path / "raw" / "garbled.csv", content)
    create_local_df(spark, [(1, 0, 0, content)], SCHEMAS["signal_files"]).write.parquet(
        str(tmp_path / "raw.parquet")
    )
    assert_same_rows(
        *(
            read_samples(spark, str(tmp_path / name)).toArrow()
            for name in ("raw", "raw.parquet")
        )
    )


def test_read_fails_if_line_count_grows_between_scans(spark, tmp_path):
    write(tmp_path / "train.csv", f"{HEADER}\n100,1.5\n")
    samples = read_samples(spark, str(tmp_path))
    write(tmp_path / "train.csv", f"{HEADER}\n1,1\n2,2\n")
    with pytest.raises(Exception, match="changed while it was read"):
        samples.collect()


def test_splitting_large_files_in_table_into_blocks_preserves_lines(
    spark, odd_tables, monkeypatch
):
    monkeypatch.setattr(text_blocks, "_MAX_UNCUT_BYTES", 0)
    monkeypatch.setattr(text_blocks, "_LINES_PER_BLOCK", 2)
    for query, sql in {
        catalog.catalog_load_job: catalog_sql.FILE_EVENTS,
        catalog.catalog_header_check: catalog_sql.HEADER_CHECK,
        signal.signal_file_index: signal_sql.INDEXED_SAMPLES,
        signal.signal_file_check: signal_sql.FILE_CHECK,
    }.items():
        assert_same_rows(query(spark, odd_tables).toArrow(), run_sql(sql, odd_tables))


def test_reports_invalid_sample_index_in_multi_split_file(spark, conf, tmp_path):
    conf("spark.sql.files.maxPartitionBytes", 8_000)
    write(
        tmp_path / "train.csv",
        "\n".join([HEADER, *["1,0.5"] * 4_321, "40000,", *["1,0.5"] * 900, "x,1"]),
    )
    report = check_signal_files(read_signal_blocks(spark, str(tmp_path / "train.csv")))
    assert collect_sorted(report.drop("file_id")) == [
        ("train.csv", 0, True, 5_223, 2, 1, 4_321, False)
    ]
    with pytest.raises(
        InvalidFileError, match="'train.csv' has a bad amplitude at sample 4321"
    ):
        index_signal(spark, str(tmp_path), str(tmp_path / "out"), Settings(strict=True))


def test_unnumbered_subfolders_are_separate_runs_with_files_ordered_by_name(
    spark, tmp_path
):
    for file_name, amplitude in {
        "granite/b.csv": 2,
        "granite/a.csv": 1,
        "basalt/a.csv": 3,
    }.items():
        write(tmp_path / file_name, f"{HEADER}\n{amplitude},1\n")
    by_amplitude = {
        row.acoustic_data: row
        for row in read_samples(spark, str(tmp_path), strict=True).collect()
    }
    assert [by_amplitude[amplitude].sample_idx for amplitude in (1, 2, 3)] == [0, 1, 0]
    assert by_amplitude[1].run_id == by_amplitude[2].run_id != by_amplitude[3].run_id


def test_reads_dated_files_in_order_and_logs_non_csv_files(spark, tmp_path, caplog):
    for amplitude, file_name in enumerate(
        ["2023-12-31.csv", "2024-1-9.csv", "2024-01-30.csv", "2024-02-01.csv", "x.txt"]
    ):
        write(tmp_path / file_name, f"{HEADER}\n{amplitude},1\n")
    assert collect_sorted(read_samples(spark, str(tmp_path))) == [
        (0, i, i, 1.0) for i in range(4)
    ]
    assert "1 files that are not named like CSV files" in caplog.text


def test_rejects_folders_with_duplicate_run_id(spark, tmp_path):
    for folder in ("17", "run-17"):
        write(tmp_path / folder / "0.csv", f"{HEADER}\n1,1\n")
    with pytest.raises(InvalidFileError, match="'17' and 'run-17' both hold run 17"):
        read_samples(spark, str(tmp_path))


def test_strict_mode_error_includes_catalog_file_and_missing_columns(spark, tmp_path):
    write(tmp_path / "old.csv", "Time,Date,Latitude,Longitude\n")
    with pytest.raises(
        InvalidFileError, match="'old.csv' lacks the columns Depth,Magnitude"
    ):
        check_headers(read_catalog_blocks(spark, str(tmp_path)), strict=True)


@pytest.mark.parametrize("job", [load_catalog, index_signal, load_waveforms])
def test_missing_input_error_includes_path(spark, tmp_path, job):
    with pytest.raises(MissingInputError, match="nowhere"):
        job(spark, str(tmp_path / "nowhere"), str(tmp_path / "out"))
