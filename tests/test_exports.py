"""The CSV hand-over jobs and loose dates. All file contents are made up for the tests."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from seisframe.config import Settings
from seisframe.errors import MissingInputError
from seisframe.jobs.catalog import load_catalog
from seisframe.jobs.exports import LOOSE_DATE_SETTINGS, export_catalog, export_features
from seisframe.plans import catalog
from seisframe.sources.tables import table_path
from tests.helpers import collect_sorted


def to_epoch_seconds(iso_timestamp: str) -> float:
    return datetime.fromisoformat(f"{iso_timestamp}Z").timestamp()


def write_catalog(path: Path, *dates: str) -> None:
    path.parent.mkdir(exist_ok=True)
    records = [f'"{date}",10:00:00,0.1,-2e-7,5.5,33' for date in dates]
    path.write_text(
        "\n".join(["Date,Time,Latitude,Longitude,Magnitude,Depth", *records])
    )


def read_exported_lines(export_dir: Path) -> tuple[set[str], list[tuple]]:
    """Return the distinct CSV headers and the parsed data rows, in file name order and indexed from 0."""
    lines_per_file = [
        path.read_text().splitlines() for path in sorted(export_dir.glob("*.csv"))
    ]
    records = [line.split(",") for lines in lines_per_file for line in lines[1:]]
    rows = [
        (i, *(float(field) if field else None for field in record))
        for i, record in enumerate(records)
    ]
    return {lines[0] for lines in lines_per_file}, rows


def test_lenient_date_parsing_is_opt_in(spark, tmp_path):
    write_catalog(
        tmp_path / "raw" / "a.csv", "01/03/1965", "Jan 2 1965", "2.1.64", "Feb 30 1965"
    )

    def load_event_times(settings: Settings) -> list[float]:
        events = load_catalog(
            spark, str(tmp_path / "raw"), str(tmp_path / "out"), settings
        )
        return [row.epoch_seconds for row in events.orderBy("record_no").collect()]

    standard_ts = to_epoch_seconds("1965-01-03T10:00")
    month_name_ts = to_epoch_seconds("1965-01-02T00:00")
    assert load_event_times(Settings()) == [standard_ts]
    assert load_event_times(LOOSE_DATE_SETTINGS) == [
        standard_ts,
        month_name_ts,
        to_epoch_seconds("2064-02-01T00:00"),
    ]
    assert load_event_times(replace(LOOSE_DATE_SETTINGS, latest_year=2020))[
        -1
    ] == to_epoch_seconds("1964-02-01T00:00")


def test_folder_export_preserves_source_order_and_rerun_overwrites_output(
    spark, tmp_path
):
    write_catalog(tmp_path / "raw" / "part-10.csv", "1970-01-01T00:00:01.25Z")
    write_catalog(tmp_path / "raw" / "part-9.csv", "Jan 3 1970", "junk", "Jan 2 1970")
    exported_df = export_catalog(spark, str(tmp_path / "raw"), str(tmp_path / "out"))
    assert collect_sorted(exported_df) == [
        (i, time, 0.1, -2e-7, 5.5, 33.0)
        for i, time in enumerate([172_800, 86_400, 1.25])
    ]
    assert (
        export_catalog(
            spark, str(tmp_path / "raw" / "part-10.csv"), str(tmp_path / "out")
        ).count()
        == 1
    )


def test_exported_catalog_matches_clean_events_in_order(
    spark, small_tables, many_partitions, tmp_path
):
    exported_rows = collect_sorted(
        catalog.catalog_export_job(spark, small_tables, output_dir=str(tmp_path))
    )
    events = collect_sorted(spark.read.parquet(str(tmp_path / "clean_events")))
    assert len(list((tmp_path / "catalog_csv").glob("*.csv"))) > 1
    assert read_exported_lines(tmp_path / "catalog_csv") == (
        {"Timestamp,Latitude,Longitude,Magnitude,Depth"},
        exported_rows,
    )
    assert [row[1:] for row in exported_rows] == [event[2:] for event in events]
    assert set(collect_sorted(catalog.catalog_load_job(spark, small_tables))) < set(
        events
    )


def test_empty_catalog_exports_no_rows(spark, empty_tables):
    assert catalog.catalog_export_job(spark, empty_tables).isEmpty()


def test_feature_csv_is_reused_only_with_success_marker(spark, odd_tables, tmp_path):
    input_path = table_path(odd_tables, "signal_files")
    missing_path = str(tmp_path / "gone")
    settings = Settings(segment_size=500)
    export_dir = tmp_path / "features_csv" / "segment_size=500"
    exported_rows = collect_sorted(
        export_features(spark, input_path, str(tmp_path), settings)
    )
    assert read_exported_lines(export_dir) == (
        {"mean,std,max,min,median,p01,p99,time_to_failure"},
        exported_rows,
    )
    assert (
        collect_sorted(export_features(spark, missing_path, str(tmp_path), settings))
        == exported_rows
    )

    (export_dir / "_SUCCESS").unlink()
    with pytest.raises(MissingInputError, match="segment_size=500.*gone"):
        export_features(spark, missing_path, str(tmp_path), settings)
