"""Streaming jobs for catalog reports and catalog files. Reports are never dropped for arriving late."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import date_format

from seisframe.columns import RECORD_KEY, REPORT_KEY
from seisframe.config import Settings
from seisframe.functions.dates import utc_date
from seisframe.models.forest import PREDICTION_COLUMNS, with_forest_predictions
from seisframe.models.trees import Trees
from seisframe.operators.cleaning import clean_events, drop_report
from seisframe.session import create_local_df
from seisframe.sources.catalog_csv import (
    split_catalog_files,
    parse_catalog_records,
    check_headers,
)
from seisframe.sources.tables import SCHEMAS
from seisframe.sources.text_blocks import read_folder_blocks
from seisframe.streaming.live_job import (
    LiveJob,
    append_to_table,
    write_micro_batches,
    create_compacted_table,
    upsert_into_table,
)


def live_clean_events(
    file_rows: DataFrame,
    output_dir: str,
    csv_folder: str | None = None,
    settings: Settings = Settings(),
) -> LiveJob:
    """Append events from incoming CSV files to ``clean_events`` and record invalid files in ``rejected_files``.

    Each input row either holds a file's ``content`` or names a file in ``csv_folder``, which is split across tasks.
    """
    spark = file_rows.sparkSession
    empty_blocks = split_catalog_files(
        create_local_df(spark, [], SCHEMAS["catalog_files"])
    )
    events_table = create_compacted_table(
        _parse_events(empty_blocks, settings), output_dir, "clean_events", settings
    )
    rejected_table = create_compacted_table(
        _get_rejected_files(empty_blocks), output_dir, "rejected_files", settings
    )

    def read_blocks(batch_df: DataFrame) -> DataFrame:
        if csv_folder is None:
            return split_catalog_files(batch_df)
        file_names = [row.file_name for row in batch_df.collect()]
        return (
            read_folder_blocks(spark, csv_folder, only=file_names)
            if file_names
            else empty_blocks
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks = read_blocks(batch_df)
        events_table.write(_parse_events(blocks, settings), batch_id)
        rejected_table.write(_get_rejected_files(blocks), batch_id)

    return write_micro_batches(
        file_rows, output_dir, "clean_events", write_batch, events_table.read, settings
    )


def live_drop_report(reports: DataFrame, output_dir: str) -> LiveJob:
    """Upsert counts of received and dropped rows per UTC report month into ``monthly_drop_report``."""
    report_month = date_format(utc_date("reported_at"), "yyyy-MM").alias("report_month")
    monthly_summary = drop_report(reports, by=[report_month]).select(
        "report_month", "n_before", "n_dropped", "pct_dropped"
    )
    return upsert_into_table(
        monthly_summary, output_dir, "monthly_drop_report", ["report_month"]
    )


def live_forest_scores(
    reports: DataFrame, output_dir: str, model: Trees, settings: Settings = Settings()
) -> LiveJob:
    """Clean incoming reports, score them with a forest model and append the predictions to ``forest_scores``."""
    scored_df = with_forest_predictions(
        clean_events(reports, loose_until=settings.loose_until), model
    )
    return append_to_table(
        scored_df.select(*REPORT_KEY, *PREDICTION_COLUMNS.values()),
        output_dir,
        "forest_scores",
    )


def _parse_events(blocks: DataFrame, settings: Settings) -> DataFrame:
    return clean_events(parse_catalog_records(blocks), RECORD_KEY, settings.loose_until)


def _get_rejected_files(blocks: DataFrame) -> DataFrame:
    return check_headers(blocks).filter("NOT is_valid").drop("is_valid")
