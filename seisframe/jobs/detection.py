"""Detect bursts in a signal and aftershock sequences in a catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seisframe.columns import RECORD_KEY
from seisframe.config import Settings
from seisframe.jobs.catalog import load_catalog
from seisframe.operators.aftershocks import summarize_sequences, trace_sequences
from seisframe.operators.bursts import find_bursts
from seisframe.operators.cleaning import clean_events
from seisframe.operators.ordering import with_running_total
from seisframe.sources.samples import read_samples
from seisframe.sources.tables import read_with_schema
from seisframe.sources.text_blocks import is_parquet_table
from seisframe.storage import files
from seisframe.storage.scratch import scratch_scope
from seisframe.storage.tables import write_table, write_tables


def catalog_bursts(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Detect micro-fractures above a signal's background noise, then write and return them as ``bursts``.

    The two window lengths and the two thresholds are configured in ``settings.bursts``.
    """
    with scratch_scope():
        samples = read_samples(spark, input_path, strict=settings.strict)
        return write_table(find_bursts(samples, settings.bursts), output_dir, "bursts")


def decluster_catalog(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    settings: Settings = Settings(),
) -> DataFrame:
    """Write and return ``lineage``, which maps each event to its parent and the mainshock of its sequence.

    Also writes ``sequences`` and ``mainshocks``; the latter uses the cleaned catalog's schema. Time and distance
    limits are configured in ``settings.aftershocks``. The input is either a table of reports or catalog files,
    in which case row IDs are assigned in file and record order.
    """
    with scratch_scope():
        events = _read_events(spark, input_path, output_dir, settings)
        lineage = trace_sequences(events, settings.aftershocks)
        id_columns = [
            name for name in events.columns if name in ("row_id", *RECORD_KEY)
        ]
        return write_tables(
            spark,
            output_dir,
            lineage=lineage.select(
                *id_columns, "parent_id", "mainshock_id", "generation", "sequence_size"
            ),
            sequences=summarize_sequences(lineage),
            mainshocks=lineage.filter("generation = 0").select(events.columns),
        )["lineage"]


def _read_events(
    spark: SparkSession, input_path: str, output_dir: str, settings: Settings
) -> DataFrame:
    files.require_exists(spark, input_path, "catalog input")
    if (
        is_parquet_table(input_path)
        and "row_id" in spark.read.parquet(str(input_path)).columns
    ):
        return clean_events(
            read_with_schema(spark, input_path, "quake_catalog"),
            loose_until=settings.loose_until,
        )
    events = load_catalog(spark, input_path, output_dir, settings)
    return with_running_total(events, "row_id", lit(1), order=RECORD_KEY)
