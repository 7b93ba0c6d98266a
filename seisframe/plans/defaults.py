"""Default settings and loaders for the predefined queries."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from seisframe.config import Settings
from seisframe.models.boosting import load_boosting
from seisframe.models.forest import load_forest
from seisframe.models.network import Network, load_network
from seisframe.models.trees import Trees
from seisframe.operators import cleaning, segments
from seisframe.operators.feature_definitions import SHAPE_DEFINITIONS
from seisframe.sources.tables import read_table, table_path
from seisframe.storage.scratch import create_scratch_folder

# The stored recordings are sampled at 2,000 Hz, and the stored models expect 1,500 samples per segment.
SAMPLE_RATE = 2_000
TABLE_SETTINGS = Settings(segment_size=1_500)
EXTENDED_SETTINGS = replace(TABLE_SETTINGS, extra_features=SHAPE_DEFINITIONS)


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, or a new scratch directory if it is None."""
    return create_scratch_folder(spark, "output") if output_dir is None else output_dir


def load_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the stored catalog and return its clean events."""
    return cleaning.clean_events(read_table(spark, tables_dir, "quake_catalog"))


def load_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the indexed acoustic samples table."""
    return read_table(spark, tables_dir, "acoustic_samples")


def load_features(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    """Compute the features of each complete segment in the stored samples."""
    return segments.segment_features(
        load_samples(spark, tables_dir), settings.segment_size
    )


def table_waveforms(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    """Build the waveform of each complete segment in the stored samples."""
    return segments.segment_waveforms(
        load_samples(spark, tables_dir), settings.segment_size
    )


def load_labelled_totals(
    spark: SparkSession, tables_dir: str, settings: Settings
) -> DataFrame:
    """Return the key, label and amplitude sums of each labelled segment in the stored samples."""
    return segments.filter_labelled(
        segments.segment_totals(load_samples(spark, tables_dir), settings.segment_size)
    )


def load_stored_forest(spark: SparkSession, tables_dir: str) -> Trees:
    """Load the random forest model from ``tables_dir``."""
    return load_forest(spark, table_path(tables_dir, "forest_trees"))


def load_stored_boosting(spark: SparkSession, tables_dir: str) -> Trees:
    """Load the boosted tree model from ``tables_dir``."""
    return load_boosting(spark, table_path(tables_dir, "boosted_trees"))


def load_stored_network(spark: SparkSession, tables_dir: str) -> Network:
    """Load the neural network from ``tables_dir``."""
    return load_network(spark, table_path(tables_dir, "saved_network"))
