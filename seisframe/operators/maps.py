"""Spatial aggregation and sampling of events, for drawing maps without plotting every epicentre."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, floor, lit, row_number, xxhash64

from seisframe.columns import REPORT_KEY

CELL_KEY = ("lon_cell", "lat_cell")


def with_map_cell(events: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Add ``lon_cell`` and ``lat_cell``: the coordinates in units of ``degrees``, rounded down."""
    return events.withColumns(
        {
            "lon_cell": floor(col("longitude") / degrees),
            "lat_cell": floor(col("latitude") / degrees),
        }
    )


def magnitude_grid(events: DataFrame, degrees: float = 1.0) -> DataFrame:
    """Compute the event count and the mean and maximum magnitude for each non-empty map cell."""
    return (
        with_map_cell(events, degrees)
        .groupBy(*CELL_KEY)
        .agg(
            count("*").alias("n_events"),
            avg("magnitude").alias("mean_magnitude"),
            F.max("magnitude").alias("max_magnitude"),
        )
    )


def sample_by_cell(
    events: DataFrame,
    per_cell: int = 20,
    degrees: float = 10.0,
    seed: int = 42,
    key: Sequence[str] = REPORT_KEY,
) -> DataFrame:
    """Take a stratified sample of up to ``per_cell`` events per cell, so sparse regions stay visible beside swarms.

    Events are ranked by a hash of the key, so the sample is reproducible. Each task keeps only its
    top-ranked rows per cell before the shuffle.
    """
    binned = with_map_cell(events, degrees).select(
        *CELL_KEY, *key, "longitude", "latitude", "magnitude"
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(xxhash64(lit(seed), *key), *key)
    sampled = binned.withColumn("draw_no", row_number().over(cell_window)).filter(
        col("draw_no") <= per_cell
    )
    cell_counts = binned.groupBy(*CELL_KEY).agg(count("*").alias("n_in_cell"))
    return sampled.join(cell_counts, list(CELL_KEY)).select(
        *CELL_KEY, "draw_no", "n_in_cell", *key, "longitude", "latitude", "magnitude"
    )
