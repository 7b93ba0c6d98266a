"""Decluster a catalog: trace every event through stronger, earlier neighbours to its mainshock.

Space and time are partitioned into tiles, and each event is replicated as a candidate parent to every tile in which
it could have aftershocks. Tiles are cubes covering the unit sphere, so the poles and the date line need no special
handling. A tile's candidates are ranked by descending magnitude, and an event's parent is the first one in range.

Events are joined to candidates in rank bands of increasing size, stopping at the first band that contains a parent.
In dense regions, the few strongest events match nearly all the others, so a swarm never needs a pairwise self-join.
Candidates are partitioned by band on disk, so each join reads only the band it needs.
"""

from __future__ import annotations

import itertools
import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    min_by,
    radians,
    sequence,
    sin,
    struct,
    xxhash64,
)

from seisframe.config import AftershockSettings
from seisframe.operators.ordering import with_running_total
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.session import bind_to_session, clone_session
from seisframe.storage.scratch import (
    briefly_staged,
    stage,
    stage_and_count,
    stage_and_cleanup,
)

EARTH_RADIUS_KM = 6_371

_AXES = ("x", "y", "z")
_FIRST_BAND, _BAND_GROWTH = 32, 8
# Replicate candidates slightly beyond the limits, so that rounding cannot exclude one from a tile that needs it.
_MARGIN = 1.000_001
# There are few bands, so a task keeps one file open per band instead of sorting its candidates a second time.
_UNSORTED_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


def trace_sequences(
    events: DataFrame, settings: AftershockSettings = AftershockSettings()
) -> DataFrame:
    """Add ``parent_id``, ``mainshock_id``, ``generation`` and ``sequence_size`` to clean events with a ``row_id``.

    Events are ordered by time, then by ``row_id``. An event's parent is the strongest earlier event of equal or
    greater magnitude within the distance and time limits, with ties going to the earliest. An event without a
    parent is a mainshock (generation 0). Distances are great-circle distances on a sphere, and coordinates are
    treated as angles even when out of range.
    """
    spark = events.sparkSession
    events, n_events = stage_and_count(events)
    parents = stage_and_cleanup(spark, partial(_find_parents, events, settings))
    lineage = stage_and_cleanup(
        spark, partial(_with_lineage, events, parents, n_events)
    )
    sizes = lineage.groupBy("mainshock_id").agg(count("*").alias("sequence_size"))
    sizes, n_sizes = stage_and_count(sizes.filter("sequence_size > 1"))
    with_sizes = lineage.join(
        broadcast_if_small(sizes, n_sizes), "mainshock_id", "left"
    ).fillna(1, "sequence_size")
    return with_sizes.select(*lineage.columns, "sequence_size")


def summarize_sequences(lineage: DataFrame) -> DataFrame:
    """Return one row per sequence with its mainshock's time and location, size, duration and strongest aftershock."""
    mainshock_cols = ("epoch_seconds", "latitude", "longitude", "magnitude")
    return lineage.groupBy("mainshock_id").agg(
        *[
            expr(f"max({name}) FILTER (WHERE generation = 0) AS {name}")
            for name in mainshock_cols
        ],
        expr("count(*) AS sequence_size"),
        expr("max(epoch_seconds) - min(epoch_seconds) AS duration_seconds"),
        expr("max(generation) AS n_generations"),
        expr("max(magnitude) FILTER (WHERE generation > 0) AS strongest_aftershock"),
    )


def _find_parents(events: DataFrame, settings: AftershockSettings) -> DataFrame:
    """Return the ``row_id`` and ``parent_id`` of each event that has a parent."""
    chord = 2 * math.sin(min(settings.kilometres / EARTH_RADIUS_KM, math.pi) / 2)
    seconds = settings.days * 86_400
    spark = events.sparkSession
    ranked = _rank_candidates_by_tile(events, chord * _MARGIN, seconds * _MARGIN)
    banded = bind_to_session(
        ranked.withColumn("band", _rank_band()),
        clone_session(spark, _UNSORTED_WRITE_CONF),
    )
    is_eligible = (
        expr("other.place < place")
        & (
            struct("other.epoch_seconds", "other.row_id")
            < struct("epoch_seconds", "row_id")
        )
        & (col("epoch_seconds") - col("other.epoch_seconds") <= seconds)
        & (
            least(
                sum(_square(col(axis) - col(f"other.{axis}")) for axis in _AXES),
                lit(4.0),
            )
            <= chord**2
        )
    )
    with briefly_staged(banded, spark, partition_by=["band", "is_home"]) as candidates:
        pending, links = candidates.filter("is_home AND place > 0"), []
        for band in itertools.count():
            band_candidates = candidates.filter(col("band") == band).select(
                "tile", struct("*").alias("other")
            )
            matches = (
                pending.join(band_candidates, "tile")
                .filter(is_eligible)
                .groupBy("row_id")
            )
            links.append(
                stage(
                    matches.agg(
                        min_by("other.row_id", "other.place").alias("parent_id")
                    )
                )
            )
            pending, n_pending = stage_and_count(
                pending.filter(col("band") > band).join(links[-1], "row_id", "anti")
            )
            if not n_pending:
                return reduce(DataFrame.union, links)


def _rank_band() -> Column:
    """Return the zero-based band of the rank in ``place``. Adding 0.5 avoids log rounding errors at band boundaries."""
    scaled_rank = (col("place") + 0.5) / _FIRST_BAND
    return greatest(ceil(log(scaled_rank) / math.log(_BAND_GROWTH)), lit(0))


def _rank_candidates_by_tile(
    events: DataFrame, chord: float, seconds: float
) -> DataFrame:
    """Replicate each event to every tile in range (about five) and rank it within each.

    ``place`` holds the rank, and ``is_home`` marks the tile that contains the event.
    """
    lat = radians("latitude")
    lon = radians("longitude")
    time = col("epoch_seconds")
    coords = dict(zip(_AXES, (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))))
    df = events.withColumns(coords).select(
        "row_id", time, *_AXES, (0 - col("magnitude")).alias("weakness")
    )

    # For each dimension: the search range before and after an event, and the tile width.
    dimensions = {
        **dict.fromkeys(_AXES, (chord, chord, 4 * chord)),
        "epoch_seconds": (0, seconds, 2 * seconds),
    }
    cell_cols = [f"{name}_cell" for name in dimensions]
    is_home = lit(True)
    for cell_col, (name, (before, after, width)) in zip(cell_cols, dimensions.items()):
        first, home, last = (
            floor((col(name) + offset) / width) for offset in (-before, 0, after)
        )
        df = df.withColumn(cell_col, explode(sequence(first, last)))
        is_home = is_home & (col(cell_col) == home)
    df = df.withColumns({"tile": xxhash64(*cell_cols), "is_home": is_home}).drop(
        *cell_cols
    )
    sort_cols = ["weakness", "epoch_seconds", "row_id"]
    return with_running_total(df, "place", lit(1), order=sort_cols, keys=["tile"]).drop(
        "weakness"
    )


def _with_lineage(events: DataFrame, parents: DataFrame, n_events: int) -> DataFrame:
    """Add ``parent_id``, ``mainshock_id`` and ``generation``. In a single-step chain, the parent is the mainshock."""
    resolved = _resolve_mainshocks(stage(_filter_multi_step_chains(parents)), n_events)
    chain_roots = resolved.selectExpr(
        "row_id", "mainshock_id AS chain_end", "generation AS chain_steps"
    )
    return (
        events.join(parents.withColumn("parent_steps", lit(1)), "row_id", "left")
        .join(chain_roots, "row_id", "left")
        .withColumn("mainshock_id", coalesce("chain_end", "parent_id", "row_id"))
        .withColumn("generation", coalesce("chain_steps", "parent_steps", lit(0)))
        .drop("chain_end", "chain_steps", "parent_steps")
    )


def _filter_multi_step_chains(parents: DataFrame) -> DataFrame:
    """Keep the rows of ``parents`` that are part of a chain of at least two steps."""
    grandparents = parents.selectExpr(
        "row_id AS parent_id", "parent_id AS grandparent_id"
    )
    stack_expr = (
        "stack(2, row_id, parent_id, parent_id, grandparent_id) AS (row_id, parent_id)"
    )
    return parents.join(grandparents, "parent_id").selectExpr(stack_expr).distinct()


def _resolve_mainshocks(parents: DataFrame, max_links: int) -> DataFrame:
    """Find each chain's root by pointer jumping. Each iteration doubles the steps covered, so few are needed."""
    links = parents.selectExpr("*", "parent_id AS mainshock_id", "1 AS generation")
    while True:
        next_links = links.selectExpr(
            "row_id AS mainshock_id", "mainshock_id AS further", "generation AS steps"
        )
        joined = links.join(
            broadcast_if_small(next_links, max_links), "mainshock_id", "left"
        )
        staged, n_updated = stage_and_count(joined, "further IS NOT NULL")
        links = staged.selectExpr(
            *parents.columns,
            "coalesce(further, mainshock_id) AS mainshock_id",
            "generation + coalesce(steps, 0) AS generation",
        )
        if not n_updated:
            return links


def _square(value: Column) -> Column:
    return value * value
