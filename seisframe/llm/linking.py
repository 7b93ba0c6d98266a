"""Cluster the members of each group by a pairwise predicate, without materializing all pairs.

Each group is split into blocks of bounded size, and a task processes *tiles* of one or two blocks. It
skips pairs that are already connected and emits at most one edge per member, so a group of mutual
near duplicates takes linear time regardless of its size.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    expr,
    pmod,
    struct,
    xxhash64,
)

from seisframe.llm.components import EDGE_SCHEMA, connected_components, merge_roots
from seisframe.llm.summaries import align_batches_to_groups, join_with_aggregate
from seisframe.storage.scratch import stage

# Takes a record batch and returns a vectorized predicate over pairs of its row indices.
PairPredicate = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

_SMALL_GROUP_MAX_BLOCKS = 4


def cluster_within_groups(
    members: DataFrame,
    records: DataFrame,
    make_predicate: PairPredicate,
    min_size_ratio: float,
    block_weight: int,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the connected components of pairs that share a group, meet the size ratio and satisfy the predicate.

    ``members`` has ``group``, ``id`` and ``weight``, the block capacity that the member uses.
    ``records`` has one row per ``id`` with its ``size`` and any columns the predicate reads.

    A large group with no dominant component would require comparing every pair of its blocks. Its members are
    passed to ``regroup`` instead, which must return smaller groups without separating any pair that could match.
    """

    def find_edges(tiles: DataFrame) -> DataFrame:
        tile_records = (
            tiles.join(records, "id")
            .repartition("tile")
            .sortWithinPartitions("tile", "size", "id")
        )
        return tile_records.mapInArrow(
            lambda batches: (
                _find_spanning_edges(batch, make_predicate, min_size_ratio)
                for batch in align_batches_to_groups(batches, "tile")
            ),
            EDGE_SCHEMA,
        )

    groups = members.groupBy("group").agg(
        count("*").alias("n"), F.sum("weight").alias("total")
    )
    groups = groups.filter("n > 1").select(
        "group", ceil(col("total") / block_weight).alias("n_blocks")
    )
    members = stage(join_with_aggregate(members, groups, "group"))
    components = connected_components(find_edges(_assign_random_blocks(members)))

    multi_block = members.filter("n_blocks > 1")
    if multi_block.isEmpty():
        return components
    multi_block = stage(
        _filter_unresolved_groups(multi_block, components, block_weight)
    )
    is_fragmented = col("n_outer") > _SMALL_GROUP_MAX_BLOCKS
    if regroup and not (fragmented := multi_block.filter(is_fragmented)).isEmpty():
        regrouped = _filter_unresolved_groups(
            stage(regroup(fragmented.select("id", "weight"))), components, block_weight
        )
        multi_block = multi_block.filter(~is_fragmented).unionByName(regrouped)
    pair_tiles = stage(_block_pairs(multi_block))
    return (
        components
        if pair_tiles.isEmpty()
        else connected_components(components.unionByName(find_edges(pair_tiles)))
    )


def _assign_random_blocks(members: DataFrame) -> DataFrame:
    """Hash members into blocks, twice for multi-block groups so that components connect across blocks."""
    replicated = members.withColumn(
        "deal", expr("explode(if(n_blocks > 1, array(0, 1), array(0)))")
    )
    block = pmod(xxhash64("id", "group", "deal"), col("n_blocks"))
    return replicated.select(
        xxhash64("group", "deal", block).alias("tile"),
        "id",
        col("id").alias("known_class"),
    )


def _filter_unresolved_groups(
    members: DataFrame, components: DataFrame, block_weight: int
) -> DataFrame:
    """Keep groups with multiple components, and count the blocks needed inside and outside the ``largest`` one."""
    members = members.join(components, "id", "left")
    members = members.select(
        "group", "id", "weight", coalesce("component", "id").alias("known_class")
    )
    component_weights = members.groupBy("group", "known_class").agg(
        F.sum("weight").alias("weight")
    )
    group_stats = component_weights.groupBy("group").agg(
        F.max(struct("weight", "known_class"))["known_class"].alias("largest"),
        ceil(F.max("weight") / block_weight).alias("n_inner"),
        ceil((F.sum("weight") - F.max("weight")) / block_weight).alias("n_outer"),
    )
    return join_with_aggregate(members, group_stats.filter("n_outer > 0"), "group")


def _block_pairs(members: DataFrame) -> DataFrame:
    """Build tiles that pair each member outside its group's largest component with every other group member.

    Those members fill the first blocks. The largest component fills the rest, which are never paired with each other.
    """
    return members.selectExpr(
        "group",
        "id",
        "known_class",
        "if(known_class = largest, n_outer + pmod(xxhash64(id), n_inner), pmod(xxhash64(id), n_outer)) AS block",
        "explode(sequence(0, if(known_class = largest, n_outer, n_outer + n_inner) - 1)) AS partner",
    ).selectExpr(
        "xxhash64(group, least(block, partner), greatest(block, partner)) AS tile",
        "id",
        "known_class",
    )


def _find_spanning_edges(
    batch: pa.RecordBatch, make_predicate: PairPredicate, min_size_ratio: float
) -> pa.RecordBatch:
    """Return spanning edges from a self-join of each tile. Each row scans larger rows, skipping its own component."""
    ids, tiles, sizes = (batch[name].to_numpy() for name in ("id", "tile", "size"))
    predicate = make_predicate(batch)
    _, first_rows, component_idx = np.unique(
        batch["known_class"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_rows[component_idx]
    run_ends = _run_ends(roots)
    tile_ends = _run_ends(tiles)

    rows = np.arange(len(ids))
    cursors = rows + 1
    while len(rows):
        in_range = (cursors < tile_ends[rows]) & (
            sizes[rows] + 1 > min_size_ratio * sizes.take(cursors, mode="clip")
        )
        rows, cursors = rows[in_range], cursors[in_range]
        disconnected = roots[rows] != roots[cursors]
        left = rows[disconnected]
        right = cursors[disconnected]
        cursors = np.where(disconnected, cursors + 1, run_ends[cursors])
        if (is_match := predicate(left, right)).any():
            roots = merge_roots(roots, left[is_match], right[is_match])
            run_ends = _run_ends(roots)

    min_ids = ids.copy()
    np.minimum.at(min_ids, roots, ids)
    edges = pa.record_batch(
        {"id": ids[first_rows], "component": min_ids[roots[first_rows]]}
    )
    return edges.filter(pc.not_equal(edges["id"], edges["component"]))


def _run_ends(values: np.ndarray) -> np.ndarray:
    """Return, for each position, the exclusive end index of its run of equal values."""
    ends = np.append(np.flatnonzero(values[1:] != values[:-1]) + 1, len(values))
    return np.repeat(ends, np.diff(ends, prepend=0))
