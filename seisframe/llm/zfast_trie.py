"""A z-fast trie (Belazzougui, Boldi and Vigna, 2010) stored as a table and built by inserting batches of paths.

Paths and edges of the compacted trie are both rows with:

* ``parent``: the hash of the prefix that they start from, and ``top``: its length;
* ``path``: the hashes of the prefixes that they pass through, and ``sizes``: a weight for each step.

An edge also records whether its target node is ``inner``, that is, has children. An inner node's
*handle* is its prefix whose length is the two-fattest number on its edge: the one with the most trailing
zero bits. Looking up handles by hash finds where a path exits the trie in a logarithmic number of joins.

Batches are random samples that grow geometrically, which limits skew. Common prefixes are inserted before
most of the paths that share them, so only a small multiple of ``batch_growth`` paths exit at the same edge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    expr,
    get,
    least,
    lit,
    pmod,
    size,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from seisframe.operators.partitioning import broadcast_if_small
from seisframe.session import create_local_df
from seisframe.storage.scratch import briefly_staged, stage

# In-row size of a 16-byte hash.
HASH_BYTES = 24

# ``tails`` holds the suffix sums of ``sizes`` within each edge.
_EDGE_SCHEMA = pa.schema(
    {
        "parent": pa.binary(),
        "top": pa.int64(),
        "path": pa.list_(pa.binary()),
        "sizes": pa.list_(pa.int32()),
        "inner": pa.bool_(),
        "tails": pa.list_(pa.int64()),
    }
)
_EDGES_PER_BATCH = 1_000


def build_edges(paths: DataFrame, batch_growth: int, max_steps: int) -> DataFrame:
    """Build the edges of the compacted trie of ``paths``. Each path must have a random integer ``draw``.

    Paths start at multiples of ``max_steps`` and have at most that many steps; no edge crosses such a depth.
    """
    spark = paths.sparkSession
    edges = create_local_df(spark, [], from_arrow_schema(_EDGE_SCHEMA))
    with briefly_staged(paths, spark) as paths:
        n_paths, n_inserted = paths.count(), 0
        while n_inserted < n_paths:
            stop = max(1, n_inserted) * batch_growth
            batch = paths.where(
                pmod("draw", lit(n_paths)).between(n_inserted, stop - 1)
            )
            edges, n_inserted = (
                stage(_insert_paths(find_exit_nodes(batch, edges, max_steps), edges)),
                stop,
            )
    return edges


def find_exit_nodes(paths: DataFrame, edges: DataFrame, max_steps: int) -> DataFrame:
    """Trim each path to the suffix after its deepest inner node; the first remaining hash identifies its exit node.

    This is a fat binary search. The inner node's depth lies between ``low`` and ``high``. If it is at least
    the two-fattest number above ``low``, the prefix of that length is the handle of a node on the path.
    """
    depth = col("top") + size("path")
    handles = edges.where("inner").select(
        _prefix_hash(two_fattest(col("top"), depth)).alias("handle"),
        _prefix_hash(depth).alias("extent"),
        depth.alias("extent_depth"),
    )
    n_handles, max_search_depth = handles.selectExpr(
        "count(*)", f"coalesce(max((extent_depth - 1) % {max_steps}) + 1, 0)"
    ).first()
    handles = broadcast_if_small(handles, n_handles, HASH_BYTES)

    low = col("low")
    high = col("high")
    probe = col("probe")
    on_path = _prefix_hash(col("extent_depth")) == col("extent")
    search = paths.withColumns(
        {"low": col("top"), "high": least(depth, col("top") + max_search_depth)}
    )
    for _ in range(max_search_depth.bit_length()):
        search = (
            search.withColumn("probe", when(low < high, two_fattest(low, high)))
            # Salt the join key of finished searches, or their null keys would all land in one partition.
            .withColumn(
                "handle",
                coalesce(
                    _prefix_hash(probe), col("draw").cast("string").cast("binary")
                ),
            )
            .join(handles, "handle", "left")
            .select(
                *paths.columns,
                when(on_path, col("extent_depth")).otherwise(low).alias("low"),
                when(on_path | probe.isNull(), high).otherwise(probe - 1).alias("high"),
            )
        )
    return search.select(
        coalesce(_prefix_hash(low), "parent").alias("parent"),
        low.alias("top"),
        *[
            expr(f"slice({name}, int(low - top) + 1, size(path)) AS {name}")
            for name in ("path", "sizes")
        ],
    )


def two_fattest(low: Column, high: Column) -> Column:
    """Return the number in ``(low, high]`` with the most trailing zero bits."""
    n_zeros = F.length(F.bin(low.bitwiseXOR(high))) - 1
    return call_function(
        "shiftleft", call_function("shiftright", high, n_zeros), n_zeros
    )


def _prefix_hash(length: Column) -> Column:
    """Return the hash of a row's prefix of the given length, or null if its path does not cover that length."""
    return get("path", (length - col("top") - 1).cast("int"))


def _insert_paths(suffixes: DataFrame, edges: DataFrame) -> DataFrame:
    """Group each exit node's edge with the paths that exit there, and split the edge where they diverge."""
    combined = suffixes.withColumn("inner", lit(False)).unionByName(edges.drop("tails"))
    keyed = combined.select("*", explode(F.slice("path", 1, 1)).alias("name"))
    return (
        keyed.repartition("name")
        .sortWithinPartitions("name")
        .mapInArrow(_split_edges, edges.schema)
    )


def _split_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    edges = (
        edge
        for _, group in groupby(rows, itemgetter("name"))
        for edge in _build_branch_edges(group)
    )
    for edge_batch in batched(edges, _EDGES_PER_BATCH):
        yield pa.record_batch(list(zip(*edge_batch)), schema=_EDGE_SCHEMA)


def _build_branch_edges(rows: Iterable[dict]) -> Iterator[tuple]:
    """Yield the compacted edges for paths that share their first step."""
    stack = [(0, list(rows))]
    while stack:
        start, group = stack.pop()
        first, stop = group[0], min(len(row["path"]) for row in group)
        path = first["path"]
        for row in group[1:]:
            stop = next(
                (
                    step
                    for step in range(start, stop)
                    if row["path"][step] != path[step]
                ),
                stop,
            )

        children = defaultdict(list)
        for row in group:
            if len(row["path"]) > stop:
                children[row["path"][stop]].append(row)
        stack += [(stop, child) for child in children.values()]

        parent = path[start - 1] if start else first["parent"]
        sizes = first["sizes"][start:stop]
        is_inner = bool(children) or any(row["inner"] for row in group)
        yield parent, first["top"] + start, path[start:stop], sizes, is_inner, list(
            accumulate(sizes[::-1])
        )[::-1]
