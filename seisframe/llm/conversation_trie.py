"""Build a trie of conversation prefixes and measure what prefix sharing saves in training or in a prefix cache.

Texts are hashed to digests as they are read. A prefix id is derived from the sum of its turns' position-dependent
hashes (about 94 bits), so a running total identifies every prefix regardless of conversation length.
Conversations are inserted into a z-fast trie in pages of bounded length. Subtree totals of its compacted nodes
are aggregated by pointer doubling, and their edges are then expanded to one row per turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    element_at,
    expr,
    length,
    lit,
    md5,
    octet_length,
    pmod,
    posexplode,
    unhex,
    xxhash64,
)

from seisframe.llm.summaries import stage_aggregate
from seisframe.llm.texts import sanitized_text
from seisframe.llm.zfast_trie import HASH_BYTES, build_edges
from seisframe.operators.ordering import with_running_total
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.session import create_local_df
from seisframe.storage.scratch import stage, stage_and_cleanup

ROOT_ID = hashlib.md5(b"0", usedforsecurity=False).digest()

_IDS_PER_BLOCK = 1_000


@dataclass(frozen=True)
class TrieSettings:
    """Performance settings for building the trie; neither affects the result.

    ``batch_growth`` is the size of each insertion batch relative to the current trie, and ``page_turns``
    is the maximum number of turns per row.
    """

    batch_growth: int = 32
    page_turns: int = 1_024

    def __post_init__(self) -> None:
        if self.batch_growth < 2 or self.page_turns < 1:
            raise ValueError(
                "batch_growth must be at least 2, and page_turns must be positive"
            )


@dataclass(frozen=True)
class ConversationTrie:
    """A conversation prefix trie, stored as three tables that join on ``node_id``.

    ``nodes`` has one row per distinct prefix of turns, starting with the root at ``depth`` 0. ``n_convs``
    counts the conversations with that prefix, and ``conv_id`` is their smallest id; ``parent_id`` and
    ``parent_conv_id`` are null for the root. ``n_children`` counts the node's children, and ``n_leaves`` the
    leaves in its subtree, which includes the node itself. ``saved_chars`` is the number of code points that
    prefix sharing saves in that subtree: the text of each node's last turn counts ``n_convs - 1`` times.

    ``ends`` maps each ``conv_id`` to its terminal node, and ``texts`` has the ``role`` and ``text`` of the turn
    that leads to each non-root node.
    """

    nodes: DataFrame
    ends: DataFrame
    texts: DataFrame


def build_trie(
    turns: DataFrame,
    settings: TrieSettings = TrieSettings(),
    conversations: DataFrame | None = None,
) -> ConversationTrie:
    """Build the trie from rows with ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns are ordered by ``turn``, nulls first, with ties broken by content digest; duplicate rows count as
    separate turns. A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Ids in
    ``conversations`` that have no turns count towards the root and end there. Texts are never truncated, and
    other columns are ignored. With no conversations the trie is empty, without a root node.
    """
    spark = turns.sparkSession
    role = coalesce(col("role").cast("string"), lit("")).alias("role")
    turns = turns.filter("conv_id IS NOT NULL").select(
        _conv_id(), "turn", role, sanitized_text().alias("text")
    )
    turns = turns.withColumn(
        "digest", unhex(md5(concat_ws(":", octet_length("role"), "role", "text")))
    )
    prefixes = stage_and_cleanup(spark, partial(_build_prefixes, turns))

    terminals = prefixes.filter("is_last").select("conv_id", "node_id")
    if conversations is not None:
        empty_convs = (
            conversations.select(_conv_id())
            .dropna()
            .distinct()
            .join(terminals, "conv_id", "anti")
        )
        terminals = stage(
            terminals.unionByName(empty_convs.withColumn("node_id", lit(ROOT_ID)))
        )

    edges = build_edges(
        _paginate_prefixes(prefixes, settings.page_turns),
        settings.batch_growth,
        settings.page_turns,
    )
    edges = edges.unionByName(
        create_local_df(spark, [(None, -1, [ROOT_ID], [0], True, [0])], edges.schema)
    )
    edges = edges.withColumn("node_id", element_at("path", -1))
    return ConversationTrie(
        _expand_edges(edges, _aggregate_subtrees(edges, terminals)),
        terminals,
        _lookup_node_texts(turns, prefixes),
    )


def compute_terminal_digests(terminals: DataFrame) -> DataFrame:
    """Compute the hex SHA-256 of each terminal node's ``conv_id`` values, sorted ascending and comma-separated.

    Ids are sorted and concatenated into blocks in parallel. Hashing is inherently sequential, so a single task
    then streams each node's blocks through the hash, keeping one block in memory at a time.
    """

    def group_by_node(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return groupby(
            (row for batch in batches for row in zip(*batch.to_pydict().values())),
            itemgetter(0),
        )

    def to_record_batches(
        rows: Iterator[tuple], column_names: list[str]
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(list(zip(*chunk)), column_names)
            for chunk in batched(rows, _IDS_PER_BLOCK)
        )

    def build_id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for node_id, rows in group_by_node(batches):
            for ids in batched(map(itemgetter(1), rows), _IDS_PER_BLOCK):
                yield node_id, ids[0], ",".join(map(str, ids))

    def hash_id_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for node_id, rows in group_by_node(batches):
            digest = hashlib.sha256(next(rows)[-1].encode())
            for *_, ids in rows:
                digest.update(f",{ids}".encode())
            yield node_id, digest.hexdigest()

    return (
        terminals.select("node_id", "conv_id")
        .orderBy("node_id", "conv_id")
        .mapInArrow(
            lambda batches: to_record_batches(
                build_id_blocks(batches), ["node_id", "first_id", "ids"]
            ),
            "node_id binary, first_id long, ids string",
        )
        .repartition("node_id")
        .sortWithinPartitions("node_id", "first_id")
        .mapInArrow(
            lambda batches: to_record_batches(
                hash_id_blocks(batches), ["node_id", "ends_sha256"]
            ),
            "node_id binary, ends_sha256 string",
        )
    )


def _conv_id() -> Column:
    return col("conv_id").cast("long").alias("conv_id")


def _build_prefixes(turns: DataFrame) -> DataFrame:
    """Return one row per turn with its ``position`` and the ids of the prefixes excluding and including it."""
    hashed_turns = stage(
        turns.select("conv_id", "turn", "digest", length("text").alias("size"))
    )
    hashed_turns = with_running_total(
        hashed_turns,
        "position",
        lit(1),
        order=["turn", "digest"],
        keys=["conv_id"],
        grand_total="n_turns",
    )
    hash_high = xxhash64("position", "digest")
    hash_low = pmod(xxhash64("digest", "position"), lit(10**9))
    hashed_turns = stage(
        hashed_turns.withColumn(
            "term",
            (hash_high.cast("decimal(19,0)") * 10**9 + hash_low).cast("decimal(28,0)"),
        )
    )
    return with_running_total(
        hashed_turns, "earlier", col("term"), order=["position"], keys=["conv_id"]
    ).selectExpr(
        "conv_id",
        "position",
        "position = n_turns - 1 AS is_last",
        "digest",
        "size",
        "unhex(md5(string(earlier))) AS parent",
        "unhex(md5(string(earlier + term))) AS node_id",
    )


def _paginate_prefixes(prefixes: DataFrame, page_turns: int) -> DataFrame:
    pages = prefixes.groupBy(
        "conv_id", expr(f"position - position % {page_turns} AS top")
    )
    return pages.agg(
        expr("sort_array(collect_list((position, parent, node_id, size))) AS steps")
    ).selectExpr(
        "xxhash64(conv_id, top) AS draw",
        "steps[0].parent AS parent",
        "top",
        "steps.node_id AS path",
        "steps.size AS sizes",
    )


def _aggregate_subtrees(edges: DataFrame, terminals: DataFrame) -> DataFrame:
    """Aggregate subtree totals for each compacted node by pointer doubling.

    After ``k`` iterations each node holds the totals for the top ``2^k`` levels of its subtree, its ``ancestor``
    that many levels up, and the distance to it in code points (``gap``). ``surplus`` is the total length of its
    conversations' suffixes after the node, minus the code points on the edges in its subtree, including its own.
    """
    state = _merge_partial_totals(
        edges.selectExpr(
            "node_id", "parent AS ancestor", "tails[0] AS gap", "-tails[0] AS surplus"
        ),
        edges.filter("parent IS NOT NULL").selectExpr(
            "parent AS node_id", "1L AS n_children"
        ),
        terminals.selectExpr("node_id", "conv_id", "1L AS n_convs", "0L AS n_leaves"),
    )
    state = stage_aggregate(
        state.withColumn("n_leaves", expr("bigint(n_children = 0)"))
    )
    while n_active := (active_nodes := state.filter("ancestor IS NOT NULL")).count():
        ancestor_lookup = active_nodes.selectExpr(
            "node_id AS ancestor", "ancestor AS next_ancestor", "gap AS next_gap"
        )
        joined_nodes = active_nodes.join(
            broadcast_if_small(ancestor_lookup, n_active, HASH_BYTES), "ancestor"
        )
        propagated_totals = active_nodes.selectExpr(
            "ancestor AS node_id",
            "conv_id",
            "n_convs",
            "n_leaves",
            "surplus + n_convs * gap AS surplus",
        )
        pointers = joined_nodes.selectExpr(
            "node_id", "next_ancestor AS ancestor", "gap + next_gap AS gap"
        )
        state = stage_aggregate(
            _merge_partial_totals(
                state.drop("ancestor", "gap"), propagated_totals, pointers
            )
        )
    return state


def _merge_partial_totals(*partial_totals: DataFrame) -> DataFrame:
    sums = [
        expr(f"coalesce(sum({name}), 0) AS {name}")
        for name in ("n_convs", "n_children", "n_leaves", "surplus")
    ]
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), partial_totals
    )
    return combined_df.groupBy("node_id").agg(
        *[F.min(name).alias(name) for name in ("conv_id", "ancestor", "gap")], *sums
    )


def _expand_edges(edges: DataFrame, totals: DataFrame) -> DataFrame:
    """Explode each edge to one row per turn. Nodes along it inherit its child node's conversations and leaves."""
    parents = totals.filter("n_children > 0").selectExpr(
        "node_id AS parent", "conv_id AS parent_conv_id"
    )
    enriched_edges = edges.join(
        broadcast_if_small(parents, parents.count(), HASH_BYTES), "parent", "left"
    )
    enriched_edges = enriched_edges.join(totals.filter("n_convs > 0"), "node_id")
    return enriched_edges.select(
        "*", posexplode("path").alias("step", "prefix")
    ).selectExpr(
        "prefix AS node_id",
        "if(step = 0, parent, get(path, step - 1)) AS parent_id",
        "conv_id",
        "top + step + 1 AS depth",
        "if(step = 0, parent_conv_id, conv_id) AS parent_conv_id",
        "n_convs",
        "if(step = size(path) - 1, n_children, 1) AS n_children",
        "n_leaves",
        "surplus + tails[0] + (n_convs - 1) * tails[step] AS saved_chars",
    )


def _lookup_node_texts(turns: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Look up each node's turn in one of its conversations; joining on digest alone would skew on common turns."""
    join_keys = ["conv_id", "digest"]
    return (
        prefixes.dropDuplicates(["node_id"])
        .join(turns.dropDuplicates(join_keys), join_keys)
        .select("node_id", "role", "text")
    )
