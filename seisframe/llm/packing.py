"""Pack documents into training sequences with best-fit bin packing, keeping related documents separate.

Only documents longer than a sequence are split (Ding et al., 2024). Each piece goes to the fullest
sequence that has room for it and contains no piece from the same source or duplicate cluster. Pieces
are hash-partitioned by id into shards, so that a dominant source or cluster is spread across all
shards, and each shard is packed independently.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from seisframe.llm.near_duplicates import find_duplicate_clusters
from seisframe.llm.summaries import stage_aggregate
from seisframe.llm.texts import (
    to_binary,
    from_binary,
    split_batches,
    concat_ranges,
    sanitized_text,
)
from seisframe.llm.tokenizer import Tokenizer
from seisframe.llm.word_encoder import WordEncoder
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.storage.scratch import stage

# A source or cluster is a hot group once its piece count exceeds this fraction of the bin count.
_HOT_GROUP_FRACTION = 0.4
# Fixed per-row overhead when sizing shards, regardless of text length.
_ROW_BYTES = 512
_MAX_REPEATS = 64
_PART_BYTES = 4 << 20


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacity in tokens, the columns that define conflicts, and shard size in bytes of text.

    Without ``source_column``, pieces from one source may share a sequence. Without ``cluster_column``,
    clusters come from near-duplicate detection: documents connected directly or transitively by a five-word
    shingle similarity of at least 0.8. Set it if the clusters are precomputed, to skip that step.
    """

    capacity: int = 2_048
    source_column: str | None = "source"
    cluster_column: str | None = None
    shard_bytes: int = 8 << 20

    def __post_init__(self) -> None:
        if self.capacity < 1:
            raise ValueError(f"capacity must be positive, not {self.capacity}")


def pack_documents(
    docs: DataFrame, tokenizer: Tokenizer, settings: PackingSettings = PackingSettings()
) -> DataFrame:
    """Tokenize documents and pack them into sequences, returning one row per piece.

    Each row has ``doc_id``, ``source``, ``cluster``, ``piece``, ``n_tokens``, ``token_ids`` and a placement
    (``sequence_id`` and ``offset``). The pieces of a sequence are consecutive rows. Every token is placed
    exactly once, including those of duplicate rows. Null or blank text yields one piece with no tokens or
    placement. A null source or cluster never conflicts. Ties go to the smaller ``doc_id`` and the earlier
    sequence, so the result is independent of input partitioning unless more than 64 rows share an id.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    df = docs.select(
        "doc_id",
        (docs[settings.source_column] if settings.source_column else lit(None))
        .cast("string")
        .alias("source"),
        (
            docs[settings.cluster_column]
            if settings.cluster_column
            else lit(None).cast("long")
        ).alias("cluster"),
        sanitized_text().alias("text"),
    )
    n_bytes = df.agg(F.sum(octet_length("text") + _ROW_BYTES)).first()[0] or 1
    if not settings.cluster_column:
        df = _with_duplicate_clusters(df)
    n_shards = math.ceil(n_bytes / settings.shard_bytes)
    id_type = tokenizer.id_type
    pieces = _tokenize_into_pieces(_with_salt(df), tokenizer, settings)
    added_fields = StructType.fromDDL(
        "token_ids array<int>, sequence_id long, offset int"
    )
    output_schema = StructType([*pieces.drop("salt", "tokens").schema, *added_fields])

    def pack(key: tuple, shard: pa.Table) -> pa.Table:
        return _pack_shard(
            key[0].as_py(), shard.drop_columns("shard"), settings.capacity, id_type
        )

    sharded = pieces.withColumn(
        "shard", pmod(F.hash("doc_id", "piece", "salt"), lit(n_shards))
    ).drop("salt")
    return (
        sharded.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(pack, output_schema)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence: ``token_ids``, plus ``doc_ids`` and ``offsets`` for masks."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "token_ids"))
    ).alias("pieces")
    sequences = (
        pieces.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_pieces)
    )
    return sequences.selectExpr(
        "sequence_id",
        "pieces.doc_id AS doc_ids",
        "pieces.offset AS offsets",
        "flatten(pieces.token_ids) AS token_ids",
    )


def pack_best_fit(
    sizes: Sequence[int], sources: Sequence, clusters: Sequence, capacity: int
) -> list[tuple[int, int]]:
    """Place items in order, each in the fullest conflict-free bin that fits it, and return their bins and offsets."""
    bins = _BinCapacityTree(capacity)
    n_bins = 0
    placements = []
    source_bins = _init_conflict_bitmaps(sources)
    cluster_bins = _init_conflict_bitmaps(clusters)
    for size, source, cluster in zip(sizes, sources, clusters):
        if best_fit := bins.tightest(
            size, allowed=~(source_bins.get(source, 0) | cluster_bins.get(cluster, 0))
        ):
            free_space, bin_id = best_fit
            bins.toggle(free_space, bin_id)
        else:
            free_space = capacity
            bin_id = n_bins
            n_bins = n_bins + 1
        if free_space > size:
            bins.toggle(free_space - size, bin_id)
        for bitmaps, key in ((source_bins, source), (cluster_bins, cluster)):
            if key in bitmaps:
                bitmaps[key] |= 1 << bin_id
        placements.append((bin_id, capacity - free_space))
    return placements


class _BinCapacityTree:
    """A segment tree over free space. Each node has a bitmap of its subtree's bins, so searches skip whole ranges."""

    def __init__(self, capacity: int) -> None:
        self._first_leaf = 1 << capacity.bit_length()
        self._below = [0] * (2 * self._first_leaf)

    def toggle(self, free_space: int, bin_id: int) -> None:
        """Insert a bin with the given free space, or remove it if already present."""
        node = self._first_leaf + free_space
        bit = 1 << bin_id
        while node:
            self._below[node] ^= bit
            node >>= 1

    def tightest(self, size: int, allowed: int) -> tuple[int, int] | None:
        """Return the free space and id of the fullest allowed bin that fits ``size``, if any. Lowest id wins ties."""
        node = self._first_leaf + size
        while not self._below[node] & allowed:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._first_leaf:
            node = 2 * node + (not self._below[2 * node] & allowed)
        candidates = self._below[node] & allowed
        return node - self._first_leaf, (candidates & -candidates).bit_length() - 1


def _init_conflict_bitmaps(values: Sequence) -> dict:
    """Return an empty bin bitmap for each repeated non-null value. Other values cannot conflict."""
    return {
        value: 0 for value, n in Counter(values).items() if n > 1 and value is not None
    }


def _with_salt(df: DataFrame) -> DataFrame:
    """Add a ``salt`` that is unique per row for ids (including null) frequent enough to skew a shard, else 0."""
    hot_ids = stage_aggregate(
        df.groupBy(col("doc_id").alias("id"))
        .count()
        .filter(col("count") > _MAX_REPEATS)
    )
    unsalted = df.withColumn("salt", lit(0).cast("long"))
    if not (n_hot_ids := hot_ids.count()):
        return unsalted
    ids = broadcast_if_small(hot_ids.select("id"), n_hot_ids)
    join_condition = expr("doc_id <=> id")
    salted = stage(
        df.join(ids, join_condition, "semi").withColumn(
            "salt", monotonically_increasing_id()
        )
    )
    return unsalted.join(ids, join_condition, "anti").union(salted)


def _with_duplicate_clusters(df: DataFrame) -> DataFrame:
    """Set ``cluster`` to the smallest key in each row's near-duplicate cluster.

    Ids may be duplicated or null, so the key hashes the text too. The lookup table holds only non-canonical
    rows, so the texts are not shuffled unless it is too large to broadcast.
    """
    keyed = df.withColumn("key", xxhash64("doc_id", "text"))
    clusters = find_duplicate_clusters(
        keyed.selectExpr("key AS doc_id", "text")
    ).withColumnRenamed("doc_id", "key")
    duplicates = stage_aggregate(
        clusters.filter("NOT kept")
        .groupBy("key")
        .agg(F.min("component_id").alias("leader"))
    )
    joined = keyed.join(
        broadcast_if_small(duplicates, duplicates.count()), "key", "left"
    )
    return joined.withColumn("cluster", coalesce("leader", "key")).select(df.columns)


def _tokenize_into_pieces(
    df: DataFrame, tokenizer: Tokenizer, settings: PackingSettings
) -> DataFrame:
    """Tokenize each text and split it into pieces. Ids are stored as binary, which Spark shuffles without decoding."""
    capacity = settings.capacity
    metadata_schema = df.drop("text").schema
    encoder = WordEncoder(tokenizer)
    schema = StructType(
        [
            *metadata_schema,
            *StructType.fromDDL("piece int, n_tokens int, tokens binary"),
        ]
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder.for_task()
        for batch in split_batches(batches, _PART_BYTES):
            ids, offsets = encode(batch["text"])
            n_pieces = np.maximum(1, -(-np.diff(offsets) // capacity))
            row_idx, piece_idx = np.repeat(
                np.arange(len(batch)), n_pieces
            ), concat_ranges(np.zeros_like(n_pieces), n_pieces)
            piece_offsets = np.append(
                offsets[row_idx] + piece_idx * capacity, len(ids)
            ).astype(np.int32)
            metadata_columns = [
                batch[name].take(row_idx) for name in metadata_schema.names
            ]
            piece_columns = [
                piece_idx.astype(np.int32),
                np.diff(piece_offsets),
                to_binary(ids, piece_offsets),
            ]
            yield pa.record_batch([*metadata_columns, *piece_columns], schema.names)

    return df.mapInArrow(tokenize_batches, schema.toNullable())


def _pack_shard(
    shard_id: int, pieces: pa.Table, capacity: int, id_type: np.dtype
) -> pa.Table:
    """Pack one shard: hot groups first, since each of their pieces needs a separate bin, then by decreasing size."""
    sort_keys = [("crowd", "descending"), ("n_tokens", "descending")]
    sort_keys += [
        (name, "ascending") for name in ("doc_id", "piece", "cluster", "source")
    ]
    pieces = (
        pieces.append_column("crowd", pa.array(_hot_group_sizes(pieces, capacity)))
        .sort_by(sort_keys)
        .drop_columns("crowd")
    )

    is_empty = pieces["n_tokens"].to_numpy() == 0
    item_columns = [
        pieces[name].filter(~is_empty).to_pylist()
        for name in ("n_tokens", "source", "cluster")
    ]
    placements = np.zeros((len(pieces), 2), np.int64)
    placements[~is_empty] = np.reshape(pack_best_fit(*item_columns, capacity), (-1, 2))
    pieces = pieces.append_column(
        "sequence_id",
        pa.array((shard_id << 32) + placements[:, 0], pa.int64(), is_empty),
    )
    pieces = pieces.append_column(
        "offset", pa.array(placements[:, 1], pa.int32(), is_empty)
    )
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    ids, piece_offsets = from_binary(pieces["tokens"].combine_chunks(), id_type)
    token_ids = pa.ListArray.from_arrays(
        piece_offsets.astype(np.int32), ids.astype(np.int32)
    )
    return pieces.set_column(
        pieces.column_names.index("tokens"), "token_ids", token_ids
    )


def _hot_group_sizes(pieces: pa.Table, capacity: int) -> np.ndarray:
    """Return each piece's source or cluster size if that group would run out of bins when packed late, else 0."""
    remainders = pieces["n_tokens"].to_numpy() % capacity
    sizes = np.zeros(len(pieces))
    for name in ("source", "cluster"):
        group_idx = pc.index_in(pieces[name], pieces[name].unique()).to_numpy()
        can_conflict = (remainders > 0) & pieces[name].is_valid().to_numpy()
        sizes = np.maximum(sizes, np.bincount(group_idx, can_conflict)[group_idx])
    return np.where(
        sizes > max(1, _HOT_GROUP_FRACTION * remainders.sum() / capacity), sizes, 0
    )
