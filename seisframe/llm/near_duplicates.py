"""Cluster near duplicates with an inverted-index join on MinHash signature coordinates.

1. Documents with identical shingle sets are deduplicated.
2. Each is indexed under every (coordinate, value) pair of its signature. Two documents are a
   candidate pair if they collide in ``match_threshold`` posting lists. They then still collide after any
   ``match_threshold - 1`` lists are removed, so each document skips that many of its longest lists and
   only the rest are joined (prefix filtering). Boilerplate and common phrases fall in the skipped lists.
   A prefilter runs on the first sixth of the coordinates: a document with collisions in almost none of
   these lists has no near duplicate and is not indexed under the remaining coordinates.
3. Candidates are verified on their full shingle sets, and verified pairs form connected components.
   Pages built from one template are all mutual candidates without being near duplicates. Such large
   groups are first split by their members' rarest shingles, which preserves every matching pair.

Shingles are compared by 64-bit hashes and whole sets by 128-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    row_number,
)

from seisframe.llm.components import merge_roots
from seisframe.llm.linking import cluster_within_groups
from seisframe.llm.summaries import stage_aggregate, join_with_aggregate
from seisframe.llm.texts import (
    Texts,
    to_binary,
    segmented_unique,
    from_binary,
    map_texts,
    splitmix64,
    segmented_reduce,
    hash_shingles,
)
from seisframe.operators.arrays import as_lists, as_matrix
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.storage.scratch import briefly_staged, stage

# A block holds fewer documents than ``block_documents`` if they have more shingles than this.
_TYPICAL_SHINGLE_COUNT = 1_000
_PARITY_WORDS = 32


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and tuning parameters for near-duplicate detection.

    Two documents match if the Jaccard similarity of their sets of ``shingle_words``-word
    shingles is at least ``similarity``. A pair exactly at that threshold is missed with probability
    below ``miss_probability``, and more similar pairs far less often. ``block_documents`` sets the size
    of the blocks that tasks process and does not affect the result.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    coordinates: int = 96
    miss_probability: float = 1e-6
    block_documents: int = 1_000

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.similarity <= 1:
            raise ValueError(
                "shingle_words must be positive, and similarity must lie above 0 and up to 1"
            )
        if self.match_threshold < 1:
            raise ValueError(
                f"{self.coordinates} coordinates are too few for a similarity of {self.similarity}"
            )

    @property
    def match_threshold(self) -> int:
        """The highest collision threshold within ``miss_probability``. Collisions are binomial with p = similarity."""
        return sum(
            cdf <= self.miss_probability
            for cdf in accumulate(self._chances(self.coordinates))
        )

    @property
    def first_coordinates(self) -> int:
        """The number of coordinates that the prefilter indexes for every document."""
        return self.coordinates // 6

    @property
    def first_threshold(self) -> int:
        """The highest prefilter collision threshold within the false-negative budget left by ``match_threshold``."""
        remaining_budget = self.miss_probability - sum(
            self._chances(self.coordinates)[: self.match_threshold]
        )
        return sum(
            cdf <= remaining_budget
            for cdf in accumulate(self._chances(self.first_coordinates))
        )

    def _chances(self, n: int) -> list[float]:
        """Return the probabilities of 0 to ``n - 1`` collisions in ``n`` lists at the similarity threshold."""
        return [
            math.comb(n, k) * self.similarity**k * (1 - self.similarity) ** (n - k)
            for k in range(n)
        ]


def find_duplicate_clusters(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Return each row's ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in its cluster) and ``kept`` flag.

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle counts as
    one shingle; null or blank text has none and forms a singleton cluster. Every row is clustered by its
    own text, even if its ``doc_id`` is duplicated or null. Null ids sort last.
    Texts are never truncated, other columns are ignored, and empty input returns no rows.
    """
    docs = docs.select("doc_id", "text")
    sketches = map_texts(
        docs,
        partial(_compute_sketches, settings),
        "size long, fingerprint binary, signature array<long>, digest binary",
    )
    with briefly_staged(
        sketches.withColumn("id", monotonically_increasing_id()), docs.sparkSession
    ) as sketches:
        rows = stage(_mark_exact_duplicates(sketches.drop("signature", "digest")))
        duplicates = rows.filter("id != original").select("id")
        deduplicated = sketches.filter("size > 0").join(
            broadcast_if_small(duplicates, duplicates.count()), "id", "anti"
        )
        if settings.first_threshold:
            candidate_ids = _find_candidate_ids(deduplicated, settings)
            deduplicated = sketches.join(
                broadcast_if_small(candidate_ids, candidate_ids.count()), "id", "semi"
            )
        clusters = _candidate_clusters(deduplicated, settings)

    components = _verify_clusters(docs, rows, clusters, settings).withColumnRenamed(
        "id", "original"
    )
    rows = rows.join(components, "original", "left").withColumn(
        "component", coalesce("component", "original")
    )
    canonical_ids = rows.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return join_with_aggregate(rows, canonical_ids, "component").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "component_id",
        "doc_id <=> component_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each cluster, preserving all its columns.

    Rows sharing a ``doc_id`` (including null) are kept, deduplicated by text, if any of them represents its cluster.
    Blank texts are all kept, texts are never truncated, columns may have any names, and empty input returns no rows.
    """
    ids = (
        find_duplicate_clusters(docs, settings)
        .groupBy("doc_id")
        .agg(F.max("kept").alias("kept"), count("*").alias("n"))
    )
    dropped_or_repeated_ids = stage(ids.filter("NOT kept OR n > 1"))
    unique_docs = _join_on_doc_id(docs, dropped_or_repeated_ids, "anti")
    repeated_ids = dropped_or_repeated_ids.filter("kept")
    if repeated_ids.isEmpty():
        return unique_docs
    return unique_docs.union(
        _join_on_doc_id(docs, repeated_ids, "semi").dropDuplicates(["doc_id", "text"])
    )


def estimate_duplicate_clusters(
    sample: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Assign a ``component_id`` to each distinct ``doc_id`` in a bounded sample, using only MinHash signatures.

    All signatures go to one task, where each is compared with the first entry of each of its posting lists. This
    takes a single job, but may misclassify pairs near the similarity threshold.
    """

    def cluster_signatures(table: pa.Table) -> pa.Table:
        table = table.sort_by("doc_id")
        signatures = as_matrix(table["signature"].combine_chunks())
        roots = np.arange(len(table))
        for coordinate in signatures.T:
            _, first_rows, buckets = np.unique(
                coordinate, return_index=True, return_inverse=True
            )
            unmerged = np.flatnonzero(roots != roots[first_rows[buckets]])
            matched = unmerged[
                (
                    signatures[unmerged] == signatures[first_rows[buckets[unmerged]]]
                ).mean(axis=1)
                >= settings.similarity
            ]
            roots = merge_roots(roots, matched, first_rows[buckets[matched]])
        return pa.table(
            {"doc_id": table["doc_id"], "component_id": table["doc_id"].take(roots)}
        )

    sample = sample.selectExpr("bigint(doc_id) AS doc_id", "text")
    signatures = map_texts(
        sample, partial(_compute_sketches, settings), "signature array<long>"
    )
    return signatures.groupBy().applyInArrow(
        cluster_signatures, "doc_id long, component_id long"
    )


def _join_on_doc_id(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    ids = broadcast_if_small(ids.select("doc_id"), ids.count())
    return docs.join(ids, docs["doc_id"].eqNullSafe(ids["doc_id"]), how)


def _mark_exact_duplicates(rows: DataFrame) -> DataFrame:
    """Set ``original`` to the smallest ``id`` with the same non-empty shingle set, or else the row's own ``id``."""
    canonical_ids = (
        rows.filter("size > 0")
        .groupBy("fingerprint")
        .agg(F.min("id").alias("original"))
    )
    return join_with_aggregate(rows, canonical_ids, "fingerprint", "left").withColumn(
        "original", coalesce("original", "id")
    )


def _build_shared_postings(sketches: DataFrame, n_coordinates: int) -> DataFrame:
    """Index each ``id`` by its first ``n_coordinates``, keeping posting lists (``group``) with ``count`` above one."""
    values = sketches.select("id", posexplode("signature").alias("coordinate", "value"))
    postings = values.filter(f"coordinate < {n_coordinates}").selectExpr(
        "id", "xxhash64(coordinate, value) AS group"
    )
    return postings.join(
        stage(postings.groupBy("group").count().filter("count > 1")), "group"
    )


def _find_candidate_ids(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the ids with enough prefilter collisions to potentially have a near duplicate."""
    n_shared = (
        _build_shared_postings(sketches, settings.first_coordinates)
        .groupBy("id")
        .agg(count("*").alias("n"))
    )
    return stage_aggregate(
        n_shared.filter(col("n") >= settings.first_threshold).select("id")
    )


def _candidate_clusters(sketches: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Return the connected components of the pairs that reach the match threshold."""
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("count"), "group")
    )
    prefixes = (
        _build_shared_postings(sketches, settings.coordinates)
        .withColumn("position", frequency_rank)
        .filter(col("position") >= settings.match_threshold)
        .select("group", "id", lit(1).alias("weight"))
    )
    return cluster_within_groups(
        stage(prefixes),
        sketches.select("id", "size", "digest"),
        partial(_make_collision_predicate, settings.match_threshold),
        settings.similarity,
        block_weight=4 * settings.block_documents,
    )


def _verify_clusters(
    docs: DataFrame, rows: DataFrame, clusters: DataFrame, settings: MinHashSettings
) -> DataFrame:
    """Cluster candidates by exact Jaccard similarity. Recomputing their shingles is cheaper than storing every set."""
    members = clusters.union(clusters.select("component", "component").distinct()).toDF(
        "id", "group"
    )
    members = stage(
        members.join(rows, "id").withColumn(
            "weight", greatest("size", lit(_TYPICAL_SHINGLE_COUNT))
        )
    )
    shingle_sets = map_texts(
        _join_on_doc_id(docs, members, "semi"),
        partial(_compute_sketches, settings),
        "size long, fingerprint binary, digest binary, shingles binary",
        keep=(),
    )
    records = shingle_sets.dropDuplicates(["fingerprint"]).join(
        members.select("fingerprint", "id"), "fingerprint"
    )
    similarity = Fraction(settings.similarity).limit_denominator(10**6)
    with briefly_staged(records.drop("fingerprint"), docs.sparkSession) as records:
        return cluster_within_groups(
            members.select("group", "id", "weight"),
            records,
            partial(_make_jaccard_predicate, settings.match_threshold, similarity),
            settings.similarity,
            block_weight=_TYPICAL_SHINGLE_COUNT * settings.block_documents,
            regroup=partial(_group_by_rarest_shingles, records, similarity),
        )


def _group_by_rarest_shingles(
    records: DataFrame, similarity: Fraction, members: DataFrame
) -> DataFrame:
    """Assign each member to one group per rare shingle that it shares with another member (prefix filtering).

    Matching sets overlap in at least a ``similarity`` fraction of either set (Chaudhuri et al., 2006), so their
    rarest shared shingle has a rank of at least ``similarity * size`` in descending order of frequency.
    """

    @arrow_udf("array<long>")
    def decode_shingles(shingle_sets: pa.Array) -> pa.Array:
        values, offsets = from_binary(shingle_sets, np.int64)
        return pa.ListArray.from_arrays(offsets.astype(np.int32), values)

    shingle_col = explode(decode_shingles("shingles")).alias("group")
    postings = members.join(records, "id").select("id", "weight", "size", shingle_col)
    shared_shingles = stage(postings.groupBy("group").count().filter("count > 1"))
    frequency_rank = (
        row_number()
        .over(Window.partitionBy("id").orderBy(desc("count"), "group"))
        .cast("long")
    )
    return (
        postings.join(shared_shingles, "group")
        .withColumn("position", frequency_rank)
        .filter(
            col("position") * similarity.denominator
            >= col("size") * similarity.numerator
        )
        .select("group", "id", "weight")
    )


def _compute_sketches(settings: MinHashSettings, texts: pa.Array) -> dict:
    """Compute each text's sorted shingles, set fingerprint, MinHash signature and digest (one byte per coordinate)."""
    words = Texts.of(texts).ascii_lower().spaced_words()
    values, offsets = segmented_unique(
        *hash_shingles(words.hashes(), words.offsets, settings.shingle_words)
    )
    permutations = splitmix64(
        np.arange(1, settings.coordinates + 1, dtype=np.uint64)
    ) | np.uint64(1)
    signature = np.column_stack(
        [
            segmented_reduce(np.minimum, values * factor, offsets)
            for factor in permutations
        ]
    )
    fingerprint = np.column_stack(
        [
            segmented_reduce(np.add, terms, offsets)
            for terms in (values, splitmix64(values))
        ]
    )
    row_offsets = np.arange(len(texts) + 1)
    return {
        "size": np.diff(offsets),
        "shingles": to_binary(values, offsets),
        "fingerprint": to_binary(fingerprint.ravel(), 2 * row_offsets),
        "signature": as_lists(signature.view(np.int64)),
        "digest": to_binary(
            splitmix64(signature).astype(np.uint8).ravel(),
            settings.coordinates * row_offsets,
        ),
    }


def _make_collision_predicate(threshold: int, records: pa.RecordBatch) -> Callable:
    """Build a collision-count predicate over all lists, including skipped ones. False matches only add candidates."""
    digests = from_binary(records["digest"])[0].reshape(len(records), -1)
    return (
        lambda left, right: np.count_nonzero(digests[left] == digests[right], axis=1)
        >= threshold
    )


def _make_jaccard_predicate(
    threshold: int, similarity: Fraction, records: pa.RecordBatch
) -> Callable:
    has_enough_collisions = _make_collision_predicate(threshold, records)
    values, offsets = from_binary(records["shingles"], np.uint64)
    shingle_sets = np.split(values, offsets[1:-1])
    sizes = np.diff(offsets)

    # Each shingle flips one bit, so the bitmaps' Hamming distance is a lower bound on the symmetric difference size.
    parity = np.zeros((len(sizes), _PARITY_WORDS), np.uint64)
    word_idx = np.repeat(np.arange(len(sizes)) * _PARITY_WORDS, sizes) + (
        values // 64 % _PARITY_WORDS
    ).astype(np.int64)
    np.bitwise_xor.at(parity.ravel(), word_idx, np.uint64(1) << (values % 64))

    def meets_similarity(total_size: np.ndarray, n_different: np.ndarray) -> np.ndarray:
        return similarity.denominator * (
            total_size - n_different
        ) >= similarity.numerator * (total_size + n_different)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        total_size = sizes[left] + sizes[right]
        n_different = np.bitwise_count(parity[left] ^ parity[right]).sum(
            axis=1, dtype=np.int64
        )
        is_candidate = has_enough_collisions(left, right) & meets_similarity(
            total_size, n_different
        )
        for pair in np.flatnonzero(is_candidate):
            n_different[pair] = len(
                np.setxor1d(
                    shingle_sets[left[pair]],
                    shingle_sets[right[pair]],
                    assume_unique=True,
                )
            )
        return is_candidate & meets_similarity(total_size, n_different)

    return is_similar
