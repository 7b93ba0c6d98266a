"""Approximate nearest-neighbour search by cosine similarity, using random-projection forests.

One tree, which scales with the table, partitions the space into *regions*. Each vector is assigned to one,
and each query probes the nearest ones. A region's vectors are hash-partitioned by id into shards, and its
queries into blocks, so that many identical vectors do not cause skew. Each task builds a forest over
one shard and searches it for one query block: all trees share a priority queue that yields the nearest
leaves first, and the rows in those leaves are ranked exactly. Task results are merged into a global top k.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number
from pyspark.sql.pandas.types import from_arrow_schema

from seisframe.llm.projection_forest import ProjectionForest
from seisframe.llm.vector_regions import (
    MATCH_SCHEMA,
    SearchSettings,
    cogroup_by_region,
    assign_regions,
    scaled_vectors,
)

_QUERY_BATCH_SIZE = 32
# Well above the floating-point error from summing the same cosine in a different order.
_ROUNDING_TOLERANCE = 1e-9


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return each query's ``k`` nearest vectors as ``query_id``, ``rank``, ``vec_id`` and cosine ``score``.

    Both DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. A query never matches its
    own id or a vector of a different dimension, and gets fewer than ``k`` rows only if its regions are exhausted.
    Ties go to the smaller id. Rows with a null id are skipped, as are vectors that are null, zero or contain a
    null or non-finite value. Duplicate ids count once, with their best score. Empty input returns no rows.
    """
    if k < 1:
        raise ValueError(f"k must be positive, not {k}")
    assigned_vectors, probes = assign_regions(vectors, queries, k, settings)
    matches = cogroup_by_region(
        assigned_vectors, settings.shard_rows, probes, settings.block_queries
    ).applyInArrow(
        lambda shard, query_block: _search_shard(shard, query_block, k, settings),
        from_arrow_schema(MATCH_SCHEMA),
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    best_scores = (
        matches.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked = best_scores.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    )
    return ranked.where(col("rank") <= k)


def _search_shard(
    shard: pa.Table, query_block: pa.Table, k: int, settings: SearchSettings
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids, (vectors, norms) = shard["vec_id"].to_numpy(), scaled_vectors(shard)
    # Deduplicate identical vectors into one point, so that a query retrieves all of them or none.
    points, row_to_point = np.unique(
        vectors / norms[:, None], axis=0, return_inverse=True
    )
    # An id may have several points. This many points guarantee k distinct ids besides the query's own.
    min_candidates = (
        k
        + 1
        + len(np.unique(np.column_stack([ids, row_to_point]), axis=0))
        - len(np.unique(ids))
    )

    matches, (queries, query_norms) = [], scaled_vectors(query_block)
    masks = _select_candidates(
        points, queries / query_norms[:, None], k, min_candidates, settings
    )
    for query_id, query, norm, is_candidate in zip(
        query_block["vec_id"].to_numpy(), queries, query_norms, masks
    ):
        rows = np.flatnonzero(is_candidate[row_to_point] & (ids != query_id))
        # Unlike a matrix product, this sums every row in the same order, so identical vectors tie exactly.
        scores = np.einsum("ij,j->i", vectors[rows], query) / (norms[rows] * norm)
        top_k: dict[int, float] = {}
        while (
            len(top_k) < k
            and len(rows)
            and scores[best_idx := scores.argmax()] > -np.inf
        ):
            top_k.setdefault(ids[rows[best_idx]], scores[best_idx])
            scores[best_idx] = -np.inf
        matches += [(query_id, vec_id, score) for vec_id, score in top_k.items()]
    return pa.Table.from_struct_array(pa.array(matches, pa.struct(MATCH_SCHEMA)))


def _select_candidates(
    points: np.ndarray,
    unit_queries: np.ndarray,
    k: int,
    min_candidates: int,
    settings: SearchSettings,
) -> Iterator[np.ndarray]:
    """Yield a mask per query of the ``min_candidates`` nearest points in its probed leaves, including ties."""
    tuning_params = {
        "k": k,
        "recall": settings.target_recall,
        "n_probes": settings.n_probes,
        "seed": settings.seed,
    }
    forest = ProjectionForest(
        points, n_trees=settings.n_trees, leaf_size=settings.leaf_size, **tuning_params
    )
    for start in range(0, len(unit_queries), _QUERY_BATCH_SIZE):
        batch = unit_queries[start : start + _QUERY_BATCH_SIZE]
        masks = np.zeros((len(batch), len(points)), bool)
        for mask, leaves in zip(masks, map(forest.leaves_near, batch)):
            while np.count_nonzero(mask) < min_candidates and (
                next_leaves := list(islice(leaves, forest.reach))
            ):
                mask[np.concatenate(next_leaves)] = True
        candidates = np.flatnonzero(masks.any(axis=0))
        scores = np.where(masks[:, candidates], batch @ points[candidates].T, -np.inf)
        n_excess = max(0, len(candidates) - min_candidates)
        masks[:, candidates] &= (
            scores
            >= np.partition(scores, n_excess, axis=1)[:, [n_excess]]
            - _ROUNDING_TOLERANCE
        )
        yield from masks
