"""Partition a vector table into *regions* of about one shard each, and route each query to the regions to search.

The regions are the leaves of one random-projection tree, which is built in *tiers*. The top tier is fitted on a
sample of the table. If that is too coarse, tasks fit the next tier below each region on a sample of that region,
and so on. The number of regions therefore scales with the table, and no machine holds the entire tree.

After each tier a query keeps only its nearest regions. That number is tuned by running a few probe queries against
every vector and measuring how many regions they need to reach the target recall.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    ceil,
    col,
    collect_set,
    count,
    desc,
    flatten,
    greatest,
    inline,
    lit,
    percentile,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.group_ops import PandasCogroupedOps
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructType

from seisframe.llm.projection_forest import ProjectionForest
from seisframe.llm.summaries import stage_aggregate
from seisframe.llm.texts import lengths_to_offsets
from seisframe.operators.arrays import as_matrix
from seisframe.operators.partitioning import broadcast_if_small
from seisframe.storage.scratch import stage

MATCH_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)

_VECTOR_COLUMNS = ["vec_id", "embedding", "width"]
_REGION_KEY = ["width", "region"]
# A row's candidate regions, nearest first. Cost is the sum of squared distances to the split boundaries on the path.
_CANDIDATE_REGIONS_TYPE = pa.list_(
    pa.struct([("cost", pa.float64()), ("region", pa.int64())])
)
_MIN_SAMPLED_PER_REGION = 16

# Routes rows one tier down, to the given number of subregions per candidate region in ``places``.
TierRouter = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class SearchSettings:
    """Settings for forest construction, search breadth and task size.

    The table, and each region that is split further, is fitted on at most ``sample_rows`` of its vectors; the forests
    index every row. The numbers of regions and leaves to search are tuned against brute force on ``n_probes``
    probe queries, so that each of the two steps achieves ``target_recall``.
    """

    n_trees: int = 16
    leaf_size: int = 64
    target_recall: float = 0.98
    n_probes: int = 64
    sample_rows: int = 32_768
    shard_rows: int = 16_384
    block_queries: int = 32_768
    seed: int = 42


def assign_regions(
    vectors: DataFrame, queries: DataFrame, k: int, settings: SearchSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the valid vectors with their ``region``, and the valid queries with one row per region to search."""
    routed_vectors = _init_root_region(vectors)
    routed_queries = _init_root_region(queries)
    n_vectors = max(1, routed_vectors.count())
    min_samples = max(_MIN_SAMPLED_PER_REGION, 2 * k + 2)
    fan_out = max(2, settings.sample_rows // min_samples)
    n_tiers = max(1, math.ceil(math.log(n_vectors / settings.shard_rows, fan_out)))

    probes = routed_queries.dropDuplicates(["vec_id"]).orderBy(
        xxhash64(lit(settings.seed), "vec_id")
    )
    probes = stage(probes.limit(settings.n_probes))
    ground_truth = stage_aggregate(
        _exact_neighbours(routed_vectors, probes.toArrow(), k)
    )
    for depth in range(n_tiers):
        if depth:
            route_tier = _fit_lower_tier(routed_vectors, min_samples, depth, settings)
        else:
            route_tier = _fit_top_tier(routed_vectors, n_vectors, min_samples, settings)
        routed_vectors = stage(route_tier(routed_vectors, 1))
        probes = stage_aggregate(
            _merge_candidate_regions(route_tier(probes, settings.sample_rows))
        )
        max_regions = _estimate_n_probes(
            routed_vectors,
            probes,
            ground_truth,
            settings.target_recall ** (1 / n_tiers),
        )
        routed_queries = route_tier(routed_queries, max_regions)
        routed_queries = stage(
            _keep_nearest_regions(_merge_candidate_regions(routed_queries), max_regions)
            if depth
            else routed_queries
        )
        probes = _keep_nearest_regions(probes, max_regions)
    return _explode_regions(routed_vectors).drop("cost"), _explode_regions(
        routed_queries
    ).drop("cost")


def cogroup_by_region(
    left: DataFrame, left_bucket_size: int, right: DataFrame, right_bucket_size: int
) -> PandasCogroupedOps:
    """Hash each side by ``vec_id`` into buckets of about the given size, and cogroup all bucket pairs per region."""

    def count_buckets(df: DataFrame, bucket_size: int, bucket_col: str) -> DataFrame:
        return df.groupBy(_REGION_KEY).agg(
            ceil(count("*") / bucket_size).alias(f"n_{bucket_col}")
        )

    bucket_counts = stage_aggregate(
        count_buckets(left, left_bucket_size, "shard").join(
            count_buckets(right, right_bucket_size, "block"), _REGION_KEY
        )
    )
    n_regions, n_tasks = bucket_counts.selectExpr(
        "count(*)", "coalesce(sum(n_shard * n_block), 1)"
    ).first()

    def group_by_bucket_pair(
        df: DataFrame, bucket_col: str, other_bucket_col: str
    ) -> GroupedData:
        replicated = df.join(
            broadcast_if_small(bucket_counts, n_regions), _REGION_KEY
        ).selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), n_{bucket_col}) AS {bucket_col}",
            f"explode(sequence(0, n_{other_bucket_col} - 1)) AS {other_bucket_col}",
        )
        return replicated.repartition(
            2 * n_tasks, *_REGION_KEY, "shard", "block"
        ).groupBy(*_REGION_KEY, "shard", "block")

    return group_by_bucket_pair(left, "shard", "block").cogroup(
        group_by_bucket_pair(right, "block", "shard")
    )


def scaled_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return vectors and norms, scaled by powers of two to avoid overflow while preserving cosines exactly."""
    vectors = as_matrix(table["embedding"].combine_chunks()).astype(np.float64)
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors, np.linalg.norm(vectors, axis=1)


def _init_root_region(df: DataFrame) -> DataFrame:
    """Keep rows with an id and a finite, non-zero embedding without nulls, and assign them to the root region.

    Spark sorts NaN above infinity, so one comparison excludes both.
    """
    max_abs = greatest(F.abs(array_max("embedding")), F.abs(array_min("embedding")))
    has_no_nulls = size(array_compact("embedding")) == size("embedding")
    valid_vectors = df.where(has_no_nulls & (max_abs > 0) & (max_abs < math.inf))
    root_expr = "array(named_struct('cost', 0D, 'region', 0L)) AS places"
    return valid_vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding", "size(embedding) AS width", root_expr
    ).dropna()


def _fit_top_tier(
    routed_vectors: DataFrame,
    n_vectors: int,
    min_samples: int,
    settings: SearchSettings,
) -> TierRouter:
    """Fit one tree per vector width in a sample. The trees are sent to every task, so routing needs no shuffle."""
    sample_key = pmod(xxhash64("vec_id", lit(settings.seed)), lit(n_vectors))
    sample = (
        routed_vectors.where(sample_key < settings.sample_rows)
        .orderBy(sample_key, "vec_id")
        .limit(settings.sample_rows)
        .toArrow()
    )
    leaf_size = max(
        min_samples, math.ceil(len(sample) * settings.shard_rows / n_vectors)
    )
    trees = {
        width: _fit_tree(group, leaf_size, settings)
        for width, group in _group_by_width(sample)
    }

    def route_tier(df: DataFrame, max_regions: int) -> DataFrame:
        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for width, group in (
                item for batch in batches for item in _group_by_width(pa.table(batch))
            ):
                yield from _route_to_subregions(
                    group, trees.get(width), max_regions, settings
                ).to_batches()

        return _explode_regions(df).mapInArrow(route_batches, _routed_schema(df))

    return route_tier


def _fit_lower_tier(
    routed_vectors: DataFrame, min_samples: int, depth: int, settings: SearchSettings
) -> TierRouter:
    """Fit and stage one tree per region. Each sample keeps one vector per slot, so duplicates cannot inflate it."""
    region_vectors = _explode_regions(routed_vectors)
    region_sizes = stage_aggregate(
        region_vectors.groupBy(_REGION_KEY).agg(count("*").alias("n"))
    )
    sample_key = pmod(xxhash64("embedding", lit(settings.seed + depth)), col("n"))
    keyed_vectors = region_vectors.join(
        broadcast_if_small(region_sizes, region_sizes.count()), _REGION_KEY
    ).withColumn("draw", sample_key)
    # Oversample by a factor of four so that few slots stay empty.
    slots = keyed_vectors.where(col("draw") < 4 * settings.sample_rows).groupBy(
        *_REGION_KEY, "n", (col("draw") % settings.sample_rows).alias("slot")
    )
    sample = slots.agg(
        F.min(struct("draw", "vec_id", "embedding"))["embedding"].alias("embedding")
    )

    def fit_region_tree(region_sample: pa.Table) -> pa.Table:
        leaf_size = max(
            min_samples,
            math.ceil(
                len(region_sample) * settings.shard_rows / region_sample["n"][0].as_py()
            ),
        )
        return region_sample.select(_REGION_KEY)[:1].append_column(
            "tree", [[_fit_tree(region_sample, leaf_size, settings).to_bytes()]]
        )

    trees = stage(
        sample.groupBy(_REGION_KEY).applyInArrow(
            fit_region_tree, "width int, region long, tree binary"
        )
    )

    def route_tier(df: DataFrame, max_regions: int) -> DataFrame:
        def route_shard(shard: pa.Table, tree_table: pa.Table) -> pa.Table:
            tree = (
                ProjectionForest.from_bytes(tree_table["tree"][0].as_py())
                if len(shard)
                else None
            )
            return _route_to_subregions(shard, tree, max_regions, settings)

        cogrouped = cogroup_by_region(
            _explode_regions(df),
            settings.shard_rows,
            trees.withColumn("vec_id", lit(0)),
            1,
        )
        return cogrouped.applyInArrow(route_shard, _routed_schema(df))

    return route_tier


def _fit_tree(
    sample: pa.Table, leaf_size: int, settings: SearchSettings
) -> ProjectionForest:
    return ProjectionForest(
        np.unique(_unit_vectors(sample), axis=0),
        n_trees=1,
        leaf_size=leaf_size,
        seed=settings.seed,
    )


def _route_to_subregions(
    table: pa.Table,
    tree: ProjectionForest | None,
    max_regions: int,
    settings: SearchSettings,
) -> pa.Table:
    """Replace each row's region with its nearest subregions. A region without a tree has a single subregion."""
    counts, costs, leaves = np.ones(len(table), np.int64), 0.0, 0
    if tree and max_regions == 1:
        leaves = tree.home_leaves(_unit_vectors(table))
    elif tree:
        candidates = (
            islice(tree.leaves_by_cost(vector), max_regions)
            for vector in _unit_vectors(table)
        )
        nearest = [
            np.array([(cost, leaf[0]) for cost, leaf in row_candidates])
            for row_candidates in candidates
        ]
        counts, (costs, leaves) = list(map(len, nearest)), np.concatenate(nearest).T
    parent_costs, parent_regions = (
        np.repeat(table[name].to_numpy(), counts) for name in ("cost", "region")
    )
    regions = parent_regions * (settings.sample_rows | 1) + np.asarray(leaves, np.int64)
    subregions = pa.StructArray.from_arrays(
        [parent_costs + costs, regions], fields=list(_CANDIDATE_REGIONS_TYPE.value_type)
    )
    return table.select(_VECTOR_COLUMNS).append_column(
        "places",
        pa.ListArray.from_arrays(
            lengths_to_offsets(counts), subregions, _CANDIDATE_REGIONS_TYPE
        ),
    )


def _exact_neighbours(vectors: DataFrame, probes: pa.Table, k: int) -> DataFrame:
    """Find the ``k`` nearest neighbours of each probe query by brute force in one pass."""
    probes_by_width = {
        width: (group["vec_id"].to_numpy(), _unit_vectors(group))
        for width, group in _group_by_width(probes)
    }

    def find_top_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for width, group in (
            item for batch in batches for item in _group_by_width(pa.table(batch))
        ):
            if width in probes_by_width:
                (query_ids, query_vectors), ids = (
                    probes_by_width[width],
                    group["vec_id"].to_numpy(),
                )
                scores = query_vectors @ _unit_vectors(group).T
                top_indices = np.argpartition(-scores, min(k, len(ids) - 1), axis=1)[
                    :, : k + 1
                ]
                query_indices = np.repeat(
                    np.arange(len(query_ids)), top_indices.shape[1]
                )
                yield pa.record_batch(
                    [
                        query_ids[query_indices],
                        ids[top_indices.ravel()],
                        scores[query_indices, top_indices.ravel()],
                    ],
                    MATCH_SCHEMA,
                )

    matches = (
        vectors.select(_VECTOR_COLUMNS)
        .mapInArrow(find_top_matches, from_arrow_schema(MATCH_SCHEMA))
        .where("query_id != vec_id")
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        matches.withColumn("rank", rank)
        .where(col("rank") <= k)
        .select("query_id", "vec_id")
    )


def _estimate_n_probes(
    routed_vectors: DataFrame, probes: DataFrame, ground_truth: DataFrame, recall: float
) -> int:
    """Estimate how many regions to search to achieve ``recall``, counting only neighbours in a candidate region."""
    neighbour_regions = _explode_regions(routed_vectors).join(
        broadcast_if_small(ground_truth, ground_truth.count()), "vec_id"
    )
    neighbour_regions = neighbour_regions.select(
        "query_id", "vec_id", *_REGION_KEY
    ).distinct()
    region_ranks = probes.selectExpr(
        "vec_id AS query_id", "width", "posexplode(places.region) AS (turn, region)"
    )
    min_ranks = (
        region_ranks.join(neighbour_regions, ["query_id", *_REGION_KEY])
        .groupBy("query_id", "vec_id")
        .agg(F.min("turn").alias("turn"))
    )
    return 1 + math.ceil(min_ranks.agg(percentile("turn", recall)).first()[0] or 0)


def _merge_candidate_regions(df: DataFrame) -> DataFrame:
    """Merge each query's candidate regions from all parent regions into one row, nearest first."""
    return df.groupBy(_VECTOR_COLUMNS).agg(
        sort_array(flatten(collect_set("places"))).alias("places")
    )


def _keep_nearest_regions(df: DataFrame, max_regions: int) -> DataFrame:
    return df.withColumn("places", F.slice("places", 1, max_regions))


def _explode_regions(df: DataFrame) -> DataFrame:
    return df.select(*_VECTOR_COLUMNS, inline("places"))


def _routed_schema(df: DataFrame) -> StructType:
    return StructType([*df.select(_VECTOR_COLUMNS).schema]).add(
        "places", from_arrow_type(_CANDIDATE_REGIONS_TYPE)
    )


def _group_by_width(table: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    for width in table["width"].unique().to_pylist():
        yield width, table.filter(pc.equal(table["width"], width))


def _unit_vectors(table: pa.Table) -> np.ndarray:
    vectors, norms = scaled_vectors(table)
    return vectors / norms[:, None]
