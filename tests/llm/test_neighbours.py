"""Test projection forest nearest-neighbour search against brute force."""

import math

import numpy as np
import pytest

from seisframe.llm.neighbours import nearest_neighbours
from seisframe.llm.projection_forest import ProjectionForest
from seisframe.llm.vector_regions import SearchSettings, assign_regions
from seisframe.session import create_local_df
from tests.helpers import collect_sorted

SCHEMA = "vec_id long, embedding array<float>"


def clustered(random, n_rows):
    return random.normal(size=(60, 32))[
        random.integers(60, size=n_rows)
    ] + random.normal(0, 0.2, (n_rows, 32))


@pytest.mark.parametrize(
    "draw", [clustered, lambda random, n_rows: random.normal(size=(n_rows, 32))]
)
@pytest.mark.parametrize(
    "settings",
    [
        SearchSettings(shard_rows=4_000),
        SearchSettings(sample_rows=2_000, shard_rows=300, block_queries=100),
    ],
)
def test_search_meets_recall_target_with_exact_scores(spark, draw, settings):
    points = (
        draw(np.random.default_rng(10), 9_000).astype(np.float32).astype(np.float64)
    )
    vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
    neighbours = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5, settings
    ).collect()

    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = {
        query_id: np.argsort(-(normalized @ normalized[query_id]))[1:6]
        for query_id in range(0, len(points), 50)
    }
    assert len(neighbours) == 5 * len(expected)
    assert np.mean([row.vec_id in expected[row.query_id] for row in neighbours]) >= 0.95
    assert all(
        row.score
        == pytest.approx(normalized[row.query_id] @ normalized[row.vec_id], abs=1e-12)
        for row in neighbours
    )


def test_search_probes_few_leaves_for_clustered_vectors():
    points = clustered(np.random.default_rng(11), 8_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    forest = ProjectionForest(
        points, n_trees=8, leaf_size=32, k=5, recall=0.98, n_probes=40, seed=11
    )
    assert np.bincount(
        np.concatenate(list(forest.leaves_near(points[0])))
    ).tolist() == [8] * len(points)
    assert 32 * forest.reach < 0.15 * len(points)


def test_vector_is_assigned_to_its_first_probed_leaf():
    points = clustered(np.random.default_rng(13), 2_000)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    tree = ProjectionForest(
        points[:1_000], n_trees=1, leaf_size=16, k=5, recall=0.98, n_probes=10, seed=13
    )
    assert tree.home_leaves(points).tolist() == [
        next(tree.leaves_near(point))[0] for point in points
    ]
    assert tree.home_leaves(points[:0]).tolist() == []


def test_search_probes_few_regions_for_clustered_vectors(spark):
    vectors_df = create_local_df(
        spark, enumerate(clustered(np.random.default_rng(11), 8_000).tolist()), SCHEMA
    )
    settings = SearchSettings(sample_rows=4_000, shard_rows=150)
    assignments_df, probes_df = assign_regions(
        vectors_df, vectors_df.filter("vec_id < 100"), 5, settings
    )
    assert (
        assignments_df.count(),
        assignments_df.select("region").distinct().count(),
    ) == (8_000, 64)
    assert 100 < probes_df.count() <= 100 * 64 / 8


def test_region_count_scales_with_table_size_to_bound_candidates_per_query(spark):
    settings = SearchSettings(sample_rows=256, shard_rows=400)
    rng = np.random.default_rng(14)
    mean_candidates = []
    for n_rows in (5_000, 50_000):
        points = rng.normal(size=(n_rows // 50, 16)).repeat(50, axis=0) + rng.normal(
            0, 0.1, (n_rows, 16)
        )
        vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
        assignments_df, probes_df = assign_regions(
            vectors_df, vectors_df.filter(f"vec_id % {n_rows // 200} = 0"), 5, settings
        )
        vector_regions = np.array(
            collect_sorted(assignments_df.select("vec_id", "region"))
        )[:, 1]
        probed_regions = dict(
            probes_df.groupBy("vec_id").agg({"region": "collect_list"}).collect()
        )
        candidate_masks = {
            query_id: np.isin(vector_regions, regions)
            for query_id, regions in probed_regions.items()
        }

        normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
        assert (len(vector_regions), len(candidate_masks)) == (n_rows, 200) and len(
            set(vector_regions)
        ) >= n_rows / settings.shard_rows
        assert (
            np.mean(
                [
                    mask[np.argsort(-(normalized @ normalized[query_id]))[1:6]]
                    for query_id, mask in candidate_masks.items()
                ]
            )
            >= 0.93
        )
        mean_candidates.append(
            np.mean([mask.sum() for mask in candidate_masks.values()])
        )
    assert mean_candidates[1] < 2 * mean_candidates[0]


def test_three_level_search_meets_recall_target(spark):
    points = clustered(np.random.default_rng(15), 6_000)
    vectors_df = create_local_df(
        spark, [*enumerate(points.tolist()), (-50, [1.0]), (-1, [2.0])], SCHEMA
    )
    queries_df = vectors_df.filter("vec_id % 50 = 0")
    settings = SearchSettings(sample_rows=64, shard_rows=300)
    neighbours = nearest_neighbours(
        vectors_df, queries_df.union(queries_df), 5, settings
    ).collect()

    normalized = points / np.linalg.norm(points, axis=1, keepdims=True)
    expected = {
        query_id: np.argsort(-(normalized @ normalized[query_id]))[1:6]
        for query_id in range(0, len(points), 50)
    }
    assert [tuple(row) for row in neighbours if row.query_id < 0] == [(-50, 1, -1, 1.0)]
    hits = [
        row.vec_id in expected[row.query_id] for row in neighbours if row.query_id >= 0
    ]
    assert len(hits) == 5 * len(expected) and np.mean(hits) >= 0.9


@pytest.mark.parametrize(
    "shard_rows, sample_rows", [(20_000, 32_768), (1_000, 32_768), (1_000, 64)]
)
def test_breaks_ties_between_duplicate_vectors_by_smallest_id(
    spark, shard_rows, sample_rows
):
    points = np.random.default_rng(12).normal(size=(9_000, 5))
    points[::3] = points[0]
    vectors_df = create_local_df(spark, enumerate(points.tolist()), SCHEMA)
    settings = SearchSettings(shard_rows=shard_rows, sample_rows=sample_rows)
    neighbours_df = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id IN (3, 6000)"), 3, settings
    ).drop("score")
    assert collect_sorted(neighbours_df) == [
        (3, 1, 0),
        (3, 2, 6),
        (3, 3, 9),
        (6000, 1, 0),
        (6000, 2, 3),
        (6000, 3, 6),
    ]


def test_handles_invalid_rows_duplicates_and_empty_input(spark):
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0, 0.0, 0.0],
    ]
    rows = [
        (1, [3e38, 0.0]),
        (2, [0.0, 1e-40]),
        (2, [0.0, 1e-40]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_embeddings, 10),
    ]
    vectors_df = create_local_df(spark, rows, SCHEMA).selectExpr(
        "*", "0 AS score", "0 AS shard", "0 AS rank"
    )
    assert collect_sorted(nearest_neighbours(vectors_df, vectors_df, 5)) == [
        (1, 1, 2, 0.0),
        (2, 1, 1, 0.0),
    ]
    assert nearest_neighbours(vectors_df.limit(0), vectors_df, 5).isEmpty()
