"""Growing trees from histograms. The events are made up for the tests."""

import numpy as np
import pytest

from seisframe.columns import EVENT_FEATURES, REPORT_KEY
from seisframe.config import ForestSettings, Settings
from seisframe.models import forest_growth
from seisframe.models.forest_growth import GrowthParams, bin_events, grow_forest
from seisframe.models.forest_training import fit_forest
from seisframe.models.trees import LEAF
from tests.test_forest import make_step_events


def test_binned_blocks_are_compact_and_splits_match_exhaustive_search(spark):
    events = (
        make_step_events(spark, 120)
        .selectExpr("*", "xxhash64(row_id) AS draw")
        .repartition(3, "row_id")
    )
    binned = bin_events(events, 128)
    rows = events.toPandas()
    blocks = binned.blocks.drop("block", "fold").collect()
    assert sum(len(field) for row in blocks for field in row) == 36 * len(rows)

    forest, _ = grow_forest(
        binned,
        1,
        GrowthParams(
            "depth", -80.0, 590.0, levels=3, min_leaf_events=4, min_gain=0, seed=7
        ),
    )
    multiplier = np.random.default_rng([7, 0]).integers(
        2**64, dtype=np.uint64
    ) | np.uint64(1)
    bootstrap = rows.loc[
        rows.index.repeat(
            forest_growth._POISSON_LOOKUP[
                rows.draw.to_numpy().view(np.uint64) * multiplier >> 48
            ]
        )
    ]

    def compute_sse(depths, left_mask) -> float:
        sides = depths[left_mask], depths[~left_mask]
        return (
            sum(len(side) * side.var(ddof=0) for side in sides)
            if min(map(len, sides)) >= 4
            else np.inf
        )

    def check_subtree(node: int, samples, level: int) -> None:
        assert forest.values[node, 1] == pytest.approx(samples.depth.mean())
        min_sse = min(
            compute_sse(samples.depth, samples[name] <= value)
            for name in EVENT_FEATURES
            for value in set(samples[name])
        )
        assert (forest.feature[node] == LEAF) == (level == 3 or min_sse == np.inf)
        if forest.feature[node] != LEAF:
            left_mask = (
                samples[EVENT_FEATURES[forest.feature[node]]] <= forest.threshold[node]
            )
            assert compute_sse(samples.depth, left_mask) == pytest.approx(min_sse)
            for child, mask in zip(forest.children[node], (left_mask, ~left_mask)):
                check_subtree(child, samples[mask], level + 1)

    check_subtree(0, bootstrap.reset_index(drop=True), 0)


def test_each_level_takes_one_pass_regardless_of_tree_count(spark, monkeypatch):
    trees_per_pass = []
    find_splits = forest_growth._find_splits

    def find_splits_spy(blocks, tree_ids, *args):
        trees_per_pass.append(len(set(tree_ids)))
        return find_splits(blocks, tree_ids, *args)

    monkeypatch.setattr(forest_growth, "_find_splits", find_splits_spy)
    fit_forest(
        make_step_events(spark, 2_000),
        REPORT_KEY,
        Settings(forest=ForestSettings(n_trees=500)),
    )
    assert trees_per_pass == [500] * 4


def make_skewed_events(spark):
    """Generate binned events whose depth grows exponentially with latitude, so that splits are unbalanced."""
    depth_expr = "pow(2, latitude + 4) + longitude * 3 + cos(row_id) * 9"
    events = make_step_events(spark, 30_000).selectExpr(
        "* EXCEPT (depth)", f"{depth_expr} AS depth", "xxhash64(row_id) AS draw"
    )
    return bin_events(events.repartition(2, "row_id"), 128)


def test_large_nodes_are_aggregated_once_across_trees_and_larger_children_are_not_scanned(
    spark, monkeypatch
):
    n_read = spark.sparkContext.accumulator(0)
    n_weighted = spark.sparkContext.accumulator(0)
    compute_histograms = forest_growth._histograms

    def histograms_spy(bins, draws, values, multipliers, *args):
        n_read.add(len(draws))
        n_weighted.add(len(draws) * np.size(multipliers))
        return compute_histograms(bins, draws, values, multipliers, *args)

    events = make_skewed_events(spark)
    monkeypatch.setattr(forest_growth, "_histograms", histograms_spy)
    forest, _ = grow_forest(
        events,
        40,
        GrowthParams(
            "depth", -20.0, 150.0, levels=3, min_leaf_events=10, min_gain=1, seed=7
        ),
    )
    assert len(forest.split_levels()) == 3
    assert 1 <= n_read.value / 30_000 < 10 and 40 <= n_weighted.value / 30_000 < 2 * 40


def test_optimized_growth_matches_naive_per_node_histograms(spark):
    events = make_skewed_events(spark)
    params = GrowthParams(
        "depth", -20.0, 150.0, 5, min_leaf_events=10, min_gain=1, seed=7
    )
    forest, _ = grow_forest(events, 20, params)
    blocks = events.blocks.collect()

    def decode_column(name: str, dtype: type) -> np.ndarray:
        return np.concatenate([np.frombuffer(block[name], dtype) for block in blocks])

    def check_subtree(
        node: int, bins: np.ndarray, depths: np.ndarray, level: int
    ) -> None:
        assert forest.values[node, 1] == pytest.approx(depths.mean())
        histograms = (
            np.array([[np.bincount(bin_ids, weights, 128) for bin_ids in bins]])
            for weights in (None, depths)
        )
        best_split = forest_growth._find_best_splits(
            *histograms, 0, params.min_leaf_events
        )
        assert (forest.feature[node] == LEAF) == (
            level == params.levels or best_split["gain"][0] < params.min_gain
        )
        if forest.feature[node] != LEAF:
            feature = best_split["feature"][0]
            split_bin = best_split["bin"][0]
            assert (forest.feature[node], forest.threshold[node]) == (
                feature,
                events.edges[feature][split_bin],
            )
            for child, mask in zip(
                forest.children[node],
                (bins[feature] <= split_bin, bins[feature] > split_bin),
            ):
                check_subtree(child, bins[:, mask], depths[mask], level + 1)

    bins = np.array([decode_column(name, np.int32) for name in EVENT_FEATURES])
    for tree_idx, root in enumerate(forest.roots):
        multiplier = np.random.default_rng([7, tree_idx]).integers(
            2**64, dtype=np.uint64
        ) | np.uint64(1)
        repeats = forest_growth._POISSON_LOOKUP[
            decode_column("draw", np.uint64) * multiplier >> 48
        ]
        check_subtree(
            root,
            bins.repeat(repeats, axis=1),
            decode_column("depth", np.float64).repeat(repeats),
            0,
        )
