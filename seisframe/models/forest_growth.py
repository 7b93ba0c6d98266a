"""Grow bagged regression trees level by level from histograms of binned events.

Each task aggregates a block of binned events into histograms by active node, feature and bin. Spark groups the
histograms by bundle (a small group of trees) to find the best splits, and only the splits are collected. An event's
bootstrap weight is derived from its hash and its node from the splits so far, so no state is stored per event and tree.

Two optimisations keep this cheap. Histogram subtraction: only the smaller child of a large node is aggregated, and
the larger is computed as parent minus sibling. Batching: large nodes mostly cover the same bin ranges across trees,
so their histograms are built for all of those trees at once.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from seisframe.columns import EVENT_FEATURES, EVENT_TARGETS
from seisframe.models.forest import FOREST_LAYOUT
from seisframe.models.trees import LEAF, Trees, link_nodes
from seisframe.storage.scratch import materialize, scratch_scope

_N_FEATURES = len(EVENT_FEATURES)
_MIN_EDGE_SAMPLE_SIZE = 10_000
# Inverse CDF lookup for Poisson(1): maps a 16-bit hash to an event's count in a bootstrap sample.
_POISSON_CDF = np.cumsum([1 / math.e / math.factorial(k) for k in range(12)])
_POISSON_LOOKUP = np.searchsorted(
    _POISSON_CDF, (np.arange(2**16) + 0.5) / 2**16
).astype(np.uint8)
# Below this many events, per-event accumulation is faster than the large-node optimisations.
_LARGE_NODE_EVENTS = 2_048
# Per-task chunk sizes: active nodes aggregated at once, bootstrap weights in memory, and weights in the CPU cache.
_NODES_AT_ONCE = 1 << 13
_WEIGHTS_AT_ONCE = 1 << 22
_WEIGHTS_IN_CACHE = 1 << 15
_HISTOGRAM_SCHEMA = (
    "bundle long, block long, filled binary, weights binary, totals binary"
)
_SPLITS_SCHEMA = "node long, feature long, bin long, gain double, weight double, total double, left_weight double, left_total double"
# Indices are always valid, and NumPy's default bounds check costs as much as the lookup itself.
_take = partial(np.take, mode="clip")


class BinnedEvents(NamedTuple):
    """Binned events packed into one row per partition and ``fold``, with each feature's bin edges."""

    blocks: DataFrame
    edges: list[np.ndarray]

    def without(self, fold: int) -> BinnedEvents:
        """Return a copy that excludes ``fold``."""
        return self._replace(blocks=self.blocks.filter(col("fold") != fold))


class GrowthParams(NamedTuple):
    """Tree growth parameters: the target column, its range, the stopping criteria and the seed."""

    target: str
    low: float
    high: float
    levels: int
    min_leaf_events: int
    min_gain: float
    seed: int


class _HistogramSubtraction(NamedTuple):
    """Mask of the active nodes computed as parent minus sibling, together with the parent histograms."""

    nodes: np.ndarray
    parent_sums: DataFrame | None


def bin_events(events: DataFrame, max_bins: int) -> BinnedEvents:
    """Bin and pack materialized events, which must have a ``fold`` and a random 64-bit ``draw`` column.

    Bin edges are feature quantiles over the events with the smallest ``draw`` values. The sample size is
    ``max_bins`` squared or ``_MIN_EDGE_SAMPLE_SIZE``, whichever is larger.
    """
    sample = (
        events.orderBy("draw")
        .limit(max(max_bins**2, _MIN_EDGE_SAMPLE_SIZE))
        .select(*EVENT_FEATURES)
        .toArrow()
    )
    edges = [
        _compute_bin_edges(sample[name].to_numpy(), max_bins) for name in EVENT_FEATURES
    ]
    packed_cols = ["draw", *EVENT_FEATURES, *EVENT_TARGETS]

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (all_batches := list(batches)):
            return
        table = pa.Table.from_batches(all_batches)
        columns = {name: table[name].to_numpy() for name in table.column_names}
        for name, bin_edges in zip(EVENT_FEATURES, edges):
            columns[name] = np.searchsorted(bin_edges, columns[name]).astype(np.int32)
        for fold in np.unique(columns["fold"]):
            buffers = {
                name: [columns[name][columns["fold"] == fold].tobytes()]
                for name in packed_cols
            }
            yield pa.record_batch(
                {"block": columns["block"][:1], "fold": [fold], **buffers}
            )

    with_block_id = events.selectExpr(
        "bigint(spark_partition_id()) AS block", "bigint(fold) AS fold", *packed_cols
    )
    schema = ", ".join(
        ["block long", "fold long", *(f"{name} binary" for name in packed_cols)]
    )
    return BinnedEvents(
        materialize(with_block_id.mapInArrow(pack_partition, schema)), edges
    )


@scratch_scope()
def grow_forest(
    events: BinnedEvents, n_trees: int, growth: GrowthParams
) -> tuple[Trees, np.ndarray]:
    """Fit trees on bootstrap samples and return them with their feature importances.

    Every split considers all features. A tree with an empty bootstrap sample does not contribute to predictions.
    """
    n_bins = max(map(len, events.edges)) + 1
    thresholds = np.array(
        [np.pad(bin_edges, (0, n_bins - len(bin_edges))) for bin_edges in events.edges]
    )
    # A node's bounding box holds the half-open bin range [start, stop) that it covers for each feature.
    tree = np.arange(n_trees)
    boxes = np.tile([0, n_bins], (n_trees, _N_FEATURES, 1))
    mean = np.full(n_trees, np.nan)
    gains = np.zeros((n_trees, _N_FEATURES))
    rngs = (
        np.random.default_rng([growth.seed % 2**64, tree_id])
        for tree_id in range(n_trees)
    )
    multipliers = np.array(
        [rng.integers(2**64, dtype=np.uint64) for rng in rngs], np.uint64
    ) | np.uint64(1)
    levels = []
    n_nodes = 0
    subtraction = _HistogramSubtraction(np.zeros(n_trees, bool), None)
    while len(tree):
        feature = np.full(len(tree), LEAF)
        threshold = np.zeros(len(tree))
        children = np.zeros((len(tree), 2), np.int64)
        n_nodes = n_nodes + len(tree)
        levels.append((tree, feature, threshold, children, mean))
        if len(levels) > max(growth.levels, 1):
            break
        is_last = len(levels) >= growth.levels
        candidates, subtraction = _find_splits(
            events.blocks,
            tree,
            boxes,
            multipliers,
            subtraction,
            n_bins,
            growth,
            is_last,
        )
        mean[candidates["node"]] = candidates["total"] / candidates["weight"]
        split = _filter_valid_splits(candidates, growth)
        node = split["node"]
        split_feature = split["feature"]
        child_idx = np.arange(2 * len(split["node"])).reshape(-1, 2)
        feature[node], threshold[node], children[node] = (
            split_feature,
            thresholds[split_feature, split["bin"]],
            n_nodes + child_idx,
        )
        np.add.at(gains, (tree[node], split_feature), split["gain"] * split["weight"])

        tree = tree[node].repeat(2)
        boxes = boxes[node].repeat(2, axis=0)
        boxes[child_idx[:, 0], split_feature, 1] = boxes[
            child_idx[:, 1], split_feature, 0
        ] = (split["bin"] + 1)
        right_mean = (split["total"] - split["left_total"]) / (
            split["weight"] - split["left_weight"]
        )
        mean = np.column_stack(
            [split["left_total"] / split["left_weight"], right_mean]
        ).ravel()

    importances = sum(
        (row / row.sum() for row in gains if row.any()), np.zeros(_N_FEATURES)
    )
    return _build_trees(*map(np.concatenate, zip(*levels)), growth), importances / (
        importances.sum() or 1.0
    )


def _compute_bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Return edges for up to ``max_bins`` roughly equal-frequency bins, at midpoints between distinct values."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = distinct[:-1] / 2 + distinct[1:] / 2
    if len(distinct) <= max_bins:
        return midpoints
    quantile_idx = np.searchsorted(
        counts.cumsum(), np.arange(1, max_bins) * len(values) / max_bins
    )
    return midpoints[np.unique(quantile_idx.clip(max=len(midpoints) - 1))]


def _find_splits(
    blocks: DataFrame,
    tree: np.ndarray,
    boxes: np.ndarray,
    odds: np.ndarray,
    remainders: _HistogramSubtraction,
    n_bins: int,
    growth: GrowthParams,
    is_last: bool,
) -> tuple[dict[str, np.ndarray], _HistogramSubtraction]:
    """Find the best split for each non-empty active node, in node order (nodes are sorted by ``tree``).

    Also returns the histogram subtraction state for the next level. Histograms are shuffled by bundle,
    a group of trees with at most a few thousand nodes.
    """
    node_bundles = tree // min(max(4_096 >> growth.levels, 1), 16)
    is_derived = remainders.nodes
    bundles = np.unique(node_bundles)
    offsets = np.searchsorted(node_bundles, np.arange(node_bundles[-1] + 2))

    def build_block_histograms(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (rows := [row for batch in batches for row in batch.to_pylist()]):
            return

        def unpack_column(name: str, dtype: type) -> np.ndarray:
            return np.concatenate([np.frombuffer(row[name], dtype) for row in rows])

        bins = np.array(
            [
                unpack_column(name, np.int32).astype(np.min_scalar_type(n_bins))
                for name in EVENT_FEATURES
            ]
        )
        draws = unpack_column("draw", np.uint64)
        values = unpack_column(growth.target, np.float64) - growth.low
        for chunk in np.split(
            bundles, np.flatnonzero(np.diff(offsets[bundles] // _NODES_AT_ONCE)) + 1
        ):
            start = offsets[chunk[0]]
            stop = offsets[chunk[-1] + 1]
            sums = np.zeros((2, stop - start, _N_FEATURES, n_bins))
            for box, nodes in _group_nodes_by_box(
                boxes, start + np.flatnonzero(~is_derived[start:stop])
            ):
                event_idx = _event_indices_in_box(bins, box, n_bins)
                events = (
                    _take(bins, event_idx, axis=1),
                    _take(draws, event_idx),
                    _take(values, event_idx),
                )
                sums[:, nodes - start] = _histograms(*events, odds[tree[nodes]], n_bins)
            for bundle in chunk:
                yield _pack_histograms(
                    sums[:, offsets[bundle] - start : offsets[bundle + 1] - start],
                    bundle,
                    rows[0]["block"],
                )

    def find_bundle_splits(histograms: pa.Table) -> pa.Table:
        bundle = histograms["bundle"][0].as_py()
        start, stop = offsets[bundle : bundle + 2]
        sums = _merge_histograms(histograms, (stop - start, _N_FEATURES, n_bins))
        # Siblings have adjacent indices. Subtraction can leave floating-point residue in empty bins, so zero them.
        larger_children = np.flatnonzero(is_derived[start:stop])
        sums[:, larger_children] -= sums[:, larger_children ^ 1]
        sums[1][sums[0] == 0] = 0.0
        candidates = _find_best_splits(*sums, start, growth.min_leaf_events)

        split = _filter_valid_splits(candidates, growth)
        child_mask = _subtraction_child_mask(split) & (not is_last)
        parent_histograms = np.zeros((2, len(child_mask), _N_FEATURES, n_bins))
        parent_histograms[:, child_mask] = sums[
            :, split["node"].repeat(2)[child_mask] - start
        ]
        parent_rows = pa.Table.from_batches(
            [_pack_histograms(parent_histograms, bundle, -1)]
        ).slice(0, int(child_mask.any()))
        return pa.concat_tables(
            [pa.table(candidates), parent_rows], promote_options="default"
        )

    histograms_df = blocks.select(
        "block", "draw", *EVENT_FEATURES, growth.target
    ).mapInArrow(build_block_histograms, _HISTOGRAM_SCHEMA)
    histogram_cols = histograms_df.columns
    if is_derived.any():
        histograms_df = histograms_df.union(remainders.parent_sums)
    result_df = histograms_df.groupBy("bundle").applyInArrow(
        find_bundle_splits, f"{_SPLITS_SCHEMA}, {_HISTOGRAM_SCHEMA}"
    )
    if not is_last:
        result_df = materialize(result_df)
    table = (
        result_df.filter("node IS NOT NULL")
        .drop(*histogram_cols)
        .toArrow()
        .sort_by("node")
    )
    candidates = {name: table[name].to_numpy() for name in table.column_names}
    parent_sums = (
        None
        if is_last
        else result_df.filter("node IS NULL").selectExpr(*histogram_cols)
    )
    return candidates, _HistogramSubtraction(
        _subtraction_child_mask(_filter_valid_splits(candidates, growth)), parent_sums
    )


def _filter_valid_splits(
    candidates: dict[str, np.ndarray], growth: GrowthParams
) -> dict[str, np.ndarray]:
    """Keep the candidate splits with a positive gain of at least ``min_gain``, or none if ``levels`` is 0."""
    is_valid = (
        (candidates["gain"] > 0)
        & (candidates["gain"] >= growth.min_gain)
        & (growth.levels > 0)
    )
    return {name: values[is_valid] for name, values in candidates.items()}


def _subtraction_child_mask(split: dict[str, np.ndarray]) -> np.ndarray:
    """Return a mask over the interleaved left and right children that selects the larger child of each large node."""
    left_is_larger = 2 * split["left_weight"] > split["weight"]
    return np.column_stack([left_is_larger, ~left_is_larger]).ravel() & (
        split["weight"] >= _LARGE_NODE_EVENTS
    ).repeat(2)


def _pack_histograms(sums: np.ndarray, bundle: int, block: int) -> pa.RecordBatch:
    """Encode histograms as one sparse row: a bitmap of non-empty (node, feature, bin) cells, their weights and totals."""
    non_empty = sums[0] > 0
    weights = sums[0][non_empty]
    totals = sums[1][non_empty]
    downcast_weights = weights.astype(np.min_scalar_type(int(weights.max(initial=0))))
    arrays = {
        "filled": np.packbits(non_empty),
        "weights": downcast_weights,
        "totals": totals,
    }
    return pa.record_batch(
        {
            "bundle": [bundle],
            "block": [block],
            **{k: [v.tobytes()] for k, v in arrays.items()},
        }
    )


def _merge_histograms(histograms: pa.Table, shape: tuple[int, int, int]) -> np.ndarray:
    """Sum packed histograms in block order, so that the trees do not depend on task scheduling."""
    sums = np.zeros((2, math.prod(shape)))
    for row in np.argsort(histograms["block"].to_numpy()):
        bitmap, weights, totals = (
            histograms[name][row].as_buffer()
            for name in ("filled", "weights", "totals")
        )
        flat_idx = np.flatnonzero(
            np.unpackbits(np.frombuffer(bitmap, np.uint8)).view(bool)
        )
        if len(flat_idx):
            sums[0][flat_idx] += np.frombuffer(
                weights, f"u{len(weights) // len(flat_idx)}"
            )
            sums[1][flat_idx] += np.frombuffer(totals)
    return sums.reshape(2, *shape)


def _group_nodes_by_box(
    boxes: np.ndarray, nodes: np.ndarray
) -> Iterator[tuple[list, np.ndarray]]:
    """Group ``nodes`` by bounding box and return (box, nodes) pairs."""
    distinct, box_idx, counts = np.unique(
        boxes[nodes], axis=0, return_inverse=True, return_counts=True
    )
    return zip(
        distinct.tolist(),
        np.split(
            nodes[np.argsort(box_idx.ravel(), kind="stable")], counts.cumsum()[:-1]
        ),
    )


def _event_indices_in_box(bins: np.ndarray, box: list, n_bins: int) -> np.ndarray:
    """Return the indices of the events inside a bounding box."""
    in_box = np.ones(bins.shape[1], bool)
    for feature_bins, (start, stop) in zip(bins, box):
        if start > 0:
            in_box &= feature_bins >= start
        if stop < n_bins:
            in_box &= feature_bins < stop
    return in_box.nonzero()[0]


def _bootstrap_weights(draws: np.ndarray, odds: np.ndarray) -> np.ndarray:
    """Return Poisson bootstrap weights of shape (event, tree). ``odds`` holds each tree's odd hash multiplier."""
    weights = np.empty((len(draws), len(odds)), np.uint8)
    chunk_size = max(_WEIGHTS_IN_CACHE // len(odds), 1)
    for start in range(0, len(draws), chunk_size):
        hashes = draws[start : start + chunk_size, None] * odds
        hashes >>= np.uint64(48)
        _take(
            _POISSON_LOOKUP,
            hashes.view(np.int64),
            out=weights[start : start + chunk_size],
        )
    return weights


def _histograms(
    bins: np.ndarray,
    draws: np.ndarray,
    values: np.ndarray,
    odds: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Sum bootstrap weights and weighted target values by tree, feature and bin for the events in one bounding box."""
    sums = np.zeros((_N_FEATURES, n_bins, 2, len(odds)))
    chunk_size = max(_WEIGHTS_AT_ONCE // len(odds), 1)
    is_large = (
        len(draws) >= _LARGE_NODE_EVENTS and len(draws) * len(odds) >= _WEIGHTS_IN_CACHE
    )
    accumulate = _accumulate_by_bin if is_large else _accumulate_by_event
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(draws), chunk_size)
    ):
        accumulate(
            sums, bins[:, chunk], _bootstrap_weights(draws[chunk], odds), values[chunk]
        )
    return sums.transpose(2, 3, 0, 1)


def _accumulate_by_event(
    sums: np.ndarray, bins: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> None:
    """Add each (event, tree) contribution in place to ``sums``, which has shape (feature, bin, statistic, tree)."""
    (n_bins, _, n_trees), weights = sums.shape[1:], weights.T.astype(
        np.float64, order="C"
    )
    offsets = np.arange(0, n_trees * n_bins, n_bins)[:, None]
    stats = (weights.ravel(), (weights * values).ravel())
    for feature_sums, feature_bins in zip(sums, bins):
        flat_idx = (offsets + feature_bins).ravel()
        for stat_idx, terms in enumerate(stats):
            feature_sums[:, stat_idx] += (
                np.bincount(flat_idx, terms, n_trees * n_bins)
                .reshape(n_trees, n_bins)
                .T
            )


def _accumulate_by_bin(
    sums: np.ndarray, bins: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> None:
    """Accumulate the same sums as ``_accumulate_by_event``, using one matrix product per bin for all trees."""
    factors = np.ones((2, len(values)))
    for feature_sums, feature_bins in zip(sums, bins):
        order = np.argsort(feature_bins, kind="stable")
        start = 0
        _take(values, order, out=factors[1])
        sorted_weights = _take(weights, order, axis=0)
        for bin_sums, stop in zip(
            feature_sums, np.bincount(feature_bins).cumsum().tolist()
        ):
            if stop > start:
                bin_sums += factors[:, start:stop] @ sorted_weights[start:stop].astype(
                    np.float64
                )
            start = stop


def _find_best_splits(
    weights: np.ndarray, totals: np.ndarray, node_offset: int, min_leaf_events: int
) -> dict[str, np.ndarray]:
    """Find each non-empty node's split with the largest variance reduction, given (node, feature, bin) histograms.

    The gain is 0 if the node has no valid split.
    """
    n_bins = weights.shape[2]
    nodes = np.flatnonzero(weights[:, 0].any(axis=1))
    left_weight = weights[nodes].cumsum(axis=2)
    left_total = totals[nodes].cumsum(axis=2)
    weight = left_weight[:, :, -1:]
    total = left_total[:, :, -1:]
    right_weight = weight - left_weight
    diff = left_total / np.maximum(left_weight, 1) - (total - left_total) / np.maximum(
        right_weight, 1
    )
    meets_min_leaf_size = np.minimum(left_weight, right_weight) >= max(
        min_leaf_events, 1
    )
    gain = np.where(
        meets_min_leaf_size, diff**2 * left_weight * right_weight / weight**2, 0.0
    )
    feature, split_bin = np.divmod(
        gain.reshape(len(nodes), _N_FEATURES * n_bins).argmax(axis=1), n_bins
    )
    best = np.arange(len(nodes)), feature, split_bin
    return {
        "node": node_offset + nodes,
        "feature": feature,
        "bin": split_bin,
        "gain": gain[best],
        "weight": weight[best[:2]].ravel(),
        "total": total[best[:2]].ravel(),
        "left_weight": left_weight[best],
        "left_total": left_total[best],
    }


def _build_trees(
    tree: np.ndarray,
    feature: np.ndarray,
    threshold: np.ndarray,
    children: np.ndarray,
    mean: np.ndarray,
    growth: GrowthParams,
) -> Trees:
    """Build ``Trees`` from level-order node arrays by regrouping the nodes by tree."""
    order = np.argsort(tree, kind="stable")
    sizes = np.bincount(tree)
    idx_in_tree = np.argsort(order) - (sizes.cumsum() - sizes)[tree]
    values = np.full((len(tree), len(EVENT_TARGETS)), np.nan)
    values[:, EVENT_TARGETS.index(growth.target)] = np.clip(
        mean + growth.low, growth.low, growth.high
    )
    return link_nodes(
        FOREST_LAYOUT,
        numbers=np.arange(1, len(sizes) + 1),
        sizes=sizes,
        feature=feature[order],
        threshold=threshold[order],
        children=idx_in_tree[children[order]],
        values=values[order],
    )
