"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from seisframe.llm.summaries import stage_aggregate

EDGE_SCHEMA = "id long, component long"

_MAX_EDGES_IN_MEMORY = 1_000_000


def connected_components(
    edges: DataFrame, links_at_once: int = _MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Map each node ``id`` to its ``component``, the smallest reachable id; that root node gets no row.

    ``edges`` has the same two columns and is treated as undirected. Each iteration contracts edges that
    share a source node, then redirects every edge to its target's smallest neighbour, as in the small-star
    and large-star steps of Kiveris et al. (2014), until only stars remain. No step collects a node's
    incoming edges, so high-degree nodes do not become hot keys.
    """
    while True:
        sorted_edges = edges.repartition("id").sortWithinPartitions("id")
        edges = stage_aggregate(_contract_edges(sorted_edges, links_at_once).distinct())
        endpoints = edges.selectExpr(
            "stack(2, id, component, component, NULL) AS (via, onward)"
        )
        nodes = endpoints.groupBy("via").agg(
            F.min("onward").alias("onward"), count("*").alias("degree")
        )
        unconverged_nodes = stage_aggregate(
            nodes.filter("onward IS NOT NULL AND degree > 1")
        )
        if unconverged_nodes.isEmpty():
            return edges
        joined_edges = edges.join(
            unconverged_nodes, col("component") == col("via"), "left"
        )
        edges = joined_edges.selectExpr(
            "id", "coalesce(onward, component) AS component"
        )


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorized union-find over pairs of indices; ``roots`` maps each index to the smallest one in its set."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
    return roots


def _contract_edges(edges: DataFrame, flush_threshold: int) -> DataFrame:
    def contract_to_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [
                batch[column].to_numpy()
                for column in ("id", "component")
                for batch in batches
            ]
        )
        node_ids, node_indices = np.unique(endpoints, return_inverse=True)
        root_ids = node_ids[
            merge_roots(np.arange(len(node_ids)), *node_indices.reshape(2, -1))
        ]
        return pa.record_batch({"id": node_ids, "component": root_ids}).filter(
            node_ids != root_ids
        )

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= flush_threshold:
                # The last node's edges may continue in the next batch and must be contracted together to converge.
                contracted = contract_to_stars(buffer)
                is_last_node = contracted["id"].to_numpy() == batch["id"][-1].as_py()
                yield contracted.filter(~is_last_node)
                buffer = [contracted.filter(is_last_node)]
        if buffer:
            yield contract_to_stars(buffer)

    return edges.select("id", "component").mapInArrow(contract_partition, EDGE_SCHEMA)
