"""Random-projection trees (Dasgupta and Freund, 2008), searched with a shared priority queue."""

from __future__ import annotations

import heapq
import math
import pickle
from collections.abc import Iterator

import numpy as np


class ProjectionForest:
    """Trees that recursively split unit vectors at the median along the line through two random points.

    ``reach`` is the number of leaves a search should visit. It is calibrated by using ``n_probes`` of the
    points as queries and counting the leaves needed to achieve the target ``recall`` of their ``k`` exact
    nearest neighbours. Clustered data needs few leaves; uniformly distributed data needs many.
    Without probe queries, it defaults to one leaf per tree.
    """

    def __init__(
        self,
        points: np.ndarray,
        *,
        n_trees: int,
        leaf_size: int,
        seed: int,
        n_probes: int = 0,
        k: int = 1,
        recall: float = 1.0,
    ) -> None:
        points, rng = points.astype(np.float32), np.random.default_rng(seed)
        # A leaf is an array of row indices; an internal node is (direction, threshold, left child id, right child id).
        self._nodes: list[np.ndarray | tuple] = []
        self._roots = [
            self._grow(points, np.arange(len(points)), leaf_size, rng)
            for _ in range(n_trees)
        ]
        visit_counts = [
            n
            for probe in rng.permutation(len(points))[:n_probes]
            for n in self._met_after(points, probe, k)
        ]
        self.reach = max(n_trees, math.ceil(np.quantile(visit_counts or [0], recall)))

    def to_bytes(self) -> bytes:
        """Serialise the forest for other tasks in the same job. The format is not meant for long-term storage."""
        return pickle.dumps((self._nodes, self._roots, self.reach))

    @classmethod
    def from_bytes(cls, payload: bytes) -> ProjectionForest:
        """Deserialise a forest produced by ``to_bytes``."""
        forest = cls.__new__(cls)
        forest._nodes, forest._roots, forest.reach = pickle.loads(payload)
        return forest

    def leaves_near(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the leaves of all trees, nearest to ``query`` first."""
        return (leaf for _, leaf in self.leaves_by_cost(query))

    def leaves_by_cost(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray]]:
        """Yield ``(cost, leaf)`` by ascending cost: the sum of the query's squared distances to the splits crossed."""
        query = query.astype(np.float32)
        queue = [(0.0, root) for root in self._roots]
        while queue:
            cost, node_id = heapq.heappop(queue)
            while isinstance(node := self._nodes[node_id], tuple):
                direction, threshold, left, right = node
                margin = float(direction.dot(query)) - threshold
                node_id, far_child = (right, left) if margin > 0 else (left, right)
                heapq.heappush(queue, (cost + margin * margin, far_child))
            yield cost, node

    def home_leaves(self, points: np.ndarray) -> np.ndarray:
        """Assign a batch of points to leaves of the first tree, identifying each leaf by its first row index."""
        points, leaf_ids = points.astype(np.float32), np.empty(len(points), np.int32)
        stack = [(self._roots[0], np.arange(len(points)))]
        while stack:
            node_id, rows = stack.pop()
            if not isinstance(node := self._nodes[node_id], tuple):
                leaf_ids[rows] = node[0]
            elif len(rows):
                direction, threshold, left, right = node
                is_right = np.einsum("ij,j->i", points[rows], direction) > threshold
                stack += [(left, rows[~is_right]), (right, rows[is_right])]
        return leaf_ids

    def _met_after(self, points: np.ndarray, probe: int, k: int) -> Iterator[int]:
        """Yield the number of leaves visited to find each of the probe's ``k`` brute-force nearest neighbours."""
        similarities = points @ points[probe]
        similarities[probe] = -np.inf
        missing = set(np.argsort(similarities)[-k:].tolist())
        for n_visited, rows in enumerate(self.leaves_near(points[probe]), start=1):
            found = missing.intersection(rows.tolist())
            yield from [n_visited] * len(found)
            if not (missing := missing - found):
                return

    def _grow(
        self,
        points: np.ndarray,
        rows: np.ndarray,
        leaf_size: int,
        rng: np.random.Generator,
    ) -> int:
        node = rows
        if len(rows) > leaf_size:
            node_points, mid = points[rows], len(rows) // 2
            direction = (
                node_points[rng.integers(mid)]
                - node_points[rng.integers(mid, len(rows))]
            )
            direction /= np.linalg.norm(direction) or 1
            projections = node_points @ direction
            order = np.argpartition(projections, mid)
            children = [
                self._grow(points, rows[side], leaf_size, rng)
                for side in (order[:mid], order[mid:])
            ]
            node = (
                direction,
                float(projections[order[:mid]].max() + projections[order[mid]]) / 2,
                *children,
            )
        self._nodes.append(node)
        return len(self._nodes) - 1
