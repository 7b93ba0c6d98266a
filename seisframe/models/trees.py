"""Regression trees as flat node arrays, and their table format.

The table has one row per tree: its number and ``nodes``, an array whose first element is the root.
An example goes to ``left_node`` if its value of ``feature`` is at most ``threshold``, otherwise to
``right_node``, until the feature is 'leaf'. A node has one value per output, null where its tree
does not predict that output.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, col

from seisframe.errors import InvalidModelError
from seisframe.models.store import read_model_table
from seisframe.operators.arrays import map_rows
from seisframe.storage import files
from seisframe.storage.tables import write_table

LEAF = -1


class TreeLayout(NamedTuple):
    """The names of a model's tree number column, input features and outputs."""

    number: str
    features: tuple[str, ...]
    outputs: tuple[str, ...]


@dataclass(frozen=True)
class Trees:
    """The nodes of a tree ensemble, stored contiguously by tree.

    ``numbers`` and ``roots`` have one entry per tree, the other arrays one per node. ``children``
    holds indices into the node arrays, and a leaf points to itself.
    """

    layout: TreeLayout
    numbers: np.ndarray
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    values: np.ndarray

    def tree_of_node(self) -> np.ndarray:
        """Return the tree index of each node."""
        return np.repeat(
            np.arange(len(self.roots)), np.diff(self.roots, append=len(self.feature))
        )

    def split_levels(self) -> list[np.ndarray]:
        """Return the internal nodes of all trees, grouped by depth starting at the roots."""
        levels = []
        nodes = self.roots
        n_unvisited = len(self.feature)
        while len(nodes := nodes[self.feature[nodes] != LEAF]):
            levels.append(nodes)
            n_unvisited -= len(nodes)
            if n_unvisited < 0:
                raise InvalidModelError("The model's nodes do not form trees")
            nodes = self.children[nodes].ravel()
        return levels

    def router(self) -> Callable[[np.ndarray], np.ndarray]:
        """Build a function that maps each row of a feature matrix to the leaf it reaches in each tree."""
        roots = self.roots
        feature = self.feature
        threshold = self.threshold
        children = self.children.ravel()
        depth = len(self.split_levels())

        def find_leaves(matrix: np.ndarray) -> np.ndarray:
            row_offsets = np.arange(0, matrix.size, matrix.shape[1])[:, None]
            nodes = np.tile(roots, (len(matrix), 1))
            for _ in range(depth):
                goes_right = matrix.take(
                    row_offsets + feature.take(nodes)
                ) > threshold.take(nodes)
                nodes = children.take(2 * nodes + goes_right)
            return nodes

        return find_leaves

    def map_leaves(
        self, func: Callable[[np.ndarray], np.ndarray], return_type: str
    ) -> Column:
        """Return a column that applies ``func`` to the indices of the leaves each row reaches."""
        find_leaves = self.router()
        features = array(*[col(name).cast("double") for name in self.layout.features])
        return map_rows(
            lambda matrix: func(find_leaves(matrix)),
            features,
            return_type,
            fan_out=len(self.roots),
        )


def load_trees(spark: SparkSession, path: str, layout: TreeLayout) -> Trees:
    """Load a table of trees, sorted by tree number."""
    output_fields = ", ".join(f"{name}: double" for name in layout.outputs)
    node_schema = f"struct<feature: string, threshold: double, left_node: int, right_node: int, {output_fields}>"
    table = read_model_table(
        spark, path, f"{layout.number} long, nodes array<{node_schema}>"
    ).toArrow()
    table = table.sort_by(layout.number)
    node_lists = table["nodes"].combine_chunks()
    nodes = node_lists.flatten()

    def get_field(name: str) -> np.ndarray:
        return nodes.field(name).to_numpy(zero_copy_only=False)

    feature_indices = {
        "leaf": LEAF,
        **{name: i for i, name in enumerate(layout.features)},
    }
    if unknown := set(get_field("feature")) - set(feature_indices):
        raise InvalidModelError(
            f"The model at '{path}' splits on unknown features: {sorted(map(str, unknown))}"
        )
    return link_nodes(
        layout,
        numbers=table[layout.number].to_numpy(),
        sizes=node_lists.value_lengths().to_numpy(),
        feature=np.array(
            [feature_indices[name] for name in get_field("feature")], np.int64
        ),
        threshold=get_field("threshold"),
        children=np.column_stack([get_field("left_node"), get_field("right_node")]),
        values=np.column_stack([get_field(name) for name in layout.outputs]),
    )


def save_trees(spark: SparkSession, trees: Trees, folder: str, name: str) -> str:
    """Write trees as the table ``name`` in ``folder`` and return its path."""
    local_children = trees.children - trees.roots[trees.tree_of_node(), None]
    children = np.where(trees.feature[:, None] == LEAF, -1, local_children).astype(
        np.int32
    )
    fields = {
        "feature": pa.array(np.array([*trees.layout.features, "leaf"])[trees.feature]),
        "threshold": pa.array(trees.threshold),
        "left_node": pa.array(children[:, 0]),
        "right_node": pa.array(children[:, 1]),
        **{
            output: pa.array(trees.values[:, i], from_pandas=True)
            for i, output in enumerate(trees.layout.outputs)
        },
    }
    offsets = np.append(trees.roots, len(trees.feature)).astype(np.int32)
    nodes = pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )
    table = pa.table({trees.layout.number: trees.numbers, "nodes": nodes})
    write_table(spark.createDataFrame(table).coalesce(1), folder, name)
    return files.join(folder, name)


def make_untrained_trees(layout: TreeLayout, n_trees: int) -> Trees:
    """Create single-leaf trees that predict null, for use when there is no training data."""
    return link_nodes(
        layout,
        numbers=np.arange(1, n_trees + 1),
        sizes=np.ones(n_trees, np.int64),
        feature=np.full(n_trees, LEAF),
        threshold=np.zeros(n_trees),
        children=np.zeros((n_trees, 2), np.int64),
        values=np.full((n_trees, len(layout.outputs)), np.nan),
    )


def concat_trees(models: list[Trees]) -> Trees:
    """Concatenate the trees of models with the same layout, renumbering them from 1."""
    offsets = np.cumsum([0, *(len(model.feature) for model in models)])
    roots = np.concatenate(
        [model.roots + offset for model, offset in zip(models, offsets)]
    )
    return Trees(
        models[0].layout,
        numbers=np.arange(1, len(roots) + 1),
        roots=roots,
        feature=np.concatenate([model.feature for model in models]),
        threshold=np.concatenate([model.threshold for model in models]),
        children=np.concatenate(
            [model.children + offset for model, offset in zip(models, offsets)]
        ),
        values=np.concatenate([model.values for model in models]),
    )


def link_nodes(
    layout: TreeLayout, *, numbers, sizes, feature, threshold, children, values
) -> Trees:
    """Build ``Trees`` from nodes whose child indices are local to their own tree."""
    roots = np.cumsum(sizes, dtype=np.int64) - sizes
    node_indices = np.arange(len(feature))[:, None]
    global_children = np.where(
        feature[:, None] == LEAF,
        node_indices,
        children + np.repeat(roots, sizes)[:, None],
    )
    return Trees(layout, numbers, roots, feature, threshold, global_children, values)
