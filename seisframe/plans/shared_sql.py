"""Shared SQL fragments for the DuckDB reference queries, written for clarity rather than speed."""

from __future__ import annotations

from collections.abc import Sequence


def build_query(*parts: str) -> str:
    """Build a ``WITH RECURSIVE`` statement from CTEs followed by the final query."""
    return f"WITH RECURSIVE {', '.join(parts[:-1])} {parts[-1]}"


def shuffle_split_cte(cte_name: str, source: str, key: str) -> str:
    """Build a CTE that adds a 1-based seeded shuffle rank (``place``) and an 80/20 ``split`` to ``source``."""
    return f"""
{cte_name} AS (
    SELECT *, row_number() OVER (ORDER BY md5(concat_ws(':', 42, {key})), {key}) AS place,
           if(place <= (count(*) OVER () + 4) // 5, 'test', 'train') AS split
    FROM {source})"""


def unpivot_cte(source: str, columns: Sequence[str]) -> str:
    """Build the ``stacked`` CTE, which unpivots ``columns`` into (``column_name``, ``value``) rows."""
    selects = (
        f"""SELECT '{name}' AS column_name, "{name}" AS value FROM {source}"""
        for name in columns
    )
    return f"stacked AS ({' UNION ALL '.join(selects)})"


def error_metrics_sql(actual: str, predicted: str, prefix: str = "") -> str:
    """Build the aggregate expressions for ``mae``, ``rmse`` and ``r2``."""
    return f"""
    avg(abs({actual} - {predicted})) AS {prefix}mae,
    sqrt(avg(({actual} - {predicted}) ^ 2)) AS {prefix}rmse,
    CASE WHEN min({actual}) < max({actual})
         THEN 1 - avg(({actual} - {predicted}) ^ 2) / var_pop({actual}) END AS {prefix}r2"""


def tree_traversal_cte(
    source: str, trees_table: str, tree_id_col: str, features: Sequence[str]
) -> str:
    """Build the recursive ``walk`` CTE, which traverses every tree for each row of ``source``.

    It emits one row per node on the decision path, adding the ``node`` and its ``node_no``.
    """
    when_clauses = " ".join(
        f"""WHEN '{name}' THEN walk."{name}" """ for name in features
    )
    return f"""
nodes AS (SELECT {tree_id_col}, generate_subscripts(nodes, 1) - 1 AS node_no, unnest(nodes) AS node FROM {trees_table}),
walk AS (
    SELECT cases.*, {tree_id_col}, node FROM (SELECT *, 0::BIGINT AS node_no FROM {source}) cases JOIN nodes USING (node_no)
    UNION ALL
    SELECT walk.* REPLACE (nodes.node_no AS node_no, nodes.node AS node)
    FROM walk JOIN nodes ON nodes.{tree_id_col} = walk.{tree_id_col} AND nodes.node_no = if(
        CASE walk.node.feature {when_clauses} END <= walk.node.threshold, walk.node.left_node, walk.node.right_node)
    WHERE walk.node.feature != 'leaf')"""


def bin_index_sql(value_expr: str) -> str:
    """Build an expression for a value's index among 40 equal-width bins between ``axis_min`` and ``axis_max``."""
    return f"len([i FOR i IN range(1, 40) IF axis_min + i * ((axis_max - axis_min) / 40) <= {value_expr}])::INT"


UNPIVOTED_SUMMARY = """
SELECT column_name, count(value) AS n, avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max
FROM (SELECT unnest({columns}) AS column_name) LEFT JOIN stacked USING (column_name)
GROUP BY column_name"""

UNPIVOTED_HISTOGRAMS = """
ranges AS (
    SELECT column_name, if(min(value) = max(value), 0.5, 0) AS pad, min(value) - pad AS low, max(value) + pad AS high
    FROM stacked GROUP BY column_name),
bins AS (
    SELECT column_name, bin, low + bin * ((high - low) / 40) AS lo,
           if(bin = 39, high, low + (bin + 1) * ((high - low) / 40)) AS hi
    FROM (SELECT *, unnest(range(40))::INT AS bin FROM ranges)),
histograms AS (
    SELECT bins.column_name, bin, lo, hi, count(value) AS n
    FROM bins LEFT JOIN stacked
      ON stacked.column_name = bins.column_name AND value >= lo AND (value < hi OR bin = 39)
    GROUP BY ALL)"""

UNPIVOTED_DENSITIES = """
shapes AS (
    SELECT column_name, min(value) AS low, max(value) - min(value) AS span, count(*) AS n,
           stddev_samp(value) * count(*) ^ (-0.2) AS h
    FROM stacked GROUP BY column_name HAVING span > 0),
points AS (SELECT *, low + point_no * span / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)),
kernel_means AS (
    SELECT column_name, point_no, x, n, span, avg(exp(-(((x - value) / h) ^ 2) / 2) / (h * sqrt(2 * pi()))) AS mean
    FROM points JOIN stacked USING (column_name) GROUP BY ALL),
densities AS (
    SELECT column_name, point_no, x, if(mean < 1e-100, 0, mean) AS density, density * n * span / 40 AS scaled_count
    FROM kernel_means)"""
