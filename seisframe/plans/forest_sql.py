"""DuckDB reference queries for the stored forest and the baseline, run against views of the stored tables."""

from seisframe.columns import EVENT_COLUMNS, EVENT_FEATURES
from seisframe.plans.catalog_sql import CLEAN_REPORTS, SPLIT_EVENTS
from seisframe.plans.shared_sql import (
    bin_index_sql,
    error_metrics_sql,
    build_query,
    tree_traversal_cte,
)

_FOREST_TRAVERSAL = f"""{CLEAN_REPORTS},
cases AS (SELECT row_id, {", ".join(EVENT_COLUMNS)} FROM clean),
{tree_traversal_cte("cases", "forest_trees", "tree_no", EVENT_FEATURES)}"""

SCORED_EVENTS = f"""{_FOREST_TRAVERSAL},
scored AS (
    SELECT row_id, magnitude, depth, avg(node.magnitude) AS predicted_magnitude, avg(node.depth) AS predicted_depth
    FROM walk WHERE node.feature = 'leaf' GROUP BY ALL)"""

_BY_TARGET = """
by_target AS (
    SELECT *, unnest(['magnitude', 'depth']) AS target, unnest([magnitude, depth]) AS actual,
           unnest([predicted_magnitude, predicted_depth]) AS predicted
    FROM scored),
targets AS (SELECT unnest(['magnitude', 'depth']) AS target)"""

SCORES = build_query(
    SCORED_EVENTS,
    """SELECT row_id, predicted_magnitude, predicted_depth, magnitude - predicted_magnitude AS magnitude_residual,
              depth - predicted_depth AS depth_residual
       FROM scored""",
)

METRICS = build_query(
    SCORED_EVENTS,
    _BY_TARGET,
    f"""measured AS (
        SELECT target, count(actual) AS n_events, {error_metrics_sql("actual", "predicted")}
        FROM targets LEFT JOIN by_target USING (target) GROUP BY target)""",
    """SELECT * FROM measured UNION ALL
       SELECT 'overall', max(n_events), avg(mae), sqrt(avg(rmse ^ 2)), if(count(r2) = 2, avg(r2), NULL)
       FROM measured""",
)

ACTUAL_VS_PREDICTED = build_query(
    SCORED_EVENTS,
    _BY_TARGET,
    "limits AS (SELECT target, min(actual) AS axis_min, max(actual) AS axis_max FROM by_target GROUP BY target)",
    f"""SELECT target, {bin_index_sql("actual")} AS actual_bin, {bin_index_sql("predicted")} AS predicted_bin,
               count(*) AS n_events, axis_min, axis_max
        FROM by_target JOIN limits USING (target) GROUP BY ALL""",
)

IMPORTANCES = build_query(
    _FOREST_TRAVERSAL,
    """node_errors AS (
        SELECT tree_no, node_no, any_value(node) AS node, count(*) * (var_pop(magnitude) + var_pop(depth)) AS error
        FROM walk GROUP BY tree_no, node_no)""",
    """gains AS (
        SELECT parent.tree_no, parent.node.feature AS feature, any_value(parent.error) - sum(child.error) AS gain
        FROM node_errors parent JOIN node_errors child
          ON child.tree_no = parent.tree_no AND child.node_no IN (parent.node.left_node, parent.node.right_node)
        WHERE parent.node.feature != 'leaf' GROUP BY parent.tree_no, parent.node_no, feature)""",
    """totals AS (
        SELECT tree_no, sum(gain) AS total, count(*) OVER () AS n FROM gains GROUP BY tree_no HAVING total > 0)""",
    f"""SELECT feature, coalesce(sum(gain / total / n), 0) AS importance
        FROM (SELECT unnest({list(EVENT_FEATURES)}) AS feature)
        LEFT JOIN (gains JOIN totals USING (tree_no)) USING (feature) GROUP BY feature""",
)

CELL_MEAN_BASELINE = build_query(
    SPLIT_EVENTS,
    "located AS (SELECT *, floor(longitude) AS lon_cell, floor(latitude) AS lat_cell FROM split_events)",
    "train AS (SELECT * FROM located WHERE split = 'train')",
    """cells AS (
        SELECT lon_cell, lat_cell, avg(magnitude) AS cell_magnitude, avg(depth) AS cell_depth
        FROM train GROUP BY ALL)""",
    """scored AS (
        SELECT magnitude, depth, cell_depth IS NULL AS is_fallback,
               coalesce(cell_magnitude, (SELECT avg(magnitude) FROM train)) AS predicted_magnitude,
               coalesce(cell_depth, (SELECT avg(depth) FROM train)) AS predicted_depth
        FROM located LEFT JOIN cells USING (lon_cell, lat_cell) WHERE split = 'test')""",
    _BY_TARGET,
    f"""SELECT target, count(actual) AS n_test, count(*) FILTER (is_fallback) AS n_fallback,
               {error_metrics_sql("actual", "predicted")}
        FROM targets LEFT JOIN by_target USING (target) GROUP BY target""",
)
