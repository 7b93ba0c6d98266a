"""DuckDB reference queries for the stored time-to-failure models, run against views of the stored tables."""

from seisframe.columns import SEGMENT_FEATURES
from seisframe.plans.shared_sql import (
    bin_index_sql,
    error_metrics_sql,
    build_query,
    tree_traversal_cte,
)
from seisframe.plans.signal_sql import CYCLES, FEATURE_COLUMNS, SEGMENTS
from seisframe.plans.waveforms_sql import FIRST_LAYER

BOOSTED_PREDICTIONS = f"""
cases AS (SELECT run_id, segment_id, {FEATURE_COLUMNS} FROM segments),
{tree_traversal_cte("cases", "boosted_trees", "round_no", SEGMENT_FEATURES)},
boosted AS (
    SELECT run_id, segment_id, sum(node.amount) AS predicted, time_to_failure
    FROM walk WHERE node.feature = 'leaf' GROUP BY ALL)"""

NETWORK_OUTPUT = f"""{FIRST_LAYER},
by_position AS (
    SELECT run_id, segment_id, list(value ORDER BY place, filter_no) AS flat
    FROM (SELECT *, unnest(range(149)) AS place, unnest(pooled) AS value FROM first_layer) GROUP BY ALL),
second_filters AS (
    SELECT *, unnest(range(32)) AS filter_no, unnest((SELECT conv2_bias FROM saved_network)) AS bias,
           unnest((SELECT [conv2_weight[160 * f + 1:160 * f + 160] FOR f IN range(32)] FROM saved_network)) AS taps
    FROM by_position),
second_layer AS (
    SELECT run_id, segment_id, p // 10 AS place, filter_no,
           greatest(0, max(bias + list_dot_product(taps, flat[16 * p + 1:16 * p + 160]))) AS value
    FROM (SELECT *, unnest(range(140)) AS p FROM second_filters) GROUP BY ALL),
units AS (
    SELECT *,
           unnest((SELECT [dense_weight[448 * u + 1:448 * u + 448] FOR u IN range(64)] FROM saved_network)) AS weights,
           unnest((SELECT dense_bias FROM saved_network)) AS bias,
           unnest((SELECT out_weight FROM saved_network)) AS share
    FROM (SELECT run_id, segment_id, list(value ORDER BY place, filter_no) AS flat FROM second_layer GROUP BY ALL)),
network_output AS (
    SELECT run_id, segment_id,
           sum(share * greatest(0, bias + list_dot_product(weights, flat))) + (SELECT out_bias FROM saved_network)
           AS predicted
    FROM units GROUP BY run_id, segment_id)"""

BOOSTING_SCORES = build_query(
    SEGMENTS,
    BOOSTED_PREDICTIONS,
    "SELECT *, time_to_failure - predicted AS residual FROM boosted",
)

BOOSTING_CURVE = build_query(
    SEGMENTS,
    BOOSTED_PREDICTIONS,
    """staged AS (
        SELECT round_no, time_to_failure
               - sum(node.amount) OVER (PARTITION BY run_id, segment_id ORDER BY round_no) AS error
        FROM walk WHERE node.feature = 'leaf')""",
    """SELECT round_no, count(error) AS n_segments, sqrt(avg(error ^ 2)) AS rmse
       FROM boosted_trees LEFT JOIN staged USING (round_no) GROUP BY round_no""",
)

BOOSTING_GRID = build_query(
    SEGMENTS,
    BOOSTED_PREDICTIONS,
    f"""SELECT {bin_index_sql("time_to_failure")} AS actual_bin, {bin_index_sql("predicted")} AS predicted_bin,
               count(*) AS n_segments, axis_min, axis_max
        FROM (SELECT *, min(time_to_failure) OVER () AS axis_min, max(time_to_failure) OVER () AS axis_max
              FROM boosted WHERE time_to_failure IS NOT NULL)
        GROUP BY ALL""",
)

NETWORK_SCORES = build_query(SEGMENTS, NETWORK_OUTPUT, "SELECT * FROM network_output")

MODEL_COMPARISON = build_query(
    SEGMENTS,
    BOOSTED_PREDICTIONS,
    NETWORK_OUTPUT,
    f"""SELECT run_id, count(*) AS n_segments, {error_metrics_sql("time_to_failure", "boosted.predicted", "boosting_")},
               {error_metrics_sql("time_to_failure", "network_output.predicted", "network_")}
        FROM boosted JOIN network_output USING (run_id, segment_id)
        WHERE time_to_failure IS NOT NULL GROUP BY run_id""",
)

WARNING_OUTCOMES = build_query(
    SEGMENTS,
    BOOSTED_PREDICTIONS,
    NETWORK_OUTPUT,
    CYCLES,
    """judged AS (
        SELECT run_id, segment_id * 1500 + 1499 AS position, time_to_failure, time_to_failure <= 2 AS due,
               unnest(['boosting', 'network']) AS model,
               unnest([boosted.predicted <= 2, network_output.predicted <= 2]) AS alarm
        FROM boosted JOIN network_output USING (run_id, segment_id) WHERE time_to_failure IS NOT NULL)""",
    """SELECT c.model, c.run_id, cycle_no, count(position) AS n_segments,
              count(*) FILTER (alarm AND due) AS n_timely_alarms, count(*) FILTER (alarm AND NOT due) AS n_false_alarms,
              max(time_to_failure) FILTER (alarm AND due) AS lead_seconds,
              CASE WHEN NOT ends_in_failure THEN 'open' WHEN count(*) FILTER (due) = 0 THEN 'unobserved'
                   WHEN n_timely_alarms > 0 THEN 'warned' ELSE 'missed' END AS outcome
       FROM (SELECT *, unnest(['boosting', 'network']) AS model FROM cycles) c LEFT JOIN judged
         ON judged.model = c.model AND judged.run_id = c.run_id AND position BETWEEN first_idx AND last_idx
       GROUP BY c.model, c.run_id, cycle_no, ends_in_failure""",
)

BOOSTING_GAINS = build_query(
    SEGMENTS,
    BOOSTED_PREDICTIONS,
    """residuals AS (
        SELECT run_id, segment_id, round_no, time_to_failure - coalesce(sum(node.amount) OVER (
            PARTITION BY run_id, segment_id ORDER BY round_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), 0) AS residual
        FROM walk WHERE node.feature = 'leaf' AND time_to_failure IS NOT NULL)""",
    """errors AS (
        SELECT round_no, node_no, node, count(*) * var_pop(residual) AS error
        FROM walk JOIN residuals USING (run_id, segment_id, round_no) GROUP BY ALL)""",
    """gains AS (
        SELECT split.node.feature AS feature, split.error - one.error - other.error AS gain
        FROM errors split
        JOIN errors one ON one.round_no = split.round_no AND one.node_no = split.node.left_node
        JOIN errors other ON other.round_no = split.round_no AND other.node_no = split.node.right_node)""",
    f"""by_feature AS (
        SELECT feature, count(gain) AS n_splits, coalesce(sum(gain), 0) AS total_gain,
               coalesce(avg(gain), 0) AS mean_gain
        FROM (SELECT unnest({list(SEGMENT_FEATURES)}) AS feature) LEFT JOIN gains USING (feature) GROUP BY feature)""",
    "SELECT *, coalesce(mean_gain / nullif(sum(mean_gain) OVER (), 0), 0) AS importance FROM by_feature",
)
