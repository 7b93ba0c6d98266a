"""DuckDB reference queries for the streaming jobs' output after a stored table has been fully replayed."""

from seisframe.columns import SEGMENT_FEATURES
from seisframe.plans.catalog_sql import CLEAN_REPORTS, DROPPED_COUNTS
from seisframe.plans.failure_time_sql import BOOSTED_PREDICTIONS, NETWORK_OUTPUT
from seisframe.plans.forest_sql import SCORED_EVENTS
from seisframe.plans.shared_sql import error_metrics_sql, build_query
from seisframe.plans.signal_sql import (
    CHUNK_SAMPLES,
    CHUNK_SEGMENTS,
    FEATURE_COLUMNS,
    segments_cte,
)

FEATURES = build_query(
    CHUNK_SEGMENTS, f"SELECT run_id, segment_id, {FEATURE_COLUMNS} FROM segments"
)

EXTENDED_FEATURES = build_query(
    CHUNK_SEGMENTS,
    f"""SELECT run_id, segment_id, {", ".join(SEGMENT_FEATURES)}, list_avg([abs(x::DOUBLE) FOR x IN wave]) AS mean_abs,
               list_avg([(x - mean) ^ 4 FOR x IN wave]) / nullif(std, 0) ^ 4 - 3 AS kurtosis,
               list_aggregate(wave::DOUBLE[], 'quantile_cont', 0.75)
               - list_aggregate(wave::DOUBLE[], 'quantile_cont', 0.25) AS iqr,
               wave[-1]::DOUBLE - wave[1] AS net_change, time_to_failure
        FROM segments""",
)

OPEN_SEGMENTS = build_query(
    CHUNK_SAMPLES,
    """received AS (
        SELECT run_id, sample_idx // 1500 AS segment_id, list(sample_idx) AS positions, max(received_at) AS latest
        FROM chunk_samples GROUP BY ALL HAVING count(*) < 1500)""",
    """SELECT run_id, segment_id, len(positions) AS n_received,
              [i FOR i IN range(segment_id * 1500, (segment_id + 1) * 1500) IF NOT list_contains(positions, i)][1]
              AS first_missing_idx,
              latest AS last_received_at
       FROM received""",
)

LATE_CHUNKS = build_query(
    CHUNK_SAMPLES,
    """judged AS (
        SELECT run_id, first_idx, len(acoustic_data) AS n, coalesce(first_idx + 3000 < max(first_idx) OVER (
            PARTITION BY run_id ORDER BY epoch_us(received_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ), false) AS late
        FROM chunks WHERE len(acoustic_data) > 0)""",
    "on_time AS (SELECT * FROM chunk_samples JOIN judged USING (run_id, first_idx) WHERE NOT late)",
    segments_cte("on_time"),
    """SELECT run_id, count(*) AS n_chunks, count(*) FILTER (late) AS n_late_chunks,
              coalesce(sum(n) FILTER (late), 0)::BIGINT AS n_late_samples,
              (SELECT count(*) FROM segments WHERE segments.run_id = judged.run_id) AS n_segments
       FROM judged GROUP BY run_id""",
)

ARCHIVE = build_query(
    CHUNK_SAMPLES,
    "SELECT run_id, sample_idx, acoustic_data, time_to_failure FROM chunk_samples",
)

BOOSTING_SCORES = build_query(
    CHUNK_SEGMENTS,
    BOOSTED_PREDICTIONS,
    "SELECT run_id, segment_id, predicted, ready_at FROM boosted JOIN segments USING (run_id, segment_id)",
)

NETWORK_SCORES = build_query(
    CHUNK_SEGMENTS, NETWORK_OUTPUT, "SELECT * FROM network_output"
)

RUN_ERRORS = build_query(
    CHUNK_SEGMENTS,
    BOOSTED_PREDICTIONS,
    f"""SELECT run_id, count(*) AS n_segments, {error_metrics_sql("time_to_failure", "predicted")}
        FROM boosted WHERE time_to_failure IS NOT NULL GROUP BY run_id""",
)

MONTHLY_DROP_REPORT = build_query(
    CLEAN_REPORTS,
    f"""SELECT strftime(make_timestamp(epoch_us(reported_at)), '%Y-%m') AS report_month, {DROPPED_COUNTS}
        FROM judged GROUP BY report_month""",
)

FOREST_SCORES = build_query(
    SCORED_EVENTS, "SELECT row_id, predicted_magnitude, predicted_depth FROM scored"
)

MONITOR_WINDOWS = build_query(
    CHUNK_SAMPLES,
    """in_windows AS (
        SELECT *, acoustic_data::BIGINT AS value, epoch_us(received_at) // 1000000 - unnest(range(5)) AS start
        FROM chunk_samples)""",
    """SELECT run_id, make_timestamp(start * 1000000) AS window_start, count(DISTINCT first_idx) AS n_chunks,
              count(*) AS n_samples, count(value) AS n_amplitudes, avg(value) AS mean,
              sqrt(count(value) * sum(value * value) - sum(value) * sum(value)) / count(value) AS std,
              max(abs(value))::INT AS peak
       FROM in_windows GROUP BY run_id, start""",
)
