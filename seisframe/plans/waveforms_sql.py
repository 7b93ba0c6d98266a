"""DuckDB SQL versions of the waveform queries, run against views of the stored tables."""

from seisframe.plans.shared_sql import build_query
from seisframe.plans.signal_sql import (
    FILE_SAMPLES,
    CONCATENATED_SIGNAL_SEGMENTS,
    SEGMENTS,
    SPLIT_SEGMENTS,
    segments_cte,
)

_FLOAT_COLUMNS = "wave::FLOAT[] AS wave, time_to_failure::FLOAT AS time_to_failure"

_SCALER = """
scaler AS (
    SELECT count(*) // 1500 AS n_segments, count(*) AS n_samples, avg(amplitude) AS mean, stddev_pop(amplitude) AS std
    FROM (SELECT unnest(wave) AS amplitude FROM split_segments WHERE split = 'train'))"""

FIRST_LAYER = """
inputs AS (SELECT run_id, segment_id, wave, (SELECT saved_network FROM saved_network) AS net FROM segments),
filtered AS (
    SELECT run_id, segment_id, [(x - net.scale_mean) / net.scale_std FOR x IN wave] AS z,
           unnest(range(16))::INT AS filter_no, unnest(net.conv1_bias) AS bias,
           unnest([net.conv1_weight[10 * f + 1:10 * f + 10] FOR f IN range(16)]) AS taps
    FROM inputs),
first_layer AS (
    SELECT run_id, segment_id, filter_no,
           [greatest(0, list_max(responses[10 * j + 1:10 * j + 10])) FOR j IN range(149)] AS pooled
    FROM (SELECT *, [bias + list_dot_product(taps, z[p + 1:p + 10]) FOR p IN range(1490)] AS responses
          FROM filtered))"""

FILE_WAVEFORMS = build_query(
    FILE_SAMPLES,
    segments_cte("file_samples"),
    f"SELECT run_id, segment_id, {_FLOAT_COLUMNS} FROM segments",
)

FULL_SIZE_WAVEFORMS = build_query(
    CONCATENATED_SIGNAL_SEGMENTS, f"SELECT segment_id, {_FLOAT_COLUMNS} FROM segments"
)

EXAMPLES = build_query(
    SEGMENTS,
    """examples AS (
        SELECT * FROM segments
        QUALIFY row_number() OVER (ORDER BY run_id, segment_id) IN (1, least(6, count(*) OVER ())))""",
    """SELECT run_id, segment_id, unnest(range(1500))::INT AS sample_offset, unnest(wave) AS amplitude, time_to_failure
       FROM examples""",
)

SCALER = build_query(SPLIT_SEGMENTS, _SCALER, "SELECT * FROM scaler")

NORMALIZED = build_query(
    SPLIT_SEGMENTS,
    _SCALER,
    """SELECT run_id, segment_id, split,
              CASE WHEN fitted.std > 0 THEN [((x - fitted.mean) / fitted.std)::FLOAT FOR x IN wave] END AS wave,
              time_to_failure::FLOAT AS time_to_failure
       FROM (SELECT *, (SELECT scaler FROM scaler) AS fitted FROM split_segments)""",
)

MAX_POOLED = build_query(
    SEGMENTS,
    """SELECT run_id, segment_id, [list_max(wave[10 * j + 1:10 * j + 10])::FLOAT FOR j IN range(150)] AS pooled
       FROM segments""",
)

FILTER_RESPONSES = build_query(SEGMENTS, FIRST_LAYER, "SELECT * FROM first_layer")
