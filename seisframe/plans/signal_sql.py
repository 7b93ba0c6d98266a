"""DuckDB SQL versions of the signal queries, run against views of the stored tables."""

from seisframe.columns import LABEL, SEGMENT_FEATURES
from seisframe.plans.shared_sql import (
    UNPIVOTED_DENSITIES,
    UNPIVOTED_HISTOGRAMS,
    UNPIVOTED_SUMMARY,
    shuffle_split_cte,
    unpivot_cte,
    build_query,
)

FEATURE_COLUMNS = ", ".join((*SEGMENT_FEATURES, LABEL))


def segments_cte(samples_table: str, size: int | str = 1500, extra: str = "") -> str:
    """Build the ``segments`` CTE (full segments with statistics, label and ``wave``) and its ``labelled`` subset."""
    return f"""
segments AS (
    SELECT {size} AS size, run_id, sample_idx // {size} AS segment_id, {extra}
           avg(acoustic_data) AS mean,
           sqrt(count(*) * sum(acoustic_data::INT * acoustic_data) - sum(acoustic_data) * sum(acoustic_data))
           / count(*) AS std,
           max(acoustic_data)::DOUBLE AS max, min(acoustic_data)::DOUBLE AS min,
           quantile_cont(acoustic_data::DOUBLE, 0.5) AS median,
           quantile_cont(acoustic_data::DOUBLE, 0.01) AS p01, quantile_cont(acoustic_data::DOUBLE, 0.99) AS p99,
           max(time_to_failure) FILTER ((sample_idx + 1) % {size} = 0 AND isfinite(time_to_failure)) AS time_to_failure,
           list(acoustic_data ORDER BY sample_idx) AS wave
    FROM {samples_table} GROUP BY 1, 2, 3 HAVING count(acoustic_data) = {size}),
labelled AS (SELECT * FROM segments WHERE time_to_failure IS NOT NULL)"""


SEGMENTS = segments_cte("acoustic_samples")
SPLIT_SEGMENTS = f"{SEGMENTS}, {shuffle_split_cte('split_segments', 'labelled', 'run_id, segment_id')}"

CONCATENATED_SIGNAL_SEGMENTS = f"""
one_signal AS (
    SELECT 0 AS run_id, row_number() OVER (ORDER BY samples.run_id, samples.sample_idx) - 1 AS sample_idx,
           acoustic_data, time_to_failure
    FROM acoustic_samples samples WHERE acoustic_data IS NOT NULL),
{segments_cte("one_signal", 150000)}"""

FILE_SAMPLES = r"""
file_lines AS (
    SELECT file_id, run_id, file_no,
           [line FOR line IN regexp_split_to_array(content || chr(10), '\r?\n') IF line != ''] AS lines,
           list_position(['acoustic_data,time_to_failure', 'time_to_failure,acoustic_data'], lines[1]) AS amplitude_at
    FROM signal_files),
sample_texts AS (
    SELECT * EXCLUDE (line), trim(split_part(line, ',', amplitude_at), ' ') AS amplitude,
           trim(split_part(line, ',', 3 - amplitude_at), ' ') AS label
    FROM (SELECT * EXCLUDE (lines), generate_subscripts(lines, 1) - 2 AS line_no, unnest(lines) AS line
          FROM file_lines WHERE amplitude_at > 0)
    WHERE line_no >= 0),
file_samples AS (
    SELECT file_id, line_no, run_id,
           row_number() OVER (PARTITION BY run_id ORDER BY file_no, line_no) - 1 AS sample_idx,
           CASE WHEN regexp_full_match(amplitude, '[+-]?\d+') THEN try_cast(amplitude AS SMALLINT) END AS acoustic_data,
           CASE WHEN regexp_full_match(label, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                 AND isfinite(try_cast(label AS DOUBLE)) THEN try_cast(label AS DOUBLE) END AS time_to_failure
    FROM sample_texts)"""

CHUNK_SAMPLES = """
chunks AS (
    SELECT DISTINCT ON (run_id, first_idx) * FROM signal_chunks WHERE len(acoustic_data) = len(time_to_failure)),
chunk_samples AS (
    SELECT run_id, first_idx, received_at, first_idx + generate_subscripts(chunks.acoustic_data, 1) - 1 AS sample_idx,
           unnest(chunks.acoustic_data) AS acoustic_data, unnest(chunks.time_to_failure) AS time_to_failure
    FROM chunks)"""

CHUNK_SEGMENTS = f"{CHUNK_SAMPLES}, {segments_cte('chunk_samples', extra='max(received_at) AS ready_at,')}"

INDEXED_SAMPLES = build_query(
    FILE_SAMPLES,
    "SELECT run_id, sample_idx, acoustic_data, time_to_failure FROM file_samples",
)

FILE_CHECK = build_query(
    FILE_SAMPLES,
    """SELECT file_id, run_id, coalesce(amplitude_at > 0, false) AS header_ok, count(line_no) AS n_samples,
              n_samples - count(acoustic_data) AS n_bad_amplitude,
              n_samples - count(time_to_failure) AS n_missing_label,
              min(line_no) FILTER (acoustic_data IS NULL) AS first_bad_sample,
              header_ok AND n_bad_amplitude = 0 AS is_valid
       FROM file_lines LEFT JOIN file_samples USING (file_id, run_id) GROUP BY file_id, run_id, amplitude_at""",
)

RUN_CHECK = build_query(
    SEGMENTS,
    "yields AS (SELECT run_id, count(*) AS n FROM segments GROUP BY run_id)",
    """SELECT run_id, count(*) AS n_rows, max(sample_idx) + 1 - n_rows AS n_missing_positions,
              n_rows - count(acoustic_data) AS n_null_amplitudes,
              n_rows - count(*) FILTER (isfinite(time_to_failure)) AS n_missing_labels,
              coalesce(max(n), 0) AS n_full_segments, n_rows - 1500 * n_full_segments AS n_unused_rows,
              n_full_segments > 0 AS is_usable
       FROM acoustic_samples LEFT JOIN yields USING (run_id) GROUP BY run_id""",
)

CHUNK_CHECK = """
SELECT run_id, first_idx, count(*) AS n_copies,
       max(len(acoustic_data))::INT AS n_amplitudes, max(len(time_to_failure))::INT AS n_labels,
       CASE WHEN n_amplitudes IS NULL OR n_labels IS NULL THEN 'missing_list'
            WHEN n_amplitudes != n_labels THEN 'length_mismatch' WHEN n_labels = 0 THEN 'empty' ELSE 'ok' END AS status
FROM signal_chunks GROUP BY run_id, first_idx"""

FEATURES = build_query(
    SEGMENTS, f"SELECT run_id, segment_id, {FEATURE_COLUMNS} FROM segments"
)

FULL_SIZE_FEATURES = build_query(
    CONCATENATED_SIGNAL_SEGMENTS, f"SELECT segment_id, {FEATURE_COLUMNS} FROM segments"
)

FEATURES_BY_SIZE = build_query(
    "sized AS (SELECT *, unnest([1500, 15000, 150000]) AS length FROM acoustic_samples)",
    segments_cte("sized", "length"),
    f"SELECT size AS segment_size, run_id, segment_id, {FEATURE_COLUMNS} FROM segments",
)

FILE_FEATURES = build_query(
    FILE_SAMPLES,
    segments_cte("file_samples"),
    f"SELECT run_id, segment_id, {FEATURE_COLUMNS} FROM segments",
)

FEATURE_LINES = f"""
SELECT row_number() OVER (ORDER BY run_id, segment_id) - 1 AS line_no, * EXCLUDE (run_id, segment_id)
FROM ({FILE_FEATURES})"""

DAILY_FEATURES = build_query(
    CHUNK_SEGMENTS,
    f"""SELECT run_id, segment_id, {FEATURE_COLUMNS}, make_timestamp(epoch_us(ready_at))::DATE AS completed_on
        FROM segments""",
)

SPIKE_STATISTICS = build_query(
    SEGMENTS,
    """moments AS (
        SELECT *, list_avg([(x - mean) ^ 3 FOR x IN wave]) AS m3, list_avg([(x - mean) ^ 4 FOR x IN wave]) AS m4
        FROM segments)""",
    """SELECT run_id, segment_id, m3 / nullif(std, 0) ^ 3 AS skewness, m4 / nullif(std, 0) ^ 4 - 3 AS kurtosis,
              sqrt(list_avg([x ^ 2 FOR x IN wave])) AS rms,
              list_avg([abs(wave[i + 1]::INT - wave[i]) FOR i IN range(1, 1500)]) AS mean_abs_change
       FROM moments""",
)

SUMMARY = build_query(
    SEGMENTS,
    unpivot_cte("segments", (*SEGMENT_FEATURES, LABEL)),
    UNPIVOTED_SUMMARY.format(columns=[*SEGMENT_FEATURES, LABEL]),
)

TOP_SPIKES = build_query(
    SEGMENTS,
    "peaks AS (SELECT *, [abs(x::INT) FOR x IN wave] AS heights, list_max(heights) AS peak FROM segments)",
    """SELECT row_number() OVER (ORDER BY peak DESC, run_id, segment_id)::INT AS spike_rank, run_id, segment_id, peak,
              segment_id * 1500 + list_position(heights, peak) - 1 AS peak_idx, time_to_failure
       FROM peaks QUALIFY spike_rank <= 100""",
)

LABEL_HISTOGRAM = build_query(
    SEGMENTS,
    unpivot_cte("labelled", [LABEL]),
    UNPIVOTED_HISTOGRAMS,
    "SELECT * EXCLUDE (column_name) FROM histograms",
)

LABEL_DENSITY = build_query(
    SEGMENTS,
    unpivot_cte("labelled", [LABEL]),
    UNPIVOTED_DENSITIES,
    "SELECT * EXCLUDE (column_name) FROM densities",
)

VOLATILITY_GRID = build_query(
    SEGMENTS,
    """SELECT floor(std)::BIGINT AS std_cell, floor(time_to_failure)::BIGINT AS label_cell, count(*) AS n_segments
       FROM labelled GROUP BY ALL""",
)

LABEL_CORRELATIONS = build_query(
    SEGMENTS,
    " UNION ALL ".join(
        f"""SELECT '{name}' AS feature, count(*) AS n_segments,
                   nullif(corr("{name}", time_to_failure), 'NaN') AS correlation FROM labelled"""
        for name in SEGMENT_FEATURES
    ),
)

PRECURSOR_PROFILE = build_query(
    SEGMENTS,
    """SELECT floor(time_to_failure)::BIGINT AS seconds_left, count(*) AS n_segments, avg(std) AS mean_std,
              avg(p01) AS mean_p01, avg(p99) AS mean_p99, avg(min) AS mean_min, avg(max) AS mean_max
       FROM labelled GROUP BY ALL""",
)

SPLIT = build_query(
    SPLIT_SEGMENTS, "SELECT run_id, segment_id, split FROM split_segments"
)

SPLIT_SUMMARY = build_query(
    SPLIT_SEGMENTS,
    """SELECT split, 'time_to_failure' AS target, count(*) AS n_segments, min(time_to_failure) AS min_value,
              max(time_to_failure) AS max_value, avg(time_to_failure) AS mean_value
       FROM split_segments GROUP BY split""",
)

TIME_SPLIT = build_query(
    SEGMENTS,
    """SELECT run_id, segment_id,
              if(row_number() OVER (PARTITION BY run_id ORDER BY segment_id DESC)
                 <= (count(*) OVER (PARTITION BY run_id) + 4) // 5, 'test', 'train') AS split
       FROM labelled""",
)

CYCLES = """
rises AS (
    SELECT *, abs(acoustic_data::INT) AS height,
           time_to_failure > lag(time_to_failure, 1, 'inf') OVER (PARTITION BY run_id ORDER BY sample_idx) AS rise
    FROM acoustic_samples WHERE isfinite(time_to_failure)),
cycles AS (
    SELECT run_id, cycle_no, min(sample_idx) AS first_idx, max(sample_idx) AS last_idx,
           arg_min(time_to_failure, sample_idx) AS first_label, arg_max(time_to_failure, sample_idx) AS last_label,
           count(*) AS n_samples, max(height) AS peak,
           first(sample_idx ORDER BY height DESC, sample_idx) FILTER (height IS NOT NULL) AS peak_idx,
           cycle_no < max(cycle_no) OVER (PARTITION BY run_id) AS ends_in_failure
    FROM (SELECT *, (sum(rise::INT) OVER (PARTITION BY run_id ORDER BY sample_idx))::BIGINT AS cycle_no FROM rises)
    GROUP BY run_id, cycle_no)"""

FAILURE_CYCLES = build_query(CYCLES, "SELECT * FROM cycles")

SHAPE_FEATURES = build_query(
    SEGMENTS,
    """moments AS (
        SELECT *, list_avg([(x - mean) ^ 3 FOR x IN wave]) AS m3, list_avg([(x - mean) ^ 4 FOR x IN wave]) AS m4,
               [abs(x::DOUBLE) FOR x IN wave] AS sizes, sqrt(list_avg([x ^ 2 FOR x IN wave])) AS rms
        FROM segments)""",
    f"""SELECT run_id, segment_id, {", ".join(SEGMENT_FEATURES)}, list_avg(sizes) AS mean_abs, rms,
               list_max(sizes) / nullif(rms, 0) AS crest_factor,
               m3 / nullif(std, 0) ^ 3 AS skewness, m4 / nullif(std, 0) ^ 4 - 3 AS kurtosis,
               wave[-1]::DOUBLE - wave[1] AS net_change,
               len([x FOR x IN wave IF x IN (-32768, 32767)]) AS n_overloaded, time_to_failure
        FROM moments""",
)

DETRENDED_SEGMENTS = """
detrended AS (
    SELECT *, acoustic_data - avg(acoustic_data) OVER (
        PARTITION BY run_id ORDER BY sample_idx RANGE 1999 PRECEDING) AS value
    FROM acoustic_samples WHERE acoustic_data IS NOT NULL),
detrended_segments AS (
    SELECT run_id, sample_idx // 1500 AS segment_id, list(value) AS wave,
           max(time_to_failure) FILTER (sample_idx % 1500 = 1499 AND isfinite(time_to_failure)) AS time_to_failure
    FROM detrended GROUP BY 1, 2 HAVING count(*) = 1500)"""

DETRENDED_FEATURES = build_query(
    DETRENDED_SEGMENTS,
    """described AS (
        SELECT run_id, segment_id, time_to_failure, list_avg(wave) AS mean, list_stddev_pop(wave) AS std,
               list_max(wave) AS max, list_min(wave) AS min, list_aggregate(wave, 'quantile_cont', 0.5) AS median,
               list_aggregate(wave, 'quantile_cont', 0.01) AS p01, list_aggregate(wave, 'quantile_cont', 0.99) AS p99,
               list_avg([abs(x) FOR x IN wave]) AS mean_abs
        FROM detrended_segments)""",
    f"""SELECT run_id, segment_id,
               {", ".join(f"if(abs({name}) < 1e-9, 0, {name}) AS {name}" for name in (*SEGMENT_FEATURES, "mean_abs"))},
               time_to_failure
        FROM described""",
)

BURSTS = build_query(
    """levels AS (
        SELECT *, sum(energy) OVER short * count(*) OVER long AS short_level,
               sum(energy) OVER long * count(*) OVER short AS long_level,
               count(*) OVER long >= 250 AND 2 * short_level > 3 * long_level AS active
        FROM (SELECT *, acoustic_data::BIGINT * acoustic_data AS energy FROM acoustic_samples) WHERE energy >= 0
        WINDOW short AS (PARTITION BY run_id ORDER BY sample_idx RANGE 19 PRECEDING),
               long AS (PARTITION BY run_id ORDER BY sample_idx RANGE 499 PRECEDING))""",
    """openings AS (
        SELECT *, (lag(active) OVER run AND sample_idx - lag(sample_idx) OVER run <= 20) IS NOT TRUE AS opens
        FROM levels WINDOW run AS (PARTITION BY run_id ORDER BY sample_idx))""",
    """stretches AS (
        SELECT *, max(sample_idx) FILTER (opens) OVER (PARTITION BY run_id ORDER BY sample_idx) AS first_idx
        FROM openings WHERE active)""",
    """SELECT run_id, first_idx, max(sample_idx) AS last_idx, count(*) AS n_samples, sum(energy)::BIGINT AS energy,
              max(abs(acoustic_data::INT)) AS peak, first(sample_idx ORDER BY energy DESC, sample_idx) AS peak_idx,
              max(time_to_failure) FILTER (opens AND isfinite(time_to_failure)) AS time_to_failure
       FROM stretches GROUP BY run_id, first_idx HAVING bool_or(short_level > 3 * long_level)""",
)

STORE_INVENTORY = build_query(
    FILE_SAMPLES,
    """SELECT run_id, sample_idx // 1500 AS segment_id, count(*) AS n_samples, count(acoustic_data) AS n_amplitudes,
              count(time_to_failure) AS n_labels, n_amplitudes = 1500 AS is_full,
              first(file_no ORDER BY sample_idx) AS first_file_no, last(file_no ORDER BY sample_idx) AS last_file_no,
              coalesce(sum(acoustic_data * (sample_idx % 1500 + 1)), 0)::BIGINT AS checksum,
              last(time_to_failure ORDER BY sample_idx) AS time_to_failure
       FROM file_samples JOIN (SELECT file_id, file_no FROM signal_files) USING (file_id) GROUP BY 1, 2""",
)
