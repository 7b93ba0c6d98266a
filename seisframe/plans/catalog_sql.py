"""DuckDB SQL equivalents of the catalog queries, run against views of the stored tables."""

from seisframe.columns import EVENT_COLUMNS, EVENT_NUMERIC_COLUMNS, EVENT_TARGETS
from seisframe.plans.shared_sql import (
    UNPIVOTED_DENSITIES,
    UNPIVOTED_HISTOGRAMS,
    UNPIVOTED_SUMMARY,
    shuffle_split_cte,
    unpivot_cte,
    build_query,
)

_EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)

_VALIDATED_REPORTS = r"""
parsed AS (
    SELECT *, trim(date_text, ' ') AS bare, try_cast(string_split(time_text, ':') AS INT[]) AS clock,
        CASE WHEN regexp_full_match(date_text, '\d\d?/\d\d?/\d{4}') AND right(date_text, 4) BETWEEN '1678' AND '2261'
              AND regexp_full_match(time_text, '\d\d?:\d\d?:\d\d?')
              AND clock[1] < 24 AND clock[2] < 60 AND clock[3] <= 60
             THEN epoch(try_strptime(date_text, '%m/%d/%Y')) + clock[1] * 3600 + clock[2] * 60 + clock[3]
        END AS with_time,
        CASE WHEN regexp_extract(bare, '\d{4}') NOT BETWEEN '1678' AND '2261' THEN NULL
             WHEN regexp_full_match(
                 bare, '\d{4}-\d\d-\d\dT([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?(Z|[+-]((0\d|1[0-7]):[0-5]\d|18:00))?')
             THEN epoch_us(try_cast(regexp_replace(bare, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)) / 1e6
                  - coalesce(epoch(try_cast(ltrim(regexp_extract(bare, '[+-]\d\d:\d\d$'), '+') AS INTERVAL)), 0)
             WHEN regexp_full_match(bare, '\d{4}-\d\d-\d\d') THEN epoch(try_strptime(bare, '%Y-%m-%d'))
             WHEN regexp_full_match(bare, '\d{8}') THEN epoch(try_strptime(bare, '%Y%m%d'))
             WHEN regexp_full_match(bare, '\d{4}') THEN epoch(try_strptime(bare, '%Y'))
             WHEN regexp_full_match(bare, '\d\d?/\d\d?/\d{4}')
             THEN epoch(coalesce(try_strptime(bare, '%m/%d/%Y'), try_strptime(bare, '%d/%m/%Y')))
        END AS date_alone
    FROM reports),
judged AS (
    SELECT *, coalesce(with_time, date_alone) AS epoch_seconds,
        CASE WHEN with_time IS NOT NULL THEN 'primary' WHEN date_alone IS NOT NULL THEN 'fallback' ELSE 'none'
        END AS parse_rule,
        concat_ws(',', if(parse_rule = 'none', 'date', NULL),
                  if(isfinite(latitude), NULL, 'latitude'), if(isfinite(longitude), NULL, 'longitude'),
                  if(isfinite(magnitude), NULL, 'magnitude'), if(isfinite(depth), NULL, 'depth')) AS bad_fields
    FROM parsed),
clean AS (SELECT * FROM judged WHERE bad_fields = '')"""

CLEAN_REPORTS = f"reports AS (SELECT * FROM quake_catalog), {_VALIDATED_REPORTS}"
SPLIT_EVENTS = (
    f"{CLEAN_REPORTS}, {shuffle_split_cte('split_events', 'clean', 'row_id')}"
)

_CSV_FIELDS = """[if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field)
              FOR field IN regexp_extract_all(',' || {line}, ',((?:[^,"]|"[^"]*"?)*)', 1)]"""

_FILE_HEADERS = rf"""
file_lines AS (
    SELECT file_id, [line FOR line IN regexp_split_to_array(
        regexp_replace(coalesce(content, ''), '^\x{{FEFF}}', '') || chr(10), '\r?\n') IF line != ''] AS lines
    FROM catalog_files),
headers AS (
    SELECT *, {_CSV_FIELDS.format(line="coalesce(lines[1], '')")} AS names,
        [name FOR name IN ['Date', 'Depth', 'Latitude', 'Longitude', 'Magnitude', 'Time']
         IF NOT list_contains(names, name)] AS missing
    FROM file_lines)"""

_NUMBER_FIELDS = ", ".join(
    rf"try_cast(regexp_extract(fields[list_position(names, '{name.title()}')],"
    rf" '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) AS {name}"
    for name in EVENT_NUMERIC_COLUMNS
)

_FILE_RECORDS = f"""
records AS (
    SELECT file_id, names, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line
    FROM headers WHERE len(missing) = 0),
reports AS (
    SELECT file_id, record_no, fields[list_position(names, 'Date')] AS date_text,
           fields[list_position(names, 'Time')] AS time_text, {_NUMBER_FIELDS}
    FROM (SELECT *, {_CSV_FIELDS.format(line="line")} AS fields FROM records WHERE record_no > 0))"""

DROPPED_COUNTS = """
    count(*) AS n_before, count(*) FILTER (bad_fields != '') AS n_dropped,
    (20000 * n_dropped + n_before) // nullif(2 * n_before, 0) / 100 AS pct_dropped"""

HEADER_CHECK = build_query(
    _FILE_HEADERS,
    """SELECT file_id, coalesce(array_to_string(missing, ','), '') AS missing_columns, len(missing) = 0 AS is_valid,
              greatest(len(lines) - 1, 0) AS n_records
       FROM headers""",
)

FILE_EVENTS = build_query(
    _FILE_HEADERS,
    _FILE_RECORDS,
    _VALIDATED_REPORTS,
    f"SELECT file_id, record_no, {_EVENT_COLUMNS_SQL} FROM clean",
)

TIMESTAMPS = build_query(
    CLEAN_REPORTS, "SELECT row_id, parse_rule, epoch_seconds FROM judged"
)

CLEAN_EVENTS = build_query(
    CLEAN_REPORTS, f"SELECT row_id, {_EVENT_COLUMNS_SQL} FROM clean"
)

DROP_REPORT = build_query(
    CLEAN_REPORTS,
    f"""SELECT n_before, n_before - n_dropped AS n_kept, * EXCLUDE (n_before) FROM (
            SELECT {DROPPED_COUNTS},
                   count(*) FILTER (parse_rule = 'none') AS n_bad_date,
                   count(*) FILTER (regexp_matches(bad_fields, 'latitude|longitude')) AS n_bad_coordinate,
                   count(*) FILTER (regexp_matches(bad_fields, 'magnitude|depth')) AS n_bad_target,
                   count(*) FILTER (parse_rule = 'fallback') AS n_fallback
            FROM judged)""",
)

REJECTED_ROWS = build_query(
    CLEAN_REPORTS,
    "SELECT row_id, date_text, time_text, bad_fields FROM judged WHERE bad_fields != ''",
)

LATEST_REVISIONS = build_query(
    CLEAN_REPORTS,
    f"""SELECT event_code, row_id, reported_at, {_EVENT_COLUMNS_SQL} FROM clean WHERE event_code IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY event_code ORDER BY reported_at DESC, row_id DESC) = 1""",
)

SUMMARY = build_query(
    CLEAN_REPORTS,
    unpivot_cte("clean", EVENT_COLUMNS),
    UNPIVOTED_SUMMARY.format(columns=list(EVENT_COLUMNS)),
)

HISTOGRAMS = build_query(
    CLEAN_REPORTS,
    unpivot_cte("clean", EVENT_TARGETS),
    UNPIVOTED_HISTOGRAMS,
    "FROM histograms",
)

DENSITIES = build_query(
    CLEAN_REPORTS,
    unpivot_cte("clean", EVENT_TARGETS),
    UNPIVOTED_DENSITIES,
    "FROM densities",
)

EPICENTRE_GRID = build_query(
    CLEAN_REPORTS,
    """SELECT floor(longitude)::BIGINT AS lon_cell, floor(latitude)::BIGINT AS lat_cell, count(*) AS n_events,
              avg(magnitude) AS mean_magnitude, max(magnitude) AS max_magnitude
       FROM clean GROUP BY ALL""",
)

SPLIT = build_query(SPLIT_EVENTS, "SELECT row_id, split FROM split_events")

FOLDS = build_query(
    SPLIT_EVENTS,
    "SELECT row_id, (ntile(5) OVER (ORDER BY place) - 1)::INT AS fold FROM split_events WHERE split = 'train'",
)

SPLIT_SUMMARY = build_query(
    SPLIT_EVENTS,
    """SELECT split, target, count(*) AS n_events, min(value) AS min_value, max(value) AS max_value,
              avg(value) AS mean_value
       FROM (SELECT split, unnest(['magnitude', 'depth']) AS target, unnest([magnitude, depth]) AS value
             FROM split_events)
       GROUP BY ALL""",
)

AFTERSHOCK_LINEAGE = build_query(
    CLEAN_REPORTS,
    """parents AS (
        SELECT event.row_id,
               first(other.row_id ORDER BY other.magnitude DESC, other.epoch_seconds, other.row_id) AS parent_id
        FROM clean event
        JOIN clean other ON other.epoch_seconds BETWEEN event.epoch_seconds - 30 * 86400 AND event.epoch_seconds
        WHERE (other.epoch_seconds, other.row_id) < (event.epoch_seconds, event.row_id)
          AND other.magnitude >= event.magnitude
          AND sin(radians(event.latitude - other.latitude) / 2) ^ 2
              + cos(radians(event.latitude)) * cos(radians(other.latitude))
              * sin(radians(event.longitude - other.longitude) / 2) ^ 2 <= sin(100 / 6371 / 2) ^ 2
        GROUP BY 1)""",
    """lineage AS (
        SELECT row_id, NULL::BIGINT AS parent_id, row_id AS mainshock_id, 0 AS generation
        FROM clean ANTI JOIN parents USING (row_id)
        UNION ALL
        SELECT parents.*, mainshock_id, generation + 1
        FROM lineage JOIN parents ON parents.parent_id = lineage.row_id)""",
    "SELECT *, count(*) OVER (PARTITION BY mainshock_id) AS sequence_size FROM lineage",
)
