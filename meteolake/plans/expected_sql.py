"""DuckDB SQL stating what the jobs return, used to check them on the bundled snapshots.

Each constant is one query over the snapshot tables registered as views under their
table names. They restate the rules independently of the Spark code: cleaning of
landed readings, deduplication, rollups, merges, views and dashboard measures. All
instants are UTC; the evaluation instants are those of the feed (see settings).
"""

# Unicode white space as Python's str.isspace() defines it, as DuckDB trim characters.
_WS = " || ".join(f"chr({c})" for c in (
    9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760,
    8192, 8193, 8194, 8195, 8196, 8197, 8198, 8199, 8200, 8201, 8202,
    8232, 8233, 8239, 8287, 12288))
_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
_BEARING = r"\(([+-]?[0-9]+(\.[0-9]+)?)"
_WALL = r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}"
AS_OF = "TIMESTAMP '2026-04-15 00:00:00'"
SNAPSHOT_AS_OF = "TIMESTAMP '2026-04-14 12:30:00'"

_CLEANED_TEMPLATE = f"""
WITH src AS ({{source}}), t AS (
  SELECT *,
    trim(site_id, {_WS}) AS t_site, trim(site_name, {_WS}) AS t_name,
    trim(lat, {_WS}) AS t_lat, trim(lon, {_WS}) AS t_lon, trim(value, {_WS}) AS t_value,
    CASE WHEN requested IS NULL OR trim(requested, {_WS}) = '' THEN parameter ELSE requested END AS name
  FROM src
), m AS (
  SELECT *,
    CASE name WHEN 'accumulated_rain_1h' THEN 'rainfall' WHEN 'currentTemp' THEN 'temperature'
              WHEN 'heat_index' THEN 'heat-index' WHEN 'currentPres' THEN 'pressure'
              WHEN 'wind_speed' THEN 'wind-speed' WHEN 'wind_direction' THEN 'wind-direction'
              ELSE name END AS measure
  FROM t
), n AS (
  SELECT *,
    CASE WHEN t_value IS NULL OR t_value = '' OR upper(t_value) IN ('NA', 'N/A', 'NULL', '-') THEN NULL
         WHEN measure = 'wind-direction' AND regexp_matches(t_value, '{_BEARING}')
           THEN regexp_extract(t_value, '{_BEARING}', 1)
         WHEN regexp_full_match(t_value, '{_NUM}') THEN t_value END AS num_text,
    trim(replace(coalesce(readable_unit, ''), chr(65533), '°'), {_WS}) AS u0
  FROM m
), v AS (
  SELECT *,
    try_cast(num_text AS DOUBLE) AS value_num,
    CASE WHEN regexp_full_match(t_site, '[+-]?[0-9]+') THEN try_cast(t_site AS BIGINT) END AS c_site_id,
    CASE WHEN regexp_full_match(t_lat, '{_NUM}') THEN try_cast(t_lat AS DOUBLE) END AS c_lat,
    CASE WHEN regexp_full_match(t_lon, '{_NUM}') THEN try_cast(t_lon AS DOUBLE) END AS c_lon,
    CASE WHEN regexp_full_match(observed_at, '{_WALL}')
         THEN try_strptime(observed_at, '%Y-%m-%d %H:%M:%S') - INTERVAL 8 HOUR END AS c_observed_at,
    CASE WHEN u0 = '' OR lower(u0) = 'mslp'
           THEN coalesce(CASE measure WHEN 'rainfall' THEN 'mm' WHEN 'temperature' THEN '°C'
                                      WHEN 'heat-index' THEN '°C' WHEN 'humidity' THEN '%'
                                      WHEN 'pressure' THEN 'hPa' WHEN 'wind-speed' THEN 'm/s'
                                      WHEN 'wind-direction' THEN '°' END, u0)
         WHEN contains(u0, 'C') AND NOT contains(u0, '°') THEN '°C' ELSE u0 END AS c_unit,
    CASE measure WHEN 'rainfall' THEN 1 WHEN 'temperature' THEN 2 WHEN 'heat-index' THEN 3
                 WHEN 'humidity' THEN 4 WHEN 'pressure' THEN 5 WHEN 'wind-speed' THEN 6
                 WHEN 'wind-direction' THEN 7 ELSE 8 END AS rank
  FROM n
), f AS (
  SELECT *,
    CASE WHEN measure IN ('temperature', 'heat-index', 'humidity') AND value_num = 0 THEN NULL
         WHEN measure = 'pressure' AND value_num <= 0 THEN NULL ELSE value_num END AS value_clean
  FROM v
), q AS (
  SELECT *,
    CASE WHEN value_clean IS NULL THEN NULL ELSE try_cast(num_text AS DECIMAL(10, 3)) END AS value_dec,
    value_clean IS NOT NULL AND try_cast(num_text AS DECIMAL(10, 3)) IS NULL AS overflow
  FROM f
)
SELECT *,
  CASE WHEN site_id IS NULL OR site_name IS NULL OR lat IS NULL OR lon IS NULL OR parameter IS NULL
            OR observed_at IS NULL OR readable_unit IS NULL THEN 'missing_field'
       WHEN c_lat IS NULL OR c_lon IS NULL THEN 'bad_coordinate'
       WHEN c_site_id IS NULL THEN 'bad_id'
       WHEN c_observed_at IS NULL THEN 'bad_time'
       WHEN measure IS NULL OR measure NOT IN ('rainfall', 'temperature', 'heat-index', 'humidity', 'pressure',
                                               'wind-speed', 'wind-direction') THEN 'unknown_measure'
       WHEN length(t_name) > 255 THEN 'name_too_long'
       WHEN c_lat < -90 OR c_lat > 90 OR c_lon < -180 OR c_lon > 180 THEN 'out_of_range'
       WHEN overflow THEN 'value_overflow' END AS reject_reason
FROM q
"""

CLEANED_READINGS_SQL = _CLEANED_TEMPLATE.replace("{source}", """
  SELECT DISTINCT poll_id, requested, seq, site_id, site_name, lat, lon, parameter, readable_unit,
         observed_at, value
  FROM raw_reading""")

CANONICAL_PARAMETERS_SQL = f"""
SELECT poll_id, requested, seq, measure AS parameter FROM ({CLEANED_READINGS_SQL})
"""

SANITIZED_UNITS_SQL = f"""
SELECT poll_id, requested, seq, c_unit AS unit FROM ({CLEANED_READINGS_SQL})
"""

PARSED_VALUES_SQL = f"""
SELECT poll_id, requested, seq, value_num FROM ({CLEANED_READINGS_SQL})
WHERE measure IS DISTINCT FROM 'wind-direction'
"""

WIND_BEARINGS_SQL = f"""
SELECT poll_id, requested, seq, value_num FROM ({CLEANED_READINGS_SQL}) WHERE measure = 'wind-direction'
"""

FAULT_FREE_VALUES_SQL = f"""
SELECT poll_id, requested, seq, value_clean AS value_num FROM ({CLEANED_READINGS_SQL})
"""

NORMALIZED_STATIONS_SQL = f"""
SELECT poll_id, requested, seq, c_site_id AS site_id, t_name AS site_name, c_lat AS latitude, c_lon AS longitude
FROM ({CLEANED_READINGS_SQL})
"""

OBSERVED_INSTANTS_SQL = f"""
SELECT poll_id, requested, seq, c_observed_at AS observed_at FROM ({CLEANED_READINGS_SQL})
"""

QUANTIZED_VALUES_SQL = f"""
SELECT poll_id, requested, seq, value_dec AS value, overflow FROM ({CLEANED_READINGS_SQL})
"""

ELEMENT_VERDICTS_SQL = f"""
SELECT poll_id, requested, seq, reject_reason FROM ({CLEANED_READINGS_SQL})
"""

POLL_GATE_SQL = f"""
WITH per AS (
  SELECT poll_id, requested, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_rows
  FROM ({CLEANED_READINGS_SQL}) GROUP BY poll_id, requested
)
SELECT poll_id, count(*) AS requested_measures, count(*) FILTER (WHERE valid_rows = 0) AS empty_measures,
       count(*) FILTER (WHERE valid_rows = 0) = 0 AS proceed
FROM per GROUP BY poll_id
"""

ARRIVAL_POSITIONS_SQL = f"""
SELECT poll_id, requested, seq,
       row_number() OVER (PARTITION BY poll_id ORDER BY rank, requested, seq) AS arrival
FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
"""

CLEAN_FACTS_SQL = f"""
SELECT site_id, observed_at, parameter, value, unit, {AS_OF} AS ingested_at FROM (
  SELECT c_site_id AS site_id, c_observed_at AS observed_at, measure AS parameter, value_dec AS value,
         c_unit AS unit,
         row_number() OVER (PARTITION BY c_site_id, c_observed_at, measure
                            ORDER BY poll_id ASC, rank DESC, requested DESC, seq DESC) AS rn
  FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

CLEAN_STATIONS_SQL = f"""
SELECT site_id, site_name, latitude, longitude FROM (
  SELECT c_site_id AS site_id, t_name AS site_name, c_lat AS latitude, c_lon AS longitude,
         row_number() OVER (PARTITION BY c_site_id ORDER BY poll_id DESC, rank DESC, requested DESC, seq DESC) AS rn
  FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

FACTS_PER_POLL_SQL = f"""
SELECT poll_id, site_id, observed_at, parameter, value, unit FROM (
  SELECT poll_id, c_site_id AS site_id, c_observed_at AS observed_at, measure AS parameter, value_dec AS value,
         c_unit AS unit,
         row_number() OVER (PARTITION BY poll_id, c_site_id, c_observed_at, measure
                            ORDER BY rank DESC, requested DESC, seq DESC) AS rn
  FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

BATCH_COUNTS_SQL = f"""
SELECT count(DISTINCT site_id) AS stations, count(*) AS facts, count(*) FILTER (WHERE value IS NULL) AS null_values
FROM ({CLEAN_FACTS_SQL})
"""

PREVIEW_FACTS_SQL = f"""
SELECT * FROM ({CLEAN_FACTS_SQL}) ORDER BY site_id, observed_at, parameter LIMIT 5
"""

FACTS_TO_APPEND_SQL = f"""
SELECT b.* FROM ({CLEAN_FACTS_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM fact_telemetry s
                  WHERE s.site_id = b.site_id AND s.observed_at = b.observed_at AND s.parameter = b.parameter)
"""

STATION_REFRESH_SQL = f"""
SELECT coalesce(n.site_id, s.site_id) AS site_id,
       CASE WHEN n.site_id IS NOT NULL THEN n.site_name ELSE s.site_name END AS site_name,
       CASE WHEN n.site_id IS NOT NULL THEN n.latitude ELSE s.latitude END AS latitude,
       CASE WHEN n.site_id IS NOT NULL THEN n.longitude ELSE s.longitude END AS longitude,
       coalesce(s.region, 'Unknown') AS region,
       CASE WHEN n.site_id IS NOT NULL THEN {AS_OF} ELSE s.updated_at END AS updated_at
FROM dim_station s FULL OUTER JOIN ({CLEAN_STATIONS_SQL}) n ON s.site_id = n.site_id
"""

# Exact mean of 3-decimal values rounded half away from zero, in integer thousandths.
_MEAN = ("CASE WHEN count(value) > 0 THEN (sign(sum(value)) * ((2 * abs(CAST(sum(value) * 1000 AS HUGEINT))"
         " + count(value)) // (2 * count(value))) / 1000.0)::DECIMAL(10, 3) END")

HOURLY_ROLLUP_SQL = f"""
SELECT site_id, parameter, date_trunc('hour', observed_at) AS hour_start,
       {_MEAN} AS avg_value, min(value) AS min_value, max(value) AS max_value, count(value) AS sample_count
FROM fact_telemetry WHERE observed_at >= {AS_OF} - INTERVAL 48 HOUR
GROUP BY ALL
"""

DAILY_ROLLUP_SQL = f"""
SELECT site_id, parameter, CAST(CAST(observed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS day_local,
       {_MEAN} AS avg_value, min(value) AS min_value, max(value) AS max_value, count(value) AS sample_count
FROM fact_telemetry WHERE observed_at >= {AS_OF} - INTERVAL 40 DAY
GROUP BY ALL
"""

LATEST_CANDIDATES_SQL = f"""
SELECT site_id, parameter, observed_at, value, unit, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, parameter ORDER BY observed_at DESC) AS rn
  FROM fact_telemetry WHERE ingested_at >= {SNAPSHOT_AS_OF} - INTERVAL 2 HOUR
) WHERE rn = 1
"""

LATEST_REFRESH_SQL = f"""
WITH c AS ({LATEST_CANDIDATES_SQL}),
j AS (
  SELECT coalesce(c.site_id, s.site_id) AS site_id, coalesce(c.parameter, s.parameter) AS parameter,
         c.site_id IS NOT NULL AND (s.site_id IS NULL OR c.observed_at <> s.observed_at
                                    OR c.value IS DISTINCT FROM s.value) AS take,
         c.observed_at AS c_o, c.value AS c_v, c.unit AS c_u, c.ingested_at AS c_i,
         s.observed_at AS s_o, s.value AS s_v, s.unit AS s_u, s.ingested_at AS s_i
  FROM fact_latest s FULL OUTER JOIN c ON s.site_id = c.site_id AND s.parameter = c.parameter
)
SELECT site_id, parameter, CASE WHEN take THEN c_o ELSE s_o END AS observed_at,
       CASE WHEN take THEN c_v ELSE s_v END AS value, CASE WHEN take THEN c_u ELSE s_u END AS unit,
       CASE WHEN take THEN c_i ELSE s_i END AS ingested_at
FROM j
"""

_BUCKET_MERGE = """
WITH c AS ({candidates}),
j AS (
  SELECT coalesce(c.site_id, s.site_id) AS site_id, coalesce(c.parameter, s.parameter) AS parameter,
         coalesce(c.{bucket}, s.{bucket}) AS {bucket},
         c.site_id IS NOT NULL AND (s.site_id IS NULL OR {replaceable}) AS take,
         c.avg_value AS c_a, c.min_value AS c_mi, c.max_value AS c_ma, c.sample_count AS c_n,
         s.avg_value AS s_a, s.min_value AS s_mi, s.max_value AS s_ma, s.sample_count AS s_n
  FROM {stored} s FULL OUTER JOIN c
    ON s.site_id = c.site_id AND s.parameter = c.parameter AND s.{bucket} = c.{bucket}
)
SELECT site_id, parameter, {bucket}, CASE WHEN take THEN c_a ELSE s_a END AS avg_value,
       CASE WHEN take THEN c_mi ELSE s_mi END AS min_value, CASE WHEN take THEN c_ma ELSE s_ma END AS max_value,
       CAST(CASE WHEN take THEN c_n ELSE s_n END AS BIGINT) AS sample_count
FROM j
"""

HOURLY_REFRESH_SQL = _BUCKET_MERGE.format(
    candidates=HOURLY_ROLLUP_SQL, bucket="hour_start", stored="agg_hourly",
    replaceable=f"c.hour_start >= {AS_OF} - INTERVAL 48 HOUR")

DAILY_REFRESH_SQL = _BUCKET_MERGE.format(
    candidates=DAILY_ROLLUP_SQL, bucket="day_local", stored="agg_daily",
    replaceable=f"CAST(c.day_local AS TIMESTAMP) - INTERVAL 8 HOUR >= {AS_OF} - INTERVAL 48 HOUR")

RAW_RETAINED_SQL = f"SELECT * FROM fact_telemetry WHERE observed_at >= {AS_OF} - INTERVAL 48 HOUR"
HOURLY_RETAINED_SQL = f"SELECT * FROM agg_hourly WHERE hour_start >= {AS_OF} - INTERVAL 30 DAY"
DAILY_RETAINED_SQL = "SELECT * FROM agg_daily WHERE day_local >= DATE '2025-04-15'"

RETENTION_COUNTS_SQL = f"""
SELECT r AS deleted_raw, h AS deleted_hourly, d AS deleted_daily,
       'deleted_raw=' || r || ' deleted_hourly=' || h || ' deleted_daily=' || d AS notes
FROM (SELECT (SELECT count(*) FROM fact_telemetry WHERE observed_at < {AS_OF} - INTERVAL 48 HOUR) AS r,
             (SELECT count(*) FROM agg_hourly WHERE hour_start < {AS_OF} - INTERVAL 30 DAY) AS h,
             (SELECT count(*) FROM agg_daily WHERE day_local < DATE '2025-04-15') AS d)
"""

SEEDED_PARAMETERS_SQL = """
WITH seed(parameter_code, display_name, default_unit, zero_is_fault) AS (VALUES
  ('rainfall', 'Hourly Rainfall', 'mm', false), ('temperature', 'Temperature', '°C', true),
  ('heat-index', 'Heat Index', '°C', true), ('humidity', 'Humidity', '%', true),
  ('pressure', 'Pressure (MSLP)', 'hPa', true), ('wind-speed', 'Wind Speed', 'm/s', false),
  ('wind-direction', 'Wind Direction', '°', false))
SELECT * FROM seed
UNION ALL
SELECT * FROM dim_parameter WHERE parameter_code NOT IN (SELECT parameter_code FROM seed)
"""

SNAPSHOT_STATUS_SQL = f"""
SELECT site_id, parameter,
       CASE WHEN value IS NULL THEN 'Offline / Fault'
            WHEN observed_at < {AS_OF} - INTERVAL 90 MINUTE THEN 'Stale' ELSE 'Active' END AS station_status
FROM fact_latest
"""

SNAPSHOT_UNITS_SQL = """
SELECT l.site_id, l.parameter, CASE WHEN l.unit IS NULL OR l.unit = '' THEN p.default_unit ELSE l.unit END AS unit
FROM fact_latest l LEFT JOIN dim_parameter p ON p.parameter_code = l.parameter
"""

LOCAL_OBSERVATION_TIMES_SQL = """
SELECT reading_id, CAST(observed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS observed_at_manila FROM fact_telemetry
"""

OBSERVATION_BUCKETS_SQL = """
SELECT reading_id, date_trunc('hour', observed_at) AS hour_start,
       CAST(CAST(observed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS day_local
FROM fact_telemetry
"""

HEALTH_SUMMARY_SQL = """
SELECT (SELECT count(*) FROM dim_station) AS station_count,
       (SELECT count(*) FROM fact_telemetry) AS telemetry_rows,
       (SELECT count(*) FROM fact_latest) AS latest_rows,
       (SELECT max(observed_at) FROM fact_telemetry) AS max_observed_at,
       (SELECT max(finished_at) FROM etl_run WHERE status = 'success') AS last_success_at
"""

_ORPHANS = """
SELECT '{child}' AS child, 'station' AS kind,
       count(*) FILTER (WHERE site_id NOT IN (SELECT site_id FROM dim_station)) AS orphan_rows FROM {source}
UNION ALL
SELECT '{child}', 'parameter',
       count(*) FILTER (WHERE parameter NOT IN (SELECT parameter_code FROM dim_parameter)) FROM {source}
"""

ORPHAN_REPORT_SQL = " UNION ALL ".join(
    _ORPHANS.format(child=child, source=source) for child, source in (
        ("batch", f"({CLEAN_FACTS_SQL})"), ("fact_telemetry", "fact_telemetry"), ("fact_latest", "fact_latest"),
        ("agg_hourly", "agg_hourly"), ("agg_daily", "agg_daily")))

_DUPLICATES = "SELECT '{t}' AS table_name, 'key_unique' AS rule, " \
              "coalesce(sum(n - 1), 0) AS violations FROM (SELECT count(*) AS n FROM {t} GROUP BY {keys})"
_NOT_NULL = "SELECT '{t}', 'not_null', count(*) FILTER (WHERE {cond}) FROM {t}"
_VALUE_RANGE = "SELECT '{t}', 'value_range', count(*) FILTER (WHERE {cond}) FROM {t}"

CONSTRAINT_REPORT_SQL = " UNION ALL ".join([
    _DUPLICATES.format(t="dim_station", keys="site_id"),
    _DUPLICATES.format(t="dim_parameter", keys="parameter_code"),
    _DUPLICATES.format(t="fact_telemetry", keys="site_id, observed_at, parameter"),
    _DUPLICATES.format(t="fact_latest", keys="site_id, parameter"),
    _DUPLICATES.format(t="agg_hourly", keys="site_id, parameter, hour_start"),
    _DUPLICATES.format(t="agg_daily", keys="site_id, parameter, day_local"),
    _NOT_NULL.format(t="dim_station", cond="site_id IS NULL OR site_name IS NULL OR latitude IS NULL OR "
                                           "longitude IS NULL OR region IS NULL OR updated_at IS NULL"),
    _NOT_NULL.format(t="dim_parameter", cond="parameter_code IS NULL OR display_name IS NULL OR "
                                             "default_unit IS NULL OR zero_is_fault IS NULL"),
    _NOT_NULL.format(t="fact_telemetry", cond="reading_id IS NULL OR site_id IS NULL OR observed_at IS NULL OR "
                                              "parameter IS NULL OR unit IS NULL OR ingested_at IS NULL"),
    _NOT_NULL.format(t="fact_latest", cond="site_id IS NULL OR parameter IS NULL OR observed_at IS NULL OR "
                                           "unit IS NULL OR ingested_at IS NULL"),
    _NOT_NULL.format(t="agg_hourly", cond="site_id IS NULL OR parameter IS NULL OR hour_start IS NULL OR "
                                          "sample_count IS NULL"),
    _NOT_NULL.format(t="agg_daily", cond="site_id IS NULL OR parameter IS NULL OR day_local IS NULL OR "
                                         "sample_count IS NULL"),
    "SELECT 'dim_station', 'lat_range', count(*) FILTER (WHERE latitude < -90 OR latitude > 90) FROM dim_station",
    "SELECT 'dim_station', 'lon_range', count(*) FILTER (WHERE longitude < -180 OR longitude > 180) FROM dim_station",
    "SELECT 'dim_station', 'name_length', count(*) FILTER (WHERE length(site_name) > 255) FROM dim_station",
    _VALUE_RANGE.format(t="fact_telemetry", cond="abs(value) >= 10000000"),
    _VALUE_RANGE.format(t="fact_latest", cond="abs(value) >= 10000000"),
    _VALUE_RANGE.format(t="agg_hourly", cond="abs(avg_value) >= 10000000 OR abs(min_value) >= 10000000 OR "
                                             "abs(max_value) >= 10000000"),
    _VALUE_RANGE.format(t="agg_daily", cond="abs(avg_value) >= 10000000 OR abs(min_value) >= 10000000 OR "
                                            "abs(max_value) >= 10000000"),
    "SELECT 'agg_hourly', 'count_range', count(*) FILTER (WHERE sample_count < 0) FROM agg_hourly",
    "SELECT 'agg_daily', 'count_range', count(*) FILTER (WHERE sample_count < 0) FROM agg_daily",
])

STREAM_KEPT_SQL = f"""
SELECT site_id, observed_at, parameter, value, unit, poll_id FROM (
  SELECT c_site_id AS site_id, c_observed_at AS observed_at, measure AS parameter, value_dec AS value,
         c_unit AS unit, poll_id,
         row_number() OVER (PARTITION BY c_site_id, c_observed_at, measure
                            ORDER BY poll_id ASC, rank DESC, requested DESC, seq DESC) AS rn
  FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
) WHERE rn = 1
"""

STREAM_LATEST_SQL = f"""
SELECT site_id, parameter, observed_at, value, unit FROM (
  SELECT *, row_number() OVER (PARTITION BY site_id, parameter ORDER BY observed_at DESC) AS rn
  FROM ({CLEAN_FACTS_SQL})
) WHERE rn = 1
"""

STREAM_HOURLY_SQL = f"""
SELECT site_id, parameter, date_trunc('hour', observed_at) AS hour_start,
       {_MEAN} AS avg_value, min(value) AS min_value, max(value) AS max_value, count(value) AS sample_count
FROM ({CLEAN_FACTS_SQL}) GROUP BY ALL
"""

STREAM_DAILY_SQL = f"""
SELECT site_id, parameter, CAST(CAST(observed_at AS TIMESTAMP) + INTERVAL 8 HOUR AS DATE) AS day_local,
       {_MEAN} AS avg_value, min(value) AS min_value, max(value) AS max_value, count(value) AS sample_count
FROM ({CLEAN_FACTS_SQL}) GROUP BY ALL
"""

LOAD_AUDIT_SQL = f"""
WITH batch AS ({CLEAN_FACTS_SQL}),
new AS ({FACTS_TO_APPEND_SQL}),
facts AS (SELECT observed_at FROM fact_telemetry UNION ALL SELECT observed_at FROM new)
SELECT (SELECT max(run_id) + 1 FROM etl_run) AS run_id, {AS_OF} AS started_at, {AS_OF} AS finished_at,
       'success' AS status,
       (SELECT count(*) FROM batch) AS rows_extracted,
       (SELECT count(*) FROM new) AS rows_inserted,
       (SELECT count(*) FROM ({CLEAN_STATIONS_SQL})) AS stations_upserted,
       'deleted_raw=' || (SELECT count(*) FROM facts WHERE observed_at < {AS_OF} - INTERVAL 48 HOUR)
         || ' deleted_hourly=' || (SELECT count(*) FROM agg_hourly WHERE hour_start < {AS_OF} - INTERVAL 30 DAY)
         || ' deleted_daily=' || (SELECT count(*) FROM agg_daily WHERE day_local < DATE '2025-04-15') AS notes
"""

_FALSY = ("json_extract(j, '$.success')::VARCHAR IN ('false', 'null', '\"\"', '[]', '{}') "
          "OR try_cast(json_extract(j, '$.success')::VARCHAR AS DOUBLE) = 0")

ENVELOPE_VERDICTS_SQL = f"""
SELECT envelope_id, reason IS NULL AS ok, reason FROM (
  SELECT envelope_id,
    CASE WHEN body IS NULL OR trim(body, {_WS}) = '' THEN 'empty'
         WHEN j IS NULL THEN 'not_json'
         WHEN json_type(j) <> 'OBJECT' THEN 'not_object'
         WHEN json_extract(j, '$.success') IS NULL OR {_FALSY} THEN 'not_success'
         WHEN json_extract(j, '$.data') IS NULL THEN 'no_data'
         WHEN json_type(j, '$.data') <> 'ARRAY' THEN 'data_not_list' END AS reason
  FROM (SELECT envelope_id, body,
               CASE WHEN trim(coalesce(body, ''), {_WS}) <> '' AND json_valid(body) THEN body END AS j
        FROM raw_envelope)
)
"""

_FIELD = ("CASE WHEN json_type(e, '$.{k}') IS NULL OR json_type(e, '$.{k}') = 'NULL' THEN NULL "
          "WHEN json_type(e, '$.{k}') = 'VARCHAR' THEN json_extract_string(e, '$.{k}') "
          "ELSE json_extract(e, '$.{k}')::VARCHAR END AS {k}")

ENVELOPE_ELEMENTS_SQL = f"""
WITH ok AS (
  SELECT r.* FROM raw_envelope r JOIN ({ENVELOPE_VERDICTS_SQL}) v USING (envelope_id) WHERE v.ok
), el AS (
  SELECT envelope_id, poll_id, requested, CAST(i AS INTEGER) AS pos,
         json_extract(body, '$.data[' || i || ']') AS e
  FROM ok, range(CAST(json_array_length(body, '$.data') AS BIGINT)) AS t(i)
)
SELECT envelope_id, poll_id, requested, pos, json_type(e) = 'OBJECT' AS is_object,
       {", ".join(_FIELD.format(k=k) for k in ("site_id", "site_name", "lat", "lon", "parameter",
                                                 "readable_unit", "observed_at", "value"))},
       json_type(e) = 'OBJECT' AND json_type(e, '$.value') IS NOT NULL AS has_value,
       json_type(e) = 'OBJECT' AND json_type(e, '$.readable_unit') IS NOT NULL AS has_unit
FROM el
"""

CLEANED_ELEMENTS_SQL = f"""
SELECT *, CASE WHEN NOT is_object THEN 'not_object' WHEN NOT has_value THEN 'missing_value'
               ELSE reject_reason END AS element_reason
FROM ({_CLEANED_TEMPLATE.replace('{source}', f'''
  SELECT envelope_id, poll_id, requested, pos AS seq, is_object, has_value, site_id, site_name, lat, lon,
         parameter, CASE WHEN has_unit THEN readable_unit ELSE '' END AS readable_unit, observed_at, value
  FROM ({ENVELOPE_ELEMENTS_SQL})''')})
"""

ENVELOPE_LOAD_SQL = f"""
SELECT b.* FROM (
  SELECT site_id, observed_at, parameter, value, unit, {AS_OF} AS ingested_at FROM (
    SELECT c_site_id AS site_id, c_observed_at AS observed_at, measure AS parameter, value_dec AS value,
           c_unit AS unit,
           row_number() OVER (PARTITION BY c_site_id, c_observed_at, measure
                              ORDER BY poll_id ASC, rank DESC, envelope_id DESC, seq DESC) AS rn
    FROM ({CLEANED_ELEMENTS_SQL}) WHERE element_reason IS NULL
  ) WHERE rn = 1
) b
WHERE NOT EXISTS (SELECT 1 FROM fact_telemetry s
                  WHERE s.site_id = b.site_id AND s.observed_at = b.observed_at AND s.parameter = b.parameter)
"""

QUARANTINE_SQL = f"""
SELECT envelope_id, CAST(NULL AS INTEGER) AS pos, reason FROM ({ENVELOPE_VERDICTS_SQL}) WHERE NOT ok
UNION ALL
SELECT envelope_id, seq AS pos, element_reason AS reason FROM ({CLEANED_ELEMENTS_SQL}) WHERE element_reason IS NOT NULL
"""

REJECT_SUMMARY_SQL = f"""
SELECT poll_id, requested, reject_reason, count(*) AS rejected
FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NOT NULL
GROUP BY ALL
"""

SORTED_OUTPUT_SQL = f"""
SELECT 'stations' AS frame, row_number() OVER (ORDER BY site_id) AS position, site_id,
       NULL::TIMESTAMP AS observed_at, NULL AS parameter
FROM ({CLEAN_STATIONS_SQL})
UNION ALL
SELECT 'facts', row_number() OVER (ORDER BY site_id, observed_at, parameter), site_id, observed_at, parameter
FROM ({CLEAN_FACTS_SQL})
"""

STATION_OUTAGES_SQL = f"""
WITH reports AS (
  SELECT DISTINCT site_id, parameter, observed_at FROM fact_telemetry WHERE value IS NOT NULL
), spans AS (
  SELECT site_id, parameter, observed_at AS outage_start,
         lead(observed_at) OVER (PARTITION BY site_id, parameter ORDER BY observed_at) AS outage_end
  FROM reports
)
SELECT *, (epoch_us(coalesce(outage_end, {SNAPSHOT_AS_OF})) - epoch_us(outage_start)) / 60000000.0 AS minutes FROM spans
WHERE epoch_us(coalesce(outage_end, {SNAPSHOT_AS_OF})) - epoch_us(outage_start) > 5400000000
"""

STATION_HISTORY_SQL = f"""
WITH states AS (
  SELECT poll_id, c_site_id AS site_id, t_name AS site_name, c_lat AS latitude, c_lon AS longitude
  FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
  QUALIFY row_number() OVER (PARTITION BY poll_id, c_site_id ORDER BY rank DESC, requested DESC, seq DESC) = 1
), marked AS (
  SELECT *, CASE WHEN (site_name, latitude, longitude) IS NOT DISTINCT FROM
                      lag((site_name, latitude, longitude)) OVER (PARTITION BY site_id ORDER BY poll_id) THEN 0 ELSE 1 END AS changed
  FROM states
), runs AS (
  SELECT *, sum(changed) OVER (PARTITION BY site_id ORDER BY poll_id) AS run FROM marked
)
SELECT site_id, min(poll_id) AS first_poll, max(poll_id) AS last_poll, any_value(site_name) AS site_name,
       any_value(latitude) AS latitude, any_value(longitude) AS longitude,
       run = max(run) OVER (PARTITION BY site_id) AS is_current
FROM runs GROUP BY site_id, run
"""

STRICT_LOAD_SQL = f"""
WITH measures AS (
  SELECT poll_id, requested, count(*) AS n,
         count(*) FILTER (WHERE reject_reason IN ('missing_field', 'bad_coordinate')) AS skipped,
         count(*) FILTER (WHERE reject_reason NOT IN ('missing_field', 'bad_coordinate')) AS aborting,
         count(*) FILTER (WHERE reject_reason = 'bad_id') AS ids, count(*) FILTER (WHERE reject_reason = 'bad_time') AS times
  FROM ({CLEANED_READINGS_SQL}) GROUP BY poll_id, requested
), polls AS (
  SELECT poll_id, CASE WHEN bool_or(skipped = n) THEN 'no_valid_rows' WHEN sum(ids) > 0 THEN 'bad_id'
                       WHEN sum(times) > 0 THEN 'bad_time' WHEN sum(aborting) > 0 THEN 'constraint' END AS reason,
         sum(skipped)::BIGINT AS skipped_rows, sum(aborting)::BIGINT AS aborting_rows
  FROM measures GROUP BY poll_id
), firsts AS (
  SELECT min(poll_id) AS poll_id FROM ({CLEANED_READINGS_SQL}) r
  WHERE poll_id IN (SELECT poll_id FROM polls WHERE reason IS NULL) AND reject_reason IS NULL
    AND NOT EXISTS (SELECT 1 FROM fact_telemetry s
                    WHERE s.site_id = r.c_site_id AND s.observed_at = r.c_observed_at AND s.parameter = r.measure)
  GROUP BY c_site_id, c_observed_at, measure
)
SELECT poll_id, reason IS NULL AS loaded, reason, skipped_rows, aborting_rows,
       (SELECT count(*) FROM firsts f WHERE f.poll_id = p.poll_id) AS rows_inserted
FROM polls p
"""

# The first load works on empty tables, so its rollups and snapshot come from the batch alone.
FIRST_LOAD_SQL = f"""
WITH facts AS ({CLEAN_FACTS_SQL}), hours AS (
  SELECT site_id, parameter, date_trunc('hour', observed_at) AS hour_start, {_MEAN} AS avg_value, min(value) AS min_value,
         max(value) AS max_value, count(value) AS sample_count
  FROM facts WHERE observed_at >= {AS_OF} - INTERVAL 48 HOUR GROUP BY ALL
), days AS (
  SELECT site_id, parameter, CAST(observed_at + INTERVAL 8 HOUR AS DATE) AS day_local, {_MEAN} AS avg_value, min(value) AS min_value,
         max(value) AS max_value, count(value) AS sample_count
  FROM facts WHERE observed_at >= {AS_OF} - INTERVAL 40 DAY GROUP BY ALL
)
SELECT 'fact_telemetry' AS table_name, site_id, parameter, observed_at AS instant, value, NULL AS min_value, NULL AS max_value,
       NULL AS sample_count, unit, ingested_at
FROM facts WHERE observed_at >= {AS_OF} - INTERVAL 48 HOUR
UNION ALL
SELECT 'fact_latest', site_id, parameter, observed_at, value, NULL, NULL, NULL, unit, ingested_at FROM facts
QUALIFY row_number() OVER (PARTITION BY site_id, parameter ORDER BY observed_at DESC) = 1
UNION ALL
SELECT 'agg_hourly', site_id, parameter, hour_start, avg_value, min_value, max_value, sample_count, NULL, NULL FROM hours
UNION ALL
SELECT 'agg_daily', site_id, parameter, day_local::TIMESTAMP - INTERVAL 8 HOUR, avg_value, min_value, max_value, sample_count, NULL, NULL
FROM days
"""

NEIGHBOUR_CHECK_SQL = """
WITH near AS (
  SELECT a.site_id, b.site_id AS other_id FROM dim_station a JOIN dim_station b ON a.site_id <> b.site_id
  WHERE 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 100
), gaps AS (
  SELECT f.reading_id, abs(f.value - o.value)::DOUBLE AS gap, f.parameter
  FROM fact_telemetry f JOIN near n ON n.site_id = f.site_id
  JOIN fact_telemetry o ON o.site_id = n.other_id AND o.parameter = f.parameter
   AND o.observed_at BETWEEN f.observed_at - INTERVAL 15 MINUTE AND f.observed_at + INTERVAL 15 MINUTE
  WHERE f.value IS NOT NULL AND o.value IS NOT NULL
), found AS (
  SELECT reading_id, count(*) AS neighbours,
         median(CASE WHEN parameter = 'wind-direction' THEN least(gap % 360, 360 - gap % 360) ELSE gap END) AS median_gap
  FROM gaps GROUP BY reading_id
)
SELECT f.reading_id, f.site_id, f.observed_at, f.parameter, f.value, coalesce(n.neighbours, 0) AS neighbours, n.median_gap
FROM fact_telemetry f LEFT JOIN found n ON n.reading_id = f.reading_id WHERE f.value IS NOT NULL
"""

# Exact counts, which the sketches estimate.
COVERAGE_SQL = """
WITH reports AS (
  SELECT DISTINCT parameter, day_local, site_id FROM agg_daily WHERE sample_count > 0
), days AS (
  SELECT parameter, unnest(generate_series(min(day_local), max(day_local), INTERVAL 1 DAY))::DATE AS day_local FROM reports GROUP BY parameter
)
SELECT d.parameter, d.day_local, s.span_days, count(DISTINCT r.site_id)::DOUBLE AS stations
FROM days d CROSS JOIN (VALUES (7), (30), (365)) s(span_days)
LEFT JOIN reports r ON r.parameter = d.parameter AND r.day_local <= d.day_local AND r.day_local > d.day_local - s.span_days
GROUP BY ALL
"""

READING_FATE_SQL = f"""
WITH copies AS (
  SELECT poll_id, requested, seq, count(*) AS copies FROM raw_reading GROUP BY ALL
), sent AS (
  SELECT *, row_number() OVER (PARTITION BY poll_id, c_site_id, c_observed_at, measure ORDER BY rank DESC, requested DESC, seq DESC) AS place
  FROM ({CLEANED_READINGS_SQL}) WHERE reject_reason IS NULL
), kept AS (
  SELECT * FROM sent WHERE place = 1 QUALIFY row_number() OVER (PARTITION BY c_site_id, c_observed_at, measure ORDER BY poll_id) = 1
), stored AS (
  SELECT * FROM fact_telemetry QUALIFY row_number() OVER (PARTITION BY site_id, observed_at, parameter ORDER BY reading_id) = 1
), judged AS (
  SELECT s.poll_id, s.requested, s.seq, s.value_dec AS value, CASE WHEN f.reading_id IS NOT NULL THEN f.value ELSE k.value_dec END AS held_value,
         CASE WHEN s.place > 1 THEN 'superseded'
              WHEN f.reading_id IS NULL AND k.poll_id = s.poll_id
                THEN CASE WHEN s.c_observed_at < {AS_OF} - INTERVAL 48 HOUR THEN 'expired' ELSE 'loaded' END
              WHEN s.value_dec IS NOT DISTINCT FROM held_value THEN 'repeated' ELSE 'correction' END AS fate
  FROM sent s JOIN kept k ON k.c_site_id = s.c_site_id AND k.c_observed_at = s.c_observed_at AND k.measure = s.measure
  LEFT JOIN stored f ON f.site_id = s.c_site_id AND f.observed_at = s.c_observed_at AND f.parameter = s.measure
)
SELECT c.poll_id, c.requested, c.seq, c.copies, coalesce(j.fate, 'rejected') AS fate, j.value, j.held_value
FROM copies c LEFT JOIN judged j ON j.poll_id = c.poll_id AND j.requested = c.requested AND j.seq = c.seq
"""

# The weight of 12 buckets is that of meteolake/operators/infill.py.
HOURLY_INFILL_SQL = """
WITH measured AS (
  SELECT site_id, parameter, hour_start, avg_value, extract(hour FROM hour_start) AS hour FROM agg_hourly WHERE avg_value IS NOT NULL
), hours AS (
  SELECT site_id, parameter, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
  FROM measured GROUP BY site_id, parameter
), asked AS (
  SELECT h.*, extract(hour FROM h.hour_start) AS hour, m.avg_value FROM hours h LEFT JOIN measured m USING (site_id, parameter, hour_start)
), everywhere AS (
  SELECT parameter, hour, sum(avg_value) AS total, count(*) AS n FROM measured GROUP BY ALL
), here AS (
  SELECT site_id, parameter, hour, sum(avg_value) AS total, count(*) AS n FROM measured GROUP BY ALL
), overall AS (
  SELECT parameter, sum(avg_value) AS total, count(*) AS n FROM measured GROUP BY ALL
), others AS (
  SELECT a.*, a.avg_value IS NOT NULL AS known, coalesce(a.avg_value, 0) AS own, coalesce(s.total, 0) - own AS here_total, coalesce(s.n, 0) - known::INT AS here_n,
         coalesce((e.total - own)::DOUBLE / nullif(e.n - known::INT, 0), (o.total - own)::DOUBLE / nullif(o.n - known::INT, 0)) AS wider
  FROM asked a JOIN overall o USING (parameter) LEFT JOIN everywhere e USING (parameter, hour) LEFT JOIN here s USING (site_id, parameter, hour)
)
SELECT site_id, parameter, hour_start, avg_value, (here_total::DOUBLE + 12 * wider) / (here_n + 12) AS estimate FROM others
"""

STORM_EVENTS_SQL = """
WITH RECURSIVE rain AS (
  SELECT f.reading_id, f.site_id, f.observed_at, f.value, s.latitude, s.longitude
  FROM fact_telemetry f JOIN dim_station s ON s.site_id = f.site_id WHERE f.parameter = 'rainfall' AND f.value > 0
), links AS (
  SELECT a.reading_id AS a, b.reading_id AS b FROM rain a JOIN rain b
    ON b.observed_at BETWEEN a.observed_at - INTERVAL 60 MINUTE AND a.observed_at + INTERVAL 60 MINUTE
   AND 2 * 6371 * asin(least(1, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
       + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) <= 50
), reached AS (
  SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b
), members AS (
  SELECT min(r.b) AS storm_id, r.a AS reading_id FROM reached r GROUP BY r.a
)
SELECT storm_id, min(observed_at) AS started_at, max(observed_at) AS ended_at, count(DISTINCT site_id) AS stations, count(*) AS reports,
       max(value) AS peak_value, first(site_id ORDER BY value DESC, observed_at, site_id) AS peak_site_id
FROM members JOIN rain USING (reading_id) GROUP BY storm_id
"""
