"""DuckDB SQL that defines what the batch jobs return.

Each constant is a complete query over the landed tables registered as views
under their own names (obs_lines, stations, forecast_requests). They restate
the jobs' rules in plain SQL so the Spark jobs can be checked against an
independent engine.
"""

# ASCII white space and the characters deleted from numeric fields.
_WS = "(' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
_STRIP = r"'[, \t\n\x0B\f\r]'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"


def _num(field: str) -> str:
    c = f"regexp_replace({field}, {_STRIP}, '', 'g')"
    return (
        f"CASE WHEN regexp_full_match({c}, {_DECIMAL}) AND isfinite(TRY_CAST({c} AS DOUBLE)) "
        f"THEN TRY_CAST({c} AS DOUBLE) END"
    )


def _int(field: str) -> str:
    t = f"trim({field}, {_WS})"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END"


PARSED_LINES_CTE = f"""
split_lines AS (
  SELECT file_name, line_no, line, landed_at,
         CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS body
  FROM obs_lines
),
fields AS (
  SELECT *, string_split(body, chr(9)) AS f FROM split_lines
),
parsed AS (
  SELECT file_name, line_no, line, landed_at, body, f,
         len(f) AS nf,
         trim(body, {_WS}) = '' AS blank,
         try(make_date({_int('f[1]')}, {_int('f[2]')}, {_int('f[3]')})) AS date,
         f[4] AS station,
         {_num('f[5]')} AS rain,
         {_num('f[6]')} AS humidity,
         {_num('f[7]')} AS tmax,
         {_num('f[8]')} AS tmin,
         {_num('f[9]')} AS pressure
  FROM fields
),
classified AS (
  SELECT *, (tmax + tmin) / 2 AS temp,
         CASE WHEN blank THEN 'blank' WHEN nf < 4 THEN 'short' WHEN date IS NULL THEN 'bad_date'
              WHEN station = '' THEN 'no_station' END AS reason
  FROM parsed
),
readings AS (
  SELECT * FROM classified WHERE reason IS NULL
)
"""

INGEST_HISTORY_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT date, station, pressure, humidity, temp, rain, file_name, line_no, landed_at FROM readings
"""

QUARANTINE_BAD_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, line, landed_at, reason FROM classified WHERE reason IS NOT NULL
"""

PARSE_MEASURES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, rain, humidity, tmax, tmin, pressure FROM parsed
"""

DATE_FROM_PARTS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, date FROM parsed
"""

CLEAN_NUMERIC_TEXT_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no,
       regexp_replace(f[5], {_STRIP}, '', 'g') AS rain_txt,
       regexp_replace(f[6], {_STRIP}, '', 'g') AS humidity_txt,
       regexp_replace(f[7], {_STRIP}, '', 'g') AS tmax_txt,
       regexp_replace(f[8], {_STRIP}, '', 'g') AS tmin_txt,
       regexp_replace(f[9], {_STRIP}, '', 'g') AS pressure_txt
FROM fields
"""

ROW_MEAN_TEMPERATURE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, tmax, tmin, temp FROM readings
"""

CLASSIFY_CONDITIONS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, station, date,
       CASE WHEN rain > 20 AND temp > 0 THEN 'Rain'
            WHEN rain > 20 AND temp <= 0 THEN 'Snow'
            WHEN rain <= 20 AND pressure > 1000 THEN 'Mostly Sunny'
            WHEN rain = 0 AND pressure <= 1000 THEN 'Overcast'
            ELSE 'Sunny' END AS condition
FROM readings
"""

ROUND_MEASURES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no,
       floor(temp * 100 + 0.5) / 100 AS temperature,
       floor(pressure * 100 + 0.5) / 100 AS pressure,
       floor(rain * 100 + 0.5) / 100 AS rain
FROM readings
"""

TRUNCATE_MEASURES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no,
       CASE WHEN humidity >= 2147483647 THEN 2147483647
            WHEN humidity <= -2147483648 THEN -2147483648
            ELSE CAST(trunc(humidity) AS INTEGER) END AS humidity
FROM readings
"""

SELECT_SERIES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT station, date, 'pressure' AS measure, pressure AS value FROM readings
UNION ALL SELECT station, date, 'humidity', humidity FROM readings
UNION ALL SELECT station, date, 'temp', temp FROM readings
UNION ALL SELECT station, date, 'rain', rain FROM readings
"""

COUNT_SERIES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT count(DISTINCT station) AS n_series FROM readings
WHERE date BETWEEN DATE '2009-04-30' AND DATE '2011-04-30'
"""

STATION_COVERAGE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT station, min(date) AS first_date, max(date) AS last_date, count(*) AS n_readings,
       count(DISTINCT date) AS n_days,
       count(DISTINCT date) FILTER (WHERE date BETWEEN DATE '2009-04-30' AND DATE '2011-04-30') AS window_days,
       count(DISTINCT date) FILTER (WHERE date BETWEEN DATE '2009-04-30' AND DATE '2011-04-30') / 731.0 AS coverage
FROM readings GROUP BY station
"""

UNKNOWN_STATION_CODES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT station, count(*) AS n_readings, min(date) AS first_date, max(date) AS last_date
FROM readings WHERE station NOT IN (SELECT iata FROM stations)
GROUP BY station
"""

STATIONS_WITHOUT_HISTORY_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT iata, count(*) AS n_listings FROM stations
WHERE iata NOT IN (SELECT station FROM readings)
GROUP BY iata
"""

DUPLICATE_STATION_DAYS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT station, date, count(*) AS n_readings, count(DISTINCT body) AS n_distinct_lines,
       count(pressure) AS n_pressure, max(pressure) - min(pressure) AS pressure_spread
FROM readings GROUP BY station, date HAVING count(*) >= 2
"""

LATEST_READING_PER_STATION_SQL = f"""
WITH {PARSED_LINES_CTE},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station
         ORDER BY date DESC, landed_at DESC, file_name DESC, line_no DESC, body DESC) AS rn
  FROM readings
)
SELECT date, station, pressure, humidity, temp, rain, file_name, line_no, landed_at FROM ranked WHERE rn = 1
"""

MONTHLY_STATION_SUMMARY_SQL = f"""
WITH {PARSED_LINES_CTE},
daily AS (
  SELECT station, date, avg(temp) AS temp, avg(rain) AS rain, avg(pressure) AS pressure
  FROM readings GROUP BY station, date
)
SELECT station, date_trunc('month', date)::DATE AS month, count(*) AS days, avg(temp) AS mean_temp,
       sum(rain) AS total_rain, avg(pressure) AS mean_pressure
FROM daily GROUP BY station, date_trunc('month', date)
"""

INGEST_QUALITY_BY_FILE_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, landed_at, count(*) AS lines,
       count(*) FILTER (WHERE reason IS NULL) AS readings,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected,
       count(*) FILTER (WHERE reason IS NULL AND pressure IS NULL) AS null_pressure,
       count(*) FILTER (WHERE reason IS NULL AND humidity IS NULL) AS null_humidity,
       count(*) FILTER (WHERE reason IS NULL AND temp IS NULL) AS null_temp,
       count(*) FILTER (WHERE reason IS NULL AND rain IS NULL) AS null_rain,
       min(date) FILTER (WHERE reason IS NULL) AS first_date,
       max(date) FILTER (WHERE reason IS NULL) AS last_date
FROM classified GROUP BY file_name, landed_at
"""

INGEST_STATIONS_SQL = f"""
SELECT iata, station, {_num('longitude')} AS longitude, {_num('latitude')} AS latitude, country,
       {_num('altitude')} AS altitude_m
FROM stations
"""

STATION_LISTING_CONFLICTS_SQL = f"""
WITH typed AS ({INGEST_STATIONS_SQL})
SELECT iata, count(*) AS n_listings,
       count(DISTINCT (station, longitude, latitude, country, altitude_m)) AS n_versions,
       count(DISTINCT (station, longitude, latitude, country, altitude_m)) > 1 AS conflicting
FROM typed GROUP BY iata HAVING count(*) >= 2
"""

# Window days and the readings inside it, shared by the series definitions.
_WINDOW_CTE = f"""
{PARSED_LINES_CTE},
win AS (SELECT * FROM readings WHERE date BETWEEN DATE '2009-04-30' AND DATE '2011-04-30'),
days AS (SELECT unnest(generate_series(DATE '2009-04-30', DATE '2011-04-30', INTERVAL 1 DAY))::DATE AS date),
daily AS (
  SELECT station, date, avg(pressure) AS pressure, avg(humidity) AS humidity, avg(temp) AS temp, avg(rain) AS rain
  FROM win GROUP BY station, date
),
measures AS (SELECT * FROM (VALUES ('pressure'), ('humidity'), ('temp'), ('rain')) m(measure)),
grid AS (SELECT s.station, m.measure, d.date FROM (SELECT DISTINCT station FROM win) s, measures m, days d),
aligned AS (
  SELECT g.station, g.measure, g.date,
         CASE g.measure WHEN 'pressure' THEN x.pressure WHEN 'humidity' THEN x.humidity
                        WHEN 'temp' THEN x.temp ELSE x.rain END AS value
  FROM grid g LEFT JOIN daily x ON x.station = g.station AND x.date = g.date
),
sides AS (
  SELECT *,
    last_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) OVER w_back AS d0,
    last_value(value IGNORE NULLS) OVER w_back AS v0,
    first_value(CASE WHEN value IS NOT NULL THEN date END IGNORE NULLS) OVER w_fwd AS d1,
    first_value(value IGNORE NULLS) OVER w_fwd AS v1
  FROM aligned
  WINDOW w_back AS (PARTITION BY station, measure ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_fwd AS (PARTITION BY station, measure ORDER BY date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
linear AS (
  SELECT station, measure, date,
         CASE WHEN value IS NOT NULL THEN value
              WHEN v0 IS NOT NULL AND v1 IS NOT NULL
                THEN v0 + (v1 - v0) * (date - d0) / (d1 - d0) END AS value,
         v0, v1
  FROM sides
),
nearest AS (
  SELECT station, measure, date, coalesce(value, CASE WHEN v0 IS NULL THEN v1 ELSE v0 END) AS value FROM linear
)
"""

ALIGN_DAILY_SQL = f"WITH {_WINDOW_CTE} SELECT station, measure, date, value FROM aligned"

FILL_LINEAR_SQL = f"WITH {_WINDOW_CTE} SELECT station, measure, date, value FROM linear"

FILL_LINEAR_NEAREST_EDGES_SQL = f"WITH {_WINDOW_CTE} SELECT station, measure, date, value FROM nearest"

JOIN_MEASURES_SQL = f"""
WITH {_WINDOW_CTE}
SELECT station, date,
       max(value) FILTER (WHERE measure = 'pressure') AS pressure,
       max(value) FILTER (WHERE measure = 'humidity') AS humidity,
       max(value) FILTER (WHERE measure = 'temp') AS temp,
       max(value) FILTER (WHERE measure = 'rain') AS rain
FROM nearest GROUP BY station, date
"""

SERIES_SPINE_SQL = f"""
WITH {_WINDOW_CTE}
SELECT s.station, d.date
FROM (SELECT DISTINCT station FROM win) s,
     (SELECT unnest(generate_series(DATE '2009-04-30', DATE '2013-04-30', INTERVAL 1 DAY))::DATE AS date) d
"""

GAP_RUNS_SQL = f"""
WITH {_WINDOW_CTE},
marks AS (
  SELECT s.station, d.date, x.station IS NULL AS missing
  FROM (SELECT DISTINCT station FROM win) s CROSS JOIN days d
  LEFT JOIN (SELECT DISTINCT station, date FROM win) x ON x.station = s.station AND x.date = d.date
),
runs AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY date)
          - row_number() OVER (PARTITION BY station, missing ORDER BY date) AS grp
  FROM marks
)
SELECT station, min(date) AS gap_start, max(date) AS gap_end, CAST(count(*) AS INTEGER) AS gap_days
FROM runs WHERE missing GROUP BY station, grp
"""

MEASURE_EXTREMES_SQL = f"""
WITH {_WINDOW_CTE},
known AS (SELECT * FROM aligned WHERE value IS NOT NULL)
SELECT station, measure,
       max(value) AS max_value, arg_min(date, (-value, date)) AS max_date,
       min(value) AS min_value, arg_min(date, (value, date)) AS min_date
FROM known GROUP BY station, measure
"""

TOP_RAIN_DAYS_SQL = f"""
WITH {_WINDOW_CTE},
ranked AS (
  SELECT station, date, value AS rain,
         row_number() OVER (PARTITION BY station ORDER BY value DESC, date) AS rank
  FROM aligned WHERE measure = 'rain' AND value IS NOT NULL
)
SELECT station, CAST(rank AS INTEGER) AS rank, date, rain FROM ranked WHERE rank <= 3
"""

NETWORK_DAILY_MEANS_SQL = f"""
WITH {_WINDOW_CTE}
SELECT date, measure, avg(value) AS mean_value, count(value) AS n_stations FROM nearest GROUP BY date, measure
"""

ROLLING_7DAY_MEANS_SQL = f"""
WITH {_WINDOW_CTE}
SELECT station, measure, date,
       avg(value) OVER w AS mean_7d, CAST(count(value) OVER w AS INTEGER) AS n_values
FROM aligned
WINDOW w AS (PARTITION BY station, measure ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)
"""

TEMPERATURE_ANOMALIES_SQL = f"""
WITH {_WINDOW_CTE},
t AS (SELECT station, date, value AS temp FROM aligned WHERE measure = 'temp'),
s AS (SELECT station, avg(temp) AS m, stddev_pop(temp) AS sd FROM t GROUP BY station)
SELECT t.station, t.date, t.temp, t.temp - s.m AS anomaly,
       CASE WHEN s.sd <> 0 THEN (t.temp - s.m) / s.sd END AS z
FROM t JOIN s USING (station) WHERE t.temp IS NOT NULL
"""

REQUEST_CALENDARS_SQL = """
WITH r AS (
  SELECT DISTINCT request_id, history_from, history_to, coalesce(horizon_days, 731) AS horizon
  FROM forecast_requests
)
SELECT request_id, unnest(generate_series(history_from, history_to + horizon, INTERVAL 1 DAY))::DATE AS date
FROM r WHERE history_to + horizon >= history_from
"""

# Query name to its defining SQL.
DEFINITIONS = {
    "ingest_history": INGEST_HISTORY_SQL,
    "quarantine_bad_lines": QUARANTINE_BAD_LINES_SQL,
    "parse_measures": PARSE_MEASURES_SQL,
    "date_from_parts": DATE_FROM_PARTS_SQL,
    "clean_numeric_text": CLEAN_NUMERIC_TEXT_SQL,
    "row_mean_temperature": ROW_MEAN_TEMPERATURE_SQL,
    "classify_conditions": CLASSIFY_CONDITIONS_SQL,
    "round_measures": ROUND_MEASURES_SQL,
    "truncate_measures": TRUNCATE_MEASURES_SQL,
    "select_series": SELECT_SERIES_SQL,
    "count_series": COUNT_SERIES_SQL,
    "station_coverage": STATION_COVERAGE_SQL,
    "unknown_station_codes": UNKNOWN_STATION_CODES_SQL,
    "stations_without_history": STATIONS_WITHOUT_HISTORY_SQL,
    "duplicate_station_days": DUPLICATE_STATION_DAYS_SQL,
    "latest_reading_per_station": LATEST_READING_PER_STATION_SQL,
    "monthly_station_summary": MONTHLY_STATION_SUMMARY_SQL,
    "ingest_quality_by_file": INGEST_QUALITY_BY_FILE_SQL,
    "ingest_stations": INGEST_STATIONS_SQL,
    "station_listing_conflicts": STATION_LISTING_CONFLICTS_SQL,
    "align_daily": ALIGN_DAILY_SQL,
    "fill_linear": FILL_LINEAR_SQL,
    "fill_linear_nearest_edges": FILL_LINEAR_NEAREST_EDGES_SQL,
    "join_measures": JOIN_MEASURES_SQL,
    "series_spine": SERIES_SPINE_SQL,
    "gap_runs": GAP_RUNS_SQL,
    "measure_extremes": MEASURE_EXTREMES_SQL,
    "top_rain_days": TOP_RAIN_DAYS_SQL,
    "network_daily_means": NETWORK_DAILY_MEANS_SQL,
    "rolling_7day_means": ROLLING_7DAY_MEANS_SQL,
    "temperature_anomalies": TEMPERATURE_ANOMALIES_SQL,
}

ENRICH_STATIONS_SQL = f"""
WITH {PARSED_LINES_CTE},
typed AS ({INGEST_STATIONS_SQL}),
loc AS (
  SELECT iata,
         CASE WHEN count(DISTINCT (longitude, latitude, altitude_m)) = 1 THEN any_value(longitude) END AS longitude,
         CASE WHEN count(DISTINCT (longitude, latitude, altitude_m)) = 1 THEN any_value(latitude) END AS latitude,
         CASE WHEN count(DISTINCT (longitude, latitude, altitude_m)) = 1 THEN any_value(altitude_m) END AS altitude_m
  FROM typed GROUP BY iata
)
SELECT r.file_name, r.line_no, r.station, r.date, loc.longitude, loc.latitude, loc.altitude_m
FROM readings r LEFT JOIN loc ON loc.iata = r.station
"""

NUMBER_ROWS_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT station,
       row_number() OVER (PARTITION BY station ORDER BY date, file_name, landed_at, line_no, body) - 1 AS pos,
       date, file_name, line_no, landed_at
FROM readings
"""

REDELIVERED_FILES_SQL = """
WITH files AS (
  SELECT file_name, count(DISTINCT landed_at) AS deliveries, min(landed_at) AS first_landed,
         max(landed_at) AS last_landed
  FROM obs_lines GROUP BY file_name HAVING count(DISTINCT landed_at) >= 2
),
per_line AS (
  SELECT l.file_name, l.line_no,
         list_sort(list_distinct(list(l.line) FILTER (WHERE l.landed_at = f.first_landed))) AS a,
         list_sort(list_distinct(list(l.line) FILTER (WHERE l.landed_at = f.last_landed))) AS b
  FROM obs_lines l JOIN files f USING (file_name)
  WHERE l.landed_at = f.first_landed OR l.landed_at = f.last_landed
  GROUP BY l.file_name, l.line_no
)
SELECT f.file_name, f.deliveries, f.first_landed, f.last_landed,
       count(*) FILTER (WHERE coalesce(p.a, []) <> coalesce(p.b, [])) AS changed_lines
FROM files f LEFT JOIN per_line p USING (file_name)
GROUP BY f.file_name, f.deliveries, f.first_landed, f.last_landed
"""

VALIDATE_FORECAST_REQUESTS_SQL = f"""
WITH {PARSED_LINES_CTE},
r AS (
  SELECT DISTINCT request_id, station, history_from, history_to,
         CAST(coalesce(horizon_days, 731) AS INTEGER) AS horizon, coalesce(zone, 'UTC') AS zone_used
  FROM forecast_requests
)
SELECT request_id, station, horizon, zone_used,
       CASE WHEN zone_used NOT IN (SELECT name FROM pg_timezone_names()) OR zone_used IN ('ROC', 'Factory', 'localtime')
              THEN 'bad_zone'
            WHEN history_from IS NULL OR history_to IS NULL OR history_to + horizon < history_from THEN 'empty_range'
            WHEN NOT EXISTS (SELECT 1 FROM readings x WHERE x.station = r.station
                             AND x.date BETWEEN r.history_from AND r.history_to) THEN 'no_history'
       END AS problem
FROM r
"""

DEFINITIONS.update(
    {
        "enrich_stations": ENRICH_STATIONS_SQL,
        "number_rows": NUMBER_ROWS_SQL,
        "redelivered_files": REDELIVERED_FILES_SQL,
    }
)

# Codes whose listings give exactly one (longitude, latitude) pair, both present.
_VALID_LOCATIONS_CTE = f"""
typed_stations AS ({INGEST_STATIONS_SQL}),
valid AS (
  SELECT iata AS station, any_value(longitude) AS longitude, any_value(latitude) AS latitude
  FROM typed_stations GROUP BY iata
  HAVING count(DISTINCT (longitude, latitude)) = 1
     AND count(*) FILTER (WHERE longitude IS NULL OR latitude IS NULL) = 0
)
"""

_HAVERSINE = """
  2 * 6371.0088 * asin(sqrt(least(greatest(
    pow(sin(radians({la2} - {la1}) / 2), 2)
    + cos(radians({la1})) * cos(radians({la2})) * pow(sin(radians({lo2} - {lo1}) / 2), 2), 0), 1)))
"""

NEAREST_STATION_NEIGHBORS_SQL = f"""
WITH {_VALID_LOCATIONS_CTE},
pairs AS (
  SELECT a.station, b.station AS neighbor,
         {_HAVERSINE.format(la1="a.latitude", lo1="a.longitude", la2="b.latitude", lo2="b.longitude")} AS distance_km
  FROM valid a JOIN valid b ON a.station <> b.station
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY distance_km, neighbor) AS rank FROM pairs
)
SELECT station, CAST(rank AS INTEGER) AS rank, neighbor, distance_km FROM ranked WHERE rank <= 5
"""

_IDW_CTE = f"""
{_WINDOW_CTE},
{_VALID_LOCATIONS_CTE},
sources AS (SELECT v.* FROM valid v WHERE v.station IN (SELECT station FROM win)),
targets AS (SELECT v.* FROM valid v WHERE v.station NOT IN (SELECT station FROM win)),
source_values AS (
  SELECT n.station, n.measure, n.date, n.value FROM nearest n WHERE n.station IN (SELECT station FROM sources)
)
"""


def _idw_sql(targets: str, exclude_self: bool) -> str:
    distance = _HAVERSINE.format(la1="t.latitude", lo1="t.longitude", la2="s.latitude", lo2="s.longitude")
    skip = "AND t.station <> s.station" if exclude_self else ""
    return f"""
WITH {_IDW_CTE},
weights AS (
  SELECT t.station AS target, s.station AS source, {distance} AS d
  FROM {targets} t JOIN sources s ON TRUE {skip}
),
terms AS (
  SELECT w.target, v.measure, v.date, w.d, v.value
  FROM weights w JOIN source_values v ON v.station = w.source
  WHERE v.value IS NOT NULL
),
sums AS (
  SELECT target, measure, date,
         sum(value) FILTER (WHERE d = 0) AS znum, count(*) FILTER (WHERE d = 0) AS zcnt,
         sum(value / (d * d)) FILTER (WHERE d > 0) AS num, sum(1 / (d * d)) FILTER (WHERE d > 0) AS den
  FROM terms GROUP BY target, measure, date
),
target_grid AS (
  SELECT t.station AS target, m.measure, d.date FROM {targets} t, measures m, days d
)
SELECT g.target AS station, g.measure, g.date,
       CASE WHEN s.zcnt > 0 THEN s.znum / s.zcnt WHEN s.den > 0 THEN s.num / s.den END AS value
FROM target_grid g LEFT JOIN sums s ON s.target = g.target AND s.measure = g.measure AND s.date = g.date
"""


INTERPOLATE_IDW_SQL = _idw_sql("targets", exclude_self=False)

IDW_LEAVE_ONE_OUT_SQL = f"""
WITH predicted AS ({_idw_sql("sources", exclude_self=True)}),
{_WINDOW_CTE.lstrip()}
SELECT p.station, p.measure, count(*) AS n_days, avg(abs(p.value - n.value)) AS mae
FROM predicted p JOIN nearest n ON n.station = p.station AND n.measure = p.measure AND n.date = p.date
WHERE p.value IS NOT NULL AND n.value IS NOT NULL
GROUP BY p.station, p.measure
"""

DEFINITIONS.update(
    {
    }
)

STATION_DAY_COMPLETENESS_SQL = f"""
WITH {PARSED_LINES_CTE},
daily AS (
  SELECT station, date,
         count(pressure) > 0 AND count(humidity) > 0 AND count(temp) > 0 AND count(rain) > 0 AS complete
  FROM readings GROUP BY station, date
),
monthly AS (
  SELECT station, date_trunc('month', date)::DATE AS month, count(*) AS days_reported,
         count(*) FILTER (WHERE complete) AS days_complete
  FROM daily GROUP BY station, date_trunc('month', date)
)
SELECT station, month, CAST(day(last_day(month)) AS INTEGER) AS days_in_month, days_reported, days_complete,
       days_reported / day(last_day(month)) AS reported_share,
       days_complete / day(last_day(month)) AS complete_share
FROM monthly
"""

DEFINITIONS["station_day_completeness"] = STATION_DAY_COMPLETENESS_SQL

SEASONAL_DAILY_NORMALS_SQL = f"""
WITH {PARSED_LINES_CTE},
daily AS (
  SELECT station, date, avg(pressure) AS pressure, avg(humidity) AS humidity, avg(temp) AS temp, avg(rain) AS rain
  FROM readings GROUP BY station, date
)
SELECT station, strftime(date, '%m-%d') AS month_day, count(DISTINCT year(date)) AS n_years,
       avg(pressure) AS pressure, avg(humidity) AS humidity, avg(temp) AS temp, avg(rain) AS rain
FROM daily GROUP BY station, strftime(date, '%m-%d')
"""

DEFINITIONS["seasonal_daily_normals"] = SEASONAL_DAILY_NORMALS_SQL

_DAILY_MEANS_SELECT = """
SELECT station, date, avg(pressure) AS pressure, avg(humidity) AS humidity, avg(temp) AS temp,
       avg(rain) AS rain, count(*) AS n_readings
"""

STREAM_HISTORY_INGEST_SQL = INGEST_HISTORY_SQL

STREAM_DAILY_MEANS_SQL = f"""
WITH {PARSED_LINES_CTE}
{_DAILY_MEANS_SELECT}
FROM readings GROUP BY station, date
"""

STREAM_CONDITION_ALERTS_SQL = f"""
WITH daily AS ({STREAM_DAILY_MEANS_SQL})
SELECT station, date, CASE WHEN temp > 0 THEN 'Rain' ELSE 'Snow' END AS condition, rain, temp
FROM daily WHERE rain > 20 AND temp IS NOT NULL
"""

STREAM_LATE_LINES_SQL = f"""
WITH {PARSED_LINES_CTE}
SELECT file_name, line_no, station, date, landed_at,
       CAST(CAST(landed_at AS DATE) - date AS INTEGER) AS days_late
FROM readings WHERE landed_at > CAST(date + 30 AS TIMESTAMP)
"""

_CURATED_CTE = f"""
latest AS (SELECT file_name, max(landed_at) AS last_landed FROM obs_lines GROUP BY file_name),
landed AS (
  SELECT DISTINCT l.file_name, l.line_no, l.line, l.landed_at
  FROM obs_lines l JOIN latest x ON x.file_name = l.file_name AND l.landed_at = x.last_landed
),
{PARSED_LINES_CTE.replace("FROM obs_lines", "FROM landed")}
"""

INCREMENTAL_HISTORY_INGEST_SQL = f"""
WITH {_CURATED_CTE}
SELECT date, station, pressure, humidity, temp, rain, file_name, line_no, landed_at FROM readings
"""

UPSERT_DAILY_OBSERVATIONS_SQL = f"""
WITH {_CURATED_CTE}
{_DAILY_MEANS_SELECT}
FROM readings GROUP BY station, date
"""

DAILY_STATION_WEATHER_SQL = f"""
WITH {_WINDOW_CTE},
typed_st AS ({INGEST_STATIONS_SQL}),
coords AS (
  SELECT iata AS station,
         CASE WHEN count(DISTINCT (longitude, latitude)) = 1 THEN any_value(latitude) END AS latitude,
         CASE WHEN count(DISTINCT (longitude, latitude)) = 1 THEN any_value(longitude) END AS longitude
  FROM typed_st GROUP BY iata
),
wide AS (
  SELECT station, date,
         max(value) FILTER (WHERE measure = 'pressure') AS pressure,
         max(value) FILTER (WHERE measure = 'humidity') AS humidity,
         max(value) FILTER (WHERE measure = 'temp') AS temp,
         max(value) FILTER (WHERE measure = 'rain') AS rain
  FROM nearest GROUP BY station, date
)
SELECT w.station, w.date, c.latitude, c.longitude,
       CASE WHEN rain > 20 AND temp > 0 THEN 'Rain'
            WHEN rain > 20 AND temp <= 0 THEN 'Snow'
            WHEN rain <= 20 AND pressure > 1000 THEN 'Mostly Sunny'
            WHEN rain = 0 AND pressure <= 1000 THEN 'Overcast'
            ELSE 'Sunny' END AS condition,
       floor(temp * 100 + 0.5) / 100 AS temperature,
       floor(pressure * 100 + 0.5) / 100 AS pressure,
       floor(rain * 100 + 0.5) / 100 AS rain,
       CASE WHEN humidity >= 2147483647 THEN 2147483647 WHEN humidity <= -2147483648 THEN -2147483648
            ELSE CAST(trunc(humidity) AS INTEGER) END AS humidity
FROM wide w LEFT JOIN coords c USING (station)
"""

CONDITION_DAY_COUNTS_SQL = f"""
WITH d AS ({DAILY_STATION_WEATHER_SQL})
SELECT station, condition, count(*) AS n_days FROM d GROUP BY station, condition
"""

DEFINITIONS.update(
    {
        "daily_station_weather": DAILY_STATION_WEATHER_SQL,
        "condition_day_counts": CONDITION_DAY_COUNTS_SQL,
    }
)
