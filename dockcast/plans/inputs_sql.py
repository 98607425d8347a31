"""Common table expressions shared by the DuckDB queries."""

MINUTES = "(epoch_us(ended_at) - epoch_us(started_at)) / 6e7"

RIDES = f"""
rides AS (
    SELECT *, epoch_us(ended_at) - epoch_us(started_at) AS micros
    FROM trip_feed
    WHERE start_station_id IS NOT NULL AND {MINUTES} BETWEEN 0.5 AND 480
)"""

STATION_HOURS = f"""{RIDES},
counted AS (
    SELECT start_station_id, date_trunc('hour', started_at) AS hour_ts, count(*) AS trips,
           sum(micros) AS micros, avg(micros / 6e7) AS avg_duration_min, max(received_at) AS last_received
    FROM rides GROUP BY 1, 2
),
hours AS (
    SELECT *, strftime(hour_ts, '%Y-%m-%d') AS ds, hour(hour_ts)::SMALLINT AS hour,
           (isodow(hour_ts) - 1)::TINYINT AS day_of_week, (isodow(hour_ts) > 5)::TINYINT AS is_weekend,
           (lag(trips, 1) OVER series)::FLOAT AS prev_hour_trips,
           (lag(trips, 24) OVER series)::FLOAT AS prev_day_trips,
           (lag(trips, 168) OVER series)::FLOAT AS prev_week_trips
    FROM counted WINDOW series AS (PARTITION BY start_station_id ORDER BY hour_ts)
)"""

HOURLY_WEATHER = """
weather AS (
    SELECT date_trunc('hour', observed_at)::TIMESTAMPTZ AS hour_ts, count(*) AS readings,
           avg(temperature_f) FILTER (NOT isnan(temperature_f)) AS temperature_f,
           avg(precipitation_probability) FILTER (NOT isnan(precipitation_probability))
               AS precipitation_probability,
           avg(wind_speed_mph) FILTER (NOT isnan(wind_speed_mph)) AS wind_speed_mph
    FROM weather_data GROUP BY 1
)"""

TRIP_COLUMNS = (
    "ride_id, started_at, ended_at, start_station_id, end_station_id, member_type"
)

VALID_DELIVERIES = f"""
valid AS (
    SELECT * FROM trip_feed
    WHERE ride_id IS NOT NULL AND start_station_id IS NOT NULL AND end_station_id IS NOT NULL
      AND member_type IS NOT NULL AND {MINUTES} BETWEEN 1 AND 1440
)"""

STATUS_LOG = """
status_log AS MATERIALIZED (SELECT ts, json_doc FROM status_snapshots WHERE json_valid(json_doc)),
summaries AS (
    SELECT ts, try_cast((json_doc -> '$.last_updated')::VARCHAR AS BIGINT) AS last_updated,
           CASE WHEN json_type(json_doc, '$.data.stations') = 'ARRAY'
                THEN json_array_length(json_doc, '$.data.stations')::INT END AS entries
    FROM status_log
)"""

ENTRY_TABLES = rf"""{STATUS_LOG},
elements AS (
    SELECT ts, generate_subscripts(list, 1)::INT AS entry_no, unnest(list) AS entry
    FROM (SELECT ts, json_extract(json_doc, '$.data.stations[*]') AS list FROM status_log)
),
entries AS (
    SELECT ts, entry_no,
           CASE WHEN json_type(entry, '$.station_id') NOT IN ('OBJECT', 'ARRAY', 'BOOLEAN')
                THEN entry ->> '$.station_id' END AS station_id,
           try_cast(regexp_extract(entry -> '$.num_bikes_available', '^-?\d+$') AS INT) AS num_bikes_available,
           try_cast(regexp_extract(entry -> '$.num_docks_available', '^-?\d+$') AS INT) AS num_docks_available,
           try_cast((entry -> '$.is_renting')::VARCHAR AS BOOLEAN) AS is_renting,
           try_cast((entry -> '$.is_returning')::VARCHAR AS BOOLEAN) AS is_returning,
           to_timestamp(try_cast(regexp_extract(entry -> '$.last_reported', '^-?\d{{1,11}}$') AS BIGINT))
               AS last_reported
    FROM elements
),
readings AS (
    SELECT station_id, ts, min(num_bikes_available) AS bikes FROM entries
    WHERE station_id IS NOT NULL AND num_bikes_available IS NOT NULL GROUP BY 1, 2
)"""

RUNS = """
documents AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(metrics_json) THEN metrics_json END AS document FROM training_runs
),
runs AS (
    SELECT *, try_cast((document -> '$.rmse')::VARCHAR AS DOUBLE) AS rmse,
           CASE WHEN NOT isnan(baseline_rmse) THEN baseline_rmse * 0.95::DOUBLE END AS threshold,
           coalesce(rmse <= threshold, false) AS registered
    FROM documents
)"""

REQUESTS = r"""
parts AS (
    SELECT DISTINCT request_id, received_at, station_id, regexp_extract(
        requested_time,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):\d\d)(?:(:[0-5]\d)(?:(\.\d{1,6})\d*)?)?'
            || '(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?$',
        ['day', 'clock', 'seconds', 'fraction']) AS part
    FROM predict_requests
),
requests AS (
    SELECT request_id, received_at, station_id,
           CASE WHEN station_id IS NOT NULL AND part.day >= '0001' THEN try_cast(
               part.day || ' ' || coalesce(nullif(part.clock, ''), '00:00')
               || coalesce(nullif(part.seconds, ''), ':00') || part.fraction AS TIMESTAMP) END AS wall_time,
           date_trunc('hour', wall_time) AS hour_ts
    FROM parts
)"""
