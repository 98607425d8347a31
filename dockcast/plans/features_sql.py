"""The feature queries in DuckDB SQL."""

from dockcast.plans.inputs_sql import HOURLY_WEATHER, RIDES, STATION_HOURS

_LAGS = "prev_hour_trips, prev_day_trips, prev_week_trips"
_INPUTS = f"hour, avg_duration_min, day_of_week, is_weekend, {_LAGS}"
_FEATURES = f"""start_station_id::VARCHAR AS start_station_id, ds, hour, trips::INT AS trips,
       avg_duration_min::FLOAT AS avg_duration_min, day_of_week, is_weekend, {_LAGS}"""

DEMAND_FEATURES = f"WITH {STATION_HOURS} SELECT {_FEATURES} FROM hours"

DEMAND_FEATURES_WEATHER = f"""
WITH {STATION_HOURS}, {HOURLY_WEATHER}
SELECT {_FEATURES}, temperature_f::FLOAT AS temperature_f,
       precipitation_probability::FLOAT AS precipitation_probability, wind_speed_mph::FLOAT AS wind_speed_mph
FROM hours LEFT JOIN weather USING (hour_ts)
"""

CALENDAR_LAG_FEATURES = f"""
WITH {STATION_HOURS}
SELECT h.start_station_id, h.hour_ts, h.trips,
       a.trips::FLOAT AS prev_hour_trips, b.trips::FLOAT AS prev_day_trips, c.trips::FLOAT AS prev_week_trips,
       a.trips IS DISTINCT FROM h.prev_hour_trips OR b.trips IS DISTINCT FROM h.prev_day_trips
           OR c.trips IS DISTINCT FROM h.prev_week_trips AS differs_from_row_lags
FROM hours h
LEFT JOIN hours a ON a.start_station_id = h.start_station_id AND a.hour_ts = h.hour_ts - INTERVAL 1 HOUR
LEFT JOIN hours b ON b.start_station_id = h.start_station_id AND b.hour_ts = h.hour_ts - INTERVAL 24 HOUR
LEFT JOIN hours c ON c.start_station_id = h.start_station_id AND c.hour_ts = h.hour_ts - INTERVAL 168 HOUR
"""

DENSE_DEMAND_GRID = f"""
WITH {STATION_HOURS},
clock AS (
    SELECT start_station_id, unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts
    FROM hours GROUP BY 1
)
SELECT start_station_id, hour_ts, coalesce(h.trips, 0) AS trips,
       coalesce(sum(h.trips) OVER (s ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS trips_last_24h,
       coalesce(sum(h.trips) OVER (s ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING), 0)::BIGINT AS trips_last_168h,
       date_diff('hour', max(h.hour_ts) OVER (s ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), hour_ts)
           AS hours_since_trip
FROM clock LEFT JOIN hours h USING (start_station_id, hour_ts)
WINDOW s AS (PARTITION BY start_station_id ORDER BY hour_ts)
"""

INCREMENTAL_FEATURES = f"""
WITH {STATION_HOURS},
early AS (
    SELECT start_station_id, date_trunc('hour', started_at) AS hour_ts, count(*) AS n
    FROM rides WHERE received_at < TIMESTAMPTZ '2025-08-25 00:00:00+00' GROUP BY 1, 2
),
first_table AS (
    SELECT *, lag(n, 1) OVER s AS a, lag(n, 24) OVER s AS b, lag(n, 168) OVER s AS c
    FROM early WINDOW s AS (PARTITION BY start_station_id ORDER BY hour_ts)
)
SELECT start_station_id, hour_ts, trips, avg_duration_min::FLOAT AS avg_duration_min, {_LAGS},
       CASE WHEN n IS NULL THEN 'inserted'
            WHEN n <> trips OR a IS DISTINCT FROM prev_hour_trips OR b IS DISTINCT FROM prev_day_trips
                 OR c IS DISTINCT FROM prev_week_trips THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM hours LEFT JOIN first_table USING (start_station_id, hour_ts)
"""

FEATURE_ORDERED_EXPORT = f"""
WITH {STATION_HOURS}, features AS (SELECT {_FEATURES} FROM hours)
SELECT row_number() OVER (ORDER BY start_station_id, ds, hour) AS row_no, start_station_id, ds, hour, trips,
       row_number() OVER (PARTITION BY start_station_id ORDER BY ds, hour) AS station_row_no
FROM features
"""

FEATURE_PROFILE = f"WITH {STATION_HOURS}" + " UNION ALL ".join(f"""
SELECT '{name}' AS column_name, count(*) AS feature_rows, count(DISTINCT start_station_id) AS stations,
       count(*) - count({name}) AS null_count, min({name})::DOUBLE AS min_value, max({name})::DOUBLE AS max_value,
       avg({name}) AS mean_value, stddev_pop({name}) AS std_value
FROM hours""" for name in f"trips, {_INPUTS}".split(", "))

FEATURE_CORRELATIONS = f"WITH {STATION_HOURS}, {HOURLY_WEATHER}" + " UNION ALL ".join(
    f"""
SELECT '{name}' AS input_name, count(*) AS pairs,
       CASE WHEN min({name}) < max({name}) AND min(trips) < max(trips) THEN corr({name}, trips) END AS correlation
FROM hours LEFT JOIN weather USING (hour_ts) WHERE {name} IS NOT NULL"""
    for name in f"{_INPUTS}, temperature_f, precipitation_probability, wind_speed_mph".split(
        ", "
    )
)

FEATURE_DRIFT = f"""
WITH {STATION_HOURS},
measures AS (
    SELECT date_trunc('month', hour_ts) AS month,
           unnest(['trips', 'hour', 'day_of_week', 'duration_seconds']) AS measure,
           unnest([trips, hour, day_of_week, (micros // (trips * 1000000))::BIGINT]) AS value
    FROM hours
),
pairs AS (
    SELECT month, measure, value, true AS now FROM measures
    UNION ALL SELECT month + INTERVAL 1 MONTH, measure, value, false FROM measures
),
gaps AS (
    SELECT *, abs(sum(now::INT) OVER (pair ORDER BY value) / sum(now::INT) OVER pair
                  - sum((NOT now)::INT) OVER (pair ORDER BY value) / sum((NOT now)::INT) OVER pair) AS gap
    FROM pairs WINDOW pair AS (PARTITION BY month, measure)
)
SELECT strftime(month, '%Y-%m') AS feature_month, measure, count(*) FILTER (now) AS month_rows,
       count(*) FILTER (NOT now) AS previous_rows,
       avg(value) FILTER (now) - avg(value) FILTER (NOT now) AS mean_shift, max(gap) AS ks_distance
FROM gaps GROUP BY 1, 2 HAVING month_rows > 0 AND previous_rows > 0
"""

DEMAND_ANOMALIES = f"""
WITH {STATION_HOURS}
SELECT h.start_station_id, h.hour_ts, h.trips, count(*) AS history_rows, avg(p.trips) AS usual_trips,
       h.trips / avg(p.trips) AS surge_ratio
FROM hours h JOIN hours p USING (start_station_id, hour, is_weekend)
WHERE p.hour_ts BETWEEN h.hour_ts - INTERVAL 28 DAY AND h.hour_ts - INTERVAL 1 DAY
GROUP BY 1, 2, 3 HAVING count(*) >= 4 AND h.trips >= 5 AND h.trips * count(*) > 3 * sum(p.trips)
"""

WEATHER_HOURLY = f"""
WITH {RIDES}, {HOURLY_WEATHER},
clock AS (
    SELECT unnest(generate_series(date_trunc('day', min(started_at)),
                                  date_trunc('day', max(started_at)) + INTERVAL 23 HOUR, INTERVAL 1 HOUR)) AS hour_ts
    FROM rides
)
SELECT strftime(hour_ts, '%Y-%m-%d') AS ds, hour(hour_ts)::SMALLINT AS hour, coalesce(readings, 0) AS readings,
       temperature_f, precipitation_probability, wind_speed_mph
FROM clock LEFT JOIN weather USING (hour_ts)
"""
