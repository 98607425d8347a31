"""The request queries in DuckDB SQL."""

from dockcast.plans.inputs_sql import REQUESTS, RIDES, RUNS, STATION_HOURS

REQUEST_VALIDATE = f"""
WITH {REQUESTS}
SELECT request_id, station_id,
       CASE WHEN station_id IS NULL THEN 'no_station' WHEN wall_time IS NULL THEN 'bad_time' ELSE 'ok' END AS status,
       wall_time, hour(wall_time)::SMALLINT AS hour, (isodow(wall_time) - 1)::TINYINT AS day_of_week
FROM requests
"""

REQUEST_FEATURES = f"""
WITH {REQUESTS}, {STATION_HOURS},
histories AS (
    SELECT request_id, station_id, r.hour_ts,
           list(trips::FLOAT ORDER BY h.hour_ts DESC) FILTER (h.hour_ts < r.hour_ts) AS earlier,
           coalesce(bool_or(h.hour_ts = r.hour_ts), false) AS observed
    FROM requests r
    LEFT JOIN (SELECT start_station_id, hour_ts::TIMESTAMP AS hour_ts, trips FROM hours) h
        ON start_station_id = station_id
    WHERE wall_time IS NOT NULL GROUP BY 1, 2, 3
)
SELECT request_id, station_id, hour_ts, hour(hour_ts)::SMALLINT AS hour,
       (isodow(hour_ts) - 1)::TINYINT AS day_of_week, (isodow(hour_ts) > 5)::TINYINT AS is_weekend,
       earlier[1] AS prev_hour_trips, earlier[24] AS prev_day_trips, earlier[168] AS prev_week_trips, observed
FROM histories
"""

REQUEST_MODEL_VERSION = f"""
WITH {RUNS}
SELECT request_id, received_at, if(run_id IS NULL, 'no_model', 'served') AS status, run_id AS serving_run_id,
       rmse AS serving_rmse, (epoch_us(received_at) - epoch_us(finished_at)) / 3.6e9 AS model_age_hours
FROM predict_requests LEFT JOIN (FROM runs WHERE registered) ON finished_at <= received_at
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY finished_at DESC, run_id DESC) = 1
"""

REQUEST_RECENT_ACTIVITY = f"""
WITH {RIDES},
asked AS (
    SELECT DISTINCT request_id, station_id, received_at AS asked_at, received_at - INTERVAL 24 HOUR AS since
    FROM predict_requests WHERE station_id IS NOT NULL
)
SELECT request_id, station_id, count(*) FILTER (started_at >= since) AS departures_24h,
       count(*) FILTER (started_at >= since AND received_at <= asked_at) AS known_departures_24h,
       max(started_at) FILTER (received_at <= asked_at) AS last_known_start
FROM asked LEFT JOIN rides ON start_station_id = station_id AND started_at < asked_at
GROUP BY 1, 2
"""
