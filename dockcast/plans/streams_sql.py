"""Batch DuckDB SQL for the expected output of each stream after all input has been processed."""

from dockcast.plans.inputs_sql import (
    ENTRY_TABLES,
    REQUESTS,
    STATION_HOURS,
    STATUS_LOG,
    TRIP_COLUMNS,
    VALID_DELIVERIES,
)
from dockcast.plans.trip_table_sql import HOURLY_STATS_COLUMNS

STATUS_SNAPSHOT_STREAM = f"""
WITH {STATUS_LOG} SELECT ts, strftime(ts, '%Y-%m') AS log_month, last_updated, entries FROM summaries
"""

STATION_STATE_STREAM = f"""
WITH {ENTRY_TABLES}
SELECT station_id, min(ts) AS first_ts, max(ts) AS last_ts, list(bikes ORDER BY ts DESC)[1] AS bikes_available,
       list(bikes ORDER BY ts DESC)[2] AS previous_bikes, max(ts) FILTER (bikes = 0) AS last_empty_ts
FROM readings GROUP BY 1
"""

TRIP_LOAD_STREAM = f"""
WITH {VALID_DELIVERIES}
SELECT * FROM valid WHERE ride_id NOT IN (SELECT ride_id FROM trips_raw)
QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY received_at, {TRIP_COLUMNS}) = 1
"""

HOURLY_STATS_STREAM = f"""
WITH {VALID_DELIVERIES},
timely AS (
    SELECT DISTINCT {TRIP_COLUMNS} FROM valid WHERE received_at BETWEEN started_at AND started_at + INTERVAL 48 HOUR
)
SELECT {HOURLY_STATS_COLUMNS} FROM timely GROUP BY 1, 2
"""

DEMAND_FEATURES_STREAM = f"""
WITH {STATION_HOURS}
SELECT start_station_id, hour_ts, trips, avg_duration_min::FLOAT AS avg_duration_min,
       prev_hour_trips, prev_day_trips, prev_week_trips, last_received
FROM hours
"""

REQUEST_OUTCOME_STREAM = f"""
WITH {REQUESTS}, {STATION_HOURS}
SELECT request_id, station_id, r.hour_ts, coalesce(trips, 0) AS actual_trips,
       if((SELECT max(received_at) FROM trip_feed) >= r.hour_ts + INTERVAL 49 HOUR, 'settled', 'open') AS status
FROM requests r LEFT JOIN hours h ON start_station_id = station_id AND h.hour_ts::TIMESTAMP = r.hour_ts
WHERE wall_time IS NOT NULL
"""
