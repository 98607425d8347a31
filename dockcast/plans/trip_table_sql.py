"""DuckDB SQL equivalents of the trip table queries."""

from dockcast.plans.inputs_sql import MINUTES, TRIP_COLUMNS, VALID_DELIVERIES

_VALUE_COLUMNS = TRIP_COLUMNS.split(", ")[1:]

_LOADED = f"""{VALID_DELIVERIES},
loaded AS (
    SELECT {TRIP_COLUMNS}, 'stored' AS origin FROM trips_raw
    UNION ALL
    SELECT {TRIP_COLUMNS}, 'loaded' FROM valid
    WHERE ride_id NOT IN (SELECT ride_id FROM trips_raw)
      AND ride_id IN (SELECT ride_id FROM trip_feed GROUP BY 1 HAVING count(*) = 1)
)"""

HOURLY_STATS_COLUMNS = f"""start_station_id, date_trunc('hour', started_at) AS hour_ts, count(*) AS trips,
       avg({MINUTES}) AS avg_duration, count(DISTINCT member_type) AS member_types"""

TRIP_TABLE_LOAD = f"WITH {_LOADED} SELECT * FROM loaded"

TRIP_QUARANTINE = f"""
SELECT *, concat_ws(',',
    CASE WHEN {" OR ".join(f"{name} IS NULL" for name in TRIP_COLUMNS.split(", "))} THEN 'not_null' END,
    CASE WHEN ended_at <= started_at THEN 'valid_times' END,
    CASE WHEN {MINUTES} NOT BETWEEN 1 AND 1440 THEN 'valid_duration' END,
    CASE WHEN count(ride_id) OVER (PARTITION BY ride_id) > 1 THEN 'duplicate_in_batch' END,
    CASE WHEN ride_id IN (SELECT ride_id FROM trips_raw) THEN 'already_stored' END) AS violations
FROM trip_feed QUALIFY violations <> ''
"""

RIDE_ID_CONFLICTS = f"""
WITH pool AS (SELECT * FROM trip_feed UNION ALL BY NAME SELECT * FROM trips_raw)
SELECT ride_id, count(received_at) AS deliveries, bool_or(received_at IS NULL) AS is_stored,
       count(DISTINCT ({TRIP_COLUMNS})) AS versions,
       concat_ws(',', {", ".join(f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END" for name in _VALUE_COLUMNS)})
           AS differing,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM pool WHERE ride_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1
"""

TRIP_UPSERT = f"""
WITH {VALID_DELIVERIES},
winners AS (
    SELECT {TRIP_COLUMNS} FROM valid
    QUALIFY row_number() OVER (PARTITION BY ride_id ORDER BY (received_at, {TRIP_COLUMNS}) DESC) = 1
),
changes AS (SELECT * FROM winners EXCEPT SELECT * FROM trips_raw)
SELECT *, CASE WHEN ride_id IN (SELECT ride_id FROM trips_raw) THEN 'updated' ELSE 'inserted' END AS outcome
FROM changes
UNION ALL SELECT *, 'unchanged' FROM trips_raw WHERE ride_id NOT IN (SELECT ride_id FROM changes)
"""

TRIPS_FEATURES_VIEW = f"""
SELECT start_station_id, date_trunc('hour', started_at) AS hour_ts, count(*) AS trip_count,
       avg({MINUTES}) AS avg_duration_minutes, count(DISTINCT member_type) AS unique_member_types
FROM trips_raw GROUP BY 1, 2
"""

HOURLY_STATS_REFRESH = f"SELECT {HOURLY_STATS_COLUMNS} FROM trips_raw GROUP BY 1, 2"

HOURLY_STATS_INCREMENTAL = f"""
WITH {_LOADED}
SELECT {HOURLY_STATS_COLUMNS},
       CASE WHEN bool_and(origin = 'loaded') THEN 'inserted'
            WHEN bool_and(origin = 'stored') THEN 'unchanged' ELSE 'updated' END AS outcome
FROM loaded GROUP BY 1, 2
"""

DAILY_LAG_FEATURES = """
WITH days AS (SELECT start_station_id, started_at::DATE AS date, count(*) AS rides FROM trips_raw GROUP BY 1, 2)
SELECT *, (lag(rides, 1) OVER s)::DOUBLE AS lag_1d, (lag(rides, 2) OVER s)::DOUBLE AS lag_2d,
       (lag(rides, 3) OVER s)::DOUBLE AS lag_3d, (lag(rides, 7) OVER s)::DOUBLE AS lag_7d
FROM days WINDOW s AS (PARTITION BY start_station_id ORDER BY date) QUALIFY lag_7d IS NOT NULL
"""

TRIP_LOOKUP = """
WITH busiest AS (SELECT start_station_id FROM trips_raw GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
SELECT 'start_station' AS lookup, * FROM trips_raw
WHERE start_station_id IN (FROM busiest) AND started_at >= '2025-06-09' AND started_at < '2025-06-16'
UNION ALL SELECT 'end_station', * FROM trips_raw
WHERE end_station_id IN (FROM busiest) AND ended_at >= '2025-06-09' AND ended_at < '2025-06-16'
UNION ALL SELECT 'member_type', * FROM trips_raw
WHERE member_type = 'casual' AND started_at >= '2025-06-09' AND started_at < '2025-06-16'
"""
