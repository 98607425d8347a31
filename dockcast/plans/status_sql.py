"""DuckDB SQL equivalents of the station status queries."""

from dockcast.plans.inputs_sql import STATION_HOURS, ENTRY_TABLES, STATUS_LOG

INGEST_STATUS_SNAPSHOTS = """
SELECT strftime(ts, '%Y-%m') AS log_month, count(*) FILTER (ok) AS snapshots, count(*) FILTER (NOT ok) AS rejected,
       min(ts) FILTER (ok) AS first_ts, max(ts) FILTER (ok) AS last_ts
FROM (SELECT ts, coalesce(json_valid(json_doc), false) AS ok FROM status_snapshots) GROUP BY 1
"""

STATUS_LOG_RETENTION = f"""
WITH {STATUS_LOG},
months AS (
    SELECT month, count(*) AS n, month >= max(month) OVER () - INTERVAL 2 MONTH AS kept
    FROM (SELECT date_trunc('month', ts) AS month FROM status_log) GROUP BY 1
)
SELECT strftime(month, '%Y-%m') AS log_month, if(kept, 'kept', 'dropped') AS outcome, n AS rows_before,
       if(kept, n, 0) AS rows_after
FROM months
"""

STATUS_ENTRIES = f"WITH {ENTRY_TABLES} SELECT * FROM entries"

STATUS_STATION_LOOKUP = f"""
WITH {ENTRY_TABLES}
SELECT ts, station_id, num_bikes_available, num_docks_available, last_reported
FROM entries WHERE station_id = '417' AND ts >= '2025-07-01' AND ts < '2025-08-01'
"""

STATUS_LATEST_SNAPSHOTS = f"""
WITH {STATUS_LOG}
SELECT (row_number() OVER (ORDER BY ts DESC, last_updated DESC NULLS LAST, entries DESC NULLS LAST))::INT
           AS recency, *
FROM summaries WHERE ts >= '2025-07-01' AND ts < '2025-08-01' QUALIFY recency <= 100
"""

STATUS_SCHEMA_PROFILE = f"""
WITH {ENTRY_TABLES},
fields AS (SELECT ts, entry, unnest(json_keys(entry)) AS field_name FROM elements)
SELECT strftime(ts, '%Y-%m') AS log_month, field_name,
       CASE WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN kind = 'VARCHAR' THEN 'string' ELSE lower(kind) END AS json_type,
       count(*) AS entries, min(ts) AS first_ts, max(ts) AS last_ts
FROM (SELECT *, json_type(entry, '/' || field_name) AS kind FROM fields) GROUP BY 1, 2, 3
"""

STATION_EMPTY_EPISODES = f"""
WITH {ENTRY_TABLES},
marked AS (
    SELECT *, sum((bikes <> 0)::INT) OVER s AS episode, lead(ts) OVER s AS next_ts
    FROM readings WINDOW s AS (PARTITION BY station_id ORDER BY ts)
)
SELECT station_id, min(ts) AS empty_from, max(ts) AS last_empty, count(*) AS readings,
       last(next_ts ORDER BY ts) AS refilled_at,
       (epoch_us(refilled_at) - epoch_us(empty_from)) / 6e7 AS empty_minutes
FROM marked WHERE bikes = 0 GROUP BY station_id, episode
"""

STATUS_COVERAGE_GAPS = f"""
WITH {ENTRY_TABLES},
sighted AS (
    SELECT station_id, ts, (epoch_us(ts) - epoch_us(max(last_reported))) / 6e7 AS age,
           (epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY station_id ORDER BY ts))) / 6e7 AS gap
    FROM entries WHERE station_id IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, count(*) AS sightings, min(ts) AS first_ts, max(ts) AS last_ts,
       count(*) FILTER (gap > 1440) AS gaps, max(gap) AS longest_gap_minutes,
       count(*) FILTER (age > 1440) AS stale_sightings
FROM sighted GROUP BY 1
"""

DEMAND_WITH_AVAILABILITY = f"""
WITH {STATION_HOURS}, {ENTRY_TABLES}
SELECT start_station_id, hour_ts, trips, max(ts) AS status_ts, arg_max(bikes, ts) AS bikes_available
FROM hours
LEFT JOIN readings ON station_id = start_station_id::VARCHAR AND ts BETWEEN hour_ts - INTERVAL 24 HOUR AND hour_ts
GROUP BY 1, 2, 3
"""

STATION_STOCK_RECONCILE = f"""
WITH {ENTRY_TABLES},
pairs AS (
    SELECT station_id, lag(ts) OVER s AS from_ts, ts AS to_ts, bikes::BIGINT - lag(bikes) OVER s AS stock_change
    FROM readings WINDOW s AS (PARTITION BY station_id ORDER BY ts)
),
counted AS (
    SELECT *,
           (SELECT count(*) FROM trips_raw WHERE start_station_id::VARCHAR = station_id
               AND started_at > from_ts AND started_at <= to_ts) AS departures,
           (SELECT count(*) FROM trips_raw WHERE end_station_id::VARCHAR = station_id
               AND ended_at > from_ts AND ended_at <= to_ts) AS arrivals
    FROM pairs
    WHERE from_ts >= (SELECT min(started_at) FROM trips_raw) AND to_ts <= (SELECT max(started_at) FROM trips_raw)
)
SELECT *, stock_change - arrivals + departures AS unexplained FROM counted
"""

STATION_UNMET_DEMAND = f"""
WITH {STATION_HOURS}, {ENTRY_TABLES},
reach AS (
    SELECT *, unnest(generate_series(date_trunc('hour', ts), ts + INTERVAL 3 HOUR, INTERVAL 1 HOUR)) AS begins
    FROM readings
),
states AS (SELECT station_id, begins, arg_max(bikes, ts) = 0 AS empty FROM reach WHERE begins >= ts GROUP BY 1, 2),
slots AS (
    SELECT station_id, count(*) AS known, count(*) FILTER (empty) AS without,
           coalesce(sum(trips) FILTER (empty), 0) AS seen, avg(coalesce(trips, 0)) FILTER (NOT empty) AS usual
    FROM states LEFT JOIN hours ON station_id = start_station_id::VARCHAR AND hour_ts = begins
    GROUP BY station_id, hour(begins), isodow(begins) > 5
)
SELECT station_id, sum(known)::BIGINT AS known_hours, sum(without)::BIGINT AS empty_hours,
       sum(seen)::BIGINT AS trips_while_empty, sum(greatest(usual * without - seen, 0)) AS unmet_trips
FROM slots GROUP BY 1
"""
