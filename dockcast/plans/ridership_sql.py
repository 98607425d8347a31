"""The ridership reports in DuckDB SQL."""

from dockcast.plans.inputs_sql import MINUTES

WEEKLY_DEMAND_PROFILE = """
WITH dates AS (
    SELECT unnest(generate_series(min(started_at)::DATE, max(started_at)::DATE, INTERVAL 1 DAY)) AS day FROM trips_raw
),
weekdays AS (SELECT (isodow(day) - 1)::TINYINT AS day_of_week, count(*) AS days FROM dates GROUP BY 1),
counted AS (
    SELECT start_station_id, started_at::DATE AS day, (isodow(started_at) - 1)::TINYINT AS day_of_week,
           hour(started_at)::SMALLINT AS hour, count(*) AS n
    FROM trips_raw GROUP BY ALL
)
SELECT start_station_id, day_of_week, hour, sum(n)::BIGINT AS rides, count(*) AS active_days,
       sum(n) / days AS mean_rides, max(n) AS peak_rides,
       sum(n) / sum(sum(n)) OVER (PARTITION BY start_station_id) AS station_share
FROM counted JOIN weekdays USING (day_of_week) GROUP BY start_station_id, day_of_week, hour, days
"""

WEATHER_DEMAND_RESPONSE = """
WITH counted AS (SELECT date_trunc('hour', started_at) AS hour_ts, count(*) AS n FROM trips_raw GROUP BY 1),
clock AS (SELECT unnest(generate_series(min(hour_ts), max(hour_ts), INTERVAL 1 HOUR)) AS hour_ts FROM counted),
weather AS (
    SELECT date_trunc('hour', observed_at)::TIMESTAMPTZ AS hour_ts,
           max(temperature_f) FILTER (NOT isnan(temperature_f)) AS heat,
           max(precipitation_probability) FILTER (NOT isnan(precipitation_probability)) AS rain
    FROM weather_data GROUP BY 1
),
hours AS (
    SELECT heat, rain, coalesce(n, 0) AS started,
           avg(coalesce(n, 0)) OVER (PARTITION BY hour(hour_ts), isodow(hour_ts) > 5) AS usual
    FROM clock LEFT JOIN counted USING (hour_ts) LEFT JOIN weather USING (hour_ts)
)
SELECT CASE WHEN heat < 65 THEN 'cool' WHEN heat < 80 THEN 'mild' WHEN heat >= 80 THEN 'hot' ELSE 'unknown' END
           AS temperature_band,
       CASE WHEN rain >= 0.5 THEN 'wet' WHEN rain < 0.5 THEN 'dry' ELSE 'unknown' END AS rain_band,
       count(*) AS hour_count, sum(started)::BIGINT AS rides, sum(usual) AS usual_rides,
       sum(started) / nullif(sum(usual), 0) AS demand_ratio
FROM hours GROUP BY 1, 2
"""

MEMBER_TYPE_PIVOT = """
SELECT start_station_id, started_at::DATE AS ride_date, count(*) AS rides,
       count(*) FILTER (kind = 'member') AS member_rides, count(*) FILTER (kind = 'casual') AS casual_rides,
       count(*) FILTER (kind = 'day_pass') AS day_pass_rides, count(*) FILTER (kind = 'staff') AS staff_rides,
       count(*) FILTER (kind NOT IN ('member', 'casual', 'day_pass', 'staff')) AS other_rides
FROM (SELECT *, lower(trim(member_type, ' ')) AS kind FROM trips_raw) GROUP BY 1, 2
"""

STATION_NET_FLOW = """
WITH leaving AS (
    SELECT start_station_id AS station_id, date_trunc('hour', started_at) AS hour_ts, count(*) AS gone
    FROM trips_raw GROUP BY 1, 2
),
arriving AS (
    SELECT end_station_id AS station_id, date_trunc('hour', ended_at) AS hour_ts, count(*) AS come
    FROM trips_raw GROUP BY 1, 2
),
hours AS (
    SELECT station_id, hour_ts, coalesce(gone, 0) AS departures, coalesce(come, 0) AS arrivals,
           arrivals - departures AS net_flow
    FROM leaving FULL JOIN arriving USING (station_id, hour_ts)
)
SELECT *, (sum(net_flow) OVER (PARTITION BY station_id, hour_ts::DATE ORDER BY hour_ts))::BIGINT AS day_net_flow
FROM hours
"""

BUSIEST_STATIONS_DAILY = """
WITH hours AS (
    SELECT started_at::DATE AS ride_date, start_station_id, hour(started_at)::SMALLINT AS hour, count(*) AS n
    FROM trips_raw GROUP BY ALL
)
SELECT ride_date,
       (row_number() OVER (PARTITION BY ride_date ORDER BY sum(n) DESC, start_station_id))::INT AS day_rank,
       start_station_id, sum(n)::BIGINT AS rides, sum(n) / sum(sum(n)) OVER (PARTITION BY ride_date) AS day_share,
       first(hour ORDER BY n DESC, hour) AS peak_hour, max(n) AS peak_rides
FROM hours GROUP BY ride_date, start_station_id QUALIFY day_rank <= 10
"""

TOP_ROUTES = f"""
SELECT start_station_id,
       (row_number() OVER (PARTITION BY start_station_id ORDER BY count(*) DESC, end_station_id))::INT AS route_rank,
       end_station_id, count(*) AS rides,
       count(*) / sum(count(*)) OVER (PARTITION BY start_station_id) AS origin_share,
       median({MINUTES}) AS median_minutes
FROM trips_raw GROUP BY start_station_id, end_station_id QUALIFY route_rank <= 5
"""

RIDES_IN_PROGRESS = """
WITH spread AS (
    SELECT *, unnest(range(date_trunc('hour', started_at), ended_at, INTERVAL 1 HOUR)) AS hour_ts
    FROM trips_raw WHERE ended_at > started_at
),
pieces AS (
    SELECT hour_ts, greatest(started_at, hour_ts) AS opens, least(ended_at, hour_ts + INTERVAL 1 HOUR) AS closes
    FROM spread
),
levels AS (
    SELECT hour_ts, instant, count(*) AS level
    FROM (SELECT DISTINCT hour_ts, opens AS instant FROM pieces) JOIN pieces USING (hour_ts)
    WHERE opens <= instant AND instant < closes GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY hour_ts ORDER BY count(*) DESC, instant) = 1
)
SELECT hour_ts, count(*) AS rides, level AS peak_concurrent, instant AS peak_at,
       sum(epoch_us(closes) - epoch_us(opens)) / 6e7 AS ridden_minutes
FROM pieces JOIN levels USING (hour_ts) GROUP BY hour_ts, level, instant
"""

REBALANCING_ZONES = """
WITH RECURSIVE strong AS (
    SELECT start_station_id AS here, end_station_id AS there FROM trips_raw GROUP BY 1, 2
    QUALIFY 10 * count(*) >= sum(count(*)) OVER (PARTITION BY start_station_id)
),
linked AS (SELECT * FROM strong WHERE here <> there INTERSECT SELECT there, here FROM strong),
reach (station_id, reached) AS (
    SELECT id, id FROM (SELECT unnest([start_station_id, end_station_id]) AS id FROM trips_raw)
    UNION
    SELECT station_id, there FROM reach JOIN linked ON here = reached
)
SELECT station_id, min(reached) AS zone_id, count(*) AS zone_size,
       (SELECT count(*) FROM linked WHERE here = station_id) AS links
FROM reach GROUP BY 1
"""
