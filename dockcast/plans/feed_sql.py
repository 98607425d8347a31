"""Exact profiling queries over the ride feed in DuckDB SQL."""

DELIVERY_DELAY_PROFILE = """
SELECT started_at::DATE AS start_date, count(*) AS deliveries, count(*) FILTER (delay > 60) AS over_1h,
       count(*) FILTER (delay > 1440) AS over_24h, count(*) FILTER (delay > 2880) AS over_48h,
       list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_delay,
       max(delay) AS max_delay, max(received_at) AS complete_at
FROM (SELECT *, (epoch_us(received_at) - epoch_us(started_at)) / 6e7 AS delay FROM trip_feed)
WHERE started_at IS NOT NULL GROUP BY 1
"""

HEAVY_ROUTES_APPROX = """
SELECT start_station_id, end_station_id, count(*) AS rides, (sum(count(*)) OVER ())::BIGINT AS total_rides
FROM trip_feed WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY 1, 2 QUALIFY 1000 * rides >= total_rides
"""
