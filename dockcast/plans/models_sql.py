"""DuckDB SQL for the model queries that do not require a fitted random forest."""

from dockcast.plans.inputs_sql import STATION_HOURS
from dockcast.plans.models import SCALED_NAMES

_SCALED = ", ".join(
    f"""({name}::DOUBLE - avg({name}) FILTER (split = 'train') OVER ())
       / coalesce(nullif(stddev_pop({name}) FILTER (split = 'train') OVER (), 0), 1) AS {scaled_name}"""
    for name, scaled_name in SCALED_NAMES.items()
)

STANDARD_SCALE = f"""
WITH {STATION_HOURS}
SELECT start_station_id, hour_ts, split, {_SCALED}
FROM (SELECT *, if(hour_ts < '2025-08-18', 'train', 'test') AS split FROM hours)
"""

NAIVE_BASELINE_METRICS = f"WITH {STATION_HOURS}" + " UNION ALL ".join(
    f"""
SELECT '{lag}' AS predictor, count(*) AS scored_rows, sqrt(avg(pow(trips - {lag}::DOUBLE, 2))) AS rmse,
       avg(abs(trips - {lag}::DOUBLE)) AS mae, 1 - pow(rmse, 2) / nullif(var_pop(trips), 0) AS r2
FROM hours WHERE {lag} IS NOT NULL"""
    for lag in ("prev_hour_trips", "prev_day_trips", "prev_week_trips")
)

STATION_BASELINE_ERRORS = f"""
WITH {STATION_HOURS},
history AS (SELECT * FROM hours WHERE hour_ts < '2025-08-18'),
by_slot AS (SELECT start_station_id, hour, is_weekend, avg(trips) AS usual FROM history GROUP BY ALL),
by_station AS (SELECT start_station_id, avg(trips) AS overall FROM history GROUP BY ALL),
tested AS (
    SELECT *, coalesce(usual, overall, (SELECT avg(trips) FROM history)) AS forecast
    FROM hours LEFT JOIN by_slot USING (start_station_id, hour, is_weekend)
    LEFT JOIN by_station USING (start_station_id) WHERE hour_ts >= '2025-08-18'
)
SELECT start_station_id, count(*) AS test_rows, count(*) - count(usual) AS fallback_rows,
       sum(trips)::BIGINT AS actual_trips, sum(forecast) AS forecast_trips,
       sqrt(avg(pow(forecast - trips, 2))) AS rmse, avg(abs(forecast - trips)) AS mae
FROM tested GROUP BY 1
"""
