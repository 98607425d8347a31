"""Materialized view of hourly station statistics, refreshed in full or incrementally by day."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.constraints import require_unique
from dockcast.operators.features import STATION_HOUR
from dockcast.operators.rollups import hourly_stats
from dockcast.sources.versioned import Load, VersionedTable

STATS_SCHEMA = "start_station_id BIGINT, hour_ts TIMESTAMP, trips BIGINT, avg_duration DOUBLE, member_types BIGINT"


class HourlyStationStats:
    """One row per station and hour, partitioned by day. Created empty; key uniqueness is checked on each write."""

    def __init__(self, spark: SparkSession, path: str):
        partition_key = times.day_key("hour_ts")
        check_unique = partial(require_unique, keys=STATION_HOUR)
        self.table = VersionedTable(
            spark, path, partition_key, STATION_HOUR, check_unique, gather=True
        ).create(STATS_SCHEMA)

    def refresh(self, trips: DataFrame) -> None:
        """Recompute all statistics from ``trips`` and overwrite the table."""
        self.table.replace(hourly_stats(trips))

    def refresh_days(
        self, trips: DataFrame, new_trips: DataFrame, load: Load | None = None
    ) -> None:
        """Recompute only the days on which ``new_trips`` started, using the full ``trips`` table.

        Distinct counts are not additive, so each affected partition is rebuilt in full.
        """
        affected_days = self.table.partitions_of(
            new_trips.select(F.col("started_at").alias("hour_ts"))
        )
        if not affected_days:
            return
        # The range filter is logically redundant with the day filter, but only the range enables file skipping.
        first_day = datetime.fromisoformat(affected_days[0])
        last_day = datetime.fromisoformat(affected_days[-1])
        trips_in_range = trips.filter(
            times.in_time_range("started_at", first_day, last_day + timedelta(days=1))
        )
        affected_trips = trips_in_range.filter(
            times.day_key("started_at").isin(affected_days)
        )
        self.table.replace_partitions(hourly_stats(affected_trips), affected_days, load)
