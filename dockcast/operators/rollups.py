"""Hourly and daily rollups of the stored trip table, and trip lookups."""

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times

HOURLY_VIEW = "trips_features"

# Daily lag offsets, counted in days with rides.
DAILY_LAGS = (1, 2, 3, 7)

# Maps each lookup name to its equality filter column and its time range column.
LOOKUPS = {
    "start_station": ("start_station_id", "started_at"),
    "end_station": ("end_station_id", "ended_at"),
    "member_type": ("member_type", "started_at"),
}


def hourly_stats(trips: DataFrame) -> DataFrame:
    """Compute trip count, mean minutes and exact distinct member type count per station and start hour."""
    return trips.groupBy(
        "start_station_id", times.start_of_hour("started_at").alias("hour_ts")
    ).agg(
        F.count("*").alias("trips"),
        (F.avg(times.elapsed_micros("started_at", "ended_at")) / times.MINUTE).alias(
            "avg_duration"
        ),
        F.count_distinct("member_type").alias("member_types"),
    )


def create_hourly_view(trips: DataFrame) -> DataFrame:
    """Register the hourly statistics as the temporary view ``trips_features`` and return it."""
    renames = {
        "trips": "trip_count",
        "avg_duration": "avg_duration_minutes",
        "member_types": "unique_member_types",
    }
    hourly_stats(trips).withColumnsRenamed(renames).createOrReplaceTempView(HOURLY_VIEW)
    return trips.sparkSession.table(HOURLY_VIEW)


def aggregate_daily_demand(trips: DataFrame) -> DataFrame:
    """Count ``rides`` per station and ``date``. Days without rides are omitted."""
    grouped = trips.groupBy("start_station_id", F.to_date("started_at").alias("date"))
    return grouped.agg(F.count("*").alias("rides"))


def daily_features(trips: DataFrame) -> DataFrame:
    """Return daily demand with lag features over active days, dropping rows with any missing lag."""
    station_window = Window.partitionBy("start_station_id").orderBy("date")
    lags = {
        f"lag_{days}d": F.lag("rides", days).over(station_window).cast("double")
        for days in DAILY_LAGS
    }
    return aggregate_daily_demand(trips).withColumns(lags).dropna(subset=list(lags))


def find_trips(
    trips: DataFrame, start: datetime, end: datetime, **filters: int | str | None
) -> DataFrame:
    """Run several ``LOOKUPS`` in a single scan, e.g. ``find_trips(..., end_station=417)``.

    Returns one row per lookup and matching ride. The predicates are pushed down to the Parquet reader.
    """
    predicates = {
        name: (F.col(LOOKUPS[name][0]) == value)
        & times.in_time_range(LOOKUPS[name][1], start, end)
        for name, value in filters.items()
    }
    matched_lookups = F.array_compact(
        F.array(*(F.when(predicate, name) for name, predicate in predicates.items()))
    )
    return trips.filter(reduce(or_, predicates.values())).select(
        F.explode(matched_lookups).alias("lookup"), "*"
    )


def find_busiest_station(trips: DataFrame) -> int | None:
    """Return the station with the most departures, breaking ties by lowest ID, or None if there are no rides."""
    top_row = (
        trips.groupBy("start_station_id")
        .count()
        .orderBy(F.desc("count"), "start_station_id")
        .first()
    )
    return top_row.start_station_id if top_row else None
