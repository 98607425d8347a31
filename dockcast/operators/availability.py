"""Station availability metrics derived from the status log and trip data."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.status import get_entry_fields, explode_station_entries
from dockcast.operators.timeline import with_running_aggregates_by_time


def find_stockout_episodes(readings: DataFrame) -> DataFrame:
    """Return one row per run of consecutive zero-bike readings, with the time of the refill that ended it."""
    is_empty, ts = F.col("bikes") == 0, F.col("ts")
    # An episode's readings and its refill share the same previous in-stock reading, which is the grouping key.
    keyed_readings = _with_previous_max(readings, "last_stocked", F.when(~is_empty, ts))
    return (
        keyed_readings.groupBy("station_id", "last_stocked")
        .agg(
            F.min(F.when(is_empty, ts)).alias("empty_from"),
            F.max(F.when(is_empty, ts)).alias("last_empty"),
            F.count_if(is_empty).alias("readings"),
            F.max(F.when(~is_empty, ts)).alias("refilled_at"),
        )
        .filter(F.col("readings") > 0)
        .withColumn("empty_minutes", times.elapsed_minutes("empty_from", "refilled_at"))
        .drop("last_stocked")
    )


def estimate_unmet_demand(
    readings: DataFrame, hourly_demand: DataFrame, max_age_hours: float = 3
) -> DataFrame:
    """Estimate the trips each station lost to stockouts.

    Each reading is forward-filled until the next one, for at most ``max_age_hours``. An hour is empty or stocked
    according to the reading in effect at its start. Expected demand for an empty hour is the station's mean trips
    over stocked hours with the same hour of day and day type. Unmet demand sums the shortfall of each such
    group, floored at zero.
    """
    hourly_status = _last_reading_per_hour(readings).withColumn(
        "hour_no", times.epoch_period_index("hour_ts", times.HOUR)
    )
    next_hour = F.lead("hour_no").over(
        Window.partitionBy("station_id").orderBy("hour_no")
    )
    expiry_hour = F.floor(
        (F.unix_micros("status_ts") + max_age_hours * times.HOUR) / times.HOUR
    )
    filled_status = (
        hourly_status.withColumn("until", F.least(next_hour - 1, expiry_hour))
        .filter(F.col("until") >= F.col("hour_no"))
        .withColumn("hour_no", F.explode(F.sequence("hour_no", "until")))
        .withColumn("hour_ts", F.timestamp_micros(F.col("hour_no") * times.HOUR))
    )
    demand = hourly_demand.select(
        F.col("start_station_id").cast("string").alias("station_id"), "hour_ts", "trips"
    )
    is_empty = F.col("bikes_available") == 0
    trips = F.coalesce("trips", F.lit(0))
    hourly_profile = (
        filled_status.join(demand, ["station_id", "hour_ts"], "left")
        .groupBy("station_id", F.hour("hour_ts"), times.is_weekend("hour_ts"))
        .agg(
            F.count("*").alias("known_hours"),
            F.count_if(is_empty).alias("empty_hours"),
            F.sum(F.when(is_empty, trips).otherwise(0)).alias("trips_while_empty"),
            F.avg(F.when(~is_empty, trips)).alias("usual"),
        )
    )
    shortfall = F.greatest(
        F.col("usual") * F.col("empty_hours") - F.col("trips_while_empty"), F.lit(0)
    )
    totals = [
        F.sum(name).alias(name)
        for name in ("known_hours", "empty_hours", "trips_while_empty")
    ]
    return hourly_profile.groupBy("station_id").agg(
        *totals, F.sum(shortfall).alias("unmet_trips")
    )


def compute_coverage_gaps(snapshots: DataFrame, max_age_hours: float = 24) -> DataFrame:
    """Summarize each station's observations, the gaps between them, and its stale reports."""
    max_age_micros = max_age_hours * times.HOUR
    observations = (
        explode_station_entries(
            snapshots, get_entry_fields("station_id", "last_reported")
        )
        .filter(F.col("station_id").isNotNull())
        .groupBy("station_id", "ts")
        .agg(F.max("last_reported").alias("last_reported"))
    )
    with_previous_ts = _with_previous_max(observations, "previous_ts", F.col("ts"))
    gap = times.elapsed_micros("previous_ts", "ts")
    return with_previous_ts.groupBy("station_id").agg(
        F.count("*").alias("sightings"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(gap > max_age_micros).alias("gaps"),
        (F.max(gap) / times.MINUTE).alias("longest_gap_minutes"),
        F.count_if(times.elapsed_micros("last_reported", "ts") > max_age_micros).alias(
            "stale_sightings"
        ),
    )


def with_availability(
    hourly_demand: DataFrame, readings: DataFrame, max_age_hours: float = 24
) -> DataFrame:
    """As-of join each station-hour to the latest reading at or before its start, within ``max_age_hours``.

    Only the last reading between two hour boundaries can match, so the others are dropped first.
    That leaves at most two rows per station and hour to sort.
    """
    demand = hourly_demand.select(
        "start_station_id",
        "hour_ts",
        "trips",
        F.col("start_station_id").cast("string").alias("station_id"),
    )
    station_window = Window.partitionBy("station_id").orderBy("hour_ts")
    fill_columns = ("status_ts", "bikes_available")
    is_recent = (
        times.elapsed_micros("status_ts", "hour_ts") <= max_age_hours * times.HOUR
    )
    return (
        demand.unionByName(_last_reading_per_hour(readings), allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(station_window)
                for name in fill_columns
            }
        )
        .filter(F.col("trips").isNotNull())
        .select(
            "start_station_id",
            "hour_ts",
            "trips",
            *(F.when(is_recent, F.col(name)).alias(name) for name in fill_columns),
        )
    )


def reconcile_bike_inventory(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Compute the inventory change between a station's consecutive readings, and the part trips do not explain.

    Only readings within the time range of ``trips`` are used.
    """
    time_range = trips.agg(
        F.struct(F.min("started_at").alias("first"), F.max("started_at").alias("last"))
    ).scalar()
    readings_in_range = readings.filter(
        F.col("ts").between(time_range["first"], time_range["last"])
    )

    def build_event(
        station_column: str, time_column: str, departures: int, arrivals: int
    ) -> Column:
        return F.struct(
            F.col(station_column).cast("string").alias("station_id"),
            F.col(time_column).alias("ts"),
            F.lit(departures).alias("departures"),
            F.lit(arrivals).alias("arrivals"),
        )

    trip_events = F.array(
        build_event("start_station_id", "started_at", 1, 0),
        build_event("end_station_id", "ended_at", 0, 1),
    )
    counts = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in ("departures", "arrivals")
    ]
    timeline = (
        trips.select(F.inline(trip_events))
        .unionByName(readings_in_range, allowMissingColumns=True)
        .groupBy("station_id", "ts")
        .agg(F.min("bikes").alias("bikes"), *counts)
    )

    # An interval's trip events and closing reading share the same opening reading, which is the grouping key.
    is_reading = F.col("bikes").isNotNull()
    reading = F.when(is_reading, F.struct("ts", "bikes"))
    return (
        _with_previous_max(timeline, "opening", reading)
        .groupBy("station_id", F.col("opening.ts").alias("from_ts"))
        .agg(
            F.max(F.when(is_reading, F.col("ts"))).alias("to_ts"),
            F.max(F.col("bikes").cast("bigint") - F.col("opening.bikes")).alias(
                "stock_change"
            ),
            *counts,
        )
        .filter(F.col("stock_change").isNotNull())
        .withColumn(
            "unexplained",
            F.col("stock_change") - F.col("arrivals") + F.col("departures"),
        )
    )


def _last_reading_per_hour(readings: DataFrame) -> DataFrame:
    """Return each station's latest reading in the hour up to and including each ``hour_ts``."""
    hour_ceiling = times.start_of_hour(
        F.timestamp_micros(F.unix_micros("ts") + (times.HOUR - 1))
    )
    return readings.groupBy("station_id", hour_ceiling.alias("hour_ts")).agg(
        F.max("ts").alias("status_ts"), F.max_by("bikes", "ts").alias("bikes_available")
    )


def _with_previous_max(df: DataFrame, name: str, value: Column) -> DataFrame:
    return with_running_aggregates_by_time(
        df,
        ["station_id"],
        F.unix_micros("ts"),
        {name: (F.max, value)},
        include_current=False,
    )
