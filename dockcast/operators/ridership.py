"""Ridership reports on the stored trip table: demand by time and member type, routes and fleet utilization."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.planning import broadcast_if_small, lookup
from dockcast.operators.quantiles import values_at_positions
from dockcast.scratch import materialize

MEMBER_TYPES = ("member", "casual", "day_pass", "staff")
ROUTE = ("start_station_id", "end_station_id")

# Much shorter than a ride, so only a small share of rides start or end in one slot. Does not affect results.
_SLOT_MICROS = 10 * times.SECOND


def compute_weekly_profile(trips: DataFrame) -> DataFrame:
    """Aggregate rides by station, weekday and hour. Means include the period's matching weekdays with no rides."""
    ride_date = F.to_date("started_at")
    period = trips.agg(
        F.struct(F.min(ride_date).alias("first"), F.max(ride_date).alias("last"))
    ).scalar()
    weekday_hour_stats = (
        _count_hourly_rides(trips)
        .groupBy(
            "start_station_id",
            times.day_of_week("ride_date").alias("day_of_week"),
            "hour",
        )
        .agg(
            F.sum("rides").alias("rides"),
            F.count("*").alias("active_days"),
            F.max("rides").alias("peak_rides"),
        )
        .withColumn("period", period)
    )
    days_until_weekday = F.pmod(
        F.col("day_of_week") - F.weekday("period.first"), F.lit(7)
    )
    weekday_occurrences = (
        F.floor((F.datediff("period.last", "period.first") - days_until_weekday) / 7)
        + 1
    )
    station_rides = F.sum("rides").over(Window.partitionBy("start_station_id"))
    return weekday_hour_stats.select(
        "start_station_id",
        "day_of_week",
        "hour",
        "rides",
        "active_days",
        (F.col("rides") / weekday_occurrences).alias("mean_rides"),
        "peak_rides",
        (F.col("rides") / station_rides).alias("station_share"),
    )


def rides_by_member_type(trips: DataFrame) -> DataFrame:
    """Count daily rides per station, pivoted by member type, ignoring case and leading or trailing spaces."""
    normalized = trips.withColumn("kind", F.lower(F.trim("member_type")))
    counts = normalized.groupBy(
        "start_station_id", F.to_date("started_at").alias("ride_date")
    ).agg(
        F.count("*").alias("rides"),
        *(
            F.count_if(F.col("kind") == kind).alias(f"{kind}_rides")
            for kind in MEMBER_TYPES
        ),
    )
    return counts.withColumn(
        "other_rides",
        F.col("rides") - sum(F.col(f"{kind}_rides") for kind in MEMBER_TYPES),
    )


def net_flow(trips: DataFrame) -> DataFrame:
    """Compute hourly arrivals minus departures per station, with a running total since midnight."""

    def build_event(station_col: str, time_col: str, is_arrival: bool) -> Column:
        hour = times.start_of_hour(time_col)
        return F.struct(
            F.col(station_col).alias("station_id"),
            hour.alias("hour_ts"),
            F.lit(is_arrival).alias("arrives"),
        )

    events = F.array(
        build_event("start_station_id", "started_at", is_arrival=False),
        build_event("end_station_id", "ended_at", is_arrival=True),
    )
    day_window = Window.partitionBy("station_id", F.to_date("hour_ts")).orderBy(
        "hour_ts"
    )
    return (
        trips.select(F.inline(events))
        .groupBy("station_id", "hour_ts")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .withColumn("day_net_flow", F.sum("net_flow").over(day_window))
    )


def rank_busiest_stations(trips: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's ``count`` busiest stations, with their share of the day's rides and their peak hour."""
    peak = F.max(F.struct("rides", (-F.col("hour")).alias("earliness")))
    station_days = (
        _count_hourly_rides(trips)
        .groupBy("ride_date", "start_station_id")
        .agg(F.sum("rides").alias("rides"), peak.alias("peak"))
    )
    daily_totals = trips.groupBy(F.to_date("started_at").alias("ride_date")).agg(
        F.count("*").alias("day_rides")
    )
    return (
        _top_n_per_group(station_days, "ride_date", "start_station_id", count)
        .join(daily_totals, "ride_date")
        .select(
            "ride_date",
            F.col("rank").alias("day_rank"),
            "start_station_id",
            "rides",
            (F.col("rides") / F.col("day_rides")).alias("day_share"),
            (-F.col("peak.earliness")).alias("peak_hour"),
            F.col("peak.rides").alias("peak_rides"),
        )
    )


def count_rides_by_route(trips: DataFrame) -> DataFrame:
    """Count ``rides`` per origin-destination pair."""
    return trips.groupBy(*ROUTE).agg(F.count("*").alias("rides"))


def top_routes(trips: DataFrame, count: int = 5) -> DataFrame:
    """Return each station's ``count`` most common destinations, with their share and exact median duration."""
    routes = count_rides_by_route(trips)
    origin_totals = routes.groupBy("start_station_id").agg(
        F.sum("rides").alias("origin_rides")
    )
    top_n = broadcast_if_small(
        _top_n_per_group(routes, *ROUTE, count).join(origin_totals, "start_station_id")
    )

    durations = trips.select(
        *ROUTE, times.elapsed_micros("started_at", "ended_at").alias("micros")
    )
    median_positions = {
        "lower": lambda size: F.ceil(size / 2),
        "upper": lambda size: F.floor(size / 2) + 1,
    }
    top_n_durations = lookup(durations, top_n, ROUTE, "inner")
    return values_at_positions(
        top_n_durations, top_n.columns, "micros", median_positions, 10 * times.SECOND
    ).select(
        "start_station_id",
        F.col("rank").alias("route_rank"),
        "end_station_id",
        "rides",
        (F.col("rides") / F.col("origin_rides")).alias("origin_share"),
        ((F.col("lower") + F.col("upper")) / 2 / times.MINUTE).alias("median_minutes"),
    )


def compute_fleet_utilization(trips: DataFrame) -> DataFrame:
    """Compute each hour's active rides, peak concurrency, time of the first peak and minutes ridden.

    Rides are split at hour boundaries, so hours are independent. Start and end events are first aggregated into
    short slots to bound where the peak can occur. A sweep line then runs over only that range, partitioned by
    minute, so only the per-minute aggregates are combined in a single partition for each hour.
    """
    start = F.col("start")
    end = F.col("end")
    hour = F.col("hour")
    rides = trips.select(
        F.unix_micros("started_at").alias("start"),
        F.unix_micros("ended_at").alias("end"),
    )
    hours = F.sequence(F.floor(start / times.HOUR), F.floor((end - 1) / times.HOUR))
    start_event = F.struct(
        F.greatest(start - hour * times.HOUR, F.lit(0)).alias("offset"),
        F.lit(1).alias("step"),
    )
    end_event = F.struct(
        F.least(end - hour * times.HOUR, F.lit(times.HOUR)).alias("offset"),
        F.lit(-1).alias("step"),
    )
    ride_segments = rides.filter(end > start).withColumn("hour", F.explode(hours))
    steps = ride_segments.select("hour", F.inline(F.array(start_event, end_event)))

    # If there are too many hours to broadcast, a shuffle hash join still avoids sorting the events.
    hour_totals = broadcast_if_small(
        materialize(_aggregate_hourly_totals(steps), "fleet-hours").hint("shuffle_hash")
    )
    net_changes = (
        steps.join(hour_totals, "hour")
        .filter(_slot_index().between(F.col("first_slot"), F.col("last_slot")))
        .groupBy("hour", "offset")
        .agg(F.sum("step").alias("change"))
        .withColumn("minute", F.floor(F.col("offset") / times.MINUTE))
    )

    def find_first_peak(df: DataFrame, keys: list[str], *aggs: Column) -> DataFrame:
        is_peak = F.col("level") == F.max("level").over(Window.partitionBy(*keys))
        flagged = df.withColumn("peak_offset", F.when(is_peak, F.col("offset")))
        return flagged.groupBy(*keys).agg(
            F.max("level").alias("level"), F.min("peak_offset").alias("offset"), *aggs
        )

    minute_window = Window.partitionBy("hour", "minute").orderBy("offset")
    minute_peaks = find_first_peak(
        net_changes.withColumn("level", F.sum("change").over(minute_window)),
        ["hour", "minute"],
        F.sum("change").alias("change"),
    )
    peaks = find_first_peak(
        minute_peaks.withColumn(
            "level", F.col("level") + _preceding_net_change("minute")
        ),
        ["hour"],
    )
    return peaks.join(hour_totals, "hour").select(
        F.timestamp_micros(hour * times.HOUR).alias("hour_ts"),
        "rides",
        (F.col("out_before") + F.col("level")).alias("peak_concurrent"),
        F.timestamp_micros(hour * times.HOUR + F.col("offset")).alias("peak_at"),
        (F.col("micros") / times.MINUTE).alias("ridden_minutes"),
    )


def _aggregate_hourly_totals(steps: DataFrame) -> DataFrame:
    """Return each hour's ``rides``, ``micros``, peak slot range and concurrency before that range (``out_before``).

    A slot can contain the peak only if its initial concurrency plus the rides starting in it is at least the
    highest end-of-slot concurrency in that hour.
    """
    slot_totals = steps.groupBy("hour", _slot_index().alias("slot")).agg(
        F.sum("step").alias("change"),
        F.count_if(F.col("step") > 0).alias("rides"),
        F.sum(-F.col("step") * F.col("offset").cast("double")).alias("micros"),
    )
    active_before = F.col("out_before")
    rides = F.col("rides")
    peak_lower_bound = F.max(active_before + F.col("change")).over(
        Window.partitionBy("hour")
    )
    return (
        slot_totals.withColumn("out_before", _preceding_net_change("slot"))
        .withColumn(
            "candidate",
            F.when(
                (rides > 0) & (active_before + rides >= peak_lower_bound), F.col("slot")
            ),
        )
        .groupBy("hour")
        .agg(
            F.sum("rides").alias("rides"),
            F.sum("micros").alias("micros"),
            F.min("candidate").alias("first_slot"),
            F.max("candidate").alias("last_slot"),
            F.min_by("out_before", "candidate").alias("out_before"),
        )
    )


def _slot_index() -> Column:
    return F.floor(F.col("offset") / _SLOT_MICROS)


def _preceding_net_change(order_col: str) -> Column:
    """Return the net change in active rides over the preceding slots or minutes of the same hour."""
    return F.sum("change").over(Window.partitionBy("hour").orderBy(order_col)) - F.col(
        "change"
    )


def _count_hourly_rides(trips: DataFrame) -> DataFrame:
    ride_date = F.to_date("started_at").alias("ride_date")
    hour = times.hour_of_day("started_at").alias("hour")
    return trips.groupBy("start_station_id", ride_date, hour).agg(
        F.count("*").alias("rides")
    )


def _top_n_per_group(
    ride_counts: DataFrame, group: str, tie_break: str, count: int
) -> DataFrame:
    """Return the top ``count`` rows by rides per group. Spark applies the limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy(group).orderBy(F.desc("rides"), tie_break)
    )
    return ride_counts.withColumn("rank", rank).filter(F.col("rank") <= count)
