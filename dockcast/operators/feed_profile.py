"""Profiling of the raw ride feed, before any cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.quantiles import values_at_positions
from dockcast.operators.ridership import ROUTE, count_rides_by_route

LATE_AFTER_HOURS = (1, 24, 48)
DURATION_QUANTILES = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# A quantile's rank error is at most the number of rides divided by this value.
QUANTILE_ACCURACY = 2000
# 2 ** 14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_LOG_REGISTERS = 14


def profile_delivery_delays(feed: DataFrame) -> DataFrame:
    """Summarize the delay in minutes from ride start to delivery for each start date, with exact quantiles."""
    delays = feed.filter(F.col("started_at").isNotNull()).select(
        F.to_date("started_at").alias("start_date"),
        times.elapsed_micros("started_at", "received_at").alias("delay"),
        "received_at",
    )
    late_counts = {
        f"over_{hours}h": F.count_if(F.col("delay") > hours * times.HOUR)
        for hours in LATE_AFTER_HOURS
    }
    totals = delays.groupBy("start_date").agg(
        F.count("*").alias("deliveries"),
        *(count.alias(name) for name, count in late_counts.items()),
        F.max("delay").alias("max_delay"),
        F.max("received_at").alias("complete_at"),
    )
    positions = {
        "median_delay": lambda size: F.ceil(size / 2),
        "p99_delay": lambda size: F.ceil(size * 99 / 100),
    }
    quantiles = values_at_positions(
        delays, ["start_date"], "delay", positions, 10 * times.SECOND
    )
    delay_minutes = [
        (F.col(name) / times.MINUTE).alias(name) for name in (*positions, "max_delay")
    ]
    return totals.join(quantiles, "start_date").select(
        "start_date", "deliveries", *late_counts, *delay_minutes, "complete_at"
    )


def estimate_duration_quantiles(feed: DataFrame) -> DataFrame:
    """Estimate quantiles of unfiltered ride duration in minutes per station, using bounded-size sketches."""
    rides = feed.select(
        "start_station_id",
        times.elapsed_minutes("started_at", "ended_at").alias("minutes"),
    )
    estimates = F.percentile_approx(
        "minutes", list(DURATION_QUANTILES.values()), QUANTILE_ACCURACY
    )
    station_stats = (
        rides.dropna()
        .groupBy("start_station_id")
        .agg(F.count("*").alias("rides"), estimates.alias("at"))
    )
    quantile_columns = [
        F.col("at")[index].alias(name) for index, name in enumerate(DURATION_QUANTILES)
    ]
    return station_stats.select("start_station_id", "rides", *quantile_columns)


def estimate_distinct_counts(feed: DataFrame) -> DataFrame:
    """Estimate distinct rides, stations and routes per day, per month and overall.

    The feed is scanned once to build daily HyperLogLog sketches, which are merged for the monthly and overall counts.
    """
    sketch_inputs = {
        "rides": F.col("ride_id"),
        "stations": F.col("start_station_id"),
        "routes": F.when(_has_route(), F.xxhash64(*ROUTE)),
    }
    daily_sketches = (
        feed.filter(F.col("started_at").isNotNull())
        .groupBy(F.to_date("started_at").alias("day"))
        .agg(
            F.count("*").alias("deliveries"),
            *(
                F.hll_sketch_agg(value, SKETCH_LOG_REGISTERS).alias(name)
                for name, value in sketch_inputs.items()
            ),
        )
    )
    grains = {
        "day": times.day_key("day"),
        "month": times.month_key("day"),
        "all": F.lit("all"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), name.alias("period_name"))
        for grain, name in grains.items()
    ]
    return (
        daily_sketches.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_name")
        .agg(
            F.sum("deliveries").alias("deliveries"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def find_frequent_routes(feed: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the routes that account for at least ``min_share`` of the rows with both station ids.

    Counts are partially aggregated per route before the shuffle, which is as cheap as a sketch and also exact.
    """
    rides = feed.filter(_has_route())
    routes = count_rides_by_route(rides).withColumn(
        "total_rides", rides.agg(F.count("*")).scalar()
    )
    return routes.filter(F.col("rides") / F.col("total_rides") >= min_share)


def _has_route() -> Column:
    return F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
