"""Profiling queries over the raw ride feed."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators import feed_profile
from dockcast.sources.tables import load_table


def delivery_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile delivery delays per day to help choose completeness cutoffs and streaming watermarks."""
    return feed_profile.profile_delivery_delays(
        load_table(spark, data_dir, "trip_feed")
    )


def duration_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ride duration quantiles per station to validate the cleaning thresholds."""
    return feed_profile.estimate_duration_quantiles(
        load_table(spark, data_dir, "trip_feed")
    )


def feed_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct ride, station and route counts per day, per month and overall."""
    return feed_profile.estimate_distinct_counts(
        load_table(spark, data_dir, "trip_feed")
    )


def heavy_routes_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter routes: station pairs that account for at least a minimum share of all rides."""
    return feed_profile.find_frequent_routes(load_table(spark, data_dir, "trip_feed"))
