"""Queries that build and profile station-hour features from the ride feed."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.times import as_utc
from dockcast.jobs.features import export_sorted_features, build_features_from_feed
from dockcast.jobs.live_features import LiveFeatures
from dockcast.operators import feature_stats
from dockcast.operators.changes import with_outcome
from dockcast.operators.cleaning import clean_rides
from dockcast.operators.features import (
    LAGS,
    MODEL_INPUTS,
    STATION_HOUR,
    as_feature_table,
    compare_lag_modes,
    build_dense_grid,
)
from dockcast.operators.weather import (
    WEATHER_MEASURES,
    compute_weather_coverage,
    with_weather,
)
from dockcast.plans.inputs import feature_rows, station_hours
from dockcast.scratch import new_scratch_path
from dockcast.sources.tables import load_table
from dockcast.sources.versioned import Load


def demand_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table: trips per station and hour, with calendar and lag features."""
    return build_features_from_feed(
        _load_feed(spark, data_dir), new_scratch_path(spark, "features")
    )


def demand_features_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table enriched with hourly temperature, rain probability and wind speed."""
    return build_features_from_feed(
        _load_feed(spark, data_dir),
        new_scratch_path(spark, "features"),
        _load_weather(spark, data_dir),
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time-based demand lags of one hour, day and week, and flag differences from the row-based lags."""
    return compare_lag_modes(station_hours(spark, data_dir))


def dense_demand_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return demand with missing hours zero-filled, plus trailing day and week totals."""
    return build_dense_grid(station_hours(spark, data_dir))


def incremental_features(
    spark: SparkSession,
    data_dir: str,
    second_delivery: datetime = datetime(2025, 8, 25, tzinfo=UTC),
) -> DataFrame:
    """Return the feature table after merging an incremental batch, with each row's merge outcome."""
    feed = _load_feed(spark, data_dir)
    is_first_batch = F.col("received_at") < F.lit(as_utc(second_delivery))
    features = LiveFeatures(spark, new_scratch_path(spark, "live-features"))
    features.merge(feed.filter(is_first_batch), Load("trip_feed", 1))
    previous_snapshot = features.read()
    features.merge(feed.filter(~is_first_batch), Load("trip_feed", 2))
    compared = with_outcome(
        features.read(), previous_snapshot, STATION_HOUR, ["trips", *LAGS]
    )
    return compared.select(*STATION_HOUR, "trips", "avg_duration_min", *LAGS, "outcome")


def feature_ordered_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly demand globally sorted by station ID (as a string) and time, with each row's position."""
    demand = as_feature_table(feature_rows(spark, data_dir)).select(
        "start_station_id", "ds", "hour", "trips"
    )
    return export_sorted_features(demand, new_scratch_path(spark, "ordered-export"))


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the training table: its size, plus missing values and summary statistics per numeric column."""
    return feature_stats.profile(
        feature_rows(spark, data_dir), ["trips", *MODEL_INPUTS]
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in demand and model inputs to help decide when to retrain."""
    return feature_stats.compute_monthly_drift(station_hours(spark, data_dir))


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each calendar, lag and weather feature with hourly demand."""
    features = with_weather(
        feature_rows(spark, data_dir), _load_weather(spark, data_dir)
    )
    return feature_stats.compute_correlations(
        features, [*MODEL_INPUTS, *WEATHER_MEASURES]
    )


def demand_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-hours with demand far above the station's recent baseline."""
    return feature_stats.detect_demand_spikes(station_hours(spark, data_dir))


def weather_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weather for every hour in the feature table's date range, including hours without readings."""
    return compute_weather_coverage(
        _load_weather(spark, data_dir), clean_rides(_load_feed(spark, data_dir))
    )


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_feed")


def _load_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "weather_data")
