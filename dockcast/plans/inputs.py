"""Inputs and default dates that several queries share."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from dockcast.operators.cleaning import clean_rides
from dockcast.operators.features import aggregate_hourly_demand, with_features
from dockcast.operators.planning import ensure_min_partitions
from dockcast.scratch import materialize
from dockcast.sources.tables import load_table

RUN_TIME = datetime(2025, 9, 15, 2, tzinfo=UTC)
TEST_FROM = datetime(2025, 8, 18, tzinfo=UTC)


def station_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the cleaned ride feed into hourly demand per station."""
    return aggregate_hourly_demand(
        clean_rides(load_table(spark, data_dir, "trip_feed"))
    )


def feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return station-hour rows with model features at full precision."""
    return with_features(station_hours(spark, data_dir))


def materialize_feature_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the feature rows to avoid recomputing them on repeated reads."""
    return materialize(feature_rows(spark, data_dir), "feature-rows")


def status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load status snapshots, repartitioning if needed: high compression makes even small files costly to parse."""
    return ensure_min_partitions(load_table(spark, data_dir, "status_snapshots"))
