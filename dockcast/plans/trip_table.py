"""Queries that validate, load and aggregate the trip table."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.jobs.features import build_daily_features_from_trips
from dockcast.jobs.hourly_stats import HourlyStationStats
from dockcast.jobs.trip_table import TripTable
from dockcast.operators import constraints, rollups
from dockcast.operators.changes import INSERTED, UNCHANGED, UPDATED, with_outcome
from dockcast.operators.constraints import TRIP_COLUMNS
from dockcast.operators.features import STATION_HOUR
from dockcast.scratch import materialize, new_scratch_path
from dockcast.sources.tables import load_table
from dockcast.sources.versioned import Load

WHOLE_FEED = Load("trip_feed")


def trip_table_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into a copy of the trip table as one batch and return each ride with its origin."""
    table = seeded_trip_table(spark, data_dir)
    table.load(_load_feed(spark, data_dir), WHOLE_FEED)
    origin = F.when(F.col("received_at").isNull(), "stored").otherwise("loaded")
    return table.trips.read().select(*TRIP_COLUMNS, origin.alias("origin"))


def trip_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows that violate a trip table constraint, with all violations for each row."""
    feed = _load_feed(spark, data_dir)
    duplicate_ids = constraints.repeated_ids(feed, _load_stored_trips(spark, data_dir))
    return constraints.get_rejected_rows(
        constraints.with_violations(feed, duplicate_ids)
    )


def ride_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ride IDs, distinguishing identical redeliveries from conflicting versions."""
    return constraints.find_id_conflicts(
        _load_feed(spark, data_dir), _load_stored_trips(spark, data_dir)
    )


def trip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the feed into a copy of the trip table and label each ride inserted, updated or unchanged."""
    table = seeded_trip_table(spark, data_dir)
    corrections = table.upsert(_load_feed(spark, data_dir), WHOLE_FEED)

    merged = table.trips.read()
    is_from_feed = F.col("received_at").isNotNull()
    updated_ids = corrections.filter(is_from_feed).select(
        "ride_id", F.lit(UPDATED).alias("outcome")
    )
    outcome = F.when(is_from_feed, F.coalesce("outcome", F.lit(INSERTED))).otherwise(
        UNCHANGED
    )
    flagged_trips = merged.join(
        materialize(updated_ids, "corrected-ids"), "ride_id", "left"
    )
    return flagged_trips.select(*TRIP_COLUMNS, outcome.alias("outcome"))


def trips_features_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the ``trips_features`` view: trip count, mean duration and distinct member types per station-hour."""
    return rollups.create_hourly_view(_load_stored_trips(spark, data_dir))


def hourly_stats_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly station statistics table after a full refresh."""
    return _build_hourly_stats(spark, data_dir).table.read()


def hourly_stats_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly statistics after incrementally refreshing only the days with new rides in the feed."""
    stats = _build_hourly_stats(spark, data_dir)
    stored_trips = _load_stored_trips(spark, data_dir)
    previous_stats = stats.table.read()
    feed = _load_feed(spark, data_dir)
    duplicate_ids = materialize(
        constraints.repeated_ids(feed, stored_trips), "repeated-ids"
    )
    new_trips = constraints.get_accepted_trips(
        constraints.with_violations(feed, duplicate_ids)
    ).select(*TRIP_COLUMNS)
    stats.refresh_days(stored_trips.unionByName(new_trips), new_trips, WHOLE_FEED)
    return with_outcome(
        stats.table.read(), previous_stats, STATION_HOUR, ["trips"]
    ).drop("previous")


def daily_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the daily feature table: ride counts per station and day with four lag features."""
    return build_daily_features_from_trips(
        _load_stored_trips(spark, data_dir), new_scratch_path(spark, "daily-features")
    )


def trip_lookup(
    spark: SparkSession,
    data_dir: str,
    station: int | None = None,
    member_type: str = "casual",
    start: datetime = datetime(2025, 6, 9, tzinfo=UTC),
    end: datetime = datetime(2025, 6, 16, tzinfo=UTC),
) -> DataFrame:
    """Find trips in a time range by start station, end station or member type. Defaults to the busiest station."""
    trips = _load_stored_trips(spark, data_dir)
    station = rollups.find_busiest_station(trips) if station is None else station
    return rollups.find_trips(
        trips,
        start,
        end,
        start_station=station,
        end_station=station,
        member_type=member_type,
    )


def seeded_trip_table(spark: SparkSession, data_dir: str) -> TripTable:
    """Create a scratch trip table seeded with the stored trips."""
    stored_trips = _load_stored_trips(spark, data_dir)
    table = TripTable(spark, new_scratch_path(spark, "trip-table"))
    table.seed(stored_trips)
    return table


def _build_hourly_stats(spark: SparkSession, data_dir: str) -> HourlyStationStats:
    stats = HourlyStationStats(spark, new_scratch_path(spark, "hourly_station_stats"))
    stats.refresh(_load_stored_trips(spark, data_dir))
    return stats


def _load_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_feed")


def _load_stored_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trips_raw")
