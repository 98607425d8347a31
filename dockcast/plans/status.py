"""Queries over station status snapshots."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions.times import month_key
from dockcast.jobs.status_log import StatusLog, write_entries
from dockcast.operators import availability, status
from dockcast.plans.inputs import station_hours, status_snapshots
from dockcast.scratch import materialize, new_scratch_path
from dockcast.sources.tables import load_table

LOOKUP_START = datetime(2025, 7, 1, tzinfo=UTC)
LOOKUP_END = datetime(2025, 8, 1, tzinfo=UTC)
LOOKUP_FIELDS = status.get_entry_fields(
    "num_bikes_available", "num_docks_available", "last_reported"
)


def ingest_status_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append snapshots to a month-partitioned log and report accepted and rejected counts per month."""
    return _build_status_log(spark, data_dir).monthly_report()


def status_log_retention(
    spark: SparkSession, data_dir: str, months: int = 3
) -> DataFrame:
    """Retain the log's last ``months`` calendar months and report monthly row counts before and after."""
    log = _build_status_log(spark, data_dir)

    def count_rows_by_month(count_col: str) -> DataFrame:
        return (
            log.snapshots.read()
            .groupBy(month_key("ts").alias("log_month"))
            .agg(F.count("*").alias(count_col))
        )

    counts_before = materialize(count_rows_by_month("rows_before"), "monthly-rows")
    outcome = F.when(
        F.col("log_month").isin(log.apply_retention(months)), "dropped"
    ).otherwise("kept")
    log.snapshots.reclaim(grace_seconds=0)
    counts = counts_before.join(
        count_rows_by_month("rows_after"), "log_month", "left"
    ).fillna(0)
    return counts.select(
        "log_month", outcome.alias("outcome"), "rows_before", "rows_after"
    )


def status_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a typed table with one row per station entry in the status snapshots."""
    return write_entries(
        status_snapshots(spark, data_dir), new_scratch_path(spark, "status-entries")
    )


def status_station_lookup(
    spark: SparkSession,
    data_dir: str,
    stations: Sequence[str] = ("417",),
    start: datetime = LOOKUP_START,
    end: datetime = LOOKUP_END,
    fields: status.Fields = LOOKUP_FIELDS,
    path: str = status.STATIONS_PATH,
) -> DataFrame:
    """Extract the history of the given stations from the snapshots in a time range."""
    return status.get_station_history(
        load_table(spark, data_dir, "status_snapshots"),
        stations,
        start,
        end,
        fields,
        path,
    )


def status_latest_snapshots(
    spark: SparkSession,
    data_dir: str,
    start: datetime = LOOKUP_START,
    end: datetime = LOOKUP_END,
    count: int = 100,
) -> DataFrame:
    """Return the latest ``count`` snapshots in a time range."""
    return status.get_latest_snapshots(
        load_table(spark, data_dir, "status_snapshots"), start, end, count
    )


def status_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and JSON types observed in station entries, by month."""
    return status.profile_schema(status_snapshots(spark, data_dir))


def station_empty_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stockout episodes: periods when a station had no bikes, so trip counts understate demand."""
    return availability.find_stockout_episodes(_load_readings(spark, data_dir))


def status_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report log coverage per station: observations, gaps longer than a day and stale reports."""
    return availability.compute_coverage_gaps(status_snapshots(spark, data_dir))


def demand_with_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join hourly demand to each station's last known bike count as of the start of the hour."""
    return availability.with_availability(
        station_hours(spark, data_dir), _load_readings(spark, data_dir)
    )


def station_stock_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each station's inventory changes with recorded trips to detect restocking or missing rides."""
    return availability.reconcile_bike_inventory(
        _load_readings(spark, data_dir), load_table(spark, data_dir, "trips_raw")
    )


def station_unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the trips each station lost to stockouts. This demand is absent from the training data."""
    return availability.estimate_unmet_demand(
        _load_readings(spark, data_dir), station_hours(spark, data_dir)
    )


def _build_status_log(spark: SparkSession, data_dir: str) -> StatusLog:
    log = StatusLog(spark, new_scratch_path(spark, "status-log"))
    log.append(status_snapshots(spark, data_dir))
    return log


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return status.extract_bike_readings(status_snapshots(spark, data_dir))
