"""Jobs that build training tables from trip files, the ride feed or stored trips."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockcast.errors import NoTripsError
from dockcast.operators.archives import best_monthly_archives, filter_by_month_prefix
from dockcast.operators.cleaning import clean_records, clean_rides
from dockcast.operators.features import LagMode, build_features
from dockcast.operators.planning import broadcast_if_small
from dockcast.operators.rollups import daily_features
from dockcast.operators.timeline import with_running_aggregates
from dockcast.scratch import materialize
from dockcast.sources.trip_files import (
    ORIGIN_COLUMNS,
    TEXT_COLUMNS,
    UnpackResult,
    unpack_files,
    filter_zip_files,
)
from dockcast.sources.versioned import (
    Load,
    OutputTable,
    VersionedTable,
    overwrite_table,
)

# Number of months a backfill processes per commit.
BACKFILL_STEP_MONTHS = 12


def unusable_files_path(output_path: str) -> str:
    """Return the path of the table that lists the trip files a job skipped as unusable."""
    return f"{output_path}/_unusable_files"


def build_features_from_files(
    files: DataFrame,
    output_path: str,
    weather: DataFrame | None = None,
    lag_mode: LagMode = "rows",
    all_members: bool = False,
    require_trips: bool = False,
    load: Load | None = None,
) -> DataFrame:
    """Build features from trip files, overwrite the feature table and return it. Lags are computed across files.

    With ``require_trips``, raise ``NoTripsError`` and leave the table unchanged if there are no valid trips.
    """
    table = OutputTable(
        files.sparkSession, output_path, check=_require_trips if require_trips else None
    )
    if not table.includes(load):
        unpacked = unpack_files(files, all_members)
        features = build_features(clean_records(unpacked.records), weather, lag_mode)
        _write_with_unusable_files(table, features, unpacked, load)
    return table.read()


def build_features_from_feed(
    feed: DataFrame,
    output_path: str,
    weather: DataFrame | None = None,
    lag_mode: LagMode = "rows",
) -> DataFrame:
    """Build features from the ride feed, overwrite the feature table and return it."""
    return overwrite_table(
        build_features(clean_rides(feed), weather, lag_mode), output_path
    )


def build_daily_features_from_trips(trips: DataFrame, output_path: str) -> DataFrame:
    """Build daily features from stored trips, overwrite the daily feature table and return it."""
    return overwrite_table(daily_features(trips), output_path)


def write_raw_records(files: DataFrame, output_path: str) -> DataFrame:
    """Write the records of all usable trip files as strings with normalized column names, and return them."""
    unpacked = unpack_files(files)
    table = OutputTable(files.sparkSession, output_path)
    _write_with_unusable_files(
        table,
        unpacked.records.select("file_name", "record_no", *TEXT_COLUMNS),
        unpacked,
    )
    return table.read()


def load_all_members(files: DataFrame, output_path: str) -> DataFrame:
    """Write the cleaned trips from every CSV in every ZIP, and return summary statistics per ZIP member."""
    unpacked = unpack_files(filter_zip_files(files), all_members=True)
    table = OutputTable(files.sparkSession, output_path)
    _write_with_unusable_files(table, clean_records(unpacked.records), unpacked)

    totals = (
        table.read()
        .groupBy(*ORIGIN_COLUMNS)
        .agg(
            F.count("*").alias("trips"),
            F.min("started_at").alias("first_start"),
            F.max("started_at").alias("last_start"),
            F.sum("ride_minutes").alias("ride_minutes"),
        )
    )
    members = unpacked.summaries.filter(F.col("member_name") != "").select(
        *ORIGIN_COLUMNS, "usable", "records"
    )
    return members.join(totals, list(ORIGIN_COLUMNS), "left").fillna(
        0, ["records", "trips", "ride_minutes"]
    )


def backfill_months(
    files: DataFrame,
    output_path: str,
    months: Sequence[str] | None = None,
    rebuild: bool = False,
) -> DataFrame:
    """Build features for each monthly archive independently, into a table partitioned by ``YYYYMM``.

    ``months`` limits the backfill to those months. Existing partitions are skipped unless ``rebuild`` is set, so
    an interrupted backfill can resume. Only the processed partitions are overwritten. Returns the full table.
    """
    table = VersionedTable(
        files.sparkSession, output_path, F.col("archive_month"), gather=True
    )
    archives = broadcast_if_small(best_monthly_archives(files))
    completed_months = [] if rebuild else table.partitions()
    pending_months = [
        month
        for month in months or table.partitions_of(archives)
        if month not in completed_months
    ]

    def backfill_batch(batch_months: list[str]) -> None:
        batch_archives = archives.filter(F.col("archive_month").isin(batch_months))
        unpacked = unpack_files(
            filter_by_month_prefix(files, batch_months).join(
                batch_archives, "file_name", "left_semi"
            )
        )
        trips = clean_records(unpacked.records).join(batch_archives, "file_name")
        table.replace_partitions(
            build_features(trips, by=["publisher", "archive_month"]), batch_months
        )

    for start in range(0, len(pending_months), BACKFILL_STEP_MONTHS):
        backfill_batch(pending_months[start : start + BACKFILL_STEP_MONTHS])
    if not table.exists():
        # Create an empty table with the correct schema if the first backfill finds no archives.
        backfill_batch([])
    return table.read()


def export_sorted_features(features: DataFrame, output_path: str) -> DataFrame:
    """Write features with row numbers, globally sorted by station id (as a string) and then time.

    Reading the files in name order preserves the sort. ``row_no`` is the row number within the station plus
    the row count of all preceding stations, which avoids a single-partition window.
    """
    materialized = materialize(features, "export")
    station_counts = (
        materialized.groupBy("start_station_id")
        .count()
        .repartitionByRange("start_station_id")
    )
    # Range boundaries are sampled and may differ between evaluations, so materialize them first.
    station_ranges = materialize(
        station_counts.withColumn("range", F.spark_partition_id()), "station-ranges"
    )
    aggregates = {"earlier_rows": (F.sum, F.col("count"))}
    offsets = with_running_aggregates(
        station_ranges,
        [],
        ["start_station_id"],
        F.col("range"),
        aggregates,
        include_current=False,
    )

    station_row_no = F.row_number().over(
        Window.partitionBy("start_station_id").orderBy("ds", "hour")
    )
    row_no = F.coalesce("earlier_rows", F.lit(0)) + F.col("station_row_no")
    numbered = (
        materialized.withColumn("station_row_no", station_row_no.cast("bigint"))
        .join(offsets, "start_station_id")
        .select(row_no.alias("row_no"), *features.columns, "station_row_no")
    )
    return overwrite_table(numbered.orderBy("row_no"), output_path)


def _write_with_unusable_files(
    table: OutputTable, df: DataFrame, unpacked: UnpackResult, load: Load | None = None
) -> None:
    overwrite_table(
        unpacked.unusable().hint("rebalance"), unusable_files_path(table.path)
    )
    table.replace(df, load)


def _require_trips(features: DataFrame) -> None:
    if features.isEmpty():
        raise NoTripsError("The trip files hold no clean trip.")
