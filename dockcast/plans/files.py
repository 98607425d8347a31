"""Queries over the published trip files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.jobs import features as feature_jobs
from dockcast.jobs.landing import land_archives
from dockcast.operators import file_audit
from dockcast.operators.archives import monthly_archives, resolve_archives
from dockcast.operators.cleaning import clean_records, audit_dropped_records
from dockcast.operators.planning import broadcast_if_small, ensure_min_partitions
from dockcast.operators.ridership import ROUTE
from dockcast.plans.inputs import RUN_TIME
from dockcast.scratch import new_scratch_path
from dockcast.sources.tables import load_table
from dockcast.sources.trip_files import (
    HEADER_COLUMNS,
    select_main_members,
    inspect_files,
    unpack_files,
)


def ingest_trip_archives(
    spark: SparkSession, data_dir: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Copy each publisher's latest monthly archive to the landing zone and report the copy's size and hash."""
    return land_archives(
        _files(spark, data_dir), run_time, new_scratch_path(spark, "landing")
    ).drop("path")


def archive_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each publisher's monthly archive as of each past training run."""
    return resolve_archives(
        load_table(spark, data_dir, "training_runs"), _files(spark, data_dir)
    )


def archive_member_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each ZIP's members and select the CSV that the feature job reads."""
    return select_main_members(_files(spark, data_dir))


def trip_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each trip file's read status, column count and record count."""
    summaries = inspect_files(_load_files_to_unpack(spark, data_dir))
    return summaries.select("file_name", "packing", "status", "column_count", "records")


def trip_header_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the timestamp, station and duration columns from each readable file's header."""
    readable = inspect_files(
        _load_files_to_unpack(spark, data_dir), count_records=False
    ).filter(F.col("status") == "ok")
    return readable.select("file_name", *HEADER_COLUMNS, "usable")


def trip_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all records from usable files as raw strings with standardized column names."""
    return feature_jobs.write_raw_records(
        _load_files_to_unpack(spark, data_dir), new_scratch_path(spark, "records")
    )


def trip_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned trips from all files with start time, station key and duration in minutes."""
    return clean_records(
        unpack_files(_load_files_to_unpack(spark, data_dir)).records
    ).drop("member_name")


def trip_drop_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count records dropped during cleaning by file and reason to detect bad exports."""
    return audit_dropped_records(
        unpack_files(_load_files_to_unpack(spark, data_dir))
    ).drop("member_name")


def archive_all_members_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and summarize every CSV member of every ZIP, so months split across members are complete."""
    return feature_jobs.load_all_members(
        _load_files_to_unpack(spark, data_dir), new_scratch_path(spark, "member-trips")
    )


def archive_feature_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write a single station-hour feature table from all trip files."""
    return feature_jobs.build_features_from_files(
        _load_files_to_unpack(spark, data_dir), new_scratch_path(spark, "features")
    )


def monthly_feature_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill features for each monthly archive independently, matching the output of its scheduled run."""
    return feature_jobs.backfill_months(
        _files(spark, data_dir), new_scratch_path(spark, "monthly-features")
    )


def station_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check station keys in the files against known stations to find demand recorded under misspelled IDs."""
    station_ids = load_table(spark, data_dir, "trips_raw").select(
        F.explode(F.array(*ROUTE)).alias("station_id")
    )
    trips = clean_records(unpack_files(_load_files_to_unpack(spark, data_dir)).records)
    return file_audit.audit_station_keys(trips, station_ids.distinct())


def archive_release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the releases of months published twice to find trips that appear in only one release."""
    files = _files(spark, data_dir)
    releases = broadcast_if_small(
        file_audit.find_duplicate_releases(monthly_archives(files))
    )
    unpacked = unpack_files(files.join(releases, "file_name", "left_semi"))
    return file_audit.compare_releases(clean_records(unpacked.records), releases)


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "trip_archives")


def _load_files_to_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(_files(spark, data_dir))
