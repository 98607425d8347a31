"""Cross-file data quality checks for problems that cannot be detected in a single trip file."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.operators.planning import lookup


def audit_station_keys(trips: DataFrame, stations: DataFrame) -> DataFrame:
    """Classify each distinct station key in the cleaned trip files against the known ``station_id`` values.

    Keys are not normalized, so trips under ``00417`` never count towards station 417. A key is ``known`` if it
    equals an ID cast to string, a ``variant`` if it differs only by padding, leading zeros or ``.0``, and
    otherwise ``unknown``.
    """
    key = F.col("station_key")
    key_counts = trips.groupBy(F.col("start_station_id").alias("station_key")).agg(
        F.count("*").alias("trips"), F.count_distinct("file_name").alias("files")
    )
    digits = F.nullif(F.regexp_extract(key, r"\A *(-?\d+)(?:\.0+)? *\z", 1), F.lit(""))
    joined = key_counts.join(
        stations, digits.try_cast("bigint") == F.col("station_id"), "left"
    )
    is_exact_match = key == F.col("station_id").cast("string")
    status = (
        F.when(is_exact_match, "known")
        .when(~is_exact_match, "variant")
        .otherwise("unknown")
    )
    return joined.select(key, status.alias("status"), "station_id", "trips", "files")


def find_duplicate_releases(archives: DataFrame) -> DataFrame:
    """Return the monthly archives that share a publisher and month with another archive."""
    duplicate_months = (
        archives.groupBy("publisher", "archive_month")
        .count()
        .filter(F.col("count") > 1)
    )
    return archives.join(duplicate_months, ["publisher", "archive_month"], "left_semi")


def compare_releases(trips: DataFrame, releases: DataFrame) -> DataFrame:
    """For each month released twice, count the cleaned trips found in both releases and in only one.

    Jobs read the ``preferred`` release. Duplicate trips match only as many times as they occur in both releases.
    """
    month_keys = ("publisher", "archive_month")
    is_preferred = F.col("preference") == 1
    trip_counts = (
        lookup(trips, releases, ["file_name"], "inner")
        .groupBy(*month_keys, "started_at", "start_station_id", "ride_minutes")
        .agg(
            F.count_if(is_preferred).alias("preferred"),
            F.count_if(~is_preferred).alias("other"),
        )
    )
    matched_count = F.least("preferred", "other")
    return trip_counts.groupBy(*month_keys).agg(
        F.sum(matched_count).alias("in_both"),
        F.sum(F.col("preferred") - matched_count).alias("only_preferred"),
        F.sum(F.col("other") - matched_count).alias("only_other"),
    )
