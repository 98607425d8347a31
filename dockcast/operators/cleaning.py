"""Clean raw records and feed rides into trips with a start time, a station key and a plausible duration."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.functions.times import elapsed_minutes, parse_trip_time
from dockcast.operators.planning import (
    broadcast_if_small,
    with_columns_evaluated_once,
    lookup,
)
from dockcast.sources.trip_files import ORIGIN_COLUMNS, UnpackResult

# Shorter rides are false starts and longer ones are bikes that were not docked; neither counts as demand.
MIN_RIDE_MINUTES = 0.5
MAX_RIDE_MINUTES = 480

OUTCOMES = ("no_start", "no_duration", "no_station", "too_short", "too_long", "kept")

_DECIMAL_NUMBER = r"\A[+-]?(?:\d++\.?\d*|\.\d+)(?:[eE][+-]?\d+)?\z"


def clean_rides(feed: DataFrame) -> DataFrame:
    """Add ``ride_minutes`` and filter the feed to rides that count as demand. Does not deduplicate."""
    return feed.withColumn(
        "ride_minutes", elapsed_minutes("started_at", "ended_at")
    ).filter(_is_clean())


def clean_records(records: DataFrame) -> DataFrame:
    """Parse trip file records and keep those that count as demand. Wall-clock times and station keys are preserved."""
    return (
        _parse(records)
        .filter(_is_clean())
        .select(
            *ORIGIN_COLUMNS,
            "record_no",
            F.col("started_at").cast("timestamp_ntz").alias("started_at"),
            "start_station_id",
            "ride_minutes",
        )
    )


def audit_dropped_records(unpacked: UnpackResult) -> DataFrame:
    """Return one row per usable CSV, counting each record under its first drop reason, or as kept."""
    minutes = F.col("ride_minutes")
    outcome = (
        F.when(F.col("started_at").isNull(), "no_start")
        .when(minutes.isNull(), "no_duration")
        .when(F.col("start_station_id").isNull(), "no_station")
        .when(minutes < MIN_RIDE_MINUTES, "too_short")
        .when(minutes > MAX_RIDE_MINUTES, "too_long")
        .otherwise("kept")
    )
    counts = (
        _parse(unpacked.records)
        .withColumn("outcome", outcome)
        .groupBy(*ORIGIN_COLUMNS, "uses_seconds")
        .agg(*(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES))
    )
    uses_seconds = F.coalesce("uses_seconds", F.col("duration_column").isNotNull())
    return (
        unpacked.summaries.filter("usable")
        .join(counts, list(ORIGIN_COLUMNS), "left")
        .select(
            *ORIGIN_COLUMNS,
            F.when(uses_seconds, "tripduration")
            .otherwise("times")
            .alias("duration_source"),
            "records",
            *(F.coalesce(name, F.lit(0)).alias(name) for name in OUTCOMES),
        )
    )


def _is_clean() -> Column:
    return (
        F.col("started_at").isNotNull()
        & F.col("start_station_id").isNotNull()
        & F.col("ride_minutes").between(MIN_RIDE_MINUTES, MAX_RIDE_MINUTES)
    )


def _parse(records: DataFrame) -> DataFrame:
    """Parse the text fields. A CSV's duration column is used only if all its non-null values are numeric."""
    duration_text = F.col("duration_text")
    invalid_duration_files = (
        records.filter(~duration_text.rlike(_DECIMAL_NUMBER))
        .select(*ORIGIN_COLUMNS)
        .distinct()
    )
    flagged = lookup(
        records,
        broadcast_if_small(invalid_duration_files).withColumn(
            "distrusted", F.lit(True)
        ),
        ORIGIN_COLUMNS,
    )
    uses_seconds = F.col("has_duration") & F.col("distrusted").isNull()
    parsed = with_columns_evaluated_once(
        flagged,
        uses_seconds=uses_seconds,
        started_at=parse_trip_time(F.col("start_text")),
        ended_at=F.when(~uses_seconds, parse_trip_time(F.col("end_text"))),
        stated_minutes=F.when(uses_seconds, duration_text.try_cast("double") / 60),
    )
    return parsed.withColumns(
        {
            "start_station_id": F.col("station_text"),
            "ride_minutes": F.coalesce(
                "stated_minutes", elapsed_minutes("started_at", "ended_at")
            ),
        }
    )
