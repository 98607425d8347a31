"""Timestamp parsing, truncation and comparison. The session time zone must be UTC; see ``dockcast.session``."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Durations in microseconds, matching Spark's timestamp precision.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Spark's casts also accept padding, bare years and time zone names, so validate the format first.
_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_DASHED_TRIP_TIME = rf"\A{_DATE} \d\d:\d\d:\d\d(?:\.\d+)?\z"
_SLASHED_TRIP_TIME = r"\A\d\d?/\d\d?/(?!0000)\d{4} \d\d?:\d\d(?::\d\d)?\z"
_ISO_TIME = rf"\A{_DATE}(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?)?\z"
_ISO_OFFSET = r"(?:Z|[+-]\d\d:\d\d)\z"


def parse_trip_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss[.fraction]`` or ``M/d/yyyy H:mm[:ss]``; return null for anything else."""
    # Reordering the date for a cast is much faster than parsing it with a format.
    reordered = F.regexp_replace(text, r"\A(\d+)/(\d+)/(\d+)", "$3-$1-$2")
    normalized = F.when(text.rlike(_DASHED_TRIP_TIME), text).when(
        text.rlike(_SLASHED_TRIP_TIME), reordered
    )
    return normalized.try_cast("timestamp")


def parse_wall_time(text: Column) -> Column:
    """Parse ISO 8601 as wall-clock time, ignoring any UTC offset; return null for anything else."""
    return F.when(
        text.rlike(_ISO_TIME),
        F.regexp_replace(text, _ISO_OFFSET, "").try_cast("timestamp_ntz"),
    )


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def elapsed_minutes(start: Column | str, end: Column | str) -> Column:
    """Return the duration from ``start`` to ``end`` in fractional minutes."""
    return elapsed_micros(start, end) / MINUTE


def epoch_period_index(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index of the fixed-length period containing the timestamp, counted from the epoch."""
    return F.floor(F.unix_micros(timestamp) / period_micros)


def start_of_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour. Arithmetic avoids the per-row time zone lookup in ``date_trunc``."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(HOUR)))


def day_key(timestamp: Column | str) -> Column:
    """Return the date as a ``yyyy-MM-dd`` string."""
    return F.to_date(timestamp).cast("string")


def week_key(timestamp: Column | str) -> Column:
    """Return the start of the week (Monday) as a ``yyyy-MM-dd`` string."""
    return F.trunc(F.to_date(timestamp), "week").cast("string")


def month_key(timestamp: Column | str) -> Column:
    """Return the calendar month as a ``yyyy-MM`` string."""
    return F.date_format(timestamp, "yyyy-MM")


def hour_of_day(timestamp: Column | str) -> Column:
    """Return the hour of the day, from 0 to 23."""
    return F.hour(timestamp).cast("smallint")


def day_of_week(timestamp: Column | str) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(timestamp).cast("tinyint")


def is_weekend(timestamp: Column | str) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (F.weekday(timestamp) >= 5).cast("tinyint")


def in_time_range(column: str, start: datetime, end: datetime) -> Column:
    """Check whether ``column`` is between ``start`` (inclusive) and ``end`` (exclusive)."""
    return (F.col(column) >= F.lit(as_utc(start))) & (
        F.col(column) < F.lit(as_utc(end))
    )


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, never as system local time."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)
