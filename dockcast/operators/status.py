"""Parse and query the station status log, where each row has a fetch time ``ts`` and a ``json_doc``."""

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import documents, times
from dockcast.operators.documents import with_document
from dockcast.operators.planning import with_columns_evaluated_once

STATIONS_PATH = "$.data.stations"

Fields = Mapping[str, Callable[[Column], Column]]

# Maps each station entry field to its parser.
ENTRY_FIELDS: Fields = {
    "station_id": documents.as_text,
    "num_bikes_available": documents.as_int,
    "num_docks_available": documents.as_int,
    "is_renting": documents.as_flag,
    "is_returning": documents.as_flag,
    "last_reported": documents.as_instant,
}


def get_entry_fields(*names: str) -> Fields:
    """Return the named subset of ``ENTRY_FIELDS``."""
    return {name: ENTRY_FIELDS[name] for name in names}


def parse_valid_snapshots(snapshots: DataFrame) -> DataFrame:
    """Parse each snapshot into a ``document`` column, dropping rows with invalid JSON."""
    return with_document(snapshots, "json_doc").filter("is_json").drop("is_json")


def explode_station_entries(
    snapshots: DataFrame, fields: Fields = ENTRY_FIELDS, path: str = STATIONS_PATH
) -> DataFrame:
    """Explode the array at ``path`` into rows. An unparseable field becomes null without affecting the others."""
    entry_schema = ", ".join(f"`{name}`: variant" for name in fields)
    stations = F.try_variant_get("document", path, f"array<struct<{entry_schema}>>")
    entries = parse_valid_snapshots(snapshots).select(
        "ts", F.posexplode(stations).alias("position", "entry")
    )
    typed = with_columns_evaluated_once(
        entries, **{name: parse(F.col("entry")[name]) for name, parse in fields.items()}
    )
    return typed.select("ts", (F.col("position") + 1).alias("entry_no"), *fields)


def get_station_history(
    snapshots: DataFrame,
    station_ids: Sequence[str],
    start: datetime,
    end: datetime,
    fields: Fields = ENTRY_FIELDS,
    path: str = STATIONS_PATH,
) -> DataFrame:
    """Return the entries for ``station_ids`` in the snapshots from ``start`` up to ``end``."""
    # Prefilter to avoid parsing: a document can match only if it contains a literal ID or an escape sequence.
    may_match = reduce(
        or_, (F.col("json_doc").contains(text) for text in (*station_ids, "\\"))
    )
    candidates = snapshots.filter(times.in_time_range("ts", start, end) & may_match)
    entries = explode_station_entries(
        candidates, {**get_entry_fields("station_id"), **fields}, path
    )
    return entries.filter(F.col("station_id").isin(*station_ids)).drop("entry_no")


def summarize_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the feed's ``last_updated`` value and the number of station ``entries`` for each valid snapshot."""
    return parse_valid_snapshots(snapshots).select(
        "ts",
        documents.as_long(documents.field("document", "$.last_updated")).alias(
            "last_updated"
        ),
        F.array_size(
            F.try_variant_get("document", STATIONS_PATH, "array<boolean>")
        ).alias("entries"),
    )


def get_latest_snapshots(
    snapshots: DataFrame, start: datetime, end: datetime, count: int
) -> DataFrame:
    """Summarize the latest ``count`` valid snapshots from ``start`` up to ``end``, ranked by ``recency``.

    A scan of ``ts`` alone finds the cutoff for the latest ``2 * count`` rows. Older documents are read and parsed
    only if fewer than ``count`` of those rows are valid.
    """
    in_range = snapshots.filter(times.in_time_range("ts", start, end))
    cutoff = (
        in_range.select("ts")
        .orderBy(F.desc("ts"))
        .limit(2 * count)
        .agg(F.min(F.unix_micros("ts")))
        .first()[0]
    )
    candidates = summarize_snapshots(
        in_range.filter(F.col("ts") >= F.timestamp_micros(F.lit(cutoff).cast("bigint")))
    )
    if candidates.count() < count:
        candidates = summarize_snapshots(in_range)

    recency_order = [
        F.desc_nulls_last(name) for name in ("ts", "last_updated", "entries")
    ]
    latest = candidates.orderBy(*recency_order).limit(count)
    return latest.select(
        F.row_number().over(Window.orderBy(*recency_order)).alias("recency"), "*"
    )


def profile_schema(snapshots: DataFrame) -> DataFrame:
    """Profile station entry fields by month and JSON type, with counts and first and last seen timestamps."""
    stations = F.try_variant_get(
        "document", STATIONS_PATH, "array<map<string, variant>>"
    )
    parsed = parse_valid_snapshots(snapshots).withColumn(
        "log_month", times.month_key("ts")
    )
    field_values = parsed.withColumn("entry", F.explode(stations)).select(
        "ts", "log_month", F.explode("entry").alias("field_name", "value")
    )
    typed = field_values.withColumn("json_type", documents.json_type(F.col("value")))
    return typed.groupBy("log_month", "field_name", "json_type").agg(
        F.count("*").alias("entries"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def extract_bike_readings(snapshots: DataFrame) -> DataFrame:
    """Return the available ``bikes`` per ``station_id`` and ``ts``, deduplicated by taking the minimum."""
    entries = explode_station_entries(
        snapshots, get_entry_fields("station_id", "num_bikes_available")
    )
    valid_entries = entries.filter(
        F.col("ts").isNotNull()
        & F.col("station_id").isNotNull()
        & F.col("num_bikes_available").isNotNull()
    )
    return valid_entries.groupBy("station_id", "ts").agg(
        F.min("num_bikes_available").alias("bikes")
    )
