"""Constraint validation and deduplication for the trip table.

Ids are counted with aggregates rather than windows, so any number of duplicates of one ride, or of rows
with a null id, are combined map-side before the shuffle.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.errors import ConstraintError
from dockcast.functions.times import elapsed_minutes
from dockcast.operators.planning import lookup, repeat_rows
from dockcast.scratch import materialize

TRIP_VALUES = (
    "started_at",
    "ended_at",
    "start_station_id",
    "end_station_id",
    "member_type",
)
TRIP_COLUMNS = ("ride_id", *TRIP_VALUES)
DELIVERY_COLUMNS = (*TRIP_COLUMNS, "received_at")

# The table stores rides from one minute to one day long.
MIN_STORED_MINUTES = 1
MAX_STORED_MINUTES = 1440


def row_violations() -> dict[str, Column]:
    """Map each row-level constraint to its violation condition. Time checks are null if either timestamp is."""
    minutes = elapsed_minutes("started_at", "ended_at")
    return {
        "not_null": reduce(or_, (F.col(name).isNull() for name in TRIP_COLUMNS)),
        "valid_times": F.col("ended_at") <= F.col("started_at"),
        "valid_duration": ~minutes.between(MIN_STORED_MINUTES, MAX_STORED_MINUTES),
    }


def is_valid_trip() -> Column:
    """Return whether a row satisfies every constraint in ``row_violations``. Never null."""
    return ~reduce(or_, row_violations().values())


def concat_true_condition_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of the true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def repeated_ids(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return batch ids that are duplicated or already stored, with a ``deliveries`` count and ``is_stored`` flag.

    Only the ids are shuffled. Duplicates are usually rare, so the full rows often need no shuffle at all.
    """
    ids = batch.select("ride_id", F.lit(False).alias("is_stored")).union(
        stored.select("ride_id", F.lit(True))
    )
    return (
        ids.filter(F.col("ride_id").isNotNull())
        .groupBy("ride_id")
        .agg(
            F.count_if(~F.col("is_stored")).alias("deliveries"),
            F.max("is_stored").alias("is_stored"),
        )
        .filter(F.col("deliveries") + F.col("is_stored").cast("int") > 1)
    )


def with_violations(batch: DataFrame, duplicate_ids: DataFrame) -> DataFrame:
    """Add ``violations``, listing the constraints each row fails. Every row matching ``duplicate_ids`` is flagged."""
    key_violations = {
        "duplicate_in_batch": F.col("deliveries") > 1,
        "already_stored": F.col("is_stored"),
    }
    violations = concat_true_condition_names(row_violations() | key_violations)
    return lookup(batch, duplicate_ids, ["ride_id"]).select(
        *DELIVERY_COLUMNS, violations.alias("violations")
    )


def get_invalid_rows(batch: DataFrame) -> DataFrame:
    """Return the rows that fail a row-level constraint, with their ``violations``."""
    return batch.filter(~is_valid_trip()).select(
        *DELIVERY_COLUMNS,
        concat_true_condition_names(row_violations()).alias("violations"),
    )


def get_accepted_trips(validated: DataFrame) -> DataFrame:
    """Return the rows with no violations."""
    return validated.filter(F.col("violations") == "").drop("violations")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows with at least one violation."""
    return validated.filter(F.col("violations") != "")


def find_id_conflicts(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per duplicate id, with its number of distinct versions and the columns that differ."""
    combined = batch.select(*DELIVERY_COLUMNS).unionByName(
        stored.select(*TRIP_COLUMNS), allowMissingColumns=True
    )
    group_keys = ("ride_id", "deliveries", "is_stored")
    versions = (
        combined.join(
            materialize(repeated_ids(batch, stored), "repeated-ids"), "ride_id"
        )
        .groupBy(*group_keys, *TRIP_VALUES)
        .agg(
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
    )
    column_conflicts = {
        name: (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)
        for name in TRIP_VALUES
    }
    return versions.groupBy(*group_keys).agg(
        F.count("*").alias("versions"),
        concat_true_condition_names(column_conflicts).alias("differing"),
        F.min("first_received").alias("first_received"),
        F.max("last_received").alias("last_received"),
    )


def get_latest_versions(valid_trips: DataFrame) -> DataFrame:
    """Return the latest received row for each ride, breaking ties by the greatest values."""
    return _deduplicate_by_ride_id(valid_trips, F.max)


def get_earliest_versions(valid_trips: DataFrame) -> DataFrame:
    """Return the earliest received row for each ride, breaking ties by the smallest values."""
    return _deduplicate_by_ride_id(valid_trips, F.min)


def subtract_one_occurrence(df: DataFrame, to_remove: DataFrame) -> DataFrame:
    """Remove one occurrence from ``df`` for each row in ``to_remove`` (multiset difference).

    ``exceptAll`` is equivalent, but it materializes all remaining duplicates of a row in a single task's memory.
    """
    signed_rows = df.withColumn("copies", F.lit(1)).unionByName(
        to_remove.withColumn("copies", F.lit(-1))
    )
    net_counts = signed_rows.groupBy(*df.columns).agg(F.sum("copies").alias("copies"))
    return repeat_rows(net_counts, "copies")


def require_unique(rows: DataFrame, keys: Sequence[str]) -> None:
    """Raise ``ConstraintError`` if ``rows`` contains duplicate ``keys``."""
    duplicate = rows.groupBy(*keys).count().filter(F.col("count") > 1).first()
    if duplicate:
        raise ConstraintError(
            f"{', '.join(keys)} must be unique, but found {duplicate.asDict()}."
        )


def _deduplicate_by_ride_id(
    valid_trips: DataFrame, agg_func: Callable[[Column], Column]
) -> DataFrame:
    deduplicated = valid_trips.groupBy("ride_id").agg(
        agg_func(F.struct("received_at", *TRIP_VALUES)).alias("version")
    )
    return deduplicated.select("ride_id", "version.*").select(*DELIVERY_COLUMNS)
