"""Persistent trip table. Parquet does not enforce constraints, so loads validate them before writing."""

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dockcast.errors import ConstraintError
from dockcast.functions import times
from dockcast.operators import constraints
from dockcast.operators.changes import UNCHANGED, with_outcome
from dockcast.operators.constraints import DELIVERY_COLUMNS, TRIP_COLUMNS, TRIP_VALUES
from dockcast.scratch import cached, materialize
from dockcast.sources.tables import SCHEMAS
from dockcast.sources.versioned import Load, VersionedTable


class TripTable:
    """Stores valid rides with unique ids in ``trips``, partitioned by start month, and rejected rows in ``quarantine``.

    Each trip keeps the ``received_at`` of its source delivery; it is null for seeded trips. Rejected rows are
    always committed before trips, so a load that is interrupted between the two writes sees the same existing
    trips on retry and produces the same validation results.
    """

    def __init__(self, spark: SparkSession, path: str):
        month = times.month_key("started_at")
        sort_columns = ["start_station_id", "started_at"]
        self.trips = VersionedTable(spark, f"{path}/trips", month, sort_columns).create(
            SCHEMAS["trip_feed"]
        )
        self.quarantine = VersionedTable(
            spark, f"{path}/quarantine", times.month_key("received_at")
        )

    def seed(self, source_df: DataFrame) -> None:
        """Seed the table from an existing trip table without validation. Subsequent calls are no-ops."""
        seed_df = source_df.select(
            *TRIP_COLUMNS, F.lit(None).cast("timestamp").alias("received_at")
        )
        self.trips.append(seed_df, Load("seed"))

    def load(self, batch_df: DataFrame, load: Load, strict: bool = False) -> None:
        """Append the rows that satisfy all constraints. All rows that share an id within the batch are rejected.

        With ``strict``, any violation raises ``ConstraintError`` and nothing is written.
        """
        if self.trips.version().includes(load):
            return
        existing_df = self._stored_between(
            *batch_df.agg(F.min("ride_id"), F.max("ride_id")).first()
        )
        validated_df = materialize(
            constraints.with_violations(
                batch_df, self._repeated_ids(batch_df, existing_df)
            ),
            "checked-rides",
        )
        if strict and (
            rejected_row := constraints.get_rejected_rows(validated_df).first()
        ):
            raise ConstraintError(
                f"Ride {rejected_row.ride_id} breaks {rejected_row.violations}; nothing was loaded."
            )
        self.quarantine.append(constraints.get_rejected_rows(validated_df), load)
        self.trips.append(constraints.get_accepted_trips(validated_df), load)

    def insert_first_versions(self, batch_df: DataFrame, load: Load) -> None:
        """Insert the earliest valid version of each new ride and quarantine all other rows."""
        if self.trips.version().includes(load):
            return
        # Invalid rows are committed first under a separate load id, so ``load`` marks the quarantine as complete.
        invalid_load = (
            load
            if self.quarantine.version().includes(load)
            else Load(f"{load.source}/invalid", load.number)
        )
        existing_df = self._stored_between(
            *self._refuse_invalid(batch_df, invalid_load)
        )
        new_df, conflicts_df = self._split_valid(batch_df, existing_df)
        versions_df = conflicts_df.filter(~F.col("is_stored")).drop("is_stored")
        already_stored_df = (
            conflicts_df.filter("is_stored")
            .drop("is_stored")
            .withColumn("violations", F.lit("already_stored"))
        )
        with cached(constraints.get_earliest_versions(versions_df)) as earliest_df:
            duplicates_df = constraints.subtract_one_occurrence(
                versions_df, earliest_df
            ).withColumn("violations", F.lit("duplicate_in_batch"))
            self.quarantine.append(duplicates_df.unionByName(already_stored_df), load)
            self.trips.append(new_df.unionByName(earliest_df), load)

    def upsert(self, batch_df: DataFrame, load: Load) -> DataFrame:
        """Upsert the latest valid version of each ride, rewriting only the affected month partitions.

        Returns the corrections applied by this call: the incoming rows that replaced an existing row.
        """
        if self.trips.version().includes(load):
            return self.trips.read(partitions=())
        existing_df = self._stored_between(*self._refuse_invalid(batch_df, load))
        new_df, conflicts_df = self._split_valid(batch_df, existing_df)
        compared_df = with_outcome(
            constraints.get_latest_versions(conflicts_df),
            existing_df,
            ["ride_id"],
            TRIP_VALUES,
        )
        changes_df = materialize(
            compared_df.filter(F.col("outcome") != UNCHANGED), "trip-changes"
        )

        outdated_df = changes_df.filter(F.col("previous").isNotNull()).select(
            "ride_id", "previous.started_at"
        )
        affected_months = self.trips.partitions_of(outdated_df)
        unchanged_df = self.trips.read(affected_months).join(
            outdated_df, "ride_id", "left_anti"
        )
        merged_df = unchanged_df.unionByName(new_df).unionByName(
            changes_df.select(*DELIVERY_COLUMNS)
        )
        self.trips.replace_partitions(merged_df, affected_months, load)
        return changes_df.select(*DELIVERY_COLUMNS).join(
            existing_df.select("ride_id"), "ride_id"
        )

    def _refuse_invalid(
        self, batch_df: DataFrame, load: Load
    ) -> tuple[int | None, int | None]:
        """Quarantine invalid rows and return the minimum and maximum valid id, in a single pass over the batch."""
        marked_df = batch_df.withColumn(
            "valid_id", F.when(constraints.is_valid_trip(), F.col("ride_id"))
        )
        id_bounds = F.min("valid_id").alias("lowest"), F.max("valid_id").alias(
            "highest"
        )
        if self.quarantine.version().includes(load):
            # After a restart the write is already committed, so there is nothing to observe.
            return tuple(marked_df.agg(*id_bounds).first())
        observation = Observation()
        self.quarantine.append(
            constraints.get_invalid_rows(marked_df.observe(observation, *id_bounds)),
            load,
        )
        return observation.get["lowest"], observation.get["highest"]

    def _stored_between(self, min_id: int | None, max_id: int | None) -> DataFrame:
        """Return the stored trips in an id range. If ids increase over time, the scan skips most files."""
        return self.trips.read().filter(
            F.col("ride_id").between(F.lit(min_id), F.lit(max_id))
        )

    def _split_valid(
        self, batch_df: DataFrame, existing_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split valid rows into those with a new, unique id and conflicting rows flagged with ``is_stored``."""
        valid_df = batch_df.filter(constraints.is_valid_trip()).select(
            *DELIVERY_COLUMNS
        )
        duplicate_ids_df = self._repeated_ids(valid_df, existing_df).drop("deliveries")
        conflicts_df = materialize(
            valid_df.join(duplicate_ids_df, "ride_id"), "contested-rides"
        )
        return valid_df.join(duplicate_ids_df, "ride_id", "left_anti"), conflicts_df

    def _repeated_ids(self, batch_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        return materialize(
            constraints.repeated_ids(batch_df, existing_df), "repeated-ids"
        )
