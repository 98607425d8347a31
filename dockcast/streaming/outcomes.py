"""Join forecast requests with actual demand."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions import times
from dockcast.operators.cleaning import clean_rides
from dockcast.operators.features import STATION_HOUR, aggregate_hourly_demand
from dockcast.operators.planning import lookup
from dockcast.operators.requests import ASKED_HOUR, valid_requests
from dockcast.scratch import cached
from dockcast.sources.versioned import Load, VersionedTable
from dockcast.streaming.rides import MAX_DELAY_HOURS
from dockcast.streaming.runner import start_stream

_DEMAND_SCHEMA = "station_id BIGINT, hour_ts TIMESTAMP, actual_trips BIGINT"
_OUTCOME_SCHEMA = f"request_id BIGINT, {_DEMAND_SCHEMA}"


class RequestOutcomes:
    """Tracks the actual trip count for the station and hour of each valid request.

    Requests may target hours months in the past or future and rides may arrive days late, so a stream-stream
    join could never evict state. Instead, both sides are stored in tables partitioned by week, and each batch
    upserts only the affected rows. Both streams feed a single query, so there is only one writer.
    """

    def __init__(self, spark: SparkSession, path: str):
        weekly_table = partial(
            VersionedTable, spark, partition_by=times.week_key("hour_ts"), gather=True
        )
        self.outcomes = weekly_table(f"{path}/outcomes", key=["request_id"]).create(
            _OUTCOME_SCHEMA
        )
        self._demand = weekly_table(f"{path}/demand", key=ASKED_HOUR).create(
            _DEMAND_SCHEMA
        )
        self._progress = VersionedTable(spark, f"{path}/feed_progress").create(
            "received_at TIMESTAMP"
        )

    def follow(
        self,
        requests_df: DataFrame,
        feed_df: DataFrame,
        checkpoint_dir: str,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start a query that updates outcomes from both streams, regardless of how they are interleaved."""
        combined_df = requests_df.select(F.struct("*").alias("request")).unionByName(
            feed_df.select(F.struct("*").alias("ride")), allowMissingColumns=True
        )

        def process_batch(batch_df: DataFrame, load_id: Load) -> None:
            input_dfs = [
                batch_df.filter(F.col(side).isNotNull()).select(f"{side}.*")
                for side in ("request", "ride")
            ]
            self.merge(*input_dfs, load_id)

        return start_stream(combined_df, process_batch, checkpoint_dir, interval)

    def merge(self, requests_df: DataFrame, feed_df: DataFrame, load_id: Load) -> None:
        """Add a batch of rides to hourly demand, then upsert the outcomes of new and affected requests."""
        received_times_df = self._progress.read().union(feed_df.select("received_at"))
        self._progress.replace(
            received_times_df.agg(F.max("received_at").alias("received_at")), load_id
        )

        counts_df = (
            aggregate_hourly_demand(clean_rides(feed_df))
            .select(*STATION_HOUR, "trips")
            .toDF(*ASKED_HOUR, "actual_trips")
        )
        with cached(counts_df), cached(
            valid_requests(requests_df).select("request_id", *ASKED_HOUR)
        ) as valid_df:
            ride_weeks = self._demand.partitions_of(counts_df)
            hourly_df = (
                self._demand.read(ride_weeks)
                .join(counts_df, list(ASKED_HOUR), "semi")
                .unionByName(counts_df)
            )
            self._demand.append(
                hourly_df.groupBy(*ASKED_HOUR).agg(
                    F.sum("actual_trips").alias("actual_trips")
                ),
                load_id,
            )

            affected_df = (
                self.outcomes.read(ride_weeks)
                .join(counts_df, list(ASKED_HOUR), "semi")
                .select(*valid_df.columns)
            )
            demand_df = self._demand.read(
                [*ride_weeks, *self.outcomes.partitions_of(valid_df)]
            )
            updates_df = lookup(
                affected_df.union(valid_df).distinct(), demand_df, ASKED_HOUR
            ).fillna(0, ["actual_trips"])
            self.outcomes.append(
                updates_df.select(*valid_df.columns, "actual_trips"), load_id
            )

    def read(self) -> DataFrame:
        """Return outcomes, marked ``settled`` once the feed is two days past the end of their hour, else ``open``."""
        max_received_at = self._progress.read().scalar()
        is_settled = (
            times.elapsed_micros("hour_ts", max_received_at)
            >= (1 + MAX_DELAY_HOURS) * times.HOUR
        )
        return self.outcomes.read().withColumn(
            "status", F.when(is_settled, "settled").otherwise("open")
        )
