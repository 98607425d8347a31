"""Streaming jobs that consume the ride feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions import times
from dockcast.jobs.hourly_stats import STATS_SCHEMA
from dockcast.jobs.live_features import LiveFeatures
from dockcast.jobs.trip_table import TripTable
from dockcast.operators.constraints import TRIP_COLUMNS, is_valid_trip
from dockcast.operators.features import (
    STATION_HOUR,
    aggregate_hourly_demand,
    mean_duration,
)
from dockcast.scratch import cached, materialize
from dockcast.sources.versioned import Load, VersionedTable
from dockcast.streaming.runner import start_stream

# A ride may last up to a day and be delivered up to a day after it ends.
MAX_DELAY_HOURS = 48

_TOTALS_SCHEMA = "member_type STRING, start_station_id BIGINT, hour_ts TIMESTAMP, trips BIGINT, ride_micros DOUBLE"


def load_trips(
    feed_df: DataFrame,
    table: TripTable,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Insert the first valid version of each incoming ride.

    Ride IDs are deduplicated against the table itself, so duplicates are dropped however late they arrive.
    """
    return start_stream(feed_df, table.insert_first_versions, checkpoint_dir, interval)


def maintain_features(
    feed_df: DataFrame,
    features: LiveFeatures,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Merge incoming rides into the feature table. There is no watermark, because late rides are always accepted."""
    return start_stream(feed_df, features.merge, checkpoint_dir, interval)


class LiveHourlyStats:
    """Maintains hourly station statistics in ``stats`` from a feed that arrives in ``received_at`` order.

    Rides are deduplicated in Spark's state store, and the watermark evicts a ride once any duplicate would
    exceed the allowed delay. New rides are added to stored totals per station, hour and member type, which give
    exact distinct counts. Valid rides outside the allowed delay are quarantined in ``set_aside``, as are
    on-time rides that arrive so far out of order that they are behind the watermark.
    """

    def __init__(self, spark: SparkSession, path: str):
        weekly_table = partial(
            VersionedTable, spark, partition_by=times.week_key("hour_ts"), gather=True
        )
        self.stats = weekly_table(
            f"{path}/stats", sort_by=STATION_HOUR, key=STATION_HOUR
        ).create(STATS_SCHEMA)
        self.set_aside = VersionedTable(
            spark, f"{path}/set_aside", times.month_key("received_at")
        )
        self._totals = weekly_table(
            f"{path}/totals", key=["member_type", *STATION_HOUR]
        ).create(_TOTALS_SCHEMA)

    def follow(
        self, feed_df: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start the statistics query. Each batch contains both the valid input rows and the deduplication output."""
        valid_df = feed_df.filter(is_valid_trip()).withColumn(
            "reason", _delay_violation()
        )
        combined_df = valid_df.unionByName(
            _deduplicate_rides(valid_df.filter(F.col("reason").isNull())),
            allowMissingColumns=True,
        )
        return start_stream(
            combined_df, self._apply, checkpoint_dir, interval, "update"
        )

    def _apply(self, batch_df: DataFrame, load_id: Load) -> None:
        staged_df = materialize(batch_df, "sightings")
        input_df = staged_df.filter("is_new IS NULL").drop("is_new")
        deduplicated_df = staged_df.filter("is_new IS NOT NULL")
        # Deduplication emits every ride after the watermark, so any ride older than its earliest output was dropped.
        is_after_watermark = (
            F.col("started_at") >= deduplicated_df.agg(F.min("started_at")).scalar()
        )
        reason = F.coalesce(
            "reason", F.when(is_after_watermark, None).otherwise("behind_watermark")
        )
        self.set_aside.append(
            input_df.withColumn("reason", reason).filter("reason IS NOT NULL"), load_id
        )
        self._add(deduplicated_df.filter("is_new"), load_id)

    def _add(self, rides_df: DataFrame, load_id: Load) -> None:
        sum_exprs = [F.sum(name).alias(name) for name in ("trips", "ride_micros")]
        with_duration_df = rides_df.withColumn(
            "ride_minutes", times.elapsed_minutes("started_at", "ended_at")
        )
        with cached(
            aggregate_hourly_demand(with_duration_df, by=["member_type"])
        ) as increments_df:
            weeks = self._totals.partitions_of(increments_df)
            if not weeks:
                return

            def read_affected_totals() -> DataFrame:
                return self._totals.read(weeks).join(
                    increments_df, list(STATION_HOUR), "semi"
                )

            totals_df = (
                read_affected_totals()
                .unionByName(increments_df)
                .groupBy("member_type", *STATION_HOUR)
                .agg(*sum_exprs)
            )
            self._totals.append(totals_df, load_id)
            hourly_df = (
                read_affected_totals()
                .groupBy(*STATION_HOUR)
                .agg(*sum_exprs, F.count("*").alias("member_types"))
            )
            stats_df = hourly_df.select(
                *STATION_HOUR,
                "trips",
                mean_duration().alias("avg_duration"),
                "member_types",
            )
            self.stats.append(stats_df, load_id)


def _deduplicate_rides(rides_df: DataFrame) -> DataFrame:
    """Deduplicate the rides in each batch, setting ``is_new`` for those not seen in an earlier batch.

    Streaming ``dropDuplicates`` shuffles every duplicate of a row to one task, whereas an aggregation combines
    them before the shuffle. ``current_timestamp`` is constant within a batch and stable across retries.
    """
    return (
        rides_df.select(*TRIP_COLUMNS, F.current_timestamp().alias("batch_time"))
        .withWatermark("started_at", f"{MAX_DELAY_HOURS + 1} hours")
        .groupBy(*TRIP_COLUMNS)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
    )


def _delay_violation() -> Column:
    delay = times.elapsed_micros("started_at", "received_at")
    return F.when(delay < 0, "received_before_start").when(
        delay > MAX_DELAY_HOURS * times.HOUR, "too_late"
    )
