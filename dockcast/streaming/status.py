"""Structured Streaming jobs for station status snapshots."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dockcast.functions import times
from dockcast.jobs.status_log import StatusLog
from dockcast.operators.status import extract_bike_readings
from dockcast.scratch import cached
from dockcast.sources.versioned import Load, VersionedTable
from dockcast.streaming.runner import start_stream

_READING_TYPE = "STRUCT<ts: TIMESTAMP, bikes: INT>"


def log_snapshots(
    snapshots: DataFrame,
    status_log: StatusLog,
    checkpoint_dir: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Append incoming snapshots to the status log shared with the batch load and retention jobs."""
    return start_stream(snapshots, status_log.append, checkpoint_dir, interval)


class StationStates:
    """State table with one row per station holding its latest readings. The result is independent of batch order.

    Readings with a zero or negative count are also stored in ``empties``. They are only needed to recompute
    ``last_empty_ts`` when an invalid negative count overrides a 0 with the same timestamp.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = VersionedTable(
            spark, f"{path}/stations", key=["station_id"]
        ).create(
            f"station_id STRING, first_ts TIMESTAMP, last_empty_ts TIMESTAMP, lowest INT, latest ARRAY<{_READING_TYPE}>"
        )
        self.empties = VersionedTable(spark, f"{path}/empties", times.month_key("ts"))

    def follow(
        self, snapshots: DataFrame, checkpoint_dir: str, interval: str | None = None
    ) -> StreamingQuery:
        """Start a streaming query that merges snapshots into the state table."""
        return start_stream(snapshots, self.merge, checkpoint_dir, interval)

    def merge(self, snapshots: DataFrame, load_id: Load) -> None:
        """Upsert the state of each station in a batch of snapshots."""
        bikes = F.col("bikes")
        with cached(extract_bike_readings(snapshots)) as readings:
            current_states = self.table.read().join(
                readings.select("station_id").distinct(), "station_id", "semi"
            )
            self.empties.append(readings.filter(bikes <= 0), load_id)
            incoming_states = readings.select(
                "station_id", "ts", F.when(bikes == 0, F.col("ts")), bikes
            )
            aggregates = (
                current_states.drop("latest")
                .union(incoming_states)
                .groupBy("station_id")
                .agg(
                    F.min("first_ts").alias("first_ts"),
                    F.max("last_empty_ts").alias("last_empty_ts"),
                    F.min("lowest").alias("lowest"),
                )
            )
            if (
                not current_states.select("lowest")
                .union(readings.select(bikes))
                .filter(F.col("lowest") < 0)
                .isEmpty()
            ):
                aggregates = self._with_rechecked_empties(aggregates)
            latest = _latest_two_readings(
                current_states.select("station_id", F.inline("latest")).unionByName(
                    readings
                )
            )
            self.table.append(aggregates.join(latest, "station_id"), load_id)

    def read(self) -> DataFrame:
        """Return each station's first and last reading times, last two bike counts and last empty time."""
        latest = F.get("latest", 0)
        previous = F.get("latest", 1)
        return self.table.read().select(
            "station_id",
            "first_ts",
            latest["ts"].alias("last_ts"),
            latest["bikes"].alias("bikes_available"),
            previous["bikes"].alias("previous_bikes"),
            "last_empty_ts",
        )

    def _with_rechecked_empties(self, aggregates: DataFrame) -> DataFrame:
        deduped = (
            self.empties.read()
            .groupBy("station_id", "ts")
            .agg(F.min("bikes").alias("bikes"))
        )
        last_empty = (
            deduped.filter(F.col("bikes") == 0)
            .groupBy("station_id")
            .agg(F.max("ts").alias("last_empty_ts"))
        )
        return (
            aggregates.drop("last_empty_ts")
            .join(last_empty, "station_id", "left")
            .select(*aggregates.columns)
        )


def _latest_two_readings(readings: DataFrame) -> DataFrame:
    """Return each station's two latest readings, newest first. Older ones are dropped before the shuffle."""
    recency_rank = F.dense_rank().over(
        Window.partitionBy("station_id").orderBy(F.desc("ts"))
    )
    return (
        readings.withColumn("age", recency_rank)
        .filter(F.col("age") <= 2)
        .groupBy("station_id", "ts")
        .agg(F.min("bikes").alias("bikes"))
        .groupBy("station_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("ts", "bikes")), asc=False).alias(
                "latest"
            )
        )
    )
