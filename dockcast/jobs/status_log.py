"""Persistent log of station-status documents, partitioned by calendar month."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.documents import with_document
from dockcast.operators.planning import repeat_rows
from dockcast.operators.status import summarize_snapshots, explode_station_entries
from dockcast.scratch import materialize, scratch_scope
from dockcast.session import create_small_dataframe
from dockcast.sources.tables import SCHEMAS
from dockcast.sources.versioned import DEFAULT_GRACE_SECONDS, Load, VersionedTable

_SCHEMA = SCHEMAS["status_snapshots"]
# Monotonic values committed with each retention drop: the last expired month and the cumulative expired row count.
_EXPIRED_UNTIL = "expired-until"
_EXPIRED_ROWS = "expired-rows"


class StatusLog:
    """Stores valid snapshots in ``snapshots`` and invalid ones in ``rejected``, preserving the raw text in both."""

    def __init__(self, spark: SparkSession, path: str):
        month = times.month_key("ts")
        self.snapshots = VersionedTable(
            spark, f"{path}/snapshots", month, sort_by=["ts"]
        ).create(_SCHEMA)
        self.rejected = VersionedTable(spark, f"{path}/rejected", month).create(_SCHEMA)

    def append(self, fetched_df: DataFrame, load: Load | None = None) -> None:
        """Append rows with a ``ts`` and a valid ``json_doc``, including duplicates, and reject the rest.

        Each document is parsed once.
        """
        is_valid = F.col("is_json") & F.col("ts").isNotNull()
        with scratch_scope(fetched_df.sparkSession):
            parsed_df = with_document(fetched_df, "json_doc")
            validated_df = materialize(
                parsed_df.select("ts", "json_doc", is_valid.alias("ok")),
                "checked-snapshots",
            )
            self.rejected.append(validated_df.filter(~F.col("ok")).drop("ok"), load)
            self.snapshots.append(validated_df.filter("ok").drop("ok"), load)

    def append_missing(self, fetched_df: DataFrame) -> None:
        """Backfill the rows of ``fetched_df`` missing from the log (multiset difference), including late arrivals.

        Days are first compared by a checksum of their fetch timestamps, so documents are read only for days that
        differ. They are shuffled only if that day is partially logged. Months dropped by retention are not restored.
        """
        expired_until = self.snapshots.version().loads.get(_EXPIRED_UNTIL, 0)
        fetched_df = fetched_df.select("ts", "json_doc").filter(
            F.year("ts") * 12 + F.month("ts") > expired_until
        )
        logged_df = self.snapshots.read().unionByName(self.rejected.read())
        signed_df = fetched_df.withColumn("copies", F.lit(1)).unionByName(
            logged_df.withColumn("copies", F.lit(-1))
        )

        day = F.to_date("ts")
        checksum_diff = F.sum(F.xxhash64("ts").cast("decimal(20)") * F.col("copies"))
        daily_diff_df = signed_df.groupBy(day.alias("day")).agg(
            checksum_diff.alias("gap"), F.min("copies").alias("sign")
        )
        mismatched_days = daily_diff_df.filter("gap != 0").collect()
        if mismatched_days:
            partial_days_df = _filter_by_fetch_dates(
                signed_df, [row.day for row in mismatched_days if row.sign < 0]
            )
            missing_df = repeat_rows(
                partial_days_df.groupBy("ts", "json_doc").agg(
                    F.sum("copies").alias("copies")
                ),
                "copies",
            )
            self.append(
                _filter_by_fetch_dates(
                    fetched_df, [row.day for row in mismatched_days if row.sign > 0]
                ).unionByName(missing_df)
            )

    def between(self, start: datetime, end: datetime) -> DataFrame:
        """Return snapshots from ``start`` up to ``end``, pruning other month partitions before listing files."""
        start_month, end_month = (f"{times.as_utc(ts):%Y-%m}" for ts in (start, end))
        months = [
            month
            for month in self.snapshots.partitions()
            if start_month <= month <= end_month
        ]
        return self.snapshots.read(months).filter(times.in_time_range("ts", start, end))

    def monthly_report(self) -> DataFrame:
        """Return monthly counts of logged and rejected snapshots, and the time range of the logged ones."""
        is_logged = F.col("logged")
        logged_df = self.snapshots.read().select("ts", F.lit(True).alias("logged"))
        return (
            logged_df.union(self.rejected.read().select("ts", F.lit(False)))
            .groupBy(times.month_key("ts").alias("log_month"))
            .agg(
                F.count_if(is_logged).alias("snapshots"),
                F.count_if(~is_logged).alias("rejected"),
                F.min(F.when(is_logged, F.col("ts"))).alias("first_ts"),
                F.max(F.when(is_logged, F.col("ts"))).alias("last_ts"),
            )
        )

    def compact(self, grace_seconds: float = DEFAULT_GRACE_SECONDS) -> DataFrame:
        """Compact small files and return monthly statistics, with file counts before and after compaction."""
        files_before = self.snapshots.file_counts()
        self.snapshots.compact()
        self.snapshots.reclaim(grace_seconds)
        file_stats = [
            {
                "log_month": month,
                "files_before": files_before[month],
                "files_after": count,
            }
            for month, count in self.snapshots.file_counts().items()
        ]
        by_month = summarize_snapshots(self.snapshots.read()).groupBy(
            times.month_key("ts").alias("log_month")
        )
        monthly_stats_df = by_month.agg(
            F.count("*").alias("snapshots"),
            F.count_distinct(F.to_date("ts")).alias("log_days"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.sum(F.coalesce("entries", F.lit(0))).alias("entries"),
        )
        schema = "log_month STRING, files_before BIGINT, files_after BIGINT"
        return monthly_stats_df.join(
            create_small_dataframe(self.snapshots.spark, file_stats, schema),
            "log_month",
        )

    def apply_retention(self, months: int = 3) -> list[str]:
        """Retain the last ``months`` calendar months up to the latest snapshot, and return the dropped months.

        Whole partitions are dropped atomically; no retained file is read or rewritten. See ``VersionedTable``
        for how their storage is reclaimed.
        """
        if months < 1:
            raise ValueError("At least one month must be retained.")
        month_numbers = {
            month: _month_number(month) for month in self.snapshots.partitions()
        }
        expired_months = [
            month
            for month, number in month_numbers.items()
            if number <= max(month_numbers.values()) - months
        ]
        if expired_months:
            row_count_marker = Load(
                _EXPIRED_ROWS,
                self.expired_snapshots() + self.snapshots.read(expired_months).count(),
            )
            self.snapshots.drop_partitions(
                expired_months,
                Load(_EXPIRED_UNTIL, max(month_numbers.values()) - months),
                row_count_marker,
            )
        return expired_months

    def expired_snapshots(self) -> int:
        """Return the total number of snapshots dropped by retention."""
        return self.snapshots.version().loads.get(_EXPIRED_ROWS, 0)


def write_entries(snapshots: DataFrame, path: str) -> DataFrame:
    """Write the snapshots' station entries to a typed table, partitioned by month and sorted for station lookups."""
    table = VersionedTable(
        snapshots.sparkSession,
        path,
        times.month_key("ts"),
        sort_by=["station_id", "ts"],
    )
    table.replace(explode_station_entries(snapshots))
    return table.read()


def _filter_by_fetch_dates(rows: DataFrame, days: list[date]) -> DataFrame:
    """Return the rows fetched on the given days. The lower bound on ``ts`` enables predicate pushdown."""
    if not days:
        return rows.limit(0)
    return rows.filter(
        (F.col("ts") >= F.lit(min(days)).cast("timestamp")) & F.to_date("ts").isin(days)
    )


def _month_number(month: str) -> int:
    year, _, month_of_year = month.rpartition("-")
    return int(year) * 12 + int(month_of_year)
