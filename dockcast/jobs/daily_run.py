"""Daily pipeline: land archives, log station status, build features, then train, validate and publish a model.

Writes ``landing/<run>``, ``status_log``, ``features``, ``models/<run>``, ``registry`` and ``runs`` under the
output directory. Each stage checks its own output to detect whether it has already run, so an interrupted run
is safe to retry. A finished run is never re-executed.
"""

import logging
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.errors import NoArchiveError, NoTripsError, TooFewRowsError
from dockcast.functions import times
from dockcast.jobs.features import build_features_from_files
from dockcast.jobs.landing import land_archives
from dockcast.jobs.modelling import promote, train_model
from dockcast.jobs.status_log import StatusLog
from dockcast.ml.forest import ForestSettings
from dockcast.ml.registry import ModelStore, Registry
from dockcast.operators.planning import broadcast_if_small
from dockcast.operators.runs import FAILED, REGISTER
from dockcast.session import create_small_dataframe
from dockcast.sources.trip_files import read_files
from dockcast.sources.versioned import Load, VersionedTable

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "run_id STRING, run_date DATE, archives BIGINT, trips BIGINT, feature_rows BIGINT, stations BIGINT, "
    "snapshots BIGINT, new_snapshots BIGINT, rmse DOUBLE, baseline_rmse DOUBLE, decision STRING, "
    "published BOOLEAN, failure STRING"
)

# Non-retryable errors caused by insufficient training data. Any other error is unexpected and can be retried.
_FAILURES = {
    error_cls.__name__: error_cls
    for error_cls in (NoArchiveError, NoTripsError, TooFewRowsError)
}


@dataclass(frozen=True, kw_only=True)
class DailyRun:
    """Metrics and outcome of a daily run. ``snapshots`` counts all logged snapshots up to the run time."""

    run_id: str
    run_date: date
    archives: int = 0
    trips: int = 0
    feature_rows: int = 0
    stations: int = 0
    snapshots: int
    new_snapshots: int
    rmse: float | None = None
    baseline_rmse: float
    decision: str = FAILED
    published: bool = False
    failure: str | None = None


def run_daily(
    files: DataFrame,
    snapshots: DataFrame,
    run_time: datetime,
    baseline_rmse: float,
    output_dir: str,
    settings: ForestSettings = ForestSettings(),
) -> DailyRun:
    """Execute and record the run for ``run_time``, publishing the model only if it beats the baseline by 5%.

    ``files`` is the archive table or the result of ``read_archive_folder``. With insufficient training data,
    the run is recorded as failed and raises ``NoArchiveError``, ``NoTripsError`` or ``TooFewRowsError``, leaving
    the serving model unchanged. Rerunning a recorded run is a no-op with the same result or error.
    """
    spark = files.sparkSession
    run_time = times.as_utc(run_time)
    run_id = f"daily-{run_time:%Y%m%dT%H%M}"
    runs = _get_runs_table(spark, output_dir)
    if existing_run := runs.read().filter(F.col("run_id") == run_id).first():
        run = DailyRun(**existing_run.asDict())
    else:
        log.info("%s: logging station status", run_id)
        run_fields = {
            "run_id": run_id,
            "run_date": run_time.date(),
            "baseline_rmse": float(baseline_rmse),
        }
        run_fields |= _log_status(
            StatusLog(spark, f"{output_dir}/status_log"),
            snapshots,
            run_time,
            runs.read(),
        )
        # A backdated run must not overwrite a later run's features with older ones.
        is_latest = runs.read().filter(F.col("run_id") > run_id).isEmpty()
        features_path = (
            f"{output_dir}/features"
            if is_latest
            else f"{output_dir}/backdated_features/{run_id}"
        )
        try:
            for stage_result in _run_stages(
                files,
                run_id,
                run_time,
                baseline_rmse,
                output_dir,
                features_path,
                settings,
            ):
                run_fields |= stage_result
        except tuple(_FAILURES.values()) as error:
            run_fields["failure"] = f"{type(error).__name__}: {error}"
        run = DailyRun(**run_fields)
        runs.append(create_small_dataframe(spark, [asdict(run)], RUN_SCHEMA))

    log.info(
        "%s: rmse %s against baseline %s: %s",
        run_id,
        run.rmse,
        run.baseline_rmse,
        run.decision,
    )
    if run.failure:
        error_name, _, message = run.failure.partition(": ")
        raise _FAILURES[error_name](message)
    return run


def read_run_history(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return all recorded runs. ``is_current`` flags the run that produced the serving model."""
    serving_model = Registry(spark, f"{output_dir}/registry").current()
    is_current = F.col("run_id").eqNullSafe(serving_model and serving_model.run_id)
    return (
        _get_runs_table(spark, output_dir).read().withColumn("is_current", is_current)
    )


def _get_runs_table(spark: SparkSession, output_dir: str) -> VersionedTable:
    return VersionedTable(spark, f"{output_dir}/runs").create(RUN_SCHEMA)


def _log_status(
    status_log: StatusLog,
    snapshots: DataFrame,
    run_time: datetime,
    previous_runs: DataFrame,
) -> dict:
    """Append missing snapshots up to ``run_time`` and return the snapshot counts.

    A snapshot is new if no recorded run has counted it, even if an interrupted attempt already wrote it.
    """
    is_due = F.col("ts") <= F.lit(run_time)
    status_log.append_missing(snapshots.filter(is_due))
    # Both counts only need the Parquet footers, unless the log already contains later snapshots.
    total_count = status_log.snapshots.read().count()
    future_count = status_log.snapshots.read().filter(~is_due).count()
    previous_count = previous_runs.agg(F.sum("new_snapshots")).first()[0] or 0
    return {
        "snapshots": total_count - future_count,
        "new_snapshots": total_count + status_log.expired_snapshots() - previous_count,
    }


def _run_stages(
    files: DataFrame,
    run_id: str,
    run_time: datetime,
    baseline_rmse: float,
    output_dir: str,
    features_path: str,
    settings: ForestSettings,
) -> Iterator[dict]:
    """Run the landing, feature, training and promotion stages, yielding run record fields as they complete."""
    spark = files.sparkSession
    landing_dir = f"{output_dir}/landing/{run_id}"
    model_path = f"{output_dir}/models/{run_id}"
    log.info("%s: landing archives and building features", run_id)
    landed_files = (
        land_archives(files, run_time, landing_dir)
        .select(F.col("path").alias("file_name"))
        .dropna()
    )
    landed_files = broadcast_if_small(landed_files)
    yield {"archives": landed_files.count()}

    archives = read_files(spark, [landing_dir]).join(
        landed_files, "file_name", "left_semi"
    )
    features = build_features_from_files(
        archives, features_path, require_trips=True, load=Load(run_id)
    )
    trip_count, row_count, station_count = features.agg(
        F.sum("trips"), F.count("*"), F.count_distinct("start_station_id")
    ).first()
    yield {"trips": trip_count, "feature_rows": row_count, "stations": station_count}

    model_store = ModelStore(spark, model_path)
    if not model_store.exists():
        log.info("%s: training on %d station-hours", run_id, row_count)
        train_model(spark, features_path, model_path, settings)
    registry = Registry(spark, f"{output_dir}/registry")
    promote(registry, model_store, run_id, run_time, baseline_rmse)
    promotion_result = (
        registry.runs.read()
        .filter(F.col("run_id") == run_id)
        .select("rmse", "baseline_rmse", "decision")
        .first()
    )
    yield promotion_result.asDict() | {
        "published": promotion_result.decision == REGISTER
    }
