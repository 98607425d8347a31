"""The command line, with one subcommand per job."""

import argparse
import json
import logging
import os
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from dockcast.errors import DockcastError, NoModelError
from dockcast.jobs import features as feature_jobs
from dockcast.jobs import modelling
from dockcast.jobs.daily_run import run_daily
from dockcast.jobs.extract import extract_tables
from dockcast.jobs.hourly_stats import HourlyStationStats
from dockcast.jobs.landing import land_archives
from dockcast.jobs.live_features import LiveFeatures
from dockcast.jobs.status_log import StatusLog
from dockcast.jobs.trip_table import TripTable
from dockcast.ml.forest import ForestSettings
from dockcast.ml.registry import ModelStore, Registry
from dockcast.ml.scoring import score_requests
from dockcast.operators.features import with_hour_ts
from dockcast.operators.requests import check_requests
from dockcast.plans.catalog import discover_queries
from dockcast.scratch import scratch_scope
from dockcast.session import build_session, create_small_dataframe
from dockcast.sources.database import Database
from dockcast.sources.status_files import read_status_files, stream_status_files
from dockcast.sources.tables import SCHEMAS, load_table, stream_table
from dockcast.sources.trip_files import read_archive_folder, read_files, stream_files
from dockcast.sources.versioned import Load, VersionedTable, read_table
from dockcast.streaming.archives import PublishedTrips
from dockcast.streaming.outcomes import RequestOutcomes
from dockcast.streaming.retraining import ForecastService
from dockcast.streaming.rides import LiveHourlyStats, load_trips, maintain_features
from dockcast.streaming.runner import await_all
from dockcast.streaming.scoring import RequestScorer
from dockcast.streaming.status import StationStates, log_snapshots

DAILY_RUN_AT = time(2)
PASSWORD_VARIABLE = "DOCKCAST_DB_PASSWORD"

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | dict | None]

_PARSER = argparse.ArgumentParser(
    prog="dockcast", description="Bike-share demand jobs on Spark."
)
_COMMANDS = _PARSER.add_subparsers(required=True, metavar="COMMAND")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. A failure that a job reports on purpose gives a one-line message and status 1."""
    arguments = _PARSER.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockcast").setLevel(logging.INFO)
    spark = build_session()
    try:
        with scratch_scope(spark):
            _print_result(arguments.handler(spark, arguments))
    except DockcastError as error:
        print(f"dockcast: {error}", file=sys.stderr)
        return 1
    return 0


def _print_result(result: DataFrame | dict | None) -> None:
    if isinstance(result, DataFrame):
        result.show(truncate=False)
    elif result is not None:
        print(json.dumps(result, indent=2, default=str))


def _register_command(**options: dict) -> Callable[[Handler], Handler]:
    """Register a function as the subcommand of its name, with its docstring as help."""

    def register(handler: Handler) -> Handler:
        name = handler.__name__.strip("_").replace("_", "-")
        parser = _COMMANDS.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option, settings in options.items():
            parser.add_argument(f"--{option.replace('_', '-')}", **settings)
        parser.set_defaults(handler=handler)
        return handler

    return register


def _required_option(text: str, **settings) -> dict:
    return {"help": text, "required": True, **settings}


def _optional_option(text: str, **settings) -> dict:
    return {"help": text, **settings}


def _flag_option(text: str) -> dict:
    return {"help": text, "action": "store_true"}


def _run_time(text: str) -> datetime:
    try:
        return datetime.combine(date.fromisoformat(text), DAILY_RUN_AT)
    except ValueError:
        return datetime.fromisoformat(text)


_DATA_OPTION = _required_option("folder that holds the input tables as <name>.parquet")
_ARCHIVES_OPTION = _optional_option(
    "folder of published archive files, instead of the trip_archives table"
)
_OUT_OPTION = _required_option("output folder")
_RUN_DATE_OPTION = _required_option(
    "a date, meaning 02:00 UTC, or an ISO time", type=_run_time
)
_BASELINE_OPTION = _required_option(
    "the RMSE that a model must beat by 5%%", type=float
)
_REGISTRY_OPTION = _required_option("folder of the model registry")
_FEATURES_OPTION = _required_option("stored feature table")
_WEATHER_OPTION = _optional_option("table of weather readings")
_LOAD_NAME_OPTION = _required_option(
    "name of this delivery; one that was loaded before is ignored"
)
_FOREST_OPTIONS = {
    name: _optional_option(
        "default: %(default)s", type=int, default=getattr(ForestSettings, name)
    )
    for name in (
        "trees",
        "max_depth",
        "min_leaf_rows",
        "min_split_rows",
        "seed",
        "batch_trees",
    )
}


def _build_forest_settings(arguments: Arguments) -> ForestSettings:
    return ForestSettings(
        **{name: getattr(arguments, name) for name in _FOREST_OPTIONS}
    )


def _history(spark: SparkSession, arguments: Arguments) -> DataFrame:
    return with_hour_ts(read_table(spark, arguments.features))


def _weather(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    return read_table(spark, arguments.weather) if arguments.weather else None


def _read_archives(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.archives:
        return read_archive_folder(spark, arguments.archives)
    if not arguments.data:
        raise DockcastError("Give either --archives or --data.")
    return load_table(spark, arguments.data, "trip_archives")


def _read_snapshots(spark: SparkSession, arguments: Arguments) -> DataFrame:
    if arguments.status_files:
        return read_status_files(spark, arguments.status_files)
    if not arguments.data:
        return create_small_dataframe(spark, [], SCHEMAS["status_snapshots"])
    return load_table(spark, arguments.data, "status_snapshots")


@_register_command(
    data=_optional_option(_DATA_OPTION["help"]),
    archives=_ARCHIVES_OPTION,
    status_files=_optional_option(
        "folder of fetched status documents, instead of the status_snapshots table"
    ),
    run_date=_RUN_DATE_OPTION,
    baseline=_BASELINE_OPTION,
    out=_OUT_OPTION,
    **_FOREST_OPTIONS,
)
def _daily_run(spark: SparkSession, arguments: Arguments) -> dict:
    """Land archives, log station status, build features, train, gate and publish."""
    files = _read_archives(spark, arguments)
    snapshots = _read_snapshots(spark, arguments)
    run = run_daily(
        files,
        snapshots,
        arguments.run_date,
        arguments.baseline,
        arguments.out,
        _build_forest_settings(arguments),
    )
    return asdict(run)


@_register_command(
    data=_optional_option(_DATA_OPTION["help"]),
    archives=_ARCHIVES_OPTION,
    run_date=_RUN_DATE_OPTION,
    out=_OUT_OPTION,
)
def _land(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy each publisher's newest monthly archive to a landing folder."""
    return land_archives(
        _read_archives(spark, arguments), arguments.run_date, arguments.out
    )


@_register_command(
    files=_optional_option("trip files, folders or patterns", nargs="+"),
    feed=_optional_option("table of delivered rides, instead of files"),
    out=_OUT_OPTION,
    weather=_WEATHER_OPTION,
    lags=_optional_option(
        "what lags count (default: observed rows)",
        choices=["rows", "clock"],
        default="rows",
    ),
    all_members=_flag_option("read every CSV in a ZIP, not just the main one"),
)
def _features(spark: SparkSession, arguments: Arguments) -> dict:
    """Build the station-hour feature table, replacing the last one."""
    if bool(arguments.files) == bool(arguments.feed):
        raise DockcastError("Give either --files or --feed.")
    common = arguments.out, _weather(spark, arguments), arguments.lags
    if arguments.files:
        files = read_files(spark, arguments.files)
        table = feature_jobs.build_features_from_files(
            files, *common, arguments.all_members, require_trips=True
        )
    else:
        table = feature_jobs.build_features_from_feed(
            read_table(spark, arguments.feed), *common
        )
    return {"feature_rows": table.count()}


@_register_command(trips=_required_option("stored trip table"), out=_OUT_OPTION)
def _daily_features(spark: SparkSession, arguments: Arguments) -> dict:
    """Build rides per station and day with their lags."""
    table = feature_jobs.build_daily_features_from_trips(
        read_table(spark, arguments.trips), arguments.out
    )
    return {"feature_rows": table.count()}


@_register_command(
    data=_DATA_OPTION,
    out=_OUT_OPTION,
    months=_optional_option("only these months, as YYYYMM", nargs="+"),
    rebuild=_flag_option("also build months that the table already has"),
)
def _backfill(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Build the features of every monthly archive, partitioned by month."""
    files = load_table(spark, arguments.data, "trip_archives")
    table = feature_jobs.backfill_months(
        files, arguments.out, arguments.months, arguments.rebuild
    )
    return table.groupBy("archive_month").count()


@_register_command(
    features=_FEATURES_OPTION,
    model=_required_option("model path"),
    inputs=_optional_option(
        "input columns (default: all but trips, ds and the station)", nargs="+"
    ),
    test_from=_optional_option(
        "hold out the days from this date on, instead of a random fifth",
        type=date.fromisoformat,
    ),
    **_FOREST_OPTIONS,
)
def _train(spark: SparkSession, arguments: Arguments) -> dict:
    """Train, cross-validate, evaluate and save the demand model."""
    return modelling.train_model(
        spark,
        arguments.features,
        arguments.model,
        _build_forest_settings(arguments),
        arguments.inputs,
        arguments.test_from,
    )


@_register_command(
    model=_required_option("model path"),
    registry=_REGISTRY_OPTION,
    run_id=_required_option("name of the run"),
    run_date=_RUN_DATE_OPTION,
    baseline=_BASELINE_OPTION,
)
def _promote(spark: SparkSession, arguments: Arguments) -> dict:
    """Record a trained model as a run, and publish it if it passes the gate."""
    registry = Registry(spark, arguments.registry)
    models = ModelStore(spark, arguments.model)
    serving = modelling.promote(
        registry, models, arguments.run_id, arguments.run_date, arguments.baseline
    )
    return {"in_service": serving and asdict(serving)}


@_register_command(registry=_REGISTRY_OPTION)
def _model_status(spark: SparkSession, arguments: Arguments) -> dict:
    """Show which model is in service; fails if there is none."""
    serving = Registry(spark, arguments.registry).current()
    if serving is None:
        raise NoModelError(f"No model has been published at {arguments.registry}.")
    return asdict(serving)


@_register_command(
    requests=_required_option("table of requests"),
    features=_FEATURES_OPTION,
    registry=_REGISTRY_OPTION,
    out=_OUT_OPTION,
    weather=_WEATHER_OPTION,
)
def _score(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Answer a table of requests with the published model."""
    requests = read_table(spark, arguments.requests)
    history = _history(spark, arguments)
    registry = Registry(spark, arguments.registry)
    return modelling.score_batch(
        requests, history, registry, arguments.out, _weather(spark, arguments)
    )


@_register_command(
    station=_required_option("station id", type=int),
    time=_required_option("ISO time"),
    features=_FEATURES_OPTION,
    registry=_REGISTRY_OPTION,
    weather=_WEATHER_OPTION,
)
def _predict(spark: SparkSession, arguments: Arguments) -> dict:
    """Answer one request with the published model."""
    request = {"station_id": arguments.station, "requested_time": arguments.time}
    checked = check_requests(
        create_small_dataframe(spark, [request], SCHEMAS["predict_requests"])
    )
    model = Registry(spark, arguments.registry).load_model()
    history = _history(spark, arguments)
    answer = score_requests(checked, history, model, _weather(spark, arguments)).first()
    if answer.status != "ok":
        raise DockcastError(f"{arguments.time!r} is not an ISO time.")
    return {"predicted_trips": answer.predicted_trips}


@_register_command(
    features=_FEATURES_OPTION,
    origin=_required_option("first hour, as an ISO time", type=datetime.fromisoformat),
    out=_OUT_OPTION,
)
def _forecast(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Forecast every station's next 24 hours."""
    return modelling.forecast_day(
        _history(spark, arguments), arguments.origin, arguments.out
    )


@_register_command(
    feed=_required_option("table of delivered rides"),
    table=_required_option("folder of the trip table"),
    name=_LOAD_NAME_OPTION,
    start_from=_optional_option("existing trips to copy into a new table first"),
    mode=_optional_option(
        "quarantine violations (default), fail on any, or let corrections replace rides",
        choices=["quarantine", "strict", "upsert"],
    ),
)
def _load_trips(spark: SparkSession, arguments: Arguments) -> dict:
    """Load delivered rides into the constrained trip table."""
    table = TripTable(spark, arguments.table)
    feed = read_table(spark, arguments.feed)
    if arguments.start_from:
        table.seed(read_table(spark, arguments.start_from))
    if arguments.mode == "upsert":
        table.upsert(feed, Load(arguments.name))
    else:
        table.load(feed, Load(arguments.name), strict=arguments.mode == "strict")
    return {
        "trips": table.trips.read().count(),
        "quarantined": table.quarantine.read().count(),
    }


@_register_command(
    trips=_required_option("stored trip table"),
    out=_OUT_OPTION,
    added=_optional_option("rebuild only the days of these trips"),
)
def _hourly_stats(spark: SparkSession, arguments: Arguments) -> dict:
    """Refresh the stored hourly station statistics."""
    stats = HourlyStationStats(spark, arguments.out)
    trips = read_table(spark, arguments.trips)
    if arguments.added:
        stats.refresh_days(trips, read_table(spark, arguments.added))
    else:
        stats.refresh(trips)
    return {"station_hours": stats.table.read().count()}


@_register_command(
    files=_required_option("folder of fetched documents, one per file"),
    log=_required_option("folder of the status log"),
    name=_LOAD_NAME_OPTION,
    keep_months=_optional_option(
        "then drop all but this many calendar months", type=int
    ),
)
def _log_status(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Append fetched station-status documents to the monthly log."""
    status_log = StatusLog(spark, arguments.log)
    status_log.append(read_status_files(spark, arguments.files), Load(arguments.name))
    if arguments.keep_months:
        status_log.apply_retention(arguments.keep_months)
    return status_log.monthly_report()


@_register_command(log=_required_option("folder of the status log"))
def _compact_log(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Merge the small files of the status log. The command folders then lists those that may be reclaimed."""
    return StatusLog(spark, arguments.log).compact()


@_register_command(
    url=_required_option("JDBC address"),
    user=_optional_option(
        f"database user; the password is read from ${PASSWORD_VARIABLE}"
    ),
    connections=_optional_option(
        "parallel connections (default: %(default)s)",
        type=int,
        default=Database.connections,
    ),
    weather_from=_required_option("first day of weather", type=date.fromisoformat),
    weather_to=_required_option("last day of weather", type=date.fromisoformat),
    out=_OUT_OPTION,
)
def _extract(spark: SparkSession, arguments: Arguments) -> DataFrame:
    """Copy trips, status log and weather out of the operational database."""
    login = {"user": arguments.user, "password": os.environ.get(PASSWORD_VARIABLE)}
    database = Database(
        arguments.url,
        {key: value for key, value in login.items() if value},
        arguments.connections,
    )
    return extract_tables(
        spark, database, arguments.weather_from, arguments.weather_to, arguments.out
    )


_STREAMS = (
    "status-log",
    "station-states",
    "trip-table",
    "hourly-stats",
    "features",
    "published-trips",
    "outcomes",
    "scoring",
    "service",
)


@_register_command(
    job=_required_option("what to keep up to date", choices=_STREAMS),
    data=_DATA_OPTION,
    out=_OUT_OPTION,
    loose_files=_flag_option(
        "--data holds status documents or trip files themselves, not tables"
    ),
    every=_optional_option(
        'keep running with this pause, such as "1 minute", instead of catching up and stopping'
    ),
    registry=_optional_option("for scoring: folder of the model registry"),
    features=_optional_option("for scoring: stored feature table"),
    weather=_optional_option("for scoring: table of weather readings"),
)
def _stream(spark: SparkSession, arguments: Arguments) -> None:
    """Run a streaming job. Started again with the same output folder, it carries on where it stopped."""
    out = arguments.out
    where = (f"{arguments.out}/_checkpoint", arguments.every)
    loose = (
        {"status_snapshots": stream_status_files, "trip_archives": stream_files}
        if arguments.loose_files
        else {}
    )

    def arriving(name: str) -> DataFrame:
        return (
            loose[name](spark, arguments.data)
            if name in loose
            else stream_table(spark, arguments.data, name)
        )

    match arguments.job:
        case "status-log":
            await_all(
                log_snapshots(
                    arriving("status_snapshots"), StatusLog(spark, out), *where
                )
            )
        case "station-states":
            await_all(
                StationStates(spark, out).follow(arriving("status_snapshots"), *where)
            )
        case "trip-table":
            await_all(load_trips(arriving("trip_feed"), TripTable(spark, out), *where))
        case "hourly-stats":
            await_all(LiveHourlyStats(spark, out).follow(arriving("trip_feed"), *where))
        case "features":
            await_all(
                maintain_features(
                    arriving("trip_feed"), LiveFeatures(spark, out), *where
                )
            )
        case "published-trips":
            await_all(
                PublishedTrips(spark, out).follow(arriving("trip_archives"), *where)
            )
        case "outcomes":
            await_all(
                RequestOutcomes(spark, out).follow(
                    arriving("predict_requests"), arriving("trip_feed"), *where
                )
            )
        case "scoring":
            if not (arguments.registry and arguments.features):
                raise DockcastError("Scoring needs --registry and --features.")
            registry = Registry(spark, arguments.registry)
            history = partial(_history, spark, arguments)
            weather = partial(_weather, spark, arguments)
            scorer = RequestScorer(spark, registry, history, out, weather)
            await_all(scorer.follow(arriving("predict_requests"), *where))
        case "service":
            service = ForecastService(spark, out)
            await_all(
                *service.start(
                    arriving("trip_archives"),
                    arriving("predict_requests"),
                    arguments.every,
                )
            )


@_register_command(table=_required_option("folder of a stored table"))
def _folders(spark: SparkSession, arguments: Arguments) -> dict:
    """List the Parquet folders that hold a stored table now, and those that may be reclaimed."""
    table = VersionedTable(spark, arguments.table)
    return {"current": table.folders(), "unused": table.unused_folders()}


@_register_command(
    name=_required_option(
        "one of: %(choices)s", choices=list(discover_queries()), metavar="NAME"
    ),
    data=_DATA_OPTION,
    out=_optional_option(
        "new folder to write the result to as plain Parquet, instead of showing its first rows"
    ),
)
def _query(spark: SparkSession, arguments: Arguments) -> DataFrame | None:
    """Run a named query."""
    result = discover_queries()[arguments.name](spark, arguments.data)
    return result.write.parquet(arguments.out) if arguments.out else result
