"""Input table schemas and their batch and streaming readers."""

from pyspark.sql import DataFrame, SparkSession

from dockcast.session import configure

_TRIP_SCHEMA = (
    "ride_id BIGINT, started_at TIMESTAMP, ended_at TIMESTAMP, "
    "start_station_id BIGINT, end_station_id BIGINT, member_type STRING"
)

SCHEMAS = {
    "trips_raw": _TRIP_SCHEMA,
    "trip_feed": f"{_TRIP_SCHEMA}, received_at TIMESTAMP",
    "trip_archives": "file_name STRING, publisher STRING, published_at TIMESTAMP, file_bytes BINARY",
    "status_snapshots": "ts TIMESTAMP, json_doc STRING",
    "weather_data": (
        "observed_at TIMESTAMP_NTZ, temperature_f DOUBLE, "
        "precipitation_probability DOUBLE, wind_speed_mph DOUBLE"
    ),
    "predict_requests": "request_id BIGINT, received_at TIMESTAMP, station_id BIGINT, requested_time STRING",
    "training_runs": (
        "run_id STRING, started_at TIMESTAMP, finished_at TIMESTAMP, "
        "baseline_rmse DOUBLE, metrics_json STRING"
    ),
}


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be one file or a folder."""
    return (
        configure(spark)
        .read.schema(SCHEMAS[name])
        .parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a file stream, processing the oldest files first."""
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source only accepts a single file as a glob pattern, hence the braces.
    return reader.parquet(f"{data_dir}/{{{name}}}.parquet")
