"""Queries over the forecast request log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.jobs.modelling import refit_and_publish, score_batch
from dockcast.ml.forest import ForestSettings
from dockcast.ml.registry import Registry
from dockcast.ml.stock import StockModel
from dockcast.operators import requests, runs
from dockcast.operators.cleaning import clean_rides
from dockcast.operators.features import FORECAST_INPUTS
from dockcast.operators.planning import lookup
from dockcast.operators.status import extract_bike_readings
from dockcast.plans.inputs import (
    RUN_TIME,
    TEST_FROM,
    feature_rows,
    status_snapshots,
    materialize_feature_rows,
)
from dockcast.scratch import materialize, new_scratch_path
from dockcast.sources.tables import load_table
from dockcast.sources.versioned import overwrite_table


def request_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each request and parse its requested time as wall-clock time, ignoring any UTC offset."""
    return requests.check_requests(
        _load_requests(spark, data_dir).drop("received_at")
    ).select(
        "request_id",
        "station_id",
        "status",
        "wall_time",
        times.hour_of_day("wall_time").alias("hour"),
        times.day_of_week("wall_time").alias("day_of_week"),
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build calendar and lag features for each valid request's station-hour, consistent with training."""
    valid_requests = requests.valid_requests(
        _load_requests(spark, data_dir).drop("received_at")
    )
    features = requests.asked_hour_features(
        valid_requests, feature_rows(spark, data_dir)
    )
    return lookup(valid_requests, features, requests.ASKED_HOUR).select(
        "request_id",
        "station_id",
        F.col("hour_ts").cast("timestamp_ntz"),
        *FORECAST_INPUTS,
        "observed",
    )


def batch_score(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit and publish a model on the full demand history, then score all requests with the published model."""
    history = materialize_feature_rows(spark, data_dir)
    output_dir = new_scratch_path(spark, "scoring")
    registry = Registry(spark, f"{output_dir}/registry")
    refit_and_publish(history, registry, f"{output_dir}/model", RUN_TIME, settings)
    return score_batch(
        _load_requests(spark, data_dir), history, registry, f"{output_dir}/predictions"
    )


def bike_availability_forecast(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit on readings before test_from and return predicted and observed bike availability for each request."""
    output_dir = new_scratch_path(spark, "bike-forecast")
    readings = materialize(
        extract_bike_readings(status_snapshots(spark, data_dir)), "readings"
    )
    StockModel.fit(readings.filter(F.col("ts") < F.lit(test_from))).save(
        f"{output_dir}/model"
    )

    validated = materialize(
        requests.check_requests(_load_requests(spark, data_dir).drop("received_at")),
        "requests",
    )
    requested_hours = (
        validated.filter(F.col("status") == "ok")
        .select(*requests.ASKED_HOUR)
        .distinct()
    )
    by_station_hour = readings.groupBy(
        F.col("station_id").alias("station"), times.start_of_hour("ts").alias("hour_ts")
    )
    predictions = (
        StockModel.load(spark, f"{output_dir}/model")
        .predict(requested_hours)
        .withColumn("station", F.col("station_id").cast("string"))
        .join(
            by_station_hour.agg(F.avg("bikes").alias("observed_bikes")),
            ["station", "hour_ts"],
            "left",
        )
    )
    scored_requests = lookup(validated, predictions, requests.ASKED_HOUR).select(
        "request_id",
        "station_id",
        F.when(F.col("status") == "ok", "ok").otherwise("bad_request").alias("status"),
        F.col("hour_ts").cast("timestamp_ntz"),
        F.bround("prediction").cast("int").alias("bikes_available"),
        "observed_bikes",
    )
    return overwrite_table(scored_requests, f"{output_dir}/predictions")


def request_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serving model and its age at the time each request was received."""
    request_times = (
        _load_requests(spark, data_dir).select("request_id", "received_at").distinct()
    )
    requests_with_model = runs.with_serving_model(
        request_times, runs.gate(load_table(spark, data_dir, "training_runs"))
    )
    return requests_with_model.select(
        "request_id",
        "received_at",
        F.when(F.col("serving").isNull(), "no_model")
        .otherwise("served")
        .alias("status"),
        F.col("serving.run_id").alias("serving_run_id"),
        F.col("serving.rmse").alias("serving_rmse"),
        (times.elapsed_micros("serving.finished_at", "received_at") / times.HOUR).alias(
            "model_age_hours"
        ),
    )


def request_recent_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare actual recent departures at each request's station with those delivered by request time."""
    return requests.recent_activity(
        _load_requests(spark, data_dir),
        clean_rides(load_table(spark, data_dir, "trip_feed")),
    )


def _load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "predict_requests")
