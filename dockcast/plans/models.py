"""Queries for demand model training, evaluation and forecasting."""

from collections.abc import Sequence
from dataclasses import asdict
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.jobs.daily_run import run_daily
from dockcast.jobs.features import build_features_from_feed
from dockcast.jobs.modelling import forecast_day, train_model
from dockcast.ml import baselines, experiments
from dockcast.ml.forest import LIGHT_FOREST, ForestSettings
from dockcast.ml.registry import ModelStore
from dockcast.ml.sampling import TRAIN, random_split, time_split
from dockcast.ml.scaling import Scaling
from dockcast.ml.training import fit_on_random_split
from dockcast.operators.features import FORECAST_INPUTS, MODEL_INPUTS, STATION_HOUR
from dockcast.operators.runs import INITIAL_BASELINE
from dockcast.operators.weather import WEATHER_MEASURES, with_weather
from dockcast.plans.inputs import (
    RUN_TIME,
    TEST_FROM,
    feature_rows,
    station_hours,
    status_snapshots,
    materialize_feature_rows,
)
from dockcast.scratch import materialize, new_scratch_path
from dockcast.session import create_small_dataframe
from dockcast.sources.tables import load_table

BACKTEST_CUTOFFS = tuple(datetime(2025, 8, day, tzinfo=UTC) for day in (11, 18, 25))

SCALED_NAMES = {
    "hour": "z_hour",
    "avg_duration_min": "z_duration",
    "day_of_week": "z_day_of_week",
    "is_weekend": "z_is_weekend",
    "prev_hour_trips": "z_prev_hour",
    "prev_day_trips": "z_prev_day",
    "prev_week_trips": "z_prev_week",
}


def daily_retrain_run(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME,
    baseline_rmse: float = INITIAL_BASELINE,
) -> DataFrame:
    """Run the daily pipeline from archive ingestion to model publishing and return a one-row summary."""
    files = load_table(spark, data_dir, "trip_archives")
    snapshots = status_snapshots(spark, data_dir)
    run = run_daily(
        files, snapshots, run_time, baseline_rmse, new_scratch_path(spark, "daily-run")
    )
    schema = (
        "run_date DATE, archives BIGINT, trips BIGINT, feature_rows BIGINT, stations BIGINT, snapshots BIGINT, "
        "rmse DOUBLE, baseline_rmse DOUBLE, decision STRING, published BOOLEAN"
    )
    return create_small_dataframe(spark, [asdict(run)], schema)


def train_demand_model(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Write the features, train and save the model, and report holdout and cross-validation metrics."""
    output_dir = new_scratch_path(spark, "training")
    build_features_from_feed(
        load_table(spark, data_dir, "trip_feed"), f"{output_dir}/features"
    )
    metrics = train_model(
        spark, f"{output_dir}/features", f"{output_dir}/model", settings
    )
    schema = (
        "feature_rows BIGINT, stations BIGINT, inputs INT, train_rows BIGINT, test_rows BIGINT, "
        "rmse DOUBLE, mae DOUBLE, r2 DOUBLE, cv_rmse_mean DOUBLE, cv_rmse_std DOUBLE"
    )
    return create_small_dataframe(
        spark, [metrics | {"inputs": len(metrics["feature_importance"])}], schema
    )


def train_test_split(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Assign each station-hour to the train or test set using a deterministic 80/20 split."""
    return feature_rows(spark, data_dir).select(
        *STATION_HOUR, "trips", random_split(seed).alias("split")
    )


def standard_scale(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Fit and save a scaler on the training rows only, then standardize the features of all rows."""
    features = materialize_feature_rows(spark, data_dir).withColumn(
        "split", time_split(test_from)
    )
    scaler = Scaling.fit(features.filter(F.col("split") == TRAIN), MODEL_INPUTS)
    scaler.save(spark, new_scratch_path(spark, "scaling"))
    return features.select(
        *STATION_HOUR,
        "split",
        *(scaler.scaled(name).alias(z) for name, z in SCALED_NAMES.items()),
    )


def holdout_predictions(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Return random forest predictions on all training and holdout rows for error analysis."""
    features = materialize_feature_rows(spark, data_dir)
    predictions = fit_on_random_split(features, MODEL_INPUTS, settings).predict(
        features
    )
    return predictions.select(
        *STATION_HOUR, "trips", random_split(settings.seed).alias("split"), "prediction"
    )


def feature_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Fit a random forest and rank its features by importance."""
    scores = fit_on_random_split(
        materialize_feature_rows(spark, data_dir), MODEL_INPUTS, settings
    ).importances()
    ranked = [
        {"input_name": name, "importance": scores[name], "importance_rank": rank}
        for rank, name in enumerate(
            sorted(scores, key=lambda name: (-scores[name], name)), 1
        )
    ]
    return create_small_dataframe(
        spark, ranked, "input_name STRING, importance DOUBLE, importance_rank INT"
    )


def naive_baseline_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the three lag features as naive forecasts to give the promotion gate a measured baseline."""
    return baselines.lag_errors(feature_rows(spark, data_dir))


def station_baseline_errors(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_FROM
) -> DataFrame:
    """Compute seasonal baseline errors per station to show where demand is hard to predict."""
    return baselines.seasonal_baseline_errors(station_hours(spark, data_dir), test_from)


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = BACKTEST_CUTOFFS,
    settings: ForestSettings = LIGHT_FOREST,
) -> DataFrame:
    """Run a walk-forward backtest: retrain on data before each cutoff and predict the following week."""
    predictions = experiments.backtest(
        materialize_feature_rows(spark, data_dir), FORECAST_INPUTS, settings, cutoffs
    )
    return predictions.select("cutoff", *STATION_HOUR, "trips", "prediction")


def weather_model_lift(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime = TEST_FROM,
    settings: ForestSettings = LIGHT_FOREST,
) -> DataFrame:
    """Compare model errors with and without weather features on the same rows."""
    features = with_weather(
        feature_rows(spark, data_dir), load_table(spark, data_dir, "weather_data")
    )
    feature_sets = {
        "base": FORECAST_INPUTS,
        "weather": (*FORECAST_INPUTS, *WEATHER_MEASURES),
    }
    return experiments.compare_feature_sets(
        materialize(features, "feature-rows"), feature_sets, settings, test_from
    )


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    depths: Sequence[int] = (5, 10, 20),
    settings: ForestSettings = ForestSettings(trees=10),
) -> DataFrame:
    """Tune max depth with five-fold cross-validation, save the best model and return per-fold metrics."""
    model, folds = experiments.tune_depth(
        materialize_feature_rows(spark, data_dir), MODEL_INPUTS, settings, depths
    )
    best_result = (
        folds.filter("chosen")
        .select("max_depth", "cv_rmse_mean", "cv_rmse_std")
        .first()
    )
    ModelStore(spark, new_scratch_path(spark, "tuned-model")).save(
        model, best_result.asDict()
    )
    return folds


def next_day_forecast(
    spark: SparkSession,
    data_dir: str,
    origin: datetime = datetime(2025, 8, 28, tzinfo=UTC),
) -> DataFrame:
    """Write each station's 24-hour forecast from the origin and return it joined to actual trip counts."""
    hourly_demand = materialize(station_hours(spark, data_dir), "station-hours")
    forecasts = forecast_day(
        hourly_demand, origin, new_scratch_path(spark, "forecasts")
    )
    return forecasts.join(hourly_demand, list(STATION_HOUR), "left").select(
        *STATION_HOUR,
        "horizon",
        "forecast",
        F.coalesce("trips", F.lit(0)).alias("actual_trips"),
    )
