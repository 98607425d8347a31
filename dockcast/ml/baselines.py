"""Aggregate-based forecasts: baselines for the random forest, and a day-ahead forecast without lag features."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.ml import metrics
from dockcast.ml.sampling import TRAIN, time_split
from dockcast.operators.feature_stats import aggregate_by_label
from dockcast.operators.features import LAGS, STATION_HOUR


def lag_errors(features: DataFrame) -> DataFrame:
    """Evaluate each lag feature as a naive forecast, on the rows where it is not null."""
    metrics_by_lag = {
        lag: [
            F.count(lag).alias("scored_rows"),
            metrics.rmse(lag),
            metrics.mae(lag),
            metrics.r2(lag),
        ]
        for lag in LAGS
    }
    return aggregate_by_label(features, "predictor", metrics_by_lag)


def seasonal_baseline_errors(hourly_trips: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute per-station error metrics for a seasonal mean baseline on the test period after ``cutoff``.

    The forecast is the station's training mean for the same hour and day type. If that is missing, it falls back
    to the station's overall mean, then to the global mean.
    """
    is_train = time_split(cutoff) == TRAIN
    train_mean = F.avg(F.when(is_train, F.col("trips")))
    station_window = Window.partitionBy("start_station_id")
    seasonal_window = Window.partitionBy(
        "start_station_id", F.hour("hour_ts"), times.is_weekend("hour_ts")
    )
    return (
        hourly_trips.withColumn("station_mean", train_mean.over(station_window))
        .withColumn("usual", train_mean.over(seasonal_window))
        .filter(~is_train)
        .withColumn(
            "forecast",
            F.coalesce("usual", "station_mean", hourly_trips.agg(train_mean).scalar()),
        )
        .groupBy("start_station_id")
        .agg(
            F.count("*").alias("test_rows"),
            F.count_if(F.col("usual").isNull()).alias("fallback_rows"),
            F.sum("trips").alias("actual_trips"),
            F.sum("forecast").alias("forecast_trips"),
            metrics.rmse("forecast"),
            metrics.mae("forecast"),
        )
    )


def forecast_day_ahead(
    hourly_trips: DataFrame,
    origin: datetime,
    half_life_days: float = 21,
    prior_trips: float = 25,
) -> DataFrame:
    """Forecast the 24 hours from ``origin``, which must be on the hour, for every station with an earlier trip.

    The forecast is the station's mean daily trips for the day type (weekday or weekend), multiplied by the share
    for that hour of day. Hours without trips count as 0, and weights decay exponentially with a half-life of
    ``half_life_days``. Hourly shares are shrunk towards the system-wide profile with a pseudo-count of
    ``prior_trips``, which stabilizes low-volume stations and has little effect on busy ones.
    """
    origin = times.as_utc(origin)

    def decay_weight(date_col: str) -> Column:
        return F.pow(0.5, F.datediff(F.lit(origin.date()), date_col) / half_life_days)

    seasonal_keys = {"weekend": times.is_weekend("hour_ts"), "hour": F.hour("hour_ts")}
    station_profiles = (
        hourly_trips.filter(time_split(origin) == TRAIN)
        .withColumns(seasonal_keys)
        .groupBy("start_station_id", *seasonal_keys)
        .agg(
            F.sum(F.col("trips") * decay_weight("hour_ts")).alias("own"),
            F.min("hour_ts").alias("opened"),
        )
    )
    system_profile = (
        station_profiles.groupBy(*seasonal_keys)
        .agg(F.sum("own").alias("all"))
        .select(
            *seasonal_keys,
            F.try_divide("all", F.sum("all").over(Window.partitionBy("weekend"))).alias(
                "system_share"
            )
        )
    )

    last_day = F.lit((origin - timedelta(hours=1)).date())
    stations = station_profiles.groupBy("start_station_id").agg(
        F.to_date(F.min("opened")).alias("opened"),
        F.array(
            *(
                F.sum(F.when(F.col("weekend") == day_type, F.col("own")))
                for day_type in (0, 1)
            )
        ).alias("by_type"),
    )
    exposure = (
        stations.select("opened")
        .distinct()
        .withColumn("day", F.explode(F.sequence("opened", last_day)))
        .groupBy("opened", times.is_weekend("day").alias("weekend"))
        .agg(F.sum(decay_weight("day")).alias("days"))
    )

    day_type_trips = F.col("by_type")[F.col("weekend").cast("int")]
    smoothed_share = (F.col("own") + prior_trips * F.col("system_share")) / (
        day_type_trips + prior_trips
    )
    return (
        stations.withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(24))))
        .withColumn(
            "hour_ts", F.timestamp_add("HOUR", F.col("horizon") - 1, F.lit(origin))
        )
        .withColumns(seasonal_keys)
        .join(
            station_profiles.drop("opened"),
            ["start_station_id", *seasonal_keys],
            "left",
        )
        .join(system_profile, list(seasonal_keys), "left")
        .join(exposure, ["opened", "weekend"], "left")
        .fillna(0, ["own", "system_share"])
        .select(
            *STATION_HOUR,
            "horizon",
            F.coalesce(
                F.try_divide(day_type_trips, "days") * smoothed_share, F.lit(0.0)
            ).alias("forecast")
        )
    )
