"""City-wide weather readings, aggregated to one row per hour before any join."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times

WEATHER_MEASURES = ("temperature_f", "precipitation_probability", "wind_speed_mph")

COOL_BELOW_F = 65
HOT_FROM_F = 80
WET_FROM_PROBABILITY = 0.5


def aggregate_hourly_weather(
    readings: DataFrame, agg_fn: Callable[[Column], Column] = F.avg
) -> DataFrame:
    """Count the readings per hour and aggregate each measure with ``agg_fn``, ignoring null and NaN values."""
    hour = times.start_of_hour(F.col("observed_at").cast("timestamp"))
    measures = [
        agg_fn(F.when(~F.isnan(name), F.col(name))).alias(name)
        for name in WEATHER_MEASURES
    ]
    valid_readings = readings.filter(F.col("observed_at").isNotNull())
    return valid_readings.groupBy(hour.alias("hour_ts")).agg(
        F.count("*").alias("readings"), *measures
    )


def filter_to_date_range(
    readings: DataFrame, df: DataFrame, time_col: str
) -> DataFrame:
    """Filter readings to the date range of ``df``, using literal bounds to allow predicate pushdown."""
    start_date, end_date = df.agg(
        F.min(F.to_date(time_col)), F.max(F.to_date(time_col)) + 1
    ).first()
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (start_date, end_date))
    return readings.filter(
        (F.col("observed_at") >= start) & (F.col("observed_at") < end)
    )


def with_weather(df: DataFrame, readings: DataFrame) -> DataFrame:
    """Left join the hourly mean weather on ``hour_ts``, preserving the row count."""
    return df.join(
        aggregate_hourly_weather(readings).drop("readings"), "hour_ts", "left"
    )


def compute_weather_coverage(readings: DataFrame, trips: DataFrame) -> DataFrame:
    """Return mean weather for every hour in the date range of ``trips``, including hours without readings."""
    days = trips.select(times.epoch_period_index("started_at", times.DAY).alias("day"))
    grid = _build_hour_grid(
        days.agg(
            (F.min("day") * 24).alias("first"), (F.max("day") * 24 + 23).alias("last")
        )
    )
    return grid.join(aggregate_hourly_weather(readings), "hour_ts", "left").select(
        times.day_key("hour_ts").alias("ds"),
        times.hour_of_day("hour_ts").alias("hour"),
        F.coalesce("readings", F.lit(0)).alias("readings"),
        *WEATHER_MEASURES,
    )


def demand_by_weather(trips: DataFrame, readings: DataFrame) -> DataFrame:
    """Compare rides in each temperature and rain band with the baseline for the same hour of day and day type."""
    epoch_hour = times.epoch_period_index("started_at", times.HOUR)
    grid = _build_hour_grid(
        trips.agg(F.min(epoch_hour).alias("first"), F.max(epoch_hour).alias("last"))
    )
    counts = trips.groupBy(times.start_of_hour("started_at").alias("hour_ts")).agg(
        F.count("*").alias("rides")
    )
    baseline_window = Window.partitionBy(F.hour("hour_ts"), times.is_weekend("hour_ts"))
    hourly_demand = (
        grid.join(counts, "hour_ts", "left")
        .fillna(0, ["rides"])
        .withColumn("usual_rides", F.avg("rides").over(baseline_window))
        .join(aggregate_hourly_weather(readings, F.max), "hour_ts", "left")
    )

    temperature = F.col("temperature_f")
    rain = F.col("precipitation_probability")
    temperature_band = (
        F.when(temperature.isNull(), "unknown")
        .when(temperature < COOL_BELOW_F, "cool")
        .when(temperature >= HOT_FROM_F, "hot")
        .otherwise("mild")
    )
    rain_band = (
        F.when(rain.isNull(), "unknown")
        .when(rain >= WET_FROM_PROBABILITY, "wet")
        .otherwise("dry")
    )
    return (
        hourly_demand.groupBy(
            temperature_band.alias("temperature_band"), rain_band.alias("rain_band")
        )
        .agg(
            F.count("*").alias("hour_count"),
            F.sum("rides").alias("rides"),
            F.sum("usual_rides").alias("usual_rides"),
        )
        .withColumn("demand_ratio", F.try_divide("rides", "usual_rides"))
    )


def _build_hour_grid(bounds: DataFrame) -> DataFrame:
    """Generate one ``hour_ts`` row per epoch hour from ``first`` to ``last``, inclusive."""
    epoch_hours = bounds.select(F.explode(F.sequence("first", "last")).alias("hour_no"))
    return epoch_hours.select(
        F.timestamp_micros(F.col("hour_no") * times.HOUR).alias("hour_ts")
    )
