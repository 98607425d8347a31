"""Build the station-hour feature table from clean trips.

Trips are counted per station and hour first, with map-side aggregation. Every window here runs over those
counts, so even the busiest station's window partition has at most one row per calendar hour.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.weather import (
    WEATHER_MEASURES,
    filter_to_date_range,
    with_weather,
)
from dockcast.scratch import materialize

STATION_HOUR = ("start_station_id", "hour_ts")

# Offset of each lag feature, in rows or clock hours depending on the lag mode.
LAGS = {"prev_hour_trips": 1, "prev_day_trips": 24, "prev_week_trips": 168}

# Schema of the stored feature table, in column order.
FEATURE_TYPES = {
    "start_station_id": "string",
    "ds": "string",
    "hour": "smallint",
    "trips": "int",
    "avg_duration_min": "float",
    "day_of_week": "tinyint",
    "is_weekend": "tinyint",
    **dict.fromkeys(LAGS, "float"),
    **dict.fromkeys(WEATHER_MEASURES, "float"),
}

MODEL_INPUTS = ("hour", "avg_duration_min", "day_of_week", "is_weekend", *LAGS)
# An hour's mean duration is known only after the hour ends, so forecasts exclude it to avoid data leakage.
FORECAST_INPUTS = tuple(name for name in MODEL_INPUTS if name != "avg_duration_min")

LagMode = Literal["rows", "clock"]


def build_features(
    trips: DataFrame,
    weather: DataFrame | None = None,
    lag_mode: LagMode = "rows",
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the feature table from clean trips, with one row per station and hour in which a trip started.

    ``weather`` adds the three hourly weather measures. ``by`` lists extra grouping columns; each group is a
    separate time series.
    """
    features = with_features(aggregate_hourly_demand(trips, by), lag_mode, by)
    if weather is not None:
        features = materialize(features, "feature-rows")
        features = with_weather(
            features, filter_to_date_range(weather, features, "hour_ts")
        )
    return as_feature_table(features, by)


def aggregate_hourly_demand(
    trips: DataFrame, by: Sequence[str] = (), extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute the ``trips`` count, total ``ride_micros`` and any ``extra_aggs`` per station and start hour.

    Whole microseconds sum exactly, so means do not depend on the order or batching of the input.
    """
    hour = times.start_of_hour(F.col("started_at").cast("timestamp"))
    return trips.groupBy(*by, "start_station_id", hour.alias("hour_ts")).agg(
        F.count("*").alias("trips"),
        F.sum(F.rint(F.col("ride_minutes") * times.MINUTE)).alias("ride_micros"),
        *extra_aggs,
    )


def with_features(
    hourly_demand: DataFrame, lag_mode: LagMode = "rows", by: Sequence[str] = ()
) -> DataFrame:
    """Add mean duration, calendar and lag columns to hourly demand, at full precision."""
    lags = {"rows": row_lags, "clock": clock_lags}[lag_mode](by)
    return hourly_demand.withColumns(
        {"avg_duration_min": mean_duration(), **calendar_columns(), **lags}
    )


def as_feature_table(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the available feature columns, ordered and cast to match the stored schema."""
    feature_columns = [name for name in FEATURE_TYPES if name in df.columns]
    return df.select(
        *by,
        *(
            F.col(name).cast(FEATURE_TYPES[name]).alias(name)
            for name in feature_columns
        ),
    )


def with_hour_ts(features: DataFrame) -> DataFrame:
    """Reconstruct ``hour_ts`` from the ``ds`` and ``hour`` columns of a stored feature table."""
    return features.withColumn(
        "hour_ts", F.timestamp_add("HOUR", "hour", F.col("ds").cast("timestamp"))
    )


def mean_duration() -> Column:
    """Return the mean trip duration in minutes for a row of hourly demand."""
    return F.col("ride_micros") / F.col("trips") / times.MINUTE


def calendar_columns() -> dict[str, Column]:
    """Return the calendar features derived from ``hour_ts``."""
    return {
        "ds": times.day_key("hour_ts"),
        "hour": times.hour_of_day("hour_ts"),
        "day_of_week": times.day_of_week("hour_ts"),
        "is_weekend": times.is_weekend("hour_ts"),
    }


def row_lags(by: Sequence[str] = ()) -> dict[str, Column]:
    """Return lag features offset by row count, which skips hours with no trips."""
    window = Window.partitionBy(*by, "start_station_id").orderBy("hour_ts")
    return {
        name: F.lag("trips", offset).over(window).cast("float")
        for name, offset in LAGS.items()
    }


def clock_lags(by: Sequence[str] = ()) -> dict[str, Column]:
    """Return lag features offset by clock hours, null where the lagged hour had no trips."""
    window = Window.partitionBy(*by, "start_station_id").orderBy(
        times.epoch_period_index("hour_ts", times.HOUR)
    )
    return {
        name: F.max("trips").over(window.rangeBetween(-offset, -offset)).cast("float")
        for name, offset in LAGS.items()
    }


def compare_lag_modes(hourly_demand: DataFrame) -> DataFrame:
    """Return each station-hour's clock-based lags and whether they differ from its row-based lags."""
    with_lags = hourly_demand.withColumns(
        {**clock_lags(), "by_row": F.array(*row_lags().values())}
    )
    differs = ~F.array(*LAGS).eqNullSafe(F.col("by_row"))
    return with_lags.select(
        *STATION_HOUR, "trips", *LAGS, differs.alias("differs_from_row_lags")
    )


def build_dense_grid(hourly_demand: DataFrame) -> DataFrame:
    """Zero-fill the missing hours between each station's first and last trip, and add trailing totals."""
    window = Window.partitionBy("start_station_id").orderBy("hour_no")
    hour_no = F.col("hour_no")
    observed = hourly_demand.select(
        "start_station_id",
        "trips",
        times.epoch_period_index("hour_ts", times.HOUR).alias("hour_no"),
    )
    intervals = observed.withColumn(
        "until", F.coalesce(F.lead(hour_no).over(window) - 1, hour_no)
    )
    grid = intervals.select(
        "start_station_id",
        "trips",
        hour_no.alias("last_active"),
        F.explode(F.sequence(hour_no, "until")).alias("hour_no"),
    ).withColumn(
        "trips", F.when(hour_no == F.col("last_active"), F.col("trips")).otherwise(0)
    )

    # Subtracting two running totals costs the same for a week as for a day, unlike a sliding window frame.
    running_totals = grid.withColumn(
        "earlier", F.sum("trips").over(window) - F.col("trips")
    )
    return running_totals.select(
        "start_station_id",
        F.timestamp_micros(hour_no * times.HOUR).alias("hour_ts"),
        "trips",
        (F.col("earlier") - F.lag("earlier", 24, 0).over(window)).alias(
            "trips_last_24h"
        ),
        (F.col("earlier") - F.lag("earlier", 168, 0).over(window)).alias(
            "trips_last_168h"
        ),
        (hour_no - F.lag("last_active").over(window)).alias("hours_since_trip"),
    )
