"""Feature statistics: profiling, correlation with demand, drift and spike detection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.functions import times
from dockcast.operators.features import STATION_HOUR


def aggregate_by_label(
    df: DataFrame, label_column: str, aggregates: dict[str, Sequence[Column]]
) -> DataFrame:
    """Compute several sets of aggregates with the same schema in one pass, returning one labelled row per set."""
    labelled = [
        F.struct(F.lit(name).alias(label_column), *columns)
        for name, columns in aggregates.items()
    ]
    return df.agg(F.array(*labelled).alias("sets")).select(F.inline("sets"))


def profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per numeric column with row, station and null counts, min, max, mean and standard deviation."""

    def build_aggregates(value: Column) -> list[Column]:
        return [
            F.count("*").alias("feature_rows"),
            F.count_distinct("start_station_id").alias("stations"),
            F.count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.avg(value).alias("mean_value"),
            F.stddev_pop(value).alias("std_value"),
        ]

    return aggregate_by_label(
        df,
        "column_name",
        {name: build_aggregates(F.col(name).cast("double")) for name in columns},
    )


def compute_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's Pearson correlation with ``trips``, ignoring nulls. Null if either is constant."""

    def build_aggregates(value: Column) -> list[Column]:
        trips = F.when(value.isNotNull(), F.col("trips"))
        # In ANSI mode ``corr`` fails on a constant column, even inside a condition that excludes it.
        correlation = F.try_divide(
            F.covar_pop(value, trips), F.sqrt(F.var_pop(value) * F.var_pop(trips))
        )
        return [F.count(value).alias("pairs"), correlation.alias("correlation")]

    return aggregate_by_label(
        df,
        "input_name",
        {name: build_aggregates(F.col(name).cast("double")) for name in columns},
    )


def compute_monthly_drift(hourly_demand: DataFrame) -> DataFrame:
    """Compute each measure's month-over-month drift as a mean shift and a Kolmogorov-Smirnov distance.

    The measures are small integers, so a month's exact distribution fits in a small frequency table.
    """
    measures = {
        "trips": F.col("trips"),
        "hour": F.hour("hour_ts"),
        "day_of_week": F.weekday("hour_ts"),
        "duration_seconds": F.floor(
            F.col("ride_micros") / (F.col("trips") * times.SECOND)
        ),
    }
    counts = (
        hourly_demand.withColumns(
            {"month": F.trunc(F.to_date("hour_ts"), "month"), **measures}
        )
        .unpivot("month", list(measures), "measure", "value")
        .groupBy("month", "measure", "value")
        .count()
    )

    def build_month_counts(month: Column, current: Column, previous: Column) -> Column:
        return F.struct(
            times.month_key(month).alias("feature_month"),
            current.alias("now"),
            previous.alias("before"),
        )

    count = F.col("count")
    zero = F.lit(0).cast("bigint")
    comparison_rows = F.array(
        build_month_counts(F.col("month"), count, zero),
        build_month_counts(F.add_months("month", 1), zero, count),
    )
    window = Window.partitionBy("feature_month", "measure")

    def empirical_cdf(count_column: str) -> Column:
        return F.try_divide(
            F.sum(count_column).over(window.orderBy("value")),
            F.sum(count_column).over(window),
        )

    def weighted_mean(count_column: str) -> Column:
        return F.try_divide(
            F.sum(F.col(count_column) * F.col("value")), F.sum(count_column)
        )

    return (
        counts.select("measure", "value", F.inline(comparison_rows))
        .withColumn("gap", F.abs(empirical_cdf("now") - empirical_cdf("before")))
        .groupBy("feature_month", "measure")
        .agg(
            F.sum("now").alias("month_rows"),
            F.sum("before").alias("previous_rows"),
            (weighted_mean("now") - weighted_mean("before")).alias("mean_shift"),
            F.max("gap").alias("ks_distance"),
        )
        .filter(F.col("ks_distance").isNotNull())
    )


def detect_demand_spikes(
    hourly_demand: DataFrame,
    history_days: int = 28,
    min_history: int = 4,
    min_trips: int = 5,
    factor: float = 3,
) -> DataFrame:
    """Return station-hours whose trips exceed ``factor`` times the station's trailing mean for that hour and day type."""
    history_window = (
        Window.partitionBy(
            "start_station_id", F.hour("hour_ts"), times.is_weekend("hour_ts")
        )
        .orderBy(times.epoch_period_index("hour_ts", times.DAY))
        .rangeBetween(-history_days, -1)
    )
    trips = F.col("trips")
    history_rows = F.col("history_rows")
    history_trips = F.col("history_trips")
    return (
        hourly_demand.withColumns(
            {
                "history_rows": F.count("*").over(history_window),
                "history_trips": F.sum(trips).over(history_window),
            }
        )
        .filter(
            (history_rows >= min_history)
            & (trips >= min_trips)
            & (trips * history_rows > factor * history_trips)
        )
        .select(
            *STATION_HOUR,
            trips,
            history_rows,
            (history_trips / history_rows).alias("usual_trips")
        )
        .withColumn("surge_ratio", trips / F.col("usual_trips"))
    )
