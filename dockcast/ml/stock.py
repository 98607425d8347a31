"""Expected bike inventory per station, by day of week and hour."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.errors import TooFewRowsError
from dockcast.functions import times
from dockcast.operators.planning import lookup
from dockcast.scratch import materialize
from dockcast.sources.versioned import read_table, overwrite_table

# Grouping keys for the means that make up a prediction, from coarsest to finest.
_GROUPING_LEVELS = (
    ("station",),
    ("station", "is_weekend", "hour"),
    ("station", "day_of_week", "hour"),
)
# Smoothing pseudo-count: each group's mean shrinks toward the coarser estimate, weighted as this many readings.
_PRIOR_READINGS = 5


@dataclass(frozen=True)
class StockModel:
    """The ``readings`` count and ``bikes`` sum per station and hour of week. Size scales with the station count."""

    cells: DataFrame

    @classmethod
    def fit(cls, readings_df: DataFrame) -> "StockModel":
        """Fit the model on readings with ``station_id``, ``ts`` and ``bikes`` columns."""
        grouped = readings_df.withColumns(_grouping_keys("ts")).groupBy(
            *_grouping_keys("ts")
        )
        stats_df = materialize(
            grouped.agg(F.count("*").alias("readings"), F.sum("bikes").alias("bikes")),
            "stock",
        )
        if stats_df.isEmpty():
            raise TooFewRowsError("There are no readings to learn from.")
        return cls(stats_df)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StockModel":
        return cls(read_table(spark, path))

    def save(self, path: str) -> None:
        overwrite_table(self.cells, path)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add an unrounded ``prediction`` for each ``station_id`` and ``hour_ts``, even if unseen in training."""
        global_mean = self.cells.agg(F.sum("bikes") / F.sum("readings")).scalar()
        result_df = df.withColumns(
            _grouping_keys("hour_ts") | {"prediction": global_mean}
        )
        for keys in _GROUPING_LEVELS:
            totals_df = self.cells.groupBy(*keys).agg(
                F.sum("readings").alias("readings"), F.sum("bikes").alias("bikes")
            )
            smoothed_mean = (F.col("bikes") + _PRIOR_READINGS * F.col("prediction")) / (
                F.col("readings") + _PRIOR_READINGS
            )
            result_df = lookup(result_df, totals_df, keys).withColumn(
                "prediction", F.coalesce(smoothed_mean, "prediction")
            )
            result_df = result_df.drop("readings", "bikes")
        return result_df.select(*df.columns, "prediction")


def _grouping_keys(timestamp_col: str) -> dict[str, Column]:
    return {
        "station": F.col("station_id").cast("string"),
        "day_of_week": times.day_of_week(timestamp_col),
        "is_weekend": times.is_weekend(timestamp_col),
        "hour": times.hour_of_day(timestamp_col),
    }
