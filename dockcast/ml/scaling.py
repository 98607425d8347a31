"""Feature standardization.

MLlib's ``StandardScaler`` uses the sample standard deviation and does not handle missing values, which occur in the
lag features of every station's earliest rows. The statistics are therefore computed with plain aggregations.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.sources.storage import Folder

_FILE_NAME = "scaling.json"


@dataclass(frozen=True)
class Scaling:
    """Each feature's training mean and population standard deviation. The mean is None if all values are missing."""

    means: dict[str, float | None]
    deviations: dict[str, float]

    @classmethod
    def fit(cls, df: DataFrame, feature_cols: Sequence[str]) -> "Scaling":
        """Compute statistics in one pass, ignoring missing values. Constant features get a standard deviation of 1."""
        means, stddevs = df.agg(
            F.array(*(F.avg(_double_or_null(name)) for name in feature_cols)),
            F.array(*(F.stddev_pop(_double_or_null(name)) for name in feature_cols)),
        ).first()
        return cls(
            dict(zip(feature_cols, means, strict=True)),
            {
                name: stddev or 1.0
                for name, stddev in zip(feature_cols, stddevs, strict=True)
            },
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Scaling":
        return cls(**Folder(spark, path).read_json(_FILE_NAME))

    @property
    def inputs(self) -> list[str]:
        return list(self.means)

    def scaled(self, name: str) -> Column:
        """Return the feature's z-score, or null if its value or training mean is missing."""
        return (
            _double_or_null(name) - F.lit(self.means[name]).cast("double")
        ) / self.deviations[name]

    def save(self, spark: SparkSession, path: str) -> None:
        Folder(spark, path).create_json(_FILE_NAME, asdict(self))


def _double_or_null(name: str) -> Column:
    return F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None))
