"""The demand model: feature scaling and a random forest, fitted, saved and applied together."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.ml.forest import Forest, ForestSettings
from dockcast.ml.scaling import Scaling
from dockcast.ml.trees import MAX_DEPTH

LABEL = "trips"

# Fill value for missing features. It is far outside the scaled range, so a tree can split off those rows.
_MISSING_SENTINEL = -1e9


@dataclass(frozen=True)
class DemandModel:
    """Predicts ``trips`` from the named feature columns."""

    scaling: Scaling
    forest: Forest

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], settings: ForestSettings
    ) -> "DemandModel":
        """Fit the scaling and forest on ``df`` only. It is scanned several times, so cache it if it is expensive."""
        return cls.fit_scaled(df, Scaling.fit(df, feature_cols), settings)

    @classmethod
    def fit_scaled(
        cls, df: DataFrame, scaling: Scaling, settings: ForestSettings
    ) -> "DemandModel":
        """Fit only the forest, reusing an already fitted ``scaling``."""
        train_df = _with_feature_vector(df, scaling).withColumn(
            "label", F.col("row")[LABEL].cast("double")
        )
        return cls(scaling, Forest.fit(train_df, settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DemandModel":
        return cls(Scaling.load(spark, path), Forest.load(spark, f"{path}/forest"))

    @property
    def inputs(self) -> list[str]:
        return self.scaling.inputs

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the forest's squared error reduction."""
        return dict(zip(self.inputs, self.forest.importances(), strict=True))

    def predict(self, df: DataFrame, depth: int = MAX_DEPTH) -> DataFrame:
        """Add an unrounded ``prediction`` using trees truncated at ``depth``. Requires the model's feature columns."""
        predictions_df = self.forest.predict(
            _with_feature_vector(df, self.scaling), depth, keep_point=False
        )
        return predictions_df.select("row.*", "prediction")

    def save(self, spark: SparkSession, path: str) -> None:
        self.forest.save(spark, f"{path}/forest")
        self.scaling.save(spark, path)


def _with_feature_vector(df: DataFrame, scaling: Scaling) -> DataFrame:
    """Assemble scaled features into ``point``, nesting the original columns in ``row`` to avoid name collisions."""
    features = F.array(
        *(
            F.coalesce(scaling.scaled(name), F.lit(_MISSING_SENTINEL))
            for name in scaling.inputs
        )
    )
    return df.select(F.struct("*").alias("row"), features.alias("point"))
