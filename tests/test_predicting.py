"""Tests that batch prediction materializes and shuffles only the data it needs."""

from pyspark.sql import functions as F

from dockcast.ml.model import DemandModel
from tests.test_forest_at_scale import DEEP_FOREST_SETTINGS
from tests.watching import get_intermediate_table_columns


def test_predict_does_not_materialize_scaled_features(spark):
    df = spark.range(200).select(
        (F.col("id") % 24).alias("hour"), (F.col("id") % 24 + 1).alias("trips")
    )
    model = DemandModel.fit(df, ["hour"], DEEP_FOREST_SETTINGS)
    columns_per_table = get_intermediate_table_columns(spark, lambda: model.predict(df))
    assert columns_per_table and not any(
        "point" in columns for columns in columns_per_table
    )
