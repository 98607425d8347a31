"""Tests for random forest bagging, batched training and save/load round trips."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from dockcast.ml.forest import Forest, ForestSettings
from tests.comparing import collect_sorted_rows

BATCHED_FOREST_SETTINGS = ForestSettings(trees=12, max_depth=9, batch_trees=5)


def make_synthetic_data(spark, num_rows, seed):
    """Generate rows whose label depends strongly on the first feature, weakly on the second and not on the third."""
    strong_feature, weak_feature, noise_feature = (
        F.rand(seed + 100 * index) for index in range(3)
    )
    df = spark.range(0, num_rows, 1, 2).withColumn(
        "point", F.array(strong_feature, weak_feature, noise_feature)
    )
    signal = 10 * F.col("point")[0] + 3 * (F.col("point")[1] > 0.5).cast("int")
    return df.withColumn("label", signal + F.randn(seed + 1000) / 2)


def compute_rmse(forest, df):
    return (
        forest.predict(df)
        .agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)))
        .first()[0]
    )


def get_trees(forest):
    return [tree for batch in forest.batches for tree in batch.trees]


@pytest.fixture(scope="module")
def forest(spark):
    return Forest.fit(make_synthetic_data(spark, 4000, seed=1), BATCHED_FOREST_SETTINGS)


def test_batched_training_matches_single_batch_accuracy(spark, forest):
    single_batch_forest = Forest.fit(
        make_synthetic_data(spark, 4000, seed=1),
        replace(BATCHED_FOREST_SETTINGS, batch_trees=12),
    )
    holdout_df = make_synthetic_data(spark, 3000, seed=50)
    assert compute_rmse(forest, holdout_df) < min(
        0.58, 1.03 * compute_rmse(single_batch_forest, holdout_df)
    )
    assert forest.importances() == pytest.approx(
        single_batch_forest.importances(), abs=0.02
    )


def test_trees_are_equally_weighted_and_respect_max_depth(spark, forest):
    trees = get_trees(forest)
    assert len(trees) == 12 and max(tree.depth for tree in trees) == 9
    for row in forest.predict(make_synthetic_data(spark, 5, seed=50)).collect():
        assert row.prediction == pytest.approx(
            np.mean([tree.predict(Vectors.dense(row.point)) for tree in trees])
        )


def test_bagged_trees_differ_at_root_on_large_dataset(spark):
    first_feature = F.col("id") % 20 * 1.0
    second_feature = F.floor(F.col("id") / 20) % 20 * 1.0
    df = spark.range(40_000).select(
        "id",
        F.array(first_feature, second_feature).alias("point"),
        (first_feature + second_feature).alias("label"),
    )
    stumps = get_trees(Forest.fit(df, replace(BATCHED_FOREST_SETTINGS, max_depth=1)))
    assert {tuple(stump.featureImportances) for stump in stumps} == {(1, 0), (0, 1)}
    assert len({stump.predict(Vectors.dense(0, 0)) for stump in stumps}) == 12


def test_predictions_are_unchanged_by_save_load_or_repartitioning(
    spark, forest, tmp_path
):
    holdout_df = make_synthetic_data(spark, 200, seed=50)
    expected = collect_sorted_rows(forest.predict(holdout_df), "id", "prediction")
    forest.save(spark, str(tmp_path))
    for model in Forest.load(spark, str(tmp_path)), Forest.fit(
        make_synthetic_data(spark, 4000, seed=1).repartition(7), BATCHED_FOREST_SETTINGS
    ):
        assert (
            collect_sorted_rows(model.predict(holdout_df), "id", "prediction")
            == expected
        )


def test_constant_features_predict_mean_label_of_all_rows(spark):
    df = spark.range(25_000).select(
        "id", F.array(F.lit(1.0)).alias("point"), (F.col("id") % 5 * 1.0).alias("label")
    )
    forest = Forest.fit(df, BATCHED_FOREST_SETTINGS)
    [(prediction, count)] = collect_sorted_rows(
        forest.predict(df).groupBy("prediction").count()
    )
    assert (
        forest.importances() == [0.0]
        and count == 25_000
        and prediction == pytest.approx(2, abs=0.01)
    )
