"""Tests that forest training and scoring use bounded tasks and that results are independent of partitioning."""

import uuid
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.ml import growing, trees
from dockcast.ml.forest import Forest, ForestSettings
from dockcast.session import temporarily
from tests.comparing import collect_sorted_rows
from tests.test_forest import make_synthetic_data

DEEP_FOREST_SETTINGS = ForestSettings(trees=3, batch_trees=2)


def counts(spark, num_rows=1500, seed=1):
    return make_synthetic_data(spark, num_rows, seed).withColumn(
        "label", F.round("label")
    )


def count_spark_jobs(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group))


@pytest.fixture(scope="module")
def forest(spark):
    return Forest.fit(counts(spark), DEEP_FOREST_SETTINGS)


def test_distributed_node_splits_match_single_task_splits(spark, monkeypatch):
    monkeypatch.setattr(growing, "BLOCK_ROWS", 400)
    expected = sorted(Forest.fit(counts(spark), DEEP_FOREST_SETTINGS).table.collect())
    original_grow_branch = growing.grow_branch

    def grow_branch_with_size_check(root, samples, settings):
        if len(samples.rows) > 200:
            raise ValueError("A task got more than its share of a tree.")
        return original_grow_branch(root, samples, settings)

    monkeypatch.setattr(growing, "BRANCH_CELLS", 200)
    monkeypatch.setattr(growing, "grow_branch", grow_branch_with_size_check)
    assert (
        sorted(
            Forest.fit(
                counts(spark).repartition(5), DEEP_FOREST_SETTINGS
            ).table.collect()
        )
        == expected
    )


def test_each_node_has_mean_label_and_best_split_of_its_samples():
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 9, (3, 400), np.uint8)
    weights = rng.integers(1, 4, 400)
    labels = bins[0] * 2.0 + rng.normal(size=400)
    nodes = trees.grow_branch(
        trees.ROOT,
        trees.BinnedSamples(bins, weights * 1.0, weights * labels),
        replace(DEEP_FOREST_SETTINGS, max_depth=7),
    )
    leaf_indices = trees.route_samples(nodes["input"], nodes["cut"], bins)
    samples_by_node = {1: np.arange(400).repeat(weights)}

    def compute_gain(sample_ids, goes_right):
        if min(goes_right.sum(), (~goes_right).sum()) < 4:
            return 0
        parent_sse, left_sse, right_sse = (
            labels[subset].var() * len(subset)
            for subset in (sample_ids, sample_ids[~goes_right], sample_ids[goes_right])
        )
        return parent_sse - left_sse - right_sse

    for node_index, (node_id, value, node_gain, feature_index, split_bin) in enumerate(
        nodes.tolist()
    ):
        sample_ids = samples_by_node.pop(node_id)
        best_gain = max(
            compute_gain(sample_ids, feature_bins[sample_ids] > threshold)
            for feature_bins in bins
            for threshold in range(9)
        )
        assert (value, node_gain) == pytest.approx(
            (
                labels[sample_ids].mean(),
                best_gain * (node_id < 2**7 and len(sample_ids) >= 10),
            )
        )
        if split_bin == trees.LEAF:
            assert set(leaf_indices[sample_ids]) == {node_index}
        else:
            goes_right = bins[feature_index, sample_ids] > split_bin
            assert compute_gain(sample_ids, goes_right) == pytest.approx(best_gain)
            samples_by_node |= {
                2 * node_id: sample_ids[~goes_right],
                2 * node_id + 1: sample_ids[goes_right],
            }
    assert not samples_by_node


def test_trees_with_empty_bootstrap_sample_predict_within_label_range(spark):
    single_row_df = spark.range(1).select(
        F.array(F.lit(1.0)).alias("point"), F.lit(0.1).alias("label")
    )
    forest = Forest.fit(single_row_df, ForestSettings(trees=12))
    assert (
        collect_sorted_rows(forest.predict(single_row_df), "prediction") == [(0.1,)]
        and forest.table.count() == 12
    )


def test_saved_forest_is_loaded_lazily(spark, forest, tmp_path):
    assert count_spark_jobs(spark, lambda: forest.save(spark, str(tmp_path))) == 1
    assert count_spark_jobs(spark, lambda: Forest.load(spark, str(tmp_path))) == 0
    assert sorted(Forest.load(spark, str(tmp_path)).table.collect()) == sorted(
        forest.table.collect()
    )


def test_predictions_are_independent_of_input_batching_and_tree_partitioning(
    spark, forest
):
    df = counts(spark, 60, seed=50)
    repartitioned_forest = replace(forest, table=forest.table.repartition(3))
    batches = [df.filter(condition) for condition in ("id < 0", "id = 0", "id > 0")]
    predictions = [
        row
        for batch in batches
        for row in collect_sorted_rows(
            repartitioned_forest.predict(batch), "id", "prediction"
        )
    ]
    assert (
        predictions == collect_sorted_rows(forest.predict(df), "id", "prediction")
        and len(predictions) == 60
    )


def test_default_fit_runs_fewer_jobs_than_max_depth(spark):
    assert (
        count_spark_jobs(spark, lambda: Forest.fit(counts(spark), ForestSettings()))
        < ForestSettings.max_depth
    )


def test_multi_block_scoring_averages_all_trees_for_each_row(
    spark, forest, monkeypatch
):
    monkeypatch.setattr("dockcast.ml.forest.SCORING_BLOCK_CELLS", 20)
    df = counts(spark, 100, seed=50)
    collected_trees = [tree for batch in forest.batches for tree in batch.trees]
    with temporarily(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        predictions = forest.predict(df.union(df)).collect()
    assert sorted(row.id for row in predictions) == sorted([*range(100)] * 2)
    for row in predictions:
        assert row.prediction == pytest.approx(
            np.mean([tree.predict(row.point) for tree in collected_trees])
        )


def test_feature_importances_do_not_read_nodes_column(forest):
    strong, weak, noise = replace(
        forest, table=forest.table.drop("nodes")
    ).importances()
    assert (strong, weak, noise) == pytest.approx(
        (0.78, 0.21, 0), abs=0.03
    ) and strong + weak + noise == pytest.approx(1)
