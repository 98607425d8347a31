"""Tests that tree training avoids recomputation and balances load across tasks."""

import tracemalloc

import numpy as np

from dockcast.ml import growing, trees
from dockcast.ml.forest import Forest, ForestSettings
from tests.test_forest_at_scale import DEEP_FOREST_SETTINGS, counts


def make_random_cells(num_samples):
    rng = np.random.default_rng(1)
    bins = rng.integers(0, trees.BINS, (10, num_samples), np.uint8)
    weights = rng.integers(1, 4, num_samples)
    return trees.BinnedSamples(
        bins,
        weights * 1.0,
        weights * (bins.sum(axis=0) + rng.integers(0, 9, num_samples) * 1.0),
    )


def test_bootstrap_runs_once_per_tree_and_block_across_distributed_levels(
    spark, monkeypatch
):
    bootstrap_calls = spark.sparkContext.accumulator(0)
    original_bootstrap = growing._bootstrap
    monkeypatch.setattr(
        growing,
        "_bootstrap",
        lambda *args: bootstrap_calls.add(1) or original_bootstrap(*args),
    )
    monkeypatch.setattr(growing, "BRANCH_CELLS", 200)
    Forest.fit(counts(spark), DEEP_FOREST_SETTINGS)
    assert bootstrap_calls.value == DEEP_FOREST_SETTINGS.trees


def test_grow_branch_bounds_histogram_memory_on_deep_levels():
    samples = make_random_cells(400_000)
    tracemalloc.start()
    try:
        nodes = trees.grow_branch(trees.ROOT, samples, ForestSettings())
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(nodes) > 200_000 and peak_bytes < 250e6


def test_chunked_levels_produce_same_branch_as_whole_levels(monkeypatch):
    samples = make_random_cells(5000)
    expected = trees.grow_branch(trees.ROOT, samples, DEEP_FOREST_SETTINGS)
    monkeypatch.setattr(trees, "_LEVEL_CELLS", 300)
    assert (
        trees.grow_branch(trees.ROOT, samples, DEEP_FOREST_SETTINGS).tolist()
        == expected.tolist()
    )


def test_skewed_branches_are_balanced_across_tasks():
    branches = [
        (size, tree, node)
        for tree in range(100)
        for node, size in ((2, 480_000), (3, 20_000))
    ]
    num_tasks, assignments = growing._assign_branches_to_tasks(branches, cores=6)
    loads = np.bincount(
        [assignments[tree][node] for _, tree, node in branches],
        [size for size, _, _ in branches],
    )
    assert (
        len(loads) == num_tasks
        and num_tasks % 6 == 0
        and loads.max() - loads.min() <= 480_000
    )
