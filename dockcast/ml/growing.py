"""Distributed random forest training that bounds the number of rows held by any one Spark task.

Binned rows are deduplicated with counts and hash-partitioned into blocks, and each tree draws its bootstrap sample
from every block once. Large nodes are split by aggregating per-block histograms, with one job per level across all
trees. Once a node is small enough, its rows are shuffled into one group, which grows the subtree locally using the
same split criterion.

A cell is a distinct binned feature vector, together with its sampled row count and label sum.
"""

import math
import sys
from collections.abc import Collection, Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.ml.binning import bin_matrix, serialize_arrays, deserialize_arrays
from dockcast.ml.trees import (
    BINS,
    LEAF,
    ROOT,
    BinnedSamples,
    ForestSettings,
    as_points,
    children,
    grow_branch,
    histograms,
    make_leaves,
    merge_tree_parts,
    split,
)
from dockcast.scratch import cached, materialize
from dockcast.session import create_small_dataframe

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TREE_SCHEMA = "tree INT, depth INT, importances ARRAY<DOUBLE>, nodes BINARY"

BLOCK_ROWS = 250_000
BRANCH_CELLS = 500_000

_FEWEST_TASK_CELLS = 100_000
_MOST_TASK_CELLS = 2_000_000
_PIECE_SCHEMA = "tree INT, node BIGINT, block INT, piece BINARY"


def grow_trees(
    training_df: DataFrame,
    num_distinct_rows: int,
    inputs: int,
    default_prediction: float,
    settings: ForestSettings,
) -> DataFrame:
    """Train on ``bins`` and ``label`` and return a materialized DataFrame with one ``TREE_SCHEMA`` row per tree.

    On very small datasets a tree's bootstrap sample may be empty, in which case it predicts ``default_prediction``.
    """
    spark = training_df.sparkSession
    trunks = [make_leaves([ROOT], default_prediction) for _ in range(settings.trees)]
    large_nodes = {tree: [ROOT] for tree in range(settings.trees)}
    small_nodes = []
    with cached(
        _build_bootstrap_blocks(training_df, num_distinct_rows, settings)
    ) as blocks_df:
        while large_nodes:
            splits, large_nodes = (
                _split_level(blocks_df, trunks, large_nodes, settings).collect(),
                {},
            )
            for tree, serialized_nodes, child_cell_counts in splits:
                [nodes] = deserialize_arrays(serialized_nodes)
                trunks[tree] = merge_tree_parts(nodes, trunks[tree])
                for child, num_cells in zip(
                    nodes["id"][1:].tolist(), child_cell_counts, strict=True
                ):
                    if num_cells > BRANCH_CELLS:
                        large_nodes.setdefault(tree, []).append(child)
                    else:
                        small_nodes.append((num_cells, tree, child))

        num_tasks, task_of = _assign_branches_to_tasks(
            small_nodes, spark.sparkContext.defaultParallelism
        )
        branches_df = (
            blocks_df.mapInArrow(
                partial(_distribute_samples, trunks, task_of),
                f"{_PIECE_SCHEMA}, task INT",
            )
            .repartitionById(num_tasks, "task")
            .groupBy("task", "tree", "node")
            .applyInArrow(
                lambda group: _grow_subtrees(group, settings),
                "tree INT, nodes BINARY, is_trunk BOOLEAN",
            )
        )
        trunk_rows = [
            {"tree": tree, "nodes": serialize_arrays(trunk), "is_trunk": True}
            for tree, trunk in enumerate(trunks)
        ]
        trees_df = (
            branches_df.union(
                create_small_dataframe(spark, trunk_rows, branches_df.schema).coalesce(
                    1
                )
            )
            .repartition(min(math.ceil(num_tasks / 2), settings.trees), "tree")
            .groupBy("tree")
            .applyInArrow(lambda group: _assemble_tree(group, inputs), TREE_SCHEMA)
        )
        return materialize(trees_df, "trees", "uncompressed")


def _assign_branches_to_tasks(
    branches: list[tuple[int, int, int]], cores: int
) -> tuple[int, dict[int, dict[int, int]]]:
    """Return the task count and a ``{tree: {node: task}}`` mapping for ``(cell count, tree, node)`` branches.

    Branches are compute-heavy relative to their size in bytes, so tasks are sized here rather than by AQE.
    """
    total_cells = sum(size for size, _, _ in branches)
    task_of = {}
    num_tasks = min(
        cores * max(2, math.ceil(total_cells / _MOST_TASK_CELLS / cores)),
        1 + total_cells // _FEWEST_TASK_CELLS,
    )
    for rank, (_, tree, node) in enumerate(sorted(branches, reverse=True)):
        task_of.setdefault(tree, {})[node] = rank % num_tasks
    return num_tasks, task_of


def _build_bootstrap_blocks(
    training_df: DataFrame, num_distinct_rows: int, settings: ForestSettings
) -> DataFrame:
    """Return one row per block and tree batch, holding the deduplicated rows and each tree's bootstrap counts."""
    num_blocks = math.ceil(num_distinct_rows / BLOCK_ROWS)
    batch_starts = range(0, settings.trees, settings.batch_trees)
    cores = training_df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        num_blocks * len(batch_starts), math.ceil(num_blocks / cores) * cores
    )
    return (
        training_df.groupBy("bins", "label")
        .count()
        .withColumn("block", F.pmod(F.xxhash64("bins"), F.lit(num_blocks)).cast("int"))
        .groupBy("block")
        .applyInArrow(_serialize_block, "block INT, counted BINARY")
        .select(
            "*", F.posexplode(F.lit(list(batch_starts))).alias("batch", "first_tree")
        )
        .repartitionById(num_tasks, F.col("block") * len(batch_starts) + F.col("batch"))
        .mapInArrow(
            partial(_draw_bootstrap_samples, settings),
            "block INT, counted BINARY, first_tree INT, draws BINARY",
        )
    )


def _split_level(
    blocks_df: DataFrame,
    trunks: list,
    nodes: dict[int, list[int]],
    settings: ForestSettings,
) -> DataFrame:
    """Split the given nodes of each tree, returning each node with its children, if any, and their cell counts."""
    return (
        blocks_df.mapInArrow(
            partial(_compute_partial_histograms, trunks, nodes), _PIECE_SCHEMA
        )
        .groupBy("tree", "node")
        .applyInArrow(
            lambda group: _choose_splits(group, settings),
            "tree INT, nodes BINARY, child_cells ARRAY<BIGINT>",
        )
    )


def _serialize_block(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by([("bins", "ascending"), ("label", "ascending")])
    bins = bin_matrix(rows["bins"])
    is_cell_start = np.r_[True, (bins[:, 1:] != bins[:, :-1]).any(axis=0)]
    payload = serialize_arrays(
        bins[:, is_cell_start],
        is_cell_start,
        rows["label"].to_numpy(),
        rows["count"].to_numpy(),
    )
    return pa.table({"block": rows["block"][:1], "counted": [payload]})


def _draw_bootstrap_samples(
    settings: ForestSettings, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for row_slice in (
        batch.slice(offset, 1) for batch in batches for offset in range(len(batch))
    ):
        [row] = row_slice.to_pylist()
        *_, copies = deserialize_arrays(row["counted"])
        trees = range(
            row["first_tree"],
            min(row["first_tree"] + settings.batch_trees, settings.trees),
        )
        serialized_counts = serialize_arrays(
            *(_bootstrap(copies, tree, row["block"], settings.seed) for tree in trees)
        )
        yield row_slice.select(["block", "counted", "first_tree"]).append_column(
            "draws", pa.array([serialized_counts])
        )


def _bootstrap(copies: np.ndarray, tree: int, block: int, seed: int) -> np.ndarray:
    """Return reproducible bootstrap counts: Poisson(1) per row, and therefore Poisson(n) for n identical rows."""
    bootstrap_counts = np.random.default_rng((tree, block, seed % 2**64)).poisson(
        copies
    )
    return bootstrap_counts.astype(np.min_scalar_type(bootstrap_counts.max()))


def _iter_node_samples(
    trunks: list,
    nodes: Mapping[int, Collection[int]],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, dict[int, BinnedSamples]]]:
    """Yield ``(tree, block, samples_by_node)`` for the given nodes, omitting those with no samples in the block."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        bins, is_cell_start, labels, _ = deserialize_arrays(row["counted"])
        cell_ids, points = is_cell_start.cumsum() - 1, as_points(bins)
        for tree, bootstrap_counts in enumerate(
            deserialize_arrays(row["draws"]), row["first_tree"]
        ):
            if tree in nodes:
                row_counts, label_sums = np.bincount(
                    cell_ids, bootstrap_counts
                ), np.bincount(cell_ids, bootstrap_counts * labels)
                samples_by_node = {
                    node: BinnedSamples(
                        points.take(indices, axis=0).T[: len(bins)],
                        row_counts.take(indices),
                        label_sums.take(indices),
                    )
                    for node, indices in _route_to_nodes(
                        trunks[tree], nodes[tree], bins, np.flatnonzero(row_counts > 0)
                    )
                }
                yield tree, row["block"], samples_by_node


def _route_to_nodes(
    trunk: np.ndarray,
    target_nodes: Collection[int],
    bins: np.ndarray,
    sample_indices: np.ndarray,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each target node with the ``sample_indices`` that reach it, skipping paths that lead to no target."""
    ancestors = {
        node >> shift for node in target_nodes for shift in range(1, node.bit_length())
    }
    stack = [(ROOT, sample_indices)]
    while stack:
        node, indices = stack.pop()
        if len(indices) and node in ancestors:
            parent = trunk[trunk["id"].searchsorted(node)]
            right_mask = bins[parent["input"]].take(indices) > parent["cut"]
            stack += (2 * node, indices.compress(~right_mask)), (
                2 * node + 1,
                indices.compress(right_mask),
            )
        elif len(indices) and node in target_nodes:
            yield node, indices


def _compute_partial_histograms(
    trunks: list, nodes: dict[int, list[int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, block, samples_by_node in _iter_node_samples(trunks, nodes, batches):
        yield _build_node_batch(
            tree,
            block,
            {
                node: serialize_arrays(_cell_histogram(samples))
                for node, samples in samples_by_node.items()
            },
        )


def _cell_histogram(samples: BinnedSamples) -> np.ndarray:
    """Return stacked histograms of weight sums and cell counts, each indexed by feature and bin."""
    weights = histograms(
        samples.bins.T,
        samples.weights,
        [len(samples.rows)],
        _bin_end_offsets(len(samples.bins)),
    )
    return np.array(
        [
            weights.reshape(-1, BINS),
            [np.bincount(column, minlength=BINS) for column in samples.bins],
        ]
    )


def _bin_end_offsets(inputs: int) -> list[int]:
    return [BINS * (feature_index + 1) for feature_index in range(inputs)]


def _choose_splits(partial_histograms: pa.Table, settings: ForestSettings) -> pa.Table:
    weight_sums, cell_counts = sum(
        next(deserialize_arrays(payload.as_py()))
        for payload in partial_histograms.sort_by("block")["piece"]
    )
    nodes = split(
        partial_histograms["node"][:1].to_numpy(),
        weight_sums.reshape(1, -1),
        _bin_end_offsets(len(weight_sums)),
        settings,
    )[0]
    child_cell_counts = []
    if nodes["cut"][0] != LEAF:
        child_histograms = np.split(
            cell_counts[nodes["input"][0]].real, [nodes["cut"][0] + 1]
        )
        nodes = merge_tree_parts(nodes, make_leaves(children(nodes["id"]), 0))
        child_cell_counts = [int(hist.sum()) for hist in child_histograms]
    child_sizes = pa.array([child_cell_counts], pa.list_(pa.int64()))
    return pa.table(
        {
            "tree": partial_histograms["tree"][:1],
            "nodes": [serialize_arrays(nodes)],
            "child_cells": child_sizes,
        }
    )


def _distribute_samples(
    trunks: list, task_of: dict[int, dict[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tree, block, samples_by_node in _iter_node_samples(trunks, task_of, batches):
        payloads = {
            node: serialize_arrays(
                samples.bins, _downcast(samples.rows), _downcast(samples.totals)
            )
            for node, samples in samples_by_node.items()
        }
        task_ids = pa.array([task_of[tree][node] for node in payloads], pa.int32())
        yield _build_node_batch(tree, block, payloads).append_column("task", task_ids)


def _grow_subtrees(sample_chunks: pa.Table, settings: ForestSettings) -> pa.Table:
    columns = zip(
        *(
            deserialize_arrays(payload.as_py())
            for payload in sample_chunks.sort_by("block")["piece"]
        )
    )
    samples = BinnedSamples(*(np.concatenate(column, axis=-1) for column in columns))
    nodes = grow_branch(sample_chunks["node"][0].as_py(), samples, settings)
    return pa.table(
        {
            "tree": sample_chunks["tree"][:1],
            "nodes": [serialize_arrays(nodes)],
            "is_trunk": [False],
        }
    )


def _assemble_tree(tree_parts: pa.Table, inputs: int) -> pa.Table:
    nodes = merge_tree_parts(
        *(
            next(deserialize_arrays(payload.as_py()))
            for payload in tree_parts.sort_by("is_trunk")["nodes"]
        )
    )
    gains = np.bincount(nodes["input"], nodes["gain"], inputs)
    return pa.table(
        {
            "tree": tree_parts["tree"][:1],
            "depth": pa.array([int(nodes["id"][-1]).bit_length() - 1], pa.int32()),
            "importances": [gains / (gains.sum() or 1)],
            "nodes": [serialize_arrays(nodes["input"], nodes["cut"], nodes["value"])],
        }
    )


def _build_node_batch(
    tree: int, block: int, payloads: dict[int, bytes]
) -> pa.RecordBatch:
    schema = pa.schema(
        {
            "tree": pa.int32(),
            "node": pa.int64(),
            "block": pa.int32(),
            "piece": pa.binary(),
        }
    )
    return pa.record_batch(
        [
            [tree] * len(payloads),
            list(payloads),
            [block] * len(payloads),
            [*payloads.values()],
        ],
        schema,
    )


def _downcast(values: np.ndarray) -> np.ndarray:
    """Downcast to uint16 to reduce shuffle size, or return the values unchanged if the cast would be lossy."""
    uint16_values = values.clip(0, 2**16 - 1).astype(np.uint16)
    return uint16_values if (uint16_values == values).all() else values
