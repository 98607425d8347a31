"""All-pairs comparison within groups of any size, using tiles of bounded size.

Each group is split into partitions. A tile compares two partitions, or one partition with itself, so every pair
of members is compared in exactly one tile. Tasks aggregate their results per member, so pairs are never
materialized as rows.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import (
    parent_indices,
    slices_by_weight,
    concat_ranges,
    run_starts,
    connected_component_roots,
    rebatch_by_key,
)

BOTH, LEFT, RIGHT = 0, 1, 2
LINK_SUMMARY = "node BIGINT, other BIGINT, links BIGINT"


def assign_tile(
    group: Column, own_part: Column, other_part: Column
) -> dict[str, Column]:
    """Return the ``tile`` key for a pair of partitions, and the member's ``side`` of the comparison."""
    return {
        "tile": F.xxhash64(
            group, F.least(own_part, other_part), F.greatest(own_part, other_part)
        ),
        "side": F.when(own_part == other_part, BOTH)
        .when(own_part < other_part, LEFT)
        .otherwise(RIGHT),
    }


def hash_partition_node(num_partitions: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_partitions)


def replicate_to_tiles(members: DataFrame, group: str, own_part: Column) -> DataFrame:
    """Replicate each member to the tiles that pair its partition with the first ``parts`` partitions of its group."""
    replicated = members.filter("parts > 0").withColumn(
        "other_part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    )
    return replicated.withColumns(
        assign_tile(F.col(group), own_part, F.col("other_part"))
    ).drop("parts", "other_part")


def map_tiles(
    seated: DataFrame,
    compare: Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` to batches of complete tiles, sorted by tile and side. Small tiles are batched together."""

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "tile"):
            yield from compare(batch)

    return (
        seated.repartition("tile")
        .sortWithinPartitions("tile", "side")
        .mapInArrow(compare_partition, schema)
    )


def iter_tile_slices(batch: pa.RecordBatch) -> Iterator[slice]:
    offsets = [*run_starts(batch["tile"].to_numpy()).tolist(), len(batch)]
    return map(slice, offsets, offsets[1:])


def iter_candidate_pairs(
    tile: np.ndarray, side: np.ndarray, chunk_size: int = 1 << 13
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of the candidate pairs in a batch of tiles, in chunks of bounded size."""
    row_idx = np.arange(len(tile))
    side_key = 4 * np.searchsorted(run_starts(tile), row_idx, "right") + side
    match_key = side_key + (side != BOTH)
    match_starts = np.where(
        side == BOTH, row_idx + 1, np.searchsorted(side_key, match_key)
    )
    counts = np.searchsorted(side_key, match_key, "right") - match_starts
    for chunk in slices_by_weight(counts, chunk_size):
        yield chunk.start + parent_indices(counts[chunk]), concat_ranges(
            match_starts[chunk], counts[chunk]
        )


def summarize_links(
    batch: pa.RecordBatch, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.RecordBatch:
    """Aggregate edges, given as row index pairs with the smaller index first, into one row per linked ``node``.

    In the result, ``links`` is the sum of the neighbours' ``copies``, and ``other`` is the root of the node's
    connected component within this batch.
    """
    nodes = batch["node"].to_numpy()
    copies = batch["copies"].to_numpy()
    roots = np.arange(len(nodes))
    counts = np.zeros(len(nodes), np.int64)
    forest_edges = [(roots[:0], roots[:0])]
    for left, right in links:
        if len(left):
            np.add.at(counts, left, copies[right])
            np.add.at(counts, right, copies[left])
            start, end = left.min(), right.max() + 1
            forest_edges.append(
                (
                    roots[start:end],
                    start
                    + connected_component_roots(
                        end - start, left - start, right - start
                    ),
                )
            )
    roots = connected_component_roots(
        len(nodes), *map(np.concatenate, zip(*forest_edges))
    )
    return pa.record_batch(
        {"node": nodes, "other": nodes[roots], "links": counts}
    ).filter(counts > 0)
