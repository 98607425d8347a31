"""Near-duplicate vector detection using sorted random-projection LSH keys (Charikar, 2002).

Each pass sorts all vectors by the signs of their projections onto random hyperplanes, which places similar vectors
close together, and compares each with a bounded window of neighbors. If more vectors share a key prefix than fit
in a window, that whole run is compared. Verified links from all passes are merged into connected components, and
links are then counted exactly within each component.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm import tiles
from dockcast.llm.components import components, with_duplicate_classes
from dockcast.llm.frames import (
    with_row_id,
    with_global_rank,
    stored,
    unpacked,
    row_struct,
)
from dockcast.operators.planning import lookup

_KEY_BITS = 64


def near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = 0.95,
    window: int = 64,
    miss_rate: float = 1e-4,
    block_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity, in double precision, is at least ``min_cosine``, and add:

    - ``n_links``: the number of other rows directly linked to this one
    - ``component_id``: the smallest ``vec_id`` in the row's connected component, including its own
    - ``kept``: true for exactly one row per component, the one with that id

    There are no false positives. The number of passes is chosen so that an isolated pair at the threshold is missed
    with probability at most ``miss_rate``, regardless of the data distribution; closer pairs are missed far less often.
    Tasks compare two blocks of about ``block_rows`` vectors at a time. Identical vectors are compared once. A dense
    cluster or a component of n distinct vectors takes O(n^2) work, distributed across tasks.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked, nor are vectors
    of different dimensions. Rows with null or duplicate ids are treated as separate rows: null ids sort last, and
    input order breaks ties. Existing columns with the output names are replaced. Empty input yields empty output.
    """
    if not (0 < min_cosine < 1 and 0 < miss_rate < 1 and 0 < window <= block_rows):
        raise ValueError(
            "min_cosine and miss_rate must lie between 0 and 1, and the window must fit in a block."
        )
    indexed_df = with_row_id(
        embeddings_df.select(
            row_struct(embeddings_df),
            _vector_digest(F.col("embedding")).alias("digest"),
        ),
        "vectors",
    )
    by_digest = indexed_df.filter(F.col("digest").isNotNull()).groupBy("digest")
    vector = F.first(F.col("row")["embedding"]).alias("vector")
    nodes_df = stored(
        by_digest.agg(
            F.min("row_id").alias("node"), F.count("*").alias("copies"), vector
        ),
        "nodes",
    )
    vectors_df = nodes_df.drop("digest")

    prefix_bits = (max(nodes_df.count() - 1, 0) // window).bit_length()
    compute_keys = partial(
        _compute_lsh_keys,
        passes=estimate_num_passes(
            window << prefix_bits, min_cosine, window, miss_rate
        ),
        seed=seed,
    )
    keys_df = stored(
        vectors_df.mapInArrow(
            compute_keys, "pass INT, length INT, key BIGINT, node BIGINT"
        ),
        "keys",
    )
    window_tiles_df = _tile_sorted_passes(keys_df, window, block_rows).join(
        vectors_df, "node"
    )
    compare_neighbors = partial(
        _compare_tile_vectors,
        min_cosine=min_cosine,
        meet=partial(_within_window, window=window),
    )
    window_roots_df = components(
        tiles.map_tiles(window_tiles_df, compare_neighbors, tiles.LINK_SUMMARY)
    )

    compare_all_pairs = partial(
        _compare_tile_vectors, min_cosine=min_cosine, meet=_across_sides
    )
    run_tiles_df = _tile_oversized_runs(
        keys_df, window_roots_df, prefix_bits, window, block_rows
    ).join(vectors_df, "node")
    run_links_df = tiles.map_tiles(
        run_tiles_df, compare_all_pairs, tiles.LINK_SUMMARY
    ).select("node", "other")
    roots_df = components(
        run_links_df.unionByName(window_roots_df.withColumnRenamed("root", "other"))
    )

    linked_nodes_df = roots_df.unionByName(
        roots_df.select(F.col("root").alias("node"), "root").distinct()
    )
    block_counts_df = linked_nodes_df.groupBy("root").agg(
        F.ceil(F.count("*") / block_rows).alias("parts")
    )
    component_vectors_df = lookup(linked_nodes_df, block_counts_df, ["root"]).join(
        vectors_df, "node"
    )
    component_tiles_df = tiles.replicate_to_tiles(
        component_vectors_df, "root", tiles.hash_partition_node(F.col("parts"))
    )
    link_counts_df = tiles.map_tiles(
        component_tiles_df, compare_all_pairs, tiles.LINK_SUMMARY
    )
    classes_df = with_duplicate_classes(
        indexed_df, nodes_df, roots_df, stored(link_counts_df, "counted"), "vec_id"
    )
    return unpacked(
        classes_df.withColumnRenamed("class_id", "component_id"),
        "n_links",
        "component_id",
        "kept",
    )


def estimate_num_passes(
    num_vectors: int, min_cosine: float, window: int, miss_rate: float
) -> int:
    """Estimate the number of LSH passes needed to stay within ``miss_rate``.

    A pass finds a pair if their keys share enough leading bits to narrow the candidates to one window.
    """
    if num_vectors <= window:
        return 1
    collision_probability = (1 - math.acos(min_cosine) / math.pi) ** math.log2(
        num_vectors / window
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-collision_probability))


def _vector_digest(vector: Column) -> Column:
    """Return a content hash of the vector, or null if cosine similarity is undefined for it."""
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists(vector, lambda value: value != 0)
    return F.when(
        is_finite & is_nonzero,
        F.struct(F.xxhash64(vector), F.xxhash64(F.lit(1), vector)),
    )


def _tile_sorted_passes(keys: DataFrame, window: int, block_rows: int) -> DataFrame:
    """Assign each node a ``rank`` and ``tile`` per pass, replicating boundary nodes to the previous block's tile."""
    ranked_df = with_global_rank(keys, "pass", "length", "key", "node")
    at_boundary = (F.col("rank") % block_rows < window).cast("int")
    replicated_df = ranked_df.withColumn(
        "side", F.explode(F.sequence(F.lit(0), at_boundary))
    )
    return replicated_df.select(
        "node",
        "rank",
        "side",
        (F.floor(F.col("rank") / block_rows) - F.col("side")).alias("tile"),
    )


def _tile_oversized_runs(
    keys: DataFrame, roots_df: DataFrame, prefix_bits: int, window: int, block_rows: int
) -> DataFrame:
    """Assign tiles to each run of nodes that share ``prefix_bits`` leading bits in a pass and exceed the window.

    Nodes in a run's largest component in ``roots_df`` are already connected, so they are compared only with the rest.
    """
    run_id = F.xxhash64(
        "pass", "length", F.shiftrightunsigned("key", _KEY_BITS - prefix_bits)
    )
    node_roots_df = keys.join(roots_df, "node", "left").select(
        "node", run_id.alias("run"), F.coalesce("root", "node").alias("root")
    )
    run_size = F.sum("count")
    largest_size = F.max("count")
    run_stats_df = (
        node_roots_df.groupBy("run", "root")
        .count()
        .groupBy("run")
        .agg(
            run_size.alias("size"),
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            F.ceil(largest_size / block_rows).alias("inner_parts"),
            F.ceil((run_size - largest_size) / block_rows).alias("outer_parts"),
        )
    )
    inner_parts = F.col("inner_parts")
    outer_parts = F.col("outer_parts")
    in_largest = F.col("root") == F.col("largest")
    oversized_df = lookup(
        node_roots_df,
        run_stats_df.filter((F.col("size") > window + 1) & (outer_parts > 0)),
        ["run"],
        "inner",
    )
    part_id = F.when(
        in_largest, outer_parts + tiles.hash_partition_node(inner_parts)
    ).otherwise(tiles.hash_partition_node(outer_parts))
    candidates_df = oversized_df.withColumn(
        "parts", F.when(in_largest, outer_parts).otherwise(outer_parts + inner_parts)
    )
    return tiles.replicate_to_tiles(candidates_df, "run", part_id).select(
        "node", "tile", "side"
    )


def _group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield each group's row indices and matrix.

    Rows are scaled by a power of two, which preserves cosine similarity and prevents overflow when squaring.
    """
    dimensions = vectors.value_lengths().to_numpy()
    for dimension in np.unique(dimensions):
        row_indices = np.flatnonzero(dimensions == dimension)
        matrix = (
            vectors.take(row_indices)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, dimension)
        )
        yield row_indices, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def _compute_lsh_keys(
    batches: Iterator[pa.RecordBatch], passes: int, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_indices, matrix in _group_by_dimension(batch["vector"]):
            for pass_index in range(passes):
                hyperplanes = np.random.default_rng((seed, pass_index)).standard_normal(
                    (matrix.shape[1], _KEY_BITS)
                )
                yield pa.record_batch(
                    {
                        "pass": np.full(len(row_indices), pass_index, np.int32),
                        "length": np.full(len(row_indices), matrix.shape[1], np.int32),
                        "key": np.packbits(matrix @ hyperplanes > 0)
                        .view(">i8")
                        .astype(np.int64),
                        "node": batch["node"].take(row_indices),
                    }
                )


def _compare_tile_vectors(
    batch: pa.RecordBatch, min_cosine: float, meet: Callable[..., np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Summarize the links in each tile: the pairs that reach ``min_cosine`` and satisfy the ``meet`` predicate."""

    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile in tiles.iter_tile_slices(batch):
            for row_indices, matrix in _group_by_dimension(batch["vector"][tile]):
                norms = np.linalg.norm(matrix, axis=1)
                similar_pairs = np.flatnonzero(
                    matrix @ matrix.T / np.outer(norms, norms) >= min_cosine
                )
                left, right = (
                    tile.start + row_indices[index]
                    for index in np.divmod(similar_pairs, len(row_indices))
                )
                is_linked = (left < right) & meet(batch, left, right)
                yield left[is_linked], right[is_linked]

    yield tiles.summarize_links(batch, iter_links())


def _within_window(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray, window: int
) -> np.ndarray:
    rank = batch["rank"].to_numpy()
    return np.abs(rank[left] - rank[right]) <= window


def _across_sides(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    side = batch["side"].to_numpy()
    return (side[left] == tiles.BOTH) | (side[left] != side[right])
