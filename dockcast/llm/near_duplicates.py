"""Near-duplicate detection as a Jaccard similarity self-join on word shingles, with Bayesian candidate pruning.

1. Texts with the same shingles are collapsed into one *node*, so exact duplicates cost no more than one text.
2. Nodes that share an LSH band of their MinHash signatures are candidates. This step shuffles signatures, not
   texts, and prunes a candidate as soon as the values compared so far make reaching the threshold too unlikely.
3. Nodes are partitioned into size-bounded *blocks* by their largest bucket, which co-locates similar texts. A text
   is shuffled once for each block in which it has a candidate, rather than once per candidate.
4. The remaining candidates are verified by exact Jaccard similarity. Tasks return link counts and a spanning
   forest, and the connected components of those forests are the duplicate classes.

When link counts are not needed, large clusters of near duplicates are first connected in linear time. Their members
are then compared with the other nodes in their buckets, but no longer with one another.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm import arrays, tiles
from dockcast.llm.components import components, with_duplicate_classes
from dockcast.llm.expressions import let
from dockcast.llm.frames import (
    with_row_id,
    stored,
    unpacked,
    row_struct,
    with_struct_fields,
)
from dockcast.llm.minhash import JaccardRule, pairwise_jaccard
from dockcast.operators.planning import lookup

BLOCK_TEXTS = 512
BLOCK_BYTES = 4 << 20


def near_duplicate_classes(
    docs: DataFrame,
    rule: JaccardRule = JaccardRule(),
    block_texts: int = BLOCK_TEXTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Link rows whose ``text`` is similar under ``rule``, and add or replace these columns:

    - ``n_links``: the number of other rows directly linked to this one, including exact duplicates
    - ``class_id``: the smallest ``doc_id`` in the row's connected component, including its own
    - ``kept``: true for exactly one row per class, the one with that id

    Words are defined by ``arrays.WORD_PATTERN``. A text shorter than a shingle counts as one shingle, a text
    without words links only to identical texts, and null or empty texts are never linked. Rows with null or
    duplicate ids are treated as separate rows: null ids sort last, and input order breaks ties. Texts may be of any
    length, and empty input gives empty output.

    Neither bucket size nor links per row are capped. Blocks are limited to roughly ``block_texts`` texts and
    ``block_bytes`` bytes, which bounds task memory. Counting the links among n distinct but mutually similar texts
    takes O(n^2) work, distributed across tasks.
    """
    rows, nodes = _sketch_documents(docs, rule, block_texts, block_bytes)
    verified = _find_links(rows, nodes, _bucket_memberships(nodes, block_bytes), rule)
    return unpacked(
        with_duplicate_classes(rows, nodes, components(verified), verified, "doc_id"),
        "class_id",
        "n_links",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame,
    rule: JaccardRule = JaccardRule(),
    block_texts: int = BLOCK_TEXTS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows that ``near_duplicate_classes`` would mark as ``kept``, with the same columns as ``docs``.

    Links are not counted, so deduplicating n distinct but mutually similar texts takes O(n) work.
    """
    rows, nodes = _sketch_documents(
        docs.select("doc_id", "text", row_struct(docs.drop("text"))),
        rule,
        block_texts,
        block_bytes,
    )
    memberships = stored(_bucket_memberships(nodes, block_bytes), "memberships")
    oversized = stored(
        memberships.filter("parts > 1").join(nodes.select("node", "load"), "node"),
        "crowded",
    )
    assignments = _assign_random_blocks(oversized, block_bytes)
    assigned_rows = rows.join(
        assignments.select(F.col("node").alias("row_id")), "row_id", "semi"
    )
    clusters = components(
        _verify_links(
            assigned_rows, nodes.join(assignments, "node", "semi"), assignments, rule
        )
    )
    split_memberships = memberships.filter("parts = 1").unionByName(
        _split_buckets_by_component(oversized, clusters, block_bytes)
    )
    verified = _find_links(rows, nodes, split_memberships, rule)
    roots = components(
        verified.drop("links").unionByName(clusters.withColumnRenamed("root", "other"))
    )
    deduped = unpacked(
        with_duplicate_classes(rows, nodes, roots, verified, "doc_id").filter("kept")
    )
    return deduped.select(
        *(
            F.col("text") if name == "text" else F.col("row")[name].alias(name)
            for name in docs.columns
        )
    )


def _sketch_documents(
    docs: DataFrame, rule: JaccardRule, block_texts: int, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return the rows with row ids and sketches, and the nodes. ``load`` is a node's byte cost within a block."""
    load = F.greatest(F.octet_length("text"), F.lit(block_bytes // block_texts)).alias(
        "load"
    )
    rows = with_row_id(
        with_struct_fields(docs.select(row_struct(docs), load), _minhash_sketch(rule)),
        "sketches",
    )
    by_sketch = rows.filter(F.col("digest").isNotNull()).groupBy("digest", "signature")
    aggregations = (
        F.min("row_id").alias("node"),
        F.count("*").alias("copies"),
        F.max("load").alias("load"),
    )
    return rows, stored(by_sketch.agg(*aggregations), "nodes")


def _find_links(
    rows: DataFrame, nodes: DataFrame, memberships: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Return a summary of the verified links between nodes that share a bucket."""
    bucket_tiles = _assign_bucket_tiles(nodes, memberships)
    candidates = tiles.map_tiles(
        bucket_tiles,
        partial(_find_candidates, rule=rule),
        "node BIGINT, block BIGINT, other BIGINT",
    )
    assignments = candidates.distinct().withColumns(
        tiles.assign_tile(F.lit(0), F.col("block"), F.col("other"))
    )
    return _verify_links(rows, nodes, assignments, rule)


def _verify_links(
    rows: DataFrame, nodes: DataFrame, assignments: DataFrame, rule: JaccardRule
) -> DataFrame:
    """Verify the candidate pairs in each tile of ``assignments`` and return a link summary."""
    with_texts = (
        assignments.select("node", "tile", "side")
        .join(nodes.select("node", "copies", "signature"), "node")
        .join(rows.select(F.col("row_id").alias("node"), _text().alias("text")), "node")
    )
    return stored(
        tiles.map_tiles(
            with_texts, partial(_verify_batch, rule=rule), tiles.LINK_SUMMARY
        ),
        "verified",
    )


def _assign_random_blocks(oversized: DataFrame, block_bytes: int) -> DataFrame:
    """Assign each node to a random block in each of its two largest oversized buckets, or twice if it has only one.

    Nodes are compared only within a block. Blocks share nodes, so these links suffice to connect a large cluster.
    """
    by_size = F.sort_array(F.collect_list(F.struct("size", "bucket")), asc=False)[
        "bucket"
    ].alias("buckets")
    largest_two = F.posexplode(F.slice(F.concat("buckets", "buckets"), 1, 2)).alias(
        "deal", "bucket"
    )
    node_buckets = (
        oversized.groupBy("node", "load")
        .agg(by_size)
        .select("node", "load", largest_two)
    )
    block_counts = node_buckets.groupBy("bucket").agg(
        _num_parts(F.col("load"), block_bytes).alias("blocks")
    )
    tile = F.xxhash64(
        "bucket", F.pmod(F.xxhash64("node", "deal"), F.col("blocks"))
    ).alias("tile")
    assignments = lookup(node_buckets, block_counts, ["bucket"]).select(
        "node", tile, F.lit(tiles.BOTH).alias("side")
    )
    return stored(assignments.distinct(), "dealt")


def _split_buckets_by_component(
    oversized: DataFrame, clusters: DataFrame, block_bytes: int
) -> DataFrame:
    """Re-split oversized buckets. The largest cluster in each gets the last parts, compared only with the others."""
    members = oversized.join(clusters, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    cluster_sizes = members.groupBy("bucket", "root").count().groupBy("bucket")
    in_largest = F.col("root") == F.col("crowd")
    with_largest = lookup(
        members,
        cluster_sizes.agg(F.max(F.struct("count", "root"))["root"].alias("crowd")),
        ["bucket"],
    )
    part_counts = with_largest.groupBy("bucket").agg(
        _num_parts(F.when(in_largest, F.col("load")), block_bytes).alias("inner"),
        _num_parts(F.when(~in_largest, F.col("load")), block_bytes).alias("outer"),
    )
    inner, outer = F.col("inner"), F.col("outer")
    part = F.when(in_largest, outer + tiles.hash_partition_node(inner)).otherwise(
        tiles.hash_partition_node(outer)
    )
    parts = F.when(in_largest, outer).otherwise(outer + inner)
    return lookup(with_largest, part_counts, ["bucket"]).select(
        "node", "bucket", "size", part.alias("part"), parts.alias("parts")
    )


def _text() -> Column:
    """Return the row's text. A non-empty text without words is hex-encoded as a single token."""
    text = F.col("row")["text"]
    hex_token = F.when(text != "", F.concat(F.lit("§"), F.hex(text)))
    return F.when(text.rlike(arrays.WORD_PATTERN), text).otherwise(hex_token)


def _minhash_sketch(rule: JaccardRule) -> Column:
    """Return a 128-bit ``digest`` and banded MinHash ``signature`` of a text's shingles, or null if it has none."""

    @F.arrow_udf("digest BINARY, signature ARRAY<BIGINT>")
    def sketch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [sketch_chunk(texts[chunk]) for chunk in arrays.slices_by_text_size(texts)]
        )

    def sketch_chunk(texts: pa.Array) -> pa.Array:
        shingles, all_sizes = rule.shingles(texts)
        sizes = all_sizes[all_sizes > 0]
        sums = [
            np.add.reduceat(hashes, arrays.counts_to_offsets(sizes)[:-1])
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        row_offsets = np.arange(len(sizes) + 1, dtype=np.int32)
        digests = arrays.binary_array(np.column_stack(sums).ravel(), 2 * row_offsets)
        bands = rule.signatures(shingles, sizes).view(np.int64)
        signatures = pa.ListArray.from_arrays(
            row_offsets * bands.shape[1], bands.ravel()
        )
        sketches = pa.StructArray.from_arrays(
            [digests, signatures], ["digest", "signature"]
        )
        return sketches.take(
            pa.array(np.cumsum(all_sizes > 0) - 1, mask=all_sizes == 0)
        )

    return sketch(_text())


def _lsh_buckets() -> Column:
    return F.transform("signature", lambda band, band_idx: F.xxhash64(band_idx, band))


def _num_parts(load: Column, block_bytes: int) -> Column:
    """Return the number of parts to split a group into, ignoring nodes with a null ``load``."""
    return F.least(F.count(load), F.ceil(F.sum(load) / block_bytes))


def _bucket_memberships(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Return a row per ``node`` and shared ``bucket``, with bucket ``size``, ``part`` and ``parts`` to compare with."""
    members = nodes.select("node", "load", F.explode(_lsh_buckets()).alias("bucket"))
    sizes = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        _num_parts(F.col("load"), block_bytes).alias("parts"),
    )
    memberships = lookup(
        members.drop("load"), sizes.filter("size > 1"), ["bucket"], "inner"
    )
    return memberships.withColumn("part", tiles.hash_partition_node(F.col("parts")))


def _assign_bucket_tiles(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Assign each node a ``block`` and replicate the node to the tiles of each of its shared buckets.

    Each node's buckets are ranked by size. ``ranks`` holds the rank for each band, and ``rank`` for the current bucket.
    """
    by_size = F.sort_array(F.collect_list(F.struct("size", "bucket", "part", "parts")))
    largest = F.element_at("shared", -1)
    block = F.xxhash64(largest["bucket"], largest["part"])
    ranks = let(
        F.col("shared.bucket"),
        lambda ranked: F.transform(
            _lsh_buckets(), lambda bucket: F.array_position(ranked, bucket) - 1
        ),
    )
    node_buckets = (
        memberships.groupBy("node")
        .agg(by_size.alias("shared"))
        .join(nodes, "node")
        .withColumns({"block": block, "ranks": ranks.cast("array<smallint>")})
        .select(
            "node",
            "signature",
            "block",
            "ranks",
            F.posexplode("shared").alias("rank", "one"),
        )
        .select(
            "node",
            "signature",
            "block",
            "ranks",
            "rank",
            "one.bucket",
            "one.part",
            "one.parts",
        )
    )
    return tiles.replicate_to_tiles(node_buckets, "bucket", F.col("part")).drop(
        "bucket", "part"
    )


def _signature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["signature"].flatten().to_numpy().view(np.uint16).reshape(len(batch), -1)
    )


def _find_candidates(
    batch: pa.RecordBatch, rule: JaccardRule
) -> Iterator[pa.RecordBatch]:
    """Pair each node with every block in which it has a candidate that passes Bayesian pruning."""
    node, tile, side, rank = (
        batch[name].to_numpy() for name in ("node", "tile", "side", "rank")
    )
    blocks, block_idx = np.unique(batch["block"].to_numpy(), return_inverse=True)
    signatures = _signature_matrix(batch)
    packed_pairs = []
    bands = signatures.view(np.int64)
    is_larger = batch["ranks"].flatten().to_numpy().reshape(bands.shape) > rank[:, None]
    for left, right in tiles.iter_candidate_pairs(tile, side):
        # Test each pair only once, in its largest shared bucket.
        is_largest_shared = ~((bands[left] == bands[right]) & is_larger[left]).any(
            axis=1
        )
        left, right = rule.prune(
            signatures, left[is_largest_shared], right[is_largest_shared]
        )
        packed_pairs.append(
            arrays.distinct(
                np.concatenate(
                    (left << 32 | block_idx[right], right << 32 | block_idx[left])
                )
            )
        )
    row_idx, other_block_idx = np.divmod(
        arrays.distinct(np.concatenate(packed_pairs)), 1 << 32
    )
    yield pa.record_batch(
        {
            "node": node[row_idx],
            "block": blocks[block_idx[row_idx]],
            "other": blocks[other_block_idx],
        }
    )


def _verify_batch(batch: pa.RecordBatch, rule: JaccardRule) -> Iterator[pa.RecordBatch]:
    signatures = _signature_matrix(batch)
    tile = batch["tile"].to_numpy()
    side = batch["side"].to_numpy()

    def iter_links() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for tile_slice in tiles.iter_tile_slices(batch):
            similarity = pairwise_jaccard(*rule.shingles(batch["text"][tile_slice]))
            for pairs in tiles.iter_candidate_pairs(tile[tile_slice], side[tile_slice]):
                left, right = rule.prune(signatures[tile_slice], *pairs)
                is_linked = similarity[left, right] >= rule.threshold
                yield tile_slice.start + left[is_linked], tile_slice.start + right[
                    is_linked
                ]

    yield tiles.summarize_links(batch, iter_links())
