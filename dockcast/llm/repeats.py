"""Exact substring deduplication of a corpus using suffix arrays.

Suffixes are bucketed by their *anchor*, a minimizer: the smallest hash of any 32-byte substring of the
suffix's first window. Identical windows have the same anchor, so duplicates always share a bucket. Adjacent
suffixes usually share an anchor too, so they are shuffled together as one block of text.

1. Shuffle the anchors without the text. Drop blocks that are alone in their bucket, as they have no duplicates.
2. Extract the remaining candidate blocks from their texts. Only the earliest of identical blocks is needed.
3. Build a suffix array over one bounded batch of buckets at a time (``suffix_array``). Identical windows are
   adjacent in it, and the first occurrence of each is emitted.
4. Remove all other windows of the candidate blocks from their documents, as they are duplicates.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dockcast.llm.arrays import (
    rebatch_by_text_size,
    distinct,
    sliding_uint64,
    mix64,
    concat_ranges,
    run_starts,
    text_bytes,
    rebatch_by_key,
)
from dockcast.llm.expressions import gaps_between, let, slice_spans, span
from dockcast.llm.frames import (
    with_row_id,
    stored,
    unpacked,
    row_struct,
    with_struct_fields,
)
from dockcast.llm.suffix_array import sorted_suffix_buckets

_ANCHOR_BYTES = 32
# Odd hash multipliers, one per 8-byte word of an anchor.
_ANCHOR_FACTORS = (
    0x9E3779B97F4A7C15,
    0xC2B2AE3D27D4EB4F,
    0xD6E8FEB86659FD93,
    0xA0761D6478BD642F,
)
_HASH_BATCH_SIZE = 1 << 15
_MAX_BLOCK_WINDOWS = 256
_MAX_ID = 2**63 - 1


def remove_repeats(
    docs: DataFrame, window: int = 100, max_bucket_blocks: int = 2048
) -> DataFrame:
    """Remove every byte covered by a substring of ``window`` bytes that also occurs earlier in the corpus.

    An occurrence is earlier if it has a smaller ``doc_id``, or a smaller offset in the same document. Substrings
    are matched against the original input, may overlap, and never cross documents. Every row is returned with
    two additional columns, which replace any of the same name:

    - ``removed``: the maximal removed spans as ``start`` and exclusive ``end``, in UTF-8 bytes
    - ``kept``: the remaining bytes, which may end or resume in the middle of a character

    Null text is treated as empty. Null ids sort last and ties are broken by input order, so duplicate rows are
    deduplicated like any other text. Texts may be of any length, and empty input produces empty output.
    Buckets with more than ``max_bucket_blocks`` blocks are split by window hash; results remain exact.
    """
    if window < _ANCHOR_BYTES:
        raise ValueError(f"The window must be at least {_ANCHOR_BYTES} bytes.")
    corpus = with_row_id(docs.select(row_struct(docs)), "corpus")
    candidates = stored(_find_candidate_windows(corpus, window), "suspects")
    blocks = stored(
        _extract_candidate_blocks(corpus.join(candidates, "row_id"), window), "blocks"
    )
    first_occurrences = (
        _split_large_buckets(blocks, window, max_bucket_blocks)
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(
            partial(_first_occurrences, window=window),
            "row_id BIGINT, start INT, end INT",
        )
        .groupBy("row_id")
        .agg(F.collect_list(F.struct("start", "end")).alias("firsts"))
    )
    duplicates = candidates.join(first_occurrences, "row_id", "left").select(
        "row_id", _repeated_spans(window).alias("repeated")
    )
    annotated = corpus.join(stored(duplicates, "repeated"), "row_id", "left")
    return unpacked(with_struct_fields(annotated, _remove_spans()), "removed", "kept")


def _data() -> Column:
    return F.coalesce(F.col("row")["text"], F.lit("")).cast("binary")


def _find_candidate_windows(corpus: DataFrame, window: int) -> DataFrame:
    """Return, per document, the ranges of window offsets whose anchor occurs more than once in the corpus."""
    runs = corpus.select("row_id", "row.text").mapInArrow(
        partial(_anchor_runs, window=window),
        "anchor BIGINT, row_id BIGINT, start INT, end INT, repeats_in_batch BOOLEAN, salt INT",
    )
    repeats_across_batches = F.count("*").over(Window.partitionBy("anchor", "salt")) > 1
    return (
        runs.withColumn("suspect", F.col("repeats_in_batch") | repeats_across_batches)
        .filter("suspect")
        .groupBy("row_id")
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "anchor"))).alias(
                "suspects"
            )
        )
    )


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Split the windows of each text into runs that share an anchor.

    Only the first run of each anchor in a batch needs to be compared across batches. The rest are salted to
    avoid skew, so that a very common passage does not send all of its occurrences to one task.
    """
    for batch in rebatch_by_text_size(batches):
        data, offsets = text_bytes(batch["text"])
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        if np.array_equal(window_ends, offsets[:-1]):
            continue
        change_offsets, anchor_values, repeat_offsets = _anchor_changes(data, window)
        boundaries = distinct(np.concatenate((change_offsets, offsets, window_ends)))
        block_counts = (np.diff(boundaries) - 1) // _MAX_BLOCK_WINDOWS + 1
        starts = np.repeat(
            boundaries[:-1], block_counts
        ) + _MAX_BLOCK_WINDOWS * concat_ranges(0, block_counts)
        ends = np.append(starts[1:], boundaries[-1])
        doc_idx = np.searchsorted(offsets, starts, "right") - 1
        in_bounds = starts < window_ends[doc_idx]
        starts = starts[in_bounds]
        ends = ends[in_bounds]
        doc_idx = doc_idx[in_bounds]

        anchors = anchor_values[
            np.searchsorted(change_offsets, starts, "right") - 1
        ].view(np.int64)
        _, first_idx, inverse, counts = np.unique(
            anchors, return_index=True, return_inverse=True, return_counts=True
        )
        row_ids = batch["row_id"].to_numpy()[doc_idx]
        salts = (mix64((row_ids + starts).view(np.uint64)) >> np.uint64(48)).astype(
            np.int32
        ) + 1
        salts[first_idx] = 0
        repeats_in_run = np.searchsorted(repeat_offsets, starts) < np.searchsorted(
            repeat_offsets, ends
        )
        yield pa.record_batch(
            {
                "anchor": anchors,
                "row_id": row_ids,
                "start": (starts - offsets[doc_idx]).astype(np.int32),
                "end": (ends - offsets[doc_idx]).astype(np.int32),
                "repeats_in_batch": (counts[inverse] > 1) | repeats_in_run,
                "salt": salts,
            }
        )


def _anchor_changes(data: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Return the window offsets where the anchor changes, its new values, and the offsets where it repeats.

    An anchor repeats when one occurrence slides out of the window but the next window contains another.
    """
    words = sliding_uint64(data, 1)
    hashes_per_window = window - _ANCHOR_BYTES + 1
    change_offsets = []
    anchor_values = []
    repeat_offsets = []
    for start in range(0, len(data) - window + 1, _HASH_BATCH_SIZE):
        # Include one extra window to detect an anchor change at the batch boundary.
        num_windows = min(_HASH_BATCH_SIZE, len(data) - window + 1 - start) + 1
        mixed = words[start : start + num_windows + window - 8].copy()
        mixed ^= mixed >> np.uint64(29)
        terms = (
            mixed[8 * i : 8 * i + num_windows + hashes_per_window - 1] * np.uint64(f)
            for i, f in enumerate(_ANCHOR_FACTORS)
        )
        rolling_min = hashes = sum(terms)
        width = 1
        while width < hashes_per_window:
            step = min(width, hashes_per_window - width)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            width = width + step

        is_unchanged = rolling_min[1:] == rolling_min[:-1]
        change_idx = np.flatnonzero(np.concatenate(([start == 0], ~is_unchanged)))
        change_offsets.append(start + change_idx)
        anchor_values.append(rolling_min[change_idx])
        repeat_offsets.append(
            start
            + np.flatnonzero(
                is_unchanged & (hashes[: num_windows - 1] == rolling_min[:-1])
            )
        )
    return tuple(map(np.concatenate, (change_offsets, anchor_values, repeat_offsets)))


def _extract_candidate_blocks(candidate_docs: DataFrame, window: int) -> DataFrame:
    """Return one row per candidate block of text, with its anchor and its position in the corpus."""

    def extract_blocks(data: Column) -> Column:
        def with_block(run: Column) -> Column:
            return run.withField(
                "block",
                data.substr(run["start"] + 1, run["end"] - run["start"] + window - 1),
            )

        return F.transform("suspects", with_block)

    doc_order = F.coalesce(F.col("row")["doc_id"].cast("bigint"), F.lit(_MAX_ID)).alias(
        "doc_order"
    )
    # Drop the full text before exploding, or it would be copied for every block.
    doc_blocks = candidate_docs.select(
        doc_order, "row_id", let(_data(), extract_blocks).alias("blocks")
    )
    return doc_blocks.select("doc_order", "row_id", F.inline("blocks")).drop("end")


def _deduplicate_blocks(blocks: DataFrame) -> DataFrame:
    """Keep the first occurrence of each block. Partial aggregation combines duplicates before the shuffle."""
    first_position = F.min(F.struct("doc_order", "row_id", "start")).alias("place")
    return (
        blocks.groupBy("anchor", "block")
        .agg(first_position)
        .select("anchor", "block", "place.*")
    )


def _split_large_buckets(blocks: DataFrame, window: int, max_blocks: int) -> DataFrame:
    """Split skewed buckets by window hash. Skew arises when, for example, a common line has many contexts."""
    skewed_anchors = stored(
        blocks.groupBy("anchor")
        .count()
        .filter(F.col("count") > max_blocks)
        .select("anchor"),
        "crowded",
    )
    window_bytes = F.col("block").substr(F.col("shift") + 1, F.lit(window))
    windows = (
        _deduplicate_blocks(blocks.join(skewed_anchors, "anchor", "semi"))
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("block") - window))
        )
        .withColumns(
            {
                "anchor": F.xxhash64(window_bytes),
                "block": window_bytes,
                "start": F.col("start") + F.col("shift"),
            }
        )
    )
    return blocks.join(skewed_anchors, "anchor", "anti").unionByName(
        _deduplicate_blocks(windows)
    )


def _first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Sort the suffixes of complete buckets and yield the ranges of windows that are first occurrences."""
    for blocks in rebatch_by_key(batches, "anchor"):
        # In corpus order, the first occurrence of a block or window is the one with the smallest offset.
        blocks = blocks.sort_by(
            [(name, "ascending") for name in ("doc_order", "row_id", "start")]
        )
        blocks = blocks.take(
            np.unique(blocks["block"].dictionary_encode().indices, return_index=True)[1]
        )
        data, offsets = text_bytes(blocks["block"])
        windows = sliding_window_view(data, window)
        is_first = np.zeros(len(data) + 1, bool)
        for suffixes in sorted_suffix_buckets(
            data, concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)
        ):
            group_starts = run_starts(windows[suffixes].view(f"S{window}").ravel())
            is_first[np.minimum.reduceat(suffixes, group_starts) + 1] = True

        starts, ends = np.flatnonzero(is_first[1:] != is_first[:-1]).reshape(-1, 2).T
        block_idx = np.searchsorted(offsets, starts, "right") - 1
        shift = blocks["start"].to_numpy()[block_idx] - offsets[block_idx]
        yield pa.record_batch(
            {
                "row_id": blocks["row_id"].take(block_idx),
                "start": (starts + shift).astype(np.int32),
                "end": (ends + shift).astype(np.int32),
            }
        )


def _repeated_spans(window: int) -> Column:
    """Return the byte spans of candidate windows (``suspects``) that are not first occurrences (``firsts``).

    First occurrences are a subset of the candidates, so the sorted endpoints of both alternate between the
    starts and ends of their set difference.
    """

    def get_endpoints(col_name: str) -> Column:
        return F.coalesce(
            F.concat(F.col(col_name)["start"], F.col(col_name)["end"]), F.array()
        )

    def to_spans(endpoints: Column) -> Column:
        start_indices = F.filter(
            F.sequence(F.lit(0), F.size(endpoints) - 1, F.lit(2)),
            lambda i: endpoints[i] < endpoints[i + 1],
        )
        return F.transform(
            start_indices, lambda i: span(endpoints[i], endpoints[i + 1] + window - 1)
        )

    return let(
        F.sort_array(F.concat(get_endpoints("suspects"), get_endpoints("firsts"))),
        to_spans,
    )


def _remove_spans() -> Column:
    """Return a struct of the merged ``repeated`` spans (``removed``) and the remaining bytes (``kept``)."""

    def build_result(gaps: Column) -> Column:
        next_gaps = F.slice(gaps, 2, F.size(gaps))
        removed_spans = F.transform(
            next_gaps, lambda gap, i: span(gaps[i]["end"], gap["start"])
        )
        kept_bytes = F.concat_ws(
            "", slice_spans(_data(), gaps).cast("array<string>")
        ).cast("binary")
        return F.struct(removed_spans.alias("removed"), kept_bytes.alias("kept"))

    return let(
        gaps_between(F.coalesce("repeated", F.array()), F.length(_data())), build_result
    )
