"""Pack documents into training sequences with best-fit-decreasing bin packing, avoiding unnecessary splits.

Best fit depends only on a chunk's length and a bin's remaining capacity, so the packing plan for the whole corpus
can be computed from a histogram of chunk lengths, with equal-length chunks and equally filled bins grouped into
runs. The plan size depends on the capacity, not the corpus size. Each chunk is then assigned a position by its rank.
"""

import os
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import (
    binary_array,
    counts_to_offsets,
    rebatch_by_text_size,
    parent_indices,
    concat_ranges,
)
from dockcast.llm.frames import (
    create_lookup_table,
    with_row_id,
    with_global_rank,
    unpacked,
    row_struct,
)
from dockcast.llm.tokens import Encoder

SEQUENCE_TOKENS = 2048


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer file under the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenize each row's ``text``, append ``end_id``, and split it into chunks of at most ``capacity`` tokens.

    Only a document's first chunk can be shorter than ``capacity``. Each output row has ``doc_id``, the chunk index
    ``piece``, the chunk's ``start`` and ``length`` in tokens, and its token ``ids`` as little-endian uint32 values.
    Null or empty text yields only ``end_id``. Rows with null or duplicate ids are chunked independently, other
    columns are ignored, and empty input yields no rows. The tokenizer file is broadcast to the executors.
    """
    tokenizer = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text("utf-8")}
    )
    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        partial(_chunk_batches, tokenizer=tokenizer, capacity=capacity, end_id=end_id),
        "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY",
    )


def pack_best_fit(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add or replace each chunk's ``sequence_id`` and ``offset`` within that sequence, both contiguous from 0.

    The result matches a single best-fit-decreasing pass over all chunks, regardless of partitioning. Ties on
    ``length`` are broken by a hash of the row, and duplicate rows each get their own position.
    Raises ``ValueError`` if any length is null or outside the range 1 to ``capacity``.
    """
    wrapped = chunks.select(row_struct(chunks), F.col("length").cast("bigint"))
    rows = with_row_id(wrapped.withColumn("lot", F.xxhash64("row")), "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(rows.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces do not have a length from 1 to {capacity}."
        )
    runs = create_lookup_table(
        chunks.sparkSession, plan_packing(length_counts, capacity), *PackingRun._fields
    )

    ranked = with_global_rank(
        rows.drop("row").withColumn("spare", capacity - F.col("length")),
        "spare",
        "lot",
        "row_id",
    )
    index_in_run = F.col("rank") - F.col("first_rank")
    assignments = (
        ranked.join(runs, "length")
        .filter(index_in_run.between(0, F.col("bins") * F.col("per_bin") - 1))
        .select(
            "row_id",
            (
                F.col("first_bin")
                + F.call_function("div", index_in_run, F.col("per_bin"))
            ).alias("sequence_id"),
            (F.col("filled") + index_in_run % F.col("per_bin") * F.col("length")).alias(
                "offset"
            ),
        )
    )
    return unpacked(rows.join(assignments, "row_id"), "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with the chunks' ``offsets`` and ``doc_ids`` for masking."""
    chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    token_ids = F.aggregate(
        "parts", F.lit(b""), lambda acc, chunk: F.concat(acc, chunk["ids"])
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            F.col("parts.offset").alias("offsets"),
            F.col("parts.doc_id").alias("doc_ids"),
        )
    )


class PackingRun(NamedTuple):
    """Equal-length chunks from ``first_rank`` on, assigned ``per_bin`` each to consecutive, equally filled bins."""

    length: int
    first_rank: int
    first_bin: int
    bins: int
    per_bin: int
    filled: int


class OpenBins:
    """Ranges of open bins, keyed by remaining capacity and indexed by a max segment tree."""

    def __init__(self, capacity: int):
        self._leaves = 1 << capacity.bit_length()
        self._largest = [0] * (2 * self._leaves)
        self._ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def tightest(self, length: int) -> int | None:
        """Return the smallest remaining capacity that fits ``length``, or None. Runs in logarithmic time."""
        if self._largest[1] < length:
            return None
        node = 1
        while node < self._leaves:
            node = 2 * node if self._largest[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def add(self, free_space: int, first_bin: int, num_bins: int) -> None:
        if free_space and num_bins:
            self._ranges[free_space].append((first_bin, num_bins))
            self._update(free_space)

    def take(self, free_space: int) -> tuple[int, int]:
        bin_range = self._ranges[free_space].pop()
        self._update(free_space)
        return bin_range

    def _update(self, free_space: int) -> None:
        node = self._leaves + free_space
        self._largest[node] = free_space if self._ranges[free_space] else 0
        while node := node // 2:
            self._largest[node] = max(
                self._largest[2 * node], self._largest[2 * node + 1]
            )


def plan_packing(length_counts: Mapping[int, int], capacity: int) -> list[PackingRun]:
    """Compute a best-fit-decreasing packing plan from the number of chunks of each length.

    Adding a chunk only reduces a bin's free space, so it stays the best fit for that length until no more fit.
    """
    open_bins, runs, rank = OpenBins(capacity), [], 0
    # Empty bins have the most free space, so one is used only when no partially filled bin fits.
    open_bins.add(capacity, 0, sum(length_counts.values()))
    for length, remaining in sorted(length_counts.items(), reverse=True):
        while remaining:
            free_space = open_bins.tightest(length)
            first_bin, available_bins = open_bins.take(free_space)
            per_bin = min(free_space // length, remaining)
            num_bins = min(available_bins, remaining // per_bin)
            runs.append(
                PackingRun(
                    length, rank, first_bin, num_bins, per_bin, capacity - free_space
                )
            )
            open_bins.add(free_space, first_bin + num_bins, available_bins - num_bins)
            open_bins.add(free_space - per_bin * length, first_bin, num_bins)
            rank = rank + num_bins * per_bin
            remaining = remaining - num_bins * per_bin
    return runs


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
    worker_state = tokenizer.value
    if "encoder" not in worker_state:
        worker_state["encoder"] = Encoder(worker_state["definition"])
    for batch in rebatch_by_text_size(batches):
        token_ids, doc_offsets = worker_state["encoder"].encode(batch["text"])
        token_counts = np.diff(doc_offsets) + 1
        chunk_counts = (token_counts + capacity - 1) // capacity
        doc_idx = parent_indices(chunk_counts)
        chunk_idx = concat_ranges(0, chunk_counts)
        ends = (
            token_counts[doc_idx] - (chunk_counts[doc_idx] - 1 - chunk_idx) * capacity
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_idx),
                "piece": chunk_idx.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": binary_array(
                    np.insert(token_ids, doc_offsets[1:], end_id),
                    counts_to_offsets(lengths),
                ),
            }
        )
