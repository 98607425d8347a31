"""A positional inverted index of a corpus, with phrase and proximity search.

The index is partitioned by document. A *segment* holds a few megabytes of whole documents, numbers their words
consecutively, and has one posting list per term. Posting lists are bounded by the segment size, even for frequent
terms, and building the index requires no shuffle. A search reads only the posting lists of its query terms.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dockcast.llm import arrays
from dockcast.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    run_starts,
)
from dockcast.llm.frames import stored

_DOCUMENT_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("text_hash", pa.int64()), ("n_words", pa.int64())]
)
# ``gaps`` holds a term's delta-encoded positions. The row with an empty term stores the segment's ``documents``.
_POSTINGS_SCHEMA = pa.schema(
    [
        ("segment", pa.int64()),
        ("term", pa.binary()),
        ("gaps", pa.binary()),
        ("documents", pa.list_(_DOCUMENT_TYPE)),
    ]
)
_CANDIDATE_BATCH_SIZE = 1 << 19


def text_hash() -> Column:
    """Return a hash of ``text`` that, together with ``doc_id``, identifies distinct rows of a corpus."""
    return F.xxhash64("text").alias("text_hash")


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted posting lists for every word in a corpus. Words are defined by ``arrays.WORD_PATTERN``."""

    postings: DataFrame

    @classmethod
    def build(
        cls, docs: DataFrame, path: str | None = None, segment_bytes: int = 4 << 20
    ) -> "PhraseIndex":
        """Index every row of ``docs``, writing to a new ``path`` or, by default, to the shared directory.

        Only ``doc_id`` and ``text`` are read. Null text has no words, and rows with null or duplicate ids are kept.
        """
        texts = docs.select(F.col("doc_id").cast("bigint"), text_hash(), "text")
        postings = texts.mapInArrow(
            partial(_build_inverted_index, segment_bytes=segment_bytes),
            from_arrow_schema(_POSTINGS_SCHEMA),
        )
        if path is None:
            return cls(stored(postings, "postings"))
        postings.write.parquet(path, compression="zstd")
        return cls.load(docs.sparkSession, path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PhraseIndex":
        return cls(spark.read.schema(from_arrow_schema(_POSTINGS_SCHEMA)).parquet(path))

    def search(
        self,
        items: DataFrame,
        window: int | None = None,
        slop: int = 0,
        block_bytes: int = 2 << 20,
    ) -> DataFrame:
        """Search every indexed row for the texts of ``items`` (``item_id``, ``text``).

        Each item is a single phrase or, if ``window`` is set, one phrase per sliding window of that many words.
        Shorter items still form one phrase, and items without words are ignored. A phrase matches where its words
        appear in order with at most ``slop`` intervening words in total. The shortest match from each start
        position is used.

        Returns ``doc_id``, ``text_hash``, ``n_words`` and ``matches`` for each indexed row. ``matches`` lists the
        matched spans as ``start`` and exclusive ``end`` word offsets plus ``item_id``. Overlapping or adjacent
        matches of the same item are merged into one span. Items are broadcast in blocks of about
        ``block_bytes``, and each block scans the index once.
        """
        items = (
            items.select("item_id", "text").where(F.col("text").isNotNull()).distinct()
        )
        num_blocks = max(
            1,
            math.ceil(
                (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes
            ),
        )
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks))
        block_results = [
            self._search_block(items.where(block_id == i), window, slop)
            for i in range(num_blocks)
        ]
        return (
            reduce(DataFrame.unionByName, block_results)
            .groupBy("segment", "place", *_DOCUMENT_TYPE.names)
            .agg(F.sort_array(F.flatten(F.collect_list("matches"))).alias("matches"))
            .drop("segment", "place")
        )

    def _search_block(
        self, items: DataFrame, window: int | None, slop: int
    ) -> DataFrame:
        spark = items.sparkSession
        phrases = _Phrases.of(items.toArrow(), window)
        query_terms = pa.table(
            {"term": pa.concat_arrays([phrases.terms, pa.array([b""])])}
        )
        broadcast_phrases = spark.sparkContext.broadcast(tuple(phrases))
        item_id_type = items.schema["item_id"].dataType.simpleString()
        return (
            self.postings.join(
                F.broadcast(spark.createDataFrame(query_terms)), "term", "semi"
            )
            .groupBy("segment")
            .applyInArrow(
                lambda segment: _search_segment(
                    segment, _Phrases(*broadcast_phrases.value), slop
                ),
                "segment BIGINT, place BIGINT, doc_id BIGINT, text_hash BIGINT, n_words BIGINT, "
                f"matches ARRAY<STRUCT<start: INT, end: INT, item_id: {item_id_type}>>",
            )
        )


def _build_inverted_index(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch_idx, batch in enumerate(
        arrays.rebatch_by_text_size(batches, segment_bytes)
    ):
        words, word_counts = arrays.tokenize_texts(batch["text"])
        encoded = words.dictionary_encode()
        entries = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | np.arange(len(words))
        )
        term_starts = run_starts(entries >> 32)
        positions = entries.astype("<u4")
        gaps = np.diff(positions, prepend=positions[:1])
        gaps[term_starts] = positions[term_starts]

        segment_id = TaskContext.get().partitionId() << 32 | batch_idx
        documents = pa.StructArray.from_arrays(
            [batch["doc_id"], batch["text_hash"], word_counts],
            fields=list(_DOCUMENT_TYPE),
        )
        segment_docs = pa.ListArray.from_arrays([0, len(batch)], documents)
        yield pa.record_batch(
            [[segment_id], [b""], [b""], segment_docs], schema=_POSTINGS_SCHEMA
        )
        postings = arrays.binary_array(gaps, np.append(term_starts, len(gaps)))
        null_docs = pa.nulls(len(term_starts), pa.list_(_DOCUMENT_TYPE))
        yield pa.record_batch(
            [
                np.full(len(term_starts), segment_id),
                encoded.dictionary,
                postings,
                null_docs,
            ],
            schema=_POSTINGS_SCHEMA,
        )


class _Phrases(NamedTuple):
    """Columnar query phrases. Phrase n is ``words[first[n] : first[n] + length[n]]``, from ``item_ids[item[n]]``."""

    item_ids: pa.Array
    terms: pa.Array
    words: np.ndarray
    item: np.ndarray
    first: np.ndarray
    length: np.ndarray

    @classmethod
    def of(cls, items: pa.Table, window: int | None) -> "_Phrases":
        words, word_counts = arrays.tokenize_texts(items["text"].combine_chunks())
        encoded = words.dictionary_encode()
        lengths = np.minimum(word_counts, window) if window else word_counts
        phrase_counts = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        item_idx = parent_indices(phrase_counts)
        starts = concat_ranges(counts_to_offsets(word_counts)[:-1], phrase_counts)
        term_ids = encoded.indices.to_numpy().astype(np.int64)
        return cls(
            items["item_id"].combine_chunks(),
            encoded.dictionary,
            term_ids,
            item_idx,
            starts,
            lengths[item_idx],
        )


class _PostingLists:
    """A segment's posting lists for the query terms, as one sorted array of packed (term id, position) keys."""

    def __init__(self, segment: pa.Table, terms: pa.Array):
        row_idx = pc.index_in(terms, segment["term"].combine_chunks())
        data, byte_offsets = arrays.text_bytes(
            segment["gaps"].take(row_idx).combine_chunks()
        )
        self.sizes = np.diff(byte_offsets) // 4
        self.starts = byte_offsets[:-1] // 4
        prefix_sums = counts_to_offsets(data.view("<u4"))
        term_ids = parent_indices(self.sizes)
        self._entries = np.append(
            term_ids << 32 | prefix_sums[1:] - prefix_sums[self.starts][term_ids],
            np.iinfo(np.int64).max,
        )

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self._entries[concat_ranges(self.starts[term_ids], self.sizes[term_ids])]
            & 0xFFFFFFFF
        )

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a sentinel past any segment's end."""
        next_entries = self._entries[
            np.searchsorted(self._entries, (term_ids << 32) + min_positions)
        ]
        return np.minimum(next_entries - (term_ids << 32), 1 << 32)


def _search_segment(segment: pa.Table, phrases: _Phrases, slop: int) -> pa.Table:
    documents = segment["documents"].combine_chunks().flatten()
    doc_offsets = counts_to_offsets(documents.field("n_words").to_numpy())
    empty = np.zeros(0, np.int64)
    item_idx, start, end = empty, empty, empty
    for phrase_idx, starts, ends in _find_occurrences(
        _PostingLists(segment, phrases.terms), phrases, doc_offsets, slop
    ):
        item_idx, start, end = _merge_spans(
            *map(
                np.append,
                (item_idx, start, end),
                (phrases.item[phrase_idx], starts, ends),
            ),
            doc_offsets,
        )

    order = np.argsort(start)
    item_idx = item_idx[order]
    start = start[order]
    end = end[order]
    doc_start = doc_offsets[np.searchsorted(doc_offsets, start, "right") - 1]
    columns = [
        (start - doc_start).astype(np.int32),
        (end - doc_start).astype(np.int32),
        phrases.item_ids.take(item_idx),
    ]
    matches = pa.StructArray.from_arrays(columns, ["start", "end", "item_id"])
    return pa.table(
        {
            "segment": pa.repeat(segment["segment"][0], len(documents)),
            "place": np.arange(len(documents)),
            **{name: documents.field(name) for name in _DOCUMENT_TYPE.names},
            "matches": pa.ListArray.from_arrays(
                np.searchsorted(start, doc_offsets).astype(np.int32), matches
            ),
        }
    )


def _find_occurrences(
    postings: _PostingLists, phrases: _Phrases, doc_offsets: np.ndarray, slop: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the phrase index, start and end of every match, processing candidates in bounded batches.

    Candidate start positions are generated from each phrase's rarest term, then filtered by checking that each other
    term, rarest first, is within ``slop`` of its expected offset. A final pass verifies word order and finds the end.
    """
    offsets = concat_ranges(0, phrases.length)
    phrase_starts = counts_to_offsets(phrases.length)[:-1]
    term_freq = postings.sizes[
        phrases.words[np.repeat(phrases.first, phrases.length) + offsets]
    ]
    offsets_by_freq = offsets[
        np.argsort(parent_indices(phrases.length) << 32 | term_freq)
    ]
    rarest_terms = phrases.words[phrases.first + offsets_by_freq[phrase_starts]]

    for batch_slice in arrays.slices_by_weight(
        postings.sizes[rarest_terms] * (slop + 1), _CANDIDATE_BATCH_SIZE
    ):
        phrase_idx = batch_slice.start + parent_indices(
            postings.sizes[rarest_terms[batch_slice]]
        )
        max_start = (
            postings.positions(rarest_terms[batch_slice])
            - offsets_by_freq[phrase_starts[phrase_idx]]
        )
        phrase_idx = np.repeat(phrase_idx, slop + 1)
        start = (max_start[:, None] - np.arange(slop + 1)).ravel()
        phrase_idx = phrase_idx[start >= 0]
        start = start[start >= 0]

        step = 1
        while step < phrases.length[phrase_idx].max(initial=0):
            offset = offsets_by_freq[
                phrase_starts[phrase_idx]
                + np.minimum(step, phrases.length[phrase_idx] - 1)
            ]
            positions = postings.next_position(
                phrases.words[phrases.first[phrase_idx] + offset], start + offset
            )
            within_slop = positions <= start + offset + slop
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
            step = step + 1

        first_term_matches = (
            postings.next_position(phrases.words[phrases.first[phrase_idx]], start)
            == start
        )
        phrase_idx = phrase_idx[first_term_matches]
        start = start[first_term_matches]
        length = phrases.length[phrase_idx]
        end = start + 1
        for offset in range(1, length.max(initial=0)):
            active = np.flatnonzero(offset < length)
            end[active] = (
                postings.next_position(
                    phrases.words[phrases.first[phrase_idx[active]] + offset],
                    end[active],
                )
                + 1
            )
        is_match = end <= np.minimum(
            start + length + slop,
            doc_offsets[np.searchsorted(doc_offsets, start, "right")],
        )
        yield phrase_idx[is_match], start[is_match], end[is_match]


def _merge_spans(
    item_idx: np.ndarray, start: np.ndarray, end: np.ndarray, doc_offsets: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent spans of the same item within each document."""
    order = np.argsort(item_idx << 32 | start)
    item_idx = item_idx[order]
    start = start[order]
    end = end[order]
    prev_max_end = np.concatenate(([-1], np.maximum.accumulate(item_idx << 32 | end)))[
        :-1
    ]
    gap = (item_idx << 32 | start) - prev_max_end
    group_starts = np.flatnonzero((gap > 0) | (gap == 0) & np.isin(start, doc_offsets))
    return (
        item_idx[group_starts],
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
    )
