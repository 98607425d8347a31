"""Tests for tokenization and sequence packing against the reference tokenizer and naive best-fit decreasing."""

import os
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dockcast.llm.packing import (
    pack_best_fit,
    default_tokenizer,
    plan_packing,
    assemble_sequences,
    tokenize_and_chunk,
)
from dockcast.llm.tokens import Encoder
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

FRAGMENTS = [
    *"   \n\t\xa0\u2003\u3000\x85\x1c\0",
    *"'s ' the Étré 漢 😀 42 ?! <|endoftext|>".split(),
]


@cache
def tokenizer_and_encoder(name="byte_bpe_50k.json"):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")
    return Tokenizer.from_str(tokenizer_json), Encoder(tokenizer_json)


def reference_token_ids(text, name="byte_bpe_50k.json"):
    return (
        tokenizer_and_encoder(name)[0].encode(text or "", add_special_tokens=False).ids
    )


def reference_bin_fills(lengths, capacity):
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fill = max(
            (fill for fill in fills if fill + length <= capacity), default=0
        )
        if best_fill:
            fills.remove(best_fill)
        fills.append(best_fill + length)
    return sorted(fills)


def get_contiguous_bin_fills(placements):
    fills = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fills[sequence_id]
        fills[sequence_id] += length
    return sorted(fills.values())


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(max_size=20)
        | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    ids, offsets = tokenizer_and_encoder(name)[1].encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.integers(1, 40).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=80)
        )
    )
)
def test_packing_plan_matches_best_fit_decreasing(case):
    capacity, lengths = case
    placements = [
        (
            run.first_bin + i // run.per_bin,
            run.filled + i % run.per_bin * run.length,
            run.length,
        )
        for run in plan_packing(Counter(lengths), capacity)
        for i in range(run.bins * run.per_bin)
    ]
    assert Counter(length for *_, length in placements) == Counter(lengths)
    assert get_contiguous_bin_fills(placements) == reference_bin_fills(
        lengths, capacity
    )


def test_packing_plan_size_is_bounded_for_large_corpus():
    counts = dict(
        enumerate(np.random.default_rng(0).integers(10**9, size=2048).tolist(), 1)
    )
    assert len(plan_packing(counts, 2048)) < 10 * 2048


def test_edge_case_documents_round_trip_through_packing(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a" + " a" * 62,
        "a" + " a" * 63,
        generate_text(0, 5000),
        *(generate_text(n, n % 40) for n in range(90)),
    ]
    rows = [*enumerate(texts), (None, "no id"), (5, "a"), (5, "another")]
    packed = pack_best_fit(
        tokenize_and_chunk(
            with_clashing_columns(documents(spark, rows)), default_tokenizer(), 64
        ),
        64,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    chunks = packed.collect()

    expected = []
    for doc_id, text in rows:
        ids = [*reference_token_ids(text), 0]
        ends = range(len(ids) % 64 or 64, len(ids) + 1, 64)
        expected += [
            (doc_id, n, max(end - 64, 0), *ids[max(end - 64, 0) : end])
            for n, end in enumerate(ends)
        ]
    actual = [
        (
            c.doc_id,
            c.piece,
            c.start,
            *sequences[c.sequence_id][c.offset : c.offset + c.length],
        )
        for c in chunks
    ]
    assert Counter(actual) == Counter(expected)
    fills = get_contiguous_bin_fills(
        (c.sequence_id, c.offset, c.length) for c in chunks
    )
    assert fills == reference_bin_fills([c.length for c in chunks], 64)


def test_handles_empty_input(spark):
    assert (
        pack_best_fit(
            tokenize_and_chunk(documents(spark, []), default_tokenizer())
        ).count()
        == 0
    )


def test_rejects_invalid_chunk_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_best_fit(spark.sql("SELECT explode(array(NULL, 0, 1, 8, 9)) AS length"), 8)
