"""Tests for suffix sorting and substring deduplication against naive sort- and set-based references."""

import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm.repeats import remove_repeats
from dockcast.llm.suffix_array import COVER, PERIOD, sorted_suffix_buckets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)


def reference_remove_repeats(rows, window=100):
    seen, result = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        result.append(
            (
                doc_id,
                spans,
                bytes(
                    byte
                    for byte, is_duplicate in zip(data, duplicate_mask)
                    if not is_duplicate
                ),
            )
        )
    return result


def run_remove_repeats(docs_df, **options):
    return Counter(
        (r.doc_id, tuple(map(tuple, r.removed)), bytes(r.kept))
        for r in remove_repeats(docs_df, **options).collect()
    )


def test_difference_cover_generates_all_residues():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.tuples(
            st.sampled_from([b"a", b"ab", b"\0", b"\xffa\0", b"abc" * 11]),
            st.integers(1, 70),
        ),
        min_size=1,
        max_size=6,
    ),
    st.sampled_from([16, 200, 10_000]),
)
def test_concatenated_buckets_equal_suffix_array(runs, bucket_suffixes):
    data = b"".join(pattern * count for pattern, count in runs)
    buckets = sorted_suffix_buckets(
        np.frombuffer(data, np.uint8), np.arange(len(data)), bucket_suffixes
    )
    assert np.concatenate(list(buckets)).tolist() == sorted(
        range(len(data)), key=lambda start: data[start:]
    )


def test_removal_requires_full_window_match(spark):
    shared = "".join(f"{number:03d}," for number in range(25))
    rows = [(1, f"<{shared}>"), (2, f"[{shared}]"), (3, f"({shared[:99]})")]
    assert run_remove_repeats(documents(spark, rows)) == Counter(
        [
            (1, (), rows[0][1].encode()),
            (2, ((1, 101),), b"[]"),
            (3, (), rows[2][1].encode()),
        ]
    )


@pytest.mark.parametrize("options", [{}, {"max_bucket_blocks": 2}, {"window": 32}])
def test_edge_case_rows_match_reference(spark, options):
    passage = generate_text(1, 70)
    line = generate_text(2, 9)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(n, n % 30)} {passage} {generate_text(n + 50, n % 7)}"
            for n in range(10, 30)
        ),
        *(
            f"{generate_text(n % 5, 12)} {line} {generate_text(n, 20)}"
            for n in range(100, 130)
        ),
        *(apply_random_edits(generate_text(4, 300), n, 4) for n in range(5)),
        *(
            "=" * 100,
            "-" * 101,
            generate_text(5, 30) + "_" * 101 + generate_text(6, 30),
            "ab" * 3000,
            "é😀" * 90,
            "\0" * 300,
        ),
        *(
            passage + passage,
            generate_text(7, 10),
            generate_text(8, 10),
            generate_text(7, 10) + generate_text(8, 10),
            long_text,
            apply_random_edits(long_text, 0, 50),
        ),
    ]
    rows = [((7 * n) % 101 - 20, text) for n, text in enumerate(texts)]
    rows += [
        (None, passage),
        (None, generate_text(9, 40)),
        (None, generate_text(9, 40)),
        (500, generate_text(77, 40)),
        (500, generate_text(77, 40)),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert run_remove_repeats(docs_df, **options) == Counter(
        reference_remove_repeats(rows, options.get("window", 100))
    )


def test_handles_empty_table(spark):
    assert not run_remove_repeats(documents(spark, []))
