"""Tests for phrase search and contamination scoring, using a brute-force scan as the reference."""

import random
from collections import Counter

import pytest

from dockcast.llm.decontamination import score_contamination, drop_contaminated
from dockcast.llm.phrase_index import PhraseIndex
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def reference_hits(text, items, window, slop):
    """Return the (item ID, word position) pairs covered by phrase matches."""
    words, hits = tokenize_words(text), set()
    for item_id, item in items:
        item_words = tokenize_words(item)
        size = min(window or len(item_words), len(item_words))
        for phrase in {
            tuple(item_words[pos : pos + size])
            for pos in range(len(item_words) - size + 1)
        } - {()}:
            for start in (pos for pos, word in enumerate(words) if word == phrase[0]):
                candidates = enumerate(words[start : start + size + slop], start)
                positions = [
                    next((pos for pos, word in candidates if word == term), None)
                    for term in phrase
                ]
                if None not in positions:
                    hits |= {(item_id, pos) for pos in range(start, positions[-1] + 1)}
    return frozenset(hits)


@pytest.mark.parametrize("window, slop", [(None, 0), (4, 0), (None, 2), (5, 1)])
def test_search_matches_brute_force_scan(spark, tmp_path, window, slop):
    rng = random.Random(0)
    texts = [" ".join(rng.choices("aaabbcdé", k=rng.randint(0, 60))) for _ in range(60)]
    rows = [
        *enumerate(texts + EDGE_CASE_TEXTS),
        (None, texts[0]),
        (1, texts[1]),
        (1, texts[2]),
    ]
    items = [(n, ", ".join(rng.choices("AaBbcdéz", k=1 + n % 9))) for n in range(25)]
    items += [(30, None), (31, "?"), (32, "x y")]

    PhraseIndex.build(
        documents(spark, rows), str(tmp_path / "index"), segment_bytes=500
    )
    result = PhraseIndex.load(spark, str(tmp_path / "index")).search(
        benchmark(spark, items), window, slop, block_bytes=200
    )
    assert Counter(
        (
            row.doc_id,
            row.n_words,
            frozenset(
                (m.item_id, pos) for m in row.matches for pos in range(m.start, m.end)
            ),
        )
        for row in result.collect()
    ) == Counter(
        (doc_id, len(tokenize_words(text)), reference_hits(text, items, window, slop))
        for doc_id, text in rows
    )


def test_contamination_boundary_cases(spark):
    item = " ".join(f"w{n}" for n in range(20))
    first_13, first_12 = (" ".join(item.split()[:count]) for count in (13, 12))
    items = [(1, item), (1, item), (2, "Short ITEM"), (None, "nameless"), (3, None)]
    cases = [
        (f"{first_13.upper()} {generate_text(1, 247)}", (260, 13, [1], True)),
        (f"{first_13} {generate_text(1, 248)}", (261, 13, [1], False)),
        (first_12, (12, 0, [], False)),
        ("w12 short", (2, 0, [], False)),
        (f"item {item}; short-item!", (23, 22, [1, 2], True)),
        ("nameless", (1, 1, [], True)),
        (None, (0, 0, [], False)),
        (f"{generate_text(2, 200_000)} {item}", (200_020, 20, [1], False)),
    ]
    docs = with_clashing_columns(documents(spark, enumerate(text for text, _ in cases)))
    report = score_contamination(
        docs, with_clashing_columns(benchmark(spark, items))
    ).orderBy("doc_id")
    actual = report.select("n_words", "n_hit", "item_ids", "contaminated").collect()
    assert list(map(tuple, actual)) == [expected for _, expected in cases]


def test_drop_contaminated_keeps_clean_rows_with_duplicate_ids(spark):
    item = generate_text(1, 30)
    clean_rows = [
        (1, generate_text(2, 30)),
        (1, generate_text(2, 30)),
        (None, apply_random_edits(item, 0, 15)),
        (2, None),
    ]
    docs = with_clashing_columns(
        documents(spark, [(1, item), (None, item), (3, item), (3, item), *clean_rows])
    )
    result = drop_contaminated(docs, benchmark(spark, [(0, item)]))
    assert result.columns == docs.columns
    assert Counter(map(tuple, result.select("doc_id", "text").collect())) == Counter(
        clean_rows
    )


def test_handles_empty_input(spark):
    assert (
        score_contamination(documents(spark, []), benchmark(spark, [(0, "a")])).count()
        == 0
    )
    assert score_contamination(
        documents(spark, [(0, "a b")]), benchmark(spark, [])
    ).select("n_words", "n_hit").first() == (2, 0)
    assert (
        score_contamination(documents(spark, [(0, None)]), benchmark(spark, [(0, "a")]))
        .first()
        .n_words
        == 0
    )
