"""Tests for the Jaccard join, near-duplicate vector search and connected components against all-pairs references."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from dockcast.llm import tiles
from dockcast.llm.components import components
from dockcast.llm.embeddings import near_duplicate_vectors, estimate_num_passes
from dockcast.llm.minhash import JaccardRule
from dockcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from dockcast.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    reference_components,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
    tokenize_words,
)


def reference_text_components(rows):
    def get_shingles(text):
        words = tokenize_words(text)
        return (
            {
                tuple(words[pos : pos + 5]) or text
                for pos in range(max(len(words) - 4, 1))
            }
            if text
            else set()
        )

    shingle_sets = [get_shingles(text) for _, text in rows]
    adjacency = [
        [bool(a) and 9 * len(a & b) >= 4 * (len(a) + len(b)) for b in shingle_sets]
        for a in shingle_sets
    ]
    return Counter(reference_components([doc_id for doc_id, _ in rows], adjacency))


def reference_vector_components(rows):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.divide(vector, math.hypot(*vector)) if is_valid else np.zeros(0)

    unit_vectors = [normalize(vector) for _, vector in rows]
    return Counter(
        reference_components(
            [i for i, _ in rows],
            [
                [len(a) == len(b) and bool(a @ b >= 0.95) for b in unit_vectors]
                for a in unit_vectors
            ],
        )
    )


def collect_vector_components(spark, rows, **options):
    df = create_small_dataframe(
        spark,
        [{"vec_id": i, "embedding": v} for i, v in rows],
        "vec_id BIGINT, embedding ARRAY<DOUBLE>",
    )
    result = near_duplicate_vectors(with_clashing_columns(df), **options)
    return Counter(
        map(tuple, result.select("vec_id", "component_id", "n_links", "kept").collect())
    )


@pytest.mark.parametrize("options", [{}, {"block_texts": 7, "block_bytes": 20_000}])
def test_text_components_match_all_pairs_reference(spark, options):
    vocab = [f"w{n}" for n in range(900)]
    long_text = generate_text(3, 40_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(apply_random_edits(generate_text(1, 200), n, 1 + n % 4) for n in range(60)),
        *[generate_text(1, 200)] * 30,
        *(" ".join(vocab[100 + 8 * n : 200 + 8 * n]) for n in range(40)),
        *(" ".join(vocab[:size]) for size in (54, 44, 43)),
        *(
            f"{generate_text(2, 60)} {generate_text(n, n % 25)}"
            for n in range(100, 150)
        ),
        *(
            "Few words",
            "few, WORDS!",
            "few words more",
            "???",
            long_text,
            apply_random_edits(long_text, 0, 300),
        ),
    ]
    rows = [((37 * n) % 223, text) for n, text in enumerate(texts)]
    rows += [
        (None, generate_text(1, 200)),
        (None, generate_text(5, 20)),
        (None, generate_text(6, 20)),
        (0, generate_text(7, 20)),
        *[(300, generate_text(8, 20))] * 2,
    ]
    result = near_duplicate_classes(
        with_clashing_columns(documents(spark, rows)), **options
    )
    classes = result.select("doc_id", "class_id", "n_links", "kept").collect()
    assert Counter(map(tuple, classes)) == reference_text_components(rows)


def test_deduplication_keeps_one_unmodified_row_per_component(spark):
    text = generate_text(1, 200)
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (5, text),
                (2, apply_random_edits(text, 1, 1)),
                (5, text),
                (7, "other"),
                (8, None),
            ],
        )
    )
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert sorted(deduped.collect()) == sorted(
        docs.filter("doc_id IN (2, 7, 8)").collect()
    )


def test_deduplication_preserves_edges_at_cluster_boundaries(spark):
    vocab = [f"w{n}" for n in range(400)]

    def make_text(start):
        return " ".join(vocab[start : start + 200])

    cluster_texts = [
        apply_random_edits(make_text(start), start + n, 1)
        for start in (0, 30)
        for n in range(30)
    ]
    bridge = make_text(15)
    chain = [make_text(start) for start in (45, 63, 81)]
    border_texts = [
        apply_random_edits(text, 100 + n, 4)
        for n, text in enumerate(cluster_texts[::4])
    ]
    near_misses = [apply_random_edits(make_text(0), 200 + n, 7) for n in range(10)]
    texts = [
        *cluster_texts,
        bridge,
        *chain,
        *border_texts,
        *near_misses,
        *cluster_texts[:5],
        *EDGE_CASE_TEXTS * 2,
    ]
    rows = [((37 * n) % 223, text) for n, text in enumerate(texts)]
    deduped = drop_near_duplicates(
        documents(spark, rows), block_texts=7, block_bytes=20_000
    )
    expected = sorted(
        doc_id for doc_id, _, _, is_root in reference_text_components(rows) if is_root
    )
    assert sorted(row.doc_id for row in deduped.collect()) == expected


def test_deduplication_assigns_each_text_in_dense_cluster_to_only_two_tiles(
    spark, monkeypatch
):
    original_map_tiles = tiles.map_tiles
    text_counts = []

    def spy_map_tiles(tiled_df, compare, schema):
        text_counts.append(tiled_df.count() if "text" in tiled_df.columns else 0)
        return original_map_tiles(tiled_df, compare, schema)

    monkeypatch.setattr(tiles, "map_tiles", spy_map_tiles)
    docs = documents(
        spark,
        [(n, apply_random_edits(generate_text(1, 200), n, 1)) for n in range(600)],
    )
    assert [
        row.doc_id for row in drop_near_duplicates(docs, block_texts=20).collect()
    ] == [0]
    assert sum(text_counts) == 2 * 600


def test_posterior_matches_beta_tail_probability():
    similarity = (np.arange(100_000) + 0.5) / 100_000
    density = similarity**20 * (1 - similarity) ** 12
    assert JaccardRule().posterior(20, 32) == pytest.approx(
        density[similarity >= 0.8].sum() / density.sum(), rel=1e-6
    )


@pytest.mark.parametrize("shift, surviving", [(10, 500), (45, 0)])
def test_pruning_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(shift, surviving):
    rule = JaccardRule()
    texts = [
        " ".join(f"p{pair}w{n}" for n in range(start, start + 94))
        for pair in range(500)
        for start in (0, shift)
    ]
    signatures = rule.signatures(*rule.shingles(pa.array(texts)))
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        (90 - shift) / (90 + shift), abs=0.01
    )
    assert (
        len(rule.prune(signatures, np.arange(0, 1000, 2), np.arange(1, 1000, 2))[0])
        == surviving
    )


def test_vector_components_match_all_pairs_reference(spark):
    rng = np.random.default_rng(0)

    def sample_at_cosine(vector, cosine):
        orthogonal = rng.standard_normal(len(vector))
        orthogonal -= orthogonal @ vector / (vector @ vector) * vector
        return cosine * vector / np.linalg.norm(vector) + math.sqrt(
            1 - cosine**2
        ) * orthogonal / np.linalg.norm(orthogonal)

    vectors = list(rng.standard_normal((500, 32)))
    vectors += [
        sample_at_cosine(vectors[n], 0.95 + (1e-9 if n % 2 else -1e-9))
        for n in range(100)
    ]
    vectors += [3 * sample_at_cosine(vectors[200], 0.975) for _ in range(120)] + [
        vectors[300]
    ] * 40
    for _ in range(30):
        vectors.append(sample_at_cosine(vectors[-1], 0.96))
    edge_cases = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0],
        [1e200, 1e200],
        [1e-200, 1e-200],
    ]
    rows = [
        ((7 * n) % 1009, vector)
        for n, vector in enumerate([v.tolist() for v in vectors] + edge_cases * 2)
    ]
    rows += [(None, [2.0, 2.1]), (None, [1.0, 1.0, 0.0]), (0, [-1.0]), (0, [-1.0])]
    assert collect_vector_components(
        spark, rows, window=16, block_rows=50
    ) == reference_vector_components(rows)


def test_finds_pairs_when_one_cluster_holds_a_third_of_vectors(spark):
    rng = np.random.default_rng(0)

    def normalize(vectors):
        return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)

    def sample_at_cosine(vectors, cosine):
        orthogonal = rng.standard_normal(vectors.shape)
        orthogonal -= (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
        return cosine * vectors + math.sqrt(1 - cosine**2) * normalize(orthogonal)

    background = normalize(rng.standard_normal((4000, 64)))
    cluster = sample_at_cosine(np.tile(background[0], (1400, 1)), math.sqrt(0.88))
    near_duplicates = sample_at_cosine(np.tile(cluster[0], (100, 1)), 0.999)
    vectors = np.vstack(
        [background, cluster, sample_at_cosine(cluster[:500], 0.951), near_duplicates]
    )
    adjacency = [np.flatnonzero(vectors @ vector >= 0.95) for vector in vectors]
    roots = list(range(len(vectors)))
    while roots != (
        new_roots := [
            min(roots[neighbor] for neighbor in neighbors) for neighbors in adjacency
        ]
    ):
        roots = new_roots
    expected = Counter(
        (n, root, len(adjacency[n]) - 1, n == root) for n, root in enumerate(roots)
    )
    assert (
        collect_vector_components(
            spark, list(enumerate(vectors.tolist())), window=4, block_rows=64
        )
        == expected
    )


def test_num_passes_grows_with_row_count():
    assert [
        estimate_num_passes(count, 0.95, 64, 1e-4) for count in (0, 64, 10**4, 10**9)
    ] == [1, 1, 15, 113]


def test_handles_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).count() == 0
    assert drop_near_duplicates(documents(spark, [])).count() == 0
    assert not collect_vector_components(spark, [])


def test_connected_components_of_path_and_star_graphs(spark):
    chain = random.Random(0).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(300, 400)),
        (500, 500),
        (300, 999),
    ]
    result = components(
        create_small_dataframe(
            spark,
            [{"node": a, "other": b} for a, b in edges],
            "node BIGINT, other BIGINT",
        )
    )
    assert sorted(map(tuple, result.collect())) == [(n, 0) for n in range(1, 200)] + [
        (n, 300) for n in (*range(301, 400), 999)
    ]
