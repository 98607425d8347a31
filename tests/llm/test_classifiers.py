"""Tests for the quality and language classifiers: gradients, held-out accuracy and edge cases."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockcast.llm.frames import training_sample
from dockcast.llm.language import LanguageModel, NetworkSettings
from dockcast.llm.quality import QualityModel, loss_gradients
from dockcast.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

# The first two synthetic languages have the same letter frequencies, so only letter order distinguishes them.
SYLLABLES = {
    "aa": "ta ke mi so".split(),
    "bb": "at ek im os".split(),
    "cc": "жа ны ко ре".split(),
}


def numerical_gradient(loss_fn, values, index):
    values[index] += 1e-6
    loss_plus = loss_fn()
    values[index] -= 2e-6
    loss_minus = loss_fn()
    values[index] += 1e-6
    return (loss_plus - loss_minus) / 2e-6


def make_ratings_df(spark, rows):
    return create_small_dataframe(
        spark, [{"doc_id": i, "grade": g} for i, g in rows], "doc_id BIGINT, grade INT"
    )


def generate_graded_text(seed, grade):
    """Generate synthetic text with more spam tokens for lower grades."""
    words = (
        generate_text(seed, 100).split() + ["BUY!!"] * {1: 60, 2: 20, 4: 5, 5: 0}[grade]
    )
    random.Random(seed).shuffle(words)
    return " ".join(words)


@pytest.fixture(scope="module")
def grader(spark):
    grades = [(n, (1, 2, 4, 5)[n % 4]) for n in range(240)]
    docs = documents(
        spark,
        [(n, generate_graded_text(n, grade)) for n, grade in grades]
        + [(None, "no id"), (900, None)],
    )
    edge_case_ratings = [(None, 1), (0, None), (0, 1), (1, 1), (900, 5), (901, 3)]
    return QualityModel.fit(
        with_clashing_columns(docs),
        with_clashing_columns(make_ratings_df(spark, grades + edge_case_ratings)),
    )


@pytest.fixture(scope="module")
def network(spark):
    rows = [
        (lang, generate_text(n, 3 + n, syllables))
        for n in range(40)
        for lang, syllables in SYLLABLES.items()
    ]
    rows += [(None, "unlabelled"), ("dd", None), ("dd", "123"), rows[0]]
    examples = create_small_dataframe(
        spark,
        [{"lang": lang, "text": text} for lang, text in rows],
        "lang STRING, text STRING",
    )
    return LanguageModel.fit(
        with_clashing_columns(examples), NetworkSettings(steps=150)
    )


def test_ordinal_loss_gradients_match_finite_differences():
    scores = np.array([-1.0, 0.3, 0.9, 2.0, 0.1])
    labels = np.array([0, 1, 2, 3, 2])
    thresholds = np.array([-0.5, 0.4, 1.5])

    def loss():
        cdf = 1 / (
            1 + np.exp(scores[:, None] - np.array([-np.inf, *thresholds, np.inf]))
        )
        return -np.log(np.diff(cdf)[np.arange(5), labels]).sum()

    for values, gradient in zip(
        (scores, thresholds), loss_gradients(scores, thresholds, labels)
    ):
        assert gradient == pytest.approx(
            [numerical_gradient(loss, values, index) for index in range(len(values))],
            abs=1e-6,
        )


def test_predicts_grades_of_held_out_texts(spark, grader):
    docs = documents(
        spark,
        [
            (grade, generate_graded_text(1000 + n, grade))
            for n in range(25)
            for grade in (1, 2, 4, 5)
        ],
    )
    graded = grader.grade(docs, min_grade=4).collect()
    assert (
        grader.grades.tolist() == [1, 2, 4, 5]
        and (np.diff(grader.thresholds) > 0).all()
    )
    assert all(
        abs(row.expected_grade - row.doc_id) < 0.5 and row.keep == (row.doc_id >= 4)
        for row in graded
    )


def test_unseen_variants_of_low_quality_word_lower_grade(spark):
    def make_text(seed):
        """Generate synthetic text. Odd seeds add a fake offensive word with suffixes unique to that text."""
        return " ".join(
            [
                generate_text(seed, 100),
                *(f"grumbel{seed}x{n}" for n in range(3 * (seed % 2))),
            ]
        ).translate(digits_to_letters)

    digits_to_letters = str.maketrans("0123456789", "bcdfghjlmn")
    train_docs = documents(spark, [(n, make_text(n)) for n in range(100)])
    model = QualityModel.fit(
        train_docs, make_ratings_df(spark, [(n, 1 - n % 2) for n in range(100)])
    )
    graded = model.grade(
        documents(spark, [(n, make_text(n)) for n in range(500, 540)]), min_grade=1
    )
    assert all(row.keep == (row.doc_id % 2 == 0) for row in graded.collect())


def test_grading_handles_edge_cases(spark, grader):
    clean_text = generate_text(1, 100)
    trailing_spam_text = generate_text(2, 400_000) + " BUY!!" * 300_000
    docs = with_clashing_columns(
        documents(
            spark,
            [
                (None, text)
                for text in (
                    *EDGE_CASE_TEXTS,
                    clean_text,
                    clean_text,
                    trailing_spam_text,
                )
            ],
        )
    )
    graded = (
        grader.grade(docs, min_grade=4)
        .select("expected_grade", "tail_probability", "keep")
        .collect()
    )
    assert graded[:4] == [(1, 0, False)] * 4 and [row.keep for row in graded[-3:]] == [
        True,
        True,
        False,
    ]
    assert all(
        1 <= row.expected_grade <= 5 and 0 <= row.tail_probability <= 1
        for row in graded
    )
    selected = grader.select(docs, min_grade=4)
    assert selected.columns == docs.columns and selected.filter(
        "keep = 'theirs'"
    ).count() == sum(row.keep for row in graded)
    assert grader.grade(documents(spark, []), min_grade=4).collect() == []


def test_grading_with_fewer_than_two_training_grades(spark):
    docs = documents(spark, [(1, "some text"), (2, None)])
    for ratings, expected in [
        ([], [(None, None, True), (None, None, False)]),
        ([(1, 3)], [(3, 1, True), (3, 1, False)]),
    ]:
        graded = QualityModel.fit(docs, make_ratings_df(spark, ratings)).grade(
            docs, min_grade=2
        )
        assert (
            graded.select("expected_grade", "tail_probability", "keep").collect()
            == expected
        )


def test_cross_entropy_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    filters = [rng.standard_normal((width, 256, 2)) for width in (1, 3)]
    model = LanguageModel(
        ["x", "y", "z"], 8, filters, rng.standard_normal((4, 3)), np.zeros(3)
    )
    windows = rng.integers(256, size=(8, 5))
    labels = rng.integers(3, size=5)

    def loss():
        return -np.log(model.probabilities(windows)[np.arange(5), labels]).mean()

    for values, gradient in zip(
        [*filters, model.output, model.bias], model.gradients(windows, labels)
    ):
        assert gradient.ravel() == pytest.approx(
            [
                numerical_gradient(loss, values, index)
                for index in np.ndindex(values.shape)
            ],
            abs=1e-6,
        )


def test_identifies_language_of_held_out_texts(spark, network):
    lang_by_text = {
        generate_text(n, 4 + n % 90, syllables): lang
        for n in range(500, 560)
        for lang, syllables in SYLLABLES.items()
    }
    lang_by_text[
        f"{generate_text(0, 5000, SYLLABLES['aa'])} {generate_text(0, 200_000, SYLLABLES['cc'])}"
    ] = "cc"
    predictions = network.identify(documents(spark, enumerate(lang_by_text))).collect()
    assert {row.text: row.lang_pred for row in predictions} == lang_by_text and all(
        0.5 < row.score <= 1 for row in predictions
    )


def test_language_identification_handles_edge_cases(spark, network):
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in EDGE_CASE_TEXTS * 2])
    )
    predictions = network.identify(docs).collect()
    assert network.languages == list(SYLLABLES) and len(predictions) == 2 * len(
        EDGE_CASE_TEXTS
    )
    for row in predictions:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score) == ("und", 0)
    assert network.identify(documents(spark, [])).collect() == []
    untrained = LanguageModel.fit(docs.withColumn("lang", F.lit(None).cast("string")))
    assert untrained.identify(docs).select(
        "lang_pred", "score"
    ).distinct().collect() == [("und", 0)]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    docs = documents(
        spark,
        [(n, f"{n:010d}") for n in range(100)]
        + [(0, "0" * 10)] * 500
        + [(1, "x" * 999)],
    )
    assert training_sample(docs, 30, 500, seed=0).count() == 30
    byte_limited = sorted(training_sample(docs, 30, 205, seed=0).collect())
    assert len(byte_limited) == 20 and byte_limited == sorted(
        training_sample(docs.repartition(7), 30, 205, seed=0).collect()
    )
