"""Tests for secret scanning against a reference built on Python regexes and per-window entropy.

All credentials in this module are synthetic test data.
"""

import itertools
import math
import random
import re
from collections import Counter
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

import pytest
from pyspark.sql import functions as F

from dockcast.llm import secret_scan
from dockcast.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    find_secrets,
    max_window_entropy,
    redacted,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
RANDOM_KEY = "q7Zx+Lm2Vb9/Rt4Kw8Ny1Hd6Jc3Fs5Gp"


def reference_max_entropy(chars, window):
    window_counts = (
        Counter(chars[start : start + window]).values()
        for start in range(len(chars) - window + 1)
    )
    return round(
        max(
            -sum(n / window * math.log2(n / window) for n in counts)
            for counts in window_counts
        ),
        9,
    )


def reference_secret_spans(text):
    spans = [
        (*match.span(), kind, match.start(group))
        for kind, regex, group, min_length in [
            ("assign", ASSIGNMENT_PATTERN, 2, 6),
            ("access", "AKIA[A-Z0-9]+", 0, 20),
            ("hex", "[0-9a-f]+", 0, 24),
        ]
        for match in re.finditer(regex, text or "")
        if len(match[group]) >= min_length
    ]
    for char_class in CHARACTER_CLASSES:
        for candidate in re.finditer(
            f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}", text or ""
        ):
            if reference_max_entropy(
                candidate[0], char_class.window
            ) >= char_class.min_bits and not any(
                re.search(pattern, candidate[0]) for pattern in ALLOW_LIST
            ):
                spans.append((*candidate.span(), char_class.kind, candidate.start()))
    spans += reference_key_spans(
        text or "", [span[:2] for span in spans if span[2].startswith("entropy")]
    )
    return sorted(spans, key=lambda span: span[0])


def reference_key_spans(text, covered_spans):
    def detect_key(candidate):
        char_class = next(
            key_class
            for key_class in secret_scan.KEY_CLASSES
            if set(candidate[0]) <= set(key_class.alphabet)
        )
        is_covered = any(
            start <= candidate.start() and candidate.end() <= end
            for start, end in covered_spans
        )
        if is_covered or any(
            re.search(pattern, candidate[0])
            for pattern in ALLOW_LIST + secret_scan.IDENTIFIER_PATTERNS
        ):
            return []
        return (
            [(*candidate.span(), char_class.kind, candidate.start())]
            if reference_max_entropy(candidate[0], 16) >= char_class.min_bits
            else []
        )

    for token in re.finditer("[A-Za-z0-9+/_-]{16,}", text):
        if not any(re.search(pattern, token[0]) for pattern in ALLOW_LIST):
            keys = [
                key
                for candidate in re.compile("[A-Za-z0-9]{16,}").finditer(
                    text, *token.span()
                )
                for key in detect_key(candidate)
            ]
            has_span = any(
                token.start() <= start < token.end() for start, _ in covered_spans
            )
            yield from keys if keys or has_span else detect_key(token)


def scan_and_redact(spark, texts):
    scanned_df = find_secrets(
        with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    )
    return scanned_df.withColumn(
        "safe", redacted(F.col("text"), F.col("secrets"))
    ).collect()


def test_random_fragments_match_reference(spark):
    fragments = "token PassWord api_key ſecret 😀é AKIA ZY09XW87 QRST1234UVWX5678 ab1 9f8e7d6c5b4a".split()
    fragments += ["=", ": ", '"', " ", "\n", "\ufeff", RANDOM_KEY]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(300)
    ] + EDGE_CASE_TEXTS * 2
    rows = scan_and_redact(spark, texts)
    assert Counter(row.text for row in rows) == Counter(texts)
    assert len({secret.kind for row in rows for secret in row.secrets}) == 7
    for row in rows:
        assert list(map(tuple, row.secrets)) == reference_secret_spans(row.text)
        secret_offsets = {
            offset for _, end, _, start in row.secrets for offset in range(start, end)
        }
        masked = "".join(
            "\1" if offset in secret_offsets else character
            for offset, character in enumerate(row.text or "")
        )
        assert row.safe == (row.text and re.sub("\1+", "[REDACTED]", masked))


def test_match_boundaries_and_allow_list(spark):
    cases = {
        "😀 token=qwert TOKEN = 'qwerty'": [(14, 29, "assign", 23)],
        "token=token: qwertyuiop": [],
        "AKIA" + "Z" * 15: [],
        "AKIA" + "Z" * 9 + "EXAMPLE": [(0, 20, "access", 0)],
        f"{'a' * 23} {'b' * 24}": [(24, 48, "hex", 24)],
        f"key {RANDOM_KEY}.": [(4, 36, "entropy_base64", 4)],
        "x" * 99 + RANDOM_KEY + "x" * 99: [(0, 230, "entropy_base64", 0)],
        f"sha256-{RANDOM_KEY} 3f2c9a1e-7b64-4d05-8e1a-c95d20f7b3a6 84629105738261940573": [],
        "src/main/QuickBrownFoxJumpsOverLazyDog": [],
    }
    assert {
        row.text: list(map(tuple, row.secrets)) for row in scan_and_redact(spark, cases)
    } == cases


def test_redacts_short_and_small_alphabet_keys(spark):
    rng = random.Random(2)
    base62 = ascii_letters + digits
    groups = [
        (
            [
                f"use {''.join(rng.choices(alphabet, k=length))} here"
                for _ in range(200)
            ],
            min_recall,
        )
        for alphabet in (
            ascii_lowercase + digits,
            ascii_uppercase + "234567",
            base62,
            base62 + "+/",
        )
        for length, min_recall in ((16, 0.9), (20, 0.95), (24, 0.97), (32, 0.99))
    ]
    redacted_texts = {
        row.text: row.safe
        for row in scan_and_redact(
            spark, [text for texts, _ in groups for text in texts]
        )
    }
    for texts, min_recall in groups:
        assert sum(
            "[REDACTED]" in redacted_texts[text] for text in texts
        ) >= min_recall * len(texts)


def test_distinguishes_short_keys_from_identifiers(spark):
    cases = {
        "id_k3v9x1qz7m2w8r5t.": [(3, 19, "entropy_base36", 3)],
        "😀 MZXW6YTBOI2DK7QP": [(2, 18, "entropy_base32", 2)],
        "q7ZxLm2Vb9Rt4kw8": [(0, 16, "entropy_base62", 0)],
        "getElementsByTagName convertUtf8ToUtf16 XMLHttpRequestUpload x86_64-linux-gnu 2025-07-01T12-30-00": [],
        "internationalization Content-Security-Policy TLS_AES_128_GCM_SHA256": [],
    }
    assert {
        row.text: list(map(tuple, row.secrets)) for row in scan_and_redact(spark, cases)
    } == cases


def test_entropy_threshold_is_quantile_of_window_entropies():
    entropies = sorted(
        reference_max_entropy(window, 6)
        for window in itertools.product("abcd", repeat=6)
    )
    for miss_rate in (0.01, 0.2):
        assert (
            secret_scan.entropy_threshold(4, 6, miss_rate)
            == entropies[int(miss_rate * len(entropies))]
        )


def test_sliding_window_entropy_matches_reference(spark):
    char_class = CHARACTER_CLASSES[0]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(char_class.alphabet[: 1 + n], k=24 + n)) for n in range(60)
    ]
    for text, max_entropy in (
        documents(spark, enumerate(texts))
        .select("text", max_window_entropy(F.col("text"), char_class))
        .collect()
    ):
        assert max_entropy == pytest.approx(
            reference_max_entropy(text, char_class.window), abs=1e-8
        )


def test_handles_very_long_texts(spark):
    many_secrets = f"é {generate_text(0, 10)} secret=hunter22 " * 20_000
    long_token = "Word-" * 100_000
    assert [
        len(row.secrets) for row in scan_and_redact(spark, [many_secrets, long_token])
    ] == [20_000, 0]


def test_handles_empty_table(spark):
    assert scan_and_redact(spark, []) == []
