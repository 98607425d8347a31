"""Tests for license detection: known notices, and pruning checked against brute-force template matching."""

import random
import re
import textwrap
from collections import Counter, namedtuple

from dockcast.llm.license_templates import TEMPLATES, LicenseTemplate
from dockcast.llm.licenses import find_licenses
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    with_clashing_columns,
)

Match = namedtuple("Match", "name dice shared sentences")


def bigrams(text):
    words = re.findall(
        "[a-z0-9]+",
        text.encode()
        .lower()
        .decode()
        .replace("licenc", "licens")
        .replace("https:", "http:"),
    )
    return set(zip(words, words[1:]))


def reference_licenses(text):
    sentences = re.split(r"\n|[.!?;]\s", text)
    templates, matches, best_scores = (
        [(bigrams(template.text), template.license) for template in TEMPLATES],
        [],
        {},
    )
    for start in range(len(sentences)):
        for end in range(start + 1, len(sentences) + 1):
            passage = bigrams(" ".join(sentences[start:end]))
            scores = (
                (
                    -2 * len(passage & template) / (len(passage) + len(template)),
                    name,
                    passage & template,
                )
                for template, name in templates
            )
            neg_dice, name, shared = min(scores)
            if -neg_dice >= 0.8:
                matches.append(Match(name, -neg_dice, shared, set(range(start, end))))
    for is_superseded_by in (
        lambda a, b: b.name == a.name
        and b.dice >= a.dice
        and b.sentences < a.sentences,
        lambda a, b: b.name == a.name and b.dice > a.dice,
        lambda a, b: b.name != a.name and b.shared > a.shared,
    ):
        matches = [
            a
            for a in matches
            if not any(
                a.sentences & b.sentences and is_superseded_by(a, b) for b in matches
            )
        ]
    for match in matches:
        best_scores[match.name] = max(match.dice, best_scores.get(match.name, 0))
    return sorted(best_scores.items(), key=lambda entry: (-entry[1], entry[0]))


def scan_licenses(spark, texts, **options):
    return find_licenses(
        with_clashing_columns(documents(spark, [(None, text) for text in texts])),
        **options,
    ).collect()


def test_pruning_preserves_all_matches(spark):
    rng = random.Random(0)

    def generate_passage():
        license_text = rng.choice(
            TEMPLATES[-13:] if rng.random() < 0.4 else TEMPLATES
        ).text
        return rng.choice(
            [
                license_text,
                generate_text(rng.randrange(99), 8),
                apply_random_edits(
                    license_text, rng.randrange(99), 1 + len(license_text) // 70
                ),
            ]
        )

    texts = [
        "".join(
            generate_passage() + rng.choice([" ", ". ", "\n", "\n#\n"])
            for _ in range(1 + n % 4)
        )
        for n in range(150)
    ]
    rows = scan_licenses(spark, texts + EDGE_CASE_TEXTS * 2)
    assert Counter(row.text for row in rows) == Counter(texts + EDGE_CASE_TEXTS * 2)
    assert sum(0.8 <= (row.dice or 0) < 1 for row in rows) > 10
    for row in rows:
        assert list(map(tuple, row.licenses)) == reference_licenses(row.text or "")
        assert (row.license, row.dice) == (*row.licenses, (None, None))[0]


def test_detects_notices_in_typical_contexts(spark):
    mit = max(
        (template.text for template in TEMPLATES if template.license == "MIT"), key=len
    )
    header = (
        "/* Copyright 2020 Somebody\n *"
        + mit.replace(".\n", ".\n\n").replace("\n", "\n * ")
        + "\n */\n\n"
    )
    cases = {
        header + generate_text(0, 500): ["MIT"],
        "© 2021 Somebody. ALL RIGHTS RESERVED. "
        + generate_text(1, 30): ["LicenseRef-All-Rights-Reserved"],
        generate_text(2, 50_000)
        + "\nLicenced under CC BY-NC 4.0.\nReleased under the MIT Licence.": [
            "CC-BY-NC-4.0",
            "MIT",
        ],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "She lost her driving license under the bridge near MIT.": [],
    }
    assert {
        row.text: [entry.license for entry in row.licenses]
        for row in scan_licenses(spark, cases)
    } == cases


def get_license_text(name):
    return max(
        (template.text for template in TEMPLATES if template.license == name), key=len
    )


def test_detects_line_wrapped_licenses_in_long_text_without_blank_lines(spark):
    before, after = (textwrap.wrap(generate_text(seed, 1000), 70) for seed in (0, 1))
    single_licenses = [
        [name]
        for name in ("MIT", "GPL-3.0", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause")
    ]
    cases = {
        "\n".join(
            [
                *before,
                *(textwrap.fill(get_license_text(name), width) for name in names),
                *after,
            ]
        ): names
        for names in [
            *single_licenses,
            ["GPL-3.0", "MIT"],
            ["BSD-2-Clause", "BSD-3-Clause"],
        ]
        for width in (30, 72)
    }
    for row in scan_licenses(spark, cases):
        assert list(map(tuple, row.licenses)) == [
            (name, 1.0) for name in cases[row.text]
        ]


def test_matches_span_paragraph_breaks_and_repeated_lines(spark):
    lines = textwrap.wrap(get_license_text("MIT"), 72)
    bodies = [
        "\n\n".join(lines),
        "\n".join([*lines[:7], *["page break"] * 5000, *lines[7:]]),
    ]
    rows = scan_licenses(
        spark,
        [
            f"{generate_text(0, 500)}\n{body}\n{generate_text(1, 500)}"
            for body in bodies
        ],
    )
    assert [(row.license, row.dice > 0.97) for row in rows] == [("MIT", True)] * 2


def test_length_boundaries_and_template_tie_breaking(spark):
    templates = [
        LicenseTemplate("second", "a b c d e f g"),
        LicenseTemplate("first", "a b c d e f g"),
        LicenseTemplate("no bigram", "a"),
    ]
    cases = {
        "a b c d": None,
        "a b c d e": "first",
        "a b c d e f g h i j": "first",
        "a b c d e f g h i j k": None,
    }
    assert {
        row.text: row.license
        for row in scan_licenses(spark, cases, templates=templates)
    } == cases


def test_handles_no_documents_or_no_templates(spark):
    assert scan_licenses(spark, []) == []
    assert (
        scan_licenses(spark, ["All rights reserved."], templates=[])[0].licenses == []
    )
