"""Licence detection by the Dice coefficient of word bigrams, using only column expressions and no shuffle."""

import math
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockcast.llm.expressions import let
from dockcast.llm.frames import typed_literal, with_struct_fields
from dockcast.llm.license_templates import TEMPLATES, LicenseTemplate

# Limit the template size because the templates are embedded in every task's query plan.
MAX_TEMPLATE_BYTES = 8 << 20

_SENTENCE_BREAK = r"\R|[.!?;]\s"
_ROUNDING_TOLERANCE = 1e-9
_PREPARED_TEMPLATES_SCHEMA = (
    "ARRAY<STRUCT<license: STRING, bigrams: ARRAY<STRING>, fewest: INT, most: INT>>"
)
_MATCH_SCHEMA = "STRUCT<distance: DOUBLE, license: STRING, dice: DOUBLE, shared: ARRAY<STRING>, first: INT, last: INT>"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Add the licences detected in each row's ``text``, replacing existing columns with the output names.

    Text is split into sentences at punctuation and line breaks. A passage is a run of any number of consecutive
    sentences, and it matches its most similar template if their Dice coefficient is at least ``min_dice``. A match
    is suppressed if a passage it contains scores at least as high for the same licence, or an overlapping one
    scores higher. It is also suppressed if its shared bigrams are a strict subset of those of an overlapping match
    for another licence, so the first two clauses of BSD-3-Clause are not reported as BSD-2-Clause.

    ``licenses`` lists each detected ``license`` with its best ``dice``, by descending score and then by name. The top
    entry is also added as ``license`` and ``dice``, which are null if nothing matches, as for null and empty texts.

    Each row is scanned in full and independently, so null ids, duplicates and empty tables need no special handling.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    if sum(len(template.text.encode()) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"The templates may have {MAX_TEMPLATE_BYTES} bytes in all.")
    prepared = _prepare_templates(docs.sparkSession, templates, min_dice)

    text = F.col("text")
    by_start = let(
        _sentence_bigrams(text),
        lambda sentences: _match_sentence_runs(sentences, prepared, min_dice),
    )
    retained = F.flatten(
        reduce(
            _suppress_overlapping_matches,
            (_is_padded_match, _is_weaker_match, _is_subset_match),
            by_start,
        )
    )
    detected = F.transform(
        retained, lambda match: match.dropFields("shared", "first", "last")
    )
    could_match = let(
        normalized_words(text), lambda words: _could_match(words, prepared)
    )
    sorted_matches = F.when(
        could_match, F.array_distinct(F.sort_array(detected))
    ).otherwise(F.array())
    return with_struct_fields(docs, let(sorted_matches, _summarize_matches))


def normalized_words(text: Column) -> Column:
    """Tokenise into lowercase ASCII alphanumeric words, normalising "licence" to "license" and https to http."""
    ascii_text = F.lower(F.regexp_replace(text, r"[^\x00-\x7F]+", " "))
    normalized = F.replace(
        F.replace(ascii_text, F.lit("licenc"), F.lit("licens")),
        F.lit("https:"),
        F.lit("http:"),
    )
    return F.regexp_extract_all(normalized, F.lit("[a-z0-9]+"), 0)


def word_bigrams(text: Column) -> Column:
    """Return the distinct bigrams of the normalised words in ``text``."""
    return F.array_distinct(let(normalized_words(text), _word_bigrams))


def _word_bigrams(words: Column) -> Column:
    return F.transform(
        F.slice(words, 2, F.size(words)),
        lambda word, prev_idx: F.concat_ws(" ", words[prev_idx], word),
    )


def _prepare_templates(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_dice: float
) -> list[dict]:
    """Compute each template's bigrams and the minimum and maximum bigram count of a matching passage.

    An intersection is no larger than the smaller set, so 2 min(a, b) / (a + b) must be at least ``min_dice``.
    """
    texts = typed_literal([template.text for template in templates], "ARRAY<STRING>")
    all_bigrams = (
        spark.range(1, numPartitions=1)
        .select(F.transform(texts, word_bigrams))
        .first()[0]
    )
    min_size_ratio = min_dice / (2 - min_dice)
    return [
        {
            "license": template.license,
            "bigrams": bigrams,
            "fewest": math.ceil(len(bigrams) * min_size_ratio - _ROUNDING_TOLERANCE),
            "most": math.floor(len(bigrams) / min_size_ratio + _ROUNDING_TOLERANCE),
        }
        for template, bigrams in zip(templates, all_bigrams)
        if bigrams
    ]


def _select_prefilter_words(template: dict) -> list[str]:
    """Select keywords such that a text with none shares too few bigrams to match. Prefer long (rarer) words."""
    remaining, keywords = [bigram.split() for bigram in template["bigrams"]], []
    while len(remaining) >= template["fewest"]:
        keywords.append(max((word for pair in remaining for word in pair), key=len))
        remaining = [pair for pair in remaining if keywords[-1] not in pair]
    return keywords


def _bigram_vocabulary(prepared: list[dict]) -> list[str]:
    return sorted({bigram for template in prepared for bigram in template["bigrams"]})


def _could_match(words: Column, prepared: list[dict]) -> Column:
    """Check whether the text shares at least ``fewest`` bigrams with any template. If not, no passage can match."""
    keywords = sorted(
        {word for template in prepared for word in _select_prefilter_words(template)}
    )

    def overlaps_any_template(bigrams: Column) -> Column:
        def has_min_overlap(template: Column) -> Column:
            num_shared = F.size(F.array_intersect(bigrams, template["bigrams"]))
            return (F.size(bigrams) >= template["fewest"]) & (
                num_shared >= template["fewest"]
            )

        return F.exists(
            typed_literal(prepared, _PREPARED_TEMPLATES_SCHEMA), has_min_overlap
        )

    bigrams = F.array_distinct(
        F.filter(
            _word_bigrams(words),
            lambda bigram: bigram.isin(_bigram_vocabulary(prepared)),
        )
    )
    return F.exists(words, lambda word: word.isin(keywords)) & let(
        bigrams, overlaps_any_template
    )


def _sentence_bigrams(text: Column) -> Column:
    """Return each non-empty sentence's ``own`` bigrams and the ``bridge`` bigram joining it to the previous one."""

    def extract_bigrams(sentences: Column) -> Column:
        def build_sentence_struct(words: Column, idx: Column) -> Column:
            boundary_bigram = F.concat_ws(
                " ", F.element_at(F.get(sentences, idx - 1), -1), words[0]
            )
            return F.struct(
                _word_bigrams(words).alias("own"), boundary_bigram.alias("bridge")
            )

        return F.transform(sentences, build_sentence_struct)

    sentence_words = F.transform(F.split(text, _SENTENCE_BREAK), normalized_words)
    return let(
        F.filter(sentence_words, lambda words: F.size(words) > 0), extract_bigrams
    )


def _match_sentence_runs(
    sentences: Column, prepared: list[dict], min_dice: float
) -> Column:
    """Return the template matches for runs of consecutive sentences, grouped by their ``first`` sentence.

    A run is extended until its total or out-of-vocabulary (OOV) bigram count is too high for any match. It also
    stops once all of its initial bigrams have recurred, because a run starting later then has the same bigrams.
    """
    vocabulary = _bigram_vocabulary(prepared)
    max_bigrams = max((template["most"] for template in prepared), default=0)
    max_oov = max(
        (template["most"] - len(template["bigrams"]) for template in prepared),
        default=0,
    )
    empty_bigrams = F.array().cast("ARRAY<STRING>")

    def build_state(
        bigrams: Column,
        num_oov: Column,
        prefix: Column,
        is_active: Column,
        matches: Column,
    ) -> Column:
        fields = {
            "bigrams": bigrams,
            "foreign": num_oov,
            "opening": prefix,
            "growing": is_active,
            "matches": matches,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def match_runs_from(_: Column, first: Column) -> Column:
        def add_sentence(run: Column, last: Column) -> Column:
            current = sentences[last]["own"]
            in_prefix = last <= first + 1
            added = F.when(last == first, current).otherwise(
                F.concat(F.array(sentences[last]["bridge"]), current)
            )

            def extend_run(new_bigrams: Column) -> Column:
                bigrams = F.concat(run["bigrams"], new_bigrams)
                size = F.size(run["bigrams"]) + F.size(new_bigrams)
                num_oov = run["foreign"] + F.size(
                    F.filter(new_bigrams, lambda bigram: ~bigram.isin(vocabulary))
                )
                prefix = F.when(in_prefix, bigrams).otherwise(
                    F.array_except(run["opening"], added)
                )
                is_active = (
                    (size <= max_bigrams)
                    & (num_oov <= max_oov)
                    & (in_prefix | (F.size(prefix) > 0))
                )
                # Upper bound on Dice: the best possible template has exactly the run's in-vocabulary bigrams.
                could_match = (size - num_oov) * (
                    2 - min_dice
                ) >= size * min_dice - _ROUNDING_TOLERANCE
                new_matches = F.transform(
                    let(
                        bigrams,
                        lambda passage: _match_closest_template(
                            passage, prepared, min_dice
                        ),
                    ),
                    lambda match: match.withField("first", first).withField(
                        "last", last
                    ),
                )
                matches = F.when(
                    (F.size(new_bigrams) > 0) & could_match,
                    F.concat(run["matches"], new_matches),
                )
                return build_state(
                    bigrams,
                    num_oov,
                    prefix,
                    is_active,
                    matches.otherwise(run["matches"]),
                )

            return F.when(
                run["growing"], let(F.array_except(added, run["bigrams"]), extend_run)
            ).otherwise(run)

        # F.aggregate cannot exit early, so process sentences in chunks of doubling size that a finished run can skip.
        def add_chunk(run: Column, exponent: Column) -> Column:
            chunk_size = F.pow(2, exponent).cast("int")
            start = first + chunk_size - 1
            end = F.least(first + 2 * chunk_size - 1, F.size(sentences))
            extended_run = F.aggregate(F.sequence(start, end - 1), run, add_sentence)
            return F.when(run["growing"] & (start < end), extended_run).otherwise(run)

        exponents = F.sequence(F.lit(0), F.ceil(F.log2(F.size(sentences))).cast("int"))
        initial = build_state(
            empty_bigrams,
            F.lit(0),
            empty_bigrams,
            F.lit(True),
            F.array().cast(f"ARRAY<{_MATCH_SCHEMA}>"),
        )
        return F.aggregate(exponents, initial, add_chunk)["matches"]

    return F.transform(sentences, match_runs_from)


def _match_closest_template(
    bigrams: Column, prepared: list[dict], min_dice: float
) -> Column:
    """Return an array holding the match with the lowest ``distance`` (1 - Dice), empty if none reaches ``min_dice``."""
    templates = typed_literal(prepared, _PREPARED_TEMPLATES_SCHEMA)
    size = F.size(bigrams)

    def score_template(template: Column) -> Column:
        def build_match(shared: Column) -> Column:
            dice = 2 * F.size(shared) / (size + F.size(template["bigrams"]))
            spdx_id = template["license"].alias("license")
            return F.struct(
                (1 - dice).alias("distance"),
                spdx_id,
                dice.alias("dice"),
                shared.alias("shared"),
            )

        return let(F.array_intersect(bigrams, template["bigrams"]), build_match)

    candidates = F.filter(
        templates, lambda template: size.between(template["fewest"], template["most"])
    )
    matches = F.filter(
        F.transform(candidates, score_template), lambda match: match["dice"] >= min_dice
    )
    return F.slice(F.sort_array(matches), 1, 1)


def _suppress_overlapping_matches(
    by_start: Column, yields_to: Callable[[Column, Column], Column]
) -> Column:
    """Drop each match for which ``yields_to(match, other)`` is true for some overlapping match."""

    def filter_matches(match_groups: Column, max_span: Column) -> Column:
        def should_keep(match: Column) -> Column:
            def is_suppressed_by(other: Column) -> Column:
                return (other["last"] >= match["first"]) & yields_to(match, other)

            candidate_starts = F.sequence(
                F.greatest(match["first"] - max_span, F.lit(0)), match["last"]
            )
            return ~F.exists(
                candidate_starts,
                lambda idx: F.exists(match_groups[idx], is_suppressed_by),
            )

        return F.transform(match_groups, lambda matches: F.filter(matches, should_keep))

    def apply_suppression(match_groups: Column) -> Column:
        spans = F.transform(
            F.flatten(match_groups), lambda match: match["last"] - match["first"]
        )
        return let(
            F.array_max(spans), lambda max_span: filter_matches(match_groups, max_span)
        )

    return let(by_start, apply_suppression)


def _is_padded_match(match: Column, other: Column) -> Column:
    left_padding = other["first"] - match["first"]
    right_padding = match["last"] - other["last"]
    strictly_contains = (
        (left_padding >= 0) & (right_padding >= 0) & (left_padding + right_padding > 0)
    )
    return (
        strictly_contains
        & (other["license"] == match["license"])
        & (other["dice"] >= match["dice"])
    )


def _is_weaker_match(match: Column, other: Column) -> Column:
    return (other["license"] == match["license"]) & (other["dice"] > match["dice"])


def _is_subset_match(match: Column, other: Column) -> Column:
    is_smaller = (other["license"] != match["license"]) & (
        F.size(match["shared"]) < F.size(other["shared"])
    )
    return is_smaller & (F.size(F.array_except(match["shared"], other["shared"])) == 0)


def _summarize_matches(matches: Column) -> Column:
    best_per_license = F.filter(
        matches,
        lambda match, idx: F.array_position(matches["license"], match["license"])
        == idx + 1,
    )
    licenses = F.transform(best_per_license, lambda match: match.dropFields("distance"))
    best = F.get(matches, 0)
    return F.struct(
        best["license"].alias("license"),
        best["dice"].alias("dice"),
        licenses.alias("licenses"),
    )
