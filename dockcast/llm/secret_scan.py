"""Secret detection and redaction using only native column expressions."""

import math
import operator
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits, hexdigits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.expressions import gaps_between, let, prefix_scan, slice_spans, span
from dockcast.llm.frames import with_struct_fields


@dataclass(frozen=True)
class SecretPattern:
    """A regex rule for a known secret format.

    The secret value is capture group ``group``, which must end the match and be at least ``min_length`` long.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """An entropy rule that flags a run of ``alphabet`` if any ``window`` consecutive characters reach ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


def entropy_threshold(
    alphabet_size: int, window: int, miss_rate: float = 0.01
) -> float:
    """Compute the entropy threshold that misses at most ``miss_rate`` of uniformly random windows."""

    def integer_partitions(total: int, max_part: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        for count in range(1, min(total, max_part) + 1):
            yield from (
                (count, *rest) for rest in integer_partitions(total - count, count)
            )

    def entropy(counts: tuple[int, ...]) -> float:
        return (
            math.log2(window)
            - sum(count * math.log2(count) for count in counts) / window
        )

    cumulative_prob = 0.0
    for counts in sorted(integer_partitions(window, window), key=entropy):
        symmetry_factor = math.prod(
            map(math.factorial, [*counts, *Counter(counts).values()])
        )
        cumulative_prob += (
            math.perm(alphabet_size, len(counts))
            * math.factorial(window)
            / (symmetry_factor * alphabet_size**window)
        )
        if cumulative_prob > miss_rate:
            break
    return round(entropy(counts), 9)


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)

# Random windows of these lengths have a mean entropy of 4.25 and 3.36 bits, respectively.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", ascii_letters + digits + "+/_-", window=24, min_bits=4.0
    ),
    CharacterClass("entropy_hex", hexdigits, window=20, min_bits=3.0),
)

# Rules for keys whose length or alphabet is too small for CHARACTER_CLASSES. Smaller alphabets come first.
KEY_CLASSES = tuple(
    CharacterClass(
        kind, alphabet, window=16, min_bits=entropy_threshold(len(alphabet), window=16)
    )
    for kind, alphabet in (
        ("entropy_base32", ascii_uppercase + "234567"),
        ("entropy_base32", ascii_lowercase + "234567"),
        ("entropy_base36", ascii_uppercase + digits),
        ("entropy_base36", ascii_lowercase + digits),
        ("entropy_base62", ascii_letters + digits),
        ("entropy_base64", ascii_letters + digits + "+/_-"),
    )
)

# In such short windows, identifiers have as much entropy as keys and can only be excluded by format:
# camel-case words with numbers, and single-case words with separators.
IDENTIFIER_PATTERNS = (
    r"^(?=.*[A-Z][a-z]{2})[+/_-]*+(?:(?:[A-Z][a-z]++|[A-Z]{2,}(?=[A-Z][a-z]{3}|[^A-Za-z]|$)|(?<![A-Za-z0-9])[a-z]++)"
    r"[0-9+/_-]*+)++$",
    r"^(?=.*[+/_-])(?:[^A-Z]*|[^a-z]*)$",
)

# High-entropy false positives: words, identifiers and paths made of words, plain numbers, UUIDs,
# integrity digests, and placeholders.
ALLOW_LIST = (
    r"^[+/_-]*+(?:(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}+(?![a-z]))[+/_-]*+)++[0-9]*$",
    r"^[0-9+/_-]+$",
    r"^[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}$",
    r"^sha(1|256|384|512)-",
    r"(?i)example|placeholder|abcdefgh|0123456789",
)

_MATCHES_SCHEMA = "ARRAY<STRUCT<start: INT, end: INT, value: STRING>>"


def find_secrets(
    docs: DataFrame,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    key_classes: Sequence[CharacterClass] = KEY_CLASSES,
) -> DataFrame:
    """Add or replace a ``secrets`` column holding the ``secret_spans`` of each row's ``text``.

    Each row is scanned in full and independently, so null ids, duplicate rows and empty tables need no special
    handling. Null or empty text has no secrets.
    """
    secrets = secret_spans(F.col("text"), patterns, classes, allow_list, key_classes)
    return with_struct_fields(docs, F.struct(secrets.alias("secrets")))


def secret_spans(
    text: Column,
    patterns: Sequence[SecretPattern] = PATTERNS,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    key_classes: Sequence[CharacterClass] = KEY_CLASSES,
) -> Column:
    """Return the ``start``, exclusive ``end``, ``kind`` and ``value_start`` of each secret in ``text``.

    Offsets are in code points. Each pattern yields its leftmost non-overlapping matches, which may include a
    name before the value. Each character class yields its maximal high-entropy runs that contain no
    ``allow_list`` match. The allow list never suppresses a pattern match. Spans of different kinds may overlap,
    and are sorted by start, then by rule order.

    ``key_classes`` detect keys that those runs do not cover. In each token that is not on the ``allow_list``,
    every alphanumeric run is checked against the first key class whose alphabet matches it. If no run has high
    entropy, the whole token is checked. Values that match ``IDENTIFIER_PATTERNS`` are not treated as keys.
    """
    text = F.coalesce(text, F.lit(""))

    def find_pattern_matches(pattern: SecretPattern) -> Column:
        matches = _find_regex_matches(text, pattern.regex, pattern.group)
        return F.filter(
            matches, lambda match: F.length(match["value"]) >= pattern.min_length
        )

    def find_entropy_matches(source: Column, char_class: CharacterClass) -> Column:
        def is_secret(run: Column) -> Column:
            is_allowed = _matches_any(run["value"], allow_list)
            return F.when(is_allowed, False).otherwise(
                max_window_entropy(run["value"], char_class) >= char_class.min_bits
            )

        return F.filter(
            _find_regex_matches(
                source, _alphabet_run_regex(char_class.alphabet, char_class.window), 0
            ),
            is_secret,
        )

    def find_keys(token: Column, covered_spans: Column) -> Column:
        def classify_run(run: Column) -> Column:
            is_covered = F.exists(
                covered_spans,
                lambda other: (other["start"] <= run["start"])
                & (run["end"] <= other["end"]),
            )
            is_allowed = _matches_any(run["value"], [*allow_list, *IDENTIFIER_PATTERNS])
            kind = F.when(
                ~is_covered & ~is_allowed, _classify_key(run["value"], key_classes)
            )
            absolute_span = span(
                token["start"] + run["start"], token["start"] + run["end"]
            )
            return absolute_span.withField("value", run["value"]).withField(
                "kind", kind
            )

        def prefer_alphanumeric(keys: Column) -> Column:
            alnum_keys = F.filter(
                keys, lambda key: key["value"].rlike("^[A-Za-z0-9]+$")
            )
            return F.when(
                F.size(alnum_keys) + F.size(covered_spans) > 0, alnum_keys
            ).otherwise(keys)

        token_span = span(F.lit(0), F.length(token["value"])).withField(
            "value", token["value"]
        )
        alnum_runs = _find_regex_matches(
            token["value"], _alphabet_run_regex(ascii_letters + digits, min_window), 0
        )
        runs = F.concat(
            F.filter(alnum_runs, lambda run: run["value"] != token["value"]),
            F.array(token_span),
        )
        return let(
            F.filter(
                F.transform(runs, classify_run), lambda key: key["kind"].isNotNull()
            ),
            prefer_alphanumeric,
        )

    def scan_token(token: Column) -> Column:
        covered_spans = F.concat(
            F.array().cast(_MATCHES_SCHEMA),
            *(find_entropy_matches(token["value"], rule) for rule in classes),
        )
        return let(covered_spans, lambda spans: find_keys(token, spans))

    def with_sort_keys(rule_idx: int, kind: str | None, matches: Column) -> Column:
        def to_entry(match: Column) -> Column:
            labeled = match if kind is None else match.withField("kind", F.lit(kind))
            secret = labeled.withField(
                "value_start", match["end"] - F.length(match["value"])
            ).dropFields("value")
            return F.struct(
                match["start"].alias("at"),
                F.lit(rule_idx).alias("rule"),
                secret.alias("secret"),
            )

        return F.transform(matches, to_entry)

    findings = [(rule.kind, find_pattern_matches(rule)) for rule in patterns]
    findings += [(rule.kind, find_entropy_matches(text, rule)) for rule in classes]
    if key_classes:
        min_window = min(rule.window for rule in key_classes)
        alphabet = "".join(
            sorted({symbol for rule in key_classes for symbol in rule.alphabet})
        )
        tokens = _find_regex_matches(text, _alphabet_run_regex(alphabet, min_window), 0)
        candidates = F.filter(
            tokens, lambda token: ~_matches_any(token["value"], allow_list)
        )
        findings.append((None, F.flatten(F.transform(candidates, scan_token))))
    return F.sort_array(
        F.concat(*(with_sort_keys(i, *matches) for i, matches in enumerate(findings)))
    )["secret"]


def max_window_entropy(run: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits per character, over the sliding windows of ``run``.

    The run must be at least one window long. For symbol counts c in a window of size w, the entropy is
    log w - sum(c log c) / w. Each step changes two counts, so the sum is updated incrementally. It is stored in
    fixed point so that rounding errors do not accumulate.
    """
    window, scale = char_class.window, 1 << 40
    weights = [
        round(count * math.log2(count) * scale) if count else 0
        for count in range(window + 1)
    ]
    weight = F.array(*(F.lit(value).cast("bigint") for value in weights))

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("lowest")
        )

    def compute_min_total(symbols: Column) -> Column:
        def slide_window(acc: Column, i: Column) -> Column:
            # Symbol 0 is the padding that fills the window before the run begins.
            incoming = symbols[i]
            outgoing = F.coalesce(F.get(symbols, i - window), F.lit(0))
            out_count = acc["counts"][outgoing]
            in_count = acc["counts"][incoming] - (incoming == outgoing).cast("int")
            total = (
                acc["total"]
                + weight[out_count - 1]
                - weight[out_count]
                + weight[in_count + 1]
                - weight[in_count]
            )
            min_total = F.least(acc["lowest"], F.when(i >= window - 1, total))

            def update_count(count: Column, symbol: Column) -> Column:
                return (
                    F.when(symbol == incoming, in_count + 1)
                    .when(symbol == outgoing, out_count - 1)
                    .otherwise(count)
                )

            return make_state(
                F.transform(acc["counts"], update_count), total, min_total
            )

        initial_state = make_state(
            F.lit([window] + [0] * len(char_class.alphabet)),
            weight[window],
            weight[window],
        )
        return F.aggregate(
            F.sequence(F.lit(0), F.size(symbols) - 1), initial_state, slide_window
        )["lowest"]

    symbols = F.transform(
        F.split(run, ""),
        lambda character: F.instr(F.lit(char_class.alphabet), character),
    )
    return F.round(
        math.log2(window) - let(symbols, compute_min_total) / (window * scale), 9
    )


def redacted(text: Column, secrets: Column, marker: str = "[REDACTED]") -> Column:
    """Replace each span of ``text`` covered by the values of ``secrets`` with ``marker``. Null text stays null."""

    def replace_spans(spans: Column) -> Column:
        # UTF-32 is fixed-width, so code points can be indexed without scanning. Prepending a byte-order mark
        # stops the decoder from consuming one that belongs to the text.
        gaps = F.transform(
            gaps_between(spans, F.length(text)),
            lambda gap: span(4 * gap["start"], 4 * gap["end"]),
        )
        utf32_segments = slice_spans(F.encode(text, "UTF-32"), gaps)
        segments = F.transform(
            utf32_segments,
            lambda segment: F.decode(
                F.concat(F.lit(b"\0\0\xfe\xff"), segment), "UTF-32"
            ),
        )
        return F.when(F.size(spans) > 0, F.array_join(segments, marker)).otherwise(text)

    return let(
        F.sort_array(
            F.transform(
                secrets, lambda secret: span(secret["value_start"], secret["end"])
            )
        ),
        replace_spans,
    )


def _classify_key(run: Column, key_classes: Sequence[CharacterClass]) -> Column:
    """Return the kind of the first class that matches ``run`` if its entropy threshold is met, otherwise null."""
    kind = F.lit(None).cast("string")
    for rule in reversed(key_classes):
        detected_kind = F.when(
            max_window_entropy(run, rule) >= rule.min_bits, rule.kind
        )
        kind = F.when(
            run.rlike(f"^{_alphabet_run_regex(rule.alphabet, rule.window)}$"),
            detected_kind,
        ).otherwise(kind)
    return kind


def _alphabet_run_regex(alphabet: str, min_length: int) -> str:
    return rf"[\Q{alphabet}\E]{{{min_length},}}"


def _matches_any(value: Column, regexes: Sequence[str]) -> Column:
    return value.rlike("|".join(f"(?:{regex})" for regex in regexes) or "(?!)")


def _find_regex_matches(text: Column, regex: str, group: int) -> Column:
    """Return the ``start`` and ``end`` of each match, with the given capture group as its ``value``.

    Spark does not report match offsets, so they are derived from the cumulative length of the matches and the
    text between them.
    """

    def to_span(match: Column, end: Column) -> Column:
        return span(end - F.length(match), end).withField(
            "value", F.regexp_extract(match, regex, group)
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, regex), 1, F.size(matches))
        ends = prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
            ),
            operator.add,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, to_span)
        ).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(regex), 0), locate_matches)
