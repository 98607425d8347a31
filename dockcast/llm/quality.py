"""Grade text quality with cumulative-link ordinal regression on hashed features (McCullagh, 1980).

A single weight vector maps each text to a score, and ordered thresholds divide the scores into grades. The
probability of a given grade or higher is the sigmoid of the score minus that grade's threshold.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm import arrays
from dockcast.llm.frames import (
    training_sample,
    unpacked,
    row_struct,
    with_struct_fields,
)
from dockcast.llm.optimizers import adam_optimize

# Marks are word-shape tokens: lowercase text is dropped, punctuation is kept, capitals map to A and digits to 0.
_NON_MARK_BYTES = b" " + ascii_lowercase.encode() + bytes(range(0x80, 0x100))
_MARK_TRANSLATION_TABLE = bytes.maketrans(
    (ascii_uppercase + digits).encode() + _NON_MARK_BYTES,
    b"A" * 26 + b"0" * 10 + bytes(len(_NON_MARK_BYTES)),
)

# Word, stem, mark and repetition features each have their own range of hash buckets.
_NUM_FEATURE_VIEWS = 4
# Word prefixes of these lengths approximate stems, so the model generalizes to word forms unseen in training.
_STEM_BYTES = (5, 7)
# Added to each text's token count so that tokens in short texts are not overweighted.
_SMOOTHING_TOKENS = 100
# Correlations within this many standard errors of zero are treated as noise.
_NOISE_THRESHOLD = 3.0
_BREVITY_PRIOR_STD = 3.0
# Approximate relative frequency of one token. Bucket variance is smoothed as if one extra text had this frequency.
_SINGLE_TOKEN_SHARE = 0.005


@dataclass(frozen=True)
class GradingSettings:
    """Training settings. The training sample is capped at ``max_rows`` rated texts and ``max_bytes`` in total."""

    hash_bits: int = 19
    penalty: float = 0.1
    steps: int = 200
    max_rows: int = 10_000
    max_bytes: int = 32 << 20
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """Ordinal regression model of text quality. ``thresholds[n]`` separates ``grades[n]`` from the next grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray
    hash_bits: int

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        settings: GradingSettings = GradingSettings(),
    ) -> "QualityModel":
        """Train on a bounded sample of the documents that have ``ratings`` (``doc_id``, numeric ``grade``).

        Null ids, grades and texts are skipped. Identical ratings are deduplicated and conflicting ones are all kept.
        With only one distinct grade, the model always predicts it. With no usable ratings, predictions are
        null and only blank texts are rejected.
        """
        valid_ratings = (
            ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
        )
        matched_ratings = valid_ratings.join(docs.select("doc_id"), "doc_id", "semi")
        sampled_ratings = matched_ratings.orderBy(
            F.xxhash64(F.lit(settings.seed), "doc_id"), "grade"
        ).limit(settings.max_rows)
        examples = (
            docs.select("doc_id", "text")
            .join(F.broadcast(sampled_ratings), "doc_id")
            .select("text", "grade")
        )
        sample = training_sample(
            examples, settings.max_rows, settings.max_bytes, settings.seed
        )
        grade_counts = dict(sorted(sample.groupBy("grade").count().collect()))
        grades = np.array(list(grade_counts))
        weights = np.zeros(_NUM_FEATURE_VIEWS << settings.hash_bits, np.float32)
        if len(grades) < 2:
            return cls(grades, np.zeros(0), weights, settings.hash_bits)

        # Texts stay on the executors. Only the selected features are collected to the driver for gradient descent.
        features = sample.withColumn("example", F.xxhash64("text", "grade")).mapInArrow(
            partial(_feature_rows, hash_bits=settings.hash_bits),
            "example BIGINT, grade DOUBLE, bucket INT, value FLOAT",
        )
        prior = (
            _estimate_prior_std(features, grade_counts, brevity_bucket=len(weights) - 1)
            .toArrow()
            .sort_by("bucket")
        )
        selected_features = features.join(
            F.broadcast(docs.sparkSession.createDataFrame(prior)), "bucket", "semi"
        )
        feature_list = F.sort_array(F.collect_list(F.struct("bucket", "value"))).alias(
            "features"
        )
        training_rows = (
            selected_features.groupBy("example", "grade")
            .agg(feature_list)
            .toArrow()
            .sort_by("example")
        )
        labels = np.searchsorted(grades, training_rows["grade"])
        thresholds, weights[prior["bucket"]] = _fit_map_estimate(
            training_rows["features"].combine_chunks(), labels, prior, settings
        )
        return cls(grades, thresholds, weights, settings.hash_bits)

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Score each row's full ``text`` and add or replace these columns:

        - ``expected_grade``: the mean of the predicted grade distribution
        - ``tail_probability``: the probability of ``min_grade`` or higher
        - ``keep``: whether that probability is at least ``min_probability``

        Null, empty or whitespace-only text gets the lowest grade with probability 1 and is never kept. Only
        ``text`` is read, so ids, duplicate rows and empty input need no special handling.
        """

        @F.arrow_udf("expected_grade DOUBLE, tail_probability DOUBLE, keep BOOLEAN")
        def predict(texts: pa.Array) -> pa.Array:
            slices = arrays.slices_by_text_size(texts)
            return pa.concat_arrays(
                [
                    self._judge(texts[batch_slice], min_grade, min_probability)
                    for batch_slice in slices
                ]
            )

        return with_struct_fields(
            docs, predict(F.when(F.col("text").rlike(r"\S"), F.col("text")))
        )

    def select(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Filter ``docs`` to the rows that ``grade`` marks as ``keep``, preserving the input columns."""
        return unpacked(
            self.grade(
                docs.select("text", row_struct(docs)), min_grade, min_probability
            ).filter("keep")
        )

    def _judge(
        self, texts: pa.Array, min_grade: float, min_probability: float
    ) -> pa.Array:
        text_idx, buckets, values = hashed_features(texts, self.hash_bits)
        has_text = texts.is_valid().to_numpy(zero_copy_only=False)
        if len(self.grades):
            scores = np.where(
                has_text,
                np.bincount(text_idx, values * self.weights[buckets], len(texts)),
                -np.inf,
            )
            tail_probs = np.pad(
                _sigmoid(scores[:, None] - self.thresholds),
                ((0, 0), (1, 1)),
                constant_values=(1, 0),
            )
            pass_prob = tail_probs[:, np.searchsorted(self.grades, min_grade)]
            columns = [
                -np.diff(tail_probs) @ self.grades,
                pass_prob.copy(),
                has_text & (pass_prob >= min_probability),
            ]
        else:
            columns = [pa.nulls(len(texts), pa.float64())] * 2 + [has_text]
        return pa.StructArray.from_arrays(
            columns, ["expected_grade", "tail_probability", "keep"]
        )


def hashed_features(
    texts: pa.Array, hash_bits: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse hashed features as arrays of text index, bucket and value.

    A text's tokens are its words, stems and marks, plus the log-scaled count of each word trigram in the text.
    A bucket's value is the square root of its count normalized by the smoothed number of words and marks. The last
    bucket is a brevity feature holding the smoothing mass, so the model can allow for limited evidence in short texts.
    """
    features, mask = [], (1 << hash_bits) - 1
    for batch_slice in arrays.slices_by_text_size(texts):
        words, word_counts = arrays.tokenize_texts(texts[batch_slice])
        marks, mark_counts = arrays.tokenize_texts(
            texts[batch_slice], _MARK_TRANSLATION_TABLE
        )
        word_hashes = arrays.token_hashes(words).view(np.int64)
        word_text_idx = arrays.parent_indices(word_counts)
        views = [
            (word_text_idx, word_hashes),
            _stem_hashes(word_text_idx, words),
            (
                arrays.parent_indices(mark_counts),
                arrays.token_hashes(marks).view(np.int64),
            ),
            _repetition_features(word_text_idx, word_hashes),
        ]
        keys = [
            text_idx << 32 | view_idx << hash_bits | hashes & mask
            for view_idx, (text_idx, hashes) in enumerate(views)
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        text_idx = (keys >> 32).astype(np.int32)
        totals = (word_counts + mark_counts + _SMOOTHING_TOKENS).astype(np.float32)
        features.append(
            (
                batch_slice.start + text_idx,
                keys.astype(np.int32),
                np.sqrt(counts.astype(np.float32) / totals[text_idx]),
            )
        )
        batch_text_idx = np.arange(batch_slice.start, batch_slice.stop, dtype=np.int32)
        features.append(
            (
                batch_text_idx,
                np.full_like(batch_text_idx, (_NUM_FEATURE_VIEWS << hash_bits) - 1),
                _SMOOTHING_TOKENS / totals,
            )
        )
    return tuple(map(np.concatenate, zip(*features)))


def _stem_hashes(
    text_idx: np.ndarray, words: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    data, byte_offsets = arrays.text_bytes(words)
    word_idx, prefix_idx = np.nonzero(np.diff(byte_offsets)[:, None] > _STEM_BYTES)
    unused_bits = 64 - 8 * np.array(_STEM_BYTES, np.uint64)
    return text_idx[word_idx], arrays.mix64(
        arrays.sliding_uint64(data)[byte_offsets[word_idx]] << unused_bits[prefix_idx]
    ).view(np.int64)


def _repetition_features(
    text_idx: np.ndarray, word_hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    trigrams = (
        word_hashes[:-2] * 3 + word_hashes[1:-1] * 5 + word_hashes[2:] * 7
    ) & 0xFFFFFFFF
    keys, counts = np.unique(
        (text_idx[2:] << 32 | trigrams)[text_idx[2:] == text_idx[:-2]],
        return_counts=True,
    )
    return np.repeat(keys >> 32, counts), np.repeat(
        np.log2(np.minimum(counts, 8)).astype(np.int64), counts
    )


def loss_gradients(
    scores: np.ndarray, thresholds: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood of ``labels`` with respect to scores and thresholds."""
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    prob_at_least = _sigmoid(scores - edges[labels])
    prob_above = _sigmoid(scores - edges[labels + 1])
    gap_term = 1 / np.expm1(np.diff(edges))[labels]
    lower_edge_term = np.bincount(labels, 1 - prob_at_least + gap_term, len(edges))
    upper_edge_term = np.bincount(labels + 1, prob_above + gap_term, len(edges))
    return prob_at_least + prob_above - 1, (lower_edge_term - upper_edge_term)[1:-1]


def _feature_rows(
    batches: Iterator[pa.RecordBatch], hash_bits: int
) -> Iterator[pa.RecordBatch]:
    for batch in arrays.rebatch_by_text_size(batches):
        text_idx, buckets, values = hashed_features(batch["text"], hash_bits)
        example_columns = {
            name: batch[name].take(text_idx) for name in ("example", "grade")
        }
        yield pa.record_batch(example_columns | {"bucket": buckets, "value": values})


def _estimate_prior_std(
    features: DataFrame, grade_counts: dict[float, int], brevity_bucket: int
) -> DataFrame:
    """Estimate each weight's prior standard deviation, larger for buckets that separate a grade from higher ones.

    Buckets far outnumber training examples, so with a shared prior, spurious correlations from rare words would
    outweigh the few informative features. Buckets with no significant correlation are dropped and get zero weight.
    """

    def compute_separation_score(grade: float) -> Column:
        count = sum(
            n for other_grade, n in grade_counts.items() if other_grade >= grade
        )
        positive_rate = 1 - grade_counts[grade] / count
        value = F.when(F.col("grade") >= grade, F.col("value")).otherwise(0.0)
        target = ((F.col("grade") > grade).cast("int") - positive_rate) / math.sqrt(
            positive_rate * (1 - positive_rate)
        )
        mean, mean_square, covariance = (
            F.sum(value * factor) / count for factor in (1, value, target)
        )
        std = F.sqrt(mean_square - mean**2 + _SINGLE_TOKEN_SHARE / count)
        return (F.abs(covariance) / std - _NOISE_THRESHOLD / math.sqrt(count)) / std

    max_separation = F.array_max(
        F.array(*map(compute_separation_score, list(grade_counts)[:-1]))
    )
    # The brevity feature gets a fixed prior because it is only informative in combination with other features.
    prior_std = F.when(F.col("bucket") == brevity_bucket, _BREVITY_PRIOR_STD).otherwise(
        F.round(max_separation, 6)
    )
    return (
        features.groupBy("bucket").agg(prior_std.alias("spread")).filter("spread > 0")
    )


def _fit_map_estimate(
    features: pa.Array, labels: np.ndarray, prior: pa.Table, settings: GradingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return maximum a posteriori (MAP) estimates of the thresholds and the weights of the buckets in ``prior``."""
    prior_std = prior["spread"].to_numpy()
    entries = features.flatten()
    text_idx = arrays.parent_indices(features.value_lengths().to_numpy())
    feature_idx = np.searchsorted(prior["bucket"], entries.field("bucket"))
    values = entries.field("value").to_numpy() * prior_std[feature_idx]
    # Parameterize the thresholds as the first threshold followed by log gaps, which keeps them ordered.
    scaled_weights = np.zeros(len(prior_std))
    threshold_params = np.zeros(labels.max())

    def compute_gaps() -> np.ndarray:
        return np.concatenate((threshold_params[:1], np.exp(threshold_params[1:])))

    def compute_gradients() -> list[np.ndarray]:
        score_grad, threshold_grad = loss_gradients(
            np.bincount(text_idx, values * scaled_weights[feature_idx]),
            np.cumsum(compute_gaps()),
            labels,
        )
        gap_grad = np.cumsum(threshold_grad[::-1])[::-1]
        weight_grad = (
            np.bincount(feature_idx, values * score_grad[text_idx])
            + settings.penalty * scaled_weights
        )
        return [weight_grad, gap_grad * np.append(1, compute_gaps()[1:])]

    adam_optimize(
        [scaled_weights, threshold_params], compute_gradients, settings.steps, rate=0.1
    )
    return np.cumsum(compute_gaps()), scaled_weights * prior_std


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
