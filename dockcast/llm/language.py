"""Language identification with a byte-level convolutional neural network.

Filters of several widths are convolved over a fixed-length window of UTF-8 bytes, followed by global max pooling,
ReLU and a softmax over the languages. Each text is split into windows that cover it completely, and its
probabilities are the mean of the window probabilities, weighted by byte length.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockcast.llm.arrays import (
    counts_to_offsets,
    parent_indices,
    concat_ranges,
    text_bytes,
    slices_by_text_size,
)
from dockcast.llm.frames import training_sample, with_struct_fields
from dockcast.llm.optimizers import adam_optimize

UNDETERMINED = "und"

# Pads short windows. This byte never occurs in UTF-8.
_PADDING = 0xFF
_WINDOW_BATCH_SIZE = 64


@dataclass(frozen=True)
class NetworkSettings:
    """Network and training hyperparameters. Training uses at most ``max_rows`` texts and ``max_bytes`` total bytes."""

    widths: Sequence[int] = (2, 3, 4)
    filters_per_width: int = 16
    window_bytes: int = 128
    steps: int = 500
    max_rows: int = 10_000
    max_bytes: int = 16 << 20
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier. ``filters[n][k, byte]`` holds the weights of a byte at offset k for the n-th width."""

    languages: list[str]
    window_bytes: int
    filters: list[np.ndarray]
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls, examples: DataFrame, settings: NetworkSettings = NetworkSettings()
    ) -> "LanguageModel":
        """Train a model to predict ``lang`` from ``text`` on a bounded sample, drawing languages uniformly.

        Rows with a null language or no letters are skipped, and the rest are deduplicated. If no rows remain,
        the model labels every text as undetermined.
        """
        valid_df = examples.filter(F.col("lang").isNotNull() & _has_letter()).select(
            "lang", "text"
        )
        sample = training_sample(
            valid_df, settings.max_rows, settings.max_bytes, settings.seed
        ).toArrow()
        sample = sample.sort_by([("lang", "ascending"), ("text", "ascending")])
        languages, first_rows, counts = np.unique(
            sample["lang"].to_numpy(), return_index=True, return_counts=True
        )
        data, offsets = text_bytes(sample["text"].combine_chunks())

        rng = np.random.default_rng(settings.seed)
        num_filters = settings.filters_per_width
        filters = [
            0.1 * rng.standard_normal((width, 256, num_filters), np.float32)
            for width in settings.widths
        ]
        output = 0.1 * rng.standard_normal(
            (num_filters * len(filters), len(languages)), np.float32
        )
        model = cls(
            languages.tolist(),
            settings.window_bytes,
            filters,
            output,
            np.zeros(len(languages), np.float32),
        )

        def compute_batch_gradients() -> list[np.ndarray]:
            labels = rng.integers(len(languages), size=_WINDOW_BATCH_SIZE)
            rows = first_rows[labels] + rng.integers(counts[labels])
            # Truncate about half of the windows to mimic short texts and the final window of a text.
            lengths = np.minimum(
                rng.integers(8, 2 * model.window_bytes, len(rows)), model.window_bytes
            )
            starts = offsets[rows] + rng.integers(
                np.maximum(offsets[rows + 1] - offsets[rows] - lengths, 0) + 1
            )
            return model.gradients(
                model.windows(
                    data, starts, np.minimum(starts + lengths, offsets[rows + 1])
                ),
                labels,
            )

        if model.languages:
            adam_optimize(
                [*model.filters, model.output, model.bias],
                compute_batch_gradients,
                settings.steps,
                rate=0.03,
            )
        return model

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add the most likely language of each full ``text`` as ``lang_pred``, and its probability as ``score``.

        Null texts and texts without letters get ``und`` with a score of 0. Ties are broken by language name.
        Only ``text`` is read, so ids, duplicate rows and empty tables need no special handling. Existing columns
        with the output names are replaced.
        """

        @F.arrow_udf("lang_pred STRING, score DOUBLE")
        def predict(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._predict(texts[chunk]) for chunk in slices_by_text_size(texts)]
            )

        return with_struct_fields(
            docs,
            predict(F.when(_has_letter() & F.lit(bool(self.languages)), F.col("text"))),
        )

    def windows(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Return the byte ranges from ``starts`` to ``ends`` as a padded matrix with one column per window."""
        positions = np.arange(self.window_bytes)[:, None] + starts
        return np.where(
            positions < ends, data.take(positions, mode="clip"), _PADDING
        ).astype(np.intp)

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the probability of each language for each window."""
        pooled = np.hstack(
            [_convolve(weights, windows).max(axis=0) for weights in self.filters]
        )
        return self._softmax(np.maximum(pooled, 0))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean cross-entropy loss for each of ``filters``, ``output`` and ``bias``."""
        feature_maps = [_convolve(weights, windows) for weights in self.filters]
        features = np.maximum(
            np.hstack([feature_map.max(axis=0) for feature_map in feature_maps]), 0
        )
        logit_grads = (
            self._softmax(features)
            - (labels[:, None] == np.arange(len(self.languages)))
        ) / len(labels)

        # Max pooling backpropagates only to the bytes that produced each filter's maximum activation.
        pooled_grads = np.hsplit(
            logit_grads @ self.output.T * (features > 0), len(self.filters)
        )
        filter_grads = [np.zeros_like(weights) for weights in self.filters]
        for filter_grad, feature_map, pooled_grad in zip(
            filter_grads, feature_maps, pooled_grads
        ):
            max_positions, (window_idx, filter_idx) = feature_map.argmax(
                axis=0
            ), np.indices(pooled_grad.shape)
            for offset, offset_grad in enumerate(filter_grad):
                np.add.at(
                    offset_grad,
                    (windows[max_positions + offset, window_idx], filter_idx),
                    pooled_grad,
                )
        return [*filter_grads, features.T @ logit_grads, logit_grads.sum(axis=0)]

    def _softmax(self, features: np.ndarray) -> np.ndarray:
        logits = features @ self.output + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def _predict(self, texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        # Windows overlap just enough for the widest filter to cover every byte n-gram in the text.
        stride = self.window_bytes - max(map(len, self.filters)) + 1
        counts = (np.diff(offsets) + stride - 1) // stride
        text_idx = parent_indices(counts)
        starts = offsets[text_idx] + stride * concat_ranges(0, counts)
        ends = np.minimum(starts + self.window_bytes, offsets[text_idx + 1])

        window_probs = np.zeros((len(starts), 1 + len(self.languages)))
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            window_probs[batch, 1:] = self.probabilities(
                self.windows(data, starts[batch], ends[batch])
            )
        sums = np.add.reduceat(
            window_probs * (ends - starts)[:, None],
            counts_to_offsets(counts)[:-1][counts > 0],
        )
        text_probs = np.zeros((len(texts), window_probs.shape[1]))
        text_probs[counts > 0] = sums / sums.sum(axis=1, keepdims=True)
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            text_probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, text_probs.max(axis=1)], ["lang_pred", "score"]
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _convolve(weights: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Return the feature maps for filters of one width, with shape (position, window, filter)."""
    num_positions = len(windows) - len(weights) + 1
    feature_maps = weights[0].take(windows[:num_positions], axis=0)
    for offset in range(1, len(weights)):
        feature_maps += weights[offset].take(
            windows[offset : offset + num_positions], axis=0
        )
    return feature_maps
