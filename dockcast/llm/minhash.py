"""Word shingling, MinHash signatures and BayesLSH candidate pruning (Satuluri and Parthasarathy, 2012)."""

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from dockcast.llm.arrays import (
    GOLDEN_RATIO_64,
    counts_to_offsets,
    mix64,
    parent_indices,
    slices_by_weight,
    concat_ranges,
    tokenize_texts,
    token_hashes,
)

# Four 16-bit MinHash values are packed into one 64-bit LSH band.
BAND_VALUES = 4
_VALUES_PER_STEP = 32
_HASH_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class JaccardRule:
    """Links texts whose sets of ``shingle_words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``tolerance`` limits two sources of false negatives: it bounds the probability that a pair at the threshold
    shares no band, and candidates are pruned only if their posterior probability of reaching the threshold is below it.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if not (
            self.shingle_words > 0
            and 0 < self.threshold <= 1
            and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "Shingles need a word, and threshold and tolerance must lie between 0 and 1."
            )

    @cached_property
    def values(self) -> int:
        """The signature length: enough bands to meet the tolerance, rounded up to whole pruning steps."""
        band_miss_prob = 1 - self.threshold**BAND_VALUES
        num_bands = (
            math.log(self.tolerance) / math.log(band_miss_prob) if band_miss_prob else 1
        )
        return _VALUES_PER_STEP * math.ceil(num_bands * BAND_VALUES / _VALUES_PER_STEP)

    def posterior(self, num_matches: int, num_compared: int) -> float:
        """Return P(similarity >= threshold) under a uniform prior, computing the Beta tail as a binomial sum."""
        trials = num_compared + 1
        p_match = self.threshold
        p_mismatch = 1 - self.threshold
        return math.fsum(
            math.comb(trials, k) * p_match**k * p_mismatch ** (trials - k)
            for k in range(num_matches + 1)
        )

    @cached_property
    def least_matches(self) -> list[int]:
        """The minimum number of matching values a pair needs to remain a candidate after each pruning step."""
        steps = range(_VALUES_PER_STEP, self.values + 1, _VALUES_PER_STEP)
        return [
            next(
                m
                for m in range(n + 1)
                if m == n or self.posterior(m, n) >= self.tolerance
            )
            for n in steps
        ]

    def prune(
        self, signatures: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare signatures incrementally and return the candidate pairs that pass every pruning step."""
        match_counts = np.zeros(len(left), np.int32)
        for step, min_matches in enumerate(self.least_matches):
            values = signatures[
                :, step * _VALUES_PER_STEP : (step + 1) * _VALUES_PER_STEP
            ]
            match_counts = match_counts + sum(
                np.bitwise_count((values[left] == values[right]).view(np.uint64)).T
            )
            is_candidate = match_counts >= min_matches
            left = left[is_candidate]
            right = right[is_candidate]
            match_counts = match_counts[is_candidate]
        return left, right

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return ordered 64-bit shingle hashes and the count per text. Any text with words has at least one shingle."""
        words, word_counts = tokenize_texts(texts)
        text_offsets = counts_to_offsets(word_counts + self.shingle_words)
        padded_hashes = np.zeros(text_offsets[-1] + self.shingle_words, np.uint64)
        padded_hashes[concat_ranges(text_offsets[:-1], word_counts)] = token_hashes(
            words
        )
        hashes = np.zeros(text_offsets[-1], np.uint64)
        for offset in range(self.shingle_words):
            hashes = (
                hashes ^ hashes >> np.uint64(32)
            ) * GOLDEN_RATIO_64 + padded_hashes[offset : offset + len(hashes)]
        sizes = np.maximum(word_counts - self.shingle_words + 1, word_counts > 0)
        return mix64(hashes[concat_ranges(text_offsets[:-1], sizes)]), sizes

    def signatures(self, shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return the low 16 bits of each set's MinHash under ``values`` permutations. Sets must be non-empty."""
        multipliers = (
            np.random.default_rng(self.seed).integers(
                1 << 32, size=self.values, dtype=np.uint32
            )
            | 1
        )
        hashes = shingles.astype(np.uint32)
        offsets = counts_to_offsets(sizes)
        min_hashes = np.empty((self.values, len(sizes)), np.uint32)
        for chunk in slices_by_weight(sizes, _HASH_BATCH_SIZE):
            chunk_hashes = hashes[offsets[chunk.start] : offsets[chunk.stop]]
            starts = offsets[chunk] - offsets[chunk.start]
            for perm_idx, multiplier in enumerate(multipliers):
                min_hashes[perm_idx, chunk] = np.minimum.reduceat(
                    chunk_hashes * multiplier, starts
                )
        return np.ascontiguousarray(min_hashes.T, np.uint16)


def pairwise_jaccard(
    shingles: np.ndarray, sizes: np.ndarray, columns_per_chunk: int = 2048
) -> np.ndarray:
    """Return the exact pairwise Jaccard similarity matrix for a bounded number of non-empty shingle lists."""
    order = np.argsort(shingles)
    shingle_ids = np.cumsum(np.diff(shingles[order], prepend=shingles[order[:1]]) != 0)
    packed_pairs = np.sort(shingle_ids << 32 | parent_indices(sizes)[order])
    packed_pairs = packed_pairs[np.diff(packed_pairs, prepend=-1) != 0]
    shingle_ids = packed_pairs >> 32
    text_idx = packed_pairs & 0xFFFFFFFF
    set_sizes = np.bincount(text_idx)

    # Only shingles in two or more texts contribute to intersections. Count them with an indicator matrix product.
    is_shared = np.bincount(shingle_ids) > 1
    col_idx = (np.cumsum(is_shared) - 1)[shingle_ids[is_shared[shingle_ids]]]
    text_idx = text_idx[is_shared[shingle_ids]]
    intersection_sizes = np.zeros((len(sizes), len(sizes)))
    for start in range(0, is_shared.sum(), columns_per_chunk):
        chunk = slice(*np.searchsorted(col_idx, (start, start + columns_per_chunk)))
        indicators = np.zeros((len(sizes), col_idx[chunk][-1] + 1 - start), np.float32)
        indicators[text_idx[chunk], col_idx[chunk] - start] = 1
        intersection_sizes += indicators @ indicators.T
    return intersection_sizes / (
        np.add.outer(set_sizes, set_sizes) - intersection_sizes
    )
