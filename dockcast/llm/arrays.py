"""Shared NumPy and Arrow helpers for processing text batches on executors."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A-Z are lowercased.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
LOWERCASE_WORD_TABLE = bytes(
    byte if byte >= 0x80 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()

# Limit the text per batch, because intermediate arrays are tens of times larger than the input.
BATCH_BYTES = 2 << 20

# The fractional part of the golden ratio in 64 bits, an odd multiplier that spreads consecutive integers widely.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal values."""
    return np.flatnonzero(
        np.concatenate(([len(values) > 0], values[1:] != values[:-1]))
    )


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on large integer arrays."""
    values = np.sort(values)
    return values[run_starts(values)]


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + count)`` for each start and count."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the parent list index of each flattened element, given the list lengths."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose total weight, excluding the last element, is below ``limit``."""
    boundaries = [
        *run_starts(counts_to_offsets(weights)[:-1] // limit).tolist(),
        len(weights),
    ]
    return map(slice, boundaries, boundaries[1:])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def slices_by_text_size(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Return slices of about ``target_bytes`` each, without splitting any text."""
    return slices_by_weight(np.diff(text_bytes(texts)[1]) + 1, target_bytes)


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has about ``target_bytes`` in its ``text`` column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in slices_by_text_size(batch["text"], target_bytes)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer ``key`` so that no key spans multiple batches."""
    pending = None
    for batch in batches:
        if pending is None:
            pending = batch
        elif batch.num_rows:
            last_group_start = run_starts(pending[key].to_numpy())[-1]
            if last_group_start:
                yield pending[:last_group_start]
            pending = pa.concat_batches([pending[last_group_start:], batch])
    if pending:
        yield pending


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of ``values`` between consecutive ``offsets``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def tokenize_texts(
    texts: pa.Array, translation_table: bytes = LOWERCASE_WORD_TABLE
) -> tuple[pa.Array, np.ndarray]:
    """Return all tokens in order and the token count of each text.

    A token is a run of bytes that ``translation_table`` maps to non-zero values.
    """
    data, offsets = text_bytes(texts)
    translated = data.tobytes().translate(translation_table)
    in_token = np.frombuffer(b"\0" + translated + b"\0", np.uint8) != 0
    continues_token = in_token[1:] & in_token[:-1]
    continues_token[offsets] = False
    starts = np.flatnonzero(in_token[1:] & ~continues_token)
    ends = np.flatnonzero(in_token[:-1] & ~continues_token)
    tokens = binary_array(
        np.frombuffer(translated.translate(None, b"\0"), np.uint8),
        counts_to_offsets(ends - starts),
    )
    return tokens, np.diff(np.searchsorted(starts, offsets))


def sliding_uint64(data: np.ndarray, extra_positions: int = 0) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset, plus ``extra_positions`` more. The data is zero-padded."""
    padded = np.concatenate((data, np.zeros(extra_positions + 8, np.uint8)))
    return np.ndarray(len(data) + extra_positions, "<u8", padded, strides=(1,))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def token_hashes(tokens: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each token, stable across processes. Tokens must be non-empty and have no zero bytes."""
    data, offsets = text_bytes(tokens)
    chunk_counts = (np.diff(offsets) + 7) >> 3
    token_indices = parent_indices(chunk_counts)
    chunk_indices = concat_ranges(0, chunk_counts)
    chunk_starts = offsets[token_indices] + 8 * chunk_indices
    unused_bits = 8 * np.maximum(8 - (offsets[token_indices + 1] - chunk_starts), 0)
    chunk_values = sliding_uint64(data)[chunk_starts] << unused_bits.view(np.uint64)
    chunk_hashes = mix64(
        chunk_values + (chunk_indices + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    return np.add.reduceat(chunk_hashes, counts_to_offsets(chunk_counts)[:-1])


def connected_component_roots(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's connected component.

    Nodes are numbered 0 to ``num_nodes`` - 1, and ``left`` and ``right`` hold the edge endpoints.
    """
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        roots_differ = roots[left] != roots[right]
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
    return roots
