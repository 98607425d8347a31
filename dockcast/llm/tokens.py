"""Text tokenization from a ``tokenizers`` definition, with caching so each distinct word is encoded only once."""

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from dockcast.llm.arrays import (
    binary_array,
    counts_to_offsets,
    slices_by_weight,
    text_bytes,
)

# Printable ASCII, and the lead bytes of UTF-8 ranges that contain no whitespace.
_NEVER_SPACE = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_CACHE_BYTES = 128 << 20
_CACHE_ENTRY_BYTES = 130
_BYTES_PER_CALL = 4096


class Encoder:
    """A caching encoder that returns the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges across a word boundary (a space followed by a visible character), so texts
    are split there and words are looked up in a bounded cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        vocabulary = self._tokenizer.get_vocab()
        # Byte-level tokens use one character per byte, so string length equals byte length.
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and their offsets. Null text is treated as empty."""
        if not self._by_word:
            ids_per_text = self._encode_each([text or "" for text in texts.to_pylist()])
            return np.concatenate(ids_per_text), counts_to_offsets(
                list(map(len, ids_per_text))
            )
        data, offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[_NEVER_SPACE[data[spaces + 1]]]] = is_boundary[offsets] = (
            True
        )
        boundaries = np.flatnonzero(is_boundary)

        words = binary_array(data, boundaries).dictionary_encode()
        distinct_ids = self._word_ids(words.dictionary.to_numpy(zero_copy_only=False))
        ids, id_offsets = text_bytes(distinct_ids.take(words.indices))
        return ids.view("<u4"), id_offsets[np.searchsorted(boundaries, offsets)] // 4

    def _word_ids(self, words: np.ndarray) -> pa.Array:
        ids = np.array(list(map(self._cache.get, words)), object)
        misses = np.flatnonzero(np.equal(ids, None))
        ids[misses] = self._encode_words(words[misses])
        if self._cached_bytes < _CACHE_BYTES:
            self._cache.update(zip(words[misses], ids[misses]))
            self._cached_bytes += (
                sum(map(len, words[misses]))
                + sum(map(len, ids[misses]))
                + _CACHE_ENTRY_BYTES * len(misses)
            )
        return pa.array(ids, pa.binary())

    def _encode_words(self, words: np.ndarray) -> np.ndarray:
        """Encode words in concatenated batches, then split the ids by word using the token byte lengths."""
        data, offsets = text_bytes(pa.array(words, pa.binary()))
        # The first word of a text may not start with a word boundary, in which case it cannot follow another word.
        can_concat = (data[offsets[:-1]] == ord(" ")) & _NEVER_SPACE[
            data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
        ]
        can_concat[
            [
                chunk.start
                for chunk in slices_by_weight(np.diff(offsets), _BYTES_PER_CALL)
            ]
        ] = False
        joined = binary_array(
            data, np.append(offsets[:-1][~can_concat], len(data))
        ).cast(pa.string())
        ids = np.concatenate(
            [np.zeros(0, "<u4"), *self._encode_each(joined.to_pylist())]
        )
        id_offsets = np.searchsorted(counts_to_offsets(self._token_bytes[ids]), offsets)
        return binary_array(ids, id_offsets).to_numpy(zero_copy_only=False)

    def _encode_each(self, texts: Sequence[str]) -> list[np.ndarray]:
        encode = self._tokenizer.encode_batch_fast
        return [
            np.array(encode([text], add_special_tokens=False)[0].ids, "<u4")
            for text in texts
        ]


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    added_tokens_safe = all(
        token["content"].isascii()
        and " " not in token["content"]
        and not (token["lstrip"] or token["rstrip"])
        for token in definition["added_tokens"]
    )
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    return (
        is_byte_level
        and not pre_tokenizer["add_prefix_space"]
        and definition["normalizer"] is None
        and added_tokens_safe
    )
