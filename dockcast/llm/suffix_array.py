"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007), for text that fits in a single task."""

from collections.abc import Callable, Iterator

import numpy as np

from dockcast.llm.arrays import sliding_uint64, run_starts

# A difference cover: every residue modulo PERIOD is the difference of two elements of COVER.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

BUCKET_SUFFIXES = 1 << 15

_COVER_INDEX = np.array(
    [COVER.index(residue) if residue in COVER else -1 for residue in range(PERIOD)]
)
_COVERED_AFTER = (
    _COVER_INDEX[np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD] >= 0
)
# For each pair of residues, the smallest step that moves both into the cover.
_COMMON_STEP = (_COVERED_AFTER[:, None] & _COVERED_AFTER[None, :]).argmax(axis=2)


def sorted_suffix_buckets(
    data: np.ndarray, starts: np.ndarray, bucket_size: int = BUCKET_SUFFIXES
) -> Iterator[np.ndarray]:
    """Sort the suffixes of ``data`` at ``starts`` lexicographically, yielding their offsets one bucket at a time.

    Buckets are defined by splitters on the first eight bytes. Each bucket is sorted on a prefix of at most
    ``PERIOD`` bytes. Ties are broken by cover rank, with one comparison regardless of the common prefix length.
    """
    words = sliding_uint64(data, PERIOD)
    cover_rank = _cover_ranks(words, len(data))
    prefixes = words[starts].byteswap()
    stride = max(1, bucket_size // 64)
    splitters = np.unique(np.sort(prefixes[::stride])[:: bucket_size // stride][1:])
    bucket_ids = np.searchsorted(splitters, prefixes)
    for bucket_id in range(len(splitters) + 1):
        state = _sort_by_period_prefix(words, starts[bucket_ids == bucket_id])
        _break_ties(state, cover_rank)
        yield state.order


class _SuffixSortState:
    """A suffix ordering that is refined one sort key at a time. ``tied`` holds the positions still unresolved."""

    def __init__(self, starts: np.ndarray):
        self.order = starts
        self.tied = np.arange(len(starts))
        self.opens_group = self.tied == 0

    def refine(self, keys: np.ndarray) -> None:
        """Sort each group of tied suffixes by their ``keys``."""
        is_group_start = self.opens_group[self.tied]
        key_changes = np.flatnonzero((keys[1:] != keys[:-1]) & ~is_group_start[1:])
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(keys) + 1, bool)
        needs_sort[group_ids[key_changes]] = True
        unsorted_idx = np.flatnonzero(needs_sort[group_ids])

        by_key = unsorted_idx[np.argsort(keys[unsorted_idx])]
        by_group = by_key[
            np.sort(group_ids[by_key] << 32 | np.arange(len(by_key))) & 0xFFFFFFFF
        ]
        self.order[self.tied[unsorted_idx]] = self.order[self.tied[by_group]]
        is_group_start[unsorted_idx[run_starts(keys[by_group])]] = True
        self.opens_group[self.tied] = is_group_start
        self.tied = self.tied[~(is_group_start & np.append(is_group_start[1:], True))]


def _sort_by_period_prefix(words: np.ndarray, starts: np.ndarray) -> _SuffixSortState:
    state = _SuffixSortState(starts)
    for depth in range(0, PERIOD, 8):
        state.refine(words[state.order[state.tied] + depth].byteswap())
    return state


def _cover_ranks(words: np.ndarray, length: int) -> Callable[[np.ndarray], np.ndarray]:
    """Rank the suffixes that start in the cover by prefix doubling, and return an offset-to-rank lookup function."""
    sample = (np.arange(0, length, PERIOD)[:, None] + np.array(COVER)).ravel()
    ranks = np.zeros(len(sample), np.int64)

    def get_sample_index(starts: np.ndarray) -> np.ndarray:
        return starts // PERIOD * len(COVER) + _COVER_INDEX[starts % PERIOD]

    def get_rank(starts: np.ndarray) -> np.ndarray:
        # If one suffix is a prefix of another, the shorter one sorts first.
        return np.where(
            starts < length, ranks.take(get_sample_index(starts), mode="clip"), -starts
        )

    state = _sort_by_period_prefix(words, sample[sample < length])
    depth = PERIOD
    while True:
        ranks[get_sample_index(state.order)] = np.cumsum(state.opens_group)
        if not len(state.tied):
            return get_rank
        state.refine(get_rank(state.order[state.tied] + depth))
        depth *= 2


def _break_ties(
    state: _SuffixSortState, cover_rank: Callable[[np.ndarray], np.ndarray]
) -> None:
    """Run a vectorized quicksort on all groups with a common ``PERIOD``-byte prefix, comparing only cover ranks."""
    rng = np.random.default_rng(0)
    while len(state.tied):
        starts = state.order[state.tied]
        group_starts = np.flatnonzero(state.opens_group[state.tied])
        group_sizes = np.diff(group_starts, append=len(starts))
        pivots = np.repeat(
            starts[group_starts + rng.integers(group_sizes)], group_sizes
        )
        step = _COMMON_STEP[starts % PERIOD, pivots % PERIOD]
        state.refine(np.sign(cover_rank(starts + step) - cover_rank(pivots + step)))
