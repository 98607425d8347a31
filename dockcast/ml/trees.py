"""The arithmetic that one task does on its share of a regression tree.

A tree is an array of ``NODE`` in order of ``id``. The root is 1, and node n has the children 2n and 2n + 1. A
point goes to the second child if its bin of ``input`` is above ``cut``.
"""

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Executors receive this module with the task, so the package need not be installed on them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 32
MAX_DEPTH = 30
ROOT = 1
# The ``cut`` of a leaf. No bin is above it.
LEAF = 255
NODE = np.dtype(
    [("id", "<i8"), ("value", "<f8"), ("gain", "<f8"), ("input", "<u2"), ("cut", "u1")],
    align=True,
)

# A gain below this share of the squared labels is rounding error.
_NO_GAIN = 1e-18
# Nodes are grown in runs of about this many cells, whose arrays stay in the processor's cache.
_LEVEL_CELLS = 100_000


@dataclass(frozen=True)
class ForestSettings:
    """How a forest is grown. Every split considers all inputs. A task draws for ``batch_trees`` trees in turn."""

    trees: int = 100
    max_depth: int = 20
    min_leaf_rows: int = 4
    seed: int = 42
    batch_trees: int = 13
    min_split_rows: int = 10


class BinnedSamples(NamedTuple):
    """Sampled rows, merged where all their bins are equal. ``bins`` has a row per input; ``totals`` sums labels."""

    bins: np.ndarray
    rows: np.ndarray
    totals: np.ndarray

    @property
    def weights(self) -> np.ndarray:
        """Rows and totals as the real and imaginary part of one number, so that one pass adds up both."""
        weights = np.empty(len(self.rows), complex)
        weights.real, weights.imag = self.rows, self.totals
        return weights


class _Level(NamedTuple):
    """Nodes of one depth with their histograms. ``members`` numbers their cells, ``sizes`` of them for each in turn."""

    ids: np.ndarray
    sums: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    points: np.ndarray
    weights: np.ndarray

    def parts(self) -> Iterator["_Level"]:
        """Runs of nodes with up to ``_LEVEL_CELLS`` cells, and larger nodes alone. Runs get a copy of their cells."""
        bounds, first = np.r_[0, self.sizes.cumsum()], 0
        while first < len(self.ids):
            end = max(
                first + 1,
                bounds.searchsorted(bounds[first] + _LEVEL_CELLS, "right") - 1,
            )
            own = self.members[bounds[first] : bounds[end]]
            cells = own, self.points, self.weights
            if len(own) <= _LEVEL_CELLS:
                cells = (
                    np.arange(len(own)),
                    self.points.take(own, axis=0),
                    self.weights.take(own),
                )
            yield _Level(
                self.ids[first:end], self.sums[first:end], self.sizes[first:end], *cells
            )
            first = end


def make_leaves(ids: np.ndarray | list[int], values: np.ndarray | float) -> np.ndarray:
    nodes = np.zeros(len(ids), NODE)
    nodes["id"], nodes["value"], nodes["cut"] = ids, values, LEAF
    return nodes


def merge_tree_parts(*parts: np.ndarray) -> np.ndarray:
    """Parts of a tree as one. Where several have a node, the first counts."""
    nodes = np.concatenate(parts)
    return nodes[np.unique(nodes["id"], return_index=True)[1]]


def as_points(bins: np.ndarray) -> np.ndarray:
    """A row of bins for each cell, padded to whole machine words so that it is fetched in one step."""
    points = np.zeros((bins.shape[1], -(-len(bins) // 8) * 8), np.uint8)
    points[:, : len(bins)] = bins.T
    return points


def histograms(
    points: np.ndarray, weights: np.ndarray, sizes: Sequence[int], ends: list[int]
) -> np.ndarray:
    """A row for each node, which has the next of ``sizes`` cells, with their weights summed by input and bin.

    The bins of the inputs follow each other in that row, each up to its place in ``ends``.
    """
    sums = np.zeros(len(sizes) * ends[-1], weights.dtype)
    starts = np.arange(0, len(sums), ends[-1]).repeat(sizes)
    for number, first in enumerate([0, *ends[:-1]]):
        np.add.at(sums[first:], starts + points[:, number], weights)
    return sums.reshape(-1, ends[-1])


def split(
    ids: np.ndarray, sums: np.ndarray, ends: list[int], settings: ForestSettings
) -> tuple[np.ndarray, ...]:
    """Nodes with the cut, if any, that removes most squared error, and the weights on its sides, from ``histograms``.

    Most bins of a deep node are empty, so only the cuts after a filled bin are tried. Of equal ones the first wins.
    """
    running = np.empty_like(sums)
    firsts = [0, *ends[:-1]]
    for first, end in zip(firsts, ends):
        sums[:, first:end].cumsum(axis=1, out=running[:, first:end])
    whole = running[:, ends[0] - 1]
    is_filled = sums.real > 0
    slots = np.flatnonzero(is_filled)
    bounds = slots.searchsorted(np.arange(len(ids) + 1) * ends[-1])
    starts = bounds[:-1]
    counts = bounds[1:] - bounds[:-1]

    before = running.take(slots)
    rows = whole.real.repeat(counts)
    totals = whole.imag.repeat(counts)
    left = before.real.copy()
    right = rows - left
    gains = (before.imag * rows - totals * left) ** 2 / np.maximum(left * right, 1)
    gains *= np.minimum(left, right) >= settings.min_leaf_rows
    tied = np.flatnonzero(gains == np.maximum.reduceat(gains, starts).repeat(counts))
    best = tied.take(tied.searchsorted(starts))

    gain = gains.take(best) / whole.real
    slot = slots.take(best) % ends[-1]
    is_parent = _can_split(ids, whole, settings) & (
        gain > _NO_GAIN * (whole.imag**2 / whole.real)
    )
    nodes = make_leaves(ids, whole.imag / whole.real)
    number = np.searchsorted(ends, slot, "right")
    nodes["input"], nodes["gain"] = number * is_parent, gain * is_parent
    nodes["cut"] = np.where(is_parent, slot - np.take(firsts, number), LEAF)
    return nodes, before.take(best), whole - before.take(best)


def grow_branch(
    root: int, cells: BinnedSamples, settings: ForestSettings
) -> np.ndarray:
    """The node ``root`` and all below it, from the cells that reach it."""
    ends = (cells.bins.max(axis=1) + 1).cumsum().tolist()
    weights = cells.weights
    points = as_points(cells.bins)
    sizes = np.array([len(weights)])
    sums = histograms(points, weights, sizes, ends)
    grown = []
    waiting = [
        _Level(np.array([root]), sums, sizes, np.arange(len(weights)), points, weights)
    ]
    while waiting:
        level = waiting.pop()
        nodes, left, right = split(level.ids, level.sums, ends, settings)
        ended, below = _build_next_level(level, nodes, left, right, ends, settings)
        grown += nodes, ended
        if len(level.members) > _LEVEL_CELLS:
            waiting += below.parts()
        elif len(below.ids):
            waiting.append(below)
    return merge_tree_parts(*grown)


def children(ids: np.ndarray) -> np.ndarray:
    return (2 * ids[:, None] + (0, 1)).ravel()


def route_samples(
    inputs: np.ndarray, cuts: np.ndarray, bins: np.ndarray, depth: int = MAX_DEPTH
) -> np.ndarray:
    """The position, in a tree with these columns, of the leaf or the node at ``depth`` that each cell reaches."""
    is_parent = cuts != LEAF
    starts = _feature_offsets(inputs, bins)
    members = np.arange(bins.shape[1])
    parents_so_far = is_parent.cumsum()
    next_left = np.where(is_parent, 2 * parents_so_far - 1, np.arange(len(cuts)))
    places, last_reached = np.zeros_like(members), 0
    for _ in range(depth):
        if last_reached == len(cuts) - 1:
            break
        places = next_left.take(places) + (
            bins.take(starts.take(places) + members) > cuts.take(places)
        )
        last_reached = 2 * parents_so_far[last_reached]
    return places


def _feature_offsets(inputs: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Where the row of each of these inputs starts in the flattened ``bins``."""
    return inputs.astype(np.intp) * bins.shape[1]


def _can_split(
    ids: np.ndarray, weights: np.ndarray, settings: ForestSettings
) -> np.ndarray:
    return (ids >> settings.max_depth == 0) & (weights.real >= settings.min_split_rows)


def _build_next_level(
    level: _Level,
    nodes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    ends: list[int],
    settings: ForestSettings,
) -> tuple[np.ndarray, _Level]:
    """The children that are too small or too deep to be split, as leaves, and the level of the others."""
    is_parent = nodes["cut"] != LEAF
    smaller_side = right.real < left.real
    # The first row has the larger children. Where one of them is a leaf, so is its sibling.
    sides = np.array([~smaller_side, smaller_side])
    ids = 2 * level.ids + sides
    weights = np.where(sides, right, left)
    is_open = is_parent & _can_split(ids, weights, settings)
    is_leaf = is_parent & ~is_open
    ended = make_leaves(ids[is_leaf], weights[is_leaf].imag / weights[is_leaf].real)

    parents = np.flatnonzero(is_open[0])
    sizes = level.sizes
    members = level.members
    tested = level.points.take(
        members * level.points.shape[1] + nodes["input"].astype(np.intp).repeat(sizes)
    )
    is_smaller = (tested > nodes["cut"].repeat(sizes)) == smaller_side.repeat(sizes)
    goes_on = is_open[0].repeat(sizes)
    counted = np.flatnonzero(goes_on & is_smaller)
    larger = members.compress(goes_on & ~is_smaller)
    smaller = members.take(counted)
    smaller_sizes = np.diff(
        counted.searchsorted(sizes.cumsum().take(parents)), prepend=0
    )

    # Only the smaller of two children is counted. The other has what is left of their parent.
    part = histograms(
        level.points.take(smaller, axis=0),
        level.weights.take(smaller),
        smaller_sizes,
        ends,
    )
    sums = np.empty((np.count_nonzero(is_open), ends[-1]), complex)
    stays = is_open[1].take(parents)
    np.subtract(level.sums.take(parents, axis=0), part, out=sums[: len(parents)])
    part.take(np.flatnonzero(stays), axis=0, out=sums[len(parents) :], mode="clip")
    sizes = np.concatenate([sizes.take(parents) - smaller_sizes, smaller_sizes[stays]])
    members = np.concatenate([larger, smaller[stays.repeat(smaller_sizes)]])
    return ended, _Level(
        ids[is_open], sums, sizes, members, level.points, level.weights
    )
