"""Hashed word shingles and the compact windows that represent their MinHash values.

A compact window (Feng and Deng, SIGMOD 2021) is a node in the Cartesian tree of a text's hashes:
a position and the widest range in which its hash is the minimum. Every subsequence of that range
containing the position has the same MinHash. A text of n shingles has about 2n / w such nodes of
width at least w, and together they cover all of its subsequences of w shingles.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from watchledger.llm.batches import count_covering_ranges, distinct, run_start_mask

_HASH_BASE = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a seeded permutation of the 64-bit integers."""
    values = values + np.uint64((seed + 1) * _HASH_BASE % 2**64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> shift
        values *= np.uint64(factor)
    return values ^ values >> 31


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each sliding window of ``width`` values."""
    if len(values) < width:
        return np.empty(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(_HASH_BASE, len(values)), out=sums[1:])
    return (sums[width:] - sums[:-width]) * _powers(
        pow(_HASH_BASE, -1, 2**64), len(values) - width + 1
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@dataclass(frozen=True)
class Shingles:
    """Word n-gram hashes for a batch of texts, concatenated into one array.

    Attributes:
        bounds: Start offset of each text's hashes, followed by the end offset of the last text.
    """

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, n_words: int) -> Shingles:
        """Shingle texts split on ASCII whitespace. Texts shorter than ``n_words`` have no shingles."""
        word_hashes = [
            np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
            for text in texts.cast(pa.large_binary()).to_pylist()
        ]
        word_counts = np.array([len(words) for words in word_hashes], np.int64)
        shingle_counts = np.maximum(word_counts - n_words + 1, 0)
        hashes = rolling_hashes(
            np.concatenate([np.empty(0, np.uint64), *word_hashes]), n_words
        )
        starts = (np.cumsum(word_counts) - word_counts)[shingle_counts > 0]
        within_text = (
            count_covering_ranges(
                starts, starts + shingle_counts[shingle_counts > 0], len(hashes)
            )
            > 0
        )
        return cls(hashes[within_text], np.append(0, np.cumsum(shingle_counts)))

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1


def find_matching_windows(
    shingles: Shingles, ranges: pa.ListArray, width: int
) -> np.ndarray:
    """Return the start offsets of windows that match a window inside the same text's ``ranges``."""
    size = len(shingles.hashes)
    bounds = shingles.bounds
    offsets = bounds[pc.list_parent_indices(ranges).to_numpy()]
    coverage = count_covering_ranges(
        *(offsets + np.asarray(bound) for bound in ranges.flatten().flatten()), size
    )
    uncovered_cumsum = np.append(0, np.cumsum(coverage == 0))

    text_ids = np.repeat(np.arange(len(ranges), dtype=np.uint64), np.diff(bounds))
    window_hashes = rolling_hashes(shingles.hashes, width)
    starts = np.flatnonzero(text_ids[: len(window_hashes)] == text_ids[width - 1 :])
    window_hashes = window_hashes[starts] ^ mix64(text_ids[starts])
    covered_hashes = window_hashes[
        uncovered_cumsum[starts + width] == uncovered_cumsum[starts]
    ]
    return starts[
        np.asarray(pc.is_in(pa.array(window_hashes), pa.array(covered_hashes)))
    ]


@dataclass(frozen=True)
class CompactWindows:
    """Sorted intervals of start offsets whose fixed-width subsequences share a minimum hash.

    Attributes:
        first, last: Inclusive bounds of each interval.
        centre: Position of the minimum hash. Ties resolve to the leftmost occurrence.
    """

    first: np.ndarray
    last: np.ndarray
    centre: np.ndarray

    @classmethod
    def of(cls, values: np.ndarray, bounds: np.ndarray, width: int) -> CompactWindows:
        """Build the windows by traversing the Cartesian trees of all texts together, level by level.

        Each range is split at its minimum, and subtrees narrower than ``width`` are pruned. All
        occurrences of a minimum are handled in one step, so the tree stays shallow on repetitive text.
        """
        range_start, size = bounds[:-1], np.diff(bounds)
        is_active = size >= width
        levels = [np.empty((3, 0), np.int64)]
        values = values[np.repeat(is_active, size)]
        while is_active.any():
            range_start = range_start[is_active]
            size = size[is_active]
            packed_start = np.cumsum(size) - size
            is_min = values == np.repeat(
                np.minimum.reduceat(values, packed_start), size
            )
            min_indices = np.flatnonzero(is_min)
            parent = np.searchsorted(packed_start, min_indices, side="right") - 1
            centre = min_indices + (range_start - packed_start)[parent]
            end = (range_start + size)[parent]
            left = np.where(
                run_start_mask(parent), range_start[parent], np.roll(centre, 1) + 1
            )
            first = np.maximum(left, centre - width + 1)
            last = np.minimum(centre, end - width)
            levels.append(np.stack([first, last, centre])[:, first <= last])

            # Subtrees span the gaps between adjacent minima, and between a minimum and a range boundary.
            range_end = np.sort(np.concatenate([centre, range_start + size]))
            range_start = np.sort(np.concatenate([range_start, centre + 1]))
            size = range_end - range_start
            is_active = size >= width
            values = values[~is_min][np.repeat(is_active, size)]
        windows = np.concatenate(levels, axis=1)
        return cls(*windows[:, np.argsort(windows[0])])


def band_signatures(
    shingles: Shingles, seeds: range, width: int
) -> tuple[CompactWindows, np.ndarray]:
    """Intersect the windows of several hash functions into intervals where all minima stay fixed.

    Returns the intervals, with centres from the first hash function, and an LSH band signature for
    each. Two subsequences have the same signature if all of their MinHash values match.
    """
    trees = [
        CompactWindows.of(
            mix64(shingles.hashes, seed).astype(np.uint32), shingles.bounds, width
        )
        for seed in seeds
    ]
    first = distinct(np.concatenate([tree.first for tree in trees]))
    nodes = [np.searchsorted(tree.first, first, side="right") - 1 for tree in trees]
    last = reduce(np.minimum, (tree.last[node] for tree, node in zip(trees, nodes)))
    signature = np.zeros(len(first), np.uint64)
    for seed, tree, node in zip(seeds, trees, nodes):
        signature = mix64(signature ^ shingles.hashes[tree.centre[node]], seed)
    return CompactWindows(first, last, trees[0].centre[nodes[0]]), signature
