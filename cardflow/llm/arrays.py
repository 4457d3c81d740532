"""NumPy helpers for hashes and ragged lists, used inside tasks.

A ragged list is one flat array with ``bounds``: row ``i`` is ``flat[bounds[i]:bounds[i + 1]]``.
"""

from collections.abc import Iterator

import numpy as np

# The increment and the multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of integers. Different values give different hashes."""
    hashes = values.astype(np.uint64)
    hashes += GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS, strict=True):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= multiplier
    hashes ^= hashes >> np.uint64(31)
    return hashes


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """The bounds of consecutive rows of these sizes."""
    bounds = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=bounds[1:])
    return bounds


def row_indices(bounds: np.ndarray) -> np.ndarray:
    """The row of each flat position."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``start, ..., start + size - 1``, one after the other."""
    bounds = sizes_to_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def take_rows(
    flat: np.ndarray, bounds: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The ragged list of the given rows."""
    starts = bounds[rows]
    sizes = bounds[rows + 1] - starts
    return flat[concat_ranges(starts, sizes)], sizes_to_bounds(sizes)


def row_sums(flat: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row; 0 for an empty one."""
    sums = np.zeros(len(bounds) - 1, flat.dtype)
    filled = bounds[:-1] < bounds[1:]
    sums[filled] = np.add.reduceat(flat, bounds[:-1][filled])
    return sums


def run_bounds(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def chunk_ranges(bounds: np.ndarray, size: int) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``size`` items each, or else a single row."""
    first = 0
    while first < len(bounds) - 1:
        last = max(
            first + 1, int(np.searchsorted(bounds, bounds[first] + size, "right")) - 1
        )
        yield first, last
        first = last


def hash_shingles(
    items: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every ``width`` consecutive items of each row, as a ragged list.

    A shorter row has one shingle of all its items, and an empty row has none.
    """
    sizes = np.diff(bounds)
    padding = np.where(sizes > 0, np.maximum(width - sizes, 0), 0)
    if padding.any():
        items = np.insert(items, np.repeat(bounds[1:], padding), 0)
        sizes = sizes + padding
    count = max(len(items) - width + 1, 0)
    items = items.astype(np.uint64, copy=False)
    rolled = np.zeros(count, np.uint64)
    for step in range(width):
        rolled *= GOLDEN_GAMMA
        rolled += items[step : step + count]
    counts = np.maximum(sizes - width + 1, 0)
    return mix64(
        rolled[concat_ranges(sizes_to_bounds(sizes)[:-1], counts)]
    ), sizes_to_bounds(counts)


def count_hashes_per_row(
    hashes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct hashes of each row, how often each occurs there, and their bounds."""
    hashes = hashes.copy()
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        hashes[start:end].sort()
    changes = np.ones(len(hashes) + 1, bool)
    changes[1:-1] = hashes[1:] != hashes[:-1]
    changes[bounds] = True
    runs = np.flatnonzero(changes)
    return hashes[runs[:-1]], np.diff(runs), np.searchsorted(runs, bounds)
