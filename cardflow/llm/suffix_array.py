"""Word-level suffix array for a single shard, with vectorized multi-pattern search."""

from collections.abc import Iterator

import numpy as np

from cardflow.llm.arrays import run_bounds


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be unique.

    Uses prefix doubling, re-sorting only the suffixes whose ranks are still tied.
    """
    n_symbols = len(symbols)
    suffixes = np.arange(n_symbols)
    ranks = symbols.astype(np.int64)
    base = max(n_symbols, int(symbols.max(initial=0)) + 1)
    tied, depth = np.arange(n_symbols), 1
    while len(tied):
        starts = suffixes[tied]
        keys = ranks[starts] * base + ranks[np.minimum(starts + depth, n_symbols - 1)]
        order = np.argsort(keys)
        runs = run_bounds(keys[order])
        sizes = np.diff(runs)
        suffixes[tied] = starts = starts[order]
        ranks[starts] = np.repeat(tied[runs[:-1]], sizes)
        tied = tied[np.repeat(sizes > 1, sizes)]
        depth = 2 * depth
    return suffixes


def search_suffixes(
    symbols: np.ndarray, suffixes: np.ndarray, patterns: np.ndarray, lengths: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Search for every suffix ``patterns[i:i + lengths[i]]``, matching one more symbol per step.

    Each step yields its depth, the indices of the pattern suffixes whose first ``depth`` symbols
    match, and their ``low:high`` ranges in the suffix array. Patterns must not contain the sentinel
    (the last element of ``symbols``).
    """
    active = np.arange(len(patterns))
    low = np.zeros_like(active)
    high = np.full_like(active, len(suffixes))
    depth = 0
    while len(active):
        targets = patterns[active + depth]
        low = _lower_bound(symbols[depth:], suffixes, targets, low, high)
        high = _lower_bound(symbols[depth:], suffixes, targets + 1, low, high)
        depth += 1
        found = low < high
        yield depth, active[found], low[found], high[found]
        can_extend = found & (lengths[active] > depth)
        active = active[can_extend]
        low = low[can_extend]
        high = high[can_extend]


def _lower_bound(
    symbols: np.ndarray,
    suffixes: np.ndarray,
    targets: np.ndarray,
    low: np.ndarray,
    high: np.ndarray,
) -> np.ndarray:
    low, high = low.copy(), high.copy()
    active = np.flatnonzero(low < high)
    while len(active):
        mid = (low[active] + high[active]) >> 1
        below = symbols[suffixes[mid]] < targets[active]
        low[active[below]] = mid[below] + 1
        high[active[~below]] = mid[~below]
        active = active[low[active] < high[active]]
    return low
