"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash", 2020).

Each element's hash seeds a unit-rate Poisson process of points ("darts") in the (weight, rank)
plane. A dart hits a set if it lies below the set's weight for that element. Every dart is assigned
to one signature coordinate, and the signature stores the minimum-rank hit per coordinate. The
probability that two sets agree in a coordinate equals their weighted Jaccard similarity. Only
low-rank darts are generated, so the cost is the set size plus about ``k log k``, rather than their
product.
"""

import math
from itertools import count

import numpy as np

from cardflow.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    row_indices,
    concat_ranges,
    row_sums,
)

# Inverse-CDF lookup table that maps a uniform 16-bit integer to a Poisson(1) sample.
_POISSON_CDF = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * (
    1 << 16
)
_POISSON_LOOKUP = np.searchsorted(_POISSON_CDF, np.arange(1 << 16) + 0.5).astype(
    np.uint8
)


def dart_signatures(
    elements: np.ndarray, weights: np.ndarray, bounds: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute a signature of length ``num_hashes`` per row of a ragged array of hashed elements.

    Weights must be positive. Each dart is identified by the bit pattern of its rank. All empty sets
    have the same signature.
    """
    total_weights = row_sums(weights.astype(np.float64), bounds)
    set_ids = row_indices(bounds)
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    target_hits = num_hashes * (math.log(num_hashes) + 3)
    while (
        incomplete_sets := np.isinf(min_ranks).any(axis=1) & (total_weights > 0)
    ).any():
        is_active = incomplete_sets[set_ids]
        elements = elements[is_active]
        weights = weights[is_active]
        set_ids = set_ids[is_active]
        _throw_darts(
            min_ranks, elements, weights, target_hits / total_weights[set_ids], set_ids
        )
        target_hits *= 2
    return min_ranks.view(np.uint64)


def _throw_darts(
    min_ranks: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    set_ids: np.ndarray,
) -> None:
    """Update ``min_ranks`` in place with all hits up to each element's rank limit.

    Regions double in size along both axes.
    """
    num_hashes = min_ranks.shape[1]
    candidates = np.arange(len(elements))
    for weight_level in count():
        active = candidates = candidates[weights[candidates] > 2**weight_level - 1]
        if not len(candidates):
            break
        for rank_level in count():
            active = active[rank_limits[active] > 2**rank_level - 1]
            if not len(active):
                break
            element_idx, ranks, darts = _region_hits(
                elements[active],
                weights[active],
                rank_limits[active],
                weight_level,
                rank_level,
            )
            coordinates = (darts & np.uint64(0xFFFF)).astype(
                np.int64
            ) * num_hashes >> 16
            np.minimum.at(
                min_ranks.ravel(),
                set_ids[active][element_idx] * num_hashes + coordinates,
                ranks,
            )


def _region_hits(
    elements: np.ndarray,
    weights: np.ndarray,
    rank_limits: np.ndarray,
    weight_level: int,
    rank_level: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the element index, rank and hash of each hit in one region of unit-area cells."""
    width = 2.0 ** (weight_level - rank_level)
    first_rank = 2**rank_level - 1
    x_limits = np.minimum((weights - (2**weight_level - 1)) / width, 2**rank_level)
    y_limits = np.minimum((rank_limits - first_rank) * width, 2**weight_level)
    num_columns = np.ceil(x_limits).astype(np.int64)
    num_rows = np.ceil(y_limits).astype(np.int64)

    element_idx = np.repeat(np.arange(len(elements)), num_rows)
    row = concat_ranges(0, num_rows)
    row_sizes = num_columns[element_idx]
    element_idx = np.repeat(element_idx, row_sizes)
    row = np.repeat(row, row_sizes)
    column = concat_ranges(0, row_sizes)
    region_hashes = mix64(elements + np.uint64(64 * weight_level + rank_level))
    cell_hashes = mix64(
        region_hashes[element_idx]
        + ((row << rank_level) + column).astype(np.uint64) * GOLDEN_GAMMA
    )

    dart_counts = _POISSON_LOOKUP[cell_hashes.astype(np.uint16)]
    cell_idx = np.repeat(np.arange(len(cell_hashes)), dart_counts)
    darts = mix64(
        cell_hashes[cell_idx] + concat_ranges(0, dart_counts).astype(np.uint64)
    )
    element_idx = element_idx[cell_idx]
    # Dart hash layout: y offset in the cell (30 bits), x offset (18), signature coordinate (16).
    y = row[cell_idx] + (darts >> np.uint64(34)).astype(np.int32) * 2.0**-30
    x = (
        column[cell_idx]
        + ((darts >> np.uint64(16)).astype(np.int32) & 0x3FFFF) * 2.0**-18
    )
    hits = np.flatnonzero((x < x_limits[element_idx]) & (y < y_limits[element_idx]))
    return element_idx[hits], first_rank + y[hits] / width, darts[hits]
