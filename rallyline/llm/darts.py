"""DartMinHash (Christiani, 2020): MinHash signatures of weighted sets.

Each element has a region with a height axis and a rank axis, in which hashing generates points
("darts") from a unit-rate Poisson process. Each dart is assigned to one signature coordinate and
hits a set if its height is below the element's weight in that set. The signature stores the
lowest-ranked hit per coordinate, so two signatures match at a coordinate with probability equal to
the sets' weighted Jaccard similarity. A set of n elements needs about n + k log k darts, compared
with n * k evaluations for k hash functions.
"""

from __future__ import annotations

import math

import numpy as np

from rallyline.llm import arrays

# Inverse Poisson CDF lookup table: maps 16 random bits to the dart count of a unit-area cell.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(1 << 16) + 0.5) / (1 << 16),
).astype(np.uint8)
_NO_HIT = np.iinfo(np.uint64).max


def compute_minhash_signatures(
    set_ids: np.ndarray,
    elements: np.ndarray,
    weights: np.ndarray,
    num_sets: int,
    num_hashes: int,
) -> np.ndarray:
    """Return 32 bits of the lowest-ranked hit for each set (row) and coordinate (column).

    Set ``set_ids[i]`` contains the 64-bit hash ``elements[i]`` with weight ``weights[i]``. Runtime
    grows with the weights, so scale them to about 1. All empty sets have the same signature.
    """
    # Split each region into rows of unit height, and each row into cells of unit rank.
    element_indices, levels = arrays.expand_runs(np.ceil(weights).astype(np.int64))
    rows = arrays.combine_hashes(elements[element_indices], levels)
    set_ids = set_ids[element_indices]
    heights = np.minimum(weights[element_indices] - levels, 1) * (1 << 16)
    min_ranks = np.full((num_sets, num_hashes), _NO_HIT, np.uint64)
    start_rank, end_rank = 0, 1
    while len(rows):
        width = end_rank - start_rank
        cells = arrays.combine_hashes(
            rows[:, None], np.arange(start_rank, end_rank)
        ).ravel()
        cell, dart_index = arrays.expand_runs(
            _POISSON_DART_COUNTS[cells.view(np.uint16)[::4]]
        )
        darts, (row, rank) = arrays.combine_hashes(cells[cell], dart_index), np.divmod(
            cell, width
        )
        # Dart bit layout, low to high: height (16), coordinate (16), rank within the cell (32).
        height = darts.view(np.uint16)[::4]
        coordinate = darts.view(np.uint16)[1::4]
        ranks = (rank + start_rank).view(np.uint64) << 32 | darts >> 32
        ranks[height >= heights[row]] = _NO_HIT
        slots = set_ids[row] * num_hashes + (
            coordinate.astype(np.int64) * num_hashes >> 16
        )
        np.minimum.at(min_ranks.reshape(-1), slots, ranks)
        # Higher ranks cannot replace an existing hit, so continue only with incomplete signatures.
        is_incomplete = (min_ranks.max(axis=1) == _NO_HIT)[set_ids]
        rows = rows[is_incomplete]
        set_ids = set_ids[is_incomplete]
        heights = heights[is_incomplete]
        start_rank = end_rank
        end_rank = end_rank + (end_rank + 1) // 2
    return min_ranks.astype(np.uint32)
