"""DartMinHash signatures of weighted sets (Christiani, "DartMinHash: Fast Sketching for Weighted Sets", 2020).

Each element seeds pseudorandom points ("darts" in the paper) in a weight-rank plane, shared by all sets. A dart hits a
set if its weight is below the set's weight for that element. Darts are hashed to signature coordinates, and each
coordinate keeps its minimum-rank hit. The probability that two sets agree on a coordinate is exactly their weighted
Jaccard similarity. Only low-rank darts are generated, so ``k`` coordinates cost ``k log k`` darts plus one pass over
the elements, whereas classic MinHash needs ``k`` hashes per element.

The plane is divided into weight regions of doubling width, and each region by rank into areas averaging one dart each.
"""

from __future__ import annotations

import math

import numpy as np

from tierworks.llm.words import GOLDEN_RATIO_64, mix64, expand_run_lengths

# Inverse CDF lookup table for Poisson(1), mapping 16 random bits to a dart count.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([1 / math.e / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)


def dart_signatures(
    set_ids: np.ndarray, elements: np.ndarray, weights: np.ndarray, num_hashes: int
) -> np.ndarray:
    """Compute one signature of ``num_hashes`` 64-bit values per set.

    The inputs are parallel arrays with one entry per set member: the set ID, the element's 64-bit hash and its positive
    weight. Set IDs start at 0 and no set may be empty. Weights of about 1 or more, such as counts, are fastest.
    """
    total_weights = np.bincount(set_ids, weights)
    min_ranks = np.full((len(total_weights), num_hashes), np.inf)
    # The initial rank limit fills every coordinate for 7 in 8 sets. The rest are retried, doubling the limit each time.
    rank_limits = num_hashes * (math.log(num_hashes) + 2) / total_weights
    while len(set_ids):
        member_idx, darts, ranks = _find_dart_hits(
            elements, weights, rank_limits[set_ids]
        )
        coordinates = (
            (darts & np.uint64(2**32 - 1)) * np.uint64(num_hashes) >> np.uint64(32)
        ).view(np.int64)
        np.minimum.at(
            min_ranks.reshape(-1), set_ids[member_idx] * num_hashes + coordinates, ranks
        )
        incomplete = np.isinf(min_ranks).any(axis=1)[set_ids]
        set_ids = set_ids[incomplete]
        elements = elements[incomplete]
        weights = weights[incomplete]
        rank_limits = 2 * rank_limits
    return min_ranks.view(np.uint64)


def band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Compute one 64-bit LSH key per set and band, salted by position to avoid collisions across bands."""
    salted = mix64(
        signatures + np.arange(signatures.shape[1], dtype=np.uint64) * GOLDEN_RATIO_64
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def _find_dart_hits(
    elements: np.ndarray, weights: np.ndarray, rank_limits: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the member index, hash and rank of each dart that hits a member below its rank limit."""
    member_idx, regions = expand_run_lengths(
        np.ceil(np.log2(weights + 1.0)).astype(np.int64)
    )
    widths = np.ldexp(1.0, regions)
    region_seeds = mix64(
        elements[member_idx] + regions.view(np.uint64) * GOLDEN_RATIO_64
    )
    coverage = (weights[member_idx] + 1 - widths) / widths
    scaled_limits = rank_limits[member_idx] * widths

    area_to_region, rank_offsets = expand_run_lengths(
        np.ceil(scaled_limits).astype(np.int64)
    )
    area_seeds = mix64(
        region_seeds[area_to_region] + rank_offsets.view(np.uint64) * GOLDEN_RATIO_64
    )
    area_idx, dart_idx = expand_run_lengths(
        _POISSON_DART_COUNTS[(area_seeds >> np.uint64(48)).view(np.int64)]
    )

    region_idx = area_to_region[area_idx]
    darts = mix64(
        area_seeds[area_idx] + (dart_idx + 1).view(np.uint64) * GOLDEN_RATIO_64
    )
    scaled_ranks = rank_offsets[area_idx] + _to_unit_interval(darts)
    darts = mix64(darts)
    hit_idx = np.flatnonzero(
        (scaled_ranks < scaled_limits[region_idx])
        & (_to_unit_interval(darts) < coverage[region_idx])
    )
    region_idx = region_idx[hit_idx]
    return (
        member_idx[region_idx],
        darts[hit_idx],
        scaled_ranks[hit_idx] / widths[region_idx],
    )


def _to_unit_interval(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(11)).view(np.int64) * 2.0**-53
