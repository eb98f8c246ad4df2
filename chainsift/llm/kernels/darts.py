"""Weighted sets with exact Jaccard similarity and DartMinHash signatures (Christiani, 2020)."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from chainsift.llm.kernels.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    lengths_to_offsets,
    ragged_indices,
)


def _hash_to_uniform(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Map the top ``bits`` bits of each hash to a uniform value in (0, 1)."""
    return ((hashes >> (64 - bits)).view(np.int64) + 0.5) / 2.0**bits


class WeightedSets(NamedTuple):
    """Non-empty sets of hashed ``elements`` with positive ``weights``, sorted by set (``owner``)."""

    elements: np.ndarray
    weights: np.ndarray
    owner: np.ndarray

    @classmethod
    def counting(cls, elements: np.ndarray, set_ids: np.ndarray) -> "WeightedSets":
        """Build sets in which each element is weighted by its occurrence count in that set."""
        codes, unique_indices = distinct(
            elements + set_ids.view(np.uint64) * GOLDEN_RATIO_64
        )
        return cls(
            elements[unique_indices], np.bincount(codes), set_ids[unique_indices]
        )

    def signatures(self, size: int, seed: int) -> np.ndarray:
        """Return one signature per set. Coordinates collide with probability equal to similarity.

        Each element's weight axis is split into dyadic regions: [0, 1), [1, 2), [2, 4) and so on.
        Darts arrive in a region as a Poisson process with rate equal to its height; their times,
        heights and coordinates depend only on the region's hash. A dart hits a set if it falls
        below the element's weight, and each coordinate stores its earliest hit time. A region is
        pruned once it cannot improve any coordinate, so the number of darts per set is on the order
        of its element count plus ``size log size``.
        """
        element, level = ragged_indices(
            1 + np.ceil(np.log2(np.maximum(self.weights, 1))).astype(np.int64)
        )
        lower_bounds = (1 << level) >> 1
        heights = np.maximum(lower_bounds, 1)
        coverage = (self.weights[element] - lower_bounds) / heights
        regions = mix64(
            self.elements[element]
            + (level + 64 * seed).view(np.uint64) * GOLDEN_RATIO_64
        )
        set_ids = self.owner[element]
        last_times = np.zeros(len(element))

        min_times = np.full((self.owner[-1] + 1, size), np.inf)
        num_darts = 0
        while len(regions):
            batch = np.arange(
                num_darts, num_darts + 1 + num_darts // 2, dtype=np.uint64
            )
            darts = mix64(regions + (batch[:, None] + 1) * GOLDEN_RATIO_64)
            times = (
                last_times
                - np.cumsum(np.log(_hash_to_uniform(darts, 52)), axis=0) / heights
            )
            position_hashes = mix64(darts)
            slots = set_ids * size + (
                ((position_hashes & 0xFFFFFFFF).view(np.int64) * size) >> 32
            )
            hit_times = np.where(
                _hash_to_uniform(position_hashes, 32) < coverage, times, np.inf
            )
            np.minimum.at(min_times.ravel(), slots.ravel(), hit_times.ravel())

            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[set_ids])
            regions = regions[active]
            set_ids = set_ids[active]
            last_times = times[-1][active]
            heights = heights[active]
            coverage = coverage[active]
            num_darts = num_darts + len(batch)
        return min_times

    def comparer(self) -> Callable[[int], np.ndarray]:
        """Return a function computing one set's exact weighted Jaccard similarity to every set."""
        codes, unique_indices = distinct(self.elements)
        offsets = lengths_to_offsets(np.bincount(self.owner))
        totals = np.add.reduceat(self.weights, offsets[:-1])

        def compute_similarities(set_id: int) -> np.ndarray:
            query_slice = slice(offsets[set_id], offsets[set_id + 1])
            query_weights = np.zeros(len(unique_indices), self.weights.dtype)
            query_weights[codes[query_slice]] = self.weights[query_slice]
            intersection = np.add.reduceat(
                np.minimum(query_weights[codes], self.weights), offsets[:-1]
            )
            return intersection / (totals[set_id] + totals - intersection)

        return compute_similarities
