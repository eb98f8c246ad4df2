"""Block-max WAND (Ding and Suel, SIGIR 2011) with a fixed threshold, vectorized over queries."""

from collections.abc import Iterator

import numpy as np
import pandas as pd

from chainsift.llm.kernels.arrays import lengths_to_offsets, ragged_indices


class InvertedIndex:
    """An index from each term to a posting list of items and impacts, sorted by item id.

    Item ids start at 0, and impacts are integers so that sums are exact. Each posting list ends in
    a sentinel greater than every item id, and is split into blocks that store their maximum impact.
    """

    def __init__(
        self,
        terms: np.ndarray,
        items: np.ndarray,
        impacts: np.ndarray,
        block_size: int = 32,
    ):
        term_ids, unique_terms = pd.factorize(terms)
        self._terms = pd.Index(unique_terms)
        self._end = int(items.max(initial=-1)) + 1
        self._stride = self._end + 1
        sentinel_keys = np.arange(len(unique_terms)) * self._stride + self._end
        keys = np.concatenate([term_ids * self._stride + items, sentinel_keys])
        order = np.argsort(keys)
        self._keys = keys[order]
        self._term, self._item = np.divmod(self._keys, self._stride)
        self._impact = np.concatenate([impacts, np.zeros_like(sentinel_keys)])[order]

        lengths = np.bincount(self._term)
        self._first = lengths_to_offsets(lengths)[:-1]
        self._term_max = np.maximum.reduceat(self._impact, self._first)
        is_block_start = ragged_indices(lengths)[1] % block_size == 0
        self._block = np.cumsum(is_block_start) - 1
        self._block_max = np.maximum.reduceat(
            self._impact, np.flatnonzero(is_block_start)
        )
        self._block_last = np.maximum.reduceat(
            self._item, np.flatnonzero(is_block_start)
        )

    def term_numbers(self, terms: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 if it is not in the index."""
        return self._terms.get_indexer(terms)

    def _seek(self, cursors: np.ndarray, items: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._keys, self._term[cursors] * self._stride + items)

    def search(
        self, queries: np.ndarray, term_ids: np.ndarray, threshold: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (query, item, score) for every match that scores at least ``threshold``.

        A score sums the impacts of the query's distinct terms. ``threshold`` must be positive.
        """
        query_stride = len(self._keys) + 1
        pairs = pd.unique(queries * query_stride + self._first[term_ids])
        queries, cursors = np.divmod(pairs, query_stride)
        while len(cursors):
            order = np.argsort(queries * self._stride + self._item[cursors])
            queries, cursors = queries[order], cursors[order]
            items = self._item[cursors]
            upper_bounds = self._term_max[self._term[cursors]]
            is_query_start = np.diff(queries, prepend=-1) > 0
            starts = np.flatnonzero(is_query_start)
            query_idx = np.cumsum(is_query_start) - 1

            # The pivot is the first item at which the cumulative upper bound reaches the threshold.
            bound_sums = lengths_to_offsets(upper_bounds)
            meets_threshold = (
                bound_sums[1:] - bound_sums[starts][query_idx] >= threshold
            )
            pivots = np.minimum.reduceat(
                np.where(meets_threshold, items, self._end), starts
            )
            pending = np.flatnonzero(
                (items <= pivots[query_idx]) & (pivots < self._end)[query_idx]
            )
            pivot_idx = query_idx[pending]
            postings = self._seek(cursors[pending], pivots[pivot_idx])
            blocks = self._block[postings]

            # Score the pivot only if its block-max upper bound also reaches the threshold.
            is_candidate = (
                np.bincount(pivot_idx, self._block_max[blocks], len(starts))
                >= threshold
            )
            at_pivot = is_candidate[pivot_idx] & (
                self._item[postings] == pivots[pivot_idx]
            )
            scores = np.bincount(
                pivot_idx[at_pivot], self._impact[postings[at_pivot]], len(starts)
            )
            is_hit = scores >= threshold
            yield from zip(
                queries[starts[is_hit]], pivots[is_hit], scores[is_hit].astype(np.int64)
            )

            # Otherwise skip ahead: nothing can match before the next block or the next list's item.
            items[pending] = self._block_last[blocks] + 1
            targets = np.where(
                is_candidate, pivots + 1, np.minimum.reduceat(items, starts)
            )
            cursors[pending] = self._seek(
                postings, np.minimum(targets, self._end)[pivot_idx]
            )
            is_active = (pivots < self._end)[query_idx] & (
                self._item[cursors] < self._end
            )
            queries = queries[is_active]
            cursors = cursors[is_active]
