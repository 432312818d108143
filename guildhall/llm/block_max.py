"""Exact nearest-neighbour search over non-negative sparse vectors using a block-max inverted index.

Rows are split into blocks, and each term's posting list stores its maximum weight per block (Ding and Suel, "Faster
top-k document retrieval using block-max indexes", SIGIR 2011). These maxima bound the score of every row in a block.
A search scans blocks in descending order of upper bound and stops at the first that cannot improve the top-k result.
"""

from __future__ import annotations

import numpy as np

from guildhall.llm.arrays import (
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
)


class BlockMaxIndex:
    """Index over sparse vectors, where row `i` is the slice `offsets[i]:offsets[i + 1]` of `terms` and `weights`.

    Score upper bounds are tighter, and searches faster, when similar rows are adjacent.
    """

    def __init__(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        block_rows: int = 64,
    ):
        term_order = np.argsort(terms, kind="stable")
        self._block_rows = block_rows
        self._rows = offsets_to_parent_indices(offsets)[term_order]
        self._weights = weights[term_order]
        # A segment is the part of a term's posting list that falls within one block.
        self._starts = find_run_starts(terms[term_order], self._rows // block_rows)
        self._lengths = np.diff(self._starts, append=len(terms))
        self._terms = terms[term_order][self._starts]
        self._blocks = self._rows[self._starts] // block_rows
        self._maxima = np.maximum.reduceat(self._weights, self._starts)

    def search(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive dot product, and their scores. Ties go to the lower row index."""
        first_segments = np.searchsorted(self._terms, terms)
        counts = np.searchsorted(self._terms, terms, side="right") - first_segments
        segments = concat_ranges(first_segments, counts)
        query_weights = np.repeat(weights, counts)
        blocks = self._blocks[segments]
        upper_bounds = np.bincount(blocks, query_weights * self._maxima[segments])
        block_order = np.argsort(-upper_bounds, kind="stable")
        block_ranks = np.argsort(block_order)[blocks]

        rows, scores = np.empty(0, np.int64), np.empty(0)
        n_scanned = 0
        while (
            n_scanned < len(block_order)
            and upper_bounds[block := block_order[n_scanned]] > 0
        ):
            if len(rows) == k and (upper_bounds[block], -block * self._block_rows) < (
                scores[-1],
                -rows[-1],
            ):
                break
            # Scan blocks in batches of increasing size to keep the work vectorized in NumPy.
            in_batch = (block_ranks >= n_scanned) & (block_ranks < 4 * n_scanned + 4)
            n_scanned = 4 * n_scanned + 4
            batch_rows, batch_scores = self._score(
                segments[in_batch], query_weights[in_batch]
            )
            rows = np.concatenate([rows, batch_rows])
            scores = np.concatenate([scores, batch_scores])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
        return rows, scores

    def _score(
        self, segments: np.ndarray, query_weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = self._lengths[segments]
        postings = concat_ranges(self._starts[segments], lengths)
        rows, inverse_indices = np.unique(self._rows[postings], return_inverse=True)
        return rows, np.bincount(
            inverse_indices, np.repeat(query_weights, lengths) * self._weights[postings]
        )
