"""Word shingle sets and parity sketches for set similarity joins.

A sketch is an array of cells, and each shingle is XORed into the cell selected by its hash. Shingles shared by two
sets cancel out, so their sketches differ in at most as many cells as the sets differ in shingles: the Hamming
distance is a lower bound on the size of the symmetric difference. This holds for any cell width, and two are used:

- 64-bit cells are join keys. If similar sets differ in at most d shingles, then by the pigeonhole principle they
  match in at least one of any d + 1 cells. Since d grows with set size, each size band has its own number of cells.
- 1-bit cells form a bitmap that lets the join reject a candidate pair in a few machine instructions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from guildhall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_starts,
    segment_sums,
)
from guildhall.llm.words import hash_runs, hash_strings, split_words

BITMAP_WORDS = 16


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes. Set `i` is `hashes[bounds[i]:bounds[i + 1]]`, in ascending order."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of `width`-word shingles, lowercasing A-Z. A shorter non-blank text is one shingle."""
        words = split_words(pc.ascii_lower(texts))
        word_hashes = hash_strings(words.vocabulary)[words.codes]
        n_words = np.diff(words.bounds)
        padded = np.pad(word_hashes, (0, width))
        window_hashes = np.zeros(len(word_hashes), np.uint64)
        for shift in range(width):
            window_hashes = (
                window_hashes * GOLDEN_GAMMA
                + padded[shift : shift + len(window_hashes)]
            )
        short_rows = np.flatnonzero((n_words > 0) & (n_words < width))
        window_hashes[words.bounds[short_rows]], _ = hash_runs(
            word_hashes, words.bounds[short_rows], n_words[short_rows]
        )

        n_shingles = np.maximum(n_words - width + 1, n_words > 0)
        hashes = mix64(window_hashes[concat_ranges(words.bounds[:-1], n_shingles)])
        offsets = lengths_to_offsets(n_shingles)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        distinct_indices = find_run_starts(offsets_to_parent_indices(offsets), hashes)
        return cls(hashes[distinct_indices], np.searchsorted(distinct_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def smallest(self, counts: np.ndarray | int) -> ShingleSets:
        """Return each set truncated to its `counts` smallest hashes."""
        counts = np.minimum(counts, self.sizes)
        return ShingleSets(
            self.hashes[concat_ranges(self.bounds[:-1], counts)],
            lengths_to_offsets(counts),
        )

    def digests(self) -> np.ndarray:
        """Return a digest that identifies each set, as two 64-bit words."""
        return np.column_stack(
            [
                segment_sums(self.hashes, self.bounds),
                segment_sums(mix64(self.hashes), self.bounds),
            ]
        )

    def bitmaps(self) -> np.ndarray:
        """Return the sketches with 1-bit cells, as `BITMAP_WORDS` 64-bit words per set."""
        bitmaps = np.zeros(len(self.sizes) * BITMAP_WORDS, np.uint64)
        word_indices = offsets_to_parent_indices(
            self.bounds
        ) * BITMAP_WORDS + _hashes_to_cells(self.hashes, BITMAP_WORDS)
        starts = find_run_starts(word_indices)
        bitmaps[word_indices[starts]] = np.bitwise_xor.reduceat(
            np.uint64(1) << (self.hashes & 63), starts
        )
        return bitmaps.reshape(-1, BITMAP_WORDS)


@dataclass(frozen=True)
class Signatures:
    """Join keys, with one entry per occupied cell of a set's sketch in a given band.

    A set shares at least `needed` of these keys with any similar set in that band.
    """

    owner: np.ndarray
    band: np.ndarray
    needed: np.ndarray
    key: np.ndarray


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity join settings. Two texts match if the Jaccard index of their shingle sets is at least `threshold`.

    Band 0 covers sets of up to `first_band` shingles, and each subsequent band doubles that limit.
    `first_band` affects the cost of the join but never its result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    first_band: int = 1024

    def __post_init__(self) -> None:
        if not 0.01 <= self.threshold <= 1:
            raise ValueError("The threshold must lie between 0.01 and 1.")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator), so borderline pairs are compared in exact integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(10_000).as_integer_ratio()

    def signatures(self, sets: ShingleSets) -> Signatures:
        """Compute each set's join keys for every band it may match in. A pair is joined in its smaller set's band."""
        numerator, denominator = self.ratio
        band_limits = self.first_band << np.arange(32)
        min_band, max_band = np.searchsorted(
            band_limits, [-(-sets.sizes * numerator // denominator), sets.sizes]
        )
        n_bands = np.where(sets.sizes > 0, max_band - min_band + 1, 0)
        set_ids = offsets_to_parent_indices(lengths_to_offsets(n_bands))
        band = concat_ranges(min_band, n_bands)

        size = sets.sizes[set_ids]
        band_limit = band_limits[band]
        max_match_size = np.where(
            size > band_limit, band_limit, size * denominator // numerator
        )
        max_distance = (
            (size + max_match_size)
            * (denominator - numerator)
            // (denominator + numerator)
        )
        # Use 1.5x as many cells as may differ, so a set has enough occupied cells to drop its most frequent keys.
        n_cells = (
            max(
                1,
                math.ceil(
                    1.5 * self.first_band * (denominator - numerator) / numerator
                ),
            )
            << band
        )

        sketch_ids = offsets_to_parent_indices(lengths_to_offsets(size))
        hashes = sets.hashes[concat_ranges(sets.bounds[set_ids], size)]
        starts = find_run_starts(
            sketch_ids, _hashes_to_cells(hashes, n_cells.astype(np.uint64)[sketch_ids])
        )
        n_occupied = np.bincount(sketch_ids[starts], minlength=len(size))
        # Two sketches this sparse may match only in empty cells, so add one sentinel key to represent those cells.
        sparse_ids = np.flatnonzero(n_occupied <= max_distance)
        sketch_ids = np.concatenate([sketch_ids[starts], sparse_ids])
        values = np.pad(np.bitwise_xor.reduceat(hashes, starts), (0, len(sparse_ids)))
        keys = mix64(values + (band[sketch_ids] + 1).view(np.uint64) * GOLDEN_GAMMA)
        return Signatures(
            set_ids[sketch_ids],
            band[sketch_ids],
            np.maximum(n_occupied - max_distance, 1)[sketch_ids],
            keys,
        )


def _hashes_to_cells(hashes: np.ndarray, n_cells: np.ndarray | int) -> np.ndarray:
    """Map each hash to a cell index using its high bits, so sorted hashes stay grouped by cell."""
    return ((hashes >> 32) * n_cells >> 32).view(np.int64)
