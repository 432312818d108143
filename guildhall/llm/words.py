"""Vectorized word processing for batches of texts, so that Python code only handles distinct words."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from guildhall.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class WordBatch:
    """Dictionary-encoded words. The words of text `i` are `vocabulary[codes[bounds[i]:bounds[i + 1]]]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Replace each word with its vocabulary entry's list. Return the flattened values and per-text offsets."""
        lengths = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], lengths)],
            lengths_to_offsets(lengths)[self.bounds],
        )

    def count_terms(
        self, term_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Given a term id per vocabulary entry, return each text's terms, their counts and the per-text offsets."""
        pairs, counts = np.unique(
            offsets_to_parent_indices(self.bounds) << 32 | term_ids[self.codes],
            return_counts=True,
        )
        return (
            pairs & 0xFFFFFFFF,
            counts,
            np.searchsorted(pairs >> 32, np.arange(len(self.bounds))),
        )


class Utf8Buffer:
    """The concatenated UTF-8 bytes of a batch of texts. Nulls are treated as empty strings."""

    def __init__(self, texts: pa.Array):
        texts = texts.fill_null("").cast(pa.large_string())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.bounds = offsets - offsets[0]

    def word_spans(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and end byte offsets of each word, splitting on ASCII whitespace."""
        is_word_byte = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[self.bounds] = False
        return (
            np.flatnonzero(is_word_byte & ~continues_word[:-1]),
            np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1,
        )

    def words_at(self, starts: np.ndarray, ends: np.ndarray) -> WordBatch:
        offsets = np.append(np.column_stack([starts, ends]), len(self.data))
        words_and_gaps = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(self.data)
        )
        encoded = words_and_gaps.take(
            np.arange(0, len(words_and_gaps), 2)
        ).dictionary_encode()
        return WordBatch(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.searchsorted(starts, self.bounds),
        )

    def is_lower_case(self, offsets: np.ndarray) -> np.ndarray:
        """Return whether the byte at each offset is in a-z. Out-of-range offsets are clipped to the buffer."""
        return self.data.take(offsets, mode="clip") - ord("a") < 26

    def final_marks(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the offsets of word-final punctuation marks that directly follow a letter in a-z."""
        last_offsets = ends[ends - starts > 1] - 1
        return last_offsets[
            np.isin(self.data[last_offsets], list(b".,;:!?"))
            & self.is_lower_case(last_offsets - 1)
        ]

    def code_points_before(self, offsets: np.ndarray) -> np.ndarray:
        continuation_bytes = np.flatnonzero(self.data & 0xC0 == 0x80)
        return offsets - np.searchsorted(continuation_bytes, offsets)


def split_words(texts: pa.Array) -> WordBatch:
    buffer = Utf8Buffer(texts)
    return buffer.words_at(*buffer.word_spans())


def to_strings(texts: pa.Array) -> list:
    """Convert to a Python list. Equivalent to `to_pylist()`, but several times faster."""
    return texts.to_numpy(zero_copy_only=False).tolist()


def hash_strings(texts: pa.Array) -> np.ndarray:
    encoded = to_strings(texts.cast(pa.large_binary()))
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(texts))


def hash_runs(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute two order-sensitive 64-bit hashes for each run of word hashes."""
    positions = concat_ranges(0, lengths)
    positional_hashes = mix64(
        hashes[positions + np.repeat(starts, lengths)]
        + positions.view(np.uint64) * GOLDEN_GAMMA
    )
    offsets = lengths_to_offsets(lengths)
    return segment_sums(positional_hashes, offsets), segment_sums(
        mix64(positional_hashes), offsets
    )


class TokenCache:
    """Caches each word's token ids in flat arrays to avoid re-encoding repeated words.

    When the cache exceeds `size` bytes, it evicts the most recently added half of its words, as those are rarer.
    """

    def __init__(self, size: int = 40 << 20):
        self._size = size
        self._words = pa.array([], pa.large_string())
        self._ids = np.empty(0, np.int32)
        self._bounds = np.zeros(1, np.int64)

    def ids_of(
        self, words: WordBatch, encode: Callable[[list[str]], Iterable[bytes]]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all token ids and per-text offsets. `encode` returns each uncached word's ids as packed int32."""
        if self._words.nbytes + self._ids.nbytes + self._bounds.nbytes > self._size:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[: self._bounds[half]]
            self._bounds = self._bounds[: half + 1]

        codes = pc.index_in(self._words, words.vocabulary)
        cache_indices = np.full(len(words.vocabulary), -1)
        cache_indices[codes.drop_null()] = np.flatnonzero(codes.is_valid())
        new_words = words.vocabulary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        encoded = list(encode(to_strings(new_words)))
        lengths = (
            np.fromiter(map(len, encoded), np.int64, len(new_words))
            // self._ids.itemsize
        )
        self._words = pa.concat_arrays([self._words, new_words])
        self._bounds = np.append(self._bounds, len(self._ids) + np.cumsum(lengths))
        self._ids = np.append(self._ids, np.frombuffer(b"".join(encoded), np.int32))
        return WordBatch(self._words, cache_indices[words.codes], words.bounds).expand(
            self._ids, self._bounds
        )
