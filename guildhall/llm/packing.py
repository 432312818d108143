"""Pack tokenized documents into training sequences using best-fit decreasing bin packing.

Only documents longer than a sequence are split, following Ding et al., "Fewer truncations improve language
modeling" (ICML 2024). Pieces are placed longest first, each into the open sequence with the least remaining capacity
that fits it. A segment tree over remaining capacities finds that sequence in time logarithmic in the sequence length.

The pipeline has three steps: `tokenize_and_split`, `pack_pieces` and `assemble_sequences`.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from guildhall.llm.arrays import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    to_binary_array,
)
from guildhall.llm.steps import StepMaterializer, batch_to_columns, slice_batches
from guildhall.llm.words import TokenCache, Utf8Buffer, WordBatch, to_strings
from guildhall.tasks import Batches, Columns, map_batches

SEQUENCE_LENGTH = 4096
WORDS_PER_CALL = 256
# Pieces with the same key are salted to avoid skew if they would exceed this fraction of a shard.
MIN_BIN_SHARE = 0.05
PLAIN_WORD_PATTERN = re.compile("[a-z]+")


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, eos_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each row of `docs`, append `eos_id`, and split the ids into pieces of `capacity` plus a remainder.

    Returns `doc_id`, the zero-based `piece` index, the piece's `start` in its document, its `length`, and its `ids` as
    little-endian 32-bit integers. Null or empty text yields one piece containing only `eos_id`. Every row is a
    document, even if its id is null or duplicated. `tokenizer_path` is loaded on the driver and broadcast.
    """
    # Python workers reuse a broadcast across tasks, which also preserves the tokenizer's word cache.
    tokenizer = docs.sparkSession.sparkContext.broadcast(BatchTokenizer(tokenizer_path))

    def split_documents(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = tokenizer.value.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            n_pieces = -(-doc_lengths // capacity)
            row_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
            piece_indices = concat_ranges(0, n_pieces)
            lengths = np.minimum(
                doc_lengths[row_indices] - piece_indices * capacity, capacity
            )
            yield {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices,
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": to_binary_array(
                    np.insert(ids, offsets[1:], eos_id).astype("<u4"),
                    lengths_to_offsets(lengths),
                ),
            }

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return map_batches(
        texts,
        split_documents,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_LENGTH, shard_pieces: int = 25_000
) -> DataFrame:
    """Assign each piece a `sequence_id` and an `offset` within that sequence. Sequences have no gaps.

    Only `doc_id`, `piece` and `length` are read. Other columns pass through, except that existing `sequence_id` and
    `offset` columns are replaced. A length outside 1 to `capacity` raises an error.

    Pieces are hash-partitioned into shards of about `shard_pieces` rows, which are packed in parallel. Each shard has
    the corpus's length distribution, so sharding costs about one partially filled sequence per shard. Ties in length
    are broken by id. The result is independent of input partitioning unless many pieces match on all three columns:
    such skewed keys are salted by input position to spread them across shards.
    """
    materializer = StepMaterializer(pieces.sparkSession)
    shard_keys = {
        "sequence_id": F.xxhash64("doc_id", "piece", "length"),
        "offset": F.monotonically_increasing_id(),
    }
    pieces = materializer.keep(pieces.drop(*shard_keys).withColumns(shard_keys))
    n_shards = max(1, -(-pieces.count() // shard_pieces))
    key_counts = pieces.groupBy(F.col("sequence_id").alias("lot")).count()
    skewed_keys = materializer.keep(
        key_counts.filter(F.col("count") > MIN_BIN_SHARE * shard_pieces)
    )
    is_skewed = pieces["sequence_id"] == skewed_keys["lot"]
    sorted_pieces = (
        pieces.join(skewed_keys, is_skewed, "left_anti")
        .union(
            pieces.join(skewed_keys, is_skewed, "left_semi").withColumn(
                "sequence_id", F.xxhash64("offset")
            )
        )
        .withColumn("sequence_id", F.pmod("sequence_id", F.lit(n_shards)))
        .repartitionById(n_shards, F.col("sequence_id").cast("int"))
        .sortWithinPartitions("sequence_id", F.desc("length"), "doc_id", "piece")
    )
    return map_batches(
        sorted_pieces, partial(_pack_shards, capacity, n_shards), sorted_pieces.schema
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per `sequence_id` with its `length` and `ids`, plus `doc_ids` and `offsets` for attention masks."""
    pieces = F.col("pieces")
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                pieces.ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            pieces.doc_id.alias("doc_ids"),
            pieces.offset.alias("offsets"),
        )
    )


class OpenBins:
    """Open bins in a segment tree indexed by remaining capacity. Node `i` counts the bins under `2i` and `2i + 1`."""

    def __init__(self, capacity: int):
        self._capacity = capacity
        self._leaves = 1 << capacity.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(capacity)]
        self.opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin, opening one if needed. Return the bin id and the offset within it."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece of {length} tokens does not fit a sequence of {self._capacity}."
            )
        remaining = self._least_room(length)
        if remaining:
            bin_id = self._with_room[remaining].pop()
            self._count(remaining, -1)
        else:
            bin_id, remaining = self.opened, self._capacity
            self.opened += 1
        if remaining > length:
            self._with_room[remaining - length].append(bin_id)
            self._count(remaining - length, +1)
        return bin_id, self._capacity - remaining

    def _least_room(self, length: int) -> int | None:
        tree, node = self._tree, self._leaves + length
        while not tree[node]:
            while node & 1:
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self._leaves:
            node = 2 * node if tree[2 * node] else 2 * node + 1
        return node - self._leaves

    def _count(self, remaining: int, delta: int) -> None:
        node = self._leaves + remaining
        while node:
            self._tree[node] += delta
            node >>= 1


def _pack_shards(capacity: int, n_shards: int, batches: Batches) -> Iterator[Columns]:
    """Pack sorted shards in one pass. The input `sequence_id` is the shard number, also the shard's first sequence id."""
    current_shard = bins = None
    for batch in batches:
        sequence_ids, offsets = [], []
        for shard, length in zip(
            batch["sequence_id"].to_pylist(), batch["length"].fill_null(0).to_pylist()
        ):
            if shard != current_shard:
                current_shard, bins = shard, OpenBins(capacity)
            bin_id, offset = bins.place(length)
            sequence_ids.append(shard + bin_id * n_shards)
            offsets.append(offset)
        yield batch_to_columns(batch) | {"sequence_id": sequence_ids, "offset": offsets}


class BatchTokenizer:
    """Wrapper around a `tokenizers.Tokenizer` that encodes whole batches without adding special tokens.

    Results are cached per word if the tokenizer ignores case and whitespace and encodes punctuation separately.
    """

    def __init__(self, tokenizer_path: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe = " It's New  York,\n\n(12\t34) .\v.\fa. b; c: d! e?\r\n" + " ".join(
            added_tokens
        )
        per_word_ids, _ = TokenCache().ids_of(
            _pretokenize(pa.array([probe])), self._encode_words
        )
        self._memo = TokenCache() if per_word_ids.tolist() == self._ids(probe) else None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._memo:
            return self._memo.ids_of(_pretokenize(texts), self._encode_words)
        ids = [np.array(self._ids(text or ""), np.int32) for text in to_strings(texts)]
        return np.concatenate(ids), lengths_to_offsets(
            [len(text_ids) for text_ids in ids]
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encode_words(self, words: list[str]) -> Iterator[bytes]:
        """Encode each word. Plain a-z words skip normalization and pre-tokenization, which dominate encoding time."""
        tokenize = self._tokenizer.model.tokenize
        plain_matches = list(map(PLAIN_WORD_PATTERN.fullmatch, words))
        fallback_ids = self._encode_in_full(
            [word for word, is_plain in zip(words, plain_matches) if not is_plain]
        )
        for word, is_plain in zip(words, plain_matches):
            yield (
                array("i", [token.id for token in tokenize(word)]).tobytes()
                if is_plain
                else next(fallback_ids)
            )

    def _encode_in_full(self, words: list[str]) -> Iterator[bytes]:
        for chunk_start in range(0, len(words), WORDS_PER_CALL):
            chunk = words[chunk_start : chunk_start + WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, np.int32).tobytes()
            byte_offsets = 4 * np.searchsorted(
                encoding.word_ids, np.arange(len(chunk) + 1)
            )
            yield from [
                ids[start:end] for start, end in pairwise(byte_offsets.tolist())
            ]


def _pretokenize(texts: pa.Array) -> WordBatch:
    """Split texts into words, normalizing "Word," to "word" and ",". This reduces distinct words by a third."""
    buffer = Utf8Buffer(texts)
    starts, ends = buffer.word_spans()
    capital_positions = starts[
        (buffer.data[starts] - ord("A") < 26) & buffer.is_lower_case(starts + 1)
    ]
    buffer.data = buffer.data.copy()
    buffer.data[capital_positions] += ord("a") - ord("A")
    punct_positions = buffer.final_marks(starts, ends)
    return buffer.words_at(
        *(
            np.sort(np.append(offsets, punct_positions), kind="stable")
            for offsets in (starts, ends)
        )
    )
