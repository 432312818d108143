"""Linear-time byte-level BPE that produces the same token ids as the `tokenizers` library.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible, meaning that the
pair's text alone encodes to the same two tokens. The encoder therefore never applies merges. It takes the longest
token matched by an Aho-Corasick automaton, tries shorter ones until one is compatible with the previous token, and
backtracks at dead ends. No position is tried twice, so the runtime stays linear even for a million-character word.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache, partial
from itertools import pairwise
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

from guildhall.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    to_list_array,
)
from guildhall.llm.steps import slice_batches
from guildhall.llm.words import TokenCache, Utf8Buffer, WordBatch
from guildhall.tasks import Batches, Columns, map_batches

# Byte-level pre-tokenization pattern: splits text into words that are encoded independently.
PRETOKENIZE_PATTERN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes that map to themselves in a vocabulary file. The rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Possible first bytes of a UTF-8 whitespace character.
WHITESPACE_LEAD_BYTES = (*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3)
SPECIAL_TOKEN_PATTERN = regex.compile(r"[<\[]\S*[>\]]")
N_BYTES = 256
NO_TOKEN = -1


def encode_texts(
    docs: DataFrame, tokenizer_path: str, decode_again: bool = False
) -> DataFrame:
    """Return `doc_id` and the token `ids` for each row of `docs`, without truncation, padding or added tokens.

    Special tokens in the text map to their ids. Null or empty text yields no ids. Null document ids and duplicate rows
    are preserved. `decode_again` adds a `decoded` column for a round-trip check of the tokenizer in the same pass.
    The vocabulary is read from `tokenizer_path` on the driver and broadcast to the executors.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))

    def encode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            ids, offsets = vocabulary.value.encoder.encode(batch["text"])
            decoded = vocabulary.value.decode(ids, offsets) if decode_again else None
            yield {
                "doc_id": batch["doc_id"],
                "ids": to_list_array(ids, offsets),
                "decoded": decoded,
            }

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return map_batches(
        docs.select(F.col("doc_id").cast("long"), "text"), encode_batches, schema
    )


def decode_ids(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each (`doc_id`, `ids`) row of `encoded_df` to `doc_id` and `text`, including special tokens.

    Null and unknown token ids are skipped, and null lists count as empty. Invalid UTF-8 becomes replacement characters.
    """
    vocabulary = encoded_df.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_path)
    )

    def decode_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "ids"):
            yield {
                "doc_id": batch["doc_id"],
                "text": vocabulary.value.decode(*from_list_array(batch["ids"])),
            }

    ids_df = encoded_df.select(
        F.col("doc_id").cast("long"), F.array_compact("ids").alias("ids")
    )
    return map_batches(ids_df, decode_batches, "doc_id long, text string")


class Vocabulary:
    """Lookup tables for a byte-level BPE model, loaded from a `tokenizers` JSON file.

    Tokens are indexed by rank: single bytes first, then merged tokens in merge order. Token bytes are stored as
    Latin-1 strings because the automaton requires strings.
    """

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_tokenizer_config(config)
        nonprintable_bytes = (
            byte for byte in range(N_BYTES) if byte not in PRINTABLE_BYTES
        )
        byte_decoder = dict(enumerate(nonprintable_bytes, N_BYTES))
        ids = {
            token.translate(byte_decoder): token_id
            for token, token_id in config["model"]["vocab"].items()
        }
        merges = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        merges = [
            (left.translate(byte_decoder), right.translate(byte_decoder))
            for left, right in merges
        ]

        tokens = [*map(chr, range(N_BYTES)), *(left + right for left, right in merges)]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        self.ids = [ids[token] for token in tokens]
        self.lengths = [len(token) for token in tokens]
        self._halves = [None] * N_BYTES + [
            (ranks[left], ranks[right]) for left, right in merges
        ]
        self._merged = {pair: rank for rank, pair in enumerate(self._halves) if pair}
        if len(ranks) < len(tokens) or not all(
            self.compatible(*pair, rank) for pair, rank in self._merged.items()
        ):
            raise ValueError(
                "Each token of the vocabulary must be the encoding of its own text, by one merge."
            )

        # Map each token prefix to the longest token it starts with, so that every traversal ends on a match.
        longest_match = {}
        for prefix in sorted(
            {token[:end] for token in tokens for end in range(1, len(token) + 1)}
        ):
            longest_match[prefix] = (
                ranks[prefix] if prefix in ranks else longest_match[prefix[:-1]]
            )
        self.shorter = [longest_match.get(token[:-1], NO_TOKEN) for token in tokens]
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for prefix, rank in longest_match.items():
            self.automaton.add_word(prefix, rank)
        self.automaton.make_automaton()

        self.special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        bytes_by_id = {ids[token]: token.encode("latin-1") for token in tokens}
        bytes_by_id |= {
            token_id: token.encode() for token, token_id in self.special.items()
        }
        decode_table = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._bytes = np.frombuffer(b"".join(decode_table), np.uint8)
        self._offsets = lengths_to_offsets(
            [len(token_bytes) for token_bytes in decode_table]
        )

    @cached_property
    def encoder(self) -> Encoder:
        """Return the cached encoder. Python workers reuse a broadcast vocabulary, so its caches persist across tasks."""
        return Encoder(self)

    def compatible(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Check that no merge ranked below `rank_limit` crosses the boundary between the two tokens.

        Merges are undone in reverse order. At each step, the two subtokens at the boundary must not have a merge
        that would precede the one just undone. Merges of equal rank apply from left to right.
        """
        while self._merged.get((left, right), rank_limit) >= rank_limit:
            if left < N_BYTES and right < N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self._halves[left][1]
            else:
                rank_limit = right + 1
                right = self._halves[right][0]
        return False

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> list[str]:
        """Decode token ids to text using the byte offset table. Unknown ids map to its empty last entry."""
        unknown_id = len(self._offsets) - 2
        ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
        lengths = np.diff(self._offsets)[ids]
        content = self._bytes[concat_ranges(self._offsets[ids], lengths)].tobytes()
        return [
            content[start:end].decode(errors="replace")
            for start, end in pairwise(lengths_to_offsets(lengths)[offsets])
        ]


class Encoder:
    """Batch text encoder that caches encoded words and token pair compatibility checks."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._reach = max(vocabulary.lengths)
        self._compatible = lru_cache(maxsize=1 << 18)(vocabulary.compatible)
        special_tokens = sorted(vocabulary.special, key=len, reverse=True)
        self._special = regex.compile(
            f"({'|'.join(map(regex.escape, special_tokens)) or '(?!)'})"
        )
        self._no_cut_before = [
            *WHITESPACE_LEAD_BYTES,
            *(token.encode()[0] for token in special_tokens),
        ]
        self._splitter = pre_tokenizers.ByteLevel(add_prefix_space=False)
        self._memo = TokenCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts, and the offsets of each text."""
        return self._memo.ids_of(
            _split_phrases(texts, self._no_cut_before),
            partial(map, self._encode_phrase),
        )

    def _encode_phrase(self, phrase: str) -> bytes:
        if phrase.removeprefix(" ").isalpha():
            return array("i", self._encode_word(phrase)).tobytes()
        ids = array("i")
        for index, part in enumerate(self._special.split(phrase)):
            if index % 2:
                ids.append(self._vocabulary.special[part])
                continue
            for word in self._words(part):
                ids.extend(self._encode_word(word))
        return ids.tobytes()

    def _words(self, text: str) -> list[str]:
        if text.isascii() or text.isprintable():
            return PRETOKENIZE_PATTERN.findall(text)
        # Whether a newly assigned character is a letter depends on the Unicode version, so defer to `tokenizers`.
        return [
            text[start:end] for _, (start, end) in self._splitter.pre_tokenize_str(text)
        ]

    def _encode_word(self, word: str) -> list[int]:
        vocabulary = self._vocabulary
        is_compatible = self._compatible
        max_token_length = self._reach
        iter_matches = vocabulary.automaton.iter_long
        lengths = vocabulary.lengths
        prefix_tokens = vocabulary.shorter
        word = word.encode().decode("latin-1")
        tokens, dead_ends, position = [], set(), 0
        while position < len(word):
            _, token = next(iter_matches(word[position : position + max_token_length]))
            while (
                position + lengths[token] in dead_ends
                or tokens
                and not is_compatible(tokens[-1], token)
            ):
                while prefix_tokens[token] == NO_TOKEN:
                    dead_ends.add(position)
                    token = tokens.pop()
                    position -= lengths[token]
                token = prefix_tokens[token]
            tokens.append(token)
            position += lengths[token]
        return [vocabulary.ids[token] for token in tokens]


def _split_phrases(texts: pa.Array, no_split_before: list[int]) -> WordBatch:
    """Split texts at guaranteed pre-tokenization boundaries.

    These are spaces not followed by whitespace or a special token, and punctuation after a word's last letter.
    """
    buffer = Utf8Buffer(texts)
    spaces = np.flatnonzero(buffer.data[:-1] == 0x20)
    is_boundary = np.zeros(len(buffer.data) + 1, bool)
    is_boundary[buffer.bounds] = True
    is_boundary[spaces] |= ~is_boundary[spaces + 1] & ~np.isin(
        buffer.data[spaces + 1], no_split_before
    )
    is_boundary[buffer.final_marks(*buffer.word_spans())] = True
    boundaries = np.flatnonzero(is_boundary)
    return buffer.words_at(boundaries[:-1], boundaries[1:])


def _validate_tokenizer_config(config: dict) -> None:
    """Reject any setting that would make this encoder's ids differ from those of the `tokenizers` library."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(model.get(option) for option in unsupported_options)
        and not any(
            token["single_word"]
            or token["lstrip"]
            or token["rstrip"]
            or not SPECIAL_TOKEN_PATTERN.fullmatch(token["content"])
            for token in config["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "Only a byte-level BPE without a normalizer, affixes or other options is supported."
        )
