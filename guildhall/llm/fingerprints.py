"""Weighted MinHash fingerprints of texts, computed by consistent weighted sampling.

Each text is treated as a bag of lowercase words, where a word that occurs n times has weight 1 + ln n. Each sample in
the fingerprint selects one word and one quantised step of its weight, following Ioffe, "Improved consistent sampling,
weighted minhash and L1 sketching" (ICDM 2010). The probability that two texts produce the same sample equals their
generalised Jaccard similarity: the sum of the per-word minimum weights over the sum of the maximum weights.

A fingerprint depends only on its text, so fingerprints are comparable across runs and corpora.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from guildhall.llm.arrays import GOLDEN_GAMMA, mix64
from guildhall.llm.steps import batch_to_columns, slice_batches
from guildhall.llm.words import hash_strings, split_words
from guildhall.tasks import Batches, Columns, map_batches

NUM_SAMPLES = 64
HEX_DIGITS_PER_SAMPLE = 8
TABLE_BITS = 12


def with_fingerprints(
    df: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    samples: int = NUM_SAMPLES,
) -> DataFrame:
    """Replace the `text` column with its `fingerprint`, a hexadecimal string. Requires no shuffle.

    `column_mapping` can map several text columns to fingerprint columns, which is cheaper than one call per column.
    Existing columns with those names are overwritten. Null, empty and blank texts get an all-zero fingerprint.
    """
    column_mapping = dict(column_mapping or {"text": "fingerprint"})
    passthrough_fields = df.drop(*column_mapping, *column_mapping.values()).schema
    schema = StructType(
        [
            *passthrough_fields,
            *(StructField(name, StringType()) for name in column_mapping.values()),
        ]
    )

    def fingerprint_batches(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(
            batches, *column_mapping, size=len(column_mapping) << 21
        ):
            texts = (
                pa.concat_arrays([batch[column] for column in column_mapping])
                .fill_null("")
                .dictionary_encode()
            )
            fingerprints = fingerprint_texts(texts.dictionary, samples).take(
                texts.indices
            )
            output_columns = {
                name: fingerprints.slice(i * len(batch), len(batch))
                for i, name in enumerate(column_mapping.values())
            }
            yield batch_to_columns(batch) | output_columns

    return map_batches(
        df.drop(*set(column_mapping.values()) - set(column_mapping)),
        fingerprint_batches,
        schema,
    )


def estimate_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints. Standard error is at most 0.5 / sqrt(samples)."""
    samples = [
        F.regexp_extract_all(fingerprint, F.lit(f".{{{HEX_DIGITS_PER_SAMPLE}}}"), 0)
        for fingerprint in (left, right)
    ]
    matches = F.array_remove(F.zip_with(*samples, lambda x, y: x == y), False)
    return F.array_size(matches) / (F.octet_length(left) / HEX_DIGITS_PER_SAMPLE)


def fingerprint_texts(texts: pa.Array, samples: int = NUM_SAMPLES) -> pa.Array:
    words = split_words(texts)
    lowercase_vocab = pc.utf8_lower(words.vocabulary).dictionary_encode()
    terms, counts, offsets = words.count_terms(lowercase_vocab.indices.to_numpy())
    # A sampling key depends only on the word and its weight, so compute it once per distinct (term, count) pair.
    unique_pairs, pair_indices = np.unique(terms << 32 | counts, return_inverse=True)
    hashes = hash_strings(lowercase_vocab.dictionary)[unique_pairs >> 32]
    weights = 1 + np.log(unique_pairs & 0xFFFFFFFF)

    signatures = np.zeros((len(texts), samples), ">u4")
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    for sample, keys in enumerate(_compute_sampling_keys(hashes, weights, samples)):
        signatures[nonempty_rows, sample] = (
            np.minimum.reduceat(keys.take(pair_indices), offsets[nonempty_rows])
            & 0xFFFFFFFF
        )
    return pa.array([row.tobytes().hex() for row in signatures], pa.string())


def _compute_sampling_keys(
    hashes: np.ndarray, weights: np.ndarray, samples: int
) -> Iterator[np.ndarray]:
    """Yield one key per weighted word for each sample.

    The caller selects the minimum key, whose low 32 bits identify the word and its weight step.
    """
    table_indices = [
        ((hashes >> TABLE_BITS * i) % 2**TABLE_BITS).astype(np.intp) for i in range(5)
    ]
    log_weights = np.log(weights).astype(np.float32)
    word_ids = mix64(hashes).astype(np.uint32)
    for tables in _build_variate_tables(samples):
        *exponentials, beta = (
            table.take(indices) for table, indices in zip(tables, table_indices)
        )
        r = exponentials[0] + exponentials[1]
        c = exponentials[2] + exponentials[3]
        step = np.floor(log_weights / r + beta)
        # Positive floats keep their sort order when reinterpreted as unsigned integers.
        priority = (c * np.exp(r * (beta - step - 1))).view(np.uint32)
        yield priority.astype(np.uint64) << 32 | word_ids + step.astype(np.uint32)


@cache
def _build_variate_tables(samples: int) -> np.ndarray:
    """Build four exponential lookup tables and one uniform table per sample, each indexed by different hash bits.

    The sum of two exponential variates gives the required Gamma(2, 1) variate in two lookups.
    """
    counters = np.arange(1, samples * 5 * 2**TABLE_BITS + 1, dtype=np.uint64)
    tables = (((mix64(counters * GOLDEN_GAMMA) >> 41) + 0.5) / 2**23).reshape(
        samples, 5, -1
    )
    tables[:, :4] = -np.log(tables[:, :4])
    return tables.astype(np.float32)
