"""Select and count the words and stems that indicate toxic text.

Toxicity depends on a few words among hundreds. With full-vocabulary vectors, topic and language would dominate the
nearest-neighbour search. Only terms associated with the toxic label therefore get their own feature dimension, and
all other words share a single one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.llm.arrays import lengths_to_offsets, offsets_to_parent_indices
from guildhall.llm.steps import slice_batches
from guildhall.llm.words import WordBatch, split_words
from guildhall.tasks import Batches, Columns, map_batches

STEM_LENGTHS = range(2, 13)
WORD_END = " "


class MarkerTerms:
    """A vocabulary of marker terms, most informative first.

    Terms ending in a space match whole words, and all others match prefixes. A term that is a prefix or an extension
    of a higher-ranked term is dropped, so each word matches at most one term.
    """

    def __init__(self, ranked_terms: Sequence[str]):
        selected, excluded_prefixes = set(), set()
        for term in ranked_terms:
            prefixes = {term[:length] for length in STEM_LENGTHS}
            if term not in excluded_prefixes and not prefixes & selected:
                selected.add(term)
                excluded_prefixes |= prefixes
        self.terms = [term for term in ranked_terms if term in selected]
        self.other = len(self.terms)
        self._lookup = pa.array(self.terms, pa.string())
        self._stem_lengths = {
            len(term) for term in self.terms if not term.endswith(WORD_END)
        }

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return term indices, term counts and per-text offsets. Unmatched words are counted under `other`."""
        words = _split_alphanumeric_words(texts)
        matches = [
            pc.index_in(variant, self._lookup)
            for variant in _build_term_variants(words.vocabulary, self._stem_lengths)
        ]
        return words.count_terms(pc.coalesce(*matches).fill_null(self.other).to_numpy())

    def spell(self, term_index: int) -> str:
        term = self.terms[term_index]
        return term.removesuffix(WORD_END) if term.endswith(WORD_END) else f"{term}*"


def select_markers(
    examples: DataFrame, max_terms: int, min_g_statistic: float, min_lift: float
) -> MarkerTerms:
    """Select terms that occur in toxic `examples` at more than `min_lift` times their rate in clean ones.

    Terms must reach `min_g_statistic` in a G-test of significance. The top `max_terms` by that statistic are taken.
    """
    n_toxic, n_clean = examples.agg(
        F.count_if(F.col("toxic") == 1), F.count_if(F.col("toxic") == 0)
    ).first()
    toxic, clean = F.col("toxic"), F.col("clean")
    g_statistic = 2 * (
        _log_likelihood(toxic, clean)
        + _log_likelihood(n_toxic - toxic, n_clean - clean)
        - _log_likelihood(F.lit(n_toxic), F.lit(n_clean))
    )
    top_terms = (
        map_batches(
            examples.select("text", "toxic"),
            _count_document_frequencies,
            "term string, toxic long, clean long",
        )
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .filter(
            (toxic * n_clean > clean * (min_lift * n_toxic))
            & (g_statistic >= min_g_statistic)
        )
        .orderBy(g_statistic.desc(), F.length("term").desc(), "term")
        .limit(max_terms)
    )
    return MarkerTerms([row.term for row in top_terms.collect()])


def _log_likelihood(toxic: Column, clean: Column) -> Column:
    """Return the Bernoulli log-likelihood of the two counts at their observed toxicity rate."""

    def class_log_likelihood(count: Column) -> Column:
        return F.when(
            count > 0, count * F.log(F.try_divide(count, toxic + clean))
        ).otherwise(0)

    return class_log_likelihood(toxic) + class_log_likelihood(clean)


def _count_document_frequencies(batches: Batches) -> Iterator[Columns]:
    """Count the toxic and clean documents that contain each word and stem."""
    for batch in slice_batches(batches, "text"):
        words = _split_alphanumeric_words(batch["text"])
        for length, variant in zip(
            [*STEM_LENGTHS, STEM_LENGTHS.stop],
            _build_term_variants(words.vocabulary, STEM_LENGTHS),
        ):
            encoded = variant.dictionary_encode()
            terms, _, offsets = words.count_terms(encoded.indices.to_numpy())
            labels = batch["toxic"].to_numpy()[offsets_to_parent_indices(offsets)]
            doc_counts = np.bincount(
                2 * terms + labels, minlength=2 * len(encoded.dictionary)
            ).reshape(-1, 2)
            # Skip terms shorter than this length, as an earlier iteration already counted them.
            is_new = pc.utf8_length(encoded.dictionary).to_numpy() >= length
            yield {
                "term": encoded.dictionary.filter(is_new),
                "toxic": doc_counts[is_new, 1],
                "clean": doc_counts[is_new, 0],
            }


def _split_alphanumeric_words(texts: pa.Array) -> WordBatch:
    """Split texts into lowercase alphanumeric tokens."""
    words = split_words(texts)
    tokens = pc.split_pattern_regex(
        pc.utf8_lower(words.vocabulary.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    is_nonempty = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().filter(is_nonempty).dictionary_encode()
    offsets = lengths_to_offsets(is_nonempty)[tokens.offsets.to_numpy()]
    return WordBatch(
        encoded.dictionary, *words.expand(encoded.indices.to_numpy(), offsets)
    )


def _build_term_variants(
    words: pa.Array, stem_lengths: Iterable[int]
) -> list[pa.Array]:
    """Return one array of prefixes per stem length, followed by the whole words terminated with `WORD_END`."""
    terminated_words = pc.binary_join_element_wise(words, "", WORD_END)
    return [
        *(
            pc.utf8_slice_codeunits(terminated_words, 0, length)
            for length in stem_lengths
        ),
        terminated_words,
    ]
