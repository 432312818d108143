"""Toxicity scoring with a distance-weighted k-nearest-neighbours (k-NN) classifier.

Texts are represented as TF-IDF vectors over the terms selected by `marker_terms`. A block-max index finds the exact
top-k examples by cosine similarity, their votes are weighted by inverse distance, and Platt scaling calibrates the
toxic fraction of the vote into a probability. Each score includes the nearest examples and matched terms as evidence.

Model size is bounded by `max_examples` and `max_terms`. The model is broadcast, so the corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import pairwise
from typing import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from guildhall.llm.arrays import (
    from_list_array,
    offsets_to_parent_indices,
    segment_sums,
    to_list_array,
)
from guildhall.llm.block_max import BlockMaxIndex
from guildhall.llm.marker_terms import MarkerTerms, select_markers
from guildhall.llm.parity_sketches import ShingleSets
from guildhall.llm.steps import StepMaterializer, slice_batches
from guildhall.tasks import Batches, Columns, map_batches, distribute_package

THRESHOLD = 0.3
MIN_DISTANCE = 0.05
NUM_REPORTED_EXAMPLES = 3
NUM_DEDUP_HASHES = 16
EXAMPLE_TYPE = pa.struct(
    {"example_id": pa.int64(), "cosine": pa.float64(), "toxic": pa.int32()}
)
PREDICTION_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "terms": pa.list_(pa.string()),
        "nearest": pa.list_(EXAMPLE_TYPE),
    }
)

SearchFn = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted k-NN model: the indexed examples, the TF-IDF vocabulary and weights, and the calibration parameters."""

    markers: MarkerTerms
    idf: np.ndarray
    index: BlockMaxIndex
    example_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    slope: float
    intercept: float

    def judge(self, texts: pa.Array, search: SearchFn) -> pa.Array:
        terms, counts, offsets = self.markers.count(texts)
        weights = _compute_normalized_tfidf(self.idf, terms, counts, offsets)
        predictions = []
        for start, end in pairwise(offsets.tolist()):
            rows, similarities = search(terms[start:end], weights[start:end])
            score = _sigmoid(
                self.slope * _weighted_vote(self.labels[rows], similarities)
                + self.intercept
            )
            matched_terms = [
                self.markers.spell(term)
                for term in terms[start:end].tolist()
                if term != self.markers.other
            ]
            top_rows = rows[:NUM_REPORTED_EXAMPLES]
            nearest = zip(
                self.example_ids[top_rows].tolist(),
                similarities.tolist(),
                self.labels[top_rows].tolist(),
            )
            predictions.append((score, matched_terms, list(nearest)))
        return pa.array(predictions, PREDICTION_TYPE)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_terms: int = 5_000,
    n_neighbours: int = 9,
    min_evidence: float = 10.83,
    min_lift: float = 8.0,
) -> ToxicityModel:
    """Fit a model on a sample of up to `max_examples` documents labelled 0 or 1 in `labels` (`doc_id`, `toxic`).

    Document frequencies are computed over all `docs`. See `select_markers` for the term selection arguments.

    Labels with a missing id, value or text are ignored, and ids with conflicting labels are treated as toxic. If an id
    has several texts, the first in sort order is used. With no examples, every text scores near 0. With too few to
    select any term, every text with at least one word scores roughly the fraction of examples that are toxic.
    """
    with StepMaterializer(docs.sparkSession) as materializer:
        sample = materializer.keep(_sample_labelled_docs(docs, labels, max_examples))
        examples = sample.join(
            F.broadcast(materializer.keep(_deduplicate_examples(sample))), "doc_id"
        )
        markers = select_markers(examples, max_terms, min_evidence, min_lift)
        schema = "doc_id long, toxic int, terms array<long>, counts array<long>"
        vectors = map_batches(examples, partial(_count_terms, markers), schema)
        # Sort so that examples with the same leading terms share index blocks. Break ties pseudo-randomly by id hash.
        vectors = (
            vectors.orderBy("terms", F.xxhash64("doc_id")).limit(max_examples).toArrow()
        )

    idf = _compute_idf(docs, markers)
    terms, offsets = from_list_array(vectors["terms"].combine_chunks())
    counts, _ = from_list_array(vectors["counts"].combine_chunks())
    weights = _compute_normalized_tfidf(idf, terms, counts, offsets)
    example_labels = vectors["toxic"].to_numpy()
    index = BlockMaxIndex(terms, weights, offsets)

    search = _make_cached_search(index, n_neighbours + 1)
    votes = []
    for query_row, (start, end) in enumerate(pairwise(offsets.tolist())):
        rows, similarities = search(terms[start:end], weights[start:end])
        neighbour_indices = np.flatnonzero(rows != query_row)[:n_neighbours]
        votes.append(
            _weighted_vote(
                example_labels[rows[neighbour_indices]], similarities[neighbour_indices]
            )
        )
    platt_params = _fit_platt_scaling(np.array(votes), example_labels)
    return ToxicityModel(
        markers,
        idf,
        index,
        vectors["doc_id"].to_numpy(),
        example_labels,
        n_neighbours,
        *platt_params,
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return `doc_id`, a `score` from 0 to 1, the matched marker `terms` and the `nearest` examples for each row.

    The score depends only on the text. Null texts and texts without words have no neighbours and are scored as a fully
    non-toxic vote. Null ids and duplicate rows are preserved.
    """
    return docs.select(
        "doc_id", _build_prediction_column(docs.sparkSession, model).alias("verdict")
    ).select("doc_id", "verdict.*")


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of `docs` that score below `threshold`, unchanged."""
    return docs.where(
        _build_prediction_column(docs.sparkSession, model).score < threshold
    )


def _build_prediction_column(spark: SparkSession, model: ToxicityModel) -> Column:
    distribute_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def predict(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = broadcast_model.value
        search = _make_cached_search(model.index, model.neighbours)
        for batch in slice_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches), "text"
        ):
            yield model.judge(batch["text"], search)

    return F.arrow_udf(predict, from_arrow_type(PREDICTION_TYPE))("text")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample the labelled ids with the lowest hashes and return their `doc_id`, `toxic` and `text`."""
    labels = labels.where(
        F.col("doc_id").isNotNull() & F.col("toxic").cast("int").isin(0, 1)
    )
    labels = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"))
    # Pre-filter by hash so the limit only sees about twice the sample size, regardless of the number of labels.
    hash_bucket = F.pmod(
        F.xxhash64("doc_id"),
        F.lit(1 + labels.agg(F.approx_count_distinct("doc_id")).first()[0]),
    )
    sampled_labels = (
        labels.where(hash_bucket < 2 * sample_size)
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
    )
    sampled_labels = F.broadcast(
        sampled_labels.orderBy(hash_bucket, "doc_id").limit(sample_size)
    )
    texts = docs.select(F.col("doc_id").cast("long"), "text").where(
        F.col("text").isNotNull()
    )
    return (
        texts.join(sampled_labels, "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min("text").alias("text"))
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Return the ids of examples that are not near-duplicates of others with the same label.

    Duplicates add no evidence: twenty copies of one toxic text would make each of its rare words look like a marker.
    """

    def compute_min_hashes(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            shingle_sets = ShingleSets.of(batch["text"], 3).smallest(NUM_DEDUP_HASHES)
            hashes = to_list_array(
                shingle_sets.hashes.view(np.int64), shingle_sets.bounds
            )
            yield {"doc_id": batch["doc_id"], "toxic": batch["toxic"], "hashes": hashes}

    return (
        map_batches(
            examples, compute_min_hashes, "doc_id long, toxic int, hashes array<long>"
        )
        .select(
            "doc_id",
            "toxic",
            F.size("hashes").alias("n_hashes"),
            F.explode("hashes").alias("hash"),
        )
        .groupBy("toxic", "hash")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("n_hashes", "doc_id").alias("n_hashes"),
        )
        .groupBy("doc_id", "n_hashes")
        .count()
        .where(2 * F.col("count") >= F.col("n_hashes"))
        .select("doc_id")
    )


def _count_terms(markers: MarkerTerms, batches: Batches) -> Iterator[Columns]:
    for batch in slice_batches(batches, "text"):
        terms, counts, offsets = markers.count(batch["text"])
        vector = {
            "terms": to_list_array(terms, offsets),
            "counts": to_list_array(counts, offsets),
        }
        yield {"doc_id": batch["doc_id"], "toxic": batch["toxic"], **vector}


def _compute_idf(docs: DataFrame, markers: MarkerTerms) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over all documents."""
    total_docs_index = markers.other + 1

    def count_doc_freqs(batches: Batches) -> Iterator[Columns]:
        for batch in slice_batches(batches, "text"):
            terms, doc_freqs = np.unique(
                markers.count(batch["text"])[0], return_counts=True
            )
            yield {
                "term": np.append(terms, total_docs_index),
                "holders": np.append(doc_freqs, len(batch)),
            }

    term_totals = (
        map_batches(docs.select("text"), count_doc_freqs, "term long, holders long")
        .groupBy("term")
        .sum("holders")
    )
    doc_freqs = np.zeros(total_docs_index + 1)
    for term, count in term_totals.collect():
        doc_freqs[term] = count
    return 1 + np.log(
        (1 + doc_freqs[total_docs_index]) / (1 + doc_freqs[:total_docs_index])
    )


def _compute_normalized_tfidf(
    idf: np.ndarray, terms: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return (
        weights
        / np.sqrt(segment_sums(weights**2, offsets))[offsets_to_parent_indices(offsets)]
    )


def _make_cached_search(index: BlockMaxIndex, k: int) -> SearchFn:
    """Wrap the index search in an LRU cache, since all texts without a marker share the same vector."""

    @lru_cache(maxsize=1024)
    def search(terms: bytes, weights: bytes) -> tuple[np.ndarray, np.ndarray]:
        return index.search(np.frombuffer(terms, np.int64), np.frombuffer(weights), k)

    return lambda terms, weights: search(terms.tobytes(), weights.tobytes())


def _weighted_vote(labels: np.ndarray, similarities: np.ndarray) -> float:
    """Return the fraction of neighbours that are toxic, weighted by inverse cosine distance."""
    weights = 1 / (1 + MIN_DISTANCE - similarities)
    return float(weights @ labels / weights.sum()) if len(labels) else 0.0


def _sigmoid(logit: np.ndarray | float) -> np.ndarray | float:
    return 0.5 + 0.5 * np.tanh(logit / 2)


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept of a logistic curve using Newton's method with a bounded step size.

    A weak prior regularises towards a steep curve centred on a vote of 0.5, which stabilises the fit on small samples.
    """
    prior = np.array([10.0, -5.0])
    prior_strength = 0.05
    features = np.column_stack([votes, np.ones(len(votes))])
    targets = np.where(
        labels == 1, 1 - 1 / (np.sum(labels == 1) + 2), 1 / (np.sum(labels == 0) + 2)
    )
    params = prior
    for _ in range(100):
        predicted = _sigmoid(features @ params)
        gradient = features.T @ (predicted - targets) + prior_strength * (
            params - prior
        )
        step = np.linalg.solve(
            features.T * (predicted * (1 - predicted)) @ features
            + prior_strength * np.eye(2),
            gradient,
        )
        params = params - step / max(1, np.abs(step).max())
    return float(params[0]), float(params[1])
