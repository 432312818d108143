import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from guildhall.llm import queries
from guildhall.llm.arrays import lengths_to_offsets
from guildhall.llm.block_max import BlockMaxIndex
from guildhall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, values

# Made-up insults.
INSULTS = ["grumpkin", "grumpling", "Snarf!", "blergh,"]


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), toxic=pa.int32())


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    label_rows = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(400)]
    rows = [
        (doc_id, " ".join([prose(80, doc_id), *rng.choices(INSULTS, k=3 * toxic)]))
        for doc_id, toxic in label_rows
    ]
    edge_case_labels = [
        (None, 1),
        (1, None),
        (0, 0),
        (5, 1),
        (777, 1),
        (9_000, 0),
        (9_001, 1),
        (-7, 0),
    ]
    return fit_toxicity(
        create_documents_df(spark, rows + make_edge_case_documents()),
        labels(spark, label_rows + edge_case_labels),
    )


@pytest.mark.parametrize("block_rows", [1, 8, 1_000])
def test_index_search_matches_brute_force(block_rows):
    rng = np.random.default_rng(block_rows)
    # Use a few weights that are exactly representable as floats to produce tied scores.
    vectors = rng.integers(1, 4, (700, 30)) * (rng.random((700, 30)) < 0.1) / 4
    rows, query_vectors = vectors[:600], vectors[600:]
    index = BlockMaxIndex(
        rows.nonzero()[1],
        rows[rows > 0],
        lengths_to_offsets((rows > 0).sum(axis=1)),
        block_rows,
    )
    for query in query_vectors:
        scores = rows @ query
        expected_ids = [
            row_id
            for row_id in np.argsort(-scores, kind="stable")[:10]
            if scores[row_id] > 0
        ]
        actual_ids, actual_scores = index.search(
            query.nonzero()[0], query[query > 0], 10
        )
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            scores[expected_ids].tolist(),
        )


def test_detects_insults_at_end_of_long_text_and_in_unseen_forms(spark, model):
    rows = [
        (1, prose(20_000, "a") + " SNARF «blergh» grumpkin"),
        (2, prose(90, "b") + " grumpy grumpiest snarf"),
    ]
    for row in score_toxicity(create_documents_df(spark, rows), model).collect():
        assert row.score > 0.5 and any(term.startswith("snarf") for term in row.terms)
        assert row.nearest[0].toxic == 1 and row.nearest[0].example_id % 5 == 0


def test_edge_case_rows_score_low_and_pass_through(spark, model):
    rows = [*make_edge_case_documents(), (None, "snarf blergh")]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "score", "verdict", "toxic"
    )
    scores = [row.score for row in score_toxicity(docs_df, model).collect()]
    assert all(0 <= score < 0.1 for score in scores[:-1]) and 0.5 < scores[-1] <= 1
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.columns == docs_df.columns and values(
        filtered_df, "doc_id", "text"
    ) == sort_rows(make_edge_case_documents())


def test_training_sample_is_capped_and_near_duplicates_yield_no_marker_terms(spark):
    rows = [
        (doc_id, prose(80, doc_id if doc_id % 3 else "copied") + f" {doc_id}")
        for doc_id in range(300)
    ]
    label_rows = [(doc_id, int(doc_id % 3 == 0)) for doc_id, _ in rows]
    fitted_model = fit_toxicity(
        create_documents_df(spark, rows), labels(spark, label_rows), max_examples=100
    )
    assert (
        50 < len(fitted_model.labels) <= 100
        and fitted_model.labels.sum() == 1
        and fitted_model.markers.terms == []
    )


def test_empty_documents_and_labels(spark):
    fitted_model = fit_toxicity(create_documents_df(spark, []), labels(spark, []))
    assert score_toxicity(create_documents_df(spark, []), fitted_model).collect() == []
    assert (
        score_toxicity(create_documents_df(spark, [(1, "any text")]), fitted_model)
        .first()
        .score
        < 0.01
    )


def test_held_out_accuracy_and_calibration(spark, samples):
    data_dir = str(samples / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    examples_df = scored_df.select(F.explode("nearest.example_id").alias("doc_id"))
    assert examples_df.filter(queries.held_out()).isEmpty()
    held_out_df = scored_df.filter("held_out").join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    toxic, predicted, score = np.array(
        values(held_out_df, "toxic", "predicted", "score")
    ).T
    assert predicted[toxic == 1].mean() > 0.9 and toxic[predicted == 1].mean() > 0.9
    assert np.mean((score - toxic) ** 2) < 0.02
