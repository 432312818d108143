import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from guildhall.llm.fingerprints import (
    fingerprint_texts,
    estimate_similarity,
    with_fingerprints,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    table,
    with_conflicting_columns,
)
from tests.support import sort_rows, values


def generalised_jaccard(*texts):
    word_counts = (Counter(text.lower().split()) for text in texts)
    weights_a, weights_b = (
        Counter({word: 1 + math.log(n) for word, n in counts.items()})
        for counts in word_counts
    )
    return (weights_a & weights_b).total() / (weights_a | weights_b).total()


def test_collision_rate_approximates_generalised_jaccard_similarity(spark):
    rng = random.Random(1)
    words = prose(60, 1).split()

    def generate_text():
        return " ".join(
            rng.choices(
                words, [rng.random() ** 6 for _ in words], k=rng.choice([30, 3_000])
            )
        )

    pairs = [
        ("a b", "B a"),
        ("a", "b"),
        ("a", "a " * 20),
        *((generate_text(), generate_text()) for _ in range(30)),
    ]
    rows = [(generalised_jaccard(*pair), *pair) for pair in pairs]
    pairs_df = table(spark, rows, exact=pa.float64(), a=pa.string(), b=pa.string())
    fingerprints_df = with_fingerprints(
        pairs_df.coalesce(1), {"a": "one", "b": "other"}, samples=1_024
    )
    similarities = values(
        fingerprints_df.select(
            "exact", estimate_similarity(F.col("one"), F.col("other"))
        )
    )
    errors = [estimate - exact for exact, estimate in similarities]
    assert max(map(abs, errors)) < 4 * 0.5 / math.sqrt(1_024)
    assert sum(errors) / len(errors) == pytest.approx(0, abs=0.015)
    assert errors[0] == errors[-1] == 0


def test_fingerprint_is_independent_of_other_rows(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()), "fingerprint"
    ).coalesce(1)
    expected = [
        (doc_id, fingerprint_texts(pa.array([text], pa.string()))[0].as_py())
        for doc_id, text in make_edge_case_documents()
    ]
    assert values(with_fingerprints(docs_df), "doc_id", "fingerprint") == sort_rows(
        expected
    )


def test_null_and_blank_texts_have_all_zero_fingerprints():
    assert (
        fingerprint_texts(pa.array([None, "", " \n"]), samples=2).to_pylist()
        == ["0" * 16] * 3
    )


def test_handles_empty_input(spark):
    assert with_fingerprints(create_documents_df(spark, [])).collect() == []
