import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, run
from guildhall.llm.queries import read_table
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import values

CLEAN = prose(200, "clean")
PASSAGE = prose(60, "passage")
# The toxic terms come from the sample tables and are appended to synthetic text.
SAMPLE_DOCUMENTS = [
    (1, CLEAN),
    (2, f"{prose(90, 2)} idiot moron pathetic loser"),
    (3, CLEAN.replace(" ", " ### ")),
    (4, f"{CLEAN} and a little more"),
    (5, f"{prose(100, 5)}\n{PASSAGE}"),
    (6, f"{PASSAGE}\n{prose(100, 6)}"),
]


def run_all_stages(spark, scratch, rows, data_dir):
    docs_df = create_documents_df(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    results = [
        scratch.keep(
            with_conflicting_columns(
                docs_df, "score", "failures", "removed", "n_removed_chars", "ids"
            )
        )
    ]
    for _, stage in STAGES:
        results.append(scratch.keep(stage(spark, results[-1], data_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[1:-1])
    return results[1:]


def test_each_stage_removes_only_its_target_content(spark, scratch, samples):
    results = run_all_stages(
        spark,
        scratch,
        SAMPLE_DOCUMENTS + make_edge_case_documents(),
        str(samples / "sf0.01"),
    )
    ids_by_stage = [
        sorted(
            {row.doc_id for row in result.filter("doc_id BETWEEN 1 AND 6").collect()}
        )
        for result in results
    ]
    assert ids_by_stage == [
        [1, 3, 4, 5, 6],
        [1, 4, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
        [1, 5, 6],
    ]
    cleaned_rows = values(results[3], "doc_id", "text", "n_chars")
    assert [doc_id for doc_id, _, _ in cleaned_rows] == [None, -7, 1, 5, 6, 9_000]
    assert [text for _, text, _ in cleaned_rows[2:5]] == [
        CLEAN,
        SAMPLE_DOCUMENTS[4][1],
        prose(100, 6),
    ]
    assert all(n_chars == len(text) for _, text, n_chars in cleaned_rows)


def test_handles_empty_input(spark, scratch, sample_dir):
    assert run_all_stages(spark, scratch, [], sample_dir)[-1].collect() == []


def test_pipeline_packs_most_clean_documents_and_excludes_low_quality(
    spark, sample_dir
):
    packed_ids = {
        row.doc_id for row in run(spark, sample_dir).select("doc_id").collect()
    }
    labels = read_table(spark, sample_dir, "labels").collect()
    clean_doc_is_packed = [
        row.doc_id in packed_ids for row in labels if row.quality and not row.toxic
    ]
    assert sum(clean_doc_is_packed) / len(clean_doc_is_packed) == pytest.approx(
        0.85, abs=0.15
    )
    assert not any(row.doc_id in packed_ids for row in labels if not row.quality)
