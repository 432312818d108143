"""Operational tests: the CLI, recovery from executor loss, shuffle avoidance and temporary file cleanup."""

import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from guildhall.llm import queries
from guildhall.llm.__main__ import main
from guildhall.llm.steps import SHUFFLE_CLEANUP_CONF, slice_batches
from guildhall.llm.words import TokenCache, split_words
from guildhall.sources.scratch import get_checkpoint_dir
from tests.support import values


def test_cli_writes_query_result(spark, sample_dir, tmp_path):
    main(["document_fingerprints", sample_dir, str(tmp_path / "out")])
    output_df = spark.read.parquet(str(tmp_path / "out"))
    assert output_df.columns == ["doc_id", "fingerprint"]
    assert (
        output_df.count() == queries.read_table(spark, sample_dir, "documents").count()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_ledger,
        queries.document_fingerprints,
        queries.toxicity_scores,
        queries.token_round_trip,
        queries.page_texts,
    ],
)
def test_row_wise_queries_use_one_scan_and_no_shuffle(spark, sample_dir, query):
    plan = query(spark, sample_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == 1 and "Exchange" not in plan
    assert len(re.findall("MapInArrow|EvalPython", plan)) <= 1


def test_cleans_up_checkpoints_not_needed_by_result(spark, sample_dir):
    checkpoint_dir = Path(get_checkpoint_dir(spark).removeprefix("file:"))
    markers_before = set(checkpoint_dir.rglob("_SUCCESS"))
    queries.deduplicated_texts(spark, sample_dir)
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - markers_before) == 1
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF) == "false"


@pytest.mark.parametrize(
    "query",
    [queries.near_duplicates, queries.deduplicated_texts, queries.archive_index],
)
def test_results_are_unchanged_when_shuffle_output_is_lost(
    spark, sample_dir, request, query
):
    baseline = values(query(spark, sample_dir))
    request.getfixturevalue("losing_shuffles")
    assert values(query(spark, sample_dir)) == baseline


def test_slice_batches_splits_by_size_and_preserves_rows():
    texts = ["aaaa", None, "", "bbbb", "c" * 50, "d", "e"]
    slices = [
        batch["text"].to_pylist()
        for batch in slice_batches([pa.record_batch({"text": texts})], "text", size=8)
    ]
    assert slices == [texts[:4], texts[4:5], texts[5:]]


def test_token_cache_returns_correct_ids_after_eviction():
    cache, cache_misses = TokenCache(size=600), []

    def encode(words):
        cache_misses.extend(words)
        return [np.full(int(word) % 3, int(word), np.int32).tobytes() for word in words]

    for start in range(0, 200, 10):
        numbers = [1, *range(start, start + 20), 1]
        ids, offsets = cache.ids_of(
            split_words(pa.array([None, " ".join(map(str, numbers))])), encode
        )
        assert ids.tolist() == [number for number in numbers for _ in range(number % 3)]
        assert offsets.tolist() == [0, 0, len(ids)]
    assert cache_misses.count("1") == 1 < cache_misses.count("100")
