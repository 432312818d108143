import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from guildhall.llm import queries
from guildhall.llm.packing import (
    OpenBins,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)
from guildhall.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER, resolve_tokenizer_path
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support import sort_rows, values


def get_expected_chunks(rows, tokenizer_name, capacity):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            yield doc_id, chunk_index, start, len(ids[start : start + capacity]), ids[
                start : start + capacity
            ].tobytes()


@pytest.mark.parametrize("capacity", [1, 7, 8, 100])
def test_places_each_item_in_best_fit_bin(capacity):
    rng = random.Random(capacity)
    bins = OpenBins(capacity)
    bin_loads = defaultdict(int)
    for length in (rng.randint(1, capacity) for _ in range(500)):
        best_fit_load = max(
            (load for load in bin_loads.values() if load + length <= capacity),
            default=0,
        )
        bin_id, offset = bins.place(length)
        assert offset == bin_loads[bin_id] == best_fit_load
        bin_loads[bin_id] += length
    with pytest.raises(ValueError, match="does not fit"):
        bins.place(capacity + 1)


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_chunks_match_full_text_tokenization(spark, name):
    rows = [
        *make_edge_case_documents(),
        *((n_words, "a" + " a" * (n_words - 1)) for n_words in (510, 511, 512, 1_023)),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "ids", "piece", "length"
    )
    assert values(
        tokenize_and_split(docs_df, resolve_tokenizer_path(name), 1, 512)
    ) == sort_rows(get_expected_chunks(rows, name, 512))


def test_sharded_packing_preserves_all_chunks_in_nearly_full_sequences(spark):
    rows = [
        *((doc_id, prose(doc_id % 60, doc_id)) for doc_id in range(600)),
        *make_edge_case_documents(),
    ]
    chunks_df = tokenize_and_split(
        create_documents_df(spark, rows), resolve_tokenizer_path(WORD_TOKENIZER), 1, 256
    )
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df, "offset", "sequence_id"),
        256,
        shard_pieces=400,
    )
    sequences = assemble_sequences(packed_df).collect()
    actual = [
        (doc_id, row.ids[4 * start : 4 * end])
        for row in sequences
        for doc_id, start, end in zip(
            row.doc_ids, row.offsets, [*row.offsets[1:], row.length]
        )
    ]
    assert sort_rows(actual) == sort_rows(
        (chunk[0], chunk[-1])
        for chunk in get_expected_chunks(rows, WORD_TOKENIZER, 256)
    )
    assert max(row.length for row in sequences) == 256
    assert sum(row.length for row in sequences) > 0.98 * 256 * len(sequences)
    placement_columns = ["doc_id", "piece", "length", "sequence_id", "offset"]
    assert values(
        pack_pieces(chunks_df.repartition(3), 256, shard_pieces=400), *placement_columns
    ) == values(packed_df, *placement_columns)


def test_skewed_key_is_spread_across_shards(spark):
    chunks_df = spark.range(8_000).selectExpr(
        "IF(id % 2 = 0, id, NULL) AS doc_id", "0 AS piece", "64L AS length"
    )
    packed_df = pack_pieces(
        with_conflicting_columns(chunks_df, "lot"), 256, shard_pieces=1_000
    )
    placements = values(packed_df, "sequence_id", "offset")
    assert values(packed_df, "doc_id") == values(chunks_df, "doc_id")
    assert len(set(placements)) == 8_000
    assert (
        max(Counter(sequence_id % 8 for sequence_id, _ in placements).values()) < 1_200
    )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_and_split(
                create_documents_df(spark, []),
                resolve_tokenizer_path(WORD_TOKENIZER),
                1,
            )
        ).collect()
        == []
    )


def test_packing_plan_covers_all_chunks_with_near_optimal_sequence_count(
    spark, sample_dir
):
    rows = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    plan = values(queries.packing_plan(spark, sample_dir))
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in get_expected_chunks(rows, WORD_TOKENIZER, 4096)
    ]
    assert [row[:5] for row in plan] == sorted(expected)
    assert len({row[5] for row in plan}) <= sum(row[3] for row in plan) // 4096 + 2
