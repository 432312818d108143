import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from guildhall.llm import substring_dedup
from guildhall.llm.steps import StepMaterializer
from guildhall.llm.substring_dedup import DedupUnits, remove_duplicate_spans
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import sort_rows, settings, values


@pytest.fixture
def stored_rows(monkeypatch):
    """Record the number of rows each task writes, across all materialized steps."""
    row_counts = []
    original_keep = StepMaterializer.keep

    def materialize_and_count(materializer, df):
        materialized_df = original_keep(materializer, df)
        row_counts.extend(
            count
            for _, count in materialized_df.groupBy(F.input_file_name())
            .count()
            .collect()
        )
        return materialized_df

    monkeypatch.setattr(StepMaterializer, "keep", materialize_and_count)
    return row_counts


def test_line_dedup_matches_sequential_scan(spark):
    rng = random.Random(1)
    lines = [prose(rng.choice([2, 4, 9]), seed) for seed in range(120)]
    rows = [(doc_id, "\n".join(rng.choices(lines, k=6))) for doc_id in range(60)]
    seen, expected = set(), []
    for doc_id, text in rows:
        retained_lines = []
        for line in text.split("\n"):
            if line not in seen or len(line.split()) < 4:
                retained_lines.append(line)
            seen.add(line)
        expected.append((doc_id, "\n".join(retained_lines)))
    rng.shuffle(rows)
    assert (
        values(
            remove_duplicate_spans(
                create_documents_df(spark, rows), DedupUnits(passage_words=None)
            ),
            "doc_id",
            "text",
        )
        == expected
    )


def test_units_are_normalized_and_span_offsets_refer_to_original_text(spark):
    second_text = "né 😀 first\r\n  READ the  ﬁne print \r\nlast"
    result = (
        remove_duplicate_spans(
            create_documents_df(spark, [(1, "Read the fine print"), (2, second_text)])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert (result[0].text, result[0].removed) == ("Read the fine print", [])
    ((start, end, canonical_doc_id),) = result[1].removed
    assert (
        result[1].text
        == second_text[:start] + second_text[end:]
        == "né 😀 first \r\nlast"
    )
    assert (canonical_doc_id, result[1].n_removed_chars) == (1, end - start)


def test_removes_duplicate_50_word_passages_and_preserves_unique_text(spark):
    def pad_with_unique_text(doc_id: int, passage: str) -> str:
        return f"{prose(doc_id % 7, (doc_id, 'a'))} {passage.replace(' ', chr(10), doc_id % 3)} {prose(9, doc_id)}"

    rows = [
        (
            doc_id,
            pad_with_unique_text(
                doc_id, prose(50 + doc_id % 20, ("passage", doc_id % 20))
            ),
        )
        for doc_id in range(60)
    ]
    rows += [(doc_id, prose(300, doc_id)) for doc_id in range(100, 120)]
    deduped_texts = dict(
        values(
            remove_duplicate_spans(create_documents_df(spark, rows)), "doc_id", "text"
        )
    )
    tokenized_docs = map(words_of, deduped_texts.values())
    assert (
        max(
            Counter(
                tuple(words[i : i + 50])
                for words in tokenized_docs
                for i in range(len(words) - 49)
            ).values()
        )
        == 1
    )
    for doc_id, text in rows:
        assert (deduped_texts[doc_id] != text) == (20 <= doc_id < 60)
        assert deduped_texts[doc_id].endswith(" ".join(text.split()[-9:]))


@pytest.mark.parametrize("length", [2, 12, 50])
def test_removed_word_positions_are_within_brute_force_bounds(spark, length):
    rng = random.Random(length)
    units = DedupUnits(min_words=10_000, passage_words=length)

    def generate_words(doc_id):
        for segment in range(rng.randint(1, 4)):
            start = rng.randrange(60 * length)
            yield from (
                f"shared{pos}"
                for pos in range(start, start + rng.randint(1, 3 * length))
            )
            yield from (
                f"own{doc_id}.{segment}.{pos}" for pos in range(rng.choice([0, 1, 20]))
            )

    def find_duplicate_positions(width):
        first_seen, positions = {}, set()
        for doc_id, words in enumerate(tokenized_docs):
            for i in range(len(words) - width + 1):
                if first_seen.setdefault(tuple(words[i : i + width]), (doc_id, i)) <= (
                    doc_id,
                    i - width,
                ):
                    positions |= {(doc_id, pos) for pos in range(i, i + width)}
        return positions

    tokenized_docs = [list(generate_words(doc_id)) for doc_id in range(80)]
    rows = list(enumerate(map(" ".join, tokenized_docs)))
    removed_positions = {
        (doc_id, pos)
        for doc_id, spans in remove_duplicate_spans(
            create_documents_df(spark, rows), units
        )
        .select("doc_id", "removed")
        .collect()
        for span in spans
        for pos in range(
            *(len(rows[doc_id][1][:offset].split()) for offset in span[:2])
        )
    }
    assert len(removed_positions) > 20 * length
    assert (
        find_duplicate_positions(length)
        <= removed_positions
        <= find_duplicate_positions(units.window_words)
    )


def test_duplicate_paragraph_is_retained_in_top_ranked_document(spark):
    rows = [(1, "a b\nc d\n\nown words"), (2, "a b\nc d\ne"), (3, "mine\n\na b c\nd")]
    deduped_df = remove_duplicate_spans(
        create_documents_df(spark, rows),
        DedupUnits(line_breaks=2),
        rank=-F.col("doc_id"),
    )
    assert values(deduped_df, "doc_id", "text") == [(1, "own words"), *rows[1:]]


def test_edge_case_rows_and_extra_columns_pass_through(spark):
    docs_df = with_conflicting_columns(
        create_documents_df(spark, make_edge_case_documents()),
        "removed",
        "spans",
        "cut",
        "rank",
    )
    deduped_df = remove_duplicate_spans(docs_df)
    assert deduped_df.columns == [*docs_df.columns, "n_removed_chars"]
    assert values(deduped_df, "doc_id", "text", "spans") == sort_rows(
        (*row, "clash") for row in make_edge_case_documents()
    )


def test_null_ids_rank_last_and_duplicate_ids_retain_line_once(spark):
    rows = [(None, "a b c d"), (5, "a b c d\nx"), (5, "a b c d\ny")]
    removed_counts = values(
        remove_duplicate_spans(create_documents_df(spark, rows)),
        "doc_id",
        "n_removed_chars",
    )
    assert removed_counts == [(None, 7), (5, 0), (5, 8)]


def test_empty_input(spark):
    assert remove_duplicate_spans(create_documents_df(spark, [])).collect() == []


def test_unique_units_are_not_materialized(spark, stored_rows):
    rows = [(doc_id, prose(2_000, doc_id)) for doc_id in range(40)]
    assert (
        values(
            remove_duplicate_spans(create_documents_df(spark, rows)), "doc_id", "text"
        )
        == rows
    )
    assert sum(stored_rows) <= len(rows)


def test_hot_passage_is_retained_in_first_document_without_task_skew(
    spark, stored_rows
):
    passage = prose(6, "everywhere")
    rows = [
        (doc_id, f"before{doc_id} {passage} after{doc_id}") for doc_id in range(2_000)
    ]
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        deduped_df = remove_duplicate_spans(
            create_documents_df(spark, rows[::-1]).repartition(8),
            DedupUnits(passage_words=6),
        )
    expected = [
        (*rows[0], []),
        *((doc_id, f"before{doc_id} after{doc_id}", [0]) for doc_id, _ in rows[1:]),
    ]
    assert values(deduped_df, "doc_id", "text", "removed.kept_in") == expected
    assert max(stored_rows) < len(rows) / 2


def test_result_is_independent_of_hot_digest_sampling(spark, monkeypatch):
    rng = random.Random(2)
    passages = [prose(rng.choice([4, 8, 12, 30]), seed) for seed in range(60)]
    ids = [None, None, 7, *range(60)]
    rows = [
        (doc_id, rng.choice(" \n").join(rng.choices(passages, k=4))) for doc_id in ids
    ]
    docs_df = create_documents_df(spark, rows + rows[:5])
    results = []
    for sample_fraction in (0.0, 1.0):
        monkeypatch.setattr(substring_dedup, "SAMPLED_SHARE", sample_fraction)
        deduped_df = remove_duplicate_spans(
            docs_df, DedupUnits(passage_words=12), rank=F.col("doc_id") % 3
        )
        results.append(values(deduped_df.withColumn("removed", F.to_json("removed"))))
    assert results[0] == results[1]
    assert (
        sum(n_removed_chars > 0 for *_, n_removed_chars in results[0]) > len(rows) / 2
    )
