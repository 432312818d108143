import random
from collections import Counter

from pyspark.sql import functions as F

from guildhall.llm import queries
from guildhall.llm.quality import (
    BASE_POLICY,
    RULE_BITS,
    compute_quality_metrics,
    filter_by_quality,
    compute_rule_ablations,
)
from tests.llm.corpus import (
    create_documents_df,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
    words_of,
)
from tests.support import sort_rows, values

GOOD_TEXT = prose(80, "good")
SINGLE_RULE_VIOLATIONS = {
    "too_short": prose(49, 1),
    "repetitive": f"{prose(26, 2)} {prose(48, 3)} {prose(26, 2)}",
    "odd_word_length": " ".join(word * 5 for word in GOOD_TEXT.split()),
    "many_symbols": GOOD_TEXT.replace(" ", " | "),
    "repeated_lines": "".join(f"{word}\nAdvertisement\n" for word in GOOD_TEXT.split()),
    "few_letters": " ".join(map(str, range(1_000, 1_080))),
    "shouting": GOOD_TEXT.upper(),
}


def measure(text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_python_reference(spark):
    rng = random.Random(1)
    alphabet = [
        "a",
        "b",
        "A",
        "😀",
        "#",
        "<",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\v",
        "\x85",
        "\N{NO-BREAK SPACE}",
    ]
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=doc_id))) for doc_id in range(400)
    ] + make_edge_case_documents()
    metrics_df = compute_quality_metrics(
        with_conflicting_columns(
            create_documents_df(spark, rows), "words", "n_words", "failures"
        )
    )
    actual = values(
        metrics_df,
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    assert actual == sort_rows((doc_id, *measure(text)) for doc_id, text in rows)


def test_each_rule_sets_its_own_bit_and_boundary_values_pass(spark):
    passing_texts = [
        GOOD_TEXT,
        prose(50, 1),
        f"{prose(25, 2)} {prose(50, 3)} {prose(25, 2)}",
    ]
    rows = [
        (RULE_BITS[rule], text) for rule, text in SINGLE_RULE_VIOLATIONS.items()
    ] + [(0, text) for text in passing_texts]
    assert values(
        compute_quality_metrics(create_documents_df(spark, rows)), "doc_id", "failures"
    ) == sorted((bit, bit) for bit, _ in rows)


def test_filter_preserves_passing_rows_without_shuffle_or_python_udf(spark):
    rows = [
        (1, GOOD_TEXT),
        (1, GOOD_TEXT),
        (None, GOOD_TEXT),
        (2, GOOD_TEXT.upper()),
        (3, None),
    ]
    docs_df = with_conflicting_columns(
        create_documents_df(spark, rows), "words", "n_words", "failures"
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id", "failures") == [
        (None, "clash"),
        (1, "clash"),
        (1, "clash"),
    ]
    assert filter_by_quality(docs_df, BASE_POLICY).count() == 4
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("sort_array") == 1
        and "Exchange" not in plan
        and "Python" not in plan
    )


def test_ablations_count_rejections_unique_to_each_rule(spark):
    short_bit = RULE_BITS["too_short"]
    caps_bit = RULE_BITS["shouting"]
    metrics_df = spark.range(1).select(
        F.explode(
            F.lit([0, 0, short_bit, caps_bit, caps_bit, caps_bit, short_bit | caps_bit])
        ).alias("failures")
    )
    ablations_df = compute_rule_ablations(metrics_df).filter(
        F.col("rule").isin("too_short", "shouting")
    )
    assert values(ablations_df) == [
        ("v1", "shouting", False, 7, 4, 5, 2),
        ("v1", "too_short", True, 7, 2, 5, 7),
        ("v2", "shouting", True, 7, 4, 2, 5),
        ("v2", "too_short", True, 7, 2, 2, 3),
    ]


def test_empty_input(spark):
    assert (
        compute_rule_ablations(
            compute_quality_metrics(create_documents_df(spark, []))
        ).collect()
        == []
    )


def test_policy_agrees_with_quality_labels(spark, samples):
    data_dir = str(samples / "sf0.1")
    labeled_df = queries.quality_ledger(spark, data_dir).join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled_df.filter("n_words >= 50")
        .groupBy("quality")
        .agg(F.avg(F.col("kept").cast("int")))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.02
