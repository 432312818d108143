import random

import pytest

from guildhall.llm import queries, queries_sql, url_filter
from guildhall.llm.url_filter import apply_url_rules, create_url_rules
from tests.llm.corpus import create_pages_df, with_conflicting_columns
from tests.support import assert_matches_sql, sort_rows, values

# Synthetic URLs mapped to their expected (host, path, rule, verdict).
CASES = {
    "https://WWW.Example.NET/en/a?b=/c#d": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "https://net/": ("net", "/", "net/", "block"),
    "https://example.net": ("example.net", "", None, "allow"),
    "https://example.net?x=/en/": ("example.net", "", None, "allow"),
    "https://example.network/": ("example.network", "/", None, "allow"),
    "https://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://É.example.com/de/\n://org/fr/": (
        "É.example.com",
        "/de/\n://org/fr/",
        "example.com/de/",
        "block",
    ),
    "://"
    + "a." * 50_000
    + "org/fr/": ("a." * 50_000 + "org", "/fr/", "org/fr/", "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_parses_and_classifies_typical_and_edge_case_urls(spark):
    rows = [(page_id, url, None) for url in CASES for page_id in (1, 1, None)]
    pages_df = with_conflicting_columns(
        create_pages_df(spark, rows), "host", "path", "rule", "verdict", "key", "depth"
    )
    verdicts_df = apply_url_rules(pages_df, create_url_rules(spark, queries.URL_RULES))
    assert values(verdicts_df) == sort_rows(
        (page_id, *CASES[url], url) for page_id, url, _ in rows
    )


def test_nested_rules_and_hot_url_match_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_labels):
        labels = rng.choices(
            ["a", "ab", "a-b", "é", "😀"], k=rng.randint(1, max_labels)
        )
        return ".".join(labels), "".join(
            rng.choices(["/", "/a", "/ab", "/😀", "/ﬀ"], k=rng.randint(0, 3))
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path(3)) for _ in range(150)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(2_000)] + [
        rules[0][1:]
    ] * 1_000
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matches = [
            (len(h + p), v, h + p)
            for v, h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        expected.append((page_id, *max(matches, default=(0, "block", None))[1:]))
    rows = [
        (page_id, f"http://{host}{path}", None)
        for page_id, (host, path) in enumerate(url_parts)
    ]
    verdicts_df = apply_url_rules(
        create_pages_df(spark, rows), create_url_rules(spark, rules), default="block"
    )
    assert values(verdicts_df, "page_id", "verdict", "rule") == expected


def test_identical_rows_are_distributed_across_ranges(spark, monkeypatch):
    original_in_sorted_ranges = url_filter._in_sorted_ranges
    range_sizes = []

    def record_range_sizes(entries_df):
        partitioned_df = original_in_sorted_ranges(entries_df)
        range_sizes.extend(
            size for _, size in partitioned_df.groupBy("range").count().collect()
        )
        return partitioned_df

    monkeypatch.setattr(url_filter, "_in_sorted_ranges", record_range_sizes)
    duplicates_df = create_pages_df(
        spark, [(None, "https://example.net/", None)] * 6_000
    )
    verdicts_df = apply_url_rules(
        duplicates_df, create_url_rules(spark, [("block", "net", "/")])
    )
    assert values(verdicts_df, "page_id", "verdict") == [(None, "block")] * 6_000
    assert max(range_sizes) < 1_500


@pytest.mark.parametrize(
    ("rules", "outcome"),
    [
        ([], (None, "allow")),
        ([("block", None, "/"), (None, "a", "/"), ("deny", "a", "/")], (None, "allow")),
        (
            [("block", "A", None), ("allow", "a", ""), ("block", "a", "")],
            ("a", "block"),
        ),
    ],
)
def test_missing_invalid_and_conflicting_rules(spark, rules, outcome):
    verdicts_df = apply_url_rules(
        create_pages_df(spark, [(1, "http://a/", None)]), create_url_rules(spark, rules)
    )
    assert values(verdicts_df, "rule", "verdict") == [outcome]


def test_empty_input(spark):
    assert (
        apply_url_rules(
            create_pages_df(spark, []), create_url_rules(spark, queries.URL_RULES)
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, samples):
    data_dir = str(samples / "sf0.01")
    assert_matches_sql(
        queries.url_verdicts(spark, data_dir), queries_sql.URL_VERDICTS, data_dir
    )
