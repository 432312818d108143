"""URL allowlist and blocklist filtering against a rule table of any size, using a sort-merge range join.

Reversing the host labels turns the rule `example.net/en/` into the key `net.example//en/`, and all keys with that
prefix form a contiguous interval in sort order. Each URL emits a probe key for every parent domain a rule could
match. Rules and probes are range-partitioned and sorted, then each range is scanned once with a stack of the nested
rules whose intervals are open. The rule table is neither broadcast nor held in memory.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from operator import itemgetter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm.steps import StepMaterializer, batch_to_columns
from guildhall.llm.words import to_strings
from guildhall.session import shuffle_partitions
from guildhall.sources.literals import create_literal_df
from guildhall.tasks import Batches, Columns, map_batches

VERDICTS = ("allow", "block")
SAMPLES_PER_RANGE = 30
MATCH_SCHEMA = "row long, page_id long, url string, rule string, verdict string"


def create_url_rules(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a small collection of (verdict, host, path) tuples."""
    return create_literal_df(
        spark, {"verdict": "string", "host": "string", "path": "string"}, rules
    )


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first `://` up to `/`, `?` or `#`. Empty if there is no host."""
    return _ascii_lower(F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Return `page_id`, `host`, `path`, the best matching `rule`, its `verdict` and `url` for each row of `pages`.

    `rules` has the columns `host`, `path` and `verdict`. A rule matches its host and all subdomains when its path is a
    prefix of the URL's path; a null path matches any path. The longest matching rule takes precedence, and `block`
    wins ties. Rules without a host, or with a verdict other than `allow` or `block`, are ignored.

    If no rule matches, as with a null or malformed URL, `rule` is null and the verdict is `default`. A port or user
    name is treated as part of the host. Duplicate rows and null ids are preserved.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = rules.filter(
        F.col("host").rlike("^[^/]+$") & F.col("verdict").isin(*VERDICTS)
    ).select(
        _ascii_lower(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )
    host_depths = rules.agg(
        F.collect_set(F.size(_reverse_host_labels(F.col("host"))))
    ).first()[0] or [1]
    rule_intervals = rules.select(
        _build_prefix_key(_reverse_host_labels(F.col("host")), F.col("path")),
        F.concat("host", "path").alias("rule"),
        "verdict",
    )
    url = F.col("url")
    # Row ids distinguish duplicate rows. They are materialised below so they stay stable across task retries.
    indexed_pages = pages.select(
        F.monotonically_increasing_id().alias("row"),
        F.col("page_id").cast("long"),
        "url",
    )
    probes = (
        StepMaterializer(pages.sparkSession)
        .keep(indexed_pages)
        .withColumn("depth", F.explode(F.lit(host_depths)))
        .select(
            _build_prefix_key(
                F.slice(_reverse_host_labels(extract_host(url)), 1, F.col("depth")),
                extract_path(url),
            ),
            *indexed_pages.columns,
        )
    )

    entries = _in_sorted_ranges(
        probes.unionByName(rule_intervals, allowMissingColumns=True)
    )
    return (
        map_batches(entries, _match_longest_prefix, MATCH_SCHEMA)
        .groupBy(*indexed_pages.columns)
        .agg(F.max(F.struct(F.length("rule"), "verdict", "rule")).alias("best"))
        .select(
            "page_id",
            extract_host(url).alias("host"),
            extract_path(url).alias("path"),
            "best.rule",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
            "url",
        )
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _reverse_host_labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _build_prefix_key(host_labels: Column, path: Column) -> Column:
    """Build the join key. Hosts contain no slashes, so a slash after the labels stops `net` from matching `network`."""
    return F.concat(F.array_join(host_labels, "."), F.lit("/"), path).alias("key")


def _in_sorted_ranges(entries: DataFrame) -> DataFrame:
    """Partition probes into sorted ranges of similar size, and replicate each rule to every range its interval overlaps.

    Probes are partitioned by a salted key, which splits hot URLs while keeping each probe within its rules' intervals.
    """
    n_ranges = shuffle_partitions(entries.sparkSession)
    salt = F.when(F.col("rule").isNull(), F.hex(F.xxhash64("row")))
    entries = entries.withColumn("place", F.concat_ws("", "key", salt))
    sample_fraction = min(1.0, SAMPLES_PER_RANGE * n_ranges / max(1, entries.count()))
    sampled_keys = sorted(
        row.place
        for row in entries.select("place").sample(sample_fraction, seed=0).collect()
    )
    borders = sampled_keys[:: max(1, len(sampled_keys) // n_ranges)]
    return (
        map_batches(
            entries,
            partial(_assign_range_partitions, borders),
            f"key string, {MATCH_SCHEMA}, first int, last int",
        )
        .withColumn("range", F.explode(F.sequence("first", "last")))
        .drop("first", "last")
        .repartition("range")
        .sortWithinPartitions("range", "key", F.asc_nulls_last("verdict"))
    )


def _assign_range_partitions(borders: list[str], batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        partition_keys = to_strings(batch["place"])
        first_ranges = [bisect_right(borders, key) for key in partition_keys]
        last_ranges = [
            (
                first_range
                if rule is None
                else bisect_right(borders, key, key=itemgetter(slice(len(key))))
            )
            for first_range, key, rule in zip(
                first_ranges, partition_keys, to_strings(batch["rule"])
            )
        ]
        yield batch_to_columns(batch) | {"first": first_ranges, "last": last_ranges}


def _match_longest_prefix(batches: Batches) -> Iterator[Columns]:
    """Match each probe to its longest-prefix rule. The empty sentinel key at the bottom of the stack matches any probe."""
    stack = [("", None, None)]
    for batch in batches:
        matches = []
        for key, rule, verdict in zip(
            *(to_strings(batch[name]) for name in ("key", "rule", "verdict"))
        ):
            while not key.startswith(stack[-1][0]):
                stack.pop()
            if rule is None:
                matches.append(stack[-1])
            elif key == stack[-1][0]:
                stack[-1] = key, rule, verdict
            else:
                stack.append((key, rule, verdict))
        yield batch_to_columns(batch.filter(batch["rule"].is_null())) | {
            "rule": [rule for _, rule, _ in matches],
            "verdict": [verdict for _, _, verdict in matches],
        }
