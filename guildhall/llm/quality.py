"""Document quality metrics and rule-based filtering, using only built-in Spark functions.

Scanning the text dominates the cost, so it is done once: the metrics table stores each document's metrics and a
bitmask of the rules it fails. A policy is then a mask over those bits, and a rule's impact is an aggregation over
the few distinct bitmasks. Once the metrics table is persisted, neither needs to rescan the text.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import add, and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from guildhall.operators.frames import alias_columns

REPEAT_WINDOW = 3

# Each rule's failure condition, as SQL over the metrics. A rule's position here determines its bit, and persisted
# metrics depend on that: append new rules at the end, and use a new name when changing a threshold.
RULES = {
    "too_short": "n_words < 50",
    "repetitive": "100 * n_repeat_words > 50 * n_words",
    "too_long": "n_words > 100000",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "many_symbols": "100 * n_symbols > 25 * n_words",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines AND 100 * dup_line_chars > 30 * word_chars",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "100 * n_capitals > 60 * n_letters",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}


@dataclass(frozen=True)
class QualityPolicy:
    """The rules a document must pass. Published versions never change, so corpora stay reproducible."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum({RULE_BITS[rule] for rule in self.rules})

    def keeps(self, failures: Column) -> Column:
        return failures.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy("v1", ("too_short", "repetitive"))
CURRENT_POLICY = QualityPolicy(
    "v2",
    (
        *BASE_POLICY.rules,
        "odd_word_length",
        "many_symbols",
        "repeated_lines",
        "few_letters",
        "shouting",
    ),
)
POLICIES = (BASE_POLICY, CURRENT_POLICY)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return `doc_id`, the quality metrics, and a `failures` bitmask of failed rules for each row of `docs`.

    Words are split on ASCII whitespace and lines on line feeds. Lengths are in code points.

    - `n_words`, `word_chars`: the number of words and their total length.
    - `n_symbols`, `n_letters`, `n_capitals`: counts of `#*$%&|<>` symbols, letters and uppercase letters.
    - `n_lines`, `n_dup_lines`, `dup_line_chars`: non-blank lines, duplicates of earlier lines, and duplicates' length.
    - `n_repeat_words`: words covered by a trigram that occurs at least twice in the text.

    Null text is treated as empty: all metrics are zero and it fails `too_short`. Null ids and duplicate rows are kept.
    """
    return _with_quality_metrics(docs.select("doc_id", "text"), "doc_id")


def filter_by_quality(
    docs: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Return the rows of `docs` that pass the policy, unchanged and without a shuffle."""
    metrics_df = _with_quality_metrics(
        docs.select(F.struct("*").alias("row"), "text"), "row"
    )
    return metrics_df.filter(policy.keeps(F.col("failures"))).select("row.*")


def compute_rule_ablations(
    metrics_df: DataFrame, policies: Iterable[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each `policy` and `rule`, count the documents `kept` and those that would be kept with the rule toggled.

    `enforced` is whether the policy includes the rule, and `failed` counts the documents that fail it. `kept_if_switched`
    is the count after removing an enforced rule or adding an unenforced one. Empty input returns no rows.
    """
    policy_rules = [
        F.struct(
            *alias_columns(
                {
                    "policy": F.lit(p.version),
                    "rule": F.lit(rule),
                    "mask": F.lit(p.mask),
                    "bit": F.lit(bit),
                }
            )
        )
        for p in policies
        for rule, bit in RULE_BITS.items()
    ]
    failures = F.col("failures")
    mask = F.col("mask")
    bit = F.col("bit")
    conditions = {
        "documents": F.lit(True),
        "failed": failures.bitwiseAND(bit) != 0,
        "kept": failures.bitwiseAND(mask) == 0,
        "kept_if_switched": failures.bitwiseAND(mask.bitwiseXOR(bit)) == 0,
    }
    return (
        metrics_df.groupBy("failures")
        .count()
        .select("*", F.inline(F.array(*policy_rules)))
        .groupBy("policy", "rule", (mask.bitwiseAND(bit) != 0).alias("enforced"))
        .agg(
            *(
                F.sum(F.col("count") * condition.cast("long")).alias(name)
                for name, condition in conditions.items()
            )
        )
    )


def _with_quality_metrics(df: DataFrame, passthrough_col: str) -> DataFrame:
    """Return `passthrough_col`, followed by the metrics and failure bitmask computed from `text`."""
    text = F.coalesce("text", F.lit(""))
    words = F.col("words")
    lines = F.col("lines")
    split_columns = {
        "words": F.regexp_extract_all(text, F.lit(r"\S+"), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
    }
    derived_columns = {
        "packed": F.concat_ws("", words),
        "distinct_lines": F.array_distinct(lines),
        "windows": _sorted_ngrams(words),
    }
    joined_words = F.col("packed")
    distinct_lines = F.col("distinct_lines")
    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(joined_words),
        "n_symbols": F.regexp_count(joined_words, F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(distinct_lines),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size(lines),
        "dup_line_chars": F.length(F.concat_ws("", lines))
        - F.length(F.concat_ws("", distinct_lines)),
        "n_letters": F.length(joined_words)
        - F.regexp_count(joined_words, F.lit(r"[^\p{L}\p{M}]")),
        "n_capitals": F.regexp_count(joined_words, F.lit(r"\p{Lu}")),
    }
    failure_bits = (
        F.expr(condition).cast("long") * RULE_BITS[rule]
        for rule, condition in RULES.items()
    )
    return (
        df.select(passthrough_col, _evaluate_once(split_columns))
        .select("*", _evaluate_once(derived_columns))
        .select(
            passthrough_col,
            _evaluate_once(
                {name: value.cast("long") for name, value in metrics.items()}
            ),
        )
        .withColumn("failures", reduce(add, failure_bits))
    )


def _evaluate_once(columns: dict[str, Column]) -> Column:
    """Wrap the columns in a generator so the optimizer does not duplicate their expressions at every reference."""
    return F.inline(F.array(F.struct(*alias_columns(columns))))


def _sorted_ngrams(words: Column) -> Column:
    """Return each word n-gram with its start position `at`, sorted so that equal n-grams are adjacent."""
    count = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))
    shifted = (
        F.slice(words, offset + 1, count).alias(f"word{offset}")
        for offset in range(REPEAT_WINDOW)
    )
    return F.sort_array(F.arrays_zip(*shifted, _index_range(count).alias("at")))


def _count_repeated_words(ngrams: Column) -> Column:
    def equals_next(index: Column) -> Column:
        matches = (
            ngrams[index][f"word{offset}"] == ngrams[index + 1][f"word{offset}"]
            for offset in range(REPEAT_WINDOW)
        )
        return reduce(and_, matches)

    def get_word_positions(index: Column) -> Column:
        return F.array(
            *(
                ngrams[index + step]["at"] + offset
                for step in (0, 1)
                for offset in range(REPEAT_WINDOW)
            )
        )

    duplicate_indices = F.filter(
        _index_range(F.greatest(F.size(ngrams) - 1, F.lit(0))), equals_next
    )
    return F.size(
        F.array_distinct(F.flatten(F.transform(duplicate_indices, get_word_positions)))
    )


def _index_range(count: Column) -> Column:
    """Return the integers in [0, `count`). A plain `sequence(0, count - 1)` would count down when `count` is 0."""
    return F.slice(F.sequence(F.lit(0), count), 1, count)
