"""Small test corpora. All prose is generated from random syllables."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe ri so tu va we xi yo zu än ér ño".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  Two\vwords\f",
    "ÄÖÜ İstanbul ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}a 漢字 👩‍👩‍👧 \x00 \x1c\x1f",
    "no\N{NO-BREAK SPACE}break \N{EM SPACE} \x85 space\N{LINE SEPARATOR}here",
    "it's <|endoftext|> they'LL  <|endoftext|>\n\n <|startoftext|>x 12345 ",
    "J\N{COMBINING CARON} <|ENDOFTEXT|> Word, it's. a.. x1. .,' A",
    "x" * 5_000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(n_words: int, seed: object) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **types: pa.DataType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(types, row)) for row in rows], pa.schema(types))
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, doc_id=pa.int64(), text=pa.string())


def create_pages_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering edge-case texts, a very long text, a null id, a duplicate id and a duplicate row."""
    duplicates = [(-7, prose(60, "repeated"))] * 2
    return [
        *enumerate(EDGE_CASE_TEXTS, 9_000),
        (None, prose(70, "no id")),
        (9_000, prose(30_000, "long")),
        *duplicates,
    ]


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with an operator's output or intermediate columns."""
    return df.withColumns(
        {
            name: F.lit("clash")
            for name in ("row", "row_key", "id_key", "count", "a.b", *names)
        }
    )
