"""Predefined queries over a directory containing the `documents`, `pages` and `labels` tables.

Each query takes `(spark, data_dir)`, applies one operator to a whole table, and does not modify `data_dir`.
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm import (
    bpe,
    jaccard_join,
    main_text,
    packing,
    quality,
    substring_dedup,
    toxicity,
    url_filter,
    warc,
)
from guildhall.llm.fingerprints import with_fingerprints
from guildhall.llm.steps import StepMaterializer

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
CRAWL_TIME = datetime(2024, 1, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer in `tokenizer_dir`, which defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return whether a row is in the evaluation holdout set, a deterministic 25% of document ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines and passages that occur in an earlier document, and return each text with its removed spans."""
    return substring_dedup.remove_duplicate_spans(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.75 over five-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host and path, the longest matching rule in `URL_RULES`, and whether the page is allowed."""
    return url_filter.apply_url_rules(
        read_table(spark, data_dir, "pages"),
        url_filter.create_url_rules(spark, URL_RULES),
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failure bitmask, and whether it fails the base policy or passes the current one."""
    metrics_df = quality.compute_quality_metrics(
        read_table(spark, data_dir, "documents")
    )
    leading_columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return metrics_df.select(
        *leading_columns,
        (~quality.BASE_POLICY.keeps(F.col("failures"))).alias("base_failed"),
        quality.CURRENT_POLICY.keeps(F.col("failures")).alias("kept"),
        *metrics_df.drop(*leading_columns).columns,
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each policy keeps, and how many it would keep with each rule toggled individually."""
    return quality.compute_rule_ablations(
        quality.compute_quality_metrics(read_table(spark, data_dir, "documents"))
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint, to be stored and compared against later crawls."""
    return with_fingerprints(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the 4,096-token sequences, with a checksum in place of its token ids."""
    docs = read_table(spark, data_dir, "documents")
    pieces = packing.tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID
    )
    return packing.pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and supporting evidence, from a model trained without the holdout set."""
    scored = toxicity.score_toxicity(
        read_table(spark, data_dir, "documents"), train_toxicity_model(spark, data_dir)
    )
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", predicted, "terms", "nearest"
    )


def archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the scratch directory, then read them back and return one row per record."""
    materializer = StepMaterializer(spark)
    archive_dir = materializer.new_path()
    warc.write_archives(read_table(spark, data_dir, "pages"), archive_dir, CRAWL_TIME)
    records = warc.resolve_revisits(
        materializer.keep(warc.read_archives(spark, archive_dir, payloads=False))
    )
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return bpe.encode_texts(
        docs, resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir), decode_again=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, using weights fitted on pages whose markup identifies the article."""
    pages = read_table(spark, data_dir, "pages")
    texts = main_text.extract_main_text(pages, main_text.fit_weights(pages))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
