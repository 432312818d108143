"""Convert raw documents into packed training sequences using five `guildhall.llm` stages.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `documents` and `labels`
tables. Every stage except the last preserves the input columns, including extra ones, and all accept empty input.
Filters run first so that deduplication never keeps a copy that would later be rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm.jaccard_join import drop_near_duplicates
from guildhall.llm.packing import tokenize_and_split, pack_pieces
from guildhall.llm.quality import filter_by_quality
from guildhall.llm.queries import (
    END_OF_DOCUMENT_ID,
    WORD_TOKENIZER,
    read_table,
    resolve_tokenizer_path,
    train_toxicity_model,
)
from guildhall.llm.steps import StepMaterializer
from guildhall.llm.substring_dedup import remove_duplicate_spans
from guildhall.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in `sf_dir`. Keeps null, empty and duplicate texts."""
    return drop_toxic(docs, train_toxicity_model(spark, sf_dir))


def of_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, including null and empty texts. Does not deduplicate."""
    return filter_by_quality(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, including identical rows, keeping the lowest id per group (nulls last)."""
    return drop_near_duplicates(docs)


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and spans that also occur in a document with a lower id. Keeps every row and updates `n_chars`."""
    metadata = F.struct("*").withField("text", F.lit(""))
    deduplicated_df = remove_duplicate_spans(
        docs.select("doc_id", "text", metadata.alias("row"))
    )
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars",
            F.when(F.col("n_removed_chars") > 0, length).otherwise(
                F.col("row.n_chars")
            ),
        )
    return deduplicated_df.select(row.alias("row")).select("row.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning each piece's `ids`, sequence and offset. Null text yields one end token."""
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT_ID
    )
    packed_df = pack_pieces(pieces_df).withColumn("ids_crc32", F.crc32("ids"))
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", without_toxic),
    ("quality_rules", of_good_quality),
    ("ngram_jaccard_join", one_of_each_group),
    ("substring_dedup", without_repeats),
    ("best_fit_packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in the shared directory for the next stage to read."""
    *cleaning_stages, (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with StepMaterializer(spark) as materializer:
        for _, stage in cleaning_stages:
            docs = materializer.keep(stage(spark, docs, sf_dir))
        return StepMaterializer(spark).keep(final_stage(spark, docs, sf_dir))
