"""Read a delivery of CSV files as raw records: `file_name`, `record_no` and `record_text`.

Quoted fields may contain line breaks, and Spark's multiline CSV reader uses a single task per file. This module
reads each file once, as lines, with parallelism based on file size. A task cannot know whether its block starts inside
a quoted field, so it numbers the records for both cases, and one summary row per block later resolves which applies.
Only the few records that cross a block boundary, or that are split differently in the two cases, are shuffled.

Lines are merged into one record only if the quote opened by the first is properly closed. Otherwise each line is its
own record, so a stray quote corrupts only one record, which validation rejects, and never the rest of the file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.functions.csv import ends_inside_quotes, has_valid_quoting
from guildhall.sources.scratch import Scratch
from guildhall.tasks import Batches, Columns, map_batches

RECORD_SCHEMA = "file_name string, record_no bigint, record_text string"
BLOCK_KEY = ["file_name", "block"]

# A line's role encodes its effect inside a quoted field: [s]tay inside, [c]lose the record or [b]reak the quoting.
# The letter is uppercase if the line, parsed as the start of a record, leaves a quote open.
MULTILINE_RECORD_PATTERN = re.compile("[SCB][Ss]*+(?:(?P<closed>[Cc])|(?P<open>$))?")
# A block starts outside or inside a quoted field. Each state maps to a role prefix representing the preceding text.
START_STATE_PREFIXES = {"outside": "", "inside": "S"}
# A fragment's record number within its block, for both outcomes of a quote left open at the block's end:
# malformed (`if_broken`) or closed (`if_closed`). A record that started in an earlier block is numbered -1.
NUMBERING_SCHEMA = (
    "struct<if_broken: bigint, if_closed: bigint, is_open: boolean, is_part: boolean>"
)


def read_delivery(
    spark: SparkSession, path: str, scratch: Scratch, file_glob: str = "*"
) -> DataFrame:
    """Read raw records from a directory of CSV files, or from a delivery archived as a `.parquet` table.

    For a CSV directory, only files whose names match `file_glob` are opened.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(RECORD_SCHEMA).parquet(path)
    return assemble_records(
        extract_file_lines(
            spark.read.text(path, lineSep="\n", pathGlobFilter=file_glob)
        ),
        scratch,
    )


def extract_file_lines(text_df: DataFrame) -> DataFrame:
    """Return each line of a batch or streaming text source with its file name and block offset."""
    escaped_name = F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    return text_df.select(
        F.url_decode(escaped_name).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").alias("line"),
    )


def assemble_records(lines_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Assemble records from the output of `extract_file_lines`, which must still be in read order."""
    lines_df = lines_df.select(
        *BLOCK_KEY,
        _classify_line(F.col("line")).alias("role"),
        F.col("line").cast("binary"),
    )
    schema = f"file_name string, block bigint, piece bigint, text binary, outside {NUMBERING_SCHEMA}, inside {NUMBERING_SCHEMA}"
    fragments_df = scratch.keep(map_batches(lines_df, _build_record_fragments, schema))

    numbering = F.when(F.col("starts_inside"), F.col("inside")).otherwise(
        F.col("outside")
    )
    block_record_no = F.when(F.col("gets_closed"), numbering.if_closed).otherwise(
        numbering.if_broken
    )
    fragments_df = fragments_df.join(
        scratch.keep(_resolve_block_states(fragments_df)), BLOCK_KEY
    ).withColumns(
        {
            "record_no": F.col("records_before") + block_record_no,
            "is_part": numbering.is_part | (numbering.is_open & F.col("gets_closed")),
            "text": F.col("text").cast("string"),
        }
    )
    sorted_fragments = F.sort_array(F.collect_list(F.struct("block", "piece", "text")))
    grouped_fragments = fragments_df.filter("is_part").groupBy("file_name", "record_no")
    merged_df = scratch.keep(
        grouped_fragments.agg(
            F.array_join(sorted_fragments["text"], "\n").alias("text")
        )
    )
    records_df = (
        fragments_df.filter(~F.col("is_part"))
        .select(*merged_df.columns)
        .unionByName(merged_df)
    )
    text = F.col("text")
    text_without_cr = F.when(
        text.endswith("\r"), F.left(text, F.length(text) - 1)
    ).otherwise(text)
    return records_df.select(
        "file_name", "record_no", text_without_cr.alias("record_text")
    )


def _classify_line(line: Column) -> Column:
    continuation = F.concat(F.lit('"'), F.rtrim(line, F.lit("\r")))
    role = (
        F.when(ends_inside_quotes(continuation), "s")
        .when(has_valid_quoting(continuation), "c")
        .otherwise("b")
    )
    return (
        F.when(~line.contains('"'), "s")
        .when(ends_inside_quotes(line), F.upper(role))
        .otherwise(role)
    )


def _build_record_fragments(batches: Batches) -> Iterator[Columns]:
    """Concatenate the lines in each block that share a record regardless of the block's start and end states."""
    for _, block_batches in groupby(
        _split_at_block_boundaries(batches),
        lambda batch: [batch[name][0] for name in BLOCK_KEY],
    ):
        lines = pa.concat_batches(list(block_batches))
        roles = "".join(lines["role"].to_numpy(zero_copy_only=False))
        numberings = {
            state: _number_lines(prefix, roles)
            for state, prefix in START_STATE_PREFIXES.items()
        }
        fragment_starts = np.flatnonzero(
            sum(
                np.diff(numbering["if_broken"], prepend=-2)
                for numbering in numberings.values()
            )
        )
        fragment_lines = pa.ListArray.from_arrays(
            np.append(fragment_starts, len(lines)), lines["line"]
        )
        yield {
            **{name: lines[name].take(fragment_starts) for name in BLOCK_KEY},
            **{
                state: _number_fragments(numbering, fragment_starts)
                for state, numbering in numberings.items()
            },
            "piece": fragment_starts,
            "text": pc.binary_join(fragment_lines, b"\n"),
        }


def _split_at_block_boundaries(batches: Batches) -> Batches:
    for batch in batches:
        boundaries = {
            end
            for name in BLOCK_KEY
            for end in pc.run_end_encode(batch[name]).run_ends.to_pylist()
        }
        yield from (
            batch[start:end] for start, end in pairwise([0, *sorted(boundaries)])
        )


def _number_lines(prefix: str, roles: str) -> dict[str, np.ndarray]:
    roles = prefix + roles
    starts_record = np.ones(len(roles), bool)
    first_open = len(roles)
    for match in MULTILINE_RECORD_PATTERN.finditer(roles):
        if match.lastgroup == "closed":
            starts_record[match.start() + 1 : match.end()] = False
        elif match.lastgroup == "open":
            first_open = match.start()
    if_broken = np.cumsum(starts_record) - 1 - len(prefix)
    indices = np.arange(len(prefix), len(roles))
    if_closed = if_broken[np.minimum(indices, first_open)]
    return {
        "if_broken": if_broken[indices],
        "if_closed": if_closed,
        "is_open": indices >= first_open,
    }


def _number_fragments(
    line_numbering: dict[str, np.ndarray], fragment_starts: np.ndarray
) -> pa.StructArray:
    fields = {name: values[fragment_starts] for name, values in line_numbering.items()}
    fragments_per_record = np.bincount(fields["if_broken"] + 1)
    fields["is_part"] = (fields["if_broken"] < 0) | (
        fragments_per_record[fields["if_broken"] + 1] > 1
    )
    return pa.StructArray.from_arrays(fields.values(), fields)


def _resolve_block_states(fragments_df: DataFrame) -> DataFrame:
    """Return each block's start and end quote states (`starts_inside`, `gets_closed`) and offset (`records_before`)."""

    def aggregate_end_state(state: str) -> Column:
        return F.struct(
            *(
                F.max(f"{state}.{name}").alias(name)
                for name in fragments_df.schema[state].dataType.names
            )
        )

    summaries = fragments_df.groupBy(*BLOCK_KEY).agg(
        *(aggregate_end_state(state).alias(state) for state in START_STATE_PREFIXES),
        (F.min("inside.if_broken") < 0).alias("closes"),
    )
    schema = "file_name string, block bigint, starts_inside boolean, gets_closed boolean, records_before bigint"
    return summaries.groupBy("file_name").applyInArrow(
        _resolve_file_block_states, schema
    )


def _resolve_file_block_states(summaries: pa.Table) -> pa.Table:
    summaries = summaries.sort_by("block")
    starts_inside, end_states = [False], []
    for block in summaries.to_pylist():
        end_states.append(block["inside" if starts_inside[-1] else "outside"])
        starts_inside.append(end_states[-1]["is_open"])

    gets_closed = [False] * len(end_states)
    for index, closes_quote in reversed(
        list(enumerate(summaries["closes"].to_pylist()))[1:]
    ):
        stays_open = end_states[index]["if_closed"] < 0
        gets_closed[index - 1] = closes_quote or stays_open and gets_closed[index]
    record_counts = [
        1 + state["if_closed" if is_closed else "if_broken"]
        for state, is_closed in zip(end_states, gets_closed)
    ]
    return pa.table(
        {
            **{name: summaries[name] for name in BLOCK_KEY},
            "starts_inside": starts_inside[:-1],
            "gets_closed": gets_closed,
            "records_before": np.cumsum(record_counts) - record_counts,
        }
    )
