"""Write pages to WARC archives and read them back, with recovery from corrupt data.

Tasks stream files through Arrow file systems, so memory use depends on record size rather than archive size.
"""

from __future__ import annotations

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from guildhall.llm.steps import SLICE_BYTES, StepMaterializer, slice_batches
from guildhall.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    recover_records,
    format_sha1_digest,
)
from guildhall.llm.words import to_strings
from guildhall.sources.files import Folder, TemporaryFolder
from guildhall.tasks import Batches, Columns, map_batches

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
ENTRY_COLUMN_TYPES = {
    "file": "string",
    "offset": "long",
    "record_type": "string",
    "record_id": "string",
    "date": "string",
    "url": "string",
    "page_id": "string",
    "refers_to_record": "string",
    "payload_digest": "string",
    "payload_bytes": "long",
    "payload": "binary",
    "damage": "string",
    "gap_bytes": "long",
}
ENTRY_BYTES = 500


class Capture(NamedTuple):
    """A page ready to be written as a WARC record. Revisits have `original_name` set and an empty payload."""

    page_id: str | None
    url: str | None
    name: str
    original_name: str | None
    original_url: str | None
    sha1: bytes
    size: int
    payload: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime,
    min_revisit_bytes: int = 0,
    file_bytes: int = 1 << 30,
) -> None:
    """Write one record per row of `pages` to new `.warc.gz` files in `folder`, each up to about `file_bytes` in size.

    The payload is `html` encoded as UTF-8, or empty if null. Identical payloads of at least `min_revisit_bytes` are
    deduplicated: the page with the largest id is stored as a response and the others as revisits of it. Null ids sort
    lowest. Ties on id go to the greater URL, and rows that tie on both are all stored. A null URL becomes
    `about:blank`, and whitespace in URLs is percent-encoded. A timezone-naive `fetched_at` is treated as UTC.

    Files are staged and committed only after all tasks succeed, using only the output of accepted task attempts.
    Executor loss and speculative execution therefore cannot produce duplicate records.
    """
    spark = pages.sparkSession
    date = (fetched_at.astimezone(UTC) if fetched_at.tzinfo else fetched_at).strftime(
        "%Y-%m-%dT%H:%M:%SZ"
    )
    staging_dir = TemporaryFolder(spark, folder)
    filesystem, target_path = _resolve_filesystem(Folder(spark, folder).path)
    filesystem.create_dir(_resolve_filesystem(staging_dir.path)[1])
    try:
        with StepMaterializer(spark) as materializer:
            write_partition = partial(_write_files, staging_dir.path, date, file_bytes)
            staged_files = map_batches(
                _build_captures(pages, date, min_revisit_bytes, materializer),
                write_partition,
                "draft string",
            ).collect()
        for (staged_path,) in staged_files:
            filesystem.move(
                staged_path,
                f"{target_path}/pages-{staged_path.rpartition('/')[2]}.warc.gz",
            )
    finally:
        staging_dir.remove()


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the `.warc` and `.warc.gz` files in `folder`, returning one row per valid record or corrupt byte range.

    Every row has a `file` and an `offset`. Records include their header fields and payload, which is the body for HTTP
    messages and the whole block otherwise. With `payloads=False`, the payload is null but still verified. Corrupt
    ranges have the reason in `damage` and the length in `gap_bytes`. An empty folder returns no rows.
    """
    paths = (
        spark.read.format("binaryFile")
        .load(folder, pathGlobFilter="*.{warc,warc.gz}")
        .select("path")
    )
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in ENTRY_COLUMN_TYPES.items()
    )
    entries = map_batches(paths, partial(_read_files, payloads), schema)
    return entries.withColumns(
        {
            "page_id": F.col("page_id").try_cast("long"),
            "date": F.try_to_timestamp("date"),
        }
    )


def get_quarantined_gaps(entries: DataFrame) -> DataFrame:
    """Return `file`, `offset`, `gap_bytes` and `damage` for each byte range that `read_archives` could not read."""
    return entries.filter(F.col("damage").isNotNull()).select(
        "file", "offset", "gap_bytes", "damage"
    )


def resolve_revisits(entries: DataFrame) -> DataFrame:
    """Return responses and revisits, adding the original response's payload and page id (`refers_to`) to each revisit.

    If the response is missing, the revisit keeps its digest and the joined columns are null. `entries` is scanned
    several times, so materialise it first.
    """
    entries = entries.drop("damage", "gap_bytes")
    responses = entries.filter(F.col("record_type") == "response")
    revisits = entries.filter(F.col("record_type") == "revisit").drop(
        "payload", "payload_bytes"
    )
    originals = responses.select(
        F.col("record_id").alias("refers_to_record"),
        F.col("page_id").alias("refers_to"),
        "payload",
        "payload_bytes",
    ).join(
        revisits.select("refers_to_record").distinct(), "refers_to_record", "left_semi"
    )
    originals = StepMaterializer(entries.sparkSession).keep(
        originals.dropDuplicates(["refers_to_record"])
    )
    return responses.unionByName(
        revisits.join(originals, "refers_to_record", "left"), allowMissingColumns=True
    )


def _build_captures(
    pages: DataFrame, date: str, min_revisit_bytes: int, materializer: StepMaterializer
) -> DataFrame:
    """Build one row of `Capture` fields per page."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    # WARC headers use SHA-1 by convention, but it is vulnerable to collision attacks, so deduplicate on SHA-256.
    pages = pages.select(
        F.struct(F.col("page_id").cast("long").alias("id"), "url").alias("page"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    duplicate_groups = (
        pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )

    def build_record_hash(page_column: str) -> Column:
        return F.md5(F.concat(F.lit(date), F.to_json(page_column), F.hex("content")))

    is_revisit = F.col("original").isNotNull() & ~F.col("page").eqNullSafe(
        F.col("original")
    )
    return pages.join(materializer.keep(duplicate_groups), "content", "left").select(
        F.col("page.id").cast("string").alias("page_id"),
        "page.url",
        build_record_hash("page").alias("name"),
        F.when(is_revisit, build_record_hash("original")).alias("original_name"),
        F.col("original.url").alias("original_url"),
        F.unhex(F.sha1("payload")).alias("sha1"),
        F.length("payload").alias("size"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Batches
) -> Iterator[Columns]:
    filesystem, path = _resolve_filesystem(folder)
    captures = chain.from_iterable(
        map(Capture, *(to_strings(batch[field]) for field in Capture._fields))
        for batch in slice_batches(batches, "payload")
    )
    members = (gzip_member(_serialize_capture(capture, date)) for capture in captures)
    for first_member in members:
        staged_path = f"{path}/{uuid.uuid4().hex}"
        with filesystem.open_output_stream(
            staged_path, compression=None, buffer_size=1 << 20
        ) as file:
            for member in chain([first_member], members):
                file.write(member)
                if file.tell() >= file_bytes:
                    break
        yield {"draft": [staged_path]}


def _serialize_capture(capture: Capture, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if capture.original_name else "response",
        "WARC-Record-ID": _format_record_id(capture.name),
        "WARC-Date": date,
        "WARC-Target-URI": _format_target_uri(capture.url),
        "WARC-Payload-Digest": format_sha1_digest(capture.sha1),
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": capture.page_id,
    }
    if capture.original_name:
        fields |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(capture.original_name),
            "WARC-Refers-To-Target-URI": _format_target_uri(capture.original_url),
            "WARC-Refers-To-Date": date,
        }
    return serialize_record(
        fields, HTTP_HEADER_TEMPLATE % capture.size + capture.payload
    )


def _format_record_id(record_hash: str) -> str:
    return f"<{uuid.UUID(record_hash, version=3).urn}>"


def _format_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _read_files(payloads: bool, batches: Batches) -> Iterator[Columns]:
    rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        filesystem, path = _resolve_filesystem(uri)
        with io.BufferedReader(filesystem.open_input_file(path), 1 << 20) as file:
            for record_or_gap in recover_records(file):
                rows.append(
                    {"file": uri, "offset": record_or_gap.offset}
                    | _to_entry(record_or_gap, payloads)
                )
                buffered_bytes += ENTRY_BYTES + len(rows[-1].get("payload") or b"")
                if buffered_bytes >= SLICE_BYTES:
                    yield {
                        name: [row.get(name) for row in rows]
                        for name in ENTRY_COLUMN_TYPES
                    }
                    rows, buffered_bytes = [], 0
    yield {name: [row.get(name) for row in rows] for name in ENTRY_COLUMN_TYPES}


def _to_entry(record_or_gap: Record | Gap, payloads: bool) -> dict:
    if isinstance(record_or_gap, Gap):
        return {"damage": record_or_gap.reason, "gap_bytes": record_or_gap.length}
    return {
        "record_type": record_or_gap.fields["warc-type"],
        "record_id": record_or_gap.fields["warc-record-id"],
        "date": record_or_gap.fields["warc-date"],
        "url": record_or_gap.fields.get("warc-target-uri"),
        "page_id": record_or_gap.fields.get("page-id"),
        "refers_to_record": record_or_gap.fields.get("warc-refers-to"),
        "payload_digest": record_or_gap.fields.get("warc-payload-digest"),
        "payload_bytes": len(record_or_gap.payload),
        "payload": record_or_gap.payload if payloads else None,
    }


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", uri), safe="/:@"))
