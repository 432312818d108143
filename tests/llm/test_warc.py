"""WARC read and write tests using synthetic, deliberately corrupted archives."""

import base64
import gzip
import hashlib
import io
from datetime import datetime

import pytest

from guildhall.llm import queries
from guildhall.llm.warc import (
    get_quarantined_gaps,
    read_archives,
    resolve_revisits,
    write_archives,
)
from guildhall.llm.warc_format import (
    Gap,
    gzip_member,
    serialize_record,
    recover_records,
)
from tests.llm.corpus import create_pages_df, prose, with_conflicting_columns
from tests.support import sort_rows, values

FETCHED_AT = datetime(2024, 1, 1)
WARC_HEADERS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x:1>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
PAYLOADS = [b"first", b"looks like WARC/1.1\r\n and \x1f\x8b\x08\r\n\r\n inside", b""]


def read(content):
    return [
        entry if isinstance(entry, Gap) else entry.payload
        for entry in recover_records(io.BytesIO(content))
    ]


@pytest.mark.parametrize("wrap", [bytes, gzip_member])
def test_corruption_at_any_offset_does_not_affect_adjacent_records(wrap):
    first, middle, last = (
        wrap(serialize_record(WARC_HEADERS, payload)) for payload in PAYLOADS
    )
    assert read(first + middle + last) == PAYLOADS
    for offset in range(1, len(middle)):
        flipped = (
            middle[:offset] + bytes([middle[offset] ^ 0x55]) + middle[offset + 1 :]
        )
        for corrupted in (flipped, middle[:offset], middle[offset:]):
            before, entry, after = read(first + corrupted + last)
            assert (before, after) == (PAYLOADS[0], PAYLOADS[2])
            assert entry == PAYLOADS[1] or (entry.offset, entry.length) == (
                len(first),
                len(corrupted),
            )


def test_handles_boundary_gaps_oversized_content_length_and_single_member_gzip():
    record = serialize_record(WARC_HEADERS, b"x")
    bad_length_record = record.replace(
        b"Content-Length: 1", b"Content-Length: 999999999999"
    )
    assert read(bytes(20_000) + record + bad_length_record) == [
        Gap(0, 20_000, "no version line"),
        b"x",
        Gap(
            20_000 + len(record),
            len(bad_length_record),
            "the block does not end where its length says",
        ),
    ]
    assert read(gzip.compress(record * 3)) == [b"x"] * 3
    assert read(b"") == []


def test_edge_case_pages_round_trip_with_payload_deduplication(spark, tmp_path):
    long_text = prose(300_000, 1)
    rows = [
        (1, "u", "é"),
        (9, "a b\r\n", "é"),
        (None, None, "é"),
        (2, "u", None),
        (3, "u", ""),
        *[(4, "u", long_text)] * 2,
    ]
    archive_dir = str(tmp_path / "with space")
    write_archives(
        with_conflicting_columns(
            create_pages_df(spark, rows), "payload", "content", "page"
        ),
        archive_dir,
        FETCHED_AT,
    )
    records_df = resolve_revisits(read_archives(spark, archive_dir))
    assert values(
        records_df, "page_id", "url", "record_type", "refers_to", "payload"
    ) == [
        (None, "about:blank", "revisit", 9, "é".encode()),
        (1, "u", "revisit", 9, "é".encode()),
        (2, "u", "revisit", 3, b""),
        (3, "u", "response", None, b""),
        *[(4, "u", "response", None, long_text.encode())] * 2,
        (9, "a%20b%0D%0A", "response", None, "é".encode()),
    ]


def test_files_roll_over_and_corrupt_records_are_quarantined(spark, tmp_path):
    rows = [(page_id, "u", "same") for page_id in range(20)]
    write_archives(
        create_pages_df(spark, rows).coalesce(1),
        str(tmp_path),
        FETCHED_AT,
        min_revisit_bytes=5,
        file_bytes=2_000,
    )
    files = sorted(tmp_path.iterdir(), key=lambda file: -file.stat().st_size)
    assert (
        len(files) > 2
        and sum(gzip.decompress(file.read_bytes()).count(b"same") for file in files)
        == 20
    )
    content = files[0].read_bytes()
    files[0].write_bytes(content[:50] + content[60:])
    entries_df = read_archives(spark, str(tmp_path))
    (gap,) = get_quarantined_gaps(entries_df).collect()
    assert gap.file.endswith(files[0].name) and gap.offset == 0
    assert (
        content[gap.gap_bytes + 10 :].startswith(b"\x1f\x8b")
        and resolve_revisits(entries_df).count() == 19
    )


def test_empty_input(spark, tmp_path):
    write_archives(create_pages_df(spark, []), str(tmp_path / "new"), FETCHED_AT)
    assert resolve_revisits(read_archives(spark, str(tmp_path / "new"))).collect() == []


def test_archive_index_lists_every_page_with_its_digest(spark, sample_dir):
    pages_df = queries.read_table(spark, sample_dir, "pages")
    payloads = [
        (page_id, (html or "").encode())
        for page_id, html in values(pages_df, "page_id", "html")
    ]
    canonical_ids = {payload: page_id for page_id, payload in payloads}
    assert values(queries.archive_index(spark, sample_dir)) == sort_rows(
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if canonical_ids[payload] == page_id
            else ("revisit", canonical_ids[payload])
        )
        for page_id, payload in payloads
    )
