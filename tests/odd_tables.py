"""Generate random edge-case tables that satisfy only the data model's constraints.

Values are drawn from small pools so that ties, duplicates, nulls and conflicts are common. All names, addresses,
emails and malformed CSV values are synthetic.
"""

from __future__ import annotations

import csv
import io
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from guildhall.tables import ENTITIES, PRODUCT_EXTRACTS, SOURCES, Table

MAX_ID = 2**63 - 1
IDS = [-MAX_ID - 1, 0, MAX_ID, *range(1, 8)]
DAYS = [
    date(2020, 2, 29),
    date(2022, 12, 31),
    date(2023, 3, 31),
    date(2023, 4, 1),
    date(2023, 4, 30),
    date(2023, 10, 1),
]
LOAD_TIMES = [
    datetime(2023, 4, 1),
    datetime(2023, 7, 1),
    datetime(2023, 11, 20, 1, 2, 3, 4),
    datetime(2023, 11, 27),
]
LOG_TIMES = [
    datetime(2023, 11, 25) + timedelta(hours=hours)
    for hours in (0, 1, 2, 23, 24, 25, 48, 49)
]
# By code point U+FFFD sorts before the emoji; in UTF-16 it sorts after it.
TEXTS = [
    "",
    " ",
    "a",
    "A",
    " a",
    "Я",
    'say "hi", \\',
    '"',
    "two\nlines",
    "cr\r\nlf",
    "�",
    "🎁",
    "NULL",
]
VALUE_POOLS = {
    "order_id": [*IDS, *range(100, 300)],
    "customer_id": [*IDS, *range(100, 130)],
    "_id": IDS,
    "_date": DAYS,
    "_birthday": [date(1900, 1, 1), date(1984, 2, 29), date(2090, 6, 1)],
    "_status": [
        "done",
        "done",
        "done",
        "created",
        "in_progress",
        "delivery",
        "not_done",
        "Done",
        " In - Progress ",
        "",
    ],
    "_type": ["toys", "Toys", "toys ", "", "🎁", "�"],
    "_price": [Decimal(text) for text in ("0.00", "0.01", "19.90", "9999999999.99")],
    "_email": ["", "  ", "a@example.test", " A@example.test", "b@example.test"],
    "_at": LOG_TIMES,
    "load_dttm": LOAD_TIMES,
    "": TEXTS,
}
NON_NULLABLE_COLUMNS = ("changed_at", "received_at", "load_dttm")
MALFORMED_VALUES = [
    " 1",
    "+1",
    "007",
    "1\n",
    "1.",
    ".5",
    "1.234",
    "1e3",
    "٣",
    "2023-02-30",
    "2023-1-1",
    "2023-01-01 24:00:00",
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {}
    for source in SOURCES:
        rows = [
            _generate_row(rng, source)
            for _ in range(120 if "order_id" in source.types else 12)
        ]
        tables[source.name] = rows + rng.sample(rows, len(rows) // 6)
    tables["src3_orders"] += [
        _generate_row(rng, SOURCES[-1]) | {"order_id": rng.choice(IDS)}
        for _ in range(150)
    ]
    for entity in ENTITIES:
        ids = _get_value_pool(entity.key)
        tables[entity.table.name] = [
            _generate_row(rng, entity.table) | {entity.key: key}
            for key in rng.sample(ids, len(ids) * 3 // 4)
        ]
    tables["load_register"] = [
        {"id": 3 * i, "load_dttm": load_time}
        for i, load_time in enumerate(LOAD_TIMES[1:] * 2)
    ]
    tables["landing_records"] = [
        {
            "file_name": file_name,
            "record_no": file_index + 2 * record_index,
            "record_text": text,
        }
        for source in SOURCES
        for file_index, file_name in enumerate(_get_file_names(source))
        for record_index, text in enumerate(_generate_csv_records(rng, source))
    ]
    for rows in tables.values():
        rng.shuffle(rows)
    tables["product_extracts"] = [
        _generate_row(rng, PRODUCT_EXTRACTS) for _ in range(50)
    ] * 2
    return tables


def _get_value_pool(column: str) -> list:
    return next(pool for suffix, pool in VALUE_POOLS.items() if column.endswith(suffix))


def _generate_row(rng: random.Random, table: Table) -> dict:
    return {
        column: (
            rng.choice(_get_value_pool(column))
            if column in NON_NULLABLE_COLUMNS or rng.random() > 0.12
            else None
        )
        for column in table.columns
    }


def _get_file_names(source: Table) -> list[str]:
    """Return landing file names for a source. Site 1 gets only names that do not match the expected pattern."""
    invalid_names = [f"complete_{source.name}_2.CSV", f"completeX{source.name}_2.csv"]
    return (
        invalid_names
        if source.site == 1
        else [f"complete_{source.name}_2{suffix}.csv" for suffix in ("", "a", " b+")]
        + invalid_names
    )


def _generate_csv_records(rng: random.Random, source: Table) -> list[str]:
    header = (
        rng.sample(source.columns, len(source.columns))
        if rng.random() < 0.5
        else source.columns
    )
    if rng.random() < 0.3:
        header.pop()
    for extra_column in rng.sample(
        ["remark, free", " order_id", "product_price", "changed_at"], rng.randrange(3)
    ):
        if extra_column not in source.columns:
            header.insert(rng.randrange(len(header)), extra_column)
    rows = [header, header, [""] * len(header), [""] * len(header) + ["surplus"]]
    for _ in range(25):
        row = _generate_row(rng, source)
        fields = [
            rng.choice(MALFORMED_VALUES) if rng.random() < 0.03 else row.get(column)
            for column in header
        ]
        rows.append(
            rng.choice([fields, fields, fields, fields[:-2], [*fields, "surplus"]])
        )
    return [
        format_csv_record(row, rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]))
        for row in rows
    ] + [""]


def format_csv_record(fields: list, quoting: int = csv.QUOTE_MINIMAL) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")
