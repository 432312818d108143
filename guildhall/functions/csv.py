"""Parse the sites' CSV dialect and strictly convert fields to typed values.

Fields are comma-separated and may be enclosed in double quotes, with embedded quotes escaped by doubling.
Backslashes are literal characters, as are quotes inside an unquoted field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers prevent a stack overflow when matching long fields.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_NEXT_FIELD_PATTERN = rf',"?((?<="){_QUOTED_CONTENT_PATTERN}(?="(?:,|\z))|(?<=,)[^,]*+)'
_COMPLETE_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}"|[^",][^,]*+)?+'
_INCOMPLETE_RECORD_PATTERN = (
    rf'^(?:{_COMPLETE_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_COMPLETE_RECORD_PATTERN = (
    rf"^(?:{_COMPLETE_FIELD_PATTERN},)*+{_COMPLETE_FIELD_PATTERN}\z"
)

# Accepted format for each type. Spark's casts alone would also allow padding, signs and partial dates.
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TYPE_PATTERNS = {
    "bigint": r"\d+",
    "decimal(12,2)": r"\d{1,10}(\.\d\d?)?",
    "date": _DATE_PATTERN,
    "timestamp_ntz": _DATE_PATTERN + r" \d\d:\d\d:[0-5]\d",
}


def split_fields(record: Column) -> Column:
    """Split a record into string fields, with fast paths for the common cases of no quotes or no escaped quotes."""
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(_NEXT_FIELD_PATTERN)
    )
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(~record.contains('""'), raw_fields)
        .otherwise(
            F.transform(
                raw_fields, lambda field: F.replace(field, F.lit('""'), F.lit('"'))
            )
        )
    )


def ends_inside_quotes(text: Column) -> Column:
    """Check whether a partial record has valid quoting so far and ends inside a quoted field."""
    return text.rlike(_INCOMPLETE_RECORD_PATTERN)


def has_valid_quoting(record: Column) -> Column:
    """Check whether every quoted field ends with its closing quote."""
    return ~record.contains('"') | record.rlike(_COMPLETE_RECORD_PATTERN)


def parse_field(field_sql: str, data_type: str) -> Column:
    """Parse the value of the SQL expression `field_sql` as `data_type`. Returns null if it is empty or invalid."""
    if data_type == "string":
        return F.expr(f"CASE WHEN {field_sql} <> '' THEN {field_sql} END")
    if data_type not in _TYPE_PATTERNS:
        return F.expr(f"try_cast(nullif({field_sql}, '') AS {data_type})")
    return F.expr(
        rf"CASE WHEN {field_sql} RLIKE r'^{_TYPE_PATTERNS[data_type]}\z' THEN try_cast({field_sql} AS {data_type}) END"
    )
