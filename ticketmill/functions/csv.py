"""CSV parsing and serialization for cases where Spark's CSV functions are lossy.

``from_csv`` requires one schema for all rows and cannot distinguish a short record from one with
trailing empty fields, and ``to_csv`` trims surrounding whitespace.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

_BYTE_ORDER_MARK = "\ufeff"

# Possessive quantifiers prevent backtracking, so long fields cannot overflow the stack.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+[^,\r\n]*+'
_RECORD_PATTERN = (
    rf"(?!\A{_BYTE_ORDER_MARK})(?=[^\r\n]){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
)
_CONTENT_AFTER_COMMA_PATTERN = rf',"?+((?<="){_QUOTED_CONTENT_PATTERN}|[^,]*+)'


def split_records(content: Column) -> Column:
    """Split file content into records, keeping the header and skipping any BOM or empty lines."""
    return regexp_extract_all(content, lit(_RECORD_PATTERN), 0)


def first_record(content: Column) -> Column:
    """Return the first record, or an empty string, without parsing the rest of the file."""
    return regexp_extract(content, _RECORD_PATTERN, 0)


def split_fields(record: Column) -> Column:
    """Split a CSV record into unquoted fields."""
    fields = regexp_extract_all(
        concat(lit(","), record), lit(_CONTENT_AFTER_COMMA_PATTERN), 1
    )
    return (
        when(~record.contains('"'), split(record, ","))
        .when(~record.contains('""'), fields)
        .otherwise(transform(fields, lambda field: replace(field, lit('""'), lit('"'))))
    )


def join_fields(fields: Iterable[Column]) -> Column:
    """Serialize fields as a CSV record, preserving every character. Nulls become empty fields."""
    return concat_ws(",", *(coalesce(_quote_field(field), lit("")) for field in fields))


def _quote_field(field: Column) -> Column:
    quote = lit('"')
    return concat(quote, replace(field.cast("string"), quote, lit('""')), quote)
