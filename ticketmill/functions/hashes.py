"""Row hashes: the SHA-256 of a record's fields, concatenated without escaping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, sha2, transform, when

from ticketmill.functions.columns import built_once

# The field delimiter and the placeholder for null or empty fields in the hash input.
SEPARATOR = "|"
NULL_PLACEHOLDER = "None"


@built_once
def hash_of_columns(names: tuple[str, ...]) -> Column:
    """Compute the row hash from the named string columns."""
    return _digest(*(_to_hash_input(col(name)) for name in names))


def hash_array(fields: Column) -> Column:
    """Compute the row hash from an array of fields."""
    return _digest(transform(fields, _to_hash_input))


def _to_hash_input(field: Column) -> Column:
    return when(field != "", field).otherwise(NULL_PLACEHOLDER)


def _digest(*fields: Column) -> Column:
    return sha2(concat_ws(SEPARATOR, *fields), 256)
