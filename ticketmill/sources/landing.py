"""File naming convention for recording delivery times in a landing directory.

Names have a timestamp prefix, as in ``20250701T013000.000000__tickets.csv``, followed by the
percent-encoded original name. Files without a prefix use the load time as their delivery time.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    regexp_replace,
    replace,
    substr,
    substring_index,
    translate,
    try_url_decode,
    url_decode,
    url_encode,
    when,
)

from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.session import utc_now

_TIMESTAMP_SEPARATOR = "__"
_TIMESTAMP_PATTERN = r"^(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:\.\d{1,6})?)"


def build_landing_name(file_name: Column, delivered_at: Column) -> Column:
    """Build the timestamp-prefixed name for a plain-text file in the landing directory."""
    prefix = translate(delivered_at.cast("string"), " -:", "T")
    # Also encode "*" and ".", so the name is not mistaken for a glob pattern or a compressed file.
    encoded_name = url_encode(file_name)
    for character in "*.":
        encoded_name = replace(
            encoded_name, lit(character), lit(f"%{ord(character):X}")
        )
    return concat(prefix, lit(_TIMESTAMP_SEPARATOR), encoded_name)


def with_delivery_metadata(
    df: DataFrame, file_col: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Replace Spark's ``_metadata.file_name`` value in ``file_col`` with the original file name,
    and add ``delivered_at``."""
    # Spark reports URI-encoded file names, in which "+" is a literal plus rather than a space.
    decoded_df = df.withColumn(
        file_col, url_decode(replace(file_col, lit("+"), lit("%2B")))
    )

    landing_name = col(file_col)
    prefix = when(
        landing_name.rlike(_TIMESTAMP_PATTERN + _TIMESTAMP_SEPARATOR),
        substring_index(landing_name, _TIMESTAMP_SEPARATOR, 1),
    )
    original_name = try_url_decode(
        substr(landing_name, length("_stamp") + len(_TIMESTAMP_SEPARATOR) + 1)
    )
    timestamp = regexp_replace(
        "_stamp", _TIMESTAMP_PATTERN, "$1-$2-$3 $4:$5:$6"
    ).try_cast("timestamp_ntz")
    return (
        decoded_df.withColumn("_stamp", prefix)
        .withColumn(
            "delivered_at",
            coalesce(timestamp, timestamp_ntz_literal(loaded_at or utc_now())),
        )
        .withColumn(file_col, coalesce(original_name, landing_name))
        .drop("_stamp")
    )
