"""Convert raw records to bronze rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from ticketmill.functions.hashes import hash_of_columns
from ticketmill.functions.text import empty_as_null
from ticketmill.operators.dedup import first_per_key
from ticketmill.operators.projections import transform_columns
from ticketmill.schemas import ARRIVAL_ORDER, TICKET_FIELDS


def add_bronze_columns(records: DataFrame, row_hash: Column | None = None) -> DataFrame:
    """Project records to the bronze schema: ticket fields (empty strings as null) and lineage.

    ``records`` must contain the ticket fields, ``source_file``, ``record_no`` and ``delivered_at``.
    ``row_hash`` defaults to a hash of the ticket fields.
    """
    if row_hash is None:
        row_hash = hash_of_columns(TICKET_FIELDS)
    hashed = records.withColumn("_row_hash", row_hash)
    return transform_columns(
        hashed, dict.fromkeys(TICKET_FIELDS, [empty_as_null])
    ).select(
        *TICKET_FIELDS,
        col("source_file").alias("_source_file"),
        col("delivered_at").alias("_ingested_at"),
        "_row_hash",
        col("record_no").alias("_raw_row_number"),
        col("delivered_at").cast("date").alias("_ingest_date"),
    )


def to_bronze(records: DataFrame) -> DataFrame:
    """Return the bronze rows for an initial load of ``records``, deduplicated by row hash."""
    return first_per_key(add_bronze_columns(records), ["_row_hash"], ARRIVAL_ORDER)
