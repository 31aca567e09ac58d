"""Small, deterministic samples of bronze for human and model review."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from ticketmill.cleaning.rules import normalize
from ticketmill.functions import csv
from ticketmill.functions.labels import unknown_if_missing
from ticketmill.operators.sampling import sample_stratified, sample_uniform
from ticketmill.schemas import TICKET_FIELDS


def sample_for_review(
    bronze_df: DataFrame, size: int = 200, csv_lines: int = 30
) -> DataFrame:
    """Return a uniform sample, with ``csv_line`` populated for the first ``csv_lines`` rows."""
    line = when(col("position") <= csv_lines, csv.join_fields(map(col, TICKET_FIELDS)))
    sample_df = sample_uniform(bronze_df, "_row_hash", size)
    return sample_df.select(
        "_row_hash", "position", *TICKET_FIELDS, line.alias("csv_line")
    )


def sample_by_category(bronze_df: DataFrame, rows_per_category: int = 18) -> DataFrame:
    """Sample equally from each canonical category, with weights to represent all of bronze."""
    raw_fields = struct("ticket_id", "category", "description").alias("as_stored")
    labelled_df = normalize(
        bronze_df.select("_row_hash", "category", raw_fields)
    ).select("_row_hash", "as_stored", unknown_if_missing("category").alias("stratum"))
    sample_df = sample_stratified(
        labelled_df, "_row_hash", "stratum", rows_per_category
    )
    return sample_df.select(
        "_row_hash", "stratum", "stratum_rows", "weight", "as_stored.*"
    )
