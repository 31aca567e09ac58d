"""Queries for inspecting raw records and uploaded files before ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.operators.sampling import first_rows
from ticketmill.schemas import DELIVERY_ORDER, TICKET_FIELDS
from ticketmill.sources.datasets import read_input
from ticketmill.sources.uploads import infer_column_types, track_header_drift


def preview_rows(spark: SparkSession, data_dir: str, size: int = 100) -> DataFrame:
    """Return the first ``size`` records in arrival order."""
    preview_df = first_rows(
        read_input(spark, data_dir, "raw_tickets"), DELIVERY_ORDER, size
    )
    return preview_df.select("position", "source_file", "record_no", *TICKET_FIELDS)


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each uploaded file."""
    return infer_column_types(read_input(spark, data_dir, "ticket_files"))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report added and missing columns in uploads, and when each change first appeared."""
    return track_header_drift(read_input(spark, data_dir, "ticket_files"))
