"""Queries that apply each cleaning rule in isolation to the raw records in a data directory.

Records are keyed by ``source_file`` and ``record_no``, so a result can be joined back to the input
to inspect what the rule changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count_if, isnotnull, lit, when

from ticketmill.cleaning import identity, rules
from ticketmill.cleaning.layers import bronze_view, dashboard_view
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.columns import zero_if_null, sum_if
from ticketmill.functions.hashes import hash_of_columns
from ticketmill.functions.text import empty_as_null
from ticketmill.functions.times import format_year_month, week_start
from ticketmill.operators.dedup import first_with_count
from ticketmill.operators.projections import cast_decimals_to_double
from ticketmill.schemas import ARRIVAL_ORDER, DELIVERY_ORDER, TICKET_FIELDS
from ticketmill.sources.datasets import read_input

_RECORD_KEY = ("source_file", "record_no")


def _records(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return read_input(spark, data_dir, "raw_tickets").select(*_RECORD_KEY, *fields)


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each record's row hash, which is the same for exact duplicates in any file."""
    records = read_input(spark, data_dir, "raw_tickets")
    return records.select(
        *_RECORD_KEY, hash_of_columns(TICKET_FIELDS).alias("row_hash")
    )


def ingest_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's lineage columns: source file, row number, ingestion time and hash."""
    return add_bronze_columns(read_input(spark, data_dir, "raw_tickets")).drop(
        *TICKET_FIELDS
    )


def dedup_by_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by row hash, returning the first occurrence and the number of occurrences."""
    hashes = read_input(spark, data_dir, "raw_tickets").select(
        *DELIVERY_ORDER, hash_of_columns(TICKET_FIELDS).alias("row_hash")
    )
    deduplicated = first_with_count(hashes, ["row_hash"], DELIVERY_ORDER, "deliveries")
    return deduplicated.select(*_RECORD_KEY, "row_hash", "deliveries")


def drop_junk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out test and system entries."""
    return identity.drop_junk(
        _records(spark, data_dir, "ticket_id", "submitted_by", "category")
    )


def dedup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by ticket id, returning the first record and the record count for each id."""
    records = _records(spark, data_dir, "delivered_at", "ticket_id", "status", "cost")
    records = records.withColumn("ticket_id", empty_as_null(col("ticket_id")))
    deduplicated = first_with_count(records, ["ticket_id"], DELIVERY_ORDER, "records")
    return deduplicated.select(*_RECORD_KEY, "ticket_id", "status", "cost", "records")


def synthetic_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's id, filling missing ids with sequential synthetic ones."""
    records = _records(spark, data_dir, "delivered_at", "ticket_id")
    return identity.fill_missing_ids(records, DELIVERY_ORDER).select(
        *_RECORD_KEY, "ticket_id", isnotnull("_synthetic_no").alias("is_synthetic")
    )


def repair_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix mis-encoded punctuation (mojibake) in the free-text fields."""
    return rules.repair_encoding(_records(spark, data_dir, *rules.FREE_TEXT_FIELDS))


def repair_swapped_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair records whose description was entered in the category field."""
    repaired = rules.repair_swapped_fields(
        _records(spark, data_dir, "category", "description")
    )
    return repaired.withColumnRenamed("_swapped", "swapped")


def normalize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's free-text category to one of the ten canonical categories."""
    return rules.normalize(_records(spark, data_dir, "category"))


def normalize_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's priority to one of the four standard levels."""
    return rules.normalize(_records(spark, data_dir, "priority"))


def standardize_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse creation and resolution timestamps from mixed formats."""
    return rules.normalize(_records(spark, data_dir, "created_at", "resolved_at"))


def time_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the reporting week and month from each record's creation time."""
    created_at = col("created_at")
    return rules.normalize(_records(spark, data_dir, "created_at")).select(
        *_RECORD_KEY,
        week_start(created_at).alias("week_start"),
        format_year_month(created_at).alias("created_month"),
    )


def clean_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse cost and SLA hours as numbers, converting placeholders and sentinel values to null."""
    return cast_decimals_to_double(
        rules.normalize(_records(spark, data_dir, "cost", "sla_hours"))
    )


def normalize_submitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each record's submitter to a canonical name."""
    aliases = read_input(spark, data_dir, "submitter_aliases")
    return rules.normalize_submitters(
        _records(spark, data_dir, "submitted_by"), aliases
    )


def clean_status_building(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove placeholder values from status and building, and derive ``is_resolved``."""
    return rules.derive_metrics(
        rules.normalize(_records(spark, data_dir, "status", "building"))
    )


def resolution_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute resolution time and SLA breach status, and flag records resolved before creation."""
    records = _records(spark, data_dir, "created_at", "resolved_at", "sla_hours")
    return rules.derive_metrics(rules.normalize(records)).select(
        *_RECORD_KEY,
        col("_temporal_anomaly").alias("temporal_anomaly"),
        col("resolution_hours").cast("double"),
        "is_sla_breached",
    )


def cleaning_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the data quality issues that remain in each record after cleaning."""
    cleaned = Cleaner().clean(read_input(spark, data_dir, "raw_tickets"))
    return cleaned.select(
        *_RECORD_KEY, array_join("_cleaning_flags", ",").alias("cleaning_flags")
    )


def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row counting the records a silver rebuild removes, fills, repairs and flags."""
    is_valid = isnotnull("ticket_id")
    # Group all junk under a null id, so the same pass also counts the dropped records.
    keyed = bronze_view(spark, data_dir).select(
        when(~identity.is_junk(), identity.claimed_id()).alias("ticket_id"),
        *ARRIVAL_ORDER,
        "category",
        "created_at",
        "resolved_at",
    )
    tickets = Cleaner().clean(
        first_with_count(keyed, ["ticket_id"], ARRIVAL_ORDER, "records")
    )
    return tickets.agg(
        zero_if_null(F.sum("records")).alias("rows_in"),
        count_if(is_valid).alias("rows_out"),
        sum_if(~is_valid, "records").alias("junk_removed"),
        # Bronze is already deduplicated by hash, so no exact duplicates reach silver.
        lit(0).cast("bigint").alias("hash_duplicates"),
        (sum_if(is_valid, "records") - count_if(is_valid)).alias(
            "ticket_id_duplicates"
        ),
        count_if(is_valid & identity.is_missing_id()).alias("null_ticket_ids_fixed"),
        count_if(is_valid & col("_swapped")).alias("category_swaps_fixed"),
        count_if(is_valid & col("_temporal_anomaly")).alias("temporal_anomalies"),
    )


def silver_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the dashboard's lenient cleaning directly to the raw records."""
    tickets = dashboard_view(spark, data_dir, fill_ids=True).tickets
    return cast_decimals_to_double(tickets).select(
        *_RECORD_KEY,
        *(name for name in TICKET_FIELDS if name != "sla_hours"),
        "cost_cleaned",
        "sla_hours",
        "resolution_hours",
        "is_sla_breached",
        "is_resolved",
    )
