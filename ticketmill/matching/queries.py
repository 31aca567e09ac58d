"""Queries that find duplicates and spelling variants in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.cleaning.identity import drop_junk
from ticketmill.cleaning.layers import bronze_view
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.functions.hashes import hash_of_columns
from ticketmill.matching.incidents import group_incidents
from ticketmill.matching.screening import RowHashBloomFilter
from ticketmill.matching.spellings import cluster_similar_labels, propose_aliases
from ticketmill.operators.dedup import get_new_records
from ticketmill.schemas import TICKET_FIELDS
from ticketmill.sources.datasets import read_input
from ticketmill.sources.uploads import ticket_records
from ticketmill.sources.warehouse import Warehouse


def duplicate_ticket_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records by incident, including re-exports and resubmissions under a new id."""
    return group_incidents(drop_junk(bronze_view(spark, data_dir)))


def label_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled category labels so that each cluster can be reviewed as a whole."""
    return cluster_similar_labels(bronze_view(spark, data_dir))


def submitter_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose aliases by matching names written with an initial to full names seen in tickets."""
    aliases = read_input(spark, data_dir, "submitter_aliases")
    return propose_aliases(bronze_view(spark, data_dir), aliases)


def unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first upload of each record that is absent from the help desk exports."""
    existing = _read_raw_records(spark, data_dir).withColumnRenamed(
        "_row_hash", "row_hash"
    )
    order_by = ("ingested_at", "file_name", "record_no")
    new_records = get_new_records(
        _read_uploaded_records(spark, data_dir), existing, "row_hash", order_by
    )
    return new_records.select("file_name", "record_no", "row_hash")


def approx_unseen_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each uploaded record against a persisted Bloom filter of bronze row hashes."""
    bloom_filter = RowHashBloomFilter(Warehouse.scratch(spark))
    bloom_filter.rebuild(_read_raw_records(spark, data_dir))
    return bloom_filter.screen(
        _read_uploaded_records(spark, data_dir).drop("ingested_at"), "row_hash"
    )


def _read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_bronze_columns(read_input(spark, data_dir, "raw_tickets"))


def _read_uploaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return ticket_records(read_input(spark, data_dir, "ticket_files")).select(
        "file_name",
        "record_no",
        "ingested_at",
        hash_of_columns(TICKET_FIELDS).alias("row_hash"),
    )
