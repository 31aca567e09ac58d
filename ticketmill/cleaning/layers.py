"""Medallion layers as views over a data directory, for reports that need no persisted tables.

Spark's column pruning means that only the rules for the columns a report reads are evaluated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, substring_index

from ticketmill.cleaning import identity
from ticketmill.cleaning.records import add_bronze_columns, to_bronze
from ticketmill.cleaning.tickets import CleanedTable, Cleaner
from ticketmill.functions import hashes
from ticketmill.functions.text import empty_as_null, is_blank
from ticketmill.operators.sieve import SplitBlockBloomFilter, should_prefilter
from ticketmill.schemas import DELIVERY_ORDER
from ticketmill.sources.datasets import read_input


def build_cleaner(spark: SparkSession, data_dir: str) -> Cleaner:
    """Build a cleaner with the default rules and the data directory's submitter aliases."""
    return Cleaner(read_input(spark, data_dir, "submitter_aliases"))


def bronze_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated raw records with lineage columns."""
    return to_bronze(read_input(spark, data_dir, "raw_tickets"))


def silver_view(
    spark: SparkSession, data_dir: str, cleaner: Cleaner | None = None
) -> DataFrame:
    """Return the cleaned tickets."""
    records = read_input(spark, data_dir, "raw_tickets")
    id_mapping = identity.number_blank_ids(
        _filter_and_deduplicate(records.filter(_may_collide_with_blank_id()))
    )
    deduplicate = (
        _filter_and_deduplicate_large
        if should_prefilter(spark, records.count())
        else _filter_and_deduplicate
    )
    tickets = identity.replace_blank_ids(deduplicate(records), id_mapping)
    return (cleaner or build_cleaner(spark, data_dir)).clean(tickets)


def silver_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned tickets without ids, avoiding the extra pass that numbers blank ids."""
    tickets = _filter_and_deduplicate(read_input(spark, data_dir, "raw_tickets")).drop(
        "ticket_id"
    )
    return build_cleaner(spark, data_dir).clean(tickets)


def dashboard_view(
    spark: SparkSession, data_dir: str, fill_ids: bool = False, **measures: Column
) -> CleanedTable:
    """Return leniently cleaned tickets for the dashboard, whose charts do not need ids."""
    records = read_input(spark, data_dir, "raw_tickets")
    cleaner = build_cleaner(spark, data_dir)
    return cleaner.clean_leniently(records, DELIVERY_ORDER, fill_ids, **measures)


def _filter_and_deduplicate(records: DataFrame) -> DataFrame:
    return identity.first_of_each_id(identity.drop_junk(to_bronze(records)))


def _filter_and_deduplicate_large(records: DataFrame) -> DataFrame:
    """Like :func:`_filter_and_deduplicate`, but shuffle only potential hash or id duplicates.

    Both kinds of duplicate share their hash input up to the first separator, so that prefix is the
    Bloom filter key.
    """
    id_hash_input = coalesce(
        empty_as_null(col("ticket_id")), lit(hashes.NULL_PLACEHOLDER)
    )
    id_prefix = substring_index(id_hash_input, hashes.SEPARATOR, 1)
    duplicate_filter = SplitBlockBloomFilter.of_repeats(
        records.select(id_prefix)
    ).stored()
    unique = identity.drop_junk(
        add_bronze_columns(duplicate_filter.passed(records, [id_prefix]))
    )
    deduplicated = _filter_and_deduplicate(
        duplicate_filter.caught(records, [id_prefix])
    )
    return unique.withColumn("ticket_id", identity.claimed_id()).unionByName(
        deduplicated
    )


def _may_collide_with_blank_id() -> Column:
    """Match records with a blank id, and any record that could share a row hash with one.

    Only these affect which blank ids are kept, so numbering can skip deduplicating the rest.
    """
    id_prefix = substring_index("ticket_id", hashes.SEPARATOR, 1)
    return is_blank(id_prefix) | (id_prefix == hashes.NULL_PLACEHOLDER)
