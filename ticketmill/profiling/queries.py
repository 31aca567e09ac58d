"""Profiling and sampling queries over a data directory's bronze and silver layers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.cleaning.layers import bronze_view, silver_facts
from ticketmill.profiling import approximate, exact, samples, stored
from ticketmill.schemas import ARRIVAL_ORDER
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import read_input
from ticketmill.sources.warehouse import Warehouse


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null counts and exact distinct counts for every ticket field."""
    return exact.profile_columns(bronze_view(spark, data_dir))


def profile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top values of low-cardinality fields and the earliest values of other fields."""
    return exact.get_typical_values(bronze_view(spark, data_dir), ARRIVAL_ORDER)


def value_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ID, timestamp and amount formats to identify those that need a cleaning rule."""
    columns = ("ticket_id", "created_at", "resolved_at", "cost", "sla_hours")
    return exact.count_value_patterns(bronze_view(spark, data_dir), columns)


def column_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each field's type and flag fields that contain PII."""
    aliases_df = read_input(spark, data_dir, "submitter_aliases")
    return exact.tag_columns(bronze_view(spark, data_dir), aliases_df)


def rejected_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequently rejected values, to show which cleaning rules to extend."""
    return exact.count_rejections(bronze_view(spark, data_dir))


def profile_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return a profile per load month to track null rate drift and new values."""
    return stored.refresh_monthly_profiles(
        Warehouse.scratch(spark), bronze_view(spark, data_dir)
    )


def dataset_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of summary statistics on silver to inform gold table design."""
    return exact.describe_tickets(silver_facts(spark, data_dir))


def seeded_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 200 bronze rows, with CSV lines for the first 30."""
    return samples.sample_for_review(bronze_view(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic bronze sample that covers every category, including rare ones."""
    bronze_df = bronze_view(spark, data_dir).select(
        "_row_hash", "ticket_id", "category", "description"
    )
    return samples.sample_by_category(materialize(bronze_df))


def sampled_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each field's null and placeholder rates from a 10,000-row sample."""
    return approximate.profile_sample(bronze_view(spark, data_dir), "_row_hash")


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an HLL sketch per field and month, and use the sketches to estimate distinct counts."""
    return stored.store_monthly_sketches(
        Warehouse.scratch(spark), bronze_view(spark, data_dir)
    )


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which values of each field, such as sentinels, occur in at least 1% of rows."""
    return approximate.estimate_frequent_values(bronze_view(spark, data_dir))
