"""Monitoring reports on the logs and tickets in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.cleaning.layers import bronze_view, silver_view
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.monitoring import records, runs
from ticketmill.monitoring.constraints import RECORD_CONSTRAINTS, SILVER_CONSTRAINTS
from ticketmill.operators.constraints import count_violations
from ticketmill.operators.graphs import shortest_paths
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import read_input


def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most recent layer runs."""
    return runs.get_latest_runs(read_input(spark, data_dir, "stage_runs"))


def row_count_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs whose input row count differs by over 20% from the previous successful run."""
    return runs.detect_volume_anomalies(read_input(spark, data_dir, "stage_runs"))


def run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failures, slow runs, failure streaks and recovery times per site and layer."""
    return runs.health_by_stage(read_input(spark, data_dir, "stage_runs"))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each successful run's row counts reconcile and each rule was logged once."""
    rule_log = read_input(spark, data_dir, "rule_log")
    return runs.reconcile_runs(read_input(spark, data_dir, "stage_runs"), rule_log)


def table_lineage_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List everything downstream of each file and table, with hop counts, for impact analysis."""
    rule_log = read_input(spark, data_dir, "rule_log")
    edges = rule_log.select("source_table", "target_table").toDF(
        "upstream", "downstream"
    )
    return shortest_paths(edges)


def row_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each raw record reached silver or why not, and the ticket it maps to."""
    return records.trace_record_lineage(read_input(spark, data_dir, "raw_tickets"))


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily ingestion lag and the number of records outside the replay window."""
    return records.lag_by_load_day(bronze_view(spark, data_dir))


def contract_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each constraint in silver, the raw records and the rule log."""
    raw_tickets = read_input(spark, data_dir, "raw_tickets")
    rule_log = read_input(spark, data_dir, "rule_log")
    silver = materialize(
        silver_view(spark, data_dir).select(*SILVER_CONSTRAINTS.columns)
    )
    bronze_hashes = {
        "_bronze_row_hash": add_bronze_columns(raw_tickets).select("_row_hash")
    }
    run_ids = {"run_id": read_input(spark, data_dir, "stage_runs").select("run_id")}
    return (
        count_violations(
            silver, "silver", SILVER_CONSTRAINTS, foreign_keys=bronze_hashes
        )
        .union(count_violations(raw_tickets, "raw_tickets", RECORD_CONSTRAINTS))
        .union(count_violations(rule_log, "rule_log", foreign_keys=run_ids))
    )
