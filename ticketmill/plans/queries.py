"""Queries that run the pipeline jobs on a data directory, each in a new warehouse.

Every result is read back from the tables or logs that the job wrote.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import col, lit, row_number

from ticketmill.analytics.gold import (
    SLA_PERFORMANCE,
    VENDOR_PERFORMANCE,
    VOLUME_TRENDS,
    GoldModel,
)
from ticketmill.cleaning.layers import build_cleaner, silver_view
from ticketmill.cleaning.tickets import ticket_report
from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.operators.projections import cast_decimals_to_double
from ticketmill.plans import bronze, gold, silver
from ticketmill.plans.change_feed import LiveSilver
from ticketmill.plans.medallion import run_layers
from ticketmill.sources.datasets import read_input
from ticketmill.sources.warehouse import Warehouse

# Delivery dates that split the records into loads: a backfill, a catch-up and the latest week.
LOAD_CUTOFFS = (date(2025, 1, 1), date(2025, 6, 25))
REPLAY_DAYS = (date(2025, 6, 29), date(2025, 6, 30), date(2025, 7, 1))


def bronze_append_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the site uploads to a populated bronze table and return each file's load result."""
    warehouse = _build_bronze_warehouse(spark, data_dir)
    load_results = bronze.load_uploads(
        warehouse, read_input(spark, data_dir, "ticket_files")
    )
    return load_results.drop("run_id", "reason")


def silver_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild silver from bronze and return one cleaned, typed and flagged row per valid ticket."""
    warehouse = _build_bronze_warehouse(spark, data_dir)
    silver.rebuild_silver(warehouse, build_cleaner(spark, data_dir))
    return ticket_report(warehouse.silver.read())


def sla_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold SLA breach and resolution time metrics by category, building and priority."""
    return _rebuild_gold_report(spark, data_dir, SLA_PERFORMANCE)


def vendor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold scorecard for each vendor: workload, speed, cost and breach rate."""
    return _rebuild_gold_report(spark, data_dir, VENDOR_PERFORMANCE)


def ticket_volume_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table of weekly ticket volume by category and building."""
    return _rebuild_gold_report(spark, data_dir, VOLUME_TRENDS)


def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run log after two full refreshes, the second of which has no new data."""
    runs = _build_refreshed_warehouse(spark, data_dir, times=2).log.runs()
    return runs.select(
        row_number()
        .over(Window.partitionBy("stage").orderBy("run_id"))
        .alias("refresh_no"),
        "stage",
        "status",
        "rows_in",
        "rows_out",
        "rows_dropped",
        "rows_deduped",
        "error_message",
    )


def rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rule log for one full refresh, with the number of rows each rule affected."""
    entries = _build_refreshed_warehouse(spark, data_dir, times=1).log.rules()
    return entries.select("rule_name", "source_table", "target_table", "rows_affected")


def table_scan(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2024, 10, 1),
    end: datetime = datetime(2025, 1, 1),
    priority: str = "Critical",
) -> DataFrame:
    """Write silver partitioned by month, then query tickets by date range and priority."""
    warehouse = _build_silver_warehouse(spark, data_dir, divide_by_date=True)
    return silver.find_tickets(warehouse.silver, start, end, priority).select(
        "_bronze_row_hash",
        "ticket_id",
        "created_at",
        "category",
        "building",
        "status",
        "assigned_to",
        col("cost").cast("double"),
        "is_sla_breached",
    )


def silver_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Return silver after incrementally processing the new bronze rows from each load."""
    warehouse = Warehouse.scratch(spark)
    cleaner = build_cleaner(spark, data_dir)
    for load_no in _load_in_batches(warehouse, data_dir, cutoffs):
        silver.extend_silver(warehouse, cleaner, load_no)
    return ticket_report(warehouse.silver.read(), col("_load_no").alias("load_no"))


def silver_upsert_latest(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Upsert the loads in order and return each ticket's latest export."""
    warehouse = Warehouse.scratch(spark)
    cleaner = build_cleaner(spark, data_dir)
    for load_no in _load_in_batches(warehouse, data_dir, cutoffs):
        silver.upsert_silver(warehouse, cleaner, load_no)
    return ticket_report(
        silver.get_latest_silver_table(warehouse).read(),
        col("_load_no").alias("load_no"),
        col("_versions").alias("versions"),
    )


def gold_incremental(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS
) -> DataFrame:
    """Incrementally refresh all gold tables after each load and return the SLA table."""
    warehouse = Warehouse.scratch(spark)
    cleaner = build_cleaner(spark, data_dir)
    for load_no in _load_in_batches(warehouse, data_dir, cutoffs):
        silver.upsert_silver(warehouse, cleaner, load_no)
        gold.refresh_changed_groups(warehouse, load_no)
    return _read_gold_report(
        warehouse, SLA_PERFORMANCE, col("_load_no").alias("last_load")
    )


def late_replay_trends(
    spark: SparkSession, data_dir: str, replay_dates: Sequence[date] = REPLAY_DAYS
) -> DataFrame:
    """Build weekly trends from tickets loaded before the first date, then replay each date."""
    warehouse = _build_silver_warehouse(spark, data_dir)
    gold.rebuild_gold(warehouse, [VOLUME_TRENDS], loaded_before=replay_dates[0])
    for replay_date in replay_dates:
        gold.replay_recent_weeks(warehouse, replay_date)
    return _read_gold_report(
        warehouse, VOLUME_TRENDS, col("_replayed_on").alias("replayed_on")
    )


def change_merge_silver(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = LOAD_CUTOFFS[:1]
) -> DataFrame:
    """Return silver after merging the change feed in batches split by ``received_at``."""
    live_silver = LiveSilver(Warehouse.scratch(spark), build_cleaner(spark, data_dir))
    live_silver.start_from(silver_view(spark, data_dir))
    for batch in _split_by_cutoffs(
        read_input(spark, data_dir, "ticket_changes"), "received_at", cutoffs
    ):
        live_silver.merge(batch)
    return ticket_report(live_silver.read(), "change_id")


def backfill_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill historical uploads through all layers and return the weekly metrics that changed.

    Each record without an id is treated as a separate ticket.
    """
    warehouse = Warehouse.scratch(spark)
    cleaner = build_cleaner(spark, data_dir)
    records = read_input(spark, data_dir, "raw_tickets")
    run_layers(warehouse, records, cleaner=cleaner, keep_missing_ids=True)
    previous_trends = warehouse.read(VOLUME_TRENDS.table)
    uploads = read_input(spark, data_dir, "ticket_files")
    run_layers(warehouse, None, cleaner=cleaner, mode="extend", uploads=uploads)

    changes = gold.compare_versions(
        previous_trends, warehouse.read(VOLUME_TRENDS.table), VOLUME_TRENDS
    )
    opened_before = col("before.tickets_opened").alias("opened_before")
    return cast_decimals_to_double(
        changes.select(*VOLUME_TRENDS.keys, "change", opened_before, "after.*")
    )


def _build_bronze_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    bronze.load_records(warehouse, read_input(spark, data_dir, "raw_tickets"))
    return warehouse


def _build_silver_warehouse(
    spark: SparkSession, data_dir: str, divide_by_date: bool = False
) -> Warehouse:
    warehouse = Warehouse.scratch(spark, divide_by_date)
    silver.store_silver(warehouse, silver_view(spark, data_dir))
    return warehouse


def _build_refreshed_warehouse(
    spark: SparkSession, data_dir: str, times: int
) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    cleaner = build_cleaner(spark, data_dir)
    for _ in range(times):
        run_layers(
            warehouse, read_input(spark, data_dir, "raw_tickets"), cleaner=cleaner
        )
    return warehouse


def _rebuild_gold_report(
    spark: SparkSession, data_dir: str, model: GoldModel
) -> DataFrame:
    warehouse = _build_silver_warehouse(spark, data_dir)
    gold.rebuild_gold(warehouse, [model])
    return _read_gold_report(warehouse, model)


def _read_gold_report(
    warehouse: Warehouse, model: GoldModel, *audit_columns: Column
) -> DataFrame:
    df = gold.get_gold_table(warehouse, model).read()
    return cast_decimals_to_double(df.select(*model.schema, *audit_columns))


def _split_by_cutoffs(
    df: DataFrame, time_column: str, cutoffs: Sequence[date]
) -> Iterator[DataFrame]:
    """Yield one batch for each consecutive time range before, between and after the cutoffs."""
    boundary_conditions = [
        lit(True),
        *(col(time_column) >= timestamp_ntz_literal(cutoff) for cutoff in cutoffs),
        lit(False),
    ]
    for at_or_after_start, at_or_after_end in pairwise(boundary_conditions):
        yield df.filter(at_or_after_start & ~at_or_after_end)


def _load_in_batches(
    warehouse: Warehouse, data_dir: str, cutoffs: Sequence[date]
) -> Iterator[int]:
    """Append each batch of records to bronze, yielding its load number once it is written."""
    records = read_input(warehouse.spark, data_dir, "raw_tickets")
    for load_no, batch in enumerate(
        _split_by_cutoffs(records, "delivered_at", cutoffs), start=1
    ):
        bronze.load_records(warehouse, batch)
        yield load_no
