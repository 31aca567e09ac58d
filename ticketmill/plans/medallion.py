"""Main entry point: load CSV exports through the bronze, silver and gold layers."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ticketmill.analytics.gold import GOLD_MODELS
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.times import WEEKDAYS
from ticketmill.plans.bronze import load_exports, load_records, load_uploads
from ticketmill.plans.change_feed import follow_changes
from ticketmill.plans.gold import get_gold_table, refresh_gold
from ticketmill.plans.silver import extend_silver, rebuild_silver, upsert_silver
from ticketmill.sources.literals import create_values_df
from ticketmill.sources.tables import Table
from ticketmill.sources.warehouse import BRONZE_TABLE, MODES, SILVER_TABLE, Warehouse

LAYERS = ("bronze", "silver", "gold")

_SILVER_JOBS = {
    "rebuild": rebuild_silver,
    "extend": extend_silver,
    "upsert": upsert_silver,
    "changes": follow_changes,
}


def refresh(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    layer: str | None = None,
    cleaner: Cleaner | None = None,
) -> dict[str, int]:
    """Refresh the warehouse in ``output_dir`` from the CSV exports in ``input_dir``."""
    return run_layers(Warehouse(spark, output_dir), input_dir, layer, cleaner)


def run_layers(
    warehouse: Warehouse,
    source: str | DataFrame | None,
    layer: str | None = None,
    cleaner: Cleaner | None = None,
    mode: str | None = None,
    *,
    uploads: DataFrame | None = None,
    one_line_records: bool = False,
    keep_missing_ids: bool | None = None,
    first_weekday: str | None = None,
) -> dict[str, int]:
    """Run all layers in order, or a single layer, and return the rows written per table.

    Each layer reads only the previous layer's stored table. A failure is logged and raised, and
    leaves the failed and downstream layers unchanged; rerun to recover. The warehouse persists
    ``mode``, ``keep_missing_ids`` and ``first_weekday`` from the last run of their layer, so they
    only need to be passed when they change.

    Args:
        warehouse: The warehouse that stores the tables and logs.
        source: Bronze input: a CSV export, a directory of exports, or a DataFrame of records.
            If None, downstream layers run on the existing bronze table.
        layer: One of ``LAYERS``, or None for all.
        cleaner: Cleaning rules for silver. Defaults to the standard rules.
        mode: ``rebuild`` reprocesses all of bronze. ``extend`` produces the same tables from only
            the new rows. ``upsert`` keeps each ticket's latest export instead of its first.
            ``changes`` works like ``extend``, but the change feed takes precedence over exports.
        uploads: Uploaded files to also load into bronze. Invalid files are logged and skipped.
        one_line_records: Whether the exports have no multiline fields, which allows a file to be
            split across tasks.
        keep_missing_ids: Whether to treat each record without an id as a separate ticket.
        first_weekday: The first day of the week in gold tables, such as ``MON``.
    """
    choices = (
        ("mode", mode, MODES),
        ("layer", layer, LAYERS),
        ("day", first_weekday, WEEKDAYS),
    )
    for name, value, allowed in choices:
        if value not in (None, *allowed):
            raise ValueError(
                f"Unknown {name} {value!r}; choose from {', '.join(allowed)}"
            )
    if layer == "bronze" and source is None and uploads is None:
        raise ValueError("The bronze layer needs a source to load")
    for table in get_layer_tables(warehouse).values():
        table.create()

    rows_written = {}
    if layer in (None, "bronze") and (source is not None or uploads is not None):
        rows_written[BRONZE_TABLE] = _load_bronze(
            warehouse, source, uploads, one_line_records
        )
    if layer in (None, "silver"):
        settings = warehouse.settings
        cleaner = cleaner or Cleaner()
        if keep_missing_ids is None:
            keep_missing_ids = cleaner.keep_missing_ids or settings.keep_missing_ids
        mode = mode or settings.mode
        cleaner = replace(cleaner, keep_missing_ids=keep_missing_ids)
        rows_written[MODES[mode]] = _SILVER_JOBS[mode](warehouse, cleaner)
    if layer in (None, "gold"):
        rows_written |= refresh_gold(warehouse, first_weekday)
    return rows_written


def _load_bronze(
    warehouse: Warehouse,
    source: str | DataFrame | None,
    uploads: DataFrame | None,
    one_line_records: bool,
) -> int:
    rows_inserted = 0
    if isinstance(source, str):
        rows_inserted += load_exports(warehouse, source, one_line_records)
    elif source is not None:
        rows_inserted += load_records(warehouse, source)
    if uploads is not None:
        load_uploads(warehouse, uploads)
        rows_inserted += warehouse.bronze.version().rows_written
    return rows_inserted


def get_layer_tables(warehouse: Warehouse) -> dict[str, Table]:
    """Return the bronze, silver and gold tables, keyed by name."""
    gold_tables = {
        model.table: get_gold_table(warehouse, model) for model in GOLD_MODELS
    }
    return {
        BRONZE_TABLE: warehouse.bronze,
        SILVER_TABLE: warehouse.silver,
    } | gold_tables


def count_layer_rows(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count`` currently visible to readers for each ``table_name``."""
    tables = get_layer_tables(warehouse)
    counts = create_values_df(warehouse.spark, "table_name", tables).withColumn(
        "rows", lit(0)
    )
    for name, table in tables.items():
        counts = counts.union(table.read().select(lit(name), lit(1)))
    return counts.groupBy("table_name").agg(F.sum("rows").alias("row_count"))
