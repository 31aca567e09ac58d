"""Dashboard entry point: build all panels directly from CSV exports, without a warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill.analytics import dashboard
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.schemas import CLEAN_TICKET_SCHEMA, DELIVERY_ORDER, add_missing_columns
from ticketmill.sources.exports import read_exports


def run_dashboard(
    spark: SparkSession, path: str, cleaner: Cleaner | None = None
) -> dict[str, DataFrame]:
    """Clean an export file or directory once and return all dashboard panels, keyed by name.

    All ticket fields are optional. If a field is missing, rules that depend on it are skipped,
    measures that depend on it are null or 0, and panels that group by it are empty.
    """
    exports = read_exports(spark, path, required=())
    records = exports.records.drop("row_hash", "description", "resolution_notes")
    cleaned = (cleaner or Cleaner()).clean_leniently(
        records, DELIVERY_ORDER, fill_ids=False, store=True
    )
    tickets = add_missing_columns(
        cleaned.tickets,
        CLEAN_TICKET_SCHEMA | {"cost_cleaned": CLEAN_TICKET_SCHEMA["cost"]},
    )
    measures = {
        name: tickets.agg(m).scalar()
        for name, m in dashboard.headline_measures().items()
    }
    headline = dashboard.headline(
        cleaned.summary.withColumns(measures), len(exports.columns)
    )
    charts = {name: chart.build(tickets) for name, chart in dashboard.CHARTS.items()}
    return {dashboard.HEADLINE: headline} | charts
