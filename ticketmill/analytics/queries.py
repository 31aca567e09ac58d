"""Dashboard metrics and operational reports over a data directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ticketmill.analytics import dashboard, operations
from ticketmill.analytics.gold import SLA_COUNTS
from ticketmill.analytics.history import build_status_intervals
from ticketmill.cleaning.layers import dashboard_view, silver_facts, silver_view
from ticketmill.operators.projections import cast_decimals_to_double
from ticketmill.sources.datasets import read_input


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs: row counts before and after cleaning, and the SLA breach rate."""
    cleaned = dashboard_view(spark, data_dir, **dashboard.headline_measures())
    return dashboard.headline(cleaned.summary)


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tickets per category and per priority, in descending order of count."""
    return dashboard.label_counts(dashboard_view(spark, data_dir).tickets)


def sla_by_category_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the breach rate by category and priority for tickets with a known SLA outcome."""
    return dashboard.breach_rates(dashboard_view(spark, data_dir).tickets)


def vendor_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare vendors by ticket count, resolution hours, cost and breach rate."""
    return dashboard.vendor_averages(dashboard_view(spark, data_dir).tickets)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ticket volume and total cost per month."""
    return dashboard.monthly_totals(dashboard_view(spark, data_dir).tickets)


def sla_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the SLA table's counts and breach rate, without persisting any layer."""
    return cast_decimals_to_double(SLA_COUNTS.build(silver_facts(spark, data_dir)))


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickets with an unusually high cost for their category."""
    return operations.find_cost_outliers(silver_view(spark, data_dir))


def chronic_sla_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find building and category pairs with above-average breach rates in consecutive months."""
    return operations.find_breach_streaks(silver_facts(spark, data_dir))


def vendor_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each vendor against all other vendors in the same category."""
    return operations.compare_vendors(silver_facts(spark, data_dir))


def weekly_backlog(
    spark: SparkSession,
    data_dir: str,
    first_week: date = date(2023, 12, 26),
    weeks: int = 79,
) -> DataFrame:
    """Count opened, closed and still-open tickets per building and week."""
    return operations.track_backlog(silver_facts(spark, data_dir), first_week, weeks)


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 resolution times, per building and overall."""
    return operations.estimate_resolution_quantiles(silver_facts(spark, data_dir))


def ticket_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the time each ticket spent in each status and with each vendor."""
    return build_status_intervals(read_input(spark, data_dir, "ticket_changes"))
