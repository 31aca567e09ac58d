"""Dashboard metrics computed from leniently cleaned tickets.

Breach rates here count only the tickets with a known outcome: those with an SLA and a duration.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, isnotnull, lit, row_number

from ticketmill.functions.columns import aliased, zero_if_null
from ticketmill.functions.numbers import exact_mean, ratio, rounded_percent
from ticketmill.functions.times import format_year_month
from ticketmill.schemas import TICKET_FIELDS


def headline_measures() -> dict[str, Column]:
    """Return the extra aggregates that :func:`headline` requires in the cleaning summary."""
    rate = rounded_percent(
        count_if("is_sla_breached"), count("is_sla_breached"), places=1
    )
    return {"breach_rate_pct": rate.cast("double")}


def headline(
    summary: DataFrame, raw_column_count: int = len(TICKET_FIELDS)
) -> DataFrame:
    """Return one row of KPIs: raw and clean sizes, cleaning counts and the breach rate."""
    return summary.select(
        col("rows_in").alias("raw_rows"),
        lit(raw_column_count).alias("raw_columns"),
        col("rows_out").alias("clean_rows"),
        "junk_removed",
        col("ticket_id_duplicates").alias("duplicates_removed"),
        "category_swaps_fixed",
        "temporal_anomalies",
        "breach_rate_pct",
    )


def label_counts(
    tickets: DataFrame, columns: Sequence[str] = ("category", "priority")
) -> DataFrame:
    """Count tickets per value of low-cardinality columns, ranked by count within each column."""
    rank_window = Window.partitionBy("column_name").orderBy(desc("tickets"), "value")
    return (
        tickets.unpivot([], list(columns), "column_name", "value")
        .filter(isnotnull("value"))
        .groupBy("column_name", "value")
        .agg(count("*").alias("tickets"))
        .withColumn("position", row_number().over(rank_window))
    )


def breach_rates(tickets: DataFrame) -> DataFrame:
    """Return the SLA breach rate by category and priority."""
    return (
        tickets.dropna(subset=["category", "priority"])
        .groupBy("category", "priority")
        .agg(
            count("is_sla_breached").alias("total_tickets"),
            count_if("is_sla_breached").alias("sla_breaches"),
            _breach_percent().alias("breach_rate"),
        )
    )


def vendor_averages(tickets: DataFrame) -> DataFrame:
    """Return each vendor's ticket count, mean resolution hours, mean cost and breach rate."""
    return (
        tickets.filter(isnotnull("assigned_to"))
        .groupBy("assigned_to")
        .agg(
            count("*").alias("assigned_tickets"),
            exact_mean("resolution_hours").alias("avg_resolution_hours"),
            exact_mean("cost_cleaned").alias("avg_cost"),
            _breach_percent().alias("sla_breach_rate"),
        )
    )


def monthly_totals(tickets: DataFrame) -> DataFrame:
    """Return the ticket count and total cost by calendar month of creation."""
    return (
        tickets.filter(isnotnull("created_at"))
        .groupBy(format_year_month(col("created_at")).alias("created_month"))
        .agg(
            count("*").alias("monthly_volume"),
            zero_if_null(F.sum("cost_cleaned")).cast("double").alias("monthly_cost"),
        )
    )


def _breach_percent() -> Column:
    return ratio(100 * count_if("is_sla_breached"), count("is_sla_breached"))


class Chart(NamedTuple):
    """A dashboard panel's build function and key columns."""

    build: Callable[[DataFrame], DataFrame]
    keys: Sequence[str]


HEADLINE = "overview_kpis"
CHARTS = {
    "value_counts": Chart(label_counts, ("column_name", "value")),
    "sla_by_category_priority": Chart(breach_rates, ("category", "priority")),
    "vendor_efficiency": Chart(vendor_averages, ("assigned_to",)),
    "monthly_trend": Chart(monthly_totals, ("created_month",)),
}


def unpivot_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot panels into rows of ``panel``, ``key_1``, ``key_2``, ``measure`` and ``value``."""
    long_dfs = []
    for name, panel in panels.items():
        keys = CHARTS[name].keys if name in CHARTS else ()
        first_key, second_key, *_ = *map(col, keys), lit(""), lit("")
        id_columns = {"panel": lit(name), "key_1": first_key, "key_2": second_key}
        measures = {
            column: col(column).cast("double") for column in panel.drop(*keys).columns
        }
        wide_df = panel.select(*aliased(id_columns | measures))
        long_dfs.append(
            wide_df.unpivot(list(id_columns), list(measures), "measure", "value")
        )
    return reduce(DataFrame.union, long_dfs)
