"""Operational reports on the silver layer: cost outliers, SLA breaches, vendors and backlogs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    explode,
    greatest,
    isnotnull,
    isnull,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    row_number,
    sequence,
    stack,
    trunc,
    when,
    year,
)

from ticketmill.functions.columns import aliased, zero_if_null
from ticketmill.functions.labels import unknown_if_missing
from ticketmill.functions.numbers import ratio
from ticketmill.functions.times import format_year_month, weeks_since
from ticketmill.operators.projections import cast_decimals_to_double
from ticketmill.operators.quantiles import (
    count_frequencies,
    percentile,
    rank_values_in_bins,
)
from ticketmill.scratch import materialize
from ticketmill.vocabulary import ALL


def find_cost_outliers(silver: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Return tickets whose cost is more than ``iqr_multiplier`` interquartile ranges above their
    category's third quartile."""
    costs = materialize(
        silver.filter(isnotnull("cost")).select(
            "_bronze_row_hash", "ticket_id", unknown_if_missing("category"), "cost"
        )
    )
    frequencies = count_frequencies(costs, ["category"], "cost")
    q1 = percentile("cost", 25)
    q3 = percentile("cost", 75)
    thresholds = (
        rank_values_in_bins(frequencies, ["category"], "cost", bin_width=100)
        .groupBy("category")
        .agg(
            q1.alias("q1"),
            q3.alias("q3"),
            (q3 + iqr_multiplier * (q3 - q1)).alias("fence"),
        )
    )
    # Safe to broadcast: ten categories plus unknown give at most eleven rows.
    outliers = costs.join(broadcast(thresholds), "category").filter(
        col("cost") > col("fence")
    )
    return cast_decimals_to_double(outliers.select(*costs.columns, "q1", "q3", "fence"))


def find_breach_streaks(silver: DataFrame, min_months: int = 3) -> DataFrame:
    """Find consecutive months with a breach rate above the overall rate, by building and category."""
    tickets = F.sum("tickets")
    breaches = F.sum("breaches")
    month = trunc(col("created_at").cast("date"), "month")
    monthly = materialize(
        silver.dropna(subset=["created_at", "is_sla_breached"])
        .groupBy(
            unknown_if_missing("building"),
            unknown_if_missing("category"),
            month.alias("month"),
        )
        .agg(count("*").alias("tickets"), count_if("is_sla_breached").alias("breaches"))
    )
    overall_totals = monthly.groupBy("month").agg(
        tickets.cast("decimal(18,0)").alias("all_tickets"),
        breaches.cast("decimal(18,0)").alias("all_breaches"),
    )
    # Cross-multiply to compare rates exactly. The broadcast side has only one row per month.
    high_breach_months = monthly.join(broadcast(overall_totals), "month").filter(
        col("breaches") * col("all_tickets") > col("all_breaches") * col("tickets")
    )

    # Gaps and islands: the month index minus the row number is constant within a streak.
    row_no = row_number().over(
        Window.partitionBy("building", "category").orderBy("month")
    )
    return (
        high_breach_months.withColumn(
            "streak", 12 * year("month") + F.month("month") - row_no
        )
        .groupBy("building", "category", "streak")
        .agg(
            format_year_month(F.min("month")).alias("first_month"),
            format_year_month(F.max("month")).alias("last_month"),
            count("*").cast("int").alias("months"),
            tickets.alias("tickets"),
            breaches.alias("breaches"),
            ratio(100 * breaches, tickets).alias("breach_rate_pct"),
        )
        .filter(col("months") >= min_months)
        .drop("streak")
    )


def compare_vendors(silver: DataFrame) -> DataFrame:
    """Compare each vendor's cost, resolution time and breach rate with its pooled category peers.

    Peer metrics use the category totals minus the vendor's own, which avoids a pairwise self-join.
    Totals and ranks are computed over one row per category and distinct ticket count, so a category
    with n tickets has at most about sqrt(2n) rows in its window partition.
    """
    metrics = {
        "avg_cost": col("cost"),
        "avg_hours": col("resolution_hours"),
        "breach_rate": col("is_sla_breached").cast("int"),
    }
    aggs = {}
    for metric, value in metrics.items():
        aggs |= {
            f"{metric}_sum": zero_if_null(F.sum(value)),
            f"{metric}_count": count(value),
        }
    vendor_totals = materialize(
        silver.dropna(subset=["assigned_to", "category"])
        .groupBy("assigned_to", "category")
        .agg(count("*").alias("tickets"), *aliased(aggs))
    )

    window = Window.partitionBy("category")
    vendors_ahead = F.sum("vendors").over(window.orderBy(desc("tickets"))) - col(
        "vendors"
    )
    category_stats = (
        vendor_totals.groupBy("category", "tickets")
        .agg(count("*").alias("vendors"), *(F.sum(name).alias(name) for name in aggs))
        .select(
            "category",
            "tickets",
            (vendors_ahead + 1).cast("int").alias("volume_rank"),
            *(F.sum(name).over(window).alias(f"all_{name}") for name in aggs),
        )
    )

    def get_peer_total(name: str) -> Column:
        return col(f"all_{name}") - col(name)

    means = {}
    for metric in metrics:
        sum_col = f"{metric}_sum"
        count_col = f"{metric}_count"
        means[metric] = ratio(col(sum_col), col(count_col))
        means[f"peer_{metric}"] = ratio(
            get_peer_total(sum_col), get_peer_total(count_col)
        )
    return vendor_totals.join(category_stats, ["category", "tickets"]).select(
        "assigned_to", "category", "tickets", "volume_rank", *aliased(means)
    )


def track_backlog(silver: DataFrame, first_week: date, weeks: int) -> DataFrame:
    """Count opened, closed and still-open tickets per building and week, from ``first_week``.

    A ticket closes at its resolution time, or at its creation time if that is later.
    """
    week = col("week")
    report_week = col("shown_week")
    window = Window.partitionBy("building").orderBy(week)
    # Fill gaps: each row covers the inactive weeks after it, and the first also covers those before.
    covered_weeks = sequence(
        when(lag(week).over(window).isNull(), -1).otherwise(week),
        lead(week, default=weeks + 1).over(window) - 1,
    )
    backlog = F.sum(col("opened") - col("closed")).over(window)
    return (
        _count_weekly_opened_closed(silver, first_week, weeks)
        .withColumns({"covered": covered_weeks, "backlog": backlog})
        .withColumn("shown_week", explode("covered"))
        .filter(report_week.between(0, weeks - 1))
        .select(
            "building",
            date_add(lit(first_week), 7 * report_week).alias("week_start"),
            when(report_week == week, col("opened")).otherwise(0).alias("opened"),
            when(report_week == week, col("closed")).otherwise(0).alias("closed"),
            when(report_week >= week, col("backlog")).otherwise(0).alias("backlog"),
        )
    )


def _count_weekly_opened_closed(
    silver: DataFrame, first_week: date, weeks: int
) -> DataFrame:
    """Count opened and closed tickets per building and week index, clamped to ``[-1, weeks]``."""

    def to_week_index(timestamp: Column) -> Column:
        return least(greatest(weeks_since(first_week, timestamp), lit(-1)), lit(weeks))

    created = col("created_at")
    resolved = col("resolved_at")
    open_event = (to_week_index(created), lit(True), lit(False))
    close_event = (
        to_week_index(greatest(created, resolved)),
        lit(False),
        resolved.isNotNull(),
    )
    events = stack(lit(2), *open_event, *close_event).alias("week", "opens", "closes")
    return (
        silver.filter(created.isNotNull())
        .select(unknown_if_missing("building"), events)
        .groupBy("building", "week")
        .agg(count_if("opens").alias("opened"), count_if("closes").alias("closed"))
    )


def estimate_resolution_quantiles(silver: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate p50, p90 and p99 resolution hours per building and overall with mergeable sketches.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}
    return (
        silver.filter(isnotnull("resolution_hours"))
        .select(
            unknown_if_missing("building"),
            col("resolution_hours").cast("double").alias("hours"),
        )
        .rollup("building")
        .agg(
            count("*").alias("tickets"),
            percentile_approx("hours", list(quantiles.values()), accuracy).alias(
                "quantiles"
            ),
        )
        .select(
            coalesce("building", lit(ALL)).alias("building"),
            isnull("building").alias("is_total"),
            "tickets",
            *(col("quantiles")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )
