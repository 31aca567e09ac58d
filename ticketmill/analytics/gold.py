"""The three gold tables, each defined by a row filter, grouping keys and an aggregation.

Separating these lets one definition support both full rebuilds and incremental group refreshes.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, col, count, count_if, isnotnull, struct

from ticketmill.functions.columns import aliased, most_frequent
from ticketmill.functions.labels import unknown_if_missing
from ticketmill.functions.numbers import rounded_mean, rounded_percent, rounded_ratio
from ticketmill.functions.times import FIRST_WEEKDAY, week_start
from ticketmill.operators.quantiles import (
    count_frequencies,
    median,
    small_group_median,
    rank_values_in_bins,
    split_by_group_size,
)
from ticketmill.schemas import Schema, conform_to_schema

_COMMON_INPUT_COLUMNS = (
    "category",
    "cost",
    "is_resolved",
    "is_sla_breached",
    "resolution_hours",
)


@dataclass(frozen=True)
class GoldModel:
    """Definition of a gold table aggregated from silver.

    Attributes:
        table: The name of the target table.
        rule: The rule name recorded in the rule log for each refresh.
        description: The purpose of the table.
        requires: The silver column that must be non-null for a ticket to be included.
        keys: The grouping keys: silver string columns, or the ``week_start`` of ``created_at``.
        measure: The function that aggregates tickets by the grouping keys.
        schema: The output schema.
        first_weekday: The day on which a week starts.
        reads: The silver columns that ``measure`` may use besides the keys.
    """

    table: str
    rule: str
    description: str
    requires: str
    keys: Sequence[str]
    measure: Callable[[DataFrame, Sequence[str]], DataFrame]
    schema: Schema
    first_weekday: str = FIRST_WEEKDAY
    reads: Sequence[str] = _COMMON_INPUT_COLUMNS

    @property
    def deciding_columns(self) -> set[str]:
        """The silver columns used by the row filter and the grouping keys."""
        return {
            self.requires,
            *("created_at" if key == "week_start" else key for key in self.keys),
        }

    def group(self) -> Column:
        """Return a ticket's grouping keys as a struct column."""
        return struct(*aliased(self._key_columns()))

    def members(self, silver: DataFrame) -> DataFrame:
        """Filter to eligible tickets and add the grouping key columns, which are never null."""
        return silver.filter(isnotnull(self.requires)).withColumns(self._key_columns())

    def groups(self, silver: DataFrame) -> DataFrame:
        """Return the distinct grouping keys of the eligible tickets."""
        return self.members(silver).select(*self.keys).distinct()

    def build(self, silver: DataFrame, only: DataFrame | None = None) -> DataFrame:
        """Build the table's rows, optionally restricted to the groups in ``only``."""
        tickets = self.members(silver)
        if only is not None:
            tickets = tickets.join(only, list(self.keys), "left_semi")
        return conform_to_schema(self.measure(tickets, self.keys), self.schema)

    def _key_columns(self) -> dict[str, Column]:
        week = week_start(col("created_at"), self.first_weekday)
        return {
            key: week if key == "week_start" else unknown_if_missing(key)
            for key in self.keys
        }


def _sla_metric_columns(
    total: Column, resolved: Column, breached: Column
) -> list[Column]:
    """Build the SLA metric columns. A ticket without a duration counts as having met its SLA."""
    return [
        total.alias("total_tickets"),
        resolved.alias("resolved_tickets"),
        breached.alias("sla_breached"),
        (total - breached).alias("sla_met"),
        rounded_percent(breached, total).alias("breach_rate_pct"),
    ]


def _aggregate_sla_counts(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    counts = count("*"), count_if("is_resolved"), count_if("is_sla_breached")
    return tickets.groupBy(*keys).agg(*_sla_metric_columns(*counts))


def _aggregate_sla(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate SLA metrics, handling small and large groups separately.

    Binned ranking takes several shuffles, so it is used only for groups too large for one task.
    """
    small, large = split_by_group_size(tickets, keys)
    return _aggregate_sla_small_groups(small, keys).unionByName(
        _aggregate_sla_large_groups(large, keys)
    )


def _aggregate_sla_small_groups(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate SLA metrics with a single shuffle of the unaggregated rows.

    With many groups, partial aggregates would be larger than the rows themselves.
    """
    hours_column = "resolution_hours"
    return (
        tickets.repartition(*keys)
        .groupBy(*keys)
        .agg(
            *_sla_metric_columns(
                count("*"), count_if("is_resolved"), count_if("is_sla_breached")
            ),
            rounded_mean(hours_column).alias("avg_resolution_hrs"),
            bround(small_group_median(hours_column), 2).alias("median_resolution_hrs"),
        )
    )


def _aggregate_sla_large_groups(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate SLA metrics from counts per duration (to 0.01 hours), ranked in 100-hour bins."""
    hours_column = "resolution_hours"
    duration_counts = count_frequencies(
        tickets,
        keys,
        hours_column,
        count("*").alias("tickets"),
        count_if("is_resolved").alias("resolved"),
        count_if("is_sla_breached").alias("breached"),
    )
    total_hours = F.sum(col(hours_column) * col("frequency"))
    return (
        rank_values_in_bins(duration_counts, keys, hours_column, bin_width=100)
        .groupBy(*keys)
        .agg(
            *_sla_metric_columns(
                F.sum("tickets"), F.sum("resolved"), F.sum("breached")
            ),
            rounded_ratio(total_hours, F.sum("frequency")).alias("avg_resolution_hrs"),
            bround(median(hours_column), 2).alias("median_resolution_hrs"),
        )
    )


def _aggregate_vendors(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pre-aggregate by vendor and category, then derive each vendor's totals and top category."""
    by_category = tickets.groupBy(*keys, "category").agg(
        count("*").alias("tickets"),
        count_if("is_resolved").alias("resolved"),
        F.sum("resolution_hours").alias("hours"),
        count("resolution_hours").alias("with_hours"),
        F.sum("cost").alias("cost"),
        count("cost").alias("with_cost"),
        count_if("is_sla_breached").alias("breached"),
        count("is_sla_breached").alias("with_outcome"),
    )
    return by_category.groupBy(*keys).agg(
        F.sum("tickets").alias("total_tickets"),
        F.sum("resolved").alias("resolved_tickets"),
        rounded_ratio(F.sum("hours"), F.sum("with_hours")).alias("avg_resolution_hrs"),
        rounded_ratio(F.sum("cost"), F.sum("with_cost")).alias("avg_cost"),
        F.sum("cost").alias("total_cost"),
        rounded_percent(F.sum("breached"), F.sum("with_outcome")).alias(
            "sla_breach_rate_pct"
        ),
        most_frequent(col("category"), col("tickets")).alias("top_category"),
    )


def _aggregate_volume(tickets: DataFrame, keys: Sequence[str]) -> DataFrame:
    opened = count("*")
    resolved = count_if("is_resolved")
    return tickets.groupBy(*keys).agg(
        opened.alias("tickets_opened"),
        resolved.alias("tickets_resolved"),
        rounded_percent(resolved, opened).alias("resolution_rate_pct"),
        rounded_mean("cost").alias("avg_cost"),
        rounded_mean("resolution_hours").alias("avg_resolution_hrs"),
    )


SLA_PERFORMANCE = GoldModel(
    table="gold.sla_performance",
    rule="sla_aggregation",
    description="Where SLAs are missed, by category, building and priority",
    requires="sla_hours",
    keys=("category", "building", "priority"),
    measure=_aggregate_sla,
    schema={
        "category": "string",
        "building": "string",
        "priority": "string",
        "total_tickets": "bigint",
        "resolved_tickets": "bigint",
        "sla_breached": "bigint",
        "sla_met": "bigint",
        "breach_rate_pct": "decimal(5,2)",
        "avg_resolution_hrs": "decimal(10,2)",
        "median_resolution_hrs": "decimal(10,2)",
    },
)

# SLA_PERFORMANCE without mean and median resolution hours, so it needs only one aggregation.
SLA_COUNTS = replace(
    SLA_PERFORMANCE,
    measure=_aggregate_sla_counts,
    schema={
        name: dtype
        for name, dtype in SLA_PERFORMANCE.schema.items()
        if "_hrs" not in name
    },
)

VENDOR_PERFORMANCE = GoldModel(
    table="gold.vendor_performance",
    rule="vendor_aggregation",
    description="Each vendor's workload, speed, cost and reliability",
    requires="assigned_to",
    keys=("assigned_to",),
    measure=_aggregate_vendors,
    schema={
        "assigned_to": "string",
        "total_tickets": "bigint",
        "resolved_tickets": "bigint",
        "avg_resolution_hrs": "decimal(10,2)",
        "avg_cost": "decimal(12,2)",
        "total_cost": "decimal(22,2)",
        "sla_breach_rate_pct": "decimal(5,2)",
        "top_category": "string",
    },
)

VOLUME_TRENDS = GoldModel(
    table="gold.ticket_volume_trends",
    rule="volume_trend_aggregation",
    description="Tickets opened each week, by category and building",
    requires="created_at",
    keys=("week_start", "category", "building"),
    measure=_aggregate_volume,
    schema={
        "week_start": "date",
        "category": "string",
        "building": "string",
        "tickets_opened": "bigint",
        "tickets_resolved": "bigint",
        "resolution_rate_pct": "decimal(5,2)",
        "avg_cost": "decimal(12,2)",
        "avg_resolution_hrs": "decimal(10,2)",
    },
)

GOLD_MODELS = (SLA_PERFORMANCE, VENDOR_PERFORMANCE, VOLUME_TRENDS)
