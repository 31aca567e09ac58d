"""Tests for gold tables and reports, using small synthetic inputs and hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support.compare import collect_tuples
from tests.support.tables import at, change, input_table, record, records
from ticketmill.analytics.gold import SLA_PERFORMANCE, VENDOR_PERFORMANCE
from ticketmill.analytics.history import build_status_intervals
from ticketmill.analytics.operations import (
    compare_vendors,
    find_cost_outliers,
    track_backlog,
)
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.monitoring.runs import health_by_stage, detect_volume_anomalies


def silver(spark, *overrides):
    """Build one cleaned ticket per override dict (defaults: HVAC, 2h to resolve, 24h SLA, $100)."""
    tickets = (record(str(index), **fields) for index, fields in enumerate(overrides))
    return Cleaner().clean(add_bronze_columns(records(spark, *tickets)))


def hourly_runs(spark, *overrides):
    start = at("2024-05-01")
    defaults = {"site": "main", "stage": "bronze", "status": "SUCCESS"}
    runs = (
        defaults
        | {"run_id": index, "started_at": start + timedelta(hours=index)}
        | fields
        for index, fields in enumerate(overrides)
    )
    return input_table(spark, "stage_runs", runs)


def test_open_ticket_meets_sla_but_is_excluded_from_vendor_breach_rate(spark):
    tickets_df = silver(spark, {"sla_hours": "1"}, {"resolved_at": None})
    assert collect_tuples(
        SLA_PERFORMANCE.build(tickets_df), "sla_met", "breach_rate_pct"
    ) == [(1, 50)]
    assert collect_tuples(
        VENDOR_PERFORMANCE.build(tickets_df), "sla_breach_rate_pct"
    ) == [(100,)]


def test_mean_and_median_round_half_to_even(spark):
    tickets_df = silver(spark, {}, {"resolved_at": "2024-03-05 10:03:00"})
    hours = collect_tuples(
        SLA_PERFORMANCE.build(tickets_df), "avg_resolution_hrs", "median_resolution_hrs"
    )
    assert hours == [(Decimal("2.02"), Decimal("2.02"))]


def test_top_category_ignores_nulls_and_breaks_ties_by_name(spark):
    categories = ["hvac", "hvac", "lift", "lift", None, None, None]
    tickets_df = silver(
        spark, *({"category": category, "cost": "TBD"} for category in categories)
    )
    scorecard_df = VENDOR_PERFORMANCE.build(tickets_df)
    assert collect_tuples(scorecard_df, "top_category", "total_cost") == [
        ("Elevator", None)
    ]


def test_cost_equal_to_iqr_fence_is_not_an_outlier(spark):
    costs = ["0", "10", "15", "15", "15", "20", "50", "50.01"]
    outliers_df = find_cost_outliers(silver(spark, *({"cost": cost} for cost in costs)))
    assert collect_tuples(outliers_df, "cost", "q1", "q3", "fence") == [
        (50.01, 10, 20, 50)
    ]


def test_peer_average_pools_tickets_from_other_vendors(spark):
    costs = [("A", "10"), ("A", "20"), ("B", "60"), ("C", "90")]
    tickets_df = silver(
        spark, *({"assigned_to": vendor, "cost": cost} for vendor, cost in costs)
    )
    assert collect_tuples(
        compare_vendors(tickets_df), "assigned_to", "volume_rank", "peer_avg_cost"
    ) == [
        ("A", 1, 75),
        ("B", 2, 40),
        ("C", 2, 30),
    ]


def test_backlog_carries_over_from_earlier_and_inactive_weeks(spark):
    tickets_df = silver(
        spark,
        {"created_at": "2020-01-01", "resolved_at": "2024-03-19"},
        {"created_at": "2024-03-11", "resolved_at": None},
        {"created_at": "2024-03-05", "resolved_at": "2024-01-01"},
    )
    weeks = collect_tuples(track_backlog(tickets_df, date(2024, 3, 5), weeks=4))
    assert [counts for _, _, *counts in weeks] == [
        [2, 1, 2],
        [0, 0, 2],
        [0, 1, 1],
        [0, 0, 1],
    ]


def test_delete_closes_interval_even_if_reinserted_with_same_status(spark):
    changes = [
        change(hour, "1", op, f"2024-05-01 0{hour}:00")
        for hour, op in enumerate("IUDI")
    ]
    intervals_df = build_status_intervals(
        input_table(spark, "ticket_changes", changes * 2)
    )
    assert collect_tuples(intervals_df, "spell_no", "status", "changes", "hours") == [
        (1, "open", 2, 2),
        (2, "open", 1, None),
    ]


def test_unfinished_run_ends_failure_streak_but_not_outage(spark):
    statuses = ["FAILED", "FAILED", "RUNNING", "FAILED", "SUCCESS", "FAILED"]
    health_df = health_by_stage(
        hourly_runs(spark, *({"status": status} for status in statuses))
    )
    assert collect_tuples(
        health_df, "longest_failure_streak", "avg_recovery_minutes"
    ) == [(2, 160)]


def test_volume_change_of_exactly_20_percent_does_not_alert(spark):
    runs_df = hourly_runs(
        spark, *({"rows_in": row_count} for row_count in [100, 120, None, 0, 1])
    )
    assert collect_tuples(
        detect_volume_anomalies(runs_df), "run_id", "previous_run_id", "change_pct"
    ) == [
        (3, 1, -100),
        (4, 3, None),
    ]
