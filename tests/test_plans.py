"""Tests for the medallion layer jobs: idempotency, failure recovery and incremental loads."""

import json
from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import concat, raise_error

from tests.support.brute_force import parse_csv, row_hash
from tests.support.compare import assert_same_rows, sql_rows, collect_tuples
from tests.support.tables import at, change, input_table, record, records, write_export
from ticketmill.analytics.gold import GOLD_MODELS, VENDOR_PERFORMANCE, VOLUME_TRENDS
from ticketmill.cleaning.records import to_bronze
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.monitoring.runs import reconcile_runs
from ticketmill.plans import queries
from ticketmill.plans.bronze import load_records, load_uploads
from ticketmill.plans.change_feed import LiveSilver
from ticketmill.plans.gold import (
    rebuild_gold,
    refresh_changed_groups,
    replay_recent_weeks,
)
from ticketmill.plans.medallion import count_layer_rows, refresh, run_layers
from ticketmill.plans.silver import (
    extend_silver,
    find_tickets,
    get_latest_silver_table,
    upsert_silver,
)
from ticketmill.schemas import TICKET_FIELDS
from ticketmill.sources.warehouse import Warehouse

FAILING_CLEANER = Cleaner(
    value_rules={"building": [lambda col: concat(col, raise_error("rule broke"))]}
)


def layer_row_counts(warehouse):
    """Return row counts for the bronze, SLA, trend, vendor and silver tables, in that order."""
    return [row_count for _, row_count in collect_tuples(count_layer_rows(warehouse))]


def test_refresh_loads_csv_to_gold_and_is_idempotent(spark, warehouse, tmp_path):
    tickets = [
        record("1"),
        record("1"),
        record("1", cost="5"),
        record("2", category="asdf"),
    ]
    export_path = write_export(
        tmp_path / "export.csv", [*tickets, record("3", building="Depot")]
    )

    assert list(refresh(spark, export_path, warehouse.root).values()) == [4, 2, 2, 1, 2]
    assert refresh(spark, export_path, warehouse.root, "bronze") == {
        "bronze.raw_tickets": 0
    }
    assert layer_row_counts(warehouse) == [4, 2, 2, 1, 2]
    assert collect_tuples(warehouse.bronze.read(), "_raw_row_number") == [
        (1,),
        (3,),
        (4,),
        (5,),
    ]
    assert warehouse.silver.read().first()["_cleaned_at"] is not None

    runs_df = warehouse.log.runs()
    assert collect_tuples(
        runs_df, "run_id", "stage", "rows_in", "rows_out", "rows_dropped"
    ) == [
        (1, "bronze", 5, 4, 0),
        (2, "silver", 4, 2, 1),
        (3, "gold", 2, 5, 0),
        (4, "bronze", 5, 0, 0),
    ]
    assert (
        collect_tuples(reconcile_runs(runs_df, warehouse.log.rules()), "is_consistent")
        == [(True,)] * 4
    )


def test_failed_layer_preserves_table_and_skips_downstream_layers(spark, warehouse):
    run_layers(warehouse, records(spark, record("1")))
    raw_df = records(spark, record("1"), record("2", building="Depot"))
    with pytest.raises(Exception, match="rule broke"):
        run_layers(warehouse, raw_df, cleaner=FAILING_CLEANER)

    assert layer_row_counts(warehouse) == [2, 1, 1, 1, 1]
    last_run = max(warehouse.log.runs().collect())
    assert (last_run.stage, last_run.status) == ("silver", "FAILED")
    assert "rule broke" in last_run.error_message

    run_layers(Warehouse(spark, warehouse.root), raw_df)
    assert layer_row_counts(warehouse) == [2, 2, 2, 1, 2]


@pytest.mark.parametrize(
    "mistake", [{"layer": "platinum"}, {"mode": "guess"}, {"layer": "bronze"}]
)
def test_invalid_arguments_do_not_start_run(warehouse, mistake):
    with pytest.raises(ValueError):
        run_layers(warehouse, None, **mistake)
    assert warehouse.log.last_run_id() == 0


def test_empty_silver_empties_gold(spark, warehouse):
    run_layers(warehouse, records(spark, record("1")))
    warehouse.silver.replace(warehouse.silver.read().limit(0))
    rebuild_gold(warehouse)
    assert layer_row_counts(warehouse) == [1, 0, 0, 0, 0]


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.bronze_append_files])
def test_uploads_append_only_new_records_from_valid_files(
    query, data, result_of, data_dirs
):
    seen_hashes = {
        row["_row_hash"] for row in sql_rows("FROM ${bronze}", data_dirs[data])
    }
    expected = []
    for file in sql_rows(
        "FROM ticket_files ORDER BY delivered_at, file_name", data_dirs[data]
    ):
        header, rows = parse_csv(file["content"])
        has_extra_fields = any(len(row) > len(header) for row in rows)
        is_valid = set(TICKET_FIELDS) <= set(header) and not has_extra_fields
        loaded_rows = [dict(zip(header, row)) for row in rows if is_valid]
        hash_columns = [name for name in header if not name.startswith("_")]
        new_hashes = {
            row_hash(map(row.get, hash_columns)) for row in loaded_rows
        } - seen_hashes
        seen_hashes |= new_hashes
        expected.append(
            {
                "file_name": file["file_name"],
                "status": "SUCCESS" if is_valid else "FAILED",
                "rows_read": len(rows),
                "rows_inserted": len(new_hashes),
                "rows_skipped": len(loaded_rows) - len(new_hashes),
            }
        )
    assert_same_rows(result_of(query, data).to_pylist(), expected)


def test_reupload_is_idempotent_and_reports_rejection_reasons(spark, warehouse):
    header = ",".join(TICKET_FIELDS)
    contents = {
        "a": f"{header}\nT-1",
        "b": f"{header}\n{header},more",
        "c": f"x{header}\nT-3",
    }
    rows = [
        {"file_name": name, "content": text, "delivered_at": at("2025-01-01")}
        for name, text in contents.items()
    ]
    files_df = input_table(spark, "ticket_files", rows)
    load_uploads(warehouse, files_df)
    assert collect_tuples(
        load_uploads(warehouse, files_df), "file_name", "rows_skipped", "reason"
    ) == [
        ("a", 1, None),
        ("b", 0, "A record has more fields than the header"),
        ("c", 0, "Missing columns: ticket_id"),
    ]
    assert collect_tuples(warehouse.bronze.read(), "ticket_id", "_source_file") == [
        ("T-1", "a")
    ]


def test_extend_silver_resumes_after_rebuild_and_recovers_from_failure(
    spark, warehouse
):
    run_layers(warehouse, records(spark, record("1"), record(None)), "bronze")
    run_layers(warehouse, None, "silver")
    new_records = [
        record(id, "2024-03-07", cost="7") for id in ("1", None, " ", "TKT-SYNTH-0001")
    ]
    load_records(warehouse, records(spark, *new_records))

    with pytest.raises(Exception, match="rule broke"):
        extend_silver(warehouse, FAILING_CLEANER)
    assert [extend_silver(warehouse, Cleaner()) for _ in range(2)] == [2, 0]
    assert collect_tuples(warehouse.silver.read(), "cost", "ticket_id") == [
        (7, "TKT-SYNTH-0001"),
        (7, "TKT-SYNTH-0002"),
        (100, "1"),
        (100, "TKT-SYNTH-0001"),
    ]
    retry_run = warehouse.log.runs().filter("run_id = 5").first()
    assert (
        retry_run.rows_in,
        json.loads(retry_run.details)["null_ticket_ids_fixed"],
    ) == (4, 1)


def test_incremental_refresh_updates_only_changed_groups(spark, warehouse):
    tickets = [
        record("1", assigned_to="Stays", building="Depot"),
        record("2", assigned_to="Loses"),
    ]
    run_layers(warehouse, records(spark, *tickets), mode="upsert")
    old_timestamps = dict(
        collect_tuples(
            warehouse.read(VENDOR_PERFORMANCE.table), "assigned_to", "_refreshed_at"
        )
    )

    reassigned_ticket = record("2", "2024-03-07", assigned_to="Gains", building="Tower")
    run_layers(warehouse, records(spark, reassigned_ticket), mode="upsert")
    assert set(refresh_changed_groups(warehouse).values()) == {0}
    with pytest.raises(ValueError, match="late tickets included"):
        replay_recent_weeks(warehouse, date(2024, 3, 7))

    new_timestamps = dict(
        collect_tuples(
            warehouse.read(VENDOR_PERFORMANCE.table), "assigned_to", "_refreshed_at"
        )
    )
    assert new_timestamps["Gains"] > new_timestamps["Stays"] == old_timestamps["Stays"]
    for model in GOLD_MODELS:
        rebuilt_df = model.build(get_latest_silver_table(warehouse).read())
        assert collect_tuples(
            warehouse.read(model.table), *model.schema
        ) == collect_tuples(rebuilt_df)


def test_gold_table_catches_up_after_missed_refresh(spark, warehouse):
    both_models = [VENDOR_PERFORMANCE, VOLUME_TRENDS]
    schedule = {
        "2024-03-06": both_models,
        "2024-03-07": [VOLUME_TRENDS],
        "2024-03-08": both_models,
    }
    for day, models in schedule.items():
        load_records(
            warehouse, records(spark, record("1", day, assigned_to=day, building=day))
        )
        upsert_silver(warehouse, Cleaner())
        refresh_changed_groups(warehouse, models=models)
    assert collect_tuples(warehouse.read(VENDOR_PERFORMANCE.table), "assigned_to") == [
        ("2024-03-08",)
    ]
    assert collect_tuples(warehouse.read(VOLUME_TRENDS.table), "building") == [
        ("2024-03-08",)
    ]


def test_replay_includes_late_tickets_from_recent_weeks_only(spark, warehouse):
    tickets = [
        record("1", "2024-03-06", created_at="2024-03-05"),
        record("2", "2024-03-20", created_at="2024-03-11"),
        record("3", "2024-03-20", created_at="2024-03-12"),
        record("4", "2024-03-21", created_at="2024-03-12"),
    ]
    for layer in ("bronze", "silver"):
        run_layers(warehouse, records(spark, *tickets), layer)
    rebuild_gold(warehouse, [VOLUME_TRENDS], loaded_before=date(2024, 3, 20))
    for _ in range(2):
        replay_recent_weeks(warehouse, date(2024, 3, 20))

    trends_df = warehouse.read(VOLUME_TRENDS.table)
    assert collect_tuples(
        trends_df, "week_start", "tickets_opened", "_replayed_on"
    ) == [
        (date(2024, 3, 5), 1, None),
        (date(2024, 3, 12), 1, date(2024, 3, 20)),
    ]
    monday_trends_df = replace(VOLUME_TRENDS, first_weekday="MON").build(
        warehouse.silver.read()
    )
    assert collect_tuples(monday_trends_df, "tickets_opened") == [(1,), (3,)]


def test_lookup_prunes_month_partitions_and_binds_parameters(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), divide_by_date=True)
    days = [None, "2024-01-31", "2024-03-01", "2024-03-31", "2024-04-01"]
    for layer in ("bronze", "silver"):
        run_layers(
            warehouse,
            records(spark, *(record(day, created_at=day) for day in days)),
            layer,
        )
    assert warehouse.silver.read().count() == 5

    (january_file,) = tmp_path.glob("silver/tickets/*/_created_month=2024-01/*.parquet")
    january_file.write_text("no longer readable")
    march_range = at("2024-03-01"), at("2024-04-01")
    result_df = find_tickets(warehouse.silver, *march_range, "High")
    assert collect_tuples(result_df, "ticket_id") == [("2024-03-01",), ("2024-03-31",)]
    assert find_tickets(warehouse.silver, *march_range, "' OR '' = '").isEmpty()


def test_merge_ignores_stale_and_duplicate_changes(spark, warehouse):
    live_silver = LiveSilver(warehouse, Cleaner())
    live_silver.start_from(
        Cleaner().to_silver(to_bronze(records(spark, *map(record, "123"))))
    )
    newer = [
        change(8, "1", "D", "2024-05-02"),
        change(9, "2", "U", "2024-05-02", cost="9"),
    ]
    older = [change(10, "1", "U", "2024-05-01"), change(7, "2", "D", "2024-05-02")]

    batches = (
        input_table(spark, "ticket_changes", batch) for batch in (newer, older + newer)
    )
    assert list(map(live_silver.merge, batches)) == [2, 0]
    assert collect_tuples(live_silver.read(), "ticket_id", "cost", "change_id") == [
        ("2", 9, 9),
        ("3", 100, None),
    ]
