"""Test late-arriving files and warehouse settings that persist between runs."""

import json
from datetime import date

import pyarrow as pa
import pytest

from tests.support.brute_force import parse_csv, row_hash
from tests.support.compare import assert_same_rows, run_sql, sql_rows, collect_tuples
from tests.support.tables import arrow_table, change, input_table, record, records
from ticketmill.analytics.gold import GOLD_MODELS, VENDOR_PERFORMANCE, VOLUME_TRENDS
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.monitoring.constraints import check_warehouse
from ticketmill.plans import queries
from ticketmill.plans.change_feed import LiveSilver
from ticketmill.plans.gold import replay_recent_weeks
from ticketmill.plans.medallion import run_layers
from ticketmill.profiling.stored import refresh_monthly_sketches
from ticketmill.schemas import CLEAN_TICKET_SCHEMA, TICKET_FIELDS
from ticketmill.sources.warehouse import Warehouse

TRENDS_WITH_MISSING_IDS_SQL = """
    WITH real_rows AS (
        SELECT *, row_number() OVER (ORDER BY delivered_at, source_file, record_no, _row_hash)
            AS arrival
        FROM stored WHERE NOT ${is_junk}
    ), first_rows AS (
        FROM real_rows
        QUALIFY arrival = min(arrival) OVER (PARTITION BY ticket_id)
            OR coalesce(${stripped(ticket_id)}, '') = ''
    ), named AS ${with_synthetic_ids(first_rows)}, tickets AS ${cleaned(named)}
    FROM ${trend_table(tickets)}
"""


def contents(warehouse):
    gold_rows = [
        collect_tuples(warehouse.read(model.table), *model.schema)
        for model in GOLD_MODELS
    ]
    estimates = collect_tuples(refresh_monthly_sketches(warehouse))
    return (
        collect_tuples(warehouse.tickets(), *CLEAN_TICKET_SCHEMA),
        gold_rows,
        estimates,
    )


@pytest.mark.parametrize("mode", ["extend", "upsert"])
def test_incremental_load_of_late_files_matches_full_rebuild(
    spark, warehouse, tmp_path, mode
):
    april_records = [record(ticket_id, "2024-04-02") for ticket_id in "12"]
    late_records = [
        record("1", "2024-03-06", building="Older"),
        record("2", "2024-04-02", source_file="same time.csv", building="Newer"),
        record("3", "2024-03-06", assigned_to="Late Crew"),
        record(None, "2024-03-06"),
    ]
    run_layers(warehouse, records(spark, *april_records), mode=mode)
    refresh_monthly_sketches(warehouse)
    run_layers(warehouse, records(spark, *late_records))

    rebuilt = Warehouse(spark, str(tmp_path / "from scratch"))
    run_layers(
        rebuilt,
        records(spark, *april_records).union(records(spark, *late_records)),
        mode=mode,
    )
    assert warehouse.tickets().count() == 4
    assert contents(warehouse) == contents(rebuilt)


def test_late_file_with_only_new_tickets_is_appended(spark, warehouse):
    for ticket in (record("1", "2024-03-07"), record("2", "2024-03-06")):
        for layer in ("bronze", "silver"):
            run_layers(warehouse, records(spark, ticket), layer, mode="extend")
    assert (warehouse.silver.version().action, warehouse.tickets().count()) == (
        "append",
        2,
    )
    assert warehouse.silver.facts["watermark"] == "2024-03-07 00:00:00"
    assert (
        json.loads(max(warehouse.log.runs().collect()).details)["rows_behind_watermark"]
        == 1
    )


def test_gold_only_run_and_constraint_checks_read_upserted_silver(spark, warehouse):
    run_layers(warehouse, records(spark, record("1", building="B" * 51)), mode="upsert")
    reopened = Warehouse(spark, warehouse.root)
    run_layers(reopened, None, "gold")
    assert [reopened.read(model.table).count() for model in GOLD_MODELS] == [1, 1, 1]
    assert collect_tuples(
        check_warehouse(reopened).filter("violations > 0"), "rule"
    ) == [("max_length",)]


def test_change_feed_propagates_to_gold_and_persists_after_later_exports(
    spark, warehouse
):
    def collect_vendor_counts():
        return collect_tuples(
            warehouse.read(VENDOR_PERFORMANCE.table), "assigned_to", "total_tickets"
        )

    run_layers(warehouse, records(spark, record("1"), record("2")), mode="changes")
    changes = [
        change(1, "1", "D", "2024-05-01"),
        change(2, "2", "U", "2024-05-01", assigned_to="New"),
    ]
    LiveSilver(warehouse, Cleaner()).merge(
        input_table(spark, "ticket_changes", changes)
    )
    run_layers(warehouse, None, "gold")
    assert collect_vendor_counts() == [("New", 1)]

    run_layers(warehouse, records(spark, record("3", "2024-06-01")))
    assert collect_vendor_counts() == [("New", 1), ("Night Crew", 1)]
    assert check_warehouse(warehouse).filter("violations > 0").isEmpty()


def test_first_weekday_and_keep_missing_ids_persist_between_runs(spark, warehouse):
    first, second = (record(None, day) for day in ("2024-03-06", "2024-03-07"))
    settings = {"mode": "extend", "keep_missing_ids": True, "first_weekday": "MON"}
    run_layers(warehouse, records(spark, first), **settings)
    run_layers(Warehouse(spark, warehouse.root), records(spark, second | {"cost": "5"}))
    replay_recent_weeks(warehouse, date(2024, 3, 8))
    trends_df = warehouse.read(VOLUME_TRENDS.table)
    assert collect_tuples(trends_df, "week_start", "tickets_opened") == [
        (date(2024, 3, 4), 2)
    ]
    assert collect_tuples(warehouse.tickets(), "ticket_id") == [
        ("TKT-SYNTH-0001",),
        ("TKT-SYNTH-0002",),
    ]


@pytest.mark.parametrize("data", ["small", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.backfill_uploads])
def test_backfill_report_matches_diff_of_full_rebuilds(
    query, data, result_of, data_dirs
):
    data_dir = data_dirs[data]
    keys = VOLUME_TRENDS.keys
    rows_by_hash = {
        row["_row_hash"]: row for row in sql_rows("FROM ${bronze}", data_dir)
    }

    def compute_trends():
        hashes = pa.array(rows_by_hash, pa.string())
        table = arrow_table("raw_tickets", rows_by_hash.values()).append_column(
            "_row_hash", hashes
        )
        rows = run_sql(TRENDS_WITH_MISSING_IDS_SQL, data_dir, stored=table).to_pylist()
        return {tuple(map(row.pop, keys)): row for row in rows}

    before = compute_trends()
    for file in sql_rows(
        "FROM ticket_files ORDER BY delivered_at, file_name", data_dir
    ):
        header, rows = parse_csv(file["content"])
        if set(TICKET_FIELDS) <= set(header) and all(
            len(row) <= len(header) for row in rows
        ):
            for record_no, row in enumerate(rows, start=1):
                fields = {name: value or None for name, value in zip(header, row)}
                digest = row_hash(
                    fields.get(name) for name in header if not name.startswith("_")
                )
                source_metadata = {
                    "source_file": file["file_name"],
                    "record_no": record_no,
                }
                rows_by_hash.setdefault(digest, fields | file | source_metadata)
    after = compute_trends()

    null_metrics = {name: None for name in VOLUME_TRENDS.schema if name not in keys}
    expected = [
        dict(zip(keys, key))
        | {
            "change": (
                "added"
                if key not in before
                else "changed" if key in after else "removed"
            )
        }
        | {"opened_before": before.get(key, null_metrics)["tickets_opened"]}
        | after.get(key, null_metrics)
        for key in before | after
        if before.get(key) != after.get(key)
    ]
    assert bool(expected) == (data != "empty")
    assert_same_rows(result_of(query, data).to_pylist(), expected)
