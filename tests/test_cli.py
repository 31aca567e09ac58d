"""End-to-end CLI tests, from ingesting an export to publishing a gold table."""

import pytest

from tests.support.compare import collect_tuples
from tests.support.tables import change, input_table, record, records, write_export
from ticketmill.catalog import all_queries
from ticketmill.cli import main
from ticketmill.plans.bronze import load_records


@pytest.fixture
def ticketmill(spark, monkeypatch, capsys):
    """Provide a function that runs a CLI command in the test SparkSession and returns stdout."""
    monkeypatch.setattr("ticketmill.cli.build_session", lambda: spark)

    def run_cli(*args):
        main(list(map(str, args)))
        return capsys.readouterr().out

    return run_cli


def test_proposals_take_effect_only_after_approval(ticketmill, warehouse, tmp_path):
    def refresh_and_get_categories():
        ticketmill("refresh", root, "--layer", "silver", "--approved-mapping")
        return dict(collect_tuples(warehouse.silver.read(), "ticket_id", "category"))

    root = warehouse.root
    export_path = write_export(tmp_path / "a.csv", [record("1", category="back lift")])
    upload_path = write_export(tmp_path / "b.csv", [record("2", category="pest")])
    assert "SUCCESS" in ticketmill("upload", root, upload_path)
    assert "silver.tickets: 2 rows written" in ticketmill("refresh", root, export_path)
    assert "semantic_classifier" in ticketmill("agents", root, "--model", "offline")
    assert refresh_and_get_categories()["1"] == "HVAC"

    proposals = collect_tuples(
        warehouse.read("lineage.agent_proposals"), "proposal_type", "proposal_id"
    )
    approved_ids = [
        proposal_id
        for proposal_type, proposal_id in proposals
        if proposal_type != "cleaning_rule"
    ]
    assert "GROUP BY category" in ticketmill("proposal", root, approved_ids[-1])
    assert "'back lift' -> Elevator" in ticketmill("proposal", root, approved_ids[0])
    assert "|ALL|true|3|" in ticketmill("costs", root).replace(" ", "")
    review_output = ticketmill(
        "review", root, "--approve", *approved_ids, "--reject", 999
    )
    assert "2 of 3 decisions applied" in review_output
    assert "cleaning_rule" in review_output and "gold_model" not in review_output

    assert refresh_and_get_categories()["1"] == "Elevator"
    ticketmill("publish", root)
    assert "Elevator" in ticketmill("show", root, "gold.spend_by_category")
    assert "0 rows written" in ticketmill("replay", root, "2030-01-01")
    assert "replay|SUCCESS" in ticketmill("runs", root)


def test_checks_and_profiles_warehouse(ticketmill, spark, warehouse):
    load_records(warehouse, records(spark, record("1", building="B" * 51), record("2")))
    ticketmill("refresh", warehouse.root, "--layer", "silver", "--mode", "extend")
    check_lines = ticketmill("check", warehouse.root).replace(" ", "").splitlines()
    assert [line for line in check_lines if line.endswith("|1|")] == [
        "|silver.tickets|max_length|building|1|"
    ]
    assert "|building|ALL|2|2|" in ticketmill("profile", warehouse.root).replace(
        " ", ""
    )


def test_applies_change_feed_and_rules(ticketmill, spark, warehouse, tmp_path):
    upload_path = write_export(tmp_path / "a.csv", [record("1"), record("2")])
    changes_df = input_table(
        spark, "ticket_changes", [change(1, "1", "D", "2024-05-01")]
    )
    changes_df.write.parquet(str(tmp_path / "feed"))
    with pytest.raises(SystemExit, match="--mode changes"):
        ticketmill("changes", warehouse.root, tmp_path / "feed")
    ticketmill("refresh", warehouse.root, "--uploads", upload_path, "--mode", "changes")
    assert "1 tickets changed" in ticketmill(
        "changes", warehouse.root, tmp_path / "feed"
    )
    assert collect_tuples(
        warehouse.read("gold.vendor_performance"), "total_tickets"
    ) == [(1,)]
    ticketmill("rules", warehouse.root)
    assert collect_tuples(warehouse.read("bronze.ruled_tickets"), "changed_fields") == [
        ("",),
        ("",),
    ]


def test_dashboard_runs_without_warehouse(ticketmill, tmp_path):
    output = ticketmill(
        "dashboard", write_export(tmp_path / "a.csv", [record("1"), record("2")])
    )
    assert "|2024-03|2|200.0|" in output.replace(" ", "")


def test_compaction_preserves_rows_and_lists_unreferenced_directories(
    ticketmill, spark, warehouse
):
    for ticket_id in "12":
        load_records(warehouse, records(spark, record(ticket_id)))
    first_dir, _ = warehouse.bronze.version().folders
    unreferenced_dirs = ticketmill(
        "compact", warehouse.root, "bronze.raw_tickets"
    ).split()
    assert unreferenced_dirs == [f"{warehouse.bronze.path}/{first_dir}"]
    assert collect_tuples(warehouse.bronze.read(), "ticket_id") == [("1",), ("2",)]
    assert collect_tuples(warehouse.bronze.read_last_write(), "ticket_id") == [("2",)]


def test_lists_and_runs_queries(ticketmill, spark, data_dirs, tmp_path):
    assert len(ticketmill("queries").splitlines()) == len(all_queries())
    ticketmill(
        "query", "recent_runs", data_dirs["small"], "--output", tmp_path / "runs"
    )
    assert spark.read.parquet(str(tmp_path / "runs")).count() == 10
