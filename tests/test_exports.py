"""Tests that CSV exports are parsed consistently across header layouts and line endings."""

import gzip

import pytest

from tests.support.brute_force import row_hash
from tests.support.compare import assert_same_rows, collect_tuples
from tests.support.odd_data import edge_case_tables
from tests.support.tables import at, record, write_export
from ticketmill.plans.dashboard import run_dashboard
from ticketmill.plans.medallion import refresh
from ticketmill.schemas import TICKET_FIELDS
from ticketmill.sources.exports import MAX_FIELD_CHARACTERS, read_exports, scan_exports

LOAD_TIME = at("2030-01-01")
HEADER = ",".join(TICKET_FIELDS)


@pytest.fixture
def in_small_pieces(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    return session


def test_preserves_all_characters_across_line_endings(in_small_pieces, tmp_path):
    multiline_ticket = record("T-0", description='a "b",\n\r\n\r' * 3000)
    tickets = [multiline_ticket, *edge_case_tables()["raw_tickets"][:200]]
    rows_by_file = {
        "plain.csv": tickets,
        "from windows+%.csv": tickets,
        "old.csv": tickets[:9],
    }
    write_export(tmp_path / "plain.csv", tickets)
    write_export(tmp_path / "from windows+%.csv", tickets, "\r\n\r\n", "utf-8-sig")
    write_export(tmp_path / "old.csv", tickets[:9], "\r")
    write_export(tmp_path / "none.csv", [])
    (tmp_path / "nothing.csv").touch()

    expected = [
        {name: ticket[name] or None for name in TICKET_FIELDS}
        | {"row_hash": row_hash(map(ticket.get, TICKET_FIELDS))}
        | {"source_file": file, "record_no": record_no, "delivered_at": LOAD_TIME}
        for file, rows in rows_by_file.items()
        for record_no, ticket in enumerate(rows, start=1)
    ]
    exports = read_exports(in_small_pieces, str(tmp_path), LOAD_TIME)
    assert exports.count == len(expected)
    assert_same_rows(exports.records.toArrow().to_pylist(), expected)


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_split_read_matches_whole_file_read(in_small_pieces, tmp_path, line_end):
    descriptions = ['"Urgent" fix the lift', '5" pipe leaks', " padded "] * 200
    lines = [
        HEADER,
        *(f"T-{n},,,,,,,{text},,,,," for n, text in enumerate(descriptions)),
    ]
    (tmp_path / "a.csv").write_bytes(line_end.join(lines).encode())
    whole_df, split_df = (
        read_exports(
            in_small_pieces, str(tmp_path), LOAD_TIME, one_line_records=splittable
        ).records
        for splittable in (False, True)
    )
    assert len(split_df.inputFiles()) > len(whole_df.inputFiles())
    assert collect_tuples(whole_df, "record_no", "description") == list(
        enumerate(descriptions, start=1)
    )
    assert collect_tuples(split_df) == collect_tuples(whole_df)


@pytest.mark.parametrize(
    ("content", "problem"),
    [
        (HEADER.replace("cost,", ""), "Missing columns in .*a.csv: cost"),
        (f"{HEADER}\nshort\n{'x,' * 13}x", "Too many fields in a.csv"),
        (f"{HEADER}\n{'x,' * 13},,far out", "Too many fields in a.csv"),
        (f'{HEADER}\nT-1,"never closed\nT-2,swallowed\n', "Unclosed quote in a.csv"),
        (
            f'{HEADER}\nT-1,"never closed\n' + "T-2\n" * MAX_FIELD_CHARACTERS,
            "(?s)a.csv.*maximum",
        ),
    ],
    ids=[
        "lacking",
        "one more",
        "more after a gap",
        "open quote",
        "open quote in a large file",
    ],
)
def test_malformed_export_raises_error(spark, tmp_path, content, problem):
    (tmp_path / "a.csv").write_text(content)
    with pytest.raises(Exception, match=problem):
        read_exports(spark, str(tmp_path), LOAD_TIME)


def test_refresh_accepts_reordered_columns_extra_columns_and_gzip(
    spark, warehouse, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    reversed_fields = TICKET_FIELDS[::-1]
    extended_fields = ("floor", *TICKET_FIELDS, "_note")
    ticket = record("1", floor="3", _note="not hashed")
    write_export(export_dir / "backwards.csv", [ticket], fields=reversed_fields)
    write_export(export_dir / "widened.csv", [ticket], fields=extended_fields)
    (export_dir / "short.csv.gz").write_bytes(gzip.compress(f"{HEADER}\n2".encode()))

    refresh(spark, str(export_dir), warehouse.root, "bronze")
    assert collect_tuples(
        warehouse.bronze.read(), "_source_file", "ticket_id", "cost", "_row_hash"
    ) == [
        ("backwards.csv", "1", "100", row_hash(map(ticket.get, reversed_fields))),
        ("short.csv.gz", "2", None, row_hash(["2", *[None] * 12])),
        ("widened.csv", "1", "100", row_hash(map(ticket.get, extended_fields[:-1]))),
    ]


def test_files_are_parsed_once_without_python_udfs(spark, tmp_path, capsys):
    for name in "ab":
        write_export(tmp_path / f"{name}.csv", [record(name)])
    scan_exports(spark, str(tmp_path), TICKET_FIELDS, one_line_records=False)[
        0
    ].explain()
    read_exports(spark, str(tmp_path)).records.explain()
    plans = capsys.readouterr().out
    assert plans.count("FileScan csv") == 1 and "Python" not in plans


def test_dashboard_builds_panels_from_available_columns(spark, tmp_path):
    tickets = [record("1", sla_hours="1"), record("1"), record("2", category="x" * 51)]

    def get_row_counts_and_kpis(name, fields):
        panels = run_dashboard(
            spark, write_export(tmp_path / name, tickets, fields=fields)
        )
        kpis = tuple(panels.pop("overview_kpis").first())
        return [panel.count() for panel in panels.values()], kpis

    assert get_row_counts_and_kpis("all", TICKET_FIELDS) == (
        [2, 1, 1, 1],
        (3, 13, 2, 0, 1, 1, 0, 50),
    )
    assert get_row_counts_and_kpis("one", ["category"]) == (
        [1, 0, 0, 0],
        (3, 1, 3, 0, 0, 1, 0, None),
    )
