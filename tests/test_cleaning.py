"""Tests for interactions between cleaning rules. All tickets are synthetic."""

from decimal import Decimal
from functools import partial

import pytest

from tests.support.compare import collect_tuples
from tests.support.odd_data import SENTENCE
from tests.support.tables import input_table, record, records
from ticketmill.cleaning import identity, rules
from ticketmill.cleaning.records import to_bronze
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.labels import priority_level
from ticketmill.functions.text import fold, repair_punctuation
from ticketmill.schemas import DELIVERY_ORDER
from ticketmill.sources.literals import create_small_df


def silver(spark, *rows, **cleaner_options):
    return Cleaner(**cleaner_options).to_silver(to_bronze(records(spark, *rows)))


def test_deduplication_ignores_junk_and_keeps_first_valid_record(spark):
    tickets_df = silver(
        spark,
        record("T-1", submitted_by="ADMIN", cost="1"),
        record("T-1", submitted_by=" test ", cost="2"),
        record("T-1", cost="3"),
    )
    assert collect_tuples(tickets_df, "ticket_id", "cost", "submitted_by") == [
        ("T-1", 2, None)
    ]


def test_null_ids_and_each_whitespace_id_are_deduplicated_separately(spark):
    ids = [" ", None, "", "\t", " ", "TKT-SYNTH-0001"]
    tickets_df = silver(
        spark, *(record(ticket_id, cost=str(i)) for i, ticket_id in enumerate(ids))
    )
    assert collect_tuples(tickets_df, "cost", "ticket_id") == [
        (0, "TKT-SYNTH-0001"),
        (1, "TKT-SYNTH-0002"),
        (3, "TKT-SYNTH-0003"),
        (5, "TKT-SYNTH-0001"),
    ]


def test_synthetic_ids_are_not_truncated(spark):
    filled_df = identity.fill_missing_ids(
        records(spark, record(None)), DELIVERY_ORDER, after=9999
    )
    assert filled_df.first().ticket_id == "TKT-SYNTH-10000"


def test_misplaced_description_replaces_only_short_description(spark):
    tickets_df = silver(
        spark,
        record("1", category=SENTENCE, description="n" * 19),
        record("2", category=SENTENCE, description="n" * 20),
        record("3", category="x" * 50 + " ", description=None),
    )
    assert collect_tuples(tickets_df, "ticket_id", "category", "description") == [
        ("1", None, SENTENCE),
        ("2", None, "n" * 20),
        ("3", "General", None),
    ]


def test_resolution_hours_are_rounded_before_threshold_checks(spark):
    end_times = ["05 07:00:00", "05 07:59:50", "06 08:00:10", "06 08:01:00"]
    tickets_df = silver(
        spark, *(record(end, resolved_at=f"2024-03-{end}") for end in end_times)
    )
    rows = collect_tuples(
        tickets_df,
        "ticket_id",
        "resolution_hours",
        "is_sla_breached",
        "_cleaning_flags",
    )
    assert [metrics for _, *metrics in rows] == [
        [None, None, ["temporal_anomaly"]],
        [0, False, ["temporal_anomaly"]],
        [24, False, []],
        [Decimal("24.02"), True, []],
    ]


def test_alias_table_replaces_default_submitter_aliases(spark):
    tickets_df = records(
        spark, *(record(name, submitted_by=name) for name in ("L. CHEN", "y. brel"))
    )
    alias = {"spelling": "y. brel", "full_name": "Ysa McBrel"}
    aliases_df = input_table(spark, "submitter_aliases", [alias, alias])
    assert collect_tuples(rules.normalize_submitters(tickets_df), "submitted_by") == [
        ("Lisa Chen",),
        ("Y. Brel",),
    ]
    assert collect_tuples(
        rules.normalize_submitters(tickets_df, aliases_df), "submitted_by"
    ) == [
        ("L. Chen",),
        ("Ysa McBrel",),
    ]


def test_individual_rules_can_be_overridden(spark):
    # Intentional mojibake: a UTF-8 apostrophe decoded as Windows-1252.
    repair_cp1252 = partial(repair_punctuation, replacements={"â€™": "’"})
    tickets_df = silver(
        spark,
        record("1", priority="P1", description="Itâ€™s cold"),
        text_repairs={"description": [repair_cp1252]},
        value_rules={
            "priority": [fold, partial(priority_level, aliases={"Critical": ["p1"]})]
        },
    )
    assert collect_tuples(tickets_df, "priority", "description", "category") == [
        ("Critical", "It’s cold", "HVAC")
    ]


@pytest.mark.parametrize(
    ("given", "cleaned"),
    [
        ({"floor no.": "N/A"}, {"floor no.": "N/A"}),
        ({"category": "N/A", "_note": "x"}, {"category": "General", "_note": "x"}),
        ({"category": SENTENCE}, {"category": None}),
        (
            {"cost": "$5", "sla_hours": "4.0"},
            {"cost": "$5", "sla_hours": 4, "cost_cleaned": 5},
        ),
        (
            {"status": "closed ", "resolved_at": "?"},
            {"status": "closed", "resolved_at": None, "is_resolved": True},
        ),
    ],
)
def test_lenient_cleaning_skips_rules_for_missing_columns(spark, given, cleaned):
    input_df = create_small_df(spark, [given], dict.fromkeys(given, "string"))
    tickets_df, summary_df = Cleaner().clean_leniently(input_df)
    assert tickets_df.first().asDict() == cleaned
    assert collect_tuples(summary_df, "rows_in", "rows_out", "temporal_anomalies") == [
        (1, 1, 0)
    ]


def test_lenient_cleaning_accepts_typed_columns_and_deduplicates_in_read_order(spark):
    values = [(7, 8.0), (None, 4.0), (7, 2.0)]
    rows = [{"ticket_id": ticket_id, "sla_hours": hours} for ticket_id, hours in values]
    input_df = create_small_df(
        spark, rows, {"ticket_id": "bigint", "sla_hours": "double"}
    )
    tickets_df, summary_df = Cleaner().clean_leniently(input_df)
    assert collect_tuples(tickets_df) == [("7", 8), ("TKT-SYNTH-0001", 4)]
    assert collect_tuples(
        summary_df, "ticket_id_duplicates", "null_ticket_ids_fixed"
    ) == [(1, 1)]
