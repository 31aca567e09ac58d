"""Tests for report queries, using small synthetic inputs and hand-calculated results."""

import json

import pytest

from tests.support.compare import collect_tuples
from tests.support.tables import at, record, write_data_folder
from ticketmill.catalog import all_queries


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that takes one override dict per raw ticket, plus any extra tables."""

    def run(query_name, *overrides, **tables):
        tables["raw_tickets"] = [
            record(**{"ticket_id": f"T{index}", "record_no": index} | fields)
            for index, fields in enumerate(overrides)
        ]
        return all_queries()[query_name](spark, write_data_folder(tmp_path, tables))

    return run


def rows(column_names, *values):
    return [dict(zip(column_names.split(), row, strict=True)) for row in values]


def rows_with_values(field, values):
    return [{field: value} for value in values]


def answers(*mappings):
    return json.dumps({"mappings": rows("raw canonical confidence", *mappings)})


def test_sla_breach_streak_requires_three_consecutive_months(report):
    def make_tickets(building, sla_hours, *months):
        format_ts = "2024-0{}-05 {}:00:00".format
        base = {"building": building, "sla_hours": sla_hours}
        return [
            base | {"created_at": format_ts(m, "08"), "resolved_at": format_ts(m, 10)}
            for m in months
        ]

    tickets = make_tickets("Chronic", "1", 1, 2, 3, 5) + make_tickets(
        "Chronic", "24", 2
    )
    tickets += make_tickets("Gap", "1", 1, 2, 4, 5) + make_tickets(
        "Sound", "24", 1, 2, 2, 3, 4, 5
    )
    streaks_df = report("chronic_sla_misses", *tickets)
    assert collect_tuples(streaks_df) == [
        ("Chronic", "HVAC", "2024-01", "2024-03", 3, 4, 3, 75.0)
    ]


def test_keywords_match_whole_words_and_break_ties_by_first_term(report):
    terms = rows(
        "term_id term category", (1, "leak", "P"), (2, "air con", "H"), (3, "fan", "H")
    )
    descriptions = ["AIR-con fan leak", "fan fan leak", "leaky fanfare", None]
    scored_df = report(
        "keyword_categories",
        *rows_with_values("description", descriptions),
        taxonomy_terms=terms,
    )
    assert collect_tuples(scored_df.drop("source_file")) == [
        (0, "H", 2, 2 / 3),
        (1, "P", 1, 0.5),
        (2, None, 0, 0),
        (3, None, 0, 0),
    ]


def test_row_lineage_maps_records_to_outcome_and_silver_ticket(report):
    duplicate = {"ticket_id": "A"}
    junk = {"category": "test"}
    blank_id = {"ticket_id": " "}
    lineage_df = report(
        "row_lineage", duplicate, duplicate, duplicate | {"cost": "1"}, junk, blank_id
    )
    assert collect_tuples(lineage_df, "record_no", "fate", "silver_ticket_id") == [
        (0, "kept", "A"),
        (1, "copy", "A"),
        (2, "duplicate_id", "A"),
        (3, "junk", None),
        (4, "kept", "TKT-SYNTH-0001"),
    ]


def test_record_is_late_after_seven_days(report):
    days = ["2024-03-07", "2024-03-06", "2024-02-28", "2024-02-27", "never"]
    lag_df = report("arrival_lag", *rows_with_values("created_at", days))
    assert collect_tuples(lag_df.drop("load_date")) == [(5, 1, 1, 1, 3.5, 8)]


def test_abbreviated_name_matches_most_frequent_full_name(report):
    names = [
        "A. Vey",
        " a. vey",
        "Ann Vey",
        "Art Vey",
        "ART VEY",
        "Bo Vey",
        "C. Vey",
        "B. Vey",
    ]
    aliases = rows("spelling full_name", ("b. vey", "Bo Vey"))
    variants_df = report(
        "submitter_variants",
        *rows_with_values("submitted_by", names),
        submitter_aliases=aliases,
    )
    assert collect_tuples(variants_df) == [
        ("a. vey", 2, 2, "art vey", 2 / 3),
        ("c. vey", 1, 0, None, None),
    ]


def test_type_tag_requires_most_values_and_pii_flag_only_one(report):
    aliases = rows("spelling full_name", ("ysa brel", "Ysa Brel"))
    overrides = {"cost": "TBD", "description": "Write to someone@example.org"}
    tags_df = report("column_tags", {}, overrides, submitter_aliases=aliases)
    assert collect_tuples(
        tags_df.filter("type_tag <> 'text' OR is_personal"), "column_name", "type_tag"
    ) == [
        ("created_at", "timestamp"),
        ("description", "text"),
        ("resolved_at", "timestamp"),
        ("sla_hours", "number"),
        ("submitted_by", "text"),
    ]


def test_drift_compares_with_previous_non_empty_month(report):
    loads = [("2024-01-09", cost) for cost in ("1", None)]
    loads += [("2024-03-09", cost) for cost in ("1", "2", "2", "")]
    drift_df = report("profile_drift", *rows("day cost", *loads)).filter(
        "column_name = 'cost'"
    )
    assert collect_tuples(drift_df.drop("column_name")) == [
        ("2024-01", 2, 50, None, 1, 1),
        ("2024-03", 4, 25, 50, 2, 1),
    ]


def test_value_patterns_mask_only_digits_and_ascii_letters(report):
    patterns_df = report(
        "value_shapes", *rows_with_values("cost", ["$21", "$12", "été 7", "n/a", None])
    )
    assert collect_tuples(
        patterns_df.filter("column_name = 'cost'").drop("column_name")
    ) == [
        ("$99", 2, 0.5, "$12"),
        ("A/A", 1, 0.25, "n/a"),
        ("éAé 9", 1, 0.25, "été 7"),
    ]


def test_rejected_values_are_ranked_by_frequency(report):
    rejected_df = report(
        "rejected_values", *rows_with_values("cost", ["TBD", "-5", "TBD", "7", None])
    )
    assert collect_tuples(rejected_df) == [("cost", 1, "TBD", 2), ("cost", 2, "-5", 1)]


def test_predictions_are_scored_against_latest_label(report):
    labels = [(1, "a", "Cleaning"), (2, "a", "HVAC"), (3, "b", None), (4, "c", "HVAC")]
    response = answers(
        ("b", None, 1), ("c", "HVAC", 0.1), *((raw, "HVAC", 1) for raw in "abz")
    )
    scores_df = report(
        "classifier_scorecard",
        category_labels=rows("label_id raw_value true_category", *labels),
        model_calls=rows(
            "call_id agent_name response", (1, "semantic_classifier", response)
        ),
    )
    assert collect_tuples(scores_df) == [("unknown", 5, 4, 2, 1, 1, 0.5)]


def test_confusion_matrix_reports_recall_and_precision(report):
    labels = rows(
        "label_id raw_value true_category",
        (1, "a/c", "HVAC"),
        (2, "access", "Security"),
        (3, "security", "Security"),
        (4, "???", None),
    )
    confusion_df = report("category_rule_confusion", category_labels=labels)
    assert collect_tuples(confusion_df) == [
        ("HVAC", "HVAC", 1, 1, 0.5, "a/c"),
        ("None", "None", 1, 1, 1, "???"),
        ("Security", "HVAC", 1, 0.5, 0.5, "access"),
        ("Security", "Security", 1, 0.5, 1, "security"),
    ]


def test_unusable_responses_increase_cost_per_item(report):
    defaults = {
        "agent_name": "semantic_classifier",
        "model": "m",
        "tokens_in": 10**6,
        "tokens_out": 0,
    }
    valid_response = answers(("a", None, 1), ("b", None, 1))
    outcomes = [
        (1, valid_response, 40),
        (2, "oops", 10),
        (3, "{}", 20),
        (4, None, None),
    ]
    quality_df = report(
        "agent_call_quality",
        model_calls=[
            defaults | call for call in rows("call_id response latency_ms", *outcomes)
        ],
        model_prices=rows("model price_in price_out", ("m", 3.0, 9.0)),
    )
    assert collect_tuples(quality_df.drop("agent_name", "model")) == [
        (4, 1, 1, 2, 0.25, 20, 40, 6.0)
    ]


def test_review_time_excludes_pending_proposals(report):
    start = at("2025-01-01")
    proposals = rows(
        "proposal_id status created_at reviewed_at",
        (1, "APPROVED", start, at("2025-01-01 02:00")),
        (2, "REJECTED", start, at("2025-01-01 05:00")),
        (3, "PENDING", at("2025-01-03"), at("2025-02-01")),
        (4, "PENDING", at("2025-01-02"), None),
    )
    queue_df = report("proposal_queue", agent_proposals=proposals).drop(
        "agent_name", "proposal_type"
    )
    assert collect_tuples(queue_df) == [(4, 2, at("2025-01-02"), 2, 0.5, 3.5)]
