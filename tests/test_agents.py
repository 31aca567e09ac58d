"""Tests for the agents and AgentStore. All model responses are synthetic."""

import json
import math

import pytest

from tests.support.brute_force import ITEM_KEYS, response_items, get_typed_value
from tests.support.compare import assert_same_rows, sql_rows, collect_tuples
from tests.support.tables import at, input_table, record, records
from ticketmill.agents import queries
from ticketmill.agents.classifier import classify_categories
from ticketmill.agents.models import (
    CLASSIFIER,
    DATA_QUALITY,
    GOLD_DESIGN,
    ModelCallError,
    Reply,
)
from ticketmill.agents.publishing import publish_approved_models
from ticketmill.agents.runner import run_agents
from ticketmill.agents.stand_ins import OfflineModel, ReplayModel
from ticketmill.agents.store import AgentStore
from ticketmill.plans.medallion import run_layers
from ticketmill.schemas import TICKET_FIELDS

parametrize_datasets = pytest.mark.parametrize("data", ["small", "odd", "empty"])


def normalize_json(text):
    return text and json.dumps(json.loads(text, parse_int=float), sort_keys=True)


def records_with_categories(spark, *categories):
    return records(
        spark, *(record(str(i), category=label) for i, label in enumerate(categories))
    )


@pytest.fixture
def loaded(spark, warehouse):
    """Return a warehouse with 40 tickets in two categories loaded into bronze and silver."""
    for layer in ("bronze", "silver"):
        run_layers(
            warehouse, records_with_categories(spark, *["lift", " Pest"] * 20), layer
        )
    return warehouse


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.explode_responses])
def test_explodes_responses_into_items(query, data, result_of, data_dirs):
    expected = []
    for call in sql_rows("FROM model_calls", data_dirs[data]):
        outcome, items = response_items(call)
        row = {
            "call_id": call["call_id"],
            "agent_name": call["agent_name"],
            "outcome": outcome,
        }
        row["raw_response"] = call["response"] if outcome == "invalid" else None
        expected += [
            row
            | {"position": position, "item_json": normalize_json(json.dumps(item))}
            | {
                "item_name": get_typed_value(
                    item, ITEM_KEYS[call["agent_name"]][1], str
                )
            }
            for position, item in enumerate(items, start=1)
        ] or [row | {"position": 0, "item_json": None, "item_name": None}]

    actual = result_of(query, data).to_pylist()
    actual = [row | {"item_json": normalize_json(row["item_json"])} for row in actual]
    assert_same_rows(actual, expected)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.proposal_log])
def test_responses_become_pending_proposals(query, data, result_of, data_dirs):
    predictions = sql_rows("FROM ${confidence_gate} ORDER BY position", data_dirs[data])
    calls = {
        call["call_id"]: call for call in sql_rows("FROM model_calls", data_dirs[data])
    }
    expected = {
        (call_id, position): item
        for call_id, call in calls.items()
        for position, item in enumerate(response_items(call)[1], start=1)
        if call["agent_name"] != CLASSIFIER
    }
    for prediction in predictions:
        expected.setdefault((prediction["call_id"], 0), {})[prediction["raw"]] = (
            prediction["canonical"]
        )
    proposal_types = {DATA_QUALITY: "cleaning_rule", GOLD_DESIGN: "gold_model"}

    new_proposals = result_of(query, data).to_pylist()
    for row in new_proposals:
        call, proposal, item_count = (
            calls[row["call_id"]],
            json.loads(row["proposal"]),
            1,
        )
        if row["position"] == 0:
            item_count = len(proposal["mappings"])
            proposal = {
                entry["raw"]: entry["canonical"] for entry in proposal["mappings"]
            }
        assert proposal == expected.pop((row["call_id"], row["position"]))
        assert (row["status"], row["item_count"]) == ("PENDING", item_count)
        assert (row["agent_name"], row["created_at"]) == (
            call["agent_name"],
            call["created_at"],
        )
        assert row["proposal_type"] == proposal_types.get(
            call["agent_name"], "category_mapping"
        )
    assert not expected
    all_proposals = new_proposals + sql_rows("FROM agent_proposals", data_dirs[data])
    assert len({row["proposal_id"] for row in all_proposals}) == len(all_proposals)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.model_call_log])
def test_logs_one_call_with_cost_per_label_batch(query, data, result_of, data_dirs):
    batch_count = math.ceil(
        len(sql_rows("FROM ${distinct_labels}", data_dirs[data])) / 25
    )
    calls = result_of(query, data).sort_by("call_id").to_pylist()
    assert [call["call_id"] for call in calls] == list(range(1, batch_count + 1))
    for call in calls:
        expected_micro_usd = 0.15 * call["tokens_in"] + 0.60 * call["tokens_out"]
        assert 1e6 * call["cost_usd"] == pytest.approx(expected_micro_usd, abs=0.501)


def test_second_run_reads_all_labels_from_cache(spark, warehouse):
    store = AgentStore(warehouse)
    bronze_df = records_with_categories(
        spark, "lift", "lift", "Lift stuck", "wifi, lift, pest", "?", None
    )
    first_df = classify_categories(store, bronze_df, OfflineModel(), batch_size=3)
    second_df = classify_categories(store, bronze_df, OfflineModel(), batch_size=3)

    mapping = {
        "?": None,
        "Lift stuck": "Elevator",
        "lift": "Elevator",
        "wifi, lift, pest": None,
    }
    assert collect_tuples(first_df, "raw", "canonical", "origin") == [
        (*e, "new") for e in mapping.items()
    ]
    assert collect_tuples(second_df, "raw", "canonical", "origin") == [
        (*e, "cache") for e in mapping.items()
    ]
    complete_calls_df = store.calls.read().drop("error").dropna()
    assert collect_tuples(complete_calls_df, "call_id", "run_id") == [(1, 1), (2, 1)]
    proposals = [
        json.loads(text)
        for _, text in collect_tuples(store.proposals.read(), "run_id", "proposal")
    ]
    assert [(p["newly_classified"], p["from_cache"]) for p in proposals] == [
        (4, 0),
        (0, 4),
    ]


def test_large_mapping_round_trips_and_shadows_imported_mapping(spark, warehouse):
    mapping_json = json.dumps({"mappings": [{"raw": "old", "canonical": "HVAC"}]})
    metadata = {
        "agent_name": CLASSIFIER,
        "proposal_type": "category_mapping",
        "status": "APPROVED",
    }
    store = AgentStore(warehouse)
    imported_rows = [metadata | {"proposal_id": 7, "proposal": mapping_json}]
    store.import_proposals(input_table(spark, "agent_proposals", imported_rows))
    labels_df = spark.range(60_000).selectExpr(
        "lpad(id, 80, 'x') AS raw", "'HVAC' AS canonical"
    )
    with warehouse.log.run("test") as run:
        store.propose_mapping(labels_df, run)

    assert collect_tuples(store.newest_entries().groupBy("proposal_id").count()) == [
        (8, 60_000)
    ]
    assert collect_tuples(store.approved_mapping()) == [("old", "HVAC")]
    assert store.proposals.read().filter("length(proposal) > 100").isEmpty()


def test_failed_call_preserves_results_of_successful_calls(spark, warehouse):
    def flaky_model(request):
        if "wifi" in request.evidence:
            raise TimeoutError("no answer")
        return OfflineModel()(request)

    store = AgentStore(warehouse)
    bronze_df = records_with_categories(spark, "hvac", "lift", "pest", "wifi")
    with pytest.raises(
        ModelCallError, match="1 of the calls failed, with TimeoutError: no answer"
    ):
        classify_categories(
            store, bronze_df, flaky_model, batch_size=1, concurrent_calls=1
        )
    logged_calls = collect_tuples(store.calls.read(), "call_id", "error")
    assert logged_calls == [
        (1, None),
        (2, None),
        (3, None),
        (4, "TimeoutError: no answer"),
    ]

    rerun_df = classify_categories(store, bronze_df, OfflineModel(), batch_size=1)
    assert collect_tuples(rerun_df.filter("origin = 'new'"), "raw") == [("wifi",)]
    assert collect_tuples(warehouse.log.runs(), "run_id", "status") == [
        (1, "FAILED"),
        (2, "SUCCESS"),
    ]


def test_gold_design_agent_receives_business_context_and_logs_failure(loaded):
    def failing_model(request):
        raise RuntimeError(request.instructions.splitlines()[-1])

    store = AgentStore(loaded)
    with pytest.raises(ModelCallError, match="We run three hospitals"):
        run_agents(
            store, failing_model, agent=GOLD_DESIGN, context="We run three hospitals"
        )
    assert collect_tuples(store.calls.read().dropna(subset="error"), "agent_name") == [
        (GOLD_DESIGN,)
    ]


def test_classifier_accepts_only_valid_predictions_for_requested_labels(
    spark, warehouse
):
    predictions = [
        ("a", "HVAC", 0.5),
        ("b", "HVAC", 0.49),
        ("c", "Gardens", 1),
        ("z", "HVAC", 1),
    ]
    mappings = [
        dict(zip(["raw", "canonical", "confidence"], values)) for values in predictions
    ]
    model = ReplayModel(
        {CLASSIFIER: json.dumps({"mappings": mappings})}, OfflineModel()
    )
    store = AgentStore(warehouse)
    classified_df = classify_categories(
        store, records_with_categories(spark, *"abcd"), model
    )

    assert dict(collect_tuples(classified_df, "raw", "canonical")) == dict.fromkeys(
        "bcd"
    ) | {"a": "HVAC"}
    assert collect_tuples(store.mapping()) == [("a", "HVAC"), ("b", None), ("c", None)]


def test_cache_merge_is_idempotent(spark, warehouse):
    response = json.dumps(
        {"mappings": [{"raw": "a", "canonical": "HVAC", "confidence": 1}]}
    )
    call = {"call_id": 1, "agent_name": CLASSIFIER, "response": response}
    store = AgentStore(warehouse)
    calls_df = input_table(spark, "model_calls", [call])
    assert collect_tuples(store.merge_into_cache(calls_df)) == [
        ("a", "HVAC", None, "new")
    ]
    assert collect_tuples(store.merge_into_cache(calls_df)) == [
        ("a", "HVAC", "HVAC", "both")
    ]


def test_invalid_reviews_are_quarantined_once(spark, warehouse):
    store = AgentStore(warehouse)
    store.import_proposals(input_table(spark, "agent_proposals", [{"proposal_id": 1}]))
    decisions = [
        (1, 1, "APPROVED"),
        (2, 1, "maybe"),
        (3, 9, "REJECTED"),
        (3, 9, "REJECTED"),
    ]
    columns = ["review_id", "proposal_id", "decision", "reviewed_at"]
    rows = [dict(zip(columns, [*decision, at("2025-01-01")])) for decision in decisions]
    reviews_df = input_table(spark, "proposal_reviews", rows)

    assert [store.apply_reviews(reviews_df) for _ in range(2)] == [1, 0]
    assert collect_tuples(store.proposals.read(), "status", "applied_review_id") == [
        ("APPROVED", 1)
    ]
    assert collect_tuples(store.unusable_reviews.read(), "review_id", "reason") == [
        (2, "unknown decision"),
        (3, "unknown proposal"),
    ]


def test_advisory_agents_receive_data_profiles_and_report_call_costs(spark, loaded):
    payloads = {}

    def model(request):
        payloads[request.agent_name] = json.loads(request.evidence)
        return Reply(
            '{"rules": [{"rule_name": "a"}, {"rule_name": "b"}]}', "big", 1000, 100
        )

    price = {"model": "big", "price_in": 2.0, "price_out": 10.0}
    store = AgentStore(loaded, input_table(spark, "model_prices", [price]))
    quality_report = run_agents(store, model, agent=DATA_QUALITY)
    design_report = run_agents(store, model, agent=GOLD_DESIGN)

    assert collect_tuples(quality_report.activity) == [(DATA_QUALITY, 40, 1, 2)]
    assert collect_tuples(design_report.activity) == [(GOLD_DESIGN, 40, 1, 0)]
    assert collect_tuples(design_report.costs, "is_total", "total_cost") == [
        (False, 0.003),
        (True, 0.003),
    ]
    assert {
        profile["column_name"] for profile in payloads[DATA_QUALITY]["columns"]
    } == set(TICKET_FIELDS)
    assert " Pest" in {entry["value"] for entry in payloads[DATA_QUALITY]["values"]}
    assert [
        len(payloads[agent]["sample"]) for agent in (DATA_QUALITY, GOLD_DESIGN)
    ] == [30, 20]
    assert payloads[GOLD_DESIGN]["schema"]["cost"] == "decimal(12,2)"
    assert payloads[GOLD_DESIGN]["statistics"]["unique_categories"] == 2


def test_agents_make_no_calls_without_model(warehouse):
    report = run_agents(AgentStore(warehouse), model=None)
    assert report.activity.isEmpty()
    assert collect_tuples(report.costs, "agent_name", "calls") == [("ALL", 0)]


def gold_proposal(
    name, query, columns="category VARCHAR(3), tickets BIGINT", status="APPROVED"
):
    model = {
        "model_name": name,
        "sql_create": f"CREATE TABLE {name} ({columns});",
        "sql_populate": f"INSERT INTO {name} {query}",
    }
    return {
        "proposal_type": "gold_model",
        "proposal": json.dumps(model),
        "status": status,
    }


def test_publishes_only_valid_approved_gold_models(spark, loaded):
    counts_sql = "SELECT category, count(*) FROM silver.tickets GROUP BY category"
    proposals = [
        gold_proposal(
            "gold.sound", "SELECT 'replaced by the next', 0 FROM silver.tickets"
        ),
        gold_proposal("gold.sound", counts_sql),
        gold_proposal(
            "gold.listed", "(tickets, category) SELECT sum(1), '' FROM silver.tickets"
        ),
        gold_proposal("gold.pending", counts_sql, status="PENDING"),
        gold_proposal("gold.no_such_column", "SELECT floor_no, 1 FROM silver.tickets"),
        gold_proposal("gold.too_narrow", "SELECT category FROM silver.tickets"),
        gold_proposal(
            "gold.wrong_type", "SELECT category, building FROM silver.tickets"
        ),
        gold_proposal(
            "gold.no_such_type", counts_sql, columns="category WORDS, tickets BIGINT"
        ),
        gold_proposal(
            "gold.two_statements", f"{counts_sql}; DROP TABLE silver.tickets"
        ),
        gold_proposal(
            "gold.calls_code", "SELECT reflect('a', 'b'), 1 FROM silver.tickets"
        ),
        gold_proposal("gold.sla_performance", counts_sql),
        gold_proposal("silver.tickets", counts_sql),
    ]
    proposal_rows = [
        proposal | {"proposal_id": i} for i, proposal in enumerate(proposals)
    ]
    outcomes_df = publish_approved_models(
        loaded, input_table(spark, "agent_proposals", proposal_rows)
    )

    assert collect_tuples(
        outcomes_df.filter("published"), "proposal_id", "row_count"
    ) == [(1, 2), (2, 1)]
    assert outcomes_df.filter("NOT published AND reason <> ''").count() == 8
    assert collect_tuples(loaded.read("gold.sound")) == [
        ("Elevator", 20),
        ("Pest Control", 20),
    ]
    assert collect_tuples(loaded.read("gold.listed")) == [("", 40)]
    assert loaded.silver.read().count() == 40
    with pytest.raises(FileNotFoundError):
        loaded.read("gold.wrong_type")


@pytest.mark.parametrize(
    ("query", "data", "column", "proposed"),
    [
        (queries.propose_cleaning_rules, "small", "rule_name", {"flag_missing_cost"}),
        (
            queries.propose_gold_models,
            "small",
            "model_name",
            {"gold.spend_by_building"},
        ),
        (queries.build_approved_gold_models, "small", "published", {True, False}),
        (queries.propose_cleaning_rules, "empty", "rule_name", set()),
        (queries.propose_gold_models, "empty", "model_name", set()),
        (queries.build_approved_gold_models, "odd", "published", {False}),
    ],
)
def test_proposal_queries_run_on_data_directory(
    query, data, column, proposed, result_of
):
    actual = set(result_of(query, data)[column].to_pylist())
    assert proposed <= actual
    assert bool(actual) == bool(proposed)
