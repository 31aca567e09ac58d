"""Agent jobs and reports over a data directory. Model calls default to offline stubs."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, length, when

from ticketmill.agents import advisors, costs, mappings, responses, scoring
from ticketmill.agents.approved_rules import apply_rules
from ticketmill.agents.classifier import classify_categories, read_taxonomy
from ticketmill.agents.keywords import score_keywords
from ticketmill.agents.models import DATA_QUALITY, GOLD_DESIGN, Model
from ticketmill.agents.proposals import summarize_queue
from ticketmill.agents.publishing import publish_approved_models
from ticketmill.agents.runner import run_agents
from ticketmill.agents.stand_ins import OfflineModel, ReplayModel
from ticketmill.agents.store import AgentStore
from ticketmill.cleaning.layers import bronze_view, build_cleaner, silver_view
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.variants import (
    get_json_number,
    get_json_string,
    with_parsed_json,
)
from ticketmill.operators.dedup import last_per_key
from ticketmill.operators.projections import cast_decimals_to_double
from ticketmill.plans.bronze import load_records
from ticketmill.plans.silver import rebuild_silver, store_silver
from ticketmill.sources.datasets import read_input
from ticketmill.sources.warehouse import Warehouse
from ticketmill.vocabulary import MAX_CATEGORY_LENGTH

logger = logging.getLogger(__name__)


def distinct_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw categories in bronze, the only values the classifier needs."""
    return mappings.count_labels(bronze_view(spark, data_dir))


def latest_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label cache: the classifier's latest approved or pending mapping."""
    return _store_with_proposals(spark, data_dir).newest_entries()


def unmapped_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw categories missing from the label cache."""
    cache = latest_mapping(spark, data_dir)
    return distinct_labels(spark, data_dir).join(cache, "raw", "left_anti")


def explode_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode responses into one row per mapping, rule or gold model, keeping invalid responses."""
    return responses.explode_response_items(
        read_input(spark, data_dir, "model_calls")
    ).select(
        "call_id",
        "position",
        "agent_name",
        "outcome",
        "item_name",
        "item_json",
        "raw_response",
    )


def confidence_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return logged classifier answers, with ``canonical`` null below the confidence threshold."""
    answers = responses.extract_classifier_answers(
        read_input(spark, data_dir, "model_calls")
    )
    return answers.select(
        "call_id", "position", "raw", "proposed", "confidence", "canonical"
    )


def merge_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all logged answers into the label cache, then save and return the new version."""
    calls = read_input(spark, data_dir, "model_calls")
    return _store_with_proposals(spark, data_dir).merge_into_cache(calls)


def keyword_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify records by description keywords, treating an overlong category as a description."""
    is_misplaced = length("category") > MAX_CATEGORY_LENGTH
    text = when(is_misplaced, col("category")).otherwise(col("description"))
    tickets = read_input(spark, data_dir, "raw_tickets").withColumn("text", text)
    terms = read_input(spark, data_dir, "taxonomy_terms")
    return score_keywords(tickets, ["source_file", "record_no"], terms)


def classify_labels(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Map raw categories to the taxonomy (by keyword by default) and save the result for review."""
    taxonomy = read_taxonomy(read_input(spark, data_dir, "taxonomy_terms"))
    store = _store_with_proposals(spark, data_dir)
    bronze = bronze_view(spark, data_dir)
    return classify_categories(store, bronze, model or OfflineModel(taxonomy), taxonomy)


def apply_approved_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize tickets with the latest approved mapping, falling back to the alias rules."""
    cleaner = Cleaner(
        category_mapping=_store_with_proposals(spark, data_dir).approved_mapping()
    )
    return silver_view(spark, data_dir, cleaner).select(
        "_bronze_row_hash",
        "ticket_id",
        col("_raw_category").alias("raw_category"),
        col("_rule_category").alias("rule_category"),
        "category",
        when(isnull("_mapped_category"), "rule")
        .otherwise("mapping")
        .alias("category_source"),
    )


def apply_approved_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the approved cleaning rules to bronze records and report which fields changed."""
    proposals = read_input(spark, data_dir, "agent_proposals")
    return apply_rules(
        Warehouse.scratch(spark), bronze_view(spark, data_dir), proposals
    )


def proposal_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append proposals from the logged calls to the proposal table and return the new rows."""
    store = _store_with_proposals(spark, data_dir)
    return store.propose_from(read_input(spark, data_dir, "model_calls")).select(
        "call_id",
        "position",
        "proposal_id",
        "agent_name",
        "proposal_type",
        "status",
        "created_at",
        "item_count",
        "proposal",
    )


def proposal_review_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge outstanding review decisions into the proposal table and return the updated table."""
    store = _store_with_proposals(spark, data_dir)
    store.apply_reviews(read_input(spark, data_dir, "proposal_reviews"))
    return store.proposals.read().select(
        "proposal_id",
        "agent_name",
        "proposal_type",
        "status",
        "reviewed_at",
        "reviewer_notes",
        "applied_review_id",
    )


def proposal_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the review queue: pending proposals, approval rate and turnaround time."""
    return summarize_queue(read_input(spark, data_dir, "agent_proposals"))


def classifier_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each model's logged category answers against the ground-truth labels."""
    labels = read_input(spark, data_dir, "category_labels")
    return scoring.score_models(read_input(spark, data_dir, "model_calls"), labels)


def category_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of the alias rules against the ground-truth labels."""
    return scoring.rule_confusion_matrix(read_input(spark, data_dir, "category_labels"))


def price_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cost of each model call and write its usage to the call log."""
    calls = read_input(spark, data_dir, "model_calls").drop("response")
    logged_calls = _store_with_prices(spark, data_dir).log_calls(calls)
    return cast_decimals_to_double(logged_calls.drop("response", "error", "run_id"))


def model_call_log(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Classify all labels with an empty cache and return each call's token usage and cost."""
    taxonomy = read_taxonomy(read_input(spark, data_dir, "taxonomy_terms"))
    store = _store_with_prices(spark, data_dir)
    bronze = bronze_view(spark, data_dir)
    classify_categories(store, bronze, model or OfflineModel(taxonomy), taxonomy)
    columns = (
        "call_id",
        "agent_name",
        "action",
        "model",
        "tokens_in",
        "tokens_out",
        "cost_usd",
    )
    return cast_decimals_to_double(store.calls.read().select(*columns))


def model_cost_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize tokens, cost, latency and call count per agent, with a grand total."""
    return costs.cost_by_agent(_priced_calls(spark, data_dir))


def agent_call_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare agents and models by format compliance, latency and cost per usable item."""
    return costs.summarize_call_quality(_priced_calls(spark, data_dir))


def propose_cleaning_rules(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Run the data quality agent and return its proposed cleaning rules and quality score."""
    store = AgentStore(Warehouse.scratch(spark))
    load_records(store.warehouse, read_input(spark, data_dir, "raw_tickets"))
    bronze = store.warehouse.bronze.read()
    advice = advisors.advise_on_cleaning(store, bronze, model or OfflineModel())

    parsed_response = responses.parse_responses(advice.call)
    score = parsed_response.select(get_json_number("answer", "data_quality_score"))
    rules = _extract_proposal_fields(
        advice.proposals, "rule_name", "column", "implementation_sql"
    )
    return rules.withColumn("data_quality_score", score.scalar())


def propose_gold_models(
    spark: SparkSession, data_dir: str, model: Model | None = None
) -> DataFrame:
    """Run the gold design agent and return the tables it proposes for review."""
    store = AgentStore(Warehouse.scratch(spark))
    store_silver(store.warehouse, silver_view(spark, data_dir))
    advice = advisors.advise_on_gold(
        store, store.warehouse.silver.read(), model or OfflineModel()
    )
    return _extract_proposal_fields(
        advice.proposals, "model_name", "description", "sql_create", "sql_populate"
    )


def build_approved_gold_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each approved gold model from silver, reporting why any cannot be published."""
    warehouse = Warehouse.scratch(spark)
    store_silver(warehouse, silver_view(spark, data_dir))
    proposals = read_input(spark, data_dir, "agent_proposals")
    return publish_approved_models(warehouse, proposals).drop("run_id")


def agents_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three agents, replaying the latest logged response for each of the two advisors."""
    store = _store_with_prices(spark, data_dir)
    store.import_proposals(read_input(spark, data_dir, "agent_proposals"))
    load_records(store.warehouse, read_input(spark, data_dir, "raw_tickets"))
    rebuild_silver(store.warehouse, build_cleaner(spark, data_dir))

    taxonomy = read_taxonomy(read_input(spark, data_dir, "taxonomy_terms"))
    recorded = _get_latest_advisor_responses(read_input(spark, data_dir, "model_calls"))
    report = run_agents(
        store, ReplayModel(recorded, fallback=OfflineModel(taxonomy)), taxonomy
    )
    for row in report.costs.collect():
        logger.info("%s: %d calls cost $%s", row.agent_name, row.calls, row.total_cost)
    return report.activity


def _store_with_prices(spark: SparkSession, data_dir: str) -> AgentStore:
    return AgentStore(
        Warehouse.scratch(spark), read_input(spark, data_dir, "model_prices")
    )


def _store_with_proposals(spark: SparkSession, data_dir: str) -> AgentStore:
    store = AgentStore(Warehouse.scratch(spark))
    store.import_proposals(read_input(spark, data_dir, "agent_proposals"))
    return store


def _priced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = read_input(spark, data_dir, "model_prices")
    return costs.price_calls(read_input(spark, data_dir, "model_calls"), prices)


def _get_latest_advisor_responses(calls: DataFrame) -> dict[str, str]:
    """Return the response to each advisor's latest call, defaulting to an empty JSON object."""
    agents = [DATA_QUALITY, GOLD_DESIGN]
    latest_calls = last_per_key(calls, ["agent_name"], ["call_id"])
    answered = latest_calls.filter(
        col("agent_name").isin(agents) & isnotnull("response")
    )
    return dict.fromkeys(agents, "{}") | dict(
        answered.select("agent_name", "response").collect()
    )


def _extract_proposal_fields(proposals: DataFrame, *keys: str) -> DataFrame:
    fields = (get_json_string("parsed", key).alias(key) for key in keys)
    return with_parsed_json(proposals, "proposal", "parsed").select(
        "proposal_id", "status", *fields
    )
