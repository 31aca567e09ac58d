"""Entry point for running the agents."""

from __future__ import annotations

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from ticketmill.agents.advisors import advise_on_cleaning, advise_on_gold
from ticketmill.agents.classifier import DEFAULT_TAXONOMY, Taxonomy, classify_categories
from ticketmill.agents.costs import cost_by_agent
from ticketmill.agents.models import CLASSIFIER, DATA_QUALITY, GOLD_DESIGN, Model
from ticketmill.agents.store import AgentStore
from ticketmill.functions.columns import zero_if_null

logger = logging.getLogger(__name__)

AGENTS = (DATA_QUALITY, CLASSIFIER, GOLD_DESIGN)


class AgentReport(NamedTuple):
    """Row, call and proposal counts for each agent, with per-agent and total costs."""

    activity: DataFrame
    costs: DataFrame


def run_agents(
    store: AgentStore,
    model: Model | None,
    taxonomy: Taxonomy = DEFAULT_TAXONOMY,
    agent: str | None = None,
    context: str = "",
) -> AgentReport:
    """Run all ``AGENTS``, or only ``agent``, on the warehouse's bronze and silver tables.

    If ``model`` is None, no calls are made and nothing is saved. ``context`` provides business
    context to the gold design agent.
    """
    if agent not in (None, *AGENTS):
        raise ValueError(f"Unknown agent {agent!r}; choose from {', '.join(AGENTS)}")
    warehouse = store.warehouse
    previous_run_id = warehouse.log.last_run_id()
    if model is None:
        logger.warning("No model is set, so the agents have nothing to ask")
        return _build_report(store, previous_run_id)

    if agent in (None, DATA_QUALITY):
        advise_on_cleaning(store, warehouse.bronze.read(), model)
    if agent in (None, CLASSIFIER):
        classify_categories(store, warehouse.bronze.read(), model, taxonomy)
    if agent in (None, GOLD_DESIGN):
        advise_on_gold(store, warehouse.tickets(), model, context)
    return _build_report(store, previous_run_id)


def _build_report(store: AgentStore, previous_run_id: int) -> AgentReport:
    is_new = col("run_id") > previous_run_id
    calls = store.calls.read().filter(is_new)
    proposals = store.proposals.read().filter(is_new)
    activity = (
        store.warehouse.log.runs()
        .filter(is_new)
        .join(calls.groupBy("run_id").agg(count("*").alias("calls")), "run_id", "left")
        .join(
            proposals.groupBy("run_id").agg(count("*").alias("proposals")),
            "run_id",
            "left",
        )
        .select(
            col("stage").alias("agent_name"),
            col("rows_in").alias("rows_examined"),
            zero_if_null("calls").alias("calls_logged"),
            zero_if_null("proposals").alias("proposals_saved"),
        )
    )
    return AgentReport(activity, cost_by_agent(calls))
