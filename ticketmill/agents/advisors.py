"""Two advisor agents: one proposes cleaning rules and the other proposes gold tables.

Each uses Spark to summarize a layer into a few dozen rows of evidence, then calls the model once.
"""

from __future__ import annotations

import json
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketmill.agents.models import (
    CALL_RESULT_SCHEMA,
    DATA_QUALITY,
    GOLD_DESIGN,
    Model,
    ModelCallError,
    Request,
    ask,
)
from ticketmill.agents.store import AgentStore
from ticketmill.operators.sampling import sample_uniform
from ticketmill.profiling.exact import (
    describe_tickets,
    profile_columns,
    get_typical_values,
)
from ticketmill.schemas import ARRIVAL_ORDER, get_business_columns
from ticketmill.session import run_in_parallel
from ticketmill.sources.literals import create_small_df
from ticketmill.sources.run_log import Run
from ticketmill.sources.warehouse import SILVER_TABLE

_RULE_INSTRUCTIONS = """\
You check the quality of raw building maintenance tickets. You get a profile of each column, its
typical values and some sampled rows. Suggest cleaning rules for the problems that this evidence
shows, quoting its values. Turn bad values into null rather than guessing, and drop only test rows.
Answer with one JSON object: "summary", "data_quality_score" (0 to 100), and "rules", each with
"rule_name", "column", "issue_description", "why_it_matters", "implementation_python" (PySpark),
"implementation_sql" (Spark SQL), "severity" and "estimated_rows_affected".
"""

_DESIGN_INSTRUCTIONS = f"""\
You design reporting tables for the people who run a building estate. You get the schema, some rows
and statistics of the cleaned tickets in {SILVER_TABLE}. Suggest up to five aggregates that someone
could act on, using only those columns.
Answer with one JSON object: "summary", and "models", each with "model_name" (gold.<name>),
"description", "business_value", "target_audience", "sql_create" (CREATE TABLE with column names and
Spark SQL types only), "sql_populate" (INSERT INTO ... SELECT, in Spark SQL), "key_metrics" and
"refresh_frequency".
"""


class AdvisorResult(NamedTuple):
    """An agent's logged call, and the pending proposals saved from its response."""

    call: DataFrame
    proposals: DataFrame


def advise_on_cleaning(
    store: AgentStore, bronze_df: DataFrame, model: Model, sample_size: int = 30
) -> AdvisorResult:
    """Prompt the model with a bronze profile and sample, and save the proposed cleaning rules."""
    with store.warehouse.log.run(DATA_QUALITY) as run:
        evidence = _collect_reports(
            bronze_df.sparkSession,
            columns=profile_columns(bronze_df),
            values=get_typical_values(bronze_df, ARRIVAL_ORDER),
            sample=_sample(bronze_df, "_row_hash", sample_size),
        )
        run.rows_in = evidence["columns"][0]["total_rows"]
        return _run_advisor(store, run, model, _RULE_INSTRUCTIONS, evidence)


def advise_on_gold(
    store: AgentStore,
    silver_df: DataFrame,
    model: Model,
    context: str = "",
    sample_size: int = 20,
) -> AdvisorResult:
    """Prompt the model with the silver schema, statistics and a sample, and save its proposals.

    ``context`` is an optional free-text description of business needs, appended to the prompt.
    """
    instructions = _DESIGN_INSTRUCTIONS + (
        context and f"About this business: {context}\n"
    )
    with store.warehouse.log.run(GOLD_DESIGN) as run:
        sample_df = _sample(silver_df, "_bronze_row_hash", sample_size)
        reports = _collect_reports(
            silver_df.sparkSession,
            statistics=describe_tickets(silver_df),
            sample=sample_df,
        )
        evidence = reports | {
            "schema": dict(sample_df.dtypes),
            "statistics": reports["statistics"][0],
        }
        run.rows_in = evidence["statistics"]["total_tickets"]
        return _run_advisor(store, run, model, instructions, evidence)


def _sample(df: DataFrame, key: str, size: int) -> DataFrame:
    return sample_uniform(df, key, size).select(*get_business_columns(df))


def _collect_reports(spark: SparkSession, **reports: DataFrame) -> dict[str, Any]:
    """Collect small reports in parallel, sorting their rows to keep the prompt deterministic."""
    results = run_in_parallel(
        spark, [report_df.collect for report_df in reports.values()]
    )
    return {
        name: [row.asDict() for row in sorted(rows, key=repr)]
        for name, rows in zip(reports, results, strict=True)
    }


def _run_advisor(
    store: AgentStore,
    run: Run,
    model: Model,
    instructions: str,
    evidence: dict[str, Any],
) -> AdvisorResult:
    evidence_json = json.dumps(evidence, ensure_ascii=False, default=str)
    call_result = ask(model, Request(run.stage, instructions, evidence_json))
    call_df = create_small_df(store.warehouse.spark, [call_result], CALL_RESULT_SCHEMA)
    logged_call_df = store.log_new_calls(call_df, lit(1), run)
    if call_result["error"]:
        raise ModelCallError(call_result["error"])
    proposals_df = store.propose_from(logged_call_df)
    run.rows_out = store.proposals.version().rows_written
    return AdvisorResult(logged_call_df, proposals_df)
