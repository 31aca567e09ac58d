"""Apply cleaning rules proposed by a model and approved by a reviewer.

Only a rule's SQL expression is executed, never its Python implementation.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, concat_ws, count_if, equal_null, struct, when

from ticketmill.agents.models import DATA_QUALITY
from ticketmill.agents.proposed_sql import (
    InvalidProposalError,
    rejecting_mistakes,
    parse_row_expression,
)
from ticketmill.agents.responses import RESPONSE_FORMATS
from ticketmill.functions.variants import get_json_string, with_parsed_json
from ticketmill.operators.dedup import first_per_key
from ticketmill.schemas import RAW_TICKET_SCHEMA, TICKET_FIELDS, Schema
from ticketmill.scratch import materialize_with_metrics, short_lived_scratch
from ticketmill.sources.literals import empty_table, create_small_df
from ticketmill.sources.run_log import Run
from ticketmill.sources.warehouse import BRONZE_TABLE, Warehouse

RULE_OUTPUT_TABLE = "bronze.ruled_tickets"
RULE_OUTPUT_SCHEMA: Schema = (
    {"_row_hash": "string"} | RAW_TICKET_SCHEMA | {"changed_fields": "string"}
)

REJECTED_RULES_TABLE = "lineage.unusable_rules"
REJECTED_RULE_SCHEMA: Schema = {
    "run_id": "bigint",
    "proposal_id": "bigint",
    "reason": "string",
}

_RULES_PER_PASS = 32


class _Rule(NamedTuple):
    proposal: Row
    value: Column


def apply_rules(
    warehouse: Warehouse, bronze: DataFrame, proposals: DataFrame
) -> DataFrame:
    """Apply all approved rules to the bronze records, oldest first, then write and return the result.

    Each rule overwrites one field with its expression and sees the output of earlier rules.
    Duplicate rules are applied once. A rule that does not name a field, is not row-local or fails
    on any row is skipped and recorded in ``REJECTED_RULES_TABLE`` with the reason. The rule log
    records how many rows each applied rule changed. The source bronze table is not modified.
    """
    spark = warehouse.spark
    output_table = warehouse.table(RULE_OUTPUT_TABLE, RULE_OUTPUT_SCHEMA)
    with warehouse.log.run("approved_rules") as run, short_lived_scratch(spark):
        rejections: dict[int, str] = {}
        df = bronze.select(
            "_row_hash", *TICKET_FIELDS, struct(*TICKET_FIELDS).alias("_before")
        )
        for rules in batched(_iter_valid_rules(proposals, rejections), _RULES_PER_PASS):
            df = _apply_rule_batch(df, rules, run, rejections)

        changed_fields = (
            when(~equal_null(name, f"_before.{name}"), name) for name in TICKET_FIELDS
        )
        write_result = output_table.replace(
            df.withColumn("changed_fields", concat_ws(",", *changed_fields))
        )
        run.rows_in = run.rows_out = write_result.rows_written
        run.details = {
            "rules_applied": len(run.rules),
            "rules_set_aside": len(rejections),
        }
        rejected_rules = [
            dict(zip(REJECTED_RULE_SCHEMA, (run.run_id, *entry)))
            for entry in rejections.items()
        ]
        rejected_table = warehouse.table(REJECTED_RULES_TABLE, REJECTED_RULE_SCHEMA)
        rejected_table.replace(
            create_small_df(spark, rejected_rules, REJECTED_RULE_SCHEMA)
        )
    return output_table.read()


def _iter_valid_rules(
    proposals: DataFrame, rejections: dict[int, str]
) -> Iterator[_Rule]:
    is_rule = col("proposal_type") == RESPONSE_FORMATS[DATA_QUALITY].proposal_type
    approved = proposals.filter(is_rule & (col("status") == "APPROVED"))
    json_keys = {"name": "rule_name", "field": "column", "sql": "implementation_sql"}
    rule_cols = (
        get_json_string("parsed", key).alias(name) for name, key in json_keys.items()
    )
    order_by = ["created_at", "proposal_id"]
    rules = with_parsed_json(approved, "proposal", "parsed").select(
        *order_by, *rule_cols
    )

    empty_tickets = empty_table(proposals.sparkSession, RAW_TICKET_SCHEMA)
    for proposal in (
        first_per_key(rules, ["field", "sql"], order_by)
        .orderBy(*order_by)
        .toLocalIterator()
    ):
        try:
            if proposal.field not in TICKET_FIELDS or proposal.sql is None:
                raise InvalidProposalError(
                    "A rule needs a ticket field and an SQL expression"
                )
            with rejecting_mistakes():
                expr = parse_row_expression(empty_tickets, proposal.sql)
        except InvalidProposalError as error:
            rejections[proposal.proposal_id] = str(error)
        else:
            yield _Rule(proposal, expr)


def _apply_rule_batch(
    df: DataFrame, rules: Sequence[_Rule], run: Run, rejections: dict[int, str]
) -> DataFrame:
    """Apply rules in one pass. On a data error, bisect the batch to isolate the failing rule."""
    flagged_df, change_metrics = df, {}
    for index, (proposal, expr) in enumerate(rules):
        flag_col = f"_changed_{index}"
        flagged_df = flagged_df.withColumn("_value", expr).withColumns(
            {
                flag_col: ~equal_null("_value", proposal.field),
                proposal.field: col("_value"),
            }
        )
        change_metrics[flag_col] = count_if(flag_col)
    try:
        with rejecting_mistakes():
            materialized_df, change_counts = materialize_with_metrics(
                flagged_df.drop("_value"), **change_metrics
            )
    except InvalidProposalError as error:
        if len(rules) == 1:
            rejections[rules[0].proposal.proposal_id] = str(error)
            return df
        mid = len(rules) // 2
        return _apply_rule_batch(
            _apply_rule_batch(df, rules[:mid], run, rejections),
            rules[mid:],
            run,
            rejections,
        )

    for (proposal, _), flag_col in zip(rules, change_metrics, strict=True):
        rule_name = proposal.name or f"proposal_{proposal.proposal_id}"
        run.applied(
            rule_name,
            proposal.sql,
            BRONZE_TABLE,
            RULE_OUTPUT_TABLE,
            change_counts[flag_col],
        )
    return materialized_df.drop(*change_metrics)
