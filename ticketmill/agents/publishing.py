"""Build gold tables proposed by a model and approved by a reviewer."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, monotonically_increasing_id
from pyspark.sql.types import DataType

from ticketmill.agents.models import GOLD_DESIGN
from ticketmill.agents.proposed_sql import (
    InvalidProposalError,
    parse_insert,
    rejecting_mistakes,
)
from ticketmill.agents.responses import RESPONSE_FORMATS
from ticketmill.analytics.gold import GOLD_MODELS
from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.functions.variants import get_json_string, with_parsed_json
from ticketmill.operators.dedup import last_per_key
from ticketmill.schemas import Schema
from ticketmill.session import run_in_parallel, utc_now
from ticketmill.sources.literals import create_small_df
from ticketmill.sources.warehouse import SILVER_TABLE, Warehouse

BUILD_LOG_TABLE = "lineage.gold_builds"
BUILD_LOG_SCHEMA: Schema = {
    "run_id": "bigint",
    "model_name": "string",
    "proposal_id": "bigint",
    "published": "boolean",
    "row_count": "bigint",
    "reason": "string",
}

_MODEL_BATCH_SIZE = 100

# Map type names that models use from other SQL dialects to Spark types. Length limits are dropped
# because silver does not truncate long strings.
_TYPE_ALIASES = {
    r"text|(?:varchar|char|character)(?: varying)?(?: ?\(.*\))?": "string",
    r"timestamp(?:tz)?": "timestamp_ntz",
    r"double precision|float8?|numeric|decimal": "double",
    r"(?:big)?serial": "bigint",
}
_DEFINITION_PATTERN = re.compile(r"(?:[^,(']|'[^']*'|\((?:[^()]|\([^()]*\))*\))+")
_TABLE_CONSTRAINT_PATTERN = re.compile(
    r"(?:constraint|primary key|foreign key|unique|check)\b", re.I
)
_COLUMN_PATTERN = re.compile(
    r"[`\"]?(?P<name>\w+)[`\"]? (?P<type>[\w<>]+(?: precision| varying)?(?: ?\([\d, ]+\))?)"
    r"(?:.*\bdefault (?:(?P<now>now\(\)|current_\w+)|(?P<constant>'[^']*'|-?[\d.]+|true|false)))?",
    re.I,
)


def publish_approved_models(warehouse: Warehouse, proposals: DataFrame) -> DataFrame:
    """Build the latest approved proposal for each model name from the stored silver table.

    Proposed statements are never executed verbatim. Only the query inside the INSERT runs, and
    only if it reads silver and matches the declared columns. A failed build leaves its table
    unchanged and does not block other models. Keys and other constraints are accepted but not
    enforced. Returns the build log record for each model.
    """
    spark = warehouse.spark
    silver = warehouse.tickets()
    build_log = warehouse.table(BUILD_LOG_TABLE, BUILD_LOG_SCHEMA)
    with warehouse.log.run("gold_models") as run, _temporary_view(silver) as view:
        for batch in batched(
            _get_latest_approved_models(proposals).toLocalIterator(), _MODEL_BATCH_SIZE
        ):
            jobs = [partial(_publish, warehouse, view, proposal) for proposal in batch]
            results = [
                result | {"run_id": run.run_id}
                for result in run_in_parallel(spark, jobs)
            ]
            build_log.append(create_small_df(spark, results, BUILD_LOG_SCHEMA))
            run.rows_in += len(results)
            run.rows_out += sum(result["published"] for result in results)
        run.rows_dropped = run.rows_in - run.rows_out
    return build_log.read().filter(col("run_id") == run.run_id)


@contextmanager
def _temporary_view(rows: DataFrame) -> Iterator[str]:
    view_name = f"silver_{uuid.uuid4().hex}"
    rows.createTempView(view_name)
    try:
        yield view_name
    finally:
        rows.sparkSession.catalog.dropTempView(view_name)


def _get_latest_approved_models(proposals: DataFrame) -> DataFrame:
    is_gold_model = col("proposal_type") == RESPONSE_FORMATS[GOLD_DESIGN].proposal_type
    approved = proposals.filter(is_gold_model & (col("status") == "APPROVED"))
    model_cols = (
        coalesce(get_json_string("parsed", key), lit("")).alias(key)
        for key in ("model_name", "sql_create", "sql_populate")
    )
    parsed = with_parsed_json(approved, "proposal", "parsed")
    models = parsed.select("proposal_id", "created_at", *model_cols)
    return last_per_key(models, ["model_name"], ["created_at", "proposal_id"])


def _publish(warehouse: Warehouse, view: str, proposal: Row) -> dict[str, Any]:
    result = {"model_name": proposal.model_name, "proposal_id": proposal.proposal_id}
    try:
        with rejecting_mistakes():
            schema, defaults = _parse_declared_columns(proposal)
            df = _build_model_rows(warehouse.spark, view, proposal, schema, defaults)
            write_result = warehouse.table(proposal.model_name, schema).replace(df)
    except InvalidProposalError as error:
        return result | {
            "published": False,
            "reason": str(error).replace(view, SILVER_TABLE),
        }
    return result | {"published": True, "row_count": write_result.rows_written}


def _parse_declared_columns(proposal: Row) -> tuple[Schema, dict[str, Column]]:
    """Parse the CREATE TABLE statement into a schema and defaults for columns an INSERT may omit."""
    if not re.fullmatch(r"gold\.[a-z][a-z0-9_]*", proposal.model_name):
        raise InvalidProposalError("The model's name must be gold.<lower_case_name>")
    if proposal.model_name in {model.table for model in GOLD_MODELS}:
        raise InvalidProposalError("The name belongs to a built-in gold table")
    create_pattern = rf"create table (?:if not exists )?{re.escape(proposal.model_name)} ?\((.+)\) ?;?"
    statement = " ".join(re.sub("(?m)--[^']*?$", "", proposal.sql_create).split())
    if not (create_match := re.fullmatch(create_pattern, statement, re.I)):
        raise InvalidProposalError(
            f"A statement is missing or is not about {proposal.model_name}"
        )

    schema, defaults = {}, {}
    for definition in map(str.strip, _DEFINITION_PATTERN.findall(create_match[1])):
        if _TABLE_CONSTRAINT_PATTERN.match(definition):
            continue
        if not (column_match := _COLUMN_PATTERN.match(definition)):
            raise InvalidProposalError(f"Not a column: {definition}")
        name, sql_type = column_match["name"].lower(), column_match["type"].lower()
        mapped_types = (
            dtype
            for pattern, dtype in _TYPE_ALIASES.items()
            if re.fullmatch(pattern, sql_type)
        )
        schema[name] = (
            next(mapped_types, None) or DataType.fromDDL(sql_type).simpleString()
        )
        if column_match["now"]:
            defaults[name] = timestamp_ntz_literal(utc_now())
        elif column_match["constant"]:
            defaults[name] = expr(column_match["constant"])
        elif sql_type.endswith("serial"):
            defaults[name] = monotonically_increasing_id() + 1
    return schema, defaults


def _build_model_rows(
    spark: SparkSession,
    view: str,
    proposal: Row,
    schema: Schema,
    defaults: dict[str, Column],
) -> DataFrame:
    insert_sql = proposal.sql_populate
    table_name = proposal.model_name
    insert_cols, df = parse_insert(spark, insert_sql, table_name, SILVER_TABLE, view)
    target_cols = insert_cols or list(schema)[: len(df.columns)]
    default_cols = {
        name: value for name, value in defaults.items() if name not in target_cols
    }
    if len(df.columns) != len(target_cols) or sorted(
        [*target_cols, *default_cols]
    ) != sorted(schema):
        raise InvalidProposalError(
            f"The query does not give the {len(schema)} declared columns"
        )
    return df.toDF(*target_cols).withColumns(default_cols)
