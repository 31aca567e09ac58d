"""Ticket table schemas, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

Schema = dict[str, str]

# The fields of a help desk export, in file order.
TICKET_FIELDS = (
    "ticket_id",
    "created_at",
    "resolved_at",
    "category",
    "priority",
    "status",
    "building",
    "description",
    "submitted_by",
    "assigned_to",
    "resolution_notes",
    "cost",
    "sla_hours",
)

# Sort keys for arrival order, using the raw and bronze column names respectively.
DELIVERY_ORDER = ("delivered_at", "source_file", "record_no")
ARRIVAL_ORDER = ("_ingested_at", "_source_file", "_raw_row_number")
# An upload and an export can share a file name and timestamp, so the row hash breaks ties.
STORED_ORDER = (*ARRIVAL_ORDER, "_row_hash")

RAW_TICKET_SCHEMA: Schema = dict.fromkeys(TICKET_FIELDS, "string")

BRONZE_SCHEMA: Schema = RAW_TICKET_SCHEMA | {
    "_source_file": "string",
    "_ingested_at": "timestamp_ntz",
    "_row_hash": "string",
    "_raw_row_number": "bigint",
    "_ingest_date": "date",
}

CLEAN_TICKET_SCHEMA: Schema = RAW_TICKET_SCHEMA | {
    "created_at": "timestamp_ntz",
    "resolved_at": "timestamp_ntz",
    "cost": "decimal(12,2)",
    "sla_hours": "int",
    "resolution_hours": "decimal(10,2)",
    "is_sla_breached": "boolean",
    "is_resolved": "boolean",
    "_bronze_row_hash": "string",
    "_cleaning_flags": "array<string>",
}

SILVER_SCHEMA: Schema = CLEAN_TICKET_SCHEMA | {
    "_blank_id": "string",
    "_ingested_at": "timestamp_ntz",
    "_load_no": "int",
    "_cleaned_at": "timestamp_ntz",
    "_created_month": "string",
}

PROPOSAL_SCHEMA: Schema = {
    "proposal_id": "bigint",
    "agent_name": "string",
    "proposal_type": "string",
    "proposal": "string",
    "status": "string",
    "created_at": "timestamp_ntz",
    "reviewed_at": "timestamp_ntz",
    "reviewer_notes": "string",
}

MODEL_CALL_SCHEMA: Schema = {
    "call_id": "bigint",
    "agent_name": "string",
    "action": "string",
    "model": "string",
    "tokens_in": "bigint",
    "tokens_out": "bigint",
    "latency_ms": "bigint",
    "created_at": "timestamp_ntz",
    "response": "string",
}

STAGE_RUN_SCHEMA: Schema = {
    "run_id": "bigint",
    "site": "string",
    "stage": "string",
    "started_at": "timestamp_ntz",
    "finished_at": "timestamp_ntz",
    "rows_in": "bigint",
    "rows_out": "bigint",
    "rows_dropped": "bigint",
    "rows_deduped": "bigint",
    "status": "string",
    "error_message": "string",
    "details": "string",
}

RULE_ENTRY_SCHEMA: Schema = {
    "run_id": "bigint",
    "source_table": "string",
    "target_table": "string",
    "rule_name": "string",
    "rule_description": "string",
    "rows_affected": "bigint",
    "applied_at": "timestamp_ntz",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark's readers."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns, in schema order. Raise if a column is missing."""
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            for name, sql_type in schema.items()
        )
    )


def add_missing_columns(df: DataFrame, schema: Schema) -> DataFrame:
    """Add any schema columns missing from ``df`` as typed nulls."""
    existing_cols = set(df.columns)
    return df.withColumns(
        {
            name: lit(None).cast(schema[name])
            for name in schema
            if name not in existing_cols
        }
    )


def get_business_columns(df: DataFrame) -> list[str]:
    """Return the column names, excluding underscore-prefixed metadata columns."""
    return [name for name in df.columns if not name.startswith("_")]
