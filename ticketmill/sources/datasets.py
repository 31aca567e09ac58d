"""Input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ticketmill import schemas
from ticketmill.schemas import Schema, to_ddl

_TICKET_IMAGE_DDL = to_ddl(dict.fromkeys(schemas.TICKET_FIELDS[1:], "string"))

INPUT_SCHEMAS: dict[str, Schema] = {
    # Help desk export records, identified by source file and record number.
    "raw_tickets": schemas.RAW_TICKET_SCHEMA
    | {"source_file": "string", "record_no": "bigint", "delivered_at": "timestamp_ntz"},
    # Small CSV files uploaded by sites, each stored as a single string.
    "ticket_files": {
        "file_name": "string",
        "delivered_at": "timestamp_ntz",
        "content": "string",
    },
    # Help desk CDC feed: inserts (I), updates (U) and deletes (D), with the ticket's after-image.
    "ticket_changes": {
        "change_id": "bigint",
        "ticket_id": "string",
        "op": "string",
        "changed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "image": f"struct<{_TICKET_IMAGE_DDL}>",
    },
    # Hand-labelled raw categories. Newer labels have higher IDs; invalid values have no category.
    "category_labels": {
        "label_id": "bigint",
        "raw_value": "string",
        "true_category": "string",
    },
    # Agent model calls and proposals, plus review decisions not yet merged into the proposals.
    "model_calls": schemas.MODEL_CALL_SCHEMA,
    "agent_proposals": schemas.PROPOSAL_SCHEMA,
    "proposal_reviews": {
        "review_id": "bigint",
        "proposal_id": "bigint",
        "decision": "string",
        "reviewed_at": "timestamp_ntz",
        "reviewer_notes": "string",
    },
    # Run and rule logs, which may cover multiple sites.
    "stage_runs": schemas.STAGE_RUN_SCHEMA,
    "rule_log": schemas.RULE_ENTRY_SCHEMA,
    # Lookup tables: lowercase name aliases, category keywords, and dollars per million tokens.
    "submitter_aliases": {"spelling": "string", "full_name": "string"},
    "taxonomy_terms": {"term_id": "bigint", "term": "string", "category": "string"},
    "model_prices": {"model": "string", "price_in": "double", "price_out": "double"},
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def stream_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stream Parquet files from ``source_dir`` using the schema of input table ``name``."""
    return spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name])).parquet(source_dir)
