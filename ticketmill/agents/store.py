"""Storage for the agents' call log, proposals and approval workflow."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit

from ticketmill.agents import mappings
from ticketmill.agents.costs import price_calls
from ticketmill.agents.models import CLASSIFIER
from ticketmill.agents.proposals import extract_proposals, apply_latest_reviews
from ticketmill.agents.responses import extract_classifier_answers
from ticketmill.functions.columns import aliased, zero_if_null, timestamp_ntz_literal
from ticketmill.operators.sequences import add_row_numbers
from ticketmill.schemas import (
    MODEL_CALL_SCHEMA,
    PROPOSAL_SCHEMA,
    Schema,
    add_missing_columns,
)
from ticketmill.scratch import materialize_with_metrics
from ticketmill.session import utc_now
from ticketmill.sources.datasets import INPUT_SCHEMAS
from ticketmill.sources.literals import empty_table
from ticketmill.sources.run_log import Run
from ticketmill.sources.tables import Table
from ticketmill.sources.warehouse import Warehouse

_PRICED_CALL_SCHEMA: Schema = MODEL_CALL_SCHEMA | {
    "cost_usd": "decimal(28,6)",
    "default_priced": "boolean",
    "error": "string",
    "run_id": "bigint",
}
_STORED_PROPOSAL_SCHEMA: Schema = PROPOSAL_SCHEMA | {
    "run_id": "bigint",
    "call_id": "bigint",
    "position": "int",
    "item_count": "int",
    "applied_review_id": "bigint",
}
_INVALID_REVIEW_SCHEMA: Schema = INPUT_SCHEMAS["proposal_reviews"] | {
    "reason": "string"
}
_MAPPING_ENTRY_SCHEMA: Schema = {
    "proposal_id": "bigint",
    "run_id": "bigint",
    "raw": "string",
    "canonical": "string",
}


class AgentStore:
    """Stores model calls and proposals. Proposed code is saved as text and never executed here.

    Args:
        warehouse: The warehouse that holds the tables.
        prices: The price list for logged calls. If omitted, all calls use the default price.
    """

    def __init__(self, warehouse: Warehouse, prices: DataFrame | None = None):
        self.warehouse = warehouse
        self.calls = warehouse.table("lineage.model_calls", _PRICED_CALL_SCHEMA)
        self.proposals = warehouse.keyed_table(
            "lineage.agent_proposals", _STORED_PROPOSAL_SCHEMA, ["proposal_id"]
        )
        self.unusable_reviews = warehouse.keyed_table(
            "lineage.unusable_reviews", _INVALID_REVIEW_SCHEMA, ["review_id"]
        )
        self._entries = warehouse.table(
            "lineage.mapping_entries", _MAPPING_ENTRY_SCHEMA
        )
        if prices is None:
            prices = empty_table(warehouse.spark, INPUT_SCHEMAS["model_prices"])
        self._prices = prices

    def log_calls(self, calls: DataFrame) -> DataFrame:
        """Price calls, append them to the log, and return the stored rows."""
        return _append(self.calls, price_calls(calls, self._prices), "call_id")

    def log_new_calls(self, calls: DataFrame, call_no: Column, run: Run) -> DataFrame:
        """Log a run's calls via :meth:`log_calls`, deriving IDs from the 1-based ``call_no``."""
        audit_columns = {
            "call_id": call_no.cast("bigint") + _last_id(self.calls),
            "run_id": lit(run.run_id),
            "created_at": timestamp_ntz_literal(utc_now()),
        }
        return self.log_calls(calls.withColumns(audit_columns))

    def import_proposals(self, proposals: DataFrame) -> None:
        """Initialize the proposal table from existing rows, overwriting its contents."""
        self.proposals.replace(
            add_missing_columns(proposals, _STORED_PROPOSAL_SCHEMA),
            last_id=zero_if_null(F.max("proposal_id")),
            newest_import=F.max("created_at").cast("string"),
        )

    def propose_from(self, calls: DataFrame) -> DataFrame:
        """Append the proposals extracted from call responses and return the stored rows."""
        pending = extract_proposals(add_missing_columns(calls, _PRICED_CALL_SCHEMA))
        order_by = ["call_id", "position"]
        offset = _last_id(self.proposals)
        return _append(
            self.proposals, add_row_numbers(pending, order_by, "proposal_id", offset)
        )

    def propose_mapping(self, mapping: DataFrame, run: Run) -> None:
        """Save a full mapping as the entries of a pending proposal, with the run's details."""
        ids = {"proposal_id": _last_id(self.proposals) + 1, "run_id": run.run_id}
        result = self._entries.append(mapping.withColumns(_literal_columns(ids)))
        proposal_fields = {
            "agent_name": CLASSIFIER,
            "proposal_type": mappings.MAPPING_PROPOSAL_TYPE,
            "proposal": json.dumps(run.details),
            "status": "PENDING",
        }
        # The cache is the latest mapping, so guard against clock skew in imported timestamps.
        now = greatest(
            timestamp_ntz_literal(utc_now()),
            timestamp_ntz_literal(self.proposals.facts.get("newest_import")),
        )
        metadata = {
            "created_at": now,
            "item_count": lit(result.rows_written).try_cast("int"),
        }
        columns = aliased(_literal_columns(ids | proposal_fields) | metadata)
        _append(self.proposals, self.warehouse.spark.range(0, 1, 1, 1).select(*columns))

    def entries(self, proposal: DataFrame) -> DataFrame:
        """Return a stored proposal's ``raw`` and ``canonical`` labels with its ``proposal_id``."""
        return mappings.get_mapping_entries(proposal, self._entries.read())

    def newest_entries(
        self, statuses: Sequence[str] = mappings.CACHEABLE_STATUSES
    ) -> DataFrame:
        """Return the :meth:`entries` of the latest mapping whose status is in ``statuses``."""
        return self.entries(
            mappings.get_latest_mapping_proposal(self.proposals.read(), statuses)
        )

    def mapping(
        self, statuses: Sequence[str] = mappings.CACHEABLE_STATUSES
    ) -> DataFrame:
        """Return the latest ``raw`` to ``canonical`` mapping whose status is in ``statuses``."""
        return self.newest_entries(statuses).drop("proposal_id")

    def approved_mapping(self) -> DataFrame:
        """Return the latest approved mapping, formatted as a cleaner's ``category_mapping``."""
        return mappings.to_silver_mapping(self.mapping(mappings.APPLICABLE_STATUSES))

    def merge_into_cache(self, calls: DataFrame) -> DataFrame:
        """Upsert confidence-thresholded answers into the cached mapping and save a new version."""
        with self.warehouse.log.run("mapping_merge") as run:
            merged, run.details = materialize_with_metrics(
                mappings.upsert_answers(
                    self.mapping(), extract_classifier_answers(calls)
                ),
                total_unique_values=count("*"),
                newly_classified=count_if(col("origin") != "cache"),
                from_cache=count_if(col("origin") != "new"),
            )
            self.propose_mapping(merged, run)
        return merged

    def apply_reviews(self, reviews: DataFrame) -> int:
        """Merge review decisions into the proposal table and return the number of updated rows.

        Reviews with an unknown decision or proposal are quarantined in ``unusable_reviews``.
        """
        outcome = apply_latest_reviews(self.proposals.read(), reviews)
        self.unusable_reviews.upsert(outcome.unusable)
        return self.proposals.upsert(outcome.decided).rows_written


def _literal_columns(values: dict[str, int | str]) -> dict[str, Column]:
    return {name: lit(value) for name, value in values.items()}


def _last_id(table: Table) -> int:
    return table.facts.get("last_id", 0)


def _append(table: Table, df: DataFrame, id_column: str = "proposal_id") -> DataFrame:
    """Append rows and record the maximum ID so new IDs can be assigned without a table scan."""
    last_id = greatest(F.max(id_column), lit(_last_id(table)))
    table.append(add_missing_columns(df, table.schema), last_id=last_id)
    return table.read_last_write()
