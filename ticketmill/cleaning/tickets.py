"""Ticket cleaning pipelines: strict for the silver layer and lenient for the dashboard."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
)

from ticketmill.cleaning import identity, rules
from ticketmill.functions.columns import aliased, exact_column
from ticketmill.functions.labels import without_null_token
from ticketmill.operators.joins import join_lookup
from ticketmill.operators.projections import cast_decimals_to_double, transform_columns
from ticketmill.schemas import (
    CLEAN_TICKET_SCHEMA,
    STORED_ORDER,
    TICKET_FIELDS,
    get_business_columns,
)
from ticketmill.scratch import materialize
from ticketmill.session import get_single_task_rows
from ticketmill.vocabulary import DEFAULT_CATEGORY


class CleanedTable(NamedTuple):
    """Cleaned tickets and a single-row summary of cleaning metrics."""

    tickets: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class Cleaner:
    """Applies the cleaning rules configured for one help desk.

    Attributes:
        aliases: Lookup table from a submitter's lowercase ``spelling`` to their ``full_name``.
            Replaces ``vocabulary.SUBMITTER_ALIASES``.
        category_mapping: Lookup table from unique ``raw`` categories, exactly as entered, to
            ``canonical`` ones. Takes precedence over the category rule in silver.
        text_repairs: Per-field overrides for ``rules.TEXT_REPAIRS``.
        value_rules: Per-field overrides for ``rules.VALUE_RULES``.
        keep_missing_ids: Whether each record without an id becomes a separate ticket in silver.
            Otherwise, records with the same null or blank id are treated as duplicates.
    """

    aliases: DataFrame | None = None
    category_mapping: DataFrame | None = None
    text_repairs: rules.FieldRules = field(default_factory=dict)
    value_rules: rules.FieldRules = field(default_factory=dict)
    keep_missing_ids: bool = False

    def to_silver(
        self,
        bronze: DataFrame,
        deduplicate: Callable[[DataFrame], DataFrame] | None = None,
        last_synthetic_no: int = 0,
    ) -> DataFrame:
        """Return one cleaned row per ticket.

        Junk rows are dropped before deduplication, so they never displace a valid ticket with the
        same id. ``deduplicate`` keeps one record per id, by default the first.
        """
        deduplicate = deduplicate or partial(
            identity.first_of_each_id, order=STORED_ORDER
        )
        records = identity.drop_junk(bronze)
        if self.keep_missing_ids:
            tickets = identity.fill_missing_ids(
                records, STORED_ORDER, last_synthetic_no, deduplicate
            )
        else:
            id_numbers = identity.number_blank_ids(
                deduplicate(records), STORED_ORDER, last_synthetic_no
            )
            tickets = identity.replace_blank_ids(deduplicate(records), id_numbers)
        return self.clean(tickets)

    def clean(self, tickets: DataFrame) -> DataFrame:
        """Apply silver's field rules in order, keeping every row and its id."""
        if self.category_mapping is None:
            cleaned = self._read_values(self._repair_text(tickets))
        else:
            cleaned = self._read_with_mapping(tickets)
        return rules.add_cleaning_flags(cleaned).withColumnRenamed(
            "_row_hash", "_bronze_row_hash"
        )

    def clean_leniently(
        self,
        table: DataFrame,
        order: Sequence[str] = (),
        fill_ids: bool = True,
        store: bool = False,
        **extra_aggs: Column,
    ) -> CleanedTable:
        """Clean a ticket table with any schema, skipping rules whose columns are missing.

        Unlike in silver, null tokens become nulls, a missing category gets the default, a misplaced
        description is always moved, and the parsed amount goes to ``cost_cleaned`` while ``cost``
        keeps its text.

        Args:
            table: Any subset of the ticket fields, of any types. Other columns pass through.
            order: Sort columns that determine the first record per id. Defaults to read order.
            fill_ids: Whether to replace blank ids with synthetic ones. Requires an extra pass.
            store: Whether to materialize the result so that multiple consumers can reuse it.
            **extra_aggs: Additional aggregates over the cleaned tickets to add to the summary.
        """
        records = transform_columns(
            table, dict.fromkeys(TICKET_FIELDS, [without_null_token])
        )
        tickets = identity.drop_junk(records)
        if "ticket_id" in table.columns:
            tickets = _deduplicate_by_id(tickets, order, fill_ids)
        if "category" in table.columns:
            category = coalesce("category", lit(DEFAULT_CATEGORY))
            tickets = tickets.withColumn("category", category)
        if "cost" in table.columns:
            tickets = tickets.withColumn("_cost_text", col("cost"))
        tickets = self._read_values(self._repair_text(tickets, always_move=True))
        tickets = tickets.withColumnsRenamed(
            {"cost": "cost_cleaned", "_cost_text": "cost"}
        )
        if store:
            tickets = materialize(tickets)

        output_columns = dict.fromkeys([*table.columns, *get_business_columns(tickets)])
        return CleanedTable(
            tickets.select(*map(exact_column, output_columns)),
            summarize_cleaning(records, tickets, **extra_aggs),
        )

    def _repair_text(self, tickets: DataFrame, always_move: bool = False) -> DataFrame:
        repaired = rules.repair_encoding(
            tickets, {**rules.TEXT_REPAIRS, **self.text_repairs}
        )
        return rules.repair_swapped_fields(repaired, always_move)

    def _read_values(self, tickets: DataFrame) -> DataFrame:
        normalized = rules.normalize(tickets, {**rules.VALUE_RULES, **self.value_rules})
        return rules.derive_metrics(
            rules.normalize_submitters(normalized, self.aliases)
        )

    def _read_with_mapping(self, tickets: DataFrame) -> DataFrame:
        """Clean the tickets, giving the category mapping precedence over the category rule.

        Adds the ``_raw_category``, ``_mapped_category`` and ``_rule_category`` columns.
        """
        mapping = self.category_mapping.select("raw", "canonical")
        mapping = mapping.toDF("_raw_category", "_mapped_category")
        with_join_key = tickets.withColumn("_raw_category", col("category"))
        if mapping.count() <= get_single_task_rows(tickets.sparkSession):
            mapped = with_join_key.join(broadcast(mapping), "_raw_category", "left")
        else:
            mapped = join_lookup(with_join_key, mapping, "_raw_category")
        return self._read_values(self._repair_text(mapped)).withColumns(
            {
                "_rule_category": col("category"),
                "category": coalesce("_mapped_category", "category"),
            }
        )


def _deduplicate_by_id(
    records: DataFrame, order: Sequence[str], fill_ids: bool
) -> DataFrame:
    if not order:
        order = ["_read_order"]
        records = materialize(
            records.withColumn("_read_order", monotonically_increasing_id())
        )
    tickets = identity.first_of_each_id(records, order)
    if not fill_ids:
        return tickets
    return identity.replace_blank_ids(
        tickets, identity.number_blank_ids(tickets, order)
    )


def input_counts(records: DataFrame) -> dict[str, Column]:
    """Return aggregates that count total and junk records before cleaning."""
    return {
        "rows_in": count("*"),
        "junk_removed": count_if(identity.is_junk(records.columns)),
    }


def repair_counts(tickets: DataFrame) -> dict[str, Column]:
    """Return aggregates that count repaired or flagged tickets; skipped rules report 0."""
    metric_specs = {
        "null_ticket_ids_fixed": ("_synthetic_no", count),
        "category_swaps_fixed": ("_swapped", count_if),
        "temporal_anomalies": ("_temporal_anomaly", count_if),
    }
    return {
        name: (
            count_fn(flag_col) if flag_col in tickets.columns else lit(0).cast("bigint")
        )
        for name, (flag_col, count_fn) in metric_specs.items()
    }


def summarize_cleaning(
    records: DataFrame, tickets: DataFrame, **extra_aggs: Column
) -> DataFrame:
    """Return one row that reconciles the input count with the output, junk and duplicate counts."""
    input_aggs = input_counts(records)
    output_aggs = {"rows_out": count("*"), **repair_counts(tickets), **extra_aggs}
    metrics = records.agg(*aliased(input_aggs)).unionByName(
        tickets.agg(*aliased(output_aggs)), allowMissingColumns=True
    )
    return metrics.agg(
        *(F.max(name).alias(name) for name in metrics.columns)
    ).withColumn(
        "ticket_id_duplicates", col("rows_in") - col("junk_removed") - col("rows_out")
    )


def ticket_report(silver: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Format silver rows for export: decimals as doubles, flags as a comma-separated string."""
    report = cast_decimals_to_double(
        silver.select(*CLEAN_TICKET_SCHEMA, *extra_columns)
    )
    return report.withColumn("_cleaning_flags", array_join("_cleaning_flags", ","))
