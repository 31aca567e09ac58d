"""Running totals maintained incrementally from streaming deltas."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ticketmill.functions.columns import all_of, zero_if_null
from ticketmill.sources.tables import KeyedTable


def add_to_totals(table: KeyedTable, deltas_df: DataFrame, batch_id: int) -> None:
    """Add signed deltas to the table's totals, deleting keys whose totals are all zero."""
    measures = [name for name in table.schema if name not in table.keys]
    totals_df = (
        deltas_df.unionByName(table.lookup(deltas_df))
        .groupBy(*table.keys)
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in measures))
    )
    table.upsert(
        totals_df,
        removing=all_of(col(name) == 0 for name in measures),
        batch_id=batch_id,
    )
