"""Running totals, lag values and row numbers that avoid sorting a hot key in a single task.

A standard window shuffles all rows of a key to one task. Here, hot keys are split into blocks of
consecutive rows. One window runs within each block, and a second window over per-block aggregates
carries values forward from earlier blocks. Other keys are not split and have a null
``BLOCK_COLUMN``; if there are no hot keys, Spark optimizes the plan to a standard window.

All functions require non-null ``keys`` and an ``order`` with no ties within a key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    lag,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
)

from ticketmill.functions.columns import aliased, zero_if_null
from ticketmill.scratch import materialize, materialize_with_count
from ticketmill.session import get_single_task_rows

BLOCK_COLUMN = "_block"


def split_into_blocks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add ``BLOCK_COLUMN``, range-partitioning keys that have too many rows for a single task."""
    sizes = df.groupBy(*keys).count()
    oversized = sizes.filter(col("count") > get_single_task_rows(df.sparkSession))
    hot_keys, hot_key_count = materialize_with_count(oversized)
    if not hot_key_count:
        return _add_null_block(df)
    partitioned = _partition_by_range(
        df.join(hot_keys, list(keys), "left_semi"), [*keys, *order]
    )
    return _add_null_block(df.join(hot_keys, list(keys), "left_anti")).unionByName(
        partitioned
    )


def add_lag_columns(
    blocked_df: DataFrame, keys: Sequence[str], order: Sequence[str], **values: Column
) -> DataFrame:
    """Add the previous row's value of each named expression, or null for a key's first row."""
    current = struct(*aliased(values))
    previous_block_values = (
        _group_by_block(blocked_df, keys)
        .agg(max_by(current, struct(*order)).alias("_carried"))
        .withColumn("_carried", lag("_carried").over(_cross_block_window(keys)))
    )
    return (
        blocked_df.withColumn(
            "_before", lag(current).over(_within_block_window(keys, order))
        )
        .join(previous_block_values, [*keys, BLOCK_COLUMN], "left")
        .withColumn("_before", coalesce("_before", "_carried"))
        .select(*blocked_df.columns, "_before.*")
    )


def add_running_totals(
    blocked_df: DataFrame, keys: Sequence[str], order: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a running total per key for each named amount, including the current row."""
    running_window = _within_block_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    offset_window = _cross_block_window(keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = struct(*(F.sum(name).over(offset_window).alias(name) for name in amounts))
    block_offsets = (
        _group_by_block(blocked_df, keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .select(*keys, BLOCK_COLUMN, offsets.alias("_carried"))
    )
    totals = {
        name: zero_if_null(name) + zero_if_null(f"_carried.{name}") for name in amounts
    }
    return (
        blocked_df.withColumns(
            {
                name: F.sum(amount).over(running_window)
                for name, amount in amounts.items()
            }
        )
        .join(block_offsets, [*keys, BLOCK_COLUMN], "left")
        .select(*blocked_df.columns, *aliased(totals))
    )


def add_row_numbers(
    df: DataFrame, order: Sequence[str], name: str, offset: int = 0
) -> DataFrame:
    """Add consecutive row numbers by ``order``, starting at ``offset + 1``."""
    materialized, row_count = materialize_with_count(df)
    if row_count <= get_single_task_rows(df.sparkSession):
        numbered = materialized.coalesce(1).withColumn(
            name, row_number().over(Window.orderBy(*order))
        )
    else:
        numbered = add_running_totals(
            _partition_by_range(materialized, order), [], order, **{name: lit(1)}
        )
    return numbered.withColumn(name, col(name).cast("bigint") + offset).drop(
        BLOCK_COLUMN
    )


def _add_null_block(df: DataFrame) -> DataFrame:
    return df.withColumn(BLOCK_COLUMN, lit(None).cast("int"))


def _partition_by_range(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Range-partition ``df``, using the partition ID as the block ID.

    Range bounds are sampled, so the result is materialized to keep block IDs stable across reads.
    """
    return materialize(
        df.repartitionByRange(*order).withColumn(BLOCK_COLUMN, spark_partition_id())
    )


def _group_by_block(blocked_df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return blocked_df.filter(isnotnull(BLOCK_COLUMN)).groupBy(*keys, BLOCK_COLUMN)


def _within_block_window(keys: Sequence[str], order: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys, BLOCK_COLUMN).orderBy(*order)


def _cross_block_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(BLOCK_COLUMN)
