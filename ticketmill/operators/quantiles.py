"""Exact quantiles from a frequency table, without collecting a group's rows in a single task.

A frequency table has one row per group and distinct value, with the row count in column
``frequency``. Once it is ranked, :func:`median` and :func:`percentile` are ordinary aggregates.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    floor,
    get,
    shiftright,
    sort_array,
    when,
    xxhash64,
)

from ticketmill.session import get_single_task_rows


def split_by_group_size(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into groups that fit in a single task and groups that do not.

    Groups are counted by an 8-byte key hash, so a rare collision may classify a small group as
    large. At most one hash is broadcast per ``get_single_task_rows`` rows.
    """
    key_hash = xxhash64(*keys)
    sizes = df.groupBy(key_hash.alias("_large")).count()
    oversized = sizes.filter(col("count") > get_single_task_rows(df.sparkSession))
    large_hashes = broadcast(oversized.drop("count"))
    is_large = key_hash == col("_large")
    return df.join(large_hashes, is_large, "left_anti"), df.join(
        large_hashes, is_large, "left_semi"
    )


def count_frequencies(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Build the frequency table of ``value_col``, with any ``extra_aggs``. Null has frequency 0."""
    return df.groupBy(*keys, value_col).agg(
        F.count(value_col).alias("frequency"), *extra_aggs
    )


def rank_values(
    frequencies: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank low-cardinality values, such as days, by adding cumulative and total counts per group."""
    window = Window.partitionBy(*keys).orderBy(value_col)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    count = F.sum("frequency")
    return frequencies.withColumns(
        {"_reached": count.over(running_window), "_total": count.over(full_window)}
    )


def rank_values_in_bins(
    frequencies: DataFrame, keys: Sequence[str], value_col: str, bin_width: int
) -> DataFrame:
    """Rank high-cardinality values within each group. ``keys`` must not contain nulls.

    Each bin of ``bin_width`` is sorted separately, then offset by the total count of earlier bins.
    """
    binned = frequencies.withColumn(
        "_bin", floor(col(value_col).cast("double") / bin_width)
    )
    bin_sizes = binned.groupBy(*keys, "_bin").agg(F.sum("frequency").alias("frequency"))
    bin_offsets = rank_values(bin_sizes, keys, "_bin").select(
        *keys, "_bin", "_total", (col("_reached") - col("frequency")).alias("_below")
    )
    return (
        rank_values(binned, [*keys, "_bin"], value_col)
        .drop("_total")
        .join(bin_offsets, [*keys, "_bin"], "left")
        .withColumn("_reached", col("_below") + col("_reached"))
        .drop("_bin", "_below")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value whose cumulative count is at least ``percent`` of the group total."""
    return _min_where(value_col, 100 * col("_reached") >= percent * col("_total"))


def median(value_col: str) -> Column:
    """Return the median of a group's ranked values, averaging the middle two for an even count."""
    upper_median = _min_where(value_col, 2 * col("_reached") > col("_total"))
    return (percentile(value_col, 50) + upper_median) / 2


def small_group_median(value_col: str) -> Column:
    """Compute :func:`median` without a frequency table, for groups known to be small."""
    values = sort_array(collect_list(value_col))
    count = F.count(value_col).cast("int")
    return (
        get(values, shiftright(count - 1, 1)) + get(values, shiftright(count, 1))
    ) / 2


def _min_where(value_col: str, condition: Column) -> Column:
    return F.min(when(condition, col(value_col)))
