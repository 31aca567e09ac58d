"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ticketmill.functions.columns import any_of
from ticketmill.scratch import materialize, materialize_with_count
from ticketmill.session import get_single_task_rows

# Maximum number of keys to broadcast, each as an 8-byte hash.
MAX_BROADCAST_KEYS = 2_000_000


def join_skewed_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    max_hot_keys: int = 1000,
) -> DataFrame:
    """Left-join ``groups`` (one row per key) to ``df``, whose rows should be distinct.

    Up to ``max_hot_keys`` of the largest groups by ``size_col`` are broadcast. Their rows, and rows
    with a null key, are then salted to spread them evenly across the shuffle join that handles the
    remaining groups. No remaining group has more than ``1 / max_hot_keys`` of the rows.

    ``groups`` is read twice, so it should be materialized.
    """
    payload = struct(*(name for name in groups.columns if name not in keys))
    hot_groups = (
        groups.orderBy(desc(size_col), *keys)
        .limit(max_hot_keys)
        .select(*keys, payload.alias("_hot"))
    )
    # Avoid a constant salt: Spark would rewrite it as a filter and shuffle by key alone.
    default_salt = xxhash64(*keys)
    salted_groups = groups.select(
        *keys, default_salt.alias("_salt"), payload.alias("_other")
    )
    is_hot_or_null = isnotnull("_hot") | any_of(map(isnull, keys))
    return (
        df.join(broadcast(hot_groups), list(keys), "left")
        .withColumn(
            "_salt", when(is_hot_or_null, xxhash64(*df.columns)).otherwise(default_salt)
        )
        .join(salted_groups, [*keys, "_salt"], "left")
        .withColumn("_facts", coalesce("_hot", "_other"))
        .select(*df.columns, "_facts.*")
    )


def join_lookup(df: DataFrame, lookup: DataFrame, key: str) -> DataFrame:
    """Left-join ``lookup`` (one row per key, any size) to ``df``, whose rows should be distinct.

    Rows are first counted per key to identify hot keys. If there are few enough keys, their hashes
    are broadcast to prefilter ``lookup``, so unmatched lookup rows are scanned but not shuffled.
    """
    key_sizes, key_count = materialize_with_count(
        df.groupBy(key).agg(count("*").alias("_rows"))
    )
    if key_count <= MAX_BROADCAST_KEYS:
        key_hashes = broadcast(key_sizes.select(xxhash64(key).alias("_digest")))
        lookup = lookup.join(key_hashes, xxhash64(key) == col("_digest"), "left_semi")
    groups = materialize(key_sizes.join(lookup, key, "left"))
    return join_skewed_groups(df, groups, [key], "_rows").drop("_rows")


def join_many_to_many(
    left: DataFrame, right: DataFrame, key: str, max_hot_keys: int = 1000
) -> DataFrame:
    """Inner-join two DataFrames of distinct rows, spreading each hot key over a grid of tasks.

    A hot key's left rows are hashed to grid rows and its right rows to grid columns. Each side is
    replicated along the other dimension, so every pair matches exactly once. Grid dimensions are
    broadcast for up to ``max_hot_keys`` of the largest keys. Both inputs are read twice, so they
    should be materialized.
    """
    all_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False))
    )
    left_count = count_if("is_left")
    right_count = count_if(~col("is_left"))
    task_count = ceil(
        left_count.cast("double")
        * right_count
        / get_single_task_rows(left.sparkSession)
    )
    height = least(
        ceil(sqrt(task_count * try_divide(left_count, right_count))), task_count
    )
    sizes = all_keys.groupBy(key).agg(task_count.alias("tasks"), height.alias("_rows"))
    hot_keys = (
        sizes.filter(col("tasks") > 1).orderBy(desc("tasks"), key).limit(max_hot_keys)
    )
    width = ceil(col("tasks") / col("_rows"))
    grids, hot_key_count = materialize_with_count(
        hot_keys.select(key, "_rows", width.alias("_columns"))
    )
    if not hot_key_count:
        return left.join(right, key)

    def add_salts(df: DataFrame, salt_col: str, replica_col: str) -> DataFrame:
        with_grid = df.join(broadcast(grids), key, "left").fillna(
            1, [salt_col, replica_col]
        )
        salted = with_grid.withColumn(
            salt_col, pmod(xxhash64(*df.columns), col(salt_col))
        )
        return salted.withColumn(
            replica_col, explode(sequence(lit(0), col(replica_col) - 1))
        )

    join_keys = [key, "_rows", "_columns"]
    joined = add_salts(left, "_rows", "_columns").join(
        add_salts(right, "_columns", "_rows"), join_keys
    )
    return joined.drop("_rows", "_columns")
