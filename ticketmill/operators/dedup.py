"""Deduplication and top-N selection by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    isnull,
    lit,
    min_by,
    struct,
    xxhash64,
)

from ticketmill.operators.sieve import SplitBlockBloomFilter

Expressions = Sequence[Column | str]


def top_n_per_key(
    df: DataFrame, keys: Expressions, order: Expressions, n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order``, with the row number in ``rank_col``.

    Spark applies a window group limit (up to 1000) both before and after the shuffle, so a hot key
    shuffles only ``n`` rows per input partition. Null keys are grouped together.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def first_per_key(df: DataFrame, keys: Expressions, order: Expressions) -> DataFrame:
    """Return the first row per key by ``order``."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``."""
    return first_per_key(df, keys, [desc(name) for name in order])


def first_with_count(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], count: str
) -> DataFrame:
    """Return the first row per key, with the key's row count in the column named by ``count``."""
    payload = struct(*(name for name in df.columns if name not in keys))
    return (
        df.groupBy(*keys)
        .agg(min_by(payload, struct(*order)).alias("_first"), F.count("*").alias(count))
        .select(*keys, "_first.*", count)
    )


def get_new_records(
    incoming: DataFrame,
    existing: DataFrame,
    key: str,
    order: Sequence[str],
    are_few: bool = False,
) -> DataFrame:
    """Return the first incoming row for each key that is not in ``existing``.

    Deduplicating first removes key skew from the join, which reuses the same shuffle. A left join
    is used because Spark would push an anti-join below the deduplication.

    Set ``are_few`` when the incoming row count is known to be small. An 8-byte hash per row is then
    broadcast to prefilter ``existing``, so its keys are scanned without a full shuffle.
    """
    if are_few:
        key_hashes = broadcast(incoming.select(xxhash64(key).alias("_digest")))
        existing = existing.join(
            key_hashes, xxhash64(key) == col("_digest"), "left_semi"
        )
    existing_keys = existing.select(key, lit(True).alias("_seen"))
    joined = first_per_key(incoming, [key], order).join(existing_keys, key, "left")
    return joined.filter(isnull("_seen")).drop("_seen")


def get_new_records_prefiltered(
    incoming: DataFrame,
    existing: DataFrame,
    key: str,
    order: Sequence[str],
    repeats: SplitBlockBloomFilter,
) -> DataFrame:
    """Apply :func:`get_new_records`, shuffling only the rows that may be duplicates.

    ``repeats`` is a Bloom filter of the keys that occur more than once across both inputs.
    """
    candidates = (repeats.caught(df, [key]) for df in (incoming, existing))
    return repeats.passed(incoming, [key]).unionByName(
        get_new_records(*candidates, key, order)
    )
