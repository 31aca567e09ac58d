"""Deterministic sampling with an exact sample size.

Rows are ranked by a seeded hash of their unique key, and the lowest ranks are selected. Unlike
``DataFrame.sample``, the result does not depend on row order or partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    least,
    lit,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from ticketmill.operators.dedup import top_n_per_key

DEFAULT_SEED = 42


def first_rows(df: DataFrame, order: Sequence[str], n: int) -> DataFrame:
    """Return the first ``n`` rows by ``order`` with their ``position``, avoiding a full sort."""
    position = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")


def sample_uniform(
    df: DataFrame,
    key: str,
    n: int,
    seed: int = DEFAULT_SEED,
    population: int | None = None,
) -> DataFrame:
    """Sample ``n`` rows, or all rows if there are fewer, each with its ``position`` in the sample.

    For a large sample, pass the row count as ``population``. High ranks are then filtered out
    during the scan, so each partition does not have to return its own top ``n`` rows. The threshold
    keeps an expected ``2 * n + 200`` rows; the probability of keeping too few is below 1e-80.
    """
    ranked = df.withColumn("_rank", _rank(key, seed))
    if population:
        ranked = ranked.filter(col("_rank") <= (2 * n + 200) / population)
    return first_rows(ranked, ["_rank", key], n).drop("_rank")


def sample_stratified(
    df: DataFrame, key: str, stratum_col: str, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample ``n`` rows from each non-null stratum, or all of its rows if there are fewer.

    Adds ``stratum_rows`` and ``weight``, the number of input rows each sampled row represents.
    """
    sampled = top_n_per_key(
        df, [stratum_col], [_rank(key, seed), key], n, "_place"
    ).drop("_place")
    stratum_rows = count("*")
    strata = df.groupBy(stratum_col).agg(
        stratum_rows.alias("stratum_rows"),
        (stratum_rows / least(stratum_rows, lit(n))).alias("weight"),
    )
    return sampled.join(strata, stratum_col)


def _rank(key: str, seed: int) -> Column:
    """Hash the key and seed to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), key), 11) / 2**53
