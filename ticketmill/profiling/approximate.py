"""Approximate profiling with samples and sketches, for tables too large for exact value counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    spark_partition_id,
)

from ticketmill.functions.columns import sum_if
from ticketmill.functions.numbers import ratio
from ticketmill.functions.text import fold
from ticketmill.operators.sampling import sample_uniform
from ticketmill.profiling.cells import aggregate_columns, count_values, load_month
from ticketmill.vocabulary import ALL

# Placeholders for missing data, trimmed and lowercased.
FILLER_VALUES = ("", "n/a", "unknown", "???", "tbd", "error", "-1", "999")

# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_SKETCH_GROUPS = 128


def profile_sample(df: DataFrame, key: str, sample_size: int = 10_000) -> DataFrame:
    """Estimate column null and placeholder rates from a deterministic sample by unique ``key``."""
    total_rows = df.count()
    sample = sample_uniform(df, key, sample_size, population=total_rows).drop(
        "position"
    )
    value, sample_rows = col("value"), F.sum("rows")
    null_count = sum_if(value.isNull(), "rows")
    placeholder_count = sum_if(fold(value).isin(*FILLER_VALUES), "rows")
    return (
        count_values(sample)
        .groupBy("column_name")
        .agg(
            lit(total_rows).cast("bigint").alias("total_rows"),
            sample_rows.alias("sample_rows"),
            ratio(100 * null_count, sample_rows).alias("null_pct"),
            ratio(100 * placeholder_count, sample_rows).alias("placeholder_pct"),
        )
    )


def build_monthly_sketches(bronze: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Build a HyperLogLog sketch of at most ``2 ** lg_config_k`` bytes per column and load month.

    Sketches of new rows can be appended to the existing ones, even for the same month.
    """

    def build_sketch_aggs(column: Column) -> dict[str, Column]:
        return {"filled": count(column), "sketch": hll_sketch_agg(column, lg_config_k)}

    return aggregate_columns(bronze, build_sketch_aggs, by=[load_month()])


def estimate_distinct(sketches: DataFrame) -> DataFrame:
    """Estimate each column's distinct count per month and for ``ALL`` months from the sketches."""
    return (
        sketches.withColumn("load_month", explode(array("load_month", lit(ALL))))
        .groupBy("column_name", "load_month")
        .agg(
            F.sum("filled").alias("filled"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_estimate"),
        )
    )


def estimate_frequent_values(df: DataFrame, min_support: float = 0.01) -> DataFrame:
    """Find values in at least ``min_support`` of the rows, using one fixed-size sketch per column.

    The frequency error is less than ``min_support / 4``, so no qualifying value is missed and no
    value with a frequency below ``min_support / 2`` is reported.
    """
    # A frequent-items sketch that tracks k values has an error below 3.5 / k of the row count.
    max_items_tracked = lit(round(16 / min_support))
    top_k = lit(round(2 / min_support))

    def build_sketch_aggs(column: Column) -> dict[str, Column]:
        state = call_function("approx_top_k_accumulate", column, max_items_tracked)
        return {"rows": count("*"), "sketch": state}

    grouped = df.withColumn("_group", spark_partition_id() % _SKETCH_GROUPS)
    merged_sketch = call_function("approx_top_k_combine", "sketch", max_items_tracked)
    top_values = inline(call_function("approx_top_k_estimate", "sketch", top_k))
    return (
        aggregate_columns(grouped, build_sketch_aggs, by=[col("_group")])
        .groupBy("column_name")
        .agg(merged_sketch.alias("sketch"), F.sum("rows").alias("total_rows"))
        .select(
            "column_name",
            top_values.alias("value", "occurrences_estimate"),
            "total_rows",
        )
        .filter(isnotnull("value"))
        .filter(col("occurrences_estimate") >= 0.75 * min_support * col("total_rows"))
    )
