"""Helpers to unpivot or aggregate all business columns of a table in a single scan."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, inline, lit, struct

from ticketmill.functions.columns import aliased, exact_column
from ticketmill.functions.times import format_year_month
from ticketmill.schemas import get_business_columns
from ticketmill.sources.literals import create_values_df


def load_month() -> Column:
    """Return a bronze row's ingestion month as ``yyyy-MM``."""
    return format_year_month(col("_ingested_at")).alias("load_month")


def cells(df: DataFrame, *id_columns: Column) -> DataFrame:
    """Unpivot business columns to rows of ``id_columns``, ``column_name`` and string ``value``."""
    value_columns = (
        exact_column(name).cast("string").alias(name)
        for name in get_business_columns(df)
    )
    wide_df = df.select(*id_columns, *value_columns)
    return wide_df.unpivot(
        wide_df.columns[: len(id_columns)], None, "column_name", "value"
    )


def count_values(df: DataFrame) -> DataFrame:
    """Count the ``rows`` for each ``value`` of each column, including nulls.

    Every column also gets a zero-count row, so it is reported even if the table is empty.
    """
    counts = cells(df).groupBy("column_name", "value").agg(count("*").alias("rows"))
    columns_df = create_values_df(
        df.sparkSession, "column_name", get_business_columns(df)
    )
    return counts.unionByName(
        columns_df.withColumn("rows", lit(0)), allowMissingColumns=True
    )


def aggregate_columns(
    df: DataFrame,
    agg_fn: Callable[[Column], Mapping[str, Column]],
    by: Sequence[Column] = (),
) -> DataFrame:
    """Apply ``agg_fn`` to each business column as a string, giving one row per group and column."""
    column_aggs = (
        struct(
            lit(name).alias("column_name"),
            *aliased(agg_fn(exact_column(name).cast("string"))),
        )
        for name in get_business_columns(df)
    )
    aggregated = df.groupBy(*by).agg(array(*column_aggs).alias("_columns"))
    return aggregated.select("*", inline("_columns")).drop("_columns")
