"""Helpers for creating small DataFrames from literal values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ticketmill.schemas import Schema, to_ddl


def empty_table(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty, typed DataFrame that the optimizer can prune from joins and unions."""
    columns = (
        f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in schema.items()
    )
    return spark.sql(f"SELECT {', '.join(columns)} LIMIT 0")


def create_small_df(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: Schema
) -> DataFrame:
    """Create a small DataFrame with the given schema, using nulls for missing values."""
    columns = {name: [row.get(name) for row in rows] for name in schema}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))


def create_values_df(
    spark: SparkSession, column_name: str, values: Iterable[str]
) -> DataFrame:
    """Create a single-column DataFrame, used to make empty groups appear in reports."""
    return spark.tvf.explode(lit(list(values))).toDF(column_name)
