"""Persistence for fitted model parameters as a single-row Parquet table."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession


def save_parameters(
    spark: SparkSession, path: str, parameters: Mapping[str, Any]
) -> None:
    """Write named scalars and 1-D numpy arrays to a new directory."""
    table = pa.table({name: [value] for name, value in parameters.items()})
    spark.createDataFrame(table).write.parquet(path)


def load_parameters(spark: SparkSession, path: str) -> dict[str, Any]:
    """Load the output of :func:`save_parameters`. Arrays keep their dtypes, even when empty."""
    table = spark.read.parquet(path).toArrow()
    return {name: _from_arrow_scalar(table[name][0]) for name in table.column_names}


def _from_arrow_scalar(value: pa.Scalar) -> Any:
    return (
        value.values.to_numpy() if isinstance(value, pa.ListScalar) else value.as_py()
    )
