"""Helpers for applying vectorized functions to a text column in batches of bounded byte size."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.functions.columns import exact_column
from ticketmill.llm.common.arrays import split_by_size

# Named columns of equal length, each a list, a numpy array or an Arrow array.
Columns = Mapping[str, Any]

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def text_or_empty(name: str) -> Column:
    """Cast the named column to string, replacing nulls with an empty string."""
    return coalesce(exact_column(name).cast("string"), lit(""))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"column_{uuid.uuid4().hex}"


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the length of each text in bytes."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode texts to Python strings. Invalid UTF-8 bytes become replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def add_text_columns(
    df: DataFrame,
    text_column: str,
    compute: Callable[..., Columns],
    schema: str,
    *extra_inputs: Column,
    batch_bytes: int = 1 << 20,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of whole texts.

    Only the text column and ``extra_inputs`` are serialized to Python. No shuffle is required.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in split_by_size(byte_lengths(batch.field(0)), batch_bytes):
                columns = compute(*batch[batch_slice].flatten())
                yield pa.RecordBatch.from_pydict(
                    columns, arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would re-evaluate it in every filter on its output.
    udf = arrow_udf(process_batches, spark_schema).asNondeterministic()
    result_column = temp_column_name()
    return (
        df.withColumn(
            result_column, udf(struct(text_or_empty(text_column), *extra_inputs))
        )
        .withColumns({name: col(result_column)[name] for name in spark_schema.names})
        .drop(result_column)
    )
