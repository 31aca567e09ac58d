"""Column transformations that do not require a shuffle."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count
from pyspark.sql.types import DecimalType

from ticketmill.functions.columns import built_once, exact_column

ColumnTransform = Callable[[Column], Column]


def transform_columns(
    df: DataFrame, steps: Mapping[str, Sequence[ColumnTransform]]
) -> DataFrame:
    """Apply each column's transformation steps in order, skipping columns missing from ``df``.

    Steps run as separate projections, so each input is evaluated once even if referenced repeatedly.
    """
    names = [name for name in df.columns if name in steps]
    for current_steps in zip_longest(*(steps[name] for name in names)):
        column_steps = zip(names, current_steps, strict=True)
        df = df.withColumns(
            {name: _apply_transform(step, name) for name, step in column_steps if step}
        )
    return df


@built_once
def _apply_transform(step: ColumnTransform, name: str) -> Column:
    return step(exact_column(name))


def fence(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so expensive columns are evaluated once, before any later filter.

    Spark pushes a filter down by inlining the expression of each column it references, then
    evaluates the column again for the matching rows. An observed metric blocks this while still
    allowing column pruning. It also ends the whole-stage codegen stage, which keeps the generated
    code under the JVM's size limit for compilation.
    """
    return df.observe(f"fence-{uuid.uuid4().hex}", count("*"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast the decimal columns used for exact arithmetic to double for reporting."""
    decimal_cols = (
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    )
    return df.withColumns(
        {name: exact_column(name).cast("double") for name in decimal_cols}
    )
