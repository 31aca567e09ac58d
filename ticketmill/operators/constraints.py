"""Validation of database-style constraints on tables that cannot enforce them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    count_if,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
)

from ticketmill.functions.columns import zero_if_null


@dataclass(frozen=True)
class Constraints:
    """Column constraints for a table. Null values violate only ``not_null``.

    Attributes:
        unique: Columns that must be unique. Each occurrence after the first is a violation.
        not_null: Columns that must not be null.
        max_length: Maximum length of each string column, in code points.
        precision: Maximum number of digits before the decimal point for each numeric column.
    """

    unique: Sequence[str] = ()
    not_null: Sequence[str] = ()
    max_length: Mapping[str, int] = field(default_factory=dict)
    precision: Mapping[str, int] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        """The sorted names of all constrained columns."""
        return sorted({*self.unique, *self.not_null, *self.max_length, *self.precision})


def count_violations(
    df: DataFrame,
    table_name: str,
    constraints: Constraints | None = None,
    foreign_keys: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Return one row per constraint: ``table_name``, ``rule``, ``column_name`` and ``violations``.

    All ``constraints`` are checked in a single pass. ``foreign_keys`` maps each foreign key column
    to a single-column DataFrame of parent keys; only distinct values from each side are joined.
    """
    reports = [
        _count_orphans(df, *foreign_key) for foreign_key in (foreign_keys or {}).items()
    ]
    if constraints:
        results = array(
            *(struct(*columns) for columns in _build_violation_aggregates(constraints))
        )
        reports.append(df.agg(results.alias("findings")).select(inline("findings")))
    return reduce(DataFrame.unionByName, reports).select(
        lit(table_name).alias("table_name"), "*"
    )


def _build_violation_aggregates(constraints: Constraints) -> Iterator[list[Column]]:
    for name in constraints.unique:
        yield _build_violation_columns(
            "unique", name, count(name) - count_distinct(name)
        )
    for name in constraints.not_null:
        yield _build_violation_columns("not_null", name, count_if(isnull(name)))
    for name, limit in constraints.max_length.items():
        yield _build_violation_columns(
            "max_length", name, count_if(length(name) > limit)
        )
    for name, digits in constraints.precision.items():
        yield _build_violation_columns(
            "precision", name, count_if(F.abs(name) >= 10**digits)
        )


def _count_orphans(df: DataFrame, name: str, parent_keys: DataFrame) -> DataFrame:
    key_counts = df.filter(isnotnull(name)).groupBy(name).count()
    orphans = key_counts.join(parent_keys.toDF(name).distinct(), name, "left_anti")
    return orphans.agg(
        *_build_violation_columns("foreign_key", name, zero_if_null(F.sum("count")))
    )


def _build_violation_columns(rule: str, name: str, violations: Column) -> list[Column]:
    return [
        lit(rule).alias("rule"),
        lit(name).alias("column_name"),
        violations.alias("violations"),
    ]
