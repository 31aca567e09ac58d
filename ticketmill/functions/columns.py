"""Shared column helpers for literals, lookups and aggregates."""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterable, Mapping
from datetime import date
from functools import lru_cache, reduce, wraps
from operator import and_, or_

from pyspark import SparkContext
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    map_from_arrays,
    min_by,
    struct,
    try_element_at,
    when,
)


def built_once(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder per SparkContext, as each subexpression requires JVM calls."""
    cached_build = lru_cache(maxsize=512)(lambda spark_context, *args: build(*args))

    @wraps(build)
    def wrapper(*args: Hashable) -> Column:
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def aliased(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key, for use in ``agg`` and ``select``."""
    return [column.alias(name) for name, column in columns.items()]


def exact_column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def timestamp_ntz_literal(value: date | str | None) -> Column:
    """Return a TIMESTAMP_NTZ literal that is independent of time zone settings."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def lookup(key: Column, mapping: Mapping[str, object]) -> Column:
    """Look up ``key`` in a small static mapping, returning null if it is not found."""
    map_literal = map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))
    return try_element_at(map_literal, key)


def is_true(condition: Column | str) -> Column:
    """Return the condition, treating null as false."""
    return coalesce(condition, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND, returning true if there are none."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))


def zero_if_null(column: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(column, lit(0))


def sum_if(condition: Column, name: str) -> Column:
    """Sum a column over the rows that match the condition, returning 0 if none do."""
    return zero_if_null(F.sum(when(condition, col(name))))


def most_frequent(value: Column, frequency: Column) -> Column:
    """Return the most frequent non-null value, given one row per value. Ties go to the lowest."""
    return min_by(value, when(value.isNotNull(), struct(-frequency, value)))
