"""Numeric parsing and division helpers that avoid accumulating floating-point error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, lit, ltrim, substring_index, try_divide, when

from ticketmill.functions.text import strip
from ticketmill.vocabulary import NO_SLA

# Decimal or scientific notation. Spark's casts would also accept "inf", "1d" and hex strings.
_UNSIGNED_NUMBER_PATTERN = r"(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?"
NUMBER_PATTERN = rf"[+-]?{_UNSIGNED_NUMBER_PATTERN}"
_NON_NEGATIVE_PATTERN = rf"^(?:\+|-(?![0.]*+[1-9]))?{_UNSIGNED_NUMBER_PATTERN}\z"
_PLAIN_DECIMAL_PATTERN = r"^\+?\d++(?:\.\d*+)?\z"


def without_dollars(text: Column) -> Column:
    """Remove surrounding whitespace and leading dollar signs from an amount."""
    return ltrim(strip(text), lit("$"))


def parse_cost(numeral: Column) -> Column:
    """Parse a trimmed numeric string as decimal(12,2); null if invalid, negative or too large."""
    # Check the range as a double first, since extreme exponents stall or overflow a decimal cast.
    as_double = numeral.try_cast("double")
    amount = (
        when(as_double < 0.001, "0")
        .when(as_double < 1e10, numeral)
        .try_cast("decimal(12,2)")
    )
    return when(numeral.rlike(_NON_NEGATIVE_PATTERN), amount)


def parse_whole_number(numeral: Column) -> Column:
    """Truncate a trimmed numeric string to an integer; null if invalid, negative or too large."""
    is_in_range = numeral.rlike(_NON_NEGATIVE_PATTERN) & numeral.try_cast(
        "double"
    ).between(1, 2**31)
    return when(
        numeral.rlike(_PLAIN_DECIMAL_PATTERN),
        substring_index(numeral, ".", 1).try_cast("int"),
    ).when(is_in_range, numeral.try_cast("decimal(38,28)").try_cast("int"))


def without_sla_sentinel(hours: Column) -> Column:
    """Return the SLA hours, or null if they are below 1 or equal to the ``NO_SLA`` sentinel."""
    return when((hours >= 1) & (hours != NO_SLA), hours)


def rounded_ratio(total: Column, count: Column, places: int = 2) -> Column:
    """Divide an exact total by a count with half-even rounding; null if the count is 0."""
    return bround(try_divide(total.cast("decimal(22,2)"), count), places)


def rounded_percent(count: Column, total: Column, places: int = 2) -> Column:
    """Return ``count`` as a rounded percentage of ``total``."""
    return rounded_ratio(100 * count, total, places)


def rounded_mean(name: str) -> Column:
    """Return the mean of a decimal column, rounded to two places."""
    return rounded_ratio(F.sum(name), F.count(name))


def ratio(total: Column, count: Column) -> Column:
    """Divide an exact total by a count, returning a double; null if the count is 0."""
    return try_divide(total.cast("double"), count)


def exact_mean(name: str) -> Column:
    """Return the unrounded mean of a decimal column, which ``avg`` would limit to six places."""
    return ratio(F.sum(name), F.count(name))
