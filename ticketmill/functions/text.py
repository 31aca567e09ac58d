"""Unicode-aware text expressions."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    initcap,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    when,
)

from ticketmill.functions.columns import any_of

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Mojibake produced when UTF-8 dashes and curly quotes are decoded as Latin-1.
MOJIBAKE_PREFIX = "\xe2\x80"
MOJIBAKE_REPLACEMENTS = {
    "\xe2\x80\x93": "\N{EN DASH}",
    "\xe2\x80\x94": "\N{EM DASH}",
    "\xe2\x80\x99": "\N{RIGHT SINGLE QUOTATION MARK}",
    "\xe2\x80\x9c": "\N{LEFT DOUBLE QUOTATION MARK}",
    "\xe2\x80\x9d": "\N{RIGHT DOUBLE QUOTATION MARK}",
}

_UNCASED_NON_SPACE_PATTERN = r"[^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase} ]"
_WORD_BREAK = "\0 "


def strip(text: Column) -> Column:
    """Trim Unicode whitespace from both ends. Spark's ``trim`` removes only spaces."""
    # Fast path: trimming by character set is slow, and most values start and end in visible ASCII.
    last_byte = substring(text.cast("binary"), -1, 1)
    is_trimmed = text.between("!", "~") & last_byte.between(b"!", b"~")
    return when(is_trimmed, text).otherwise(btrim(text, lit(WHITESPACE)))


def fold(text: Column) -> Column:
    """Trim and lowercase the text for case-insensitive comparison."""
    return lower(strip(text))


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace. Never returns null."""
    return text.isNull() | (strip(text) == "")


def is_one_of(text: Column, values: Collection[str]) -> Column:
    """Check whether the text matches any of the lowercase ``values``, ignoring case."""
    # Check length first: lowercasing accented text is slow, and most strings are too long to match.
    return (length(text) <= max(map(len, values))) & lower(text).isin(*values)


def empty_as_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def title_case(text: Column) -> Column:
    """Capitalize each run of letters, including after an apostrophe, a hyphen or a digit.

    ``initcap`` only treats spaces as word boundaries, so a temporary one is inserted after each
    such character.
    """
    with_word_breaks = regexp_replace(
        text, _UNCASED_NON_SPACE_PATTERN, "$0" + _WORD_BREAK
    )
    return replace(initcap(with_word_breaks), lit(_WORD_BREAK))


def words(text: Column) -> Column:
    """Tokenize the text into lowercase runs of letters and decimal digits."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{Nd}]+"), 0)


def repair_punctuation(
    text: Column, replacements: Mapping[str, str] = MOJIBAKE_REPLACEMENTS
) -> Column:
    """Repair mojibake punctuation and remove NUL characters.

    Mojibake punctuation that is not in ``replacements`` becomes an em dash.
    """
    repaired = text
    for mojibake, replacement in replacements.items():
        repaired = replace(repaired, lit(mojibake), lit(replacement))
    repaired = regexp_replace(
        replace(repaired, lit("\0")), MOJIBAKE_PREFIX + r"[^\n]", "\N{EM DASH}"
    )
    leading_chars = sorted(
        {mojibake[0] for mojibake in ("\0", MOJIBAKE_PREFIX, *replacements)}
    )
    return when(any_of(map(text.contains, leading_chars)), repaired).otherwise(text)
