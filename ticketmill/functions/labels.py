"""Expressions that normalize free-text labels to their canonical form."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, length, lit, when

from ticketmill import vocabulary
from ticketmill.functions.columns import lookup
from ticketmill.functions.text import is_one_of

Aliases = Mapping[str, Sequence[str]]


def canonical_category(
    folded: Column,
    aliases: Aliases = vocabulary.CATEGORY_ALIASES,
    partial_matches: bool = True,
) -> Column:
    """Map a trimmed, lowercase label to its canonical category.

    An exact alias match takes precedence. With ``partial_matches``, the fallback is the first alias
    that is a substring of the label or vice versa, ignoring word boundaries. Placeholders, junk and
    overlong labels map to null. Any other unmatched label gets the default category.
    """
    category_by_alias = invert_aliases(aliases)
    matches = [lookup(folded, category_by_alias)]
    if partial_matches:
        substring_matches = F.filter(
            lit(list(category_by_alias)),
            lambda alias: folded.contains(alias) | alias.contains(folded),
        )
        matches.append(lookup(get(substring_matches, 0), category_by_alias))

    is_junk = folded.isin(*vocabulary.PLACEHOLDERS, *vocabulary.JUNK_CATEGORIES)
    is_valid = ~is_junk & (length(folded) <= vocabulary.MAX_CATEGORY_LENGTH)
    return when(is_valid, coalesce(*matches, lit(vocabulary.DEFAULT_CATEGORY)))


def priority_level(
    folded: Column, aliases: Aliases = vocabulary.PRIORITY_ALIASES
) -> Column:
    """Map a trimmed, lowercase priority to its level, or null if it is not a known alias."""
    return lookup(folded, invert_aliases(aliases))


def lookup_known_submitter(folded: Column) -> Column:
    """Map a trimmed, lowercase submitter alias to the full name, or null if it is unknown."""
    return lookup(folded, invert_aliases(vocabulary.SUBMITTER_ALIASES))


def without_placeholder(stripped: Column) -> Column:
    """Return the trimmed label with its case preserved, or null if it is a placeholder."""
    return when(~is_one_of(stripped, vocabulary.PLACEHOLDERS), stripped)


def without_null_token(value: Column) -> Column:
    """Cast the value to a string, replacing common null tokens with null."""
    text = value.cast("string")
    return when(~text.isin(*vocabulary.NULL_TOKENS), text)


def unknown_if_missing(name: str) -> Column:
    """Fill nulls in a grouping column with ``vocabulary.UNKNOWN``."""
    return coalesce(name, lit(vocabulary.UNKNOWN)).alias(name)


def invert_aliases(aliases: Aliases) -> dict[str, str]:
    """Map each alias to its canonical label, preserving order."""
    return {
        alias: label
        for label, label_aliases in aliases.items()
        for alias in label_aliases
    }
