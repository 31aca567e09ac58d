"""Junk filtering, deduplication by ticket id and synthetic id assignment."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from ticketmill.functions.columns import any_of, is_true
from ticketmill.functions.text import is_blank, is_one_of
from ticketmill.operators.dedup import (
    first_per_key,
    get_new_records,
    get_new_records_prefiltered,
)
from ticketmill.operators.sequences import add_row_numbers
from ticketmill.operators.sieve import SplitBlockBloomFilter
from ticketmill.schemas import ARRIVAL_ORDER, STORED_ORDER
from ticketmill.vocabulary import JUNK_CATEGORIES, JUNK_SUBMITTERS, SYNTHETIC_ID_FORMAT

_JUNK_VALUES = {"submitted_by": JUNK_SUBMITTERS, "category": JUNK_CATEGORIES}


def is_junk(columns: Collection[str] = tuple(_JUNK_VALUES)) -> Column:
    """Check whether a record is a test or system entry, using only ``columns``."""
    checks = (
        is_one_of(col(name), junk)
        for name, junk in _JUNK_VALUES.items()
        if name in columns
    )
    return is_true(any_of(checks))


def drop_junk(records: DataFrame) -> DataFrame:
    """Remove test and system entries. Matching is case-insensitive but does not trim whitespace."""
    return records.filter(~is_junk(records.columns))


def is_missing_id() -> Column:
    """Check whether ``ticket_id`` is null, empty or whitespace-only."""
    return is_blank(col("ticket_id"))


def claimed_id() -> Column:
    """Return the deduplication key: the exact ``ticket_id``, with null as an empty string."""
    return coalesce("ticket_id", lit(""))


def find_duplicate_ids(*tables: DataFrame) -> SplitBlockBloomFilter:
    """Build a Bloom filter of the ids that occur more than once across all ``tables``."""
    ids = reduce(DataFrame.union, (df.select(claimed_id()) for df in tables))
    return SplitBlockBloomFilter.of_repeats(ids).stored()


def first_of_each_id(
    records: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    repeats: SplitBlockBloomFilter | None = None,
) -> DataFrame:
    """Deduplicate on :func:`claimed_id`, keeping the first record for each id.

    If ``repeats`` from :func:`find_duplicate_ids` is given, only matching records are shuffled.
    """
    # Ids share long prefixes, so sorting by their hash first avoids most string comparisons.
    keys = [xxhash64("ticket_id"), "ticket_id"]
    keyed = records.withColumn("ticket_id", claimed_id())
    if repeats is None:
        return first_per_key(keyed, keys, order)
    deduplicated = first_per_key(repeats.caught(keyed, ["ticket_id"]), keys, order)
    return repeats.passed(keyed, ["ticket_id"]).unionByName(deduplicated)


def first_of_each_new_id(
    records: DataFrame,
    taken: DataFrame,
    are_few: bool,
    repeats: SplitBlockBloomFilter | None = None,
) -> DataFrame:
    """Deduplicate like :func:`first_of_each_id`, excluding ids that already exist in ``taken``."""
    keyed = records.withColumn("ticket_id", claimed_id())
    if repeats is None:
        return get_new_records(keyed, taken, "ticket_id", STORED_ORDER, are_few)
    return get_new_records_prefiltered(keyed, taken, "ticket_id", STORED_ORDER, repeats)


def number_blank_ids(
    tickets: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, after: int = 0
) -> DataFrame:
    """Map each blank ``ticket_id`` kept by :func:`first_of_each_id` to a ``_synthetic_no``."""
    blank_ids = tickets.filter(is_missing_id()).select("ticket_id", *order)
    return add_row_numbers(blank_ids, order, "_synthetic_no", after).drop(*order)


def replace_blank_ids(tickets: DataFrame, id_mapping: DataFrame) -> DataFrame:
    """Replace blank ids with synthetic ids, using the mapping from :func:`number_blank_ids`."""
    return _apply_synthetic_ids(tickets.join(id_mapping, "ticket_id", "left"))


def fill_missing_ids(
    records: DataFrame,
    order: Sequence[str],
    after: int = 0,
    filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Assign a distinct synthetic id to each record without an id, numbered in ``order``.

    Records that already have an id are filtered through ``filter_fn``.
    """
    numbered = add_row_numbers(
        records.filter(is_missing_id()), order, "_synthetic_no", after
    )
    with_ids = filter_fn(records.filter(~is_missing_id()))
    return _apply_synthetic_ids(
        with_ids.unionByName(numbered, allowMissingColumns=True)
    )


def get_original_ids(tickets: DataFrame) -> DataFrame:
    """Return each ``ticket_id`` as it was before synthetic ids were assigned."""
    return tickets.select(coalesce("_blank_id", "ticket_id").alias("ticket_id"))


def _apply_synthetic_ids(records: DataFrame) -> DataFrame:
    is_synthetic = isnotnull("_synthetic_no")
    original_id = col("ticket_id")
    synthetic_id = format_string(SYNTHETIC_ID_FORMAT, "_synthetic_no")
    return records.withColumns(
        {
            "ticket_id": when(is_synthetic, synthetic_id).otherwise(original_id),
            "_blank_id": when(is_synthetic, claimed_id()),
        }
    )
