"""A distributed Bloom filter stored as a table of 64-bit words, so it need not fit on one machine.

All bits of a key lie in one word (a blocked filter; Putze, Sanders and Singler, 2007). Building is
one aggregation and probing is one join. At five keys per word, the table costs 3.2 bytes per key,
and the false positive rate is about 1%.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from ticketmill.operators.joins import join_lookup
from ticketmill.schemas import Schema

FILTER_SCHEMA: Schema = {"word_no": "bigint", "bits": "bigint"}

_KEYS_PER_WORD = 5
_BITS_PER_KEY = 6
_EXTRA_WORDS = 1024


def estimate_word_count(key_count: int) -> int:
    """Return the number of words a filter needs for about ``key_count`` distinct keys."""
    return key_count // _KEYS_PER_WORD + _EXTRA_WORDS


def build_filter(
    df: DataFrame, key: str, word_count: int, existing_filter: DataFrame | None = None
) -> DataFrame:
    """Build the non-zero words of a filter over ``key``, merged with ``existing_filter`` if given."""
    words = df.select(
        _word_index(key, word_count).alias("word_no"), _bit_mask(key).alias("bits")
    )
    if existing_filter is not None:
        words = words.unionByName(existing_filter)
    return words.groupBy("word_no").agg(bit_or("bits").alias("bits"))


def probe_filter(
    df: DataFrame, key: str, filter_df: DataFrame, word_count: int, output_column: str
) -> DataFrame:
    """Add ``output_column``: false if the row's key is definitely not in the filter, else true."""
    mask = _bit_mask(key)
    return (
        join_lookup(
            df.withColumn("word_no", _word_index(key, word_count)), filter_df, "word_no"
        )
        .withColumn(output_column, col("bits").bitwiseAND(mask).eqNullSafe(mask))
        .drop(*FILTER_SCHEMA)
    )


def _word_index(key: str, word_count: int) -> Column:
    return pmod(xxhash64(key), lit(word_count))


def _bit_mask(key: str) -> Column:
    """Return a key's bit mask within its word, using six bits of a second hash per position."""
    second_hash = xxhash64(lit(1), key)
    one = lit(1).cast("bigint")
    positions = (
        shiftright(second_hash, 6 * index).bitwiseAND(63)
        for index in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", one, position.cast("int")) for position in positions
    )
    return reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
