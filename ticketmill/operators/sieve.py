"""Bloom filter prefiltering to reduce the number of shuffled rows.

Most keys in a table occur only once, so deduplication leaves their rows unchanged. These keys can
be identified from an 8-byte hash per row, without shuffling the full rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from ticketmill.scratch import materialize_with_count
from ticketmill.session import get_single_task_rows

_BLOCK_BITS = 19
_BLOCK_INDEX_EXPR = f"shiftrightunsigned(_sieve_digest, {64 - _BLOCK_BITS})"
# Each key sets one bit in each word of its block.
_WORD_MASK_EXPRS = {
    f"_sieve_word_{i}": f"shiftleft(1L, int(shiftright(_sieve_digest, {6 * i}) & 63))"
    for i in range(4)
}


def should_prefilter(spark: SparkSession, row_count: int) -> bool:
    """Return whether shuffling ``row_count`` rows costs more than the extra Bloom filter jobs."""
    return row_count > 4 * get_single_task_rows(spark)


@dataclass(frozen=True)
class SplitBlockBloomFilter:
    """A split-block Bloom filter that matches rows by key, with no false negatives.

    Only non-empty blocks are broadcast, for a bitset of at most 16 MiB. The false positive rate is
    about 5% at 20 million keys and grows with the key count, so matches still need an exact
    comparison. Keys may be null, and must have the same types when building and probing the filter.
    """

    blocks: DataFrame
    is_known_empty: bool = False

    @classmethod
    def of(cls, keys_df: DataFrame) -> SplitBlockBloomFilter:
        """Build a filter from all rows of a DataFrame of key columns."""
        return cls._of_digests(_hash_keys(keys_df))

    @classmethod
    def of_repeats(cls, keys_df: DataFrame) -> SplitBlockBloomFilter:
        """Build a filter from the duplicate rows of a DataFrame of key columns."""
        counts = _hash_keys(keys_df).groupBy("_sieve_digest").count()
        return cls._of_digests(counts.filter(col("count") > 1))

    @classmethod
    def _of_digests(cls, key_hashes: DataFrame) -> SplitBlockBloomFilter:
        words = (
            expr(f"bit_or({mask}) AS {word}") for word, mask in _WORD_MASK_EXPRS.items()
        )
        return cls(
            key_hashes.groupBy(expr(_BLOCK_INDEX_EXPR).alias("_sieve_block")).agg(
                *words
            )
        )

    def stored(self) -> SplitBlockBloomFilter:
        """Return a materialized copy of the filter for reuse."""
        blocks, block_count = materialize_with_count(self.blocks)
        return SplitBlockBloomFilter(blocks, is_known_empty=not block_count)

    def mark(
        self, df: DataFrame, keys: Sequence[Column | str], output_col: str
    ) -> DataFrame:
        """Add a boolean ``output_col`` indicating whether each row's key may be in the filter."""
        all_bits_set = " AND ".join(
            f"({word} & {mask}) <=> {mask}" for word, mask in _WORD_MASK_EXPRS.items()
        )
        return (
            df.withColumn("_sieve_digest", xxhash64(*keys))
            .join(
                broadcast(self.blocks),
                expr(f"{_BLOCK_INDEX_EXPR} = _sieve_block"),
                "left",
            )
            .withColumn(output_col, expr(all_bits_set))
            .drop("_sieve_digest", "_sieve_block", *_WORD_MASK_EXPRS)
        )

    def caught(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return rows whose key may be in the filter. Equal keys always get the same result."""
        if self.is_known_empty:
            return df.limit(0)
        return self.mark(df, keys, "_is_caught").filter("_is_caught").drop("_is_caught")

    def passed(self, df: DataFrame, keys: Sequence[Column | str]) -> DataFrame:
        """Return rows whose key is definitely not in the filter."""
        return (
            self.mark(df, keys, "_is_caught")
            .filter("NOT _is_caught")
            .drop("_is_caught")
        )


def _hash_keys(keys_df: DataFrame) -> DataFrame:
    return keys_df.select(xxhash64("*").alias("_sieve_digest"))
