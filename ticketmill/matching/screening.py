"""A Bloom filter of bronze row hashes that avoids a bronze lookup for most new records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct

from ticketmill.operators import bloom
from ticketmill.sources.warehouse import Warehouse


class RowHashBloomFilter:
    """A persisted Bloom filter over ``_row_hash``."""

    def __init__(self, warehouse: Warehouse):
        self.table = warehouse.table("bronze.hash_summary", bloom.FILTER_SCHEMA)

    def rebuild(self, df: DataFrame) -> None:
        """Rebuild the filter from the row hashes in ``df``, which may contain duplicates."""
        (hash_count,) = df.agg(approx_count_distinct("_row_hash")).first()
        word_count = bloom.estimate_word_count(hash_count)
        filter_df = bloom.build_filter(df, "_row_hash", word_count)
        self.table.replace(filter_df, word_count=word_count)

    def add(self, batch_df: DataFrame) -> None:
        """Add a new batch's hashes. The filter is not resized, so rebuild it as bronze grows."""
        word_count = self.table.facts["word_count"]
        self.table.replace(
            bloom.build_filter(batch_df, "_row_hash", word_count, self.table.read())
        )

    def screen(self, incoming: DataFrame, hash_column: str) -> DataFrame:
        """Add a ``maybe_seen`` flag, with no false negatives and about 1% false positives."""
        version = self.table.version()
        filter_df = self.table.read(version)
        word_count = version.facts["word_count"]
        return bloom.probe_filter(
            incoming, hash_column, filter_df, word_count, "maybe_seen"
        )
