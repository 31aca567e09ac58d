"""Build a vocabulary ordered by descending frequency and encode texts as token ids.

The vocabulary table grows with the corpus, so it is never collected or broadcast.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ticketmill.llm.common import arrays
from ticketmill.llm.common.batches import Columns
from ticketmill.llm.common.blocks import (
    BLOCK_SCHEMA,
    Blocks,
    serialize_block,
    write_and_reload,
    write_blocks,
)
from ticketmill.llm.common.exchange import (
    ShardedTable,
    Records,
    ask,
    aggregate_by_shard,
    assign_shards,
)
from ticketmill.llm.common.words import TokenizedTexts
from ticketmill.operators.sequences import add_row_numbers

# Reserved token ids for the start of a text and for out-of-vocabulary words.
BEGIN, UNKNOWN = 0, 1

_END_HASH = 0


def count_words(texts: Blocks, folder: str) -> DataFrame:
    """Write each token's ``hash``, ``count``, ``number`` and ``shard``, including the end token."""

    def sum_counts(hashes: np.ndarray, counts: np.ndarray) -> Columns:
        unique_indices, ranks = arrays.distinct(hashes)
        return {
            "hash": hashes[unique_indices],
            "count": arrays.sum_by_rank(ranks, counts),
        }

    counts = aggregate_by_shard(
        texts,
        partial(_TokenIdRequest, texts.shards),
        sum_counts,
        "hash bigint, count bigint",
    )
    with_sort_key = write_and_reload(counts).withColumn("rarity", -col("count"))
    return write_and_reload(
        add_row_numbers(with_sort_key, ["rarity", "hash"], "number", UNKNOWN).drop(
            "rarity"
        ),
        folder,
    )


def encode_texts(
    texts: Blocks, vocabulary: DataFrame, shards: int, folder: str
) -> Blocks:
    """Replace ``text`` with ``tokens`` in each block. ``shards`` is the vocabulary's shard count."""
    schema = StructType.fromDDL(BLOCK_SCHEMA)
    lookup_table = ShardedTable(vocabulary.select("shard", "hash", "number"), shards)
    encoded = ask(
        texts, partial(_TokenIdRequest, shards), _lookup_token_ids, schema, lookup_table
    )
    return write_blocks(encoded, texts.id_type, folder)


def _lookup_token_ids(
    words: pa.Table, hashes: np.ndarray, counts: np.ndarray
) -> Records:
    words = words.sort_by("hash")
    return [
        arrays.lookup_sorted(
            words["hash"].to_numpy(), words["number"].to_numpy(), hashes, UNKNOWN
        )
    ]


class _TokenIdRequest:
    """A token id lookup request containing a block's distinct token hashes and their counts."""

    def __init__(self, shards: int, rows: pa.RecordBatch):
        words = TokenizedTexts(rows["text"], lower=True)
        hashes = np.insert(words.hashes(), words.bounds[1:], _END_HASH).view(np.int64)
        unique_indices, self._ranks = arrays.distinct(hashes)
        self._rows = rows
        self._bounds = arrays.sizes_to_offsets(words.counts + 1)
        self.records = [hashes[unique_indices], np.bincount(self._ranks)]
        self.destinations = assign_shards(hashes[unique_indices], shards)

    def conclude(self, token_ids: np.ndarray) -> Columns:
        downcast_ids = token_ids.astype(np.min_scalar_type(token_ids.max()))
        tokens = pa.ListArray.from_arrays(self._bounds, downcast_ids[self._ranks])
        encoded = pa.RecordBatch.from_pydict({"id": self._rows["id"], "tokens": tokens})
        return serialize_block(encoded, self._rows.nbytes)
