"""Corpus storage as numbered blocks of whole documents, each small enough for one task.

Blocks are written to shared storage, so a recomputed task reads the same documents in the same
order. A block's word lookups therefore do not need to include word positions.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import DataType, StructField, StructType

from ticketmill.functions.columns import exact_column, zero_if_null
from ticketmill.llm.common.arrays import split_by_size
from ticketmill.llm.common.batches import Columns, byte_lengths, text_or_empty
from ticketmill.scratch import new_scratch_path
from ticketmill.session import temporary_setting

# Bytes of text per block. A task needs about 40 times this much memory. Larger blocks shuffle
# fewer, larger rows, so for large corpora set this as high as executor memory allows.
BLOCK_BYTES_CONF = "spark.ticketmill.blockBytes"
_DEFAULT_BLOCK_BYTES = 4 << 20
_BYTES_PER_ROW = 16

BLOCK_SCHEMA = "documents bigint, size bigint, content binary"

# Blocks are already compressed, and large enough that Parquet must check sizes after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@dataclass(frozen=True)
class Blocks:
    """Persisted blocks. ``shards`` is the number of partitions for data derived from them."""

    table: DataFrame
    id_type: DataType
    documents: int
    shards: int

    def per_document(self, columns_ddl: str) -> StructType:
        """Return a per-document result schema: ``id`` followed by the given columns."""
        return StructType(
            [StructField("id", self.id_type), *StructType.fromDDL(columns_ddl)]
        )


def get_block_bytes(spark: SparkSession) -> int:
    """Return the session's ``BLOCK_BYTES_CONF`` setting."""
    return int(spark.conf.get(BLOCK_BYTES_CONF, str(_DEFAULT_BLOCK_BYTES)))


def write_and_reload(
    rows: DataFrame, path: str | None = None, **options: str
) -> DataFrame:
    """Write a DataFrame to a new path and read it back, cleaning up its upstream shuffle files."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "step")
    with temporary_setting(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def write_text_blocks(docs_df: DataFrame, id_column: str, text_column: str) -> Blocks:
    """Write documents as blocks with ``id`` and ``text`` columns, without a shuffle."""
    block_bytes = get_block_bytes(docs_df.sparkSession)

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_size(batches, block_bytes):
            yield pa.RecordBatch.from_pydict(serialize_block(batch, batch.nbytes))

    texts_df = docs_df.select(
        exact_column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    id_type = texts_df.schema.toNullable()["id"].dataType
    return write_blocks(texts_df.mapInArrow(to_blocks, BLOCK_SCHEMA), id_type)


def write_blocks(
    serialized_df: DataFrame, id_type: DataType, path: str | None = None
) -> Blocks:
    """Assign block ids to rows produced by :func:`serialize_block` and write them."""
    spark = serialized_df.sparkSession
    numbered_df = serialized_df.withColumn("block", monotonically_increasing_id())
    blocks_df = write_and_reload(numbered_df, path, **_BLOCK_FILE_OPTIONS)
    num_docs, total_bytes = blocks_df.agg(
        zero_if_null(F.sum("documents")), zero_if_null(F.sum("size"))
    ).first()
    shards = max(
        spark.sparkContext.defaultParallelism,
        total_bytes // (2 * get_block_bytes(spark)) + 1,
    )
    return Blocks(blocks_df.select("block", "content"), id_type, num_docs, shards)


def serialize_block(rows: pa.RecordBatch, text_bytes: int) -> Columns:
    """Serialize documents representing ``text_bytes`` bytes of text as one ``BLOCK_SCHEMA`` row."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, rows.schema, options=options) as writer:
        writer.write_batch(rows)
    return {
        "documents": [len(rows)],
        "size": [text_bytes],
        "content": [sink.getvalue().to_pybytes()],
    }


def deserialize_block(content: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a block into a record batch of documents."""
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(content.as_py(), options=options).read_next_batch()


def _rebatch_by_size(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes``. An oversized text gets its own batch."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        *full_slices, last_slice = split_by_size(
            byte_lengths(rows["text"]) + _BYTES_PER_ROW, target_bytes
        )
        yield from (rows[batch_slice] for batch_slice in full_slices)
        pending = [rows[last_slice]]
    yield from pending
