"""Read and write a tokenized corpus as ORC files.

ORC keeps the token ids of a stripe in one run-length encoded integer stream, and Spark reads
stripes in parallel. Documents are sorted by id, and the id column has row indexes and Bloom
filters, so predicate pushdown on ids skips whole files, stripes and row groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)

from ticketmill.functions.columns import exact_column
from ticketmill.llm.common.arrays import sizes_to_offsets, split_by_size
from ticketmill.llm.common.batches import byte_lengths, text_or_empty
from ticketmill.llm.common.tokens import TextEncoder

# A part is one task's output partition. The cap bounds the size of the broadcast offset table.
_MAX_PARTS = 1 << 20
_BATCH_BYTES = 4 << 20

_DOCUMENT_SCHEMA = (
    "doc_id bigint, start_in_part bigint, n_tokens bigint, ids array<int>"
)
_PART_SCHEMA = "part int, start bigint"


def write_token_files(
    docs: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    docs_per_file: int = 50_000,
    stripe_bytes: int = 16 << 20,
    row_index_stride: int = 1000,
) -> None:
    """Write each document's token ids, followed by ``end_id``, to a new ``output_dir``.

    Document ids are integers. A null or empty text yields only ``end_id``, and long texts are not
    truncated. Null ids sort first, and rows with duplicate ids are all written, ordered by text
    hash. Other columns are ignored, and empty input produces files with no rows.
    """
    spark = docs.sparkSession
    encoder = TextEncoder(tokenizer_path, end_id)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            for chunk in split_by_size(byte_lengths(batch["text"]), _BATCH_BYTES):
                token_ids, offsets = encoder(batch["text"][chunk])
                yield pa.RecordBatch.from_pydict(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "start_in_part": tokens_written + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": pa.ListArray.from_arrays(
                            offsets, token_ids.view(np.int32)
                        ),
                    }
                )
                tokens_written += len(token_ids)

    texts = docs.select(
        exact_column(id_column).cast("bigint").alias("doc_id"),
        text_or_empty(text_column).alias("text"),
    )
    num_partitions = max(
        texts.count() // docs_per_file + 1, spark.sparkContext.defaultParallelism
    )
    orc_options = {
        "compression": "zstd",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": 1000,
        "orc.row.index.stride": row_index_stride,
        "orc.bloom.filter.columns": "doc_id",
    }
    # The row id lets range partitioning split rows that have the same document id and text.
    (
        texts.withColumns(
            {"digest": xxhash64("text"), "row": monotonically_increasing_id()}
        )
        .repartitionByRange(min(num_partitions, _MAX_PARTS), "doc_id", "digest", "row")
        .sortWithinPartitions("doc_id", "digest")
        .select("doc_id", "text")
        .mapInArrow(encode_partition, _DOCUMENT_SCHEMA)
        .withColumn("part", spark_partition_id())
        .write.options(**orc_options)
        .orc(f"{output_dir}/documents")
    )

    token_counts = (
        _read_documents(spark, output_dir)
        .groupBy("part")
        .agg(F.sum("n_tokens").alias("n_tokens"))
    )
    sizes = token_counts.toArrow().sort_by("part")
    partition_offsets = zip(
        sizes["part"].to_pylist(),
        sizes_to_offsets(sizes["n_tokens"].to_numpy()).tolist(),
    )
    spark.createDataFrame(list(partition_offsets), _PART_SCHEMA).coalesce(1).write.orc(
        f"{output_dir}/parts"
    )


def read_token_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
    partition_offsets = spark.read.schema(_PART_SCHEMA).orc(f"{input_dir}/parts")
    global_offset = col("start") + col("start_in_part")
    return (
        _read_documents(spark, input_dir)
        .join(broadcast(partition_offsets), "part")
        .select("doc_id", global_offset.alias("start"), "n_tokens", "ids")
    )


def _read_documents(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.schema(f"{_DOCUMENT_SCHEMA}, part int").orc(
        f"{input_dir}/documents"
    )
