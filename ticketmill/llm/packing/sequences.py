"""Split documents into pieces and assign each piece a position in a training sequence."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    xxhash64,
)

from ticketmill.functions.columns import exact_column
from ticketmill.llm.common.arrays import build_binary_array
from ticketmill.llm.common.batches import Columns, add_text_columns, text_or_empty
from ticketmill.llm.common.blocks import write_and_reload
from ticketmill.llm.common.tokens import ID_BYTES, TextEncoder
from ticketmill.llm.packing.layouts import Layout, plan_layouts


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = 2048,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id``, and split it if it exceeds ``capacity``.

    Returns one row per piece: the document id, ``piece`` (zero-based), ``start`` within the
    document, ``length``, and ``ids`` as little-endian 32-bit integers. Only a document's first
    piece can be shorter than ``capacity``.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Duplicate rows
    each produce their own pieces, ids may be null or duplicated, other columns are ignored, and
    empty input returns no rows.
    """
    encode = TextEncoder(tokenizer_file, end_id)

    def tokenize(texts: pa.Array) -> Columns:
        ids, offsets = encode(texts)
        return {
            "ids": build_binary_array(ids, offsets * ID_BYTES),
            "tokens": np.diff(offsets),
        }

    texts = docs.select(
        exact_column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    schema = "ids binary, tokens bigint"
    last_piece = floor((col("tokens") - 1) / capacity).cast("int")
    end = col("tokens") - (last_piece - col("piece")) * capacity
    start = greatest(end - capacity, lit(0))
    return (
        add_text_columns(texts, "text", tokenize, schema, batch_bytes=4 << 20)
        .withColumn("piece", explode(sequence(lit(0), last_piece)))
        .select(
            col("id").alias(id_column),
            "piece",
            start.alias("start"),
            (end - start).alias("length"),
            substring("ids", start * ID_BYTES + 1, (end - start) * ID_BYTES).alias(
                "ids"
            ),
        )
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 2048,
    groups: int = 128,
    small_share: float = 0.25,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and a contiguous ``offset`` based on its ``length``.

    Only the length histogram is collected to the driver; see :func:`plan_layouts` for the algorithm
    and its parameters. Pieces of equal length, including duplicate rows, fill that length's slots
    in read order. Existing columns with the output names are replaced and all others are preserved.
    Empty input returns no rows. Raises ``ValueError`` if a length is null or outside the range 1 to
    ``capacity``.
    """
    spark = pieces.sparkSession
    payload = struct(*map(exact_column, pieces.drop("sequence_id", "offset").columns))
    row_id = monotonically_increasing_id()
    indexed_df = pieces.select(payload.alias("whole"), "length", row_id.alias("row"))
    materialized_df = write_and_reload(indexed_df, compression="zstd")

    counts = dict(
        materialized_df.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not all(length in range(1, capacity + 1) for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    slots_df = _places(spark, plan_layouts(counts, capacity, groups, small_share))

    slot_index = col("rank") - col("first_rank")
    return (
        _rank_within_length(materialized_df, counts)
        .join(broadcast(slots_df), "length")
        .filter((slot_index >= 0) & (slot_index < col("sequences") * col("copies")))
        .select(
            "whole.*",
            (col("first_sequence") + floor(slot_index / col("copies"))).alias(
                "sequence_id"
            ),
            (col("first_offset") + slot_index % col("copies") * col("length")).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each ``sequence_id`` with its total ``length`` and ``ids`` concatenated by offset."""
    return packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        expr("listagg(ids) WITHIN GROUP (ORDER BY `offset`)").alias("ids"),
    )


def _rank_within_length(pieces: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Add a zero-based ``rank`` among pieces of the same length.

    To avoid skew, frequent lengths are salted into buckets of about a quarter of a typical task's
    rows.
    """
    spark = pieces.sparkSession
    bucket_size = (
        sum(counts.values())
        // (4 * int(spark.conf.get("spark.sql.shuffle.partitions")))
        + 1
    )
    buckets_per_length = [
        (length, -(-count // bucket_size)) for length, count in counts.items()
    ]
    salted_df = pieces.join(
        broadcast(_create_integer_df(spark, buckets_per_length, ["length", "lots"])),
        "length",
    )
    salted_df = salted_df.withColumn("lot", pmod(xxhash64("row"), "lots"))

    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_offsets_df = (
        salted_df.groupBy("length", "lot")
        .count()
        .withColumn("before", running_total - col("count"))
    )
    rank_in_bucket = row_number().over(
        Window.partitionBy("length", "lot").orderBy("row")
    )
    return (
        salted_df.withColumn("in_lot", rank_in_bucket)
        .join(bucket_offsets_df, ["length", "lot"])
        .withColumn("rank", col("before") + col("in_lot") - 1)
    )


def _places(spark: SparkSession, layouts: Iterable[Layout]) -> DataFrame:
    """Build a lookup table from rank ranges to sequence positions, per layout and length.

    There are at most a few layouts per length and group, regardless of the number of pieces.
    """
    rows, next_rank, first_sequence = [], Counter(), 0
    for num_sequences, _, contents in layouts:
        offset = 0
        for length, copies in contents:
            rows.append(
                (
                    length,
                    next_rank[length],
                    num_sequences,
                    copies,
                    first_sequence,
                    offset,
                )
            )
            next_rank[length] += num_sequences * copies
            offset += length * copies
        first_sequence += num_sequences
    column_names = [
        "length",
        "first_rank",
        "sequences",
        "copies",
        "first_sequence",
        "first_offset",
    ]
    return _create_integer_df(spark, rows, column_names)


def _create_integer_df(
    spark: SparkSession, rows: list[tuple], column_names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(list(columns), column_names))
