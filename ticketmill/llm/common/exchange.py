"""A compact shuffle for per-word corpus records, at a few bytes per record.

One Spark row per word would take several times the size of the corpus. Instead, each block
pre-aggregates its records to avoid hot keys, then packs all records for a shard into a single row,
called a packet. Spark groups packets by shard, and groups any responses back by block.

Block and shard counts both grow with the corpus, so packets would shrink to one record each, and
a frequent key would reach its shard once per block. Above ``FAN_OUT_CONF`` shards, tree aggregation
is used: an intermediate combiner receives records from a subset of blocks for a subset of shards,
aggregates them again and forwards them. Results do not depend on the number of combiners.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketmill.llm.common.arrays import (
    sizes_to_offsets,
    distinct,
    distinct_rows,
    splitmix64,
    find_run_offsets,
    sum_by_rank,
)
from ticketmill.llm.common.batches import Columns
from ticketmill.llm.common.blocks import Blocks, deserialize_block, write_and_reload

# Maximum number of packets sent by a block or combiner. At the default block size, a corpus needs
# no combiners up to 32 GiB, and one level of combiners up to 128 TiB.
FAN_OUT_CONF = "spark.ticketmill.fanOut"
_DEFAULT_FAN_OUT = 4096

# One array of 64-bit integers per field, all of equal length. They are deserialized as signed.
Records = Sequence[np.ndarray]

_PACKET_SCHEMA = "receiver bigint, sender bigint, records bigint, parcel binary"


class Message(Protocol):
    """A block's outgoing ``records`` and their destination shards, derived only from its documents.

    The last field is a count. Records that match on all other fields may be merged by summing it.
    """

    records: Records
    destinations: np.ndarray


class Request(Message, Protocol):
    """A message that expects a response."""

    def conclude(self, *responses: np.ndarray) -> Columns:
        """Build the block's result from responses given in the same order as its records."""


class ShardedTable(NamedTuple):
    """A persisted ``table`` split into ``shards`` shards by its ``shard`` column."""

    table: DataFrame
    shards: int


def assign_shards(keys: np.ndarray, shards: int) -> np.ndarray:
    """Hash-partition keys evenly across shards."""
    return (splitmix64(keys) % shards).astype(np.min_scalar_type(shards))


def aggregate_by_shard(
    blocks: Blocks,
    build_message: Callable[[pa.RecordBatch], Message],
    aggregate: Callable[..., Columns],
    schema: str,
) -> DataFrame:
    """Apply ``aggregate`` to each shard's records and return the rows with a ``shard`` column."""
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def aggregate_shard(packets: pa.Table) -> pa.Table:
        result = pa.Table.from_pydict(
            aggregate(*_decompress_records(packets)), arrow_schema
        )
        return result.append_column(
            "shard", pa.repeat(packets["receiver"][0], len(result))
        )

    *_, shard_packets_df = _shuffle_messages(
        blocks,
        build_message,
        _plan_shuffle_stages(blocks.table.sparkSession, blocks.shards),
    )
    return shard_packets_df.groupBy("receiver").applyInArrow(
        aggregate_shard, f"{schema}, shard bigint"
    )


def ask(
    blocks: Blocks,
    build_request: Callable[[pa.RecordBatch], Request],
    handler: Callable[..., Records],
    schema: StructType,
    lookup: ShardedTable | None = None,
) -> DataFrame:
    """Send each block's request to the shards and return the rows built from the responses.

    ``handler`` takes all of a shard's records, one array per field, and returns one record for each.

    If ``lookup`` is given, ``handler`` takes the shard's lookup rows first and must respond from
    those alone: a shard with too many requests for one task is replicated, and each replica serves
    a subset of the blocks.
    """
    arrow_schema = to_arrow_schema(schema)
    shards = lookup.shards if lookup else blocks.shards
    replicas = max(round(blocks.shards / shards), 1)
    stages = _plan_shuffle_stages(blocks.table.sparkSession, shards, replicas)

    def respond(packets: pa.Table, *lookup_rows: pa.Table) -> pa.Table:
        return (
            _build_response_packets(
                packets, handler(*lookup_rows, *_decompress_records(packets))
            )
            if len(packets)
            else packets
        )

    def finalize_block(block: pa.Table, response_packets: pa.Table) -> pa.Table:
        request = build_request(deserialize_block(block["content"][0]))
        return pa.Table.from_pydict(
            request.conclude(*stages[0].answers(request, response_packets)),
            arrow_schema,
        )

    *combiner_dfs, shard_packets_df = _shuffle_messages(blocks, build_request, stages)
    by_shard = shard_packets_df.groupBy("receiver")
    if lookup:
        first_replica = col("shard") * replicas
        receivers = explode(sequence(first_replica, first_replica + replicas - 1))
        replicated_df = lookup.table.withColumn("receiver", receivers).drop("shard")
        by_shard = by_shard.cogroup(replicated_df.groupBy("receiver"))
        responses_df = by_shard.applyInArrow(
            lambda packets, lookup_rows: respond(packets, lookup_rows), _PACKET_SCHEMA
        )
    else:
        responses_df = by_shard.applyInArrow(
            lambda packets: respond(packets), _PACKET_SCHEMA
        )

    # Responses are much smaller than requests, and writing them frees the requests' shuffle files.
    for packets_df, next_stage in zip(reversed(combiner_dfs), reversed(stages)):
        by_combiner = packets_df.groupBy("receiver").cogroup(
            write_and_reload(responses_df).groupBy("sender")
        )
        responses_df = by_combiner.applyInArrow(
            _make_response_forwarder(next_stage), _PACKET_SCHEMA
        )
    by_block = blocks.table.groupBy("block").cogroup(
        write_and_reload(responses_df).groupBy("sender")
    )
    return by_block.applyInArrow(finalize_block, schema)


def corpus_totals(keys: np.ndarray, counts: np.ndarray) -> Records:
    """Return the corpus-wide count of each record's key by summing the per-block counts."""
    _, ranks = distinct(keys)
    return [sum_by_rank(ranks, counts)[ranks]]


class _ShuffleStage(NamedTuple):
    """One shuffle stage. Each receiver serves ``span`` shards for one of ``lanes`` sender buckets."""

    span: int
    lanes: int

    def parcels(self, sender: pa.Scalar, salt: int, message: Message) -> pa.RecordBatch:
        """Build one packet per receiver. An empty message sends an empty one to get a response."""
        order, shard_groups = self._sorted(message)
        if len(order):
            offsets = find_run_offsets(shard_groups[order])
            shard_groups = shard_groups[order[offsets[:-1]]].astype(np.int64)
        else:
            offsets = np.array([0, 0])
            shard_groups = np.array([0])
        fields = (
            [*message.records, message.destinations]
            if self.span > 1
            else message.records
        )
        return pa.RecordBatch.from_pydict(
            {
                "receiver": shard_groups * self.lanes + salt % self.lanes,
                "sender": pa.repeat(sender, len(shard_groups)),
                "records": np.diff(offsets),
                "parcel": _compress_records(
                    [field[order] for field in fields], offsets
                ),
            }
        )

    def answers(self, message: Message, response_packets: pa.Table) -> Records:
        """Decode a message's response packets and restore its original record order."""
        order, _ = self._sorted(message)
        responses = _decompress_records(response_packets.sort_by("receiver"))
        for field in responses:
            field[order] = field.copy()
        return responses

    def _sorted(self, message: Message) -> tuple[np.ndarray, np.ndarray]:
        shard_groups = message.destinations // self.span
        return np.argsort(shard_groups, kind="stable"), shard_groups


class _MergedMessage:
    """A message aggregated from several packets, independent of their arrival order."""

    def __init__(self, packets: pa.Table):
        *keys, counts, destinations = _decompress_records(packets)
        unique_indices, self.ranks = distinct_rows([*keys, destinations])
        self.records = [
            *(key[unique_indices] for key in keys),
            sum_by_rank(self.ranks, counts),
        ]
        self.destinations = destinations[unique_indices]


def _plan_shuffle_stages(
    spark: SparkSession, shards: int, replicas: int = 1
) -> list[_ShuffleStage]:
    """Plan the fewest stages needed to reach all shards, each with a similar receiver count."""
    max_fan_out = int(spark.conf.get(FAN_OUT_CONF, str(_DEFAULT_FAN_OUT)))
    if max_fan_out < 2:
        raise ValueError(f"{FAN_OUT_CONF} must be at least 2")
    depth = next(depth for depth in count(1) if max_fan_out**depth >= shards)
    fan_out = min(math.ceil(shards ** (1 / depth)), max_fan_out)
    return [
        _ShuffleStage(fan_out**level, replicas * fan_out**level)
        for level in reversed(range(depth))
    ]


def _shuffle_messages(
    blocks: Blocks,
    build_message: Callable[[pa.RecordBatch], Message],
    stages: list[_ShuffleStage],
) -> list[DataFrame]:
    """Return one DataFrame of packets per shuffle stage."""

    def to_packets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            salts = splitmix64(batch["block"].to_numpy()).tolist()
            for block_id, salt, content in zip(batch["block"], salts, batch["content"]):
                yield stages[0].parcels(
                    block_id, salt, build_message(deserialize_block(content))
                )

    stage_dfs = [blocks.table.mapInArrow(to_packets, _PACKET_SCHEMA)]
    for next_stage in stages[1:]:
        stage_dfs.append(
            stage_dfs[-1]
            .groupBy("receiver")
            .applyInArrow(_make_request_forwarder(next_stage), _PACKET_SCHEMA)
        )
    return stage_dfs


def _make_request_forwarder(
    next_stage: _ShuffleStage,
) -> Callable[[pa.Table], pa.Table]:
    def forward_requests(packets: pa.Table) -> pa.Table:
        combiner_id = packets["receiver"][0]
        return pa.table(
            next_stage.parcels(
                combiner_id, combiner_id.as_py(), _MergedMessage(packets)
            )
        )

    return forward_requests


def _make_response_forwarder(
    next_stage: _ShuffleStage,
) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def forward_responses(packets: pa.Table, response_packets: pa.Table) -> pa.Table:
        merged = _MergedMessage(packets)
        return _build_response_packets(
            packets,
            [
                field[merged.ranks]
                for field in next_stage.answers(merged, response_packets)
            ],
        )

    return forward_responses


def _build_response_packets(packets: pa.Table, responses: Records) -> pa.Table:
    payloads = _compress_records(
        responses, sizes_to_offsets(packets["records"].to_numpy())
    )
    return packets.drop_columns("parcel").append_column("parcel", payloads)


def _compress_records(records: Records, offsets: np.ndarray) -> pa.Array:
    """Compress each group of records as byte planes, least significant byte first."""
    widths, planes = [], []
    for field in records:
        unsigned = field.astype("<u8")
        widths.append((int(unsigned.max(initial=0)).bit_length() + 7) // 8)
        planes += [
            unsigned.view(np.uint8)[byte::8].copy() for byte in range(widths[-1])
        ]

    compressor = zstandard.ZstdCompressor(level=1)
    payloads = []
    for start, end in pairwise(offsets.tolist()):
        stream = compressor.compressobj(size=(end - start) * len(planes))
        parts = [bytes([len(widths), *widths])]
        for plane in planes:
            parts.append(stream.compress(plane[start:end]))
            parts.append(stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
        payloads.append(b"".join([*parts, stream.flush()]))
    return pa.array(payloads, pa.binary())


def _decompress_records(packets: pa.Table) -> Records:
    offsets = sizes_to_offsets(packets["records"].to_numpy())
    field_count = packets["parcel"][0].as_py()[0]
    fields = np.zeros((field_count, offsets[-1], 8), np.uint8)
    decompressor = zstandard.ZstdDecompressor()
    for scalar, (start, end) in zip(packets["parcel"], pairwise(offsets.tolist())):
        payload = scalar.as_py()
        widths = payload[1 : field_count + 1]
        body = payload[field_count + 1 :]
        data = np.frombuffer(decompressor.decompress(body), np.uint8)
        planes = iter(data.reshape(sum(widths), end - start))
        for field, width in zip(fields, widths):
            for byte in range(width):
                field[start:end, byte] = next(planes)
    return list(fields.view("<i8")[:, :, 0])
