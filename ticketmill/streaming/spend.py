"""Streaming aggregation of daily spend from logged model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull
from pyspark.sql.streaming import StreamingQuery

from ticketmill.agents.costs import price_calls
from ticketmill.functions.columns import zero_if_null
from ticketmill.schemas import Schema
from ticketmill.session import temporary_setting
from ticketmill.sources.warehouse import Warehouse
from ticketmill.streaming.job import StreamJob

_DAILY_SPEND_SCHEMA: Schema = {
    "call_date": "date",
    "agent_name": "string",
    "calls": "bigint",
    "tokens_in": "bigint",
    "tokens_out": "bigint",
    "cost_usd": "decimal(28,6)",
    "max_latency_ms": "bigint",
}


class SpendStream(StreamJob):
    """Maintains the ``daily`` table of calls, tokens and cost per agent and day.

    The totals are held in Spark's state store. With only one row per day and agent, the state needs
    no watermark, so calls are counted no matter how late they are logged.
    """

    name = "model_spend"
    output_mode = "update"

    def __init__(self, warehouse: Warehouse, prices: DataFrame):
        super().__init__(warehouse)
        keys = ["call_date", "agent_name"]
        self.daily = warehouse.keyed_table(
            "live.model_spend", _DAILY_SPEND_SCHEMA, keys
        )
        self._prices = prices

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start with few shuffle partitions, as each has a state store and the state is small."""
        with temporary_setting(
            stream_df.sparkSession, "spark.sql.shuffle.partitions", "4"
        ):
            return super().start(stream_df, interval)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        measures = ("tokens_in", "tokens_out", "cost_usd")
        sum_exprs = (zero_if_null(F.sum(name)).alias(name) for name in measures)
        return (
            price_calls(stream_df.filter(isnotnull("created_at")), self._prices)
            .groupBy(col("created_at").cast("date").alias("call_date"), "agent_name")
            .agg(
                count("*").alias("calls"),
                *sum_exprs,
                F.max("latency_ms").alias("max_latency_ms"),
            )
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the batch. It holds totals rather than deltas, so the write is idempotent."""
        self.daily.upsert(batch_df)
