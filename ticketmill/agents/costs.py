"""Cost and response format compliance metrics for model calls."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
)

from ticketmill.agents.responses import parse_responses
from ticketmill.functions.columns import zero_if_null
from ticketmill.functions.numbers import ratio
from ticketmill.operators.quantiles import (
    count_frequencies,
    percentile,
    rank_values_in_bins,
)
from ticketmill.vocabulary import ALL

# USD per million input and output tokens, for models missing from the price list.
DEFAULT_PRICE_IN = Decimal("0.15")
DEFAULT_PRICE_OUT = Decimal("0.60")

UNKNOWN_MODEL = "unknown"


def price_calls(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``cost_usd`` and a ``default_priced`` flag to each call. Supports streaming DataFrames."""
    cost_micro_usd = F.round(
        col("tokens_in") * _price_or_default("price_in", DEFAULT_PRICE_IN)
        + col("tokens_out") * _price_or_default("price_out", DEFAULT_PRICE_OUT)
    )
    cost_usd = cost_micro_usd.cast("decimal(28,0)") * Decimal("0.000001")
    return calls.join(prices, "model", "left").select(
        *calls.columns,
        cost_usd.cast("decimal(28,6)").alias("cost_usd"),
        isnull("price_in").alias("default_priced"),
    )


def _price_or_default(price_col: str, default: Decimal) -> Column:
    return coalesce(col(price_col).cast("decimal(16,6)"), lit(default))


def cost_by_agent(priced_calls: DataFrame) -> DataFrame:
    """Aggregate calls, tokens, cost and latency per agent, with a total row even for empty input."""
    usage_aggs = (
        count("*").alias("calls"),
        F.sum("tokens_in").alias("total_tokens_in"),
        F.sum("tokens_out").alias("total_tokens_out"),
        F.sum("cost_usd").cast("double").alias("total_cost"),
        avg("latency_ms").alias("avg_latency_ms"),
    )
    agent_usage = priced_calls.groupBy("agent_name").agg(
        lit(False).alias("is_total"), *usage_aggs
    )
    return agent_usage.union(priced_calls.agg(lit(ALL), lit(True), *usage_aggs))


def summarize_call_quality(priced_calls: DataFrame) -> DataFrame:
    """Compute format compliance, latency percentiles and cost per usable item, by agent and model."""
    group_keys = ["agent_name", "model"]
    calls = priced_calls.fillna({"model": UNKNOWN_MODEL})
    usable_calls = count_if(col("outcome") == "items")
    usage = (
        parse_responses(calls)
        .groupBy(*group_keys)
        .agg(
            count("*").alias("calls"),
            usable_calls.alias("usable_calls"),
            count_if(col("outcome") == "invalid").alias("invalid_calls"),
            zero_if_null(F.sum(array_size("items"))).alias("items"),
            (usable_calls / count("*")).alias("compliance"),
            F.sum("cost_usd").alias("cost"),
        )
    )
    frequencies = count_frequencies(calls, group_keys, "latency_ms")
    latency_percentiles = (
        rank_values_in_bins(frequencies, group_keys, "latency_ms", bin_width=1000)
        .groupBy(*group_keys)
        .agg(
            percentile("latency_ms", 50).alias("p50_latency_ms"),
            percentile("latency_ms", 95).alias("p95_latency_ms"),
        )
    )
    return (
        usage.join(latency_percentiles, group_keys)
        .withColumn("cost_per_item", ratio(col("cost"), col("items")))
        .drop("cost")
    )
