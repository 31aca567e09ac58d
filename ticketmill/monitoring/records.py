"""Record-level lineage and ingestion lag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    isnotnull,
    isnull,
    struct,
    when,
)

from ticketmill.cleaning import identity
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.cleaning.rules import normalize
from ticketmill.functions.columns import is_true, sum_if
from ticketmill.operators.dedup import first_with_count
from ticketmill.operators.joins import join_skewed_groups
from ticketmill.operators.quantiles import count_frequencies, median, rank_values
from ticketmill.schemas import ARRIVAL_ORDER
from ticketmill.scratch import materialize


def trace_record_lineage(records: DataFrame) -> DataFrame:
    """Return each raw record's outcome (``fate``) and the silver ticket it maps to.

    A record is a ``copy`` of an earlier one, ``junk``, a ``duplicate_id`` or ``kept``. Most records
    map to themselves, so only duplicate hashes and conflicting ids are joined back.
    """
    candidates = _extract_candidate_ids(records)
    resolved = join_skewed_groups(
        candidates, _resolve_id_conflicts(candidates), ["claimed_id"], "claimants"
    )
    is_junk = isnull("claimed_id")
    surviving_hash = coalesce("winning_hash", "_row_hash")
    outcome = (
        when(col("is_copy"), "copy")
        .when(is_junk, "junk")
        .when(surviving_hash == col("_row_hash"), "kept")
        .otherwise("duplicate_id")
    )
    return resolved.select(
        col("_source_file").alias("source_file"),
        col("_raw_row_number").alias("record_no"),
        col("_row_hash").alias("row_hash"),
        outcome.alias("fate"),
        when(~is_junk, surviving_hash).alias("silver_row_hash"),
        coalesce("winning_id", "claimed_id").alias("silver_ticket_id"),
    )


def _extract_candidate_ids(records: DataFrame) -> DataFrame:
    """Flag duplicates as ``is_copy`` and add the first occurrence's ``claimed_id`` (null if junk)."""
    candidate_id = when(~identity.is_junk(), identity.claimed_id())
    ingested = materialize(
        add_bronze_columns(records).select(
            *ARRIVAL_ORDER, "_row_hash", candidate_id.alias("claimed_id")
        )
    )
    current_record = struct(*ARRIVAL_ORDER, "claimed_id")
    duplicate_hashes = materialize(
        ingested.groupBy("_row_hash")
        .agg(F.min(current_record).alias("original"), count("*").alias("deliveries"))
        .filter(col("deliveries") > 1)
    )
    return join_skewed_groups(
        ingested, duplicate_hashes, ["_row_hash"], "deliveries"
    ).select(
        *ARRIVAL_ORDER,
        "_row_hash",
        is_true(col("original") != current_record).alias("is_copy"),
        coalesce("original", current_record)["claimed_id"].alias("claimed_id"),
    )


def _resolve_id_conflicts(candidates: DataFrame) -> DataFrame:
    """Return the surviving record for each id that is duplicated in bronze or replaced in silver."""
    originals = candidates.filter(~col("is_copy") & isnotnull("claimed_id")).drop(
        "is_copy"
    )
    surviving_records = materialize(
        first_with_count(originals, ["claimed_id"], ARRIVAL_ORDER, "claimants")
        .withColumn("ticket_id", col("claimed_id"))
        .filter((col("claimants") > 1) | identity.is_missing_id())
    )
    return identity.fill_missing_ids(surviving_records, ARRIVAL_ORDER).select(
        "claimed_id",
        "claimants",
        col("_row_hash").alias("winning_hash"),
        col("ticket_id").alias("winning_id"),
    )


def lag_by_load_day(bronze: DataFrame, replay_days: int = 7) -> DataFrame:
    """Report creation-to-load lag in days and records outside the replay window, per load date."""
    lags = normalize(bronze.select("_ingest_date", "created_at")).select(
        col("_ingest_date").alias("load_date"),
        datediff("_ingest_date", col("created_at").cast("date")).alias("lag"),
    )
    frequencies = count_frequencies(
        lags, ["load_date"], "lag", count("*").alias("records")
    )
    lag = col("lag")
    return (
        rank_values(frequencies, ["load_date"], "lag")
        .groupBy("load_date")
        .agg(
            F.sum("records").alias("records"),
            sum_if(lag.isNull(), "records").alias("undated"),
            sum_if(lag < 0, "records").alias("future_dated"),
            sum_if(lag > replay_days, "records").alias("late"),
            median("lag").alias("median_lag_days"),
            F.max(lag).alias("max_lag_days"),
        )
    )
