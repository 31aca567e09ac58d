"""Reports on the run log and the rule log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    map_from_arrays,
    row_number,
    size,
    try_element_at,
    when,
)

from ticketmill.analytics.gold import GOLD_MODELS
from ticketmill.functions.columns import (
    aliased,
    is_true,
    zero_if_null,
    timestamp_ntz_literal,
)
from ticketmill.functions.numbers import ratio
from ticketmill.functions.times import EPOCH, seconds_between
from ticketmill.operators.sequences import (
    add_lag_columns,
    add_running_totals,
    split_into_blocks,
)
from ticketmill.plans.bronze import BRONZE_RULES
from ticketmill.plans.silver import SILVER_RULES

# The rules that a successful run of each layer is expected to log.
EXPECTED_RULES = {
    "bronze": tuple(BRONZE_RULES),
    "silver": tuple(SILVER_RULES),
    "gold": tuple(model.rule for model in GOLD_MODELS),
}

_RUN_GROUP_KEYS = ("site", "stage")
_RUN_ORDER = ("started_at", "run_id")


def get_latest_runs(runs: DataFrame, count: int = 10) -> DataFrame:
    """Return the latest runs with their status, row counts and duration."""
    newest_first = desc("run_id")
    return (
        runs.orderBy(newest_first)
        .limit(count)
        .select(
            "run_id",
            row_number().over(Window.orderBy(newest_first)).alias("position"),
            *_RUN_GROUP_KEYS,
            "status",
            "rows_in",
            "rows_out",
            "rows_dropped",
            "rows_deduped",
            _duration_seconds().cast("double").alias("duration_seconds"),
        )
    )


def detect_volume_anomalies(runs: DataFrame, tolerance_pct: int = 20) -> DataFrame:
    """Return successful runs whose input row count changed by more than ``tolerance_pct``.

    Each run is compared with the previous successful run of the same site and layer.
    """
    successful = runs.filter(_has_status("SUCCESS") & isnotnull("rows_in"))
    with_previous = add_lag_columns(
        split_into_blocks(
            successful.select(*_RUN_GROUP_KEYS, *_RUN_ORDER, "rows_in"),
            _RUN_GROUP_KEYS,
            _RUN_ORDER,
        ),
        _RUN_GROUP_KEYS,
        _RUN_ORDER,
        previous_run_id=col("run_id"),
        previous_rows_in=col("rows_in"),
    )
    previous_count = col("previous_rows_in").cast("decimal(20,0)")
    change = col("rows_in") - previous_count
    return with_previous.filter(
        100 * F.abs(change) > tolerance_pct * F.abs(previous_count)
    ).select(
        "run_id",
        *_RUN_GROUP_KEYS,
        "rows_in",
        "previous_run_id",
        "previous_rows_in",
        ratio(100 * change, previous_count).alias("change_pct"),
    )


def health_by_stage(runs: DataFrame, time_limit_minutes: int = 30) -> DataFrame:
    """Report failures, slow runs, longest failure streak and recovery time per site and layer.

    Runs are grouped by two running counts (gaps and islands). Failures with the same number of
    preceding non-failed runs form a streak. Those with the same number of preceding successes form
    an outage, which ends at the next success.
    """
    is_success = _has_status("SUCCESS")
    is_failure = _has_status("FAILED")
    outcomes = runs.select(*_RUN_GROUP_KEYS, *_RUN_ORDER, "finished_at", "status")
    with_group_ids = add_running_totals(
        split_into_blocks(outcomes, _RUN_GROUP_KEYS, _RUN_ORDER),
        _RUN_GROUP_KEYS,
        _RUN_ORDER,
        successes=is_success.cast("int"),
        streak=(~is_failure).cast("int"),
    ).withColumn("outage", col("successes") - is_success.cast("int"))

    counts = {
        "runs": F.count("*"),
        "succeeded": count_if(is_success),
        "failed": count_if(is_failure),
        "unfinished": count_if(~is_success & ~is_failure),
        "slow_runs": count_if(_duration_seconds() > 60 * time_limit_minutes),
    }
    summed_counts = [F.sum(name).alias(name) for name in counts]
    start_seconds = seconds_between(timestamp_ntz_literal(EPOCH), col("started_at"))
    streaks = with_group_ids.groupBy(*_RUN_GROUP_KEYS, "outage", "streak").agg(
        *aliased(counts),
        F.sum(when(is_failure, start_seconds)).alias("failure_starts"),
        F.max(when(is_success, start_seconds)).alias("recovery_start"),
    )
    outages = streaks.groupBy(*_RUN_GROUP_KEYS, "outage").agg(
        *summed_counts,
        F.max("failed").alias("longest_streak"),
        (F.max("recovery_start") * F.sum("failed") - F.sum("failure_starts")).alias(
            "waited"
        ),
    )
    recovered_failures = F.sum(when(isnotnull("waited"), col("failed")))
    return outages.groupBy(*_RUN_GROUP_KEYS).agg(
        *summed_counts,
        F.max("longest_streak").alias("longest_failure_streak"),
        ratio(F.sum("waited"), 60 * recovered_failures).alias("avg_recovery_minutes"),
    )


def reconcile_runs(runs: DataFrame, rule_log: DataFrame) -> DataFrame:
    """Check that each successful layer run's row counts reconcile and each rule was logged once."""
    entries_per_rule = (
        array(*(count_if(col("rule_name") == rule) for rule in rules))
        for rules in EXPECTED_RULES.values()
    )
    counts_by_stage = map_from_arrays(
        lit(list(EXPECTED_RULES)), array(*entries_per_rule)
    )
    rule_counts = try_element_at("entries_by_stage", "stage")

    # Union the runs with the log entries so that a run with no entries gets counts of 0.
    successful = runs.filter(
        _has_status("SUCCESS") & col("stage").isin(*EXPECTED_RULES)
    )
    log_counts = (
        rule_log.select("run_id", "rule_name", lit(True).alias("is_entry"))
        .unionByName(successful.select("run_id"), allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.count("is_entry").alias("log_entries"),
            counts_by_stage.alias("entries_by_stage"),
        )
    )

    is_gold = col("stage") == "gold"
    accounted_rows = (
        col("rows_out") + zero_if_null("rows_dropped") + zero_if_null("rows_deduped")
    )
    rules_are_complete = col("missing_rules") + col("repeated_rules") == 0
    row_counts_match = is_gold | is_true(col("unaccounted_rows") == 0)
    return (
        successful.join(log_counts, "run_id")
        .select(
            "run_id",
            *_RUN_GROUP_KEYS,
            when(~is_gold, col("rows_in") - accounted_rows).alias("unaccounted_rows"),
            "log_entries",
            size(F.filter(rule_counts, lambda count: count == 0)).alias(
                "missing_rules"
            ),
            size(F.filter(rule_counts, lambda count: count > 1)).alias(
                "repeated_rules"
            ),
        )
        .withColumn("is_consistent", rules_are_complete & row_counts_match)
    )


def _has_status(status: str) -> Column:
    return col("status").eqNullSafe(status)


def _duration_seconds() -> Column:
    return seconds_between(col("started_at"), col("finished_at"))
