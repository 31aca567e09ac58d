"""Ticket status and vendor history, built from the CDC feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    isnotnull,
    lit,
    lower,
    stack,
    struct,
    when,
)

from ticketmill.cleaning.changes import CHANGE_ORDER, DELETE, unpack_changes
from ticketmill.cleaning.rules import normalize
from ticketmill.functions.times import seconds_between
from ticketmill.operators.sequences import (
    add_lag_columns,
    add_running_totals,
    split_into_blocks,
)

_TICKET_KEY = ("ticket_id",)


def build_status_intervals(changes: DataFrame) -> DataFrame:
    """Collapse a ticket's consecutive changes with the same status and vendor into one interval.

    An interval ends at the next state change; a delete closes it without opening a new one. To
    handle skew, a ticket with many changes is split across tasks.
    """
    changed_at = col("changed_at")
    has_state = isnotnull("state")
    seconds = seconds_between(col("valid_from"), col("valid_to")).cast("double")
    return (
        _assign_changes_to_intervals(_derive_states(changes))
        .groupBy("ticket_id", col("spell_no").cast("int"))
        .agg(
            first("state", ignorenulls=True).alias("state"),
            F.min(when(has_state, changed_at)).alias("valid_from"),
            F.min(when(~has_state, changed_at)).alias("valid_to"),
            count_if(has_state).alias("changes"),
        )
        .withColumn("hours", seconds / 3600)
        .select(
            "ticket_id",
            "spell_no",
            "state.*",
            "valid_from",
            "valid_to",
            "hours",
            "changes",
        )
    )


def _derive_states(changes: DataFrame) -> DataFrame:
    """Return the distinct changes with their resulting ``state``, which is null for deletes."""
    images = normalize(unpack_changes(changes, ["status", "assigned_to"]))
    state = struct(lower("status").alias("status"), "assigned_to")
    state_or_null = when(col("op") != DELETE, state)
    return images.select(
        "ticket_id", *CHANGE_ORDER, state_or_null.alias("state")
    ).distinct()


def _assign_changes_to_intervals(states: DataFrame) -> DataFrame:
    """Assign each change to its interval, and emit a null-state row for any interval it closes."""
    state = col("state")
    interval_no = col("spells_begun")
    state_changed = ~state.eqNullSafe(col("state_before"))
    start_flag = (state_changed & state.isNotNull()).cast("int")
    closes_interval = state_changed & isnotnull("state_before")

    with_blocks = split_into_blocks(states, _TICKET_KEY, CHANGE_ORDER)
    lagged = add_lag_columns(with_blocks, _TICKET_KEY, CHANGE_ORDER, state_before=state)
    numbered = add_running_totals(
        lagged, _TICKET_KEY, CHANGE_ORDER, spells_begun=start_flag
    )
    state_row = (when(state.isNotNull(), interval_no), state)
    closing_row = (when(closes_interval, interval_no - start_flag), lit(None))
    stacked = stack(lit(2), *state_row, *closing_row).alias("spell_no", "state")
    return numbered.select("ticket_id", "changed_at", stacked).filter(
        isnotnull("spell_no")
    )
