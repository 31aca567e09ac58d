"""Streaming jobs on the CDC feed, which can contain duplicate, late and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    struct,
    when,
)

from ticketmill.cleaning.changes import (
    CHANGE_ORDER,
    DELETE,
    INSERT,
    get_latest_unapplied_changes,
    unpack_changes,
)
from ticketmill.cleaning.rules import derive_metrics, normalize
from ticketmill.functions.columns import is_true, timestamp_ntz_literal
from ticketmill.functions.times import add_seconds
from ticketmill.operators.joins import join_skewed_groups
from ticketmill.schemas import Schema, to_ddl
from ticketmill.scratch import materialize, materialize_with_metrics
from ticketmill.sources.warehouse import Warehouse
from ticketmill.streaming.job import StreamJob, is_batch_pending
from ticketmill.streaming.totals import add_to_totals

_CHANGE_SCHEMA: Schema = {
    "ticket_id": "string",
    "changed_at": "timestamp_ntz",
    "change_id": "bigint",
}

_WORKLOAD_SCHEMA: Schema = {
    "open_tickets": "bigint",
    "open_critical": "bigint",
    "resolved_tickets": "bigint",
    "total_cost": "decimal(28,2)",
}
_VENDOR_WORKLOAD_SCHEMA: Schema = {"assigned_to": "string"} | _WORKLOAD_SCHEMA
_TICKET_WORKLOAD_SCHEMA: Schema = _CHANGE_SCHEMA | dict.fromkeys(
    ["load", "old_load"], f"struct<{to_ddl(_VENDOR_WORKLOAD_SCHEMA)}>"
)

_SLA_EVENT_SCHEMA: Schema = _CHANGE_SCHEMA | {
    "starts": "boolean",
    "stops": "boolean",
    "sla_hours": "int",
}
_SLA_CLOCK_SCHEMA: Schema = {
    "ticket_id": "string",
    "opened_at": "timestamp_ntz",
    "deadline": "timestamp_ntz",
    "stopped_at": "timestamp_ntz",
}


class WorkloadStream(StreamJob):
    """Maintains the ``vendors`` table of open and resolved ticket counts and cost per vendor.

    Each change adds the ticket's new state and retracts its previous one, so a batch updates only
    the affected vendors. Deleted tickets are kept as tombstones so late events cannot restore them.
    """

    name = "vendor_workload"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.vendors = warehouse.keyed_table(
            "live.vendor_workload", _VENDOR_WORKLOAD_SCHEMA, ["assigned_to"]
        )
        self._tickets = warehouse.keyed_table(
            "live.ticket_loads", _TICKET_WORKLOAD_SCHEMA, ["ticket_id"]
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = unpack_changes(
            stream_df, ["assigned_to", "status", "priority", "cost"]
        )
        is_open = ~is_true("is_resolved")
        workload = struct(
            when(col("op") != DELETE, col("assigned_to")).alias("assigned_to"),
            when(is_open, 1).alias("open_tickets"),
            when(is_open & (col("priority") == "Critical"), 1).alias("open_critical"),
            when(~is_open, 1).alias("resolved_tickets"),
            col("cost").alias("total_cost"),
        )
        return derive_metrics(normalize(changes_df)).select(
            *_CHANGE_SCHEMA, workload.alias("load")
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._tickets, batch_id):
            updates_df = get_latest_unapplied_changes(
                batch_df, self._tickets.lookup(batch_df)
            )
            updates_df = updates_df.withColumn("old_load", col("_replaced.load"))
            self._tickets.upsert(updates_df, batch_id=batch_id)
        if is_batch_pending(self.vendors, batch_id):
            changed_df = self._tickets.read_last_write()
            retractions_df = changed_df.select("old_load.*").withColumns(
                {m: -col(m) for m in _WORKLOAD_SCHEMA}
            )
            deltas_df = changed_df.select("load.*").unionByName(retractions_df)
            add_to_totals(
                self.vendors, deltas_df.filter(isnotnull("assigned_to")), batch_id
            )


class OverdueStream(StreamJob):
    """Maintains the ``alerts`` table of tickets that passed their SLA deadline unresolved.

    A ticket's SLA clock starts at its first insert and stops at the next delete or resolution. The
    current time is the maximum event time seen, so inactive tickets become overdue as others
    change. Start and stop events are retained, and a late one corrects or retracts the alert.
    Clocks that can still expire are stored separately, so only they are checked as time advances.
    """

    name = "overdue_alerts"

    def __init__(self, warehouse: Warehouse):
        super().__init__(warehouse)
        self.alerts = warehouse.keyed_table(
            "live.overdue_alerts", _SLA_CLOCK_SCHEMA, ["ticket_id"]
        )
        self._clocks = warehouse.table("live.changed_clocks", _SLA_CLOCK_SCHEMA)
        self._running = warehouse.table("live.running_clocks", _SLA_CLOCK_SCHEMA)
        self._events = warehouse.table("live.clock_events", _SLA_EVENT_SCHEMA)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        changes_df = derive_metrics(
            normalize(unpack_changes(stream_df, ["status", "sla_hours"]))
        )
        return changes_df.select(
            *_CHANGE_SCHEMA,
            (col("op") == INSERT).alias("starts"),
            ((col("op") == DELETE) | is_true("is_resolved")).alias("stops"),
            "sla_hours",
        )

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._events, batch_id):
            max_event_time = greatest(
                F.max("changed_at"),
                timestamp_ntz_literal(self._events.facts.get("now")),
            )
            changes_df, metrics = materialize_with_metrics(
                batch_df, now=max_event_time.cast("string")
            )
            self._events.append(
                changes_df.filter("starts OR stops"), batch_id=batch_id, **metrics
            )
        if is_batch_pending(self._clocks, batch_id):
            affected_ids_df = (
                self._events.read_last_write().select("ticket_id").distinct()
            )
            events_df = materialize(
                self._events.read().join(affected_ids_df, "ticket_id", "left_semi")
            )
            self._clocks.replace(_clocks(events_df), batch_id=batch_id)

        changed_df = self._clocks.read()
        unchanged_df = self._running.read().join(changed_df, "ticket_id", "left_anti")
        end_time = coalesce(
            "stopped_at", timestamp_ntz_literal(self._events.facts["now"])
        )
        is_overdue = is_true(end_time > col("deadline"))
        if is_batch_pending(self.alerts, batch_id):
            updates_df = changed_df.unionByName(unchanged_df.filter(is_overdue))
            self.alerts.upsert(updates_df, removing=~is_overdue, batch_id=batch_id)
        if is_batch_pending(self._running, batch_id):
            can_expire = isnull("stopped_at") & (end_time <= col("deadline"))
            running_df = changed_df.unionByName(unchanged_df).filter(can_expire)
            self._running.replace(running_df, batch_id=batch_id)


def _clocks(events_df: DataFrame) -> DataFrame:
    """Compute each inserted ticket's SLA clock from all its events. No SLA means no deadline."""
    event_order = struct(*CHANGE_ORDER)
    start_event = when(col("starts"), struct(event_order.alias("moment"), "sla_hours"))
    tickets_df = materialize(
        events_df.groupBy("ticket_id").agg(
            F.min(start_event).alias("start"), count("*").alias("events")
        )
    )
    opened_at = col("start.moment.changed_at")
    deadline = add_seconds(opened_at, 3600 * col("start.sla_hours").cast("bigint"))
    stop_time = when(
        col("stops") & (event_order >= col("start.moment")), col("changed_at")
    )
    return (
        join_skewed_groups(events_df, tickets_df, ["ticket_id"], "events")
        .filter(isnotnull("start"))
        .groupBy("ticket_id", opened_at.alias("opened_at"), deadline.alias("deadline"))
        .agg(F.min(stop_time).alias("stopped_at"))
    )
