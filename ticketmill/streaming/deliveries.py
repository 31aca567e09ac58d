"""Streaming jobs on delivered records, which must arrive in delivery order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, isnotnull, when

from ticketmill.cleaning.identity import first_of_each_new_id, is_junk
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.labels import unknown_if_missing
from ticketmill.functions.times import week_start
from ticketmill.operators.dedup import get_new_records
from ticketmill.plans.bronze import load_records
from ticketmill.schemas import ARRIVAL_ORDER, BRONZE_SCHEMA, Schema
from ticketmill.sources.warehouse import Warehouse
from ticketmill.streaming.job import StreamJob, is_batch_pending
from ticketmill.streaming.totals import add_to_totals

_COUNTED_FIELDS = ("ticket_id", "created_at", "category", "status", "cost")
_RECORD_SCHEMA: Schema = {
    name: BRONZE_SCHEMA[name]
    for name in ("_row_hash", *ARRIVAL_ORDER, *_COUNTED_FIELDS)
}
_TICKET_SCHEMA: Schema = {
    "_bronze_row_hash": "string",
    "_ingested_at": "timestamp_ntz",
    "ticket_id": "string",
    "created_at": "timestamp_ntz",
    "week_start": "date",
    "category": "string",
    "is_resolved": "boolean",
    "cost": "decimal(12,2)",
    "is_late": "boolean",
}
_WEEKLY_VOLUME_SCHEMA: Schema = {
    "week_start": "date",
    "category": "string",
    "tickets_opened": "bigint",
    "tickets_resolved": "bigint",
    "total_cost": "decimal(28,2)",
    "late_tickets": "bigint",
}


class BronzeStream(StreamJob):
    """Appends deduplicated records to the bronze table.

    Deduplication uses the stored row hashes rather than streaming state, so duplicates are
    detected no matter how late they arrive, and replaying a batch is idempotent.
    """

    name = "bronze"

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        load_records(self.warehouse, batch_df)


class VolumeStream(StreamJob):
    """Maintains ``weekly`` volumes per category, closing each week ``grace_days`` after it ends.

    Tickets delivered after their week closed are counted separately and stored in ``late``.
    Lateness depends only on a ticket's own dates. With an event-time watermark, one mistyped year
    would make all other tickets late.
    """

    name = "weekly_volume"

    def __init__(
        self, warehouse: Warehouse, cleaner: Cleaner | None = None, grace_days: int = 7
    ):
        super().__init__(warehouse)
        keys = ["week_start", "category"]
        self.weekly = warehouse.keyed_table(
            "live.weekly_volume", _WEEKLY_VOLUME_SCHEMA, keys
        )
        self.late = warehouse.table("live.late_tickets", _TICKET_SCHEMA)
        self._records = warehouse.table(
            "live.seen_records", _RECORD_SCHEMA | {"is_junk": "boolean"}
        )
        self._tickets = warehouse.table("live.seen_tickets", _TICKET_SCHEMA)
        self._cleaner = cleaner or Cleaner()
        self._grace_days = grace_days

    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self._records, batch_id):
            self._records.append(self._new_records(batch_df), batch_id=batch_id)
        if is_batch_pending(self._tickets, batch_id):
            self._tickets.append(self._new_tickets(), batch_id=batch_id)

        dated_df = self._tickets.read_last_write().filter(isnotnull("week_start"))
        if is_batch_pending(self.weekly, batch_id):
            add_to_totals(self.weekly, _to_volume_deltas(dated_df), batch_id)
        if is_batch_pending(self.late, batch_id):
            self.late.append(dated_df.filter("is_late"), batch_id=batch_id)

    def _new_records(self, batch_df: DataFrame) -> DataFrame:
        records_df = add_bronze_columns(batch_df).select(
            *_RECORD_SCHEMA, is_junk().alias("is_junk")
        )
        should_broadcast = self._records.dwarfs(batch_df.count())
        return get_new_records(
            records_df,
            self._records.read(),
            "_row_hash",
            ARRIVAL_ORDER,
            should_broadcast,
        )

    def _new_tickets(self) -> DataFrame:
        records_df = self._records.read_last_write().filter(~col("is_junk"))
        should_broadcast = self._tickets.dwarfs(self._records.version().rows_written)
        days_since_week_start = datediff(col("_ingested_at").cast("date"), "week_start")
        return (
            self._cleaner.clean(
                first_of_each_new_id(records_df, self._tickets.read(), should_broadcast)
            )
            .withColumn("category", unknown_if_missing("category"))
            .withColumn("week_start", week_start(col("created_at")))
            .withColumn("is_late", days_since_week_start >= 7 + self._grace_days)
        )


def _to_volume_deltas(tickets_df: DataFrame) -> DataFrame:
    is_late = col("is_late")
    return tickets_df.select(
        "week_start",
        "category",
        when(~is_late, 1).alias("tickets_opened"),
        when(~is_late & col("is_resolved"), 1).alias("tickets_resolved"),
        when(~is_late, col("cost")).alias("total_cost"),
        when(is_late, 1).alias("late_tickets"),
    )
