"""Change data capture (CDC): apply help desk inserts, updates and deletes to stored tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from ticketmill.cleaning.changes import (
    DELETE,
    get_latest_unapplied_changes,
    unpack_changes,
)
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.functions.hashes import hash_of_columns
from ticketmill.plans.silver import catch_up_with_bronze
from ticketmill.schemas import CLEAN_TICKET_SCHEMA, TICKET_FIELDS, Schema
from ticketmill.session import utc_now
from ticketmill.sources.warehouse import (
    LIVE_SILVER_TABLE,
    SilverSettings,
    Warehouse,
    exclude_deleted,
)

_LIVE_TICKET_SCHEMA: Schema = CLEAN_TICKET_SCHEMA | {
    "change_id": "bigint",
    "changed_at": "timestamp_ntz",
    "_deleted": "boolean",
    "_cleaned_at": "timestamp_ntz",
}


class LiveSilver:
    """A variant of the silver table that is updated from the change feed.

    Each row records the last change applied to it, and deleted tickets are kept as tombstones, so a
    late-arriving change cannot overwrite a newer one or restore a deleted ticket. Once initialized,
    this is the silver table read by the warehouse's gold tables, checks and agents.
    """

    def __init__(self, warehouse: Warehouse, cleaner: Cleaner):
        self._warehouse = warehouse
        self._table = warehouse.keyed_table(
            LIVE_SILVER_TABLE, _LIVE_TICKET_SCHEMA, ["ticket_id"]
        )
        self._cleaner = cleaner

    def start_from(self, snapshot: DataFrame) -> int:
        """Rebuild from a silver snapshot, preserving merged changes, and return the row count."""
        metadata_cols = {
            "_deleted": lit(False),
            "_cleaned_at": timestamp_ntz_literal(utc_now()),
        }
        changed = self._table.read().filter(isnotnull("change_id"))
        unchanged = snapshot.join(changed, "ticket_id", "left_anti").withColumns(
            metadata_cols
        )
        write_result = self._table.replace(
            changed.unionByName(unchanged, allowMissingColumns=True)
        )
        self._warehouse.remember(
            SilverSettings("changes", self._cleaner.keep_missing_ids)
        )
        return write_result.rows_written

    def merge(self, changes: DataFrame) -> int:
        """Upsert a batch of changes and return the number of tickets affected."""
        metadata_cols = {
            "_row_hash": hash_of_columns(TICKET_FIELDS),
            "_deleted": col("op") == DELETE,
            "_cleaned_at": timestamp_ntz_literal(utc_now()),
        }
        with self._warehouse.log.run("change_merge") as run:
            latest_changes = get_latest_unapplied_changes(
                unpack_changes(changes), self._table.lookup(changes)
            )
            tickets = self._cleaner.clean(latest_changes.withColumns(metadata_cols))
            run.rows_in = changes.count()
            run.rows_out = self._table.upsert(tickets).rows_written
            run.rows_deduped = run.rows_in - run.rows_out
            return run.rows_out

    def read(self) -> DataFrame:
        """Return the current tickets, excluding tombstones."""
        return exclude_deleted(self._table.read())


def follow_changes(warehouse: Warehouse, cleaner: Cleaner) -> int:
    """Load new exports into live silver. Change feed records take precedence over exports."""
    catch_up_with_bronze(warehouse, cleaner)
    return LiveSilver(warehouse, cleaner).start_from(warehouse.silver.read())
