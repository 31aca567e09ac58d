"""Helpers for the help desk CDC feed, which can contain duplicate, late and out-of-order events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, struct

from ticketmill.functions.columns import is_true
from ticketmill.functions.text import empty_as_null
from ticketmill.operators.dedup import last_per_key
from ticketmill.schemas import TICKET_FIELDS

# Order changes by event time at the source, regardless of arrival time.
CHANGE_ORDER = ("changed_at", "change_id")

INSERT = "I"
DELETE = "D"


def unpack_changes(
    changes: DataFrame, fields: Sequence[str] = TICKET_FIELDS[1:]
) -> DataFrame:
    """Flatten ``fields`` of each change's row image into columns, with empty strings as null."""
    image_cols = (empty_as_null(col(f"image.{name}")).alias(name) for name in fields)
    return changes.select("ticket_id", *CHANGE_ORDER, "op", *image_cols)


def get_latest_unapplied_changes(changes: DataFrame, target: DataFrame) -> DataFrame:
    """Return each ticket's latest change, unless ``target`` already has it or a later one.

    ``_replaced`` holds the ticket's existing row in ``target``, if that row came from a change.
    """
    existing = target.filter(isnotnull("change_id")).select(
        "ticket_id", struct(*target.columns).alias("_replaced")
    )
    last_applied = struct(*(f"_replaced.{name}" for name in CHANGE_ORDER))
    return (
        last_per_key(changes, ["ticket_id"], CHANGE_ORDER)
        .join(existing, "ticket_id", "left")
        .filter(~is_true(struct(*CHANGE_ORDER) <= last_applied))
    )
