"""Helpers for building synthetic input rows and tables."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ticketmill.schemas import TICKET_FIELDS, to_ddl
from ticketmill.sources.datasets import INPUT_SCHEMAS

_TICKET_IMAGE_TYPE = pa.struct(dict.fromkeys(TICKET_FIELDS[1:], pa.string()))
_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
}

DEFAULT_TICKET = {
    "created_at": "2024-03-05 08:00:00",
    "resolved_at": "2024-03-05 10:00:00",
    "category": "hvac",
    "priority": "high",
    "status": "Resolved",
    "building": "Annex",
    "description": "The air handler rattles when it starts.",
    "submitted_by": "Ysa Brel",
    "assigned_to": "Night Crew",
    "resolution_notes": None,
    "cost": "100",
    "sla_hours": "24",
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def record(ticket_id, day="2024-03-06", **fields) -> dict:
    """Build a raw ticket record for the export of ``day``; ``fields`` override the defaults."""
    delivery = {"source_file": f"{day}.csv", "delivered_at": at(day)}
    return {"ticket_id": ticket_id} | DEFAULT_TICKET | delivery | fields


def change(change_id, ticket_id, op, changed_at, **fields) -> dict:
    """Build a CDC event for an open ticket; ``fields`` override the default after-image."""
    return {
        "change_id": change_id,
        "ticket_id": ticket_id,
        "op": op,
        "changed_at": at(changed_at),
        "received_at": at(changed_at),
        "image": None if op == "D" else DEFAULT_TICKET | {"status": "Open"} | fields,
    }


def arrow_table(name: str, rows) -> pa.Table:
    types = {
        column: _ARROW_TYPES.get(dtype, _TICKET_IMAGE_TYPE)
        for column, dtype in INPUT_SCHEMAS[name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def input_table(spark, name: str, rows):
    """Create a DataFrame with the schema of input table ``name``; missing values are null."""
    return spark.createDataFrame(arrow_table(name, rows), to_ddl(INPUT_SCHEMAS[name]))


def records(spark, *rows):
    """Create a ``raw_tickets`` DataFrame, numbering records in the given order."""
    numbered = (
        {"record_no": record_no} | row for record_no, row in enumerate(rows, start=1)
    )
    return input_table(spark, "raw_tickets", numbered)


def write_export(
    path: Path,
    tickets,
    line_terminator: str = "\n",
    encoding: str = "utf-8",
    fields=TICKET_FIELDS,
) -> str:
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.DictWriter(
            file, fields, extrasaction="ignore", lineterminator=line_terminator
        )
        writer.writeheader()
        writer.writerows(tickets)
    return str(path)


def write_data_folder(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write every input table as Parquet; those missing from ``tables`` are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            arrow_table(name, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
