"""Pure Python reference implementations of logic that is hard to express in SQL."""

from __future__ import annotations

import csv
import hashlib
import io
import json
from itertools import combinations

from ticketmill.schemas import TICKET_FIELDS

ITEM_KEYS = {
    "semantic_classifier": ("mappings", "raw"),
    "data_quality": ("rules", "rule_name"),
    "gold_design": ("models", "model_name"),
}


def row_hash(fields) -> str:
    return hashlib.sha256(
        "|".join(field or "None" for field in fields).encode()
    ).hexdigest()


def parse_csv(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into a header and records."""
    lines = list(
        filter(
            None, csv.reader(io.StringIO(content.removeprefix("\ufeff"), newline=""))
        )
    )
    return (lines[0], lines[1:]) if lines else ([], [])


def uploaded_records(files: list[dict]) -> list[dict]:
    """Return the records from all files in delivery order, with their ticket fields."""
    rows = []
    for file in sorted(
        files, key=lambda file: (file["delivered_at"], file["file_name"])
    ):
        header, records = parse_csv(file["content"])
        for record_no, fields in enumerate(records, start=1):
            values_by_column = dict(zip(header, fields))
            rows.append(
                {"file_name": file["file_name"], "record_no": record_no}
                | {
                    "ingested_at": file["delivered_at"],
                    "is_ragged": len(fields) != len(header),
                }
                | {name: values_by_column.get(name) or None for name in TICKET_FIELDS}
            )
    return rows


def response_items(call: dict) -> tuple[str, list]:
    """Parse a model call's response and return the outcome and extracted items."""
    if call["response"] is None:
        return "missing", []
    try:
        payload = json.loads(call["response"])
    except ValueError:
        return "invalid", []
    list_key, _ = ITEM_KEYS.get(call["agent_name"], (None, None))
    items = get_typed_value(payload, list_key, list)
    return ("items", items) if items else ("no_items", [])


def get_typed_value(item, key: str | None, *types: type):
    """Return a JSON object's value for ``key`` if its type is in ``types``, otherwise None."""
    value = item.get(key) if isinstance(item, dict) else None
    return value if type(value) in types else None


def linked_groups(nodes: list, has_edge) -> list[list]:
    """Find connected components by checking every pair of nodes."""
    components = {index: [index] for index in range(len(nodes))}
    for left, right in combinations(components, 2):
        if components[left] is not components[right] and has_edge(
            nodes[left], nodes[right]
        ):
            merged = components[left] + components[right]
            components.update(dict.fromkeys(merged, merged))
    return [
        [nodes[index] for index in members]
        for i, members in components.items()
        if i == members[0]
    ]
