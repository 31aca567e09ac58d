"""Tests for reading uploads, using Python's CSV reader as the reference implementation."""

import math
import re

import pytest
from pyspark.sql.functions import lit

from tests.support.brute_force import parse_csv, uploaded_records
from tests.support.compare import assert_same_rows, sql_rows, collect_tuples
from tests.support.tables import at, input_table
from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.schemas import TICKET_FIELDS
from ticketmill.sources import queries
from ticketmill.sources.datasets import read_input
from ticketmill.sources.landing import build_landing_name
from ticketmill.sources.uploads import read_uploads, ticket_records, typed_records
from ticketmill.vocabulary import NULL_TOKENS

parametrize_datasets = pytest.mark.parametrize("data", ["small", "odd", "empty"])

LOAD_TIME = at("2030-01-01")


def uploaded_tickets(spark, data_dir):
    return ticket_records(read_input(spark, data_dir, "ticket_files"))


def test_landing_folder_preserves_file_names_and_delivery_times(spark, tmp_path):
    name = "_a__b/ü +%*.csv.gz"
    delivered_at = at("2024-03-10 02:30:00.25")
    (landing_name,) = (
        spark.range(1)
        .select(build_landing_name(lit(name), timestamp_ntz_literal(delivered_at)))
        .first()
    )
    (tmp_path / landing_name).write_bytes(b"a\r\n1")
    (tmp_path / "plain 1+1%.csv").write_text("b")
    files_df = read_uploads(spark, str(tmp_path), LOAD_TIME)
    assert collect_tuples(files_df, "file_name", "delivered_at", "content") == [
        (name, delivered_at, "a\r\n1"),
        ("plain 1+1%.csv", LOAD_TIME, "b"),
    ]


@parametrize_datasets
@pytest.mark.parametrize("query", [uploaded_tickets])
def test_uploads_are_read_by_column_name(query, data, result_of, data_dirs):
    expected = uploaded_records(sql_rows("FROM ticket_files", data_dirs[data]))
    assert_same_rows(result_of(query, data).to_pylist(), expected)


def infer_narrowest_type(values):
    number_pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    checks = {
        "bigint": lambda text: re.fullmatch(" *[+-]?[0-9]+ *", text)
        and abs(int(text)) < 2**63,
        "double": lambda text: re.fullmatch(number_pattern, text)
        and math.isfinite(float(text)),
        "boolean": lambda text: text.lower() in ("true", "false"),
    }
    return next(
        (
            dtype
            for dtype, check in checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.csv_scan_inferred])
def test_column_types_are_inferred_per_file(query, data, result_of, data_dirs):
    expected = []
    for file in sql_rows("FROM ticket_files", data_dirs[data]):
        header, records = parse_csv(file["content"])
        for index, name in enumerate(header):
            raw_values = (fields[index] for fields in records if index < len(fields))
            values = [value for value in raw_values if value not in NULL_TOKENS]
            dtype = infer_narrowest_type(values)
            expected.append(
                {
                    "file_name": file["file_name"],
                    "position": index + 1,
                    "column_name": name,
                    "inferred_type": dtype,
                    "null_count": len(records) - len(values),
                    "value_count": len(values),
                    "max_number": (
                        max(map(float, values))
                        if dtype in ("bigint", "double")
                        else None
                    ),
                }
            )
    assert_same_rows(result_of(query, data).to_pylist(), expected)


def test_typed_records_casts_columns_to_inferred_types(spark):
    file = {
        "file_name": "a",
        "content": "floor no.,cost,urgent,note\n 3 ,1.5,TRUE,x\nN/A,2,false",
    }
    files_df = input_table(spark, "ticket_files", [file, file | {"file_name": "b"}])
    typed_df = typed_records(files_df, "a")
    assert dict(typed_df.dtypes) == {
        "floor no.": "bigint",
        "cost": "double",
        "urgent": "boolean",
        "note": "string",
    }
    assert collect_tuples(typed_df) == [(None, 2.0, False, None), (3, 1.5, True, "x")]


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.schema_drift])
def test_detects_schema_drift(query, data, result_of, data_dirs):
    files = sql_rows(
        "FROM ticket_files ORDER BY delivered_at, file_name", data_dirs[data]
    )
    headers = [parse_csv(file["content"])[0] for file in files]
    expected = []
    for name in set(TICKET_FIELDS).union(*headers) - {""}:
        files_with_column = [
            file for file, header in zip(files, headers, strict=True) if name in header
        ]
        known_column_drift = (
            "missing" if len(files_with_column) < len(files) else "stable"
        )
        expected.append(
            {
                "column_name": name,
                "drift": known_column_drift if name in TICKET_FIELDS else "added",
                "files_with": len(files_with_column),
                "files_without": len(files) - len(files_with_column),
                "first_seen": (
                    files_with_column[0]["delivered_at"] if files_with_column else None
                ),
                "last_seen": (
                    files_with_column[-1]["delivered_at"] if files_with_column else None
                ),
                "first_file": (
                    files_with_column[0]["file_name"] if files_with_column else None
                ),
            }
        )
    assert_same_rows(result_of(query, data).to_pylist(), expected)
