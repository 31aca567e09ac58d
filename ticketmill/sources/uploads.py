"""Small CSV files uploaded by sites, whose headers differ from file to file.

Spark's CSV reader applies one schema to all files, so uploads are loaded as one row per file
(``file_name``, ``delivered_at`` and ``content``) and parsed by built-in functions, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_position,
    coalesce,
    col,
    count,
    explode,
    forall,
    get,
    isnotnull,
    lit,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from ticketmill.functions import csv
from ticketmill.functions.labels import without_null_token
from ticketmill.functions.numbers import NUMBER_PATTERN
from ticketmill.functions.text import empty_as_null
from ticketmill.schemas import TICKET_FIELDS
from ticketmill.sources.landing import with_delivery_metadata
from ticketmill.sources.literals import create_values_df


def read_uploads(
    spark: SparkSession, landing_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Read a landing directory as one row per non-empty file."""
    files_df = spark.read.text(landing_dir, wholetext=True).select(
        "_metadata.file_name", col("value").alias("content")
    )
    return with_delivery_metadata(files_df, "file_name", loaded_at)


def parse_files(files_df: DataFrame) -> DataFrame:
    """Parse each file's ``content`` into its ``header`` and ``records``, as arrays of fields."""
    lines = transform(csv.split_records(col("content")), csv.split_fields)
    return files_df.select("file_name", "delivered_at", lines.alias("lines")).select(
        "file_name",
        "delivered_at",
        coalesce(get("lines", 0), array()).alias("header"),
        F.slice("lines", 2, size("lines")).alias("records"),
    )


def explode_records(
    parsed_df: DataFrame, names: Sequence[str] = TICKET_FIELDS
) -> DataFrame:
    """Explode :func:`parse_files` output to one row per record, with ``record_no`` and ``fields``.

    Each header in ``names`` is also extracted as a column, null where empty or absent.
    """
    field_indices = transform(
        lit(list(names)), lambda name: array_position("header", name) - 1
    )
    named_columns = (
        empty_as_null(get("fields", get("places", i))).alias(name)
        for i, name in enumerate(names)
    )
    return (
        parsed_df.withColumn("places", field_indices.cast("array<int>"))
        .select("*", posexplode_outer("records").alias("index", "fields"))
        .filter(isnotnull("index"))
        .select(
            "*", (col("index").cast("bigint") + 1).alias("record_no"), *named_columns
        )
        .drop("records", "places", "index")
    )


def ticket_records(files_df: DataFrame) -> DataFrame:
    """Extract raw ticket fields and flag records whose field count differs from the header's."""
    return explode_records(parse_files(files_df)).select(
        "file_name",
        "record_no",
        col("delivered_at").alias("ingested_at"),
        *TICKET_FIELDS,
        (size("fields") != size("header")).alias("is_ragged"),
    )


def infer_column_types(files_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, for each file and column position.

    Null tokens such as ``N/A`` count as missing. The types are tried in the order bigint, double,
    boolean and string.
    """
    inferred_type = (
        when(size("values") == 0, "string")
        .when(forall("values", _is_integer), "bigint")
        .when(forall("values", _is_finite_number), "double")
        .when(
            forall("values", lambda value: value.rlike(r"^(?i:true|false)\z")),
            "boolean",
        )
        .otherwise("string")
    )
    is_numeric = col("inferred_type").isin("bigint", "double")
    max_number = when(is_numeric, array_max(col("values").cast("array<double>")))
    return (
        parse_files(files_df)
        .select(
            "file_name", posexplode_outer(_transpose_records()).alias("index", "column")
        )
        .filter(isnotnull("index"))
        .select("file_name", (col("index") + 1).alias("position"), "column.*")
        .withColumn("values", array_compact("cells"))
        .withColumn("inferred_type", inferred_type)
        .select(
            "file_name",
            "position",
            "column_name",
            "inferred_type",
            (size("cells") - size("values")).cast("bigint").alias("null_count"),
            size("values").cast("bigint").alias("value_count"),
            max_number.alias("max_number"),
        )
    )


def _transpose_records() -> Column:
    """Transpose a parsed file into one struct of ``column_name`` and ``cells`` per column."""

    def build_column_struct(name: Column, index: Column) -> Column:
        cells = transform(
            "records", lambda fields: without_null_token(get(fields, index))
        )
        return struct(name.alias("column_name"), cells.alias("cells"))

    return transform("header", build_column_struct)


def _is_integer(value: Column) -> Column:
    return value.rlike(r"^ *[+-]?\d+ *\z") & value.try_cast("bigint").isNotNull()


def _is_finite_number(value: Column) -> Column:
    return value.rlike(rf"^ *{NUMBER_PATTERN} *\z") & (
        F.abs(value.try_cast("double")) < float("inf")
    )


def typed_records(files_df: DataFrame, file_name: str) -> DataFrame:
    """Return one file's records, with columns named by its header and cast to inferred types."""
    selected_df = files_df.filter(col("file_name") == file_name)
    columns = sorted(
        infer_column_types(selected_df).collect(), key=lambda column: column.position
    )
    return explode_records(parse_files(selected_df), names=()).select(
        *(
            without_null_token(get("fields", column.position - 1))
            .cast(column.inferred_type)
            .alias(column.column_name)
            for column in columns
        )
    )


def track_header_drift(
    files_df: DataFrame, expected_columns: Sequence[str] = TICKET_FIELDS
) -> DataFrame:
    """Report drift, file counts and first/last seen times for each expected or observed column."""
    header = csv.split_fields(csv.first_record(col("content")))
    observed_df = files_df.select(
        struct("delivered_at", "file_name").alias("file"),
        explode(array_except(header, lit([""]))).alias("column_name"),
    )
    expected_df = create_values_df(
        files_df.sparkSession, "column_name", expected_columns
    )
    drift = (
        when(~col("column_name").isin(*expected_columns), "added")
        .when(col("files_without") > 0, "missing")
        .otherwise("stable")
    )
    return (
        observed_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            count("file").alias("files_with"),
            F.min("file").alias("first"),
            F.max("file.delivered_at").alias("last_seen"),
        )
        .withColumn(
            "files_without", files_df.agg(count("*")).scalar() - col("files_with")
        )
        .select(
            "column_name",
            drift.alias("drift"),
            "files_with",
            "files_without",
            col("first.delivered_at").alias("first_seen"),
            "last_seen",
            col("first.file_name").alias("first_file"),
        )
    )
