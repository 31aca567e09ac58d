"""Bronze profiles stored in the warehouse, so they can be read without rescanning bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import hll_union_agg

from ticketmill.profiling.approximate import estimate_distinct, build_monthly_sketches
from ticketmill.profiling.exact import profile_by_month
from ticketmill.schemas import Schema
from ticketmill.scratch import materialize
from ticketmill.sources.tables import KeyedTable
from ticketmill.sources.warehouse import Warehouse

MONTHLY_PROFILE_SCHEMA: Schema = {
    "column_name": "string",
    "load_month": "string",
    "total_rows": "bigint",
    "null_pct": "double",
    "previous_null_pct": "double",
    "distinct_count": "bigint",
    "new_values": "bigint",
}
MONTHLY_SKETCH_SCHEMA: Schema = {
    "column_name": "string",
    "load_month": "string",
    "filled": "bigint",
    "sketch": "binary",
}


def refresh_monthly_profiles(warehouse: Warehouse, bronze_df: DataFrame) -> DataFrame:
    """Store and return exact monthly profiles. Detecting new values requires a full bronze scan."""
    table = warehouse.table("profiles.monthly", MONTHLY_PROFILE_SCHEMA)
    with warehouse.log.run("monthly_profiles") as run:
        run.rows_out = table.replace(profile_by_month(bronze_df)).rows_written
    return table.read()


def refresh_monthly_sketches(warehouse: Warehouse) -> DataFrame:
    """Add new bronze rows, including late-arriving ones, to the sketches and return estimates."""
    version = warehouse.bronze.version()
    last_processed_version = _get_sketch_table(warehouse).facts.get("bronze_version", 0)
    appended_df = warehouse.bronze.read_appended(last_processed_version, version)
    return store_monthly_sketches(
        warehouse,
        appended_df,
        are_added=last_processed_version > 0,
        bronze_version=version.number,
    )


def store_monthly_sketches(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    are_added: bool = False,
    bronze_version: int = 0,
) -> DataFrame:
    """Store monthly HLL sketches of bronze rows and return distinct estimates for all months.

    If ``are_added`` is true, the new sketches are merged with the stored ones for the same months
    and upserted. Otherwise, the table is overwritten.
    """
    table = _get_sketch_table(warehouse)
    with warehouse.log.run("monthly_sketches") as run:
        sketches_df, write = build_monthly_sketches(bronze_df), table.replace
        if are_added:
            new_sketches_df, write = materialize(sketches_df), table.upsert
            sketches_df = (
                new_sketches_df.unionByName(table.lookup(new_sketches_df))
                .groupBy("column_name", "load_month")
                .agg(
                    F.sum("filled").alias("filled"),
                    hll_union_agg("sketch").alias("sketch"),
                )
            )
        run.rows_out = write(sketches_df, bronze_version=bronze_version).rows_written
    return estimate_distinct(table.read())


def _get_sketch_table(warehouse: Warehouse) -> KeyedTable:
    return warehouse.keyed_table(
        "profiles.sketches", MONTHLY_SKETCH_SCHEMA, ["load_month"]
    )
