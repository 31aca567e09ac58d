"""Data quality constraints for each layer's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ticketmill.operators.constraints import Constraints, count_violations
from ticketmill.schemas import ARRIVAL_ORDER
from ticketmill.sources.warehouse import BRONZE_TABLE, Warehouse

RECORD_CONSTRAINTS = Constraints(unique=["ticket_id"], not_null=["ticket_id"])

BRONZE_CONSTRAINTS = Constraints(
    unique=["_row_hash"], not_null=["_row_hash", *ARRIVAL_ORDER]
)

# Systems downstream of silver rely on these limits. Cleaning does not enforce them.
SILVER_CONSTRAINTS = Constraints(
    unique=["ticket_id"],
    not_null=["ticket_id", "_bronze_row_hash"],
    max_length={
        "ticket_id": 30,
        "category": 30,
        "priority": 10,
        "status": 20,
        "building": 50,
        "submitted_by": 50,
        "assigned_to": 50,
    },
    precision={"cost": 10, "resolution_hours": 8},
)


def check_warehouse(warehouse: Warehouse) -> DataFrame:
    """Count the rows that violate each constraint in the stored bronze and silver tables."""
    bronze = warehouse.bronze.read()
    silver = warehouse.tickets()
    valid_hashes = bronze.select("_row_hash")
    if "change_id" in silver.columns:
        # Rows written by the change feed have no matching bronze record.
        valid_hashes = valid_hashes.union(
            silver.filter("change_id IS NOT NULL").select("_bronze_row_hash")
        )
    silver_table = warehouse.settings.silver_table
    foreign_keys = {"_bronze_row_hash": valid_hashes}
    return count_violations(bronze, BRONZE_TABLE, BRONZE_CONSTRAINTS).union(
        count_violations(
            silver, silver_table, SILVER_CONSTRAINTS, foreign_keys=foreign_keys
        )
    )
