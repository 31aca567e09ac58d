"""Access to one site's tables, stored under a single root directory."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ticketmill.schemas import BRONZE_SCHEMA, SILVER_SCHEMA, Schema
from ticketmill.scratch import new_scratch_path
from ticketmill.sources.notes import JsonLog
from ticketmill.sources.run_log import RunLog
from ticketmill.sources.tables import KeyedTable, Table, open_table

BRONZE_TABLE = "bronze.raw_tickets"
SILVER_TABLE = "silver.tickets"
LATEST_SILVER_TABLE = "silver.latest_tickets"
LIVE_SILVER_TABLE = "silver.live_tickets"

# Maps each silver write mode to its target table.
MODES = {
    "rebuild": SILVER_TABLE,
    "extend": SILVER_TABLE,
    "upsert": LATEST_SILVER_TABLE,
    "changes": LIVE_SILVER_TABLE,
}


class SilverSettings(NamedTuple):
    """The settings of the latest silver write, used by later runs and all ticket readers."""

    mode: str = "rebuild"
    keep_missing_ids: bool = False

    @property
    def silver_table(self) -> str:
        """The name of the table that holds the tickets."""
        return MODES[self.mode]


def exclude_deleted(tickets_df: DataFrame) -> DataFrame:
    """Filter out the tombstones of deleted tickets from any silver table."""
    if "_deleted" not in tickets_df.columns:
        return tickets_df
    return tickets_df.filter(~col("_deleted")).drop("_deleted")


class Warehouse:
    """Tables named ``layer.table``, each stored at ``<root>/<layer>/<table>``.

    With ``divide_by_date``, a new bronze table is partitioned by ingest date and a new silver table
    by creation month. This is worthwhile once a daily load is large enough to fill whole files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        site: str = "main",
        divide_by_date: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.site = site
        self.divide_by_date = divide_by_date

    @classmethod
    def scratch(cls, spark: SparkSession, divide_by_date: bool = False) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, kept until Spark exits."""
        return cls(
            spark, new_scratch_path(spark, "warehouse"), divide_by_date=divide_by_date
        )

    def path(self, name: str) -> str:
        """Resolve the dotted name of a table, model or checkpoint to its directory."""
        return f"{self.root}/{name.replace('.', '/')}"

    def table(
        self, name: str, schema: Schema, partition_by: Sequence[str] = ()
    ) -> Table:
        """Return a table that supports appends and overwrites."""
        return Table(self.spark, self.path(name), schema, partition_by)

    def keyed_table(self, name: str, schema: Schema, keys: Sequence[str]) -> KeyedTable:
        """Return a table that supports upserts."""
        return KeyedTable(self.spark, self.path(name), schema, keys)

    def open(self, name: str) -> Table:
        """Open an existing table by name."""
        return open_table(self.spark, self.path(name))

    def read(self, name: str) -> DataFrame:
        """Read the current rows of an existing table."""
        return self.open(name).read()

    @cached_property
    def bronze(self) -> Table:
        """The bronze table of deduplicated raw records."""
        return self.table(
            BRONZE_TABLE, BRONZE_SCHEMA, ["_ingest_date"] if self.divide_by_date else []
        )

    @cached_property
    def silver(self) -> Table:
        """The silver table, with one cleaned, typed row per ticket."""
        return self.table(
            SILVER_TABLE,
            SILVER_SCHEMA,
            ["_created_month"] if self.divide_by_date else [],
        )

    @property
    def settings(self) -> SilverSettings:
        """The settings saved by the latest silver job, or the defaults if there are none."""
        latest_version = self._settings.count()
        return (
            SilverSettings(**self._settings.read(latest_version))
            if latest_version
            else SilverSettings()
        )

    def remember(self, settings: SilverSettings) -> None:
        """Save the settings used for the latest silver write, if they changed."""
        if settings != self.settings:
            self._settings.write(self._settings.count() + 1, settings._asdict())

    def kept_silver(self) -> Table:
        """Return the silver table for the current write mode."""
        name = self.settings.silver_table
        return self.silver if name == SILVER_TABLE else self.open(name)

    def tickets(self) -> DataFrame:
        """Read the current tickets from the active silver table, excluding deleted ones."""
        return exclude_deleted(self.kept_silver().read())

    @cached_property
    def _settings(self) -> JsonLog:
        return JsonLog(self.spark, self.path("_settings"))

    @cached_property
    def log(self) -> RunLog:
        """The run log for all jobs on this warehouse."""
        return RunLog(self.spark, self.path("lineage.runs"), self.site)
