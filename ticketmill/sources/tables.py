"""Versioned Parquet tables with atomic commits.

Each write goes to a new directory. Only after it succeeds is a numbered commit log entry added,
listing the directories that make up the table. The entry also stores job metadata, such as a
watermark, so data and progress are committed together. Files are never modified or deleted.
"""

from __future__ import annotations

import dataclasses
import uuid
from collections.abc import Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from ticketmill.functions.columns import aliased, exact_column, is_true, zero_if_null
from ticketmill.operators.joins import MAX_BROADCAST_KEYS
from ticketmill.operators.sieve import SplitBlockBloomFilter, should_prefilter
from ticketmill.schemas import Schema, conform_to_schema, to_ddl
from ticketmill.scratch import HIGH_COMPRESSION_CODEC
from ticketmill.session import resolve_hadoop_path
from ticketmill.sources.literals import empty_table
from ticketmill.sources.notes import JsonLog


@dataclasses.dataclass(frozen=True)
class TableVersion:
    """A snapshot of a table's layout and data directories after one commit.

    Attributes:
        rows_written: Number of rows in this write that are visible to readers.
        rows_stored: Number of rows in all directories, including superseded rows and tombstones.
        written: The directory added by this write, or empty if it stored no rows.
        folders: All directories that make up the table, oldest first.
        folder_rows: Row count of each directory.
    """

    schema: Schema
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()
    number: int = 0
    action: str = "create"
    rows_written: int = 0
    rows_stored: int = 0
    written: Sequence[str] = ()
    folders: Sequence[str] = ()
    folder_rows: dict[str, int] = dataclasses.field(default_factory=dict)
    facts: dict[str, Any] = dataclasses.field(default_factory=dict)

    def but(self, **changes: Any) -> TableVersion:
        """Return a copy with the given fields replaced."""
        return dataclasses.replace(self, **changes)


class Table:
    """A single-writer table that supports appends and overwrites.

    A write's keyword arguments update the commit metadata in ``facts``. Each is a JSON value, or an
    aggregate computed over the rows as they are written. ``partition_by`` applies only to a new
    table. Small directories are compacted once the table has ``max_writes`` directories.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        partition_by: Sequence[str] = (),
        max_writes: int = 24,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.max_writes = max_writes
        self._stored_schema = schema
        self._unwritten = TableVersion(schema, partition_by)
        self._notes = JsonLog(spark, f"{path}/_versions")

    def version(self, number: int | None = None) -> TableVersion:
        """Return the given version, or the latest by default. Version 0 precedes table creation."""
        number = self._notes.count() if number is None else number
        return TableVersion(**self._notes.read(number)) if number else self._unwritten

    @property
    def facts(self) -> dict[str, Any]:
        """The metadata that writers have committed along with the data."""
        return self.version().facts

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a snapshot of the table. Later writes do not affect the returned DataFrame."""
        return self._scan((version or self.version()).folders)

    def read_last_write(self) -> DataFrame:
        """Read the rows stored by the latest write."""
        return self._scan(self.version().written)

    def read_appended(self, since: int, until: TableVersion) -> DataFrame:
        """Read the rows added to an append-only table after version ``since``, up to ``until``."""
        return self._scan(
            _get_written_folders(self._steps(since, until)) if since else until.folders
        )

    def dwarfs(self, row_count: int) -> bool:
        """Return whether to broadcast the keys of ``row_count`` rows to avoid a table shuffle."""
        return row_count <= min(self.version().rows_stored // 10, MAX_BROADCAST_KEYS)

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._notes.count():
            self._publish(self._unwritten.but(number=1))

    def append(self, rows: DataFrame, **facts: Any) -> TableVersion:
        """Append rows to the table."""
        current = self.version()
        if len(current.folders) >= self.max_writes:
            self._merge_newest(current)
        return self._publish(self._write(rows, "append", facts))

    def replace(self, rows: DataFrame, **facts: Any) -> TableVersion:
        """Overwrite the table. The existing rows stay readable if the write fails."""
        return self._publish(self._write(rows, "replace", facts))

    def compact(self) -> TableVersion:
        """Compact the table into one directory, preserving its rows and ``read_last_write``."""
        current = self.version()
        compacted = self._write(self.read(current).hint("rebalance"), "compact", {})
        return self._publish(
            compacted.but(written=current.written, rows_written=current.rows_written)
        )

    def obsolete_folders(self) -> list[str]:
        """List directories of superseded versions and failed writes, which no new reader needs."""
        current = self.version()
        fs, pattern = resolve_hadoop_path(self.spark, f"{self.path}/_write=*")
        existing = {status.getPath().getName() for status in fs.globStatus(pattern)}
        unreferenced = existing - {*current.folders, *current.written}
        return [f"{self.path}/{folder}" for folder in sorted(unreferenced)]

    def _merge_newest(self, current: TableVersion) -> None:
        """Compact the newest directories, stopping at one larger than their combined size."""
        row_counts = [current.folder_rows.get(folder, 0) for folder in current.folders]
        start = len(row_counts) - 2
        while start > 0 and row_counts[start - 1] <= sum(row_counts[start:]):
            start -= 1
        df = self._scan(current.folders[start:]).hint("rebalance")
        compacted = self._write(df, "compact", {}, keeping=current.folders[:start])
        self._publish(
            compacted.but(written=current.written, rows_written=current.rows_written)
        )

    def _steps(self, since: int, until: TableVersion) -> list[TableVersion]:
        return [self.version(number) for number in range(since + 1, until.number + 1)]

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return empty_table(self.spark, self._stored_schema)
        return (
            self.spark.read.schema(to_ddl(self._stored_schema | {"_write": "string"}))
            .option("basePath", self.path)
            .parquet(*(f"{self.path}/{folder}" for folder in folders))
            .select(*map(exact_column, self._stored_schema))
        )

    def _write(
        self,
        rows: DataFrame,
        action: str,
        facts: dict[str, Any],
        keeping: Sequence[str] = (),
    ) -> TableVersion:
        """Write the rows to a new directory and return the uncommitted version."""
        current = self.version()
        version_number = current.number + 1
        folder = f"_write={version_number:06d}-{uuid.uuid4().hex[:12]}"
        rows, is_live = self._prepare(rows, version_number)
        if current.partition_by:
            # Rebalance to write few files per partition, while AQE splits the large partitions.
            rows = rows.hint("rebalance", *current.partition_by)

        # Collect metrics in the write stage itself, where Spark counts a retried task only once.
        observation = Observation()
        aggregates = {
            name: value for name, value in facts.items() if isinstance(value, Column)
        }
        aggregates |= {"_stored": count("*"), "_live": count_if(is_live)}
        conform_to_schema(
            rows.observe(observation, *aliased(aggregates)), self._stored_schema
        ).write.parquet(
            f"{self.path}/{folder}",
            partitionBy=list(current.partition_by),
            compression=HIGH_COMPRESSION_CODEC,
        )

        metrics = observation.get
        rows_stored = metrics.pop("_stored")
        rows_written = metrics.pop("_live")
        written_folders = [folder] if rows_stored else []
        is_incremental = action not in ("replace", "compact")
        keeping = current.folders if is_incremental else keeping
        retained = {name: current.folder_rows.get(name, 0) for name in keeping}
        return current.but(
            schema=self.schema,
            number=version_number,
            action=action,
            rows_written=rows_written,
            rows_stored=rows_stored
            + (current.rows_stored if is_incremental else sum(retained.values())),
            written=written_folders,
            folders=[*retained, *written_folders],
            folder_rows=retained | dict.fromkeys(written_folders, rows_stored),
            facts=current.facts | facts | metrics,
        )

    def _prepare(
        self, rows: DataFrame, version_number: int
    ) -> tuple[DataFrame, Column]:
        """Return the rows to write for this version and a predicate matching the visible ones."""
        return rows, lit(True)

    def _publish(self, version: TableVersion) -> TableVersion:
        self._notes.write(version.number, dataclasses.asdict(version))
        return version


class KeyedTable(Table):
    """A merge-on-read table whose upsert cost is proportional to the size of the change.

    An upsert only appends rows, and reads return the latest version of each key. A key may have
    several rows, which are replaced together. Keys must not be null. The table is compacted after
    ``max_writes`` writes to keep reads cheap.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        max_writes: int = 24,
    ):
        super().__init__(spark, path, schema, max_writes=max_writes)
        self.keys = list(keys)
        self._stored_schema = schema | {"_version": "bigint", "_removed": "boolean"}
        self._unwritten = TableVersion(schema, keys=self.keys)

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read the latest rows for each key, excluding tombstones."""
        version = version or self.version()
        folders = version.folders
        df = self._scan(folders)
        if len(folders) > 1 and should_prefilter(self.spark, version.rows_stored):
            duplicate_filter = SplitBlockBloomFilter.of_repeats(df.select(*self.keys))
            latest_df = self._newest(duplicate_filter.caught(df, self.keys))
            df = duplicate_filter.passed(df, self.keys).unionByName(latest_df)
        elif len(folders) > 1:
            updates_by_key = self._scan(folders[1:]).groupBy(*self.keys)
            df = df.join(
                updates_by_key.agg(F.max("_version").alias("_newest")),
                self.keys,
                "left",
            )
            df = df.filter(col("_version") >= zero_if_null("_newest"))
        return self._live(df)

    def lookup(
        self, lookup_df: DataFrame, version: TableVersion | None = None
    ) -> DataFrame:
        """Return rows matching the keys in ``lookup_df``. With few keys, no others are shuffled."""
        version = version or self.version()
        keys_df = lookup_df.select(*self.keys).distinct()
        df = self._scan(version.folders)
        key_types_match = keys_df.dtypes == df.select(*self.keys).dtypes
        if key_types_match and should_prefilter(self.spark, version.rows_stored):
            # Spark would push a semi-join, and therefore its shuffle, below the Bloom filter.
            df = (
                SplitBlockBloomFilter.of(keys_df)
                .caught(df, self.keys)
                .join(keys_df, self.keys)
            )
        else:
            df = df.join(keys_df, self.keys, "left_semi")
        return self._live(self._newest(df) if len(version.folders) > 1 else df)

    def stored_keys(self, version: TableVersion) -> DataFrame:
        """Return the key of every stored row, including superseded rows and tombstones."""
        return self._scan(version.folders).select(*self.keys)

    def read_last_write(self) -> DataFrame:
        """Read the rows stored by the latest write, excluding tombstones."""
        return self._live(super().read_last_write())

    def upsert(
        self, rows: DataFrame, removing: Column | None = None, **facts: Any
    ) -> TableVersion:
        """Upsert ``rows``, replacing all existing rows with the same keys.

        A row matching ``removing`` is written as a tombstone: it supersedes older rows with its
        key, but is not visible to readers.
        """
        if len(self.version().folders) >= self.max_writes:
            self.compact()
        if removing is not None:
            rows = rows.withColumn("_removed", is_true(removing))
        return self._publish(self._write(rows, "upsert", facts))

    def changes_between(self, since: TableVersion, until: TableVersion) -> DataFrame:
        """Return every row added or removed after ``since``, up to and including ``until``."""
        versions = self._steps(since.number, until)
        if any(version.action == "replace" for version in versions):
            return self.read(since).unionByName(self.read(until))
        written_df = self._scan(_get_written_folders(versions))
        return self.lookup(written_df, since).unionByName(self._live(written_df))

    def _prepare(
        self, rows: DataFrame, version_number: int
    ) -> tuple[DataFrame, Column]:
        is_removed = col("_removed") if "_removed" in rows.columns else lit(False)
        return (
            rows.withColumns({"_version": lit(version_number), "_removed": is_removed}),
            ~is_removed,
        )

    def _newest(self, df: DataFrame) -> DataFrame:
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_newest", latest_version)
            .filter("_version = _newest")
            .drop("_newest")
        )

    def _live(self, df: DataFrame) -> DataFrame:
        return df.filter(~col("_removed")).select(*self.schema)


def _get_written_folders(versions: Sequence[TableVersion]) -> list[str]:
    return [
        folder
        for version in versions
        if version.action != "compact"
        for folder in version.written
    ]


def open_table(spark: SparkSession, path: str) -> Table:
    """Open an existing table using the schema and keys of its latest version."""
    version = Table(spark, path, {}).version()
    if not version.number:
        raise FileNotFoundError(f"There is no table at {path}")
    if version.keys:
        return KeyedTable(spark, path, version.schema, version.keys)
    return Table(spark, path, version.schema)
