"""Maintain the silver table by full rebuild, watermark-based append, or upsert.

The two incremental jobs process the rows appended to bronze since their last run. These are usually
all newer than the stored ``_ingested_at`` watermark. Late-arriving rows, at or before the
watermark, are still placed correctly in arrival order.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, isnotnull, lit

from ticketmill.cleaning import identity
from ticketmill.cleaning.tickets import Cleaner, input_counts, repair_counts
from ticketmill.functions.columns import aliased, timestamp_ntz_literal
from ticketmill.functions.times import format_year_month
from ticketmill.operators.dedup import last_per_key
from ticketmill.operators.sieve import SplitBlockBloomFilter, should_prefilter
from ticketmill.schemas import (
    ARRIVAL_ORDER,
    BRONZE_SCHEMA,
    SILVER_SCHEMA,
    STORED_ORDER,
    add_missing_columns,
)
from ticketmill.scratch import short_lived_scratch
from ticketmill.session import run_in_parallel, utc_now
from ticketmill.sources.run_log import Run
from ticketmill.sources.tables import KeyedTable, Table, TableVersion
from ticketmill.sources.warehouse import (
    BRONZE_TABLE,
    LATEST_SILVER_TABLE,
    SILVER_TABLE,
    SilverSettings,
    Warehouse,
)

# Cleaning rules in execution order, each with its description and the metric for the rule log.
SILVER_RULES = {
    "remove_junk": ("Drop test and system entries", "junk_removed"),
    "dedup_rows": ("Keep one record per ticket id", "ticket_id_duplicates"),
    "fix_null_ids": (
        "Give tickets without an id a synthetic one",
        "null_ticket_ids_fixed",
    ),
    "fix_encoding": ("Restore garbled punctuation", "rows_out"),
    "fix_category_swaps": (
        "Move descriptions out of the category",
        "category_swaps_fixed",
    ),
    "normalize_categories": ("Bring categories to ten labels", "rows_out"),
    "normalize_priorities": ("Bring priorities to four levels", "rows_out"),
    "parse_dates": ("Read times from their mixed formats", "rows_out"),
    "clean_costs": ("Read costs, without placeholders and negatives", "rows_out"),
    "clean_sla": ("Read SLA hours, without sentinels", "rows_out"),
    "normalize_submitters": ("Spell each submitter's name one way", "rows_out"),
    "clean_status": ("Clear placeholder statuses", "rows_out"),
    "clean_building": ("Clear placeholder buildings", "rows_out"),
    "validate_temporal": (
        "Flag tickets resolved before their creation",
        "temporal_anomalies",
    ),
    "compute_derived": (
        "Derive resolution hours, breach and resolved flags",
        "rows_out",
    ),
}

_LATE_ROWS_METRIC = "rows_behind_watermark"


class _Checkpoint(NamedTuple):
    """Incremental processing state for a silver table, committed with the table's rows."""

    watermark: str | None = None
    bronze_version: int = 0
    last_synthetic_no: int = 0
    keep_missing_ids: bool = False

    @classmethod
    def of(cls, silver: Table) -> _Checkpoint:
        """Return the stored checkpoint, or an empty one if no bronze version is recorded."""
        metadata = silver.facts
        return (
            cls(*map(metadata.get, cls._fields))
            if metadata.get("bronze_version")
            else cls()
        )

    def is_late(self) -> Column:
        """Return whether a bronze row was ingested at or before the watermark."""
        return col("_ingested_at") <= timestamp_ntz_literal(self.watermark)


def rebuild_silver(warehouse: Warehouse, cleaner: Cleaner) -> int:
    """Overwrite silver with the cleaned bronze rows and return the number of rows written."""
    with warehouse.log.run("silver") as run:
        _rebuild(warehouse, run, cleaner)
        warehouse.remember(SilverSettings("rebuild", cleaner.keep_missing_ids))
        return run.rows_out


def store_silver(warehouse: Warehouse, tickets: DataFrame) -> int:
    """Overwrite silver with tickets already cleaned from an external bronze source."""
    new_version = _write_tickets(warehouse.silver.replace, tickets, _Checkpoint())
    warehouse.remember(SilverSettings())
    return new_version.rows_written


def extend_silver(
    warehouse: Warehouse, cleaner: Cleaner, load_no: int | None = None
) -> int:
    """Append tickets from the new bronze rows and return the number of rows written.

    The result matches a full rebuild: new rows are deduplicated against existing ids, and the
    synthetic id sequence continues. Late-arriving rows trigger a rebuild only if they could replace
    or renumber an existing ticket. The checkpoint is committed with the rows, so an interrupted run
    is safe to retry. Written rows are tagged with ``load_no``.
    """
    rows_written = catch_up_with_bronze(warehouse, cleaner, load_no)
    warehouse.remember(SilverSettings("extend", cleaner.keep_missing_ids))
    return rows_written


def catch_up_with_bronze(
    warehouse: Warehouse, cleaner: Cleaner, load_no: int | None = None
) -> int:
    """Update silver like :func:`extend_silver`, without switching the active silver table."""
    silver = warehouse.silver
    with warehouse.log.run("silver") as run, short_lived_scratch(warehouse.spark):
        prev_checkpoint = _Checkpoint.of(silver)
        if (
            not prev_checkpoint.bronze_version
            or prev_checkpoint.keep_missing_ids != cleaner.keep_missing_ids
        ):
            return _rebuild(warehouse, run, cleaner, load_no)
        records, checkpoint = _read_new_records(run, warehouse.bronze, prev_checkpoint)
        if not run.rows_in:
            return _record_run_metrics(run, SILVER_TABLE)

        existing_ids = identity.get_original_ids(silver.read())
        if run.details[_LATE_ROWS_METRIC] and _could_affect_existing_ids(
            records.filter(prev_checkpoint.is_late()), existing_ids
        ):
            return _rebuild(warehouse, run, cleaner, load_no)
        is_small_batch = silver.dwarfs(run.rows_in)
        use_prefilter = not is_small_batch and should_prefilter(
            warehouse.spark, run.rows_in
        )
        duplicate_filter = (
            identity.find_duplicate_ids(records, existing_ids)
            if use_prefilter
            else None
        )
        deduplicate = partial(
            identity.first_of_each_new_id,
            taken=existing_ids,
            are_few=is_small_batch,
            repeats=duplicate_filter,
        )
        tickets = cleaner.to_silver(records, deduplicate, checkpoint.last_synthetic_no)
        return _record_run_metrics(
            run,
            SILVER_TABLE,
            _write_tickets(silver.append, tickets, checkpoint, load_no),
        )


def get_latest_silver_table(warehouse: Warehouse) -> KeyedTable:
    """Return the silver table that holds each ticket's latest export and ``_versions`` count.

    ``_is_synthetic`` is part of the key, so a real id never overwrites an identical synthetic id.
    """
    arrival_schema = {name: BRONZE_SCHEMA[name] for name in ARRIVAL_ORDER}
    schema = (
        SILVER_SCHEMA
        | arrival_schema
        | {"_is_synthetic": "boolean", "_versions": "bigint"}
    )
    return warehouse.keyed_table(
        LATEST_SILVER_TABLE, schema, ["ticket_id", "_is_synthetic"]
    )


def upsert_silver(
    warehouse: Warehouse, cleaner: Cleaner, load_no: int | None = None
) -> int:
    """Upsert the new bronze rows into the table returned by :func:`get_latest_silver_table`.

    A ticket's latest export replaces its existing row; an older, late-arriving export only
    increments ``_versions``. Each record without an id is a separate ticket, and late ones get the
    next synthetic id so that existing ids stay stable. Returns the number of tickets written.
    """
    silver = get_latest_silver_table(warehouse)
    with warehouse.log.run("silver") as run, short_lived_scratch(warehouse.spark):
        prev_checkpoint = _Checkpoint.of(silver)
        records, checkpoint = _read_new_records(run, warehouse.bronze, prev_checkpoint)
        new_version = None
        if run.rows_in or not prev_checkpoint.bronze_version:
            records = identity.fill_missing_ids(
                records, STORED_ORDER, checkpoint.last_synthetic_no
            )
            records = records.withColumn("_is_synthetic", isnotnull("_synthetic_no"))
            version = silver.version(None if prev_checkpoint.bronze_version else 0)
            latest_tickets = _get_latest_tickets(run, cleaner, records, silver, version)
            write_fn = (
                silver.upsert if prev_checkpoint.bronze_version else silver.replace
            )
            new_version = _write_tickets(write_fn, latest_tickets, checkpoint, load_no)
        warehouse.remember(SilverSettings("upsert", cleaner.keep_missing_ids))
        return _record_run_metrics(run, LATEST_SILVER_TABLE, new_version)


def find_tickets(
    silver: Table, start: datetime, end: datetime, priority: str
) -> DataFrame:
    """Return the tickets with the given priority created in the range ``[start, end)``.

    Arguments are bound as query parameters, never interpolated into the SQL. If the table is
    partitioned by month, partitions outside the range are pruned.
    """
    return silver.spark.sql(
        """
        SELECT * FROM {silver}
        WHERE _created_month BETWEEN left(:start, 7) AND left(:end, 7)
          AND created_at >= CAST(:start AS TIMESTAMP_NTZ)
          AND created_at < CAST(:end AS TIMESTAMP_NTZ)
          AND priority = :priority
        """,
        args={"start": start.isoformat(), "end": end.isoformat(), "priority": priority},
        silver=silver.read(),
    )


def _rebuild(
    warehouse: Warehouse, run: Run, cleaner: Cleaner, load_no: int | None = None
) -> int:
    version = warehouse.bronze.version()
    bronze = warehouse.bronze.read(version)
    initial_checkpoint = _Checkpoint(
        bronze_version=version.number, keep_missing_ids=cleaner.keep_missing_ids
    )

    def clean_records() -> DataFrame:
        use_prefilter = should_prefilter(warehouse.spark, version.rows_stored)
        duplicate_filter = (
            identity.find_duplicate_ids(bronze) if use_prefilter else None
        )
        deduplicate = partial(
            identity.first_of_each_id, order=STORED_ORDER, repeats=duplicate_filter
        )
        return cleaner.to_silver(bronze, deduplicate)

    with short_lived_scratch(warehouse.spark):
        jobs = [
            partial(
                _record_input_and_advance_watermark, run, bronze, initial_checkpoint
            ),
            clean_records,
        ]
        checkpoint, tickets = run_in_parallel(warehouse.spark, jobs)
        new_version = _write_tickets(
            warehouse.silver.replace, tickets, checkpoint, load_no
        )
    return _record_run_metrics(run, SILVER_TABLE, new_version)


def _read_new_records(
    run: Run, bronze: Table, before: _Checkpoint
) -> tuple[DataFrame, _Checkpoint]:
    """Return the newly appended bronze rows, excluding junk, and the updated checkpoint."""
    version = bronze.version()
    new_records = bronze.read_appended(before.bronze_version, version)
    checkpoint = _record_input_and_advance_watermark(
        run, new_records, before._replace(bronze_version=version.number)
    )
    return identity.drop_junk(new_records), checkpoint


def _could_affect_existing_ids(late_records: DataFrame, taken: DataFrame) -> bool:
    conflicts = late_records.join(taken, "ticket_id", "left_semi")
    return (
        not late_records.filter(identity.is_missing_id())
        .unionByName(conflicts)
        .isEmpty()
    )


def _get_latest_tickets(
    run: Run,
    cleaner: Cleaner,
    records: DataFrame,
    silver: KeyedTable,
    version: TableVersion,
) -> DataFrame:
    """Return the latest row for each ticket in ``records``, with its ``_versions`` count.

    In large loads, new tickets with a single export are cleaned without a shuffle.
    """
    keys = silver.keys

    def merge_with_existing(incoming: DataFrame) -> DataFrame:
        existing = silver.lookup(incoming, version)
        tickets = cleaner.clean(last_per_key(incoming, keys, STORED_ORDER))
        if run.details[_LATE_ROWS_METRIC]:
            combined = tickets.unionByName(
                existing.drop("_versions"), allowMissingColumns=True
            )
            tickets = last_per_key(combined, keys, [*ARRIVAL_ORDER, "_bronze_row_hash"])
        return tickets.join(_count_versions(incoming, existing, keys), keys)

    if not should_prefilter(silver.spark, run.rows_in):
        return merge_with_existing(records)
    duplicate_filter = SplitBlockBloomFilter.of_repeats(
        records.select(*keys).union(silver.stored_keys(version))
    ).stored()
    new_tickets = cleaner.clean(duplicate_filter.passed(records, keys)).withColumn(
        "_versions", lit(1)
    )
    return new_tickets.unionByName(
        merge_with_existing(duplicate_filter.caught(records, keys)),
        allowMissingColumns=True,
    )


def _count_versions(
    records: DataFrame, existing: DataFrame, keys: list[str]
) -> DataFrame:
    """Count the exports of each ticket in ``records`` across the current and previous loads."""
    new_counts = records.select(*keys, lit(1).alias("_versions"))
    combined = new_counts.union(existing.select(*new_counts.columns))
    return combined.groupBy(*keys).agg(F.sum("_versions").alias("_versions"))


def _record_input_and_advance_watermark(
    run: Run, bronze: DataFrame, before: _Checkpoint
) -> _Checkpoint:
    """Record the run's input metrics and return the checkpoint with its watermark advanced."""
    aggregations = input_counts(bronze) | {
        "newest": greatest(
            F.max("_ingested_at"), timestamp_ntz_literal(before.watermark)
        ).cast("string"),
        "late": count_if(before.is_late()),
    }
    input_metrics = bronze.agg(*aliased(aggregations)).first()
    run.rows_in, run.rows_dropped = input_metrics.rows_in, input_metrics.junk_removed
    run.details.setdefault(_LATE_ROWS_METRIC, input_metrics.late)
    return before._replace(watermark=input_metrics.newest)


def _write_tickets(
    write_fn: Callable[..., TableVersion],
    tickets: DataFrame,
    checkpoint: _Checkpoint,
    load_no: int | None = None,
) -> TableVersion:
    """Add audit columns and write the tickets, with repair counts and checkpoint as metadata."""
    audit_columns = {
        "_load_no": coalesce("_load_no", lit(load_no)),
        "_cleaned_at": timestamp_ntz_literal(utc_now()),
        "_created_month": format_year_month(col("created_at")),
    }
    last_synthetic_no = greatest(
        F.max("_synthetic_no"), lit(checkpoint.last_synthetic_no)
    )
    metadata = (
        checkpoint._asdict()
        | {"last_synthetic_no": last_synthetic_no}
        | repair_counts(tickets)
    )
    return write_fn(
        add_missing_columns(tickets, {"_load_no": "int"}).withColumns(audit_columns),
        **metadata,
    )


def _record_run_metrics(
    run: Run, target_table: str, new_version: TableVersion | None = None
) -> int:
    run.rows_out = new_version.rows_written if new_version else 0
    run.rows_deduped = run.rows_in - run.rows_dropped - run.rows_out
    metrics = (new_version.facts if new_version else {}) | {
        "rows_out": run.rows_out,
        "junk_removed": run.rows_dropped,
        "ticket_id_duplicates": run.rows_deduped,
    }
    for rule, (description, metric_name) in SILVER_RULES.items():
        run.details[metric_name] = metrics.get(metric_name, 0)
        run.applied(
            rule, description, BRONZE_TABLE, target_table, run.details[metric_name]
        )
    return run.rows_out
