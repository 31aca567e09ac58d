"""Ingestion into the bronze table, deduplicated by row hash."""

from __future__ import annotations

from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    col,
    concat,
    count_if,
    every,
    exists,
    get,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    transform,
    unhex,
    when,
)

from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.functions.columns import zero_if_null, sum_if
from ticketmill.functions.hashes import hash_array
from ticketmill.operators.dedup import get_new_records, get_new_records_prefiltered
from ticketmill.operators.sieve import SplitBlockBloomFilter, should_prefilter
from ticketmill.schemas import ARRIVAL_ORDER, TICKET_FIELDS, Schema
from ticketmill.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    materialize_with_metrics,
    short_lived_scratch,
)
from ticketmill.sources.exports import list_exports, read_exports, scan_hashes
from ticketmill.sources.run_log import Run
from ticketmill.sources.tables import Table
from ticketmill.sources.uploads import explode_records, parse_files
from ticketmill.sources.warehouse import BRONZE_TABLE, Warehouse

BRONZE_RULES = {
    "raw_ingestion": "Store each distinct record once, as text, with its lineage"
}

UPLOAD_LOG = "lineage.uploads"
UPLOAD_OUTCOME_SCHEMA: Schema = {
    "run_id": "bigint",
    "file_name": "string",
    "status": "string",
    "reason": "string",
    "rows_read": "bigint",
    "rows_inserted": "bigint",
    "rows_skipped": "bigint",
}


class _ExportCheckpoint(NamedTuple):
    """Checkpoint of the latest export load, stored alongside the bronze table's data."""

    path: str | None = None
    last_changed: int = 0
    record_count: int = 0


def load_records(
    warehouse: Warehouse, records: DataFrame, source: str = "raw_tickets"
) -> int:
    """Append records that are not already in bronze and return the number inserted.

    ``records`` has the ticket fields, ``source_file``, ``record_no`` and ``delivered_at``. The load
    is idempotent. ``source`` identifies the input in the rule log.
    """
    with warehouse.log.run("bronze") as run:
        run.rows_in = records.count()
        _append_new_records(
            warehouse, run, add_bronze_columns(records), run.rows_in, source
        )
        return run.rows_out


def load_exports(
    warehouse: Warehouse, path: str, one_line_records: bool = False
) -> int:
    """Read a CSV export or directory with :func:`read_exports` and load it like :func:`load_records`.

    Columns may be in any order. Extra columns are included in the row hash but are not stored.

    A directory usually still contains the previous load's files. Their records are reread and
    compared with bronze, but are not materialized if that load was large and none of them is new.
    """
    spark = warehouse.spark
    with warehouse.log.run("bronze") as run, short_lived_scratch(spark):
        file_mtimes = list_exports(spark, path)
        pending_files, skipped_count = _skip_loaded_files(
            warehouse.bronze, path, file_mtimes, one_line_records
        )
        exports = read_exports(
            spark, path, one_line_records=one_line_records, among=pending_files
        )
        run.rows_in = skipped_count + exports.count
        incoming = add_bronze_columns(exports.records, col("row_hash"))
        checkpoint = _ExportCheckpoint(
            path, max(file_mtimes.values(), default=0), run.rows_in
        )
        _append_new_records(
            warehouse,
            run,
            incoming,
            exports.count,
            path,
            last_exports=checkpoint._asdict(),
        )
        return run.rows_out


def load_uploads(
    warehouse: Warehouse, files: DataFrame, source: str = "ticket_files"
) -> DataFrame:
    """Append uploaded files to bronze and return each file's logged outcome.

    A file is rejected entirely if it lacks a ticket field or has a record with more fields than its
    header; the other files still load. The row hash covers all business columns in the record's
    source file, but only the ticket fields are stored.
    """
    upload_log = warehouse.table(UPLOAD_LOG, UPLOAD_OUTCOME_SCHEMA)
    is_rejected = isnotnull("reason")
    with warehouse.log.run("bronze") as run:
        validated_files, counts = materialize_with_metrics(
            parse_files(files).withColumns(
                {"rows_read": size("records"), "reason": _rejection_reason()}
            ),
            HIGH_COMPRESSION_CODEC,
            rows_read=zero_if_null(F.sum("rows_read")),
            rows_refused=sum_if(is_rejected, "rows_read"),
            files_refused=count_if(is_rejected),
        )
        run.rows_in, run.rows_dropped = counts["rows_read"], counts["rows_refused"]
        run.details["files_refused"] = counts["files_refused"]
        incoming = _add_upload_metadata(validated_files.filter(~is_rejected))
        _append_new_records(warehouse, run, incoming, run.rows_in, source)

        outcomes = _build_upload_outcomes(
            validated_files, warehouse.bronze.read_last_write()
        )
        upload_log.append(outcomes.withColumn("run_id", lit(run.run_id)))
    return upload_log.read_last_write()


def _skip_loaded_files(
    bronze: Table, path: str, file_mtimes: dict[str, int], one_line_records: bool
) -> tuple[set[str] | None, int]:
    """Return the files to load (None for all) and the number of records in the skipped files.

    Modification times only identify candidates to skip. Row hashes confirm they are already loaded.
    """
    checkpoint = _ExportCheckpoint(**bronze.facts.get("last_exports", {}))
    old_files = {
        file for file, mtime in file_mtimes.items() if mtime <= checkpoint.last_changed
    }
    was_large_load = should_prefilter(bronze.spark, checkpoint.record_count)
    if (
        checkpoint.path != path
        or not old_files
        or not was_large_load
        or bronze.dwarfs(checkpoint.record_count)
    ):
        return None, 0
    hashes = scan_hashes(bronze.spark, path, one_line_records, old_files).toDF(
        "_row_hash"
    )
    comparison = _compare_hashes(hashes, bronze.read())
    new_count, record_count = comparison.agg(
        count_if("is_new"), zero_if_null(F.sum("offered"))
    ).first()
    return (None, 0) if new_count else (file_mtimes.keys() - old_files, record_count)


def _append_new_records(
    warehouse: Warehouse,
    run: Run,
    incoming: DataFrame,
    row_count: int,
    source: str,
    **metadata: Any,
) -> None:
    bronze = warehouse.bronze
    with short_lived_scratch(warehouse.spark):
        run.rows_out = bronze.append(
            _filter_new_records(bronze, incoming, row_count), **metadata
        ).rows_written
    run.rows_deduped = run.rows_in - run.rows_dropped - run.rows_out
    run.details |= {
        "source": source,
        "rows_read": run.rows_in,
        "rows_inserted": run.rows_out,
        "rows_skipped": run.rows_deduped,
    }
    for rule, description in BRONZE_RULES.items():
        run.applied(rule, description, source, BRONZE_TABLE, run.rows_out)


def _filter_new_records(
    bronze: Table, incoming: DataFrame, row_count: int
) -> DataFrame:
    """Return the first record for each new row hash. Large loads shuffle mostly just the hashes.

    If bronze is much larger than the batch, it is prefiltered to hashes that may be in the batch.
    """
    key = "_row_hash"
    existing = bronze.read()
    is_small_batch = bronze.dwarfs(row_count)
    existing_count = bronze.version().rows_stored
    if is_small_batch or not should_prefilter(
        bronze.spark, max(row_count, existing_count)
    ):
        return get_new_records(incoming, existing, key, ARRIVAL_ORDER, is_small_batch)
    if existing_count > 2 * row_count:
        incoming_filter = SplitBlockBloomFilter.of(incoming.select(key))
        existing = materialize(
            incoming_filter.caught(existing.select(key), [key]), HIGH_COMPRESSION_CODEC
        )
    if existing_count:
        new_hash_filter = SplitBlockBloomFilter.of(
            _new_hashes(incoming, existing)
        ).stored()
        incoming = new_hash_filter.caught(incoming, [key])
        if new_hash_filter.is_known_empty:
            return incoming
    duplicate_filter = SplitBlockBloomFilter.of_repeats(
        incoming.select(key).union(existing.select(key))
    ).stored()
    return get_new_records_prefiltered(
        incoming, existing, key, ARRIVAL_ORDER, duplicate_filter
    )


def _compare_hashes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return each binary hash (``packed``) with ``is_new`` and its incoming row count (``offered``).

    Hashes are compared as binary, which is half the size of their hex encoding.
    """
    binary_hash = unhex("_row_hash").alias("packed")
    all_hashes = incoming.select(binary_hash, lit(True).alias("is_offered")).union(
        existing.select(binary_hash, lit(False))
    )
    return all_hashes.groupBy("packed").agg(
        every("is_offered").alias("is_new"), count_if("is_offered").alias("offered")
    )


def _new_hashes(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    return (
        _compare_hashes(incoming, existing)
        .filter("is_new")
        .select(lower(F.hex("packed")))
    )


def _rejection_reason() -> Column:
    """Return the reason a parsed file fails validation, or null if it is valid."""
    missing_cols = array_except(lit(list(TICKET_FIELDS)), "header")
    has_extra_fields = exists("records", lambda fields: size(fields) > size("header"))
    return when(
        size(missing_cols) > 0,
        concat(lit("Missing columns: "), array_join(missing_cols, ", ")),
    ).when(has_extra_fields, "A record has more fields than the header")


def _add_upload_metadata(parsed_files: DataFrame) -> DataFrame:
    padded_fields = transform("header", lambda name, i: get("fields", i))
    business_fields = F.filter(
        padded_fields, lambda field, i: ~get("header", i).startswith("_")
    )
    records = explode_records(parsed_files).withColumnRenamed(
        "file_name", "source_file"
    )
    return add_bronze_columns(records, hash_array(business_fields))


def _build_upload_outcomes(
    validated_files: DataFrame, inserted: DataFrame
) -> DataFrame:
    join_keys = ["file_name", "delivered_at"]
    counts = (
        inserted.groupBy("_source_file", "_ingested_at")
        .count()
        .toDF(*join_keys, "inserted")
    )
    is_loaded = isnull("reason")
    rows_inserted = zero_if_null("inserted")
    return validated_files.join(counts, join_keys, "left").withColumns(
        {
            "status": when(is_loaded, "SUCCESS").otherwise("FAILED"),
            "rows_inserted": rows_inserted,
            "rows_skipped": when(is_loaded, col("rows_read") - rows_inserted).otherwise(
                0
            ),
        }
    )
