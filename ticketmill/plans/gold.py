"""Maintain the gold tables by full rebuild, incremental refresh, or replay of recent weeks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, equal_null, isnotnull, isnull, lit, struct, when

from ticketmill.analytics.gold import GOLD_MODELS, VOLUME_TRENDS, GoldModel
from ticketmill.functions.columns import timestamp_ntz_literal
from ticketmill.functions.times import FIRST_WEEKDAY, get_week_start_date
from ticketmill.operators.sieve import SplitBlockBloomFilter
from ticketmill.scratch import HIGH_COMPRESSION_CODEC, materialize, short_lived_scratch
from ticketmill.session import run_in_parallel, utc_now
from ticketmill.sources.run_log import Run
from ticketmill.sources.tables import KeyedTable, TableVersion
from ticketmill.sources.warehouse import SILVER_TABLE, Warehouse, exclude_deleted


def get_gold_table(warehouse: Warehouse, model: GoldModel) -> KeyedTable:
    """Return a model's table, with audit columns for refresh time, load number and replay date."""
    audit_schema = {
        "_refreshed_at": "timestamp_ntz",
        "_load_no": "int",
        "_replayed_on": "date",
    }
    return warehouse.keyed_table(model.table, model.schema | audit_schema, model.keys)


def gold_models(
    warehouse: Warehouse, first_weekday: str | None = None
) -> list[GoldModel]:
    """Return the standard models. ``first_weekday`` defaults to that of the stored trend table."""
    weekday = first_weekday or _get_stored_first_weekday(warehouse)
    return [
        replace(model, first_weekday=weekday) if "week_start" in model.keys else model
        for model in GOLD_MODELS
    ]


def refresh_gold(
    warehouse: Warehouse, first_weekday: str | None = None
) -> dict[str, int]:
    """Refresh the gold tables incrementally if silver tracks changes; otherwise rebuild them."""
    tracks_changes = isinstance(warehouse.kept_silver(), KeyedTable)
    job = refresh_changed_groups if tracks_changes else rebuild_gold
    return job(warehouse, models=gold_models(warehouse, first_weekday))


def rebuild_gold(
    warehouse: Warehouse,
    models: Sequence[GoldModel] = (),
    loaded_before: date | None = None,
) -> dict[str, int]:
    """Rebuild the gold tables from the stored tickets and return the rows written per table.

    If ``loaded_before`` is set, only tickets ingested before that date are included.
    """
    models = models or gold_models(warehouse)
    with warehouse.log.run("gold") as run:
        silver, source_table = warehouse.tickets(), warehouse.settings.silver_table
        if loaded_before:
            silver = silver.filter(
                col("_ingested_at") < timestamp_ntz_literal(loaded_before)
            )
        use_stored_count = source_table == SILVER_TABLE and not loaded_before
        run.rows_in = (
            warehouse.silver.version().rows_stored
            if use_stored_count
            else silver.count()
        )

        def rebuild_model(model: GoldModel) -> int:
            rows = _stamp(model.build(silver))
            metadata = _get_model_dependencies(model, source_table) | {
                "silver_version": 0
            }
            return (
                get_gold_table(warehouse, model).replace(rows, **metadata).rows_written
            )

        row_counts = run_in_parallel(
            warehouse.spark, [partial(rebuild_model, model) for model in models]
        )
        return _record_run_metrics(run, source_table, models, row_counts)


def refresh_changed_groups(
    warehouse: Warehouse, load_no: int | None = None, models: Sequence[GoldModel] = ()
) -> dict[str, int]:
    """Incrementally refresh gold from a silver table maintained by upserts or the change feed.

    Only groups that a ticket entered or left are recomputed. Each is recomputed in full, since
    medians and top categories cannot be updated from deltas. Empty groups are deleted.
    Each table records the last silver version it processed, so the refresh is idempotent.
    """
    models = models or gold_models(warehouse)
    silver = warehouse.kept_silver()
    source_table = warehouse.settings.silver_table
    if not isinstance(silver, KeyedTable):
        raise ValueError(
            f"{source_table} does not record its changes, so gold has to be rebuilt"
        )
    with warehouse.log.run("gold") as run, short_lived_scratch(warehouse.spark):
        version = silver.version()
        tickets = exclude_deleted(silver.read(version))
        run.details["silver_version"] = version.number
        processed_versions = {
            model.table: _get_processed_source_version(warehouse, model, source_table)
            for model in models
        }

        # Unless a refresh failed partway, all tables are at the same version and share this work.
        stale_models = [
            model
            for model in models
            if processed_versions[model.table] not in (0, version.number)
        ]
        changes_by_version = {
            version_no: _get_changed_tickets(silver, version_no, version, stale_models)
            for version_no in {
                processed_versions[model.table] for model in stale_models
            }
        }
        changed_groups = {
            m.table: materialize(
                m.groups(changes_by_version[processed_versions[m.table]])
            )
            for m in stale_models
        }
        affected_tickets = (
            _filter_tickets_by_groups(tickets, stale_models, changed_groups)
            if stale_models
            else None
        )

        def refresh_model(model: GoldModel) -> int:
            table = get_gold_table(warehouse, model)
            metadata = _get_model_dependencies(model, source_table) | {
                "silver_version": version.number
            }
            if not processed_versions[model.table]:
                return table.replace(
                    _stamp(model.build(tickets), load_no), **metadata
                ).rows_written
            if model.table not in changed_groups:
                return 0
            rows = _stamp(
                model.build(affected_tickets, only=changed_groups[model.table]), load_no
            )
            return _replace_groups(table, changed_groups[model.table], rows, **metadata)

        row_counts = run_in_parallel(
            warehouse.spark, [partial(refresh_model, model) for model in models]
        )
        return _record_run_metrics(run, source_table, models, row_counts)


def replay_recent_weeks(
    warehouse: Warehouse, replay_date: date, window_days: int = 7
) -> int:
    """Recompute the weekly trends that overlap the lookback window ending on ``replay_date``.

    This picks up late-arriving tickets ingested on or before that date. Older weeks are left
    unchanged. Returns the number of rows written.
    """
    if (source_table := warehouse.settings.silver_table) != SILVER_TABLE:
        raise ValueError(f"The trends follow {source_table}, late tickets included")
    model = replace(VOLUME_TRENDS, first_weekday=_get_stored_first_weekday(warehouse))
    first_day = get_week_start_date(
        replay_date - timedelta(days=window_days), model.first_weekday
    )
    last_day = get_week_start_date(replay_date, model.first_weekday) + timedelta(days=6)
    table = get_gold_table(warehouse, model)
    with warehouse.log.run("replay") as run:
        run.details = {"day": replay_date, "first_day": first_day, "last_day": last_day}
        tickets = warehouse.silver.read().filter(
            col("_created_month").between(f"{first_day:%Y-%m}", f"{last_day:%Y-%m}")
            & col("created_at").cast("date").between(first_day, last_day)
            & (col("_ingested_at").cast("date") <= replay_date)
        )
        stale_groups = table.read().filter(
            col("week_start").between(first_day, last_day)
        )
        rows = _stamp(model.build(tickets), replayed_on=replay_date)
        run.rows_out = _replace_groups(table, stale_groups, rows)
        return run.rows_out


def compare_versions(
    before: DataFrame, after: DataFrame, model: GoldModel
) -> DataFrame:
    """Return the keys, ``change``, ``before`` and ``after`` of each group whose metrics differ."""
    metrics = struct(*(name for name in model.schema if name not in model.keys))
    joined = before.select(*model.keys, metrics.alias("before")).join(
        after.select(*model.keys, metrics.alias("after")), list(model.keys), "full"
    )
    change_type = when(isnull("before"), "added").when(isnull("after"), "removed")
    changed_groups = joined.filter(~equal_null("before", "after"))
    return changed_groups.withColumn("change", change_type.otherwise("changed"))


def _get_stored_first_weekday(warehouse: Warehouse) -> str:
    return get_gold_table(warehouse, VOLUME_TRENDS).facts.get(
        "first_weekday", FIRST_WEEKDAY
    )


def _get_model_dependencies(model: GoldModel, source_table: str) -> dict[str, Any]:
    """Return the settings a table's groups depend on. Changing any requires a full rebuild."""
    return {"silver_table": source_table, "first_weekday": model.first_weekday}


def _get_processed_source_version(
    warehouse: Warehouse, model: GoldModel, source_table: str
) -> int:
    """Return the last source version a gold table processed, or 0 if its dependencies differ."""
    metadata = get_gold_table(warehouse, model).facts
    return (
        metadata["silver_version"]
        if _get_model_dependencies(model, source_table).items() <= metadata.items()
        else 0
    )


def _get_changed_tickets(
    silver: KeyedTable,
    start_version: int,
    end_version: TableVersion,
    models: Sequence[GoldModel],
) -> DataFrame:
    """Return the rows added to or removed from silver, with only the columns used for grouping."""
    grouping_columns = sorted(
        {name for model in models for name in model.deciding_columns}
    )
    changes = exclude_deleted(
        silver.changes_between(silver.version(start_version), end_version)
    )
    return materialize(changes.select(*grouping_columns), HIGH_COMPRESSION_CODEC)


def _filter_tickets_by_groups(
    tickets: DataFrame, models: Sequence[GoldModel], groups: dict[str, DataFrame]
) -> DataFrame:
    """Return the tickets in any of the given groups, scanning silver once for all models.

    Bloom filters avoid shuffling the tickets, at the cost of a few false positives.
    """
    required_columns = sorted(
        {name for model in models for name in (*model.deciding_columns, *model.reads)}
    )
    tickets = tickets.select(*required_columns, lit(False).alias("is_wanted"))
    for model in models:
        bloom_filter = SplitBlockBloomFilter.of(
            groups[model.table].select(struct(*model.keys))
        )
        flagged = bloom_filter.mark(tickets, [model.group()], "is_caught")
        is_candidate = col("is_wanted") | (col("is_caught") & isnotnull(model.requires))
        tickets = flagged.select(*required_columns, is_candidate.alias("is_wanted"))
    return materialize(
        tickets.filter("is_wanted").drop("is_wanted"), HIGH_COMPRESSION_CODEC
    )


def _replace_groups(
    table: KeyedTable, groups: DataFrame, rows: DataFrame, **facts: Any
) -> int:
    """Upsert the recomputed rows and delete any of ``groups`` that have no recomputed row."""
    deletes = groups.select(*table.keys, lit(True).alias("is_outdated"))
    changes = rows.unionByName(deletes, allowMissingColumns=True)
    return table.upsert(changes, removing=col("is_outdated"), **facts).rows_written


def _stamp(
    rows: DataFrame, load_no: int | None = None, replayed_on: date | None = None
) -> DataFrame:
    return rows.withColumns(
        {
            "_refreshed_at": timestamp_ntz_literal(utc_now()),
            "_load_no": lit(load_no),
            "_replayed_on": lit(replayed_on),
        }
    )


def _record_run_metrics(
    run: Run, source_table: str, models: Sequence[GoldModel], row_counts: Sequence[int]
) -> dict[str, int]:
    counts_by_table = {}
    for model, row_count in zip(models, row_counts, strict=True):
        run.applied(model.rule, model.description, source_table, model.table, row_count)
        counts_by_table[model.table] = row_count
    run.rows_out = sum(row_counts)
    run.details |= counts_by_table
    return counts_by_table
