"""Tests for table storage, the run log and the shared scratch folder."""

import json
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, when

from tests.support.compare import collect_tuples
from ticketmill.scratch import materialize, get_shared_folder
from ticketmill.sources.literals import create_small_df
from ticketmill.sources.notes import JsonLog
from ticketmill.sources.tables import KeyedTable, Table

KEY_VALUE_SCHEMA = {"key": "string", "value": "bigint"}


def pairs(spark, *rows):
    return create_small_df(
        spark,
        [dict(zip(KEY_VALUE_SCHEMA, row, strict=True)) for row in rows],
        KEY_VALUE_SCHEMA,
    )


@pytest.mark.parametrize("partition_by", [[], ["key"]])
def test_append_and_replace(spark, warehouse, partition_by):
    table = warehouse.table("test.pairs", KEY_VALUE_SCHEMA, partition_by)
    assert dict(table.read().dtypes) == KEY_VALUE_SCHEMA
    table.append(pairs(spark, ("a", 1)))
    table.append(pairs(spark))
    table.append(pairs(spark, ("a", 2), (None, 3)))
    snapshot_df = table.read()

    table.replace(pairs(spark))
    assert warehouse.read("test.pairs").isEmpty()
    assert snapshot_df.columns == list(KEY_VALUE_SCHEMA)
    assert collect_tuples(snapshot_df) == [(None, 3), ("a", 1), ("a", 2)]


def test_compaction_merges_small_appends_and_skips_large_folder(spark, tmp_path):
    table = Table(spark, str(tmp_path), {"id": "bigint"}, max_writes=4)
    first_version = table.append(spark.range(0, 100, 1, 1))
    for row_id in range(100, 112):
        assert len(table.append(spark.range(row_id, row_id + 1, 1, 1)).folders) <= 4

    last_version = table.version()
    assert (last_version.folders[0], last_version.rows_stored) == (
        first_version.folders[0],
        112,
    )
    assert collect_tuples(table.read()) == [(row_id,) for row_id in range(112)]
    assert collect_tuples(table.read_appended(first_version.number, last_version)) == [
        (n,) for n in range(100, 112)
    ]
    assert collect_tuples(table.read_last_write()) == [(111,)]


def test_failed_write_leaves_rows_and_metadata_unchanged(spark, warehouse):
    table = warehouse.table("test.pairs", KEY_VALUE_SCHEMA)
    table.replace(
        pairs(spark, ("a", 1), ("b", 7)), load="first", highest=F.max("value")
    )
    failing_key = when(col("id") < 99, "x").otherwise(raise_error("disk on fire"))
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(
            spark.range(100).select(failing_key, "id").toDF(*KEY_VALUE_SCHEMA),
            load="second",
        )
    assert collect_tuples(table.read()) == [("a", 1), ("b", 7)]
    assert table.facts == {"load": "first", "highest": 7}


@pytest.mark.parametrize("max_writes", [2, 24])
def test_upsert_replaces_or_deletes_all_rows_for_key(spark, tmp_path, max_writes):
    table = KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], max_writes)
    start_version = table.replace(
        pairs(spark, ("a", 1), ("a", 2), ("b", 3), ("c", 4), ("d", 5))
    )
    table.upsert(
        pairs(spark, ("a", 6), ("b", -1), ("c", -1)), removing=col("value") < 0
    )
    end_version = table.upsert(pairs(spark, ("c", 7), ("e", 8)))

    assert len(end_version.folders) <= max_writes
    assert collect_tuples(table.read()) == [("a", 6), ("c", 7), ("d", 5), ("e", 8)]
    assert collect_tuples(table.lookup(pairs(spark, ("a", 0), ("a", 0), ("b", 0)))) == [
        ("a", 6)
    ]
    changes_df = table.changes_between(start_version, end_version)
    assert [value for (value,) in collect_tuples(changes_df, "value")] == [
        1,
        2,
        3,
        4,
        6,
        7,
        8,
    ]


def test_read_by_name_uses_table_key_columns(spark, warehouse):
    table = warehouse.keyed_table("test.pairs", KEY_VALUE_SCHEMA, ["key"])
    for value in (1, 2):
        table.upsert(pairs(spark, ("a", value)))
    assert collect_tuples(warehouse.read("test.pairs")) == [("a", 2)]
    with pytest.raises(FileNotFoundError):
        warehouse.read("test.other")


def test_json_log_counts_entries_and_rejects_overwrites(spark, tmp_path):
    log = JsonLog(spark, str(tmp_path / "notes"))
    for entry_number in range(1, 11):
        assert log.count() == entry_number - 1
        log.write(entry_number, {"text": "é"})
    with pytest.raises(FileExistsError):
        log.write(10, {})
    assert log.read(10) == {"text": "é"}


def test_run_log_returns_latest_state_of_each_run(warehouse):
    log = warehouse.log
    with log.run("first") as run:
        assert collect_tuples(log.runs(), "status", "finished_at") == [
            ("RUNNING", None)
        ]
        run.rows_out, run.details = 5, {"files": 2}
        run.applied("copy", "Copy the rows", "here", "there", 5)
    with pytest.raises(KeyError), log.run("second"):
        raise KeyError("lost")

    first, second = sorted(log.runs().collect())
    assert (first.status, first.rows_out, json.loads(first.details)) == (
        "SUCCESS",
        5,
        {"files": 2},
    )
    assert (second.status, second.error_message) == ("FAILED", "'lost'")
    assert first.started_at < first.finished_at <= second.started_at
    assert collect_tuples(
        log.rules().dropna(), "run_id", "rule_name", "rows_affected"
    ) == [(1, "copy", 5)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
