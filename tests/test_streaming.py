"""Tests for the streaming jobs: restarts, crash recovery, duplicates and late-arriving data."""

from datetime import date
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.compare import collect_tuples
from tests.support.tables import arrow_table, at, change, input_table, record
from ticketmill.scratch import materialize
from ticketmill.sources.datasets import stream_input
from ticketmill.sources.warehouse import Warehouse
from ticketmill.streaming.changes import OverdueStream, WorkloadStream
from ticketmill.streaming.deliveries import BronzeStream, VolumeStream
from ticketmill.streaming.job import StreamJob
from ticketmill.streaming.spend import SpendStream


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that appends rows to a stream and runs a job until it has caught up.

    The job resumes from its checkpoint. If ``crash_after`` is set, the first attempt fails
    right after that table commits the batch.
    """
    source_dir = tmp_path / "stream"
    file_counter = count()
    source_dir.mkdir()

    def run(job, table_name, *rows, crash_after=None):
        numbered_rows = ({"record_no": index} | row for index, row in enumerate(rows))
        pq.write_table(
            arrow_table(table_name, numbered_rows),
            source_dir / f"{next(file_counter)}.parquet",
        )
        stream_df = stream_input(spark, str(source_dir), table_name)
        if crash_after:
            publish = crash_after._publish
            with pytest.MonkeyPatch.context() as patch, pytest.raises(
                StreamingQueryException
            ):
                patch.setattr(
                    crash_after,
                    "_publish",
                    lambda version: simulate_crash(publish(version)),
                )
                job.start(stream_df).awaitTermination()
        job.start(stream_df).awaitTermination()

    return run


def simulate_crash(version):
    raise OSError(f"Lost the machine after version {version.number}")


def test_bronze_deduplicates_and_partitions_by_first_ingest_date(
    spark, tmp_path, deliver
):
    job = BronzeStream(
        Warehouse(spark, str(tmp_path / "warehouse"), divide_by_date=True)
    )
    bronze = job.warehouse.bronze
    deliver(job, "raw_tickets", record("1", "2024-03-06"))
    second_batch = record("1", "2026-01-01"), record("2", "2026-01-01")
    deliver(job, "raw_tickets", *second_batch, crash_after=bronze)

    assert collect_tuples(bronze.read(), "ticket_id", "_ingest_date") == [
        ("1", date(2024, 3, 6)),
        ("2", date(2026, 1, 1)),
    ]
    assert all("/_ingest_date=" in file for file in bronze.read().inputFiles())


def test_job_with_trigger_interval_stays_active(spark, warehouse, tmp_path):
    source_dir = tmp_path / "stream"
    staging_file = tmp_path / "draft"
    source_dir.mkdir()
    stream_df = stream_input(spark, str(source_dir), "raw_tickets")
    query = BronzeStream(warehouse).start(stream_df, interval="200 milliseconds")
    try:
        for ticket_id in "12":
            pq.write_table(
                arrow_table("raw_tickets", [record(ticket_id, record_no=1)]),
                staging_file,
            )
            staging_file.rename(source_dir / f"{ticket_id}.parquet")
            query.processAllAvailable()
        assert query.isActive
        # The previous call can return early if its file listing began just before the file arrived.
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_tuples(warehouse.bronze.read(), "ticket_id") == [("1",), ("2",)]


def test_weekly_volume_deduplicates_tickets_and_separates_late_arrivals(
    warehouse, deliver
):
    job = VolumeStream(warehouse)
    mistyped_year = record("2", created_at="2099-01-06")
    deliver(
        job, "raw_tickets", record("1"), mistyped_year, record("3", category="test")
    )
    deliver(
        job,
        "raw_tickets",
        record("1", "2024-03-07", cost="999"),
        record("3", "2024-03-18 23:59:59", status="Open"),
        record("4", "2024-03-19"),
        crash_after=job.weekly,
    )
    assert collect_tuples(job.weekly.read()) == [
        (date(2024, 3, 5), "HVAC", 2, 1, 200, 1),
        (date(2099, 1, 6), "HVAC", 1, 1, 100, 0),
    ]
    assert collect_tuples(job.late.read(), "ticket_id") == [("4",)]


def test_workload_applies_reassignments_and_ignores_stale_changes(warehouse, deliver):
    job = WorkloadStream(warehouse)
    deliver(
        job,
        "ticket_changes",
        change(1, "1", "I", "2024-05-01", assigned_to="A", priority="crit"),
        change(2, "2", "I", "2024-05-01", assigned_to="A"),
        change(3, "3", "D", "2024-05-03"),
    )
    assert collect_tuples(job.vendors.read()) == [("A", 2, 1, 0, 200)]
    deliver(
        job,
        "ticket_changes",
        change(4, "1", "U", "2024-05-04", assigned_to="B", status="closed", cost="7"),
        change(5, "2", "D", "2024-05-04"),
        change(6, "3", "I", "2024-05-02", assigned_to="A"),
        crash_after=job.vendors,
    )
    assert collect_tuples(job.vendors.read()) == [("B", 0, 0, 1, 7)]


def test_alerts_fire_for_inactive_tickets_and_are_corrected_by_late_changes(
    warehouse, deliver
):
    job = OverdueStream(warehouse)
    deliver(
        job, "ticket_changes", *(change(int(id), id, "I", "2024-05-01") for id in "123")
    )
    deliver(job, "ticket_changes", change(4, "other", "U", "2024-05-02"))
    assert job.alerts.read().isEmpty()
    assert warehouse.read("live.running_clocks").count() == 3

    deliver(
        job,
        "ticket_changes",
        change(5, "other", "U", "2024-05-09"),
        crash_after=job._clocks,
    )
    assert dict(
        collect_tuples(job.alerts.read(), "ticket_id", "stopped_at")
    ) == dict.fromkeys("123")

    late_changes = change(6, "1", "U", "2024-05-02", status="Resolved"), change(
        7, "2", "D", "2024-05-03"
    )
    deliver(job, "ticket_changes", *late_changes)
    assert collect_tuples(job.alerts.read(), "ticket_id", "deadline", "stopped_at") == [
        ("2", at("2024-05-02"), at("2024-05-03")),
        ("3", at("2024-05-02"), None),
    ]
    assert warehouse.read("live.running_clocks").isEmpty()
    assert warehouse.read("live.clock_events").count() == 5


def test_many_batches_compact_output_and_clean_up_scratch_tables(
    spark, warehouse, tmp_path
):
    class CopyStream(StreamJob):
        name = "copying"

        def take_batch(self, batch_df, batch_id):
            materialized_df = materialize(batch_df)
            scratch_files.extend(materialized_df.inputFiles())
            table.append(materialized_df)

    table = warehouse.table("test.copies", {"id": "bigint"})
    scratch_files = []
    spark.range(0, 50, 1, 50).write.parquet(str(tmp_path / "stream"))
    reader = spark.readStream.schema("id bigint").option("maxFilesPerTrigger", 1)
    CopyStream(warehouse).start(
        reader.parquet(str(tmp_path / "stream"))
    ).awaitTermination()

    assert collect_tuples(table.read()) == [(row_id,) for row_id in range(50)]
    assert len(table.version().folders) <= table.max_writes < len(scratch_files)
    assert not any(Path(urlparse(file).path).exists() for file in scratch_files)


def test_spend_counts_late_calls_once(spark, warehouse, deliver):
    job = SpendStream(warehouse, input_table(spark, "model_prices", []))
    call = {
        "agent_name": "a",
        "tokens_in": 10**7,
        "tokens_out": 0,
        "created_at": at("2024-05-01"),
    }
    deliver(
        job,
        "model_calls",
        call,
        call | {"created_at": at("2026-01-01"), "tokens_in": None},
    )
    deliver(
        job, "model_calls", call, call | {"created_at": None}, crash_after=job.daily
    )
    assert collect_tuples(job.daily.read(), "call_date", "calls", "cost_usd") == [
        (date(2024, 5, 1), 2, 3),
        (date(2026, 1, 1), 1, 0),
    ]
