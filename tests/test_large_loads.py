"""Test that large loads produce the same tables as small loads without shuffling most rows."""

import os
import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    md5,
    sequence,
    spark_partition_id,
    when,
)

from tests.support.compare import collect_tuples
from tests.support.tables import (
    at,
    input_table,
    record,
    records,
    write_data_folder,
    write_export,
)
from tests.support.traffic import shuffled_bytes, written_bytes
from ticketmill.agents.keywords import score_keywords
from ticketmill.analytics.gold import GOLD_MODELS, SLA_PERFORMANCE
from ticketmill.cleaning.layers import silver_view
from ticketmill.cleaning.records import add_bronze_columns
from ticketmill.cleaning.tickets import Cleaner
from ticketmill.plans import gold
from ticketmill.plans.bronze import load_exports, load_records, load_uploads
from ticketmill.plans.silver import (
    extend_silver,
    get_latest_silver_table,
    rebuild_silver,
    upsert_silver,
)
from ticketmill.schemas import TICKET_FIELDS
from ticketmill.scratch import materialize
from ticketmill.session import SINGLE_TASK_ROWS_CONF
from ticketmill.sources.exports import read_exports, scan_exports
from ticketmill.sources.warehouse import Warehouse

TICKET_COUNT = 60
NOTE_BYTES = 8000
HALF_TOTAL_NOTE_BYTES = TICKET_COUNT * NOTE_BYTES // 2


@pytest.fixture(scope="module")
def session(spark):
    """Return a session configured to treat a few dozen records as a large load."""
    session = spark.newSession()
    session.conf.set(SINGLE_TASK_ROWS_CONF, "3")
    return session


@pytest.fixture
def site(session, tmp_path):
    return Warehouse(session, str(tmp_path / "site"))


def make_large_records(start_id=0, day="2024-03-06"):
    """Build records with unique IDs and random notes that resist compression."""
    return [
        record(
            f"T{i}",
            day,
            resolution_notes=random.Random(i).randbytes(NOTE_BYTES // 2).hex(),
        )
        for i in range(start_id, start_id + TICKET_COUNT)
    ]


def collect_updated_costs(tickets_df):
    return collect_tuples(tickets_df.filter("cost != 100"), "ticket_id", "cost")


def test_overlapping_load_and_rebuild_shuffle_only_conflicting_records(session, site):
    load_records(site, records(session, *make_large_records()))
    conflicts = [record("T1", cost="5"), *(record("X", cost=cost) for cost in "667")]
    incoming_df = records(
        session,
        *make_large_records(),
        *make_large_records(TICKET_COUNT),
        *conflicts,
        record(None, cost="8"),
    )

    assert (
        shuffled_bytes(session, lambda: load_records(site, incoming_df))
        < HALF_TOTAL_NOTE_BYTES
    )
    assert (
        shuffled_bytes(session, lambda: rebuild_silver(site, Cleaner()))
        < HALF_TOTAL_NOTE_BYTES
    )
    assert site.bronze.read().count() == 2 * TICKET_COUNT + 4
    assert site.silver.read().count() == 2 * TICKET_COUNT + 2
    assert collect_updated_costs(site.silver.read().filter("_blank_id IS NULL")) == [
        ("X", 6)
    ]


def test_parsed_exports_store_hash_only_when_not_derivable_from_fields(
    session, tmp_path
):
    write_export(tmp_path / "usual.csv", [record("1")])
    write_export(
        tmp_path / "wider.csv",
        [record("1", floor="2")],
        fields=[*TICKET_FIELDS, "floor"],
    )
    parsed_df, _ = scan_exports(session, str(tmp_path), TICKET_FIELDS, False)
    stored_hashes = {row.source_file: row.row_hash for row in parsed_df.collect()}
    hashes_df = read_exports(session, str(tmp_path)).records.select(
        "source_file", "row_hash"
    )
    standard_hash = add_bronze_columns(records(session, record("1"))).first()[
        "_row_hash"
    ]

    assert stored_hashes["usual.csv"] is None and stored_hashes["wider.csv"] not in (
        None,
        standard_hash,
    )
    assert dict(hashes_df.collect()) == stored_hashes | {"usual.csv": standard_hash}


def test_repeated_load_shuffles_only_hashes_and_logs_full_row_counts(session, site):
    incoming_df = records(session, *make_large_records())
    load_records(site, incoming_df)

    assert (
        shuffled_bytes(session, lambda: load_records(site, incoming_df))
        < 2 * NOTE_BYTES
    )
    assert collect_tuples(
        site.log.runs(), "run_id", "rows_in", "rows_out", "rows_deduped"
    ) == [
        (1, TICKET_COUNT, TICKET_COUNT, 0),
        (2, TICKET_COUNT, 0, TICKET_COUNT),
    ]


def test_backfill_replaces_ticket_without_shuffling_other_tickets(session, site):
    cleaner = Cleaner(keep_missing_ids=True)
    load_records(site, records(session, *make_large_records(), record(None)))
    extend_silver(site, cleaner)
    late_records = record("T1", "2024-01-01", cost="5"), record(
        None, "2024-01-01", building="Depot"
    )
    load_records(site, records(session, *late_records))

    assert (
        shuffled_bytes(session, lambda: extend_silver(site, cleaner))
        < HALF_TOTAL_NOTE_BYTES
    )
    assert site.silver.read().count() == TICKET_COUNT + 2
    assert collect_updated_costs(site.silver.read()) == [("T1", 5)]


def test_upsert_and_read_shuffle_only_tickets_with_multiple_versions(session, site):
    load_records(site, records(session, *make_large_records()))
    upsert_silver(site, Cleaner())
    updates = record("T1", "2024-04-01", cost="5"), record("T2", "2024-01-01", cost="6")
    load_records(
        site,
        records(session, *make_large_records(TICKET_COUNT, "2024-04-01"), *updates),
    )
    table = get_latest_silver_table(site)

    assert (
        shuffled_bytes(session, lambda: upsert_silver(site, Cleaner()))
        < HALF_TOTAL_NOTE_BYTES
    )
    assert (
        shuffled_bytes(session, lambda: table.read().collect()) < HALF_TOTAL_NOTE_BYTES
    )
    base_versions = {f"T{i}": 1 for i in range(2 * TICKET_COUNT)}
    versions = collect_tuples(table.read(), "ticket_id", "_versions")
    assert sorted(versions) == sorted((base_versions | {"T1": 2, "T2": 2}).items())
    assert collect_updated_costs(table.read()) == [("T1", 5)]


def test_filtering_tickets_by_changed_groups_does_not_shuffle_silver(spreading_spark):
    template_df = Cleaner().clean(
        add_bronze_columns(records(spreading_spark, record("1")))
    )
    exploded_df = template_df.withColumn("no", explode(sequence(lit(1), lit(20_000))))
    tickets_df = exploded_df.withColumns(
        dict.fromkeys(["building", "assigned_to"], md5(F.hex("no")))
    )
    changed_df = spreading_spark.createDataFrame(tickets_df.head(2), tickets_df.schema)
    groups = {model.table: model.groups(changed_df) for model in GOLD_MODELS}
    results = []

    def filter_tickets():
        results.append(gold._filter_tickets_by_groups(tickets_df, GOLD_MODELS, groups))

    assert shuffled_bytes(spreading_spark, filter_tickets) < 20_000
    assert collect_tuples(results[0], "building") == collect_tuples(
        changed_df, "building"
    )


def test_silver_view_shuffles_only_potential_duplicates(spark, session, tmp_path):
    # Constructed so that different IDs produce the same hash input.
    collisions = [
        record("A|b", created_at="c"),
        record("A", created_at="b|c"),
        record("None"),
    ]
    rows = [
        *make_large_records(),
        *collisions,
        record(None),
        record(" "),
        record("T1"),
        record("J", category="asdf"),
    ]
    numbered_rows = [
        row | {"record_no": record_no} for record_no, row in enumerate(rows)
    ]
    data_dir = write_data_folder(tmp_path, {"raw_tickets": numbered_rows})
    actual_df = silver_view(session, data_dir)
    expected_df = silver_view(spark, data_dir)

    assert shuffled_bytes(session, actual_df.collect) < HALF_TOTAL_NOTE_BYTES
    assert sorted(actual_df.collect(), key=repr) == sorted(
        expected_df.collect(), key=repr
    )


def test_keyword_scoring_scales_partition_count_not_partition_size(session):
    terms_df = input_table(
        session, "taxonomy_terms", [{"term_id": 1, "term": "tap", "category": "P"}]
    )
    texts_df = session.range(300).withColumn("text", lit("The tap drips"))
    scored_df = score_keywords(texts_df, ["id"], terms_df).withColumn(
        "task", spark_partition_id()
    )
    rows = scored_df.collect()
    partition_ids = [row.task for row in rows]

    assert sorted(row[:4] for row in rows) == [(i, "P", 1, 1.0) for i in range(300)]
    assert max(map(partition_ids.count, partition_ids)) <= 15


def test_extend_silver_shuffles_only_records_with_conflicting_ids(session, site):
    load_records(site, records(session, *make_large_records(), record(None)))
    extend_silver(site, Cleaner())
    ids_by_cost = {"5": "T1", "6": "", "7": "X", "8": "X"}
    conflicts = (
        record(ticket_id, "2024-04-01", cost=cost)
        for cost, ticket_id in ids_by_cost.items()
    )
    load_records(
        site,
        records(session, *make_large_records(TICKET_COUNT, "2024-04-01"), *conflicts),
    )

    assert (
        shuffled_bytes(session, lambda: extend_silver(site, Cleaner()))
        < HALF_TOTAL_NOTE_BYTES
    )
    assert site.silver.version().rows_written == TICKET_COUNT + 1
    assert collect_updated_costs(site.silver.read()) == [("X", 7)]


def test_small_sla_groups_are_shuffled_once_despite_skewed_group(session):
    pair_count, id_col = 5000, col("id")
    columns = {
        "category": lit("HVAC"),
        "building": when(
            id_col < 2 * pair_count, md5(F.hex(id_col % pair_count))
        ).otherwise("Annex"),
        "priority": lit("High"),
        "sla_hours": lit(24),
        "resolution_hours": when(id_col != 2 * pair_count, id_col).cast(
            "decimal(10,2)"
        ),
        "is_resolved": lit(True),
        "is_sla_breached": id_col >= pair_count,
    }
    tickets_df = materialize(
        session.range(0, 2 * pair_count + 301, 1, 2).withColumns(columns)
    )
    rows = []
    single_shuffle_bytes = shuffled_bytes(
        session, tickets_df.repartition("building").collect
    )
    sla_df = SLA_PERFORMANCE.build(tickets_df)

    assert (
        shuffled_bytes(session, lambda: rows.extend(sla_df.collect()))
        < 1.5 * single_shuffle_bytes
    )
    assert sorted(
        (row.median_resolution_hrs, row.total_tickets, row.sla_met) for row in rows
    ) == [
        *((first_id + pair_count / 2, 2, 1) for first_id in range(pair_count)),
        (2 * pair_count + 150.5, 301, 0),
    ]


def test_uploads_into_large_table_do_not_shuffle_unmatched_hashes(
    session, site, tmp_path
):
    existing_count, hash_bytes = 6000, 32
    load_records(
        site, records(session, *(record(f"T{i}") for i in range(existing_count)))
    )
    ticket_numbers = [*range(existing_count - 50, existing_count + 600), existing_count]
    write_export(tmp_path / "old.csv", [record(f"T{i}") for i in ticket_numbers])
    content = (tmp_path / "old.csv").read_text()
    upload = {
        "file_name": "old.csv",
        "delivered_at": at("2024-01-01"),
        "content": content,
    }
    files_df = input_table(session, "ticket_files", [upload])

    assert (
        shuffled_bytes(session, lambda: load_uploads(site, files_df))
        < existing_count * hash_bytes
    )
    inserted_rows = collect_tuples(
        site.bronze.read_last_write(), "_raw_row_number", "ticket_id"
    )
    assert sorted(inserted_rows) == [
        (51 + i, f"T{existing_count + i}") for i in range(600)
    ]


def test_reloading_directory_copies_only_files_that_may_have_new_records(
    session, site, tmp_path
):
    export_dir = tmp_path / "exports"
    export_dir.mkdir()
    first_file = export_dir / "first +%.csv"

    def measure_load_bytes():
        return written_bytes(session, lambda: load_exports(site, str(export_dir)))

    write_export(first_file, [*make_large_records(), record("A"), record("A")])
    assert measure_load_bytes() > HALF_TOTAL_NOTE_BYTES
    assert measure_load_bytes() < HALF_TOTAL_NOTE_BYTES // 4
    write_export(export_dir / "second.csv", [record("A"), record("B")])
    assert measure_load_bytes() < HALF_TOTAL_NOTE_BYTES // 4
    # Modify the file and backdate it so the change cannot be detected from its mtime.
    write_export(first_file, [*make_large_records(), record("C")])
    os.utime(first_file, (1, 1))
    measure_load_bytes()

    assert collect_tuples(
        site.log.runs(), "run_id", "rows_in", "rows_out", "rows_deduped"
    ) == [
        (1, TICKET_COUNT + 2, TICKET_COUNT + 1, 1),
        (2, TICKET_COUNT + 2, 0, TICKET_COUNT + 2),
        (3, TICKET_COUNT + 4, 1, TICKET_COUNT + 3),
        (4, TICKET_COUNT + 3, 1, TICKET_COUNT + 2),
    ]
    letter_ids_df = site.bronze.read().filter(length("ticket_id") == 1)
    assert collect_tuples(
        letter_ids_df, "ticket_id", "_source_file", "_raw_row_number"
    ) == [
        ("A", first_file.name, TICKET_COUNT + 1),
        ("B", "second.csv", 2),
        ("C", first_file.name, TICKET_COUNT + 1),
    ]
