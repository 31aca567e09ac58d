"""Test duplicate and label variant detection against brute-force pairwise comparison."""

from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql.functions import col, sha2

from tests.support.brute_force import linked_groups, row_hash, uploaded_records
from tests.support.compare import assert_same_rows, sql_rows, collect_tuples
from tests.support.tables import record, records
from ticketmill.cleaning.records import to_bronze
from ticketmill.matching import queries
from ticketmill.matching.incidents import group_incidents
from ticketmill.matching.screening import RowHashBloomFilter
from ticketmill.schemas import TICKET_FIELDS

parametrize_datasets = pytest.mark.parametrize("data", ["small", "odd", "empty"])


def same_incident(one, other):
    if one["id"] and one["id"] == other["id"]:
        return True
    if not (
        all(one["story"])
        and one["story"] == other["story"]
        and one["at"]
        and other["at"]
    ):
        return False
    return abs(one["at"] - other["at"]) <= timedelta(hours=24)


def one_edit_apart(one, other):
    shorter, longer = sorted([one, other], key=len)
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(one, other, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def hashed_uploads(data_dir):
    return [
        {name: row[name] for name in ("file_name", "record_no")}
        | {"row_hash": row_hash(map(row.get, TICKET_FIELDS))}
        for row in uploaded_records(sql_rows("FROM ticket_files", data_dir))
    ]


def stored_hashes(data_dir):
    return {row["_row_hash"] for row in sql_rows("FROM ${bronze}", data_dir)}


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.duplicate_ticket_groups])
def test_duplicate_ticket_groups_match_brute_force(query, data, result_of, data_dirs):
    match_fields_sql = """
        SELECT _row_hash, ticket_id, lower(${stripped(ticket_id)}) AS id, [
            lower(${stripped(building)}), lower(${stripped(submitted_by)}),
            lower(${stripped(description)})
        ] AS story, ${as_timestamp(created_at)} AS "at"
        FROM ${bronze} WHERE NOT ${is_junk}
    """
    expected = [
        {name: row[name] for name in ("_row_hash", "ticket_id")}
        | {
            "group_hash": min(member["_row_hash"] for member in group),
            "group_size": len(group),
        }
        for group in linked_groups(
            sql_rows(match_fields_sql, data_dirs[data]), same_incident
        )
        for row in group
    ]
    assert_same_rows(result_of(query, data).to_pylist(), expected)


def test_incidents_are_grouped_transitively_by_content_and_id(spark):
    tickets_df = records(
        spark,
        record("1", created_at="2024-03-01 08:00:00"),
        record("2", created_at="2024-03-02 08:00:00", building=" ANNEX"),
        record("2 ", created_at="2024-06-01", description="Other words"),
        record("3", created_at="2024-06-01", description="other words"),
        record("4", created_at="2024-03-03 08:00:01"),
    )
    group_sizes = dict(
        collect_tuples(
            group_incidents(to_bronze(tickets_df)), "ticket_id", "group_size"
        )
    )
    assert group_sizes == {"1": 4, "2": 4, "2 ": 4, "3": 4, "4": 1}


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.label_variant_groups])
def test_label_variant_groups_match_brute_force(query, data, result_of, data_dirs):
    label_rows = sql_rows(
        "SELECT lower(${stripped(category)}) AS label FROM ${bronze}", data_dirs[data]
    )
    label_counts = Counter(
        row["label"] for row in label_rows if 4 <= len(row["label"] or "") <= 50
    )
    expected = [
        {
            "label": label,
            "records": label_counts[label],
            "family": max(sorted(group), key=label_counts.get),
            "family_labels": len(group),
            "family_records": sum(map(label_counts.get, group)),
        }
        for group in linked_groups(list(label_counts), one_edit_apart)
        for label in group
    ]
    assert_same_rows(result_of(query, data).to_pylist(), expected)


@parametrize_datasets
@pytest.mark.parametrize("query", [queries.unseen_rows])
def test_unseen_rows_returns_first_upload_of_each_new_hash(
    query, data, result_of, data_dirs
):
    first_uploads = {
        row["row_hash"]: row for row in reversed(hashed_uploads(data_dirs[data]))
    }
    new_hashes = first_uploads.keys() - stored_hashes(data_dirs[data])
    assert_same_rows(
        result_of(query, data).to_pylist(), [first_uploads[key] for key in new_hashes]
    )


@pytest.mark.parametrize("data", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", [queries.approx_unseen_rows])
def test_row_hash_bloom_filter_has_no_false_negatives(
    query, data, result_of, data_dirs
):
    uploads = hashed_uploads(data_dirs[data])
    existing_hashes = stored_hashes(data_dirs[data])
    result = result_of(query, data)
    assert_same_rows(result.drop_columns("maybe_seen").to_pylist(), uploads)
    candidate_hashes = {
        row["row_hash"] for row in result.to_pylist() if row["maybe_seen"]
    }
    assert existing_hashes & {row["row_hash"] for row in uploads} <= candidate_hashes
    assert len(candidate_hashes - existing_hashes) <= 0.02 * len(uploads)


def test_persisted_bloom_filter_includes_incremental_loads(spark, warehouse):
    hashes_df = spark.range(3).select(
        "id", sha2(col("id").cast("string"), 256).alias("_row_hash")
    )
    RowHashBloomFilter(warehouse).rebuild(hashes_df.filter("id = 0"))
    RowHashBloomFilter(warehouse).add(hashes_df.filter("id = 1"))
    probed_df = RowHashBloomFilter(warehouse).screen(hashes_df, "_row_hash")
    assert collect_tuples(probed_df, "id", "maybe_seen") == [
        (0, True),
        (1, True),
        (2, False),
    ]
