"""Tests that relays and shard replication bound per-task input without changing results."""

from collections import Counter
from dataclasses import replace
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import documents, edge_case_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.common.arrays import distinct_rows
from ticketmill.llm.common.blocks import write_text_blocks
from ticketmill.llm.common.exchange import (
    FAN_OUT_CONF,
    ShardedTable,
    ask,
    corpus_totals,
    aggregate_by_shard,
    assign_shards,
)
from ticketmill.llm.jaccard import near_copy_groups
from ticketmill.llm.language_model.model import train_language_model
from ticketmill.llm.substrings import remove_repeated_passages

# Skewed keys: a third of all rows have the hot key 0.
KEYS = [0 if n % 3 == 0 else n % 2500 for n in range(6000)]


def make_key_blocks(session, keys, shards):
    """Write blocks of about 25 rows, using each row's key as its id."""
    df = session.createDataFrame(
        pa.table({"key": keys, "text": ["x" * 100] * len(keys)})
    )
    return replace(write_text_blocks(df, "key", "text"), shards=shards)


def make_key_lookup(shards):
    """Build a lookup that requests a block's distinct keys and maps the responses back to rows.

    Rows with null keys are dropped.
    """

    def build_request(rows):
        ids = rows["id"].drop_null().to_numpy()
        keys, ranks, counts = np.unique(ids, return_inverse=True, return_counts=True)
        return SimpleNamespace(
            records=[keys, counts],
            destinations=assign_shards(keys, shards),
            conclude=lambda responses: {"id": ids, "answer": responses[ranks]},
        )

    return build_request


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(*[st.sampled_from([-(2**63), -2, -1, 0, 1, 2, 2**63 - 1])] * 3))
)
def test_distinct_rows_are_ranked_in_sorted_order(rows):
    first_indices, ranks = distinct_rows(
        list(np.array(rows, np.int64).reshape(-1, 3).T)
    )
    assert [rows[i] for i in first_indices] == sorted(set(rows))
    assert [rows[i] for i in first_indices[ranks]] == rows


@pytest.mark.parametrize("shards", [1, 4, 5, 16, 50])
def test_totals_are_correct_for_any_hop_count(relaying, shards):
    blocks = make_key_blocks(relaying, KEYS + [None] * 100, shards)
    totals = ask(
        blocks,
        make_key_lookup(shards),
        corpus_totals,
        blocks.per_document("answer bigint"),
    )
    counts = Counter(KEYS)
    assert collect_tuples(totals) == sorted((key, counts[key]) for key in KEYS)


def test_hot_key_is_preaggregated_to_one_record_per_relay(small_blocks, relaying):
    def collect_partial_counts(session):
        def select_hot_key(keys, counts):
            return {"count": counts[keys == 0]}

        counts_df = aggregate_by_shard(
            make_key_blocks(session, KEYS, 50),
            make_key_lookup(50),
            select_hot_key,
            "count bigint",
        )
        return [row["count"] for row in counts_df.collect()]

    direct = collect_partial_counts(small_blocks)
    relayed = collect_partial_counts(relaying)
    assert sum(direct) == sum(relayed) == KEYS.count(0)
    assert len(relayed) <= 4 and len(direct) > 200


@pytest.mark.parametrize("shards", [2, 6])
def test_small_table_lookups_are_balanced_across_replicas(relaying, shards):
    def count_requests(shard_rows, keys, counts):
        assert (
            shard_rows["name"].to_pylist()
            == np.unique(assign_shards(keys, shards)).tolist()
        )
        return [np.full(len(keys), len(keys))]

    blocks = make_key_blocks(relaying, list(range(6000)), 60)
    lookup_table = ShardedTable(
        relaying.range(shards).selectExpr("id AS shard", "id AS name"), shards
    )
    schema = blocks.per_document("answer bigint")
    workloads = dict(
        collect_tuples(
            ask(blocks, make_key_lookup(shards), count_requests, schema, lookup_table)
        )
    )
    assert (
        list(workloads) == list(range(6000)) and max(workloads.values()) < 3 * 6000 / 60
    )


@pytest.mark.parametrize("operator", [near_copy_groups, remove_repeated_passages])
def test_relays_do_not_change_deduplication_results(spark, relaying, operator):
    direct, relayed = (
        operator(documents(session, edge_case_rows())) for session in (spark, relaying)
    )
    assert sorted(map(repr, relayed.collect())) == sorted(map(repr, direct.collect()))


def test_replicas_and_relays_do_not_change_small_model_scores(spark, relaying):
    training_rows = [(n, prose(n, 40)) for n in range(30)]
    rows = edge_case_rows()
    direct, relayed = (
        train_language_model(documents(session, training_rows), prior=5).score(
            documents(session, rows)
        )
        for session in (spark, relaying)
    )
    assert collect_tuples(relayed) == collect_tuples(direct)


def test_rejects_fan_out_of_one(spark):
    session = spark.newSession()
    session.conf.set(FAN_OUT_CONF, "1")
    with pytest.raises(ValueError, match="at least 2"):
        remove_repeated_passages(documents(session, []))
