"""Test generic operators against brute-force results, above and below their size thresholds."""

import math
import statistics
from collections import Counter
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    spark_partition_id,
    when,
)

from tests.support.brute_force import linked_groups
from tests.support.compare import collect_tuples
from ticketmill.operators import bloom, quantiles, sequences
from ticketmill.operators.constraints import Constraints, count_violations
from ticketmill.operators.dedup import get_new_records, first_with_count, last_per_key
from ticketmill.operators.graphs import connected_components, shortest_paths
from ticketmill.operators.joins import (
    join_skewed_groups,
    join_many_to_many,
    join_lookup,
)
from ticketmill.operators.sampling import sample_stratified, sample_uniform
from ticketmill.scratch import materialize
from ticketmill.sources.literals import create_small_df


@pytest.fixture(params=["spark", "spreading_spark"])
def session(request):
    return request.getfixturevalue(request.param)


def make_numeric_df(session, column_names, rows):
    schema = dict.fromkeys(column_names.split(), "bigint")
    return create_small_df(
        session, [dict(zip(schema, row, strict=True)) for row in rows], schema
    )


def skewed_rows(count=300):
    """Generate (key, position, amount) rows, about half of which have key 0."""
    rng = Random(3)
    return [
        (
            rng.choice([0, rng.randrange(60)]),
            position,
            rng.choice([None, *range(-9, 40)]),
        )
        for position in rng.sample(range(count), count)
    ]


def test_deduplication_keeps_one_row_per_key(spark):
    df = make_numeric_df(
        spark, "key at", [(1, 5), (1, 3), (None, 2), (None, 1), (2, 9)]
    )
    existing_df = make_numeric_df(spark, "key", [(2,), (2,)])
    assert collect_tuples(last_per_key(df, ["key"], ["at"])) == [
        (None, 2),
        (1, 5),
        (2, 9),
    ]
    for is_small in (False, True):
        assert collect_tuples(
            get_new_records(df, existing_df, "key", ["at"], is_small)
        ) == [(None, 1), (1, 3)]
    counted_df = first_with_count(df, ["key"], ["at"], "rows")
    assert collect_tuples(counted_df) == [(None, 1, 2), (1, 3, 2), (2, 9, 1)]


@pytest.mark.parametrize("hot_groups", [1, 1000])
def test_join_skewed_groups_matches_left_join(spreading_spark, hot_groups):
    df = make_numeric_df(
        spreading_spark, "key at amount", [*skewed_rows(), (None, -1, 0)]
    )
    groups_df = (
        df.filter("key <> 5")
        .groupBy("key")
        .agg(F.count("*").alias("size"), F.max("amount"))
    )
    joined_df = join_skewed_groups(df, groups_df, ["key"], "size", hot_groups)
    assert collect_tuples(joined_df) == collect_tuples(
        df.join(groups_df, "key", "left")
    )


def test_join_skewed_groups_distributes_hot_key_across_partitions(spreading_spark):
    df = spreading_spark.range(4000).withColumn("key", when(col("id") < 2000, 7))
    joined_df = join_skewed_groups(
        df, materialize(df.groupBy("key").count()), ["key"], "count"
    )
    with_partition_df = joined_df.withColumn("task", spark_partition_id())
    partition_sizes = Counter(row.task for row in with_partition_df.collect())
    assert len(partition_sizes) == 4
    assert max(partition_sizes.values()) < 1200


def rows_per_task(df):
    return Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )


def test_lookup_join_distributes_matched_and_unmatched_hot_keys(spreading_spark):
    df = spreading_spark.range(4000).withColumn("key", least(col("id") % 4, lit(1)))
    joined_df = join_lookup(
        df, make_numeric_df(spreading_spark, "key fact", [(0, 5), (9, 6)]), "key"
    )
    assert collect_tuples(joined_df.groupBy("key", "fact").count()) == [
        (0, 5, 1000),
        (1, None, 3000),
    ]
    assert max(rows_per_task(joined_df).values()) < 1200


def test_many_to_many_join_distributes_hot_key_without_duplicate_pairs(spreading_spark):
    left_df = make_numeric_df(
        spreading_spark, "key a", [*((0, a) for a in range(60)), (1, 0), (2, 0)]
    )
    right_df = make_numeric_df(
        spreading_spark, "key b", [*((0, b) for b in range(40)), (1, 0), (3, 0)]
    )
    joined_df = join_many_to_many(left_df, right_df, "key")
    assert collect_tuples(joined_df) == collect_tuples(left_df.join(right_df, "key"))
    assert max(rows_per_task(joined_df).values()) < 800


def test_running_totals_and_lag_values_are_computed_per_key(session):
    expected = []
    for key, group in groupby(sorted(skewed_rows()), key=lambda row: row[0]):
        _, positions, amounts = zip(*group)
        totals = accumulate(amount or 0 for amount in amounts)
        expected += [(key, *row) for row in zip(positions, [None, *amounts], totals)]

    key, order_by, amount = ["key"], ["at"], col("amount")
    df = sequences.split_into_blocks(
        make_numeric_df(session, "key at amount", skewed_rows()), key, order_by
    )
    df = sequences.add_lag_columns(df, key, order_by, before=amount)
    df = sequences.add_running_totals(df, key, order_by, total=amount)
    assert collect_tuples(df, "key", "at", "before", "total") == expected


def test_only_hot_keys_are_split_into_blocks(spreading_spark):
    df = make_numeric_df(
        spreading_spark, "key at", [(1, 0), (1, 1), *((0, i) for i in range(100))]
    )
    blocks_df = sequences.split_into_blocks(df, ["key"], ["at"])
    assert collect_tuples(
        blocks_df.groupBy("key").agg(count_distinct(sequences.BLOCK_COLUMN))
    ) == [(0, 4), (1, 0)]


def test_rows_are_numbered_without_gaps(session):
    df = sequences.add_row_numbers(
        make_numeric_df(session, "key at amount", skewed_rows()), ["at"], "no", 10
    )
    assert collect_tuples(df, "at", "no") == [(i, i + 11) for i in range(300)]


@pytest.mark.parametrize("bin_width", [None, 1, 7])
def test_quantiles_are_exact(spark, bin_width):
    expected = []
    for key, group in groupby(
        sorted([*skewed_rows(), (99, 0, None)]), key=lambda row: row[0]
    ):
        values = sorted(amount for _, _, amount in group if amount is not None)
        p90 = values[math.ceil(9 * len(values) / 10) - 1] if values else None
        expected.append((key, statistics.median(values) if values else None, p90))

    df = make_numeric_df(spark, "key at amount", [*skewed_rows(), (99, 0, None)])
    frequencies_df = quantiles.count_frequencies(df, ["key"], "amount")
    if bin_width:
        ranked_df = quantiles.rank_values_in_bins(
            frequencies_df, ["key"], "amount", bin_width
        )
    else:
        ranked_df = quantiles.rank_values(frequencies_df, ["key"], "amount")
    agg_exprs = quantiles.median("amount"), quantiles.percentile("amount", 90)
    assert collect_tuples(ranked_df.groupBy("key").agg(*agg_exprs)) == expected


def test_connected_components_of_chain_star_and_random_edges(session):
    rng = Random(4)
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 140)]
        + [(0, 0), (1, 0)]
    )
    edges += [tuple(rng.sample(range(200, 300), 2)) for _ in range(50)]
    nodes = sorted({node for edge in edges for node in edge})
    expected = linked_groups(nodes, lambda a, b: (a, b) in edges or (b, a) in edges)

    components_df = connected_components(make_numeric_df(session, "a b", edges))
    actual = components_df.groupBy("component").agg(collect_list("node")).collect()
    assert sorted(sorted(members) for _, members in actual) == sorted(
        map(sorted, expected)
    )
    assert all(component_id in members for component_id, members in actual)


def test_shortest_paths_in_cycle_have_no_depth_limit(spark):
    edges_df = make_numeric_df(
        spark, "upstream downstream", [(n, (n + 1) % 33) for n in range(33)]
    )
    expected = [(a, b, (b - a) % 33) for a in range(33) for b in range(33) if a != b]
    assert collect_tuples(shortest_paths(edges_df)) == expected


def test_samples_depend_on_seed_but_not_on_partitioning(spark):
    df = spark.range(5000)
    sample = collect_tuples(sample_uniform(df, "id", 100))
    assert [position for position, _ in sample] == list(range(1, 101))
    assert (
        collect_tuples(sample_uniform(df.repartition(7), "id", 100, population=5000))
        == sample
    )
    assert collect_tuples(sample_uniform(df, "id", 100, seed=1)) != sample


def test_stratified_sample_includes_all_rows_of_small_strata(spark):
    df = spark.range(103).withColumn("is_rare", col("id") < 3)
    sample_df = sample_stratified(df, "id", "is_rare", 10)
    sizes_df = sample_df.groupBy("is_rare", "stratum_rows", "weight").count()
    assert collect_tuples(sizes_df) == [(False, 100, 10.0, 10), (True, 3, 1.0, 3)]


def test_bloom_filter_at_capacity_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(400_000).withColumn("is_stored", col("id") < 300_000)
    word_count = bloom.estimate_word_count(300_000)
    bloom_filter = bloom.build_filter(keys_df.filter("is_stored"), "id", word_count)
    probed_df = bloom.probe_filter(keys_df, "id", bloom_filter, word_count, "found")
    hit_rates = dict(
        probed_df.groupBy("is_stored").agg(avg(col("found").cast("int"))).collect()
    )
    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.015
    assert 16 * word_count < 4 * 300_000


def test_violations_are_counted_per_constraint(spark):
    df = make_numeric_df(
        spark, "id", [(1,), (1,), (1,), (None,), (None,), (-100,), (99,)]
    )
    constraints = Constraints(["id"], ["id"], max_length={"id": 1}, precision={"id": 2})
    violations_df = count_violations(
        df, "t", constraints, {"id": make_numeric_df(spark, "known", [(99,)])}
    )
    assert dict(collect_tuples(violations_df, "rule", "violations")) == {
        "unique": 2,
        "not_null": 2,
        "max_length": 2,
        "precision": 1,
        "foreign_key": 4,
    }
