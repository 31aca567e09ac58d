"""Tests that the Jaccard join has no false negatives or false positives, regardless of tiling."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import (
    documents,
    replace_random_words,
    sort_rows,
    edge_case_rows,
    prose,
)
from tests.support.compare import collect_tuples
from ticketmill.llm.jaccard import near_copy_groups, find_similar_pairs


def numbered_words(start, stop):
    return " ".join(f"w{number}" for number in range(start, stop))


def dense_overlap_rows():
    """Generate rows from a small vocabulary so that cells are large and contain many components."""
    rng = random.Random(5)
    words = numbered_words(0, 26).split()
    return [(n, " ".join(rng.sample(words, rng.randint(5, 18)))) for n in range(150)]


def test_edge_case_groups_match_brute_force(small_blocks):
    rows = edge_case_rows()
    expected = sort_rows(brute_force.near_duplicate_groups(rows))
    assert collect_tuples(near_copy_groups(documents(small_blocks, rows))) == expected


def test_threshold_is_inclusive_across_size_bands_and_groups_are_transitive(spark):
    at_threshold = [(1, numbered_words(0, 56 + 4)), (2, numbered_words(0, 70 + 4))]
    below_threshold = [
        (3, numbered_words(100, 155 + 4)),
        (4, numbered_words(100, 169 + 4)),
    ]
    chain = [
        (50 - step, numbered_words(1000 + 8 * step, 1100 + 8 * step))
        for step in range(20)
    ]
    groups = near_copy_groups(documents(spark, at_threshold + below_threshold + chain))
    expected = {1: 1, 2: 1, 3: 3, 4: 4} | dict.fromkeys(range(31, 51), 31)
    assert dict(collect_tuples(groups, "doc_id", "component_id")) == expected


def test_multi_tile_cells_match_brute_force(small_blocks):
    base = prose("base", 60)
    rows = dense_overlap_rows() + [
        (1000 + n, replace_random_words(base, n)) for n in range(100)
    ]
    groups = near_copy_groups(
        documents(small_blocks, rows), 0.65, shingle_words=1, tile_sets=8
    )
    expected = sort_rows(brute_force.near_duplicate_groups(rows, 0.65, length=1))
    assert 20 < len({row[2] for row in expected}) < 140
    assert collect_tuples(groups) == expected


def test_finds_all_similar_pairs_between_representatives(small_blocks):
    rows = dense_overlap_rows()
    duplicate = (900, rows[0][1].upper())
    docs = documents(small_blocks, [*rows, duplicate, (901, None)])
    pairs, members = find_similar_pairs(docs, 0.6, shingle_words=1, tile_sets=16)
    expected = brute_force.links(
        [brute_force.shingles(text, 1) for _, text in rows], 0.6
    )
    assert expected and collect_tuples(pairs) == sorted(
        (*pair, value) for pair, value in expected.items()
    )
    assert collect_tuples(members) == [*((n, n) for n, _ in rows), (900, 0), (901, 901)]


def test_empty_input_returns_no_rows(spark):
    assert near_copy_groups(documents(spark, [])).collect() == []


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        near_copy_groups(documents(spark, []), threshold=0)
