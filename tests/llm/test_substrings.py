"""Tests for exact substring deduplication."""

import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, sort_rows, edge_case_rows, places, prose
from ticketmill.llm.substrings import remove_repeated_passages


@pytest.mark.parametrize("window", [1, 3, 35])
def test_edge_case_removals_match_brute_force(small_blocks, window):
    rows = edge_case_rows()
    removed_by_doc = brute_force.repeated_word_positions(
        [text for _, text in rows], window
    )
    expected = []
    for (doc_id, text), removed in zip(rows, removed_by_doc):
        words = brute_force.words(text)
        remaining_words = [
            word for position, word in enumerate(words) if position not in removed
        ]
        expected.append(
            (doc_id, len(words), len(removed), sorted(removed), remaining_words)
        )

    result = remove_repeated_passages(documents(small_blocks, rows), window).collect()
    assert sort_rows(
        (*row[:3], sorted(places(row.removed)), brute_force.words(row.kept_text))
        for row in result
    ) == sort_rows(expected)


def test_merges_windows_into_maximal_intervals_and_preserves_whitespace(spark):
    rows = [
        (1, "keep\na b c  d\nthis\tc d e"),
        (2, "a b c d e"),
        (3, "a b"),
        (4, "c d"),
    ]
    result = sorted(remove_repeated_passages(documents(spark, rows), 3).collect())
    assert list(map(tuple, result[0].removed)) == [(1, 5), (6, 9)]
    assert [row.kept_text for row in result] == ["keep\nthis\t", "", "a b", "c d"]


def test_removes_frequent_passage_unless_shorter_than_window(small_blocks):
    passage = prose("passage", 35)
    shorter = passage.split(maxsplit=1)[1]
    rows = [(n, f"start{n} {passage if n % 4 else shorter} end{n}") for n in range(200)]
    result = remove_repeated_passages(documents(small_blocks, rows))
    assert [row.n_removed for row in sorted(result.collect())] == [0, 35, 35, 35] * 50


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
