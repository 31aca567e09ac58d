"""Tests that winnowing finds every window shared with a benchmark and ignores shorter matches."""

import random

import pytest

from tests.llm import brute_force
from tests.llm.samples import documents, sort_rows, edge_case_rows, places, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.decontamination import mark_contamination


def benchmark(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def assert_matches_brute_force(spark, rows, items, window=13, **options):
    marked = mark_contamination(
        documents(spark, rows), benchmark(spark, items), window, **options
    )
    hits = brute_force.benchmark_hits([text for _, text in rows], items, window)
    expected = [
        (
            doc_id,
            n_words,
            len(positions),
            sorted(positions),
            item_ids,
            0 < len(positions) >= n_words / 20,
        )
        for (doc_id, _), (n_words, positions, item_ids) in zip(rows, hits)
    ]
    assert sort_rows(
        (
            r.doc_id,
            r.n_words,
            r.n_hit,
            sorted(places(r.hits)),
            r["items"],
            r.contaminated,
        )
        for r in marked.collect()
    ) == sort_rows(expected)


def test_edge_case_rows_and_items_match_brute_force(small_blocks):
    story = prose("story", 80)
    items = [
        (9, story[100:300].upper()),
        (9, story[100:300].upper()),
        (10, "-".join(story.split()[5:30])),
        (None, prose("one", 50)),
        (2, None),
        (3, "?!"),
        (4, "WORD"),
        (5, "again " * 20),
        (6, prose("long", 30_000)[-2000:]),
        (7, "東京 \U0001f600 a b"),
    ]
    assert_matches_brute_force(small_blocks, edge_case_rows(), items)


@pytest.mark.parametrize(
    ("gram", "characters_per_pass"), [(1, 10**6), (3, 300), (7, 10**6)]
)
def test_small_vocabulary_matches_brute_force_for_any_pass_count(
    spark, gram, characters_per_pass
):
    rng = random.Random(gram)

    def make_rows(count, min_words, max_words):
        sizes = [rng.randint(min_words, max_words) for _ in range(count)]
        return list(enumerate(" ".join(rng.choices("abc", k=size)) for size in sizes))

    options = {"gram": gram, "characters_per_pass": characters_per_pass}
    assert_matches_brute_force(
        spark, make_rows(150, 0, 80), make_rows(14, 5, 25), window=7, **options
    )


def test_repetitive_items_match_at_document_boundaries(spark):
    items = [
        (1, "from " + "0 " * 5000 + "to"),
        (2, "0 " * 5000),
        (3, "0 1 " * 2000 + "2"),
    ]
    rows = [
        (1, "0 " * 100_000 + "to x"),
        (2, "x from " + "0 " * 12),
        (3, "1 0 " * 9000 + "1 2 3"),
    ]
    assert_matches_brute_force(spark, rows, items)


def test_contamination_threshold_is_five_percent_of_words(spark):
    item = prose("item", 13)
    rows = [
        (1, item + " x" * 247),
        (2, item + " x" * 248),
        (3, item.split(maxsplit=1)[1]),
    ]
    marked = mark_contamination(documents(spark, rows), benchmark(spark, [(1, item)]))
    assert collect_tuples(marked, "doc_id", "n_hit", "contaminated", "shard") == [
        (1, 13, True, "extra"),
        (2, 13, False, None),
        (3, 0, False, "extra"),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    assert_matches_brute_force(spark, [(1, "some words")], [])
    assert_matches_brute_force(spark, [], [(1, "some words")])
