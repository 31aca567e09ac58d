"""Tests that the compact data structures round-trip and model scores match the reference model."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.language_model.elias_fano import EliasFano, PackedInts
from ticketmill.llm.language_model.model import LanguageModel, train_language_model
from ticketmill.llm.language_model.smoothing import QUANTIZATION_STEPS
from ticketmill.llm.language_model.trie import TrieLevelData, open_trie, write_trie

numbers = st.lists(st.integers(0, 70) | st.integers(0, 2**45), max_size=200)
no_deadline = settings(deadline=None, database=None)


@no_deadline
@given(numbers)
def test_packed_integers_round_trip(values):
    values = np.array(values, np.int64) - 40
    packed = PackedInts(iter(PackedInts.encode(values)))
    assert packed[np.arange(len(values))].tolist() == values.tolist()


@no_deadline
@given(numbers, numbers)
def test_elias_fano_round_trips_and_finds_successors(values, extra_targets):
    targets = np.array(values + extra_targets, np.int64)
    values = np.array(sorted(values), np.int64)
    sequence = EliasFano(iter(EliasFano.encode(values)))
    assert sequence[np.arange(len(values))].tolist() == values.tolist()
    successors, is_equal = sequence.successors(targets)
    assert successors.tolist() == np.searchsorted(values, targets).tolist()
    assert is_equal.tolist() == np.isin(targets, values).tolist()


def test_elias_fano_overhead_is_about_two_bits_per_value():
    values = np.sort(np.random.default_rng(1).integers(0, 2**26, 2**16))
    assert (
        8 * sum(part.nbytes for part in EliasFano.encode(values)) / len(values) < 12.1
    )


def test_trie_finds_word_only_under_its_context(tmp_path):
    level = TrieLevelData(
        np.array([0, 2, 2, 5]), np.array([0, 3, 0, 1, 9]), [np.arange(-5, 0)]
    )
    (stored,) = open_trie(str(tmp_path), write_trie([level], str(tmp_path)))
    parents, words = np.divmod(np.arange(3 * 20), 20)
    found, nodes = stored.find(parents, words)
    assert list(zip(parents[found], words[found])) == [
        (0, 0),
        (0, 3),
        (2, 0),
        (2, 1),
        (2, 9),
    ]
    assert stored.values[0][nodes].tolist() == [-5, -4, -3, -2, -1]


def assert_scores(scored, rows, reference_model):
    expected_rows = sort_rows(
        (doc_id, *reference_model.score(text)) for doc_id, text in rows
    )
    for actual, expected in zip(collect_tuples(scored), expected_rows, strict=True):
        assert actual[:4] == pytest.approx(expected[:4])
        assert actual[4] == pytest.approx(
            expected[4], abs=actual[1] / QUANTIZATION_STEPS
        )


def test_edge_case_scores_match_brute_force(spark):
    rows = edge_case_rows()
    model = train_language_model(documents(spark, rows[::2]), prior=3)
    reference_model = brute_force.TrigramModel([text for _, text in rows[::2]], prior=3)
    assert model.smoothing.tokens == reference_model.tokens
    assert_scores(model.score(documents(spark, rows)), rows, reference_model)


def test_scores_are_independent_of_sharding_and_hot_pairs(
    spark, small_blocks, tmp_path
):
    rows = [(n, prose(n, 40).replace(",", " very hot")) for n in range(300)]
    train_language_model(
        documents(small_blocks, rows[:250]), str(tmp_path / "model"), prior=5
    )
    sharded = LanguageModel.load(spark, str(tmp_path / "model"))
    baseline = train_language_model(documents(spark, rows[:250]), prior=5)
    assert (
        len(sharded.smoothing.hot_pairs)
        and sharded.smoothing.shards != baseline.smoothing.shards
    )

    scored = sharded.score(documents(small_blocks, rows))
    assert_scores(
        scored, rows, brute_force.TrigramModel([text for _, text in rows[:250]], 5)
    )
    assert collect_tuples(scored) == collect_tuples(
        baseline.score(documents(spark, rows))
    )


def test_conditional_probabilities_sum_to_one():
    model = brute_force.TrigramModel(["a b c a b d", "b c"], prior=2)
    tokens = ["a", "b", "c", "d", " end", "unknown"]
    for context in [("a", "b"), ("d", "c"), (" begin", " begin"), ("a", "unknown")]:
        assert sum(
            model.probability((*context, token)) for token in tokens
        ) == pytest.approx(1)


def test_word_order_affects_trigram_score_but_not_unigram_score(spark):
    model = train_language_model(
        documents(spark, [(1, "the cat sat on the mat")] * 5), prior=1
    )
    rows = [(1, "The cat sat on the mat"), (2, "mat the on sat cat the")]
    fluent, shuffled = model.score(documents(spark, rows)).orderBy("doc_id").collect()
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < fluent.score <= 0


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(documents(spark, []))
    assert collect_tuples(model.score(documents(spark, [(1, "two words")]))) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert model.score(documents(spark, [])).collect() == []
