"""Tests for text statistics, monotonic tree constraints and quality classification."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from tests.llm import brute_force
from tests.llm.samples import documents, sort_rows, edge_case_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.datasets import read_table
from ticketmill.llm.quality.rules import score_quality, train_quality_trees
from ticketmill.llm.quality.statistics import compute_text_statistics
from ticketmill.llm.quality.trees import Forest, fit_forest

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
LABEL_SCHEMA = "doc_id bigint, quality int"

text_fragments = st.sampled_from(["a ", "a ", "a\n", "é#", " ", "\n", "\r\n", " ", "|"])


@settings(deadline=None, database=None)
@given(
    st.lists(st.lists(text_fragments, max_size=30).map("".join), min_size=1, max_size=5)
)
def test_statistics_match_brute_force(texts):
    counts = compute_text_statistics(pa.array(texts))
    assert list(zip(*map(counts.get, BASE_METRICS))) == list(
        map(brute_force.base_statistics, texts)
    )


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(2)
    matrix = rng.random((2000, 3))
    signal = np.sin(9 * matrix).sum(axis=1) + 2 * matrix[:, 0] - 2 * matrix[:, 1]
    forest = fit_forest(matrix, signal > 0.5, directions=[1, -1, 0])

    def compute_slopes(feature):
        grid = np.repeat(matrix[:50, None], 60, axis=1)
        grid[:, :, feature] = np.linspace(0, 1, 60)
        return np.diff(forest.probabilities(grid.reshape(-1, 3)).reshape(50, 60))

    assert compute_slopes(0).min() >= 0 < compute_slopes(0).max()
    assert compute_slopes(1).min() < 0 >= compute_slopes(1).max()
    assert compute_slopes(2).min() < 0 < compute_slopes(2).max()


def test_trees_learn_feature_interaction():
    matrix = np.random.default_rng(3).random((3000, 2))
    labels = (matrix[:, 0] > 0.3) ^ (matrix[:, 1] > 0.6)
    forest = fit_forest(matrix[:2000], labels[:2000], directions=[0, 0])
    assert np.mean((forest.probabilities(matrix[2000:]) > 0.5) == labels[2000:]) > 0.98


def test_held_out_predictions_match_labels(spark, data_dirs):
    data_dir = data_dirs["medium"]
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored = score_quality(docs, train_quality_trees(docs, labels.filter(~is_held_out)))
    held_out = scored.join(labels, "doc_id").filter(is_held_out & ~col("base_failed"))
    pass_rates = held_out.groupBy("quality").agg(avg(col("kept").cast("int")))
    (_, false_positive_rate), (_, recall) = collect_tuples(pass_rates)
    assert false_positive_rate <= 0.1 and recall >= 0.98


def test_handles_edge_case_rows_and_labels(small_blocks):
    rows = edge_case_rows()
    docs = documents(small_blocks, rows)
    labels = [(7, 1), (7, 0), (7, 1), (None, 0), (9, None), (1, 0), (11, 0), (999, 1)]
    forest = train_quality_trees(
        docs, small_blocks.createDataFrame(labels, LABEL_SCHEMA)
    )
    scored = score_quality(docs, forest)
    expected = sort_rows(
        (doc_id, *brute_force.base_statistics(text)) for doc_id, text in rows
    )
    assert collect_tuples(scored, "doc_id", *BASE_METRICS) == expected
    assert scored.filter(
        "base_failed AND kept OR n_words < 10 AND NOT base_failed"
    ).isEmpty()


def test_no_labels_applies_only_base_rules_with_inclusive_thresholds(spark):
    forest = train_quality_trees(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    repeated = "a b c d e 1 a b c d e "
    texts = [
        prose(1, 9),
        prose(1, 10),
        repeated + prose(1, 38),
        repeated + prose(1, 39),
    ]
    scored = score_quality(documents(spark, list(enumerate(texts, start=1))), forest)
    assert collect_tuples(scored, "doc_id", "kept") == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
    ]
    assert score_quality(documents(spark, []), forest).collect() == []


def test_forest_save_and_load_preserves_scores(spark, tmp_path):
    matrix = np.random.default_rng(5).random((500, 2))
    forest = fit_forest(matrix, matrix.sum(axis=1) > 1, directions=[1, 1])
    forest.save(spark, str(tmp_path / "trees"))
    loaded = Forest.load(spark, str(tmp_path / "trees"))
    assert (
        loaded.probabilities(matrix).tolist() == forest.probabilities(matrix).tolist()
    )
