"""Test that the ordinal model recovers known parameters and grades. Toxic words are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.samples import documents, edge_case_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.datasets import read_table
from ticketmill.llm.toxicity.ordinal import SparseMatrix, fit_ordinal
from ticketmill.llm.toxicity.severity import (
    SeverityModel,
    score_toxicity,
    train_severity_model,
)

LABEL_SCHEMA = "doc_id bigint, toxic int"
TOXIC_WORDS = [
    f"{stem}{suffix}"
    for stem in ("grmblx", "zzarkf", "pfuiix")
    for suffix in ("", "s", "ing")
]


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(4)
    dense = rng.normal(size=(20_000, 3)) * (rng.random((20_000, 3)) < 0.6)
    weights = np.array([2.0, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    levels = np.searchsorted(
        thresholds, dense @ weights + rng.logistic(size=len(dense))
    )
    matrix = SparseMatrix(len(dense), *dense.nonzero(), dense[dense.nonzero()])
    model = fit_ordinal(matrix, levels, features=3)
    assert model.weights == pytest.approx(weights, abs=0.08)
    assert model.thresholds == pytest.approx(thresholds, abs=0.08)


def test_predicts_grades_for_held_out_documents(spark):
    rng = random.Random(6)
    grades = [rng.choice([0, 0, 0, 0, 1, 2, 3]) for _ in range(900)]
    words = (
        [prose(n, 60), *rng.sample(TOXIC_WORDS, 2 * grade)]
        for n, grade in enumerate(grades)
    )
    docs = documents(spark, list(enumerate(map(" ".join, words))))
    model = train_severity_model(
        docs, spark.createDataFrame(list(enumerate(grades[:700])), LABEL_SCHEMA)
    )
    assert model.grades.tolist() == [0, 1, 2, 3]
    assert (np.diff(model.regression.thresholds) > 0).all()

    scored = score_toxicity(docs.filter("doc_id >= 700"), model).collect()
    assert all(row.toxic == (grades[row.doc_id] > 0) for row in scored)
    assert np.mean([row.severity_grade == grades[row.doc_id] for row in scored]) > 0.95
    assert (
        np.mean([abs(row.expected_severity - grades[row.doc_id]) for row in scored])
        < 0.1
    )


def test_held_out_recall_and_false_positive_rate_on_generated_corpus(spark, data_dirs):
    docs, labels = (
        read_table(spark, data_dirs["large"], name) for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    scored = score_toxicity(
        docs, train_severity_model(docs, labels.filter(~is_held_out))
    )
    held_out = scored.join(labels.withColumnRenamed("toxic", "truth"), "doc_id").filter(
        is_held_out
    )
    flag_rates = held_out.groupBy("truth").agg(avg(col("toxic").cast("int")))
    (_, false_positive_rate), (_, recall) = collect_tuples(flag_rates)
    assert false_positive_rate <= 0.01 and recall >= 0.85


def test_handles_edge_case_rows_and_labels(small_blocks):
    docs = documents(small_blocks, edge_case_rows())
    labels = [
        (7, 0),
        (7, 0),
        (8, 4),
        (8, 0),
        (None, 1),
        (9, None),
        (1, 0),
        (-3, 0),
        (999, 1),
    ]
    model = train_severity_model(
        docs, small_blocks.createDataFrame(labels, LABEL_SCHEMA)
    )
    scores = collect_tuples(score_toxicity(docs, model), "text", "expected_severity")
    assert model.grades.tolist() == [0, 4] and len(scores) == len(edge_case_rows())
    assert (
        len(set(scores)) == len(dict(scores)) and dict(scores)[None] == dict(scores)[""]
    )
    assert all(0 < severity < 4 for _, severity in scores)


@pytest.mark.parametrize(("labels", "grade"), [([], 0), ([(1, 0)], 0), ([(1, 2)], 2)])
def test_predicts_constant_with_fewer_than_two_grades(spark, labels, grade):
    docs = documents(spark, [(1, "some words")])
    model = train_severity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert collect_tuples(
        score_toxicity(docs, model), "expected_severity", "toxic"
    ) == [(grade, grade > 0)]
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize("labelled", [0, 90])
def test_model_save_and_load_preserves_scores(spark, tmp_path, labelled):
    grades = [max(n % 6 - 3, 0) for n in range(90)]
    rows = [
        (n, " ".join([prose(n, 30), *TOXIC_WORDS[:grade]]))
        for n, grade in enumerate(grades)
    ]
    docs = documents(spark, rows)
    labels = list(enumerate(grades[:labelled]))
    model = train_severity_model(docs, spark.createDataFrame(labels, LABEL_SCHEMA))
    model.save(spark, str(tmp_path / "model"))
    loaded = SeverityModel.load(spark, str(tmp_path / "model"))
    assert bool(len(loaded.cues.hashes)) == bool(labelled)
    assert (
        score_toxicity(docs, loaded).collect() == score_toxicity(docs, model).collect()
    )
