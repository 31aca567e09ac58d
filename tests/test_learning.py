"""Test the accuracy of the ML models on held-out rows."""

import json
from collections import Counter
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, sha2, when

from tests.support.compare import assert_same_table, run_sql, sql_rows, collect_tuples
from tests.support.tables import input_table
from ticketmill.learning import queries
from ticketmill.learning.breach_risk import compute_ranking_metrics
from ticketmill.learning.categories import train_label_mapping
from ticketmill.learning.forecast import WEEKS_PER_YEAR, forecast_seasonal_counts
from ticketmill.sources.datasets import read_input

WEEKLY_TICKETS_SQL = """
    WITH silver AS ${silver}
    SELECT building, category, (week_start - DATE '2024-01-02') // 7 AS week FROM ${grouped(silver)}
"""

# The rows each model is expected to score, without the prediction columns.
REFERENCE_SQL = {
    queries.learned_label_mapping: """
        SELECT raw_value, arg_max(ifnull(true_category, 'Junk'), label_id) AS true_category
        FROM category_labels WHERE sha256(raw_value) < '3' GROUP BY raw_value
    """,
    queries.learned_ticket_category: """
        SELECT
            _bronze_row_hash, ticket_id, if(category IS NULL, 'unlabelled', 'test') AS role,
            category
        FROM ${silver} WHERE description <> '' AND (category IS NULL OR _bronze_row_hash < '3')
    """,
    queries.learned_breach_risk: """
        SELECT _bronze_row_hash, ticket_id, is_sla_breached
        FROM ${silver} WHERE created_at >= '2025-04-01' AND sla_hours IS NOT NULL
    """,
    queries.volume_forecast: f"""
        SELECT
            building, category, DATE '2024-01-02' + 7 * coming::INTEGER AS week_start,
            count(*) FILTER (week = coming) AS actual_tickets
        FROM (SELECT *, unnest(range(70, 78)) AS coming FROM ({WEEKLY_TICKETS_SQL}))
        GROUP BY ALL HAVING bool_or(week BETWEEN 0 AND 69)
    """,
}


@pytest.mark.parametrize("data", ["medium", "odd", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_every_eligible_row_gets_a_prediction(query, data, result_of, data_dirs):
    expected = run_sql(REFERENCE_SQL[query], data_dirs[data])
    predictions = result_of(query, data)
    assert_same_table(predictions.select(expected.column_names), expected)
    upper_bound = np.inf if query is queries.volume_forecast else 1
    assert all(
        0 <= value <= upper_bound for value in predictions.columns[-1].to_pylist()
    )


@pytest.mark.parametrize(
    ("query", "data", "truth", "least"),
    [
        (queries.learned_label_mapping, "medium", "true_category", 0.75),
        (queries.learned_ticket_category, "medium", "category", 0.70),
    ],
)
def test_category_predictions_meet_minimum_accuracy(
    query, data, truth, least, result_of
):
    test_rows = [row for row in result_of(query, data).to_pylist() if row[truth]]
    assert fmean(row["predicted_category"] == row[truth] for row in test_rows) >= least


def test_held_out_labels_and_row_order_do_not_influence_predictions(
    spark, warehouse, result_of, data_dirs
):
    labels_df = read_input(spark, data_dirs["medium"], "category_labels").repartition(5)
    corrupted_label = when(sha2("raw_value", 256) < "3", "Wrong").otherwise(
        col("true_category")
    )
    predictions_df = train_label_mapping(
        warehouse, labels_df.withColumn("true_category", corrupted_label)
    )

    baseline_rows = result_of(queries.learned_label_mapping, "medium").to_pylist()
    assert dict(collect_tuples(predictions_df, "raw_value", "predicted_category")) == {
        row["raw_value"]: row["predicted_category"] for row in baseline_rows
    }
    report = json.loads(warehouse.log.runs().first().details)
    assert (report["tested"], report["accuracy"]) == (len(baseline_rows), 0)


def test_predictions_are_null_without_training_rows(spark, warehouse):
    held_out_df = input_table(
        spark, "category_labels", [{"label_id": 1, "raw_value": "c"}]
    )
    assert collect_tuples(train_label_mapping(warehouse, held_out_df)) == [
        ("c", "Junk", None, None)
    ]


def test_breach_risk_meets_minimum_auc_and_is_calibrated(spark, result_of):
    predictions = result_of(queries.learned_breach_risk, "medium")
    breached_scores, met_scores = (
        np.array(
            [
                row["risk"]
                for row in predictions.to_pylist()
                if row["is_sla_breached"] is outcome
            ]
        )
        for outcome in (True, False)
    )
    area_under_roc = (np.sign(breached_scores[:, None] - met_scores).mean() + 1) / 2
    breach_rate = len(breached_scores) / (len(breached_scores) + len(met_scores))

    assert area_under_roc >= 0.72
    assert np.concatenate([breached_scores, met_scores]).mean() == pytest.approx(
        breach_rate, abs=0.07
    )
    metrics = compute_ranking_metrics(spark.createDataFrame(predictions)).first()
    assert metrics.area_under_roc == pytest.approx(area_under_roc, abs=0.001)


@pytest.mark.parametrize(
    ("data", "level", "allowed"),
    [
        ("medium", "building", 1.2),
        ("medium", "category", 1.0),
        ("large", "category", 0.7),
    ],
)
def test_forecast_error_relative_to_recent_mean_baseline(
    data, level, allowed, result_of, data_dirs
):
    tickets = sql_rows(WEEKLY_TICKETS_SQL, data_dirs[data])
    recent_counts = Counter(
        ticket[level] for ticket in tickets if ticket["week"] in range(57, 70)
    )
    weekly_totals = (
        result_of(queries.volume_forecast, data)
        .group_by([level, "week_start"])
        .aggregate([("actual_tickets", "sum"), ("forecast_tickets", "sum")])
        .to_pylist()
    )
    forecast_error = sum(
        abs(row["forecast_tickets_sum"] - row["actual_tickets_sum"])
        for row in weekly_totals
    )
    baseline_error = sum(
        abs(recent_counts[row[level]] / 13 - row["actual_tickets_sum"])
        for row in weekly_totals
    )
    assert forecast_error <= allowed * baseline_error


def test_forecast_extrapolates_seasonal_pattern():
    weeks = np.arange(78)
    series = np.array(
        [100 + 50 * np.sin(2 * np.pi * weeks / WEEKS_PER_YEAR), np.full(78, 30)]
    )
    assert forecast_seasonal_counts(series[:, :70], 8) == pytest.approx(series[:, 70:])
