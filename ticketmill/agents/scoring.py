"""Evaluate the classifier and the alias rules against manually labeled ground truth."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from ticketmill.agents.costs import UNKNOWN_MODEL
from ticketmill.agents.responses import extract_classifier_answers
from ticketmill.cleaning.rules import normalize
from ticketmill.functions.columns import most_frequent, sum_if
from ticketmill.functions.numbers import ratio
from ticketmill.operators.dedup import last_per_key

NO_CATEGORY = "None"


def get_latest_labels(labels: DataFrame) -> DataFrame:
    """Return the latest ground-truth label for each raw value, resolving conflicting labels."""
    return last_per_key(labels, ["raw_value"], ["label_id"])


def score_models(calls: DataFrame, labels: DataFrame) -> DataFrame:
    """Count each model's correct answers, errors and abstentions. Null is correct for junk."""
    answers = extract_classifier_answers(calls.fillna({"model": UNKNOWN_MODEL}))
    is_scored = isnotnull("label_id")
    is_abstention = isnull("canonical")
    is_correct = col("canonical").eqNullSafe(col("true_category"))
    return (
        answers.groupBy("model", "canonical", col("raw").alias("raw_value"))
        .count()
        .join(get_latest_labels(labels), "raw_value", "left")
        .groupBy("model")
        .agg(
            F.sum("count").alias("answers"),
            sum_if(is_scored, "count").alias("scored"),
            sum_if(is_scored & is_correct, "count").alias("correct"),
            sum_if(is_scored & ~is_correct & is_abstention, "count").alias("abstained"),
            sum_if(is_scored & ~is_correct & ~is_abstention, "count").alias("wrong"),
        )
        .withColumn("accuracy", ratio(col("correct"), col("scored")))
    )


def rule_confusion_matrix(labels: DataFrame) -> DataFrame:
    """Build a confusion matrix of true categories against those assigned by the alias rules.

    On the diagonal, ``share_of_true`` is the recall and ``share_of_rule`` is the precision.
    """
    groups = labels.fillna({"true_category": NO_CATEGORY}).groupBy(
        "raw_value", "true_category"
    )
    pair_counts = (
        normalize(groups.count().withColumn("category", col("raw_value")))
        .groupBy(
            "true_category",
            coalesce("category", lit(NO_CATEGORY)).alias("rule_category"),
        )
        .agg(
            F.sum("count").alias("labels"),
            most_frequent(col("raw_value"), col("count")).alias("example"),
        )
    )
    share_columns = (
        (col("labels") / F.sum("labels").over(Window.partitionBy(key))).alias(name)
        for name, key in (
            ("share_of_true", "true_category"),
            ("share_of_rule", "rule_category"),
        )
    )
    return pair_counts.select(
        "true_category", "rule_category", "labels", *share_columns, "example"
    )
