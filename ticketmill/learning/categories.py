"""Naive Bayes classifiers that predict categories from text.

Training is a single count aggregation, so the model does not depend on partitioning. Feature
hashing bounds the model size regardless of vocabulary size.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_max,
    avg,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    lit,
    regexp_extract_all,
    sha2,
    substring,
    when,
)

from ticketmill.agents.scoring import get_latest_labels
from ticketmill.functions.columns import most_frequent
from ticketmill.functions.text import words
from ticketmill.learning.registry import save_and_reload
from ticketmill.scratch import materialize_with_metrics
from ticketmill.sources.run_log import Run
from ticketmill.sources.warehouse import Warehouse

JUNK = "Junk"

_NUM_FEATURES = 2**16


def train_label_mapping(warehouse: Warehouse, labels_df: DataFrame) -> DataFrame:
    """Train a classifier on manually labelled raw category values and predict the held-out values.

    All labels for a value fall in the same split. Features include character n-grams as well as
    whole words, so the model tolerates misspellings. Accuracy is recorded in the run log.
    """
    labelled_df = labels_df.fillna({"true_category": JUNK})
    is_held_out = _is_held_out(sha2("raw_value", 256))
    # Keep one row per value with its most frequent label, so common values do not dominate.
    train_df = (
        labelled_df.filter(~is_held_out)
        .groupBy("raw_value", "true_category")
        .count()
        .groupBy("raw_value")
        .agg(most_frequent(col("true_category"), col("count")).alias("true_category"))
    )
    test_df = get_latest_labels(labelled_df.filter(is_held_out)).select(
        *train_df.columns
    )
    examples_df = train_df.union(test_df).withColumn(
        "tokens", _extract_char_ngrams(col("raw_value"))
    )
    # Use light smoothing: n-grams are rare even within their class, so one occurrence must matter.
    pipeline = _build_text_classifier(NaiveBayes(smoothing=0.03), count_repeats=False)
    with warehouse.log.run("label_model") as run:
        return _train_and_predict(
            warehouse, run, pipeline, examples_df, is_held_out, "true_category"
        )


def suggest_categories(warehouse: Warehouse, silver_df: DataFrame) -> DataFrame:
    """Train a classifier on ticket text and predict categories for ``unlabelled`` tickets.

    Held-out ``test`` tickets are also scored, and their accuracy is recorded in the run log.
    """
    role = (
        when(isnull("category"), "unlabelled")
        .when(_is_held_out(col("_bronze_row_hash")), "test")
        .otherwise("training")
    )
    tokens = words(concat_ws(" ", "description", "resolution_notes"))
    examples_df = silver_df.filter(col("description") != "").select(
        "_bronze_row_hash",
        "ticket_id",
        role.alias("role"),
        "category",
        tokens.alias("tokens"),
    )
    # Complement naive Bayes avoids bias towards majority classes (Rennie et al., 2003).
    pipeline = _build_text_classifier(
        NaiveBayes(modelType="complement"), count_repeats=True
    )
    should_predict = col("role") != "training"
    with warehouse.log.run("category_model") as run:
        return _train_and_predict(
            warehouse, run, pipeline, examples_df, should_predict, "category"
        )


def _is_held_out(hex_hash: Column) -> Column:
    """Return a predicate that assigns 3/16 of the rows to the test set by content hash."""
    return substring(hex_hash, 1, 1).isin("0", "1", "2")


def _extract_char_ngrams(text: Column) -> Column:
    """Return each word wrapped in angle brackets, plus its character 3-grams and 4-grams."""
    bracketed = concat(lit("<"), array_join(words(text), "> <"), lit(">"))
    # Lookaheads are zero-width, so they match overlapping n-grams.
    patterns = (r"(\S+)", r"(?=(\S{3}))", r"(?=(\S{4}))")
    return concat(
        *(regexp_extract_all(bracketed, lit(pattern), 1) for pattern in patterns)
    )


def _train_and_predict(
    warehouse: Warehouse,
    run: Run,
    pipeline: Pipeline,
    examples_df: DataFrame,
    should_predict: Column,
    label_column: str,
) -> DataFrame:
    """Predict ``label_column`` from ``tokens`` for ``should_predict`` rows; train on the rest."""
    examples_df, counts = materialize_with_metrics(
        examples_df, training_rows=count_if(~should_predict)
    )
    run.rows_in = counts["training_rows"]
    inference_df = examples_df.filter(should_predict)
    category = lit(None).cast("string")
    confidence = lit(None).cast("double")
    if run.rows_in:
        train_df = examples_df.filter(~should_predict).withColumnRenamed(
            label_column, "class_name"
        )
        model = save_and_reload(warehouse, run, pipeline.fit(train_df))
        inference_df = model.transform(inference_df)
        category = get(lit(model.stages[0].labels), col("prediction").cast("int"))
        confidence = array_max(vector_to_array("probability"))

    predictions_df, metrics = materialize_with_metrics(
        inference_df.select(
            *examples_df.drop("tokens").columns,
            category.alias("predicted_category"),
            confidence.alias("confidence"),
        ),
        predicted=count("*"),
        tested=count(label_column),
        accuracy=avg((col("predicted_category") == col(label_column)).cast("int")),
    )
    run.rows_out = metrics.pop("predicted")
    run.details |= metrics
    return predictions_df


def _build_text_classifier(classifier: NaiveBayes, count_repeats: bool) -> Pipeline:
    """Build a pipeline predicting ``class_name`` from ``tokens``. Inference needs no label."""
    indexer = StringIndexer(
        inputCol="class_name", outputCol="label", stringOrderType="alphabetAsc"
    )
    hasher = HashingTF(
        inputCol="tokens",
        outputCol="features",
        numFeatures=_NUM_FEATURES,
        binary=not count_repeats,
    )
    return Pipeline(stages=[indexer, hasher, classifier])
