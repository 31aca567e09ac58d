"""Train the quality classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ticketmill.llm.common.batches import Columns, add_text_columns
from ticketmill.llm.common.training import sample_labelled_docs
from ticketmill.llm.quality.statistics import (
    FEATURES,
    compute_text_statistics,
    build_feature_matrix,
)
from ticketmill.llm.quality.trees import Forest, fit_forest

_OUTPUT_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def train_quality_trees(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    max_rows: int = 20_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> Forest:
    """Fit boosted trees on the statistics of at most ``max_rows`` labelled documents.

    A label above 0 means good quality. Null labels are ignored, and multiple labels for an id are
    deduplicated to the highest. With no labels, the model scores every document 0.5, which passes
    the default score threshold.
    """

    def extract_features(texts: pa.Array) -> Columns:
        return {"features": list(build_feature_matrix(compute_text_statistics(texts)))}

    sample = sample_labelled_docs(
        docs, labels, label_column, max_rows, id_column, text_column
    )
    with_features = add_text_columns(
        sample, "text", extract_features, "features array<double>"
    )
    table = with_features.select("id", "label", "features").toArrow().sort_by("id")
    feature_matrix = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_forest(
        feature_matrix, table["label"].to_numpy() > 0, list(FEATURES.values())
    )


def score_quality(
    docs: DataFrame,
    forest: Forest,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
    text_column: str = "text",
) -> DataFrame:
    """Add text statistics, a ``quality_score`` and a ``kept`` flag to each document.

    The statistics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (count of
    ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
    ``n_repeat_words`` (words in 5-grams that repeat within the text). ``base_failed`` flags
    documents with too few words or too many repeated words. Any other document is kept if its
    predicted probability of being good is at least ``min_score``. All three thresholds are
    inclusive.

    Null and empty texts have no words and fail, and long texts are not truncated. Duplicate rows
    get identical results, and empty input returns no rows. Existing columns with the output names
    are overwritten; all others are preserved, including nulls.
    """

    def score_batch(texts: pa.Array) -> Columns:
        counts = compute_text_statistics(texts)
        return counts | {
            "quality_score": forest.probabilities(build_feature_matrix(counts))
        }

    schema = ", ".join(
        [*(f"{name} bigint" for name in _OUTPUT_STATISTICS), "quality_score double"]
    )
    is_repetitive = 100 * col("n_repeat_words") > max_repeat_percent * col("n_words")
    return (
        add_text_columns(docs, text_column, score_batch, schema)
        .withColumn("base_failed", (col("n_words") < min_words) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("quality_score") >= min_score))
    )
