"""Train the severity model on labelled documents and score a corpus with it."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, sqrt

from ticketmill.llm.common import arrays
from ticketmill.llm.common.batches import Columns, add_text_columns, byte_lengths
from ticketmill.llm.common.blocks import write_and_reload
from ticketmill.llm.common.parameters import load_parameters, save_parameters
from ticketmill.llm.common.training import sample_labelled_docs
from ticketmill.llm.toxicity.features import SelectedFeatures, TextFeatures
from ticketmill.llm.toxicity.ordinal import OrdinalModel, SparseMatrix, fit_ordinal
from ticketmill.scratch import short_lived_scratch

# Select features whose documents' mean grade is this many standard errors above the overall mean.
_MIN_FEATURE_SCORE = 3.5
_MOMENTS = ("documents", "grades", "squares")


class SeverityModel(NamedTuple):
    """An ordinal regression over the sorted ``grades`` seen in training."""

    grades: np.ndarray
    cues: SelectedFeatures
    regression: OrdinalModel

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> SeverityModel:
        """Load a model written by :meth:`save`."""
        parameters = load_parameters(spark, model_dir)
        parts = (
            part_cls(*(parameters[name] for name in part_cls._fields))
            for part_cls in (SelectedFeatures, OrdinalModel)
        )
        return cls(parameters["grades"], *parts)

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model to a new directory so that later batches are scored consistently."""
        parameters = (
            {"grades": self.grades} | self.cues._asdict() | self.regression._asdict()
        )
        save_parameters(spark, model_dir, parameters)


def train_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    grade_column: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 4096,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> SeverityModel:
    """Fit on at most ``max_rows`` documents with integer grades: 0 is harmless, higher is worse.

    Spark aggregates grade statistics per feature and selects the top ``max_features`` by z-score.
    Null grades are ignored, and duplicate ids count once, with their highest grade. With only one
    distinct grade the model always predicts it, and with none it predicts 0.
    """
    sample = sample_labelled_docs(
        docs, labels, grade_column, max_rows, id_column, text_column
    )
    with short_lived_scratch(docs.sparkSession):
        sample = write_and_reload(sample)
        selected_features = _select_features(sample, max_features)

        def vectorize(texts: pa.Array) -> Columns:
            matrix = selected_features.matrix(texts)
            offsets = np.searchsorted(matrix.rows, np.arange(len(texts) + 1))
            return {
                "columns": pa.ListArray.from_arrays(offsets, matrix.columns),
                "values": pa.ListArray.from_arrays(offsets, matrix.values),
            }

        schema = "columns array<bigint>, values array<double>"
        train_table = (
            add_text_columns(sample, "text", vectorize, schema).drop("text").toArrow()
        )

    train_table = train_table.sort_by("id")
    columns, values = (
        train_table[name].combine_chunks() for name in ("columns", "values")
    )
    coo_arrays = (columns.value_parent_indices(), columns.flatten(), values.flatten())
    matrix = SparseMatrix(len(train_table), *(array.to_numpy() for array in coo_arrays))
    grades, levels = np.unique(train_table["label"].to_numpy(), return_inverse=True)
    regression = fit_ordinal(matrix, levels, len(selected_features.hashes))
    return SeverityModel(
        grades if len(grades) else np.array([0]), selected_features, regression
    )


def score_toxicity(
    docs: DataFrame,
    model: SeverityModel,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add each document's ``expected_severity``, median ``severity_grade`` and ``toxic`` flag.

    ``toxic_probability`` is P(grade > 0), and a document is flagged as toxic when it is at least
    ``threshold``. The default is below 0.5 because keeping a toxic document costs more than
    dropping a clean one.

    A null or empty text scores like any text with no selected features, and long texts are not
    truncated. Duplicate rows get the same result, and empty input returns no rows. Existing columns
    with the output names are overwritten, and all others are preserved, including nulls.
    """

    def score_batch(texts: pa.Array) -> Columns:
        p_above = model.regression.exceedances(model.cues.matrix(texts))
        p_at_least = np.pad(p_above, ((0, 0), (1, 1)), constant_values=(1, 0))
        return {
            "expected_severity": -np.diff(p_at_least) @ model.grades,
            "severity_grade": model.grades[(p_above > 0.5).sum(axis=1)],
            "toxic_probability": p_at_least[
                :, np.searchsorted(model.grades, 0, "right")
            ],
        }

    schema = "expected_severity double, severity_grade int, toxic_probability double"
    scored = add_text_columns(docs, text_column, score_batch, schema)
    return scored.withColumn("toxic", col("toxic_probability") >= threshold)


def _select_features(sample: DataFrame, max_features: int) -> SelectedFeatures:
    """Select and scale features by z-score, so that regularization shrinks the weakest most."""
    sums = [F.sum(name).alias(name) for name in _MOMENTS]
    schema = ", ".join(f"{name} bigint" for name in ("hash", *_MOMENTS))
    features = write_and_reload(
        sample.mapInArrow(_compute_grade_moments, schema).groupBy("hash").agg(*sums)
    )
    count, total, sum_squares = features.agg(*sums).first()
    if not count or sum_squares * count == total**2:
        return SelectedFeatures(np.zeros(0, np.int64), np.zeros(0))

    mean = total / count
    variance = (sum_squares * count - total**2) / count**2
    z_score = (col("grades") - mean * col("documents")) / sqrt(
        variance * col("documents")
    )
    selected = (
        features.select("hash", (z_score / _MIN_FEATURE_SCORE).alias("scale"))
        .filter(col("scale") > 1)
        .orderBy(desc("scale"), "hash")
        .limit(max_features)
        .toArrow()
        .sort_by("hash")
    )
    return SelectedFeatures(selected["hash"].to_numpy(), selected["scale"].to_numpy())


def _compute_grade_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial aggregates per feature: document count, sum of grades and sum of squares."""
    for batch in batches:
        for chunk in arrays.split_by_size(byte_lengths(batch["text"]), 2 << 20):
            features = TextFeatures(batch["text"][chunk])
            first_indices, ranks = arrays.distinct(features.hashes)
            feature_indices, text_indices = features.occurrences(np.arange(len(ranks)))
            pairs = np.sort(ranks[feature_indices] << 32 | text_indices)
            pairs = pairs[arrays.find_run_offsets(pairs)[:-1]]
            grades = (
                batch["label"][chunk].to_numpy().astype(np.int64)[pairs & 0xFFFFFFFF]
            )
            moments = [
                arrays.sum_by_rank(pairs >> 32, grades**power) for power in range(3)
            ]
            yield pa.record_batch(
                [features.hashes[first_indices], *moments], ["hash", *_MOMENTS]
            )
