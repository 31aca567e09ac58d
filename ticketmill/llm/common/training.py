"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, xxhash64

from ticketmill.functions.columns import exact_column
from ticketmill.llm.common.batches import text_or_empty


def sample_labelled_docs(
    docs_df: DataFrame,
    labels_df: DataFrame,
    label_column: str,
    max_rows: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return up to ``max_rows`` rows of ``id``, ``label`` and full ``text``, sampled by id hash.

    Rows with a null id or label are dropped. Rows are deduplicated by id, keeping the highest
    label and the lexicographically smallest text.
    """
    id_labels_df = labels_df.select(
        exact_column(id_column).alias("id"),
        exact_column(label_column).cast("int").alias("label"),
    )
    deduplicated_df = (
        id_labels_df.dropna().groupBy("id").agg(F.max("label").alias("label"))
    )
    sampled_df = deduplicated_df.orderBy(xxhash64("id"), "id").limit(max_rows)
    texts_df = docs_df.select(
        exact_column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    )
    labelled_df = texts_df.join(broadcast(sampled_df), "id")
    return labelled_df.groupBy("id", "label").agg(F.min("text").alias("text"))
