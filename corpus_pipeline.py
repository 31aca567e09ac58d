"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. All
stages except the last preserve the input columns, including extra columns and nulls, and return
an empty DataFrame for empty input. Texts are never truncated, regardless of length.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, isnull, length, struct, when, xxhash64

from ticketmill.functions.columns import exact_column
from ticketmill.llm.common.blocks import write_and_reload
from ticketmill.llm.common.tokens import resolve_tokenizer_path
from ticketmill.llm.datasets import read_table
from ticketmill.llm.decontamination import mark_contamination
from ticketmill.llm.jaccard import near_copy_groups
from ticketmill.llm.packing.sequences import tokenize_and_split, pack_pieces
from ticketmill.llm.quality.rules import score_quality, train_quality_trees
from ticketmill.llm.secrets.scan import redact_secrets
from ticketmill.scratch import new_scratch_path, short_lived_scratch
from ticketmill.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that pass the fixed rules and the trees trained on the ``data_dir`` labels.

    Null and empty texts are dropped. Duplicate rows get the same result.
    """
    training_docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    scored = score_quality(_wrap_rows(docs), train_quality_trees(training_docs, labels))
    return scored.filter("kept").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group.

    Null ids sort last, and a hash of the text breaks ties. Rows with the same id and text are
    kept at most once. Apart from that, all texts without words are kept.
    """
    dedup_key = struct(
        isnull("doc_id").alias("is_nameless"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    keyed = _wrap_rows(docs, dedup_key.alias("key"))
    groups = near_copy_groups(keyed, 0.8, shingle_words=5, id_column="key")
    canonical_keys = (
        groups.filter(col("key") == col("component_id")).select("key").distinct()
    )
    deduplicated = keyed.select("key", "row").dropDuplicates(["key"])
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents with at least 5% of their words in n-grams shared with benchmark items.

    Null and empty texts are kept. Duplicate rows get the same result.
    """
    marked = mark_contamination(
        _wrap_rows(docs), read_table(spark, data_dir, "benchmark")
    )
    return marked.filter(~col("contaminated")).select("row.*")


def remove_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        redacted_length = when(col("text") != col("row.text"), length("text"))
        row = row.withField("n_chars", redacted_length.otherwise(col("row.n_chars")))
    return redact_secrets(_wrap_rows(docs)).select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return document pieces with their token ids and positions in packed 2,048-token sequences.

    A null or empty text yields only the end-of-text token. Duplicate rows are packed separately.
    """
    pieces = tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), capacity=2048
    ).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("quality_rules", drop_low_quality),
    ("jaccard_join", drop_near_copies),
    ("benchmark_decontamination", drop_contaminated),
    ("secret_scans", remove_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``data_dir``, materializing each result as Parquet.

    Each stage writes to a new subdirectory of ``output_dir``, which the next stage reads. If
    ``output_dir`` is omitted, results go to a scratch directory that lasts for the session.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus-pipeline")
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        with short_lived_scratch(spark):
            docs = write_and_reload(stage(spark, docs, data_dir), f"{base_dir}/{name}")
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="a folder for one new table per stage")
    args = parser.parse_args()
    run(build_session(), args.data, args.output)


def _wrap_rows(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct next to ``text``, so operators cannot overwrite them."""
    return docs.select(
        struct(*map(exact_column, docs.columns)).alias("row"), "text", *extra_cols
    )


if __name__ == "__main__":
    main()
