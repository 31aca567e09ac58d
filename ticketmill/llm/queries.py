"""Queries that run each corpus operator with production settings on a data directory's tables.

Where an operator returns texts or token ids, its query reports a digest of them.
"""

from __future__ import annotations

import zlib
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    arrow_udf,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from ticketmill.functions.columns import is_true
from ticketmill.llm.common.tokens import resolve_tokenizer_path
from ticketmill.llm.datasets import read_table
from ticketmill.llm.decontamination import mark_contamination
from ticketmill.llm.jaccard import near_copy_groups
from ticketmill.llm.language_model.model import train_language_model
from ticketmill.llm.packing.sequences import tokenize_and_split, pack_pieces
from ticketmill.llm.pages.content import extract_main_text
from ticketmill.llm.quality.rules import score_quality, train_quality_trees
from ticketmill.llm.secrets.scan import SECRET_PATTERNS, find_secrets
from ticketmill.llm.substrings import remove_repeated_passages
from ticketmill.llm.token_files import read_token_files, write_token_files
from ticketmill.llm.toxicity.severity import score_toxicity, train_severity_model
from ticketmill.scratch import new_scratch_path


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by 80% Jaccard similarity of five-word shingles."""
    return near_copy_groups(
        read_table(spark, data_dir, "documents"), 0.8, shingle_words=5
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in training sequences of at most 2,048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    chunks = tokenize_and_split(
        docs, resolve_tokenizer_path("byte_bpe_50k.json"), end_id=0, capacity=2048
    )
    return pack_pieces(
        chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity=2048
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate 35-word windows and report word counts and a digest of what remains."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), window=35
    )
    normalized_text = trim(regexp_replace("kept_text", r"[ \t-\r]{2,}|[\t-\r]", " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's log10 probability with a model trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_true(crc32(col("doc_id").cast("string")) % 7 == 2)
    model = train_language_model(docs.filter(~held_out))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.smoothing.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end.

    Also reports counts and a digest of the ``SECRET_PATTERNS`` matches. An assignment's span covers
    the full match, from its name to the end of its value.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s.kind, s.match_start, s.end)
        )
        return array_join(spans, ",")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        sha2(format_spans(filter_by_kind(*SECRET_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        array_max("secrets.log10_guesses").alias("max_log10_guesses"),
    )


def orc_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all token ids as ORC, then read back each document's offset and checksum."""
    output_dir = new_scratch_path(spark, "token-files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(
        docs, output_dir, resolve_tokenizer_path("word_bpe_49k.json"), end_id=1
    )
    checksum_udf = arrow_udf(_compute_checksums, "bigint")
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", checksum_udf("ids").alias("ids_crc32")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's 13-gram benchmark overlap and a digest of the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return mark_contamination(docs, benchmark, window=13, least_share=0.05).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's statistics and whether it passes the heuristics and classifier."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    forest = train_quality_trees(docs, labels)
    return score_quality(docs.select("doc_id", "text"), forest).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the labelled documents, then predict each document's toxicity and severity."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return score_toxicity(docs, train_severity_model(docs, labels)).select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "severity_grade"
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, with boilerplate removed."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def _compute_checksums(ids: pa.Array) -> pa.Array:
    values = ids.values.to_numpy().astype("<i4", copy=False)
    offsets = ids.offsets.to_pylist()
    return pa.array(
        [zlib.crc32(values[start:end]) for start, end in pairwise(offsets)], pa.int64()
    )
