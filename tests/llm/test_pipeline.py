"""Tests for each stage of the corpus pipeline. The credential in this file is fake test data."""

import numpy as np
import pytest
from pyspark.sql.functions import col, length
from tokenizers import Tokenizer

import corpus_pipeline
from tests.llm.samples import documents, replace_random_words, edge_case_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.common.tokens import resolve_tokenizer_path

FILTERS = [stage for _, stage in corpus_pipeline.STAGES[:-1]]
BENCHMARK_ITEM = prose("item", 20)
CLEAN_DOCS = {n: prose(n, 100 + 20 * n) for n in range(40)}
LOW_QUALITY_DOCS = {100 + n: prose(100 + n, 90).replace(" ", "$$$ ") for n in range(20)}
INJECTED_DOCS = {
    200: CLEAN_DOCS[3],
    201: replace_random_words(CLEAN_DOCS[4], 1),
    202: f"{prose(202, 90)} {BENCHMARK_ITEM}",
    203: f"{prose(203, 300)} password=xq7Rv2mZ4w end",
    204: None,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    docs = documents(
        spark, list((CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items())
    )
    docs.withColumn("n_chars", length("text")).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels = [
        (doc_id, int(doc_id in CLEAN_DOCS))
        for doc_id in CLEAN_DOCS | LOW_QUALITY_DOCS
        if doc_id % 2
    ]
    spark.createDataFrame(labels, ["doc_id", "quality"]).write.parquet(
        f"{folder}/labels.parquet"
    )
    items = spark.createDataFrame([(1, BENCHMARK_ITEM)], ["item_id", "text"])
    items.write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_drops_injected_documents_at_expected_stage_and_packs_the_rest(
    spark, data_dir, tmp_path
):
    packed = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    stage_outputs = [
        spark.read.parquet(f"{tmp_path}/{name}") for name, _ in corpus_pipeline.STAGES
    ]
    remaining_ids = [
        {row.doc_id for row in df.collect()} - {*CLEAN_DOCS} for df in stage_outputs
    ]
    assert remaining_ids == [{200, 201, 202, 203}, {202, 203}, {203}, {203}, {203}]
    assert stage_outputs[3].filter(col("n_chars") != length("text")).isEmpty()

    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    ids_by_doc = {}
    for doc_id, _, piece in collect_tuples(packed, "doc_id", "piece", "ids"):
        ids_by_doc.setdefault(doc_id, []).extend(np.frombuffer(piece, "<u4").tolist())
    texts = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in ids_by_doc.items()
    }
    assert texts == CLEAN_DOCS | {
        203: INJECTED_DOCS[203].replace("xq7Rv2mZ4w", "[REDACTED]")
    }


@pytest.mark.parametrize("stage", FILTERS)
def test_stage_preserves_schema_and_values_of_edge_case_rows(spark, data_dir, stage):
    docs = documents(spark, edge_case_rows())
    filtered = stage(spark, docs, data_dir)
    assert filtered.dtypes == docs.dtypes
    assert set() < set(collect_tuples(filtered)) <= set(collect_tuples(docs))


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(
    spark, data_dir
):
    a, b, c, d = (prose(seed, 120) for seed in "abcd")
    rows = [
        (5, a),
        (5, a),
        (None, a),
        (5, b),
        (None, c),
        (None, replace_random_words(c, 1)),
    ]
    rows += [(6, d), (6, replace_random_words(d, 2)), (7, None), (8, None), (9, "")]
    deduplicated = corpus_pipeline.drop_near_copies(
        spark, documents(spark, rows), data_dir
    )
    assert [doc_id for (doc_id,) in collect_tuples(deduplicated, "doc_id")] == [
        None,
        5,
        5,
        6,
        7,
        8,
        9,
    ]


def test_packing_stage_includes_every_edge_case_row(spark, data_dir):
    packed = corpus_pipeline.pack_sequences(
        spark, documents(spark, edge_case_rows()), data_dir
    )
    assert packed.filter("piece = 0").count() == len(edge_case_rows())


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_empty_input_returns_no_rows(spark, data_dir, stage):
    assert stage(spark, documents(spark, []), data_dir).collect() == []
