"""Check the built-in corpus queries against reference SQL, or Python if SQL cannot express them."""

import re
import zlib
from hashlib import sha256
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from tests.llm import brute_force
from tests.support.compare import assert_same_table, collect_tuples
from ticketmill.expected import expected_sql
from ticketmill.llm import queries
from ticketmill.llm.common.tokens import resolve_tokenizer_path
from ticketmill.llm.datasets import read_table


@pytest.fixture(scope="module")
def folder(data_dirs):
    return data_dirs["small"]


@pytest.fixture(scope="module")
def texts(spark, folder):
    return dict(
        collect_tuples(read_table(spark, folder, "documents"), "doc_id", "text")
    )


def encode_texts(texts, tokenizer_name, end_id):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, end_id], "<u4"
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_groups, queries.substring_dedup, queries.benchmark_contamination],
)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        expected = connection.sql(expected_sql(query)).to_arrow_table()
    assert_same_table(query(spark, folder).toArrow(), expected)


def test_packed_chunk_checksums_match_token_ids(spark, folder, texts):
    ids = encode_texts(texts, "byte_bpe_50k.json", 0)
    chunks = queries.best_fit_packing(spark, folder).collect()
    for chunk in chunks:
        assert chunk.ids_crc32 == zlib.crc32(
            ids[chunk.doc_id][chunk.start :][: chunk.length]
        )
    assert sum(chunk.length for chunk in chunks) == sum(map(len, ids.values()))


def test_token_files_contain_every_document(spark, folder, texts):
    ids = encode_texts(texts, "word_bpe_49k.json", 1)
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = [
        (doc_id, start, len(tokens), zlib.crc32(tokens))
        for (doc_id, tokens), start in zip(ids.items(), starts)
    ]
    assert collect_tuples(queries.orc_token_files(spark, folder)) == expected


def test_language_model_trains_on_six_of_seven_hash_buckets(spark, folder, texts):
    held_out = {doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2}
    model = brute_force.TrigramModel(
        [texts[doc_id] for doc_id in texts.keys() - held_out], 1000
    )
    rows = queries.language_model_scores(spark, folder).collect()
    assert {row.doc_id for row in rows if row.held_out} == held_out and len(
        rows
    ) == len(texts)
    for row in rows:
        *base_metrics, score = model.score(texts[row.doc_id])
        assert [row.n_tokens, row.n_known, row.base_score] == pytest.approx(
            base_metrics
        )
        assert (row.train_tokens, row.score) == (
            model.tokens,
            pytest.approx(score, rel=0.01),
        )


def test_secret_scan_digest_covers_base_patterns(spark, data_dirs):
    folder = data_dirs["medium"]
    texts = dict(
        collect_tuples(read_table(spark, folder, "documents"), "doc_id", "text")
    )
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    rows = queries.secret_scan(spark, folder).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for row in rows:
        spans = sorted(
            (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
            for rank, (kind, pattern, group, min_length) in enumerate(patterns)
            for match in re.finditer(pattern, texts[row.doc_id])
            if len(match[group]) >= min_length
        )
        assert (
            row.base_sha256
            == sha256(",".join(span[2] for span in spans).encode()).hexdigest()
        )
        assert row.n_assign + row.n_access + row.n_hex == len(spans)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.quality_verdicts, "documents"),
        (queries.toxicity_severity, "documents"),
        (queries.benchmark_contamination, "documents"),
        (queries.secret_scan, "documents"),
        (queries.html_main_text, "pages"),
    ],
)
def test_row_level_query_runs_in_one_pass_without_shuffle(spark, folder, query, table):
    result = query(spark, folder)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("ArrowEvalPython") == 1
        and "Exchange" not in plan
        and "source" not in plan
    )
    assert len(result.collect()) == read_table(spark, folder, table).count()
