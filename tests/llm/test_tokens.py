"""Test that cached chunk encoding matches the tokenizer and token ids round-trip through ORC."""

from functools import cache
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import orc
from pyspark.sql.functions import col, size
from tokenizers import Tokenizer, normalizers

from tests.llm.samples import documents, sort_rows, edge_case_rows, prose
from tests.support.compare import collect_tuples
from ticketmill.llm.common.tokens import TextEncoder, resolve_tokenizer_path
from ticketmill.llm.token_files import read_token_files, write_token_files

text_fragments = st.sampled_from(
    [*"aZé1'.,!?<  \n\n\t\r\x1c\x85  　́Σ東\U0001f600", "'s", "<|endoftext|>"]
)


@cache
def both_ways(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name)), TextEncoder(
        resolve_tokenizer_path(name), end_id=1
    )


def whole(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_in_chunks(encoder, texts):
    ids, offsets = encoder(pa.array(texts, pa.string()))
    return [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(texts=st.lists(st.lists(text_fragments, max_size=20).map("".join), max_size=5))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    tokenizer, encoder = both_ways(name)
    assert encode_in_chunks(encoder, texts) == [
        whole(tokenizer, text) for text in texts
    ]


def test_prepend_normalizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "marking.json"))
    encoder = TextEncoder(str(tmp_path / "marking.json"), end_id=1)
    assert encode_in_chunks(encoder, ["one two, three"]) == [
        whole(tokenizer, "one two, three")
    ]


def written(spark, rows, output_dir, **options):
    docs = documents(spark, rows)
    write_token_files(
        docs, str(output_dir), resolve_tokenizer_path("word_bpe_49k.json"), 1, **options
    )
    return read_token_files(spark, str(output_dir))


def test_edge_case_rows_round_trip_in_order_with_contiguous_offsets(
    small_blocks, tmp_path
):
    tokenizer, _ = both_ways("word_bpe_49k.json")
    stored = written(small_blocks, edge_case_rows(), tmp_path, docs_per_file=2)
    expected = sort_rows(
        (doc_id, whole(tokenizer, text)) for doc_id, text in edge_case_rows()
    )
    assert collect_tuples(stored, "doc_id", "ids") == expected

    starts, doc_ids, sizes = zip(
        *collect_tuples(stored, "start", "doc_id", size("ids"))
    )
    assert list(doc_ids) == [doc_id for doc_id, _ in expected]
    assert list(starts) == [0, *accumulate(sizes[:-1])]


def test_orc_files_have_multiple_stripes_and_lookup_reads_one_row_group(
    spark, tmp_path
):
    rows = [
        (2 * n, prose(n % 50, 30))
        for n in range(3000 * spark.sparkContext.defaultParallelism)
    ]
    written(spark, rows, tmp_path, stripe_bytes=1 << 16)
    files = [orc.ORCFile(path) for path in (tmp_path / "documents").glob("*.orc")]
    assert max(file.nstripes for file in files) > 1
    assert {file.row_index_stride for file in files} == {1000}

    def count_scanned_rows(doc_id):
        lookup_df = spark.read.orc(str(tmp_path / "documents")).filter(
            col("doc_id") == doc_id
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    assert 0 < count_scanned_rows(3000) <= 1000
    # These ids fall within a row group's min/max range, so only its Bloom filter can rule them out.
    assert min(map(count_scanned_rows, (3001, 3003))) == 0


def test_empty_table_round_trips(spark, tmp_path):
    assert written(spark, [], tmp_path).collect() == []
