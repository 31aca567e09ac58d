"""Check vectorized word splitting and hashing against a word-by-word reference."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from ticketmill.llm.common import arrays
from ticketmill.llm.common.words import NOT_ALPHANUMERIC, RollingHash, TokenizedTexts

text_fragments = st.sampled_from(
    ["a", "A", "é", "\x00", "-", " ", "\n", "\v", " ", "x" * 8, "x" * 61]
)
texts = st.lists(
    st.none() | st.lists(text_fragments, max_size=25).map("".join), max_size=6
)
no_deadline = settings(deadline=None, database=None)


def decode_words(words):
    decoded = [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


def is_one_to_one(values, hashes):
    return (
        len(set(values))
        == len(set(hashes))
        == len(set(zip(values, hashes, strict=True)))
    )


@no_deadline
@given(texts)
def test_word_splitting_matches_regex(texts):
    sliced = pa.array(["skipped", *texts], pa.string())[1:]
    assert decode_words(TokenizedTexts(sliced)) == list(map(brute_force.words, texts))
    assert decode_words(TokenizedTexts(sliced, NOT_ALPHANUMERIC, lower=True)) == [
        re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", brute_force.lower(text))
        for text in texts
    ]


@no_deadline
@given(texts, st.integers(1, 4))
def test_windows_map_one_to_one_to_hashes(texts, length):
    words = TokenizedTexts(pa.array(texts, pa.string()))
    hashes = RollingHash(words.hashes()).of(words.window_starts(length), length)
    windows = [
        window
        for doc_words in decode_words(words)
        for window in brute_force.sliding_windows(doc_words, length)
    ]
    assert is_one_to_one(windows, hashes.tolist())


def test_true_runs_split_at_group_boundaries():
    starts, ends = arrays.find_true_runs(
        np.array([1, 1, 1, 0, 1], bool), np.array([0, 2, 2, 5])
    )
    assert list(zip(starts, ends)) == [(0, 2), (2, 3), (4, 5)]


def test_oversized_item_gets_its_own_batch():
    batches = arrays.split_by_size(np.array([2, 2, 9, 1, 0, 3]), limit=4)
    assert list(batches) == [slice(0, 2), slice(2, 3), slice(3, 6)]
