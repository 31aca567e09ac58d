"""Tests that packing places each token once, without gaps, in a near-minimal sequence count."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import documents, sort_rows, edge_case_rows
from tests.support.compare import collect_tuples
from ticketmill.llm.common.tokens import resolve_tokenizer_path
from ticketmill.llm.packing.configurations import solve_fractional_bin_packing
from ticketmill.llm.packing.layouts import plan_layouts
from ticketmill.llm.packing.sequences import (
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
)


def count_planned_sequences(counts, capacity, groups=128, small_share=0.25):
    layouts = plan_layouts(counts, capacity, groups, small_share)
    assigned_counts = Counter()
    for num_sequences, free_space, contents in layouts:
        assert num_sequences > 0 and 0 <= free_space < capacity
        assert free_space == capacity - sum(
            length * count for length, count in contents
        )
        for length, count in contents:
            assigned_counts[length] += num_sequences * count
    assert assigned_counts == counts
    return sum(layout.sequences for layout in layouts)


def assert_contiguous(packed, capacity):
    by_sequence = defaultdict(list)
    for sequence_id, offset, length in collect_tuples(
        packed, "sequence_id", "offset", "length"
    ):
        by_sequence[sequence_id].append((offset, length))
    for pieces in by_sequence.values():
        offsets, lengths = zip(*pieces)
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])] and sum(lengths) <= capacity
        )


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 100), st.integers(1, 9) | st.integers(1, 10**10), max_size=30
    ),
    st.integers(1, 40),
    st.sampled_from([0.05, 0.25, 0.5]),
    st.sampled_from([1, 1001]),
)
def test_every_piece_is_assigned_exactly_once(counts, groups, small_share, scale):
    scaled = {length * scale: count for length, count in counts.items()}
    count_planned_sequences(scaled, 100 * scale, groups, small_share)


def test_linear_program_finds_known_optimum():
    sizes = np.array([14, 31, 36, 45])
    demands = np.array([211, 395, 610, 97]) * 100
    configurations, bins = solve_fractional_bin_packing(sizes, demands, 100)
    assert bins.sum() == pytest.approx(45_225) and (configurations @ sizes <= 100).all()
    assert bins @ configurations == pytest.approx(demands)


def test_configuration_lp_beats_best_fit_on_worst_case_input():
    counts = {510: 600, 270: 600, 260: 600, 230: 1200}
    assert count_planned_sequences(counts, 1000, small_share=0.2) == 900
    assert count_planned_sequences(counts, 1000, small_share=1) == 1100


def test_typical_lengths_pack_close_to_lower_bound():
    rng = random.Random(3)
    counts = Counter(
        int(rng.lognormvariate(6.5, 0.9)) % 2048 + 1 for _ in range(50_000)
    )
    lower_bound = sum(length * count for length, count in counts.items()) / 2048
    assert count_planned_sequences(counts, 2048) <= math.ceil(1.001 * lower_bound)


def test_edge_case_rows_are_split_packed_and_assembled_losslessly(small_blocks):
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    capacity = 64
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = [*edge_case_rows(), (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for piece, end in enumerate(
            range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        ):
            start = max(0, end - capacity)
            expected.append(
                (doc_id, piece, start, np.array(ids[start:end], "<u4").tobytes())
            )

    pieces = tokenize_and_split(
        documents(small_blocks, rows), tokenizer_path, 0, capacity
    )
    packed = pack_pieces(pieces, capacity)
    assert collect_tuples(packed, "doc_id", "piece", "start", "ids") == sort_rows(
        expected
    )
    assert_contiguous(packed, capacity)
    sequences = dict(collect_tuples(assemble_sequences(packed), "sequence_id", "ids"))
    for row in packed.collect():
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids


def test_skewed_length_is_ranked_in_buckets(spreading_spark):
    rows = [
        (length, "same", "old", "kept") for length in [4] * 60 + [6] * 20 + [2] * 20
    ]
    schema = "length int, row string, offset string, rank string"
    packed = pack_pieces(spreading_spark.createDataFrame(rows, schema), capacity=10)
    assert packed.columns == ["length", "row", "rank", "sequence_id", "offset"]
    assert_contiguous(packed, 10)
    sequence_ids = collect_tuples(packed, "sequence_id")
    assert (len(sequence_ids), len(set(sequence_ids))) == (100, 40)


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        pack_pieces(spark.createDataFrame([(length,)], "length int"), capacity=10)


def test_empty_input_returns_no_rows(spark):
    pieces = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path("byte_bpe_50k.json"), 0
    )
    assert pack_pieces(pieces).collect() == []
