"""Substring deduplication: remove passages that occur more than once in a corpus."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ticketmill.llm.common import arrays
from ticketmill.llm.common.batches import SPANS_TYPE, Columns
from ticketmill.llm.common.blocks import write_text_blocks
from ticketmill.llm.common.exchange import ask, corpus_totals, assign_shards
from ticketmill.llm.common.words import RollingHash, TokenizedTexts

_SECOND_HASH_BASE = 0xD6E8FEB86659FD93


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once in the corpus.

    Windows are counted across the corpus by Rabin-Karp hash, and duplicate windows are merged into
    maximal spans. All occurrences are removed, including repeats within a single document. Words
    are split on ASCII whitespace and compared without normalization. Two windows match if they have
    the same 64-bit hash and a second hash assigns them to the same shard. Since the shard count
    grows with the corpus, the false positive rate per window stays near 1e-13.

    Returns one row per input row: its id, ``n_words``, ``n_removed``, the ``removed`` spans of word
    indices (zero-based, end exclusive), and ``kept_text``, which omits those words and their
    trailing whitespace. Texts that are null, empty or shorter than a window are unchanged, and long
    texts are not truncated. Identical rows count as duplicates of each other. Ids may be null or
    non-unique, other columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    blocks = write_text_blocks(docs, id_column, text_column)
    schema = blocks.per_document(
        f"n_words bigint, n_removed bigint, removed {SPANS_TYPE}, kept_text string"
    )
    request_factory = partial(_WindowCountRequest, length=window, shards=blocks.shards)
    return ask(blocks, request_factory, corpus_totals, schema).withColumnRenamed(
        "id", id_column
    )


class _WindowCountRequest:
    """Requests the corpus-wide occurrence count of each distinct window in a block."""

    def __init__(self, rows: pa.RecordBatch, length: int, shards: int):
        self._ids = rows["id"]
        self._words = TokenizedTexts(rows["text"])
        self._length = length
        word_hashes = self._words.hashes()
        self._starts = self._words.window_starts(length)
        window_hashes = RollingHash(word_hashes).of(self._starts, length)
        first_indices, self._ranks = arrays.distinct(window_hashes)
        self.records = [window_hashes[first_indices], np.bincount(self._ranks)]
        shard_hashes = RollingHash(word_hashes, _SECOND_HASH_BASE).of(
            self._starts, length
        )
        self.destinations = assign_shards(shard_hashes[first_indices], shards)

    def conclude(self, occurrences: np.ndarray) -> Columns:
        words = self._words
        repeated_starts = self._starts[(occurrences > 1)[self._ranks]]
        is_removed = arrays.covered(
            repeated_starts, repeated_starts + self._length, len(words)
        )
        starts, ends = arrays.find_true_runs(is_removed, words.bounds)
        return {
            "id": self._ids,
            "n_words": words.counts,
            "n_removed": arrays.sum_by_group(is_removed, words.bounds),
            "removed": arrays.spans_by_group(starts, ends, words.bounds),
            "kept_text": _remove_word_spans(words, starts, ends),
        }


def _remove_word_spans(
    words: TokenizedTexts, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word spans and their trailing whitespace removed."""
    text_ends = words.byte_bounds[1:] - 1
    text_indices = np.searchsorted(words.bounds, starts, "right") - 1
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(
        np.append(words.starts, len(words.data))[ends], text_ends[text_indices]
    )

    run_lengths = np.diff(
        [0, *np.column_stack([byte_starts, byte_ends]).flat, text_ends[-1] + 1]
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[text_ends] = False
    offsets = arrays.sizes_to_offsets(arrays.sum_by_group(keep_mask, words.byte_bounds))
    return arrays.build_binary_array(
        words.data[: len(keep_mask)][keep_mask], offsets
    ).view(pa.large_string())
