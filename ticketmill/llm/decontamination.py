"""Benchmark contamination detection using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The fingerprint of a window of words is its k-gram with the minimum hash. Identical windows select
the same k-gram, so every shared window has a matching fingerprint, although only about a quarter
of all k-grams are looked up. Each match is then extended word by word in both directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, isnotnull

from ticketmill.llm.common import arrays
from ticketmill.llm.common.batches import SPANS_TYPE, Columns, add_text_columns
from ticketmill.llm.common.words import NOT_ALPHANUMERIC, RollingHash, TokenizedTexts
from ticketmill.scratch import materialize

_CONTAMINATION_SCHEMA = (
    f"n_words bigint, n_hit bigint, hits {SPANS_TYPE}, items array<string>"
)
_CHARACTERS_PER_ITEM = 32


def mark_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    gram: int = 7,
    least_share: float = 0.05,
    text_column: str = "text",
    characters_per_pass: int = 32_000_000,
) -> DataFrame:
    """Mark the words in each document that match a window of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII alphanumeric or non-ASCII
    characters, with A to Z lowercased. A window is ``window`` consecutive words of an item, or the
    entire item if it is shorter. Adds ``n_words``, ``n_hit``, ``hits`` (spans of word indices),
    ``items`` (sorted ids of the matched items) and ``contaminated``, which is true if any word
    matches and the fraction of matched words is at least ``least_share``.

    The benchmark fingerprints are sent to the executors, so the documents are not shuffled. A
    benchmark larger than ``characters_per_pass`` takes multiple passes, with the same result.

    Null and empty texts have no words and never match. Long texts are not truncated. Duplicate
    rows get the same result, and duplicate items are listed once. An item with a null id produces
    hits but is not listed. An empty benchmark flags nothing, and empty input returns no rows.
    Existing columns with the output names are overwritten, and all others are preserved.
    """
    if not 1 <= gram <= window:
        raise ValueError("A k-gram needs a word, and must fit into a window")
    marked, previous_columns = docs, []
    for items in _batch_benchmark_items(benchmark, characters_per_pass):
        pass_input = materialize(marked) if previous_columns else marked
        search = _BenchmarkIndex(items, window, gram).search
        marked = add_text_columns(
            pass_input, text_column, search, _CONTAMINATION_SCHEMA, *previous_columns
        )
        previous_columns = [col("hits"), col("items")]

    threshold = Fraction(least_share).limit_denominator(10**6)
    meets_threshold = (
        col("n_hit") * threshold.denominator >= col("n_words") * threshold.numerator
    )
    return marked.withColumn("contaminated", (col("n_hit") > 0) & meets_threshold)


def _batch_benchmark_items(benchmark: DataFrame, max_chars: int) -> Iterator[list[Row]]:
    """Yield one or more batches, each within ``max_chars`` unless it holds a single item."""
    batch, batch_size = [], 0
    items = benchmark.select(col("item_id").cast("string"), col("text").cast("string"))
    for item in items.filter(isnotnull("text")).toLocalIterator():
        item_size = len(item.text) + _CHARACTERS_PER_ITEM
        if batch and batch_size + item_size > max_chars:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += item_size
    yield batch


class _HashedTexts:
    """Word hashes for a batch of texts."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        self.hashes = words.hashes()
        self.bounds = words.bounds
        self.counts = words.counts

    def owner(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each word position."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def winnow(
        self, rolling_hash: RollingHash, window: int, gram: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the position and hash of each window's minimum-hash k-gram (leftmost on ties)."""
        starts = arrays.concat_ranges(
            self.bounds[:-1], np.maximum(self.counts - window + 1, 0)
        )
        if gram == window or not len(starts):
            return starts, arrays.splitmix64(rolling_hash.of(starts, gram))
        gram_hashes = arrays.splitmix64(
            rolling_hash.of(np.arange(len(self.hashes) - gram + 1), gram)
        )

        # Pack the offset into the low bits of each hash so the minimum also gives its position.
        offset_bits = (window - gram).bit_length()
        keys = gram_hashes >> offset_bits << offset_bits
        num_windows = len(self.hashes) - window + 1
        min_keys = keys[:num_windows].copy()
        for offset in range(1, window - gram + 1):
            np.minimum(
                min_keys, keys[offset : offset + num_windows] | offset, out=min_keys
            )
        positions = starts + (min_keys[starts] & (1 << offset_bits) - 1).view(np.int64)
        positions = positions[arrays.find_run_offsets(positions)[:-1]]
        return positions, gram_hashes[positions]


class _FingerprintIndex:
    """Sorted fingerprints of the items that share a window length.

    Fingerprints that repeat within an item with the same context would extend identically, so they
    are deduplicated. Otherwise a repetitive item and document would match at every position pair.
    """

    def __init__(
        self, items: _HashedTexts, window: int, gram: int, is_included: np.ndarray
    ):
        self.window, self.gram = window, gram
        rolling_hash = RollingHash(items.hashes)
        positions, hashes = items.winnow(rolling_hash, window, gram)
        item_idx = items.owner(positions)
        positions, hashes, item_idx = (
            values[is_included[item_idx]] for values in (positions, hashes, item_idx)
        )
        before = np.minimum(positions - items.bounds[item_idx], window - 1)
        after = np.minimum(items.bounds[item_idx + 1] - positions, window)
        context_hashes = rolling_hash.of(positions - before, before + after)
        unique_idx, _ = arrays.distinct_rows([hashes, item_idx, before, context_hashes])
        self._places = positions[unique_idx]
        self._hashes = hashes[unique_idx]

        # A hash prefix filter rejects most lookups before the binary search.
        self._shift = 60 - len(unique_idx).bit_length()
        self._may_occur = np.zeros(1 << 64 - self._shift, bool)
        self._may_occur[self._hashes >> self._shift] = True

    def join(
        self, positions: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield the document and item positions of matching fingerprints in bounded batches."""
        is_candidate = self._may_occur[(hashes >> self._shift).view(np.int64)]
        positions = positions[is_candidate]
        hashes = hashes[is_candidate]
        starts = np.searchsorted(self._hashes, hashes)
        counts = np.searchsorted(self._hashes, hashes, "right") - starts
        for batch in arrays.split_by_size(counts, 1 << 18):
            matches = arrays.concat_ranges(starts[batch], counts[batch])
            yield np.repeat(positions[batch], counts[batch]), self._places[matches]


class _BenchmarkIndex:
    """Index of benchmark items. An item shorter than the window is hashed as one fingerprint."""

    def __init__(self, items: list[Row], window: int, gram: int):
        self._ids = [item.item_id for item in items]
        self._items = _HashedTexts(
            pa.array([item.text for item in items], pa.large_string())
        )
        lengths = np.minimum(self._items.counts, window)
        self._fingerprints = [
            _FingerprintIndex(self._items, n, gram if n == window else n, lengths == n)
            for n in np.unique(lengths[lengths > 0]).tolist()
        ]

    def search(
        self,
        texts: pa.Array,
        hits: pa.ListArray | None = None,
        items: pa.ListArray | None = None,
    ) -> Columns:
        """Find matches and merge them with the ``hits`` and ``items`` from previous passes."""
        docs = _HashedTexts(texts)
        is_hit, matched_ids = np.zeros(len(docs.hashes), bool), [
            set() for _ in range(len(texts))
        ]
        if hits is not None:
            doc_offsets = np.repeat(docs.bounds[:-1], hits.value_lengths())
            starts, ends = (
                doc_offsets + field.to_numpy() for field in hits.flatten().flatten()
            )
            is_hit[arrays.concat_ranges(starts, ends - starts)] = True
            matched_ids = list(map(set, items.to_pylist()))

        rolling_hash = RollingHash(docs.hashes)
        for index in self._fingerprints:
            for doc_pos, item_pos in index.join(
                *docs.winnow(rolling_hash, index.window, index.gram)
            ):
                before = self._agreement(
                    docs, doc_pos, item_pos, -np.arange(1, index.window)
                )
                after = self._agreement(
                    docs, doc_pos, item_pos, np.arange(index.window)
                )
                is_match = before + after >= index.window
                is_hit[
                    arrays.concat_ranges(
                        (doc_pos - before)[is_match], (before + after)[is_match]
                    )
                ] = True
                pairs = docs.owner(doc_pos[is_match]) << 32 | self._items.owner(
                    item_pos[is_match]
                )
                for pair in np.unique(pairs).tolist():
                    matched_ids[pair >> 32].add(self._ids[pair & 0xFFFFFFFF])
        return {
            "n_words": docs.counts,
            "n_hit": arrays.sum_by_group(is_hit, docs.bounds),
            "hits": arrays.spans_by_group(
                *arrays.find_true_runs(is_hit, docs.bounds), docs.bounds
            ),
            "items": [sorted(ids - {None}) for ids in matched_ids],
        }

    def _agreement(
        self,
        docs: _HashedTexts,
        doc_pos: np.ndarray,
        item_pos: np.ndarray,
        offsets: np.ndarray,
    ) -> np.ndarray:
        """Count matching words along ``offsets`` for each position pair, until a mismatch."""
        items = self._items
        doc_idx = docs.owner(doc_pos)
        item_idx = items.owner(item_pos)
        min_offsets = np.maximum(
            docs.bounds[doc_idx] - doc_pos, items.bounds[item_idx] - item_pos
        )
        end_offsets = np.minimum(
            docs.bounds[doc_idx + 1] - doc_pos, items.bounds[item_idx + 1] - item_pos
        )
        lengths = np.zeros(len(doc_pos), np.int64)
        active = np.arange(len(doc_pos))
        for offset in offsets:
            active = active[
                (min_offsets[active] <= offset) & (offset < end_offsets[active])
            ]
            item_hashes = items.hashes[item_pos[active] + offset]
            active = active[docs.hashes[doc_pos[active] + offset] == item_hashes]
            lengths[active] += 1
        return lengths
