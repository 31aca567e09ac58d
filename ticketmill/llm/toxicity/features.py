"""Sparse text features: distinct words and their fixed-length prefixes (stems)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ticketmill.llm.common import arrays
from ticketmill.llm.common.words import NOT_ALPHANUMERIC, TokenizedTexts, hash_bytes
from ticketmill.llm.toxicity.ordinal import SparseMatrix

# Stems let a model generalize to unseen forms of a word.
STEM_BYTES = (6, 8, 10)
# Length normalization: features have full weight at about this many distinct words, and less above.
_TYPICAL_WORD_COUNT = 200


class TextFeatures:
    """Hashed features for a batch of texts, computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC, lower=True)
        word_hashes = words.hashes()
        first_indices, ranks = arrays.distinct(word_hashes)
        postings = np.sort(ranks << 32 | arrays.sizes_to_group_ids(words.counts))
        postings = postings[arrays.find_run_offsets(postings)[:-1]]
        self._users = postings & 0xFFFFFFFF
        self._user_bounds = arrays.find_run_offsets(postings >> 32)
        self.distinct_words = np.bincount(self._users, minlength=len(texts))

        starts = words.starts[first_indices]
        lengths = (words.ends - words.starts)[first_indices]
        hashes = [word_hashes[first_indices]]
        word_ids = [np.arange(len(first_indices))]
        for stem_length in STEM_BYTES:
            long_word_ids = np.flatnonzero(lengths > stem_length)
            hashes.append(
                ~hash_bytes(
                    words.data,
                    starts[long_word_ids],
                    np.full(len(long_word_ids), stem_length),
                )
            )
            word_ids.append(long_word_ids)
        self.hashes = np.concatenate(hashes).view(np.int64)
        self._sources = np.concatenate(word_ids)

    def occurrences(self, feature_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pair each given index into ``hashes`` with the index of every text containing its word."""
        word_ids = self._sources[feature_indices]
        counts = np.diff(self._user_bounds)[word_ids]
        text_indices = self._users[
            arrays.concat_ranges(self._user_bounds[word_ids], counts)
        ]
        return np.repeat(feature_indices, counts), text_indices


class SelectedFeatures(NamedTuple):
    """The sorted ``hashes`` of a model's features, and their scale factors."""

    hashes: np.ndarray
    scales: np.ndarray

    def matrix(self, texts: pa.Array) -> SparseMatrix:
        """Build a sparse text-by-feature matrix, with entries in row-major order."""
        features = TextFeatures(texts)
        columns = arrays.lookup_sorted(
            self.hashes, np.arange(len(self.hashes)), features.hashes, -1
        )
        feature_indices, rows = features.occurrences(np.flatnonzero(columns >= 0))
        order = np.lexsort([columns[feature_indices], rows])
        rows = rows[order]
        columns = columns[feature_indices[order]]
        length_norms = np.sqrt(features.distinct_words / _TYPICAL_WORD_COUNT + 0.1)
        return SparseMatrix(
            len(texts), rows, columns, self.scales[columns] / length_norms[rows]
        )
