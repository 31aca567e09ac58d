"""Document statistics and feature extraction for the quality classifier."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa

from ticketmill.llm.common import arrays
from ticketmill.llm.common.words import (
    WHITE_SPACE,
    RollingHash,
    TokenizedTexts,
    hash_bytes,
)

REPEAT_WINDOW = 5

# Maps each feature, a (count, optional denominator) pair, to its monotonic constraint on the
# score: -1 for non-increasing, 1 for non-decreasing and 0 for unconstrained.
FEATURES = {
    ("n_words", None): 0,
    ("word_chars", "n_words"): 0,
    ("n_words", "n_lines"): 0,
    ("n_digits", "word_chars"): 0,
    ("n_stops", "n_words"): 0,
    ("n_distinct_words", "n_words"): 0,
    ("n_letters", "word_chars"): 1,
    ("n_symbols", "n_words"): -1,
    ("n_capitals", "word_chars"): -1,
    ("n_exclamations", "n_words"): -1,
    ("n_dup_lines", "n_lines"): -1,
    ("n_repeat_words", "n_words"): -1,
}

# Every non-ASCII UTF-8 character starts with one of these bytes and is counted as a letter.
_LEADING_BYTES = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(range(0x80)).translate(None, WHITE_SPACE) + _LEADING_BYTES,
    "n_letters": string.ascii_letters.encode() + _LEADING_BYTES,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_symbols": b"#*$%&|<>",
    "n_stops": b".,;:",
    "n_exclamations": b"!?",
}


def compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute the counts referenced by ``FEATURES`` for each text."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_indices = arrays.sizes_to_group_ids(words.counts)
    counts = {"n_words": words.counts}

    data = words.data.tobytes()
    for name, byte_class in _COUNTED_BYTES.items():
        byte_mask = data.translate(bytes(code in byte_class for code in range(256)))
        counts[name] = arrays.sum_by_group(
            np.frombuffer(byte_mask, bool), words.byte_bounds
        )

    first_indices, _ = _distinct_per_text(hashes, text_indices)
    counts["n_distinct_words"] = np.bincount(
        text_indices[first_indices], minlength=len(texts)
    )

    starts = words.window_starts(REPEAT_WINDOW)
    _, inverse_indices = _distinct_per_text(
        RollingHash(hashes).of(starts, REPEAT_WINDOW), text_indices[starts]
    )
    repeated_starts = starts[np.bincount(inverse_indices)[inverse_indices] > 1]
    is_repeated = arrays.covered(
        repeated_starts, repeated_starts + REPEAT_WINDOW, len(words)
    )
    counts["n_repeat_words"] = arrays.sum_by_group(is_repeated, words.bounds)
    return counts | _count_lines(words, text_indices)


def build_feature_matrix(counts: dict[str, np.ndarray]) -> np.ndarray:
    """Build a matrix with one row per text and one column per entry in ``FEATURES``."""
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator in FEATURES
        ]
    )


def _count_lines(
    words: TokenizedTexts, word_text_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Count each text's non-blank lines and how many of them duplicate an earlier line."""
    line_offsets = np.append(0, np.flatnonzero(words.data == ord("\n")) + 1)
    first_word_indices = np.searchsorted(words.starts, line_offsets)
    nonblank_lines = np.flatnonzero(np.diff(first_word_indices))
    hashes = hash_bytes(
        words.data, line_offsets[nonblank_lines], np.diff(line_offsets)[nonblank_lines]
    )
    text_indices = word_text_indices[first_word_indices[nonblank_lines]]
    first_indices, _ = _distinct_per_text(hashes, text_indices)
    line_counts = np.bincount(text_indices, minlength=len(words.counts))
    distinct_counts = np.bincount(
        text_indices[first_indices], minlength=len(line_counts)
    )
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _distinct_per_text(
    hashes: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return arrays.distinct(arrays.splitmix64(hashes) + text_indices.view(np.uint64))
