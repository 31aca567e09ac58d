"""Vectorized word tokenization and hashing that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from ticketmill.llm.common.arrays import (
    read_uint64_at,
    flatten_binary_array,
    splitmix64,
    concat_ranges,
)

# Word separator bytes. All are ASCII, so multi-byte UTF-8 characters are never split.
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 64
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


class TokenizedTexts:
    """A batch of texts split into words, indexed consecutively across the batch.

    ``data`` holds the texts as UTF-8, each followed by a line feed, and ``byte_bounds`` holds their
    byte offsets. ``starts`` and ``ends`` are the byte offsets of each word. ``bounds`` holds the
    word offsets of the texts, and ``counts`` their word counts. ``lower`` affects only A to Z.
    """

    def __init__(
        self, texts: pa.Array, separators: bytes = WHITE_SPACE, lower: bool = False
    ):
        empty, line_feed = (pa.scalar(text, pa.large_binary()) for text in (b"", b"\n"))
        filled = texts.cast(pa.large_binary()).fill_null(empty)
        data, self.byte_bounds = flatten_binary_array(
            pc.binary_join_element_wise(filled, empty, line_feed)
        )
        padded = data.tobytes() + b" " * 8
        self.data = np.frombuffer(padded.lower() if lower else padded, np.uint8)

        is_word_byte = bytes(code not in separators for code in range(256))
        word_mask = np.frombuffer(padded.translate(is_word_byte), bool)
        boundaries = np.flatnonzero(np.diff(word_mask, prepend=False))
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.bounds = np.searchsorted(self.starts, self.byte_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """Return a platform-independent 64-bit hash of each word."""
        return hash_bytes(self.data, self.starts, self.ends - self.starts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words within a single text."""
        return concat_ranges(self.bounds[:-1], np.maximum(self.counts - length + 1, 0))


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash byte ranges in vectorized 8-byte chunks. ``data`` must end with 8 bytes of padding."""
    hashes = lengths.astype(np.uint64) * _HASH_MULTIPLIER
    hashes = splitmix64(
        hashes
        ^ (read_uint64_at(data, starts) & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
    )
    active = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[active] - offset
        chunks = (
            read_uint64_at(data, starts[active] + offset)
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[active] = splitmix64(hashes[active] ^ chunks)
        active = active[remaining > 8]
    hashes[active] = [
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in zip(starts[active].tolist(), lengths[active].tolist())
    ]
    return hashes


class RollingHash:
    """Rabin-Karp hashes of word n-grams: polynomials in an odd ``base``, modulo 2 ** 64.

    Each hash is computed from two prefix sums, so it takes constant time for any n-gram length.
    """

    def __init__(self, word_hashes: np.ndarray, base: int = _HASH_MULTIPLIER):
        size = len(word_hashes)
        self._sums = np.zeros(size + 1, np.uint64)
        np.cumsum(
            word_hashes * np.cumprod(np.full(size, base, np.uint64)), out=self._sums[1:]
        )
        self._inverse_powers = np.cumprod(
            np.full(size, pow(base, -1, 1 << 64), np.uint64)
        )

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Return the hashes of the n-grams with the given start indices and lengths."""
        return (
            self._sums[starts + lengths] - self._sums[starts]
        ) * self._inverse_powers[starts]
