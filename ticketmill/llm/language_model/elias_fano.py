"""Compressed integer sequences that support vectorized random access without decompression.

Each sequence is encoded as a few uint64 arrays (``parts``) and loaded from an iterator over them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from ticketmill.llm.common.arrays import sizes_to_offsets, read_uint64_at

# Select lookup table: eight bit positions per byte value, with the set bits listed first.
_SET_BIT_POSITIONS = np.argsort(
    1 - (np.arange(256)[:, None] >> np.arange(8) & 1), kind="stable"
).ravel()


class PackedInts:
    """Integers bit-packed as offsets from their minimum, using the fewest bits (up to 56)."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self._least, self._width = next(parts).view(np.int64).tolist()
        self._words = next(parts)

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        min_value = int(values.min()) if len(values) else 0
        offsets = (values - min_value).astype("<u8")
        width = int(offsets.max(initial=0)).bit_length()
        bits = np.unpackbits(
            offsets.view(np.uint8).reshape(-1, 8), 1, width, bitorder="little"
        )
        return [np.array([min_value, width]).view(np.uint64), _pack_bits(bits.ravel())]

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self._width
        chunks = read_uint64_at(self._words, bit_offsets >> 3).view(np.int64)
        return (chunks >> (bit_offsets & 7) & (1 << self._width) - 1) + self._least


class EliasFano:
    """A non-decreasing sequence of n integers up to u, stored in about 2 + log2(u / n) bits each.

    The low bits of each value are bit-packed. The high bits are unary-coded: the value at index i
    sets bit ``high + i + 1`` of a bit vector, so ones count values and zeros delimit the buckets
    of values that share the same high bits.
    """

    def __init__(self, parts: Iterator[np.ndarray]):
        self._size, self._low_width, self._last = next(parts).tolist()
        self._lows = PackedInts(parts)
        self._highs = next(parts)
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._highs))
        self._zeros_before = 64 * np.arange(len(self._ones_before)) - self._ones_before

    @staticmethod
    def encode(values: np.ndarray) -> list[np.ndarray]:
        size = len(values)
        max_value = int(values.max(initial=0))
        low_width = max(0, (max_value // max(size, 1)).bit_length() - 1)
        highs = np.zeros((max_value >> low_width) + size + 1, bool)
        # Reserve a leading zero so that every bucket, including the first, starts with a zero.
        highs[(values >> low_width) + np.arange(1, size + 1)] = True
        lows = PackedInts.encode(values & (1 << low_width) - 1)
        return [
            np.array([size, low_width, max_value], np.uint64),
            *lows,
            _pack_bits(highs),
        ]

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        highs = self._select(places, of_zeros=False) - places - 1
        return highs << self._low_width | self._lows[places]

    def successors(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first value >= each target, and whether it is an exact match."""
        targets = np.minimum(targets, self._last + 1)
        highs = targets >> self._low_width
        lows = targets & (1 << self._low_width) - 1
        starts = self._select(highs, of_zeros=True) - highs
        ends = self._select(highs + 1, of_zeros=True) - highs - 1
        is_equal = np.zeros(len(targets), bool)
        active = np.flatnonzero(starts < ends)
        while len(active):
            start, end = starts[active], ends[active]
            middle = (start + end) >> 1
            diff = self._lows[middle] - lows[active]
            is_equal[active[diff == 0]] = True
            starts[active] = start = np.where(diff < 0, middle + 1, start)
            ends[active] = end = np.where(diff < 0, end, middle)
            active = active[start < end]
        return starts, is_equal

    def _select(self, ranks: np.ndarray, of_zeros: bool) -> np.ndarray:
        """Return the positions of the ones (zeros if ``of_zeros``) with the given 0-based ranks."""
        prefix_counts = self._zeros_before if of_zeros else self._ones_before
        word_idx = np.searchsorted(prefix_counts, ranks, "right") - 1
        words = ~self._highs[word_idx] if of_zeros else self._highs[word_idx]
        ranks = (ranks - prefix_counts[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for half_width in (32, 16, 8):
            lower_popcount = np.bitwise_count(words & (1 << half_width) - 1)
            in_upper_half = (ranks >= lower_popcount).view(np.uint8)
            ranks -= lower_popcount * in_upper_half
            bit_offsets += (shift := in_upper_half * half_width)
            words >>= shift
        return (
            word_idx * 64
            + bit_offsets
            + _SET_BIT_POSITIONS[(words & 255).view(np.int64) * 8 + ranks]
        )


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    """Pack bits into 64-bit words, padded with at least one trailing zero word."""
    packed = np.packbits(bits, bitorder="little")
    return np.pad(packed, (0, -len(packed) % 8 + 8)).view("<u8")
