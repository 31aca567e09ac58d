"""Array helpers. ``offsets`` split a flat array: group i spans offsets[i] to offsets[i + 1]."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    mixed = values.astype(np.uint64)
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def read_uint64_at(data: np.ndarray, byte_offsets: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at each byte offset in ``data``."""
    return np.ndarray((data.nbytes - 7,), "<u8", data, strides=(1,))[byte_offsets]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert the sizes of consecutive groups to offsets."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def sizes_to_group_ids(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each group, or 0 for an empty group."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=sums.dtype
    )
    return sums


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct key, in ascending key order, and each element's dense rank."""
    order, sorted_keys = _sort_with_indices(keys)
    offsets = find_run_offsets(sorted_keys)
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = sizes_to_group_ids(np.diff(offsets))
    return order[offsets[:-1]], ranks


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort integer keys in ascending order, and the sorted keys.

    Sorting each key's high bits packed with its index takes under half the time of ``argsort``.
    Only a few adjacent keys remain out of order, which a merge sort fixes in about one pass.
    """
    index_bits = len(keys).bit_length()
    packed = keys.astype(np.uint64)
    packed -= keys.min(initial=0).astype(np.uint64)
    packed >>= max(int(packed.max(initial=0)).bit_length() + index_bits - 64, 0)
    packed <<= index_bits
    packed |= np.arange(len(keys), dtype=np.uint32)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    sorted_keys = keys[order]
    if (sorted_keys[1:] < sorted_keys[:-1]).any():
        fixup_order = np.argsort(sorted_keys, kind="stable")
        return order[fixup_order], sorted_keys[fixup_order]
    return order, sorted_keys


def distinct_rows(columns: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Apply :func:`distinct` to a composite key whose first column is the most significant."""
    unique_indices, ranks = distinct(columns[0])
    for column in columns[1:]:
        if (column != column[unique_indices][ranks]).any():
            unique_indices, ranks = distinct(ranks * len(column) + distinct(column)[1])
    return unique_indices, ranks


def sum_by_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum integer values grouped by rank."""
    return np.bincount(ranks, values).astype(np.int64)


def lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: int
) -> np.ndarray:
    """Return the value for each query key, or ``default``. ``keys`` must be sorted ascending."""
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], default)


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions in any [start, end) interval."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, split at group boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def spans_by_group(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Convert sorted intervals to one (start, end) list per group, relative to the group's start."""
    span_offsets = np.searchsorted(starts, offsets)
    group_starts = np.repeat(offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - group_starts, ends - group_starts], ["start", "end"]
    )
    return pa.ListArray.from_arrays(span_offsets, spans)


def split_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices whose total size is at most ``limit``. An oversized item gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of an Arrow string or binary array, which must have no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets; inverts :func:`flatten_binary_array`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
