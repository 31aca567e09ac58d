"""A single-file n-gram trie encoded as Elias-Fano sequences (Pibiri and Venturini, 2017).

Each level stores its nodes in sorted order, with monotone pointers mapping each parent to its range
of children. A child's token id is offset by the last value before that range, so the ids of a level
form one increasing sequence and a child lookup becomes a successor search.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ticketmill.llm.common.arrays import sizes_to_offsets, find_run_offsets
from ticketmill.llm.language_model.elias_fano import EliasFano, PackedInts


class TrieLevelData(NamedTuple):
    """An unencoded level: ``words``, their offsets by parent (``bounds``) and integer ``values``."""

    bounds: np.ndarray
    words: np.ndarray
    values: Sequence[np.ndarray]


class TrieLevel:
    """An encoded trie level. ``values`` are indexed by node."""

    def __init__(self, parts: Iterator[np.ndarray]):
        self._pointers = EliasFano(parts)
        self._words = EliasFano(parts)
        self.values = [PackedInts(parts) for _ in range(next(parts)[0])]

    @staticmethod
    def encode(level: TrieLevelData) -> list[np.ndarray]:
        deltas = np.diff(level.words, prepend=0)
        first_children = level.bounds[:-1][np.diff(level.bounds) > 0]
        deltas[first_children] = level.words[first_children] + 1
        return [
            *EliasFano.encode(level.bounds),
            *EliasFano.encode(sizes_to_offsets(deltas)),
            np.array([len(level.values)], np.uint64),
            *(part for values in level.values for part in PackedInts.encode(values)),
        ]

    def find(
        self, parents: np.ndarray, token_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up each token under its parent; return the matching input indices and child nodes.

        Consecutive duplicates are looked up only once, so sorted input is fastest.
        """
        contexts, run_lengths = _run_length_encode(parents)
        bases = np.repeat(self._words[self._pointers[contexts]], run_lengths)
        ends = np.repeat(self._pointers[contexts + 1], run_lengths)
        search_keys, run_lengths = _run_length_encode(bases + token_ids + 1)
        positions, is_equal = (
            np.repeat(part, run_lengths) for part in self._words.successors(search_keys)
        )
        matches = np.flatnonzero(is_equal & (positions <= ends))
        return matches, positions[matches] - 1


def write_trie(levels: Sequence[TrieLevelData], folder: str) -> str:
    """Write a trie and return its file name, which is unique so that task retries never collide."""
    filename = f"{uuid.uuid4().hex}.arrow"
    filesystem, path = _resolve_filesystem(folder)
    filesystem.create_dir(path)
    schema = pa.schema({"parts": pa.large_list(pa.uint64())})
    with filesystem.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_file(
        sink, schema
    ) as writer:
        for level in levels:
            writer.write_batch(
                pa.RecordBatch.from_pydict({"parts": TrieLevel.encode(level)}, schema)
            )
    return filename


def open_trie(folder: str, filename: str) -> list[TrieLevel]:
    """Load a trie's levels, memory-mapping locally mounted files and fetching remote ones."""
    filesystem, path = _resolve_filesystem(folder)
    reader = pa.ipc.open_file(filesystem.open_input_file(f"{path}/{filename}"))
    batches = map(reader.get_batch, range(reader.num_record_batches))
    return [
        TrieLevel(part.values.to_numpy() for part in batch["parts"])
        for batch in batches
    ]


def _run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    offsets = find_run_offsets(values)
    return values[offsets[:-1]], np.diff(offsets)


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), re.sub("^file:(//)?", "", folder)
    return fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", folder))
