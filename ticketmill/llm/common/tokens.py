"""Encode texts as token ids using the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ticketmill.llm.common.arrays import build_binary_array, flatten_binary_array

ID_BYTES = 4

_CHUNK_CACHE_SCHEMA = pa.schema({"chunk": pa.large_binary(), "ids": pa.large_binary()})
_MAX_CACHE_ENTRIES = 1 << 20
_MAX_CACHED_CHUNK_BYTES = 64
_PROBE_TEXT = "It's 1,2.5  km,\tisn't it?! \n\nÉté\u00a0 déjà... 東京 (a.m.): x \u0301;OK!\r\n end. "

_IS_LETTER = np.array([bytes([code]).isalpha() for code in range(256)])
_IS_PUNCTUATION = np.array([code in b".,;:!?" for code in range(256)])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes whole texts without adding special tokens, and appends ``end_id`` to each.

    The tokenizer file is read on the driver and serialized with the tasks. Most tokenizers never
    merge a word with the whitespace or punctuation after it, so texts are split there and each task
    encodes each distinct chunk once. Chunking is disabled if it changes the ids of a probe text.
    """

    def __init__(self, file: str, end_id: int):
        self._definition = Path(file).read_text(encoding="utf-8")
        self._end_id = end_id
        self._remembered = _CHUNK_CACHE_SCHEMA.empty_table()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat uint32 array, and the per-text offsets."""
        ids, offsets = self._encode(texts, in_chunks=self._allows_chunks)
        return np.insert(ids, offsets[1:], self._end_id), offsets + np.arange(
            len(offsets)
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _allows_chunks(self) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_text = " ".join([*added_tokens, _PROBE_TEXT])
        ids, _ = self._encode(pa.array([probe_text]), in_chunks=True)
        return (
            ids.tolist()
            == self._tokenizer.encode(probe_text, add_special_tokens=False).ids
        )

    def _encode(
        self, texts: pa.Array, in_chunks: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        data, text_offsets = flatten_binary_array(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if in_chunks:
            is_boundary[_find_word_ends(data)] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = build_binary_array(data, chunk_offsets).dictionary_encode()
        ids, id_offsets = flatten_binary_array(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return (
            ids.view(np.uint32),
            id_offsets[np.searchsorted(chunk_offsets, text_offsets)] // ID_BYTES,
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return token ids for distinct chunks, caching new short chunks until the cache is full."""
        cache_hits = self._remembered.filter(
            pc.is_in(self._remembered["chunk"], chunks)
        )
        cache_misses = chunks.filter(pc.invert(pc.is_in(chunks, cache_hits["chunk"])))
        batches = (
            self._tokenize(cache_misses[start : start + 1024])
            for start in range(0, len(cache_misses), 1024)
        )
        new_entries = pa.Table.from_batches(
            batches, _CHUNK_CACHE_SCHEMA
        ).combine_chunks()
        if len(self._remembered) < _MAX_CACHE_ENTRIES:
            is_cacheable = pc.less_equal(
                pc.binary_length(new_entries["chunk"]), _MAX_CACHED_CHUNK_BYTES
            )
            self._remembered = pa.concat_tables(
                [self._remembered, new_entries.filter(is_cacheable)]
            )
        entries = pa.concat_tables([cache_hits, new_entries])
        return (
            entries["ids"].combine_chunks().take(pc.index_in(chunks, entries["chunk"]))
        )

    def _tokenize(self, chunks: pa.Array) -> pa.RecordBatch:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = [array("I", encoding.ids).tobytes() for encoding in encodings]
        return pa.RecordBatch.from_pydict(
            {"chunk": chunks, "ids": ids}, _CHUNK_CACHE_SCHEMA
        )


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Find spaces and newlines known to follow non-whitespace, and punctuation after letters."""
    separators = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (
        data.take(separators - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    may_be_space = (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    follows_word = (prev1 > 0x20) & ~may_be_space
    punctuation = np.flatnonzero(_IS_PUNCTUATION[data])
    return np.append(
        separators[follows_word],
        punctuation[_IS_LETTER[data.take(punctuation - 1, mode="clip")]],
    )
