"""Exact Jaccard similarity join on word shingles, used to cluster near-duplicate documents.

1. Compute each shingle's document frequency. Identical sets are deduplicated, and sets with too
   many single-document shingles to reach the threshold are pruned.
2. Apply prefix and length filters: matching sets share one of their rarest shingles (Chaudhuri,
   Ganti and Kaushik, 2006) and have similar sizes. Sets that share such a shingle and a size band
   form a candidate group, or cell.
3. Split cells into tiles of bounded size. Within a tile, the Hamming distance between two hashed
   bitmaps gives an upper bound on the sets' overlap (Sandes, Teodoro and Melo, 2020). Only pairs
   that can still reach the threshold are verified by intersecting their sorted arrays.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from ticketmill.llm.common import arrays
from ticketmill.llm.common.batches import Columns
from ticketmill.llm.common.blocks import write_and_reload, write_text_blocks
from ticketmill.llm.common.exchange import ask, corpus_totals, assign_shards
from ticketmill.llm.common.words import RollingHash, TokenizedTexts
from ticketmill.operators.graphs import connected_components
from ticketmill.operators.joins import join_skewed_groups
from ticketmill.scratch import new_scratch_path, short_lived_scratch

_SHINGLE_SET_SCHEMA = "size bigint, set binary, shared binary, rarest array<bigint>"
_CELL_KEYS = ["anchor", "band"]
_TILE_KEYS = [*_CELL_KEYS, "row", "column"]
# Sets with over 2 ** 9 shingles count as more than one set toward a tile's capacity.
_LAST_LIGHT_BAND = 9
# Cells with at most this many sets are not worth splitting just to increase parallelism.
_SMALL_SET_COUNT = 48


def near_copy_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_sets: int = 1024,
) -> DataFrame:
    """Return each row's id, ``n_shingles`` and ``component_id`` (its component's minimum id).

    A document's set holds the 64-bit hashes of its distinct shingles of ``shingle_words`` words,
    with A to Z lowercased; a shorter text is a single shingle. Two documents are connected if their
    Jaccard similarity is greater than or equal to ``threshold``. Pairs already in the same
    component are skipped, so the cost of a near-duplicate group is linear in its size.
    ``tile_sets`` limits memory per task and does not affect the result.

    Null and empty texts never match, and long texts are not truncated. Duplicate rows each get an
    output row. Sharing an id does not connect rows, and ``component_id`` is null if all ids in the
    group are null. Other columns are ignored, and empty input returns no rows.
    """
    output_path = new_scratch_path(docs.sparkSession, "near-copies")
    with short_lived_scratch(docs.sparkSession):
        join = _SimilarityJoin(
            docs, threshold, shingle_words, id_column, text_column, tile_sets
        )
        min_ids = _get_component_min_ids(join.sets, join.components())
        groups = join_skewed_groups(join.documents, min_ids, ["set"], "copies").select(
            col("id").alias(id_column),
            col("size").alias("n_shingles"),
            coalesce("least", "id").alias("component_id"),
        )
        return write_and_reload(groups, output_path)


def find_similar_pairs(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    tile_sets: int = 1024,
) -> tuple[DataFrame, DataFrame]:
    """Return all matching pairs of distinct shingle sets, and the members of each set.

    Matching follows :func:`near_copy_groups`. The first DataFrame has ``left_id``, ``right_id`` and
    ``similarity``, with each set represented by its minimum document id. The second maps each row's
    id to that ``representative_id``. A group of n distinct near-duplicates produces up to
    n * (n - 1) / 2 pairs.
    """
    join = _SimilarityJoin(
        docs, threshold, shingle_words, id_column, text_column, tile_sets
    )
    ids = join.sets.select("set", "first_id")
    edges_with_ids = (
        join.links().join(ids.toDF("a", "a_id"), "a").join(ids.toDF("b", "b_id"), "b")
    )
    pairs = edges_with_ids.select(
        least("a_id", "b_id").alias("left_id"),
        greatest("a_id", "b_id").alias("right_id"),
        "similarity",
    )
    members = join_skewed_groups(join.documents, join.sets, ["set"], "copies").select(
        col("id").alias(id_column),
        coalesce("first_id", "id").alias("representative_id"),
    )
    return pairs, members


class _SimilarityJoin:
    """Materialized stages of a similarity join. ``set`` is a 128-bit digest of a set's shingles."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float,
        shingle_words: int,
        id_column: str,
        text_column: str,
        tile_sets: int,
    ):
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "The threshold must be in (0, 1], and a shingle needs a word"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._tile_sets = tile_sets

        sets_path = new_scratch_path(docs.sparkSession, "sets")
        with short_lived_scratch(docs.sparkSession):
            blocks = write_text_blocks(docs, id_column, text_column)
            make_request = partial(
                _ShingleFrequencyRequest, shingle_words, self._threshold, blocks.shards
            )
            schema = blocks.per_document(_SHINGLE_SET_SCHEMA)
            shingle_sets = write_and_reload(
                ask(blocks, make_request, corpus_totals, schema), sets_path
            )

        self.documents = shingle_sets.select("id", "size", "set")
        self.sets = write_and_reload(
            self.documents.filter(isnotnull("set"))
            .groupBy("set")
            .agg(F.min("id").alias("first_id"), count("*").alias("copies"))
        )
        candidates = shingle_sets.filter(isnotnull("shared")).drop("id")
        self._linkable = write_and_reload(candidates.dropDuplicates(["set"]))
        self._members = _assign_cells(self._linkable, self._threshold)
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        self._even_share = max(
            self._linkable.count() // num_partitions, _SMALL_SET_COUNT
        )

    def components(self) -> DataFrame:
        """Return the connected ``component`` of each ``set`` that has a match.

        A cell that needs multiple tiles is first partitioned twice with independent hashes, which
        connects a large group of near-duplicates. Then only the sets outside the cell's largest
        component are compared against all sets in the cell.
        """
        num_tiles = self._tiles_for("members")
        salts = sequence(lit(1), least(num_tiles, lit(2)))
        tiled_members = (
            self._members.withColumn("row", explode(salts))
            .withColumn("column", pmod(xxhash64("set", "anchor", "row"), num_tiles))
            .withColumn("component", col("set"))
        )
        edges = write_and_reload(
            self._compare(tiled_members, _Tile.spanning_links, "a binary, b binary")
        )
        components = write_and_reload(
            connected_components(edges).toDF("set", "component")
        )

        unsettled = self._unsettled_members(components)
        if unsettled.isEmpty():
            return components
        extra_edges = self._compare(
            self._all_tiles(unsettled), _Tile.spanning_links, "a binary, b binary"
        )
        return write_and_reload(
            connected_components(edges.union(extra_edges)).toDF("set", "component")
        )

    def links(self) -> DataFrame:
        """Return every matching pair of sets ``a`` and ``b`` with its ``similarity``."""
        members = self._members.withColumns(
            {"component": col("set"), "is_settled": lit(False), "settled": lit(0)}
        )
        schema = "a binary, b binary, similarity double"
        return self._compare(
            self._all_tiles(members), _Tile.all_links, schema
        ).distinct()

    def _unsettled_members(self, components: DataFrame) -> DataFrame:
        """Return the members of multi-tile cells that still contain multiple components.

        Members of each cell's largest component are flagged with ``is_settled``.
        """
        multi_tile_members = self._members.filter(self._tiles_for("members") > 1)
        if multi_tile_members.isEmpty():
            return multi_tile_members
        labelled = multi_tile_members.join(components, "set", "left")
        labelled = write_and_reload(
            labelled.withColumn("component", coalesce("component", "set"))
        )
        sizes = labelled.groupBy(*_CELL_KEYS, "component").agg(
            count("*").alias("settled")
        )
        largest = F.max(struct("settled", col("component").alias("largest"))).alias(
            "top"
        )
        cells = write_and_reload(
            sizes.groupBy(*_CELL_KEYS).agg(largest).select(*_CELL_KEYS, "top.*")
        )
        return write_and_reload(
            join_skewed_groups(labelled, cells, _CELL_KEYS, "settled")
            .filter(col("settled") < col("members"))
            .withColumn("is_settled", col("component") == col("largest"))
        )

    def _all_tiles(self, members: DataFrame) -> DataFrame:
        """Hash each cell's sets into buckets, and pair each unsettled bucket with every bucket."""
        unsettled_buckets = self._tiles_for(col("members") - col("settled"))
        settled_buckets = self._tiles_for("settled")
        set_hash = xxhash64("set")
        is_settled = col("is_settled")
        bucket = when(is_settled, unsettled_buckets + pmod(set_hash, settled_buckets))
        fanout = when(is_settled, unsettled_buckets).otherwise(
            unsettled_buckets + settled_buckets
        )
        return (
            members.withColumn(
                "own", bucket.otherwise(pmod(set_hash, unsettled_buckets))
            )
            .withColumn("other", explode(sequence(lit(0), fanout - 1)))
            .withColumns(
                {"row": least("own", "other"), "column": greatest("own", "other")}
            )
        )

    def _tiles_for(self, num_sets: Column | str) -> Column:
        """Return the number of tiles needed for ``num_sets`` sets in the row's size band.

        Tile capacity is capped at an even per-task share of the candidate sets.
        """
        weight = F.pow(2.0, greatest(col("band") - _LAST_LIGHT_BAND, lit(0)))
        sets_per_tile = least(self._tile_sets / weight, lit(self._even_share))
        return ceil(try_divide(num_sets, greatest(sets_per_tile, lit(2))))

    def _compare(
        self,
        tiled_members: DataFrame,
        find_edges: Callable[[_Tile], pa.Table],
        schema: str,
    ) -> DataFrame:
        threshold = self._threshold
        return (
            tiled_members.select(*_TILE_KEYS, "set", "component")
            .join(self._linkable.select("set", "size", "shared"), "set")
            .groupBy(*_TILE_KEYS)
            .applyInArrow(lambda rows: find_edges(_Tile(rows, threshold)), schema)
        )


def _get_component_min_ids(sets: DataFrame, components: DataFrame) -> DataFrame:
    """Return each ``set`` with its row count (``copies``) and component minimum id (``least``)."""
    matched_sets = components.join(sets, "set")
    component_stats = write_and_reload(
        matched_sets.groupBy("component").agg(
            F.min("first_id").alias("least"), count("*").alias("n")
        )
    )
    set_min_ids = join_skewed_groups(
        matched_sets.select("set", "component"), component_stats, ["component"], "n"
    )
    min_id = coalesce("least", "first_id").alias("least")
    return write_and_reload(
        sets.join(set_min_ids, "set", "left").select("set", "copies", min_id)
    )


def _assign_cells(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Assign each ``set`` to its cells, and add each cell's size as ``members``.

    A band covers set sizes with the same bit length, and a set is also replicated to the bands of
    larger sets it could match. Shingles with the same minimum set hash, the ``anchor``, share a
    cell; otherwise two near-duplicates would be compared once per shared rare shingle.
    """
    max_match_size = expr(f"size * {threshold.denominator} div {threshold.numerator}")
    bands = sequence(F.length(F.bin("size")), F.length(F.bin(max_match_size)))
    postings = candidates.withColumn("band", explode(bands)).select(
        "set", "band", explode("rarest").alias("shingle")
    )
    anchors = write_and_reload(
        postings.groupBy("shingle", "band")
        .agg(F.min(xxhash64("set")).alias("anchor"), count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    anchored = join_skewed_groups(postings, anchors, ["shingle", "band"], "holders")
    members = write_and_reload(
        anchored.filter(isnotnull("anchor")).select(*_CELL_KEYS, "set").distinct()
    )
    cell_sizes = write_and_reload(
        members.groupBy(*_CELL_KEYS).agg(count("*").alias("members"))
    )
    return join_skewed_groups(members, cell_sizes, _CELL_KEYS, "members")


class _ShingleFrequencyRequest:
    """Request for the corpus-wide document frequency of each shingle in a block."""

    def __init__(
        self, length: int, threshold: Fraction, shards: int, rows: pa.RecordBatch
    ):
        self._ids, self._threshold = rows["id"], threshold
        words = TokenizedTexts(rows["text"], lower=True)
        lengths = np.minimum(words.counts, length)
        counts = np.where(words.counts > 0, words.counts - lengths + 1, 0)
        starts = arrays.concat_ranges(words.bounds[:-1], counts)
        hashes = arrays.splitmix64(
            RollingHash(words.hashes()).of(starts, np.repeat(lengths, counts))
        )
        unique_idx, ranks = arrays.distinct(hashes.view(np.int64))
        self._hashes = hashes.view(np.int64)[unique_idx]

        doc_shingles = np.sort(arrays.sizes_to_group_ids(counts) << 32 | ranks)
        doc_shingles = doc_shingles[arrays.find_run_offsets(doc_shingles)[:-1]]
        self._bounds = np.searchsorted(doc_shingles, np.arange(len(rows) + 1) << 32)
        self._ranks = doc_shingles & 0xFFFFFFFF
        self.records = [self._hashes, np.bincount(self._ranks)]
        self.destinations = assign_shards(self._hashes, shards)

    def conclude(self, doc_freqs: np.ndarray) -> Columns:
        """Compute set digests, and emit each candidate set's shared shingles once per block."""
        hashes = self._hashes[self._ranks]
        doc_freqs = doc_freqs[self._ranks]
        sizes = np.diff(self._bounds)
        min_overlaps = -(
            -sizes * self._threshold.numerator // self._threshold.denominator
        )
        slack = arrays.sum_by_group(doc_freqs > 1, self._bounds) - min_overlaps
        digests = [
            xxhash.xxh3_128_digest(hashes[start:end]) if end > start else None
            for start, end in pairwise(self._bounds.tolist())
        ]

        shared = [None] * len(digests)
        prefixes = [None] * len(digests)
        candidate_rows = {
            digests[row]: row for row in np.flatnonzero((slack >= 0) & (sizes > 0))
        }
        for row in candidate_rows.values():
            start, end = self._bounds[row : row + 2]
            positions = start + np.flatnonzero(doc_freqs[start:end] > 1)
            by_frequency = positions[np.argsort(doc_freqs[positions], kind="stable")]
            shared[row] = hashes[positions].tobytes()
            prefixes[row] = hashes[by_frequency[: slack[row] + 1]]
        return {
            "id": self._ids,
            "size": sizes,
            "set": digests,
            "shared": shared,
            "rarest": prefixes,
        }


class _Tile:
    """A group of sets to compare pairwise. Shingles found in only one document are excluded."""

    def __init__(self, rows: pa.Table, threshold: Fraction):
        self._rows = rows.sort_by("set")
        self._threshold = threshold
        self._sizes = self._rows["size"].to_numpy()
        data, byte_bounds = arrays.flatten_binary_array(
            self._rows["shared"].combine_chunks()
        )
        self._shingles = data.view(np.int64)
        self._bounds = byte_bounds // 8
        self._counts = np.diff(self._bounds)

        width = max(64, 1 << int(self._counts.max()).bit_length() + 1)
        bits = np.zeros((len(rows), width), bool)
        bits[arrays.sizes_to_group_ids(self._counts), self._shingles & (width - 1)] = (
            True
        )
        self._bitmaps = np.packbits(bits, axis=1).view(np.uint64)

    def spanning_links(self) -> pa.Table:
        """Return the edges of a spanning forest that connects components with matching sets."""
        labels = (
            self._rows["component"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
        )
        labels = labels.copy()
        order = np.argsort(np.bincount(labels)[labels], kind="stable")
        left_rows, right_rows = [], []
        for num_visited, left in enumerate(order[:-1], start=1):
            remaining = order[num_visited:]
            matches, _ = self._partners(
                left, remaining[labels[remaining] != labels[left]]
            )
            if len(matches):
                matched_labels, unique_idx = np.unique(
                    labels[matches], return_index=True
                )
                labels[np.isin(labels, matched_labels)] = labels[left]
                left_rows += [left] * len(unique_idx)
                right_rows += matches[unique_idx].tolist()
        return self._pairs(left_rows, right_rows)

    def all_links(self) -> pa.Table:
        """Return every matching pair with its Jaccard similarity."""
        left_rows, right_rows, similarities = [], [], []
        for left in range(len(self._rows) - 1):
            matches, overlaps = self._partners(
                left, np.arange(left + 1, len(self._rows))
            )
            union_sizes = self._sizes[left] + self._sizes[matches] - overlaps
            left_rows += [left] * len(matches)
            right_rows += matches.tolist()
            similarities += (overlaps / union_sizes).tolist()
        pairs = self._pairs(left_rows, right_rows)
        return pairs.append_column("similarity", pa.array(similarities, pa.float64()))

    def _partners(
        self, left: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that match ``left``, and their intersection sizes."""
        counts = self._counts
        diff_bits = np.bitwise_count(self._bitmaps[candidates] ^ self._bitmaps[left])
        max_overlaps = (
            counts[left] + counts[candidates] - diff_bits.sum(axis=1, dtype=np.int64)
        ) // 2
        max_overlaps = np.minimum(
            max_overlaps, np.minimum(counts[left], counts[candidates])
        )
        candidates = candidates[self._suffices(max_overlaps, left, candidates)]
        if not len(candidates):
            return candidates, candidates

        left_shingles = self._shingles[self._bounds[left] : self._bounds[left + 1]]
        right_shingles = self._shingles[
            arrays.concat_ranges(self._bounds[candidates], counts[candidates])
        ]
        is_common = (
            left_shingles.take(
                np.searchsorted(left_shingles, right_shingles), mode="clip"
            )
            == right_shingles
        )
        overlaps = arrays.sum_by_group(
            is_common, arrays.sizes_to_offsets(counts[candidates])
        )
        is_match = self._suffices(overlaps, left, candidates)
        return candidates[is_match], overlaps[is_match]

    def _suffices(
        self, overlaps: np.ndarray, left: int, candidates: np.ndarray
    ) -> np.ndarray:
        union_sizes = self._sizes[left] + self._sizes[candidates] - overlaps
        return (
            overlaps * self._threshold.denominator
            >= union_sizes * self._threshold.numerator
        )

    def _pairs(self, left_rows: list[int], right_rows: list[int]) -> pa.Table:
        a, b = (
            self._rows["set"].take(pa.array(side, pa.int64()))
            for side in (left_rows, right_rows)
        )
        return pa.table({"a": a, "b": b})
