"""Train a trigram language model on a corpus and score texts with it."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lit

from ticketmill.llm.common import arrays
from ticketmill.llm.common.batches import Columns, text_or_empty
from ticketmill.llm.common.blocks import (
    Blocks,
    deserialize_block,
    write_and_reload,
    write_text_blocks,
)
from ticketmill.llm.common.exchange import (
    ShardedTable,
    Records,
    ask,
    aggregate_by_shard,
)
from ticketmill.llm.common.parameters import load_parameters, save_parameters
from ticketmill.llm.language_model.smoothing import (
    QUANTIZATION_STEPS,
    SmoothingStats,
    hash_bigrams,
    quantize_log_probs,
)
from ticketmill.llm.language_model.trie import (
    TrieLevel,
    TrieLevelData,
    open_trie,
    write_trie,
)
from ticketmill.llm.language_model.vocabulary import (
    BEGIN,
    UNKNOWN,
    count_words,
    encode_texts,
)
from ticketmill.scratch import new_scratch_path, short_lived_scratch
from ticketmill.session import resolve_hadoop_path

# Any bigram ranked beyond this limit is under 1/65,536 of the corpus and stays in a single shard.
_MOST_HOT_PAIRS = 1 << 16
# Sized so that a batch of lookups fits in the CPU cache.
_LOOKUP_BATCH_SIZE = 1 << 15
# Lookup results are subtracted from this value, as small positive integers take the fewest bytes.
_CEILING = 16 * QUANTIZATION_STEPS


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model: a vocabulary table, one trie file per shard, and a trie manifest table."""

    folder: str
    smoothing: SmoothingStats

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> LanguageModel:
        """Load a model written by :func:`train_language_model`."""
        smoothing = SmoothingStats(**load_parameters(spark, f"{folder}/smoothing"))
        return cls(_qualify_path(spark, folder), smoothing)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return the id, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` of each row.

        Tokens are the ASCII-lowercased words plus an end token. ``score`` is the text's log10
        probability under the trigram model; ``base_score`` uses add-one smoothed unigrams instead.
        Trigrams are shuffled to their shards, so no task loads more than one trie. If the input is
        much larger than the training corpus, each trie's lookups are split across many tasks.

        A null or empty text is scored as just the end token, and long texts are not truncated.
        Duplicate rows get identical results, ids may be null or duplicated, other columns are
        ignored, and empty input returns no rows.
        """
        spark = docs.sparkSession
        vocabulary = spark.read.parquet(f"{self.folder}/vocabulary")
        token_folder = new_scratch_path(spark, "tokens")
        with short_lived_scratch(spark):
            texts = write_text_blocks(docs, id_column, text_column)
            tokens = encode_texts(
                texts, vocabulary, self.smoothing.shards, token_folder
            )
        return ask(
            tokens,
            partial(_TrigramRequest, self.smoothing),
            partial(_lookup_trigrams, self.smoothing, f"{self.folder}/tries"),
            tokens.per_document(
                "n_tokens bigint, n_known bigint, base_score double, score double"
            ),
            ShardedTable(
                spark.read.parquet(f"{self.folder}/shards"), self.smoothing.shards
            ),
        ).withColumnRenamed("id", id_column)


def train_language_model(
    docs: DataFrame,
    folder: str | None = None,
    prior: float = 1000.0,
    text_column: str = "text",
) -> LanguageModel:
    """Count all unigrams, bigrams and trigrams, and write the model to a new ``folder``.

    No n-grams are pruned. ``prior`` is the context count at which observed counts carry the same
    weight as the lower-order model. Executors read and write the tries with pyarrow, so the folder
    must be mounted on every executor or be on a filesystem that pyarrow can access. If no folder
    is given, the model only lasts as long as the session.

    Null texts are treated as empty, duplicate rows are counted each time, and other columns are
    ignored. A model trained on empty input contains only the unknown token and scores every text 0.
    """
    if prior <= 0:
        raise ValueError("The prior must be positive")
    spark = docs.sparkSession
    folder = _qualify_path(spark, folder or new_scratch_path(spark, "language-model"))
    with short_lived_scratch(spark):
        text_df = docs.select(
            lit(0).alias("id"), text_or_empty(text_column).alias("text")
        )
        texts = write_text_blocks(text_df, "id", "text")
        vocabulary = count_words(texts, f"{folder}/vocabulary")
        tokens = encode_texts(
            texts, vocabulary, texts.shards, new_scratch_path(spark, "tokens")
        )
        smoothing = _compute_smoothing_stats(tokens, vocabulary, float(prior))
        build_trie = partial(_build_trie, smoothing, f"{folder}/tries")
        files = aggregate_by_shard(
            tokens, partial(_TrigramRequest, smoothing), build_trie, "file string"
        )
        write_and_reload(files, f"{folder}/shards")
    save_parameters(spark, f"{folder}/smoothing", vars(smoothing))
    return LanguageModel(folder, smoothing)


def _qualify_path(spark: SparkSession, folder: str) -> str:
    filesystem, path = resolve_hadoop_path(spark, folder)
    return filesystem.makeQualified(path).toString()


def _compute_smoothing_stats(
    tokens: Blocks, vocabulary: DataFrame, prior: float
) -> SmoothingStats:
    by_count = vocabulary.groupBy("count").agg(
        F.min("number").alias("first"), count("*")
    )
    counts, first_ids, num_words = (
        c.to_numpy() for c in by_count.toArrow().sort_by("first").columns
    )
    total_tokens = int(counts @ num_words)

    # A bigram is a hot key if it would add 25% to its shard. Its words are at least as frequent.
    threshold = total_tokens // (4 * tokens.shards)
    hot_bigrams = _find_frequent_bigrams(
        threshold, tokens, UNKNOWN + int(num_words[counts > threshold].sum())
    )
    return SmoothingStats(
        prior=prior,
        shards=tokens.shards,
        tokens=total_tokens,
        distinct_tokens=int(num_words.sum()),
        first_numbers=np.append([BEGIN, UNKNOWN], first_ids),
        counts=np.append([tokens.documents, 0], counts),
        hot_pairs=hot_bigrams["pair"].to_numpy(),
        hot_counts=hot_bigrams["count"].to_numpy(),
    )


def _find_frequent_bigrams(
    threshold: int, tokens: Blocks, max_token_id: int
) -> pa.Table:
    """Return bigrams of ids up to ``max_token_id`` with counts over ``threshold``, in key order."""

    def count_bigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                last, middle, _ = _extract_trigrams(
                    deserialize_block(content)["tokens"]
                )
                is_candidate = np.maximum(last, middle) <= max_token_id
                keys, counts = np.unique(
                    hash_bigrams(last[is_candidate], middle[is_candidate]),
                    return_counts=True,
                )
                yield pa.RecordBatch.from_pydict({"pair": keys, "count": counts})

    block_counts = tokens.table.mapInArrow(count_bigrams, "pair bigint, count bigint")
    totals = block_counts.groupBy("pair").agg(F.sum("count").alias("count"))
    hot_bigrams = totals.filter(col("count") > threshold).orderBy(desc("count"), "pair")
    return hot_bigrams.limit(_MOST_HOT_PAIRS).toArrow().sort_by("pair")


def _extract_trigrams(
    tokens: pa.ListArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened tokens and their lag-1 and lag-2 values within each text."""
    last = tokens.values.to_numpy().astype(np.int64)
    text_starts = tokens.offsets.to_numpy()[:-1]
    middle = _lag_within_text(last, text_starts, BEGIN)
    return last, middle, _lag_within_text(middle, text_starts, BEGIN)


def _lag_within_text(
    values: np.ndarray, text_starts: np.ndarray, fill_value: int
) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[text_starts] = fill_value
    return shifted


def _distinct_trigrams(*columns: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the sorted distinct trigrams, one array per position, and the inverse indices."""
    keys = columns[0]
    for column in columns[1:]:
        radix = int(column.max()) + 1
        if (int(keys.max()) + 1) * radix >= 1 << 63:
            _, keys = arrays.distinct(keys)
        keys = keys * radix + column
    unique_indices, ranks = arrays.distinct(keys)
    return [column[unique_indices] for column in columns], ranks


class _TrigramRequest:
    """A probability lookup request containing a block's distinct trigrams and their counts."""

    def __init__(self, smoothing: SmoothingStats, rows: pa.RecordBatch):
        self._smoothing, self._rows = smoothing, rows
        trigrams, self._ranks = _distinct_trigrams(*_extract_trigrams(rows["tokens"]))
        self.records = [*trigrams, np.bincount(self._ranks)]
        self.destinations = smoothing.shard(*trigrams)

    def conclude(self, encoded_scores: np.ndarray, backoffs: np.ndarray) -> Columns:
        smoothing = self._smoothing
        ranks = self._ranks
        token_ids = self.records[0]
        offsets = self._rows["tokens"].offsets.to_numpy().astype(np.int64)
        begin_backoff = quantize_log_probs(smoothing.backoff(smoothing.count(BEGIN)))
        log_probs = (_CEILING - encoded_scores)[ranks] + _lag_within_text(
            -backoffs[ranks], offsets[:-1], begin_backoff
        )
        return {
            "id": self._rows["id"],
            "n_tokens": np.diff(offsets),
            "n_known": arrays.sum_by_group((token_ids != UNKNOWN)[ranks], offsets),
            "base_score": arrays.sum_by_group(
                np.log10(smoothing.unigram(token_ids))[ranks], offsets
            ),
            # Clamp so that quantization error cannot push a token's probability above 1.
            "score": arrays.sum_by_group(np.minimum(log_probs, 0), offsets)
            / QUANTIZATION_STEPS,
        }


def _build_trie(
    smoothing: SmoothingStats, folder: str, *records: np.ndarray
) -> Columns:
    """Build and write one shard's trie, with trigrams stored in reverse word order."""
    (last, middle, first), ranks = _distinct_trigrams(*records[:3])
    counts = arrays.sum_by_rank(ranks, records[3])

    is_new_bigram = (np.diff(last, prepend=-1) != 0) | (
        np.diff(middle, prepend=-1) != 0
    )
    bigram_offsets = np.append(np.flatnonzero(is_new_bigram), len(last))
    last = last[is_new_bigram]
    middle = middle[is_new_bigram]
    local_counts = arrays.sum_by_group(counts, bigram_offsets)
    bigram_counts = np.maximum(local_counts, smoothing.hot_count(last, middle))
    bigram_probs = smoothing.bigram(last, middle, bigram_counts)
    trigram_scores = smoothing.raised(
        np.repeat(bigram_probs, np.diff(bigram_offsets)), counts
    )

    unigram_offsets = arrays.find_run_offsets(last)
    levels = [
        TrieLevelData(
            np.array([0, len(unigram_offsets) - 1]), last[unigram_offsets[:-1]], []
        ),
        TrieLevelData(
            unigram_offsets,
            middle,
            [
                quantize_log_probs(bigram_probs),
                quantize_log_probs(smoothing.backoff(bigram_counts)),
            ],
        ),
        TrieLevelData(bigram_offsets, first, [quantize_log_probs(trigram_scores)]),
    ]
    return {"file": [write_trie(levels, folder)]}


def _lookup_trigrams(
    smoothing: SmoothingStats, folder: str, files: pa.Table, *records: np.ndarray
) -> Records:
    """For each trigram a b c, return the encoded P(c | a b) / backoff(a b) and backoff(b c)."""
    levels = open_trie(folder, files["file"][0].as_py()) if len(files) else []
    trigrams, ranks = _distinct_trigrams(*records[:3])
    scores, backoffs = np.zeros((2, len(trigrams[0])), np.int64)
    for start in range(0, len(scores), _LOOKUP_BATCH_SIZE):
        batch = slice(start, start + _LOOKUP_BATCH_SIZE)
        scores[batch], backoffs[batch] = _traverse_trie(
            smoothing, levels, *(column[batch] for column in trigrams)
        )
    return [_CEILING - scores[ranks], -backoffs[ranks]]


def _traverse_trie(
    smoothing: SmoothingStats,
    levels: list[TrieLevel],
    last: np.ndarray,
    middle: np.ndarray,
    first: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    scores, backoffs = np.zeros((2, len(last)), np.int64)
    is_bigram_missing = np.ones(len(last), bool)
    if levels:
        unigrams, bigrams, trigrams = levels
        matched_rows, nodes = unigrams.find(np.zeros_like(last), last)
        matches, nodes = bigrams.find(nodes, middle[matched_rows])
        matched_rows = matched_rows[matches]
        is_bigram_missing[matched_rows] = False
        scores[matched_rows], backoffs[matched_rows] = (
            values[nodes] for values in bigrams.values
        )
        matches, nodes = trigrams.find(nodes, first[matched_rows])
        scores[matched_rows[matches]] = trigrams.values[0][nodes]

    # Missing bigrams are either unseen in training or hot keys with no trigrams in this shard.
    last = last[is_bigram_missing]
    middle = middle[is_bigram_missing]
    counts = smoothing.hot_count(last, middle)
    scores[is_bigram_missing] = quantize_log_probs(
        smoothing.bigram(last, middle, counts)
    )
    backoffs[is_bigram_missing] = quantize_log_probs(smoothing.backoff(counts))
    return scores, backoffs
