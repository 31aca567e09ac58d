"""Smoothing formulas and the corpus statistics that every task needs to evaluate them.

Each n-gram order is smoothed towards the next lower one with a Dirichlet prior (MacKay and Peto,
1995):

    P(c | a b) = (count(a b c) + prior * P(c | b)) / (count(a b) + prior)
               = backoff(a b) * (P(c | b) + count(a b c) / prior)

The first factor depends on the bigram a b, and the second only on n-grams ending in b c. The tries
store the two factors separately, so n-grams can be sharded by their last two words and each shard
can compute its probabilities independently.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from ticketmill.llm.common.arrays import lookup_sorted, splitmix64
from ticketmill.llm.common.exchange import assign_shards

# Quantization steps per log10 unit. A quantized value takes about ten bits.
QUANTIZATION_STEPS = 64


def quantize_log_probs(probabilities: np.ndarray) -> np.ndarray:
    """Convert probabilities to fixed-point log10 values, using the same scale in every shard."""
    return np.rint(np.log10(probabilities) * QUANTIZATION_STEPS).astype(np.int64)


def hash_bigrams(last: np.ndarray, middle: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each pair of token ids."""
    return splitmix64(last).view(np.int64) + middle


@dataclass(frozen=True)
class SmoothingStats:
    """Global statistics of the training corpus.

    Token ids are assigned by descending frequency, so counts are run-length encoded:
    ``first_numbers`` holds the first id of each run and ``counts`` the corresponding count. A
    corpus of N tokens has fewer than sqrt(2 N) distinct counts. ``hot_pairs`` holds the keys of a
    bounded number of bigrams too frequent for a single shard, and ``hot_counts`` their counts.
    """

    prior: float
    shards: int
    tokens: int
    distinct_tokens: int
    first_numbers: np.ndarray
    counts: np.ndarray
    hot_pairs: np.ndarray
    hot_counts: np.ndarray

    def count(self, token_ids: np.ndarray) -> np.ndarray:
        """Return each token's count in the training corpus."""
        return self.counts[np.searchsorted(self.first_numbers, token_ids, "right") - 1]

    def unigram(self, token_ids: np.ndarray) -> np.ndarray:
        """Return P(token) with add-one smoothing, which also covers the unknown token."""
        return (self.count(token_ids) + 1) / (self.tokens + self.distinct_tokens + 1)

    def bigram(
        self, last: np.ndarray, middle: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Return P(last | middle) for bigrams with the given counts."""
        return self.backoff(self.count(middle)) * self.raised(
            self.unigram(last), counts
        )

    def backoff(self, context_counts: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight: the mass reserved for the lower-order model."""
        return self.prior / (context_counts + self.prior)

    def raised(self, lower_order_probs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Return each n-gram's probability divided by the backoff weight of its context."""
        return lower_order_probs + counts / self.prior

    def hot_count(self, last: np.ndarray, middle: np.ndarray) -> np.ndarray:
        """Return each bigram's count if it is a hot key, or 0 otherwise."""
        return lookup_sorted(
            self.hot_pairs, self.hot_counts, hash_bigrams(last, middle), 0
        )

    def shard(
        self, last: np.ndarray, middle: np.ndarray, first: np.ndarray
    ) -> np.ndarray:
        """Return each trigram's shard, salting hot bigrams with the first word to reduce skew."""
        salt = np.where(self.hot_count(last, middle) > 0, first, 0)
        return assign_shards(
            splitmix64(hash_bigrams(last, middle)).view(np.int64) + salt, self.shards
        )
