"""Brute-force reference versions of the corpus operators that compare words without hashing."""

from __future__ import annotations

import math
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def lower(text):
    return (text or "").encode().lower().decode()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sliding_windows(items, length):
    return [
        tuple(items[start : start + length]) for start in range(len(items) - length + 1)
    ]


def shingles(text, length=5):
    tokens = words(lower(text))
    return frozenset(
        sliding_windows(tokens, min(length, len(tokens))) if tokens else ()
    )


def links(sets, threshold):
    """Return the Jaccard similarity of each pair that meets the threshold, keyed by index pair."""
    min_similarity = Fraction(str(threshold))
    return {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(enumerate(sets), 2)
        if not a.isdisjoint(b) and len(a & b) >= min_similarity * len(a | b)
    }


def near_duplicate_groups(rows, threshold=0.8, length=5):
    sets = [shingles(text, length) for _, text in rows]
    groups = [{position} for position in range(len(rows))]
    for i, j in links(sets, threshold):
        if groups[i] is not groups[j]:
            merged = groups[i] | groups[j]
            for position in merged:
                groups[position] = merged
    min_ids = [
        min((rows[i][0] for i in group if rows[i][0] is not None), default=None)
        for group in groups
    ]
    return [
        (row[0], len(shingle_set), min_id)
        for row, shingle_set, min_id in zip(rows, sets, min_ids)
    ]


def repeated_word_positions(texts, length):
    """Return each text's word positions covered by a window that repeats anywhere in the corpus."""
    all_windows = [sliding_windows(words(text), length) for text in texts]
    counts = Counter(window for windows in all_windows for window in windows)
    return [
        {
            i + j
            for i, window in enumerate(windows)
            if counts[window] > 1
            for j in range(length)
        }
        for windows in all_windows
    ]


class TrigramModel:
    def __init__(self, texts, prior):
        self.prior = prior
        self.ngrams, self.contexts = Counter(), Counter()
        for text in texts:
            for trigram in self.trigrams(text):
                for ngram in (trigram, trigram[1:], trigram[2:]):
                    self.ngrams[ngram] += 1
                    self.contexts[ngram[:-1]] += 1
        self.tokens = self.contexts[()]
        self.distinct = sum(len(ngram) == 1 for ngram in self.ngrams)

    @staticmethod
    def trigrams(text):
        return sliding_windows([" begin", " begin", *words(lower(text)), " end"], 3)

    def probability(self, ngram):
        if len(ngram) == 1:
            return (self.ngrams[ngram] + 1) / (self.tokens + self.distinct + 1)
        smoothed = self.ngrams[ngram] + self.prior * self.probability(ngram[1:])
        return smoothed / (self.contexts[ngram[:-1]] + self.prior)

    def score(self, text):
        """Return the token count, in-vocabulary token count, unigram score and trigram score."""
        trigrams = self.trigrams(text)
        return (
            len(trigrams),
            sum(trigram[2:] in self.ngrams for trigram in trigrams),
            sum(math.log10(self.probability(trigram[2:])) for trigram in trigrams),
            sum(math.log10(self.probability(trigram)) for trigram in trigrams),
        )


def benchmark_hits(texts, items, length=13):
    """Yield the word count, matched word positions and matched item ids for each text."""

    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_window = {}
    for item_id, text in items:
        if tokens := tokenize(text):
            for window in sliding_windows(tokens, min(length, len(tokens))):
                item_ids_by_window.setdefault(window, set()).add(item_id)
    sizes = {len(window) for window in item_ids_by_window}
    for text in texts:
        tokens, hit_positions, item_ids = tokenize(text), set(), set()
        for size in sizes:
            for start, window in enumerate(sliding_windows(tokens, size)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + size))
                    item_ids |= item_ids_by_window[window]
        yield len(tokens), hit_positions, sorted(
            str(item_id) for item_id in item_ids - {None}
        )


def base_statistics(text):
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    lines = [line for line in (text or "").split("\n") if words(line)]
    return (
        len(words(text)),
        sum(map(len, words(text))),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_word_positions([text], 5)[0]),
    )
