"""Estimate password strength as the guesses a pattern-aware attacker needs (Wheeler, 2016).

A value is segmented into dictionary words, dates, repeats, keyboard walks and brute-force spans.
The guess counts of the parts multiply, and dynamic programming finds the minimum-cost
segmentation. All costs are log10 guess counts, and the runtime is linear in the value's length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import permutations
from math import comb, inf, log10
from typing import NamedTuple

# Common passwords and placeholder words, in roughly descending order of likelihood.
COMMON_WORDS = """
    password 123456 admin secret test example changeme your my the here key token api pass user
    none null true false default value string empty unknown required optional hidden redacted
    placeholder sample dummy demo fake insert enter replace change me this new old not set todo
    foo bar baz abc login welcome letmein root guest master access private public hello world
    love you iloveyou dragon monkey football baseball soccer shadow sunshine princess superman
    batman hunter trust freedom whatever computer internet server database system office company
    spring summer autumn winter monday friday january december red blue green black orange purple
    dog cat tiger horse correct battery staple apple coffee cookie flower money star sun moon
    john michael david james robert daniel thomas charlie anna maria sarah jessica jennifer
""".split()

# Unshifted and shifted US keyboard rows, each offset half a key to the right of the row above.
_KEYBOARD_ROWS = ("`1234567890-=", " qwertyuiop[]\\", " asdfghjkl;'", " zxcvbnm,./")
_SHIFTED_KEYBOARD_ROWS = (
    "~!@#$%^&*()_+",
    " QWERTYUIOP{}|",
    ' ASDFGHJKL:"',
    " ZXCVBNM<>?",
)
_KEY_POSITIONS = {
    key: (row, column, is_shifted)
    for is_shifted, rows in enumerate((_KEYBOARD_ROWS, _SHIFTED_KEYBOARD_ROWS))
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
    if key != " "
}
_DIRECTIONS = {(0, -1), (0, 1), (-1, 0), (-1, 1), (1, -1), (1, 0)}

_LEET_SUBSTITUTIONS = str.maketrans("4@31!05$7", "aaeiiosst")
_SEPARATED_DATE_PATTERN = re.compile(r"([0-9]{1,4})([-/._])([0-9]{1,2})\2([0-9]{1,4})")
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1++", re.DOTALL),
    re.compile(r"(.{1,32})\1++", re.DOTALL),
)
_YEARS = range(1900, 2050)
_MAX_KEYBOARD_WALK_LENGTH = 24

_BRUTE_FORCE_COST = 1.0
# The attacker also has to guess the boundary between adjacent parts.
CONCATENATION_COST = 0.5


class Part(NamedTuple):
    """A candidate pattern match for ``value[start:end]``."""

    start: int
    end: int
    pattern: str
    cost: float


class GuessEstimator:
    """Estimates guess counts using a ranked dictionary, where a word's guess count is its rank."""

    def __init__(self, words: Iterable[str] = COMMON_WORDS):
        ranked_words = dict.fromkeys(word.lower() for word in words)
        self._costs = {
            word: log10(rank) for rank, word in enumerate(ranked_words, start=1)
        }
        variants = [*ranked_words, *(word[::-1] for word in ranked_words)]
        self._beginnings = {
            word[: end + 1] for word in variants for end in range(len(word))
        }

    def cost(self, value: str) -> float:
        """Return the log10 guess count of the value's minimum-cost segmentation."""
        parts = self.split(value)
        return sum(part.cost for part in parts) + CONCATENATION_COST * max(
            len(parts) - 1, 0
        )

    def split(self, value: str) -> list[Part]:
        """Return the minimum-cost sequence of parts that covers the value."""
        parts_by_end = defaultdict(list)
        for part in self.patterns(value):
            parts_by_end[part.end].append(part)

        # For each prefix, track the minimum cost and the last part of its optimal segmentation.
        costs, last_parts = [0.0], [None]
        brute_force_start, brute_force_cost = 0, inf
        for end in range(1, len(value) + 1):
            if costs[-1] < brute_force_cost:
                brute_force_start = end - 1
                brute_force_cost = costs[-1]
            brute_force_cost += _BRUTE_FORCE_COST
            brute_force_part = Part(
                brute_force_start,
                end,
                "brute force",
                (end - brute_force_start) * _BRUTE_FORCE_COST,
            )
            best = min(
                [*parts_by_end.pop(end, ()), brute_force_part],
                key=lambda p: costs[p.start] + p.cost,
            )
            costs.append(costs[best.start] + best.cost + CONCATENATION_COST)
            last_parts.append(best)

        parts, end = [], len(value)
        while end:
            parts.append(last_parts[end])
            end = parts[-1].start
        return parts[::-1]

    def patterns(self, value: str) -> Iterator[Part]:
        """Yield every dictionary word, date, repeat and keyboard walk in the value."""
        for start in range(len(value)):
            yield from self._words(value, start)
            yield from _match_dates(value, start)
            yield from _match_keyboard_walks(value, start)
        for repeat in (
            match for pattern in _REPEAT_PATTERNS for match in pattern.finditer(value)
        ):
            repeat_count = len(repeat[0]) // len(repeat[1])
            yield Part(
                *repeat.span(), "repeat", self.cost(repeat[1]) + log10(repeat_count)
            )

    def _words(self, value: str, start: int) -> Iterator[Part]:
        for end in range(start + 1, len(value) + 1):
            lowercased = value[start:end].lower()
            leet_decoded = lowercased.translate(_LEET_SUBSTITUTIONS)
            if (
                lowercased not in self._beginnings
                and leet_decoded not in self._beginnings
            ):
                return
            cost = min(
                self._costs.get(word, inf) + log10(2)
                for word in (leet_decoded, lowercased[::-1])
            )
            cost = min(cost, self._costs.get(lowercased, inf))
            if cost < inf:
                yield Part(
                    start, end, "word", cost + _capitalization_cost(value[start:end])
                )


def _capitalization_cost(word: str) -> float:
    if word == word.lower():
        return 0.0
    if word in (word.upper(), word.capitalize()):
        return log10(2)
    return log10(comb(len(word), sum(map(str.isupper, word))))


def _match_dates(value: str, start: int) -> Iterator[Part]:
    if not value[start].isdigit():
        return
    for end in range(start + 4, min(len(value), start + 10) + 1):
        text = value[start:end]
        if match := _SEPARATED_DATE_PATTERN.fullmatch(text):
            if _is_date(match[1], match[3], match[4]):
                yield Part(start, end, "date", log10(4 * 365 * len(_YEARS)))
        elif text.isascii() and text.isdigit():
            if len(text) == 4 and int(text) in _YEARS:
                yield Part(start, end, "date", log10(len(_YEARS)))
            elif len(text) in (6, 8) and (
                _is_date(text[:2], text[2:4], text[4:])
                or _is_date(text[:-4], text[-4:-2], text[-2:])
            ):
                yield Part(start, end, "date", log10(365 * len(_YEARS)))


def _is_date(first: str, second: str, third: str) -> bool:
    """Check for a date with the year first or last, and the day and month in either order."""
    return any(
        (len(year) == 2 or int(year) in _YEARS)
        and 1 <= int(day) <= 31
        and 1 <= int(month) <= 12
        for year, day_and_month in ((first, (second, third)), (third, (first, second)))
        for day, month in permutations(day_and_month)
    )


def _match_keyboard_walks(value: str, start: int) -> Iterator[Part]:
    """Yield runs of adjacent keys. Each change of direction or shift state adds to the cost."""
    guesses = len(_KEY_POSITIONS)
    previous_direction = None
    for end in range(start + 2, min(len(value), start + _MAX_KEYBOARD_WALK_LENGTH) + 1):
        previous_key = _KEY_POSITIONS.get(value[end - 2])
        key = _KEY_POSITIONS.get(value[end - 1])
        direction = (
            previous_key
            and key
            and (key[0] - previous_key[0], key[1] - previous_key[1])
        )
        if direction not in _DIRECTIONS:
            return
        guesses *= len(_DIRECTIONS) if direction != previous_direction else 1
        guesses *= 2 if key[2] != previous_key[2] else 1
        previous_direction = direction
        if end - start >= 3:
            yield Part(start, end, "keyboard walk", log10(guesses * (end - start)))
