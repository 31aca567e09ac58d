"""Scan a corpus for credentials."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from ticketmill.functions.columns import exact_column
from ticketmill.llm.common.batches import (
    Columns,
    add_text_columns,
    decode_texts,
    temp_column_name,
)
from ticketmill.llm.secrets.guesses import COMMON_WORDS, GuessEstimator

# Patterns that are always reported as secrets, as (regex, minimum value length).
SECRET_PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?"""
        r"(?P<value>[A-Za-z0-9+/_.=-]+)",
        6,
    ),
    "access": (r"(?P<value>AKIA[A-Z0-9]+)", 20),
    "hex": (r"(?P<value>[0-9a-f]{24,})", 24),
}
_KINDS = [*SECRET_PATTERNS, "credential"]

# Contexts in which a value is reported only if it is hard to guess.
_SECRET_NAME_PATTERN = (
    r"(?:pass(?:word|wd|phrase|code)|pwd|secret|token|credentials?"
    r"|(?:api|access|secret|private)[_-]?key)"
)
# Require a digit near the start of an unquoted value to distinguish it from ordinary prose.
_UNQUOTED_VALUE_PATTERN = r"""(?=[^\s\d]{0,64}\d)(?P<value>[^\s"'`]*[^\s"'`.,;)])"""
_CONTEXT_PATTERNS = (
    rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*(["'`])(?P<value>(?:(?!\1).)++)\1""",
    rf"""{_SECRET_NAME_PATTERN}["']?[ \t]*(?:=>|:=|[:=])[ \t]*{_UNQUOTED_VALUE_PATTERN}""",
    rf"{_SECRET_NAME_PATTERN} is:? {_UNQUOTED_VALUE_PATTERN}",
    rf"--{_SECRET_NAME_PATTERN} {_UNQUOTED_VALUE_PATTERN}",
    r"(?:bearer|authorization: basic) (?=[^\s\d=]{0,64}[\d=])(?P<value>[\w.~+/-]*[\w~+/-]=*)",
    r"://[^\s:/@]+:(?P<value>[^\s/@]+)@",
)
# Values that only reference a secret: variables, templates and function calls.
_PLACEHOLDER_PATTERN = re.compile(
    r"\$\{.*\}|\$[A-Z_0-9]+|\{\{.*\}\}|<.*>|%\w+%|[a-z_][\w.]*[(\[](\w*|.*[)\]])"
)

# Every secret or context match contains one of these, so texts without any can skip the full scan.
_PREFILTER_PATTERN = rf"(?i:{_SECRET_NAME_PATTERN}|bearer |authorization: )|AKIA|[0-9a-f]{{24}}|://[^ /@]+:[^ /@]+@"

_SECRETS_TYPE = """array<struct<
    kind: string, match_start: bigint, start: bigint, end: bigint, log10_guesses: double>>"""


class Secret(NamedTuple):
    """A secret's value span in code points (end exclusive) and the start of its full match."""

    kind: str
    match_start: int
    start: int
    end: int
    log10_guesses: float | None


def find_secrets(
    docs: DataFrame,
    min_log10_guesses: float = 7.0,
    words: Iterable[str] = COMMON_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Add ``secrets``, a list of each secret's ``kind``, ``start``, ``end`` and ``log10_guesses``.

    ``SECRET_PATTERNS`` matches are always reported, leftmost first and non-overlapping within a
    kind. Other values in a credential context (quoted, after a flag or "Bearer", in a URL) are
    reported as ``credential`` if their strength, estimated with the ranked ``words``, is at least
    ``min_log10_guesses``, which excludes placeholders. Only ``credential`` and ``assign`` values
    have a guess estimate. ``match_start`` is the start of an assignment's name and equals ``start``
    for other kinds. The list is sorted by ``match_start``, then by kind in the order above.

    Null and empty texts have no secrets, and long texts and values are not truncated. Duplicate
    rows get identical results, and empty input returns no rows. An existing ``secrets`` column is
    overwritten; all others are preserved, including nulls.
    """
    scanner = _SecretScanner(min_log10_guesses, words)

    def scan_batch(texts: pa.Array) -> Columns:
        secrets_by_row = [[] for _ in range(len(texts))]
        for row_index, _, secrets in scanner.scan(texts):
            secrets_by_row[row_index] = secrets
        return {"secrets": secrets_by_row}

    return add_text_columns(docs, text_column, scan_batch, f"secrets {_SECRETS_TYPE}")


def redact_secrets(
    docs: DataFrame,
    placeholder: str = "[REDACTED]",
    min_log10_guesses: float = 7.0,
    words: Iterable[str] = COMMON_WORDS,
    text_column: str = "text",
) -> DataFrame:
    """Replace each secret, or run of overlapping secrets, with a single ``placeholder``.

    Secrets are detected as in :func:`find_secrets`. All rows and columns are preserved, and texts
    without secrets, including nulls, are unchanged.
    """
    scanner = _SecretScanner(min_log10_guesses, words)
    redacted_column = temp_column_name()

    def redact_batch(texts: pa.Array) -> Columns:
        redacted = [None] * len(texts)
        for row_index, text, secrets in scanner.scan(texts):
            redacted[row_index] = placeholder.join(_split_around_secrets(text, secrets))
        return {redacted_column: redacted}

    with_redactions = add_text_columns(
        docs, text_column, redact_batch, f"{redacted_column} string"
    )
    text = coalesce(redacted_column, exact_column(text_column))
    return with_redactions.withColumn(text_column, text).drop(redacted_column)


def _split_around_secrets(text: str, secrets: list[Secret]) -> Iterator[str]:
    offset = 0
    for secret in sorted(secrets, key=lambda secret: secret.start):
        if secret.start >= offset:
            yield text[offset : secret.start]
        offset = max(offset, secret.end)
    yield text[offset:]


class _SecretScanner:
    def __init__(self, min_log10_guesses: float, words: Iterable[str]):
        self._least_cost = min_log10_guesses
        self._estimator = GuessEstimator(words)

    def scan(self, texts: pa.Array) -> Iterator[tuple[int, str, list[Secret]]]:
        """Yield (row index, text, secrets) for each text that contains a secret."""
        is_candidate = pc.match_substring_regex(
            texts.cast(pa.large_binary()), _PREFILTER_PATTERN
        )
        row_indices = pc.indices_nonzero(is_candidate)
        for row_index, text in zip(
            row_indices.to_pylist(), decode_texts(texts.take(row_indices))
        ):
            if secrets := self._secrets(text):
                yield row_index, text, secrets

    def _secrets(self, text: str) -> list[Secret]:
        estimate_cost = cache(self._estimator.cost)
        secrets = [
            Secret(kind, match.start(), *match.span("value"), None)
            for kind, (pattern, min_length) in SECRET_PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match["value"]) >= min_length
        ]
        for index, secret in enumerate(secrets):
            if secret.kind == "assign":
                value = text[secret.start : secret.end]
                secrets[index] = secret._replace(log10_guesses=estimate_cost(value))

        seen_spans = {(secret.start, secret.end) for secret in secrets}
        for pattern in _CONTEXT_PATTERNS:
            for match in re.finditer(pattern, text, re.ASCII | re.IGNORECASE):
                span, value = match.span("value"), match["value"]
                if span in seen_spans or _PLACEHOLDER_PATTERN.fullmatch(value):
                    continue
                seen_spans.add(span)
                if estimate_cost(value) >= self._least_cost:
                    secrets.append(
                        Secret("credential", span[0], *span, estimate_cost(value))
                    )
        return sorted(
            secrets, key=lambda secret: (secret.match_start, _KINDS.index(secret.kind))
        )
