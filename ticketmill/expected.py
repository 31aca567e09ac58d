"""Reference DuckDB SQL that defines each query's expected result in tests.

A query's SQL file is named after the query, lives in the ``sql`` folder next to its module, and
reads the input tables by name. ``${silver}`` expands to the parenthesized contents of
``silver.sql``, and ``${stripped(status)}`` to those of ``stripped.sql`` with ``status``
substituted for ``$1``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_INCLUDE_PATTERN = re.compile(r"\$\{(?P<name>\w+)(?:\((?P<arguments>[\w., ]+)\))?\}")


def expected_sql(query: Callable) -> str | None:
    """Return the query's self-contained reference SQL, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return expand_includes(path.read_text(encoding="utf-8")) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Recursively inline the files that the SQL includes."""
    return _INCLUDE_PATTERN.sub(_included, sql)


def _included(inclusion: re.Match[str]) -> str:
    (path,) = Path(__file__).parent.glob(f"*/sql/**/{inclusion['name']}.sql")
    sql = path.read_text(encoding="utf-8")
    for position, argument in enumerate(
        (inclusion["arguments"] or "").split(", "), start=1
    ):
        sql = sql.replace(f"${position}", argument)
    return f"(\n{expand_includes(sql)})"
