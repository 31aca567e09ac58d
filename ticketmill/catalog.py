"""Built-in queries. Each takes a SparkSession and a data directory, and returns a DataFrame."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "sources",
    "cleaning",
    "plans",
    "analytics",
    "profiling",
    "matching",
    "agents",
    "monitoring",
    "learning",
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = (import_module(f"ticketmill.{package}.queries") for package in _PACKAGES)
    return {
        name: query
        for module in modules
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
