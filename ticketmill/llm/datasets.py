"""Access to the corpus tables, each stored as ``<name>.parquet`` in a data directory.

- ``documents``: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.
- ``labels``: binary ``quality`` and ``toxic`` labels for a subset of ``doc_id`` values.
- ``benchmark``: the ``item_id`` and ``text`` of test items that must be excluded from training.
- ``pages``: the ``page_id``, ``url`` and ``html`` of web pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, including any extra columns."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
