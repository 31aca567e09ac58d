"""Intermediate tables, kept in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from ticketmill.functions.columns import aliased
from ticketmill.session import resolve_hadoop_path

# Compresses ticket data to just over half the size produced by Spark's default codec.
HIGH_COMPRESSION_CODEC = "zstd"

# Maps each shared directory to the subdirectory created by this process.
_process_folders: dict[str, str] = {}
_scoped_temp_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ticketmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in a per-process directory that is deleted when Spark exits."""
    shared_dir = get_shared_folder(spark)
    if shared_dir not in _process_folders:
        process_dir = f"{shared_dir}/ticketmill-{uuid.uuid4().hex}"
        fs, hadoop_path = resolve_hadoop_path(spark, process_dir)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _process_folders[shared_dir] = process_dir
    return f"{_scoped_temp_folder.get() or _process_folders[shared_dir]}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Write intermediate tables to a temporary directory that is deleted when the block exits."""
    temp_dir = new_scratch_path(spark, "short-lived")
    fs, hadoop_path = resolve_hadoop_path(spark, temp_dir)
    fs.mkdirs(hadoop_path)
    token = _scoped_temp_folder.set(temp_dir)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage, survives executor loss, and gives the optimizer an accurate size, so
    the result is broadcast only if it is actually small. ``codec`` overrides the session's codec.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "step")
    rows.write.parquet(path, compression=codec)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, codec: str | None = None, /, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, also computing the named aggregates during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, *aliased(aggregates)), codec
    )
    return materialized_df, observation.get


def materialize_with_count(
    rows: DataFrame, codec: str | None = None
) -> tuple[DataFrame, int]:
    """Like :func:`materialize`, also counting the rows during the write."""
    materialized_df, metrics = materialize_with_metrics(
        rows, codec, rows_written=count("*")
    )
    return materialized_df, metrics["rows_written"]
