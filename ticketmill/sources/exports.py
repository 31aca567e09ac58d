"""Readers for help desk CSV exports, which have a header row and can be any size."""

from __future__ import annotations

import csv
import re
from collections import defaultdict
from collections.abc import Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from datetime import datetime
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    format_string,
    length,
    lit,
    monotonically_increasing_id,
    raise_error,
    regexp_count,
    unix_millis,
    when,
)

from ticketmill.functions.csv import split_fields
from ticketmill.functions.hashes import hash_of_columns
from ticketmill.schemas import TICKET_FIELDS, to_ddl
from ticketmill.scratch import HIGH_COMPRESSION_CODEC, materialize_with_count
from ticketmill.session import resolve_hadoop_path
from ticketmill.sources.landing import with_delivery_metadata

# Longer fields raise an error, since they most likely indicate a missing closing quote.
MAX_FIELD_CHARACTERS = 1 << 20

_HEADER_LINE_PATTERN = re.compile(
    rb"(?:\xef\xbb\xbf)?[\r\n]*(?P<names>[^\r\n]*)(?P<end>\r\n|\r|\n|)"
)
_CORRUPT_RECORD_COLUMN = "as_written"


class ParsedExports(NamedTuple):
    """Parsed export ``records``, their ``count``, and all ``columns`` found in the file headers."""

    records: DataFrame
    count: int
    columns: list[str]


class _CsvLayout(NamedTuple):
    header: tuple[str, ...]
    line_end: str


def read_exports(
    spark: SparkSession,
    path: str,
    loaded_at: datetime | None = None,
    required: Sequence[str] = TICKET_FIELDS,
    one_line_records: bool = False,
    among: Collection[str] | None = None,
) -> ParsedExports:
    """Parse an export file or directory once, as strings. Only empty fields become null.

    Each record has the ticket fields present in the files, a ``row_hash`` of its own file's
    business columns, and ``source_file``, ``record_no`` and ``delivered_at``. Missing ``required``
    columns, non-empty values beyond the header's width and unclosed quotes raise errors.

    Fields may contain line breaks, so each file is read by a single task. If they never do, set
    ``one_line_records`` to split large files across tasks. ``among`` restricts the read to the
    given file paths, as returned by :func:`list_exports`.
    """
    parsed_df, columns = scan_exports(spark, path, required, one_line_records, among)
    records_df, count = materialize_with_count(parsed_df, HIGH_COMPRESSION_CODEC)
    if set(TICKET_FIELDS) <= set(records_df.columns):
        records_df = _fill_missing_hashes(records_df)
    return ParsedExports(
        with_delivery_metadata(
            _add_record_numbers(records_df), "source_file", loaded_at
        ),
        count,
        columns,
    )


def list_exports(spark: SparkSession, path: str) -> dict[str, int]:
    """Map each file's full path to its modification time in epoch milliseconds."""
    files_df = spark.read.format("binaryFile").load(path)
    return dict(
        files_df.select(
            "_metadata.file_path", unix_millis("modificationTime")
        ).collect()
    )


def scan_hashes(
    spark: SparkSession, path: str, one_line_records: bool, among: Collection[str]
) -> DataFrame:
    """Return each ``row_hash``, validating like :func:`read_exports` but without materializing."""
    parsed_df, _ = scan_exports(spark, path, TICKET_FIELDS, one_line_records, among)
    return _fill_missing_hashes(parsed_df).select("row_hash")


def scan_exports(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    one_line_records: bool,
    among: Collection[str] | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return the union of one CSV scan per header and line ending, plus all header column names.

    ``row_hash`` is left null where it would be the hash of the ticket fields in standard order. It
    would take nearly as much storage as those fields, and can be recomputed from them.
    """
    files_by_layout = _group_files_by_layout(spark, path, among) or {
        _CsvLayout(TICKET_FIELDS, "\n"): []
    }
    scans = []
    for layout, files in files_by_layout.items():
        if missing_cols := [name for name in required if name not in layout.header]:
            raise ValueError(
                f"Missing columns in {files[0]}: {', '.join(missing_cols)}"
            )
        file_filter = files if len(files_by_layout) > 1 or among is not None else None
        scans.append(_scan(spark, path, layout, file_filter, one_line_records))
    columns = dict.fromkeys(
        name for layout in files_by_layout for name in layout.header
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), scans
    ), list(columns)


def _fill_missing_hashes(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "row_hash", coalesce("row_hash", hash_of_columns(TICKET_FIELDS))
    )


def _group_files_by_layout(
    spark: SparkSession, path: str, among: Collection[str] | None
) -> dict[_CsvLayout, list[str]]:
    """Group files by header and line ending, reading only the start of each file."""
    fs, _ = resolve_hadoop_path(spark, path)
    path_cls = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    codec_factory_cls = getattr(
        spark._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
    )
    get_codec = codec_factory_cls(fs.getConf()).getCodec

    def detect_layout(file_path: str) -> _CsvLayout:
        hadoop_path = path_cls(file_path)
        codec = get_codec(hadoop_path)
        raw_stream = fs.open(hadoop_path)
        with closing(
            codec.createInputStream(raw_stream) if codec else raw_stream
        ) as stream:
            buffer = b""
            while (
                (header_match := _HEADER_LINE_PATTERN.match(buffer)).end()
                == len(buffer)
                < MAX_FIELD_CHARACTERS
            ):
                if not (chunk := stream.readNBytes(256 + len(buffer))):
                    break
                buffer += chunk
        (header,) = csv.reader([header_match["names"].decode(errors="replace")])
        return _CsvLayout(tuple(header), header_match["end"].decode() or "\n")

    files_df = (
        spark.read.format("binaryFile").load(path).select("_metadata.file_path", "path")
    )
    paths_by_uri, files_by_layout = dict(sorted(files_df.collect())), defaultdict(list)
    if among is not None:
        paths_by_uri = {
            uri: file_path for uri, file_path in paths_by_uri.items() if uri in among
        }
    with ThreadPoolExecutor(8) as pool:
        for uri, layout in zip(
            paths_by_uri, pool.map(detect_layout, paths_by_uri.values()), strict=True
        ):
            if layout.header:
                files_by_layout[layout].append(uri)
    return files_by_layout


def _scan(
    spark: SparkSession,
    path: str,
    layout: _CsvLayout,
    files: list[str] | None,
    one_line_records: bool,
) -> DataFrame:
    header = layout.header
    columns = [
        (
            name
            if name in TICKET_FIELDS and name not in header[:index]
            else f"other_{index}"
        )
        for index, name in enumerate(header)
    ]
    df = spark.read.schema(
        to_ddl(dict.fromkeys([*columns, _CORRUPT_RECORD_COLUMN], "string"))
    ).csv(
        path,
        header=True,
        multiLine=not one_line_records,
        lineSep=layout.line_end,
        escape='"',
        # Defaults to the NUL character, which would then be dropped from quoted fields.
        charToEscapeQuoteEscaping='"',
        maxCharsPerColumn=MAX_FIELD_CHARACTERS,
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
    )
    if files is not None:
        df = df.filter(col("_metadata.file_path").isin(files))
    business_cols = tuple(
        name for name, raw_name in zip(columns, header) if not raw_name.startswith("_")
    )
    row_hash = (
        lit(None) if business_cols == TICKET_FIELDS else hash_of_columns(business_cols)
    )
    return df.select(
        *(name for name in TICKET_FIELDS if name in columns),
        coalesce(_fail_on_malformed_record(len(header)), row_hash.cast("string")).alias(
            "row_hash"
        ),
        col("_metadata.file_name").alias("source_file"),
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("read_no"),
    )


def _fail_on_malformed_record(num_columns: int) -> Column:
    """Build a check on Spark's corrupt record column that raises if parsing would lose data."""
    raw_record = col(_CORRUPT_RECORD_COLUMN)
    extra_values = array_join(
        F.slice(split_fields(raw_record), num_columns + 1, length(raw_record)), ""
    )
    has_unclosed_quote = raw_record.rlike(r'(?:^|,)"(?:[^"]++|"")*+\z') & (
        regexp_count(raw_record, lit('"')) % 2 == 1
    )
    error = when(extra_values != "", "Too many fields").when(
        has_unclosed_quote, "Unclosed quote"
    )
    message = format_string("%s in %s: %.80s", error, "_metadata.file_name", raw_record)
    return when(raw_record.isNotNull() & error.isNotNull(), raise_error(message))


def _add_record_numbers(df: DataFrame) -> DataFrame:
    """Add a per-file ``record_no`` by offsetting each split's consecutive ``read_no`` values."""
    splits_df = df.groupBy("file", "piece").agg(
        F.count("*").alias("records"), F.max("read_no").alias("last_read_no")
    )
    last_record_no = F.sum("records").over(Window.partitionBy("file").orderBy("piece"))
    offset = last_record_no - col("last_read_no")
    offsets_df = splits_df.select("file", "piece", offset.alias("shift"))
    # Safe to broadcast: Spark already held one entry per file split in memory to plan the scan.
    return (
        df.join(broadcast(offsets_df), ["file", "piece"], "left")
        .withColumn("record_no", col("read_no") + col("shift"))
        .drop("file", "piece", "read_no", "shift")
    )
