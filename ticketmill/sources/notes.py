"""A log of numbered JSON files, for metadata too small to justify a Spark job."""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from contextlib import closing
from typing import Any

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from ticketmill.session import resolve_hadoop_path


class JsonLog:
    """A directory of JSON log entries, numbered from 1, on any file system accessible to Spark.

    Entries are written atomically and are immutable.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._files, self._folder = resolve_hadoop_path(spark, path)

    def count(self) -> int:
        """Count entries by exponential search instead of listing. Assumes consecutive numbering."""
        upper_bound = 1
        while self._has(upper_bound):
            upper_bound *= 2
        numbers = range(1, upper_bound)
        return bisect_left(
            numbers, True, lo=upper_bound // 2, key=lambda number: not self._has(number)
        )

    def exists(self) -> bool:
        """Return whether the log directory exists. It is created on the first write."""
        return self._files.exists(self._folder)

    def read(self, number: int) -> Any:
        """Read and parse the entry with the given number."""
        with closing(self._files.open(self._note(number))) as stream:
            return json.loads(stream.readAllBytes())

    def write(self, number: int, content: Any) -> None:
        """Write an entry. Raise if its number is already in use, indicating a concurrent writer."""
        temp_path = self._folder.suffix(f"/_draft-{uuid.uuid4().hex}")
        with closing(self._files.create(temp_path)) as stream:
            stream.write(json.dumps(content, default=str).encode())
        if self._has(number) or not self._files.rename(temp_path, self._note(number)):
            raise FileExistsError(
                f"Another writer has added note {number} to {self.path}"
            )

    def _has(self, number: int) -> bool:
        return self._files.exists(self._note(number))

    def _note(self, number: int) -> JavaObject:
        return self._folder.suffix(f"/{number:012d}.json")
