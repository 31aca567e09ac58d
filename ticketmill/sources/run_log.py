"""Audit log of job runs and the rules applied by each run."""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ticketmill.schemas import RULE_ENTRY_SCHEMA, STAGE_RUN_SCHEMA, Schema, to_ddl
from ticketmill.session import utc_now
from ticketmill.sources.literals import empty_table
from ticketmill.sources.notes import JsonLog

logger = logging.getLogger(__name__)


@dataclass
class Run:
    """A single run of a pipeline stage. The job updates the counts and details as it runs."""

    run_id: int
    site: str
    stage: str
    started_at: datetime
    finished_at: datetime | None = None
    rows_in: int = 0
    rows_out: int = 0
    rows_dropped: int = 0
    rows_deduped: int = 0
    status: str = "RUNNING"
    error_message: str | None = None
    details: dict[str, Any] = field(default_factory=dict)
    rules: list[dict[str, Any]] = field(default_factory=list)

    def applied(
        self, rule: str, description: str, source: str, target: str, row_count: int
    ) -> None:
        """Record that a rule affected ``row_count`` rows between the source and target tables."""
        values = (self.run_id, source, target, rule, description, row_count, utc_now())
        self.rules.append(dict(zip(RULE_ENTRY_SCHEMA, values, strict=True)))


class RunLog:
    """Writes one log entry when a run starts and another when it ends.

    Entries are written without Spark jobs, so failures are recorded even if all executors are
    lost. A run whose process is killed stays ``RUNNING``.
    """

    def __init__(self, spark: SparkSession, path: str, site: str):
        self._spark = spark
        self._site = site
        self._started = JsonLog(spark, f"{path}/started")
        self._finished = JsonLog(spark, f"{path}/finished")

    @contextmanager
    def run(self, stage: str) -> Iterator[Run]:
        """Log the enclosed block as one run. Exceptions are recorded and re-raised."""
        run = Run(self.last_run_id() + 1, self._site, stage, utc_now())
        self._record(self._started, run)
        try:
            yield run
            run.status = "SUCCESS"
        except BaseException as error:
            run.status, run.error_message = "FAILED", str(error) or type(error).__name__
            raise
        finally:
            run.finished_at = utc_now()
            self._record(self._finished, run)

    def last_run_id(self) -> int:
        """Return the latest run ID, or 0 if there are no runs."""
        return self._started.count()

    def runs(self) -> DataFrame:
        """Return one row per run with its current state."""
        finished_df = self._read(self._finished, STAGE_RUN_SCHEMA)
        unfinished_df = self._read(self._started, STAGE_RUN_SCHEMA).join(
            finished_df, "run_id", "left_anti"
        )
        return finished_df.unionByName(unfinished_df)

    def rules(self) -> DataFrame:
        """Return one row per rule applied in each finished run."""
        entries_df = self._read(
            self._finished, {"rules": f"array<struct<{to_ddl(RULE_ENTRY_SCHEMA)}>>"}
        )
        return entries_df.selectExpr("inline(rules)")

    def _read(self, json_log: JsonLog, schema: Schema) -> DataFrame:
        if not json_log.exists():
            return empty_table(self._spark, schema)
        return self._spark.read.schema(to_ddl(schema)).json(json_log.path)

    @staticmethod
    def _record(json_log: JsonLog, run: Run) -> None:
        json_log.write(
            run.run_id, vars(run) | {"details": json.dumps(run.details, default=str)}
        )
        logger.info(
            "Run %d of %s is %s %s", run.run_id, run.stage, run.status, run.details
        )
