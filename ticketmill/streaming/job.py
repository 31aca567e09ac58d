"""Checkpointing and exactly-once batch writes shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ticketmill.scratch import short_lived_scratch
from ticketmill.sources.tables import Table
from ticketmill.sources.warehouse import Warehouse


class StreamJob(ABC):
    """Base class for jobs that update warehouse tables from a stream.

    After a crash, Spark replays the last batch. Each table commits the batch ID along with its rows
    and skips batches it has already committed. A job's tables are updated in sequence, each from
    the previous table's latest write, so a replayed batch resumes where it stopped.
    """

    name: str
    output_mode = "append"

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint. Trigger every ``interval``, or run until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._take_and_tidy)
            .option(
                "checkpointLocation", self.warehouse.path(f"checkpoints.{self.name}")
            )
            .trigger(**trigger)
            .start()
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream_df

    @abstractmethod
    def take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the tables with one micro-batch of the transformed stream."""

    def _take_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with short_lived_scratch(self.warehouse.spark):
            self.take_batch(batch_df, batch_id)


def is_batch_pending(table: Table, batch_id: int) -> bool:
    """Return whether the batch has yet to be committed to the table."""
    return table.facts.get("batch_id", -1) < batch_id
