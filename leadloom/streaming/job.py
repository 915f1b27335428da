"""Base class for streaming jobs, handling checkpoint locations and the query lifecycle."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


class StreamingJob(ABC):
    """A streaming job that stores its output and checkpoints under ``folder``.

    A job recreated with the same folder resumes from its checkpoints. Spark may replay the last
    micro-batch on restart, so every write must be idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the job, triggering every ``interval``. If unset, stop once caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/progress/{name}"
            )
            for name, writer in self.writers().items()
        ]

    def run(self, interval: str | None = None) -> None:
        """Start the job and await termination. If one query fails, the others are stopped."""
        queries = self.start(interval)
        try:
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()
