"""Base class for streaming jobs: checkpointing, triggers and micro-batch processing."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from climalake.sources import files


def batch_label(batch_id: int) -> str:
    """Return the load label used as an idempotency key, so a replayed batch is applied only once."""
    return f"batch{batch_id}"


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and state in ``folder``. Neither is valid without the other."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def has_started(self) -> bool:
        return bool(files.glob(self.spark, f"{self.folder}/_checkpoint"))

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. Must be idempotent, since Spark may replay the last batch after a restart."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Resume from the checkpoint, triggering at ``interval`` (e.g. ``"5 minutes"``) or running until caught up."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = stream_df.writeStream.option(
            "checkpointLocation", f"{self.folder}/_checkpoint"
        )
        return writer.foreachBatch(self.process).trigger(**trigger).start()

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop."""
        self.start(stream_df).awaitTermination()
