"""Base class for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tallymill.sources.scratch import scratch_scope


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and result tables in one directory.

    Spark retries the in-flight micro-batch after a failure, so every `commit` must be idempotent.
    No job uses a watermark, so late data is never dropped.
    """

    output_mode = "append"

    def __init__(self, path: str):
        self._checkpoint = f"{path}/checkpoint"

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Build a writer that resumes from the checkpoint. Callers set a trigger and start it."""
        return (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self._checkpoint)
            .foreachBatch(scratch_scope()(self.commit))
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, with Spark-managed state."""
        return stream_df

    @abstractmethod
    def commit(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the result tables with one transformed micro-batch."""

    def compact(self) -> None:
        """Compact the tables to their current rows after a run, for use by any Parquet reader."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all committed batches. Safe to read while the stream is running."""
