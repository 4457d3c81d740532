"""Base class for streaming jobs, handling checkpointing and query startup."""

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardflow.sources.logs import ChangeLog, DayPartitionedLog
from cardflow.sources.storage import glob, short_lived_scratch

DEFAULT_INTERVAL = "3 minutes"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``path``.

    After a failure, Spark replays the last micro-batch with the same batch number, so
    :meth:`store` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.checkpoint = f"{path}/_checkpoint"

    @abstractmethod
    def transform(self, source_df: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations to the source."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        """Apply one micro-batch of the transformed stream to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output as of the last stored batch."""

    def start(
        self, source_df: DataFrame, interval: str | None = DEFAULT_INTERVAL
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval``, or with ``availableNow`` if it is None."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.transform(source_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._store_and_tidy)
            .start()
        )

    def run_once(self, source_df: DataFrame) -> Self:
        """Process all data that has arrived since the last run, then stop."""
        self.start(source_df, interval=None).awaitTermination()
        return self

    def compact(self) -> list[str]:
        """Compact the job's logs by day partition and return the remaining superseded folders."""
        commit_paths = glob(self.spark, f"{self.checkpoint}/commits/[0-9]*")
        next_batch_no = (
            max((int(path.rpartition("/")[2]) for path in commit_paths), default=-1) + 1
        )
        logs = [
            attr
            for attr in vars(self).values()
            if isinstance(attr, DayPartitionedLog | ChangeLog)
        ]
        return [folder for log in logs for folder in log.compact(next_batch_no)]

    def _store_and_tidy(self, batch_df: DataFrame, batch_no: int) -> None:
        with short_lived_scratch():
            self.store(batch_df, batch_no)
