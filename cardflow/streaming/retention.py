"""Archiving of topic messages beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.schemas import ENVELOPE_SCHEMA
from cardflow.sources.storage import scratch_folder
from cardflow.sources.tables import BatchTable
from cardflow.sources.topic import stream_retained_messages
from cardflow.streaming.job import StreamJob


class MessageRetention(StreamJob):
    """Archives every message envelope, unchanged and exactly once, for the delivery reports."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self._messages = BatchTable(spark, f"{path}/messages", ENVELOPE_SCHEMA)

    def transform(self, source_df: DataFrame) -> DataFrame:
        return source_df.drop("headers")

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self._messages.write(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self._messages.read().drop("batch_no")


def topic_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message envelope a new consumer receives, starting from the earliest offsets."""
    job = MessageRetention(spark, scratch_folder(spark, "retention"))
    return job.run_once(stream_retained_messages(spark, data_dir)).result()
