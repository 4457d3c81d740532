"""Base class for order-dependent streaming jobs that must handle out-of-order messages.

Spark's built-in stateful operators either drop messages behind a watermark or hold all of a key's
messages in one task. These jobs instead persist a narrow projection of the messages in a history
table that survives restarts. Each batch recomputes only the affected time range and keys, using
operators that split hot keys, and writes the changes.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession

from cardflow.sources.logs import ChangeLog, DayPartitionedLog, Span
from cardflow.sources.storage import cached
from cardflow.streaming.job import StreamJob

SENT_MICROS_EXPR = "unix_micros(msg_ts) AS sent"


class RevisingJob(StreamJob):
    """A streaming job that incrementally recomputes its findings from a message history.

    :meth:`transform` must select :data:`SENT_MICROS_EXPR` and the inputs for the history columns
    declared in ``remembered``. ``schema``, ``keys`` and ``time`` configure the :class:`ChangeLog`
    that stores the findings.
    """

    remembered: str
    schema: str
    keys: list[str]
    time: str

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        self.history = DayPartitionedLog(
            spark, f"{path}/history", f"{self.remembered}, sent bigint", "sent"
        )
        self.findings = ChangeLog(
            spark, f"{path}/findings", self.schema, self.keys, self.time
        )

    @abstractmethod
    def revise(self, batch_df: DataFrame, batch_no: int, span: Span) -> None:
        """Update the findings for a batch already in the history, whose time range is ``span``."""

    def remember(self, batch_df: DataFrame) -> DataFrame:
        """Return the rows to add to the history. Override to pre-aggregate if totals are enough."""
        return batch_df

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        with cached(batch_df):
            min_sent, max_sent = batch_df.selectExpr("min(sent)", "max(sent)").first()
            if min_sent is not None:
                self.history.add(batch_no, self.remember(batch_df))
                self.revise(batch_df, batch_no, Span(min_sent, max_sent))

    def result(self) -> DataFrame:
        return self.findings.read()
