"""Drain a topic's backlog in size-limited micro-batches."""

from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import LOCAL_ZONE, local_date
from cardflow.functions.money import total
from cardflow.operators.joins import lookup_join
from cardflow.schemas import MESSAGE_ID_COLUMNS
from cardflow.sources.storage import cached, materialize, scratch_folder
from cardflow.sources.tables import BatchTable, read_table, table_path
from cardflow.sources.topic import DEFAULT_SEGMENT_MESSAGES, FolderTopic, Topic
from cardflow.streaming.curation import (
    Curation,
    RateLookup,
    make_ingest_day_rate_lookup,
)

_PROGRESS_SCHEMA = (
    "msg_partition bigint, first_offset bigint, last_offset bigint, messages bigint, "
    "reached bigint, consumed bigint, backlog_after bigint"
)


class BacklogDrain(Curation):
    """A curation job that also records consumed offsets and backlog per batch and partition.

    The backlog is measured in messages, not offsets, and is counted once at the start of a run.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rate_lookup: RateLookup,
        time_zone: str = LOCAL_ZONE,
    ):
        super().__init__(spark, path, rate_lookup, time_zone)
        self._progress = BatchTable(spark, f"{path}/_progress", _PROGRESS_SCHEMA)
        self._totals = None

    def drain(self, topic: Topic, messages_per_batch: int) -> Self:
        """Process the current backlog. An interrupted run resumes from its unfinished batch."""
        last_progress = self._progress.read(self._progress.numbers()[-1:])
        # Safe to broadcast: progress has one row per topic partition.
        messages = (
            topic.read()
            .select(MESSAGE_ID_COLUMNS)
            .join(F.broadcast(last_progress), "msg_partition", "left")
        )
        pending = messages.filter("reached IS NULL OR msg_offset > reached")
        counts = pending.selectExpr("msg_partition", "1 AS all")
        counts = counts.union(last_progress.select("msg_partition", "consumed"))
        self._totals = materialize(
            counts.groupBy("msg_partition").agg(F.sum("all").alias("all"))
        )
        return self.run_once(topic.stream(messages_per_batch))

    def progress(self) -> DataFrame:
        """Return each batch's offset range and backlog per partition, numbering batches from 1."""
        return self._progress.read().withColumn("batch_no", F.col("batch_no") + 1)

    def transform(self, source: DataFrame) -> DataFrame:
        """Defer curation to :meth:`store`, so that progress also counts dropped messages."""
        return source

    def store(self, batch: DataFrame, batch_no: int) -> None:
        last_progress = self._progress.read([batch_no - 1]).select(
            "msg_partition", "reached", "consumed"
        )
        consumed = total("consumed") + F.count("msg_offset")
        with cached(batch):
            super().store(super().transform(batch), batch_no)
            combined = batch.select(MESSAGE_ID_COLUMNS)
            for partition_stats in (last_progress, self._totals):
                combined = combined.unionByName(
                    partition_stats, allowMissingColumns=True
                )
            progress = combined.groupBy("msg_partition").agg(
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                F.count("msg_offset").alias("messages"),
                F.max(F.coalesce("msg_offset", "reached")).alias("reached"),
                consumed.alias("consumed"),
                F.greatest(total("all") - consumed, F.lit(0)).alias("backlog_after"),
            )
            self._progress.write(batch_no, progress.coalesce(1))


def topic_backlog_drain(
    spark: SparkSession, data_dir: str, num_batches: int = 5
) -> DataFrame:
    """Drain retained messages in batches; return each message's batch and the remaining backlog."""
    messages = read_table(spark, data_dir, "pos_messages")
    batch_size = max(-(-messages.count() // num_batches), 1)
    segment_size = min(batch_size, DEFAULT_SEGMENT_MESSAGES)
    topic = FolderTopic(
        spark, scratch_folder(spark, "topic"), segment_messages=segment_size
    )
    topic.mirror(messages)
    rate_lookup = make_ingest_day_rate_lookup(table_path(data_dir, "fx_responses"))
    drain = BacklogDrain(spark, scratch_folder(spark, "landing"), rate_lookup).drain(
        topic, batch_size
    )

    landed_counts = (
        drain.result()
        .groupBy(MESSAGE_ID_COLUMNS)
        .agg(F.count("*").alias("landed_rows"))
    )
    in_range = F.expr("msg_offset BETWEEN first_offset AND last_offset")
    with_dates = messages.select(
        *MESSAGE_ID_COLUMNS, local_date("msg_ts").alias("ingest_date")
    )
    with_counts = with_dates.join(landed_counts, MESSAGE_ID_COLUMNS, "left").fillna(
        0, "landed_rows"
    )
    with_progress = lookup_join(
        with_counts, drain.progress(), ["msg_partition"], where=in_range
    )
    return with_progress.select(*with_counts.columns, "batch_no", "backlog_after")
