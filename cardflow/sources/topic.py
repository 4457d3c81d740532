"""The payment topic, backed by Kafka or by a folder when no broker is available.

Both backends accept messages with ``msg_value`` and ``headers`` and return the same envelope.
"""

import re
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.operators.ordered import bucket_by_range
from cardflow.schemas import ENVELOPE_SCHEMA, MESSAGE_ID_COLUMNS
from cardflow.session import get_shuffle_partitions
from cardflow.sources import storage
from cardflow.sources.tables import read_stored, table_path

TOPIC_NAME = "pos-transaction"
DEFAULT_PARTITIONS = 8
DEFAULT_SEGMENT_MESSAGES = 500_000
DEFAULT_TASK_MESSAGES = 250_000

_SCHEMA = f"{ENVELOPE_SCHEMA}, headers array<struct<key: string, value: binary>>"
_TASK_RANGE_KEY = ["msg_partition", "stretch"]

_SEGMENT_NAME = re.compile(r"/part-([0-9]+)-[^/]*c([0-9]+)\.[^/]*$")


class Topic(Protocol):
    def publish(self, messages: DataFrame) -> None:
        """Publish keyless messages, blocking until all are delivered."""

    def read(self) -> DataFrame:
        """Read all retained messages."""

    def stream(self, messages_per_batch: int | None = None) -> DataFrame:
        """Stream from the earliest retained message, optionally limiting the micro-batch size."""


def build_headers(*names: str) -> Column:
    """Build message headers from the named columns, encoding their values as text."""
    entries = [
        f"struct('{name}' AS key, binary(string({name})) AS value)" for name in names
    ]
    return F.expr(f"array({', '.join(entries)})").alias("headers")


def parse_int_header(name: str) -> Column:
    """Parse a message header as a bigint, returning null if it is missing or invalid."""
    value = F.try_element_at(F.map_from_entries("headers"), F.lit(name))
    return value.cast("string").try_cast("bigint").alias(name)


class FolderTopic:
    """A topic stored as Parquet segment files of at most ``segment_messages`` messages each.

    Each task publishes up to roughly ``task_messages`` messages, regardless of ``partitions``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        name: str = TOPIC_NAME,
        partitions: int = DEFAULT_PARTITIONS,
        segment_messages: int = DEFAULT_SEGMENT_MESSAGES,
        task_messages: int = DEFAULT_TASK_MESSAGES,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.name = name
        self.partitions = partitions
        self.segment_messages = segment_messages
        self.task_messages = task_messages

    def publish(self, messages: DataFrame) -> None:
        """Append messages after each partition's last offset.

        Messages are partitioned by content hash, independently of Spark's partitioning. Columns
        other than value and headers define the order within a partition. Each task assigns offsets
        to one range bucket, continuing from the previous one. ``messages`` is read more than once.
        """
        hashed = messages.withColumn("draw", F.xxhash64(*messages.columns))
        sort_columns = hashed.drop("msg_value", "headers").columns
        bucketed, num_buckets = bucket_by_range(
            hashed, sort_columns, self.partitions * self.task_messages
        )
        bucketed = bucketed.withColumn(
            "msg_partition", F.pmod("draw", F.lit(self.partitions))
        )
        start_offsets = F.broadcast(self._first_offsets(bucketed, num_buckets))
        bucketed = bucketed.join(start_offsets, _TASK_RANGE_KEY, "left")
        task_id = F.expr(f"int(stretch * {self.partitions} + msg_partition)")
        repartitioned = bucketed.withColumn("task", task_id).repartitionById(
            num_buckets * self.partitions, "task"
        )
        row_number = F.row_number().over(
            Window.partitionBy("task").orderBy(*sort_columns)
        )
        metadata = {
            "topic": F.lit(self.name),
            "msg_ts": F.current_timestamp(),
            "ts_type": F.lit(0),
        }
        offset = F.coalesce("first_offset", F.lit(0)) + row_number - 1
        self._append(repartitioned.withColumns({"msg_offset": offset, **metadata}))

    def mirror(self, envelopes: DataFrame) -> None:
        """Append messages from another topic, preserving partitions, offsets and timestamps."""
        self._append(
            envelopes.repartitionByRange(*MESSAGE_ID_COLUMNS).sortWithinPartitions(
                *MESSAGE_ID_COLUMNS
            )
        )

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.path, _SCHEMA)

    def stream(self, messages_per_batch: int | None = None) -> DataFrame:
        """Stream whole segment files; ``messages_per_batch`` must allow at least one per batch.

        A micro-batch has few files, and parsing costs far more than shuffling, so messages are
        repartitioned by id across all tasks. This is similar to ``minPartitions`` for Kafka.
        """
        if not storage.exists(self.spark, self.path):
            storage.make_folder(self.spark, self.path)
        reader = self.spark.readStream.schema(_SCHEMA)
        if messages_per_batch:
            if messages_per_batch < self.segment_messages:
                raise ValueError(
                    f"a file of this topic may hold {self.segment_messages} messages"
                )
            max_files = messages_per_batch // self.segment_messages
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Use a glob so the path can be a single file; a plain path must be a folder.
        parent, slash, name = self.path.rpartition("/")
        envelopes = reader.parquet(f"{parent}{slash}{{{name}}}")
        return envelopes.repartition(
            get_shuffle_partitions(self.spark), *MESSAGE_ID_COLUMNS
        )

    def _first_offsets(self, bucketed: DataFrame, num_buckets: int) -> DataFrame:
        """Return the ``first_offset`` per partition and range bucket (at most one row per task)."""
        end_offsets = (
            self.read()
            .groupBy("msg_partition")
            .agg((F.max("msg_offset") + 1).alias("end"))
        )
        if num_buckets == 1:
            return end_offsets.selectExpr(
                "msg_partition", "0 AS stretch", "end AS first_offset"
            )
        bucket_sizes = (
            bucketed.groupBy(*_TASK_RANGE_KEY)
            .count()
            .join(end_offsets, "msg_partition", "left")
        )
        running_total = F.sum("count").over(
            Window.partitionBy("msg_partition").orderBy("stretch")
        )
        first_offset = F.coalesce("end", F.lit(0)) + running_total - F.col("count")
        return bucket_sizes.select(*_TASK_RANGE_KEY, first_offset.alias("first_offset"))

    def _append(self, envelopes: DataFrame) -> None:
        existing = set(self._segments())
        writer = envelopes.to(StructType.fromDDL(_SCHEMA)).write.mode("append")
        writer.option("maxRecordsPerFile", self.segment_messages).parquet(self.path)
        # The file stream source reads by modification time, so mtimes must follow offset order.
        storage.set_sequential_mtimes(
            self.spark, [path for path in self._segments() if path not in existing]
        )

    def _segments(self) -> list[str]:
        """List the segment files, sorted by writer task and then by write order."""
        paths = storage.glob(self.spark, f"{self.path}/part-*")
        return sorted(
            paths, key=lambda path: [*map(int, _SEGMENT_NAME.search(path).groups())]
        )


def stream_retained_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a data folder's ``pos_messages`` table as a stream."""
    return FolderTopic(spark, table_path(data_dir, "pos_messages")).stream()


class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``options`` are passed to the connector, e.g. ``kafka.security.protocol`` or ``minPartitions``.
    """

    def __init__(
        self, spark: SparkSession, servers: str, name: str = TOPIC_NAME, **options: str
    ):
        self.spark = spark
        self.name = name
        self.options = {"kafka.bootstrap.servers": servers, **options}

    def publish(self, messages: DataFrame) -> None:
        writer = messages.selectExpr("msg_value AS value", "headers").write.format(
            "kafka"
        )
        writer.options(
            **{"topic": self.name, "kafka.acks": "all", **self.options}
        ).save()

    def read(self) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").options(**self._subscription()).load()
        )

    def stream(self, messages_per_batch: int | None = None) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(messages_per_batch)}
            if messages_per_batch
            else {}
        )
        reader = self.spark.readStream.format("kafka")
        return from_kafka(reader.options(**self._subscription() | rate_limit).load())

    def _subscription(self) -> dict[str, str]:
        """Return source options. Expired offsets are skipped; the offset gap report lists them."""
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
            "includeHeaders": "true",
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def from_kafka(records: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message envelope schema."""
    return records.selectExpr(
        "offset AS msg_offset",
        "bigint(partition) AS msg_partition",
        "topic",
        "key AS msg_key",
        "value AS msg_value",
        "timestamp AS msg_ts",
        "timestampType AS ts_type",
        "headers",
    )
