"""Publish the CSV exports to the payment topic, one JSON message per record."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.operators.messages import encode_payment, message_text, parse_messages
from cardflow.operators.records import read_records, typed_cells
from cardflow.schemas import TABLE_SCHEMAS, WIRE_FIELDS, WIRE_NAMES
from cardflow.sources import textfiles
from cardflow.sources.storage import materialize, scratch_folder, short_lived_scratch
from cardflow.sources.tables import BatchTable, read_table
from cardflow.sources.textfiles import TextFiles
from cardflow.sources.topic import FolderTopic, Topic, parse_int_header, build_headers


class PublisherCheckpoint:
    """Publisher state: each export's high-water mark (last processed line) and malformed lines."""

    def __init__(self, spark: SparkSession, path: str):
        self._marks = BatchTable(spark, f"{path}/marks", TABLE_SCHEMAS["publish_marks"])
        self._malformed = BatchTable(
            spark, f"{path}/malformed", TABLE_SCHEMAS["export_lines"]
        )

    def current(self) -> DataFrame:
        """Return the latest ``rows_sent`` per ``export_id``: the maximum, as it never decreases."""
        latest_mark = F.max(F.coalesce("rows_sent", F.lit(0))).alias("rows_sent")
        return self._marks.read().groupBy("export_id").agg(latest_mark)

    def malformed(self) -> DataFrame:
        return self._malformed.read(self._marks.numbers())

    def save(self, marks: DataFrame, malformed: DataFrame | None = None) -> None:
        run_no = self._marks.next_number()
        if malformed is not None:
            self._malformed.write(run_no, malformed)
        self._marks.write(run_no, marks)


def parse_export_records(exports: TextFiles) -> DataFrame:
    """Parse export records into typed wire fields, which are all null for ``malformed`` records."""
    records = read_records(exports, WIRE_FIELDS).withColumns(typed_cells(WIRE_FIELDS))
    return records.drop("cells", "values", "extras").withColumnRenamed(
        "file_id", "export_id"
    )


def split_at_offsets(
    exports: TextFiles, marks: DataFrame
) -> tuple[TextFiles, TextFiles]:
    """Split each export into processed and pending lines at its high-water mark (0 if missing)."""
    marks_by_file = broadcast_if_small(
        marks.selectExpr("export_id AS file_id", "rows_sent")
    )
    lines = lookup_join(exports.lines, marks_by_file, ["file_id"])
    is_processed = F.expr("line_no <= coalesce(rows_sent, 0)")
    return (
        TextFiles(lines.filter(is_processed).drop("rows_sent"), exports.headers),
        TextFiles(lines.filter(~is_processed).drop("rows_sent"), exports.headers),
    )


def encode_messages(payments: DataFrame, *lineage_columns: str) -> DataFrame:
    """Encode payments as messages, using ``lineage_columns`` for the headers and the send order."""
    return payments.select(
        encode_payment().alias("msg_value"),
        build_headers(*lineage_columns),
        *lineage_columns,
    )


@short_lived_scratch()
def publish(exports: TextFiles, marks: PublisherCheckpoint, topic: Topic) -> None:
    """Publish well-formed records past each export's high-water mark, then advance the checkpoint.

    Delivery is at-least-once: the checkpoint is saved only after the topic accepts all messages, so
    records from a failed run are resent by the next one. The ``export_id`` and ``line_no`` headers
    identify the source record, so consumers can tell a redelivery from an identical purchase.
    Complete lines may be appended to an export between runs.
    """
    _, pending = split_at_offsets(exports, marks.current())
    records = materialize(
        parse_export_records(pending).withColumn(
            "line_text", F.expr("if(malformed, line_text, NULL)")
        )
    )
    topic.publish(
        encode_messages(records.filter("NOT malformed"), "export_id", "line_no")
    )
    new_marks = pending.lines.groupBy(F.col("file_id").alias("export_id")).agg(
        F.max("line_no").alias("rows_sent")
    )
    marks.save(new_marks, records.filter("malformed"))


def read_captured_exports(spark: SparkSession, data_dir: str) -> TextFiles:
    return textfiles.from_table(spark, data_dir, "export_lines")


def csv_transaction_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every export record into typed fields, flagging rather than dropping malformed ones."""
    records = parse_export_records(read_captured_exports(spark, data_dir))
    return records.select("export_id", "line_no", "malformed", *WIRE_NAMES)


def publish_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the pending export records to a new topic and read the messages back."""
    checkpoint_dir = _create_checkpoint_folder(spark, data_dir)
    topic = FolderTopic(spark, f"{checkpoint_dir}/topic")
    publish(
        read_captured_exports(spark, data_dir),
        PublisherCheckpoint(spark, checkpoint_dir),
        topic,
    )
    return parse_messages(topic.read()).select(
        parse_int_header("export_id"),
        parse_int_header("line_no"),
        "topic",
        message_text().alias("message"),
        "user_id",
        "amount",
        "merchant_name",
        "merchant_city",
        "is_fraud",
    )


def publish_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a connection failure with an interrupted run, a successful run and a no-op run.

    Returns the resulting delivery counts and checkpoint state for each export.
    """
    checkpoint_dir = _create_checkpoint_folder(spark, data_dir)
    exports = read_captured_exports(spark, data_dir)
    checkpoint = PublisherCheckpoint(spark, checkpoint_dir)
    topic = FolderTopic(spark, f"{checkpoint_dir}/topic")
    marks_before = materialize(checkpoint.current())

    def aggregate_deliveries(*agg_exprs: str) -> DataFrame:
        lineage_df = topic.read().select(
            parse_int_header("export_id"), parse_int_header("line_no")
        )
        return lineage_df.groupBy("export_id").agg(*map(F.expr, agg_exprs))

    with suppress(ConnectionError):
        publish(exports, checkpoint, _FailingTopic(spark, topic.path))
    publish(exports, checkpoint, topic)
    counts_before_third_run = materialize(aggregate_deliveries("count(*) AS earlier"))
    publish(exports, checkpoint, topic)

    progress = exports.lines.selectExpr("file_id AS export_id").distinct()
    for metrics_df in (
        marks_before.withColumnRenamed("rows_sent", "mark_before"),
        checkpoint.current().withColumnRenamed("rows_sent", "mark_after"),
        checkpoint.malformed()
        .groupBy("export_id")
        .agg(F.count("*").alias("malformed")),
        aggregate_deliveries(
            "count(*) AS deliveries", "count(DISTINCT line_no) AS published"
        ),
        counts_before_third_run,
    ):
        progress = progress.join(metrics_df, "export_id", "full")
    return progress.fillna(0).selectExpr(
        "export_id",
        "mark_before",
        "mark_after",
        "published",
        "malformed",
        "deliveries - earlier AS third_run_messages",
        "deliveries",
    )


class _FailingTopic(FolderTopic):
    """A topic that raises ``ConnectionError`` after publishing about half of the messages."""

    def publish(self, messages: DataFrame) -> None:
        super().publish(messages.sample(0.5, seed=0))
        raise ConnectionError("the topic went away")


def _create_checkpoint_folder(spark: SparkSession, data_dir: str) -> str:
    checkpoint_dir = scratch_folder(spark, "publisher")
    PublisherCheckpoint(spark, checkpoint_dir).save(
        read_table(spark, data_dir, "publish_marks")
    )
    return checkpoint_dir
