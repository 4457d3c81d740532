"""Streaming health metrics for the topic and the merchants that publish to it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double, ratio
from cardflow.operators.messages import message_text, parse_messages, read_payments
from cardflow.operators.payments import HAS_FAILED, IS_FRAUD, IS_GENUINE
from cardflow.operators.sessions import slot_start
from cardflow.schemas import MONEY_TOTAL_TYPE
from cardflow.sources.logs import MICROS_PER_MINUTE, ChangeLog, Span
from cardflow.sources.storage import scratch_folder
from cardflow.sources.topic import stream_retained_messages
from cardflow.streaming.job import StreamJob
from cardflow.streaming.revision import RevisingJob


class AggregateMonitor(StreamJob):
    """A streaming aggregate whose changed rows are upserted into a table after each batch.

    By default, late messages are never dropped. Setting ``lateness`` adds a watermark with that
    delay, which bounds the state but may drop messages that fall behind it.
    """

    output_mode = "update"
    schema: str
    keys: list[str]
    time = "unix_micros(window_start)"

    def __init__(self, spark: SparkSession, path: str, lateness: str | None = None):
        super().__init__(spark, path)
        self.lateness = lateness
        self.figures = ChangeLog(
            spark, f"{path}/figures", self.schema, self.keys, self.time
        )

    def watermarked(self, source_df: DataFrame) -> DataFrame:
        return (
            source_df.withWatermark("msg_ts", self.lateness)
            if self.lateness
            else source_df
        )

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        self.figures.upsert(batch_no, batch_df)

    def result(self) -> DataFrame:
        return self.figures.read()


class DeliveryAudit(AggregateMonitor):
    """Tracks message counts, missing offsets and undecodable values per topic partition."""

    schema = (
        "topic string, msg_partition bigint, messages bigint, first_offset bigint, "
        "last_offset bigint, missing_offsets bigint, null_values bigint, undecodable bigint, "
        "decoded bigint, value_bytes bigint, first_ts timestamp, last_ts timestamp"
    )
    keys = ["topic", "msg_partition"]
    time = "unix_micros(last_ts)"

    def transform(self, source_df: DataFrame) -> DataFrame:
        partition_stats_df = source_df.groupBy(*self.keys).agg(
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.expr("count_if(msg_value IS NULL) AS null_values"),
            F.count(message_text()).alias("decoded"),
            F.expr("coalesce(sum(octet_length(msg_value)), 0) AS value_bytes"),
            F.min("msg_ts").alias("first_ts"),
            F.max("msg_ts").alias("last_ts"),
        )
        return partition_stats_df.selectExpr(
            "*",
            "last_offset - first_offset + 1 - messages AS missing_offsets",
            "messages - null_values - decoded AS undecodable",
        )


class ThroughputMonitor(AggregateMonitor):
    """Tracks message volume, corruption, fraud and payment value in three-minute tumbling windows."""

    schema = (
        "window_start timestamp, window_end timestamp, messages bigint, corrupt bigint, "
        f"fraud bigint, kept bigint, kept_usd {MONEY_TOTAL_TYPE}"
    )
    keys = ["window_start"]

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = read_payments(self.watermarked(source_df))
        return _with_window_bounds(
            payments_df.groupBy(F.window("msg_ts", "3 minutes")).agg(
                F.count("*").alias("messages"),
                F.count_if("corrupt").alias("corrupt"),
                F.expr(f"count_if({IS_FRAUD}) AS fraud"),
                F.expr(f"count_if({IS_GENUINE}) AS kept"),
                F.expr(
                    f"coalesce(sum(if({IS_GENUINE}, amount_usd, NULL)), 0) AS kept_usd"
                ),
            )
        )


class ErrorSpikes(RevisingJob):
    """Detects high payment failure rates per merchant in one-hour windows sliding every 15 minutes.

    The history holds counts per merchant and 15-minute bucket, which each batch re-aggregates for
    the affected windows. Late successful payments can lower the failure rate, so every window with
    enough failures is kept up to date and the rate threshold is applied at read time.
    """

    remembered = "merchant_name string, messages bigint, failures bigint"
    schema = "merchant_name string, start bigint, messages bigint, failures bigint"
    keys = ["merchant_name", "start"]
    time = "start"
    length = 60 * MICROS_PER_MINUTE
    slide = 15 * MICROS_PER_MINUTE
    min_failures = 3
    min_percent = 20

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = parse_messages(source_df).filter("merchant_name IS NOT NULL")
        bucket_expr = slot_start("unix_micros(msg_ts)", self.slide)
        return payments_df.selectExpr(
            "merchant_name", f"{HAS_FAILED} AS failed", f"{bucket_expr} AS sent"
        )

    def remember(self, batch_df: DataFrame) -> DataFrame:
        count_exprs = F.count("*").alias("messages"), F.count_if("failed").alias(
            "failures"
        )
        return batch_df.groupBy("merchant_name", "sent").agg(*count_exprs)

    def revise(self, batch_df: DataFrame, batch_no: int, span: Span) -> None:
        overlap_micros = self.length - self.slide
        window_starts_expr = (
            f"explode(sequence(sent - {overlap_micros}, sent, {self.slide}L)) AS start"
        )
        history_df = self.history.read(span.widened(overlap_micros))
        windows_df = (
            history_df.selectExpr("*", window_starts_expr)
            .groupBy(*self.keys)
            .agg(
                F.sum("messages").alias("messages"),
                F.sum("failures").alias("failures"),
                F.expr(f"any(batch_no = {batch_no}) AS touched"),
            )
        )
        candidates_df = windows_df.filter(
            f"touched AND failures >= {self.min_failures}"
        )
        self.findings.upsert(batch_no, candidates_df)

    def result(self) -> DataFrame:
        spikes_df = self.findings.read().filter(
            f"failures * 100 >= messages * {self.min_percent}"
        )
        return spikes_df.select(
            "merchant_name",
            F.timestamp_micros("start").alias("window_start"),
            F.timestamp_micros(F.col("start") + self.length).alias("window_end"),
            "messages",
            "failures",
            ratio("failures", "messages").alias("failure_rate"),
        )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivery audit after processing all retained messages."""
    job = DeliveryAudit(spark, scratch_folder(spark, "delivery"))
    return job.run_once(stream_retained_messages(spark, data_dir)).result()


def stream_throughput_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return throughput metrics per three-minute window for all retained messages."""
    job = ThroughputMonitor(spark, scratch_folder(spark, "throughput"))
    return money_as_double(
        job.run_once(stream_retained_messages(spark, data_dir)).result()
    )


def stream_merchant_error_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error spikes that remain after processing all retained messages."""
    job = ErrorSpikes(spark, scratch_folder(spark, "spikes"))
    return job.run_once(stream_retained_messages(spark, data_dir)).result()


def _with_window_bounds(df: DataFrame) -> DataFrame:
    return df.selectExpr(
        "*", "window.start AS window_start", "window.end AS window_end"
    )
