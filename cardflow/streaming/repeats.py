"""Streaming jobs that detect duplicate messages and match refunds to recent purchases."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double
from cardflow.operators.joins import lookup_join
from cardflow.operators.messages import parse_messages, read_payments
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.schemas import CHARGE_KEY, MESSAGE_ID_COLUMNS, USD_TYPE
from cardflow.session import get_shuffle_partitions
from cardflow.sources.logs import MICROS_PER_DAY, MICROS_PER_MINUTE, Span
from cardflow.sources.storage import cached, scratch_folder
from cardflow.sources.topic import stream_retained_messages
from cardflow.streaming.revision import SENT_MICROS_EXPR, RevisingJob


class ResendDetection(RevisingJob):
    """Detects messages whose payload is byte-identical to one sent at most ten minutes earlier.

    Payloads are stored as SHA-256 digests. A late message can only introduce a closer predecessor,
    so a finding may be updated but is never retracted.
    """

    remembered = "digest binary, msg_partition bigint, msg_offset bigint"
    schema = (
        "msg_partition bigint, msg_offset bigint, msg_ts timestamp, previous_partition bigint, "
        "previous_offset bigint, previous_ts timestamp"
    )
    keys = MESSAGE_ID_COLUMNS
    time = "unix_micros(msg_ts)"
    within = 10 * MICROS_PER_MINUTE

    def transform(self, source_df: DataFrame) -> DataFrame:
        valid_df = parse_messages(source_df).filter("NOT corrupt")
        return valid_df.selectExpr(
            "unhex(sha2(msg_value, 256)) AS digest",
            *MESSAGE_ID_COLUMNS,
            SENT_MICROS_EXPR,
        )

    def revise(self, batch_df: DataFrame, batch_no: int, span: Span) -> None:
        """Recompute predecessors for the batch's digests, reading from just before its time span."""
        history_df = self.history.read(span.widened(self.within))
        digests_df = batch_df.select("digest").distinct()
        order_cols = ["sent", *MESSAGE_ID_COLUMNS]
        with cached(
            lookup_join(history_df, digests_df, ["digest"], "left_semi")
        ) as matched_df:
            resends_df = (
                with_preceding_aggregates(
                    matched_df,
                    ["digest"],
                    order_cols,
                    maxima={"previous": F.struct(*order_cols)},
                )
                .filter(
                    f"sent >= {span.since} AND sent - previous.sent <= {self.within}"
                )
                .selectExpr(
                    *MESSAGE_ID_COLUMNS,
                    "timestamp_micros(sent) AS msg_ts",
                    "previous.msg_partition AS previous_partition",
                    "previous.msg_offset AS previous_offset",
                    "timestamp_micros(previous.sent) AS previous_ts",
                )
            )
            self.findings.upsert(batch_no, resends_df)


class RefundPairs(RevisingJob):
    """Pairs each refund with all matching purchases sent in the preceding 24 hours."""

    remembered = (
        f"user_id bigint, card int, merchant_name string, amount_usd {USD_TYPE}, "
        "msg_partition bigint, msg_offset bigint"
    )
    schema = (
        "refund_partition bigint, refund_offset bigint, purchase_partition bigint, "
        "purchase_offset bigint, user_id bigint, card int, merchant_name string, "
        f"amount_usd {USD_TYPE}, purchase_ts timestamp, refund_ts timestamp"
    )
    keys = [
        "refund_partition",
        "refund_offset",
        "purchase_partition",
        "purchase_offset",
    ]
    time = "unix_micros(refund_ts)"
    within = MICROS_PER_DAY
    block_size = 256

    def transform(self, source_df: DataFrame) -> DataFrame:
        return (
            read_payments(source_df)
            .selectExpr(*CHARGE_KEY, *MESSAGE_ID_COLUMNS, SENT_MICROS_EXPR)
            .dropna()
        )

    def revise(self, batch_df: DataFrame, batch_no: int, span: Span) -> None:
        """Match new refunds against all purchases, and existing refunds against new purchases."""
        is_new = F.col("batch_no") == batch_no
        purchases_df = self.history.read(Span(span.since - self.within, span.until))
        refunds_df = self.history.read(Span(span.since, span.until + self.within))
        purchases_df = purchases_df.filter("amount_usd > 0")
        refunds_df = refunds_df.filter("amount_usd < 0")
        new_refund_pairs_df = self._pairs(refunds_df.filter(is_new), purchases_df)
        late_purchase_pairs_df = self._pairs(
            refunds_df.filter(~is_new), purchases_df.filter(is_new)
        )
        self.findings.upsert(
            batch_no, new_refund_pairs_df.union(late_purchase_pairs_df)
        )

    def _pairs(self, refunds_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        """Range-join each refund to purchases in the same or the previous time bucket.

        Hot keys are salted into blocks of about ``block_size`` refunds to mitigate skew.
        """
        bucket_expr = f"sent div {self.within}"
        lookback_buckets_expr = f"explode(sequence((sent - {self.within}) div {self.within}, {bucket_expr}))"
        join_keys = [*CHARGE_KEY, "slot"]

        def prepare_join_side(
            prefix: str, df: DataFrame, side_bucket_expr: str
        ) -> DataFrame:
            return df.withColumn("amount_usd", F.abs("amount_usd")).selectExpr(
                *CHARGE_KEY,
                f"{side_bucket_expr} AS slot",
                f"msg_partition AS {prefix}_partition",
                f"msg_offset AS {prefix}_offset",
                f"timestamp_micros(sent) AS {prefix}_ts",
            )

        refunds_df = prepare_join_side("refund", refunds_df, lookback_buckets_expr)
        salt_counts_df = refunds_df.groupBy(*join_keys).agg(
            F.ceil(F.count("*") / self.block_size).alias("blocks")
        )
        refunds_df = lookup_join(
            refunds_df, salt_counts_df, join_keys, "inner"
        ).withColumn(
            "block", F.expr("pmod(xxhash64(refund_partition, refund_offset), blocks)")
        )
        purchases_df = lookup_join(
            prepare_join_side("purchase", purchases_df, bucket_expr),
            salt_counts_df,
            join_keys,
            "inner",
        ).withColumn("block", F.expr("explode(sequence(0, blocks - 1))"))
        # Each block is small but fans out into many pairs, so Spark must not coalesce these partitions.
        repartitioned_df = purchases_df.repartition(
            get_shuffle_partitions(self.spark), *join_keys, "block"
        )
        delay_micros = F.unix_micros("refund_ts") - F.unix_micros("purchase_ts")
        pairs_df = repartitioned_df.join(refunds_df, [*join_keys, "block"]).drop(
            "blocks"
        )
        return pairs_df.filter(delay_micros.between(0, self.within))


def stream_resend_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the likely resends among the retained messages."""
    job = ResendDetection(spark, scratch_folder(spark, "resends"))
    return job.run_once(stream_retained_messages(spark, data_dir)).result()


def stream_refund_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the purchase-refund pairs at most 24 hours apart in the retained messages."""
    job = RefundPairs(spark, scratch_folder(spark, "refunds"))
    return money_as_double(
        job.run_once(stream_retained_messages(spark, data_dir)).result()
    )
