"""Delivery completeness and lag checks for the exports and the topic."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import local_date, local_epoch_second, with_seconds
from cardflow.functions.money import money_as_double, ratio, total
from cardflow.operators.evaluation import assert_rows
from cardflow.operators.messages import parse_messages, read_payments
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.operators.payments import IS_GENUINE, fill_defaults
from cardflow.operators.validation import violated_rules
from cardflow.plans.publishing import (
    read_captured_exports,
    parse_export_records,
    split_at_offsets,
)
from cardflow.schemas import WIRE_NAMES
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_table
from cardflow.sources.textfiles import TextFiles

# Exclusive upper bound of each lag band, in seconds.
_LAG_BANDS = {"ahead": 0, "on_time": 180, "within_hour": 3600, "within_day": 86400}


def reconcile_messages(raw_messages: DataFrame) -> DataFrame:
    """Count each ingest date's messages by outcome: corrupt, filtered, rejected or loaded.

    Received messages are counted independently of parsing, and the job fails if that count differs
    from the sum of the outcomes.
    """
    payments = fill_defaults(read_payments(raw_messages)).withColumn(
        "txn_time", with_seconds(F.col("txn_time"))
    )
    outcome = (
        F.when(F.col("corrupt"), "corrupt")
        .when(F.expr(f"({IS_GENUINE}) IS NOT TRUE"), "filtered")
        .when(violated_rules(ignore=("amount_vnd",)) != "", "rejected")
        .otherwise("loaded")
    )
    outcome_totals = (
        payments.withColumn("outcome", outcome)
        .groupBy("ingest_date")
        .agg(
            F.expr("count_if(outcome = 'corrupt') AS corrupt"),
            F.expr("count_if(outcome = 'filtered') AS filtered"),
            F.expr("count_if(outcome IN ('rejected', 'loaded')) AS landed"),
            F.expr("count_if(outcome = 'rejected') AS rejected"),
            F.expr("count_if(outcome = 'loaded') AS loaded"),
            *(
                total(F.expr(f"if(outcome = '{name}', amount_usd, NULL)")).alias(
                    f"{name}_usd"
                )
                for name in ("filtered", "rejected", "loaded")
            ),
        )
    )
    received_counts = raw_messages.groupBy(
        local_date("msg_ts").alias("ingest_date")
    ).agg(F.count("*").alias("received"))
    daily_totals = received_counts.join(outcome_totals, "ingest_date", "full")
    counts_match = "received <=> corrupt + filtered + rejected + loaded"
    return materialize(
        assert_rows(daily_totals, counts_match, "the day's messages do not balance")
    )


def find_publish_mismatches(
    exports: TextFiles, marks: DataFrame, raw_messages: DataFrame
) -> DataFrame:
    """Find payments checkpointed as sent that have missing or extra messages in the topic."""
    processed, _ = split_at_offsets(exports, marks)
    sent_df = (
        parse_export_records(processed)
        .filter("NOT malformed")
        .select(*WIRE_NAMES, "export_id", "line_no")
    )
    received_df = parse_messages(raw_messages).filter("NOT corrupt").select(*WIRE_NAMES)
    return (
        sent_df.unionByName(received_df, allowMissingColumns=True)
        .groupBy(*WIRE_NAMES)
        .agg(
            F.expr(
                "min(struct(export_id, line_no)) FILTER (WHERE line_no IS NOT NULL) AS first"
            ),
            F.count("line_no").alias("sent_records"),
            F.expr("count_if(line_no IS NULL) AS messages"),
        )
        .filter("sent_records > 0 AND sent_records <> messages")
        .selectExpr(
            "first.*",
            "sent_records",
            "messages",
            "if(messages < sent_records, 'lost', 'extra') AS finding",
        )
    )


def missing_offsets(raw_messages: DataFrame) -> DataFrame:
    """Find the missing offset ranges between consecutive messages in each partition."""
    with_previous_df = with_preceding_aggregates(
        raw_messages.select("msg_partition", "msg_offset", "msg_ts"),
        ["msg_partition"],
        ["msg_offset"],
        maxima={"previous": F.struct("msg_offset", "msg_ts")},
    )
    return with_previous_df.filter("msg_offset - 1 > previous.msg_offset").selectExpr(
        "msg_partition",
        "previous.msg_offset + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous.msg_offset AS missing_offsets",
        "previous.msg_ts AS before_ts",
        "msg_ts AS after_ts",
    )


def count_messages_by_lag_band(raw_messages: DataFrame) -> DataFrame:
    """Count non-corrupt messages by ingest date and lag band (payment time to publish time)."""
    lag_band = F.when(F.isnull("lag"), "unknown")
    for name, upper_bound in _LAG_BANDS.items():
        lag_band = lag_band.when(F.col("lag") < upper_bound, name)
    daily_total = F.sum("messages").over(Window.partitionBy("ingest_date"))
    return (
        read_payments(raw_messages)
        .filter("NOT corrupt")
        .withColumn("lag", local_epoch_second("msg_ts") - F.col("txn_minute") * 60)
        .groupBy("ingest_date", lag_band.otherwise("older").alias("lag_band"))
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("txn_date").alias("txn_dates"),
            F.min("lag").alias("min_lag_seconds"),
            F.max("lag").alias("max_lag_seconds"),
        )
        .select(
            "ingest_date",
            "lag_band",
            "messages",
            ratio("messages", daily_total).alias("share"),
            "txn_dates",
            "min_lag_seconds",
            "max_lag_seconds",
        )
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the processing outcomes of all retained messages by ingest date."""
    return money_as_double(
        reconcile_messages(read_table(spark, data_dir, "pos_messages"))
    )


def publish_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report export records that were lost or duplicated when published to the topic."""
    return find_publish_mismatches(
        read_captured_exports(spark, data_dir),
        read_table(spark, data_dir, "publish_marks"),
        read_table(spark, data_dir, "pos_messages"),
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report offsets missing from the topic, which a streaming consumer silently skips."""
    return missing_offsets(read_table(spark, data_dir, "pos_messages"))


def ingest_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ingest lag of the messages retained in the topic."""
    return count_messages_by_lag_band(read_table(spark, data_dir, "pos_messages"))
