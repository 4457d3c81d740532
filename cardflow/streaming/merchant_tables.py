"""Streaming merchant aggregates: daily totals and heavy hitters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import is_in_dates
from cardflow.functions.money import money_as_double, vnd
from cardflow.operators.frequent import merge_counters
from cardflow.operators.messages import read_payments
from cardflow.operators.payments import IS_GENUINE
from cardflow.schemas import MONEY_TOTAL_TYPE
from cardflow.sources.logs import MICROS_PER_DAY, ChangeLog, DayPartitionedLog, Span
from cardflow.sources.storage import cached, scratch_folder
from cardflow.sources.tables import table_path
from cardflow.sources.topic import stream_retained_messages
from cardflow.streaming.curation import RateLookup, make_ingest_day_rate_lookup
from cardflow.streaming.job import StreamJob


class MerchantTotals(StreamJob):
    """Maintains payment totals by merchant and transaction date, with no cutoff for late data.

    The output table is also the job's state and is partitioned by month. Each batch upserts only
    the totals it changes, computed from the state before that batch, so replays are idempotent.
    """

    _KEYS = ["merchant_name", "txn_date"]
    _MONTH = f"unix_date(trunc(txn_date, 'month')) * {MICROS_PER_DAY}"

    def __init__(self, spark: SparkSession, path: str, rate_lookup: RateLookup):
        super().__init__(spark, path)
        schema = (
            f"merchant_name string, txn_date date, txn_count bigint, total_usd {MONEY_TOTAL_TYPE}, "
            f"total_vnd {MONEY_TOTAL_TYPE}, last_msg_ts timestamp"
        )
        self._totals = ChangeLog(
            spark, f"{path}/totals", schema, self._KEYS, self._MONTH
        )
        self._price = rate_lookup

    def transform(self, source_df: DataFrame) -> DataFrame:
        payments_df = read_payments(source_df).filter(IS_GENUINE)
        return payments_df.select(
            *self._KEYS, "amount", "amount_usd", "ingest_date", "msg_ts"
        ).dropna()

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        amount_vnd = vnd(F.col("amount"), F.col("amount_usd"), F.col("rate"))
        increments_df = self._price(batch_df).select(
            *self._KEYS, F.lit(1), "amount_usd", amount_vnd, "msg_ts"
        )
        with cached(increments_df):
            month_by_date = dict(
                increments_df.selectExpr("txn_date", self._MONTH).distinct().collect()
            )
            if not month_by_date:
                return
            stored_df = self._totals.before(
                batch_no, Span(min(month_by_date.values()), max(month_by_date.values()))
            )
            batch_keys_df = increments_df.select(*self._KEYS).distinct()
            stored_df = stored_df.filter(is_in_dates("txn_date", month_by_date)).join(
                batch_keys_df, self._KEYS, "semi"
            )
            sum_exprs = (
                F.sum(name).alias(name)
                for name in ("txn_count", "total_usd", "total_vnd")
            )
            grouped = stored_df.union(increments_df).groupBy(*self._KEYS)
            last_msg_ts = F.max("last_msg_ts").alias("last_msg_ts")
            self._totals.upsert(batch_no, grouped.agg(*sum_exprs, last_msg_ts))

    def result(self) -> DataFrame:
        return self._totals.read()


class MerchantHeavyHitters(StreamJob):
    """Finds merchants with at least 1% of an ingest day's messages, using 999 counters per day.

    Counts are underestimated by at most 0.1% of the daily total, so the reporting threshold is
    0.9%. Each batch writes a new summary for every affected day, in which the row with a null
    merchant holds the daily total.
    """

    counters = 999
    reported_per_mille = 9
    _DAY_START = f"unix_date(ingest_date) * {MICROS_PER_DAY}"

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        schema = "ingest_date date, merchant_name string, count bigint"
        self._summaries = DayPartitionedLog(
            spark,
            f"{path}/summaries",
            schema,
            self._DAY_START,
            _get_latest_daily_summaries,
        )

    def transform(self, source_df: DataFrame) -> DataFrame:
        return read_payments(source_df).select("ingest_date", "merchant_name").dropna()

    def store(self, batch_df: DataFrame, batch_no: int) -> None:
        batch_counts_df = batch_df.groupingSets(
            [["ingest_date", "merchant_name"], ["ingest_date"]],
            "ingest_date",
            "merchant_name",
        ).count()
        with cached(batch_counts_df):
            days_df = batch_counts_df.selectExpr(f"{self._DAY_START} AS day")
            min_day, max_day = days_df.selectExpr("min(day)", "max(day)").first()
            if min_day is None:
                return
            previous_df = _get_latest_daily_summaries(
                self._summaries.read(Span(min_day, max_day), before=batch_no)
            )
            counts_df = batch_counts_df.unionByName(previous_df)
            counters_df = merge_counters(
                counts_df.dropna(), ["ingest_date"], "merchant_name", self.counters
            )
            grouped_totals = counts_df.filter("merchant_name IS NULL").groupBy(
                "ingest_date", "merchant_name"
            )
            self._summaries.add(
                batch_no, counters_df.union(grouped_totals.sum("count"))
            )

    def result(self) -> DataFrame:
        # Each daily summary has a bounded number of rows, and its maximum count is the daily total.
        day_messages = F.max("count").over(Window.partitionBy("ingest_date"))
        return (
            _get_latest_daily_summaries(self._summaries.read())
            .withColumn("day_messages", day_messages)
            .filter(f"count * 1000 >= day_messages * {self.reported_per_mille}")
            .withColumnRenamed("count", "messages_estimate")
            .dropna()
        )


def stream_merchant_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily totals per merchant after processing all retained messages."""
    rate_lookup = make_ingest_day_rate_lookup(table_path(data_dir, "fx_responses"))
    job = MerchantTotals(spark, scratch_folder(spark, "takings"), rate_lookup)
    return money_as_double(
        job.run_once(stream_retained_messages(spark, data_dir)).result()
    )


def heavy_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter merchants for each ingest date in the retained messages."""
    job = MerchantHeavyHitters(spark, scratch_folder(spark, "heavy"))
    return job.run_once(stream_retained_messages(spark, data_dir)).result()


def _get_latest_daily_summaries(summaries: DataFrame) -> DataFrame:
    """Return each ingest date's rows from the latest batch that wrote that date."""
    latest_batches_df = summaries.groupBy("ingest_date").agg(
        F.max("batch_no").alias("batch_no")
    )
    return summaries.join(
        F.broadcast(latest_batches_df), latest_batches_df.columns
    ).drop("batch_no")
