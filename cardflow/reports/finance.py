"""Finance reports on warehouse transactions: merchant payouts and FX differences."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.money import usd_to_vnd, money_as_double
from cardflow.operators.payments import HAS_FAILED
from cardflow.operators.rates import (
    FALLBACK_RATE,
    get_daily_rates,
    with_last_known_rate,
)
from cardflow.sources.tables import read_table, read_warehouse


def compute_daily_payouts(transactions: DataFrame) -> DataFrame:
    """Compute each merchant's daily payout from successful payments.

    When refunds exceed purchases, the payout is zero and the negative balance carries forward.
    Cumulative payouts therefore equal the running maximum of the net total, so no loop is needed.
    """
    running_window = Window.partitionBy("merchant_name").orderBy("txn_date")
    return (
        transactions.filter(f"NOT {HAS_FAILED}")
        .groupBy("merchant_name", "txn_date")
        .agg(F.count("*").alias("txn_count"), F.sum("amount_usd").alias("net_usd"))
        .withColumn("earned", F.sum("net_usd").over(running_window))
        .withColumn("paid", F.greatest(F.max("earned").over(running_window), F.lit(0)))
        .withColumn(
            "payout_usd", F.col("paid") - F.lag("paid", 1, 0).over(running_window)
        )
        .withColumn("owed_usd", F.expr("paid - earned"))
        .drop("earned", "paid")
    )


def compute_fx_booking_differences(
    transactions: DataFrame, fx_responses: DataFrame
) -> DataFrame:
    """Reconcile daily booked VND against the USD total converted at the last known FX rate.

    Also counts the common causes of a difference: unconverted and fallback-rate transactions.
    """
    daily_totals = (
        transactions.filter("amount_usd <> 0")
        .groupBy("txn_date")
        .agg(
            F.count("*").alias("txn_count"),
            F.expr("count_if(amount_vnd = 0) AS unconverted"),
            F.expr(
                f"count_if(amount_vnd = amount_usd * {FALLBACK_RATE}) AS at_fallback"
            ),
            F.sum("amount_usd").alias("total_usd"),
            F.sum("amount_vnd").alias("booked_vnd"),
        )
    )
    expected_vnd = usd_to_vnd(F.col("total_usd"), F.col("rate"))
    return with_last_known_rate(
        daily_totals, get_daily_rates(fx_responses), "txn_date"
    ).select(
        *daily_totals.columns,
        "rate",
        F.datediff("txn_date", "rate_date").alias("rate_age_days"),
        (F.col("booked_vnd") - expected_vnd).alias("difference_vnd"),
    )


def merchant_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily merchant payouts from the warehouse, with refunds carried forward."""
    return money_as_double(compute_daily_payouts(read_warehouse(spark, data_dir)))


def booking_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the warehouse's daily VND totals against actual exchange rates."""
    fx_responses = read_table(spark, data_dir, "fx_responses")
    return money_as_double(
        compute_fx_booking_differences(read_warehouse(spark, data_dir), fx_responses)
    )
