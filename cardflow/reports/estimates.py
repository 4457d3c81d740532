"""Approximate metrics from bounded-size sketches, avoiding a full scan for every exact result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import explode_periods
from cardflow.operators.payments import IS_GENUINE, IS_PURCHASE, parse_history
from cardflow.sources.storage import scratch_folder
from cardflow.sources.tables import read_history, read_warehouse, replace_table

# Each sketch keeps the 2^13 smallest hashes (64 KB): exact up to that many users, then ~1% error.
_SKETCH_BITS = 13

# Maximum rank error of an approximate quantile, as a fraction of the row count.
_RANK_ERROR = 0.0005


def build_daily_user_sketches(transactions: DataFrame) -> DataFrame:
    """Aggregate the transaction count and a theta sketch of user IDs per day and category.

    Theta sketches depend only on the set of users, so row order and duplicates have no effect.
    """
    return (
        transactions.filter("mcc IS NOT NULL")
        .groupBy("txn_date", "mcc")
        .agg(
            F.count("*").alias("txn_count"),
            F.theta_sketch_agg("user_id", _SKETCH_BITS).alias("users"),
        )
    )


def active_users(sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per category by day, month and year by merging daily sketches."""
    merged_sketch = F.theta_union_agg("users", _SKETCH_BITS)
    return (
        sketches.select("*", explode_periods("txn_date"))
        .groupBy("period", "period_start", "mcc")
        .agg(
            F.sum("txn_count").alias("txn_count"),
            F.theta_sketch_estimate(merged_sketch).alias("users_estimate"),
        )
    )


def compute_amount_thresholds(history: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 of each merchant's genuine purchase amounts."""
    quantiles = F.percentile_approx(
        F.expr("double(amount_usd)"), [0.5, 0.9, 0.99], int(1 / _RANK_ERROR)
    )
    return (
        parse_history(history)
        .filter(f"{IS_GENUINE} AND merchant_name IS NOT NULL AND {IS_PURCHASE}")
        .groupBy("merchant_name")
        .agg(F.count("*").alias("purchases"), quantiles.alias("usd"))
        .selectExpr(
            "merchant_name",
            "purchases",
            "usd[0] AS p50_usd",
            "usd[1] AS p90_usd",
            "usd[2] AS p99_usd",
        )
    )


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches for the warehouse and estimate active users from them."""
    sketches = build_daily_user_sketches(read_warehouse(spark, data_dir))
    return active_users(
        replace_table(sketches, f"{scratch_folder(spark, 'sketches')}/daily")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-merchant alert thresholds from the history export."""
    return compute_amount_thresholds(read_history(spark, data_dir))
