"""Match refunds and retries in the warehouse to their original transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import epoch_second, valid_hh_mm_ss
from cardflow.functions.money import money_as_double
from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.operators.payments import HAS_FAILED, IS_PURCHASE
from cardflow.schemas import CARD_KEY, CHARGE_KEY
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_warehouse


def match_refunds(transactions: DataFrame) -> DataFrame:
    """Match each refund to the latest unmatched prior purchase with the same charge key.

    Matching is LIFO, as with balanced parentheses. A running sum assigns each row a stack depth.
    Purchases and refunds alternate at each depth, so a refund matches the preceding row there.
    """
    events = transactions.filter("amount_usd <> 0").selectExpr(
        *CARD_KEY,
        "merchant_name",
        "abs(amount_usd) AS amount_usd",
        "amount_usd < 0 AS is_refund",
        "txn_date",
        "txn_time",
        "transaction_id",
    )
    refund_keys = events.filter("is_refund").select(*CHARGE_KEY).distinct()
    order_cols = ["txn_date", "txn_time", "is_refund", "transaction_id"]
    with_depth = with_preceding_aggregates(
        materialize(lookup_join(events, refund_keys, CHARGE_KEY, "left_semi")),
        CHARGE_KEY,
        order_cols,
        sums={"open": F.expr("if(is_refund, -1, 1)")},
    ).withColumn("depth", F.expr("if(is_refund, open, open + 1)"))
    matched = with_preceding_aggregates(
        with_depth,
        [*CHARGE_KEY, "depth"],
        order_cols,
        maxima={"purchase": F.struct(*order_cols)},
    )
    return matched.filter("is_refund").selectExpr(
        "transaction_id AS refund_id",
        *CARD_KEY,
        "merchant_name",
        "-amount_usd AS amount_usd",
        "purchase.transaction_id AS purchase_id",
        "datediff(txn_date, purchase.txn_date) AS days_after",
    )


def match_retries(transactions: DataFrame, within_seconds: int = 600) -> DataFrame:
    """Match each failed purchase to its first successful retry within ``within_seconds``."""
    txn_second = epoch_second(F.col("txn_date"), valid_hh_mm_ss(F.col("txn_time")))
    attempts = (
        transactions.filter(IS_PURCHASE)
        .select(*CHARGE_KEY, "transaction_id", "errors", txn_second.alias("second"))
        .filter("second IS NOT NULL")
        .selectExpr("*", f"{HAS_FAILED} AS failed")
    )
    failed_keys = attempts.filter("failed").select(*CHARGE_KEY).distinct()
    # Sort by time descending, successes first on ties, so the preceding success is next in time.
    with_sort_keys = materialize(
        lookup_join(attempts, failed_keys, CHARGE_KEY, "left_semi")
    ).selectExpr("*", "-second AS countdown", "~transaction_id AS reversed_id")
    order_cols = ["countdown", "failed", "reversed_id"]
    success = F.when(
        ~F.col("failed"), F.struct(*order_cols, "second", "transaction_id")
    )
    with_next_success = with_preceding_aggregates(
        with_sort_keys, CHARGE_KEY, order_cols, maxima={"next": success}
    )
    return (
        with_next_success.filter("failed")
        .withColumn(
            "recovered", F.expr(f"(next.second - second <= {within_seconds}) IS TRUE")
        )
        .selectExpr(
            "transaction_id",
            "errors",
            "amount_usd",
            "recovered",
            "if(recovered, next.transaction_id, NULL) AS retry_id",
            "if(recovered, next.second - second, NULL) AS wait_seconds",
        )
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each refund in the warehouse with its original purchase, if any."""
    return money_as_double(match_refunds(read_warehouse(spark, data_dir)))


def retry_after_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed warehouse purchases and whether a retry succeeded within ten minutes."""
    return money_as_double(match_retries(read_warehouse(spark, data_dir)))
