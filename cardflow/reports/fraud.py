"""Fraud and anomaly reports on the history export, which unlike the warehouse keeps fraud rows."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardflow.functions.dates import minute_as_timestamp, valid_hh_mm
from cardflow.functions.money import money_as_double, ratio, total
from cardflow.functions.text import folded
from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import with_preceding_aggregates
from cardflow.operators.payments import (
    HAS_CARD,
    IS_FRAUD,
    IS_GENUINE,
    IS_LABELLED,
    IS_PURCHASE,
    parse_history,
)
from cardflow.operators.quantiles import exact_quantiles
from cardflow.operators.sessions import with_session_no
from cardflow.schemas import CARD_KEY
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_history

_CARD_MINUTE_KEY = [*CARD_KEY, "txn_minute"]
_WEEK_MINUTES = 7 * 24 * 60


def compute_segment_fraud_rates(history: DataFrame) -> DataFrame:
    """Compute fraud rate and lift by channel, location, category, merchant and hour."""
    labelled = parse_history(history).filter(IS_LABELLED)
    segments = {
        name: F.col(name)
        for name in ("use_chip", "merchant_state", "merchant_city", "merchant_name")
    }
    segments["mcc"] = F.col("mcc").cast("string")
    segments["hour"] = F.substring(valid_hh_mm(F.col("txn_time")), 1, 2)
    overall_rate = labelled.selectExpr(f"avg(int({IS_FRAUD}))").scalar()
    return (
        labelled.select(
            F.expr(f"{IS_FRAUD} AS fraud"),
            F.expr(f"if({IS_FRAUD}, amount_usd, NULL) AS loss"),
            *(
                F.coalesce(value, F.lit("")).alias(name)
                for name, value in segments.items()
            ),
        )
        .unpivot(["fraud", "loss"], list(segments), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(
            F.count("*").alias("txn_count"),
            F.count_if("fraud").alias("fraud_count"),
            total("loss").alias("fraud_usd"),
        )
        .withColumn("fraud_rate", ratio("fraud_count", "txn_count"))
        .withColumn("lift", ratio("fraud_rate", overall_rate))
    )


def detect_velocity_bursts(
    history: DataFrame, minutes: int = 10, min_uses: int = 3
) -> DataFrame:
    """Return payments whose card was used at least ``min_uses`` times in the trailing ``minutes``.

    The sliding window runs over per-minute totals, partitioned by card and week. Each week's final
    minutes are replicated into the next partition so windows can span the boundary. Distinct
    merchants are counted only for windows that trigger an alert.
    """
    payments = materialize(
        _parse_timed_card_payments(history).select(
            *_CARD_MINUTE_KEY, "source_seq", "merchant_name", "amount_usd"
        )
    )
    txn_week = f"txn_minute div {_WEEK_MINUTES}"
    week_buckets = (
        f"explode(sequence({txn_week}, (txn_minute + {minutes}) div {_WEEK_MINUTES}))"
    )
    sliding_window = (
        Window.partitionBy(*CARD_KEY, "week")
        .orderBy("txn_minute")
        .rangeBetween(-minutes, 0)
    )
    alerts = materialize(
        payments.groupBy(*_CARD_MINUTE_KEY)
        .agg(F.count("*").alias("uses"), total("amount_usd").alias("usd"))
        .withColumn("week", F.expr(week_buckets))
        .withColumn("window_count", F.sum("uses").over(sliding_window))
        .withColumn("window_usd", F.sum("usd").over(sliding_window))
        .filter(f"week = {txn_week} AND window_count >= {min_uses}")
        .select(*_CARD_MINUTE_KEY, "window_count", "window_usd")
    )
    exploded_alerts = alerts.withColumnRenamed("txn_minute", "alert_minute").selectExpr(
        "*", f"explode(sequence(alert_minute - {minutes}, alert_minute)) AS txn_minute"
    )
    window_stats = (
        lookup_join(payments, exploded_alerts, _CARD_MINUTE_KEY, "inner")
        .groupBy(
            *CARD_KEY,
            F.col("alert_minute").alias("txn_minute"),
            "window_count",
            "window_usd",
        )
        .agg(F.count_distinct("merchant_name").alias("window_merchants"))
    )
    return lookup_join(payments, window_stats, _CARD_MINUTE_KEY, "inner").select(
        "source_seq",
        *CARD_KEY,
        minute_as_timestamp(F.col("txn_minute")).alias("txn_ts"),
        "window_count",
        "window_merchants",
        "window_usd",
    )


def detect_rapid_state_changes(history: DataFrame, minutes: int = 60) -> DataFrame:
    """Return payments within ``minutes`` of the card's previous one but in a different state."""
    located_payments = materialize(
        _parse_timed_card_payments(history)
        .filter("merchant_state IS NOT NULL")
        .select(
            *_CARD_MINUTE_KEY, "source_seq", folded("merchant_state").alias("state")
        )
    )
    order_cols = ["txn_minute", "source_seq"]
    return (
        with_preceding_aggregates(
            located_payments,
            CARD_KEY,
            order_cols,
            maxima={"previous": F.struct(*order_cols, "state")},
        )
        .filter(
            f"state <> previous.state AND txn_minute - previous.txn_minute <= {minutes}"
        )
        .withColumn("txn_ts", minute_as_timestamp(F.col("txn_minute")))
        .selectExpr(
            "source_seq",
            *CARD_KEY,
            "txn_ts",
            "previous.source_seq AS previous_seq",
            "previous.state AS from_state",
            "state AS to_state",
            "int(txn_minute - previous.txn_minute) AS minutes_apart",
        )
    )


def detect_purchase_outliers(
    history: DataFrame, min_purchases: int = 20, mad_threshold: int = 20
) -> DataFrame:
    """Return purchases over ``mad_threshold`` median absolute deviations above the user median."""
    user_key = ["user_id"]
    median_quantile = Fraction(1, 2)
    purchases = parse_history(history).filter(f"user_id IS NOT NULL AND {IS_PURCHASE}")
    amount_counts = materialize(purchases.groupBy("user_id", "amount_usd").count())
    medians = exact_quantiles(
        amount_counts, user_key, "amount_usd", {"median_usd": median_quantile}
    )
    deviation_counts = materialize(
        lookup_join(
            amount_counts, medians.filter(f"size >= {min_purchases}"), user_key, "inner"
        )
        .groupBy(
            "user_id", "median_usd", F.expr("abs(amount_usd - median_usd) AS distance")
        )
        .agg(F.sum("count").alias("count"))
    )
    user_stats = exact_quantiles(
        deviation_counts,
        ["user_id", "median_usd"],
        "distance",
        {"mad_usd": median_quantile},
    )
    return (
        lookup_join(purchases, user_stats.filter("mad_usd > 0"), user_key, "inner")
        .filter(f"amount_usd > median_usd + {mad_threshold} * mad_usd")
        .select("source_seq", "user_id", "amount_usd", "median_usd", "mad_usd")
        .withColumn("score", ratio(F.expr("amount_usd - median_usd"), "mad_usd"))
    )


def sessionize_fraud_cases(history: DataFrame, gap_hours: int = 72) -> DataFrame:
    """Sessionize each card's fraud into episodes, with the last prior genuine payment time."""
    payments = _parse_timed_card_payments(history)
    fraud_payments = materialize(
        payments.filter(IS_FRAUD).select(
            *_CARD_MINUTE_KEY, "source_seq", "merchant_name", "amount_usd"
        )
    )
    episodes = materialize(
        with_session_no(fraud_payments, CARD_KEY, "txn_minute", gap_hours * 60)
        .groupBy(*CARD_KEY, F.col("session_no").alias("episode_no"))
        .agg(
            F.min("txn_minute").alias("txn_minute"),
            F.max("txn_minute").alias("last_minute"),
            F.count("*").alias("fraud_count"),
            F.count_distinct("merchant_name").alias("merchants"),
            total("amount_usd").alias("loss_usd"),
            F.expr(
                "min_by(merchant_name, struct(txn_minute, source_seq)) AS first_merchant"
            ),
        )
    )
    defrauded_cards = episodes.filter("episode_no = 1").select(*CARD_KEY)
    genuine_minutes = (
        lookup_join(payments.filter(IS_GENUINE), defrauded_cards, CARD_KEY, "left_semi")
        .selectExpr(*_CARD_MINUTE_KEY, "true AS good")
        .distinct()
    )
    # Episodes sort first on ties, so a genuine payment in the same minute does not count as prior.
    timeline = episodes.withColumn("good", F.lit(False)).unionByName(
        genuine_minutes, allowMissingColumns=True
    )
    last_genuine_agg = {"last_good": F.expr("if(good, txn_minute, NULL)")}
    return (
        with_preceding_aggregates(
            materialize(timeline),
            CARD_KEY,
            ["txn_minute", "good"],
            maxima=last_genuine_agg,
        )
        .filter("NOT good")
        .select(
            *CARD_KEY,
            "episode_no",
            minute_as_timestamp(F.col("txn_minute")).alias("first_ts"),
            minute_as_timestamp(F.col("last_minute")).alias("last_ts"),
            "fraud_count",
            "merchants",
            "loss_usd",
            "first_merchant",
            minute_as_timestamp(F.col("last_good")).alias("last_good_ts"),
        )
    )


def find_common_points_of_purchase(
    history: DataFrame, lookback_days: int = 30, min_cards: int = 2
) -> DataFrame:
    """Find merchants used by several cards in the ``lookback_days`` before their first fraud."""
    payments = parse_history(history).filter(f"{HAS_CARD} AND txn_date IS NOT NULL")
    first_frauds = (
        payments.filter(IS_FRAUD)
        .groupBy(*CARD_KEY)
        .agg(F.min("txn_date").alias("fraud_day"))
    )
    genuine_payments = payments.filter(f"{IS_GENUINE} AND merchant_name IS NOT NULL")
    suspect_date = F.expr(
        f"if(datediff(fraud_day, txn_date) BETWEEN 1 AND {lookback_days}, txn_date, NULL)"
    )
    return (
        lookup_join(genuine_payments, materialize(first_frauds), CARD_KEY)
        .groupBy("merchant_name", *CARD_KEY)
        .agg(F.min(suspect_date).alias("first"), F.max(suspect_date).alias("last"))
        .groupBy("merchant_name")
        .agg(
            F.count("first").alias("exposed_cards"),
            F.count("*").alias("all_cards"),
            F.expr("count(first) / count(*) AS exposure_rate"),
            F.min("first").alias("first_suspect_date"),
            F.max("last").alias("last_suspect_date"),
        )
        .filter(f"exposed_cards >= {min_cards}")
    )


def fraud_rate_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down by segment the fraudulent transactions that curation filters out."""
    return money_as_double(compute_segment_fraud_rates(read_history(spark, data_dir)))


def card_velocity_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical payments that were at least a card's third within ten minutes."""
    return money_as_double(detect_velocity_bursts(read_history(spark, data_dir)))


def rapid_state_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cards in the history export used in two states or countries within an hour."""
    return detect_rapid_state_changes(read_history(spark, data_dir))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report historical purchases far above the user's typical amount."""
    return money_as_double(detect_purchase_outliers(read_history(spark, data_dir)))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group fraudulent payments in the history export into episodes."""
    return money_as_double(sessionize_fraud_cases(read_history(spark, data_dir)))


def common_point_of_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report merchants in the history export where card data may have been compromised."""
    return find_common_points_of_purchase(read_history(spark, data_dir))


def _parse_timed_card_payments(history: DataFrame) -> DataFrame:
    return parse_history(history).filter(f"{HAS_CARD} AND txn_minute IS NOT NULL")
