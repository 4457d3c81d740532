"""Merchant ranking, similarity and category association reports on warehouse transactions."""

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import month_start
from cardflow.functions.money import money_as_double, ratio
from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import top_per_group, with_preceding_aggregates
from cardflow.operators.overlap import find_similar_sets
from cardflow.operators.payments import IS_PURCHASE
from cardflow.schemas import CARD_KEY
from cardflow.session import get_shuffle_partitions
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_warehouse


def rank_top_merchants_by_month(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top merchants by value and by count, with their previous month's rank.

    To avoid ranking every merchant, the previous rank is computed by counting the merchants that
    sort at or above each top merchant in the previous month.
    """
    monthly_totals = materialize(
        transactions.groupBy(
            month_start("txn_date").alias("month_start"), "merchant_name"
        ).agg(F.count("*").alias("txn_count"), F.sum("amount_usd").alias("total_usd"))
    )
    group_cols = ["month_start", "measure"]
    scores = monthly_totals.selectExpr(
        "*", "total_usd AS value", "txn_count AS count"
    ).unpivot(monthly_totals.columns, ["value", "count"], "measure", "score")
    # The row count per calendar month is bounded, so the broadcasts below stay small.
    top_ranked = materialize(
        top_per_group(scores, group_cols, [F.desc("score"), "merchant_name"], top_n)
    )
    previous_keys = top_ranked.selectExpr(
        "add_months(month_start, -1) AS month_start", "measure", "merchant_name"
    )
    previous_scores = scores.join(
        F.broadcast(previous_keys), previous_keys.columns, "left_semi"
    ).selectExpr(*group_cols, "merchant_name AS leader", "score AS leader_score")
    previous_ranks = (
        scores.join(F.broadcast(previous_scores), group_cols)
        .filter(
            "score > leader_score OR (score = leader_score AND merchant_name <= leader)"
        )
        .groupBy(
            F.add_months("month_start", 1).alias("month_start"),
            "measure",
            F.col("leader").alias("merchant_name"),
        )
        .agg(F.count("*").alias("previous_rank"))
    )
    return top_ranked.join(
        F.broadcast(previous_ranks), previous_keys.columns, "left"
    ).select(
        *group_cols,
        "rank_no",
        "merchant_name",
        "txn_count",
        "total_usd",
        "previous_rank",
    )


def compute_concentration_curve(transactions: DataFrame) -> DataFrame:
    """Rank merchants by purchase value, with ABC tiers at 80% and 95% of cumulative spend."""
    totals = materialize(
        transactions.filter(IS_PURCHASE)
        .groupBy("merchant_name")
        .agg(F.sum("amount_usd").alias("total_usd"))
    )
    ranked = with_preceding_aggregates(
        totals.withColumn("descending", -F.col("total_usd")),
        keys=[],
        order=["descending", "merchant_name"],
        sums={"ahead": F.lit(1), "ahead_usd": F.col("total_usd")},
    ).withColumn("all_usd", totals.agg(F.sum("total_usd")).scalar())
    tier = (
        F.when(F.expr("ahead_usd * 100 < all_usd * 80"), "A")
        .when(F.expr("ahead_usd * 100 < all_usd * 95"), "B")
        .otherwise("C")
    )
    return ranked.select(
        "merchant_name",
        F.expr("ahead + 1 AS rank_no"),
        "total_usd",
        ratio("total_usd", "all_usd").alias("share"),
        ratio(F.expr("ahead_usd + total_usd"), "all_usd").alias("cumulative_share"),
        tier.alias("tier"),
    )


def find_similar_merchants(
    transactions: DataFrame, top_n: int = 5, min_shared: int = 3
) -> DataFrame:
    """Find each merchant's ``top_n`` nearest neighbours by Jaccard similarity of customer sets."""
    merchant_users = materialize(
        transactions.filter(IS_PURCHASE)
        .groupBy("merchant_name", F.col("user_id").alias("member"))
        .agg(F.min("transaction_id").alias("first_id"))
    )
    # Use the first transaction ID as a surrogate key for long merchant names when counting pairs.
    merchants = materialize(
        merchant_users.groupBy("merchant_name").agg(F.min("first_id").alias("set_id"))
    )
    customers = lookup_join(
        merchant_users, merchants, ["merchant_name"], "inner"
    ).select("set_id", "member")
    pairs = find_similar_sets(customers, top_n, min_shared).withColumnRenamed(
        "shared", "shared_users"
    )
    named_pairs = lookup_join(
        pairs, merchants.toDF("other_merchant", "other_id"), ["other_id"]
    )
    top_pairs = top_per_group(
        named_pairs,
        ["set_id"],
        [F.desc("jaccard"), F.desc("shared_users"), "other_merchant"],
        top_n,
    )
    return top_pairs.join(merchants, "set_id").select(
        "merchant_name", "rank_no", "other_merchant", "shared_users", "jaccard"
    )


def mine_association_rules(
    transactions: DataFrame,
    min_baskets: int = 3,
    min_support: Fraction = Fraction(1, 200),
    min_confidence: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Mine association rules of any length from each card's monthly basket of categories."""
    baskets = materialize(
        transactions.filter(f"{IS_PURCHASE} AND mcc IS NOT NULL")
        .groupBy(*CARD_KEY, month_start("txn_date"))
        .agg(F.collect_set("mcc").alias("items"))
        .select("items")
    )
    basket_count = baskets.count()
    min_freq = max(min_baskets, ceil(min_support * basket_count))
    # FP-growth rounds its threshold up, so subtract 0.5 to guard against floating-point error.
    fp_growth = FPGrowth(
        minSupport=(min_freq - 0.5) / max(basket_count, min_freq),
        numPartitions=get_shuffle_partitions(baskets.sparkSession),
    )
    itemsets = materialize(
        fp_growth.fit(baskets)
        .freqItemsets.filter(f"freq >= {min_freq}")
        .selectExpr("sort_array(items) AS items", "freq")
    )
    rules = (
        itemsets.filter("size(items) > 1")
        .selectExpr("items", "freq AS baskets", "explode(items) AS consequent")
        .withColumn("items", F.expr("array_remove(items, consequent)"))
    )
    item_counts = itemsets.filter("size(items) = 1").selectExpr(
        "items[0] AS consequent", "freq AS alone"
    )
    return (
        lookup_join(
            lookup_join(rules, itemsets, ["items"]), item_counts, ["consequent"]
        )
        .filter(
            f"baskets * {min_confidence.denominator} >= freq * {min_confidence.numerator}"
        )
        .selectExpr(
            "array_join(cast(items AS array<string>), ',') AS antecedent",
            "consequent",
            "baskets",
            f"baskets / {basket_count} AS support",
            "baskets / freq AS confidence",
            f"baskets / freq / (alone / {basket_count}) AS lift",
        )
    )


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top ten merchants in the warehouse for each month."""
    return money_as_double(rank_top_merchants_by_month(read_warehouse(spark, data_dir)))


def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report spend concentration across merchants in the warehouse."""
    return money_as_double(compute_concentration_curve(read_warehouse(spark, data_dir)))


def merchant_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most similar merchants by customer overlap for each warehouse merchant."""
    return find_similar_merchants(read_warehouse(spark, data_dir))


def category_basket_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report categories in the warehouse that frequently co-occur for the same card and month."""
    return mine_association_rules(read_warehouse(spark, data_dir))
