"""Recommend merchants that a user has not purchased from yet."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.text import folded
from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import (
    number_rows,
    top_per_group,
    with_preceding_aggregates,
)
from cardflow.operators.payments import IS_PURCHASE
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_warehouse

FIRST_TEST_DAY = date(2024, 7, 1)

# Pseudo-count of users that smooths each town's merchant popularity towards the national prior.
_PRIOR_USERS = 10

_RANKS_PER_ROW = 1000


def recommend(transactions: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each user's ``top_n`` new merchants, scored by the share of their town who buy there.

    Avoids a cross join of users and merchants. For a user with d known merchants, all results lie
    in the first d + ``top_n`` of the town or national ranking, so the candidate set grows linearly
    with the input.
    """
    purchases = transactions.filter(IS_PURCHASE)
    user_merchants = materialize(
        purchases.select("user_id", "merchant_name").distinct()
    )
    rank_limits = user_merchants.groupBy("user_id").agg(
        (F.count("*") + top_n).alias("depth")
    )
    users = materialize(_home_towns(purchases).join(rank_limits, "user_id"))

    national_ranking = _national_ranking(user_merchants, users.count())
    town_rankings = _town_rankings(
        lookup_join(user_merchants, users, ["user_id"]), national_ranking
    )
    candidate_ranks = _explode_candidate_ranks(users)
    offer_keys = ["user_id", "town", "merchant_name"]
    candidates = (
        lookup_join(candidate_ranks, town_rankings, ["town", "rank"], "inner")
        .unionByName(lookup_join(candidate_ranks, national_ranking, ["rank"], "inner"))
        .join(user_merchants, ["user_id", "merchant_name"], "left_anti")
        .groupBy(*offer_keys)
        .agg(F.max("votes").alias("votes"))
    )
    top_offers = top_per_group(
        candidates, ["user_id"], [F.desc("votes"), "merchant_name"], top_n
    )
    return lookup_join(top_offers, users.groupBy("town").count(), ["town"]).selectExpr(
        "user_id",
        "rank_no",
        "merchant_name",
        f"votes / (count + {_PRIOR_USERS}) AS score",
    )


def merchant_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten merchants per user, holding out purchases from July 2024 on for evaluation."""
    return recommend(
        read_warehouse(spark, data_dir).filter(F.col("txn_date") < FIRST_TEST_DAY)
    )


def _home_towns(purchases: DataFrame) -> DataFrame:
    """Return the town where each user most often pays in person, as a hash of state and city."""
    town = F.xxhash64(folded("merchant_state"), folded("merchant_city")).alias("town")
    return (
        purchases.groupBy("user_id", town)
        .agg(F.expr("count_if(merchant_state <> '') AS in_person"))
        .groupBy("user_id")
        .agg(F.expr("max(struct(in_person, town)).town AS town"))
    )


def _national_ranking(user_merchants: DataFrame, user_count: int) -> DataFrame:
    """Rank merchants by distinct buyers and compute the prior ``votes`` added in every town."""
    buyer_counts = (
        user_merchants.groupBy("merchant_name")
        .count()
        .withColumn("descending", -F.col("count"))
    )
    return number_rows(
        buyer_counts, ["descending", "merchant_name"], "rank"
    ).selectExpr(
        "rank", "merchant_name", f"count * {_PRIOR_USERS} / {user_count} AS votes"
    )


def _town_rankings(user_merchants: DataFrame, national_ranking: DataFrame) -> DataFrame:
    """Rank the merchants each town's residents buy from by ``votes`` (buyer count plus prior)."""
    buyer_counts = user_merchants.groupBy("town", "merchant_name").count()
    smoothed = lookup_join(
        buyer_counts, national_ranking, ["merchant_name"]
    ).selectExpr("town", "merchant_name", "-(count + votes) AS descending")
    ranked = with_preceding_aggregates(
        materialize(smoothed),
        ["town"],
        ["descending", "merchant_name"],
        sums={"ahead": F.lit(1)},
    )
    return ranked.selectExpr(
        "town", "ahead + 1 AS rank", "merchant_name", "-descending AS votes"
    )


def _explode_candidate_ranks(users: DataFrame) -> DataFrame:
    """Emit one row per rank up to each user's ``depth``, in chunks distributed across tasks."""
    chunk_ranks = f"sequence(first, least(first + {_RANKS_PER_ROW - 1}, depth))"
    return (
        users.selectExpr(
            "*", f"explode(sequence(1L, depth, {_RANKS_PER_ROW}L)) AS first"
        )
        .repartition("user_id", "first")
        .selectExpr("user_id", "town", f"explode({chunk_ranks}) AS rank")
    )
