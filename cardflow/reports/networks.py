"""Fraud analysis on the customer-merchant payment graph built from the history export."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import money_as_double, total
from cardflow.operators.graphs import connected_components, sender
from cardflow.operators.joins import lookup_join
from cardflow.operators.payments import IS_FRAUD, IS_LABELLED, parse_history
from cardflow.schemas import CARD_KEY
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_history


def find_fraud_rings(history: DataFrame) -> DataFrame:
    """Group defrauded cards into rings: connected components of the card-merchant fraud graph."""
    fraud_pairs = materialize(
        parse_history(history)
        .filter(IS_FRAUD)
        .dropna(subset=[*CARD_KEY, "merchant_name"])
        .groupBy(*CARD_KEY, "merchant_name")
        .agg(
            F.min("source_seq").alias("seq"),
            F.count("*").alias("rows"),
            total("amount_usd").alias("usd"),
        )
    )
    # Node IDs are the minimum source_seq. A card and merchant that collide are connected anyway.
    cards = fraud_pairs.groupBy(*CARD_KEY).agg(
        F.min("seq").alias("node"),
        F.sum("rows").alias("rows"),
        F.sum("usd").alias("usd"),
    )
    merchants = fraud_pairs.groupBy("merchant_name").agg(F.min("seq").alias("node"))
    with_card_nodes = lookup_join(
        fraud_pairs, cards.selectExpr(*CARD_KEY, "node AS a"), CARD_KEY
    )
    edges = lookup_join(
        with_card_nodes,
        merchants.selectExpr("merchant_name", "node AS b"),
        ["merchant_name"],
    )
    components = connected_components(materialize(edges.select("a", "b")))

    members = materialize(
        cards.unionByName(merchants, allowMissingColumns=True).join(components, "node")
    )
    rings = members.groupBy("component").agg(
        F.min("node").alias("ring_id"),
        F.count("card").alias("ring_cards"),
        F.count("merchant_name").alias("ring_merchants"),
        F.sum("rows").alias("ring_rows"),
        F.sum("usd").alias("ring_usd"),
    )
    ring_cards = members.filter("card IS NOT NULL").select(*CARD_KEY, "component")
    return lookup_join(ring_cards, rings, ["component"]).drop("component")


def propagate_fraud_risk(
    history: DataFrame, iterations: int = 10, base_weight: float = 0.3
) -> DataFrame:
    """Iteratively blend each merchant's fraud rate with the risk propagated from its customers."""
    edges = materialize(
        parse_history(history)
        .filter(IS_LABELLED)
        .dropna(subset=["user_id", "merchant_name"])
        .groupBy("user_id", "merchant_name")
        .agg(F.count("*").alias("weight"), F.expr(f"count_if({IS_FRAUD}) AS frauds"))
    )
    degree = F.count("*").alias("degree")
    base_rate = F.expr("sum(frauds) / sum(weight)")
    propagated_risk = F.expr("sum(weight * value) / sum(weight)")

    def aggregate_by_merchant(edges_df: DataFrame, risk: Column) -> DataFrame:
        agg_exprs = (
            F.sum("weight").alias("txn_count"),
            base_rate.alias("own_rate"),
            risk.alias("value"),
        )
        return materialize(edges_df.groupBy("merchant_name").agg(*agg_exprs, degree))

    merchant_risks = aggregate_by_merchant(edges, base_rate)
    with (
        sender(edges, "merchant_name", "user_id") as send_to_users,
        sender(edges, "user_id", "merchant_name") as send_to_merchants,
    ):
        for _ in range(iterations):
            user_risks = (
                send_to_users(merchant_risks)
                .groupBy("user_id")
                .agg(propagated_risk.alias("value"), degree)
            )
            blended_risk = base_weight * base_rate + (1 - base_weight) * propagated_risk
            merchant_risks = aggregate_by_merchant(
                send_to_merchants(user_risks), blended_risk
            )
    return merchant_risks.withColumnRenamed("value", "risk").drop("degree")


def fraud_ring_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fraud rings among the defrauded cards in the history export."""
    return money_as_double(find_fraud_rings(read_history(spark, data_dir)))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants in the history export by their fraud rate and risk from shared customers."""
    return propagate_fraud_risk(read_history(spark, data_dir))
