"""Unsupervised anomaly scoring for payments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.models.traits import categorical_features, log_amount
from cardflow.operators.joins import lookup_join
from cardflow.operators.payments import FRAUD_LABEL, parse_history
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_history

# Pseudo-count of purchases used to shrink each user's mean log amount towards the global mean.
_PRIOR_PURCHASES = 5


def anomaly_scores(history: DataFrame) -> DataFrame:
    """Score each payment by its negative log-likelihood, assuming independent features.

    Hour, channel, error and location type are scored by their overall rarity. The log amount is
    scored by how far it exceeds the user's mean. ``label`` is passed through for evaluation only.
    """
    features = categorical_features()
    # Decimal sums are order-independent, which keeps the scores deterministic.
    payments = materialize(
        parse_history(history).select(
            "source_seq",
            F.expr(FRAUD_LABEL).alias("label"),
            "user_id",
            log_amount().cast("decimal(8,6)").alias("size"),
            *(column.alias(name) for name, column in features.items()),
        )
    )
    n_rows, mean, mean_square = payments.selectExpr(
        "count(*)", "coalesce(avg(size), 0)", "coalesce(avg(size * size), 0)"
    ).first()
    variance = max(float(mean_square - mean * mean), 0.01)

    frequencies = materialize(
        payments.unpivot([], list(features), "trait", "value")
        .groupBy("trait", "value")
        .count()
    )
    smoothed_sum = F.sum("size").cast("double") + float(mean) * _PRIOR_PURCHASES
    user_mean = smoothed_sum / (F.count("size") + _PRIOR_PURCHASES)
    scored = lookup_join(
        payments, payments.groupBy("user_id").agg(user_mean.alias("usual")), ["user_id"]
    )
    score = F.expr("pow(greatest(size - usual, 0), 2)") / (2 * variance)
    for name in features:
        rarities = frequencies.filter(F.col("trait") == name).selectExpr(
            f"value AS {name}", f"ln({n_rows} / count) AS {name}_rarity"
        )
        scored = lookup_join(scored, rarities, [name])
        score += F.col(f"{name}_rarity")
    return scored.select("source_seq", "label", score.alias("score"))


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for every payment in the history export."""
    return anomaly_scores(read_history(spark, data_dir))
