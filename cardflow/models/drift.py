"""Data drift monitoring for the payment features that the models are trained on."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import month_start
from cardflow.models.traits import as_category, categorical_features, log_amount
from cardflow.operators.payments import parse_history
from cardflow.sources.tables import read_history


def monthly_drift(history: DataFrame) -> DataFrame:
    """Compute each feature's population stability index (PSI) against the previous month.

    As a rule of thumb, below 0.1 is stable and above 0.25 calls for retraining. Every value seen in
    either month gets a pseudo-count of 0.5 in both, which keeps the index finite.
    """
    features = categorical_features() | {"size": as_category(F.floor(log_amount()))}
    counts = (
        parse_history(history)
        .select(
            month_start("txn_date").alias("month_start"),
            *(column.alias(name) for name, column in features.items()),
        )
        .unpivot("month_start", list(features), "trait", "value")
        .groupBy("month_start", "trait", "value")
        .count()
    )
    paired_counts = (
        counts.selectExpr(
            "trait",
            "value",
            "stack(2, month_start, count, 0L, add_months(month_start, 1), 0L, count)"
            " AS (month, now, before)",
        )
        .groupBy(F.col("month").alias("month_start"), "trait", "value")
        .agg(F.sum("now").alias("now"), F.sum("before").alias("before"))
        .selectExpr("*", "now + 0.5D AS p", "before + 0.5D AS q")
    )
    return (
        paired_counts.groupBy("month_start", "trait")
        .agg(
            F.sum("now").alias("txn_count"),
            F.sum("before").alias("previous_count"),
            F.expr(
                "sum(p * ln(p / q)) / sum(p) - sum(q * ln(p / q)) / sum(q) AS stability_index"
            ),
        )
        .filter("month_start IS NOT NULL AND txn_count > 0 AND previous_count > 0")
    )


def payment_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly drift in hour, channel, error, location and amount for the payment history."""
    return monthly_drift(read_history(spark, data_dir))
