"""Segment users by purchase behaviour."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import hour_of, valid_hh_mm_ss
from cardflow.operators.payments import IS_ONLINE, IS_PURCHASE
from cardflow.sources.storage import materialize, scratch_folder
from cardflow.sources.tables import read_warehouse

_PURCHASE_FEATURES = {
    "log_purchases": "ln(count(*))",
    "log_mean_usd": "ln(double(sum(amount_usd)) / count(*))",
    "online_share": f"count_if({IS_ONLINE}) / count(*)",
    "mean_hour": "sum(hour) / count(*)",
}


def compute_purchase_features(transactions: DataFrame) -> DataFrame:
    """Compute each user's log purchase count, log mean amount, online share and mean hour."""
    return (
        transactions.withColumn("hour", hour_of(valid_hh_mm_ss(F.col("txn_time"))))
        .filter(f"{IS_PURCHASE} AND hour IS NOT NULL")
        .groupBy("user_id")
        .agg(*(F.expr(expr).alias(name) for name, expr in _PURCHASE_FEATURES.items()))
    )


def segment_users(
    transactions: DataFrame, path: str, num_segments: int = 5, num_runs: int = 3
) -> DataFrame:
    """Assign each user a ``segment`` using k-means on standardised purchase features.

    Keeps the lowest-cost model of ``num_runs`` runs and saves the fitted pipeline to ``path``.
    """
    features = materialize(compute_purchase_features(transactions))
    if len(features.select(*_PURCHASE_FEATURES).distinct().take(2)) < 2:
        return features.withColumn("segment", F.lit(0))
    assembler = VectorAssembler(inputCols=list(_PURCHASE_FEATURES), outputCol="habits")
    vectors = assembler.transform(features)
    scaler = StandardScaler(inputCol="habits", outputCol="features", withMean=True).fit(
        vectors
    )
    scaled = scaler.transform(vectors)
    models = (
        KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01).fit(scaled)
        for seed in range(num_runs)
    )
    model = PipelineModel(
        [assembler, scaler, min(models, key=lambda m: m.summary.trainingCost)]
    )
    model.save(path)
    return model.transform(features).select(
        *features.columns, F.col("prediction").alias("segment")
    )


def cardholder_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users with purchases in the warehouse into five segments."""
    return segment_users(
        read_warehouse(spark, data_dir), f"{scratch_folder(spark, 'segments')}/model"
    )
