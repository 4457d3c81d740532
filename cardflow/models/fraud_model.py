"""Fraud model that uses only per-payment features, so it supports stateless stream scoring.

The model is a logistic regression on hashed categorical features. Feature hashing needs no
vocabulary, bounds the model size regardless of merchant cardinality, and handles unseen values.
"""

import logging
from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.models.traits import as_category, categorical_features, log_amount
from cardflow.operators.payments import FRAUD_LABEL, IS_LABELLED, parse_history
from cardflow.sources.storage import scratch_folder
from cardflow.sources.tables import read_history, replace_table

logger = logging.getLogger(__name__)

FIRST_TEST_DAY = date(2024, 7, 1)
NUM_FEATURES = 1 << 16


def train(
    payments: DataFrame, path: str, num_features: int = NUM_FEATURES
) -> PipelineModel:
    """Fit a model on the labelled rows of the parsed payments and save it to ``path``.

    ``num_features`` is the size of the hashed feature vector. It should exceed the merchant count.
    """
    labelled = payments.filter(IS_LABELLED)
    row_count, fraud_rate = labelled.selectExpr(
        "count(*)", f"coalesce(avg({FRAUD_LABEL}), 0)"
    ).first()
    if fraud_rate in (0, 1):
        constant_score_sql = f"SELECT *, double({fraud_rate}) AS score FROM __THIS__"
        stages = [SQLTransformer(statement=constant_score_sql)]
    else:
        train_df = _build_features(labelled)
        input_cols = [name for name in train_df.columns if name != "label"]
        hasher = FeatureHasher(
            inputCols=input_cols, outputCol="features", numFeatures=num_features
        )
        # L2 regularisation (a standard normal prior) shrinks rare merchants towards the average.
        regression = LogisticRegression(
            regParam=1 / row_count, standardization=False, maxIter=40
        )
        stages = [hasher, regression.fit(hasher.transform(train_df))]
    model = PipelineModel(stages)
    model.save(path)
    return model


def score(model: PipelineModel, payments: DataFrame, keys: list[str]) -> DataFrame:
    """Return each payment's ``keys``, nullable ``label`` and fraud probability as ``score``."""
    scored = model.transform(_build_features(payments, *keys))
    if "score" not in scored.columns:
        scored = scored.withColumn("score", vector_to_array(F.col("probability"))[1])
    return scored.select(*keys, "label", "score")


def area_under_roc(scored: DataFrame) -> float:
    """Compute ROC AUC over the labelled rows: 1 is perfect and 0.5 is random."""
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scored.dropna(subset="label")
    )


def backtest(history: DataFrame, first_test_day: date, path: str) -> DataFrame:
    """Train on payments before ``first_test_day``, score the rest, and save model, scores and AUC."""
    payments = parse_history(history).filter(IS_LABELLED)
    model = train(payments.filter(F.col("txn_date") < first_test_day), f"{path}/model")
    test_df = payments.filter(F.col("txn_date") >= first_test_day)
    scores = replace_table(score(model, test_df, ["source_seq"]), f"{path}/scores")
    auc = area_under_roc(scores)
    logger.info("area under the ROC curve from %s on: %.4f", first_test_day, auc)
    metrics = history.sparkSession.range(1).select(F.lit(auc).alias("area_under_roc"))
    replace_table(metrics, f"{path}/quality")
    return scores


def fraud_scoring_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score historical payments from July 2024 onwards with a model trained on earlier ones."""
    return backtest(
        read_history(spark, data_dir), FIRST_TEST_DAY, scratch_folder(spark, "fraud")
    )


def _build_features(payments: DataFrame, *keys: str) -> DataFrame:
    features = categorical_features()
    features |= {
        "night": as_category(features["hour"].isin("0", "1", "2", "3", "4")),
        "direction": as_category(F.signum("amount_usd")),
        "category": as_category(F.col("mcc")),
        "merchant": as_category(F.col("merchant_name")),
    }
    return payments.select(
        *keys,
        F.expr(FRAUD_LABEL).alias("label"),
        F.coalesce(log_amount(), F.lit(0.0)).alias("size"),
        *(column.alias(name) for name, column in features.items()),
    )
