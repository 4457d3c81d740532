"""Daily transaction volume forecasts by merchant category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_warehouse

_BASELINE_DAYS = 56

# Overall volume drifts, so it uses a short half-life. The category mix and weekly seasonality are
# stable, so they use a longer one to reduce noise.
_VOLUME_HALF_LIFE = 28
_PATTERN_HALF_LIFE = 182


def backtest_volumes(transactions: DataFrame, horizon: int = 28) -> DataFrame:
    """Forecast the last ``horizon`` days from earlier data, alongside actuals and a baseline.

    Each forecast is the product of overall daily volume, category share and day-of-week factor.
    """
    counts = materialize(transactions.groupBy("mcc", "txn_date").count())
    last_day = counts.selectExpr("max(txn_date)").first()[0]
    first_test_day = F.date_sub(F.lit(last_day).cast("date"), horizon - 1)
    train = (
        counts.withColumn("age", F.datediff(first_test_day, "txn_date"))
        .filter("mcc IS NOT NULL AND age > 0")
        .withColumn("pattern", F.expr(f"count * {_decay_weight(_PATTERN_HALF_LIFE)}"))
    )
    # Sum the weights over all ages so that days with no transactions count towards the mean.
    total_weight = f"aggregate(sequence(1, max(age)), 0D, (days, age) -> days + {_decay_weight(_VOLUME_HALF_LIFE)})"
    volume, pattern_total = train.selectExpr(
        f"sum(count * {_decay_weight(_VOLUME_HALF_LIFE)}) / {total_weight}",
        "sum(pattern)",
    ).first()
    share = F.sum("pattern") / F.lit(pattern_total)
    categories = train.groupBy("mcc").agg(
        share.alias("share"),
        F.expr(
            f"sum(if(age <= {_BASELINE_DAYS}, count, 0)) / {_BASELINE_DAYS} AS baseline"
        ),
    )
    weekdays = train.groupBy(F.weekday("txn_date").alias("weekday")).agg(
        (share * 7).alias("factor")
    )

    forecast = F.lit(volume) * F.col("share") * F.col("factor")
    return (
        categories.withColumn("step", F.explode(F.expr(f"sequence(0, {horizon - 1})")))
        .withColumn("txn_date", F.date_add(first_test_day, "step"))
        .join(F.broadcast(weekdays), F.weekday("txn_date") == F.col("weekday"), "left")
        .join(counts.withColumnRenamed("count", "actual"), ["mcc", "txn_date"], "left")
        .fillna(0, ["actual", "factor"])
        .select("mcc", "txn_date", "actual", "baseline", forecast.alias("forecast"))
    )


def daily_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the volume forecast on the last four weeks of warehouse data."""
    return backtest_volumes(read_warehouse(spark, data_dir))


def _decay_weight(half_life: int) -> str:
    """Return a SQL expression for a day's exponential decay weight, based on its ``age``.

    The weight decays in weekly steps so that all days of the week count equally.
    """
    return f"pow(0.5, (age - 1) div 7 * 7 / {half_life})"
