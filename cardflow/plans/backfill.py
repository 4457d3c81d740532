"""Backfill the curated table from the full history export in one batch."""

from pyspark.sql import DataFrame, SparkSession

from cardflow.functions.dates import month_start
from cardflow.functions.money import money_as_double
from cardflow.operators.payments import curate, parse_history
from cardflow.operators.rates import get_daily_rates, with_daily_rate
from cardflow.sources.storage import scratch_folder
from cardflow.sources.tables import read_history, read_table, replace_table


def backfill(history: DataFrame, fx_responses: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with curated history, partitioned by month, and return it.

    Unlike the streaming job, this converts each payment at the rate for its transaction date. Rows
    without a date use the fallback rate and are written to the null partition.
    """
    curated = curate(
        with_daily_rate(
            parse_history(history), get_daily_rates(fx_responses), "txn_date"
        )
    )
    with_month = curated.drop("txn_minute").withColumn(
        "month_start", month_start("txn_date")
    )
    return replace_table(with_month, path, ["month_start"])


def curate_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the history export and return the columns derived or filled during curation."""
    curated = backfill(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "fx_responses"),
        f"{scratch_folder(spark, 'backfill')}/curated",
    )
    return money_as_double(curated).select(
        "source_seq",
        "txn_date",
        "txn_time",
        "amount_usd",
        "amount_vnd",
        "rate",
        "rate_is_fallback",
        "merchant_state",
        "zip",
        "errors",
    )
