"""Recover rejected records whose validation errors have an unambiguous fix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import valid_hh_mm_ss, with_seconds
from cardflow.functions.money import usd_to_vnd, money_as_double
from cardflow.functions.text import full_match_or_null
from cardflow.operators.rates import get_daily_rates, with_last_known_rate
from cardflow.operators.records import read_records
from cardflow.operators.validation import IS_VALID, violated_rules, validate_records
from cardflow.schemas import LANDED_FIELDS, WAREHOUSE_NAMES
from cardflow.sources.landing import CapturedLanding
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_table


def repair_rejected_records(
    validated_df: DataFrame, fx_responses: DataFrame
) -> DataFrame:
    """Repair rejected records and return those that now pass validation.

    Parses ``yyyy-MM-dd`` dates, adds a missing leading zero or seconds to times, and computes
    missing VND amounts at the last known non-fallback rate. The result has the warehouse columns
    and the rules each record originally violated. No values are guessed and nothing is loaded.
    """
    iso_date = F.try_to_date(
        full_match_or_null(F.col("cells.date_text"), "[1-9][0-9]{3}(?:-[0-9]{2}){2}")
    )
    padded_time = F.regexp_replace("cells.txn_time", r"\A(?=[0-9]:)", "0")
    rejected_df = materialize(validated_df.drop("line_text")).filter(
        f"NOT malformed AND NOT {IS_VALID}"
    )
    normalized_df = rejected_df.withColumns(
        {
            "txn_date": F.coalesce("txn_date", iso_date),
            "txn_time": F.coalesce(
                valid_hh_mm_ss(padded_time), with_seconds(padded_time)
            ),
        }
    )
    amount_vnd = F.coalesce(
        "amount_vnd", usd_to_vnd(F.col("amount_usd"), F.col("rate"))
    )
    return (
        with_last_known_rate(normalized_df, get_daily_rates(fx_responses), "txn_date")
        .withColumn("amount_vnd", amount_vnd)
        .filter(violated_rules() == "")
        .selectExpr("file_id", "line_no", "reasons AS mended", *WAREHOUSE_NAMES)
    )


def rejected_record_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed records that fail warehouse validation but can be safely repaired."""
    validated_df = validate_records(
        read_records(CapturedLanding(spark, data_dir).contents(), LANDED_FIELDS)
    )
    return money_as_double(
        repair_rejected_records(
            validated_df, read_table(spark, data_dir, "fx_responses")
        )
    )
