"""Exchange rates parsed from stored rate service responses.

The daily rates table has one row per calendar day regardless of data volume, so it is always
broadcast.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import LOCAL_ZONE, local_date
from cardflow.functions.formats import is_json_number, parse_single_json_object
from cardflow.operators.evaluation import with_column_once
from cardflow.operators.ordered import latest_per_group
from cardflow.schemas import RATE_TYPE

# VND per USD, used when the service returned no valid rate.
FALLBACK_RATE = Decimal(23000)

_MAX_RATE = 1e9


def extract_rates(
    responses: DataFrame, currency: str = "VND", zone: str = LOCAL_ZONE
) -> DataFrame:
    """Extract each response's local ``rate_date`` and ``rate`` (null if invalid or out of range)."""
    body = parse_single_json_object(
        F.col("payload"), f"conversion_rates: struct<`{currency}`: variant>"
    )
    raw_rate = F.col("_body.conversion_rates")[currency]
    numeric_rate = raw_rate.try_cast("double")
    is_valid = (
        is_json_number(raw_rate) & (numeric_rate > 0) & (numeric_rate < _MAX_RATE)
    )
    return with_column_once(responses, "_body", body).select(
        "response_id",
        "fetched_at",
        local_date("fetched_at", zone).alias("rate_date"),
        F.when(is_valid, raw_rate.try_cast(RATE_TYPE)).alias("rate"),
    )


def get_daily_rates(responses: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Return the latest valid rate for each day that has one."""
    valid_rates = extract_rates(responses, zone=zone).filter("rate IS NOT NULL")
    return latest_per_group(valid_rates, ["rate_date"], ["fetched_at", "response_id"])


def get_latest_rate(responses: DataFrame) -> Decimal | None:
    """Return the latest response's rate, or None if it is invalid or there are no responses."""
    latest_rate = F.max_by("rate", F.struct("fetched_at", "response_id"))
    return extract_rates(responses).agg(latest_rate).first()[0]


def rate_or_fallback(rate: Column | str) -> Column:
    return F.coalesce(rate, F.lit(FALLBACK_RATE).cast(RATE_TYPE))


def with_daily_rate(rows: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Add the ``rate`` for each row's exact date (or the fallback) and ``rate_is_fallback``."""
    daily_rates = rates.select(F.col("rate_date").alias(date_col), "rate")
    return _with_fallback_rate(rows.join(F.broadcast(daily_rates), date_col, "left"))


def with_fixed_rate(rows: DataFrame, rate: Decimal | None) -> DataFrame:
    """Add a constant ``rate`` (the fallback if None) and ``rate_is_fallback``."""
    return _with_fallback_rate(rows.withColumn("rate", F.lit(rate).cast(RATE_TYPE)))


def with_last_known_rate(rows: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Add the latest ``rate`` and its ``rate_date`` as of each row's date, or nulls if none."""
    forward_filled = (
        rates.agg(F.expr("sort_array(collect_list(struct(rate_date, rate))) AS known"))
        .selectExpr(
            "inline(arrays_zip(known, slice(known, 2, size(known)))) AS (this, next)"
        )
        .selectExpr(
            "this.*", "coalesce(datediff(next.rate_date, this.rate_date), 1) AS days"
        )
        .selectExpr("rate_date", "rate", "explode(sequence(0, days - 1)) AS age")
        .selectExpr("rate_date", "rate", "date_add(rate_date, age) AS _served")
    )
    max_date = rates.agg(F.max("rate_date")).scalar()
    keyed = rows.withColumn(
        "_served", F.when(F.isnotnull(date_col), F.least(date_col, max_date))
    )
    return keyed.join(F.broadcast(forward_filled), "_served", "left").drop("_served")


def _with_fallback_rate(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"rate": rate_or_fallback("rate"), "rate_is_fallback": F.isnull("rate")}
    )
