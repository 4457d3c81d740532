"""Parsing and business rules for payment fields, shared by the history export and messages."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions import dates
from cardflow.functions.money import usd, vnd
from cardflow.functions.text import nan_to_null, present
from cardflow.schemas import WIRE_FIELDS

# Fraud flags must match exactly. Any other value, such as "no" or null, is treated as unlabelled.
IS_GENUINE = "is_fraud = 'No'"
IS_FRAUD = "is_fraud = 'Yes'"
IS_LABELLED = "is_fraud IN ('Yes', 'No')"
FRAUD_LABEL = "CASE is_fraud WHEN 'Yes' THEN 1 WHEN 'No' THEN 0 END"

HAS_CARD = "user_id IS NOT NULL AND card IS NOT NULL"
IS_PURCHASE = "amount_usd > 0"
IS_ONLINE = "lower(use_chip) = 'online transaction'"
HAS_FAILED = "((errors <> 'No') IS TRUE)"
CHANNEL = "lower(use_chip) AS channel"

# Defaults that replace nulls during curation.
DEFAULTS = {"zip": 0.0, "merchant_state": "", "errors": "No"}


def normalize_missing(payments: DataFrame) -> DataFrame:
    """Convert missing-value markers in wire fields (empty string, NaN, ``"NaN"``) to null."""
    return payments.withColumns(_normalized_columns())


def with_parsed_columns(payments: DataFrame) -> DataFrame:
    """Add ``amount_usd``, ``txn_date`` and ``txn_minute`` (epoch minutes), null if unparseable."""
    return payments.withColumns(_parsed_columns())


def parse_history(history: DataFrame) -> DataFrame:
    """Convert missing values in the history export to null and add the parsed columns."""
    return with_parsed_columns(normalize_missing(history))


def fill_defaults(payments: DataFrame) -> DataFrame:
    """Fill nulls in ``zip``, ``merchant_state`` and ``errors`` with their defaults."""
    return payments.fillna(DEFAULTS)


def curate(payments: DataFrame) -> DataFrame:
    """Filter to genuine payments, convert amounts to VND, add seconds to times and fill defaults.

    Requires the parsed columns and a ``rate``. Invalid rows are retained so that the warehouse load
    can reject them with a reason.
    """
    converted = payments.filter(IS_GENUINE).withColumns(
        {
            "amount_vnd": vnd(F.col("amount"), F.col("amount_usd"), F.col("rate")),
            "txn_time": dates.with_seconds(F.col("txn_time")),
        }
    )
    return fill_defaults(converted)


@cache
def _normalized_columns() -> dict[str, Column]:
    string_cols = [field.name for field in WIRE_FIELDS if field.type == "string"]
    return {name: present(F.col(name)) for name in string_cols} | {
        "zip": nan_to_null(F.col("zip"))
    }


@cache
def _parsed_columns() -> dict[str, Column]:
    txn_date = dates.calendar_date(
        F.col("txn_year"), F.col("txn_month"), F.col("txn_day")
    )
    return {
        "amount_usd": usd("amount"),
        "txn_date": txn_date,
        "txn_minute": dates.epoch_minute(
            txn_date, dates.valid_hh_mm(F.col("txn_time"))
        ),
    }
