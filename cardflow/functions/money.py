"""Monetary expressions. Amounts remain exact decimals until the final output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cardflow.functions.text import full_match_or_null
from cardflow.schemas import USD_TYPE, VND


def usd(text: Column | str) -> Column:
    """Parse a USD amount such as ``$1,234.50``, rounded to cents; null if invalid."""
    digits = F.trim(F.replace(F.replace(text, F.lit("$")), F.lit(",")))
    return full_match_or_null(digits, r"[+-]?[0-9]++(?:\.[0-9]++)?").try_cast(USD_TYPE)


def usd_to_vnd(amount_usd: Column, rate: Column) -> Column:
    """Convert USD to VND, rounding half away from zero to two decimal places."""
    return (amount_usd * rate).cast(VND)


def vnd(text: Column, amount_usd: Column, rate: Column) -> Column:
    """Convert an amount to VND if its raw text starts with ``$``, otherwise return 0."""
    return F.when(text.startswith("$"), usd_to_vnd(amount_usd, rate)).otherwise(
        F.lit(0).cast(VND)
    )


def total(values: Column | str) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles; null on division by zero. Decimal division would keep only six digits."""
    numerator, denominator = (
        F.col(c) if isinstance(c, str) else c for c in (numerator, denominator)
    )
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def money_as_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, as dashboards expect."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.expr(f"double({name})") for name in decimal_cols})
