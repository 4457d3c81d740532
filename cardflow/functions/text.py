"""String parsing expressions. Invalid input returns null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Missing-value placeholders used by producers. Spark's JSON reader turns a bare NaN into the last.
MISSING_TEXTS = ("", "NaN", '"NaN"')

_ISO_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_INTEGER = r"[+-]?[0-9]++"
_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def present(text: Column) -> Column:
    """Replace missing-value placeholders with null."""
    return F.when(~text.isin(*MISSING_TEXTS), text)


def nan_to_null(number: Column) -> Column:
    """Replace NaN with null."""
    return F.nanvl(number, F.lit(None))


def full_match_or_null(text: Column, pattern: str) -> Column:
    """Return the string if it fully matches the pattern, otherwise null."""
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def folded(text: Column | str) -> Column:
    """Trim and lowercase a string, for comparing locations and labels."""
    return F.lower(F.trim(text))


def strict_cast(text: Column, sql_type: str) -> Column:
    """Parse a CSV cell as ``sql_type``, more strictly than a cast: ``3.0`` is not an integer."""
    if sql_type == "string":
        return present(text)
    if sql_type == "date":
        return full_match_or_null(text, _ISO_DATE).try_cast(sql_type)
    if sql_type in ("int", "bigint"):
        return full_match_or_null(text, _INTEGER).try_cast(sql_type)
    number = full_match_or_null(text, _NUMBER).try_cast("double")
    if sql_type == "double":
        return number
    # Rescaling a decimal such as 1E-99999999 takes minutes, so replace underflowing values with 0.
    return F.when(number == 0, F.lit("0")).when(number != 0, text).try_cast(sql_type)


def zero_padded(number: Column) -> Column:
    """Format a month or day as a string, zero-padding 0 to 9 without truncating other numbers."""
    digits = number.cast("string")
    return F.when(number.between(0, 9), F.lpad(digits, 2, "0")).otherwise(digits)
