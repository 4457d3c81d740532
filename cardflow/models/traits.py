"""Per-payment features shared by the fraud and anomaly models."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardflow.functions.dates import hour_of, valid_hh_mm
from cardflow.functions.text import folded


def categorical_features() -> dict[str, Column]:
    """Return the hour, channel, error and place features as non-null string columns.

    ``place`` distinguishes domestic (state and zip), foreign (country, no zip) and online (neither).
    """
    features = {
        "hour": hour_of(valid_hh_mm(F.col("txn_time"))),
        "channel": folded("use_chip"),
        "error": folded("errors"),
        "place": F.expr("concat(merchant_state IS NULL, '/', zip IS NULL)"),
    }
    return {name: as_category(column) for name, column in features.items()}


def as_category(column: Column) -> Column:
    """Cast to string, mapping null to the empty string so it forms its own category."""
    return F.coalesce(column.cast("string"), F.lit(""))


def log_amount() -> Column:
    """Return ``log1p(amount_usd)`` for purchases and null for other payments."""
    return F.expr("if(amount_usd > 0, log1p(amount_usd), NULL)")
