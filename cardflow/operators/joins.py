"""Joins that tolerate skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BROADCAST_BYTES_KEY = "spark.cardflow.broadcastBytes"
_DEFAULT_BROADCAST_BYTES = 64 << 20


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    where: Column | None = None,
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with few rows per key, on null-safe keys.

    Spark broadcasts the lookup table if it is small enough. Otherwise AQE splits hot keys across
    tasks, but only if both inputs come directly from a shuffle. That does not hold for a plain join
    to an aggregate on the same keys; the null-safe keys force a new shuffle on both sides.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    if where is not None:
        condition &= where
    return df.join(lookup_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the measured size is within ``spark.cardflow.broadcastBytes``.

    AQE only learns a table's size after the other side has started shuffling. When that side holds
    most of the data, measuring up front is much cheaper.
    """
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_KEY, str(_DEFAULT_BROADCAST_BYTES))
    )
    size_bytes = df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return F.broadcast(df) if size_bytes <= max_bytes else df


def as_of_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    as_of_date: Column,
    valid_from: str,
) -> DataFrame:
    """Left join each row to the latest version of its key that was valid on ``as_of_date``.

    ``versions`` has at most one row per key and day, so the date range bounds each window partition.
    """
    valid_to = F.lead(valid_from).over(Window.partitionBy(*keys).orderBy(valid_from))
    intervals = versions.withColumn("_valid_to", valid_to)
    is_valid = (F.col(valid_from) <= as_of_date) & F.coalesce(
        as_of_date < F.col("_valid_to"), F.lit(True)
    )
    return lookup_join(df, intervals, keys, where=is_valid).drop(
        valid_from, "_valid_to"
    )
