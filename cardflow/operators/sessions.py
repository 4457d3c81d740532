"""Gap-based event sessionization."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup_join


def with_session_no(
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: int,
    until: str | None = None,
) -> DataFrame:
    """Number each key's sessions from 1; inactivity longer than ``gap`` starts a new session.

    ``time_col`` holds integers in the same unit as ``gap``; ``until`` is an optional end-time
    column. Events that start in the same time bucket of width ``gap`` always share a session, so
    only the buckets are sorted. Even for a hot key, the window has at most one row per bucket.
    """
    bucketed = events.withColumn("_slot", F.expr(slot_start(time_col, gap)))
    bucket_bounds = bucketed.groupBy(*keys, "_slot").agg(
        F.min(time_col).alias("first"), F.max(until or time_col).alias("last")
    )
    key_window = Window.partitionBy(*keys).orderBy("_slot")
    max_previous_end = F.max("last").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(F.col("first") - max_previous_end > gap, F.lit(True))
    bucket_sessions = bucket_bounds.withColumn("starts", is_new_session).select(
        *keys,
        "_slot",
        F.count_if("starts").over(key_window).cast("int").alias("session_no"),
    )
    return lookup_join(bucketed, bucket_sessions, [*keys, "_slot"], "inner").drop(
        "_slot"
    )


def slot_start(time_col: str, width: int) -> str:
    """Return a SQL expression that rounds a time down to the start of its bucket."""
    return f"({time_col} - pmod({time_col}, {width}))"
