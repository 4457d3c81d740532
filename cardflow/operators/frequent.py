"""Find the heavy hitters of a stream in bounded space.

Uses the Misra-Gries summary, merged as in Agarwal et al., "Mergeable Summaries" (2012).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.ordered import top_per_group


def merge_counters(
    counts: DataFrame, keys: Sequence[str], item_col: str, capacity: int
) -> DataFrame:
    """Merge each item's ``count`` into a summary of at most ``capacity`` items per key.

    ``counts`` may mix exact counts with earlier summaries. After any number of merges, a count is
    underestimated by at most the key's total divided by ``capacity + 1``, and never overestimated.
    """
    totals = counts.groupBy(*keys, item_col).agg(F.sum("count").alias("count"))
    top_items = top_per_group(totals, keys, [F.desc("count"), item_col], capacity + 1)
    evicted_count = F.expr(f"if(rank_no > {capacity}, count, 0)")
    adjusted_count = F.col("count") - F.max(evicted_count).over(
        Window.partitionBy(*keys)
    )
    return top_items.select(*keys, item_col, adjusted_count.alias("count")).filter(
        "count > 0"
    )
