"""Skew-tolerant running totals, lag values and row numbers.

A window function sends an entire group to one task. These operators first range-partition large
groups by their sort key. Each range is prefix-scanned independently, then combined with the
aggregates of the preceding ranges through an offset table with about one row per range.
"""

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup_join
from cardflow.session import get_shuffle_partitions
from cardflow.sources.storage import materialize

HOT_GROUP_ROWS_KEY = "spark.cardflow.hotGroupRows"
_DEFAULT_HOT_GROUP_ROWS = 20_000

# Any group outside the 1024 largest holds less than 1/1024 of the rows.
_MAX_HOT_GROUPS = 1024

# Ranges are hash-partitioned, so balancing the load takes several per task. Small inputs get fewer
# ranges, scaled from the range count of a group at the hot group threshold.
_RANGES_PER_TASK = 4
_RANGES_AT_THRESHOLD = 20

# Enough samples to keep each bucket within about 10% of its target size.
_SAMPLES_PER_BUCKET = 200

Measures = Mapping[str, Column]


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    sums: Measures | None = None,
    maxima: Measures | None = None,
) -> DataFrame:
    """Add running aggregates over the rows strictly preceding each row in its group.

    ``order`` must be unique within a group; with empty ``keys`` all rows form one group. For the
    first row of a group, sums are 0 and maxima are null. To emulate ``lag``, take the maximum of a
    struct that starts with the ``order`` columns. ``rows`` is evaluated more than once.
    """
    sums, maxima = sums or {}, maxima or {}
    if not keys:
        partitioned = _assign_ranges(
            rows.withColumn("_all", F.lit(0)), rows.count(), order
        )
        return _prefix_scan_ranges(partitioned, ["_all"], order, sums, maxima).drop(
            "_all"
        )
    group_hash = F.xxhash64(*keys)
    hot_groups = _find_hot_groups(rows, group_hash)
    if not hot_groups:
        return _prefix_scan(rows, keys, order, sums, maxima)
    is_hot = group_hash.isin(*hot_groups)
    partitioned = _assign_ranges(
        rows.filter(is_hot), sum(hot_groups.values()), [*keys, *order]
    )
    non_skewed = _prefix_scan(rows.filter(~is_hot), keys, order, sums, maxima)
    return non_skewed.unionByName(
        _prefix_scan_ranges(partitioned, keys, order, sums, maxima)
    )


def number_rows(
    rows: DataFrame, order: Sequence[str], name: str, start: int = 1
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` in one shuffle. ``order`` must be unique."""
    partitioned = materialize(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {"_range": F.spark_partition_id(), name: F.monotonically_increasing_id()}
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = (
        partitioned.groupBy("_range").agg(F.min(name), F.count("*")).collect()
    )
    offsets = [0] * (1 + max((row["_range"] for row in partition_stats), default=0))
    for partition_id, min_id, row_count in sorted(partition_stats):
        offsets[partition_id] = start - min_id
        start += row_count
    literals = ", ".join(f"{offset}L" for offset in offsets)
    return partitioned.selectExpr(
        f"{name} + array({literals})[_range] AS {name}", *rows.columns
    )


def bucket_by_range(
    rows: DataFrame, order: Sequence[str], bucket_size: int
) -> tuple[DataFrame, int]:
    """Assign rows to range buckets of about ``bucket_size`` rows each.

    Returns the rows with a zero-based bucket ID in ``stretch``, and the number of buckets. The
    boundaries are sampled once and embedded in the plan, so bucket IDs are stable across
    recomputation without materialising or shuffling the rows.
    """
    row_count = rows.count()
    if row_count <= bucket_size:
        return rows.withColumn("stretch", F.lit(0)), 1
    num_buckets = -(-row_count // bucket_size)
    keys = rows.select(*order)
    sample_df = keys.sample(
        min(1.0, _SAMPLES_PER_BUCKET * num_buckets / row_count), seed=0
    )
    sample = sample_df.repartition(1).sortWithinPartitions(*order).collect()
    splits = (sample[len(sample) * i // num_buckets] for i in range(1, num_buckets))
    bounds = F.array(
        [
            F.struct([F.lit(row[c]).cast(dtype).alias(c) for c, dtype in keys.dtypes])
            for row in splits
        ]
    )
    # Binary search over the boundaries, resolving one bit of the bucket ID per step.
    rows = rows.withColumn("stretch", F.lit(0))
    for bit in reversed(range((num_buckets - 1).bit_length())):
        candidate = F.col("stretch") + (1 << bit)
        meets_bound = F.struct(*order) >= F.get(bounds, candidate - 1)
        rows = rows.withColumn(
            "stretch", F.when(meets_bound, candidate).otherwise(F.col("stretch"))
        )
    return rows, num_buckets


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, ranked in ``rank_no``.

    For ``top_n`` up to 1000, Spark also applies the limit before the shuffle, so each task shuffles
    at most ``top_n`` rows per group.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank_no", rank).filter(f"rank_no <= {top_n}")


def latest_per_group(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the latest row per group using partial aggregation. ``order`` must have no ties."""
    value_cols = [name for name in rows.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    return rows.groupBy(*keys).agg(latest).select(*keys, "_latest.*")


def split_into_batches(
    rows: DataFrame, id_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into ``num_batches`` ascending, equal-width ID ranges; empty input returns []."""
    min_id, max_id = rows.select(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return []
    bounds = [
        min_id + (max_id + 1 - min_id) * i // num_batches
        for i in range(num_batches + 1)
    ]
    return [
        rows.filter(F.col(id_col).between(start, stop - 1))
        for start, stop in pairwise(bounds)
    ]


def _hot_threshold(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(HOT_GROUP_ROWS_KEY, str(_DEFAULT_HOT_GROUP_ROWS))
    )


def _find_hot_groups(rows: DataFrame, group_hash: Column) -> dict[int, int]:
    """Return row counts by hash for the largest groups above ``spark.cardflow.hotGroupRows``."""
    group_sizes = (
        rows.groupBy(group_hash).count().filter(f"count > {_hot_threshold(rows)}")
    )
    return dict(group_sizes.orderBy(F.desc("count")).take(_MAX_HOT_GROUPS))


def _assign_ranges(rows: DataFrame, row_count: int, order: Sequence[str]) -> DataFrame:
    """Add the partition ID as ``_range``, materialising it to pin the sampled range boundaries."""
    target_ranges = 1 + _RANGES_AT_THRESHOLD * row_count // _hot_threshold(rows)
    max_ranges = _RANGES_PER_TASK * get_shuffle_partitions(rows.sparkSession)
    partitioned = rows.repartitionByRange(min(target_ranges, max_ranges), *order)
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))


def _prefix_scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Measures,
    maxima: Measures,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return rows.withColumns(
        {
            name: F.coalesce(F.sum(value).over(window), F.lit(0))
            for name, value in sums.items()
        }
        | {name: F.max(value).over(window) for name, value in maxima.items()}
    )


def _prefix_scan_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Measures,
    maxima: Measures,
) -> DataFrame:
    range_keys = [*keys, "_range"]
    range_totals = rows.groupBy(*range_keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items()),
        *(F.max(value).alias(name) for name, value in maxima.items()),
    )
    offset_cols = {name: f"_carried_{name}" for name in (*sums, *maxima)}
    offsets = _prefix_scan(
        range_totals,
        keys,
        ["_range"],
        {offset_cols[name]: F.col(name) for name in sums},
        {offset_cols[name]: F.col(name) for name in maxima},
    ).drop(*offset_cols)
    # Safe to broadcast: there are fewer offset rows than ranges plus hot groups, at any input size.
    scanned = lookup_join(
        _prefix_scan(rows, range_keys, order, sums, maxima),
        F.broadcast(offsets),
        range_keys,
    )
    return scanned.withColumns(
        {name: F.col(name) + F.col(offset_cols[name]) for name in sums}
        | {name: F.greatest(name, offset_cols[name]) for name in maxima}
    ).drop("_range", *offset_cols.values())
