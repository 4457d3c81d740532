"""Stratified random sampling with exact sample sizes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup_join
from cardflow.sources.storage import materialize

_BUCKET_BITS = 16


def stratified_sample(
    df: DataFrame, strata: Sequence[str], id_col: str, one_in: int, seed: int
) -> DataFrame:
    """Sample 1 / ``one_in`` of each stratum, rounded up, adding ``stratum_rows`` and ``weight``.

    Selects the rows with the lowest seeded ID hashes, so the result is independent of input order.
    A histogram of the hashes identifies the candidate buckets. Only those buckets are sorted, each
    in its own window partition.
    """
    hashed = df.withColumn("_lot", F.xxhash64(F.lit(seed), id_col))
    bucketed = hashed.withColumn("_bucket", F.shiftright("_lot", 64 - _BUCKET_BITS))
    bucket_keys = [*strata, "_bucket"]

    stratum_window = Window.partitionBy(*strata)
    offset = F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")
    quotas = materialize(
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(
            *bucket_keys,
            F.sum("count").over(stratum_window).alias("stratum_rows"),
            offset.alias("_before"),
        )
        .withColumn("_wanted", F.expr(f"(stratum_rows + {one_in - 1}) div {one_in}"))
        .filter("_before < _wanted")
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("_lot", id_col)
    )
    return (
        lookup_join(bucketed, quotas, bucket_keys, "inner")
        .withColumn("_place", rank_in_bucket)
        .filter("_before + _place <= _wanted")
        .selectExpr(*df.columns, "stratum_rows", "stratum_rows / _wanted AS weight")
    )
