"""Exact quantiles for groups of any size. Spark's built-ins buffer a group's values in one task."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardflow.operators.joins import lookup_join
from cardflow.operators.ordered import with_preceding_aggregates


def exact_quantiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
) -> DataFrame:
    """Return, per group, the smallest value whose empirical CDF reaches each probability.

    ``histogram`` has one row per group and value, with its ``count``, and is evaluated more than
    once. The result has a column per name in ``probabilities`` and the group's row count in ``size``.
    """
    sizes = histogram.groupBy(*keys).agg(F.sum("count").alias("size"))
    cumulative = with_preceding_aggregates(
        histogram, keys, [value_col], sums={"below": F.col("count")}
    )
    quantiles = [
        f"min({value_col}) FILTER ("
        f"WHERE (below + count) * {prob.denominator} >= size * {prob.numerator}) AS {name}"
        for name, prob in probabilities.items()
    ]
    return (
        lookup_join(cumulative, sizes, keys, "inner")
        .groupBy(*keys, "size")
        .agg(*map(F.expr, quantiles))
    )
