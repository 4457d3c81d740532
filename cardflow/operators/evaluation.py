"""Helpers for expression evaluation, code generation and runtime assertions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is evaluated once per row, regardless of how many filters reference it.

    Catalyst's predicate pushdown inlines a projected expression into every filter condition that
    uses it. Generator output cannot be inlined.
    """
    return df.select("*", F.explode(F.array(expr)).alias(name))


def isolate_codegen(column: Column) -> Column:
    """Exclude the enclosing projection from whole-stage codegen, leaving the value unchanged.

    Spark fuses a stage into one method, and the JVM does not JIT-compile methods over 8000 bytes.
    A projection containing a lambda is split into small methods instead, under any session config.
    """
    return F.transform(F.array(column), lambda x: x)[0]


def assert_rows(df: DataFrame, condition: str, error_prefix: str) -> DataFrame:
    """Add a lazy assertion that fails the job when an evaluated row violates ``condition``."""
    message = F.concat(F.lit(f"{error_prefix}: "), F.to_json(F.struct(*df.columns)))
    return df.filter(F.assert_true(F.expr(condition), message).isNull())
