"""Cast landed records to the warehouse schema and validate them against its constraints."""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardflow.functions.dates import parse_date, valid_hh_mm_ss
from cardflow.functions.money import usd
from cardflow.functions.text import strict_cast
from cardflow.operators.evaluation import isolate_codegen
from cardflow.operators.payments import fill_defaults
from cardflow.operators.records import typed_cells
from cardflow.schemas import LANDED_FIELDS, WAREHOUSE_COLUMNS, WAREHOUSE_NAMES
from cardflow.sources.storage import materialize

MALFORMED = "malformed"
IS_VALID = "reasons = ''"

_PARSING_COLUMNS = ["malformed", "cells", "extras", "first_cell_guess"]


def violated_rules(ignore: tuple[str, ...] = ()) -> Column:
    """Return the warehouse rules a row violates, sorted and comma-separated; empty if none."""
    rules = {}
    for column in WAREHOUSE_COLUMNS:
        if column.name in ignore:
            continue
        if column.required:
            rules[f"{column.name}_null"] = f"{column.name} IS NULL"
        if column.max_length:
            rules[f"{column.name}_too_long"] = (
                f"length({column.name}) > {column.max_length}"
            )
    violation_exprs = ", ".join(
        f"if({rules[rule]}, '{rule}', NULL)" for rule in sorted(rules)
    )
    return F.expr(f"concat_ws(',', {violation_exprs})")


def validate_records(records: DataFrame) -> DataFrame:
    """Parse ``cells`` into warehouse columns and list any validation failures in ``reasons``."""
    typed = fill_defaults(records.withColumns(_warehouse_column_exprs()).drop("values"))
    return typed.withColumn(
        "reasons", F.when(F.col("malformed"), MALFORMED).otherwise(violated_rules())
    )


def accepted(validated: DataFrame) -> DataFrame:
    """Return valid records in the warehouse schema, with their source metadata."""
    return validated.filter(IS_VALID).drop("line_text", "reasons", *_PARSING_COLUMNS)


def rejected(validated: DataFrame) -> DataFrame:
    """Return invalid records as raw lines, with source metadata, ``reasons`` and ``user_id``.

    Malformed records get a best-effort ``user_id`` so that user erasure can still find them.
    """
    user_id = F.coalesce("user_id", strict_cast(F.col("first_cell_guess"), "bigint"))
    invalid = validated.filter(f"NOT {IS_VALID}").withColumn("_user", user_id)
    return invalid.drop(*_PARSING_COLUMNS, *WAREHOUSE_NAMES).withColumnRenamed(
        "_user", "user_id"
    )


def materialize_validated_records(
    validated: DataFrame, keep_cells: bool = False
) -> DataFrame:
    """Materialize validated records for reuse, keeping ``line_text`` only for quarantined rows."""
    pruned = validated.withColumn(
        "line_text", F.expr(f"if({IS_VALID}, NULL, line_text)")
    )
    return materialize(pruned if keep_cells else pruned.drop("cells", "extras"))


@cache
def _warehouse_column_exprs() -> dict[str, Column]:
    column_exprs = typed_cells(LANDED_FIELDS) | {
        "txn_date": parse_date(F.col("cells.date_text")),
        "txn_time": isolate_codegen(valid_hh_mm_ss(F.col("cells.txn_time"))),
        "amount_usd": usd("cells.amount"),
    }
    return {name: column_exprs[name] for name in WAREHOUSE_NAMES}
