"""Restore missing warehouse rows from the daily archives with their original IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import month_start
from cardflow.functions.money import money_as_double, total
from cardflow.operators.evaluation import assert_rows
from cardflow.operators.joins import lookup_join
from cardflow.operators.validation import IS_VALID, accepted, validate_records
from cardflow.plans.close import NightlyClose
from cardflow.plans.close_runs import on_warehouse_copy
from cardflow.sources.landing import CapturedLanding
from cardflow.sources.storage import materialize
from cardflow.sources.warehouse import assign_sequential_ids
from cardflow.sources.working_copy import WorkingCopy


def restore(nightly: NightlyClose, relocated_df: DataFrame | None = None) -> DataFrame:
    """Reconcile the warehouse with the archives, restore missing rows and return a daily report.

    Each load assigned IDs to its valid records in file and line order, starting from the first ID
    saved in its status, so numbering the archived records the same way reproduces the original IDs.
    ``relocated_df`` holds rows deliberately moved out of the warehouse, such as confirmed fraud;
    they count as found. The run fails if a day still does not reconcile, or if its archive no
    longer matches what was loaded, for example after an erasure.
    """
    warehouse = nightly.warehouse

    def read_existing_rows() -> DataFrame:
        columns = ["ingest_date", "transaction_id", "amount_usd", "amount_vnd"]
        df = warehouse.read_for_update().select(columns)
        df = df if relocated_df is None else df.union(relocated_df.select(columns))
        return df.filter("ingest_date IS NOT NULL")

    records = validate_records(nightly.archive.records())
    existing_counts = (
        read_existing_rows().groupBy("ingest_date").agg(F.count("*").alias("found"))
    )
    daily_counts = materialize(
        records.groupBy("ingest_date")
        .agg(
            F.count("*").alias("archived"), F.expr(f"count_if({IS_VALID}) AS expected")
        )
        .join(existing_counts, "ingest_date", "left")
        .fillna(0, "found")
    )
    if incomplete_dates := [
        row.ingest_date for row in daily_counts.filter("found < expected").collect()
    ]:
        expected_df = _with_original_ids(
            nightly, validate_records(nightly.archive.records(incomplete_dates))
        )
        existing_df = read_existing_rows().filter(
            F.col("ingest_date").isin(incomplete_dates)
        )
        missing_df = expected_df.join(existing_df, "transaction_id", "left_anti")
        warehouse.put_back(materialize(missing_df.select(warehouse.read().columns)))

    final_stats = (
        read_existing_rows()
        .groupBy("ingest_date")
        .agg(
            F.count("*").alias("restored"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            total("amount_usd").alias("total_usd"),
            total("amount_vnd").alias("total_vnd"),
        )
    )
    total_columns = ["restored", "total_usd", "total_vnd"]
    report = daily_counts.join(final_stats, "ingest_date", "left").fillna(
        0, total_columns
    )
    report = report.withColumn("restored", F.col("restored") - F.col("found"))
    return materialize(
        assert_rows(report, "expected = found + restored", "the day does not balance")
    )


def restore_from_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate data loss: close all days, delete rows ingested on odd days, and restore them."""
    nightly = on_warehouse_copy(WorkingCopy(CapturedLanding(spark, data_dir)), data_dir)
    nightly.close()
    rows_to_delete = nightly.warehouse.read_for_update().filter(
        "day(ingest_date) % 2 = 1"
    )
    nightly.warehouse.exchange(rows_to_delete, rows_to_delete.limit(0))
    return money_as_double(restore(nightly))


def _with_original_ids(nightly: NightlyClose, records: DataFrame) -> DataFrame:
    """Return the valid archived records with their original IDs and partition columns."""
    loaded_files = nightly.loaded_files()
    valid_df = materialize(
        lookup_join(accepted(records), loaded_files, ["file_id"], "inner")
    )
    row_counts = valid_df.groupBy("ingest_date", "load_no", "loaded").count()
    assert_rows(
        row_counts, "count = loaded", "the archive is not what was loaded"
    ).collect()
    partition_exprs = {
        "batch_no": F.col("load_no"),
        "month_start": month_start("txn_date"),
    }
    return assign_sequential_ids(valid_df).withColumns(partition_exprs)
