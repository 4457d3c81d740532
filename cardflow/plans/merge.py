"""Compact each month's small warehouse loads into a few large files."""

from collections import Counter
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.functions.dates import month_start
from cardflow.functions.money import money_as_double
from cardflow.operators.evaluation import assert_rows
from cardflow.schemas import WAREHOUSE_NAMES
from cardflow.session import get_shuffle_partitions
from cardflow.sources import storage
from cardflow.sources.tables import read_warehouse
from cardflow.sources.warehouse import (
    PARTITION_COLUMNS,
    SORT_COLUMNS,
    Warehouse,
    batch_of,
    month_of,
)

ROWS_PER_FILE = 5_000_000


class StagedMerge(NamedTuple):
    number: int
    folders: list[str]


def merge_loads(
    warehouse: Warehouse, month: date | None = None, rows_per_file: int = ROWS_PER_FILE
) -> list[str]:
    """Compact the loads of one month, or of all months if ``month`` is None.

    Readers always see each row exactly once, and a run can be safely interrupted at any point.
    Merged loads are still tracked as loaded. Returns the superseded folders that remain in storage:
    they are deleted only in a working copy, and otherwise left to the owner's retention job.
    """
    if staged := stage_merge(warehouse, month, rows_per_file):
        warehouse.publish_merge(*staged)
    superseded_paths = (
        f"{warehouse.path}/{folder}" for folder in warehouse.superseded()
    )
    return storage.delete_scratch_paths(warehouse.spark, superseded_paths)


def stage_merge(
    warehouse: Warehouse, month: date | None = None, rows_per_file: int = ROWS_PER_FILE
) -> StagedMerge | None:
    """Stage and verify compacted files for months with an unmerged load and more than one file."""
    warehouse.rewrite.finish()
    file_counts = warehouse.file_counts()
    files_per_month = _count_files_per_month(file_counts)
    months = {month_of(folder) for folder in file_counts if batch_of(folder) >= 0}
    months = {
        m
        for m in months
        if files_per_month[m] > 1 and (not month or m == month.replace(day=1))
    }
    if not months:
        return None
    source_df = warehouse.in_months_of(months).drop("batch_no")
    merge_no, staged_df = warehouse.stage_merge(
        _repartition_into_files(source_df, files_per_month, rows_per_file)
    )
    _verify(source_df, staged_df.select(source_df.columns))
    return StagedMerge(
        merge_no, [folder for folder in file_counts if month_of(folder) in months]
    )


def warehouse_load_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate compacting daily loads with an interrupted run, a successful run and a no-op run.

    Returns the final table, with each month's load count and its file counts before and after.
    """
    warehouse = _copy_as_daily_loads(read_warehouse(spark, data_dir))
    files_before = _count_files_per_month(warehouse.file_counts())
    stage_merge(warehouse)
    for _ in range(2):
        merge_loads(Warehouse(spark, warehouse.path))
    files_after = _count_files_per_month(warehouse.file_counts(superseded_too=True))

    file_counts = spark.createDataFrame(
        [(month, files_before[month], files_after[month]) for month in files_before],
        "month_start date, files_before bigint, files_after bigint",
    )
    transactions = warehouse.read()
    load_counts = transactions.groupBy("month_start").agg(
        F.count_distinct("txn_date").alias("loads")
    )
    monthly_stats = load_counts.join(file_counts, "month_start")
    result_df = transactions.join(F.broadcast(monthly_stats), "month_start")
    return money_as_double(
        result_df.select("transaction_id", *WAREHOUSE_NAMES, *monthly_stats.columns)
    )


def _count_files_per_month(file_counts: Counter) -> Counter:
    return Counter(map(month_of, file_counts.elements()))


def _repartition_into_files(
    df: DataFrame, max_files_per_month: Counter, rows_per_file: int
) -> DataFrame:
    """Repartition each month by date into evenly sized files. A large day can span several files."""
    month_window = Window.partitionBy("month_start")
    max_files_map = F.create_map(
        *(F.lit(value) for pair in max_files_per_month.items() for value in pair)
    )
    month_row_count = F.sum("count").over(month_window)
    num_files = F.least(
        F.ceil(month_row_count / rows_per_file), max_files_map[F.col("month_start")]
    )
    daily_counts = (
        df.groupBy("month_start", "txn_date")
        .count()
        .select(
            "txn_date",
            "count",
            (
                F.sum("count").over(month_window.orderBy("txn_date")) - F.col("count")
            ).alias("earlier"),
            F.ceil(month_row_count / num_files).alias("file_rows"),
        )
    )
    file_no = F.expr("(earlier + pmod(xxhash64(transaction_id), count)) div file_rows")
    repartitioned_df = df.join(F.broadcast(daily_counts), "txn_date").repartition(
        "month_start", file_no
    )
    return repartitioned_df.select(df.columns).sortWithinPartitions(*SORT_COLUMNS)


def _verify(source_df: DataFrame, staged_df: DataFrame) -> None:
    """Fail unless each month's row count and checksum (sum of row hashes) match the source."""

    def compute_signed_hashes(df: DataFrame, sign: int) -> DataFrame:
        row_hash = F.xxhash64(F.to_json(F.struct("*"))).cast("decimal(20,0)")
        return df.select("month_start", F.lit(sign), row_hash * sign)

    hashes = (
        compute_signed_hashes(staged_df, 1)
        .union(compute_signed_hashes(source_df, -1))
        .toDF("month", "rows", "digest")
    )
    diffs = hashes.groupBy("month").agg(
        F.sum("rows").alias("rows"), F.sum("digest").alias("digest")
    )
    assert_rows(
        diffs, "rows = 0 AND digest = 0", "the merged rows differ from the loads"
    ).collect()


def _copy_as_daily_loads(transactions: DataFrame) -> Warehouse:
    """Create a working copy of the warehouse with one load per date, written in a single job."""
    spark = transactions.sparkSession
    warehouse = Warehouse(spark, storage.scratch_folder(spark, "warehouse"))
    load_no = F.datediff("txn_date", F.lit("0001-01-01")).cast("long")
    df = transactions.withColumns(
        {"load_no": load_no, "month_start": month_start("txn_date")}
    )
    df = df.to(StructType.fromDDL(warehouse.schema)).withColumn("batch_no", load_no)
    repartitioned_df = df.repartitionByRange(
        get_shuffle_partitions(spark), "batch_no", "transaction_id"
    )
    repartitioned_df.write.mode("append").partitionBy(*PARTITION_COLUMNS).parquet(
        warehouse.path
    )
    load_paths = storage.glob(spark, f"{warehouse.path}/batch_no=*")
    storage.parallel_map(partial(storage.mark_complete, spark), load_paths)
    return warehouse
