"""Apply user erasure requests to every store and verify the deletion with row counts."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.money import total
from cardflow.functions.text import strict_cast
from cardflow.operators.deliveries import CARDS, HOLDERS
from cardflow.operators.evaluation import assert_rows
from cardflow.operators.joins import broadcast_if_small
from cardflow.plans.close_runs import on_warehouse_copy
from cardflow.session import run_concurrently
from cardflow.sources import storage
from cardflow.sources.archive import Archive
from cardflow.sources.landing import CapturedLanding
from cardflow.sources.tables import (
    BatchTable,
    PartitionRewrite,
    read_stored,
    read_table,
    replace_table,
)
from cardflow.sources.warehouse import Quarantine, Warehouse

_RECEIPT_SCHEMA = (
    "request_id bigint, user_id bigint, requested_on date, erased map<string, bigint>"
)

# Other tables under the storage root that contain user data, mapped to their partition columns.
_ADDITIONAL_TABLES = {
    **{
        name + suffix: []
        for name in ("users", "cards")
        for suffix in ("", "_unkeyed", "_malformed")
    },
    "summary/users": ["period", "period_start"],
    "fraud/moves": ["batch_no"],
    "fraud/transactions": ["day", "batch_no"],
    "fraud/transactions/_compacted": ["day", "batch_no"],
}


class ErasableStore(NamedTuple):
    """An erasure target: a reader of all its files, a partition rewriter and a user ID column."""

    name: str
    read: Callable[[], DataFrame]
    rewrite: PartitionRewrite
    user: Callable[[], Column] = partial(F.col, "user_id")


class _ArchiveRewrite(PartitionRewrite):
    def __init__(self, spark: SparkSession, archive: Archive):
        super().__init__(spark, archive.root, ["ingest_date"])
        self._archive = archive

    def _replace(self, df: DataFrame, partitions: Sequence[str]) -> None:
        def replace_partition(partition: str) -> None:
            ingest_date = date.fromisoformat(partition.partition("=")[2])
            self._archive.replace_day(
                ingest_date, df.filter(F.col("ingest_date") == ingest_date)
            )

        # Daily partitions have few files, so serial rewrites would leave most of the cluster idle.
        run_concurrently(
            self._spark, (partial(replace_partition, name) for name in partitions)
        )


def discover_stores(spark: SparkSession, root: str) -> list[ErasableStore]:
    """Return the warehouse, archive, quarantine and any additional tables under ``root``.

    Raises if an interrupted job left partial output. That output cannot be scanned, so the job
    must be completed first.
    """
    temp_dirs = "{_temporary,.spark-staging*}"
    patterns = [
        f"*/{temp_dirs}",
        f"*/*/{temp_dirs}",
        f"*/*/*/{temp_dirs}",
        "archive/_staging/*/*/part-*",
    ]
    if uncommitted_paths := [
        path for p in patterns for path in storage.glob(spark, f"{root}/{p}")
    ]:
        raise RuntimeError(
            f"finish the job that left {uncommitted_paths[0]} before erasing"
        )

    def make_full_reader(table: BatchTable) -> Callable[[], DataFrame]:
        return partial(
            read_stored, spark, table.path, f"{table.schema}, batch_no bigint"
        )

    warehouse = Warehouse(spark, f"{root}/warehouse")
    warehouse.read_for_update()
    quarantine = Quarantine(spark, f"{root}/quarantine")
    archive = Archive(spark, f"{root}/archive")
    quarantine_rewrite = PartitionRewrite(spark, quarantine.path, ["batch_no"])
    stores = [
        ErasableStore("warehouse", make_full_reader(warehouse), warehouse.rewrite),
        ErasableStore("quarantine", make_full_reader(quarantine), quarantine_rewrite),
        ErasableStore(
            "archive", archive.rows, _ArchiveRewrite(spark, archive), _archived_user_id
        ),
    ]
    for name, partition_by in _ADDITIONAL_TABLES.items():
        path = f"{root}/{name}"
        (rewrite := PartitionRewrite(spark, path, partition_by)).finish()
        partition_glob = "/".join([path, *(f"{column}=*" for column in partition_by)])
        if storage.glob(spark, f"{partition_glob}/part-*"):
            read = partial(spark.read.option("basePath", path).parquet, partition_glob)
            stores.append(ErasableStore(name, read, rewrite))
    return stores


def erase_users(
    requests: DataFrame, stores: Sequence[ErasableStore], receipts_path: str
) -> DataFrame:
    """Delete the requesting users' rows; return before and after row counts per store and user.

    Only partitions containing those rows are rewritten, including any superseded by a merge. The
    run fails if any such rows remain in the stores or their staging copies. Each request gets a
    receipt with the number of rows this run deleted from each store.
    """
    spark = requests.sparkSession
    requested_ids = (
        requests.filter("user_id IS NOT NULL")
        .selectExpr("user_id AS asking")
        .distinct()
    )
    requested_ids = broadcast_if_small(storage.materialize(requested_ids))
    for store in stores:
        store.rewrite.finish()
    counts_before = storage.materialize(_count_rows_per_user(stores, "rows_before"))
    for store in stores:
        df = store.read()
        join_condition = store.user() == F.col("asking")
        erase = partial(
            DataFrame.join, other=requested_ids, on=join_condition, how="left_anti"
        )
        store.rewrite.change(
            df, df.join(requested_ids, join_condition, "left_semi"), erase
        )

    staged_stores = [
        store._replace(
            name=f"{store.name} (staged)", read=partial(spark.read.parquet, path)
        )
        for store in stores
        if storage.glob(spark, f"{(path := store.rewrite.staging)}/part-*")
    ]
    counts = (
        counts_before.unionByName(
            _count_rows_per_user([*stores, *staged_stores], "rows_after"), True
        )
        .groupBy("store", "user_id")
        .agg(*(total(name).alias(name) for name in ("rows_before", "rows_after")))
        .join(requested_ids, F.col("user_id") == F.col("asking"), "left")
        .withColumn("requested", F.isnotnull("asking"))
        .select("store", "user_id", "requested", "rows_before", "rows_after")
    )
    verified = assert_rows(
        counts, "NOT requested OR rows_after = 0", "rows of an erased user are left"
    )
    report = storage.materialize(verified).filter(
        F.col("store").isin([s.name for s in stores])
    )

    erased_by_store = F.map_from_entries(
        F.sort_array(F.collect_list(F.struct("store", "rows_before")))
    )
    erased_by_user = (
        report.filter("requested")
        .groupBy("user_id")
        .agg(erased_by_store.alias("erased"))
    )
    receipts = requests.join(erased_by_user, "user_id", "left")
    receipt_table = BatchTable(spark, receipts_path, _RECEIPT_SCHEMA)
    receipts = receipts.withColumn("erased", F.expr("coalesce(erased, map())"))
    receipt_table.write(receipt_table.next_number(), receipts)
    return report


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run erasure on working copies of the five stores and return row counts for all users."""
    nightly_job = on_warehouse_copy(CapturedLanding(spark, data_dir), data_dir)
    nightly_job.close()
    for name, dimension in (("users", HOLDERS), ("cards", CARDS)):
        replace_table(
            read_table(spark, data_dir, dimension.table), f"{nightly_job.root}/{name}"
        )
    requests = read_table(spark, data_dir, "erasure_requests")
    return erase_users(
        requests,
        discover_stores(spark, nightly_job.root),
        f"{nightly_job.root}/receipts",
    )


def _archived_user_id() -> Column:
    return strict_cast(F.col("user_id"), "bigint")


def _count_rows_per_user(stores: Sequence[ErasableStore], count_col: str) -> DataFrame:
    user_id_dfs = (
        store.read().select(
            F.lit(store.name).alias("store"), store.user().alias("user_id")
        )
        for store in stores
    )
    return (
        reduce(DataFrame.union, user_id_dfs)
        .groupBy("store", "user_id")
        .agg(F.count("*").alias(count_col))
    )
