"""The warehouse table and the quarantine table for rejected records."""

import json
from collections import Counter
from collections.abc import Iterable, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.functions.dates import is_in_dates, month_start
from cardflow.operators.validation import accepted
from cardflow.schemas import WAREHOUSE_SCHEMA
from cardflow.sources import storage
from cardflow.sources.tables import BatchTable, SortedPartitionRewrite, partition_name

LINEAGE_COLUMNS = ["ingest_date", "file_id", "line_no"]
PARTITION_COLUMNS = ["batch_no", "month_start"]
SORT_COLUMNS = ["month_start", "txn_date", "user_id", "transaction_id"]

_LINEAGE_SCHEMA = "ingest_date date, file_id bigint, line_no bigint"

# Ids are assigned in blocks of this many lines, so that large files are processed in parallel.
# Blocks are hash-partitioned, so each task needs several blocks to avoid skew.
_BLOCK_LINES = 25_000
_TASK_ROWS = 8 * _BLOCK_LINES


class Quarantine(BatchTable):
    """Raw malformed and rejected records, with their lineage, user and rejection reasons."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{_LINEAGE_SCHEMA}, user_id bigint, reasons string, line_text string"
        super().__init__(spark, path, schema)


class Warehouse(BatchTable):
    """Transactions with ids and lineage columns, stored as one batch per load.

    Each batch is partitioned by month and sorted by date and user, enabling partition pruning and
    Parquet data skipping. Negative-numbered batches hold compacted months and list the partitions
    they replace. Empty marker folders record the loads of each ingest day and the last id of each
    load, so neither lookup needs a scan. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = (
            f"{WAREHOUSE_SCHEMA}, {_LINEAGE_SCHEMA}, load_no bigint, month_start date"
        )
        super().__init__(spark, path, schema, ["month_start"])
        self.rewrite = SortedPartitionRewrite(
            spark, path, PARTITION_COLUMNS, SORT_COLUMNS
        )

    def write(
        self, batch_no: int, rows: DataFrame, ingest_day: date | None = None
    ) -> None:
        """Write transactions that already have ids, either historical data or a daily load."""
        self._mark_days(batch_no, [ingest_day] if ingest_day else [])
        super().write(
            batch_no, _repartition_and_sort(_with_load_columns(batch_no, rows))
        )

    def load(self, batch_no: int, validated: DataFrame) -> None:
        """Assign the next sequential ids to valid records and append them, using one shuffle.

        A completed load is skipped, so it keeps its rows and ids.
        """
        if self.has(batch_no):
            return
        valid_rows = accepted(validated)
        daily_counts = dict(sorted(valid_rows.groupBy("ingest_date").count().collect()))
        self._mark_days(batch_no, daily_counts)
        *first_ids, next_id = accumulate(
            daily_counts.values(), initial=self.last_id() + 1
        )
        map_args = ", ".join(
            f"DATE '{day}', {n}L"
            for day, n in zip(daily_counts, first_ids, strict=True)
        )
        first_id = F.expr(f"map({map_args})[ingest_date]" if map_args else "0L")
        with_ids = assign_sequential_ids(
            valid_rows.withColumn("first_id", first_id), sum(daily_counts.values())
        )
        super().write(
            batch_no,
            _with_load_columns(batch_no, with_ids).sortWithinPartitions(*SORT_COLUMNS),
        )
        self._mark_last_id(batch_no, next_id - 1)

    def last_id(self) -> int:
        """Return the highest id ever stored, or 0. Only loads without an id marker are scanned."""
        markers = storage.glob(self.spark, f"{self.path}/_last_ids/*")
        last_ids = dict(
            map(int, path.rpartition("/")[2].split("_")) for path in markers
        )
        if unmarked_loads := [
            load_no for load_no in self.loads() if load_no not in last_ids
        ]:
            max_ids = (
                self.read(unmarked_loads)
                .groupBy("load_no")
                .agg(F.max("transaction_id"))
            )
            for load_no, last_id in max_ids.collect():
                self._mark_last_id(load_no, last_id)
                last_ids[load_no] = last_id
        return max(last_ids.values(), default=0)

    def loads(self) -> list[int]:
        """Return the numbers of all complete loads, including compacted ones."""
        return [batch_no for batch_no in self.numbers() if batch_no >= 0]

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the given loads (default: all), returning each row once even after compaction."""
        if numbers is None:
            rows = super().read(self._filled_batches())
        else:
            numbers = set(numbers)
            any_compacted = any(
                batch_of(folder) in numbers for folder in self.replaced()
            )
            compactions = (
                {batch_no for batch_no in self._filled_batches() if batch_no < 0}
                if any_compacted
                else ()
            )
            rows = super().read(numbers.union(compactions))
            rows = (
                rows.filter(F.col("load_no").isin(*numbers)) if any_compacted else rows
            )
        if superseded := self.superseded():
            rows = rows.filter(~partition_name(PARTITION_COLUMNS).isin(*superseded))
        return rows

    def loaded_on(self, ingest_day: date) -> DataFrame:
        """Read the rows ingested from one day's landing folder, without scanning other loads."""
        markers = storage.glob(self.spark, f"{self.path}/_days/{ingest_day}/*")
        rows = self.read(int(path.rpartition("/")[2]) for path in markers)
        return rows.filter(F.col("ingest_date") == ingest_day)

    def between(self, first_day: date, last_day: date) -> DataFrame:
        """Read the transactions in an inclusive date range, pruning other month partitions."""
        month_filter = F.col("month_start").between(first_day.replace(day=1), last_day)
        return self.read().filter(
            month_filter & F.col("txn_date").between(first_day, last_day)
        )

    def on_dates(self, days: Sequence[date]) -> DataFrame:
        """Read the transactions on the given dates, which need not be contiguous."""
        return self.in_months_of(days).filter(is_in_dates("txn_date", days))

    def in_months_of(self, days: Sequence[date]) -> DataFrame:
        return self.read().filter(
            is_in_dates("month_start", (day.replace(day=1) for day in days))
        )

    def find(
        self, first_day: date, last_day: date, user_id: int, is_fraud: str = "No"
    ) -> DataFrame:
        """Read a user's transactions in a date range that match the given fraud flag."""
        predicate = (F.col("user_id") == user_id) & (F.col("is_fraud") == is_fraud)
        return self.between(first_day, last_day).filter(predicate)

    def read_for_update(self) -> DataFrame:
        """Finish any interrupted update, then read all transactions.

        The id high-water mark is recorded first, so the ids of deleted rows are never reused.
        """
        self.rewrite.finish()
        self.last_id()
        return self.read()

    def update(self, changes: DataFrame, column: str) -> None:
        """Update one column by ``transaction_id``, rewriting only the affected partitions.

        ``changes`` must include ``batch_no`` and ``month_start`` from :meth:`read_for_update`.
        """
        new_values = changes.select("transaction_id", F.col(column).alias("_new"))

        def apply_updates(rows: DataFrame) -> DataFrame:
            joined = rows.join(new_values, "transaction_id", "left")
            return joined.withColumn(column, F.coalesce("_new", column)).drop("_new")

        self.rewrite.change(self.read(), changes, apply_updates)

    def exchange(self, to_delete: DataFrame, to_restore: DataFrame) -> None:
        """Delete rows selected from :meth:`read_for_update` and restore previously deleted rows.

        A row is restored to its original partition or, if that has been replaced, to the latest
        compacted batch for its month.
        """
        replaced = self.replaced()
        oldest_first = sorted(replaced, key=replaced.get, reverse=True)
        batch_by_month = {month_of(folder): replaced[folder] for folder in oldest_first}
        if batch_by_month:
            batch_map = F.create_map(
                *(F.lit(value) for pair in batch_by_month.items() for value in pair)
            )
            target_batch = F.when(
                partition_name(PARTITION_COLUMNS).isin(*replaced),
                batch_map[F.col("month_start")],
            )
            to_restore = to_restore.withColumn(
                "batch_no", F.coalesce(target_batch, "batch_no")
            )
        changes = to_delete.unionByName(to_restore)

        def apply_changes(rows: DataFrame) -> DataFrame:
            return rows.join(changes, "transaction_id", "left_anti").unionByName(
                to_restore
            )

        self.rewrite.change(self.read(), changes, apply_changes)

    def folders(self) -> list[str]:
        """List the partition folders as ``batch_no=.../month_start=...``."""
        paths = storage.glob(self.spark, f"{self._folder('*')}/month_start=*")
        return ["/".join(path.split("/")[-2:]) for path in paths]

    def file_counts(self, superseded_too: bool = False) -> Counter:
        """Count data files per visible partition, or in every partition if ``superseded_too``."""
        paths = storage.glob(self.spark, f"{self._folder('*')}/month_start=*/part-*")
        folders = ["/".join(path.split("/")[-3:-1]) for path in paths]
        if superseded_too:
            return Counter(folders)
        complete_batches = set(self.numbers())
        replaced = self.replaced()
        return Counter(
            f for f in folders if batch_of(f) in complete_batches and f not in replaced
        )

    def replaced(self) -> dict[str, int]:
        """Map each partition replaced by a published compaction to the compacted batch number."""
        return {
            folder: int(batch_path.rpartition("=")[2])
            for batch_path in storage.list_complete_folders(
                self.spark, self._folder("-*")
            )
            for folder in json.loads(
                storage.read_bytes(self.spark, f"{batch_path}/_replaces.json")
            )
        }

    def superseded(self) -> list[str]:
        """List the replaced partition folders that have not been deleted yet."""
        replaced = self.replaced()
        return sorted(replaced.keys() & self.folders()) if replaced else []

    def put_back(self, rows: DataFrame) -> None:
        """Restore lost rows, even if their load's entire folder is missing."""
        self.exchange(rows.limit(0), rows)
        for (load_no,) in rows.select("load_no").distinct().collect():
            storage.mark_complete(self.spark, self._folder(load_no))

    def stage_merge(self, rows: DataFrame) -> tuple[int, DataFrame]:
        """Stage a compacted batch, hidden from readers, and return its number and rows.

        ``rows`` must already be laid out for writing. Any unpublished compaction is overwritten.
        """
        batch_no = min([0, *self.numbers()]) - 1
        writer = storage.success_marker_writer(
            rows.to(StructType.fromDDL(self.schema)), complete=False
        )
        writer.option("partitionOverwriteMode", "static").partitionBy(
            "month_start"
        ).parquet(self._folder(batch_no))
        return batch_no, self.spark.read.schema(self.schema).parquet(
            self._folder(batch_no)
        )

    def publish_merge(self, batch_no: int, replaced: Sequence[str]) -> None:
        """Atomically publish a staged compaction in place of the ``replaced`` partitions."""
        manifest = json.dumps(sorted(replaced)).encode()
        storage.write_bytes(
            self.spark, f"{self._folder(batch_no)}/_replaces.json", manifest
        )
        storage.mark_complete(self.spark, self._folder(batch_no))

    def _filled_batches(self) -> set[int]:
        return set(map(batch_of, self.folders()))

    def _mark_days(self, batch_no: int, days: Iterable[date]) -> None:
        for day in days:
            storage.make_folder(self.spark, f"{self.path}/_days/{day}/{batch_no}")

    def _mark_last_id(self, batch_no: int, last_id: int) -> None:
        storage.make_folder(self.spark, f"{self.path}/_last_ids/{batch_no}_{last_id}")


def batch_of(folder: str) -> int:
    return int(folder.partition("/")[0].partition("=")[2])


def month_of(folder: str) -> date:
    return date.fromisoformat(folder.rpartition("=")[2])


def next_run_number(spark: SparkSession, root: str) -> int:
    """Return the next load number not used or reserved by any table under the store's root."""
    batch_paths = storage.glob(
        spark, f"{root}/{{warehouse,quarantine,claims}}/batch_no=*"
    )
    return max([0, *(int(path.rpartition("=")[2]) for path in batch_paths)]) + 1


def assign_sequential_ids(rows: DataFrame, row_count: int = 0) -> DataFrame:
    """Assign consecutive ids starting at each group's ``first_id``, ordered by file and line.

    A row's offset from ``first_id`` is its position in its block of lines plus the row count of the
    preceding blocks. Rows are shuffled once, and only the block counts need a group-wide sort. Pass
    ``row_count`` to scale the number of tasks with the input and keep task size bounded.
    """
    block_key = ["first_id", "file_id", "block"]
    with_blocks = rows.withColumn("block", F.expr(f"line_no div {_BLOCK_LINES}"))
    running_total = F.sum("count").over(
        Window.partitionBy("first_id").orderBy("file_id", "block")
    )
    offsets = (
        with_blocks.groupBy(*block_key)
        .count()
        .select(*block_key, (running_total - F.col("count")).alias("base"))
    )
    rank = F.row_number().over(Window.partitionBy(*block_key).orderBy("line_no"))
    transaction_id = (F.col("first_id") + F.col("base") + rank - 1).alias(
        "transaction_id"
    )
    num_tasks = -(-row_count // _TASK_ROWS)
    if num_tasks > rows.sparkSession.sparkContext.defaultParallelism:
        with_blocks = with_blocks.repartition(num_tasks, *block_key)
    return with_blocks.join(offsets, block_key).select(
        transaction_id, *rows.drop("first_id").columns
    )


def _with_load_columns(batch_no: int, rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"load_no": F.lit(batch_no), "month_start": month_start("txn_date")}
    )


def _repartition_and_sort(rows: DataFrame) -> DataFrame:
    return rows.repartitionByRange(*SORT_COLUMNS).sortWithinPartitions(*SORT_COLUMNS)
