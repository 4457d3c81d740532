"""Parquet I/O for a data folder's input tables and for job-managed tables."""

import json
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.schemas import TABLE_SCHEMAS
from cardflow.sources import storage

# Keep staged files small to balance the tasks that copy them into the table.
_STAGED_FILE_ROWS = 250_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the input tables in :data:`cardflow.schemas.TABLE_SCHEMAS`."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "warehouse_transactions")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "card_transactions")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame that the optimizer recognizes as empty."""
    return spark.range(1).to(StructType.fromDDL(schema)).limit(0)


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a table with columns in schema order, or return an empty DataFrame if it is missing."""
    if not storage.exists(spark, path):
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).parquet(path).to(StructType.fromDDL(schema))


def replace_table(
    rows: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back."""
    _rebalance_partitions(rows, partition_by).write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).partitionBy(*partition_by).parquet(path)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_partitions(rows: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite)."""
    rows.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(*partition_by).parquet(path)


def _rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by partition columns to avoid small files. Spark splits skewed partitions."""
    return rows.hint("rebalance", *partition_by) if partition_by else rows


def partition_name(partition_by: Sequence[str]) -> Column:
    """Build each row's relative partition path from numeric or date partition columns."""
    return F.concat_ws(
        "/", *(F.concat(F.lit(f"{name}="), name) for name in partition_by)
    )


class PartitionRewrite:
    """A crash-safe overwrite of partitions with rows derived from their current contents.

    Spark deletes a partition just before moving its replacement into place. To avoid data loss,
    the new rows are staged first, so that :meth:`finish` can resume an interrupted rewrite. An
    unpartitioned table is rewritten in full.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        layout_fn: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._arrange = layout_fn or partial(
            _rebalance_partitions, partition_by=partition_by
        )
        self.staging = f"{path}/_rewrite/rows" if partition_by else f"{path}_rewrite"
        self._marks = f"{self.staging}/_partitions.json"
        self._applied = f"{self.staging}/_applied"

    def change(
        self,
        existing: DataFrame,
        changes: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Transform and rewrite only the partitions of ``existing`` that appear in ``changes``."""
        partition_path = partition_name(self._partition_by)
        # Safe to collect: one row per affected partition, a list Spark's own commit also holds.
        if affected := [
            row[0] for row in changes.select(partition_path).distinct().collect()
        ]:
            self.apply(
                transform(existing.filter(partition_path.isin(affected))), affected
            )

    def apply(self, rows: DataFrame, partitions: Sequence[str] = ()) -> None:
        """Overwrite the partitions in ``rows`` and empty any others listed in ``partitions``."""
        markers = {
            name: storage.is_complete(self._spark, self._folder(name))
            for name in partitions
        }
        writer = storage.success_marker_writer(rows, complete=False)
        writer.option("maxRecordsPerFile", _STAGED_FILE_ROWS).parquet(self.staging)
        storage.write_bytes(self._spark, self._marks, json.dumps(markers).encode())
        storage.mark_complete(self._spark, self.staging)
        self._move_in(
            self._spark.read.schema(rows.schema).parquet(self.staging), markers
        )

    def finish(self) -> None:
        """Resume any interrupted rewrite. Call this before reading the input of the next one."""
        is_staged = storage.is_complete(self._spark, self.staging)
        if is_staged and not storage.exists(self._spark, self._applied):
            markers = json.loads(storage.read_bytes(self._spark, self._marks))
            self._move_in(self._spark.read.parquet(self.staging), markers)

    def _move_in(self, rows: DataFrame, markers: dict[str, bool]) -> None:
        """Commit staged rows and restore ``_SUCCESS`` in the partitions flagged in ``markers``."""
        self._replace(rows, list(markers))
        for name, was_complete in markers.items():
            if was_complete:
                storage.mark_complete(self._spark, self._folder(name))
        storage.make_folder(self._spark, self._applied)

    def _replace(self, rows: DataFrame, partitions: Sequence[str]) -> None:
        replace_partitions(self._arrange(rows), self._path, self._partition_by)
        if partitions and self._partition_by:
            non_empty = (
                rows.select(partition_name(self._partition_by)).distinct().collect()
            )
            for name in set(partitions).difference(row[0] for row in non_empty):
                empty_df = rows.drop(*self._partition_by).limit(0)
                storage.success_marker_writer(empty_df, complete=False).parquet(
                    self._folder(name)
                )

    def _folder(self, partition: str) -> str:
        return f"{self._path}/{partition}"


class SortedPartitionRewrite(PartitionRewrite):
    """A partition rewrite for large tables that sorts each output file by ``order``.

    A scan assigns the largest files to the same few tasks. The only shuffle therefore runs before
    staging, so all tasks share that write and the commit only needs to sort within partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str],
        order: Sequence[str],
    ):
        columns = list(dict.fromkeys([*partition_by, *order]))
        super().__init__(
            spark, path, partition_by, lambda rows: rows.sortWithinPartitions(columns)
        )

    def apply(self, rows: DataFrame, partitions: Sequence[str] = ()) -> None:
        super().apply(_rebalance_partitions(rows, self._partition_by), partitions)


class BatchTable:
    """A table written in numbered batches, with one folder per batch.

    Readers see only complete batches. Writes are idempotent: reusing a batch number overwrites
    that batch, so retrying a failed job creates no duplicates.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = list(partition_by)

    def numbers(self) -> list[int]:
        """Return the numbers of the complete batches in ascending order."""
        folders = storage.list_complete_folders(self.spark, self._folder("*"))
        return sorted(int(folder.rpartition("=")[2]) for folder in folders)

    def next_number(self) -> int:
        return max(self.numbers(), default=-1) + 1

    def reserve(self, batch_no: int) -> None:
        """Reserve a batch number by creating its folder, which other jobs can see."""
        storage.make_folder(self.spark, self._folder(batch_no))

    def has(self, batch_no: int) -> bool:
        return storage.is_complete(self.spark, self._folder(batch_no))

    def write(self, batch_no: int, rows: DataFrame) -> None:
        writer = storage.success_marker_writer(rows.to(StructType.fromDDL(self.schema)))
        writer.option("partitionOverwriteMode", "static").partitionBy(
            *self.partition_by
        ).parquet(self._folder(batch_no))

    def read(self, numbers: Iterable[int] | None = None) -> DataFrame:
        """Read the complete batches in ``numbers`` (default: all), with a ``batch_no`` column."""
        selected = (
            self.numbers()
            if numbers is None
            else sorted(set(numbers) & set(self.numbers()))
        )
        schema = f"{self.schema}, batch_no bigint"
        if not selected:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, selected))

    def _folder(self, batch_no: int | str) -> str:
        return f"{self.path}/batch_no={batch_no}"
