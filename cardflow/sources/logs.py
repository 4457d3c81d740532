"""Log tables that jobs append to in batches without rewriting existing data.

Tables are partitioned by day, so the cost of a batch depends on the partitions it touches rather
than on how long the job has been running. Compaction merges a day's batches into one, which
readers use in place of the originals.
"""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardflow.operators.ordered import latest_per_group
from cardflow.sources import storage
from cardflow.sources.tables import empty_dataframe, replace_partitions

COMPACT_AFTER_KEY = "spark.cardflow.compactAfterBatches"
_DEFAULT_COMPACT_AFTER = 20

# Times are epoch microseconds, so time filters can always use Parquet statistics.
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_DAY = 1440 * MICROS_PER_MINUTE


class Span(NamedTuple):
    """An inclusive time range, unbounded by default."""

    since: int = -(2**63) + 1
    until: int = 2**63 - 1

    def widened(self, margin: int) -> "Span":
        return Span(self.since - margin, self.until + margin)


ALL_TIME = Span()


class _DayPartition(NamedTuple):
    """A day partition's folders: its latest compaction, if any, and all subsequent batches."""

    number: int
    compacted: list[str]
    batches: list[str]


class DayPartitionedLog:
    """A log partitioned by the day of the SQL expression ``time_expr``.

    Replaying a batch overwrites its rows. ``compact_fn`` selects the rows to retain when batches
    are compacted (all by default). Retained rows take the last compacted batch's number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        time_expr: str,
        compact_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._time = time_expr
        self._fold = compact_fn

    def add(self, batch_no: int, df: DataFrame) -> None:
        day = f"({self._time} - pmod({self._time}, {MICROS_PER_DAY})) div {MICROS_PER_DAY} AS day"
        typed_df = df.to(StructType.fromDDL(self._schema))
        batch_df = typed_df.selectExpr("*", day, f"{batch_no} AS batch_no")
        replace_partitions(batch_df, self._path, ["day", "batch_no"])

    def read(self, span: Span = ALL_TIME, before: int | None = None) -> DataFrame:
        """Read rows in ``span`` with ``batch_no``, limited to batches below ``before`` if set."""
        df = self._rows(self._days(span, before))
        return df.filter(f"{self._time} BETWEEN {span.since} AND {span.until}")

    def compact(
        self, before: int, span: Span = ALL_TIME, at_least: int = 2
    ) -> list[str]:
        """Compact each day with ``at_least`` or more uncompacted batches below ``before``.

        Compacted batches must not be replayed. Return the superseded folders that were not deleted.
        """
        undeleted_paths = []
        for day in self._days(span, before):
            if len(day.batches) >= at_least:
                last_batch_no = max(map(_parse_folder_number, day.batches))
                df = self._fold(self._rows([day])).drop("batch_no").hint("rebalance")
                writer = storage.success_marker_writer(
                    df.sortWithinPartitions(F.expr(self._time))
                )
                writer.parquet(
                    f"{self._path}/_compacted/day={day.number}/batch_no={last_batch_no}"
                )
                undeleted_paths += storage.delete_scratch_paths(
                    self._spark, day.compacted + day.batches
                )
        return undeleted_paths

    def _days(self, span: Span, before: int | None) -> list[_DayPartition]:
        def get_prior_batches(folders: list[str]) -> list[str]:
            eligible = (
                folder
                for folder in folders
                if before is None or _parse_folder_number(folder) < before
            )
            return sorted(eligible, key=_parse_folder_number)

        partitions = []
        for day_no in map(
            _parse_folder_number, storage.glob(self._spark, f"{self._path}/day=*")
        ):
            if span.since // MICROS_PER_DAY <= day_no <= span.until // MICROS_PER_DAY:
                pattern = f"{self._path}/_compacted/day={day_no}/*"
                compacted = get_prior_batches(
                    storage.list_complete_folders(self._spark, pattern)
                )[-1:]
                compacted_batch_no = (
                    _parse_folder_number(compacted[0]) if compacted else -1
                )
                batches = get_prior_batches(
                    storage.glob(self._spark, f"{self._path}/day={day_no}/batch*")
                )
                partitions.append(
                    _DayPartition(
                        day_no,
                        compacted,
                        [
                            f
                            for f in batches
                            if _parse_folder_number(f) > compacted_batch_no
                        ],
                    )
                )
        return partitions

    def _rows(self, partitions: list[_DayPartition]) -> DataFrame:
        df = empty_dataframe(
            self._spark, f"{self._schema}, day bigint, batch_no bigint"
        )
        for base_path, folders in (
            (
                f"{self._path}/_compacted",
                [folder for day in partitions for folder in day.compacted],
            ),
            (self._path, [folder for day in partitions for folder in day.batches]),
        ):
            if folders:
                reader = self._spark.read.schema(df.schema).option(
                    "basePath", base_path
                )
                df = df.union(reader.parquet(*folders))
        return df.drop("day")


class ChangeLog:
    """A keyed table stored as batches of upserts and tombstones. Reads use the latest per key.

    ``time_expr`` must be non-decreasing across successive versions of a row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        time_expr: str = "0L",
    ):
        self._spark = spark
        self._latest = partial(latest_per_group, keys=list(keys), order=["batch_no"])
        self._changes = DayPartitionedLog(
            spark, path, f"{schema}, standing boolean", time_expr, self._latest
        )
        self._columns = StructType.fromDDL(schema).names

    def upsert(self, batch_no: int, df: DataFrame) -> None:
        self._changes.add(batch_no, self._marked(df, standing=True))

    def replace(self, batch_no: int, old_df: DataFrame, new_df: DataFrame) -> None:
        """Upsert ``new_df`` and write tombstones for keys that appear only in ``old_df``."""
        versions = self._marked(old_df, standing=False).union(
            self._marked(new_df, standing=True)
        )
        self._changes.add(batch_no, self._latest(versions, order=["standing"]))

    def read(self, span: Span = ALL_TIME, before: int | None = None) -> DataFrame:
        """Read the non-deleted rows in ``span``, as of now or just prior to batch ``before``."""
        latest_df = self._latest(self._changes.read(span, before))
        return latest_df.filter("standing").select(*self._columns)

    def before(self, batch_no: int, span: Span = ALL_TIME) -> DataFrame:
        """Return the table state prior to ``batch_no``, for use by that batch's writer.

        Days with at least ``spark.cardflow.compactAfterBatches`` batches are compacted first, so
        superseded versions do not accumulate in the data each batch reads.
        """
        threshold = int(
            self._spark.conf.get(COMPACT_AFTER_KEY, str(_DEFAULT_COMPACT_AFTER))
        )
        self._changes.compact(batch_no, span, at_least=threshold)
        return self.read(span, before=batch_no)

    def compact(self, before: int) -> list[str]:
        return self._changes.compact(before)

    def _marked(self, df: DataFrame, standing: bool) -> DataFrame:
        return df.select(*self._columns, F.lit(standing).alias("standing"))


def _parse_folder_number(folder: str) -> int:
    return int(folder.rpartition("=")[2])
