"""The landing zone: ``transactions_ddMMyyyy`` folders containing CSV files to be loaded."""

from datetime import date
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import LOCAL_ZONE, local_date, parse_day_folder
from cardflow.operators.joins import lookup_join
from cardflow.operators.records import read_records
from cardflow.operators.validation import validate_records
from cardflow.schemas import LANDED_FIELDS, TABLE_SCHEMAS
from cardflow.sources import storage, textfiles
from cardflow.sources.files import list_entries, read_files
from cardflow.sources.tables import empty_dataframe, read_table
from cardflow.sources.textfiles import TextFiles

FOLDER_PREFIX = "transactions_"

IS_DISCOVERED = "arrival = 'discovered'"
IS_LATE = "arrival = 'late'"
IS_FILE = "arrival <> 'other'"


class LandingZone(Protocol):
    spark: SparkSession

    def listing(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """List current folder entries with the ``landed_files`` columns plus ``path``.

        The result covers the date range but may include entries outside it.
        """

    def contents(self, files: DataFrame) -> TextFiles:
        """Read the given files' lines and headers, with ``ingest_date`` on each header.

        Lines may include other files; headers are limited to the given files.
        """

    def release(self, files: DataFrame) -> None:
        """Release safely archived files. They are deleted only if this zone created them."""


def with_arrival_status(listing: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Add ``ingest_date`` (the folder date, or null if it has none) and the ``arrival`` status.

    A file is ``discovered`` if it was last modified on its folder date and ``late`` otherwise.
    Non-file entries, such as directories, are ``other``.
    """
    is_on_time = local_date(F.timestamp_millis("modified_ms"), time_zone) == F.col(
        "ingest_date"
    )
    arrival_status = (
        F.when(F.col("entry_type") != "FILE", "other")
        .when(is_on_time, "discovered")
        .otherwise("late")
    )
    entries = listing.withColumn(
        "ingest_date", parse_day_folder(FOLDER_PREFIX, F.col("folder"))
    )
    return entries.withColumn("arrival", arrival_status)


def classify_entries(
    listing: DataFrame,
    start_date: date | None = None,
    end_date: date | None = None,
    time_zone: str = LOCAL_ZONE,
) -> DataFrame:
    """Apply :func:`with_arrival_status` and keep entries of daily folders in the date range.

    Both bounds are inclusive and optional.
    """
    ingest_date = F.col("ingest_date")
    entries = with_arrival_status(listing, time_zone)
    entries = entries.filter(
        ingest_date >= start_date if start_date else ingest_date.isNotNull()
    )
    return entries.filter(ingest_date <= end_date) if end_date else entries


def list_ingest_dates(files: DataFrame) -> list[date]:
    """Return the distinct ``ingest_date`` values in ascending order."""
    return sorted(
        row.ingest_date for row in files.select("ingest_date").distinct().collect()
    )


def read_validated_records(zone: LandingZone, files: DataFrame) -> DataFrame:
    """Read the given files' records with their ``ingest_date`` and apply warehouse validation."""
    records = read_records(zone.contents(files), LANDED_FIELDS)
    return validate_records(records.filter("ingest_date IS NOT NULL"))


class CapturedLanding:
    """A landing zone backed by a data directory's ``landed_files`` and ``landed_lines`` tables."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def listing(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        entries = read_table(self.spark, self.data_dir, "landed_files")
        return entries.withColumn("path", F.concat_ws("/", "folder", "path_suffix"))

    def contents(self, files: DataFrame | None = None) -> TextFiles:
        lines, headers = textfiles.from_table(self.spark, self.data_dir, "landed_lines")
        if files is not None:
            headers = lookup_join(
                files.select("file_id", "ingest_date"), headers, ["file_id"]
            )
        return TextFiles(lines, headers)

    def release(self, files: DataFrame) -> None:
        """Do nothing: captured tables are read-only."""


class LandingFolders:
    """A landing zone on a file system, with files optionally in a ``subfolder`` for each day."""

    def __init__(self, spark: SparkSession, root: str, subfolder: str = ""):
        self.spark = spark
        self.root = root
        self._inner = f"/{subfolder.strip('/')}" if subfolder else ""
        self._depth = 2 + self._inner.count("/")
        self._pattern = f"{root}/{FOLDER_PREFIX}{'[0-9]' * 8}"

    def listing(
        self, start_date: date | None = None, end_date: date | None = None
    ) -> DataFrame:
        """List every entry in the date range with its ``path``, regardless of name or size."""
        start = (start_date or date.min).isoformat()
        end = (end_date or date.max).isoformat()
        folders = [
            folder + self._inner
            for folder in storage.glob(self.spark, self._pattern)
            if start <= f"{folder[-4:]}-{folder[-6:-4]}-{folder[-8:-6]}" <= end
        ]
        if not folders:
            return empty_dataframe(
                self.spark, f"{TABLE_SCHEMAS['landed_files']}, path string"
            )
        return list_entries(
            self.spark.createDataFrame(pa.table({"path": folders}))
        ).select(
            self._file_id().alias("file_id"),
            self._folder_name().alias("folder"),
            F.substring_index("path", "/", -1).alias("path_suffix"),
            "entry_type",
            "modified_ms",
            "size_bytes",
            "path",
        )

    def contents(self, files: DataFrame) -> TextFiles:
        return read_files(files.selectExpr("*", "size_bytes AS size", "0L AS skipped"))

    def stream(self, files_per_batch: int | None = None) -> DataFrame:
        """Stream lines from every new file, regardless of folder age; see :meth:`number_lines`.

        As in any file stream, files starting with ``_`` or ``.`` are skipped as incomplete.
        """
        # By default, Spark ignores files over a week older than the newest file it has seen.
        reader = self.spark.readStream.option("maxFileAge", "36500d")
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return textfiles.scan_lines(reader, self._pattern + self._inner)

    def number_lines(self, lines: DataFrame) -> TextFiles:
        """Number the lines in a micro-batch of whole files and add ``ingest_date`` to headers."""
        day = parse_day_folder(FOLDER_PREFIX, self._folder_name())
        return textfiles.number_lines(
            lines, self._file_id(), self._lines_skipped(), ingest_date=day
        )

    def release(self, files: DataFrame) -> None:
        """Do nothing: upstream writers own these files, and the close job never reloads them."""

    def _file_id(self) -> Column:
        return F.xxhash64(F.substring_index("path", "/", -self._depth))

    def _folder_name(self) -> Column:
        return F.expr(f"split_part(path, '/', -{self._depth})")

    def _lines_skipped(self) -> Column:
        return F.lit(0)
