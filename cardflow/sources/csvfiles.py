"""Read and write the jobs' CSV output. Each record is a single line, so files are splittable."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardflow.functions.dates import DAY_NAME_FORMAT, format_day_folder
from cardflow.functions.formats import escape_line_breaks
from cardflow.sources import storage
from cardflow.sources.tables import empty_dataframe

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame as CSV so that all values, including empty strings, round-trip."""
    escape_line_breaks(df, keep_empty=True).write.options(**CSV_OPTIONS).csv(path)


class DailyCsvFolders:
    """An exactly-once CSV sink with one folder per day, named ``<prefix>ddMMyyyy``.

    Each delivery is written to a hidden staging folder, then its files are moved into place.
    Readers never see partial files or output from failed tasks, and retrying a delivery only
    completes the pending moves. Values must not contain line feeds.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str):
        self.spark = spark
        self.root = root
        self.prefix = prefix

    def has(self, delivery_id: str) -> bool:
        """Return whether the delivery was fully staged and all its files were moved into place."""
        is_staged = storage.is_complete(self.spark, self._staging(delivery_id))
        return is_staged and not self._staged_files(delivery_id)

    def deliver(self, delivery_id: str, df: DataFrame) -> None:
        """Append rows to their ``ingest_date`` folders, in files prefixed with ``delivery_id``."""
        staging_dir = self._staging(delivery_id)
        if not storage.is_complete(self.spark, staging_dir):
            with_day = df.withColumn(
                "_day", format_day_folder(self.prefix, "ingest_date")
            )
            writer = storage.success_marker_writer(
                with_day.drop("ingest_date")
            ).options(**CSV_OPTIONS)
            writer.option("partitionOverwriteMode", "static").partitionBy("_day").csv(
                staging_dir
            )

        def commit_file(path: str) -> None:
            folder, filename = path.rpartition("_day=")[2].split("/")
            storage.move(
                self.spark, path, f"{self.root}/{folder}/{delivery_id}-{filename}"
            )

        storage.parallel_map(commit_file, self._staged_files(delivery_id))

    def replace_day(self, day: date, df: DataFrame) -> None:
        """Overwrite the folder for ``day`` with the given rows."""
        writer = df.drop("ingest_date").write.mode("overwrite").options(**CSV_OPTIONS)
        writer.csv(f"{self.root}/{self.prefix}{_format_folder_date(day)}")

    def read(
        self, schema: str, delivery_id: str | None, days: Sequence[date] = ()
    ) -> DataFrame:
        """Read committed rows with their ``ingest_date``, optionally filtered by delivery or days.

        Columns are matched by position, and empty fields are read as null.
        """
        date_glob = (
            "{" + ",".join(map(_format_folder_date, days)) + "}" if days else "*"
        )
        pattern = f"{self.root}/{self.prefix}{date_glob}"
        paths = storage.glob(
            self.spark, f"{pattern}/{delivery_id}-part-*" if delivery_id else pattern
        )
        if not paths:
            return empty_dataframe(self.spark, f"ingest_date date, {schema}")
        relative_path = F.substring_index("_metadata.file_path", "/", -2)
        day = F.try_to_date(
            F.substring(relative_path, len(self.prefix) + 1, 8), DAY_NAME_FORMAT
        )
        df = self.spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)
        return df.select(day.alias("ingest_date"), "*")

    def _staging(self, delivery_id: str) -> str:
        return f"{self.root}/_staging/{delivery_id}"

    def _staged_files(self, delivery_id: str) -> list[str]:
        return storage.glob(self.spark, f"{self._staging(delivery_id)}/_day=*/part-*")


def _format_folder_date(day: date) -> str:
    return f"{day:%d%m}{day.year:04d}"
