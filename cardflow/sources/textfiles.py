"""Read text files as numbered lines, so each record can be traced to its source file and line."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from cardflow.operators.joins import broadcast_if_small, lookup_join
from cardflow.session import get_shuffle_partitions
from cardflow.sources.storage import materialize
from cardflow.sources.tables import read_table


class TextFiles(NamedTuple):
    """File contents as ``lines`` (file_id, line_no, line_text) and ``headers`` (file_id, header).

    ``line_no`` is zero-based. ``headers`` has at most one row per file and may include extra
    metadata columns.
    """

    lines: DataFrame
    headers: DataFrame


def from_lines(lines: DataFrame) -> TextFiles:
    """Build :class:`TextFiles` from numbered lines, using line 0 of each file as its header."""
    return TextFiles(
        lines, lines.filter("line_no = 0").selectExpr("file_id", "line_text AS header")
    )


def from_table(spark: SparkSession, data_dir: str, name: str) -> TextFiles:
    """Read the files stored in a data folder's ``export_lines`` or ``landed_lines`` table."""
    return from_lines(
        read_table(spark, data_dir, name).toDF("file_id", "line_no", "line_text")
    )


def from_folder(spark: SparkSession, path: str) -> TextFiles:
    """Read the files at ``path``, using a hash of each file name as its ``file_id``."""
    file_id = F.xxhash64(F.substring_index("path", "/", -1))
    return number_lines(scan_lines(spark.read, path), file_id)


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read each line as ``line_text``, with its file ``path`` and ``split`` start offset.

    Lines end with LF or CRLF. Spark's default would also split on a lone CR inside a value.
    """
    return reader.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )


def number_lines(
    raw_lines: DataFrame,
    file_id: Column,
    lines_skipped: Column | None = None,
    **metadata: Column
) -> TextFiles:
    """Assign per-file line numbers to the output of :func:`scan_lines`.

    Each file is scanned once, and large files are read in parallel: a line's number is its position
    in its split plus the line count of the preceding splits. The other arguments are expressions
    over ``path``. Use ``lines_skipped`` for files that continue another file and repeat its header.
    """
    indexed = raw_lines.withColumn("place", F.monotonically_increasing_id())
    materialized = materialize(
        indexed.coalesce(get_shuffle_partitions(raw_lines.sparkSession))
    )
    running_total = F.sum("size").over(Window.partitionBy("path").orderBy("split"))
    splits = materialize(
        materialized.groupBy("path", "split")
        .agg(
            F.max("place").alias("last_place"),
            F.count("*").alias("size"),
            F.expr("nullif(min_by(line_text, place), '') AS header"),
        )
        .withColumns(
            {
                "file_id": file_id,
                "skipped": F.lit(0) if lines_skipped is None else lines_skipped,
                "shift": running_total - 1 - F.col("last_place"),
                **metadata,
            }
        )
    )
    line_offsets = broadcast_if_small(
        splits.select("path", "split", "file_id", "skipped", "shift")
    )
    lines = (
        lookup_join(materialized, line_offsets, ["path", "split"], "inner")
        .filter("place + shift > 0 OR skipped = 0")
        .selectExpr("file_id", "place + shift + skipped AS line_no", "line_text")
    )
    headers = splits.filter("split = 0").select("file_id", "header", *metadata)
    return TextFiles(lines, headers.distinct())
