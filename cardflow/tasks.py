"""Helpers for running library code in Spark tasks, even if it is not installed on executors."""

import contextvars
import io
import threading
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from cardflow.sources import storage

Batches = Iterator[pa.RecordBatch]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship the library to executors and apply ``func`` to each partition's Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_library(spark: SparkSession) -> None:
    """Ship the library to executors once per application, unless it was submitted as an archive."""
    package_dir = Path(__file__).resolve().parent
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id in _shipped_app_ids or not package_dir.is_dir():
            return
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        # Use a fresh context so the directory outlives any temporary scratch scope of the caller.
        staging_dir = contextvars.Context().run(storage.scratch_folder, spark, "code")
        zip_path = f"{staging_dir}/{staging_dir.rpartition('/')[2]}.zip"
        storage.write_bytes(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
        _shipped_app_ids.add(app_id)
