"""Hadoop file system helpers and scratch folder management for jobs."""

import tempfile
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

_SUCCESS = "_SUCCESS"
_MAX_CONCURRENT_CALLS = 16

_early_cleanup: ContextVar[ExitStack | None] = ContextVar("early_cleanup", default=None)
_scratch_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def parallel_map(func: Callable[[str], object], paths: Iterable[str]) -> list:
    """Apply ``func`` to each path in a thread pool, since the calls are I/O-bound."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_CALLS) as pool:
        return list(pool.map(func, paths))


def make_folder(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a new file, failing if it already exists."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(bytearray(content))


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _resolve(spark, pattern)
    statuses = fs.globStatus(hadoop_path)
    if not statuses:
        return []
    # Fetch all paths as one string to avoid several JVM round trips per path.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the target's parent folder if needed."""
    fs, target_path = _resolve(spark, target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"could not move {source} to {target}")


def set_sequential_mtimes(spark: SparkSession, paths: Sequence[str]) -> None:
    """Set increasing modification times, one millisecond apart and ending just before now."""
    now_ms = time.time_ns() // 1_000_000
    for mtime_ms, path in enumerate(paths, start=now_ms - len(paths)):
        fs, hadoop_path = _resolve(spark, path)
        fs.setTimes(hadoop_path, mtime_ms, -1)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch folder under ``spark.checkpoint.dir`` that all executors can access.

    Results may be read from it lazily, so by default it is deleted only on application exit.
    """
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        base_dir = tempfile.gettempdir()
    fs, hadoop_path = _resolve(
        spark, f"{base_dir}/cardflow-{purpose}-{uuid.uuid4().hex}"
    )
    fs.mkdirs(hadoop_path)
    folder = fs.makeQualified(hadoop_path).toString()
    if cleanup := _early_cleanup.get():
        cleanup.callback(fs.delete, hadoop_path, True)
    else:
        fs.deleteOnExit(hadoop_path)
        _scratch_folders.add(f"{folder}/")
    return folder


def delete_scratch_paths(spark: SparkSession, paths: Iterable[str]) -> list[str]:
    """Delete the given superseded paths if they are in a scratch folder created by this process.

    Other paths belong to the caller. Return the undeleted paths for the caller's retention job.
    """
    scratch_prefixes = tuple(_scratch_folders)

    def delete_if_scratch(path: str) -> bool:
        fs, hadoop_path = _resolve(spark, path)
        is_scratch = (
            fs.makeQualified(hadoop_path).toString().startswith(scratch_prefixes)
        )
        return is_scratch and fs.delete(hadoop_path, True)

    paths = list(paths)
    return [
        path
        for path, deleted in zip(
            paths, parallel_map(delete_if_scratch, paths), strict=True
        )
        if not deleted
    ]


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated job when it exits."""
    with ExitStack() as cleanup:
        cleanup.callback(_early_cleanup.reset, _early_cleanup.set(cleanup))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once by writing it to a new scratch folder and reading it back.

    Unlike a cache, this survives executor loss and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the context. Lineage is kept, so lost blocks are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def success_marker_writer(rows: DataFrame, complete: bool = True) -> DataFrameWriter:
    """Return an overwrite-mode writer that adds a ``_SUCCESS`` marker on commit.

    With ``complete=False``, :func:`is_complete` is false until :func:`mark_complete` is called.
    """
    marker_option = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
    return rows.write.mode("overwrite").option(marker_option, complete)


def mark_complete(spark: SparkSession, folder: str) -> None:
    if not is_complete(spark, folder):
        write_bytes(spark, f"{folder}/{_SUCCESS}", b"")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_SUCCESS}")


def list_complete_folders(spark: SparkSession, pattern: str) -> list[str]:
    """Return the folders that match a glob pattern and have a ``_SUCCESS`` marker."""
    return [
        path.removesuffix(f"/{_SUCCESS}")
        for path in glob(spark, f"{pattern}/{_SUCCESS}")
    ]
