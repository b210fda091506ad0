"""Shared storage for intermediate tables and for job output when no output directory is specified."""

import atexit
import logging
import shutil
import tempfile
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from policyframe.session import is_local_mode

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
_active_scratch: ContextVar["Scratch | None"] = ContextVar("collecting", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which all executors can access.

    In local mode, fall back to a temporary directory that is deleted when the process exits.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir.rstrip("/")
    if not is_local_mode(spark):
        raise ValueError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="policyframe-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's subfolder of the shared folder."""
    return f"{shared_folder(spark)}/policyframe/{spark.sparkContext.applicationId}/{prefix}-{uuid4().hex}"


class Scratch:
    """Tracks the intermediate tables written for a unit of work so they can be deleted together afterwards."""

    def __init__(self) -> None:
        self.tables: list[tuple[SparkSession, str]] = []

    @contextmanager
    def collecting(self) -> Iterator[None]:
        """Track intermediate tables written by this thread and its ``map_concurrently`` workers."""
        token = _active_scratch.set(self)
        try:
            yield
        finally:
            _active_scratch.reset(token)

    def release(self) -> None:
        """Delete the tracked tables. DataFrames that depend on them can no longer be evaluated."""
        while self.tables:
            spark, path = self.tables.pop()
            remove_own_folders(spark, [path])


@contextmanager
def temporary_tables() -> Iterator[None]:
    """Track intermediate tables written inside the block and delete them on exit."""
    scratch = Scratch()
    try:
        with scratch.collecting():
            yield
    finally:
        scratch.release()


def new_table_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for an intermediate table and register it with the active ``Scratch``, if any."""
    path = new_folder(spark, prefix)
    if scratch := _active_scratch.get():
        scratch.tables.append((spark, path))
    return path


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared folder, and return that table.

    Unlike a cache, the table survives executor loss, and its size is known to the query planner.
    """
    spark = df.sparkSession
    path = new_table_folder(spark, prefix)
    _log.info("Writing %s", path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def list_paths(
    spark: SparkSession, pattern: str, files_only: bool = False
) -> list[str]:
    """List the paths matching a glob pattern on any file system that Spark can access."""
    fs, path = _resolve_hadoop_path(spark, pattern)
    return [
        status.getPath().toString()
        for status in fs.globStatus(path) or []
        if not files_only or status.isFile()
    ]


def qualified_uri(spark: SparkSession, location: str) -> str:
    """Return the fully qualified URI of a path, for libraries unaware of Spark's default file system."""
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def remove_own_folders(spark: SparkSession, folders: Iterable[str]) -> None:
    """Recursively delete folders. Use only for folders that the caller created during this run."""
    for folder in folders:
        fs, path = _resolve_hadoop_path(spark, folder)
        fs.delete(path, True)


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
