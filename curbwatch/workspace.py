"""Shared scratch space and file system helpers used alongside Spark's writers."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_log = logging.getLogger(__name__)
# Intermediate directories created inside the innermost ``discarding_intermediates`` block.
_intermediates: ContextVar[list[str]] = ContextVar("intermediates")


def shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="curbwatch-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared root, grouped by application for easy cleanup."""
    app_id = spark.sparkContext.applicationId
    return f"{shared_root(spark)}/curbwatch-{app_id}/{label}-{uuid.uuid4().hex}"


def intermediate_folder(spark: SparkSession, label: str) -> str:
    """Return a ``new_folder`` path that an enclosing ``discarding_intermediates`` block deletes."""
    path = new_folder(spark, label)
    _intermediates.get([]).append(path)
    return path


def materialize(rows: DataFrame, label: str = "step", **options: str) -> DataFrame:
    """Write ``rows`` to the shared directory, with any Parquet ``options``, and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike ``checkpoint()``, it
    also gives the optimizer accurate size statistics and allows column pruning in later scans.
    """
    spark = rows.sparkSession
    path = intermediate_folder(spark, label)
    _log.info("writing %s", path)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate directories created inside this block.

    DataFrames built inside the block can't be used after it. Other threads are not affected, except
    for those that the block starts through ``session.run_concurrently``.
    """
    tracked_paths: list[str] = []
    token = _intermediates.set(tracked_paths)
    try:
        yield
    finally:
        _intermediates.reset(token)
        for path in tracked_paths:
            fs, hadoop_path = _resolve_hadoop_path(spark, path)
            fs.delete(hadoop_path, True)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists on the file system it refers to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def resolve_local_path(spark: SparkSession, path: str) -> str | None:
    """Return the absolute local path for ``path``, or None if it is remote."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.createNewFile(hadoop_path)


def ensure_folder(spark: SparkSession, path: str) -> str:
    """Create the directory ``path`` if it doesn't exist, and return the path."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
    return path


def publish_folder(spark: SparkSession, staging_path: str, path: str) -> None:
    """Atomically rename a staged directory or file to ``path``, which must not already exist."""
    fs, source = _resolve_hadoop_path(spark, staging_path)
    _, target = _resolve_hadoop_path(spark, path)
    if fs.exists(target) or not fs.rename(source, target):
        raise OSError(f"could not publish {staging_path} as {path}")


def glob_names(spark: SparkSession, pattern: str) -> list[str]:
    """Return the base name of every path that matches a glob pattern."""
    fs, hadoop_path = _resolve_hadoop_path(spark, pattern)
    return [status.getPath().getName() for status in fs.globStatus(hadoop_path) or []]
