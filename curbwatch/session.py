"""Spark session helpers for sizing work, overriding settings and running concurrent actions."""

import threading
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Per session and setting: the original value, then each active ``session_settings`` override.
_stacked_values: dict[tuple[SparkSession, str], dict[object, str | None]] = {}
_settings_lock = threading.Lock()

_OPEN_WRITERS = {"spark.sql.maxConcurrentOutputFileWriters": "128"}
# Input size limits for a small task. Rows take over 10x this much memory in a sort or hash table.
_SMALL_TASK_BYTES = {
    "spark.sql.files.maxPartitionBytes": 16 << 20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 << 20,
}
_INPUT_BYTES_PER_PARTITION = 4 << 20
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_slots(spark: SparkSession) -> int:
    """Return the number of tasks needed to use the session's full parallelism."""
    return max(shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is derived from the input file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    limit = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(rows) <= limit


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone the session with SQL setting overrides, without affecting concurrent queries."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def bind_to_session(rows: DataFrame, spark: SparkSession) -> DataFrame:
    """Bind the logical plan of ``rows`` to ``spark``, so it runs with that session's settings."""
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(spark._jsparkSession, rows._jdf.logicalPlan()), spark
    )


def with_concurrent_writers(rows: DataFrame) -> DataFrame:
    """Enable concurrent file writers, for writes in which each task has few output partitions.

    Each task keeps one file open per output partition, avoiding the default sort of all its rows.
    """
    return bind_to_session(rows, clone_session(rows.sparkSession, _OPEN_WRITERS))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override SQL settings for the actions inside the block.

    Blocks may nest or overlap across threads. On exit, each setting reverts to the most recent
    override that is still active, or to its original value if there is none.
    """
    token = object()
    with _settings_lock:
        for name, value in settings.items():
            previous_value = spark.conf.get(name, None)
            spark.conf.set(name, value)
            _stacked_values.setdefault((spark, name), {"caller": previous_value})[
                token
            ] = value
    try:
        yield
    finally:
        with _settings_lock:
            for name in settings:
                stack = _stacked_values[spark, name]
                del stack[token]
                _restore_setting(spark, name, next(reversed(stack.values())))
                if len(stack) == 1:
                    del _stacked_values[spark, name]


def _restore_setting(spark: SparkSession, name: str, value: str | None) -> None:
    if value is None:
        spark.conf.unset(name)
    else:
        spark.conf.set(name, value)


def small_task_settings(rows: DataFrame) -> AbstractContextManager[None]:
    """Return a context manager that limits task size, so larger inputs produce more tasks.

    Use it for operations that hold most of a task's rows in memory, such as sorting or grouping by
    a high-cardinality key. Session settings that already produce smaller tasks are preserved.
    """
    spark = rows.sparkSession
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(as_bytes(spark.conf.get(name)), cap)
        for name, cap in _SMALL_TASK_BYTES.items()
    }
    partitions = _source_size_bytes(rows) // _INPUT_BYTES_PER_PARTITION
    if partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS, None) or shuffle_partitions(spark)
    ):
        settings |= dict.fromkeys(
            [_INITIAL_PARTITIONS, "spark.sql.shuffle.partitions"], partitions
        )
    return session_settings(
        spark, {name: str(value) for name, value in settings.items()}
    )


def _source_size_bytes(rows: DataFrame) -> int:
    """Sum the known source sizes of ``rows``. Unlike the plan estimate, joins don't inflate it."""
    default_size = (
        rows.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    sources = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    sizes = (
        int(str(sources.apply(i).stats().sizeInBytes())) for i in range(sources.size())
    )
    return sum(size for size in sizes if size < default_size)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in memory or on disk until exit; lost cache blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
