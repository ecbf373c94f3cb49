"""Base class and helpers for running, resuming and backfilling streaming jobs."""

import time
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from curbwatch.functions.clock import HOUR
from curbwatch.session import session_settings, task_slots
from curbwatch.streaming.landing import Landing
from curbwatch.workspace import discarding_intermediates

RESTART_INTERVAL_SECONDS = 6 * HOUR

_POLL_SECONDS = 0.2
# No job's output waits on the watermark, so state eviction can wait for the next non-empty batch.
_NO_EMPTY_BATCHES = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# For jobs that keep two days of feed rows in state, which wouldn't fit in executor heap memory.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass
class StreamJob(ABC):
    """A job that streams from ``landing`` and stores its checkpoint and output under ``path``.

    Jobs that use the sensor registry take a snapshot of it on each start.
    """

    landing: Landing
    path: str

    FEEDS: ClassVar[tuple[str, ...]] = ("weather", "traffic")
    SETTINGS: ClassVar[Mapping[str, str]] = {}

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.landing.spark

    @property
    def table_path(self) -> str:
        """The path of the output table."""
        return f"{self.path}/table"

    @property
    def checkpoint_path(self) -> str:
        """The checkpoint location for the query's progress and state."""
        return f"{self.path}/checkpoint"

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Build the query and its sink, without a trigger or checkpoint location."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the results written so far."""

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a query that polls for new files every ``interval`` until stopped."""
        return self._resume(processingTime=interval)

    def catch_up(self) -> None:
        """Process everything that has landed since the last run, then stop."""
        settings = {
            # An availableNow run terminates, so there is no need to keep state stores loaded.
            "spark.sql.streaming.stateStore.unloadOnCommit": "true",
            # By default Spark would launch one listing task per file in the backlog.
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                task_slots(self.spark)
            ),
        }
        with session_settings(self.spark, settings):
            self._resume(availableNow=True).awaitTermination()

    def replay(
        self, history: Mapping[str, DataFrame], steps: int | None = None
    ) -> DataFrame:
        """Backfill by landing ``history`` in ``steps`` deliveries and processing each in turn.

        By default the number of steps is derived from the size of ``history``.
        """
        for _ in self.landing.replay(history, steps):
            self.catch_up()
        return self.read()

    def _resume(self, **trigger_options: str | bool) -> StreamingQuery:
        writer = self.writer().option("checkpointLocation", self.checkpoint_path)
        # A query keeps the settings that it was started with.
        with session_settings(self.spark, {**_NO_EMPTY_BATCHES, **self.SETTINGS}):
            return writer.trigger(**trigger_options).start()


def run_with_periodic_restart(
    job_factory: Callable[[], StreamJob],
    interval: str = "1 minute",
    renew_seconds: float = RESTART_INTERVAL_SECONDS,
    is_wanted: Callable[[], bool] = lambda: True,
) -> None:
    """Run a job while ``is_wanted()`` is true, recreating it every ``renew_seconds``.

    A query's registry snapshot and salt buckets are fixed at startup. Restarting from the
    checkpoint lets it pick up new sensors and salt new hot keys. The in-flight micro-batch finishes
    before each restart, so slow batches still complete. Query failures propagate to the caller.
    """
    while is_wanted():
        job = job_factory()
        with discarding_intermediates(job.spark):
            query = job.start(interval)
            try:
                deadline = time.monotonic() + renew_seconds
                _wait_while(query, lambda: is_wanted() and time.monotonic() < deadline)
                _await_micro_batch(query)
                if not query.isActive:
                    query.awaitTermination()
                    return
            finally:
                query.stop()


def _await_micro_batch(query: StreamingQuery) -> None:
    def get_last_trigger_ts() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_ts = get_last_trigger_ts()
    _wait_while(query, lambda: get_last_trigger_ts() is None)
    _wait_while(
        query,
        lambda: query.status["isTriggerActive"] and get_last_trigger_ts() == initial_ts,
    )


def _wait_while(query: StreamingQuery, condition: Callable[[], bool]) -> None:
    while query.isActive and condition():
        query.awaitTermination(_POLL_SECONDS)
