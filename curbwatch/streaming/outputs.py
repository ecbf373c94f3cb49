"""Idempotent streaming sinks: retrying a micro-batch leaves the output unchanged."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType

from curbwatch.schemas import extend_schema
from curbwatch.session import cached
from curbwatch.sinks.folders import PartitionedDataset, empty_dataframe
from curbwatch.sinks.table import PartitionedTable
from curbwatch.sources.tables import read_parquet
from curbwatch.workspace import exists

Transform = Callable[[DataFrame], DataFrame]


def append_files(df: DataFrame, path: str, *partition_by: str) -> DataStreamWriter:
    """Append to Parquet. The file sink's metadata log hides files from uncommitted batches."""
    return (
        df.writeStream.format("parquet").partitionBy(*partition_by).option("path", path)
    )


def upsert_into(
    updates: DataFrame,
    table: PartitionedTable,
    keys: Sequence[str],
    enrich: Transform = lambda df: df,
) -> DataStreamWriter:
    """Upsert a streaming aggregate into ``table``; ``enrich`` may add columns before the write."""
    # Staging evaluates each batch once and in full, which the state store requires even on a retry.
    staging = PartitionedDataset(table.spark, f"{table.path}/incoming", updates.schema)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        staging.replace_all(batch_df)
        table.upsert(enrich(staging.read()), keys, f"batch-{batch_id}")

    return updates.writeStream.outputMode("update").foreachBatch(upsert_batch)


@dataclass(frozen=True)
class BatchLog:
    """A table with one directory per micro-batch, compacted every ``run_length`` batches."""

    spark: SparkSession
    path: str
    schema: StructType
    run_length: int = 120

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch, overwriting the output of any previous attempt."""
        run_id, batch_offset = divmod(batch_id, self.run_length)
        if run_id and not batch_offset:
            self._compact(run_id - 1)
        batch_dir = f"{self.path}/data/run={run_id}/batch={batch_id}"
        PartitionedDataset(self.spark, batch_dir, self.schema).replace_all(batch_df)

    def read(self) -> DataFrame:
        """Return the rows of all micro-batches."""
        return self._rows_below(f"{self.path}/data")

    def _compact(self, run_id: int) -> None:
        """Compact a completed run, whose micro-batches can no longer be retried."""
        table = PartitionedTable(
            self.spark, self.path, extend_schema(self.schema, run=LongType()), ["run"]
        )
        run_col = lit(run_id).cast("long")
        table.commit(
            lambda: self._rows_below(f"{self.path}/data/run={run_id}").withColumn(
                "run", run_col
            )
        )

    def _rows_below(self, directory: str) -> DataFrame:
        if not exists(self.spark, directory):
            return empty_dataframe(self.spark, self.schema)
        return read_parquet(self.spark, directory, self.schema)


class StatefulTable:
    """A table of append-only final rows and mutable open rows.

    The open rows also serve as the job's state. A micro-batch rewrites only those, so its cost
    doesn't grow with history. The transforms use the batch API and can pre-aggregate a hot key,
    whereas ``applyInPandasWithState`` and ``session_window`` would send all its rows to one task.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._final = BatchLog(spark, f"{path}/final", StructType.fromDDL(schema))
        self._open = PartitionedTable(spark, f"{path}/open", self._final.schema)

    def final_rows(self) -> DataFrame:
        """Return the finalized, immutable rows."""
        return self._final.read()

    def all_rows(self) -> DataFrame:
        """Return the final rows and the current version of the open rows."""
        return self.final_rows().unionByName(self._open.read())

    def advance(
        self, batch_id: int, merge: Transform, finalize: Transform = lambda df: df
    ) -> None:
        """Apply ``finalize(merge(open rows))``, append ``is_final`` rows and keep the rest open.

        ``merge`` incorporates the micro-batch and runs once; its result is cached, so ``finalize``
        may read it repeatedly. The open rows are committed last, so a retried batch is either
        skipped, or starts from the same state and overwrites its own directory of final rows with
        identical content.
        """
        with ExitStack() as cache_stack:

            def update_state() -> DataFrame:
                df = finalize(
                    cache_stack.enter_context(cached(merge(self._open.read())))
                )
                self._final.append(df.where("is_final"), batch_id)
                return df.where(~col("is_final"))

            self._open.commit(update_state, f"batch-{batch_id}")
