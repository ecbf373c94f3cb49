"""Merges into plain Parquet tables that are safe to retry after an interruption.

Overwriting partitions with a result computed from those same partitions loses data if the job fails
between deleting the old files and moving in the new ones. Each change is therefore written in full
to ``staged/`` before being copied to ``data/``. A retry completes any pending copy first.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, struct
from pyspark.sql.types import StructType

from curbwatch.session import estimated_bytes, fits_broadcast
from curbwatch.sinks.folders import PartitionedDataset
from curbwatch.workspace import exists, glob_names, publish_folder, touch

# A staged change's marker is renamed from ready to applied once its data has been copied.
_READY, _APPLIED = "_ready-", "_applied-"
_SMALL_FILE_BYTES = 1 << 20


class PartitionedTable:
    """A Parquet table whose changes rewrite only the affected partitions.

    The first partition column must be a non-null date or number.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: Sequence[str] = (),
    ):
        schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.spark = spark
        self.path = path.rstrip("/")
        self.partition_by = list(partition_by)
        self._data = PartitionedDataset(
            spark, f"{self.path}/data", schema, partition_by
        )
        self._staged = PartitionedDataset(spark, f"{self.path}/staged", schema)

    @property
    def is_written(self) -> bool:
        """Whether any write to the data directory has started."""
        return exists(self.spark, self._data.path)

    def read(self, only: Iterable[object] | None = None) -> DataFrame:
        """Read all rows, or ``only`` those with the given values in the first partition column."""
        return self._data.read(only)

    def read_touched(self, df: DataFrame) -> DataFrame:
        """Read the existing rows of the partitions present in ``df``."""
        if not self.is_written:
            return self.read()
        top_partitions = df.select(self.partition_by[0]).distinct().collect()
        existing = self._data.read(only=[partition[0] for partition in top_partitions])
        if len(self.partition_by) == 1:
            return existing
        return existing.join(
            df.select(*self.partition_by).distinct(), self.partition_by, "semi"
        )

    def commit(
        self, build: Callable[[], DataFrame], change_id: str | None = None
    ) -> None:
        """Commit a change; ``build`` returns the full new contents of each affected partition.

        ``build`` runs after any interrupted commit has been recovered, so it may read the table. It
        is skipped if ``change_id`` matches the most recently applied change.
        """
        change_id = change_id or uuid.uuid4().hex
        self.recover()
        if exists(self.spark, self._marker(_APPLIED, change_id)):
            return
        self._staged.replace_all(build())
        touch(self.spark, self._marker(_READY, change_id))
        self.recover()

    def append(self, df: DataFrame) -> None:
        """Append ``df`` without rewriting existing files. A crash may leave a partial write."""
        self.recover()
        self._data.append(df)

    def upsert(
        self, df: DataFrame, keys: Sequence[str], change_id: str | None = None
    ) -> None:
        """Upsert ``df`` on ``keys``. A key must never move to another partition."""

        def build() -> DataFrame:
            return self.read_touched(df).join(df, list(keys), "anti").unionByName(df)

        self.commit(build, change_id)

    def merge_greatest(
        self, df: DataFrame, key: str, precedence: Sequence[str]
    ) -> None:
        """Merge ``df`` into the table, keeping the greatest row per key by ``precedence``.

        ``precedence`` lists all columns except the key and partition column, and nulls sort lowest,
        so merges are order-independent and idempotent. A key stays in the partition where it was
        first written; looking that up scans only the table's key column.
        """
        (partition_col,) = self.partition_by

        def build() -> DataFrame:
            matched = self.read().join(df.select(key).distinct(), key, "semi")
            existing = self.read_touched(
                matched.select(partition_col).union(df.select(partition_col))
            )
            return (
                existing.withColumn("_home", col(partition_col))
                .unionByName(df, allowMissingColumns=True)
                .groupBy(key)
                .agg(
                    F.max(struct(*precedence)).alias("_winner"),
                    coalesce(F.min("_home"), F.min(partition_col)).alias(partition_col),
                )
                .select(key, "_winner.*", partition_col)
            )

        self.commit(build)

    def recover(self) -> None:
        """Complete any commit that was staged but not fully copied to the data directory."""
        for name in glob_names(self.spark, self._marker(_READY, "*")):
            self._data.replace_folders(self._staged.read())
            change_id = name.removeprefix(_READY)
            ready, applied = (
                self._marker(state, change_id) for state in (_READY, _APPLIED)
            )
            publish_folder(self.spark, ready, applied)

    def _marker(self, state: str, change_id: str) -> str:
        return f"{self._staged.path}/{state}{change_id}"


class MergeOnReadTable:
    """A merge-on-read table that keeps the greatest row per ``key``, ordered by ``precedence``.

    Batches are appended to delta files, so write cost scales with batch size, and ``read`` merges
    them with the base table. Once the deltas exceed ``compaction_ratio`` of the base size, they are
    compacted with ``merge_greatest``. Duplicates don't affect the result, so any step can be
    interrupted and retried.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: str,
        precedence: Sequence[str],
        partition_col: str,
        compaction_ratio: float = 0.5,
        most_small_files: int = 64,
    ):
        self._settled = PartitionedTable(spark, path, schema, [partition_col])
        self._recent = PartitionedTable(spark, f"{self._settled.path}/recent", schema)
        self._key = key
        self._precedence = list(precedence)
        self._folder = partition_col
        self._settle_share = compaction_ratio
        self._most_small_files = most_small_files

    def merge(self, df: DataFrame) -> None:
        """Merge ``df``, evaluating it once. Row order and duplicates don't affect the result."""
        self._settled.recover()
        if not self._settled.is_written:
            self._settled.append(self._winners(df))
            return
        self._recent.append(self._winners(df))
        delta = self._recent.read()
        delta_bytes = estimated_bytes(delta)
        if delta_bytes > self._settle_share * estimated_bytes(self._settled.read()):
            self._settled.merge_greatest(delta, self._key, self._precedence)
            self._recent.commit(lambda: delta.limit(0))
        elif (
            len(delta.inputFiles())
            > self._most_small_files + delta_bytes // _SMALL_FILE_BYTES
        ):
            self._recent.commit(lambda: self._winners(delta))

    def read(self) -> DataFrame:
        """Return the current row per key, avoiding a base table shuffle if the delta is small."""
        base = self._settled.read()
        delta = self._recent.read()
        if not fits_broadcast(delta):
            return self._winners(base.union(delta)).select(base.columns)
        delta_keys = broadcast(delta.select(self._key))
        candidates = base.join(delta_keys, self._key, "semi").unionByName(delta)
        current = base.join(delta_keys, self._key, "anti").unionByName(
            self._winners(candidates)
        )
        return current.select(base.columns)

    def _winners(self, df: DataFrame) -> DataFrame:
        max_row = F.max(struct(*self._precedence)).alias("winner")
        deduplicated = df.groupBy(self._key).agg(
            max_row, F.min(self._folder).alias(self._folder)
        )
        return deduplicated.select(self._key, "winner.*", self._folder)
