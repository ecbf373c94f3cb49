"""A change data feed of the alerts that each run adds or removes."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, min_by, when
from pyspark.sql.types import StructType

from curbwatch.functions.numeric import sum_or_zero
from curbwatch.session import small_task_settings
from curbwatch.sinks.folders import PartitionedDataset
from curbwatch.workspace import discarding_intermediates, glob_names, touch

# The composite key that identifies an alert.
_KEY_COLUMNS = ("sensor_id", "zone_id", "date", "reading_id", "event_id", "alert_type")
_KEY_SCHEMA = ", ".join(f"{name} string" for name in _KEY_COLUMNS)
_COMMIT_MARKER_PREFIX = "_committed-"


class AlertChangeFeed:
    """The latest alert snapshot and a per-run change log. Runs are numbered from 0.

    Snapshots alternate between two directories, so a run never overwrites the one it diffs
    against. A run is committed once its marker file exists; until then it is simply rerun.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path.rstrip("/")

    @property
    def runs(self) -> int:
        """The number of committed runs."""
        return len(glob_names(self._spark, f"{self._path}/{_COMMIT_MARKER_PREFIX}*"))

    def publish(self, build_alerts: Callable[[], DataFrame]) -> None:
        """Write a new alert snapshot and its diff against the previous one, then commit the run."""
        run = self.runs
        with discarding_intermediates(self._spark):
            # Duplicates are aggregated by the diff, which has to shuffle the alerts anyway.
            self._alerts(run).replace_all(
                build_alerts().withColumn("count", lit(1).cast("long"))
            )
        previous_df = (
            self._alerts(run - 1).read().withColumnRenamed("count", "old_rows")
        )
        current_df = self._alerts(run).read().withColumnRenamed("count", "new_rows")
        combined_df = previous_df.unionByName(current_df, allowMissingColumns=True)
        changes = _diff_alerts(
            combined_df, sum_or_zero("old_rows"), sum_or_zero("new_rows")
        )
        changes_path = f"{self._path}/changes/run={run}"
        with small_task_settings(combined_df):
            PartitionedDataset(self._spark, changes_path, changes.schema).replace_all(
                changes
            )
        touch(self._spark, f"{self._path}/{_COMMIT_MARKER_PREFIX}{run}")

    def changes_after(self, run: int) -> DataFrame:
        """Return the net changes since ``run``, with each alert's old and new row counts."""
        schema = f"{_KEY_SCHEMA}, old_rows bigint, new_rows bigint, run int"
        log = PartitionedDataset(
            self._spark, f"{self._path}/changes", StructType.fromDDL(schema), ["run"]
        )
        later_runs = range(run + 1, self.runs)
        changes = log.read(only=later_runs)
        if len(later_runs) == 1:
            return _classify_changes(changes.drop("run"))
        return _diff_alerts(
            changes, min_by("old_rows", "run"), max_by("new_rows", "run")
        )

    def _alerts(self, run: int) -> PartitionedDataset:
        schema = StructType.fromDDL(f"{_KEY_SCHEMA}, count bigint")
        return PartitionedDataset(self._spark, f"{self._path}/alerts-{run % 2}", schema)


def _diff_alerts(df: DataFrame, old_count: Column, new_count: Column) -> DataFrame:
    """Return the alerts whose aggregated old and new counts differ, with the ``change`` type."""
    counts = df.groupBy(*_KEY_COLUMNS).agg(
        old_count.alias("old_rows"), new_count.alias("new_rows")
    )
    return _classify_changes(counts)


def _classify_changes(counts: DataFrame) -> DataFrame:
    old_count = col("old_rows")
    new_count = col("new_rows")
    change_type = (
        when(old_count == 0, "ADDED")
        .when(new_count == 0, "WITHDRAWN")
        .otherwise("RECOUNTED")
    )
    return counts.filter(old_count != new_count).withColumn("change", change_type)
