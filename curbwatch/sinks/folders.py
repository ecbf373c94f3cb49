"""Lossless reads and writes of datasets with Hive-style ``column=value`` partitioning."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, sha2, when
from pyspark.sql.types import StringType, StructType

from curbwatch.schemas import extend_schema
from curbwatch.session import with_concurrent_writers, bind_to_session, clone_session
from curbwatch.workspace import exists, glob_names

# Spark writes empty strings and nulls to the same partition. This sentinel distinguishes them.
EMPTY_TEXT_FOLDER = "__EMPTY_TEXT__"
# Strings that are safe folder names on any file system, even with every character escaped. Other
# values are partitioned by their digest and stored in a data column that is otherwise null.
_SAFE_FOLDER_NAME_PATTERN = r"\A(?!__)[ -~]{1,80}\z"
_DIGEST_FOLDER_PREFIX = "__DIGEST_"

# By default Spark's CSV format has no header, trims strings and breaks on embedded newlines.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}

# File creation has a fixed cost regardless of row count, so don't coalesce small partitions.
_NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def _nested_scan_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings for scanning many partitions that are small on disk but may hold many rows.

    By default Spark starts a listing job for each top-level folder. It also assumes a 4 MB open
    cost per file, and so packs all of a hot zone's files into one task.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "4",
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.files.maxPartitionBytes": "8m",
        "spark.sql.files.minPartitionNum": str(
            3 * spark.sparkContext.defaultParallelism
        ),
    }


def _folder_name(value: Column) -> Column:
    digest = concat(lit(_DIGEST_FOLDER_PREFIX), sha2(value, 256))
    fallback = when(value == "", EMPTY_TEXT_FOLDER).otherwise(digest)
    return when(value.rlike(_SAFE_FOLDER_NAME_PATTERN), value).otherwise(fallback)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    columns = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).select(*columns).limit(0)


@dataclass(frozen=True)
class PartitionedDataset:
    """A dataset at ``path`` with a fixed schema and format, partitioned by ``partition_by``."""

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compression: str | None = None

    def replace_all(self, df: DataFrame, grouped: bool = False) -> None:
        """Overwrite the entire dataset with ``df``.

        Set ``grouped`` to skip the shuffle if each task holds rows for only a few output
        partitions, for example when ``df`` was just read from a dataset with the same partitioning.
        """
        self._write(df, "overwrite", grouped=grouped)

    def replace_folders(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``, leaving all others untouched."""
        self._write(df, "overwrite", "dynamic" if self.partition_by else "static")

    def append(self, df: DataFrame) -> None:
        """Append ``df`` as new files."""
        self._write(df, "append")

    def read(
        self,
        only: Iterable[object] | None = None,
        filters: Mapping[str, Iterable[str]] | None = None,
    ) -> DataFrame:
        """Read the dataset with its original types; the result is empty if nothing was written.

        ``only`` selects date or numeric values of the first partition column. Other partitions
        aren't listed, so the cost doesn't grow with the history. ``filters`` maps string partition
        columns to the values to read; files in other partitions aren't opened.
        """
        if only is None:
            paths = [self.path]
        else:
            paths = [f"{self.path}/{self.partition_by[0]}={value}" for value in only]
        paths = [path for path in paths if exists(self.spark, path)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        scan_session = self.spark
        if len(self.partition_by) > 1:
            scan_session = clone_session(self.spark, _nested_scan_settings(self.spark))
        schema = extend_schema(
            self.schema, **dict.fromkeys(self._exact_columns.values(), StringType())
        )
        reader = scan_session.read.schema(schema).option("basePath", self.path)
        df = bind_to_session(
            reader.load(paths, self.file_format, **self._options), self.spark
        )
        for name, values in (filters or {}).items():
            df = df.filter(
                col(name).isin([_folder_name(lit(value)) for value in values])
            )
        for name, exact_col in self._exact_columns.items():
            df = df.replace(EMPTY_TEXT_FOLDER, "", name)
            # Coalescing with a data column prevents partition pruning, so do it only when needed.
            parent_glob = "*/" * (self.partition_by.index(name) - (only is not None))
            globs = (
                f"{path}/{parent_glob}{name}={_DIGEST_FOLDER_PREFIX}*" for path in paths
            )
            if any(glob_names(self.spark, pattern) for pattern in globs):
                df = df.withColumn(name, coalesce(exact_col, name))
        return df.select(*self.schema.names)

    @property
    def _options(self) -> dict[str, object]:
        codec = {"compression": self.compression} if self.compression else {}
        return _FORMAT_OPTIONS.get(self.file_format, {}) | codec

    @property
    def _exact_columns(self) -> dict[str, str]:
        """Map each string partition column to the data column for its path-unsafe values."""
        names = (
            name
            for name in self.partition_by
            if self.schema[name].dataType == StringType()
        )
        return {name: f"_exact_{name}" for name in names}

    def _write(
        self,
        df: DataFrame,
        mode: str,
        overwrite_mode: str = "static",
        grouped: bool = False,
    ) -> None:
        df = df.select(*self.schema.names)
        for name, exact_col in self._exact_columns.items():
            partition_value = _folder_name(col(name))
            original_value = when(
                partition_value.startswith(_DIGEST_FOLDER_PREFIX), col(name)
            )
            df = df.withColumns({name: partition_value, exact_col: original_value})
        if grouped:
            df = with_concurrent_writers(df)
        elif self.partition_by:
            # One task per output partition avoids small files; AQE splits skewed partitions.
            df = df.hint("rebalance", *self.partition_by)
            df = bind_to_session(
                df, clone_session(df.sparkSession, _NO_COALESCE_SETTINGS)
            )
        (
            df.write.mode(mode)
            .option("partitionOverwriteMode", overwrite_mode)
            .partitionBy(*self.partition_by)
            .save(self.path, self.file_format, **self._options)
        )
