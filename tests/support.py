"""Helpers for starting Spark, comparing results, and running a plan's SQL in DuckDB."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from curbwatch.plans.warehouse import with_shared_views
from curbwatch.sources.tables import TABLE_SCHEMAS, table_path
from curbwatch.workspace import glob_names, new_folder

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}
_QUICK_START_JVM = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def local_session(scratch_dir: Path, time_zone: str) -> SparkSession:
    """Create a local session, tuned for many small jobs, that writes only under ``scratch_dir``."""
    settings = {
        "spark.checkpoint.dir": scratch_dir / "shared",
        "spark.sql.warehouse.dir": scratch_dir / "warehouse",
        "spark.sql.session.timeZone": time_zone,
        "spark.sql.shuffle.partitions": 4,
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": _QUICK_START_JVM,
        "spark.python.sql.dataFrameDebugging.enabled": False,
        "spark.sql.codegen.cache.maxEntries": 2000,
        "spark.ui.enabled": False,
        "spark.ui.showConsoleProgress": False,
    }
    spark = SparkSession.builder.master("local[8]").config(map=settings).getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database and load every warehouse table into it."""
    connection = duckdb.connect()
    for name in TABLE_SCHEMAS:
        path = table_path(data_dir, name)
        connection.execute(f"CREATE TABLE {name} AS FROM read_parquet('{path}')")
    return connection


def run_duckdb_query(query: str, data_dir: str) -> pd.DataFrame:
    """Run a DuckDB query, which may reference the plans' shared views."""
    with connect_duckdb(data_dir) as connection:
        return connection.execute(with_shared_views(query)).df()


def to_frame(df: DataFrame) -> pd.DataFrame:
    """Collect a small Spark DataFrame into a pandas DataFrame."""
    return df.toArrow().to_pandas()


def list_data_files(directory: Path | str) -> dict[str, int]:
    """Map the relative path of each data file under ``directory`` to its modification time."""
    return {
        str(path.relative_to(directory)): path.stat().st_mtime_ns
        for path in Path(directory).rglob("part-*")
    }


def list_scratch_tables(spark: SparkSession) -> set[str]:
    """Return the names of this application's entries in the shared scratch directory."""
    return set(glob_names(spark, new_folder(spark, "any").rpartition("/")[0] + "/*"))


def max_task_row_fraction(df: DataFrame) -> float:
    """Measure skew as the fraction of rows produced by the largest task of the final stage."""
    row_counts = [
        count for _, count in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(row_counts) / sum(row_counts)


def _sort_key(row: Sequence) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    # The small, arbitrary offset keeps short decimals away from rounding boundaries.
    floats = [
        f"{value + 1.2345e-7:.5f}" if isinstance(value, float) else "" for value in row
    ]
    return non_floats, floats


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def _rows(source: DataFrame | Iterable[Sequence]) -> list[tuple]:
    rows = source.collect() if isinstance(source, DataFrame) else source
    return sorted(map(tuple, rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that rows match in any order, including duplicates, within float tolerance."""
    actual, expected = _rows(actual), _rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        )
        assert (
            rows_match
        ), f"{actual_row} != {expected_row} ({len(actual)} rows, expected {len(expected)})"
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> int:
    """Assert that ``result`` matches the DuckDB query's schema and rows; return the row count."""
    with connect_duckdb(data_dir) as connection:
        connection.register("actual", result.toArrow())
        connection.execute(f"CREATE TABLE expected AS {sql}")
        expected = connection.table("expected")
        duckdb_types = (str(dtype).lower() for dtype in expected.types)
        assert result.dtypes == [
            *zip(expected.columns, (_SPARK_TYPES.get(t, t) for t in duckdb_types))
        ]
        # Rows without an exact match on the other side must differ only by floating-point error.
        assert_same_rows(
            connection.sql("FROM actual EXCEPT ALL FROM expected").fetchall(),
            connection.sql("FROM expected EXCEPT ALL FROM actual").fetchall(),
        )
        return len(expected)
