"""Readers for the four raw file feeds.

All readers use explicit schemas and tolerate malformed input: unparseable values become null, and
downstream validation decides how to handle those rows.
"""

import logging
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    from_csv,
    inline,
    lit,
    regexp_replace,
    replace,
    split,
)
from pyspark.sql.types import StringType, StructType

from curbwatch import schemas
from curbwatch.functions.clock import with_event_time, with_installation_dt
from curbwatch.session import bind_to_session, clone_session
from curbwatch.sources.tables import read_parquet
from curbwatch.workspace import glob_names

_log = logging.getLogger(__name__)

# Each file's first line is always skipped as the header, and columns are matched by position.
CSV_OPTIONS = {
    "header": "true",
    "mode": "PERMISSIVE",
    "enforceSchema": "true",
    # By default every file, however small, gets a buffer of a million characters.
    "inputBufferSize": "16384",
}
# By default Spark assumes a 4 MB open cost per file, and so starts a task for every 32 files.
_MANY_FILES_PER_TASK = {"spark.sql.files.openCostInBytes": "128k"}
# Uncompressed CSV files up to this size are read whole, without splitting.
_WHOLE_FILE_BYTES = 4 << 20
# Above this many large or compressed files, pass the CSV reader the path instead of a file list.
_MOST_NAMED_FILES = 10_000

# Matches an optional byte order mark, any blank lines, and the first non-blank line (the header).
_THROUGH_HEADER = r"\A\ufeff?[\x00-\x20]*[^\r\n]*"
# ``from_csv`` treats U+FFFF as a line ending and U+FEFF as a byte order mark, so two Unicode
# noncharacters are used as placeholders. Existing occurrences of those noncharacters are first
# escaped to sequences that can't appear within a line.
_STAND_INS = [
    ("\ufdd0", "<\r0>"),
    ("\ufdd1", "<\r1>"),
    ("\uffff", "\ufdd0"),
    ("\ufeff", "\ufdd1"),
]


def _reader(spark: SparkSession, schema: StructType) -> DataFrameReader:
    return clone_session(spark, _MANY_FILES_PER_TASK).read.schema(schema)


def _read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read ``path`` like Spark's CSV reader, but with much less overhead per small file.

    The built-in reader copies the Hadoop configuration for every file, under a lock shared by all
    tasks on an executor. It is therefore reserved for files that need splitting, decompression or
    partition discovery.
    """
    csv_reader = _reader(spark, schema).options(**CSV_OPTIONS)
    files = (
        clone_session(spark, _MANY_FILES_PER_TASK).read.format("binaryFile").load(path)
    )
    is_uncompressed = col("_metadata.file_name").rlike(r"(?i)\.(csv|txt)\z")
    is_small = is_uncompressed & (col("_metadata.file_size") <= _WHOLE_FILE_BYTES)
    other_files = files.filter(~is_small).select("path").take(_MOST_NAMED_FILES + 1)
    if len(other_files) > _MOST_NAMED_FILES or files.columns[-1] != "content":
        return bind_to_session(csv_reader.csv(path), spark)
    df = _parse_csv_files(files.filter(is_small), schema)
    if other_files:
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file.path) for file in other_files
        ]
        df = csv_reader.csv(escaped_paths).union(df)
    return bind_to_session(df, spark)


def _parse_csv_files(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse the whole CSV files in the ``content`` column into rows."""
    body = regexp_replace(col("content").cast("string"), _THROUGH_HEADER, "")
    lines = files.select(explode(split(body, r"[\r\n]")).alias("line"))
    record = from_csv(
        _replace_all(col("line"), _STAND_INS), schema.toDDL(), CSV_OPTIONS
    )
    # A generator parses each line once. With a projection, each downstream filter would reparse it.
    df = lines.filter(col("line").rlike(r"[^\x00-\x20]")).select(inline(array(record)))
    unescape_pairs = [
        (placeholder, character) for character, placeholder in reversed(_STAND_INS)
    ]
    string_cols = (field.name for field in schema if field.dataType == StringType())
    return df.withColumns(
        {name: _replace_all(col(name), unescape_pairs) for name in string_cols}
    )


def _replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    for old, new in replacements:
        text = replace(text, lit(old), lit(new))
    return text


def read_sensors(spark: SparkSession, path: str, multiline: bool = True) -> DataFrame:
    """Read the sensor registry from JSON and add ``installation_dt``.

    By default each file holds one array of sensors, and a malformed file yields one all-null row.
    These files aren't splittable; pass ``multiline=False`` to read JSON Lines files, which are.
    """
    reader = _reader(spark, schemas.SENSORS).options(
        multiLine=multiline, mode="PERMISSIVE"
    )
    return with_installation_dt(bind_to_session(reader.json(path), spark))


def read_weather(spark: SparkSession, path: str) -> DataFrame:
    """Read weather readings from CSV and add ``event_ts`` and ``date``."""
    return with_event_time(_read_csv(spark, path, schemas.WEATHER))


def read_zones(spark: SparkSession, path: str) -> DataFrame:
    """Read city zones from CSV."""
    return _read_csv(spark, path, schemas.ZONES)


def read_traffic_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the seven raw traffic columns from CSV, without adding derived columns."""
    return _read_csv(spark, path, schemas.TRAFFIC)


def sibling_csv_path(parquet_path: str) -> str:
    """Return the fallback CSV path for traffic data not yet converted to Parquet."""
    return parquet_path.rstrip("/").removesuffix(".parquet") + ".csv"


def has_traffic_parquet(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists, so ``read_traffic`` won't fall back to the sibling CSV."""
    return bool(glob_names(spark, path))


def read_traffic(spark: SparkSession, path: str) -> DataFrame:
    """Read traffic events from Parquet or the sibling CSV, and add ``event_ts`` and ``date``.

    Only a missing path triggers the CSV fallback. Corrupt Parquet or a type mismatch fails the job,
    since silently reading a stale CSV instead would produce incorrect results.
    """
    if has_traffic_parquet(spark, path):
        return with_event_time(read_parquet(spark, path, schemas.TRAFFIC))
    csv_path = sibling_csv_path(path)
    _log.info("%s doesn't exist; reading %s instead", path, csv_path)
    return with_event_time(read_traffic_csv(spark, csv_path))
