"""Readers for the warehouse directory, where the receiver stores one Parquet table per feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from curbwatch import schemas

# Maps each feed to the archive table that stores its raw files.
ARCHIVE_TABLES = {
    "sensors": "sensor_files",
    "weather": "weather_files",
    "traffic": "traffic_files",
    "zones": "zone_files",
}

TABLE_SCHEMAS = {
    "sensors": schemas.SENSORS,
    "sensor_updates": schemas.with_received_at(schemas.SENSORS),
    "city_zones": schemas.ZONES,
    "weather_readings": schemas.with_received_at(schemas.WEATHER),
    "weather_history": schemas.with_received_at(schemas.WEATHER),
    "traffic_events": schemas.with_received_at(schemas.TRAFFIC),
    "road_segments": schemas.ROAD_SEGMENTS,
    **dict.fromkeys(ARCHIVE_TABLES.values(), schemas.ARCHIVE),
}

# A table may store each batch of files in its own subdirectory.
TABLE_OPTIONS = {"recursiveFileLookup": "true", "ignoreCorruptFiles": "false"}


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw warehouse table with its predefined schema."""
    return read_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Recursively read all Parquet files at ``path``; a corrupt file fails the job."""
    return spark.read.schema(schema).options(**TABLE_OPTIONS).parquet(path)
