"""Tables with one current row per traffic event and per sensor."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import DateType, IntegerType, TimestampNTZType

from curbwatch import schemas
from curbwatch.operators.registry import RECORD_ORDER, registered_sensors
from curbwatch.operators.validation import validate_traffic
from curbwatch.sinks.table import MergeOnReadTable, PartitionedTable


class EventTable:
    """Deduplicated traffic events, keeping the latest valid correction of each event.

    Merging a small batch does not read or rewrite existing data. Events are partitioned by the date
    first received; corrections arrive within days, so compaction rewrites only recent partitions.
    """

    _PRECEDENCE = (
        "received_at",
        "vehicle_count",
        "avg_speed",
        "sensor_id",
        "timestamp",
        "traffic_density",
        "incident_type",
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = schemas.extend_schema(
            schemas.with_received_at(schemas.TRAFFIC), first_seen=DateType()
        )
        self._table = MergeOnReadTable(
            spark, path, schema, "event_id", self._PRECEDENCE, "first_seen"
        )

    def merge(self, batch: DataFrame) -> None:
        """Validate and upsert raw traffic rows. Batches may arrive out of order or be replayed."""
        valid_events = validate_traffic(batch).filter(col("event_id").isNotNull())
        self._table.merge(
            valid_events.withColumn("first_seen", col("received_at").cast("date"))
        )

    def read(self) -> DataFrame:
        """Return the current version of every event."""
        return self._table.read().drop("first_seen")


class RegistryTable:
    """Table of the latest valid record for each sensor.

    Sensors are hashed by id into ``buckets`` partitions, and a merge rewrites only the affected
    partitions.
    """

    _PRECEDENCE = ("updated_at", *RECORD_ORDER)

    def __init__(self, spark: SparkSession, path: str, buckets: int = 16):
        schema = schemas.extend_schema(
            schemas.SENSORS, updated_at=TimestampNTZType(), bucket=IntegerType()
        )
        self._table = PartitionedTable(spark, path, schema, ["bucket"])
        self._buckets = buckets

    def load(self, sensors: DataFrame) -> None:
        """Upsert the initial registry. Any update takes precedence over these rows."""
        self._merge(
            sensors.withColumn("updated_at", lit(None).cast(TimestampNTZType()))
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert registry updates, which may arrive out of order or be replayed."""
        self._merge(updates.withColumnRenamed("received_at", "updated_at"))

    def read(self) -> DataFrame:
        """Return each sensor's current record; ``updated_at`` is null if it was never updated."""
        return self._table.read().drop("bucket")

    def _merge(self, records: DataFrame) -> None:
        bucket = pmod(xxhash64("sensor_id"), lit(self._buckets)).cast("int")
        bucketed = registered_sensors(records).withColumn("bucket", bucket)
        self._table.merge_greatest(bucketed, "sensor_id", self._PRECEDENCE)
