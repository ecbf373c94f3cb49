"""Tables maintained incrementally from streaming aggregations.

Each micro-batch is pre-aggregated before the shuffle to avoid skew from hot sensors and zones, and
only partitions with changed rows are rewritten. Partial results for open days and windows are
visible immediately.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    pmod,
    struct,
    unix_seconds,
    window,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from curbwatch.functions import clock
from curbwatch.operators import daily, registry
from curbwatch.operators.alerts import is_critical
from curbwatch.operators.feeds import union_feeds
from curbwatch.operators.joins import join_dimension
from curbwatch.operators.validation import usable_events, usable_readings
from curbwatch.sinks.table import MergeOnReadTable, PartitionedTable
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.lateness import LatenessPolicy
from curbwatch.streaming.outputs import upsert_into
from curbwatch.workspace import materialize


@dataclass
class LiveDailyZones(StreamJob):
    """Maintain daily weather and traffic metrics per zone, along with its active sensor count."""

    sensors: DataFrame
    lateness: LatenessPolicy = LatenessPolicy()

    SCHEMA = """
        zone_id string, day date, avg_temp double, avg_humidity double, avg_speed double,
        vehicles_total bigint, active_sensors bigint
    """

    def writer(self) -> DataStreamWriter:
        zones = materialize(registry.sensor_zones(self.sensors), "sensor-zones")
        active_ids = registry.registered_ids(
            self.sensors.filter(col("status") == "ACTIVE")
        )
        count_expr = count("*").alias("active_sensors")
        sensor_counts = (
            zones.join(active_ids, "sensor_id").groupBy("zone_id").agg(count_expr)
        )
        sensor_counts = materialize(sensor_counts, "zone-fleet")
        # Watermark each feed separately, so the slower one determines when a day's state expires.
        stream = union_feeds(
            self.lateness.watermarked(usable_readings(self.landing.stream("weather"))),
            self.lateness.watermarked(usable_events(self.landing.stream("traffic"))),
        )
        landed = union_feeds(
            self.landing.landed("weather"), self.landing.landed("traffic")
        )
        daily_metrics = (
            join_dimension(stream, zones, ["sensor_id"], like=landed)
            .groupBy("zone_id", window("instant", "1 day"))
            .agg(*daily.indicators())
            .withColumn(
                "day", clock.date_from_epoch_second(unix_seconds("window.start"))
            )
            .drop("window")
        )

        def with_sensor_counts(batch_df: DataFrame) -> DataFrame:
            return batch_df.join(sensor_counts, "zone_id", "left").fillna(
                0, "active_sensors"
            )

        return upsert_into(
            daily_metrics, self._table(), ["zone_id", "day"], with_sensor_counts
        )

    def read(self) -> DataFrame:
        """Return one row per zone and day."""
        return self._table().read()

    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.table_path, self.SCHEMA, ["day"])


@dataclass
class ZoneTrafficWindows(StreamJob):
    """Aggregate traffic per zone in sliding windows (default: 60 minutes, sliding every 15)."""

    sensors: DataFrame
    length: str = "60 minutes"
    slide: str = "15 minutes"
    lateness: LatenessPolicy = LatenessPolicy(late_seconds=2 * clock.HOUR)

    FEEDS = ("traffic",)
    SCHEMA = """
        zone_id string, window_start timestamp_ntz, events bigint, vehicles bigint,
        avg_speed double, critical_events bigint, day date
    """

    def writer(self) -> DataStreamWriter:
        zones = materialize(registry.sensor_zones(self.sensors), "sensor-zones")
        events = self.lateness.watermarked(
            usable_events(self.landing.stream("traffic"))
        )
        start_seconds = unix_seconds("window.start")
        window_metrics = (
            join_dimension(
                events, zones, ["sensor_id"], like=self.landing.landed("traffic")
            )
            .groupBy("zone_id", window("instant", self.length, self.slide))
            .agg(
                count("*").alias("events"),
                F.sum("vehicle_count").alias("vehicles"),
                avg("avg_speed").alias("avg_speed"),
                count_if(is_critical()).alias("critical_events"),
            )
            .withColumn("window_start", clock.from_epoch_second(start_seconds))
            .withColumn("day", clock.date_from_epoch_second(start_seconds))
            .drop("window")
        )
        return upsert_into(window_metrics, self._table(), ["zone_id", "window_start"])

    def read(self) -> DataFrame:
        """Return one row per zone and non-empty window."""
        return self._table().read().drop("day")

    def _table(self) -> PartitionedTable:
        return PartitionedTable(self.spark, self.table_path, self.SCHEMA, ["day"])


@dataclass
class LatestWeather(StreamJob):
    """Maintain the latest reading per sensor by event time.

    Readings timestamped more than ``early_seconds`` after ``received_at`` are dropped. State is one
    row per sensor, so data may arrive arbitrarily late. Each micro-batch appends its changed rows,
    and the table is compacted only once enough have accumulated.
    """

    early_seconds: int = 10 * clock.MINUTE
    buckets: int = 16

    FEEDS = ("weather",)
    SCHEMA = """
        sensor_id string, event_ts timestamp_ntz, temperature double, humidity double,
        received_at timestamp_ntz, readings bigint, bucket int
    """

    def writer(self) -> DataStreamWriter:
        clock_skew = col("event_ts") - col("received_at")
        latest_reading = F.max(
            struct("event_ts", "received_at", "temperature", "humidity")
        )
        bucket = pmod(xxhash64("sensor_id"), lit(self.buckets)).cast("int")
        latest_per_sensor = (
            usable_readings(self.landing.stream("weather"))
            .filter(clock_skew <= make_dt_interval(secs=lit(self.early_seconds)))
            .groupBy("sensor_id")
            .agg(latest_reading.alias("newest"), count("*").alias("readings"))
            .select("sensor_id", "newest.*", "readings", bucket.alias("bucket"))
        )
        stream_writer = latest_per_sensor.writeStream.outputMode("update")
        return stream_writer.foreachBatch(
            lambda batch_df, _: self._table().merge(batch_df)
        )

    def read(self) -> DataFrame:
        """Return the latest reading for each sensor."""
        return self._table().read().drop("bucket")

    def _table(self) -> MergeOnReadTable:
        # The reading count increases with every update, so it serves as the row's version number.
        order = ("readings", "event_ts", "received_at", "temperature", "humidity")
        return MergeOnReadTable(
            self.spark, self.table_path, self.SCHEMA, "sensor_id", order, "bucket"
        )
