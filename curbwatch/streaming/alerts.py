"""Streaming alerts, evaluated per feed so that traffic alerts never wait for weather data."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from curbwatch.functions.clock import with_event_time
from curbwatch.functions.metrics import with_reading_metrics
from curbwatch.operators import alerts, validation
from curbwatch.operators.alerts import AlertRule
from curbwatch.operators.enrichment import join_zones
from curbwatch.operators.joins import join_dimension
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.outputs import append_files
from curbwatch.workspace import materialize


@dataclass
class _FeedAlerts(StreamJob):
    """Base class for stateless alert jobs on one feed. Takes raw ``sensors`` and ``zones``."""

    sensors: DataFrame
    zones: DataFrame

    SCHEMA = ""

    def read(self) -> DataFrame:
        """Return all alerts raised so far."""
        return self.spark.read.schema(self.SCHEMA).parquet(self.table_path)

    def _raise(
        self, feed: str, df: DataFrame, rules: Sequence[AlertRule]
    ) -> DataStreamWriter:
        sites = join_zones(
            validation.validate_sensors(self.sensors),
            validation.validate_zones(self.zones),
        ).select("sensor_id", "status", "zone_id", "zone_name")
        sites = materialize(sites, "sites")
        enriched = join_dimension(
            df, sites, ["sensor_id"], "left", like=self.landing.landed(feed)
        )
        alert_df = with_event_time(alerts.generate_alerts(enriched, rules))
        return append_files(
            alert_df.select(*StructType.fromDDL(self.SCHEMA).names), self.table_path
        )


class WeatherAlerts(_FeedAlerts):
    """Raise sensor and extreme-weather alerts for valid readings, even from unknown sensors."""

    FEEDS = ("weather",)
    SCHEMA = """
        reading_id string, sensor_id string, zone_id string, zone_name string,
        event_ts timestamp_ntz, time_slot string, temperature double, wind_speed double,
        alert_type string
    """

    def writer(self) -> DataStreamWriter:
        readings = with_reading_metrics(
            validation.validate_weather(self.landing.stream("weather"))
        )
        return self._raise("weather", readings, alerts.WEATHER_FEED_RULES)


class TrafficAlerts(_FeedAlerts):
    """Raise sensor, congestion and incident alerts for valid events, even from unknown sensors."""

    FEEDS = ("traffic",)
    SCHEMA = """
        event_id string, sensor_id string, zone_id string, zone_name string,
        event_ts timestamp_ntz, vehicle_count int, avg_speed double, alert_type string
    """

    def writer(self) -> DataStreamWriter:
        events = validation.validate_traffic(self.landing.stream("traffic"))
        return self._raise("traffic", events, alerts.TRAFFIC_FEED_RULES)
