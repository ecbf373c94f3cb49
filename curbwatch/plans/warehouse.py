"""Shared plan inputs, as DataFrames and SQL views, and the reporting period."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbwatch.functions.clock import (
    timestamp_ntz_literal,
    with_event_time,
    with_installation_dt,
)
from curbwatch.operators import registry, validation
from curbwatch.operators.enrichment import CityFeeds
from curbwatch.sources.tables import read_table

# The default reporting period and the start of its last week. Incremental jobs use that week as
# their second batch, and models use it as their test set.
PERIOD_START = datetime(2024, 2, 19)
LAST_WEEK_START = datetime(2024, 3, 11)
PERIOD_END = datetime(2024, 3, 18)


@dataclass(frozen=True)
class Warehouse:
    """Access to the raw tables in ``data_dir`` and the library inputs derived from them.

    If ``as_of`` is set, tables with ``received_at`` include only rows received before that time.
    """

    spark: SparkSession
    data_dir: str
    as_of: datetime | None = None

    def table(self, name: str) -> DataFrame:
        """Read a raw table by name."""
        df = read_table(self.spark, self.data_dir, name)
        if self.as_of is None or "received_at" not in df.columns:
            return df
        return df.filter(df["received_at"] < timestamp_ntz_literal(self.as_of))

    @property
    def sensors(self) -> DataFrame:
        """The raw sensor registry snapshot at the start of the period."""
        return self.table("sensors")

    @property
    def updates(self) -> DataFrame:
        """The raw registry updates received after the initial snapshot."""
        return self.table("sensor_updates")

    @property
    def zones(self) -> DataFrame:
        """The raw zones table."""
        return self.table("city_zones")

    @property
    def weather(self) -> DataFrame:
        """The raw weather feed."""
        return self.table("weather_readings")

    @property
    def traffic(self) -> DataFrame:
        """The raw traffic feed."""
        return self.table("traffic_events")

    @property
    def readings(self) -> DataFrame:
        """Valid weather readings with a sensor ID and a parseable timestamp."""
        return validation.usable_readings(self.weather)

    @property
    def events(self) -> DataFrame:
        """Valid traffic events with a sensor ID and a parseable timestamp."""
        return validation.usable_events(self.traffic)

    @property
    def sensor_zones(self) -> DataFrame:
        """The sensor-to-zone mapping, with one row per sensor."""
        return registry.sensor_zones(self.sensors)

    @property
    def sensor_positions(self) -> DataFrame:
        """Sensor coordinates, with one row per sensor."""
        return registry.sensor_positions(self.sensors)

    @property
    def feeds(self) -> CityFeeds:
        """The four raw feeds, with the same schemas that the file readers return."""
        return CityFeeds(
            with_installation_dt(self.sensors),
            with_event_time(self.weather.drop("received_at")),
            with_event_time(self.traffic.drop("received_at")),
            self.zones,
        )


EVENT_TIME_COLUMNS = """
    CASE WHEN regexp_full_match("timestamp", '[0-9]{14}') AND "timestamp" >= '0001'
         THEN try_strptime("timestamp", '%Y%m%d%H%M%S') END AS event_ts,
    strftime(event_ts, '%Y-%m-%d') AS date
"""

_SHARED_VIEWS = f"""
judged_sensors AS (
    SELECT *, coalesce(latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
                       AND status IN ('ACTIVE', 'MAINTENANCE', 'OFFLINE'), false) AS valid
    FROM (FROM sensors UNION ALL BY NAME FROM sensor_updates)),
judged_weather AS (
    SELECT *, {EVENT_TIME_COLUMNS},
           coalesce(temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100
                    AND pressure > 800, false) AS valid
    FROM weather_readings),
judged_traffic AS (
    SELECT *, {EVENT_TIME_COLUMNS},
           coalesce(vehicle_count >= 0 AND avg_speed BETWEEN 0 AND 200, false) AS valid
    FROM traffic_events),
valid_sensors AS (
    SELECT * EXCLUDE (received_at, valid),
           CASE WHEN regexp_full_match(installation_date, '[0-9]{{8}}')
                 AND installation_date >= '0001'
                THEN try_strptime(installation_date, '%Y%m%d')::DATE END AS installation_dt
    FROM judged_sensors WHERE valid AND received_at IS NULL),
valid_weather AS (SELECT * EXCLUDE (received_at, valid) FROM judged_weather WHERE valid),
valid_traffic AS (SELECT * EXCLUDE (received_at, valid) FROM judged_traffic WHERE valid),
valid_zones AS (FROM city_zones WHERE coalesce(population >= 0 AND area_km2 > 0, false)),
records AS (SELECT * EXCLUDE (valid) FROM judged_sensors WHERE valid AND sensor_id IS NOT NULL),
readings AS (
    SELECT *, event_ts::DATE AS day, date_trunc('hour', event_ts) AS hour_start
    FROM judged_weather WHERE valid AND sensor_id IS NOT NULL AND event_ts IS NOT NULL),
reports AS (
    SELECT *, event_ts::DATE AS day, date_trunc('hour', event_ts) AS hour_start,
           (hour(event_ts) IN (7, 8, 9, 17, 18, 19))::INT AS is_peak_hour,
           ['Night', 'Morning', 'Afternoon', 'Evening'][hour(event_ts) // 6 + 1] AS time_slot,
           coalesce(traffic_density = 'CRITICAL', false) AS critical,
           coalesce(incident_type = 'ACCIDENT', false) AS accident
    FROM judged_traffic WHERE valid AND sensor_id IS NOT NULL AND event_ts IS NOT NULL),
raw_rows AS (
    SELECT 'weather' AS feed, * FROM judged_weather
    UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM judged_traffic),
usable_rows AS (
    SELECT 'weather' AS feed, * FROM readings
    UNION ALL BY NAME SELECT 'traffic' AS feed, * FROM reports),
sensor_zones AS (
    SELECT sensor_id, min(zone_id) AS zone_id FROM valid_sensors
    WHERE sensor_id IS NOT NULL AND zone_id IS NOT NULL GROUP BY ALL),
positions AS (
    SELECT sensor_id, latitude, longitude FROM valid_sensors WHERE sensor_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY sensor_id ORDER BY latitude, longitude) = 1),
zone_residents AS (
    SELECT zone_id, population, district FROM valid_zones WHERE zone_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY zone_id ORDER BY population DESC, district DESC NULLS LAST) = 1)
"""


def with_shared_views(query: str, *extra_views: str) -> str:
    """Prepend the shared CTEs to a DuckDB query; ``reports`` holds the usable traffic events."""
    return f"WITH {','.join([_SHARED_VIEWS, *extra_views])} SELECT * FROM ({query})"
