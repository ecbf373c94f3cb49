"""Dropping implausible rows. All of these are filters that reach the file scan."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from curbwatch.functions import clock, rules


def validate_sensors(sensors: DataFrame) -> DataFrame:
    """Registry rows with possible coordinates and a known status."""
    return sensors.filter(rules.passes_all_rules(rules.sensor_rules()))


def validate_weather(weather: DataFrame) -> DataFrame:
    """Readings with a plausible temperature, humidity and pressure."""
    return weather.filter(rules.passes_all_rules(rules.weather_rules()))


def validate_traffic(traffic: DataFrame) -> DataFrame:
    """Events with a plausible vehicle count and speed."""
    return traffic.filter(rules.passes_all_rules(rules.traffic_rules()))


def validate_zones(zones: DataFrame) -> DataFrame:
    """Zones with a possible population and area."""
    return zones.filter(rules.passes_all_rules(rules.zone_rules()))


def usable_readings(weather: DataFrame) -> DataFrame:
    """Valid readings with a sender and a real time: what analyses mean by *readings*."""
    return _with_time_columns(validate_weather(weather))


def usable_events(traffic: DataFrame) -> DataFrame:
    """Valid traffic rows with a sender and a real time: what analyses mean by *events*."""
    return _with_time_columns(validate_traffic(traffic))


def _with_time_columns(rows: DataFrame) -> DataFrame:
    """Add ``event_ts``, ``epoch_second``, ``epoch_hour`` and ``day``; unused ones cost nothing."""
    time = col("event_ts")
    seconds = col("epoch_second")
    coarser = {
        "epoch_hour": clock.floor_div(seconds, clock.HOUR),
        "day": clock.date_from_epoch_second(seconds),
    }
    return (
        clock.with_event_ts(rows.filter(col("sensor_id").isNotNull()))
        .filter(time.isNotNull())
        .withColumn("epoch_second", clock.epoch_second(time))
        .withColumns(coarser)
    )
