"""Reports that join traffic with weather readings from any sensor in the same zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    isnan,
    struct,
    when,
)

from curbwatch.functions import clock, metrics
from curbwatch.functions.numeric import ratio_of_sums
from curbwatch.operators.alerts import is_accident
from curbwatch.operators.asof import as_of_join
from curbwatch.operators.feeds import with_zone_id

HEAVY_RAIN_MM = 2.5
# Minimum relative humidity at which freezing air deposits hoar frost on the road.
HOAR_FROST_HUMIDITY = 90


def traffic_with_latest_weather(
    readings: DataFrame,
    events: DataFrame,
    sensor_zones: DataFrame,
    max_age_seconds: int = 3 * clock.HOUR,
) -> DataFrame:
    """Left as-of join each event to its zone's latest reading, at most ``max_age_seconds`` old.

    Timestamp ties are broken by lowest sensor id, then highest temperature, then highest humidity.
    """
    sort_key = struct(
        col("sensor_id").alias("weather_sensor_id"),
        (-col("temperature")).alias("coldness"),
        (-col("humidity")).alias("dryness"),
        "temperature",
        "humidity",
    )
    timeline = (
        with_zone_id(readings, sensor_zones)
        .groupBy("zone_id", "epoch_second")
        .agg(F.min(sort_key).alias("reading"))
    )
    zone_events = with_zone_id(events, sensor_zones).select(
        "event_id", "sensor_id", "zone_id", "epoch_second", "vehicle_count", "avg_speed"
    )
    joined = as_of_join(
        zone_events, timeline, ["zone_id"], "epoch_second", clock.HOUR, max_age_seconds
    )
    return joined.select(
        "event_id",
        "sensor_id",
        "zone_id",
        clock.from_epoch_second(col("epoch_second")).alias("event_ts"),
        "vehicle_count",
        "avg_speed",
        "latest.reading.weather_sensor_id",
        clock.from_epoch_second(col("latest.epoch_second")).alias("weather_ts"),
        "latest.reading.temperature",
        "latest.reading.humidity",
    )


def hourly_rain(readings: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Return maximum rainfall per zone and clock hour, ignoring null, NaN and negative values."""
    valid_readings = readings.filter((col("rainfall") >= 0) & ~isnan("rainfall"))
    return (
        with_zone_id(valid_readings, sensor_zones)
        .groupBy("zone_id", "epoch_hour")
        .agg(F.max("rainfall").alias("rain"))
    )


def _hourly_traffic(events: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    return (
        with_zone_id(events, sensor_zones)
        .groupBy("zone_id", "epoch_hour")
        .agg(
            count("*").alias("events"),
            F.sum("vehicle_count").alias("vehicles"),
            F.sum("avg_speed").alias("speed_sum"),
            count_if(is_accident()).alias("accident_reports"),
        )
    )


def rain_effect_on_traffic(
    readings: DataFrame, events: DataFrame, sensor_zones: DataFrame
) -> DataFrame:
    """Compute average speed and accident report rate per zone, rain class and peak-hour flag."""
    rain = col("rain")
    rain_class = (
        when(rain.isNull(), "UNKNOWN")
        .when(rain == 0, "DRY")
        .when(rain < HEAVY_RAIN_MM, "LIGHT")
        .otherwise("HEAVY")
    )
    is_peak = metrics.is_peak(clock.hour_of_day(col("epoch_hour")))
    return (
        _hourly_traffic(events, sensor_zones)
        .join(hourly_rain(readings, sensor_zones), ["zone_id", "epoch_hour"], "left")
        .groupBy(
            "zone_id",
            rain_class.alias("rain_class"),
            is_peak.cast("int").alias("is_peak_hour"),
        )
        .agg(
            F.sum("events").alias("events"),
            ratio_of_sums("speed_sum", "events").alias("avg_speed"),
            ratio_of_sums("accident_reports", "events").alias("accident_share"),
        )
    )


def road_icing_hours(
    readings: DataFrame,
    events: DataFrame,
    sensor_zones: DataFrame,
    drying_hours: int = 12,
) -> DataFrame:
    """Find the hours in which a zone's roads may be icy, with their traffic totals.

    Most of the hour's readings must show frost. ``cause`` is WET_ROAD if the zone had rain in that
    hour or the preceding ``drying_hours``, otherwise HOAR_FROST if most readings show humid air.
    """
    lookback = (
        Window.partitionBy("zone_id")
        .orderBy("epoch_hour")
        .rangeBetween(-drying_hours, 0)
    )
    conditions = {
        "freezing": metrics.extreme_weather_conditions()["FROST"],
        "humid": col("humidity") >= HOAR_FROST_HUMIDITY,
    }
    cause = when(F.max("rained").over(lookback), "WET_ROAD").when(
        col("humid"), "HOAR_FROST"
    )
    return (
        with_zone_id(readings, sensor_zones)
        .groupBy("zone_id", "epoch_hour")
        .agg(
            avg("temperature").alias("avg_temp"),
            bool_or((col("rainfall") > 0) & ~isnan("rainfall")).alias("rained"),
            *(
                (2 * count_if(cond) > count("*")).alias(name)
                for name, cond in conditions.items()
            ),
        )
        .withColumn("cause", cause)
        .filter(col("freezing") & col("cause").isNotNull())
        .join(_hourly_traffic(events, sensor_zones), ["zone_id", "epoch_hour"], "left")
        .fillna(0, ["vehicles", "accident_reports"])
        .withColumn("hour_start", clock.from_epoch_hour(col("epoch_hour")))
        .select(
            "zone_id", "hour_start", "cause", "avg_temp", "vehicles", "accident_reports"
        )
    )
