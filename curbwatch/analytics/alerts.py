"""Alert reports: counts by type, masked alerts and point-in-time alerts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    lit,
    max_by,
    when,
)

from curbwatch.functions.clock import DAY, MICROS, floor_div, from_epoch_second
from curbwatch.functions.metrics import is_extreme_weather, with_reading_metrics
from curbwatch.functions.numeric import sum_or_zero
from curbwatch.operators import alerts
from curbwatch.operators.asof import as_of_join
from curbwatch.operators.enrichment import (
    SENSOR_DAY,
    ValidFeeds,
    count_registry_duplicates,
)
from curbwatch.operators.registry import status_timeline


def build_weighted_alerts(feeds: ValidFeeds) -> DataFrame:
    """Build the alerts dataset pre-aggregated by rule inputs, with ``rows`` as each row's weight.

    The rules distinguish two reading categories and eight event categories. Counting each per
    sensor and day before the join yields at most 16 rows instead of k readings * m events.
    """
    reading_counts = (
        with_reading_metrics(feeds.weather)
        .groupBy(*SENSOR_DAY, "weather_alert")
        .agg(count("*").alias("readings"))
    )
    event_counts = feeds.traffic.groupBy(
        *SENSOR_DAY,
        when(alerts.is_critical(), col("traffic_density")).alias("traffic_density"),
        alerts.road_incident().alias("incident_type"),
    ).agg(count("*").alias("events"))
    weight = col("copies") * coalesce("readings", lit(1)) * coalesce("events", lit(1))
    return alerts.generate_alerts(
        count_registry_duplicates(feeds, "zone_id", "status")
        .join(
            reading_counts.join(event_counts, SENSOR_DAY, "left"), "sensor_id", "left"
        )
        .withColumn("rows", weight)
    )


def alert_counts_by_zone_day(feeds: ValidFeeds) -> DataFrame:
    """Count alerts by type, total alerts and distinct alerting sensors per zone and date."""
    counts_by_type = (
        sum_or_zero(when(col("alert_type") == name, col("rows"))).alias(name.lower())
        for name in alerts.ALERT_TYPES
    )
    return (
        build_weighted_alerts(feeds)
        .groupBy("zone_id", "date")
        .agg(
            *counts_by_type,
            F.sum("rows").alias("alerts"),
            count_distinct("sensor_id").alias("sensors"),
        )
    )


def masked_alerts(feeds: ValidFeeds) -> DataFrame:
    """Count, per zone, how often each raised alert type masks another matching the same row."""
    matched_types = array(*(rule() for rule in alerts.ALL_RULES))
    return (
        build_weighted_alerts(feeds)
        .withColumn("hidden_type", explode(matched_types))
        .filter(col("hidden_type") != col("alert_type"))
        .groupBy("zone_id", "alert_type", "hidden_type")
        .agg(
            F.sum("rows").alias("alert_rows"),
            count_distinct("sensor_id").alias("sensors"),
        )
    )


def weather_alerts_as_of(
    readings: DataFrame, sensors: DataFrame, updates: DataFrame
) -> DataFrame:
    """Generate weather-feed alerts using each sensor's status as of the reading's event time."""
    is_extreme = is_extreme_weather().cast("int").alias("weather_alert")
    flagged = readings.select("reading_id", "sensor_id", "epoch_second", is_extreme)
    # Readings have one-second precision, so only the latest record as of each second can match.
    ceil_second = -floor_div(-col("instant"), MICROS)
    timeline = (
        status_timeline(sensors, updates)
        .groupBy("sensor_id", ceil_second.alias("epoch_second"))
        .agg(max_by("status", "instant").alias("status"))
    )
    with_status = as_of_join(
        flagged, timeline, ["sensor_id"], "epoch_second", 7 * DAY
    ).select(
        "reading_id",
        "sensor_id",
        from_epoch_second(col("epoch_second")).alias("event_ts"),
        "latest.status",
        "weather_alert",
    )
    return alerts.generate_alerts(with_status, alerts.WEATHER_FEED_RULES).drop(
        "weather_alert"
    )
