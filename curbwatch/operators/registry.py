"""Deduplicated views of the sensor and zone registries, which may contain duplicate IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, struct

from curbwatch.functions import clock
from curbwatch.functions.numeric import ordinal_to_label, label_to_ordinal
from curbwatch.operators.validation import validate_sensors, validate_zones
from curbwatch.schemas import STATUSES

# Effective time of the initial registry, in microseconds. Earlier than any possible row timestamp.
MIN_INSTANT = -(2**62)
# Tie-breaker columns for a sensor's records with the same timestamp. The greatest is current.
RECORD_ORDER = (
    "status",
    "zone_id",
    "latitude",
    "longitude",
    "sensor_type",
    "installation_date",
)


def registered_sensors(sensors: DataFrame) -> DataFrame:
    """Return the valid registry rows with a non-null ``sensor_id``."""
    return validate_sensors(sensors).filter(col("sensor_id").isNotNull())


def registered_ids(sensors: DataFrame) -> DataFrame:
    """Return the distinct ``sensor_id`` values that have a valid registry row."""
    return registered_sensors(sensors).select("sensor_id").distinct()


def sensor_zones(sensors: DataFrame) -> DataFrame:
    """Return the minimum ``zone_id`` per sensor, excluding sensors without a zone."""
    return (
        registered_sensors(sensors)
        .filter(col("zone_id").isNotNull())
        .groupBy("sensor_id")
        .agg(F.min("zone_id").alias("zone_id"))
    )


def sensor_positions(sensors: DataFrame) -> DataFrame:
    """Return the minimum (``latitude``, ``longitude``) pair per sensor."""
    return (
        registered_sensors(sensors)
        .groupBy("sensor_id")
        .agg(F.min(struct("latitude", "longitude")).alias("position"))
        .select("sensor_id", "position.*")
    )


def registry_history(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    """Union the valid initial records and updates, with their effective time in ``instant``."""
    initial_records = registered_sensors(sensors).withColumn(
        "instant", lit(MIN_INSTANT)
    )
    update_records = registered_sensors(updates).withColumn(
        "instant", clock.epoch_micros(col("received_at"))
    )
    return initial_records.unionByName(update_records.drop("received_at"))


def current_records(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest valid record for each sensor, using the registry schema."""
    latest = F.max(struct("instant", *RECORD_ORDER)).alias("latest")
    records = registry_history(sensors, updates).groupBy("sensor_id").agg(latest)
    return records.select("sensor_id", "latest.*").select(sensors.columns)


def status_timeline(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the ``status`` per sensor and ``instant``, breaking ties by highest severity."""
    most_severe = ordinal_to_label(
        F.max(label_to_ordinal(col("status"), STATUSES)), STATUSES
    ).alias("status")
    return (
        registry_history(sensors, updates)
        .groupBy("sensor_id", "instant")
        .agg(most_severe)
    )


def zone_timeline(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the latest ``zone_id`` per sensor and ``epoch_day`` with records (lowest on ties)."""
    instant = col("instant")
    return (
        registry_history(sensors, updates)
        .filter(col("zone_id").isNotNull())
        .groupBy(
            "sensor_id",
            clock.floor_div(instant, clock.DAY * clock.MICROS).alias("epoch_day"),
        )
        .agg(F.min(struct(-instant, "zone_id"))["zone_id"].alias("zone_id"))
    )


def zone_populations(zones: DataFrame) -> DataFrame:
    """Return each zone's ``population`` and ``district`` from its highest-population valid row."""
    return (
        validate_zones(zones)
        .filter(col("zone_id").isNotNull())
        .groupBy("zone_id")
        .agg(F.max(struct("population", "district")).alias("largest"))
        .select("zone_id", "largest.*")
    )


def zone_parks(zones: DataFrame) -> DataFrame:
    """Return ``is_park`` per valid zone, true if any of its valid rows has zone type PARK."""
    return (
        validate_zones(zones)
        .groupBy("zone_id")
        .agg(bool_or(col("zone_type").eqNullSafe("PARK")).alias("is_park"))
    )
