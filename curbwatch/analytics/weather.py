"""Weather analytics: outliers, extreme weather, population exposure and hourly resampling."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    date_sub,
    explode,
    floor,
    lead,
    lit,
    row_number,
    sequence,
    when,
)

from curbwatch.functions import clock, metrics
from curbwatch.operators import series
from curbwatch.operators.feeds import with_zone_id
from curbwatch.operators.joins import join_group_aggregates

_ZONE_HOUR = ["zone_id", "epoch_hour"]


def temperature_outliers(
    readings: DataFrame,
    sensor_zones: DataFrame,
    max_deviation: float = 5,
    min_readings: int = 3,
) -> DataFrame:
    """Return readings more than ``max_deviation`` degrees from their zone's exact hourly median.

    Hours with fewer than ``min_readings`` are skipped. For an even count, the median is the lower
    of the two middle values.
    """
    zone_readings = with_zone_id(readings, sensor_zones)
    medians = (
        series.cumulative_histogram(
            zone_readings, _ZONE_HOUR, "temperature", floor("temperature")
        )
        .groupBy(*_ZONE_HOUR)
        .agg(
            series.percentile_of("temperature", 50).alias("median_temp"),
            F.sum("count").alias("group_readings"),
        )
        .filter(col("group_readings") >= min_readings)
    )
    return (
        join_group_aggregates(zone_readings, medians, _ZONE_HOUR, size="group_readings")
        .filter(F.abs(col("temperature") - col("median_temp")) > max_deviation)
        .select(
            "reading_id",
            "sensor_id",
            "zone_id",
            "event_ts",
            "temperature",
            "median_temp",
            "group_readings",
        )
    )


def extreme_weather_spells(readings: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Find each zone's runs of consecutive FROST, HEAT or WIND days and their extreme values."""
    kinds = array(
        *(
            when(condition, kind)
            for kind, condition in metrics.extreme_weather_conditions().items()
        )
    )
    kind = col("kind")
    value = when(kind == "WIND", col("wind_speed")).otherwise(col("temperature"))
    extreme_value = when(kind == "FROST", F.min("value")).otherwise(F.max("value"))
    day_rank = row_number().over(Window.partitionBy("zone_id", "kind").orderBy("day"))
    return (
        with_zone_id(readings.filter(metrics.is_extreme_weather()), sensor_zones)
        .withColumn("kind", explode(kinds))
        .dropna(subset="kind")
        .withColumn("value", value)
        .groupBy("zone_id", "kind", "day")
        .agg(count("*").alias("readings"), extreme_value.alias("value"))
        .withColumn("spell", date_sub("day", day_rank))
        .groupBy("zone_id", "kind", "spell")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").cast("int").alias("days"),
            F.sum("readings").alias("readings"),
            extreme_value.alias("extreme_value"),
        )
        .drop("spell")
    )


def population_exposure(
    readings: DataFrame, sensor_zones: DataFrame, zone_populations: DataFrame
) -> DataFrame:
    """Count zones, residents and person-hours exposed to extreme weather per district and day."""
    return (
        with_zone_id(readings.filter(metrics.is_extreme_weather()), sensor_zones)
        .groupBy("zone_id", "day")
        .agg(count_distinct("epoch_hour").alias("hours"))
        .join(zone_populations, "zone_id")
        .groupBy("district", "day")
        .agg(
            count("*").alias("zones"),
            F.sum("population").alias("residents"),
            F.sum(col("population") * col("hours")).alias("person_hours"),
        )
    )


def night_heat_island(
    readings: DataFrame, sensor_zones: DataFrame, zone_parks: DataFrame
) -> DataFrame:
    """Compute each non-park zone's nightly mean temperature and its ``excess`` over all parks."""
    is_night = metrics.time_slot(clock.hour_of_day(col("epoch_hour"))) == "Night"
    park_temp_sum, park_reading_count = (
        F.sum(when(col("is_park"), col(name))).over(Window.partitionBy("day"))
        for name in ("temperature_sum", "readings")
    )
    return (
        readings.filter(is_night)
        .groupBy("sensor_id", "day")
        .agg(
            count("*").alias("readings"), F.sum("temperature").alias("temperature_sum")
        )
        .join(sensor_zones, "sensor_id")
        .groupBy("zone_id", "day")
        .agg(
            F.sum("readings").alias("readings"),
            F.sum("temperature_sum").alias("temperature_sum"),
        )
        .join(zone_parks, "zone_id")
        .withColumn("park_temp", park_temp_sum / park_reading_count)
        .filter(~col("is_park"))
        .withColumn("night_temp", col("temperature_sum") / col("readings"))
        .withColumn("excess", col("night_temp") - col("park_temp"))
        .select("zone_id", "day", "readings", "night_temp", "park_temp", "excess")
    )


def hourly_temperature_fill(readings: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Compute each sensor's hourly mean temperature, filling gaps by linear interpolation.

    A gap is filled only if the observed hours on either side are at most ``max_gap_hours`` apart.
    """
    sensor_window = Window.partitionBy("sensor_id").orderBy("epoch_hour")
    mean = col("mean")
    gap = col("gap")
    step = col("step")
    steps = sequence(lit(0), when(gap <= max_gap_hours, gap - 1).otherwise(0))
    is_filled = step > 0
    return (
        readings.groupBy("sensor_id", "epoch_hour")
        .agg(avg("temperature").alias("mean"))
        .withColumns(
            {
                "gap": lead("epoch_hour").over(sensor_window) - col("epoch_hour"),
                "rise": lead(mean).over(sensor_window) - mean,
            }
        )
        .withColumn("step", explode(steps))
        .select(
            "sensor_id",
            clock.from_epoch_hour(col("epoch_hour") + step).alias("hour_start"),
            when(is_filled, mean + col("rise") * step / gap)
            .otherwise(mean)
            .alias("temperature"),
            is_filled.alias("filled"),
        )
    )
