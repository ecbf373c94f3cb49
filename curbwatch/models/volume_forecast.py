"""Forecast each traffic sensor's hourly vehicle count for the next week."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    explode,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    try_element_at,
    weekday,
    when,
)

from curbwatch.functions import clock
from curbwatch.session import small_task_settings
from curbwatch.workspace import materialize

WEEK_HOURS = 7 * 24


def forecast_volume(events: DataFrame, start: datetime) -> DataFrame:
    """Return predicted and actual vehicle counts for the 168 hours from ``start`` (on the hour).

    The model is a seasonal mean with shrinkage. The sensor's overall hourly mean is refined by hour
    of day, then by hour of day on weekdays or weekends, then by hour of week, with each level
    weighted by its number of observed hours. It is fitted in one pass on events before ``start``,
    and no task processes more than 168 rows per sensor.
    """
    first_hour = clock.to_epoch_second(start) // clock.HOUR
    hour_offset = col("epoch_hour") - first_hour
    vehicles = col("vehicles")
    hour_of_week_stats = (
        events.filter(hour_offset < WEEK_HOURS)
        .groupBy("sensor_id", "epoch_hour")
        .agg(F.sum("vehicle_count").alias("vehicles"))
        .groupBy(
            "sensor_id", pmod(hour_offset, lit(WEEK_HOURS)).cast("int").alias("slot")
        )
        .agg(
            struct(
                count_if(hour_offset < 0).alias("hours"),
                F.sum(when(hour_offset < 0, vehicles)).alias("vehicles"),
                F.sum(when(hour_offset >= 0, vehicles)).alias("actual_vehicles"),
            ).alias("seen")
        )
    )
    forecast_hours = (
        hour_of_week_stats.groupBy("sensor_id")
        .agg(
            map_from_entries(collect_list(struct("slot", "seen"))).alias("slots"),
            F.sum("seen.hours").alias("history"),
        )
        .filter(col("history") > 0)
        .withColumn("slot", explode(sequence(lit(0), lit(WEEK_HOURS - 1))))
        .withColumn("seen", try_element_at("slots", "slot"))
        .withColumn("epoch_hour", (col("slot") + first_hour).cast("long"))
        .select("sensor_id", "epoch_hour", "seen.*")
        .fillna(0, ["hours", "vehicles"])
    )

    hour = clock.hour_of_day(col("epoch_hour"))
    is_weekend = (
        weekday(clock.date_from_epoch_second(col("epoch_hour") * clock.HOUR)) >= 5
    )
    forecast_hours = forecast_hours.withColumns({"hour": hour, "weekend": is_weekend})
    # (grouping columns, weight of the previous estimate in observed hours), from coarse to fine.
    shrinkage_levels = [
        ((), 0),
        (("hour",), 0.1),
        (("hour", "weekend"), 0.2),
        (("epoch_hour",), 8),
    ]
    estimate = lit(0.0)
    for group_cols, prior_weight in shrinkage_levels:
        group_window = Window.partitionBy("sensor_id", *group_cols)
        estimate = (F.sum(vehicles).over(group_window) + prior_weight * estimate) / (
            F.sum("hours").over(group_window) + prior_weight
        )
    forecast = forecast_hours.select(
        "sensor_id",
        clock.from_epoch_hour(col("epoch_hour")).alias("hour_start"),
        estimate.alias("predicted_vehicles"),
        "actual_vehicles",
    )
    with small_task_settings(events):
        return materialize(forecast, "forecast")
