"""Predict the probability that a sensor is reported offline on a given day."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    least,
    lit,
    sequence,
    sqrt,
    struct,
)

from curbwatch.functions import rules
from curbwatch.functions.numeric import label_to_ordinal, sum_or_zero
from curbwatch.models.logistic import fit_probability
from curbwatch.operators.feeds import union_feeds
from curbwatch.operators.registry import registered_sensors
from curbwatch.schemas import STATUSES
from curbwatch.workspace import materialize


def predict_failure_risk(
    sensors: DataFrame,
    updates: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    first_day: date,
    days: int = 7,
) -> DataFrame:
    """Predict ``risk`` for every registered sensor on each of the ``days`` from ``first_day``.

    Devices degrade before they fail, so the logistic regression uses the invalid row rate of each
    of the last three days, whether the previous day had no data, and the start-of-day status. It is
    fitted on the days before ``first_day``, and a day's features use only data received before it.
    """
    calendar = _build_sensor_calendar(
        sensors, updates, weather, traffic, first_day, days
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("day")
    history_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    status = coalesce(
        last("closing_status", ignorenulls=True).over(history_window), "initial_status"
    )

    def lag_invalid_share(days_ago: int) -> Column:
        return coalesce(lag("invalid_share", days_ago).over(sensor_window), lit(0))

    features = {
        **{
            f"invalid_{days_ago}_days_ago": lag_invalid_share(days_ago)
            for days_ago in (1, 2, 3)
        },
        "faltering": sqrt(lag_invalid_share(1) * lag_invalid_share(2)),
        "silent": lag("invalid_share").over(sensor_window).isNull(),
        "offline": status == STATUSES.index("OFFLINE"),
        "in_maintenance": status == STATUSES.index("MAINTENANCE"),
    }
    features_df = materialize(calendar.withColumns(features), "sensor-calendar")
    risk = fit_probability(
        features_df.filter(col("day") < first_day),
        {name: col(name) for name in features},
        col("reported_offline"),
    )
    return features_df.filter(col("day") >= first_day).select(
        "sensor_id", "day", risk.alias("risk"), "reported_offline"
    )


def _build_sensor_calendar(
    sensors: DataFrame,
    updates: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    first_day: date,
    days: int,
) -> DataFrame:
    """Build a date spine per registered sensor, from its first data to the end of the forecast."""
    last_day = first_day + timedelta(days=days - 1)
    arrival_day = col("received_at").cast("date").alias("day")
    severity = label_to_ordinal(col("status"), STATUSES)
    daily_quality = materialize(
        union_feeds(
            weather.withColumn("invalid", rules.fails_any_rule(rules.weather_rules())),
            traffic.withColumn("invalid", rules.fails_any_rule(rules.traffic_rules())),
        )
        .groupBy("sensor_id", arrival_day)
        .agg((count_if("invalid") / (count("*") + 1)).alias("invalid_share")),
        "sent-per-day",
    )
    daily_status = updates.groupBy("sensor_id", arrival_day).agg(
        sum_or_zero((col("status") == "OFFLINE").cast("int")).alias("offline_reports"),
        F.max(struct("received_at", severity.alias("status")))["status"].alias(
            "closing_status"
        ),
    )
    date_range = sequence(least("first_sent", lit(first_day)), lit(last_day))
    return (
        registered_sensors(sensors)
        .groupBy("sensor_id")
        .agg(F.max(severity).alias("initial_status"))
        .join(
            daily_quality.groupBy("sensor_id").agg(F.min("day").alias("first_sent")),
            "sensor_id",
            "left",
        )
        .select("sensor_id", "initial_status", explode(date_range).alias("day"))
        .join(daily_quality, ["sensor_id", "day"], "left")
        .join(daily_status, ["sensor_id", "day"], "left")
        .withColumn("reported_offline", coalesce("offline_reports", lit(0)) > 0)
    )
