"""Predict the probability that a traffic sensor reports an accident in a given hour."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    log,
    log1p,
)

from curbwatch.analytics.road_weather import hourly_rain
from curbwatch.functions import clock, metrics
from curbwatch.functions.numeric import finite_or_null
from curbwatch.models.logistic import cyclical_hour_features, fit_probability
from curbwatch.operators.alerts import is_accident, is_critical
from curbwatch.operators.joins import join_dimension
from curbwatch.workspace import materialize

# Each sensor's accident rate is smoothed with a prior of one accident in this many hours.
_PRIOR_HOURS = 300


def accident_risk(
    readings: DataFrame,
    events: DataFrame,
    sensor_zones: DataFrame,
    cutoff: datetime,
    days: int = 7,
) -> DataFrame:
    """Predict ``risk`` for each sensor-hour with events in the ``days`` starting at ``cutoff``.

    ``cutoff`` must be on the hour. A logistic regression is fitted on the earlier hours, using the
    sensor's historical accident rate, the previous hour's road conditions, the time of day and the
    zone's rainfall. No feature uses traffic data from the scored hour or later.
    """
    first_hour = clock.to_epoch_second(cutoff) // clock.HOUR
    hour = col("epoch_hour")
    had_accident = col("had_accident")
    sensor_window = Window.partitionBy("sensor_id").orderBy(hour)
    history_window = sensor_window.rowsBetween(Window.unboundedPreceding, -1)
    is_consecutive = lag(hour).over(sensor_window).eqNullSafe(hour - 1)
    onset_count = count_if(had_accident & ~col("accident_before")).over(history_window)
    history = materialize(
        events.filter(hour < first_hour + 24 * days)
        .groupBy("sensor_id", hour)
        .agg(
            bool_or(is_accident()).alias("had_accident"),
            bool_or(is_critical()).alias("jammed"),
        )
        .withColumns(
            {
                "accident_before": is_consecutive
                & lag(had_accident).over(sensor_window),
                "jammed_before": is_consecutive & lag("jammed").over(sensor_window),
            }
        )
        .withColumn(
            "past_rate",
            (onset_count + 1) / (count("*").over(history_window) + _PRIOR_HOURS),
        )
        .join(sensor_zones, "sensor_id", "left"),
        "counter-hours",
    )
    sensor_hours = join_dimension(
        history, hourly_rain(readings, sensor_zones), ["zone_id", "epoch_hour"], "left"
    )
    rain = coalesce(finite_or_null(col("rain")), lit(0))
    features = {
        "record": log("past_rate"),
        "accident_before": col("accident_before"),
        "jammed_before": col("jammed_before"),
        "wet": rain > 0,
        "rain": log1p(rain),
        "peak": metrics.is_peak(clock.hour_of_day(hour)),
        **cyclical_hour_features(clock.hour_of_day(hour)),
    }
    risk = fit_probability(
        sensor_hours.filter(hour < first_hour), features, had_accident
    )
    return sensor_hours.filter(hour >= first_hour).select(
        "sensor_id",
        clock.from_epoch_hour(hour).alias("hour_start"),
        risk.alias("risk"),
        had_accident,
    )
