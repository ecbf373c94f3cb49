"""Forecast each zone's probability of frost, heat and strong wind in the next 24 hours."""

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log,
    when,
)

from curbwatch.functions import clock, metrics
from curbwatch.models.logistic import fit_probability
from curbwatch.operators.feeds import with_zone_id
from curbwatch.session import run_concurrently
from curbwatch.workspace import materialize

HORIZON_HOURS = 24
# Wind speeds up to this value are normal and not predictive of storms.
_BREEZE_KMH = 20


def forecast_extremes(
    readings: DataFrame,
    sensor_zones: DataFrame,
    zone_parks: DataFrame,
    cutoff: datetime,
    valid_wind_range: tuple[float, float] = (0, 250),
    valid_pressure_range: tuple[float, float] = (870, 1090),
) -> DataFrame:
    """Forecast a ``probability`` per zone and ``kind`` at the end of each hour with readings.

    This is the probability that any reading in the next 24 hours matches that kind's alert rule.
    ``occurred`` is the actual outcome, and is null until the outcome is known.

    Forecasts start at ``cutoff``. One logistic regression per kind is fitted on the hours whose
    24-hour horizon had ended by then. Features cover the past day's extremes, temperature and
    pressure trends, and the number of readings that could trigger an alert.
    Values outside the valid ranges (km/h and hPa) are treated as device error codes: they are
    excluded from the trends, but still count towards labels because they still trigger alerts.
    """
    first_hour = clock.to_epoch_second(cutoff) // clock.HOUR
    valid_ranges = {"wind_speed": valid_wind_range, "pressure": valid_pressure_range}
    features_df = materialize(
        _build_features_and_labels(readings, sensor_zones, zone_parks, valid_ranges),
        "outlook",
    )
    issue_hour = col("epoch_hour") + 1
    coverage_features = {"coverage": log("day_readings")}
    temperature_features = {
        name: col(name) for name in ("warming", "recent_warming", "is_park")
    }
    features_by_kind = {
        "FROST": {"low": col("low"), **temperature_features, **coverage_features},
        "HEAT": {"high": col("high"), **temperature_features, **coverage_features},
        "WIND": {
            "strong_wind": greatest(col("recent_wind") - _BREEZE_KMH, lit(0)),
            "pressure_fall": greatest(-col("pressure_rise"), lit(0)),
            **coverage_features,
        },
    }

    def forecast(kind: str) -> DataFrame:
        occurred = col(f"{kind}_follows")
        training = features_df.filter(
            (issue_hour + HORIZON_HOURS <= first_hour) & (col("hours_ahead") > 0)
        )
        probability = fit_probability(
            training, features_by_kind[kind], occurred, penalty=10
        )
        return features_df.filter(issue_hour >= first_hour).select(
            "zone_id",
            clock.from_epoch_hour(issue_hour).alias("issued_at"),
            lit(kind).alias("kind"),
            probability.alias("probability"),
            when(occurred | col("horizon_passed"), occurred).alias("occurred"),
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(features_df.sparkSession, forecast, features_by_kind),
    )


def _build_features_and_labels(
    readings: DataFrame,
    sensor_zones: DataFrame,
    zone_parks: DataFrame,
    valid_ranges: Mapping[str, tuple[float, float]],
) -> DataFrame:
    """Build trailing-window features and forward-looking labels per zone-hour with readings."""
    conditions = metrics.extreme_weather_conditions()
    zone_window = Window.partitionBy("zone_id").orderBy("epoch_hour")
    past_day_window = zone_window.rangeBetween(-23, 0)
    horizon_window = zone_window.rangeBetween(1, HORIZON_HOURS)

    def day_over_day_change(measure: str, window_hours: int) -> Column:
        current, previous = (
            zone_window.rangeBetween(1 - window_hours - lag, -lag) for lag in (0, 24)
        )
        return coalesce(
            avg(measure).over(current) - avg(measure).over(previous), lit(0)
        )

    cleaned_cols = {
        name: when(col(name).between(*bounds), col(name))
        for name, bounds in valid_ranges.items()
    }
    last_hour = F.max("epoch_hour").over(Window.partitionBy("zone_id"))
    return (
        with_zone_id(readings.withColumns(cleaned_cols), sensor_zones)
        .groupBy("zone_id", "epoch_hour")
        .agg(
            *(avg(name).alias(name) for name in ("temperature", *valid_ranges)),
            *(
                (count_if(condition) > 0).alias(f"is_{kind}")
                for kind, condition in conditions.items()
            ),
            count("*").alias("readings"),
        )
        .join(zone_parks, "zone_id", "left")
        .select(
            "zone_id",
            "epoch_hour",
            coalesce("is_park", lit(False)).alias("is_park"),
            F.sum("readings").over(past_day_window).alias("day_readings"),
            F.min("temperature").over(past_day_window).alias("low"),
            F.max("temperature").over(past_day_window).alias("high"),
            avg("wind_speed")
            .over(zone_window.rangeBetween(-2, 0))
            .alias("recent_wind"),
            day_over_day_change("temperature", 24).alias("warming"),
            day_over_day_change("temperature", 6).alias("recent_warming"),
            day_over_day_change("pressure", 6).alias("pressure_rise"),
            count("*").over(horizon_window).alias("hours_ahead"),
            (last_hour >= col("epoch_hour") + HORIZON_HOURS).alias("horizon_passed"),
            *(
                F.max(f"is_{kind}").over(horizon_window).alias(f"{kind}_follows")
                for kind in conditions
            ),
        )
    )
