"""Anomaly scores for readings that pass validation but deviate from their sensor's baseline."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    asinh,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    covar_pop,
    exists,
    explode,
    greatest,
    least,
    lit,
    percentile_approx,
    sequence,
    sqrt,
    struct,
    when,
)

from curbwatch.analytics.fleet import stuck_temperature_runs
from curbwatch.functions import clock, linalg
from curbwatch.functions.numeric import finite_or_null, ordinal_to_label
from curbwatch.operators.joins import join_group_aggregates, join_dimension
from curbwatch.schemas import WEATHER_MEASURES
from curbwatch.workspace import materialize

# Wind and rain vary in proportion to their magnitude. Above these thresholds, in km/h and mm,
# they are compared on a log scale so that storms aren't flagged as sensor faults.
_LOG_SCALE_THRESHOLDS = {"wind_speed": 4.0, "rainfall": 1.0}
# Typical deviation of a healthy sensor from nearby sensors, on each measure's scale.
_TYPICAL_SPREAD = {
    "temperature": 1.0,
    "humidity": 4.0,
    "pressure": 1.0,
    "wind_speed": 0.3,
    "rainfall": 0.5,
}
# Floor on a sensor's standard deviation, in typical spreads, even after weeks without rain.
_MIN_SPREAD = 0.5
# Weight of the prior, as a pseudo-count of typical readings. New sensors use only the prior.
_PRIOR_READINGS = 5
# Zone-hours with fewer sensors than this fall back to the citywide median.
_MIN_PEERS = 5

_WHITENED_COLUMNS = [f"whitened_{name}" for name in WEATHER_MEASURES]


def score_anomalies(
    readings: DataFrame,
    sensor_zones: DataFrame,
    cutoff: datetime,
    threshold: float = 6.0,
    clip_limit: float = 8.0,
) -> DataFrame:
    """Score every reading against its sensor's baseline, fitted on data before ``cutoff``.

    The zone-hour median is subtracted first to remove the shared weather signal. Each sensor's
    baseline is the mean and covariance of its residuals across all five measures. ``score`` is the
    Mahalanobis distance from that baseline, ``is_anomaly`` flags scores above ``threshold``, and
    ``suspect`` names the measure that deviates most. ``drift`` is the distance of the sensor's
    daily mean, which averages out noise but retains a persistent shift. A missing measure has a
    residual of zero.

    To limit the effect of outliers, baselines and drift use residuals clipped to ``clip_limit``
    typical spreads; pass infinity to disable clipping. Scores always use unclipped residuals.

    A stuck temperature sensor can stay close to its baseline for hours. Readings in such a run are
    marked ``is_frozen`` and are anomalies regardless of their score.
    """
    residuals = materialize(_compute_residuals(readings, sensor_zones), "residuals")
    limit = lit(clip_limit)
    clipped = residuals.withColumns(
        {name: greatest(least(name, limit), -limit) for name in WEATHER_MEASURES}
    )
    baselines = _fit_baselines(
        clipped, col("event_ts") < clock.timestamp_ntz_literal(cutoff)
    )
    scored = _with_mahalanobis_distance(
        join_group_aggregates(residuals, baselines, ["sensor_id"]).drop("count"),
        "score",
    )
    abs_z_scores = array(
        *(
            F.abs(_deviation_from_mean(name)) / col(f"spread_{name}")
            for name in WEATHER_MEASURES
        )
    )
    suspect_index = (
        array_position(abs_z_scores, array_max(abs_z_scores)).cast("int") - 1
    )
    scored = scored.withColumn(
        "suspect", ordinal_to_label(suspect_index, WEATHER_MEASURES)
    )
    sensor_days = _compute_daily_drift(clipped, baselines).join(
        _constant_temperature_runs(readings), ["sensor_id", "day"], "left"
    )
    event_ts = col("event_ts")
    exceeds_threshold = col("score") > threshold
    in_run = exists(
        "runs", lambda run: event_ts.between(run["run_start"], run["run_end"])
    )
    is_frozen = in_run.eqNullSafe(True)
    return join_group_aggregates(scored, sensor_days, ["sensor_id", "day"]).select(
        "reading_id",
        "sensor_id",
        "zone_id",
        "event_ts",
        "score",
        (exceeds_threshold | is_frozen).alias("is_anomaly"),
        when(is_frozen & ~exceeds_threshold, "temperature")
        .otherwise(col("suspect"))
        .alias("suspect"),
        "drift",
        is_frozen.alias("is_frozen"),
    )


def _constant_temperature_runs(readings: DataFrame) -> DataFrame:
    """Collect constant-temperature ``runs`` per sensor-day (fewer runs than seconds in a day)."""
    days = sequence(col("run_start").cast("date"), col("run_end").cast("date"))
    return (
        stuck_temperature_runs(readings)
        .withColumn("day", explode(days))
        .groupBy("sensor_id", "day")
        .agg(collect_list(struct("run_start", "run_end")).alias("runs"))
    )


def _deviation_from_mean(name: str) -> Column:
    return col(name) - col(f"mean_{name}")


def _with_mahalanobis_distance(df: DataFrame, name: str) -> DataFrame:
    """Add the Mahalanobis distance of residuals that have been joined to their baseline."""
    whitened = linalg.with_whitened_vector(
        df, [*map(_deviation_from_mean, WEATHER_MEASURES)], _WHITENED_COLUMNS
    )
    return whitened.withColumn(
        name, sqrt(sum(col(column) * col(column) for column in _WHITENED_COLUMNS))
    )


def _group_medians(
    sensor_hours: DataFrame, keys: Sequence[str], name: str, min_sensors: int
) -> DataFrame:
    """Compute each measure's approximate median across a group's sensors as the struct ``name``."""
    medians = (
        percentile_approx(measure, 0.5, 200).alias(measure)
        for measure in WEATHER_MEASURES
    )
    return sensor_hours.groupBy(*keys).agg(
        F.sum("count").alias("count"),
        when(count("*") >= min_sensors, struct(*medians)).alias(name),
    )


def _compute_residuals(readings: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Return each measure's deviation from the hourly zone or city median, in typical spreads."""
    rescaled = {
        name: asinh(col(name) / threshold)
        for name, threshold in _LOG_SCALE_THRESHOLDS.items()
    }
    cleaned = readings.withColumns(
        {
            name: finite_or_null(rescaled.get(name, col(name)))
            for name in WEATHER_MEASURES
        }
    )
    with_zones = join_dimension(cleaned, sensor_zones, ["sensor_id"], "left")
    # Aggregate to one row per sensor-hour so that a high-volume sensor can't dominate the median.
    sensor_hours = materialize(
        with_zones.groupBy("zone_id", "epoch_hour", "sensor_id").agg(
            count("*").alias("count"),
            *(avg(name).alias(name) for name in WEATHER_MEASURES),
        ),
        "sensor-hours",
    )
    city_medians = _group_medians(sensor_hours, ["epoch_hour"], "city", min_sensors=1)
    zone_medians = _group_medians(
        sensor_hours, ["zone_id", "epoch_hour"], "zone", _MIN_PEERS
    )
    with_medians = join_group_aggregates(with_zones, city_medians, ["epoch_hour"]).drop(
        "count"
    )
    with_medians = join_group_aggregates(
        with_medians, zone_medians, ["zone_id", "epoch_hour"], how="left"
    )
    residuals = (
        ((col(name) - coalesce(f"zone.{name}", f"city.{name}")) / spread).alias(name)
        for name, spread in _TYPICAL_SPREAD.items()
    )
    passthrough_cols = ("reading_id", "sensor_id", "zone_id", "event_ts", "day")
    return with_medians.select(*passthrough_cols, *residuals).fillna(
        0.0, WEATHER_MEASURES
    )


def _fit_baselines(residuals: DataFrame, is_training: Column) -> DataFrame:
    """Fit each sensor's residual means, standard deviations and covariance Cholesky factor."""
    lower_triangle = [
        [(a, b) for b in WEATHER_MEASURES[: i + 1]]
        for i, a in enumerate(WEATHER_MEASURES)
    ]
    training_count = count_if(is_training)

    def estimate_covariance(a: str, b: str) -> Column:
        co_moment = coalesce(covar_pop(a, b) * training_count, lit(0))
        prior = _PRIOR_READINGS + training_count * _MIN_SPREAD**2 if a == b else 0
        return ((co_moment + prior) / (training_count + _PRIOR_READINGS)).alias(
            f"{a}_by_{b}"
        )

    moments = (
        residuals.withColumns(
            {name: when(is_training, col(name)) for name in WEATHER_MEASURES}
        )
        .groupBy("sensor_id")
        .agg(
            count("*").alias("count"),
            *(
                coalesce(avg(name), lit(0)).alias(f"mean_{name}")
                for name in WEATHER_MEASURES
            ),
            *(estimate_covariance(a, b) for row in lower_triangle for a, b in row),
        )
    )
    covariance_matrix = [[col(f"{a}_by_{b}") for a, b in row] for row in lower_triangle]
    baselines = linalg.with_cholesky(moments, covariance_matrix).select(
        "sensor_id",
        "count",
        *(f"mean_{name}" for name in WEATHER_MEASURES),
        *(
            sqrt(f"{name}_by_{name}").alias(f"spread_{name}")
            for name in WEATHER_MEASURES
        ),
        *linalg.factor_column_names(len(WEATHER_MEASURES)),
    )
    return materialize(baselines, "sensor-normals")


def _compute_daily_drift(residuals: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute the distance of each sensor's daily mean residuals from its baseline."""
    daily_means = residuals.groupBy("sensor_id", "day").agg(
        count("*").alias("count"),
        *(avg(name).alias(name) for name in WEATHER_MEASURES),
    )
    # Shrink by one pseudo-observation at the baseline so one noisy reading isn't taken for drift.
    drift = col("distance") * col("count") / (col("count") + 1)
    return _with_mahalanobis_distance(
        daily_means.join(baselines.drop("count"), "sensor_id"), "distance"
    ).select("sensor_id", "day", "count", drift.alias("drift"))
