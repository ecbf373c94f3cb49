"""Estimate the effect of traffic volume, peak hours and rain on speed in each zone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, when

from curbwatch.analytics.road_weather import hourly_rain
from curbwatch.functions import clock, linalg, metrics
from curbwatch.functions.numeric import finite_or_null
from curbwatch.operators.feeds import with_zone_id
from curbwatch.operators.joins import join_dimension

# Maps each coefficient column to its feature column.
_COEFFICIENT_FEATURES = {
    "per_vehicle": "vehicle_count",
    "per_peak": "peak",
    "per_rain_mm": "rain",
}


def fit_speed_regression(
    readings: DataFrame,
    events: DataFrame,
    sensor_zones: DataFrame,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit a ridge regression of ``avg_speed`` per zone, on events in hours with rainfall data.

    Features are unscaled and the intercept isn't penalised. One aggregation computes every zone's
    means and co-moments, and each zone's three normal equations are solved in its result row.
    """
    rain = hourly_rain(
        readings.withColumn("rainfall", finite_or_null(col("rainfall"))), sensor_zones
    )
    is_peak = metrics.is_peak(clock.hour_of_day(col("epoch_hour"))).cast("int")
    features = list(_COEFFICIENT_FEATURES.values())
    lower_triangle = [
        [(a, b) for b in features[: i + 1]] for i, a in enumerate(features)
    ]
    pairs = [pair for row in lower_triangle for pair in row] + [
        (name, "avg_speed") for name in features
    ]
    moments = (
        join_dimension(
            with_zone_id(events, sensor_zones), rain, ["zone_id", "epoch_hour"]
        )
        .withColumn("peak", is_peak)
        .groupBy("zone_id")
        .agg(
            count("*").alias("events"),
            *(avg(name).alias(f"mean_{name}") for name in [*features, "avg_speed"]),
            *((F.min(name) < F.max(name)).alias(f"{name}_varies") for name in features),
            *((covar_pop(a, b) * count("*")).alias(f"{a}_by_{b}") for a, b in pairs),
        )
    )
    gram_matrix = [
        [col(f"{a}_by_{b}") + (penalty if a == b else 0) for a, b in row]
        for row in lower_triangle
    ]
    rhs = [col(f"{name}_by_avg_speed") for name in features]
    solved = linalg.with_solution(
        linalg.with_cholesky(moments, gram_matrix), rhs, list(_COEFFICIENT_FEATURES)
    )
    # Set a constant feature's coefficient to exactly zero to remove floating-point error.
    coefficients = {
        coef: when(col(f"{name}_varies"), col(coef)).otherwise(0.0)
        for coef, name in _COEFFICIENT_FEATURES.items()
    }
    mean_effect = sum(
        col(coef) * col(f"mean_{name}") for coef, name in _COEFFICIENT_FEATURES.items()
    )
    return solved.withColumns(coefficients).select(
        "zone_id",
        "events",
        (col("mean_avg_speed") - mean_effect).alias("intercept"),
        *_COEFFICIENT_FEATURES,
    )
