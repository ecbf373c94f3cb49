"""Cluster traffic sensors by their weekday volume profiles."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    broadcast,
    col,
    lit,
    sqrt,
    transform,
    weekday,
    when,
    zip_with,
)

from curbwatch.functions.clock import hour_of_day
from curbwatch.session import run_concurrently
from curbwatch.workspace import materialize

_HOURS = range(24)


def working_day_profiles(events: DataFrame) -> DataFrame:
    """Return each hour's share of weekday ``vehicles``, for sensors with data for all 24 hours."""
    hourly_counts = array(
        *(F.sum(when(col("hour") == hour, col("vehicles"))) for hour in _HOURS)
    )
    busiest_hour = array_position("hourly", array_max("hourly")) - 1
    return (
        events.filter(weekday("day") < 5)
        .groupBy("sensor_id", hour_of_day(col("epoch_hour")).alias("hour"))
        .agg(F.sum("vehicle_count").alias("vehicles"))
        .groupBy("sensor_id")
        .agg(
            hourly_counts.alias("hourly"),
            F.sum("vehicles").alias("vehicles"),
            F.count("*").alias("hours"),
        )
        .filter((col("hours") == len(_HOURS)) & (col("vehicles") > 0))
        .select(
            "sensor_id",
            "vehicles",
            busiest_hour.cast("int").alias("busiest_hour"),
            transform("hourly", lambda count: count / col("vehicles")).alias("profile"),
        )
    )


def cluster_profiles(
    events: DataFrame, num_clusters: int = 4, restarts: int = 3
) -> DataFrame:
    """Return each sensor's k-means ``cluster`` and its profile's ``distance`` from the centroid.

    K-means can converge to a poor local optimum, so the best of several ``restarts`` is used.
    """
    profiles = materialize(working_day_profiles(events), "profiles")
    vectors = profiles.withColumn("features", array_to_vector("profile"))

    def fit(seed: int) -> KMeansModel:
        k_means = KMeans(
            k=num_clusters, seed=seed, tol=1e-6, maxIter=100, predictionCol="cluster"
        )
        return k_means.fit(vectors)

    # MLlib's k-means fails with fewer than two distinct points.
    if profiles.select("profile").distinct().limit(2).count() < 2:
        clustered = profiles.withColumn("cluster", lit(0))
    else:
        models = run_concurrently(events.sparkSession, fit, range(restarts))
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            vectors
        )

    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    # Safe to broadcast: one row per cluster, regardless of the number of sensors.
    centroids = broadcast(
        clustered.groupBy("cluster").agg(mean_profile.alias("centre"))
    )
    squared_diffs = zip_with(
        "profile", "centre", lambda share, mean: (share - mean) ** 2
    )
    distance = sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
    return clustered.join(centroids, "cluster").select(
        "sensor_id", "vehicles", "busiest_hour", "cluster", distance.alias("distance")
    )
