"""Geospatial reports based on sensor coordinates rather than zones."""

from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_distinct,
    floor,
    inline,
    lit,
    struct,
    when,
)

from curbwatch.functions.clock import from_epoch_hour
from curbwatch.functions.numeric import ratio_of_sums
from curbwatch.operators import spatial
from curbwatch.operators.alerts import is_accident, is_critical
from curbwatch.operators.feeds import union_feeds
from curbwatch.workspace import materialize

NEIGHBOUR_RADIUS_M = 300


def nearest_weather_sensor(
    readings: DataFrame, events: DataFrame, positions: DataFrame
) -> DataFrame:
    """Find the nearest weather sensor for each traffic-only sensor, with no distance limit."""
    sensors = materialize(
        union_feeds(readings, events)
        .groupBy("sensor_id")
        .agg(bool_or(col("feed") == "weather").alias("has_weather"))
        .join(positions, "sensor_id"),
        "senders",
    )
    has_weather = col("has_weather")
    nearest = spatial.find_nearest_points(
        sensors.filter(~has_weather), sensors.filter(has_weather)
    )
    return nearest.withColumnRenamed("nearest_id", "weather_sensor_id")


def temperature_grid_map(
    readings: DataFrame, positions: DataFrame, cells_per_degree: int = 100
) -> DataFrame:
    """Aggregate daily temperatures per grid cell; ``smooth_temp`` is the 3x3 neighbourhood mean."""
    y, x = (
        floor(col(name) * cells_per_degree).cast("int")
        for name in ("latitude", "longitude")
    )
    cells = (
        readings.groupBy("sensor_id", "day")
        .agg(
            count("*").alias("readings"),
            F.sum("temperature").alias("temperature_sum"),
            F.max("temperature").alias("max_temp"),
        )
        .join(positions, "sensor_id")
        .groupBy("day", y.alias("y"), x.alias("x"))
        .agg(
            F.sum("readings").alias("readings"),
            count("*").alias("sensors"),
            F.sum("temperature_sum").alias("temperature_sum"),
            F.max("max_temp").alias("max_temp"),
        )
    )
    # Replicate each cell's partial sums across its 3x3 neighbourhood to avoid a self-join.
    offsets = array(
        *(
            struct(lit(dy).alias("dy"), lit(dx).alias("dx"))
            for dy, dx in product((-1, 0, 1), repeat=2)
        )
    )
    dy, dx = col("dy"), col("dx")
    centre_cell = {
        name: when((dy == 0) & (dx == 0), col(name)) for name in cells.columns
    }
    return (
        cells.select("*", inline(offsets))
        .groupBy(
            "day", (col("y") + dy).alias("cell_y"), (col("x") + dx).alias("cell_x")
        )
        .agg(
            F.sum(centre_cell["readings"]).alias("readings"),
            F.sum(centre_cell["sensors"]).alias("sensors"),
            ratio_of_sums(
                centre_cell["temperature_sum"], centre_cell["readings"]
            ).alias("avg_temp"),
            F.max(centre_cell["max_temp"]).alias("max_temp"),
            ratio_of_sums("temperature_sum", "readings").alias("smooth_temp"),
        )
        .dropna(subset="readings")
    )


def congestion_clusters(
    events: DataFrame, positions: DataFrame, radius_m: float = NEIGHBOUR_RADIUS_M
) -> DataFrame:
    """Group each clock hour's congested traffic sensors using single-linkage clustering."""
    congested = (
        events.filter(is_critical())
        .select("sensor_id", "epoch_hour")
        .distinct()
        .join(positions, "sensor_id")
    )
    return spatial.single_linkage_clusters(
        congested, radius_m, scope=["epoch_hour"]
    ).select(
        from_epoch_hour(col("epoch_hour")).alias("hour_start"),
        "sensor_id",
        col("group_id").alias("cluster_id"),
        col("group_size").alias("cluster_size"),
    )


def accident_hotspots(
    events: DataFrame,
    positions: DataFrame,
    radius_m: float = NEIGHBOUR_RADIUS_M,
    min_accident_days: int = 5,
) -> DataFrame:
    """Cluster accident locations with DBSCAN; core points have ``min_accident_days`` in range."""
    locations = _accident_locations(events, positions)
    clusters = spatial.weighted_dbscan(
        locations, "accident_days", radius_m, min_accident_days
    )
    return clusters.withColumnRenamed("cluster_id", "hotspot_id")


def response_posts(
    events: DataFrame, positions: DataFrame, max_posts: int = 20, radius_m: int = 2000
) -> DataFrame:
    """Select sensor locations for road crew posts by greedy maximum coverage of accident days.

    ``places`` and ``accident_days`` are a post's marginal coverage within ``radius_m``, and
    ``covered_share`` is the cumulative fraction of all accident days covered, including that post.
    """
    locations = materialize(_accident_locations(events, positions), "accident-places")
    (total_days,) = locations.agg(F.sum("accident_days")).first()
    cumulative_days = F.sum("weight").over(Window.orderBy("position"))
    return spatial.greedy_cover(locations, "accident_days", radius_m, max_posts).select(
        *("position", "sensor_id", "latitude", "longitude"),
        col("points").alias("places"),
        col("weight").alias("accident_days"),
        (cumulative_days / (total_days or 1)).alias("covered_share"),
    )


def _accident_locations(events: DataFrame, positions: DataFrame) -> DataFrame:
    return (
        events.filter(is_accident())
        .groupBy("sensor_id")
        .agg(count_distinct("day").alias("accident_days"))
        .join(positions, "sensor_id")
    )
