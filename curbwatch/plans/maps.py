"""Geospatial reports. The SQL versions compare all pairs, so they only suit small datasets."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import geography
from curbwatch.plans.warehouse import Warehouse, with_shared_views

METRES_APART = """
    2 * 6371000 * asin(least(1, sqrt(
        sin(radians(b.latitude - a.latitude) / 2) ** 2
        + cos(radians(a.latitude)) * cos(radians(b.latitude))
          * sin(radians(b.longitude - a.longitude) / 2) ** 2)))
"""


def nearest_weather_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest weather sensor for each traffic sensor that has no weather readings."""
    warehouse = Warehouse(spark, data_dir)
    return geography.nearest_weather_sensor(
        warehouse.readings, warehouse.events, warehouse.sensor_positions
    )


NEAREST_WEATHER_SENSOR_SQL = with_shared_views(f"""
    SELECT a.sensor_id, b.sensor_id AS weather_sensor_id,
           if(b.sensor_id IS NULL, NULL, round({METRES_APART}))::BIGINT AS distance_m
    FROM (FROM positions SEMI JOIN reports USING (sensor_id) ANTI JOIN readings USING (sensor_id)) a
         LEFT JOIN (FROM positions SEMI JOIN readings USING (sensor_id)) b ON true
    QUALIFY row_number() OVER (PARTITION BY a.sensor_id ORDER BY distance_m, b.sensor_id) = 1
""")


def temperature_grid_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a smoothed daily temperature map on a grid finer than the zones."""
    warehouse = Warehouse(spark, data_dir)
    return geography.temperature_grid_map(
        warehouse.readings, warehouse.sensor_positions
    )


TEMPERATURE_GRID_MAP_SQL = with_shared_views("""
    WITH cells AS (
        SELECT day, floor(latitude * 100)::INT AS cell_y, floor(longitude * 100)::INT AS cell_x,
               count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
               avg(temperature) AS avg_temp, max(temperature) AS max_temp
        FROM readings JOIN positions USING (sensor_id) GROUP BY ALL)
    SELECT a.*, sum(b.avg_temp * b.readings) / sum(b.readings) AS smooth_temp
    FROM cells a JOIN cells b
         ON a.day = b.day AND abs(a.cell_y - b.cell_y) <= 1 AND abs(a.cell_x - b.cell_x) <= 1
    GROUP BY ALL
""")


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster neighbouring traffic sensors that report congestion in the same hour."""
    warehouse = Warehouse(spark, data_dir)
    return geography.congestion_clusters(warehouse.events, warehouse.sensor_positions)


CONGESTION_CLUSTERS_SQL = with_shared_views(f"""
    WITH RECURSIVE congested AS (
        SELECT DISTINCT hour_start, sensor_id, latitude, longitude
        FROM reports JOIN positions USING (sensor_id) WHERE critical),
    links AS MATERIALIZED (
        SELECT hour_start, a.sensor_id AS reached, b.sensor_id AS beyond
        FROM congested a JOIN congested b USING (hour_start) WHERE {METRES_APART} <= 300),
    reach AS (
        SELECT hour_start, sensor_id, sensor_id AS reached FROM congested
        UNION SELECT hour_start, sensor_id, beyond
              FROM reach JOIN links USING (hour_start, reached))
    SELECT hour_start, sensor_id, min(reached) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY ALL
""")


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accident hotspots with density-based clustering, ignoring zone boundaries."""
    warehouse = Warehouse(spark, data_dir)
    return geography.accident_hotspots(warehouse.events, warehouse.sensor_positions)


ACCIDENT_HOTSPOTS_SQL = with_shared_views(f"""
    WITH RECURSIVE struck AS (
        SELECT sensor_id, latitude, longitude, count(DISTINCT day) AS accident_days
        FROM reports JOIN positions USING (sensor_id) WHERE accident GROUP BY ALL),
    links AS MATERIALIZED (
        SELECT a.sensor_id, b.sensor_id AS neighbour, b.accident_days
        FROM struck a JOIN struck b ON {METRES_APART} <= 300),
    cores AS (SELECT sensor_id FROM links GROUP BY ALL HAVING sum(accident_days) >= 5),
    reach AS (
        SELECT sensor_id AS origin, sensor_id FROM cores
        UNION SELECT origin, neighbour
              FROM reach JOIN cores USING (sensor_id) JOIN links USING (sensor_id))
    SELECT sensor_id, accident_days,
           CASE WHEN sensor_id IN (FROM cores) THEN 'CORE' WHEN count(origin) > 0 THEN 'BORDER'
                ELSE 'NOISE' END AS role,
           min(origin) AS hotspot_id
    FROM struck LEFT JOIN reach USING (sensor_id) GROUP BY sensor_id, accident_days
""")


def response_post_siting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select 20 standby posts for road crews, each maximising additional accident coverage."""
    warehouse = Warehouse(spark, data_dir)
    return geography.response_posts(warehouse.events, warehouse.sensor_positions)
