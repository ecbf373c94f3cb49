"""Reports on the city's weather."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import weather
from curbwatch.operators import registry
from curbwatch.plans.warehouse import Warehouse, with_shared_views


def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid readings whose temperature is far from their zone's hourly median."""
    warehouse = Warehouse(spark, data_dir)
    return weather.temperature_outliers(warehouse.readings, warehouse.sensor_zones)


TEMPERATURE_OUTLIERS_SQL = with_shared_views("""
    SELECT reading_id, sensor_id, zone_id, event_ts, temperature,
           quantile_disc(temperature, 0.5) OVER peers AS median_temp,
           count(*) OVER peers AS group_readings
    FROM readings JOIN sensor_zones USING (sensor_id)
    WINDOW peers AS (PARTITION BY zone_id, hour_start)
    QUALIFY group_readings >= 3 AND abs(temperature - median_temp) > 5
""")


def extreme_weather_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive days with frost, heat or strong wind in each zone."""
    warehouse = Warehouse(spark, data_dir)
    return weather.extreme_weather_spells(warehouse.readings, warehouse.sensor_zones)


EXTREME_WEATHER_SPELLS_SQL = with_shared_views("""
    WITH extremes AS (
        SELECT sensor_id, day, 'FROST' AS kind, temperature AS x FROM readings WHERE temperature < 0
        UNION ALL SELECT sensor_id, day, 'HEAT', temperature FROM readings WHERE temperature > 35
        UNION ALL SELECT sensor_id, day, 'WIND', wind_speed FROM readings
                  WHERE wind_speed > 50 AND NOT isnan(wind_speed))
    SELECT zone_id, kind, min(day) AS first_day, max(day) AS last_day,
           count(DISTINCT day)::INT AS days, count(*) AS readings,
           if(kind = 'FROST', min(x), max(x)) AS extreme_value
    FROM (SELECT *, day - (dense_rank() OVER (PARTITION BY zone_id, kind ORDER BY day))::INT
                        AS spell
          FROM extremes JOIN sensor_zones USING (sensor_id))
    GROUP BY zone_id, kind, spell
""")


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute residents and person-hours exposed to extreme weather per district and day."""
    warehouse = Warehouse(spark, data_dir)
    populations = registry.zone_populations(warehouse.zones)
    return weather.population_exposure(
        warehouse.readings, warehouse.sensor_zones, populations
    )


POPULATION_EXPOSURE_SQL = with_shared_views("""
    SELECT district, day, count(*) AS zones, sum(population)::BIGINT AS residents,
           sum(population * extreme_hours)::BIGINT AS person_hours
    FROM (SELECT zone_id, day, count(DISTINCT hour_start) AS extreme_hours
          FROM readings JOIN sensor_zones USING (sensor_id)
          WHERE temperature NOT BETWEEN 0 AND 35 OR wind_speed > 50 AND NOT isnan(wind_speed)
          GROUP BY ALL) JOIN zone_residents USING (zone_id)
    GROUP BY ALL
""")


def night_heat_island(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the night-time temperature difference between built-up zones and parks."""
    warehouse = Warehouse(spark, data_dir)
    parks = registry.zone_parks(warehouse.zones)
    return weather.night_heat_island(warehouse.readings, warehouse.sensor_zones, parks)


NIGHT_HEAT_ISLAND_SQL = with_shared_views("""
    WITH nights AS (
        SELECT *, EXISTS (FROM valid_zones z
                          WHERE z.zone_id = s.zone_id AND zone_type = 'PARK') AS park
        FROM readings JOIN sensor_zones s USING (sensor_id) SEMI JOIN valid_zones USING (zone_id)
        WHERE hour(event_ts) <= 5)
    SELECT zone_id, day, count(*) AS readings, avg(temperature) AS night_temp, park_temp,
           night_temp - park_temp AS excess
    FROM nights LEFT JOIN (
        SELECT day, avg(temperature) AS park_temp FROM nights WHERE park GROUP BY day) USING (day)
    WHERE NOT park GROUP BY zone_id, day, park_temp
""")


def hourly_temperature_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each sensor's temperatures hourly, linearly interpolating short gaps."""
    return weather.hourly_temperature_fill(Warehouse(spark, data_dir).readings)


HOURLY_TEMPERATURE_FILL_SQL = with_shared_views("""
    WITH observed AS (
        SELECT sensor_id, hour_start, avg(temperature) AS temperature FROM readings GROUP BY ALL),
    gaps AS (
        SELECT *, date_diff('hour', hour_start, lead(hour_start) OVER later) AS gap,
               lead(temperature) OVER later AS next_temperature
        FROM observed WINDOW later AS (PARTITION BY sensor_id ORDER BY hour_start))
    SELECT *, false AS filled FROM observed
    UNION ALL
    SELECT sensor_id, hour_start + to_hours(step),
           (temperature * (gap - step) + next_temperature * step) / gap, true
    FROM (SELECT *, unnest(range(1, gap)) AS step FROM gaps WHERE gap <= 6)
""")
