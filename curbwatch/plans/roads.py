"""Reports for traffic planners."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import road_weather, traffic
from curbwatch.operators import daily, registry
from curbwatch.plans.warehouse import Warehouse, with_shared_views


def daily_zone_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily zone metrics, counting each reading and event exactly once."""
    warehouse = Warehouse(spark, data_dir)
    return daily.daily_zone_without_fanout(
        warehouse.readings, warehouse.events, warehouse.sensor_zones
    )


DAILY_ZONE_WITHOUT_FANOUT_SQL = with_shared_views("""
    SELECT zone_id, day, count(*) FILTER (feed = 'weather') AS readings,
           count(*) FILTER (feed = 'traffic') AS events, avg(temperature) AS avg_temp,
           avg(humidity) AS avg_humidity, avg(avg_speed) AS avg_speed,
           coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles_total,
           count(DISTINCT sensor_id) AS reporting_sensors
    FROM usable_rows JOIN sensor_zones USING (sensor_id) GROUP BY ALL
""")


def daily_zone_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily zone metrics using point-in-time zones to handle moved and new sensors."""
    warehouse = Warehouse(spark, data_dir)
    timeline_df = registry.zone_timeline(warehouse.sensors, warehouse.updates)
    return daily.daily_zone_as_of(warehouse.readings, warehouse.events, timeline_df)


DAILY_ZONE_AS_OF_SQL = with_shared_views("""
    SELECT zone_id, day, count(temperature) AS readings, count(avg_speed) AS events,
           avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity, avg(avg_speed) AS avg_speed,
           coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles_total,
           count(DISTINCT sensor_id) AS reporting_sensors
    FROM (SELECT *, (SELECT zone_id FROM records r
                     WHERE r.sensor_id = u.sensor_id AND zone_id IS NOT NULL
                           AND coalesce(r.received_at::DATE <= u.day, true)
                     ORDER BY r.received_at DESC NULLS LAST, zone_id LIMIT 1) AS zone_id
          FROM usable_rows u)
    WHERE zone_id IS NOT NULL GROUP BY ALL
""")


def weekday_slot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each zone's average traffic by weekday and time slot."""
    warehouse = Warehouse(spark, data_dir)
    return traffic.weekday_slot_profile(warehouse.events, warehouse.sensor_zones)


WEEKDAY_SLOT_PROFILE_SQL = with_shared_views("""
    SELECT zone_id, upper(dayname(day)) AS day_of_week, time_slot, count(*) AS events,
           count(DISTINCT day) AS days,
           sum(vehicle_count) / count(DISTINCT day) AS vehicles_per_day,
           avg(avg_speed) AS avg_speed, avg(critical::INT) AS critical_share
    FROM reports JOIN sensor_zones USING (sensor_id) GROUP BY ALL
""")


def peak_hour_slowdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare peak and off-peak speed and volume for each traffic sensor."""
    return traffic.peak_hour_slowdown(Warehouse(spark, data_dir).events)


PEAK_HOUR_SLOWDOWN_SQL = with_shared_views("""
    SELECT sensor_id, sum(vehicle_count * is_peak_hour)::BIGINT AS peak_vehicles,
           sum(vehicle_count * (1 - is_peak_hour))::BIGINT AS offpeak_vehicles,
           sum(avg_speed * vehicle_count * is_peak_hour) / nullif(peak_vehicles, 0) AS peak_speed,
           sum(avg_speed * vehicle_count * (1 - is_peak_hour)) / nullif(offpeak_vehicles, 0)
               AS offpeak_speed,
           peak_speed / nullif(offpeak_speed, 0) AS speed_ratio
    FROM reports GROUP BY sensor_id
""")


def district_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic and accident totals and rates to zone, district and city level."""
    warehouse = Warehouse(spark, data_dir)
    populations_df = registry.zone_populations(warehouse.zones)
    return traffic.district_rollup(
        warehouse.events, warehouse.sensor_zones, populations_df
    )


DISTRICT_ROLLUP_SQL = with_shared_views("""
    SELECT *, vehicles / nullif(population, 0) AS vehicles_per_resident,
           1e6 * accident_reports / nullif(vehicles, 0) AS accidents_per_million
    FROM (SELECT CASE grouping(district, zone_id) WHEN 0 THEN 'zone' WHEN 1 THEN 'district'
                      ELSE 'city' END AS level,
                 district, zone_id, coalesce(sum(population), 0)::BIGINT AS population,
                 coalesce(sum(counted), 0)::BIGINT AS vehicles,
                 coalesce(sum(accidents), 0)::BIGINT AS accident_reports
          FROM zone_residents LEFT JOIN (
              SELECT zone_id, sum(vehicle_count) AS counted, sum(accident::INT) AS accidents
              FROM reports JOIN sensor_zones USING (sensor_id) GROUP BY ALL) USING (zone_id)
          GROUP BY ROLLUP (district, zone_id))
""")


def zone_rolling_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling seven-day traffic metrics and the week-over-week ratio per zone."""
    warehouse = Warehouse(spark, data_dir)
    return traffic.zone_rolling_week(warehouse.events, warehouse.sensor_zones)


ZONE_ROLLING_WEEK_SQL = with_shared_views("""
    WITH days AS (
        SELECT zone_id, day, sum(vehicle_count)::BIGINT AS vehicles, sum(avg_speed) AS speeds,
               count(*) AS n
        FROM reports JOIN sensor_zones USING (sensor_id) GROUP BY ALL)
    SELECT a.zone_id, a.day, a.vehicles, sum(b.vehicles)::BIGINT AS vehicles_7d,
           count(*) AS days_7d,
           sum(b.speeds) / sum(b.n) AS avg_speed_7d,
           a.vehicles / nullif(c.vehicles, 0) AS week_ratio
    FROM days a JOIN days b ON a.zone_id = b.zone_id AND a.day - b.day BETWEEN 0 AND 6
         LEFT JOIN days c ON a.zone_id = c.zone_id AND c.day = a.day - 7
    GROUP BY ALL
""")


def top_congested_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most congested sensors per zone and week."""
    warehouse = Warehouse(spark, data_dir)
    return traffic.top_congested_sensors(warehouse.events, warehouse.sensor_zones)


TOP_CONGESTED_SENSORS_SQL = with_shared_views("""
    SELECT zone_id, week_start,
           (row_number() OVER (PARTITION BY zone_id, week_start
                               ORDER BY critical_hours DESC, vehicles DESC, sensor_id))::INT
               AS "position",
           sensor_id, critical_hours, vehicles
    FROM (SELECT zone_id, date_trunc('week', day)::DATE AS week_start, sensor_id,
                 count(DISTINCT hour_start) AS critical_hours,
                 sum(vehicle_count)::BIGINT AS vehicles
          FROM reports JOIN sensor_zones USING (sensor_id) WHERE critical GROUP BY ALL)
    QUALIFY "position" <= 3
""")


def congestion_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize consecutive critical events into episodes with start, end and severity."""
    return traffic.congestion_episodes(Warehouse(spark, data_dir).events)


CONGESTION_EPISODES_SQL = with_shared_views("""
    WITH moments AS (
        SELECT sensor_id, event_ts, bool_or(critical) AS jammed, count(*) AS n,
               sum(vehicle_count) AS counted, min(avg_speed) AS slowest
        FROM reports GROUP BY ALL),
    linked AS (
        SELECT *, lead(event_ts) OVER in_time AS next_ts,
               if(lag(jammed) OVER in_time
                  AND lag(event_ts) OVER in_time >= event_ts - INTERVAL 3 HOUR,
                  0, 1) AS opens
        FROM moments WINDOW in_time AS (PARTITION BY sensor_id ORDER BY event_ts))
    SELECT sensor_id, min(event_ts) AS episode_start, max(event_ts) AS episode_end,
           if(max(next_ts) > episode_end AND max(next_ts) <= episode_end + INTERVAL 3 HOUR,
              max(next_ts), NULL) AS cleared_at,
           sum(n)::BIGINT AS events, sum(counted)::BIGINT AS vehicles, min(slowest) AS min_speed
    FROM (SELECT *, sum(opens) OVER (PARTITION BY sensor_id ORDER BY event_ts) AS episode
          FROM linked WHERE jammed)
    GROUP BY sensor_id, episode
""")


def accident_speed_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a sensor's traffic in the two hours before and after each accident onset."""
    return traffic.accident_speed_impact(Warehouse(spark, data_dir).events)


ACCIDENT_SPEED_IMPACT_SQL = with_shared_views("""
    WITH onsets AS (
        FROM (SELECT DISTINCT sensor_id, event_ts AS onset_ts FROM reports WHERE accident)
        QUALIFY coalesce(lag(onset_ts) OVER (PARTITION BY sensor_id ORDER BY onset_ts)
                         < onset_ts - INTERVAL 2 HOUR, true))
    SELECT sensor_id, onset_ts, count(*) FILTER (event_ts < onset_ts) AS events_before,
           count(*) FILTER (event_ts >= onset_ts) AS events_after,
           avg(avg_speed) FILTER (event_ts < onset_ts) AS speed_before,
           avg(avg_speed) FILTER (event_ts >= onset_ts) AS speed_after,
           speed_after / nullif(speed_before, 0) AS speed_ratio
    FROM onsets JOIN reports USING (sensor_id)
    WHERE event_ts >= onset_ts - INTERVAL 2 HOUR AND event_ts < onset_ts + INTERVAL 2 HOUR
    GROUP BY sensor_id, onset_ts
""")


def busiest_sixty_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's busiest 60-minute window per day, for checking the fixed peak hours."""
    return traffic.busiest_sixty_minutes(Warehouse(spark, data_dir).events)


BUSIEST_SIXTY_MINUTES_SQL = with_shared_views("""
    FROM (SELECT sensor_id, day, event_ts AS span_start,
                 (sum(vehicle_count) OVER (
                     PARTITION BY sensor_id ORDER BY event_ts
                     RANGE BETWEEN CURRENT ROW AND INTERVAL 3599 SECOND FOLLOWING))::BIGINT
                     AS vehicles,
                 (sum(vehicle_count) OVER (PARTITION BY sensor_id, day))::BIGINT AS day_vehicles,
                 is_peak_hour
          FROM reports)
    QUALIFY row_number() OVER (PARTITION BY sensor_id, day ORDER BY vehicles DESC, span_start) = 1
""")


def density_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hour-to-hour traffic density transitions per zone."""
    warehouse = Warehouse(spark, data_dir)
    return traffic.density_transitions(warehouse.events, warehouse.sensor_zones)


DENSITY_TRANSITIONS_SQL = with_shared_views("""
    WITH levels AS (
        SELECT sensor_id, hour_start, arg_max(traffic_density, severity) AS density
        FROM (SELECT *, list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], traffic_density)
                            AS severity FROM reports)
        WHERE severity > 0 GROUP BY ALL)
    SELECT *, transitions / sum(transitions) OVER (PARTITION BY zone_id, from_density) AS share
    FROM (SELECT zone_id, a.density AS from_density, b.density AS to_density,
                 count(*) AS transitions
          FROM levels a JOIN sensor_zones USING (sensor_id) JOIN levels b
               ON a.sensor_id = b.sensor_id AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
          GROUP BY ALL)
""")


def traffic_with_latest_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each traffic event to its zone's latest weather, keeping one row per event."""
    warehouse = Warehouse(spark, data_dir)
    return road_weather.traffic_with_latest_weather(
        warehouse.readings, warehouse.events, warehouse.sensor_zones
    )


TRAFFIC_WITH_LATEST_WEATHER_SQL = with_shared_views("""
    WITH timeline AS (
        SELECT zone_id, sensor_id AS weather_sensor_id, event_ts AS weather_ts,
               temperature, humidity
        FROM readings JOIN sensor_zones USING (sensor_id)
        QUALIFY row_number() OVER (
            PARTITION BY zone_id, event_ts
            ORDER BY sensor_id, temperature DESC, humidity DESC) = 1),
    dated AS (
        SELECT event_id, sensor_id, e.zone_id, event_ts, vehicle_count, avg_speed,
               if(weather_ts >= event_ts - INTERVAL 3 HOUR, weather_ts, NULL) AS fresh_ts
        FROM (FROM reports JOIN sensor_zones USING (sensor_id)) e
             ASOF LEFT JOIN timeline t ON e.zone_id = t.zone_id AND event_ts >= weather_ts)
    SELECT d.* EXCLUDE (fresh_ts), t.* EXCLUDE (zone_id)
    FROM dated d LEFT JOIN timeline t ON d.zone_id = t.zone_id AND fresh_ts = weather_ts
""")


def rain_effect_on_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare speed and accident share across dry, light-rain and heavy-rain hours."""
    warehouse = Warehouse(spark, data_dir)
    return road_weather.rain_effect_on_traffic(
        warehouse.readings, warehouse.events, warehouse.sensor_zones
    )


RAIN_EFFECT_ON_TRAFFIC_SQL = with_shared_views("""
    SELECT zone_id,
           CASE WHEN rain >= 2.5 THEN 'HEAVY' WHEN rain > 0 THEN 'LIGHT' WHEN rain = 0 THEN 'DRY'
                ELSE 'UNKNOWN' END AS rain_class,
           is_peak_hour, count(*) AS events, avg(avg_speed) AS avg_speed,
           avg(accident::INT) AS accident_share
    FROM reports JOIN sensor_zones USING (sensor_id) LEFT JOIN (
        SELECT zone_id, hour_start, max(rainfall) AS rain
        FROM readings JOIN sensor_zones USING (sensor_id)
        WHERE rainfall >= 0 AND NOT isnan(rainfall) GROUP BY ALL) USING (zone_id, hour_start)
    GROUP BY ALL
""")


def congestion_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily vehicle-hours of delay per zone relative to free-flow speed."""
    warehouse = Warehouse(spark, data_dir)
    segments_df = warehouse.table("road_segments")
    return traffic.congestion_delay_daily(
        warehouse.events, warehouse.sensor_zones, segments_df
    )


CONGESTION_DELAY_DAILY_SQL = with_shared_views("""
    SELECT zone_id, day, sum(vehicle_count)::BIGINT AS vehicles,
           sum(driven * greatest(1 / speed - 1 / free_flow, 0)) AS hours_lost,
           1 + hours_lost / nullif(sum(driven / free_flow), 0) AS travel_time_index
    FROM (SELECT *, quantile_disc(speed, 0.85) OVER (PARTITION BY sensor_id) AS free_flow,
                 vehicle_count * coalesce(km, 0.25) AS driven
          FROM (SELECT *, if(avg_speed = 0, 1, avg_speed) AS speed FROM reports)
               LEFT JOIN (SELECT sensor_id, avg(length_km) AS km FROM road_segments
                          WHERE isfinite(length_km) AND length_km > 0 GROUP BY ALL)
                   USING (sensor_id))
         JOIN sensor_zones USING (sensor_id)
    GROUP BY zone_id, day
""")


def road_icing_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours with a risk of road icing in each zone, for planning winter service."""
    warehouse = Warehouse(spark, data_dir)
    return road_weather.road_icing_hours(
        warehouse.readings, warehouse.events, warehouse.sensor_zones
    )


ROAD_ICING_HOURS_SQL = with_shared_views("""
    WITH hours AS (
        SELECT zone_id, hour_start, avg(temperature) AS avg_temp,
               avg((temperature < 0)::INT) AS frost_share,
               avg((humidity >= 90)::INT) AS humid_share,
               bool_or(rainfall > 0 AND NOT isnan(rainfall)) AS rained,
               coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles,
               count(*) FILTER (accident) AS accident_reports
        FROM usable_rows JOIN sensor_zones USING (sensor_id) GROUP BY ALL)
    SELECT zone_id, hour_start,
           CASE WHEN EXISTS (FROM hours wet WHERE wet.zone_id = h.zone_id AND wet.rained
                             AND date_diff('hour', wet.hour_start, h.hour_start) BETWEEN 0 AND 12)
                    THEN 'WET_ROAD'
                WHEN humid_share > 0.5 THEN 'HOAR_FROST' END AS cause,
           avg_temp, vehicles, accident_reports
    FROM hours h WHERE frost_share > 0.5 AND cause IS NOT NULL
""")
