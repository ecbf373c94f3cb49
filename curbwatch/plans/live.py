"""Streaming jobs backfilled from the warehouse.

Each plan replays stored feeds in arrival order, with stops and restarts in between, and returns the
job's output table. Rerunning with the same ``output`` processes only newly arrived rows.
To stream directly from the warehouse instead, use ``live_job`` or ``curbwatch stream``.
"""

from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from curbwatch.plans.datasets import with_metrics_sql
from curbwatch.plans.ingest import READ_WEATHER_CSV_SQL
from curbwatch.plans.warehouse import Warehouse, with_shared_views
from curbwatch.streaming.aggregates import (
    LatestWeather,
    LiveDailyZones,
    ZoneTrafficWindows,
)
from curbwatch.streaming.alerts import TrafficAlerts, WeatherAlerts
from curbwatch.streaming.cooldown import AlertCooldown
from curbwatch.streaming.incidents import IncidentSessions
from curbwatch.streaming.ingest import (
    WeatherDedupe,
    WeatherFileIngest,
    summarize_ingest,
)
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.landing import FEED_TABLES, Landing
from curbwatch.streaming.pairing import WeatherTrafficPairs
from curbwatch.streaming.silence import SilenceAlarms
from curbwatch.workspace import new_folder

LIVE_JOBS: dict[str, type[StreamJob]] = {
    "weather_alerts": WeatherAlerts,
    "traffic_alerts": TrafficAlerts,
    "weather_file_ingest": WeatherFileIngest,
    "weather_dedupe": WeatherDedupe,
    "daily_zone": LiveDailyZones,
    "zone_traffic_windows": ZoneTrafficWindows,
    "latest_weather": LatestWeather,
    "weather_traffic_join": WeatherTrafficPairs,
    "incident_sessions": IncidentSessions,
    "alert_cooldown": AlertCooldown,
    "silence_alarms": SilenceAlarms,
}

_IN_TIME = (
    "received_at BETWEEN event_ts - INTERVAL 10 MINUTE AND event_ts + INTERVAL 48 HOUR"
)


def live_job(
    job_type: type[StreamJob], city: Warehouse, output: str, landing: str | None = None
) -> StreamJob:
    """Build a job using the registries and feeds in ``city``; ``landing`` overrides the feeds."""
    field_names = {field.name for field in fields(job_type)}
    registries = {
        name: getattr(city, name) for name in field_names & {"sensors", "zones"}
    }
    return job_type(Landing(city.spark, landing or city.data_dir), output, **registries)


def _build_replay_job(
    job_type: type[StreamJob], city: Warehouse, output: str | None = None
) -> StreamJob:
    output = output or new_folder(city.spark, job_type.__name__)
    return live_job(job_type, city, output, landing=f"{output}/landing")


def _backfill(
    job_type: type[StreamJob], city: Warehouse, output: str | None
) -> DataFrame:
    history = {feed: city.table(FEED_TABLES[feed]) for feed in job_type.FEEDS}
    return _build_replay_job(job_type, city, output).replay(history)


def stream_weather_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit sensor status and extreme-weather alerts as readings arrive."""
    return _backfill(WeatherAlerts, Warehouse(spark, data_dir), output)


STREAM_WEATHER_ALERTS_SQL = with_shared_views(f"""
    SELECT reading_id, sensor_id, zone_id, zone_name, event_ts, time_slot, temperature, wind_speed,
           CASE WHEN status <> 'ACTIVE' THEN 'SENSOR_' || status
                WHEN weather_alert = 1 THEN 'WEATHER_EXTREME' END AS alert_type
    FROM ({with_metrics_sql("valid_weather")})
         LEFT JOIN valid_sensors USING (sensor_id) LEFT JOIN valid_zones USING (zone_id)
    WHERE alert_type IS NOT NULL
""")


def stream_traffic_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit sensor status, congestion and incident alerts as traffic events arrive."""
    return _backfill(TrafficAlerts, Warehouse(spark, data_dir), output)


STREAM_TRAFFIC_ALERTS_SQL = with_shared_views("""
    SELECT event_id, sensor_id, zone_id, zone_name, event_ts, vehicle_count, avg_speed,
           CASE WHEN status <> 'ACTIVE' THEN 'SENSOR_' || status
                WHEN traffic_density = 'CRITICAL' THEN 'TRAFFIC_CRITICAL'
                WHEN incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM') THEN incident_type
           END AS alert_type
    FROM valid_traffic
         LEFT JOIN valid_sensors USING (sensor_id) LEFT JOIN valid_zones USING (zone_id)
    WHERE alert_type IS NOT NULL
""")


def stream_weather_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream weather CSV files into clean and quarantine tables and return an ingest summary."""
    warehouse = Warehouse(spark, data_dir)
    ingested_df = _build_replay_job(WeatherFileIngest, warehouse).replay(
        {"weather": warehouse.table("weather_files")}
    )
    return summarize_ingest(ingested_df)


STREAM_WEATHER_FILE_INGEST_SQL = f"""
    SELECT if(temperature BETWEEN -50 AND 60 AND humidity BETWEEN 0 AND 100 AND pressure > 800,
              'clean', 'quarantine') AS destination,
           date, count(*) AS row_count, count(DISTINCT reading_id) AS reading_ids,
           count(DISTINCT sensor_id) AS sensors
    FROM ({READ_WEATHER_CSV_SQL}) GROUP BY ALL
"""


def stream_weather_dedupe(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate weather readings, which gateways may resend."""
    return _backfill(WeatherDedupe, Warehouse(spark, data_dir), output)


STREAM_WEATHER_DEDUPE_SQL = with_shared_views(f"""
    SELECT DISTINCT * EXCLUDE (received_at, date, valid)
    FROM judged_weather WHERE valid AND {_IN_TIME}
""")


def stream_daily_zone(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update daily zone metrics from both feeds, accepting rows up to two days late."""
    return _backfill(LiveDailyZones, Warehouse(spark, data_dir), output)


STREAM_DAILY_ZONE_SQL = with_shared_views(f"""
    SELECT zone_id, day, avg(temperature) AS avg_temp, avg(humidity) AS avg_humidity,
           avg(avg_speed) AS avg_speed, coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles_total,
           (SELECT count(*) FROM sensor_zones fleet
            WHERE fleet.zone_id = z.zone_id AND fleet.sensor_id IN (
                SELECT sensor_id FROM valid_sensors WHERE status = 'ACTIVE')) AS active_sensors
    FROM usable_rows JOIN sensor_zones z USING (sensor_id) WHERE {_IN_TIME} GROUP BY zone_id, day
""")


def stream_zone_traffic_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate traffic per zone over one-hour windows that slide every 15 minutes."""
    return _backfill(ZoneTrafficWindows, Warehouse(spark, data_dir), output)


STREAM_ZONE_TRAFFIC_WINDOWS_SQL = with_shared_views("""
    SELECT zone_id, time_bucket(INTERVAL 15 MINUTE, event_ts) - to_minutes(back) AS window_start,
           count(*) AS events, sum(vehicle_count)::BIGINT AS vehicles, avg(avg_speed) AS avg_speed,
           count(*) FILTER (critical) AS critical_events
    FROM (SELECT *, unnest([0, 15, 30, 45]) AS back
          FROM reports JOIN sensor_zones USING (sensor_id))
    WHERE received_at BETWEEN event_ts - INTERVAL 10 MINUTE AND event_ts + INTERVAL 2 HOUR
    GROUP BY ALL
""")


def stream_latest_weather(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each sensor's latest reading, guarding against late rows and future timestamps."""
    return _backfill(LatestWeather, Warehouse(spark, data_dir), output)


STREAM_LATEST_WEATHER_SQL = with_shared_views("""
    SELECT sensor_id, event_ts, temperature, humidity, received_at,
           count(*) OVER (PARTITION BY sensor_id) AS readings
    FROM readings WHERE event_ts <= received_at + INTERVAL 10 MINUTE
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id
        ORDER BY event_ts DESC, received_at DESC, temperature DESC, humidity DESC) = 1
""")


def stream_weather_traffic_join(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Join the weather and traffic streams on sensor and day."""
    return _backfill(WeatherTrafficPairs, Warehouse(spark, data_dir), output)


STREAM_WEATHER_TRAFFIC_JOIN_SQL = with_shared_views(f"""
    SELECT sensor_id, day, reading_id, w.event_ts, temperature, event_id,
           t.event_ts AS traffic_event_ts, vehicle_count, avg_speed
    FROM (FROM readings SEMI JOIN valid_sensors USING (sensor_id) WHERE {_IN_TIME}) w
         LEFT JOIN (FROM reports WHERE {_IN_TIME}) t USING (sensor_id, day)
""")


def stream_incident_sessions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Sessionize accident, roadwork and jam reports into one record per incident."""
    return _backfill(IncidentSessions, Warehouse(spark, data_dir), output)


STREAM_INCIDENT_SESSIONS_SQL = with_shared_views(f"""
    WITH marked AS (
        SELECT *, if(lag(event_ts) OVER (PARTITION BY sensor_id, incident_type ORDER BY event_ts)
                     >= event_ts - INTERVAL 150 MINUTE, 0, 1) AS opens
        FROM reports WHERE incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM') AND {_IN_TIME})
    SELECT sensor_id, incident_type, min(event_ts) AS first_ts, max(event_ts) AS last_ts,
           count(*) AS reports, min(avg_speed) AS min_speed
    FROM (SELECT *, sum(opens) OVER (PARTITION BY sensor_id, incident_type ORDER BY event_ts)
                        AS incident FROM marked)
    GROUP BY sensor_id, incident_type, incident
""")


def stream_alert_cooldown(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit traffic alerts, suppressing repeats per sensor and alert type for six hours."""
    return _backfill(AlertCooldown, Warehouse(spark, data_dir), output)


STREAM_ALERT_COOLDOWN_SQL = with_shared_views("""
    WITH RECURSIVE raised AS MATERIALIZED (
        SELECT sensor_id, received_at,
               if(traffic_density = 'CRITICAL', 'TRAFFIC_CRITICAL', incident_type) AS alert_type
        FROM judged_traffic
        WHERE valid AND sensor_id IS NOT NULL
              AND (traffic_density = 'CRITICAL'
                   OR incident_type IN ('ACCIDENT', 'ROADWORK', 'JAM'))),
    chain AS (
        SELECT sensor_id, alert_type, NULL::TIMESTAMP AS previous, min(received_at) AS notified_at
        FROM raised GROUP BY ALL
        UNION ALL
        SELECT sensor_id, alert_type, notified_at, min(received_at)
        FROM chain JOIN raised USING (sensor_id, alert_type)
        WHERE received_at >= notified_at + INTERVAL 6 HOUR GROUP BY ALL)
    SELECT sensor_id, alert_type, notified_at,
           count(*) FILTER (received_at > previous AND received_at < notified_at)
               AS suppressed_before
    FROM chain JOIN raised USING (sensor_id, alert_type) GROUP BY ALL
""")


def stream_silence_alarms(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Open an alarm when a sensor stops reporting and close it when reporting resumes."""
    return _backfill(SilenceAlarms, Warehouse(spark, data_dir), output)


STREAM_SILENCE_ALARMS_SQL = with_shared_views("""
    SELECT sensor_id, received_at AS last_received, received_at + INTERVAL 36 HOUR AS alarm_at,
           lead(received_at) OVER (PARTITION BY sensor_id ORDER BY received_at) AS resumed_at
    FROM (SELECT DISTINCT sensor_id, received_at
          FROM raw_rows SEMI JOIN valid_sensors USING (sensor_id))
    QUALIFY coalesce(resumed_at, (SELECT max(received_at) FROM raw_rows)) > alarm_at
""")
