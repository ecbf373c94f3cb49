"""Sensor fleet health reports for maintenance teams."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from curbwatch.analytics import alerts, fleet
from curbwatch.plans.maps import METRES_APART
from curbwatch.plans.upkeep import SENSOR_REGISTRY_UPSERT_SQL
from curbwatch.plans.warehouse import (
    PERIOD_END,
    PERIOD_START,
    Warehouse,
    with_shared_views,
)

# max(status) picks the most severe status: the three happen to sort alphabetically by severity.
_STATUS_VIEWS = """
instants AS (
    SELECT sensor_id, received_at, coalesce(received_at, TIMESTAMP '0001-01-01') AS since,
           max(status) AS status
    FROM records GROUP BY ALL),
history AS (
    SELECT sensor_id, (row_number() OVER later)::INT AS version, status, received_at AS valid_from,
           lead(received_at) OVER later AS valid_to
    FROM (FROM instants
          QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY sensor_id ORDER BY since))
    WINDOW later AS (PARTITION BY sensor_id ORDER BY since))
"""


def zone_fleet_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active sensors per zone, in total and normalised by area and population."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.zone_fleet_coverage(warehouse.sensors, warehouse.zones)


ZONE_FLEET_COVERAGE_SQL = with_shared_views("""
    SELECT zone_id, count(DISTINCT sensor_id) AS sensors,
           count(DISTINCT sensor_id) FILTER (status = 'ACTIVE') AS active_sensors,
           active_sensors / max(area_km2) FILTER (isfinite(area_km2)) AS active_per_km2,
           1000 * active_sensors / nullif(max(population), 0) AS active_per_1000_residents
    FROM (FROM valid_sensors UNION ALL BY NAME FROM valid_zones)
    WHERE zone_id IS NOT NULL GROUP BY zone_id
""")


def sensor_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each sensor's status history (SCD Type 2), with one row per period of unchanged status."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.status_history(warehouse.sensors, warehouse.updates)


SENSOR_STATUS_HISTORY_SQL = with_shared_views("FROM history", _STATUS_VIEWS)


def sensor_availability(
    spark: SparkSession,
    data_dir: str,
    since: datetime = PERIOD_START,
    until: datetime = PERIOD_END,
) -> DataFrame:
    """Compute each sensor's time active, in maintenance and offline over the reporting period."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.availability(warehouse.sensors, warehouse.updates, since, until)


SENSOR_AVAILABILITY_SQL = with_shared_views(
    f"""
    SELECT sensor_id,
           (sum(if(status = 'ACTIVE', micros, 0)) // 1000000)::BIGINT AS active_seconds,
           (sum(if(status = 'MAINTENANCE', micros, 0)) // 1000000)::BIGINT AS maintenance_seconds,
           (sum(if(status = 'OFFLINE', micros, 0)) // 1000000)::BIGINT AS offline_seconds,
           active_seconds / nullif(active_seconds + maintenance_seconds + offline_seconds, 0)
               AS availability,
           count(*) FILTER (previous = 'ACTIVE' AND valid_from >= '{PERIOD_START}'
                            AND valid_from < '{PERIOD_END}') AS outages
    FROM (SELECT *, lag(status) OVER (PARTITION BY sensor_id ORDER BY version) AS previous,
                 greatest(epoch_us(least(valid_to, TIMESTAMP '{PERIOD_END}'))
                          - epoch_us(greatest(valid_from, TIMESTAMP '{PERIOD_START}')), 0) AS micros
          FROM history)
    GROUP BY sensor_id
    """,
    _STATUS_VIEWS,
)


def weather_alerts_status_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate weather-feed alerts using each sensor's status as of the reading's event time."""
    warehouse = Warehouse(spark, data_dir)
    return alerts.weather_alerts_as_of(
        warehouse.readings, warehouse.sensors, warehouse.updates
    )


WEATHER_ALERTS_STATUS_AS_OF_SQL = with_shared_views(
    """
    SELECT reading_id, r.sensor_id, event_ts, status,
           CASE WHEN status <> 'ACTIVE' THEN 'SENSOR_' || status
                WHEN temperature NOT BETWEEN 0 AND 35 OR wind_speed > 50 AND NOT isnan(wind_speed)
                    THEN 'WEATHER_EXTREME' END AS alert_type
    FROM readings r ASOF LEFT JOIN instants i ON r.sensor_id = i.sensor_id AND event_ts >= since
    WHERE alert_type IS NOT NULL
    """,
    _STATUS_VIEWS,
)


def silent_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors marked active in the registry that have stopped reporting or never reported."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.silent_active_sensors(
        warehouse.sensors, warehouse.weather, warehouse.traffic
    )


SILENT_ACTIVE_SENSORS_SQL = with_shared_views("""
    SELECT sensor_id, zone_id, last_received, micros // 1000000 AS silent_seconds
    FROM (SELECT sensor_id, min(zone_id) AS zone_id, max(received_at) AS last_received,
                 epoch_us((SELECT max(received_at) FROM raw_rows)) - epoch_us(last_received)
                     AS micros
          FROM valid_sensors LEFT JOIN raw_rows USING (sensor_id)
          WHERE status = 'ACTIVE' AND sensor_id IS NOT NULL GROUP BY sensor_id)
    WHERE micros IS NULL OR to_microseconds(micros) > INTERVAL 36 HOUR
""")


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect gaps in each sensor's time series relative to its median reporting interval."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.reporting_gaps(warehouse.readings, warehouse.events)


REPORTING_GAPS_SQL = with_shared_views("""
    SELECT *, quantile_disc(gap_seconds, 0.5) OVER (PARTITION BY feed, sensor_id) AS usual_seconds
    FROM (SELECT feed, sensor_id, event_ts AS gap_start,
                 lead(event_ts) OVER (PARTITION BY feed, sensor_id ORDER BY event_ts) AS gap_end,
                 date_diff('second', gap_start, gap_end) AS gap_seconds
          FROM (SELECT DISTINCT feed, sensor_id, event_ts FROM usable_rows))
    QUALIFY gap_seconds > 3600 AND gap_seconds > 3 * usual_seconds
""")


def stuck_temperature_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of identical temperatures from stuck sensors, which range checks cannot catch."""
    return fleet.stuck_temperature_runs(Warehouse(spark, data_dir).readings)


STUCK_TEMPERATURE_RUNS_SQL = with_shared_views("""
    SELECT sensor_id, min(event_ts) AS run_start, max(event_ts) AS run_end, count(*) AS points,
           temperature
    FROM (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY event_ts)
                    - row_number() OVER (PARTITION BY sensor_id, temperature ORDER BY event_ts)
                        AS run
          FROM (SELECT sensor_id, event_ts, max(temperature) AS temperature
                FROM readings GROUP BY ALL))
    GROUP BY sensor_id, temperature, run HAVING points >= 4
""")


def repair_time_survival(
    spark: SparkSession, data_dir: str, cutoff: datetime = PERIOD_END
) -> DataFrame:
    """Estimate Kaplan-Meier time-to-repair curves per sensor type, right-censoring open outages."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.repair_time_survival(warehouse.sensors, warehouse.updates, cutoff)


REPAIR_TIME_SURVIVAL_SQL = with_shared_views(
    f"""
    WITH stretches AS (FROM history WHERE coalesce(valid_from < '{PERIOD_END}', true)),
    outages AS (
        SELECT sensor_id, valid_to AS broke,
               lead(valid_from) OVER (PARTITION BY sensor_id ORDER BY version) AS mended
        FROM stretches WHERE status = 'ACTIVE' QUALIFY broke < '{PERIOD_END}'),
    lengths AS (
        SELECT sensor_type,
               ceil(date_diff('microsecond', broke, coalesce(mended, '{PERIOD_END}')) / 36e8)
                   ::BIGINT AS hours,
               count(mended) AS repaired, count(*) - count(mended) AS still_open
        FROM outages JOIN ({SENSOR_REGISTRY_UPSERT_SQL}) USING (sensor_id) GROUP BY ALL)
    SELECT sensor_type, hours, at_risk, repaired, still_open,
           product(1 - repaired / at_risk) OVER (PARTITION BY sensor_type ORDER BY hours)
               AS unrepaired_share
    FROM (SELECT *, (sum(repaired + still_open)
                         OVER (PARTITION BY sensor_type ORDER BY hours DESC))::BIGINT AS at_risk
          FROM lengths)
    """,
    _STATUS_VIEWS,
)


def sensor_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sensor relocations and zone reassignments, with the time and distance moved."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.sensor_relocations(warehouse.sensors, warehouse.updates)


SENSOR_MOVES_SQL = with_shared_views(f"""
    WITH places AS (
        SELECT *, dense_rank() OVER (PARTITION BY sensor_id ORDER BY received_at NULLS FIRST) AS n
        FROM records
        QUALIFY row_number() OVER (PARTITION BY sensor_id, received_at
                                   ORDER BY latitude, longitude, zone_id NULLS FIRST) = 1)
    SELECT a.sensor_id, b.received_at AS moved_at, a.zone_id AS from_zone_id,
           b.zone_id AS to_zone_id, round({METRES_APART})::BIGINT AS distance_m,
           90 IN (abs(a.latitude), abs(b.latitude)) OR a.latitude = 0 AND a.longitude = 0
               OR b.latitude = 0 AND b.longitude = 0 AS is_placeholder
    FROM places a JOIN places b ON a.sensor_id = b.sensor_id AND b.n = a.n + 1
    WHERE {METRES_APART} >= 25 OR a.zone_id IS DISTINCT FROM b.zone_id
""")


def sensor_clock_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose clocks run fast or reset, producing incorrect event timestamps."""
    warehouse = Warehouse(spark, data_dir)
    return fleet.clock_faults(warehouse.readings, warehouse.events)


SENSOR_CLOCK_FAULTS_SQL = with_shared_views("""
    SELECT sensor_id, count(*) AS row_count, count(*) FILTER (early) AS early_rows,
           max(ahead) FILTER (early) AS lead_seconds,
           count(*) FILTER (abs(ahead) > 365 * 86400) AS reset_rows
    FROM (SELECT *, date_diff('second', date_trunc('second', received_at), event_ts) AS ahead,
                 ahead BETWEEN 61 AND 365 * 86400 AS early
          FROM usable_rows)
    GROUP BY sensor_id HAVING early_rows > 0 OR reset_rows > 0
""")
