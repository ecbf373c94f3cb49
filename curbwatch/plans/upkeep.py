"""Incremental maintenance of stored tables."""

from dataclasses import replace
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from curbwatch.functions.clock import timestamp_ntz_literal, with_installation_dt
from curbwatch.maintenance.change_feed import AlertChangeFeed
from curbwatch.maintenance.daily_table import DailyZoneTable
from curbwatch.maintenance.retention import TrafficStore
from curbwatch.maintenance.upserts import EventTable, RegistryTable
from curbwatch.operators.enrichment import enriched_alerts
from curbwatch.operators.registry import current_records
from curbwatch.plans.datasets import GENERATE_ALERTS_SQL
from curbwatch.plans.warehouse import (
    LAST_WEEK_START,
    PERIOD_END,
    Warehouse,
    with_shared_views,
)
from curbwatch.workspace import new_folder

# How long the traffic store retains raw events before rolling them up.
RETENTION = timedelta(days=2)


def daily_zone_late_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Build the daily zone table as of ``split``, then refresh it with no limit on late data."""
    warehouse = Warehouse(spark, data_dir)
    table = DailyZoneTable(spark, output or new_folder(spark, "daily-zones"))
    table.refresh(
        warehouse.readings, warehouse.events, warehouse.sensor_zones, until=split
    )
    table.refresh(warehouse.readings, warehouse.events, warehouse.sensor_zones)
    return table.read(changes_since=split).drop("avg_humidity")


DAILY_ZONE_LATE_REFRESH_SQL = with_shared_views(f"""
    SELECT zone_id, day, count(temperature) AS readings, count(avg_speed) AS events,
           avg(temperature) AS avg_temp, avg(avg_speed) AS avg_speed,
           coalesce(sum(vehicle_count), 0)::BIGINT AS vehicles_total,
           CASE WHEN bool_and(received_at < '{LAST_WEEK_START}') THEN 'KEPT'
                WHEN bool_or(received_at < '{LAST_WEEK_START}') THEN 'REVISED'
                ELSE 'NEW' END AS state
    FROM usable_rows JOIN sensor_zones USING (sensor_id) GROUP BY ALL
""")


def traffic_events_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Load traffic received before ``split``, deduplicated by event ID, then upsert the rest."""
    traffic_df = Warehouse(spark, data_dir).traffic
    table = EventTable(spark, output or new_folder(spark, "events"))
    is_before_split = col("received_at") < timestamp_ntz_literal(split)
    table.merge(traffic_df.filter(is_before_split))
    table.merge(traffic_df.filter(~is_before_split))
    return table.read()


TRAFFIC_EVENTS_UPSERT_SQL = """
    FROM traffic_events
    WHERE event_id IS NOT NULL AND vehicle_count >= 0 AND avg_speed BETWEEN 0 AND 200
          AND NOT isnan(avg_speed)
    QUALIFY row_number() OVER (
        PARTITION BY event_id
        ORDER BY received_at DESC, vehicle_count DESC, avg_speed DESC, sensor_id DESC NULLS LAST,
                 "timestamp" DESC NULLS LAST, traffic_density DESC NULLS LAST,
                 incident_type DESC NULLS LAST) = 1
"""


def sensor_registry_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the registry, upsert its updates, and return the latest record for each sensor."""
    warehouse = Warehouse(spark, data_dir)
    table = RegistryTable(spark, output or new_folder(spark, "registry"))
    table.load(warehouse.sensors)
    table.merge(warehouse.updates)
    return table.read()


SENSOR_REGISTRY_UPSERT_SQL = with_shared_views("""
    SELECT * RENAME (received_at AS updated_at) FROM records
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id
        ORDER BY received_at DESC NULLS LAST, status DESC, zone_id DESC NULLS LAST, latitude DESC,
                 longitude DESC, sensor_type DESC NULLS LAST, installation_date DESC NULLS LAST) = 1
""")


def alerts_change_feed(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = LAST_WEEK_START,
) -> DataFrame:
    """Snapshot the alerts as of ``split``, then return the changes from a full recompute."""

    def compute_alerts_as_of(cutoff: datetime | None) -> DataFrame:
        warehouse = Warehouse(spark, data_dir, cutoff)
        registry_df = with_installation_dt(
            current_records(warehouse.sensors, warehouse.updates)
        )
        return enriched_alerts(
            replace(warehouse.feeds, sensors=registry_df).validated()
        )

    change_feed = AlertChangeFeed(spark, output or new_folder(spark, "alert-changes"))
    if not change_feed.runs:
        change_feed.publish(lambda: compute_alerts_as_of(split))
    change_feed.publish(lambda: compute_alerts_as_of(None))
    return change_feed.changes_after(0)


def _alerts_sql(predicate: str) -> str:
    """Build the alerts SQL with both feeds and the registry updates filtered by ``predicate``."""
    return f"""
        WITH weather_readings AS (FROM main.weather_readings WHERE {predicate}),
        traffic_events AS (FROM main.traffic_events WHERE {predicate}),
        sensor_updates AS (FROM main.sensor_updates WHERE {predicate}),
        latest AS ({SENSOR_REGISTRY_UPSERT_SQL})
        FROM (WITH sensors AS (SELECT * EXCLUDE (updated_at) FROM latest)
              FROM ({GENERATE_ALERTS_SQL}))"""


ALERTS_CHANGE_FEED_SQL = f"""
    SELECT sensor_id, zone_id, date, reading_id, event_id, alert_type,
           count(*) FILTER (is_old) AS old_rows, count(*) FILTER (NOT is_old) AS new_rows,
           CASE 0 WHEN old_rows THEN 'ADDED' WHEN new_rows THEN 'WITHDRAWN' ELSE 'RECOUNTED' END
               AS change
    FROM (SELECT true AS is_old, * FROM ({_alerts_sql(f"received_at < '{LAST_WEEK_START}'")})
          UNION ALL SELECT false, * FROM ({_alerts_sql("true")}))
    GROUP BY sensor_id, zone_id, date, reading_id, event_id, alert_type HAVING old_rows <> new_rows
"""


def traffic_retention_rollup(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    split: datetime = LAST_WEEK_START,
    now: datetime = PERIOD_END,
) -> DataFrame:
    """Load traffic at ``split`` and ``now``, rolling up events older than two days by time slot."""
    traffic_df = Warehouse(spark, data_dir).traffic
    store = TrafficStore(spark, output or new_folder(spark, "traffic-store"))
    is_before_split = col("received_at") < timestamp_ntz_literal(split)
    store.add(traffic_df.filter(is_before_split), horizon=split - RETENTION)
    store.add(traffic_df.filter(~is_before_split), horizon=now - RETENTION)
    return store.read()


TRAFFIC_RETENTION_ROLLUP_SQL = with_shared_views(f"""
    SELECT 'SLOT' AS tier, sensor_id, time_bucket(INTERVAL 6 HOUR, event_ts) AS event_ts,
           NULL::VARCHAR AS event_id, count(*) AS events, sum(vehicle_count)::BIGINT AS vehicles,
           avg(avg_speed) AS avg_speed, count(*) FILTER (critical) AS critical_events
    FROM reports WHERE event_ts < '{PERIOD_END - RETENTION}' GROUP BY ALL
    UNION ALL
    SELECT 'RAW', sensor_id, event_ts, event_id, 1, vehicle_count, avg_speed, critical::INT
    FROM reports WHERE event_ts >= '{PERIOD_END - RETENTION}'
""")
