"""Data quality reports for the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch import schemas
from curbwatch.analytics import quality
from curbwatch.operators.validation import validate_sensors, validate_zones
from curbwatch.plans.warehouse import Warehouse, with_shared_views
from curbwatch.sources.tables import ARCHIVE_TABLES


def feed_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected rows, invalid timestamps, unknown sensors and duplicate ids per feed and day."""
    warehouse = Warehouse(spark, data_dir)
    return quality.feed_quality_daily(
        warehouse.weather, warehouse.traffic, warehouse.sensors
    )


FEED_QUALITY_DAILY_SQL = with_shared_views("""
    SELECT feed, received_at::DATE AS day, count(*) AS row_count,
           count(*) FILTER (NOT valid) AS rejected,
           count(*) FILTER (event_ts IS NULL) AS bad_timestamps,
           count(*) FILTER (NOT listed) AS unknown_sensors,
           count(record_id) FILTER (appearance > 1) AS repeated_ids
    FROM (SELECT *, coalesce(reading_id, event_id) AS record_id,
                 EXISTS (FROM sensors s WHERE s.sensor_id = r.sensor_id) AS listed,
                 row_number() OVER (PARTITION BY feed, record_id ORDER BY received_at) AS appearance
          FROM raw_rows r)
    GROUP BY ALL
""")


def measure_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw measure's daily range, mean and stddev to reveal sentinel values and unit errors."""
    warehouse = Warehouse(spark, data_dir)
    return quality.measure_profile(warehouse.weather, warehouse.traffic)


MEASURE_PROFILE_SQL = """
    SELECT feed, measure, received_at::DATE AS day, count(*) AS row_count,
           count(*) - count(x) AS "nulls", count(*) FILTER (NOT isfinite(x)) AS non_finite,
           min(x) FILTER (isfinite(x)) AS min_value, max(x) FILTER (isfinite(x)) AS max_value,
           avg(x) FILTER (isfinite(x)) AS mean_value,
           stddev_pop(x) FILTER (isfinite(x)) AS stddev_value
    FROM (SELECT 'weather' AS feed, received_at,
                 unnest(['temperature', 'humidity', 'pressure', 'wind_speed', 'rainfall'])
                     AS measure,
                 unnest([temperature, humidity, pressure, wind_speed, rainfall]) AS x
          FROM weather_readings
          UNION ALL
          SELECT 'traffic', received_at, unnest(['vehicle_count', 'avg_speed']),
                 unnest([vehicle_count, avg_speed])
          FROM traffic_events)
    GROUP BY ALL
"""


def unregistered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors whose data the batch job drops because they have no valid registry row."""
    warehouse = Warehouse(spark, data_dir)
    return quality.unregistered_senders(
        warehouse.weather, warehouse.traffic, warehouse.sensors
    )


UNREGISTERED_SENDERS_SQL = with_shared_views("""
    SELECT sensor_id,
           if(sensor_id IN (SELECT sensor_id FROM sensors), 'INVALID', 'NOT_LISTED') AS reason,
           count(*) FILTER (feed = 'weather') AS weather_rows,
           count(*) FILTER (feed = 'traffic') AS traffic_rows,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM raw_rows ANTI JOIN valid_sensors USING (sensor_id)
    WHERE sensor_id IS NOT NULL GROUP BY sensor_id
""")


def delivery_delay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion latency per feed and day, to help decide when daily metrics are reliable."""
    warehouse = Warehouse(spark, data_dir)
    return quality.delivery_delay_daily(warehouse.readings, warehouse.events)


DELIVERY_DELAY_DAILY_SQL = with_shared_views("""
    SELECT feed, day, count(*) AS row_count, count(*) FILTER (delay < 0) AS early_rows,
           count(*) FILTER (delay > 3600) AS late_rows,
           list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS p50_seconds,
           list(delay ORDER BY delay)[(99 * count(*) + 99) // 100] AS p99_seconds,
           max(delay) AS max_seconds
    FROM (SELECT *, date_diff('second', event_ts, date_trunc('second', received_at)) AS delay
          FROM usable_rows)
    GROUP BY feed, day
""")


def registry_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sensors counted more than once because of duplicate registry or zone rows."""
    warehouse = Warehouse(spark, data_dir)
    return quality.registry_conflicts(
        validate_sensors(warehouse.sensors), validate_zones(warehouse.zones)
    )


_DIFFERING_COLUMNS = ", ".join(
    f"if(count(DISTINCT [{name}]) > 1, '{name}', NULL)"
    for name in sorted({*schemas.SENSORS.names, *schemas.ZONES.names})
)
REGISTRY_CONFLICTS_SQL = with_shared_views(f"""
    SELECT sensor_id, count(*) AS copies, concat_ws(',', {_DIFFERING_COLUMNS}) AS disagree_on
    FROM valid_sensors LEFT JOIN valid_zones USING (zone_id)
    WHERE sensor_id IS NOT NULL GROUP BY sensor_id HAVING copies > 1
""")


def repeated_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate file deliveries in the archive, which inflate the batch job's metrics."""
    warehouse = Warehouse(spark, data_dir)
    archives = {feed: warehouse.table(name) for feed, name in ARCHIVE_TABLES.items()}
    return quality.repeated_deliveries(archives)


REPEATED_DELIVERIES_SQL = r"""
    SELECT feed, sha256(content) AS digest, strlen(content) AS bytes, count(*) AS copies,
           min(file_id) AS first_file_id, max(file_id) AS last_file_id,
           (copies - 1) * CASE
               WHEN feed <> 'sensors' THEN len(regexp_extract_all(content, '\S[^\r\n]*')) - 1
               WHEN regexp_matches(content, '^\s*\{') THEN 1
               ELSE json_array_length(
                   try_cast(regexp_replace(content, '(?s)\]\s*\[.*', ']') AS JSON))::BIGINT
           END AS surplus_rows
    FROM (SELECT 'sensors' AS feed, * FROM sensor_files
          UNION ALL SELECT 'weather', * FROM weather_files
          UNION ALL SELECT 'traffic', * FROM traffic_files
          UNION ALL SELECT 'zones', * FROM zone_files)
    GROUP BY feed, content HAVING surplus_rows > 0
"""
