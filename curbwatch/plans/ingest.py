"""Reading and validating the four feeds."""

from pyspark.sql import DataFrame, SparkSession

from curbwatch.functions.clock import with_event_time, with_installation_dt
from curbwatch.maintenance.compaction import compact_traffic, traffic_control_totals
from curbwatch.maintenance.quarantine import quarantine
from curbwatch.operators import validation
from curbwatch.plans.warehouse import EVENT_TIME_COLUMNS, Warehouse, with_shared_views
from curbwatch.sources import files
from curbwatch.sources.archive import restore_files
from curbwatch.sources.tables import read_table, table_path
from curbwatch.workspace import new_folder


def _restore_archive(
    spark: SparkSession, data_dir: str, archive: str, name: str
) -> str:
    staging_dir = new_folder(spark, "inbox")
    return restore_files(read_table(spark, data_dir, archive), f"{staging_dir}/{name}")


def _csv_rows_sql(archive: str, **columns: str) -> str:
    """Build SQL that parses archived CSV files, skipping blank lines and each file's header."""

    def build_cast_expr(position: int, sql_type: str) -> str:
        field_expr = (
            f"""nullif(regexp_replace(cells[{position}], '^"(.*)"$', '\\1'), '')"""
        )
        if sql_type.endswith("INT"):
            field_expr = f"regexp_extract({field_expr}, '^[+-]?[0-9]+$')"
        return f"try_cast({field_expr} AS {sql_type})"

    select_exprs = (
        f'{build_cast_expr(i, dtype)} AS "{name}"'
        for i, (name, dtype) in enumerate(columns.items(), 1)
    )
    return f"""
        SELECT {", ".join(select_exprs)}
        FROM (SELECT regexp_extract_all(line || ',', '("[^"]*"|[^,]*),', 1) AS cells
              FROM (SELECT unnest([line FOR line IN regexp_split_to_array(content, '\\r?\\n')
                                   IF trim(line) <> ''][2:]) AS line FROM {archive}))"""


def read_sensors_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived sensor registry files and read them as multi-line JSON."""
    return files.read_sensors(
        spark, _restore_archive(spark, data_dir, "sensor_files", "sensors.json")
    )


def read_weather_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and read the archived weather CSV files, adding event time and date columns."""
    return files.read_weather(
        spark, _restore_archive(spark, data_dir, "weather_files", "weather.csv")
    )


_WEATHER_FILE_ROWS = _csv_rows_sql(
    "weather_files",
    **dict.fromkeys(["reading_id", "sensor_id", "timestamp"], "VARCHAR"),
    **dict.fromkeys(
        ["temperature", "humidity", "pressure", "wind_speed", "rainfall"], "DOUBLE"
    ),
)
READ_WEATHER_CSV_SQL = f"SELECT *, {EVENT_TIME_COLUMNS} FROM ({_WEATHER_FILE_ROWS})"


def read_traffic_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read traffic from Parquet (the preferred source), adding event time and date columns."""
    return files.read_traffic(spark, table_path(data_dir, "traffic_events"))


READ_TRAFFIC_PARQUET_SQL = with_shared_views(
    "SELECT * EXCLUDE (received_at, valid) FROM judged_traffic"
)


def read_traffic_csv_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived traffic through the CSV fallback by requesting a missing Parquet path."""
    csv_path = _restore_archive(spark, data_dir, "traffic_files", "traffic.csv")
    return files.read_traffic(spark, csv_path.removesuffix(".csv") + ".parquet")


_TRAFFIC_FILE_ROWS = _csv_rows_sql(
    "traffic_files",
    **dict.fromkeys(["event_id", "sensor_id", "timestamp"], "VARCHAR"),
    vehicle_count="INT",
    avg_speed="DOUBLE",
    **dict.fromkeys(["traffic_density", "incident_type"], "VARCHAR"),
)
READ_TRAFFIC_CSV_FALLBACK_SQL = (
    f"SELECT *, {EVENT_TIME_COLUMNS} FROM ({_TRAFFIC_FILE_ROWS})"
)


def read_zones_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore and read the archived zone CSV files."""
    return files.read_zones(
        spark, _restore_archive(spark, data_dir, "zone_files", "zones.csv")
    )


READ_ZONES_CSV_SQL = _csv_rows_sql(
    "zone_files",
    **dict.fromkeys(["zone_id", "zone_name", "zone_type"], "VARCHAR"),
    population="BIGINT",
    area_km2="DOUBLE",
    district="VARCHAR",
)


def validate_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return registry rows with valid coordinates and a known status."""
    return with_installation_dt(
        validation.validate_sensors(Warehouse(spark, data_dir).sensors)
    )


VALIDATE_SENSORS_SQL = with_shared_views("FROM valid_sensors")


def validate_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return readings whose temperature, humidity and pressure are within valid ranges."""
    weather_df = Warehouse(spark, data_dir).weather.drop("received_at")
    return with_event_time(validation.validate_weather(weather_df))


VALIDATE_WEATHER_SQL = with_shared_views("FROM valid_weather")


def validate_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return traffic events whose vehicle count and speed are within valid ranges."""
    traffic_df = Warehouse(spark, data_dir).traffic.drop("received_at")
    return with_event_time(validation.validate_traffic(traffic_df))


VALIDATE_TRAFFIC_SQL = with_shared_views("FROM valid_traffic")


def validate_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return zones with a non-negative population and a positive area."""
    return validation.validate_zones(Warehouse(spark, data_dir).zones)


VALIDATE_ZONES_SQL = with_shared_views("FROM valid_zones")


def quarantine_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine all rows that fail validation and return them with their rejection reasons."""
    warehouse = Warehouse(spark, data_dir)
    path = output or new_folder(spark, "quarantine")
    return quarantine(
        warehouse.sensors, warehouse.weather, warehouse.traffic, warehouse.zones, path
    )


QUARANTINE_REJECTS_SQL = """
    FROM (SELECT 'sensors' AS feed, sensor_id AS record_id,
                 concat_ws(',', if(latitude BETWEEN -90 AND 90, NULL, 'latitude'),
                           if(longitude BETWEEN -180 AND 180, NULL, 'longitude'),
                           if(status IN ('ACTIVE', 'MAINTENANCE', 'OFFLINE'), NULL, 'status'))
                     AS reasons
          FROM sensors
          UNION ALL
          SELECT 'weather', reading_id,
                 concat_ws(',', if(temperature BETWEEN -50 AND 60, NULL, 'temperature'),
                           if(humidity BETWEEN 0 AND 100, NULL, 'humidity'),
                           if(pressure > 800, NULL, 'pressure'))
          FROM weather_readings
          UNION ALL
          SELECT 'traffic', event_id,
                 concat_ws(',', if(vehicle_count >= 0, NULL, 'vehicle_count'),
                           if(avg_speed BETWEEN 0 AND 200, NULL, 'avg_speed'))
          FROM traffic_events
          UNION ALL
          SELECT 'zones', zone_id,
                 concat_ws(',', if(population >= 0, NULL, 'population'),
                           if(area_km2 > 0, NULL, 'area_km2'))
          FROM city_zones)
    WHERE reasons <> ''
"""


def traffic_csv_to_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the archived traffic CSV files into Parquet and return control totals by date."""
    parquet_path = f"{output or new_folder(spark, 'compacted')}/traffic.parquet"
    compact_traffic(
        spark,
        _restore_archive(spark, data_dir, "traffic_files", "traffic.csv"),
        parquet_path,
    )
    return traffic_control_totals(files.read_traffic(spark, parquet_path))


TRAFFIC_CSV_TO_PARQUET_SQL = f"""
    SELECT date, count(*) AS row_count, count(*) FILTER (valid) AS valid_rows,
           coalesce(sum(vehicle_count) FILTER (valid), 0)::BIGINT AS vehicles,
           count(DISTINCT sensor_id) AS sensors
    FROM (SELECT *, vehicle_count >= 0 AND avg_speed BETWEEN 0 AND 200 AS valid
          FROM ({READ_TRAFFIC_CSV_FALLBACK_SQL}))
    GROUP BY date
"""
