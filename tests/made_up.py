"""Factories for synthetic test rows, with valid defaults that callers can override per field."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from curbwatch.sources.tables import TABLE_SCHEMAS, table_path

MONDAY = datetime(2024, 3, 4)


def at(hours: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the start of ``MONDAY`` plus the given ``timedelta`` offset."""
    return MONDAY + timedelta(hours=hours, **timedelta_kwargs)


def format_device_timestamp(timestamp: datetime) -> str:
    """Format a timestamp in the device format, ``yyyyMMddHHmmss``."""
    return f"{timestamp:%Y%m%d%H%M%S}"


def make_zone(zone_id: str | None = "north", **fields: object) -> dict:
    return {
        "zone_id": zone_id,
        "zone_name": "Old Town",
        "zone_type": "RESIDENTIAL",
        "population": 2000,
        "area_km2": 4.0,
        "district": "Riverside",
    } | fields


def sensor(sensor_id: str | None = "a", **fields: object) -> dict:
    return {
        "sensor_id": sensor_id,
        "sensor_type": "TRAFFIC",
        "zone_id": "north",
        "installation_date": "20230517",
        "latitude": 48.0,
        "longitude": 11.0,
        "status": "ACTIVE",
    } | fields


def reading(
    sensor_id: str | None = "a", time: datetime = at(12), **fields: object
) -> dict:
    return {
        "reading_id": f"r-{sensor_id}-{format_device_timestamp(time)}",
        "sensor_id": sensor_id,
        "timestamp": format_device_timestamp(time),
        "temperature": 15.0,
        "humidity": 50.0,
        "pressure": 1010.0,
        "wind_speed": 10.0,
        "rainfall": 0.0,
        "received_at": time,
    } | fields


def event(
    sensor_id: str | None = "a", time: datetime = at(12), **fields: object
) -> dict:
    return {
        "event_id": f"e-{sensor_id}-{format_device_timestamp(time)}",
        "sensor_id": sensor_id,
        "timestamp": format_device_timestamp(time),
        "vehicle_count": 10,
        "avg_speed": 40.0,
        "traffic_density": "LOW",
        "incident_type": "NONE",
        "received_at": time,
    } | fields


def make_archive_rows(*contents: str) -> list[dict]:
    return [
        {"file_id": file_id, "content": content}
        for file_id, content in enumerate(contents)
    ]


def _write(path: Path | str, table_name: str, rows: list[dict]) -> None:
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name])), path
    )


def write_warehouse(data_dir: Path, **tables: list[dict]) -> str:
    """Write all warehouse tables as Parquet, leaving any that are not provided empty."""
    assert tables.keys() <= TABLE_SCHEMAS.keys()
    for table_name in TABLE_SCHEMAS:
        _write(
            table_path(str(data_dir), table_name),
            table_name,
            tables.get(table_name, []),
        )
    return str(data_dir)


def append_table_file(data_dir: str, table_name: str, rows: list[dict]) -> None:
    """Atomically add a file to a table, as a receiver would: write it hidden, then rename it."""
    table_dir = Path(table_path(data_dir, table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    _write(table_dir / "_incomplete", table_name, rows)
    (table_dir / "_incomplete").rename(table_dir / f"{uuid.uuid4()}.parquet")


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    """Read a warehouse table as a list of dicts without using Spark."""
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()
