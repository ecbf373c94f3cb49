"""Explicit schemas for the four feeds and the known values of their categorical columns.

Input schemas are never inferred: inference costs an extra pass over the data, and one malformed
file would change a column's type for every consumer.
"""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Sensor statuses, in increasing order of severity.
STATUSES = ("ACTIVE", "MAINTENANCE", "OFFLINE")
# Traffic density levels, in increasing order.
DENSITIES = ("LOW", "MEDIUM", "HIGH", "CRITICAL")
# Incident types that raise an alert.
INCIDENTS = ("ACCIDENT", "ROADWORK", "JAM")

WEATHER_MEASURES = ("temperature", "humidity", "pressure", "wind_speed", "rainfall")
TRAFFIC_MEASURES = ("vehicle_count", "avg_speed")


def _schema(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


SENSORS = _schema(
    sensor_id=StringType(),
    sensor_type=StringType(),
    zone_id=StringType(),
    installation_date=StringType(),
    latitude=DoubleType(),
    longitude=DoubleType(),
    status=StringType(),
)

WEATHER = _schema(
    reading_id=StringType(),
    sensor_id=StringType(),
    timestamp=StringType(),
    temperature=DoubleType(),
    humidity=DoubleType(),
    pressure=DoubleType(),
    wind_speed=DoubleType(),
    rainfall=DoubleType(),
)

TRAFFIC = _schema(
    event_id=StringType(),
    sensor_id=StringType(),
    timestamp=StringType(),
    vehicle_count=IntegerType(),
    avg_speed=DoubleType(),
    traffic_density=StringType(),
    incident_type=StringType(),
)

ZONES = _schema(
    zone_id=StringType(),
    zone_name=StringType(),
    zone_type=StringType(),
    population=LongType(),
    area_km2=DoubleType(),
    district=StringType(),
)

# A length measurement of the road segment that a traffic sensor covers.
ROAD_SEGMENTS = _schema(
    segment_id=LongType(), sensor_id=StringType(), length_km=DoubleType()
)

# An archive table stores the raw content of delivered files, one file per row.
ARCHIVE = _schema(file_id=LongType(), content=StringType())


def extend_schema(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with ``fields`` appended."""
    return StructType([*schema.fields, *_schema(**fields).fields])


def with_received_at(schema: StructType) -> StructType:
    """Return ``schema`` plus ``received_at``, the ingestion timestamp set by the receiver."""
    return extend_schema(schema, received_at=TimestampNTZType())
