"""Feed transformations shared across reports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from curbwatch.functions.clock import timestamp_ntz_literal
from curbwatch.operators.joins import join_dimension
from curbwatch.session import estimated_bytes


def union_feeds(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Union both feeds, tagging the source in ``feed`` and filling missing columns with nulls."""
    return weather.withColumn("feed", lit("weather")).unionByName(
        traffic.withColumn("feed", lit("traffic")), allowMissingColumns=True
    )


def filter_unprocessed(
    df: DataFrame, processed: DataFrame, high_watermark: datetime | None
) -> DataFrame:
    """Return the new rows of ``df``, given ``processed`` and its maximum ``received_at``.

    More rows can arrive exactly at ``high_watermark``, so ties are resolved with a multiset
    difference. Only the rows of ``processed`` at that timestamp are used.
    """
    if high_watermark is None:
        return df
    received_at = col("received_at")
    cutoff = timestamp_ntz_literal(high_watermark)
    ties = df.filter(received_at == cutoff).exceptAll(
        processed.filter(received_at == cutoff).select(df.columns)
    )
    return df.filter(received_at > cutoff).union(ties)


def max_received_at(df: DataFrame) -> datetime | None:
    """Return the maximum ``received_at``, or None if ``df`` is empty."""
    return df.agg(F.max("received_at")).first()[0] if estimated_bytes(df) else None


def with_zone_id(df: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Add the sensor's ``zone_id`` to each feed row, dropping rows whose sensor has no zone.

    For daily or coarser reports, prefer aggregating per sensor first and joining the aggregates.
    """
    return join_dimension(df, sensor_zones, ["sensor_id"])
