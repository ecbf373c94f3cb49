"""Tests that sketch-based estimates stay within their error bounds."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from curbwatch.analytics import sketches
from curbwatch.functions.clock import timestamp_ntz_literal
from curbwatch.plans import estimates
from curbwatch.plans.warehouse import with_shared_views
from tests.made_up import MONDAY
from tests.support import connect_duckdb


def query_exact_results(query: str, data_dir: str) -> dict[tuple, tuple]:
    """Run a DuckDB query and return its rows keyed by the first two columns."""
    with connect_duckdb(data_dir) as connection:
        return {
            row[:2]: row[2:]
            for row in connection.execute(with_shared_views(query)).fetchall()
        }


def test_approx_reporting_sensors(spark, any_dir):
    exact_results = query_exact_results(
        """SELECT zone_id, day, count(*), count(DISTINCT sensor_id)
           FROM usable_rows JOIN sensor_zones USING (sensor_id) GROUP BY CUBE (zone_id, day)""",
        any_dir,
    )
    for row in estimates.approx_reporting_sensors(spark, any_dir).collect():
        row_count, sensor_count = exact_results.pop(row[:2])
        assert row.row_count == row_count
        assert abs(row.sensors - sensor_count) <= max(0.05 * sensor_count, 2)
    assert not exact_results


def test_approx_speed_percentiles(spark, any_dir):
    exact_results = query_exact_results(
        """SELECT zone_id, time_slot, list(avg_speed ORDER BY avg_speed)
           FROM reports JOIN sensor_zones USING (sensor_id) GROUP BY ALL""",
        any_dir,
    )
    for row in estimates.approx_speed_percentiles(spark, any_dir).collect():
        speeds = np.array(exact_results.pop(row[:2])[0])
        assert row.events == len(speeds)
        for quantile, estimate in ((0.15, row.p15), (0.5, row.p50), (0.85, row.p85)):
            ranks = np.flatnonzero(speeds == estimate) + 1
            assert (
                np.abs(ranks - quantile * len(speeds)).min() <= 0.01 * len(speeds) + 1
            )
    assert not exact_results


def test_approx_heavy_senders(spark, any_dir):
    exact_results = query_exact_results(
        """SELECT received_at::DATE AS day, sensor_id, count(*),
                  sum(count(*)) OVER (PARTITION BY day)
           FROM traffic_events WHERE sensor_id IS NOT NULL GROUP BY day, sensor_id""",
        any_dir,
    )
    for row in estimates.approx_heavy_senders(spark, any_dir).collect():
        sensor_rows, day_rows = exact_results.pop(row[:2])
        assert row.day_rows == day_rows
        assert abs(row.estimated_rows - sensor_rows) <= 0.005 * day_rows <= sensor_rows
    assert all(
        sensor_rows < 0.01 * day_rows
        for sensor_rows, day_rows in exact_results.values()
    )


def test_heavy_senders_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    sensor_id = (
        when(bucket < 10, "heavy").when(bucket < 14, "light").otherwise(F.hex("id"))
    )
    traffic = spark.range(400_000).select(sensor_id, timestamp_ntz_literal(MONDAY))
    (heavy_hitter,) = sketches.heavy_senders(
        traffic.toDF("sensor_id", "received_at")
    ).collect()
    assert heavy_hitter.sensor_id == "heavy"
    assert heavy_hitter.estimated_rows == pytest.approx(4000, abs=2000)
