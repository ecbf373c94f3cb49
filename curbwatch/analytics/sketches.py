"""Approximate aggregations that use fixed-size sketches to avoid large shuffles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    xxhash64,
)

from curbwatch.functions import clock, metrics
from curbwatch.functions.numeric import sum_or_zero
from curbwatch.operators.feeds import union_feeds, with_zone_id

# HyperLogLog with 2^14 registers has a standard error of 0.8 percent.
_HLL_PRECISION_BITS = 14
# A percentile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1000
# A sensor's count error is at most 3.5 / _MAX_TRACKED_SENDERS of the day's row count.
_MAX_TRACKED_SENDERS = 4000


def sender_sketches(
    readings: DataFrame, events: DataFrame, sensor_zones: DataFrame
) -> DataFrame:
    """Compute the row count and a mergeable HyperLogLog sketch of sensor ids per zone and day."""
    # Hash the ids first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("sensor_id"), _HLL_PRECISION_BITS)
    return (
        union_feeds(readings, events)
        .groupBy("sensor_id", "day")
        .count()
        .join(sensor_zones, "sensor_id")
        .groupBy("zone_id", "day")
        .agg(F.sum("count").alias("row_count"), sketch.alias("senders"))
    )


def reporting_sensors(sketches: DataFrame) -> DataFrame:
    """Cube row counts and distinct sensor estimates by zone and day; a null key means *all*."""
    aggs = [
        sum_or_zero("row_count").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("senders")).alias("sensors"),
    ]
    grouped = sketches.groupingSets(
        [("zone_id", "day"), ("zone_id",), ("day",)], "zone_id", "day"
    )
    return grouped.agg(*aggs).unionByName(sketches.agg(*aggs), allowMissingColumns=True)


def speed_percentiles(events: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Estimate the 15th, 50th and 85th speed percentiles per zone and time slot."""
    percents = (15, 50, 85)
    slot = metrics.time_slot(clock.hour_of_day(col("epoch_hour")))
    speeds = percentile_approx("avg_speed", [p / 100 for p in percents], _RANK_ACCURACY)
    return (
        with_zone_id(events, sensor_zones)
        .groupBy("zone_id", slot.alias("time_slot"))
        .agg(count("*").alias("events"), speeds.alias("speeds"))
        .withColumns(
            {f"p{percent}": col("speeds")[i] for i, percent in enumerate(percents)}
        )
        .drop("speeds")
    )


def heavy_senders(traffic: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find heavy hitters: all sensors with at least ``min_share`` of an arrival day's rows.

    The result may include sensors below ``min_share``, but none below half of it.
    A frequent-items sketch finds them in one pass, and only the sketches are shuffled.
    """
    threshold = 0.75 * min_share
    k = int(2 / min_share)
    max_tracked = max(_MAX_TRACKED_SENDERS, 20 * k)
    top_k = call_function("approx_top_k", col("sensor_id"), lit(k), lit(max_tracked))
    return (
        traffic.filter(col("sensor_id").isNotNull())
        .groupBy(col("received_at").cast("date").alias("day"))
        .agg(top_k.alias("frequent"), count("*").alias("day_rows"))
        .select(
            "day", inline("frequent").alias("sensor_id", "estimated_rows"), "day_rows"
        )
        .filter(col("estimated_rows") >= threshold * col("day_rows"))
    )
