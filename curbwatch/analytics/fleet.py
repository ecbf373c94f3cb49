"""Sensor fleet reports: coverage, status history, relocations, reporting gaps and device faults."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    greatest,
    least,
    lit,
    product,
    struct,
    try_divide,
    when,
)

from curbwatch.functions import clock, geo
from curbwatch.functions.clock import DAY, HOUR, MICROS
from curbwatch.functions.numeric import finite_or_null, sum_or_zero
from curbwatch.operators import series
from curbwatch.operators.feeds import union_feeds
from curbwatch.operators.joins import join_dimension
from curbwatch.operators.registry import (
    MIN_INSTANT,
    current_records,
    registered_sensors,
    status_timeline,
    registry_history,
)
from curbwatch.operators.validation import validate_sensors, validate_zones
from curbwatch.schemas import STATUSES
from curbwatch.session import small_task_settings
from curbwatch.workspace import materialize

# Width of the time blocks that partition each sensor's records; a task processes one at a time.
_REGISTRY_BLOCK_MICROS = HOUR * MICROS


def zone_fleet_coverage(sensors: DataFrame, zones: DataFrame) -> DataFrame:
    """Count each zone's distinct and active sensors, plus active per km^2 and 1000 residents."""
    has_sensor_id = col("sensor_id").isNotNull()
    sensor_counts = (
        validate_sensors(sensors)
        .groupBy("zone_id", "sensor_id")
        .agg(bool_or(col("status") == "ACTIVE").alias("active"))
        .groupBy("zone_id")
        .agg(
            count_if(has_sensor_id).alias("sensors"),
            count_if(has_sensor_id & col("active")).alias("active_sensors"),
        )
    )
    zone_sizes = (
        validate_zones(zones)
        .groupBy("zone_id")
        .agg(
            F.max(finite_or_null(col("area_km2"))).alias("area"),
            F.max("population").alias("residents"),
        )
    )
    active_count = col("active_sensors")
    return (
        sensor_counts.join(zone_sizes, "zone_id", "full")
        .dropna(subset="zone_id")
        .fillna(0, ["sensors", "active_sensors"])
        .select(
            "zone_id",
            "sensors",
            active_count,
            try_divide(active_count, "area").alias("active_per_km2"),
            try_divide(1000 * active_count, "residents").alias(
                "active_per_1000_residents"
            ),
        )
    )


def _status_periods(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    timeline = status_timeline(sensors, updates)
    return series.runs(
        timeline, ["sensor_id"], "instant", "status", _REGISTRY_BLOCK_MICROS
    )


def status_history(sensors: DataFrame, updates: DataFrame) -> DataFrame:
    """Build a versioned SCD Type 2 history of each sensor's status, without gaps or overlaps.

    ``valid_from`` is null for a version from the initial registry; ``valid_to`` is null if current.
    """
    start = col("start")
    versioned = series.with_running_total(
        _status_periods(sensors, updates),
        ["sensor_id"],
        "start",
        block=clock.floor_div(start, _REGISTRY_BLOCK_MICROS),
        weight=lit(1),
    )
    return versioned.select(
        "sensor_id",
        col("running_total").cast("int").alias("version"),
        "status",
        when(start > MIN_INSTANT, clock.from_epoch_micros(start)).alias("valid_from"),
        clock.from_epoch_micros(col("following")).alias("valid_to"),
    )


def availability(
    sensors: DataFrame, updates: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Compute each sensor's seconds per status and outage count over ``[since, until)``.

    ``availability`` is the time spent ACTIVE divided by the time with any known status. An
    outage is a transition from ACTIVE to another status.
    """
    range_start, range_end = (
        clock.epoch_micros(clock.timestamp_ntz_literal(ts)) for ts in (since, until)
    )
    end, status = col("following"), col("status")
    overlap = greatest(least(end, range_end) - greatest("start", range_start), lit(0))
    seconds = {
        f"{name.lower()}_seconds": clock.floor_div(
            sum_or_zero(when(status == name, overlap)), MICROS
        )
        for name in STATUSES
    }
    return (
        _status_periods(sensors, updates)
        .groupBy("sensor_id")
        .agg(
            *(value.alias(name) for name, value in seconds.items()),
            try_divide(seconds["active_seconds"], sum(seconds.values())).alias(
                "availability"
            ),
            count_if(
                (status == "ACTIVE") & (end >= range_start) & (end < range_end)
            ).alias("outages"),
        )
    )


def repair_time_survival(
    sensors: DataFrame, updates: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate the Kaplan-Meier survival curve of time to repair for each sensor type.

    An outage lasts from leaving ACTIVE to returning to it, rounded up to whole hours. Outages
    still open at ``cutoff`` are right-censored. The sensor type comes from the sensor's current
    record. The window functions process only one row per type and duration.
    """
    end = clock.epoch_micros(clock.timestamp_ntz_literal(cutoff))
    timeline = status_timeline(sensors, updates).filter(col("instant") < end)
    timeline = timeline.withColumn("is_up", col("status") == "ACTIVE")
    periods = series.runs(
        timeline, ["sensor_id"], "instant", "is_up", _REGISTRY_BLOCK_MICROS
    )
    periods = materialize(periods, "spells")
    outage_starts = periods.filter("is_up").select(
        "sensor_id", col("following").alias("start")
    )
    hours = -clock.floor_div(col("start") - coalesce("following", end), HOUR * MICROS)

    by_type = Window.partitionBy("sensor_type")
    at_risk = F.sum(col("repaired") + col("still_open")).over(
        by_type.orderBy(desc("hours"))
    )
    survival = product(1 - col("repaired") / col("at_risk")).over(
        by_type.orderBy("hours")
    )
    types = current_records(sensors, updates).select("sensor_id", "sensor_type")
    return (
        join_dimension(
            periods.join(outage_starts, ["sensor_id", "start"], "semi"),
            types,
            ["sensor_id"],
        )
        .groupBy("sensor_type", hours.alias("hours"))
        .agg(
            count("following").alias("repaired"),
            count_if(col("following").isNull()).alias("still_open"),
        )
        .select(
            "sensor_type", "hours", at_risk.alias("at_risk"), "repaired", "still_open"
        )
        .withColumn("unrepaired_share", survival)
    )


def sensor_relocations(
    sensors: DataFrame, updates: DataFrame, min_metres: float = 25
) -> DataFrame:
    """Find registry records that change a sensor's zone or move it by at least ``min_metres``.

    Other reports assign one zone to a sensor's entire history, so a move misattributes its metrics.
    Timestamp ties are broken by the smallest position and zone. ``is_placeholder`` flags a change
    from or to (0, 0) or a pole, which are sentinel values for an unknown position.
    """

    def is_placeholder(loc: Column) -> Column:
        return (F.abs(loc.latitude) == 90) | (
            (loc.latitude == 0) & (loc.longitude == 0)
        )

    locations = (
        registry_history(sensors, updates)
        .groupBy("sensor_id", "instant")
        .agg(F.min(struct("latitude", "longitude", "zone_id")).alias("place"))
    )
    periods = series.runs(
        locations, ["sensor_id"], "instant", "place", _REGISTRY_BLOCK_MICROS
    )
    periods = materialize(periods, "stays")
    previous = periods.select(
        "sensor_id", col("following").alias("start"), col("place").alias("old")
    )
    old, new = col("old"), col("place")
    distance_m = geo.great_circle_m(
        old.latitude, old.longitude, new.latitude, new.longitude
    )
    return (
        periods.join(previous, ["sensor_id", "start"])
        .filter((distance_m >= min_metres) | ~old.zone_id.eqNullSafe(new.zone_id))
        .select(
            "sensor_id",
            clock.from_epoch_micros(col("start")).alias("moved_at"),
            old.zone_id.alias("from_zone_id"),
            new.zone_id.alias("to_zone_id"),
            F.round(distance_m).cast("long").alias("distance_m"),
            (is_placeholder(old) | is_placeholder(new)).alias("is_placeholder"),
        )
    )


def silent_active_sensors(
    sensors: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    timeout_seconds: int = 36 * HOUR,
) -> DataFrame:
    """Find ACTIVE sensors with no rows, or none within the timeout of the feeds' latest arrival."""
    last_received = F.max("received_at").alias("last_received")
    last_seen = union_feeds(weather, traffic).groupBy("sensor_id").agg(last_received)
    last_seen = materialize(last_seen, "last-signs")
    as_of = last_seen.agg(F.max("last_received")).scalar()
    silence_micros = col("silence")
    return (
        registered_sensors(sensors)
        .filter(col("status") == "ACTIVE")
        .groupBy("sensor_id")
        .agg(F.min("zone_id").alias("zone_id"))
        .join(last_seen, "sensor_id", "left")
        .withColumn(
            "silence",
            clock.epoch_micros(as_of) - clock.epoch_micros(col("last_received")),
        )
        .filter(
            col("last_received").isNull() | (silence_micros > timeout_seconds * MICROS)
        )
        .withColumn("silent_seconds", clock.floor_div(silence_micros, MICROS))
        .drop("silence")
    )


def reporting_gaps(
    readings: DataFrame,
    events: DataFrame,
    min_seconds: int = HOUR,
    median_multiplier: int = 3,
) -> DataFrame:
    """Find gaps per sensor and feed above ``min_seconds`` and ``median_multiplier`` * median gap.

    Short gaps are pre-aggregated by duration; only long gaps retain their start time. This bounds
    the exact-median window to ``min_seconds`` rows per series, plus its long gaps.
    """
    keys = ["feed", "sensor_id"]
    duration = col("gap_seconds")
    start = col("start")
    by_duration = Window.partitionBy(*keys).orderBy(duration)
    full_window = by_duration.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    in_upper_half = 2 * F.sum("count").over(by_duration) >= F.sum("count").over(
        full_window
    )
    points = union_feeds(readings, events)
    gaps = (
        series.consecutive_intervals(points, keys, "epoch_second", DAY)
        .withColumn("gap_seconds", col("end") - start)
        .groupBy(*keys, duration, when(duration > min_seconds, start).alias("start"))
        .count()
        .withColumn("upper_half", in_upper_half)
        .withColumn(
            "usual_seconds", F.min(when(col("upper_half"), duration)).over(full_window)
        )
        .filter(
            start.isNotNull() & (duration > median_multiplier * col("usual_seconds"))
        )
        .select(
            *keys,
            _timestamp_column(start, "gap_start"),
            _timestamp_column(start + duration, "gap_end"),
            duration,
            "usual_seconds",
        )
    )
    with small_task_settings(points):
        return materialize(gaps, "gaps")


def stuck_temperature_runs(readings: DataFrame, min_points: int = 4) -> DataFrame:
    """Find runs of at least ``min_points`` consecutive identical temperatures per sensor."""
    points = (
        readings.groupBy("sensor_id", "epoch_second")
        .agg(F.max("temperature").alias("temperature"))
        .withColumn("points", lit(1))
    )
    constant_runs = series.runs(
        points,
        ["sensor_id"],
        "epoch_second",
        "temperature",
        DAY,
        measures={"points": F.sum},
        keep=col("points") >= min_points,
    )
    runs = constant_runs.select(
        "sensor_id",
        _timestamp_column(col("start"), "run_start"),
        _timestamp_column(col("end"), "run_end"),
        "points",
        "temperature",
    )
    with small_task_settings(readings):
        return materialize(runs, "stuck-runs")


def clock_faults(
    readings: DataFrame,
    events: DataFrame,
    tolerance_seconds: int = clock.MINUTE,
    reset_seconds: int = 365 * DAY,
) -> DataFrame:
    """Detect sensors whose clock runs fast or resets by comparing event time with arrival time.

    ``early_rows`` have an event time more than ``tolerance_seconds`` after arrival. A row cannot
    arrive before it is sent, so they imply a clock skew of at least ``lead_seconds``. Rows skewed
    by more than ``reset_seconds`` in either direction count as ``reset_rows`` instead.
    """
    clock_skew = col("epoch_second") - clock.epoch_second(col("received_at"))
    is_reset = F.abs("lead") > reset_seconds
    is_early = (col("lead") > tolerance_seconds) & ~is_reset
    return (
        union_feeds(readings, events)
        .withColumn("lead", clock_skew)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("row_count"),
            count_if(is_early).alias("early_rows"),
            F.max(when(is_early, col("lead"))).alias("lead_seconds"),
            count_if(is_reset).alias("reset_rows"),
        )
        .filter(col("early_rows") + col("reset_rows") > 0)
    )


def _timestamp_column(seconds: Column, name: str) -> Column:
    return clock.from_epoch_second(seconds).alias(name)
