"""Traffic pattern analytics by sensor, zone and district."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    explode,
    floor,
    greatest,
    grouping_id,
    lag,
    lead,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    try_divide,
    unix_date,
    weekday,
    when,
)

from curbwatch.functions import clock, metrics
from curbwatch.functions.clock import DAY, HOUR
from curbwatch.functions.numeric import (
    finite_or_null,
    ordinal_to_label,
    label_to_ordinal,
    ratio_of_sums,
    sum_or_zero,
)
from curbwatch.operators import series
from curbwatch.operators.alerts import is_accident, is_critical
from curbwatch.operators.joins import join_group_aggregates, join_dimension
from curbwatch.schemas import DENSITIES


def _hour_of_day() -> Column:
    return clock.hour_of_day(col("epoch_hour"))


def _aggregate_by_zone(
    events: DataFrame, sensor_zones: DataFrame, *grain: str
) -> DataFrame:
    """Sum additive metrics by zone and ``grain``, pre-aggregating by sensor before the join."""
    aggregations = {
        "events": count("*"),
        "vehicles": F.sum("vehicle_count"),
        "speed_sum": F.sum("avg_speed"),
        "critical_events": count_if(is_critical()),
        "accident_reports": count_if(is_accident()),
    }
    return (
        events.groupBy("sensor_id", *grain)
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
        .join(sensor_zones, "sensor_id")
        .groupBy("zone_id", *grain)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
    )


def weekday_slot_profile(events: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Compute mean volume, mean speed and critical event share by zone, weekday and time slot."""
    events_with_slot = events.withColumn("time_slot", metrics.time_slot(_hour_of_day()))
    return (
        _aggregate_by_zone(events_with_slot, sensor_zones, "day", "time_slot")
        .groupBy(
            "zone_id",
            metrics.weekday_name(col("day")).alias("day_of_week"),
            "time_slot",
        )
        .agg(
            F.sum("events").alias("events"),
            count("*").alias("days"),
            avg("vehicles").alias("vehicles_per_day"),
            ratio_of_sums("speed_sum", "events").alias("avg_speed"),
            ratio_of_sums("critical_events", "events").alias("critical_share"),
        )
    )


def peak_hour_slowdown(events: DataFrame) -> DataFrame:
    """Compare each sensor's peak and off-peak vehicle counts and vehicle-weighted mean speeds."""
    is_peak = metrics.is_peak(_hour_of_day())
    vehicle_count = col("vehicle_count")
    weights = {
        "peak": when(is_peak, vehicle_count),
        "offpeak": when(~is_peak, vehicle_count),
    }
    return (
        events.groupBy("sensor_id")
        .agg(
            *(
                sum_or_zero(weight).alias(f"{period}_vehicles")
                for period, weight in weights.items()
            ),
            *(
                ratio_of_sums(weight * col("avg_speed"), weight).alias(
                    f"{period}_speed"
                )
                for period, weight in weights.items()
            ),
        )
        .withColumn("speed_ratio", try_divide("peak_speed", "offpeak_speed"))
    )


def district_rollup(
    events: DataFrame, sensor_zones: DataFrame, zone_populations: DataFrame
) -> DataFrame:
    """Roll up vehicles, accident reports and their rates by ``level``: zone, district and city."""
    measure_cols = ("population", "vehicles", "accident_reports")
    level = ordinal_to_label(grouping_id().cast("int"), ("zone", "district"))
    zones = zone_populations.join(
        _aggregate_by_zone(events, sensor_zones), "zone_id", "left"
    )
    totals = [sum_or_zero(name).alias(name) for name in measure_cols]
    grouped = zones.groupingSets(
        [("district", "zone_id"), ("district",)], "district", "zone_id"
    )
    # Unlike a rollup, a global aggregate returns the city row even when there are no zones.
    city_totals = zones.agg(lit("city").alias("level"), *totals)
    return (
        grouped.agg(level.alias("level"), *totals)
        .unionByName(city_totals, allowMissingColumns=True)
        .select(
            "level",
            "district",
            "zone_id",
            *measure_cols,
            try_divide("vehicles", "population").alias("vehicles_per_resident"),
            try_divide(col("accident_reports") * 1e6, "vehicles").alias(
                "accidents_per_million"
            ),
        )
    )


def zone_rolling_week(events: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Compute rolling 7-day metrics and the week-over-week volume ratio per zone and day."""
    zone_window = Window.partitionBy("zone_id").orderBy("day_number")
    trailing_week = zone_window.rangeBetween(-6, 0)
    week_ago = zone_window.rangeBetween(-7, -7)
    mean_speed = F.sum("speed_sum").over(trailing_week) / F.sum("events").over(
        trailing_week
    )
    return (
        _aggregate_by_zone(events, sensor_zones, "day")
        .withColumn("day_number", unix_date("day"))
        .select(
            "zone_id",
            "day",
            "vehicles",
            F.sum("vehicles").over(trailing_week).alias("vehicles_7d"),
            count("*").over(trailing_week).alias("days_7d"),
            mean_speed.alias("avg_speed_7d"),
            try_divide("vehicles", F.sum("vehicles").over(week_ago)).alias(
                "week_ratio"
            ),
        )
    )


def top_congested_sensors(
    events: DataFrame, sensor_zones: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` most congested sensors per zone and week.

    Sensors are ranked by critical hours, then by the vehicle count of their critical events. Spark
    applies the limit before and after the window's shuffle, so large zones stay cheap.
    """
    week_start = date_sub("day", weekday("day")).alias("week_start")
    rank_window = Window.partitionBy("zone_id", "week_start").orderBy(
        desc("critical_hours"), desc("vehicles"), "sensor_id"
    )
    return (
        events.filter(is_critical())
        .groupBy("sensor_id", week_start)
        .agg(
            count_distinct("epoch_hour").alias("critical_hours"),
            F.sum("vehicle_count").alias("vehicles"),
        )
        .join(sensor_zones, "sensor_id")
        .withColumn("position", row_number().over(rank_window))
        .filter(col("position") <= top_n)
        .select(
            "zone_id",
            "week_start",
            "position",
            "sensor_id",
            "critical_hours",
            "vehicles",
        )
    )


def congestion_delay_daily(
    events: DataFrame,
    sensor_zones: DataFrame,
    road_segments: DataFrame,
    free_flow_percentile: int = 85,
    standstill_kmh: float = 1.0,
    default_length_km: float = 0.25,
) -> DataFrame:
    """Compute vehicle-hours of delay on monitored road segments per zone and day.

    A sensor's free-flow speed is the ``free_flow_percentile`` of its reported speeds.
    ``travel_time_index`` is travel time divided by free-flow travel time. Speeds are used as
    reported, except that 0 is replaced with ``standstill_kmh`` to keep travel time finite. Segment
    length is the mean of its valid surveyed lengths, or ``default_length_km`` if there are none.
    """
    speed = col("speed")
    free_flow = col("free_flow")
    raw_speed = col("avg_speed")
    events = events.withColumn(
        "speed", when(raw_speed > 0, raw_speed).otherwise(standstill_kmh)
    )
    segment_lengths = (
        road_segments.filter(finite_or_null(col("length_km")) > 0)
        .groupBy("sensor_id")
        .agg(avg("length_km").alias("length_km"))
    )
    sensor_stats = (
        series.cumulative_histogram(events, ["sensor_id"], "speed", floor(speed / 10))
        .groupBy("sensor_id")
        .agg(
            F.sum("count").alias("count"),
            series.percentile_of("speed", free_flow_percentile).alias("free_flow"),
        )
        .join(sensor_zones, "sensor_id")
        .join(segment_lengths, "sensor_id", "left")
    )
    vehicle_km = col("vehicle_count") * coalesce("length_km", lit(default_length_km))
    travel_hours = F.sum(vehicle_km / least(speed, free_flow))
    free_flow_hours = F.sum(vehicle_km / free_flow)
    return (
        join_group_aggregates(events, sensor_stats, ["sensor_id"])
        .groupBy("zone_id", "day")
        .agg(
            F.sum("vehicle_count").alias("vehicles"),
            F.sum(vehicle_km * greatest(1 / speed - 1 / free_flow, lit(0))).alias(
                "hours_lost"
            ),
            try_divide(travel_hours, free_flow_hours).alias("travel_time_index"),
        )
    )


def congestion_episodes(
    events: DataFrame, max_gap_seconds: int = 3 * HOUR
) -> DataFrame:
    """Sessionize each sensor's consecutive critical timestamps, at most ``max_gap_seconds`` apart.

    ``cleared_at`` is the time of the event that ended the episode, or null if none followed within
    that gap.
    """
    per_second = events.groupBy("sensor_id", "epoch_second").agg(
        bool_or(is_critical()).alias("critical"),
        count("*").alias("events"),
        F.sum("vehicle_count").alias("vehicles"),
        F.min("avg_speed").alias("min_speed"),
    )
    measures = {"events": F.sum, "vehicles": F.sum, "min_speed": F.min}
    episodes = series.runs(
        per_second,
        ["sensor_id"],
        "epoch_second",
        "critical",
        DAY,
        measures,
        max_step=max_gap_seconds,
        keep=col("critical"),
    )
    end, next_time = col("end"), col("following")
    cleared_at = when(next_time - end <= max_gap_seconds, next_time)
    return episodes.select(
        "sensor_id",
        clock.from_epoch_second(col("start")).alias("episode_start"),
        clock.from_epoch_second(end).alias("episode_end"),
        clock.from_epoch_second(cleared_at).alias("cleared_at"),
        *measures,
    )


def accident_speed_impact(
    events: DataFrame, window_seconds: int = 2 * HOUR
) -> DataFrame:
    """Compare a sensor's event count and mean speed before and after each accident onset.

    An onset is an accident report with no other in the preceding ``window_seconds``. Time is
    bucketed by the window length: only a bucket's first report can be an onset, and an event can
    only match onsets in three buckets. This turns the range join into an equi-join with at most
    three matches per event.
    """
    event_time = col("epoch_second")
    onset = col("onset")
    bucketed_events = events.withColumn(
        "block", clock.floor_div(event_time, window_seconds)
    )
    previous_report = lag("last_report").over(
        Window.partitionBy("sensor_id").orderBy("block")
    )
    onsets = (
        bucketed_events.filter(is_accident())
        .groupBy("sensor_id", "block")
        .agg(F.min(event_time).alias("onset"), F.max(event_time).alias("last_report"))
        .withColumn(
            "quiet_before",
            coalesce(onset - previous_report > window_seconds, lit(True)),
        )
        .filter("quiet_before")
        .select(
            "sensor_id",
            "onset",
            explode(sequence(col("block") - 1, col("block") + 1)).alias("block"),
        )
    )
    periods = {"before": event_time < onset, "after": event_time >= onset}
    return (
        join_dimension(bucketed_events, onsets, ["sensor_id", "block"])
        .filter(
            (event_time >= onset - window_seconds)
            & (event_time < onset + window_seconds)
        )
        .groupBy("sensor_id", clock.from_epoch_second(onset).alias("onset_ts"))
        .agg(
            *(
                count_if(in_period).alias(f"events_{period}")
                for period, in_period in periods.items()
            ),
            *(
                avg(when(in_period, col("avg_speed"))).alias(f"speed_{period}")
                for period, in_period in periods.items()
            ),
        )
        .withColumn("speed_ratio", try_divide("speed_after", "speed_before"))
    )


def busiest_sixty_minutes(events: DataFrame) -> DataFrame:
    """Find the highest-volume 60-minute window starting at an event, per sensor and day.

    Each day's first hour is replicated into the previous day, so sensor-day partitions are
    independent. Window volume is the difference of two running sums, because a sliding frame would
    be recomputed for every row.
    """
    event_time = col("epoch_second")
    day = clock.date_from_epoch_second(col("epoch_second"))
    overlap_days = when(pmod(event_time, lit(DAY)) < HOUR, array(day, date_sub(day, 1)))
    day_window = Window.partitionBy("sensor_id", "day").orderBy(event_time)

    def running_total(offset: int) -> Column:
        return F.sum("vehicles").over(
            day_window.rangeBetween(Window.unboundedPreceding, offset)
        )

    start = col("best.start")
    start_hour = clock.hour_of_day(clock.floor_div(start, HOUR))
    return (
        events.groupBy("sensor_id", event_time)
        .agg(F.sum("vehicle_count").alias("vehicles"))
        .withColumn("day", explode(overlap_days.otherwise(array(day))))
        .withColumn(
            "volume", running_total(HOUR - 1) - running_total(0) + col("vehicles")
        )
        .filter(col("day") == day)
        .groupBy("sensor_id", "day")
        .agg(
            F.max(struct("volume", -event_time, event_time.alias("start"))).alias(
                "best"
            ),
            F.sum("vehicles").alias("day_vehicles"),
        )
        .select(
            "sensor_id",
            "day",
            clock.from_epoch_second(start).alias("span_start"),
            col("best.volume").alias("vehicles"),
            "day_vehicles",
            metrics.is_peak(start_hour).cast("int").alias("is_peak_hour"),
        )
    )


def density_transitions(events: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Compute per-zone counts and shares of hourly transitions in each sensor's maximum density."""
    sensor_window = Window.partitionBy("sensor_id").orderBy("epoch_hour")
    has_next_hour = lead("epoch_hour").over(sensor_window) == col("epoch_hour") + 1
    from_density_window = Window.partitionBy("zone_id", "from_density")
    return (
        events.filter(col("traffic_density").isin(*DENSITIES))
        .groupBy("sensor_id", "epoch_hour")
        .agg(F.max(label_to_ordinal(col("traffic_density"), DENSITIES)).alias("level"))
        .withColumn(
            "next_level", when(has_next_hour, lead("level").over(sensor_window))
        )
        .dropna(subset="next_level")
        .groupBy("sensor_id", "level", "next_level")
        .count()
        .join(sensor_zones, "sensor_id")
        .groupBy(
            "zone_id",
            ordinal_to_label(col("level"), DENSITIES).alias("from_density"),
            ordinal_to_label(col("next_level"), DENSITIES).alias("to_density"),
        )
        .agg(F.sum("count").alias("transitions"))
        .withColumn(
            "share", col("transitions") / F.sum("transitions").over(from_density_window)
        )
    )
