"""Data quality reports: rejected rows, join losses, delivery latency and unregistered sensors."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_and,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    inline,
    json_array_length,
    lit,
    octet_length,
    regexp_count,
    sha2,
    stddev_pop,
    struct,
    when,
)

from curbwatch.functions import clock, rules
from curbwatch.functions.numeric import finite_or_null, sum_or_zero
from curbwatch.operators import series
from curbwatch.operators.enrichment import (
    SENSOR_DAY,
    CityFeeds,
    join_zones,
    count_registry_duplicates,
)
from curbwatch.operators.feeds import union_feeds
from curbwatch.schemas import TRAFFIC_MEASURES, WEATHER_MEASURES
from curbwatch.session import small_task_settings
from curbwatch.workspace import materialize


def _arrival_day() -> Column:
    return col("received_at").cast("date").alias("day")


def feed_quality_daily(
    weather: DataFrame, traffic: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Count rows, rejects, bad timestamps, unknown sensors and duplicate ids per feed and day.

    Rows are grouped by arrival day. Duplicates are the day's rows with an id minus the ids first
    seen that day. Using a minimum per id instead of a ranking window avoids skew from hot keys.
    """

    def flag_quality_issues(
        feed: DataFrame, id_col: str, feed_rules: rules.Rules
    ) -> DataFrame:
        return clock.with_event_ts(feed).select(
            _arrival_day(),
            "sensor_id",
            col(id_col).isNotNull().alias("identified"),
            rules.fails_any_rule(feed_rules).alias("rejected"),
            col("event_ts").isNull().alias("bad_timestamp"),
        )

    known_sensors = sensors.select("sensor_id", lit(True).alias("listed")).distinct()
    daily_counts = (
        union_feeds(
            flag_quality_issues(weather, "reading_id", rules.weather_rules()),
            flag_quality_issues(traffic, "event_id", rules.traffic_rules()),
        )
        .groupBy("feed", "day", "sensor_id")
        .agg(
            count("*").alias("rows"),
            *(
                count_if(flag).alias(flag)
                for flag in ("identified", "rejected", "bad_timestamp")
            ),
        )
        .join(known_sensors, "sensor_id", "left")
        .groupBy("feed", "day")
        .agg(
            F.sum("rows").alias("row_count"),
            F.sum("rejected").alias("rejected"),
            F.sum("bad_timestamp").alias("bad_timestamps"),
            sum_or_zero(when(col("listed").isNull(), col("rows"))).alias(
                "unknown_sensors"
            ),
            F.sum("identified").alias("identified"),
        )
    )
    new_id_counts = (
        union_feeds(weather, traffic)
        .select(
            "feed",
            _arrival_day(),
            coalesce("reading_id", "event_id").alias("record_id"),
        )
        .filter(col("record_id").isNotNull())
        .groupBy("feed", "record_id")
        .agg(F.min("day").alias("day"))
        .groupBy("feed", "day")
        .agg(count("*").alias("new_ids"))
    )
    scorecard = (
        daily_counts.join(new_id_counts, ["feed", "day"], "left")
        .withColumn("repeated_ids", col("identified") - coalesce("new_ids", lit(0)))
        .drop("identified", "new_ids")
    )
    with small_task_settings(new_id_counts):
        return materialize(scorecard, "scorecard")


def measure_profile(weather: DataFrame, traffic: DataFrame) -> DataFrame:
    """Profile raw measures per feed and arrival day: missing values and finite-value statistics."""

    def build_stats(measure: str) -> Column:
        raw = col(measure).cast("double")
        value = finite_or_null(raw)
        return struct(
            lit(measure).alias("measure"),
            col("day"),
            count("*").alias("row_count"),
            count_if(raw.isNull()).alias("nulls"),
            (count(raw) - count(value)).alias("non_finite"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            stddev_pop(value).alias("stddev_value"),
        )

    def profile_feed(name: str, feed: DataFrame, measures: Sequence[str]) -> DataFrame:
        # Aggregate all measures in one pass, then unpivot only the small result.
        return (
            feed.select(_arrival_day(), *measures)
            .groupBy("day")
            .agg(array(*map(build_stats, measures)).alias("profiles"))
            .select(lit(name).alias("feed"), inline("profiles"))
        )

    return profile_feed("weather", weather, WEATHER_MEASURES).unionByName(
        profile_feed("traffic", traffic, TRAFFIC_MEASURES)
    )


def unregistered_senders(
    weather: DataFrame, traffic: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Find reporting sensors with no valid registry row: INVALID if listed, else NOT_LISTED."""
    invalid_only = bool_and(rules.fails_any_rule(rules.sensor_rules())).alias(
        "invalid_only"
    )
    return (
        union_feeds(weather, traffic)
        .filter(col("sensor_id").isNotNull())
        .groupBy("sensor_id")
        .agg(
            count_if(col("feed") == "weather").alias("weather_rows"),
            count_if(col("feed") == "traffic").alias("traffic_rows"),
            F.min("received_at").alias("first_received"),
            F.max("received_at").alias("last_received"),
        )
        .join(sensors.groupBy("sensor_id").agg(invalid_only), "sensor_id", "left")
        .filter(coalesce("invalid_only", lit(True)))
        .select(
            "sensor_id",
            when(col("invalid_only"), "INVALID")
            .otherwise("NOT_LISTED")
            .alias("reason"),
            "weather_rows",
            "traffic_rows",
            "first_received",
            "last_received",
        )
    )


def delivery_delay_daily(
    readings: DataFrame, events: DataFrame, late_seconds: int = clock.HOUR
) -> DataFrame:
    """Compute early and late row counts and exact delay percentiles per feed and event day."""
    received = clock.epoch_second(col("received_at"))
    delays = union_feeds(readings, events).withColumn(
        "delay", received - col("epoch_second")
    )
    delay, row_count = col("delay"), col("count")
    return (
        series.cumulative_histogram(
            delays, ["feed", "day"], "delay", clock.floor_div(delay, clock.DAY)
        )
        .groupBy("feed", "day")
        .agg(
            F.sum(row_count).alias("row_count"),
            sum_or_zero(when(delay < 0, row_count)).alias("early_rows"),
            sum_or_zero(when(delay > late_seconds, row_count)).alias("late_rows"),
            series.percentile_of("delay", 50).alias("p50_seconds"),
            series.percentile_of("delay", 99).alias("p99_seconds"),
            F.max(delay).alias("max_seconds"),
        )
    )


def enrichment_loss_audit(raw: CityFeeds) -> DataFrame:
    """Count, per date, the raw traffic events that enrichment retains or drops.

    ``outcome`` is the first matching drop reason (INVALID, NO_SENSOR, NO_DATE, NO_WEATHER), or
    JOINED if none applies. ``enriched_rows`` is derived from counts, without the row-level joins.
    """
    valid = raw.validated()
    reading_counts = valid.weather.groupBy(*SENSOR_DAY).agg(
        count("*").alias("readings")
    )
    outcome = (
        when(col("invalid"), "INVALID")
        .when(col("copies").isNull(), "NO_SENSOR")
        .when(col("date").isNull(), "NO_DATE")
        .when(col("readings").isNull(), "NO_WEATHER")
        .otherwise("JOINED")
    )
    joined_rows = when(~col("invalid"), col("events") * col("readings") * col("copies"))
    return (
        raw.traffic.groupBy(
            *SENSOR_DAY, rules.fails_any_rule(rules.traffic_rules()).alias("invalid")
        )
        .agg(
            count("*").alias("events"),
            F.sum(greatest("vehicle_count", lit(0))).alias("vehicles"),
        )
        .join(reading_counts, SENSOR_DAY, "left")
        .join(count_registry_duplicates(valid), "sensor_id", "left")
        .groupBy("date", outcome.alias("outcome"))
        .agg(
            F.sum("events").alias("events"),
            F.sum("vehicles").alias("vehicles"),
            sum_or_zero(joined_rows).alias("enriched_rows"),
        )
    )


def registry_conflicts(sensors: DataFrame, zones: DataFrame) -> DataFrame:
    """Find sensors that cause join fan-out during enrichment, given validated sensors and zones.

    A sensor or zone that is listed twice produces two ``copies`` of every enriched row.
    ``disagree_on`` lists the columns that differ between them, and is empty for exact duplicates.
    """
    joined = join_zones(sensors.dropna(subset="sensor_id"), zones)
    # Wrap each column in a struct to make the comparison null-safe.
    conflicting_cols = (
        when(F.min(struct(name)) != F.max(struct(name)), name)
        for name in sorted(set(joined.columns) - {"sensor_id"})
    )
    return (
        joined.groupBy("sensor_id")
        .agg(
            count("*").alias("copies"),
            concat_ws(",", *conflicting_cols).alias("disagree_on"),
        )
        .filter(col("copies") > 1)
    )


def repeated_deliveries(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Find files with duplicate content per feed, whose rows are counted once per delivery.

    Files with no data rows do not inflate counts and are excluded. ``surplus_rows`` counts the rows
    of all copies but one. Files are compared by SHA-256 digest to avoid shuffling their content.
    """
    digests = (
        archive.select(
            lit(feed).alias("feed"),
            "file_id",
            sha2("content", 256).alias("digest"),
            octet_length("content").cast("long").alias("bytes"),
            _count_data_rows(col("content"), is_json=feed == "sensors").alias(
                "data_rows"
            ),
        )
        for feed, archive in archives.items()
    )
    return (
        reduce(DataFrame.unionByName, digests)
        .filter(col("data_rows") > 0)
        .groupBy("feed", "digest", "bytes")
        .agg(
            count("*").alias("copies"),
            F.min("file_id").alias("first_file_id"),
            F.max("file_id").alias("last_file_id"),
            (F.sum("data_rows") - F.max("data_rows")).alias("surplus_rows"),
        )
        .filter(col("copies") > 1)
    )


def _count_data_rows(content: Column, is_json: bool) -> Column:
    """Count rows as the readers do: from the first JSON value, or non-blank lines minus header."""
    if is_json:
        return coalesce(
            json_array_length(content), content.rlike(r"\A\s*\{").cast("int")
        )
    return regexp_count(content, lit(r"[^\x00-\x20][^\r\n]*")) - 1
