"""Build the enriched table: sensors left-joined to zones, weather and same-day traffic.

Three surprising behaviours are preserved because downstream consumers rely on them:

* k readings and m events for the same sensor and day produce k * m rows;
* traffic events are dropped if their sensor has no reading that day;
* ``active_sensor_count_by_zone`` counts the zone's ACTIVE rows, not its sensors.

The many-to-many join runs only when row-level output is needed. Counts and averages are computed
from one pre-aggregated row per sensor and day.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    struct,
    unix_date,
    when,
)

from curbwatch import schemas
from curbwatch.functions.metrics import (
    UNKNOWN_METRICS,
    is_extreme_weather,
    with_reading_metrics,
)
from curbwatch.functions.numeric import sum_or_zero
from curbwatch.operators import alerts, validation
from curbwatch.operators.joins import (
    Placement,
    join_group_aggregates,
    prefilter_by_keys,
    join_dimension,
    many_to_many_join,
    compute_salt_grids,
    with_row_position_hash,
)
from curbwatch.workspace import materialize

SENSOR_DAY = ["sensor_id", "date"]

# These columns exist in both feeds. The weather columns keep the unprefixed names.
_TRAFFIC_COLUMN_RENAMES = {
    "timestamp": "traffic_timestamp",
    "event_ts": "traffic_event_ts",
}

ENRICHED_COLUMNS = tuple(
    dict.fromkeys(
        [
            *SENSOR_DAY,
            "zone_id",
            *schemas.SENSORS.names,
            "installation_dt",
            *schemas.ZONES.names,
        ]
        + [*schemas.WEATHER.names, "event_ts"]
        + [
            _TRAFFIC_COLUMN_RENAMES.get(name, name)
            for name in [*schemas.TRAFFIC.names, "event_ts"]
        ]
        + [*UNKNOWN_METRICS, "active_sensor_count_by_zone"]
    )
)


@dataclass(frozen=True)
class CityFeeds:
    """The four input feeds, as returned by the readers in ``curbwatch.sources.files``."""

    sensors: DataFrame
    weather: DataFrame
    traffic: DataFrame
    zones: DataFrame

    def validated(self) -> ValidFeeds:
        """Return the feeds with invalid rows removed."""
        return ValidFeeds(
            validation.validate_sensors(self.sensors),
            validation.validate_weather(self.weather),
            validation.validate_traffic(self.traffic),
            validation.validate_zones(self.zones),
        )


class ValidFeeds(CityFeeds):
    """Feeds returned by ``validated``, required for enrichment and aggregation."""

    @property
    def joinable_traffic(self) -> DataFrame:
        """Traffic events with a sensor ID and timestamp, both required to join to a reading."""
        return self.traffic.dropna(subset=["sensor_id", "event_ts"])

    @cached_property
    def sensor_days(self) -> DataFrame:
        """Cached weather and traffic counts and sums for each sensor and date with a reading."""
        return _aggregate_by_sensor_day(
            self.weather, self.joinable_traffic, feed_sums()
        )


def _aggregate_by_sensor_day(
    readings: DataFrame, events: DataFrame, agg_exprs: list[Column]
) -> DataFrame:
    """Aggregate both feeds per sensor-day with a reading. ``agg_exprs`` must include ``readings``."""
    sensor_days = (
        readings.unionByName(events, allowMissingColumns=True)
        .filter(col("sensor_id").isNotNull())
        .groupBy(*SENSOR_DAY)
        .agg(*agg_exprs)
        .filter(col("readings") > 0)
    )
    return materialize(sensor_days, "sensor-days")


def _feed_counts() -> list[Column]:
    return [count("temperature").alias("readings"), count("avg_speed").alias("events")]


def feed_sums() -> list[Column]:
    """Return additive count and sum aggregates for a union of valid readings and events."""
    return [
        *_feed_counts(),
        F.sum("temperature").alias("temperature_sum"),
        F.sum("humidity").alias("humidity_sum"),
        F.sum("avg_speed").alias("speed_sum"),
        F.sum("vehicle_count").alias("vehicle_sum"),
    ]


def join_zones(sensors: DataFrame, zones: DataFrame) -> DataFrame:
    """Left-join sensors to zones on ``zone_id``, producing one row per match."""
    return join_dimension(sensors, zones, ["zone_id"], "left")


def join_weather(sensors: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join sensors to their weather readings on ``sensor_id``."""
    reading_counts = weather.groupBy("sensor_id").agg(count("*").alias("readings"))
    sites = materialize(
        join_dimension(sensors, reading_counts, ["sensor_id"], "left"), "sites"
    )
    return _join_readings(sites, weather)


def _join_readings(sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join ``sites`` to ``weather``. Each site needs a ``readings`` count, null if it has none.

    Spark can neither broadcast the left side of a left join nor split a hot key on the right side,
    so this is implemented as an inner join unioned with the sensors that have no readings.
    """
    unmatched = with_row_position_hash(sites).filter(col("readings").isNull())
    matched = join_group_aggregates(weather, sites, ["sensor_id"], size="readings")
    columns = dict.fromkeys([*sites.columns, *weather.columns])
    return (
        unmatched.unionByName(matched, allowMissingColumns=True)
        .select(*columns)
        .drop("readings")
    )


def count_registry_duplicates(feeds: ValidFeeds, *columns: str) -> DataFrame:
    """Count the ``copies`` caused by duplicate registry and zone rows, per sensor and ``columns``."""
    return (
        join_zones(feeds.sensors, feeds.zones)
        .groupBy("sensor_id", *columns)
        .agg(count("*").alias("copies"))
    )


def enriched_day_summary(feeds: ValidFeeds) -> DataFrame:
    """Summarize the enriched table by sensor, zone, status and date without running the full join.

    Each of the day's readings appears in ``reading_weight`` enriched rows and each event in
    ``event_weight`` rows. ``active_rows`` is the number of enriched rows with status ACTIVE.
    """
    copies = col("copies")
    reading_count = col("readings")
    reading_weight = copies * greatest("events", lit(1))
    row_count = reading_weight * coalesce(reading_count, lit(1))
    return (
        count_registry_duplicates(feeds, "zone_id", "zone_name", "status")
        .join(feeds.sensor_days, "sensor_id", "left")
        .withColumns(
            {
                "reading_weight": reading_weight,
                "event_weight": copies * reading_count,
                "active_rows": when(col("status") == "ACTIVE", row_count).otherwise(0),
            }
        )
    )


def active_rows_by_zone(feeds: ValidFeeds) -> DataFrame:
    """Count the enriched rows with status ACTIVE per ``zone_id``, including the null zone."""
    return (
        enriched_day_summary(feeds)
        .groupBy("zone_id")
        .agg(F.sum("active_rows").alias("active_sensor_count_by_zone"))
    )


def enrich(feeds: ValidFeeds, by_date: bool = False) -> DataFrame:
    """Build the enriched table from validated feeds.

    Zone counts and metrics are added to the readings before the traffic join fans them out. No
    stage shuffles a whole zone into one partition, and sensor-days with high fan-out are salted.
    Filters on the result's ``sensor_id`` are pushed down to the scans of Parquet feeds.

    With ``by_date``, each output partition holds only a few dates, so the result can be written
    partitioned by date without another shuffle.
    """
    sites = _build_sensor_sites(feeds, feeds.sensor_days)
    weather = with_reading_metrics(with_row_position_hash(feeds.weather))
    readings = _join_readings_and_zone_counts(sites, weather).fillna(UNKNOWN_METRICS)
    events = with_row_position_hash(feeds.joinable_traffic)
    placement = _date_placement(sites, feeds.sensor_days) if by_date else None
    return _join_events(readings, events, sites, feeds.sensor_days, placement)


def enriched_alerts(feeds: ValidFeeds) -> DataFrame:
    """Compute ``generate_alerts(enrich(feeds))``, pruning rows that cannot trigger an alert.

    A joined row alerts if its reading or its event does. Non-alerting events are therefore needed
    only on days with an alerting reading, and vice versa. The rest are dropped before the shuffle.
    """
    is_extreme = is_extreme_weather()
    is_road_alert = alerts.matches_any_rule(alerts.ROAD_RULES)
    agg_exprs = [
        *_feed_counts(),
        count_if(is_extreme).alias("extremes"),
        count_if(is_road_alert).alias("road_alerts"),
    ]
    sensor_days = _aggregate_by_sensor_day(
        feeds.weather, feeds.joinable_traffic, agg_exprs
    )
    sites = _build_sensor_sites(feeds, sensor_days)
    is_down = alerts.matches_any_rule([alerts.sensor_down])
    sensor_days = sensor_days.join(
        sites.groupBy("sensor_id").agg(bool_or(is_down).alias("down")), "sensor_id"
    )
    needs_events = sensor_days.down | (sensor_days.extremes > 0)
    needs_readings = sensor_days.road_alerts > 0

    def filter_candidates(
        df: DataFrame, needs_all_rows: Column, is_alert: Column
    ) -> DataFrame:
        return prefilter_by_keys(
            df, sensor_days.filter(needs_all_rows).select(SENSOR_DAY), anyway=is_alert
        )

    readings = _join_readings_and_zone_counts(
        sites, with_row_position_hash(feeds.weather)
    )
    joined = _join_events(
        with_reading_metrics(
            filter_candidates(readings, needs_readings, is_down | is_extreme)
        ),
        filter_candidates(
            with_row_position_hash(feeds.joinable_traffic), needs_events, is_road_alert
        ),
        sites,
        sensor_days.withColumn(
            "events",
            when(needs_events, sensor_days.events).otherwise(sensor_days.road_alerts),
        ),
    )
    return alerts.generate_alerts(joined)


def _join_readings_and_zone_counts(sites: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join ``sites`` to their readings and add each zone's active row count."""
    active_row_count = when(col("status") == "ACTIVE", coalesce("pairs", lit(1)))
    zone_counts = sites.groupBy("zone_key").agg(
        F.sum(coalesce("readings", lit(1))).alias("count"),
        sum_or_zero(active_row_count).alias("active_sensor_count_by_zone"),
    )
    return join_group_aggregates(
        _join_readings(sites, weather), zone_counts, ["zone_key"]
    )


def _date_placement(sites: DataFrame, sensor_days: DataFrame) -> Placement:
    """Build a ``Placement`` by date, sized for the date with the most enriched rows."""
    sensor_days = (
        sites.groupBy("sensor_id").count().join(sensor_days, "sensor_id", "left")
    )
    row_count = col("count") * greatest("readings", lit(1)) * greatest("events", lit(1))
    epoch_day = coalesce(unix_date(col("date").try_cast("date")), lit(0))
    return Placement.from_counts(sensor_days, epoch_day, row_count)


def _join_events(
    readings: DataFrame,
    events: DataFrame,
    sites: DataFrame,
    sensor_days: DataFrame,
    placement: Placement | None = None,
) -> DataFrame:
    """Left-join ``readings`` to ``events``, salting based on their counts in ``sensor_days``."""
    sensor_days = sensor_days.join(sites.groupBy("sensor_id").count(), "sensor_id")
    return many_to_many_join(
        readings,
        events.withColumnsRenamed(_TRAFFIC_COLUMN_RENAMES),
        SENSOR_DAY,
        compute_salt_grids(
            sensor_days, SENSOR_DAY, col("count") * col("readings"), col("events")
        ),
        row_ids=("reading_id", "event_id"),
        how="left",
        placement=placement,
    ).select(*ENRICHED_COLUMNS)


def _build_sensor_sites(feeds: ValidFeeds, sensor_days: DataFrame) -> DataFrame:
    """Join sensors to zones and add each row's join cardinalities, ``readings`` and ``pairs``."""
    sensor_counts = sensor_days.groupBy("sensor_id").agg(
        F.sum("readings").alias("readings"),
        F.sum(col("readings") * greatest("events", lit(1))).alias("pairs"),
    )
    sites = join_dimension(
        join_zones(feeds.sensors, feeds.zones), sensor_counts, ["sensor_id"], "left"
    )
    # Wrap zone_id in a struct to get a null-safe join key.
    return materialize(sites.withColumn("zone_key", struct("zone_id")), "sites")
