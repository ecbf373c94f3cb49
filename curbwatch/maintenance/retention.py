"""A traffic store that retains recent raw events and rolls up older ones by time slot."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from curbwatch.functions import clock
from curbwatch.operators.alerts import is_critical
from curbwatch.operators.feeds import max_received_at, filter_unprocessed
from curbwatch.operators.validation import usable_events
from curbwatch.sinks.table import PartitionedTable
from curbwatch.workspace import discarding_intermediates, materialize

_SLOT_SECONDS = 6 * clock.HOUR
_SUM_COLUMNS = ("events", "vehicles", "speed_sum", "critical_events")
_SCHEMA = """
    tier string, sensor_id string, event_ts timestamp_ntz, event_id string, events bigint,
    vehicles bigint, speed_sum double, critical_events bigint, traffic_density string,
    incident_type string, received_at timestamp_ntz, slot_day date
"""
# Rollups are partitioned by day; all other rows go in this sentinel partition.
_RECENT_PARTITION = date.max


class TrafficStore:
    """A tiered table of individual events (RAW) and six-hour rollups per sensor (SLOT).

    The most recently received events (LAST) are also stored, to deduplicate incoming batches. All
    three tiers are committed atomically, so a failed or repeated run never loses or double-counts
    events.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _SCHEMA, ["slot_day"])

    def add(self, batch_df: DataFrame, horizon: datetime) -> None:
        """Ingest a batch of raw traffic and roll up all events with event time before ``horizon``.

        Batches must arrive in ``received_at`` order, but may overlap. Only the recent partition and
        the daily partitions with new or updated rollups are rewritten.
        """
        with discarding_intermediates(self._table.spark):
            self._table.commit(
                lambda: self._aged(_to_storage_schema(batch_df), horizon)
            )

    def read(self) -> DataFrame:
        """Return all rollups, timestamped at the start of their slot, and all retained raw events."""
        df = self._table.read().filter(col("tier").isin("RAW", "SLOT"))
        return df.select(
            *("tier", "sensor_id", "event_ts", "event_id", "events", "vehicles"),
            (col("speed_sum") / col("events")).alias("avg_speed"),
            "critical_events",
        )

    def _aged(self, batch_df: DataFrame, horizon: datetime) -> DataFrame:
        recent = self._table.read(only=[_RECENT_PARTITION])
        raw_tier, last_tier = (
            recent.filter(recent.tier == tier).select(batch_df.columns)
            for tier in ("RAW", "LAST")
        )
        new_events = materialize(
            filter_unprocessed(batch_df, last_tier, max_received_at(last_tier)),
            "new-events",
        )
        events = raw_tier.union(new_events)
        arrivals = last_tier.union(new_events)
        high_watermark = clock.timestamp_ntz_literal(
            max_received_at(arrivals) or clock.EPOCH
        )

        is_expired = col("event_ts") < clock.timestamp_ntz_literal(horizon)
        seconds = clock.epoch_second(col("event_ts"))
        slot_start = clock.from_epoch_second(
            seconds - pmod(seconds, lit(_SLOT_SECONDS))
        )
        slot_cols = {
            "tier": lit("SLOT"),
            "event_ts": slot_start,
            "slot_day": clock.date_from_epoch_second(seconds),
        }
        expired_events = events.filter(is_expired).withColumns(slot_cols)
        rollups = (
            self._table.read_touched(expired_events)
            .unionByName(expired_events)
            .groupBy("sensor_id", *slot_cols)
            .agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        new_raw_tier = events.filter(~is_expired).withColumn("tier", lit("RAW"))
        new_last_tier = arrivals.filter(
            col("received_at") == high_watermark
        ).withColumn("tier", lit("LAST"))
        recent = new_raw_tier.union(new_last_tier).withColumn(
            "slot_day", lit(_RECENT_PARTITION)
        )
        return recent.unionByName(rollups, allowMissingColumns=True)


def _to_storage_schema(traffic: DataFrame) -> DataFrame:
    """Convert each usable event to a single-event aggregate in the storage schema."""
    return usable_events(traffic).select(
        *(
            "sensor_id",
            "event_ts",
            "event_id",
            "traffic_density",
            "incident_type",
            "received_at",
        ),
        lit(1).cast("long").alias("events"),
        col("vehicle_count").cast("long").alias("vehicles"),
        col("avg_speed").alias("speed_sum"),
        is_critical().cast("long").alias("critical_events"),
    )
