"""Streaming version of the enrichment join of weather and traffic on sensor and day."""

import uuid
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, explode, lit, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from curbwatch.operators import joins
from curbwatch.operators.registry import registered_ids
from curbwatch.operators.validation import usable_events, usable_readings
from curbwatch.session import with_concurrent_writers, small_task_settings
from curbwatch.sinks.folders import PartitionedDataset
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.lateness import LatenessPolicy
from curbwatch.workspace import (
    discarding_intermediates,
    ensure_folder,
    glob_names,
    materialize,
    publish_folder,
)

_SENSOR_DAY = ["sensor_id", "day"]
_READING_COLUMNS = ("reading_id", "event_ts", "temperature")
_EVENT_COLUMNS = ("event_id", "traffic_event_ts", "vehicle_count", "avg_speed")
_COMPRESSION = "zstd"
# One hot key can dominate a micro-batch, and needs many salt buckets to hash evenly across tasks.
_SALT_BUCKETS_PER_SLOT = 16
# Placeholder for the maximum day of a micro-batch with no accepted rows.
_SENTINEL_DATE = date(1970, 1, 1)


@dataclass
class WeatherTrafficPairs(StreamJob):
    """Left-joins weather readings from registered sensors to traffic events on sensor and day.

    Each micro-batch writes its input to ``kind=reading`` and ``kind=event``, and its matches, both
    within the batch and against stored rows for the same days, to ``kind=pair``. The table thus
    serves as the join state; a state store would duplicate every row at several times the size.
    ``read`` returns a reading with null event columns until a matching event arrives.

    The three partitions are published atomically under ``until=<last day>/batch=<number>``. A
    retried micro-batch is skipped if its directory exists, and each batch prunes the partitions
    that end before its first day.
    """

    sensors: DataFrame
    lateness: LatenessPolicy = LatenessPolicy()

    SCHEMA = """
        sensor_id string, day date, reading_id string, event_ts timestamp_ntz, temperature double,
        event_id string, traffic_event_ts timestamp_ntz, vehicle_count int, avg_speed double,
        kind string
    """

    def writer(self) -> DataStreamWriter:
        sensor_ids = materialize(registered_ids(self.sensors), "senders")

        def prepare_feed(
            feed: str, df: DataFrame, kind: str, columns: tuple[str, ...]
        ) -> DataFrame:
            df = df.filter(self.lateness.accepts())
            landed_df = self.landing.landed(feed)
            registered_df = joins.join_dimension(
                df, sensor_ids, ["sensor_id"], like=landed_df
            )
            return registered_df.select(*_SENSOR_DAY, *columns, lit(kind).alias("kind"))

        weather, traffic = map(self.landing.stream, self.FEEDS)
        traffic = usable_events(traffic).withColumn("traffic_event_ts", col("event_ts"))
        readings = prepare_feed(
            "weather", usable_readings(weather), "reading", _READING_COLUMNS
        )
        events = prepare_feed("traffic", traffic, "event", _EVENT_COLUMNS)
        combined_df = readings.unionByName(events, allowMissingColumns=True)
        return combined_df.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return all matched pairs, plus the readings with no matching event yet."""
        stored_df = self._stored()
        pairs, readings = (
            stored_df.filter(_is_kind(kind)) for kind in ("pair", "reading")
        )
        days_without_events = (
            stored_df.filter(~_is_kind("pair"))
            .groupBy(*_SENSOR_DAY)
            .agg(count("*").alias("count"), bool_or(_is_kind("event")).alias("paired"))
            .filter(~col("paired"))
        )
        with small_task_settings(stored_df):
            unmatched_df = joins.join_group_aggregates(
                readings, days_without_events, _SENSOR_DAY
            )
        return pairs.unionByName(unmatched_df.select(*pairs.columns)).drop("kind")

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.spark
        if glob_names(spark, f"{self.table_path}/until=*/batch={batch_id}"):
            return
        staging_dir = f"{self.path}/drafts/{uuid.uuid4().hex}"
        with_concurrent_writers(batch_df).write.parquet(
            staging_dir, partitionBy="kind", compression=_COMPRESSION
        )
        new_df = spark.read.schema(self.SCHEMA).parquet(staging_dir)
        min_day, max_day = new_df.agg(F.min("day"), F.max("day")).first()
        if min_day:
            with discarding_intermediates(spark):
                pairs = _new_pairs(new_df, self._stored_rows(min_day, max_day))
                pairs.write.parquet(
                    f"{staging_dir}/kind=pair", compression=_COMPRESSION
                )
        partition_dir = ensure_folder(
            spark, f"{self.table_path}/until={max_day or _SENTINEL_DATE}"
        )
        publish_folder(spark, staging_dir, f"{partition_dir}/batch={batch_id}")

    def _stored_rows(self, min_day: date, max_day: date) -> DataFrame:
        """Return readings and events from earlier micro-batches in the inclusive date range."""
        partition_names = glob_names(self.spark, f"{self.table_path}/until=*")
        end_dates = (
            date.fromisoformat(name.removeprefix("until=")) for name in partition_names
        )
        stored_df = self._stored(
            only=[end_date for end_date in end_dates if end_date >= min_day]
        )
        return stored_df.filter(
            ~_is_kind("pair") & col("day").between(min_day, max_day)
        )

    def _stored(self, only: list[date] | None = None) -> DataFrame:
        schema = StructType.fromDDL(f"{self.SCHEMA}, until date")
        return (
            PartitionedDataset(self.spark, self.table_path, schema, ["until"])
            .read(only)
            .drop("until")
        )


def _is_kind(kind: str) -> Column:
    return col("kind") == kind


def _new_pairs(new_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    """Return the pairs with at least one row from ``new_df``, salting skewed sensor-day keys."""
    # All events join to new readings; only new events also join to existing readings.
    new_reading_flags = when(_is_kind("event"), lit([True, False])).otherwise(
        lit([True])
    )
    combined_df = new_df.withColumn(
        "new_reading", explode(new_reading_flags)
    ).unionByName(existing_df.withColumn("new_reading", _is_kind("event")))
    join_keys = [*_SENSOR_DAY, "new_reading"]
    reading_count = col("reading")
    event_count = col("event")
    count_exprs = (
        count_if(_is_kind(kind)).alias(kind) for kind in ("reading", "event")
    )
    with small_task_settings(combined_df):
        counts = materialize(
            combined_df.groupBy(*join_keys)
            .agg(*count_exprs)
            .filter(reading_count * event_count > 0),
            "pairs",
        )
    combined_df = joins.prefilter_by_keys(
        combined_df, counts.select(join_keys), anyway=lit(False)
    )
    placement = joins.Placement.from_counts(counts, lit(0), reading_count * event_count)
    return joins.many_to_many_join(
        combined_df.filter(_is_kind("reading")).select(*join_keys, *_READING_COLUMNS),
        combined_df.filter(_is_kind("event")).select(*join_keys, *_EVENT_COLUMNS),
        join_keys,
        joins.compute_salt_grids(
            counts, join_keys, reading_count, event_count, _SALT_BUCKETS_PER_SLOT
        ),
        row_ids=("reading_id", "event_id"),
        placement=replace(placement, width=placement.tasks),
    ).drop("new_reading")
