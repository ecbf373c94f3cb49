"""Exactly-once ingestion of weather readings into clean tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, current_timestamp, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StringType, TimestampNTZType

from curbwatch import schemas
from curbwatch.functions import clock, rules
from curbwatch.operators.validation import validate_weather
from curbwatch.session import task_slots
from curbwatch.sources.archive import restore_files
from curbwatch.sources.files import CSV_OPTIONS
from curbwatch.streaming.job import ROCKSDB_STATE_SETTINGS, StreamJob
from curbwatch.streaming.landing import delivery_count, delivery_number
from curbwatch.streaming.lateness import LatenessPolicy
from curbwatch.streaming.outputs import BatchLog, append_files
from curbwatch.workspace import ensure_folder

_READING_SCHEMA = schemas.extend_schema(schemas.WEATHER, event_ts=TimestampNTZType())


class WeatherFileIngest(StreamJob):
    """Ingests the CSV files that gateways upload to ``weather_csv`` in the landing zone.

    Valid rows go to ``destination=clean`` and invalid rows, with their ``reasons``, to
    ``destination=quarantine``, both partitioned by date. A single sink writes both, so each file is
    parsed once and its rows are committed to the two destinations atomically.
    """

    FEEDS = ("weather",)

    @property
    def watched_folder(self) -> str:
        """The directory monitored for new CSV files."""
        return ensure_folder(self.spark, f"{self.landing.path}/weather_csv")

    def writer(self) -> DataStreamWriter:
        reader = self.spark.readStream.schema(schemas.WEATHER).options(**CSV_OPTIONS)
        is_invalid = rules.fails_any_rule(rules.weather_rules())
        routed_df = clock.with_event_time(reader.csv(self.watched_folder)).withColumns(
            {
                "reasons": when(
                    is_invalid, rules.invalid_column_names(rules.weather_rules())
                ),
                "destination": when(is_invalid, "quarantine").otherwise("clean"),
            }
        )
        # Coalesce to limit the file count: each task opens a file per partition it has rows for.
        routed_df = routed_df.coalesce(task_slots(self.spark))
        return append_files(routed_df, self.table_path, "destination", "date")

    def read(self) -> DataFrame:
        """Return all ingested rows, both clean and quarantined."""
        string_type = StringType()
        schema = schemas.extend_schema(
            _READING_SCHEMA,
            reasons=string_type,
            destination=string_type,
            date=string_type,
        )
        return self.spark.read.schema(schema).parquet(self.table_path)

    def replay(
        self, history: Mapping[str, DataFrame], steps: int | None = None
    ) -> DataFrame:
        """Replay the files in the archive table ``history["weather"]`` by ascending file ID."""
        archive = history["weather"]
        steps = steps or delivery_count(self.spark, [archive])
        delivery_index = delivery_number([archive], col("file_id"), steps)
        for step in range(steps):
            restore_files(archive.filter(delivery_index == step), self.watched_folder)
            self.catch_up()
        return self.read()


def summarize_ingest(ingested_df: DataFrame) -> DataFrame:
    """Count rows, distinct reading IDs and distinct sensors per destination and date."""
    return ingested_df.groupBy("destination", "date").agg(
        count("*").alias("row_count"),
        count_distinct("reading_id").alias("reading_ids"),
        count_distinct("sensor_id").alias("sensors"),
    )


@dataclass
class WeatherDedupe(StreamJob):
    """Deduplicates valid readings, emitting only the first occurrence of each.

    Duplicates must match on all eight fields, so corrections are emitted too. Duplicates share an
    event time, so the watermark can evict a reading's state once no duplicate can be accepted.

    A streaming ``dropDuplicates`` would shuffle every duplicate of a reading to the same task. An
    aggregation combines them map-side, and treats a reading as new if it has appeared in only one
    micro-batch.
    """

    lateness: LatenessPolicy = LatenessPolicy()

    FEEDS = ("weather",)
    SETTINGS = ROCKSDB_STATE_SETTINGS

    def writer(self) -> DataStreamWriter:
        readings = clock.with_event_ts(validate_weather(self.landing.stream("weather")))
        new_readings = (
            self.lateness.watermarked(readings)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*_READING_SCHEMA.names, "instant")
            .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
            .filter("is_new")
        )
        return new_readings.writeStream.outputMode("update").foreachBatch(
            self._log().append
        )

    def read(self) -> DataFrame:
        """Return all deduplicated readings written so far."""
        return self._log().read()

    def _log(self) -> BatchLog:
        return BatchLog(self.spark, self.table_path, _READING_SCHEMA)
