"""Inactivity alarms for sensors that stop reporting."""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lead, when
from pyspark.sql.streaming import DataStreamWriter

from curbwatch.functions import clock
from curbwatch.operators.feeds import union_feeds
from curbwatch.operators.registry import registered_ids
from curbwatch.operators.series import sessionize
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.outputs import StatefulTable
from curbwatch.workspace import materialize


@dataclass
class SilenceAlarms(StreamJob):
    """Raises an alarm when a registered sensor is inactive for more than ``patience_seconds``.

    Any row from either feed counts as a heartbeat, and the latest ``received_at`` overall is used
    as the current time. Each sensor has one open row with its last heartbeat. That row gets
    ``alarm_at`` once the timeout expires, and is finalized with ``resumed_at`` when the sensor
    reports again.
    """

    sensors: DataFrame
    patience_seconds: int = 36 * clock.HOUR

    SCHEMA = """
        sensor_id string, last_received timestamp_ntz, alarm_at timestamp_ntz,
        resumed_at timestamp_ntz
    """

    def writer(self) -> DataStreamWriter:
        heartbeats = union_feeds(
            self.landing.stream("weather"), self.landing.stream("traffic")
        )
        write_batch = partial(
            self._store, materialize(registered_ids(self.sensors), "watched")
        )
        return heartbeats.select("sensor_id", "received_at").writeStream.foreachBatch(
            write_batch
        )

    def read(self) -> DataFrame:
        """Return all alarms; ``resumed_at`` is null for those still active."""
        return self._ledger().all_rows().dropna(subset="alarm_at")

    def _ledger(self) -> StatefulTable:
        return StatefulTable(self.spark, self.table_path, self.SCHEMA)

    def _store(self, sensor_ids: DataFrame, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        timeout_micros = self.patience_seconds * clock.MICROS

        def merge(last_heartbeats: DataFrame) -> DataFrame:
            received_micros = clock.epoch_micros(col("received_at"))
            intervals = (
                last_heartbeats.select(
                    "sensor_id", col("last_received").alias("received_at")
                )
                .unionByName(batch_df)
                .select(
                    "sensor_id",
                    received_micros.alias("start"),
                    received_micros.alias("end"),
                )
            )
            # Inactivity periods are the gaps between a sensor's consecutive sessions.
            next_start = lead("start").over(
                Window.partitionBy("sensor_id").orderBy("start")
            )
            return sessionize(intervals, ["sensor_id"], timeout_micros).withColumn(
                "resumed", next_start
            )

        def finalize(sessions: DataFrame) -> DataFrame:
            latest_arrival = sessions.agg(F.max("end")).first()[0]
            deadline = col("end") + timeout_micros
            return sessions.join(sensor_ids, "sensor_id", "semi").select(
                "sensor_id",
                clock.from_epoch_micros(col("end")).alias("last_received"),
                when(
                    deadline < latest_arrival, clock.from_epoch_micros(deadline)
                ).alias("alarm_at"),
                clock.from_epoch_micros(col("resumed")).alias("resumed_at"),
                col("resumed").isNotNull().alias("is_final"),
            )

        self._ledger().advance(batch_id, merge, finalize)
