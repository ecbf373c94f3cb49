"""Streaming alert notifications, throttled by a cooldown period."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, lit
from pyspark.sql.streaming import DataStreamWriter

from curbwatch.functions import clock
from curbwatch.operators import alerts
from curbwatch.operators.throttle import throttle
from curbwatch.operators.validation import validate_traffic
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.outputs import StatefulTable

_KEYS = ("sensor_id", "alert_type")


@dataclass
class AlertCooldown(StreamJob):
    """Emits a notification for a sensor's traffic alert, suppressing repeats for ``quiet_seconds``.

    Final rows are notifications, each with the number of alerts suppressed since the previous one.
    The open row per sensor and alert type holds the latest notification and the number of alerts
    suppressed after it.
    """

    quiet_seconds: int = 6 * clock.HOUR

    FEEDS = ("traffic",)
    SCHEMA = "sensor_id string, alert_type string, instant bigint, suppressed bigint"

    def writer(self) -> DataStreamWriter:
        events = validate_traffic(self.landing.stream("traffic")).dropna(
            subset="sensor_id"
        )
        received_micros = clock.epoch_micros(col("received_at")).alias("instant")
        alerts_df = alerts.generate_alerts(events, alerts.ROAD_RULES).select(
            *_KEYS, received_micros
        )
        return alerts_df.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return all notifications emitted so far."""
        return (
            self._ledger()
            .final_rows()
            .select(
                *_KEYS,
                clock.from_epoch_micros(col("instant")).alias("notified_at"),
                col("suppressed").alias("suppressed_before"),
            )
        )

    def _ledger(self) -> StatefulTable:
        return StatefulTable(self.spark, self.table_path, self.SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge(last_notifications: DataFrame) -> DataFrame:
            return throttle(
                batch_df, _KEYS, self.quiet_seconds * clock.MICROS, last_notifications
            )

        def finalize(notifications: DataFrame) -> DataFrame:
            window = Window.partitionBy(*_KEYS).orderBy("instant")
            output_df = notifications.withColumn(
                "suppressed", lag("suppressed", 1, 0).over(window)
            )
            state_df = notifications.withColumn(
                "is_final", lead("instant").over(window).isNotNull()
            )
            return (
                output_df.filter("is_new")
                .withColumn("is_final", lit(True))
                .unionByName(state_df.filter(~col("is_final")))
            )

        self._ledger().advance(batch_id, merge, finalize)
