"""Sessionization of repeated streaming reports into one record per incident."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from curbwatch.functions import clock
from curbwatch.operators.series import sessionize
from curbwatch.operators.validation import usable_events
from curbwatch.schemas import INCIDENTS
from curbwatch.streaming.job import StreamJob
from curbwatch.streaming.lateness import LatenessPolicy
from curbwatch.streaming.outputs import StatefulTable


@dataclass
class IncidentSessions(StreamJob):
    """Groups reports at most ``gap_seconds`` apart into incidents, per sensor and incident type.

    A late report may extend an incident or merge two. An incident is finalized once no report
    within the allowed lateness could still change it.
    """

    gap_seconds: int = 150 * clock.MINUTE
    lateness: LatenessPolicy = LatenessPolicy()

    FEEDS = ("traffic",)
    SCHEMA = """
        sensor_id string, incident_type string, start bigint, end bigint,
        reports bigint, min_speed double
    """

    def writer(self) -> DataStreamWriter:
        reports = self.landing.stream("traffic").filter(
            col("incident_type").isin(*INCIDENTS)
        )
        intervals = (
            usable_events(reports)
            .filter(self.lateness.accepts())
            .select(
                "sensor_id",
                "incident_type",
                col("epoch_second").alias("start"),
                col("epoch_second").alias("end"),
                lit(1).alias("reports"),
                col("avg_speed").alias("min_speed"),
            )
        )
        return intervals.writeStream.foreachBatch(self._store)

    def read(self) -> DataFrame:
        """Return the current state of every incident, including open ones."""
        return (
            self._ledger()
            .all_rows()
            .select(
                "sensor_id",
                "incident_type",
                clock.from_epoch_second(col("start")).alias("first_ts"),
                clock.from_epoch_second(col("end")).alias("last_ts"),
                "reports",
                "min_speed",
            )
        )

    def _ledger(self) -> StatefulTable:
        return StatefulTable(self.spark, self.table_path, self.SCHEMA)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        def merge(open_incidents: DataFrame) -> DataFrame:
            return sessionize(
                open_incidents.unionByName(batch_df),
                ["sensor_id", "incident_type"],
                self.gap_seconds,
                {"reports": F.sum, "min_speed": F.min},
            )

        def finalize(incidents: DataFrame) -> DataFrame:
            max_event_time = incidents.agg(F.max("end")).first()[0] or 0
            watermark = max_event_time - self.lateness.disorder_seconds
            is_final = col("end") + self.gap_seconds < watermark
            return incidents.withColumn("is_final", is_final)

        self._ledger().advance(batch_id, merge, finalize)
