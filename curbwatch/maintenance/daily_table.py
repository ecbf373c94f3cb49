"""A daily zone table that is updated incrementally with new and late-arriving rows."""

from collections.abc import Mapping
from datetime import date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from curbwatch.functions.clock import timestamp_ntz_literal
from curbwatch.operators import daily
from curbwatch.operators.feeds import union_feeds
from curbwatch.operators.validation import usable_events, usable_readings
from curbwatch.sinks.table import PartitionedTable
from curbwatch.workspace import discarding_intermediates, materialize

# An ingest batch is the set of rows received from one feed on one day.
_INGEST_KEY = ["feed", "received_on"]
_INGEST_COUNTS_SCHEMA = "feed string, received_on date, count bigint"
_AGGREGATE_SCHEMA = """
    zone_id string, day date, feed string, received_on date, readings bigint, events bigint,
    temperature_sum double, humidity_sum double, speed_sum double, vehicle_sum bigint,
    first_received timestamp_ntz, last_received timestamp_ntz
"""


class DailyZoneTable:
    """Sums and counts per zone and day, partitioned by day and then zone.

    Aggregates are stored per ingest batch, and a checkpoint table records each batch's row count.
    A refresh scans only ``received_at`` to find batches with new rows, then upserts their
    aggregates. Rows can therefore arrive in any order, and a run that fails before committing its
    checkpoint just causes those batches to be reprocessed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(
            spark, path, _AGGREGATE_SCHEMA, ["day", "zone_id"]
        )
        self._receipts = PartitionedTable(
            spark, f"{self._table.path}/receipts", _INGEST_COUNTS_SCHEMA
        )

    def refresh(
        self,
        weather: DataFrame,
        traffic: DataFrame,
        sensor_zones: DataFrame,
        until: datetime | None = None,
    ) -> None:
        """Update the aggregates with unprocessed rows received before ``until``."""
        received_at = col("received_at")
        before_cutoff = (
            lit(True) if until is None else received_at < timestamp_ntz_literal(until)
        )
        feeds = {
            feed: df.filter(before_cutoff).withColumn(
                "received_on", received_at.cast("date")
            )
            for feed, df in (("weather", weather), ("traffic", traffic))
        }

        def upsert_changed_batches() -> DataFrame:
            previous_counts = self._receipts.read()
            changed_batches = materialize(
                union_feeds(**feeds)
                .groupBy(*_INGEST_KEY)
                .count()
                .join(
                    previous_counts.withColumnRenamed("count", "counted"),
                    _INGEST_KEY,
                    "left",
                )
                .filter(col("count") > coalesce("counted", lit(0)))
                .drop("counted"),
                "grown-intakes",
            )
            ingest_dates: dict[str, list[date]] = {feed: [] for feed in feeds}
            for feed, day, _ in changed_batches.collect():
                ingest_dates[feed].append(day)
            self._table.commit(
                lambda: self._with_new_sums(feeds, ingest_dates, sensor_zones)
            )
            return previous_counts.join(
                changed_batches, _INGEST_KEY, "anti"
            ).unionByName(changed_batches)

        with discarding_intermediates(self._table.spark):
            self._receipts.commit(upsert_changed_batches)

    def read(self, changes_since: datetime) -> DataFrame:
        """Return the indicators, with ``state`` KEPT, NEW or REVISED relative to ``changes_since``."""
        since = timestamp_ntz_literal(changes_since)
        state = (
            when(col("last_received") < since, "KEPT")
            .when(col("first_received") >= since, "NEW")
            .otherwise("REVISED")
        )
        sums = self._table.read().groupBy("zone_id", "day").agg(*daily.combined_sums())
        return sums.select(
            "zone_id",
            "day",
            "readings",
            "events",
            *daily.indicators_from_sums(),
            state.alias("state"),
        )

    def _with_new_sums(
        self,
        feeds: Mapping[str, DataFrame],
        ingest_dates: Mapping[str, list[date]],
        zones: DataFrame,
    ) -> DataFrame:
        """Return the updated contents of the partitions affected by the given ingest batches."""

        def select_batches(feed: str) -> DataFrame:
            # Unlike the date list, a lower bound on received_at lets the scan skip older files.
            since = timestamp_ntz_literal(
                datetime.combine(min(ingest_dates[feed], default=date.max), time())
            )
            in_batches = (col("received_at") >= since) & col("received_on").isin(
                ingest_dates[feed]
            )
            return feeds[feed].filter(in_batches).withColumn("feed", lit(feed))

        readings = usable_readings(select_batches("weather"))
        events = usable_events(select_batches("traffic"))
        sums = daily.zone_day_sums(readings, events, zones, *_INGEST_KEY).drop(
            "reporting_sensors"
        )
        sums = materialize(sums, "intake-sums")
        existing = self._table.read_touched(sums)
        partition_cols = ["zone_id", "day"]
        changed = sums.join(
            existing, [*partition_cols, *_INGEST_KEY, "readings", "events"], "anti"
        )
        unchanged = existing.join(changed, partition_cols, "semi").join(
            changed, [*partition_cols, *_INGEST_KEY], "anti"
        )
        return unchanged.unionByName(changed)
