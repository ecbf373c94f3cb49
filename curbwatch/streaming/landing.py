"""The landing zone where the receiver writes live feeds, with replay of historical data."""

import math
import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, lit, percentile_approx, when

from curbwatch.functions.clock import epoch_micros, timestamp_ntz_literal
from curbwatch.operators.feeds import max_received_at, filter_unprocessed
from curbwatch.session import (
    estimated_bytes,
    with_concurrent_writers,
    run_concurrently,
    task_slots,
)
from curbwatch.sources.tables import (
    TABLE_OPTIONS,
    TABLE_SCHEMAS,
    read_parquet,
    table_path,
)
from curbwatch.workspace import ensure_folder, exists, publish_folder

FEED_TABLES = {"weather": "weather_readings", "traffic": "traffic_events"}

# Target input size per task for each replayed delivery, which bounds a job's state.
_REPLAYED_BYTES_PER_TASK = 32 << 20
# With accuracy N, a boundary between deliveries is off by at most 1/N of a delivery's rows.
_QUANTILE_ACCURACY = 100


@dataclass(frozen=True)
class Landing:
    """A warehouse whose two feed table directories receive files in ``received_at`` order."""

    spark: SparkSession
    path: str

    def stream(self, feed: str) -> DataFrame:
        """Read a feed as a stream. Each micro-batch takes all new files to keep arrival order."""
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[FEED_TABLES[feed]])
        return reader.options(**TABLE_OPTIONS).parquet(self._folder(feed))

    def landed(self, feed: str) -> DataFrame:
        """Read the rows that have landed so far as a batch DataFrame."""
        return read_parquet(
            self.spark, self._folder(feed), TABLE_SCHEMAS[FEED_TABLES[feed]]
        )

    def replay(
        self, history: Mapping[str, DataFrame], steps: int | None = None
    ) -> Iterator[int]:
        """Land historical feeds in arrival order, yielding each delivery's index once published.

        History is read once and staged in one directory per delivery. Rows that have already landed
        are skipped, so a replay is safe to rerun after an interruption or when history has grown.
        """
        landed_by_feed = {feed: self.landed(feed) for feed in history}
        high_water_marks = {
            feed: max_received_at(df) for feed, df in landed_by_feed.items()
        }
        pending_by_feed = {
            feed: filter_unprocessed(df, landed_by_feed[feed], high_water_marks[feed])
            for feed, df in history.items()
        }
        steps = steps or delivery_count(self.spark, history.values())
        # If one feed lags behind the other, it catches up in the first delivery.
        latest_received_at = max(
            filter(None, high_water_marks.values()), default=datetime.min
        )
        sort_key = epoch_micros(
            greatest("received_at", timestamp_ntz_literal(latest_received_at))
        )
        delivery_index = delivery_number(pending_by_feed.values(), sort_key, steps)
        replay_id = f"replay-{uuid.uuid4().hex}"
        staging_dir = f"{self.path.rstrip('/')}/_drafts/{replay_id}"

        def stage_feed(feed: str) -> None:
            feed_df = with_concurrent_writers(
                pending_by_feed[feed].withColumn("delivery", delivery_index)
            )
            feed_df.write.partitionBy("delivery").parquet(f"{staging_dir}/{feed}")

        run_concurrently(self.spark, stage_feed, history)
        for step in range(steps):
            for feed in history:
                delivery_dir = f"{staging_dir}/{feed}/delivery={step}"
                if exists(self.spark, delivery_dir):
                    publish_folder(
                        self.spark,
                        delivery_dir,
                        f"{self._folder(feed)}/{replay_id}-{step}",
                    )
            yield step

    def _folder(self, feed: str) -> str:
        """Return a feed's directory, creating it if needed so jobs can start before data lands."""
        return ensure_folder(self.spark, table_path(self.path, FEED_TABLES[feed]))


def delivery_count(spark: SparkSession, tables: Iterable[DataFrame]) -> int:
    """Return the number of replay deliveries (at least two), based on the size of ``tables``."""
    num_tasks = sum(map(estimated_bytes, tables)) / _REPLAYED_BYTES_PER_TASK
    return max(math.ceil(num_tasks / task_slots(spark)), 2)


def delivery_number(
    tables: Iterable[DataFrame], sort_key: Column, num_deliveries: int
) -> Column:
    """Assign each row to one of ``num_deliveries`` consecutive ranges of an integer ``sort_key``.

    Boundaries are quantiles, so ranges have similar row counts. With equal-width ranges, a burst or
    a single outlier would put nearly all rows in one delivery, whose tasks would then grow with the
    size of the history.
    """
    if num_deliveries == 1:
        return lit(0)
    keys_df = reduce(
        DataFrame.union, (df.select(sort_key.alias("at")) for df in tables)
    )
    probabilities = [step / num_deliveries for step in range(1, num_deliveries)]
    quantiles = percentile_approx(
        "at", probabilities, _QUANTILE_ACCURACY * num_deliveries
    )
    upper_bounds, max_key = keys_df.agg(quantiles, F.max("at")).first()
    # Rows with the maximum sort key always go in the last delivery, however many there are.
    cases = (
        when(sort_key <= min(bound, max_key - 1), step)
        for step, bound in enumerate(upper_bounds or [])
    )
    return coalesce(*cases, lit(num_deliveries - 1))
