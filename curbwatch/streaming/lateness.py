"""Late-data policy for streaming jobs and the watermark derived from it."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, make_dt_interval, timestamp_micros

from curbwatch.functions.clock import HOUR, MINUTE, epoch_micros


@dataclass(frozen=True)
class LatenessPolicy:
    """Limits on how late or early a row may arrive relative to its event time.

    Checking each row against its own ``received_at`` makes results independent of batch boundaries,
    and stops a device with a bad clock (e.g. set to 2036) from advancing the watermark.
    """

    late_seconds: int = 48 * HOUR
    early_seconds: int = 10 * MINUTE

    @property
    def disorder_seconds(self) -> int:
        """The maximum event-time lag of an accepted row behind any previously accepted row."""
        return self.late_seconds + self.early_seconds

    def accepts(self) -> Column:
        """Return a predicate checking that ``received_at`` is within tolerance of ``event_ts``."""
        min_delay, max_delay = (
            make_dt_interval(secs=lit(seconds))
            for seconds in (-self.early_seconds, self.late_seconds)
        )
        return (col("received_at") - col("event_ts")).between(min_delay, max_delay)

    def watermarked(self, df: DataFrame) -> DataFrame:
        """Filter to accepted rows and add a watermark on ``instant`` that never drops any of them.

        Watermarks require a time-zone-aware timestamp, so ``instant`` is the wall-clock event time
        interpreted as UTC.
        """
        return (
            df.filter(self.accepts())
            .withColumn("instant", timestamp_micros(epoch_micros(col("event_ts"))))
            .withWatermark("instant", f"{self.disorder_seconds + 1} seconds")
        )
