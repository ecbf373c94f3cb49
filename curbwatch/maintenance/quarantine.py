"""Quarantine for rows that fail validation, so they can be inspected and repaired."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from curbwatch.functions import rules
from curbwatch.session import run_concurrently
from curbwatch.sinks.folders import PartitionedDataset


def get_rejected_rows(df: DataFrame, feed_rules: rules.Rules) -> DataFrame:
    """Return the full rows that fail any rule, with the invalid column names in ``reasons``."""
    rejected_df = df.filter(rules.fails_any_rule(feed_rules))
    return rejected_df.withColumn("reasons", rules.invalid_column_names(feed_rules))


def quarantine(
    sensors: DataFrame,
    weather: DataFrame,
    traffic: DataFrame,
    zones: DataFrame,
    path: str,
) -> DataFrame:
    """Write each feed's rejected rows to ``path/<feed>``, overwriting any previous output.

    Returns an index of the quarantined rows, with ``feed``, ``record_id`` and ``reasons`` for each.
    """
    feeds = {
        "sensors": (sensors, "sensor_id", rules.sensor_rules()),
        "weather": (weather, "reading_id", rules.weather_rules()),
        "traffic": (traffic, "event_id", rules.traffic_rules()),
        "zones": (zones, "zone_id", rules.zone_rules()),
    }

    def quarantine_feed(name: str) -> DataFrame:
        df, id_col, feed_rules = feeds[name]
        rejected_df = get_rejected_rows(df, feed_rules)
        dataset = PartitionedDataset(
            df.sparkSession, f"{path.rstrip('/')}/{name}", rejected_df.schema
        )
        dataset.replace_all(rejected_df)
        return dataset.read().select(
            lit(name).alias("feed"), col(id_col).alias("record_id"), "reasons"
        )

    return reduce(
        DataFrame.unionByName,
        run_concurrently(sensors.sparkSession, quarantine_feed, feeds),
    )
