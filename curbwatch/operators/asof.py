"""As-of join: match each row to the latest row of another table at or before its time."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, last, lit, max_by, struct, when

from curbwatch.functions.clock import floor_div
from curbwatch.operators.joins import HotKeySalting
from curbwatch.workspace import materialize


def as_of_join(
    df: DataFrame,
    timeline: DataFrame,
    keys: Sequence[str],
    time_col: str,
    block_size: int,
    tolerance: int | None = None,
) -> DataFrame:
    """Add ``latest``, a struct of the key's last ``timeline`` row at or before each row's time.

    ``latest`` is null if there is no match or the match is older than ``tolerance``. ``time_col``
    must be an integer column on both sides, and ``timeline`` must have one row per key and time.

    To avoid a range join, both sides are unioned and forward-filled within time blocks. Each block
    is seeded with the last state from earlier blocks, and skewed blocks are salted.
    """
    block_keys = [*keys, "_block"]
    block = floor_div(col(time_col), block_size).alias("_block")
    payload = struct(*(name for name in timeline.columns if name not in keys))
    changes = timeline.select(*keys, block, time_col, payload.alias("latest"))
    df = df.select("*", block)
    block_counts = materialize(df.groupBy(*block_keys).count(), "block-load")

    block_end_states = (
        changes.groupBy(*block_keys)
        .agg(max_by("latest", time_col).alias("latest"))
        .withColumn("_block", col("_block") + 1)
    )
    initial_states = _forward_fill(
        block_counts.drop("count"), block_end_states, keys, "_block"
    )
    changes = changes.unionByName(
        initial_states.dropna(subset="latest"), allowMissingColumns=True
    )

    salting = HotKeySalting.from_counts(block_counts, block_keys)
    salted_keys = [*block_keys, salting.column]
    joined = _forward_fill(
        salting.deal(df), salting.copy(changes), salted_keys, time_col
    )
    if tolerance is not None:
        within_tolerance = col(time_col) - col("latest")[time_col] <= tolerance
        joined = joined.withColumn("latest", when(within_tolerance, col("latest")))
    return joined.drop("_block", salting.column, salting.width_column)


def _forward_fill(
    df: DataFrame, changes: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Forward-fill ``latest`` from ``changes`` onto ``df``. Nulls in ``order_col`` sort first."""
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col, "_is_row")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        df.withColumn("_is_row", lit(True))
        .unionByName(
            changes.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn("latest", last("latest", ignorenulls=True).over(fill_window))
        .filter("_is_row")
        .drop("_is_row")
    )
