"""Order-dependent operators that avoid shuffling a whole series into one partition.

A window partitioned only by sensor would send a hot sensor's history to one task. These operators
split each series into blocks by the ordering column, process each block separately, and merge the
results using one or two summary rows per block. Ordering columns must be integers, and keys must
be non-null.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    inline,
    lag,
    lead,
    lit,
    max_by,
    size,
    sort_array,
    when,
)

from curbwatch.functions.clock import floor_div
from curbwatch.workspace import materialize

# Column name -> aggregate function that can be reapplied to partial results (e.g. sum, min, max).
Measures = Mapping[str, Callable[[str], Column]]


def _measure_aggregates(measures: Measures) -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in measures.items()]


def consecutive_intervals(
    df: DataFrame, keys: Sequence[str], order_col: str, block_size: int
) -> DataFrame:
    """Return the ``start`` and ``end`` of each interval between consecutive distinct points.

    Each block's points are collected into a set, which deduplicates them before the shuffle and
    holds at most ``block_size`` values.
    """
    blocks = df.groupBy(
        *keys, floor_div(col(order_col), block_size).alias("_block")
    ).agg(sort_array(collect_set(order_col)).alias("_points"))
    num_intervals = size("_points") - 1
    adjacent_pairs = arrays_zip(
        F.slice("_points", 1, num_intervals), F.slice("_points", 2, num_intervals)
    )
    within_blocks = blocks.select(*keys, inline(adjacent_pairs).alias("start", "end"))
    across_blocks = blocks.select(
        *keys,
        lag(array_max("_points")).over(Window.partitionBy(*keys).orderBy("_block")),
        array_min("_points"),
    )
    return within_blocks.union(across_blocks).filter(col("start").isNotNull())


def runs(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    value_col: str,
    block_size: int,
    measures: Measures | None = None,
    max_step: int | None = None,
    keep: Column | None = None,
) -> DataFrame:
    """Find maximal runs of consecutive points with equal ``value_col``, at most ``max_step`` apart.

    ``df`` must have one row per key and ``order_col``. Each run has the keys, the value, ``start``,
    ``end``, the aggregated ``measures`` and ``following``, the next point in the series. Only runs
    matching ``keep`` are returned; most others are filtered out before the second shuffle.
    """
    keep = lit(True) if keep is None else keep

    def merge_segments(
        segments: DataFrame, group_col: str, only_across_blocks: bool
    ) -> DataFrame:
        window = Window.partitionBy(*keys, group_col).orderBy("start")
        continues_run = lag(value_col).over(window) == col(value_col)
        if max_step is not None:
            continues_run &= col("start") - lag("end").over(window) <= max_step
        if only_across_blocks:
            continues_run &= lag("_block").over(window) != col("_block")
        return (
            segments.withColumns(
                {
                    "_opens": when(continues_run, 0).otherwise(1),
                    "following": coalesce("following", lead("start").over(window)),
                }
            )
            .withColumn("_run", F.sum("_opens").over(window))
            .groupBy(*keys, group_col, "_run", value_col)
            .agg(
                F.min("start").alias("start"),
                F.max("end").alias("end"),
                max_by("following", "start").alias("following"),
                *_measure_aggregates(measures or {}),
            )
        )

    segments = df.withColumns(
        {
            "start": col(order_col),
            "end": col(order_col),
            "following": lit(None).cast("long"),
            "_block": floor_div(col(order_col), block_size),
        }
    )
    # Only a block's first and last runs can cross a block boundary. Merge these in the null group.
    is_boundary_run = (col("_run") == 1) | col("following").isNull()
    block_runs = (
        merge_segments(segments, "_block", only_across_blocks=False)
        .filter(is_boundary_run | keep)
        .withColumn("_group", when(~is_boundary_run, col("_block")))
    )
    merged_runs = merge_segments(block_runs, "_group", only_across_blocks=True)
    return merged_runs.filter(keep).drop("_group", "_run")


def sessionize(
    intervals: DataFrame,
    keys: Sequence[str],
    max_gap: int,
    measures: Measures | None = None,
) -> DataFrame:
    """Merge intervals (``start``, ``end``) that overlap or are at most ``max_gap`` apart.

    Intervals starting in the same block of length ``max_gap`` always share a session, so they are
    pre-aggregated before the shuffle and the window processes at most one row per key and block.
    """
    agg_exprs = [
        F.min("start").alias("start"),
        F.max("end").alias("end"),
        *_measure_aggregates(measures or {}),
    ]
    window = Window.partitionBy(*keys).orderBy("start")
    max_previous_end = F.max("end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.groupBy(*keys, floor_div(col("start"), max_gap).alias("_block"))
        .agg(*agg_exprs)
        .withColumn(
            "_opens", when(col("start") - max_previous_end <= max_gap, 0).otherwise(1)
        )
        .withColumn("_session", F.sum("_opens").over(window))
        .groupBy(*keys, "_session")
        .agg(*agg_exprs)
        .drop("_session")
    )


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column, weight: Column
) -> DataFrame:
    """Add ``running_total``, the inclusive cumulative sum of ``weight``, and ``group_total``.

    ``df`` must have one row per key and ``order_col``, and ``block`` must be non-decreasing in
    ``order_col``.
    """
    with_blocks = df.withColumns({"_block": block, "_weight": weight})
    cross_block_window = Window.partitionBy(*keys).orderBy("_block")
    group_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        with_blocks.groupBy(*keys, "_block")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *keys,
            "_block",
            (F.sum("_weight").over(cross_block_window) - col("_weight")).alias(
                "_offset"
            ),
            F.sum("_weight").over(group_window).alias("group_total"),
        )
    )
    within_block_window = Window.partitionBy(*keys, "_block").orderBy(order_col)
    return (
        with_blocks.join(offsets, [*keys, "_block"])
        .withColumn(
            "running_total", col("_offset") + F.sum("_weight").over(within_block_window)
        )
        .drop("_block", "_weight", "_offset")
    )


def cumulative_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str, block: Column
) -> DataFrame:
    """Return the ``count`` and running total of each group's distinct values, for ``percentile_of``.

    Unlike Spark's exact ``percentile``, this doesn't hold a whole group in one task's memory.
    """
    histogram = materialize(df.groupBy(*keys, value_col).count(), "histogram")
    return with_running_total(histogram, keys, value_col, block, col("count"))


def percentile_of(value_col: str, percent: int) -> Column:
    """Return an aggregate for the smallest value with at least ``percent``% of rows at or below it."""
    reaches_percentile = col("running_total") * 100 >= col("group_total") * percent
    return F.min(when(reaches_percentile, col(value_col)))
