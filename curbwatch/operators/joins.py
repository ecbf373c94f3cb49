"""Skew-resistant joins for data with hot keys.

Adaptive query execution (AQE) doesn't handle skew on the right side of a left join, in a join whose
other side was just aggregated by the same key, or in a stateful stream. It also detects skew by
input size, so it misses keys with few input rows but a large join fan-out.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    ceil,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    sqrt,
    when,
    xxhash64,
)

from curbwatch.session import (
    estimated_bytes,
    fits_broadcast,
    shuffle_partitions,
    task_slots,
)
from curbwatch.workspace import materialize

_log = logging.getLogger(__name__)

# Salt buckets (lanes) are sized so that an average task processes this many.
_LANES_PER_SLOT = 4
# Target sample size in bytes and minimum sample fraction for hot key detection.
_SAMPLE_BYTES = 1 << 30
_SMALLEST_SAMPLE = 0.001
# Bloom filter settings for ``prefilter_by_keys``: size in 64-bit words, and bits set per key.
_FILTER_WORDS = 1 << 20
_FILTER_BITS = 3
# Approximate minimum and maximum number of joined rows per task in a ``Placement``.
_FEWEST_TASK_ROWS = 50_000
_MOST_TASK_ROWS = 1_000_000
# A join's hash table can't spill, so limit the build side to about this many stored bytes per task.
_MOST_HASHED_BYTES = 8 << 20

_TICKET, _TASK = "_ticket", "_task"


def with_row_position_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of each Parquet row's file name and row index, used by ``HotKeySalting``.

    Without it, salting falls back to the partition ID, which blocks predicate pushdown.
    """
    try:
        metadata = rows.metadataColumn("_metadata")
        return rows.withColumn(
            _TICKET, F.hash(metadata["file_name"], metadata["row_index"])
        )
    except AnalysisException:
        return rows


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame, anyway: Column) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df`` without shuffling them, allowing false positives.

    Rows matching ``anyway`` are always kept. All columns of ``keys_df`` form the key of a Bloom
    filter stored as one row per word. Its size is bounded, so it is safe to broadcast; more keys
    only raise the false positive rate.
    """
    key_hash = xxhash64(*keys_df.columns)
    word_index = pmod(key_hash, lit(_FILTER_WORDS))
    bit_positions = (
        shiftright(key_hash, 58 - 6 * i).bitwiseAND(63) for i in range(_FILTER_BITS)
    )
    one = lit(1).cast("long")
    bits = (
        call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    probed = rows.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    return probed.filter(anyway | (col("_bits").bitwiseAND(mask) == mask)).drop(
        "_word", "_bits"
    )


def estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate each key's ``count`` from a sample. Errors affect join balance, never results."""
    keys_df = rows.select(*keys)
    fraction = max(
        min(_SAMPLE_BYTES / (estimated_bytes(keys_df) + 1), 1.0), _SMALLEST_SAMPLE
    )
    sample = keys_df.sample(fraction, seed=0)
    return sample.groupBy(*keys).agg((F.count("*") / fraction).alias("count"))


def _find_hot_keys(
    counts: DataFrame, load: Column, buckets_per_slot: int = _LANES_PER_SLOT
) -> DataFrame:
    """Return rows of ``counts`` whose ``load`` exceeds one salt bucket, with bucket count ``width``.

    Each hot key holds more than ``1 / num_buckets`` of the total load, so there are fewer than
    ``num_buckets`` of them regardless of data size, and the result is safe to broadcast.
    """
    num_buckets = buckets_per_slot * task_slots(counts.sparkSession)
    total_load, max_load = (
        value or 0 for value in counts.agg(F.sum(load), F.max(load)).first()
    )
    bucket_size = max(total_load / num_buckets, 1)
    hot_keys = counts.filter(load > bucket_size).withColumn(
        "width", ceil(load / bucket_size).cast("int")
    )
    # With no hot keys, limit(0) lets the optimizer eliminate the salting.
    return (
        materialize(hot_keys, "hot-keys")
        if max_load > bucket_size
        else hot_keys.limit(0)
    )


@dataclass(frozen=True)
class HotKeySalting:
    """Selective salting that spreads each hot key over ``width`` salt buckets.

    Salt the skewed side with ``deal``, replicate the other side with ``copy``, and add ``column``
    to the join keys.
    """

    widths: DataFrame
    keys: list[str]
    column: str = "_lane"

    @classmethod
    def from_counts(cls, counts: DataFrame, keys: Sequence[str]) -> HotKeySalting:
        """Allocate salt buckets in proportion to ``count``. ``counts`` should be cheap to rescan."""
        return cls(
            _find_hot_keys(counts, col("count")).select(*keys, "width"), list(keys)
        )

    @property
    def width_column(self) -> str:
        """Name of the column where ``copy`` stores each key's salt bucket count."""
        return f"{self.column}_width"

    def deal(self, rows: DataFrame, *hash_cols: str) -> DataFrame:
        """Assign each row a salt bucket. Null keys never match and are spread over all task slots.

        The salt is derived from the row position hash (or the input partition ID if absent) and
        ``hash_cols``. Unlike a random salt it is stable across task retries, and it still spreads
        exact duplicates.
        """
        has_null_key = reduce(or_, (col(key).isNull() for key in self.keys))
        num_slots = task_slots(rows.sparkSession)
        num_buckets = when(has_null_key, num_slots).otherwise(col(self.width_column))
        source_id = F.hash(_TICKET) if _TICKET in rows.columns else spark_partition_id()
        row_hash = source_id.cast("long") + (F.hash(*hash_cols) if hash_cols else 0)
        salted = self._with_width(rows).withColumn(
            self.column, pmod(row_hash, num_buckets).cast("int")
        )
        return salted.drop(self.width_column)

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each row across all salt buckets of its key."""
        salts = sequence(lit(0), col(self.width_column) - 1)
        return self._with_width(rows).withColumn(self.column, explode(salts))

    def _with_width(self, rows: DataFrame) -> DataFrame:
        widths = self.widths.withColumnRenamed("width", self.width_column)
        return rows.join(broadcast(widths), self.keys, "left").fillna(
            1, self.width_column
        )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    like: DataFrame | None = None,
) -> DataFrame:
    """Inner- or left-join a large, possibly skewed fact table to a dimension of unknown size.

    The dimension is broadcast if it is small enough. Otherwise the join is salted on hot keys found
    by sampling. Streams can't be sampled, so pass a batch DataFrame with similar keys as ``like``.
    """

    def build_salting(_: DataFrame) -> HotKeySalting:
        counts = estimate_key_counts(facts if like is None else like, keys)
        return HotKeySalting.from_counts(materialize(counts, "key-counts"), keys)

    return _broadcast_or_salted_join(facts, dimension, list(keys), how, build_salting)


def join_group_aggregates(
    rows: DataFrame,
    aggregates: DataFrame,
    keys: Sequence[str],
    size: str = "count",
    how: str = "inner",
) -> DataFrame:
    """Join group aggregates onto ``rows``, avoiding a window that puts a whole group in one task.

    Works like ``join_dimension`` without sampling: the ``size`` column of ``aggregates`` provides
    each group's row count.
    """

    def build_salting(materialized: DataFrame) -> HotKeySalting:
        return HotKeySalting.from_counts(
            materialized.groupBy(*keys).agg(F.sum(size).alias("count")), keys
        )

    return _broadcast_or_salted_join(rows, aggregates, list(keys), how, build_salting)


def _broadcast_or_salted_join(
    large_df: DataFrame,
    small_df: DataFrame,
    keys: list[str],
    how: str,
    build_salting: Callable[[DataFrame], HotKeySalting],
) -> DataFrame:
    # Spark greatly overestimates the size of derived tables. If the small side looks too large to
    # broadcast, materialize it and check its actual size before shuffling the large side.
    if not fits_broadcast(small_df):
        small_df = materialize(small_df, "dimension")
    if fits_broadcast(small_df):
        return large_df.join(broadcast(small_df), keys, how)
    _log.info(
        "both sides of the join on %s are too large to broadcast; salting it", keys
    )
    salting = build_salting(small_df)
    replicated = salting.copy(small_df)
    # A stream has a fixed partition count, so a sort-merge join's memory use grows with the
    # micro-batch. A shuffle hash join buffers only the small side and probes it row by row.
    if large_df.isStreaming and _fits_hash_tables(small_df):
        replicated = replicated.hint("shuffle_hash")
    joined = salting.deal(large_df).join(replicated, [*keys, salting.column], how)
    return joined.drop(salting.column, salting.width_column)


def _fits_hash_tables(rows: DataFrame) -> bool:
    return estimated_bytes(rows) <= _MOST_HASHED_BYTES * shuffle_partitions(
        rows.sparkSession
    )


def compute_salt_grids(
    counts: DataFrame,
    keys: Sequence[str],
    left_count: Column,
    right_count: Column,
    buckets_per_slot: int = _LANES_PER_SLOT,
) -> DataFrame:
    """Compute the salt grid dimensions, ``left_width`` and ``right_width``, for high fan-out keys.

    ``counts`` has one row per key; ``left_count`` and ``right_count`` give each side's row count.
    Each grid is sized for the key's share of the join output and shaped to minimize replication.
    """
    left_count, right_count = (
        greatest(count.cast("double"), lit(1.0)) for count in (left_count, right_count)
    )
    num_cells = col("width")
    left_width = greatest(
        least(floor(sqrt(num_cells * left_count / right_count)), num_cells), lit(1)
    )
    right_width = least(ceil(num_cells / left_width), floor(right_count))
    return _find_hot_keys(counts, left_count * right_count, buckets_per_slot).select(
        *keys,
        left_width.cast("int").alias("left_width"),
        right_width.cast("int").alias("right_width"),
    )


@dataclass(frozen=True)
class Placement:
    """A join partitioning scheme that limits each ``group`` to ``width`` of ``tasks`` partitions.

    ``group`` is a number derived from the join keys. Consecutive groups get different partitions.
    """

    group: Column
    width: int
    tasks: int

    @classmethod
    def from_counts(cls, counts: DataFrame, group: Column, rows: Column) -> Placement:
        """Size the partitioning for the largest group, summing ``rows`` over ``counts`` per group."""
        group_sizes = counts.groupBy(group.alias("group")).agg(
            F.sum(rows).alias("rows")
        )
        total_rows, max_rows = (
            value or 1
            for value in group_sizes.agg(F.sum("rows"), F.max("rows")).first()
        )
        num_slots = task_slots(counts.sparkSession)
        width = math.ceil(
            max_rows
            / min(max(total_rows / num_slots, _FEWEST_TASK_ROWS), _MOST_TASK_ROWS)
        )
        return cls(
            group, width, max(width * math.ceil(total_rows / max_rows), num_slots)
        )

    def place(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Repartition one side of a join on ``keys`` so that the join needs no further shuffle."""
        bucket = self.group.cast("long") * self.width + pmod(
            F.hash(*keys), lit(self.width)
        )
        with_partition_id = rows.withColumn(
            _TASK, pmod(bucket, lit(self.tasks)).cast("int")
        )
        return with_partition_id.repartitionById(self.tasks, col(_TASK))


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    salt_grids: DataFrame,
    row_ids: tuple[str, str],
    how: str = "inner",
    placement: Placement | None = None,
) -> DataFrame:
    """Inner- or left-join two large tables, salting hot keys with grids from ``compute_salt_grids``.

    ``salt_grids`` may be keyed by a subset of ``keys``. ``row_ids`` names one column per side that
    is mostly unique within a key. For a left join, the grids must come from exact counts on all
    keys. This guarantees that a key with multiple right-side buckets matches in at least one, so
    its unmatched replicas can safely be dropped.
    """
    grid_keys = [key for key in keys if key in salt_grids.columns]
    left_salting, right_salting = (
        HotKeySalting(
            salt_grids.select(*grid_keys, col(f"{side}_width").alias("width")),
            grid_keys,
            salt_col,
        )
        for side, salt_col in (("left", "_left_lane"), ("right", "_right_lane"))
    )
    left = right_salting.copy(left_salting.deal(left, row_ids[0]))
    right = left_salting.copy(right_salting.deal(right, row_ids[1])).withColumn(
        "_matched", lit(True)
    )
    join_keys = [*keys, left_salting.column, right_salting.column]
    if placement:
        left = placement.place(left, join_keys)
        right = placement.place(right, join_keys)
        join_keys.append(_TASK)
    # Force a sort-merge join: a broadcast would leave the fan-out to the few left-side scan tasks.
    joined = left.join(right.hint("merge"), join_keys, how)
    if how == "left":
        joined = joined.filter(col("_matched") | (col(right_salting.width_column) == 1))
    for salting in (left_salting, right_salting):
        joined = joined.drop(salting.column, salting.width_column)
    return joined.drop("_matched", _TICKET, _TASK)
