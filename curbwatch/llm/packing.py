"""Best-fit packing of documents into training sequences, planned from a histogram of lengths.

Chunks of equal length are interchangeable in best-fit decreasing, so it can run on counts. The plan
size then depends only on the capacity, and each chunk is placed by its rank within its length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    col,
    collect_list,
    concat,
    floor,
    lit,
    make_valid_utf8,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from curbwatch.llm.columns import unique_column_name
from curbwatch.llm.texts import to_binary_array, counts_to_segment_ids, concat_ranges
from curbwatch.llm.tokens import Vocabulary, tokenize
from curbwatch.session import task_slots
from curbwatch.workspace import materialize

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BUCKETS_PER_TASK_SLOT = 4


class SlotRange(NamedTuple):
    """Slots for the chunks of a given ``length`` with ranks in ``[first_rank, end_rank)``.

    The chunks fill consecutive sequences, ``per_sequence`` in each, starting at ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def tokenize_into_chunks(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split only if it exceeds ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based chunk index), ``start`` (token offset in the document),
    ``length`` and ``ids`` (little-endian uint32). Null or empty text yields only the EOS token, and
    invalid UTF-8 is replaced with U+FFFD. Duplicate rows and rows with a null id are processed
    normally; other columns are ignored.
    """
    token_cache = documents.sparkSession.sparkContext.broadcast({})

    def split_into_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in tokenize(batches, vocabulary, token_cache.value):
            counts = -(-np.diff(batch.bounds) // capacity)
            doc_indices = counts_to_segment_ids(counts)
            chunk_indices = concat_ranges(np.zeros_like(counts), counts)
            bounds = np.append(
                batch.bounds[doc_indices] + chunk_indices * capacity, len(batch.ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch.doc_ids.take(doc_indices),
                    "piece": chunk_indices.astype(np.int32),
                    "start": chunk_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(batch.ids.astype("<u4", copy=False), bounds),
                }
            )

    texts = documents.select(
        col("doc_id").cast("long"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(split_into_chunks, _CHUNK_SCHEMA)


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``tokenize_into_chunks`` rows by best-fit decreasing.

    Sequences are numbered from 0 and have no gaps. Chunks of equal length are ranked by a hash of
    ``doc_id`` and ``piece``, so the result is independent of partitioning. Other columns are passed
    through, so drop ``ids`` first if only the layout is needed. Empty input returns no rows.
    """
    chunks = materialize(chunks, "pieces")
    histogram = dict(chunks.groupBy("length").count().collect())
    rank_col = unique_column_name(chunks, "rank")
    range_col = unique_column_name(chunks, "run")
    range_type = pa.struct([(field, pa.int64()) for field in SlotRange._fields])
    slot_ranges = pa.table(
        {range_col: pa.array(plan_best_fit(histogram, capacity), range_type)}
    )
    plan = broadcast(chunks.sparkSession.createDataFrame(slot_ranges))

    slots = col(range_col)
    slot_index = col(rank_col) - slots["first_rank"]
    join_condition = (
        (col("length") == slots["length"])
        & (slot_index >= 0)
        & (col(rank_col) < slots["end_rank"])
    )
    placement = {
        "sequence_id": slots["first_sequence"]
        + floor(slot_index / slots["per_sequence"]),
        "offset": slots["offset"]
        + slot_index % slots["per_sequence"] * slots["length"],
    }
    ranked = _with_rank_by_length(chunks, histogram, rank_col)
    return (
        ranked.join(plan, join_condition)
        .withColumns(placement)
        .drop(rank_col, range_col)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and per-chunk ``doc_ids`` and ``lengths``."""
    chunks = array_sort(collect_list(struct("offset", "doc_id", "length", "ids")))
    ids = aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x))
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def plan_best_fit(histogram: Mapping[int, int], capacity: int) -> list[SlotRange]:
    """Plan best-fit decreasing bin packing from a histogram of chunk lengths.

    Identically filled sequences form one group. Each length adds at most two groups, and all but
    its last slot range halve a group's free space, so there are O(capacity log capacity) ranges for
    any corpus.
    """
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slot_ranges: list[SlotRange] = []
    # Each group is (free space, first sequence id, sequence count). Start with a sequence per chunk.
    groups = [(capacity, 0, sum(histogram.values()))]
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            free_space, first_id, num_sequences = groups.pop(
                bisect_left(groups, (length,))
            )
            per_sequence = min(free_space // length, count - placed)
            filled = min(num_sequences, (count - placed) // per_sequence)
            slot_ranges.append(
                SlotRange(
                    length,
                    placed,
                    placed + filled * per_sequence,
                    first_id,
                    per_sequence,
                    capacity - free_space,
                )
            )
            placed += filled * per_sequence
            insort(groups, (free_space - per_sequence * length, first_id, filled))
            if filled < num_sequences:
                insort(groups, (free_space, first_id + filled, num_sequences - filled))
    return slot_ranges


def _with_rank_by_length(
    chunks: DataFrame, histogram: Mapping[int, int], rank_col: str
) -> DataFrame:
    """Add a 0-based rank within each length, hash-bucketing frequent lengths to limit skew.

    Each length gets buckets in proportion to its share of chunks or tokens, whichever is larger.
    That totals at most one bucket per length plus a few per task slot, so the bucket tables are
    small enough to broadcast.
    """
    spark = chunks.sparkSession
    bucket_col, num_buckets_col, offset_col = (
        unique_column_name(chunks, stem) for stem in ("lane", "width", "before")
    )
    lengths, counts = np.array(list(histogram.items()), np.int64).reshape(-1, 2).T
    shares = np.maximum(counts / counts.sum(), lengths * counts / (lengths @ counts))
    num_buckets = np.ceil(shares * _BUCKETS_PER_TASK_SLOT * task_slots(spark)).astype(
        np.int64
    )
    buckets_per_length = spark.createDataFrame(
        pa.table({"length": lengths, num_buckets_col: num_buckets})
    )

    chunk_hash = shiftrightunsigned(xxhash64("doc_id", "piece"), 32)
    bucketed = chunks.join(broadcast(buckets_per_length), "length").withColumn(
        bucket_col, shiftright(chunk_hash * col(num_buckets_col), 32)
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy(bucket_col)
    ) - col("count")
    offsets = (
        bucketed.groupBy("length", bucket_col)
        .count()
        .select("length", bucket_col, rank_offset.alias(offset_col))
    )
    bucket_window = Window.partitionBy("length", bucket_col).orderBy(
        chunk_hash, "doc_id", "piece"
    )
    return (
        bucketed.join(broadcast(offsets), ["length", bucket_col])
        .withColumn(rank_col, col(offset_col) + row_number().over(bucket_window) - 1)
        .drop(bucket_col, num_buckets_col, offset_col)
    )
