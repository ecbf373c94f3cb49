"""Link 64-bit values within a Hamming radius using exact, tiled comparisons.

A tile holds values with the same popcount. The popcounts of two matching values differ by at most
the radius, so only tiles within that range are compared, using XOR and popcount.

That filter alone would still be quadratic, so values are first bucketed into regions by a bit mask
and tiled within each region. Multiple masks ensure that every matching pair shares a region.
"""

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbwatch.operators.joins import join_group_aggregates
from curbwatch.workspace import materialize

# Comparisons per block, sized to fit in the CPU cache.
_BLOCK_PAIRS = 1 << 16
# A task contracts its edges whenever it has buffered more than this many new ones.
_MAX_PENDING_EDGES = 1 << 19
# Limits replication, since every value is copied once per region mask.
_MAX_MASKS = 40


def find_spanning_edges(
    values_df: DataFrame, radius: int, region_rows: int = 8192, tile_rows: int = 1024
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning each connected component of the distinct ``value`` rows.

    Two values are adjacent if their Hamming distance is at most ``radius``. Each task reduces its
    pairs to a spanning forest, so a dense cluster yields about as many edges as values. Skewed
    regions are split into more tiles of about ``tile_rows``, with tile pairs spread across tasks.
    """
    masks = build_region_masks((values_df.count() // region_rows).bit_length(), radius)
    region_keys = [xxhash64(lit(mask), col("value").bitwiseAND(mask)) for mask in masks]
    bucketed_df = values_df.select(
        "value",
        bit_count("value").alias("ones"),
        explode(array(*region_keys)).alias("region"),
    )
    sizes_df = materialize(bucketed_df.groupBy("region", "ones").count(), "tile-sizes")
    num_tiles = ceil(col("count") / tile_rows)
    tiles_df = (
        join_group_aggregates(bucketed_df, sizes_df, ["region", "ones"])
        .groupBy("region", "ones", pmod(xxhash64("value"), num_tiles).alias("part"))
        .agg(collect_list("value").alias("tile"))
    )
    tile_keys_df = sizes_df.select(
        "region", "ones", explode(sequence(lit(0), num_tiles - 1)).alias("part")
    )
    other_join_keys = ["region", "other_ones", "other_part"]
    return (
        _candidate_tile_pairs(tile_keys_df, radius)
        .join(tiles_df, tile_keys_df.columns)
        .join(
            tiles_df.toDF(*other_join_keys, "other_tile").hint("shuffle_hash"),
            other_join_keys,
        )
        .select("tile", "other_tile")
        .mapInArrow(lambda batches: _compare_tiles(batches, radius), "a long, b long")
    )


def build_region_masks(max_bits: int, radius: int) -> list[int]:
    """Build signed masks such that any two values within ``radius`` agree on at least one.

    The 64 bits are assigned to blocks round-robin, and each mask takes up to ``max_bits`` bits from
    all but ``radius`` of the blocks. If that would save no comparisons, a single zero mask is
    returned and all values fall into one region.
    """
    masks_by_cost = {1.0: [0]}
    for num_blocks in range(radius + 1, 65):
        num_masks, width = comb(num_blocks, radius), min(
            max_bits, 64 // num_blocks * (num_blocks - radius)
        )
        if num_masks > _MAX_MASKS:
            break
        block_subsets = combinations(range(num_blocks), num_blocks - radius)
        mask_bits = (
            [bit for bit in range(64) if bit % num_blocks in subset][:width]
            for subset in block_subsets
        )
        masks = np.array(
            [sum(1 << bit for bit in bits) for bits in mask_bits], np.uint64
        )
        masks_by_cost.setdefault(num_masks / 2**width, masks.view(np.int64).tolist())
    return masks_by_cost[min(masks_by_cost)]


def _candidate_tile_pairs(tile_keys_df: DataFrame, radius: int) -> DataFrame:
    """Return the unique tile pairs in each region whose popcounts differ by at most ``radius``."""
    candidate_popcounts = explode(sequence("ones", col("ones") + radius))
    return (
        tile_keys_df.withColumn("other_ones", candidate_popcounts)
        .join(
            tile_keys_df.toDF("region", "other_ones", "other_part"),
            ["region", "other_ones"],
        )
        .filter((col("ones") < col("other_ones")) | (col("part") <= col("other_part")))
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    edges = [np.zeros((2, 0), np.uint64)]
    num_pending = 0
    for batch in batches:
        for tile_pair in zip(batch["tile"], batch["other_tile"]):
            left, right = (tile.values.to_numpy().view(np.uint64) for tile in tile_pair)
            for close_pairs in _find_close_pairs(left, right, radius):
                edges.append(close_pairs)
                num_pending += close_pairs.shape[1]
                if num_pending > _MAX_PENDING_EDGES:
                    edges = [_to_star_edges(np.hstack(edges))]
                    num_pending = 0
    a, b = _to_star_edges(np.hstack(edges)).view(np.int64)
    yield pa.record_batch({"a": a, "b": b})


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[np.ndarray]:
    block_size = max(_BLOCK_PAIRS // len(right), 1)
    for start in range(0, len(left), block_size):
        distances = np.bitwise_count(left[start : start + block_size, None] ^ right)
        rows, columns = np.divmod(np.flatnonzero(distances <= radius), len(right))
        if len(rows):
            yield np.stack([left[start + rows], right[columns]])


def _to_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return edges from each value to the minimum value in its connected component."""
    values, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(values))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, roots[roots]):
            roots = roots[roots]
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    leaves = np.flatnonzero(roots != np.arange(len(values)))
    return np.stack([values[leaves], values[roots[leaves]]])
