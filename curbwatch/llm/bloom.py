"""A blocked Bloom filter of 64-bit hashes, built by an aggregation and probed in numpy.

A key sets one bit in each of the eight words of one block, so a probe touches a single cache line
(Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

_WORDS_PER_BLOCK = 8
_BLOCK_BYTES = 8 * _WORDS_PER_BLOCK


@dataclass(frozen=True)
class BlockedBloomFilter:
    """So many ``blocks`` of bits, which every executor has a copy of."""

    blocks: int
    bits: Broadcast

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        key: str,
        bits_per_key: int = 12,
        max_bytes: int = 64 << 20,
    ) -> BlockedBloomFilter:
        """A filter of the ``key`` column; ``rows`` should be cheap to read twice.

        It never exceeds ``max_bytes``. More keys than fit only raise the share of false positives,
        which is about 0.4% at twelve bits per key.
        """
        size = min(rows.count() * bits_per_key // 8, max_bytes)
        blocks = max(size // _BLOCK_BYTES, 1)
        block, picks = _hash_key(col(key), blocks)
        one = lit(1).cast("long")
        words = (
            bit_or(call_function("shiftleft", one, _bit_position(picks, word))).alias(
                f"word_{word}"
            )
            for word in range(_WORDS_PER_BLOCK)
        )
        filled = rows.groupBy(block.alias("block")).agg(*words).toArrow()
        bits = np.zeros((blocks, _WORDS_PER_BLOCK), np.int64)
        for word in range(_WORDS_PER_BLOCK):
            bits[filled["block"].to_numpy(), word] = filled[f"word_{word}"].to_numpy()
        return cls(blocks, rows.sparkSession.sparkContext.broadcast(bits))

    def might_contain(self, key: Column) -> Column:
        """True for every key of the filter, and for a few others."""
        bits = self.bits

        @arrow_udf("boolean")
        def probe(block: pa.Array, picks: pa.Array) -> pa.Array:
            places = picks.to_numpy()[:, None] >> 6 * np.arange(_WORDS_PER_BLOCK) & 63
            return pa.array((bits.value[block.to_numpy()] >> places & 1).all(axis=1))

        return probe(*_hash_key(key, self.blocks))


def _hash_key(key: Column, blocks: int) -> tuple[Column, Column]:
    """A key's block, and a second hash with six bits for its place in each word."""
    first = xxhash64(key)
    return pmod(first, lit(blocks)), xxhash64(first)


def _bit_position(picks: Column, word: int) -> Column:
    return shiftright(picks, 6 * word).bitwiseAND(63).cast("int")
