"""Vectorised word splitting and hashing on numpy byte arrays, avoiding per-word Python objects."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"
# Processing a chunk uses tens of times its size in memory.
CHUNK_BYTES = 1 << 20

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def build_byte_class_table(classify: Callable[[int], int]) -> bytes:
    """Build a byte-to-class lookup table for ``TextBatch.words``. Class 0 marks delimiters."""
    return bytes(map(classify, range(256)))


# ASCII letters and digits, plus all non-ASCII bytes.
ALPHANUMERIC = build_byte_class_table(lambda byte: byte > 0x7F or chr(byte).isalnum())


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of words. Text ``i`` contains the words at ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return counts_to_segment_ids(self.counts)


@dataclass(frozen=True)
class TextBatch:
    """Concatenated UTF-8 texts. Text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextBatch:
        """Create a view of an Arrow string column, treating nulls as empty strings."""
        if not len(column):
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        column = (column.fill_null("") if column.null_count else column).cast(
            pa.large_binary()
        )
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(np.frombuffer(data, np.uint8), bounds).slice(0, len(column))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def slice(self, start: int, stop: int) -> TextBatch:
        """Return a view of the texts from ``start`` to ``stop`` (exclusive)."""
        bounds = self.bounds[start : stop + 1]
        return TextBatch(self.data[bounds[0] : bounds[-1]], bounds - bounds[0])

    def chunks(self, max_bytes: int = CHUNK_BYTES) -> Iterator[TextBatch]:
        """Yield chunks of whole texts up to ``max_bytes``. An oversized text gets its own chunk."""
        start = 0
        while start < len(self):
            limit = (
                np.searchsorted(self.bounds, self.bounds[start] + max_bytes, "right")
                - 1
            )
            stop = max(int(limit), start + 1)
            yield self.slice(start, stop)
            start = stop

    def translated(self, table: bytes) -> np.ndarray:
        """Map every byte through a 256-entry lookup table."""
        return np.frombuffer(self.data.tobytes().translate(table), np.uint8)

    def lowered(self) -> TextBatch:
        """Return the texts with ASCII letters lowercased."""
        return TextBatch(
            np.frombuffer(self.data.tobytes().lower(), np.uint8), self.bounds
        )

    def words(self, class_table: bytes) -> WordSpans:
        """Split each text into maximal runs of bytes with the same nonzero class."""
        byte_classes = self.translated(class_table)
        is_boundary = np.ones(len(byte_classes) + 1, bool)
        is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(byte_classes.take(boundaries[:-1]) != 0)
        starts = boundaries.take(runs)
        return WordSpans(
            starts, boundaries.take(runs + 1), np.searchsorted(starts, self.bounds)
        )

    def heads(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return up to the first eight bytes of each range as a little-endian integer."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return uint64_view[starts] & _LOW_BYTE_MASKS.take(ends - starts, mode="clip")

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit feature hash from each range's length, first 16 and last 8 bytes."""
        hashes = mix64(self.heads(starts, ends))
        long_ranges = np.flatnonzero(ends - starts > 8)
        starts = starts[long_ranges]
        ends = ends[long_ranges]
        middle_blocks = self.heads(starts + 8, ends) + (ends - starts).astype(np.uint64)
        hashes[long_ranges] = mix64(
            mix64(hashes[long_ranges] ^ middle_blocks) ^ self.heads(ends - 8, ends)
        )
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment sizes to a segment index for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    bounds = counts_to_offsets(counts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], counts)


def windows(words: WordSpans, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start indices, lengths and per-text counts of sliding windows of ``width`` words.

    A shorter text produces a single window, provided it has at least one word.
    """
    lengths = np.minimum(words.counts, width)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    return concat_ranges(words.bounds[:-1], counts), np.repeat(lengths, counts), counts


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Wrap ``values`` as a zero-copy Arrow binary array, split at ``bounds``."""
    offsets = pa.array(bounds * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
