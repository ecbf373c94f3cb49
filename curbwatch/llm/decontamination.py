"""Detect and remove benchmark contamination using an FM-index over each shard of the corpus.

Texts are tokenised into words: runs of ASCII letters, digits and non-ASCII characters, with A-Z
lowercased. A window is a word n-gram of a benchmark item, or the whole item if it is shorter.

Each task indexes its documents a few megabytes at a time and queries each index with the benchmark,
streamed from shared storage. This avoids shuffling text and supports benchmarks of any size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col

from curbwatch.llm.columns import null_to_empty, unique_column_name, with_struct_fields
from curbwatch.llm.fm_index import FMIndex
from curbwatch.llm.storage import locate
from curbwatch.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    WordSpans,
    to_binary_array,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    windows,
)
from curbwatch.session import estimated_bytes, task_slots
from curbwatch.workspace import materialize

_SHARD_BYTES = 2 << 20
_ITEMS_PER_BLOCK = 4096
_MAX_CACHED_WORDS = 1 << 21
_FILE_BYTES = 64 << 20
# Document separator symbol; word symbols start at the next value.
_BORDER = 1
_SEPARATORS = bytes(byte for byte in range(256) if not ALPHANUMERIC[byte])
_CONTAMINATION_SCHEMA = "n_words long, n_hit long, item_ids array<string>, spans array<struct<start: long, end: long>>"


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Annotate ``documents`` with their overlap with ``benchmark`` (``item_id``, ``text``).

    Adds ``n_words``; ``n_hit``, the number of words covered by a matching window; ``item_ids``, the
    sorted ids of matching items; and ``spans``, the runs of matched words as code point offsets.

    Null and empty texts in either input have no words. Each document row is checked independently.
    Item ids are deduplicated, and a null id becomes an empty string.
    """
    store = _store_benchmark(benchmark, window_size)

    @arrow_udf(_CONTAMINATION_SCHEMA)
    def find_matches(texts: pa.Array) -> pa.Array:
        shards = (
            _DocumentShard(chunk, store)
            for chunk in TextBatch.of(texts).chunks(_SHARD_BYTES)
        )
        return pa.concat_arrays([shard.findings() for shard in shards])

    return with_struct_fields(
        documents, find_matches.asNondeterministic()(null_to_empty("text"))
    )


def remove_contamination(
    documents: DataFrame, benchmark: DataFrame, window_size: int = 10
) -> DataFrame:
    """Remove the spans reported by ``find_contamination`` from each document's ``text``.

    Removing a span can create a new match, so modified texts are rescanned until none remains.
    Documents that lose all their words are dropped. Texts with no match, or null, are unchanged.
    """
    store = _store_benchmark(benchmark, window_size)

    @arrow_udf("string")
    def clean_texts(texts: pa.Array) -> pa.Array:
        chunks = TextBatch.of(texts).chunks(_SHARD_BYTES)
        return pa.concat_arrays(
            [_remove_contaminated_spans(chunk, store) for chunk in chunks]
        )

    cleaned_col = unique_column_name(documents, "rest")
    return (
        documents.withColumn(
            cleaned_col, clean_texts.asNondeterministic()(null_to_empty("text"))
        )
        .where(~col(cleaned_col).eqNullSafe(""))
        .withColumn("text", coalesce(cleaned_col, "text"))
        .drop(cleaned_col)
    )


@dataclass(frozen=True)
class _BenchmarkBlock:
    """The ``words`` of a batch of items, with each window's start index, length and item id."""

    words: pa.DictionaryArray
    starts: np.ndarray
    lengths: np.ndarray
    item_ids: pa.DictionaryArray


@dataclass
class _BenchmarkStore:
    """The benchmark, stored as Parquet files accessible to every task."""

    files: list[str]
    window: int
    _kept: list[_BenchmarkBlock] | None = None

    def blocks(self) -> Iterator[_BenchmarkBlock]:
        """Yield all blocks. Small benchmarks are cached per task; others are re-read per shard."""
        if self._kept is not None:
            yield from self._kept
            return
        cached_blocks, word_count = [], 0
        for block in self._read():
            yield block
            word_count += len(block.words)
            cached_blocks = (
                [*cached_blocks, block] if word_count <= _MAX_CACHED_WORDS else None
            )
        self._kept = cached_blocks

    def _read(self) -> Iterator[_BenchmarkBlock]:
        for file_system, path in map(locate, self.files):
            with pq.ParquetFile(path, filesystem=file_system) as file:
                for batch in file.iter_batches(_ITEMS_PER_BLOCK, use_threads=False):
                    words, encoded = _dictionary_encode_words(
                        TextBatch.of(batch["text"])
                    )
                    starts, lengths, counts = windows(words, self.window)
                    item_ids = pa.DictionaryArray.from_arrays(
                        counts_to_segment_ids(counts), batch["item_id"]
                    )
                    yield _BenchmarkBlock(encoded, starts, lengths, item_ids)


def _store_benchmark(benchmark: DataFrame, window_size: int) -> _BenchmarkStore:
    item_id = null_to_empty(col("item_id").cast("string"))
    items_df = benchmark.select(
        item_id.alias("item_id"), null_to_empty("text").alias("text")
    )
    num_files = min(
        estimated_bytes(items_df) // _FILE_BYTES + 1, task_slots(items_df.sparkSession)
    )
    stored_df = materialize(items_df.coalesce(num_files), "items")
    return _BenchmarkStore(
        [unquote(file) for file in stored_df.inputFiles()], window_size
    )


class _DocumentShard:
    """An indexed batch of documents that tracks which words match the benchmark."""

    def __init__(self, texts: TextBatch, store: _BenchmarkStore) -> None:
        self.texts = texts
        self.words, encoded = _dictionary_encode_words(texts)
        self._vocabulary, self._owners = encoded.dictionary, self.words.owners
        symbols = encoded.indices.to_numpy() + _BORDER + 1
        self._index = FMIndex(np.insert(symbols, self.words.bounds[1:], _BORDER))
        self._is_hit = np.zeros(len(self.words), bool)
        self._item_ids: dict[int, set[str]] = {}
        for block in store.blocks():
            self._mark(block)
        self.hits = np.bincount(self._owners[self._is_hit], minlength=len(texts))

    def _mark(self, block: _BenchmarkBlock) -> None:
        symbol_lookup = pc.add(
            pc.index_in(block.words.dictionary, self._vocabulary), _BORDER + 1
        )
        symbols = symbol_lookup.fill_null(0).take(block.words.indices).to_numpy()
        lengths = block.lengths
        low, high = self._index.search(symbols, block.starts, lengths)
        matched_windows = np.flatnonzero(low < high)
        if not len(matched_windows):
            return

        # Deduplicate windows shared by several items so that each is located only once.
        matches = np.stack(
            [low[matched_windows], high[matched_windows], lengths[matched_windows]]
        )
        (low, high, lengths), phrase_ids = np.unique(
            matches, axis=1, return_inverse=True
        )
        positions = self._index.locate(concat_ranges(low, high - low))
        doc_offsets = self.words.bounds + np.arange(len(self.texts) + 1)
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        self._is_hit[
            concat_ranges(positions - doc_indices, np.repeat(lengths, high - low))
        ] = True

        item_ids = block.item_ids.take(matched_windows).to_pylist()
        phrase_items = pd.DataFrame(
            {"phrase": phrase_ids, "item_id": item_ids}
        ).drop_duplicates()
        phrase_docs = pd.DataFrame(
            {"phrase": counts_to_segment_ids(high - low), "document": doc_indices}
        )
        doc_items = (
            phrase_docs.drop_duplicates()
            .merge(phrase_items)[["document", "item_id"]]
            .drop_duplicates()
        )
        for doc_index, item_id in zip(
            doc_items["document"].tolist(), doc_items["item_id"]
        ):
            self._item_ids.setdefault(doc_index, set()).add(item_id)

    def _spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the document index and byte range of each run of matched words."""
        hit_indices = np.flatnonzero(self._is_hit)
        # Add a gap between documents so that runs of consecutive positions never cross a boundary.
        positions = hit_indices + self._owners[hit_indices]
        first_words = hit_indices[np.diff(positions, prepend=-2) > 1]
        last_words = hit_indices[np.diff(positions, append=positions[-1:] + 2) > 1]
        return (
            self._owners[first_words],
            self.words.starts[first_words],
            self.words.ends[last_words],
        )

    def findings(self) -> pa.StructArray:
        doc_indices, starts, ends = self._spans()
        continuation_offsets = np.flatnonzero(self.texts.data & 0xC0 == 0x80)
        byte_offsets = np.stack([self.texts.bounds[doc_indices], starts, ends])
        doc_starts, starts, ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts], ["start", "end"]
        )
        list_offsets = np.searchsorted(
            doc_indices, np.arange(len(self.texts) + 1)
        ).astype(np.int32)
        item_ids = [
            sorted(self._item_ids.get(row, ())) for row in range(len(self.texts))
        ]
        columns = {
            "n_words": self.words.counts,
            "n_hit": self.hits,
            "item_ids": pa.array(item_ids, pa.list_(pa.string())),
            "spans": pa.ListArray.from_arrays(list_offsets, spans),
        }
        return pa.record_batch(columns).to_struct_array()

    def cut_texts(self) -> TextBatch:
        """Return only the contaminated documents, with their matched spans removed."""
        doc_indices, starts, ends = self._spans()
        contaminated = np.flatnonzero(self.hits)
        bounds = self.texts.bounds
        clean_starts = np.sort(np.concatenate([bounds[contaminated], ends]))
        clean_ends = np.sort(np.concatenate([starts, bounds[contaminated + 1]]))
        removed_bytes = np.bincount(doc_indices, ends - starts).astype(np.int64)
        data = self.texts.data[concat_ranges(clean_starts, clean_ends - clean_starts)]
        return TextBatch(
            data,
            counts_to_offsets(
                np.diff(bounds)[contaminated] - removed_bytes[contaminated]
            ),
        )


def _remove_contaminated_spans(texts: TextBatch, store: _BenchmarkStore) -> pa.Array:
    """Return each cleaned text: null if unchanged, or empty if all its words were removed."""
    shard = _DocumentShard(texts, store)
    rows = np.arange(len(texts))
    results = np.full(len(texts), None)
    while shard.hits.any():
        rows = rows[shard.hits > 0]
        shard = _DocumentShard(shard.cut_texts(), store)
        cleaned = to_binary_array(shard.texts.data, shard.texts.bounds)
        results[rows] = cleaned.to_numpy(zero_copy_only=False)
        results[rows[shard.words.counts == 0]] = b""
    return pa.array(results, pa.binary()).view(pa.string())


def _dictionary_encode_words(texts: TextBatch) -> tuple[WordSpans, pa.DictionaryArray]:
    """Return the word spans and the lowercased, dictionary-encoded words."""
    words = texts.words(ALPHANUMERIC)
    word_bytes = np.frombuffer(
        texts.data.tobytes().lower().translate(None, _SEPARATORS), np.uint8
    )
    return (
        words,
        to_binary_array(
            word_bytes, counts_to_offsets(words.ends - words.starts)
        ).dictionary_encode(),
    )
