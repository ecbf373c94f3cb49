"""Token shards stored in training order, so a trainer can read them sequentially.

Token ids are concatenated in ``doc_id`` order and split into fixed-length sequences. A keyed
permutation assigns each sequence a slot (its index in training order). Each shard stores a
contiguous range of slots, so the slot is all that is needed to resume an interrupted run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, make_valid_utf8, xxhash64

from curbwatch.llm.permutation import FeistelPermutation
from curbwatch.llm.storage import locate
from curbwatch.llm.texts import (
    TextBatch,
    to_binary_array,
    counts_to_segment_ids,
    concat_ranges,
)
from curbwatch.llm.tokens import Vocabulary, tokenize
from curbwatch.session import bind_to_session, clone_session, task_slots
from curbwatch.workspace import (
    discarding_intermediates,
    ensure_folder,
    exists,
    materialize,
)

_MANIFEST = "manifest.json"
_READ_BYTES = 4 << 20
# Token ids per row of the stored stream, kept small enough for Spark's row batches.
_TOKENS_PER_CHUNK = 1 << 13
# Clean up each step's shuffle files as soon as its output is persisted.
_SPARK_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


@dataclass(frozen=True)
class ShardLayout:
    """Metadata needed to locate a slot. The last sequence is padded with ``pad_id``."""

    tokens: int
    sequence_length: int
    sequences_per_shard: int
    id_type: str
    pad_id: int
    key: str

    @property
    def sequences(self) -> int:
        """The number of sequences, which equals the number of slots."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shard files."""
        return -(-self.sequences // self.sequences_per_shard)

    @property
    def stride(self) -> int:
        """The size of one slot in bytes."""
        return self.sequence_length * np.dtype(self.id_type).itemsize

    @property
    def order(self) -> FeistelPermutation:
        """The permutation that maps a sequence's index in the stream to its slot."""
        return FeistelPermutation(self.sequences, self.key)


@dataclass(frozen=True)
class ShardedDataset:
    """A fully written directory of token shards."""

    path: str
    layout: ShardLayout

    @classmethod
    def open(cls, path: str) -> ShardedDataset:
        """Open the dataset at ``path``. Fails if the write did not complete."""
        file_system, directory = locate(path)
        with file_system.open_input_stream(f"{directory}/{_MANIFEST}") as manifest:
            return cls(path, ShardLayout(**json.loads(manifest.read())))

    def read(self, start: int = 0, stop: int | None = None) -> Iterator[np.ndarray]:
        """Yield the slots in ``[start, stop)`` as 2D arrays with one sequence per row."""
        layout, (file_system, directory) = self.layout, locate(self.path)
        stop = layout.sequences if stop is None else min(stop, layout.sequences)
        while start < stop:
            shard, slot_offset = divmod(start, layout.sequences_per_shard)
            shard_stop = min(stop, (shard + 1) * layout.sequences_per_shard)
            with file_system.open_input_file(
                f"{directory}/{_shard_name(shard)}"
            ) as file:
                file.seek(slot_offset * layout.stride)
                while start < shard_stop:
                    count = min(shard_stop - start, _READ_BYTES // layout.stride + 1)
                    ids = np.frombuffer(
                        file.read(count * layout.stride), layout.id_type
                    )
                    yield ids.reshape(count, layout.sequence_length)
                    start += count

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Read the shard files into a DataFrame with one row per ``slot``.

        Each row has its ``shard``, ``byte_offset`` within the shard, ``sequence`` index in the
        stream, ``n_tokens`` excluding padding, and the stored ``ids``.
        """
        shards_df = spark.range(self.layout.shards).toDF("shard")
        schema = "slot long, shard long, byte_offset long, sequence long, n_tokens long, ids binary"
        return shards_df.mapInArrow(lambda batches: self._rows(batches), schema)

    def _rows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        layout = self.layout
        seq_len = self.layout.sequence_length
        for shard in (
            shard for batch in batches for shard in batch["shard"].to_pylist()
        ):
            slot = shard * layout.sequences_per_shard
            for block in self.read(slot, slot + layout.sequences_per_shard):
                slots = slot + np.arange(len(block))
                seq_ids = layout.order.backward(slots)
                yield pa.record_batch(
                    {
                        "slot": slots,
                        "shard": np.full(len(block), shard),
                        "byte_offset": slots
                        % layout.sequences_per_shard
                        * layout.stride,
                        "sequence": seq_ids,
                        "n_tokens": np.minimum(
                            layout.tokens - seq_ids * seq_len, seq_len
                        ),
                        "ids": to_binary_array(
                            block.ravel(), np.arange(len(block) + 1) * seq_len
                        ),
                    }
                )
                slot += len(block)


def write_training_order(
    documents: DataFrame,
    path: str,
    vocabulary: Vocabulary,
    key: str,
    sequence_length: int = 4096,
    max_shard_bytes: int = 256 << 20,
    waves: int = 2,
) -> ShardedDataset:
    """Tokenize ``documents`` and write them, shuffled by ``key``, to the shared directory ``path``.

    Each slot's content depends only on the documents and the key. Shards are as large as possible
    while keeping every task slot busy, up to ``max_shard_bytes``. They are written in ``waves``
    passes, so executor disks hold only one wave's tokens at a time.

    Null or empty text yields only the end token, and invalid UTF-8 is replaced with U+FFFD. Null
    document ids sort first, ties are broken by a hash of the text, and duplicate rows are
    preserved. Other columns are ignored. Empty input produces a manifest and no shards. A complete
    dataset at ``path`` raises ``FileExistsError``; an incomplete one is overwritten.
    """
    spark = documents.sparkSession
    if exists(spark, f"{path}/{_MANIFEST}"):
        raise FileExistsError(f"{path} already holds shards")
    id_type = vocabulary.narrowest_type()
    documents = bind_to_session(documents, clone_session(spark, _SPARK_SETTINGS))
    with discarding_intermediates(spark):
        token_chunks = _build_token_stream(documents, vocabulary, id_type)
        stream = materialize(token_chunks, "token-stream", compression="zstd")
        # Collects only one row per partition of the stream.
        partition_sizes = dict(
            sorted(stream.groupBy("part").agg(F.max("end")).collect())
        )
        partition_offsets = dict(
            zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
        )
        num_tokens = sum(partition_sizes.values())
        shard_size = min(
            max_shard_bytes // np.dtype(id_type).itemsize,
            num_tokens // task_slots(spark),
        )
        shard_size = max(shard_size // sequence_length, 1)
        layout = ShardLayout(
            num_tokens, sequence_length, shard_size, id_type, vocabulary.end_id, key
        )

        dataset = ShardedDataset(ensure_folder(spark, path), layout)
        shards_per_wave = max(-(-layout.shards // waves), 1)
        for first_shard in range(0, layout.shards, shards_per_wave):
            wave = range(first_shard, min(first_shard + shards_per_wave, layout.shards))
            _write_wave(
                _build_shard_fragments(stream, partition_offsets, layout, wave),
                dataset,
                wave,
            )
    _write_atomically(
        path, _MANIFEST, iter([json.dumps(asdict(layout), indent=2).encode()])
    )
    return dataset


def _build_token_stream(
    documents: DataFrame, vocabulary: Vocabulary, id_type: str
) -> DataFrame:
    """Return chunks of token ``ids`` with their partition (``part``) and ``end`` offset in it."""
    cache = documents.sparkSession.sparkContext.broadcast({})

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        offset = 0
        for chunk in tokenize(batches, vocabulary, cache.value):
            bounds = np.append(
                np.arange(0, len(chunk.ids), _TOKENS_PER_CHUNK), len(chunk.ids)
            )
            ids = to_binary_array(chunk.ids.astype(id_type), bounds)
            yield pa.record_batch(
                {
                    "part": np.full(len(ids), partition_id),
                    "end": offset + bounds[1:],
                    "ids": ids,
                }
            )
            offset += len(chunk.ids)

    sorted_df = documents.select("doc_id", make_valid_utf8("text").alias("text"))
    sorted_df = sorted_df.orderBy("doc_id", xxhash64("text"))
    return sorted_df.mapInArrow(tokenize_partition, "part long, end long, ids binary")


def _build_shard_fragments(
    stream: DataFrame,
    partition_offsets: Mapping[int, int],
    layout: ShardLayout,
    wave: range,
) -> DataFrame:
    """Return fragments of ``ids`` for the shards in ``wave``, with their global ``position``."""
    seq_len = layout.sequence_length
    permutation = layout.order

    def split_into_fragments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunks = TextBatch.of(batch["ids"])
            ids = chunks.data.view(layout.id_type)
            bounds = chunks.bounds // ids.itemsize
            ends = batch["end"].to_numpy() + [
                partition_offsets[p] for p in batch["part"].to_pylist()
            ]
            starts = ends - np.diff(bounds)
            counts = (ends - 1) // seq_len - starts // seq_len + 1
            rows = counts_to_segment_ids(counts)
            seq_ids = concat_ranges(starts // seq_len, counts)
            fragment_starts = np.maximum(seq_ids * seq_len, starts[rows])
            slots = permutation.forward(seq_ids)
            splits = np.append(bounds[rows] + fragment_starts - starts[rows], len(ids))
            fragments = pa.record_batch(
                {
                    "position": slots * seq_len + fragment_starts % seq_len,
                    "ids": to_binary_array(ids, splits),
                }
            )
            shard_ids = slots // layout.sequences_per_shard
            yield fragments.filter((wave.start <= shard_ids) & (shard_ids < wave.stop))

    pad_length = layout.sequences * seq_len - layout.tokens
    if pad_length:
        last_partition = max(partition_offsets)
        padding = np.full(pad_length, layout.pad_id, layout.id_type).tobytes()
        end = layout.sequences * seq_len - partition_offsets[last_partition]
        padding_row = pa.table(
            {"part": [last_partition], "end": [end], "ids": [padding]}
        )
        stream = stream.unionByName(stream.sparkSession.createDataFrame(padding_row))
    return stream.mapInArrow(split_into_fragments, "position long, ids binary")


def _write_wave(fragments: DataFrame, dataset: ShardedDataset, wave: range) -> None:
    """Write the shards in ``wave`` and verify the number of bytes written.

    Slots have a fixed size, so partitioning by shard range balances tasks without sampling.
    """
    layout = dataset.layout
    tokens_per_shard = layout.sequences_per_shard * layout.sequence_length

    def split_by_shard(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            chunks = TextBatch.of(batch["ids"])
            shard_ids = batch["position"].to_numpy() // tokens_per_shard
            for shard in np.unique(shard_ids).tolist():
                yield shard, chunks.slice(
                    *np.searchsorted(shard_ids, [shard, shard + 1])
                ).data

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in groupby(split_by_shard(batches), itemgetter(0)):
            size = _write_atomically(
                dataset.path, _shard_name(shard), map(itemgetter(1), chunks)
            )
            yield pa.record_batch({"bytes": [size]})

    num_tasks = min(len(wave), task_slots(fragments.sparkSession))
    task_id = expr(
        f"(position div {tokens_per_shard} - {wave.start}) * {num_tasks} div {len(wave)}"
    )
    sorted_df = fragments.repartitionById(
        num_tasks, task_id.cast("int")
    ).sortWithinPartitions("position")
    (bytes_written,) = (
        sorted_df.mapInArrow(write_partition, "bytes long").agg(F.sum("bytes")).first()
    )
    slots = range(layout.sequences)[wave.start * layout.sequences_per_shard :]
    expected_bytes = (
        len(slots[: len(wave) * layout.sequences_per_shard]) * layout.stride
    )
    if bytes_written != expected_bytes:
        raise OSError(
            f"wrote {bytes_written} bytes instead of {expected_bytes} to {dataset.path}"
        )


def _write_atomically(
    path: str, name: str, chunks: Iterator[np.ndarray | bytes]
) -> int:
    """Write to a temp file and rename it, so failed or duplicate tasks can't corrupt the output."""
    file_system, directory = locate(path)
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    with file_system.open_output_stream(temp_path) as file:
        size = sum(map(file.write, chunks))
    file_system.move(temp_path, f"{directory}/{name}")
    return size


def _shard_name(shard: int) -> str:
    return f"shard-{shard:07d}.bin"
