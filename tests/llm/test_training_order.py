"""Test the Feistel permutation and the lossless round trip of documents through shards."""

import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from curbwatch.llm.permutation import FeistelPermutation
from curbwatch.llm.policy import shard_vocabulary
from curbwatch.llm.training_order import ShardedDataset, write_training_order
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    with_placeholder_columns,
)

LENGTH = 50
RNG = random.Random(4)
TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(RNG, 9000),
    *(generate_text(RNG, RNG.randint(1, 90)) for _ in range(60)),
]
ROWS = [(None, "no id"), *enumerate(TEXTS), (len(TEXTS) - 1, TEXTS[-1])]


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory) -> ShardedDataset:
    documents = with_placeholder_columns(
        make_dataframe(spark, RNG.sample(ROWS, len(ROWS))), "ids", "position"
    )
    path = str(tmp_path_factory.mktemp("shards"))
    write_training_order(
        documents, path, shard_vocabulary(), "key", LENGTH, max_shard_bytes=9000
    )
    return ShardedDataset.open(path)


@pytest.mark.parametrize("size", [0, 1, 2, 3, 4, 5, 16, 17, 1000, 65_537])
def test_permutation_is_bijective_and_invertible(size):
    permutation = FeistelPermutation(size, "key")
    positions = np.arange(size)
    assert np.array_equal(np.sort(permutation.forward(positions)), positions)
    assert np.array_equal(
        permutation.backward(permutation.forward(positions)), positions
    )
    with pytest.raises(ValueError):
        permutation.forward(np.array([size]))


def test_permutation_is_uniform_and_uncorrelated_across_positions_and_keys():
    size, positions = 10**12, np.arange(20_000)
    permuted_a, permuted_b = (
        FeistelPermutation(size, key).forward(positions) for key in ("a", "b")
    )
    assert np.bincount(permuted_a * 10 // size).min() > 1800
    assert abs(np.corrcoef(permuted_a[1:], permuted_a[:-1])[0, 1]) < 0.03
    assert abs(np.corrcoef(permuted_a, permuted_b)[0, 1]) < 0.03


def test_unshuffling_recovers_original_documents(shards):
    layout = shards.layout
    vocabulary = shard_vocabulary()
    slots = np.vstack(list(shards.read()))
    token_stream = (
        slots[layout.order.forward(np.arange(layout.sequences))].ravel().tolist()
    )
    expected = sum(plain.token_ids([text for _, text in ROWS], vocabulary), [])
    assert layout.shards > 4 and layout.tokens == len(expected)
    assert token_stream == expected + [layout.pad_id] * (-len(expected) % LENGTH)
    decoded = Tokenizer.from_str(vocabulary.definition).decode(
        token_stream, skip_special_tokens=False
    )
    assert decoded.startswith("".join(f"{text or ''}<|endoftext|>" for _, text in ROWS))


def test_reading_resumes_at_any_slot(shards):
    slots = np.vstack(list(shards.read()))
    sequences_per_shard = shards.layout.sequences_per_shard
    for start in (1, sequences_per_shard - 1, sequences_per_shard, len(slots) - 1):
        assert np.array_equal(np.vstack(list(shards.read(start))), slots[start:])
    assert not list(shards.read(len(slots)))


def test_byte_offsets_match_shard_contents(spark, shards):
    rows = shards.to_frame(spark).collect()
    indices = list(range(shards.layout.sequences))
    assert (
        sorted(row.slot for row in rows)
        == sorted(row.sequence for row in rows)
        == indices
    )
    assert sum(row.n_tokens for row in rows) == shards.layout.tokens
    for row in rows:
        with open(f"{shards.path}/shard-{row.shard:07d}.bin", "rb") as file:
            assert file.read()[row.byte_offset :][: 2 * LENGTH] == row.ids


def test_slots_are_independent_of_partitioning_shard_size_and_partial_output(
    spark, shards, tmp_path
):
    (tmp_path / "shard-0000000.bin").write_text(
        "made up for the test: left by a stopped run"
    )
    documents = make_dataframe(spark, ROWS).repartition(5)
    rewritten = write_training_order(
        documents, f"file://{tmp_path}", shard_vocabulary(), "key", LENGTH, waves=1
    )
    assert np.array_equal(
        *(np.vstack(list(dataset.read())) for dataset in (rewritten, shards))
    )


def test_empty_input_writes_no_shards_and_completed_output_is_not_overwritten(
    spark, tmp_path
):
    empty_dataset = write_training_order(
        make_dataframe(spark, []), str(tmp_path), shard_vocabulary(), "key"
    )
    assert not list(empty_dataset.read()) and empty_dataset.to_frame(spark).isEmpty()
    with pytest.raises(FileExistsError):
        write_training_order(
            make_dataframe(spark, ROWS), str(tmp_path), shard_vocabulary(), "key"
        )
