"""Tests that histogram-based packing matches best-fit decreasing on the individual chunks."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from curbwatch.llm.packing import (
    assemble_sequences,
    pack,
    plan_best_fit,
    tokenize_into_chunks,
)
from curbwatch.llm.policy import packing_vocabulary
from curbwatch.session import session_settings
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    with_placeholder_columns,
)
from tests.support import assert_same_rows, max_task_row_fraction

CAPACITY = 64


def best_fit_loads(lengths: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for length in sorted(lengths, reverse=True):
        candidate_loads = [load for load in loads if load + length <= capacity]
        if candidate_loads:
            loads.remove(max(candidate_loads))
        loads.append(max(candidate_loads, default=0) + length)
    return sorted(loads)


@pytest.mark.parametrize("seed", range(20))
def test_plan_matches_best_fit_decreasing(seed):
    rng = random.Random(seed)
    lengths = rng.choices(rng.choices(range(1, CAPACITY + 1), k=1 + 3 * seed), k=400)
    loads: Counter[int] = Counter()
    for run in plan_best_fit(Counter(lengths), CAPACITY):
        for rank_in_run in range(run.end_rank - run.first_rank):
            sequence, slot = divmod(rank_in_run, run.per_sequence)
            assert (
                loads[run.first_sequence + sequence] == run.offset + slot * run.length
            )
            loads[run.first_sequence + sequence] += run.length
    assert sorted(loads) == list(range(len(loads)))
    assert sorted(loads.values()) == best_fit_loads(lengths, CAPACITY)


def test_plan_size_is_bounded_for_a_trillion_chunks():
    rng = random.Random(0)
    histogram = {length: rng.randint(1, 10**9) for length in range(1, 4097)}
    assert len(plan_best_fit(histogram, 4096)) < 2 * 4096 * math.log2(4096)
    with pytest.raises(ValueError, match="length"):
        plan_best_fit({4097: 1}, 4096)


def test_sequences_contain_every_document_once_without_gaps(spark):
    rng = random.Random(3)
    vocabulary = packing_vocabulary()
    texts = [
        *EDGE_CASE_TEXTS,
        *("a " * size for size in (62, 63, 64, 127)),
        generate_text(rng, 5000),
    ]
    texts += [generate_text(rng, rng.randint(1, 30)) for _ in range(150)]
    rows = [*enumerate(texts), (3, texts[3]), (None, "no id")]
    documents = with_placeholder_columns(make_dataframe(spark, rows), "length", "piece")
    chunks = with_placeholder_columns(
        tokenize_into_chunks(documents, vocabulary, CAPACITY), "_rank", "offset"
    )
    packed = pack(chunks, CAPACITY)

    expected = [
        (
            doc_id,
            start // CAPACITY,
            start,
            np.array(ids[start : start + CAPACITY], "<u4").tobytes(),
        )
        for (doc_id, _), ids in zip(
            rows, plain.token_ids([text for _, text in rows], vocabulary)
        )
        for start in range(0, len(ids), CAPACITY)
    ]
    packed_rows = packed.collect()
    assert_same_rows(
        [(row.doc_id, row.piece, row.start, row.ids) for row in packed_rows], expected
    )
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    }
    for row in packed_rows:
        assert sequences[row.sequence_id][4 * row.offset :][: 4 * row.length] == row.ids
        assert row["_rank"] == "_rank"
    loads = sorted(len(ids) // 4 for ids in sequences.values())
    assert loads == best_fit_loads([row.length for row in packed_rows], CAPACITY)


def test_skewed_length_is_ranked_across_tasks_with_same_result(spark):
    length = when(col("id") % 2 == 0, 7).otherwise(col("id") % CAPACITY)
    chunks = (
        spark.range(6000).select("id", lit(0), length).toDF("doc_id", "piece", "length")
    )
    expected = pack(chunks.repartition(3), CAPACITY).collect()
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, settings):
        packed = pack(chunks, CAPACITY)
        assert max_task_row_fraction(packed) < 0.2
        assert_same_rows(packed, expected)


def test_invalid_utf8_is_replaced(spark):
    # The 0xff byte is deliberately invalid UTF-8, to simulate corrupt input.
    documents = spark.sql("SELECT 1L AS doc_id, CAST(X'61ff' AS STRING) AS text")
    (chunk,) = tokenize_into_chunks(documents, packing_vocabulary(), CAPACITY).collect()
    (expected,) = plain.token_ids(["a\ufffd"], packing_vocabulary())
    assert np.frombuffer(chunk.ids, "<u4").tolist() == expected


def test_empty_input_produces_no_sequences(spark):
    chunks = tokenize_into_chunks(
        make_dataframe(spark, []), packing_vocabulary(), CAPACITY
    )
    assert assemble_sequences(pack(chunks, CAPACITY)).isEmpty()
