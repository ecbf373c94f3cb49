"""Tests for the FM-index and decontamination against brute-force search."""

import random

import numpy as np
import pytest

from curbwatch.llm.decontamination import find_contamination, remove_contamination
from curbwatch.llm.fm_index import FMIndex, build_suffix_array
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    make_dataframe,
    generate_text,
    with_placeholder_columns,
)
from tests.support import assert_same_rows, physical_plan

RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans")


@pytest.mark.parametrize(
    ("size", "symbols"), [(0, 1), (1, 1), (63, 1), (64, 2), (999, 9)]
)
def test_fm_index_finds_every_occurrence(size, symbols):
    rng = np.random.default_rng(size)
    text = rng.integers(1, symbols + 1, size)
    query = rng.integers(0, symbols + 3, 400)
    terminated_text = [*text, 0]
    assert list(build_suffix_array(np.array(terminated_text))) == sorted(
        range(size + 1), key=lambda i: terminated_text[i:]
    )
    index = FMIndex(text)
    starts = np.arange(390)
    lengths = rng.integers(1, 6, 390)
    for start, length, row_range in zip(
        starts, lengths, index.search(query, starts, lengths).T
    ):
        pattern = list(query[start : start + length])
        expected = [
            pos
            for pos in range(size - length + 1)
            if terminated_text[pos : pos + length] == pattern
        ]
        assert sorted(index.locate(np.arange(*row_range))) == expected


def test_contamination_matches_brute_force_search(spark):
    rng = random.Random(5)
    passages = [generate_text(rng, size) for size in (2, 9, 10, 11, 40, 40)]
    items = [
        *enumerate([*passages, "Two words", "BA", "zürich 世界", None, "?!"], start=5)
    ]
    items += [
        items[4],
        (None, passages[4]),
        *((100 + n, f"unseen {n}") for n in range(5000)),
    ]
    items += [(99, passages[5][60:])]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two",
        "words",
        generate_text(rng, 330_000) + " " + passages[3],
        "ba " * 3000,
    ]
    for passage in passages * 8:
        excerpt = passage[rng.randint(0, 9) : len(passage) - rng.randint(0, 1)]
        texts.append(
            f"{generate_text(rng, 9)} {excerpt.replace(' ', ' -- ').replace('t', 'T')} {passage}"
        )
    documents = make_dataframe(spark, [*enumerate(texts), (0, texts[0])]).coalesce(2)
    documents = with_placeholder_columns(documents, "n_hit", "item_id", "_fields")
    result = find_contamination(
        documents, make_dataframe(spark, items, SCHEMAS["benchmark"])
    )
    assert "Exchange" not in physical_plan(result)
    rows = sorted(result.collect(), key=lambda row: row.doc_id)
    assert {(row.item_id, row["_fields"]) for row in rows} == {("item_id", "_fields")}
    expected = plain.contamination([texts[0], *texts], items)
    assert [tuple(row[name] for name in RESULT_COLUMNS) for row in rows] == expected


def test_removal_repeats_until_no_ngram_matches(spark):
    benchmark = make_dataframe(spark, [(1, "red green blue")], SCHEMAS["benchmark"])
    cases = [
        ("é, RED green blue; ü", "é, ; ü"),
        ("a red red green blue green blue z", "a  z"),
        ("red green blue red green blue x red green blue", " x "),
        ("red green", "red green"),
        ("", ""),
        (None, None),
    ]
    documents = make_dataframe(
        spark, [*cases, ("Red, green, blue!", "gone")], "text string, _rest string"
    )
    cleaned = remove_contamination(documents.coalesce(1), benchmark)
    assert_same_rows(cleaned, [(expected, expected) for _, expected in cases])


def test_empty_tables(spark):
    documents = make_dataframe(spark, [(1, "a b")])
    items = make_dataframe(spark, [(1, "a")], SCHEMAS["benchmark"])
    result = find_contamination(documents, items.limit(0)).select(*RESULT_COLUMNS)
    assert result.collect() == [(2, 0, [], [])]
    assert remove_contamination(documents.limit(0), items).isEmpty()
