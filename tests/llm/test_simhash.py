"""Test SimHash fingerprints and connected components against a brute-force reference."""

import random

import pytest

from curbwatch.llm.hamming import build_region_masks, find_spanning_edges
from curbwatch.llm.simhash import drop_near_duplicates, find_near_duplicates
from curbwatch.session import session_settings
from tests.llm import plain
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    with_placeholder_columns,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("radius", [0, 1, 4, 6])
@pytest.mark.parametrize("bits", [0, 3, 12, 25, 60])
def test_at_least_one_mask_excludes_all_flipped_bits(bits, radius):
    rng = random.Random(6)
    masks = build_region_masks(bits, radius)
    for _ in range(2000):
        flipped_bits = sum(1 << bit for bit in rng.sample(range(64), radius))
        assert any(not mask & flipped_bits for mask in masks)


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(("region_rows", "tile_rows"), [(8192, 20), (20, 4)])
def test_tiled_search_matches_all_pairs_components(spark, region_rows, tile_rows):
    rng, values = random.Random(7), [0, 2**64 - 1, 15, 31 << 59]
    for _ in range(900):
        flipped_bits = sum(
            1 << bit for bit in rng.sample(range(64), rng.choice([1, 4, 4, 5, 30]))
        )
        values.append(rng.choice(values) ^ flipped_bits)
    values = sorted(set(map(plain.signed, values)))
    df = make_dataframe(spark, zip(values), "value long")
    edges = find_spanning_edges(df, 4, region_rows, tile_rows).collect()
    actual = plain.component_labels(
        len(values), (map(values.index, edge) for edge in edges)
    )
    assert actual == plain.component_labels(
        len(values), plain.pairs_within_radius(values, 4)
    )


def test_components_match_brute_force(spark):
    rng = random.Random(8)
    texts = [
        *EDGE_CASE_TEXTS,
        "two\x0bwords ",
        "a b c",
        "a b c d",
        "a b c d e",
        generate_text(rng, 170_000),
    ]
    for _ in range(6):
        words = generate_text(rng, 400).split()
        for _ in range(25):
            words[rng.randrange(len(words))] = "edited"
            texts.append(" ".join(words))
    texts += [texts[-1]] * 70
    rng.shuffle(texts)
    fingerprints = list(map(plain.fingerprint, texts))
    components = plain.component_labels(
        len(texts), plain.pairs_within_radius(fingerprints, 4)
    )
    expected = [*zip(range(len(texts)), fingerprints, components)]
    documents = make_dataframe(
        spark, [*enumerate(texts), (9, texts[9]), (None, texts[9])]
    )
    actual = find_near_duplicates(
        with_placeholder_columns(documents, "fingerprint", "count", "component_id")
    )
    assert len({row[2] for row in expected}) < len(set(fingerprints)) / 2
    assert_same_rows(actual, [*expected, expected[9], (None, *expected[9][1:])])


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_deduplication_keeps_exactly_one_row_per_component(spark, broadcast_limit):
    long_text = generate_text(random.Random(9), 3000)
    expected = [
        (1, long_text + " more"),
        (4, "repeated"),
        (4, "same id"),
        (None, "no id"),
        (6, None),
    ]
    duplicates = [
        (2, long_text),
        (None, long_text),
        (4, "repeated"),
        (None, "no id"),
        (7, " "),
    ]
    conflicting_columns = ("count", "_identity", "row", "_word", "a.b")
    documents = with_placeholder_columns(
        make_dataframe(spark, duplicates + expected), *conflicting_columns
    )
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert_same_rows(
            drop_near_duplicates(documents),
            [(*row, *conflicting_columns) for row in expected],
        )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_dataframe(spark, [])).isEmpty()
