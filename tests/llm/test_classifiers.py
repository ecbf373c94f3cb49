"""Tests for the quality and toxicity classifiers on held-out texts. All insults are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from curbwatch.llm import quality, toxicity
from curbwatch.llm.ordinal import OrdinalModel, SparseRows
from curbwatch.llm.sampling import SampleLimits, sample_labelled_documents
from curbwatch.llm.text_cnn import TextCNN
from curbwatch.llm.texts import TextBatch
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    make_dataframe,
    generate_text,
    with_placeholder_columns,
)
from tests.support import assert_same_rows, to_frame

RATINGS = "doc_id long, grade int"
MARKS = "doc_id long, toxic int"
INSULTS = ("grobnik", "Wazzock", "snerdling")


def test_sampling_respects_limits_and_is_independent_of_partitioning(spark):
    rows = [(doc_id, "x" * 10) for doc_id in range(100)] * 2 + [
        (100, "x" * 999),
        (None, "x"),
    ]
    labels = [(doc_id, doc_id % 2) for doc_id in range(500)] + [(None, 1), (3, None)]
    documents = make_dataframe(spark, rows)
    labels = make_dataframe(spark, labels, "doc_id long, label int")
    row_limited = sample_labelled_documents(
        documents.repartition(5), labels, SampleLimits(30, 900)
    )
    byte_limited = sample_labelled_documents(documents, labels, SampleLimits(500, 205))
    assert len(row_limited.labels) in (29, 30) and len(byte_limited.labels) == 20
    assert byte_limited.doc_ids == row_limited.doc_ids[:20]
    assert np.array_equal(row_limited.doc_ids.to_numpy() % 2, row_limited.labels)


def test_ordinal_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(0)
    weights = [2.0, -1.0, 0.0]
    thresholds = [-2.0, 0.5, 1.0]
    values = rng.normal(size=(20_000, 3))
    levels = np.searchsorted(
        thresholds, values @ weights + rng.logistic(size=len(values))
    )
    features = SparseRows(
        len(values), *np.indices(values.shape).reshape(2, -1), values.ravel()
    )
    model = OrdinalModel.fit(
        [features], np.array([1, 2, 4, 9])[levels], width=3, penalty=0.1
    )
    assert model.grades.tolist() == [1, 2, 4, 9]
    assert model.weights == pytest.approx(weights, abs=0.1)
    assert model.thresholds == pytest.approx(thresholds, abs=0.1)


def test_quality_model_predicts_held_out_grades(spark):
    rng = random.Random(11)

    def generate_noisy_text(grade: int) -> str:
        return " ".join(
            w if rng.random() < grade / 4 else "$$$"
            for w in generate_text(rng, 150).split()
        )

    rows = [(doc_id, generate_noisy_text(doc_id % 5)) for doc_id in range(600)]
    ratings = make_dataframe(
        spark, [*((n, n % 5) for n in range(400)), (400, None), (None, 0)], RATINGS
    )
    edge_cases = [*EDGE_CASE_TEXTS, generate_text(rng, 170_000)]
    documents = make_dataframe(
        spark, [*rows, rows[0], *((None, text) for text in edge_cases)]
    )
    documents = with_placeholder_columns(documents, "keep", "label", "turn")
    model = quality.fit_quality(documents, ratings)
    scored = to_frame(quality.score_quality(documents, model, min_grade=2.5))
    held_out = scored[scored.doc_id >= 400]
    assert (held_out.expected_grade - held_out.doc_id % 5).abs().mean() < 0.2
    assert (held_out.keep == (held_out.doc_id % 5 >= 3)).mean() > 0.97
    assert (
        len(scored) == len(rows) + 1 + len(edge_cases)
        and scored.tail_probability.between(0, 1).all()
    )
    blank = scored[scored.text.fillna("").str.strip() == ""]
    assert len(blank) == 3 and not blank[["keep", "expected_grade"]].any(axis=None)
    selected = quality.select_by_quality(documents, model, min_grade=2.5)
    assert (
        selected.columns == documents.columns and selected.count() == scored.keep.sum()
    )


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [
        ([], (None, None, True)),
        ([(1, 3)], (3.0, 1.0, True)),
        ([(1, 0)], (0.0, 0.0, False)),
    ],
)
def test_quality_with_fewer_than_two_grades(spark, ratings, expected):
    documents = make_dataframe(spark, [(1, "some text")])
    model = quality.fit_quality(documents, make_dataframe(spark, ratings, RATINGS))
    assert quality.score_quality(documents, model, min_grade=1).first()[2:] == expected


def test_cnn_learns_toxic_phrase_made_of_benign_words():
    rng = random.Random(12)
    phrases = ["you", "toad", "you toad", ""]
    texts = [
        f"{generate_text(rng, 15)} {phrases[n % 4]} {generate_text(rng, 15)}"
        for n in range(1600)
    ]
    labels = np.arange(1600) % 4 == 2
    model = TextCNN.fit(pa.array(texts[:1200]), labels[:1200])
    scores = model.scores(TextBatch.of(pa.array(texts[1200:])))
    assert ((scores >= 0.5) == labels[1200:]).mean() > 0.97
    split_scores = model.scores(TextBatch.of(pa.array(["ba you", "toad ba"])))
    assert split_scores[0] == pytest.approx(
        model.scores(TextBatch.of(pa.array(["ba you"])))[0], abs=1e-5
    )
    block_boundary_texts = [
        "ba " * num_words + "you toad" for num_words in range(16_380, 16_386)
    ]
    assert all(
        model.scores(TextBatch.of(pa.array([text])))[0] > 0.5
        for text in block_boundary_texts
    )


def test_cnn_generalises_stem_to_unseen_forms_from_few_examples():
    rng = random.Random(14)
    word_forms = (f"grobnik{i}" for i in range(1000))

    def generate_toxic_text() -> str:
        return " ".join(
            f"{generate_text(rng, 12)} {next(word_forms)}" for _ in range(5)
        )

    common_insult_texts = [
        f"{generate_text(rng, 30)} wazzock {generate_text(rng, 30)}" for _ in range(30)
    ]
    texts = [
        *(generate_toxic_text() for _ in range(3)),
        *common_insult_texts,
        *(generate_text(rng, 65) for _ in range(267)),
    ]
    model = TextCNN.fit(pa.array(texts), np.arange(300) < 33)
    held_out = [
        *(generate_toxic_text() for _ in range(50)),
        *(generate_text(rng, 65) for _ in range(50)),
    ]
    assert np.array_equal(
        model.scores(TextBatch.of(pa.array(held_out))) >= 0.5, np.arange(100) < 50
    )


def test_cnn_combines_weak_signals_regardless_of_distance():
    rng = random.Random(15)

    def generate_example(num_insults: int, gap: int = 12) -> str:
        return " ".join(
            f"{word} {generate_text(rng, gap)}"
            for word in rng.sample(INSULTS, num_insults)
        )

    insult_counts = np.resize([3, 0, 0, 1, 0, 0], 1200)
    texts = [
        generate_example(count) or generate_text(rng, 30) for count in insult_counts
    ]
    model = TextCNN.fit(pa.array(texts), insult_counts == 3)
    held_out = [
        generate_example(1),
        generate_example(1, gap=20_000),
        f"{generate_example(1)} " * 9,
        generate_example(3),
        generate_example(3, gap=20_000),
    ]
    scores = model.scores(TextBatch.of(pa.array(held_out)))
    assert (scores >= 0.5).tolist() == [False, False, False, True, True]
    unbatched_scores = [
        model.scores(TextBatch.of(pa.array([text])))[0] for text in held_out
    ]
    assert scores == pytest.approx(unbatched_scores, abs=1e-4)


def test_flags_toxic_texts_regardless_of_length(spark):
    rng = random.Random(13)

    def generate_example(doc_id: int) -> str:
        return f"{generate_text(rng, 30)} {rng.choice(INSULTS) * (doc_id % 7 == 0)} {generate_text(rng, 9)}"

    rows = [
        (doc_id, generate_example(doc_id), rng.choice(["en", None]))
        for doc_id in range(900)
    ]
    rows += [(700, generate_text(rng, 170_000) + " WAZZOCK", "xx"), rows[800]]
    rows += [(901, text, None) for text in EDGE_CASE_TEXTS]
    documents = make_dataframe(spark, rows, "doc_id long, text string, lang string")
    labels = [
        *((doc_id, int(doc_id % 7 == 0)) for doc_id in range(700)),
        (0, 0),
        (701, None),
    ]
    documents = with_placeholder_columns(documents, "score", "label", "threshold")
    model = toxicity.fit_toxicity(
        documents, make_dataframe(spark, labels, MARKS), SampleLimits(rows=400)
    )
    assert model.unseen.count() == 300
    predictions = toxicity.flag_toxic(documents, model).filter("doc_id >= 700")
    assert_same_rows(
        predictions.select("doc_id", "flagged", col("score") >= 0.5),
        [(row[0], row[0] % 7 == 0, row[0] % 7 == 0) for row in rows[700:]],
    )


def test_calibrates_thresholds_per_language(spark):
    examples_by_lang = {
        "timid": [(0.305, True), (0.1, False)] * 3,
        None: [(0.95, True), (0.805, False), (1.0, True), (0.0, False)],
        "noisy": [
            (0.9, True),
            (0.705, True),
            (0.8, False),
            (0.605, False),
            (0.6, False),
        ],
        "rare": [(0.2, True), (0.1, False), (0.1, False)],
    }
    rows = [
        (lang, *example)
        for lang, examples in examples_by_lang.items()
        for example in examples
    ]
    scored = make_dataframe(spark, rows, "lang string, score double, label boolean")
    thresholds = toxicity.calibrate_thresholds(scored, min_examples=2)
    assert_same_rows(thresholds, [("timid", 0.3), (None, 0.81), ("noisy", 0.61)])


@pytest.mark.parametrize("marks", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_toxic_examples(spark, marks):
    documents = make_dataframe(spark, [(1, "some text"), (2, None)]).withColumn(
        "lang", lit("en")
    )
    model = toxicity.fit_toxicity(documents, make_dataframe(spark, marks, MARKS))
    assert [row.flagged for row in toxicity.flag_toxic(documents, model).collect()] == [
        False
    ] * 2
