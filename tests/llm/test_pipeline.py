"""Tests for the pipeline stages on a small corpus with synthetic noise and a fake credential."""

import random

import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from curbwatch.llm.corpus import Corpus
from curbwatch.workspace import materialize
from tests.llm.made_up import generate_text, with_placeholder_columns, write_corpus
from tests.support import list_scratch_tables

RNG = random.Random(14)
PASSAGE = generate_text(RNG, 25)
TEXTS = [generate_text(RNG, 200) for _ in range(80)]
TEXTS[60:80] = [text.upper().replace(" ", "!! ") for text in TEXTS[60:80]]
LONG_TEXT = generate_text(RNG, 30_000)
ORIGINAL, NEAR_COPY, LEAKY, ONLY_PASSAGE, WITH_SECRET, NULL, BLANK = range(80, 87)
TEXTS += [
    LONG_TEXT,
    f"{LONG_TEXT} more",
    f"{generate_text(RNG, 90)} {PASSAGE} {generate_text(RNG, 90)}",
    PASSAGE,
]
TEXTS += [f"{generate_text(RNG, 200)} token=Pm44dE2a", None, " "]


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> list[DataFrame]:
    """Return the input documents followed by the output of each stage."""
    rows = [
        (doc_id, text, None, None, text and len(text))
        for doc_id, text in enumerate(TEXTS)
    ]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=[*rows, rows[0], (None, *rows[1][1:])],
        labels=[(doc_id, int(doc_id < 60), None) for doc_id in range(0, 80, 2)],
        benchmark=[(1, PASSAGE)],
    )
    conflicting_columns = (
        "keep",
        "count",
        "fingerprint",
        "spans",
        "findings",
        "_rest",
        "length",
        "a.b",
    )
    outputs = [
        with_placeholder_columns(
            Corpus(spark, data_dir).documents, *conflicting_columns
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        outputs.append(materialize(stage(spark, outputs[-1], data_dir)))
    return outputs


def texts_after(results: list[DataFrame], stage: int) -> dict[int, str]:
    return dict(results[stage].select("doc_id", "text").collect())


def test_all_stages_except_last_preserve_schema(results):
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    assert results[-2].filter("n_chars != length(text) OR keep != 'keep'").isEmpty()


def test_drops_low_quality_and_blank_documents(results):
    assert texts_after(results, 0).keys() - texts_after(results, 1) == {
        *range(60, 80),
        NULL,
        BLANK,
    }


def test_deduplication_keeps_one_document_per_group(results):
    retained_ids = sorted(row.doc_id for row in results[2].collect())
    assert retained_ids == [*range(60), ORIGINAL, LEAKY, ONLY_PASSAGE, WITH_SECRET]


def test_removes_contamination_and_secrets_without_changing_other_texts(results):
    expected = {doc_id: TEXTS[doc_id] for doc_id in (*range(60), ORIGINAL, WITH_SECRET)}
    expected[LEAKY] = TEXTS[LEAKY].replace(PASSAGE.rstrip(".,"), "")
    assert texts_after(results, 3) == expected
    expected[WITH_SECRET] = TEXTS[WITH_SECRET].replace("Pm44dE2a", "<SECRET>")
    assert texts_after(results, 4) == expected


def test_packs_all_remaining_documents(results):
    chunks = results[5].collect()
    assert {chunk.doc_id for chunk in chunks} == texts_after(results, 4).keys()
    assert max(chunk.offset + chunk.length for chunk in chunks) == 4096


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path)).isEmpty()


def test_only_final_output_remains_in_scratch_directory(spark, tmp_path, monkeypatch):
    noop_stages = [(name, lambda spark, docs, data_dir: docs) for name in "abc"]
    monkeypatch.setattr(corpus_pipeline, "STAGES", noop_stages)
    data_dir = write_corpus(spark, tmp_path / "corpus", documents=[(1, "text")])
    tables_before = list_scratch_tables(spark)
    assert corpus_pipeline.run(spark, data_dir).count() == 1
    assert [name[:2] for name in list_scratch_tables(spark) - tables_before] == ["c-"]


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    started_stages = []

    def make_stage(name: str, text_expr: str) -> tuple:
        def transform(spark, docs: DataFrame, data_dir: str) -> DataFrame:
            started_stages.append(name)
            return docs.selectExpr(f"{text_expr} AS text")

        return name, transform

    data_dir = write_corpus(spark, tmp_path / "corpus", documents=[(1, "text")])
    first_stage = make_stage("first", "upper(text)")
    output_dir = str(tmp_path / "output")
    failing_stage = make_stage("last", "string(raise_error(text))")
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="TEXT"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [first_stage, make_stage("last", "text || '!'")]
    )
    assert corpus_pipeline.run(spark, data_dir, output_dir).collect() == [("TEXT!",)]
    assert started_stages == ["first", "last", "last"]
