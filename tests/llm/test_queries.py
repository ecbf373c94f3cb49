"""Tests for the named jobs on a sample corpus, checked against reference implementations."""

import hashlib
import zlib

import numpy as np
import pandas as pd
import pytest

from curbwatch.llm import queries
from curbwatch.llm.__main__ import main
from curbwatch.llm.policy import packing_vocabulary, shard_vocabulary
from curbwatch.sources.tables import table_path
from tests.llm import plain
from tests.llm.made_up import write_corpus
from tests.support import assert_same_rows, to_frame


def table(data_dir: str, name: str) -> pd.DataFrame:
    df = pd.read_parquet(table_path(data_dir, name))
    return df.sort_values(df.columns[0])


def sha256(parts: list[str]) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


@pytest.fixture(scope="module")
def texts(medium_dir) -> list[str]:
    documents = table(medium_dir, "documents")
    assert documents.doc_id.tolist() == list(range(len(documents)))
    return documents.text.tolist()


def test_training_sequences(spark, medium_dir, texts):
    sequences = to_frame(queries.training_sequences(spark, medium_dir)).sort_values(
        "sequence"
    )
    token_stream = np.frombuffer(b"".join(sequences.ids), "<u2")[
        : sequences.n_tokens.sum()
    ]
    assert np.array_equal(
        token_stream, np.concatenate(plain.token_ids(texts, shard_vocabulary()))
    )


def test_packing_layout(spark, medium_dir, texts):
    chunks = to_frame(queries.packing_layout(spark, medium_dir))
    expected = [
        (doc_id, start // 4096, start, len(chunk), zlib.crc32(chunk))
        for doc_id, ids in enumerate(plain.token_ids(texts, packing_vocabulary()))
        for start in range(0, len(ids), 4096)
        for chunk in [np.array(ids[start : start + 4096], "<u4")]
    ]
    assert_same_rows(chunks.iloc[:, :5].values.tolist(), expected)
    assert chunks.sequence_id.nunique() <= 1.01 * chunks.length.sum() / 4096


def test_quality_grades(spark, medium_dir):
    labelled = to_frame(queries.quality_grades(spark, medium_dir)).merge(
        table(medium_dir, "labels")
    )
    assert (labelled.keep == (labelled.quality == 1)).mean() > 0.98


def test_nearest_embeddings(spark, medium_dir):
    vectors = np.stack(table(medium_dir, "embeddings").embedding).astype(float)
    expected = plain.exact_nearest_neighbours(vectors, range(0, len(vectors), 20), 20)
    actual = queries.nearest_embeddings(spark, medium_dir).collect()
    assert len(actual) == len(expected) and plain.recall(actual, expected) >= 0.9


def test_simhash_components(spark, medium_dir, texts):
    fingerprints = list(map(plain.fingerprint, texts))
    components = plain.component_labels(
        len(texts), plain.pairs_within_radius(fingerprints, 4)
    )
    expected = zip(
        range(len(texts)), (f"{bits % 2**64:016x}" for bits in fingerprints), components
    )
    assert_same_rows(queries.simhash_components(spark, medium_dir), expected)


def test_benchmark_overlap(spark, medium_dir, texts):
    overlaps = plain.contamination(
        texts, table(medium_dir, "benchmark").values.tolist()
    )
    expected = [
        (doc_id, num_words, num_hits, len(item_ids), sha256(item_ids), num_hits > 0)
        for doc_id, (num_words, num_hits, item_ids, _) in enumerate(overlaps)
    ]
    assert any(row[-1] for row in expected)
    assert_same_rows(
        queries.benchmark_overlap(spark, medium_dir).drop("spans"), expected
    )


def test_toxicity_scores(spark, medium_dir, texts):
    scores = to_frame(queries.toxicity_scores(spark, medium_dir)).sort_values("doc_id")
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 5 == 0 for n in range(len(texts))
    ]
    held_out = scores[scores.held_out].merge(table(medium_dir, "labels"))
    assert (held_out.predicted == held_out.toxic).mean() > 0.9
    assert held_out.predicted[held_out.toxic == 1].mean() >= 0.5


def test_secret_findings(spark, medium_dir, texts):
    expected = [
        (
            doc_id,
            *(
                sum(span[0] == kind for span in spans)
                for kind in ("assign", "access", "hex")
            ),
            sha256([":".join(map(str, span)) for span in spans]),
        )
        for doc_id, spans in enumerate(
            plain.secret_spans(text, whole=True) for text in texts
        )
    ]
    actual = queries.secret_findings(spark, medium_dir)
    assert_same_rows(actual.select(actual.columns[:5]), expected)


@pytest.mark.parametrize("job", [queries.quality_grades, queries.toxicity_scores])
def test_classifiers_handle_empty_corpus(spark, tmp_path, job):
    assert job(spark, write_corpus(spark, tmp_path)).isEmpty()


@pytest.mark.usefixtures("spark")
def test_cli_forwards_job_specific_options(small_dir, tmp_path):
    options = ["--k", "3", "--query-step", "250", "--save", f"{tmp_path}/found"]
    main(["nearest_embeddings", small_dir, *options])
    assert pd.read_parquet(tmp_path / "found").query_id.value_counts().to_dict() == {
        0: 3,
        250: 3,
    }
