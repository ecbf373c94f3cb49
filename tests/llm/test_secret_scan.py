"""Tests for secret scanning against reference Python regexes. All credentials are fake."""

import hashlib
import random

import pytest

from curbwatch.llm.queries import secret_findings
from curbwatch.llm.secret_scan import Ownership, redact_secrets, scan_secrets
from tests.llm import plain
from tests.llm.made_up import EDGE_CASE_TEXTS, make_dataframe, with_placeholder_columns
from tests.support import assert_same_rows, physical_plan

FILE_SCHEMA = "owner string, repository string, text string"
OWNERSHIP = Ownership("owner", "repository", example_owners=3, example_repositories=4)
UNLABELLED_SECRET = "q7Rk2VbX9mTz4LwC8nYd3HsJ"


def test_spans_match_reference_regexes_and_are_all_redacted(spark):
    rng = random.Random(10)
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "passwd",
        "=",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "é😀",
    ]
    fragments += [
        "AKIA",
        "QW3RT7YU",
        "0a1b2c3d4e5f",
        "0a1b2c3d4e5",
        "x.y",
        "secret=",
        "to\u212aen=",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2500)]
    texts += [*EDGE_CASE_TEXTS, "é token=abc123 " * 5000, "f" * 300_000, texts[0]]
    documents = make_dataframe(
        spark, [(None, None, text) for text in texts], FILE_SCHEMA
    )
    documents = with_placeholder_columns(
        documents, "findings", "_row", "start", "digest"
    )
    scanned = scan_secrets(documents, OWNERSHIP)
    assert "Python" not in physical_plan(scanned)
    assert_same_rows(
        [
            (
                row.text,
                [
                    (finding.kind, finding.start, finding.end)
                    for finding in row.findings
                    if finding.kind != "random"
                ],
            )
            for row in scanned.collect()
        ],
        [(text, plain.secret_spans(text)) for text in texts],
    )
    redacted = redact_secrets(documents, OWNERSHIP)
    assert redacted.columns == documents.columns
    assert [plain.secret_spans(row.text) for row in redacted.collect()] == [[]] * len(
        texts
    )


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_example_verdict_depends_on_distinct_owners_not_occurrences(spark):
    locations = [("a", "r1"), ("a", "r2"), ("b", "r1"), (None, None)]
    rows = [
        (*location, f"token=Zx81kQ7w {UNLABELLED_SECRET}") for location in locations
    ]
    rows += [
        ("a", f"r{i % 9}", f"token=Pm44dE2a {UNLABELLED_SECRET[::-1]}")
        for i in range(90)
    ]
    rows += [
        ("a", "r1", "password: changeme1"),
        ("a", "r1", "AVeryLongClassName2ForHttp11Clients"),
    ]
    scanned = scan_secrets(
        make_dataframe(spark, rows, FILE_SCHEMA), OWNERSHIP
    ).collect()
    assert len(scanned) == len(rows)
    assert {
        (
            row.text[finding.start : finding.end],
            finding.kind,
            finding.repositories,
            finding.owners,
            finding.verdict,
        )
        for row in scanned
        for finding in row.findings
    } == {
        ("Zx81kQ7w", "assign", 4, 3, "example"),
        ("Pm44dE2a", "assign", 9, 1, "live"),
        (UNLABELLED_SECRET[::-1], "random", 9, 1, "live"),
        ("changeme1", "assign", 1, 1, "weak"),
    }


def test_redaction_replaces_only_secret_values(spark):
    cases = [
        ('é token = "x.0a1b2c3d4e5f0a1b2c3d4e5f.y" ü', 'é token = "<SECRET>" ü'),
        (f"{UNLABELLED_SECRET}😀secret:aaaaaa", "<SECRET>😀secret:<PLACEHOLDER>"),
        ("token: short", "token: short"),
        (None, None),
    ]
    documents = make_dataframe(
        spark, [("a", redacted, text) for text, redacted in cases], FILE_SCHEMA
    )
    expected = [("a", redacted, redacted) for _, redacted in cases]
    assert_same_rows(redact_secrets(documents, OWNERSHIP), expected)
    assert redact_secrets(documents.limit(0), OWNERSHIP).isEmpty()


def test_reported_assignment_span_starts_at_key_name(spark, tmp_path):
    cases = [
        (f'é😀 Token = "{"0a1b2c" * 4}"', (1, 0, 1), "assign:3:36,hex:12:36"),
        (f"{'0' * 24}api_key:abcdef", (1, 0, 1), "hex:0:25,assign:24:38"),
        (f"secret=AKIA{'Q' * 16}\npasswd=short", (1, 1, 0), "assign:0:27,access:7:27"),
        (None, (0, 0, 0), ""),
    ]
    rows = [(doc_id, None, text) for doc_id, (text, _, _) in enumerate(cases)]
    documents = make_dataframe(spark, rows, "doc_id long, source string, text string")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert_same_rows(
        secret_findings(spark, str(tmp_path)).drop("n_live", "n_example"),
        [
            (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
            for doc_id, (_, counts, spans) in enumerate(cases)
        ],
    )
