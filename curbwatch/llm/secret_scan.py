"""Detect credentials in text and distinguish live secrets from examples by corpus frequency.

An example key from documentation appears in many owners' repositories, whereas a real key appears
under a single owner, however often it is repeated. Values are counted by SHA-256 digest, so reports
and shuffled counts never contain a plaintext secret. Only built-in Spark functions are used.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    create_map,
    element_at,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from curbwatch.llm.columns import (
    let,
    null_to_empty,
    prefix_scan,
    unique_column_name,
    slice_utf8,
)
from curbwatch.operators.joins import join_group_aggregates
from curbwatch.workspace import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


@dataclass(frozen=True)
class Detector:
    """A regex rule for detecting one kind of secret.

    ``group`` captures the value, which must end the match and have at least ``shortest``
    characters. Patterns match ASCII only. If ``cues`` is set, only texts containing one of those
    keywords are searched. Findings from a heuristic detector (``certain=False``) are kept only if
    they are classified as live and not covered by another finding.
    """

    kind: str
    pattern: str
    shortest: int
    group: int = 0
    cues: tuple[str, ...] = ()
    certain: bool = True


# Credential assignments, cloud access key ids, long hex strings, and unlabelled random strings.
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        shortest=6,
        group=2,
        cues=(":", "="),
    ),
    Detector("access", "AKIA[A-Z0-9]+", shortest=20, cues=("AKIA",)),
    Detector("hex", "[0-9a-f]{24,}", shortest=24),
    Detector(
        "random",
        "[A-Za-z0-9+_-]{24,}",
        shortest=24,
        cues=tuple("0123456789"),
        certain=False,
    ),
)
CERTAIN_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)

# Common placeholders used instead of real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|your[_-]|placeholder|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 6
_MASKS = {EXAMPLE: "<EXAMPLE_KEY>", LIVE: "<SECRET>", WEAK: "<PLACEHOLDER>"}
_FINDINGS_SCHEMA = (
    "array<struct<start: int, precedence: int, end: int, kind: string, byte_start: int,"
    " match_start: int, digest: string, repositories: long, owners: long, verdict: string>>"
)


@dataclass(frozen=True)
class Ownership:
    """Owner and repository column names, and the thresholds for classifying a value as an example.

    Repositories are counted per owner. Null counts as a single distinct owner or repository.
    """

    owner: str
    repository: str
    example_owners: int = 3
    example_repositories: int = 5


def scan_secrets(
    documents: DataFrame, ownership: Ownership, output_col: str = "findings"
) -> DataFrame:
    """Add an array column of findings, sorted by ``start`` and then by ``DETECTORS`` order.

    Each finding contains its ``kind``; the value's ``start`` and ``end`` offsets in code points;
    its ``digest``; corpus-wide counts of the distinct ``repositories`` and ``owners`` containing
    it; and a verdict: ``example`` if widely copied, else ``live`` if it looks random, else
    ``weak``. The full match, including an assignment's name, spans ``match_start`` to ``end``.

    Null and empty texts have no findings. Duplicate rows are preserved and do not inflate the
    counts. Only documents with a match are materialized and shuffled; the rest are re-read.
    """
    row_id_col = unique_column_name(documents, "row")
    text = null_to_empty("text")
    has_match = reduce(
        or_, (_contains_keyword(text, d) & text.rlike(d.pattern) for d in DETECTORS)
    )
    # Materialize the row ids before using them so that task retries cannot change them.
    matched_df = documents.filter(has_match).withColumn(
        row_id_col, monotonically_increasing_id()
    )
    matched_df = materialize(matched_df, "suspects")

    candidates_df = matched_df.select(
        col(row_id_col).alias("row"),
        xxhash64(ownership.owner).alias("owner"),
        xxhash64(ownership.repository).alias("repository"),
        inline(_find_candidates(text)),
    )
    findings_df = _classify_candidates(
        materialize(candidates_df, "candidates"), ownership
    ).toDF(row_id_col, output_col)
    empty_findings = array().cast(_FINDINGS_SCHEMA)
    scanned_df = (
        matched_df.drop(output_col)
        .join(findings_df, row_id_col, "left")
        .drop(row_id_col)
    )
    scanned_df = scanned_df.withColumn(
        output_col, coalesce(col(output_col).cast(_FINDINGS_SCHEMA), empty_findings)
    )
    return scanned_df.unionByName(
        documents.filter(~has_match).withColumn(output_col, empty_findings)
    )


def redact_secrets(documents: DataFrame, ownership: Ownership) -> DataFrame:
    """Replace each value found by ``scan_secrets`` with the mask for its verdict.

    Overlapping findings share the first finding's mask. Texts without findings, including nulls,
    are unchanged.
    """
    findings_col = unique_column_name(documents, "findings")
    text = col("text")
    findings = col(findings_col)
    redacted = when(size(findings) > 0, _mask_findings(text, findings)).otherwise(text)
    return (
        scan_secrets(documents, ownership, findings_col)
        .withColumn("text", redacted)
        .drop(findings_col)
    )


def _contains_keyword(text: Column, detector: Detector) -> Column:
    return (
        reduce(or_, map(text.contains, detector.cues)) if detector.cues else lit(True)
    )


def _find_candidates(text: Column) -> Column:
    return concat(
        *(_find_matches(text, detector, i) for i, detector in enumerate(DETECTORS))
    )


def _find_matches(text: Column, detector: Detector, precedence: int) -> Column:
    """Extract a detector's candidates, with offsets from prefix sums of gap and match lengths."""
    pattern = lit(detector.pattern)
    segments = zip_with(
        split(text, detector.pattern),
        regexp_extract_all(text, pattern, 0),
        lambda prefix, match: concat(prefix, match),
    )

    def locate_matches(parts: Column) -> Column:
        return arrays_zip(
            regexp_extract_all(text, pattern, detector.group).alias("value"),
            regexp_extract_all(text, pattern, 0).alias("whole"),
            prefix_scan(transform(parts, lambda part: length(part))).alias("end"),
            prefix_scan(transform(parts, lambda part: octet_length(part))).alias(
                "byte_end"
            ),
        ).cast("array<struct<value: string, whole: string, end: int, byte_end: int>>")

    def build_candidate(match: Column) -> Column:
        value = match["value"]
        return struct(
            (match["end"] - length(value)).alias("start"),
            lit(precedence).alias("precedence"),
            match["end"].alias("end"),
            lit(detector.kind).alias("kind"),
            (match["byte_end"] - length(value)).alias("byte_start"),
            (match["end"] - length(match["whole"])).alias("match_start"),
            sha2(value, 256).alias("digest"),
            _looks_random(value, strictly=not detector.certain).alias("looks_random"),
        )

    valid_matches = F.filter(
        let(segments, locate_matches),
        lambda match: length(match["value"]) >= detector.shortest,
    )
    return transform(valid_matches, build_candidate)


def _looks_random(value: Column, strictly: bool) -> Column:
    """Check that a value has enough character diversity and is not a placeholder.

    With ``strictly``, it must also alternate frequently between digits, lowercase and uppercase.
    """
    is_diverse = size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    digit_runs, lower_runs, upper_runs = (
        regexp_count(value, lit(pattern)) for pattern in ("[0-9]+", "[a-z]+", "[A-Z]+")
    )
    total_runs = digit_runs + lower_runs + upper_runs
    if strictly:
        is_mixed = (least(digit_runs, lower_runs, upper_runs) > 0) & (
            2 * total_runs >= length(value)
        )
    else:
        is_mixed = (total_runs >= 3) | (length(value) >= 20)
    return is_mixed & is_diverse & ~value.rlike(_PLACEHOLDER_PATTERN)


def _classify_candidates(candidates_df: DataFrame, ownership: Ownership) -> DataFrame:
    """Assign verdicts to candidates and collect the sorted findings for each ``row``."""
    is_certain = col("kind").isin(*CERTAIN_KINDS)
    candidates_df = candidates_df.filter(is_certain | col("looks_random"))
    # Each step uses map-side partial aggregation, so very common values do not cause skew.
    digest_counts_df = (
        candidates_df.groupBy("digest", "owner", "repository")
        .count()
        .groupBy("digest", "owner")
        .agg(F.sum("count").alias("count"), count("*").alias("repositories"))
        .groupBy("digest")
        .agg(
            F.sum("count").alias("count"),
            F.sum("repositories").alias("repositories"),
            count("*").alias("owners"),
        )
    )
    is_example = (col("owners") >= ownership.example_owners) & (
        col("repositories") >= ownership.example_repositories
    )
    verdict = when(is_example, EXAMPLE).when(col("looks_random"), LIVE).otherwise(WEAK)
    match_cols = ("start", "precedence", "end", "kind", "byte_start", "match_start")
    finding = struct(
        *match_cols, "digest", "repositories", "owners", verdict.alias("verdict")
    )
    return (
        join_group_aggregates(candidates_df, digest_counts_df, ["digest"])
        .filter(is_certain | (verdict == LIVE))
        .groupBy("row")
        .agg(sort_array(collect_list(finding)).alias("found"))
        .select("row", _drop_covered_heuristic_findings(col("found")))
    )


def _running_max_end(findings: Column, get_end: Callable[[Column], Column]) -> Column:
    """Return the maximum end offset before each finding, followed by the overall maximum."""
    max_ends = prefix_scan(
        transform(findings, get_end), lambda acc, x: greatest(acc, x)
    )
    return array_prepend(max_ends, 0)


def _drop_covered_heuristic_findings(findings: Column) -> Column:
    def should_keep(finding: Column, prev_max_end: Column) -> Column:
        return finding["kind"].isin(*CERTAIN_KINDS) | (finding["end"] > prev_max_end)

    return let(
        _running_max_end(findings, lambda finding: finding["end"]),
        lambda max_ends: F.filter(
            findings, lambda finding, i: should_keep(finding, max_ends[i])
        ),
    )


def _mask_findings(text: Column, findings: Column) -> Column:
    masks = create_map(*(lit(part) for entry in _MASKS.items() for part in entry))

    def apply_masks(utf8: Column, max_ends: Column) -> Column:
        def mask_segment(finding: Column, i: Column) -> Column:
            prefix = slice_utf8(utf8, max_ends[i], finding["byte_start"])
            masked = concat(prefix, masks[finding["verdict"]])
            return when(finding["byte_start"] >= max_ends[i], masked)

        suffix = slice_utf8(utf8, element_at(max_ends, -1), length(utf8))
        return concat_ws("", transform(findings, mask_segment), suffix)

    max_ends = _running_max_end(
        findings, lambda f: f["byte_start"] + f["end"] - f["start"]
    )
    return let(
        text.cast("binary"),
        lambda utf8: let(max_ends, lambda ends: apply_masks(utf8, ends)),
    )
