"""A quality classifier that learns graded ratings from hashed text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from curbwatch.llm.columns import null_to_empty, with_struct_fields
from curbwatch.llm.ordinal import OrdinalModel, SparseRows
from curbwatch.llm.sampling import SampleLimits, sample_labelled_documents
from curbwatch.llm.texts import (
    ALPHANUMERIC,
    TextBatch,
    WordSpans,
    build_byte_class_table,
    mix64,
)

_FEATURE_BITS = 17
# Tokens are words, runs of signs and runs of line ends; case is kept.
_TOKEN_BYTE_CLASSES = build_byte_class_table(
    lambda byte: (
        1 if ALPHANUMERIC[byte] else 2 if byte == 0x0A else 3 if byte > 0x20 else 0
    )
)
# Letters of one case look alike, and so do digits.
_CHAR_SHAPE_TABLE = bytes.maketrans(
    bytes(
        [
            *range(0x61, 0x7B),
            *range(0x80, 0x100),
            *range(0x41, 0x5B),
            *range(0x30, 0x3A),
        ]
    ),
    b"a" * 154 + b"A" * 26 + b"0" * 10,
)
_MAX_SHAPE_LENGTH = 20
_REPEAT_WINDOW = 3


def fit_quality(
    documents: DataFrame,
    ratings: DataFrame,
    bound: SampleLimits = SampleLimits(),
    penalty: float = 0.1,
) -> OrdinalModel:
    """Learn the numeric ``grade`` that ``ratings`` give some ``doc_id``; higher is better.

    Any number of grades will do. The fit sees a sample within ``bound``; see ``labelled_sample``.
    """
    labels = ratings.select("doc_id", col("grade").cast("double").alias("label"))
    sample = sample_labelled_documents(documents, labels, bound)
    blocks = [
        extract_text_features(chunk) for chunk in TextBatch.of(sample.texts).chunks()
    ]
    return OrdinalModel.fit(blocks, sample.labels, 1 << _FEATURE_BITS, penalty)


def quality(
    text: Column | str, model: OrdinalModel, min_grade: float, min_chance: float
) -> Column:
    """A struct of a whole text's ``expected_grade``, ``tail_probability`` and ``keep``.

    The tail probability is the chance of ``min_grade`` or better, and ``keep`` says whether it
    reaches ``min_chance``. A null or blank text is never kept: its chance is 0 and its grade
    the lowest. A model that saw no rating keeps all other texts, with null figures.
    """
    steps = np.diff(model.grades, prepend=0)
    is_first_wanted = np.arange(len(model.grades)) == np.searchsorted(
        model.grades, min_grade
    )

    def judge(texts: TextBatch) -> pa.StructArray:
        blanks = np.searchsorted(np.flatnonzero(texts.data <= 0x20), texts.bounds)
        has_content = np.diff(texts.bounds - blanks) > 0
        chances = model.reach_chances(extract_text_features(texts))
        chances[~has_content, 1:] = 0
        tail = chances @ is_first_wanted * has_content
        unrated = np.full(len(texts), not len(model.grades))
        columns = {
            "expected_grade": pa.array(chances @ steps, mask=unrated),
            "tail_probability": pa.array(tail, mask=unrated),
            "keep": has_content & (unrated | (tail >= min_chance)),
        }
        return pa.record_batch(columns).to_struct_array()

    @arrow_udf("expected_grade double, tail_probability double, keep boolean")
    def grade(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [judge(chunk) for chunk in TextBatch.of(texts).chunks()]
        )

    # Marked so, it is not evaluated a second time for a filter on its result.
    return grade.asNondeterministic()(null_to_empty(text))


def score_quality(
    documents: DataFrame, model: OrdinalModel, min_grade: float, min_chance: float = 0.5
) -> DataFrame:
    """Every row of ``documents``, repeats included, with the three fields of ``quality``."""
    return with_struct_fields(documents, quality("text", model, min_grade, min_chance))


def select_by_quality(
    documents: DataFrame, model: OrdinalModel, min_grade: float, min_chance: float = 0.5
) -> DataFrame:
    """The rows of ``documents`` that ``quality`` keeps, unchanged."""
    return documents.filter(quality("text", model, min_grade, min_chance)["keep"])


def extract_text_features(texts: TextBatch) -> SparseRows:
    """The square root of the share of each hashed token and token shape, so rows have length 1."""
    tokens = texts.words(_TOKEN_BYTE_CLASSES)
    spellings = texts.hashes(tokens.starts, tokens.ends)
    hashes = np.stack(
        [spellings, mix64(~_token_shapes(texts, tokens, spellings).astype(np.uint64))]
    )
    columns = (hashes >> np.uint64(64 - _FEATURE_BITS)).view(np.int64)
    entries, counts = np.unique(
        tokens.owners << _FEATURE_BITS | columns, return_counts=True
    )
    rows = (entries >> _FEATURE_BITS).astype(np.int32)
    columns = (entries & (1 << _FEATURE_BITS) - 1).astype(np.int32)
    shares = counts / (len(hashes) * tokens.counts)[rows]
    return SparseRows(len(texts), rows, columns, np.sqrt(shares, dtype=np.float32))


def _token_shapes(
    texts: TextBatch, tokens: WordSpans, spellings: np.ndarray
) -> np.ndarray:
    """A token's length with the looks of its first and last byte; or that it echoes a near one."""
    looks = texts.translated(_CHAR_SHAPE_TABLE)
    owners = tokens.owners
    lengths = np.minimum(tokens.ends - tokens.starts, _MAX_SHAPE_LENGTH)
    shapes = (lengths << 8 | looks[tokens.starts]) << 8 | looks[tokens.ends - 1]
    for back in range(_REPEAT_WINDOW, 0, -1):
        echoes = (spellings[back:] == spellings[:-back]) & (
            owners[back:] == owners[:-back]
        )
        shapes[back:][echoes] = back
    return shapes
