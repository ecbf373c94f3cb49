"""Near-duplicate document detection with SimHash (Charikar, 2002).

Texts are split into words on ASCII whitespace, with A-Z lowercased. A shingle is a fixed number of
consecutive words joined by spaces; a shorter text forms a single shingle. A fingerprint bit is set
if it is set in the XXH64 hash of more than half of the text's shingles, counting duplicates.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, coalesce, col, count, lit, struct, xxhash64
from xxhash import xxh64_intdigest

from curbwatch.llm.columns import null_to_empty, unique_column_name
from curbwatch.llm.hamming import find_spanning_edges
from curbwatch.llm.texts import (
    WHITESPACE,
    TextBatch,
    build_byte_class_table,
    counts_to_segment_ids,
    windows,
)
from curbwatch.operators.components import connected_components
from curbwatch.operators.joins import join_group_aggregates, prefilter_by_keys
from curbwatch.workspace import materialize

_SEED = 42
_NON_WHITESPACE = build_byte_class_table(lambda byte: byte not in WHITESPACE)
_NORMALISATION_TABLE = build_byte_class_table(
    lambda byte: 0x20 if byte in WHITESPACE else byte
).lower()
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def fingerprint(text: Column | str, shingle_words: int = 4) -> Column:
    """Compute a text's 64-bit SimHash as a signed long, or zero if it is null or has no words."""

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        chunks = TextBatch.of(texts).chunks()
        return pa.array(
            np.concatenate(
                [_compute_fingerprints(chunk, shingle_words) for chunk in chunks]
            )
        )

    return simhash(null_to_empty(text))


def find_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Return the ``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Fingerprints within Hamming distance ``radius`` are connected, and ``component_id`` is the
    smallest ``doc_id`` in the connected component. Fingerprints are deduplicated before comparison.

    Texts without words count as duplicates of each other. Duplicate rows are preserved.
    ``component_id`` is null only if every id in the component is null. Other columns are ignored.
    """
    fingerprints_df = documents.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    return _with_component_min_key(fingerprints_df, col("doc_id"), radius).select(
        "doc_id", "fingerprint", col("smallest").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Keep the full row with the smallest ``doc_id`` in each ``find_near_duplicates`` component.

    Ties between equal or null ids are broken by a hash of the text. If that also matches, an
    arbitrary row is kept.
    """
    dedup_key = struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("digest"),
    )
    key_col = unique_column_name(documents, "identity")
    keyed_df = documents.withColumn(key_col, dedup_key)
    fingerprints_df = keyed_df.select(
        key_col, fingerprint("text", shingle_words).alias("fingerprint")
    )
    clustered_df = _with_component_min_key(fingerprints_df, col(key_col), radius)
    canonical_keys_df = (
        clustered_df.filter(col(key_col) == col("smallest")).groupBy(key_col).count()
    )
    canonical_keys_df = materialize(canonical_keys_df, "keepers")

    # Keys are almost always unique, and those rows can be kept without aggregating their texts.
    result_df = keyed_df.join(
        canonical_keys_df.filter(col("count") == 1).hint("shuffle_hash"),
        key_col,
        "semi",
    )
    duplicate_keys_df = canonical_keys_df.filter(col("count") > 1)
    if not duplicate_keys_df.isEmpty():
        rows_df = keyed_df.select(key_col, struct("*").alias("row"))
        deduped_df = prefilter_by_keys(
            rows_df, duplicate_keys_df.select(key_col), lit(False)
        ).dropDuplicates([key_col])
        result_df = result_df.unionByName(
            deduped_df.join(duplicate_keys_df, key_col, "semi").select("row.*")
        )
    return result_df.drop(key_col)


def _with_component_min_key(
    fingerprints_df: DataFrame, key: Column, radius: int
) -> DataFrame:
    """Add a ``smallest`` column with the minimum key in each fingerprint's connected component."""
    fingerprints_df = materialize(fingerprints_df, "fingerprints")
    distinct_df = fingerprints_df.groupBy("fingerprint").agg(
        F.min(key).alias("smallest"), count("*").alias("count")
    )
    distinct_df = materialize(distinct_df, "distinct-fingerprints")
    edges_df = find_spanning_edges(
        distinct_df.select(col("fingerprint").alias("value")), radius
    )
    labels_df = connected_components(edges_df).withColumnRenamed("node", "fingerprint")
    connected_df = materialize(
        distinct_df.join(labels_df, "fingerprint"), "linked-fingerprints"
    )
    components_df = connected_df.groupBy("component").agg(
        F.min("smallest").alias("overall"), count("*").alias("members")
    )
    merged_df = join_group_aggregates(
        connected_df, components_df, ["component"], "members"
    )
    min_keys_df = distinct_df.join(
        merged_df.select("fingerprint", "overall"), "fingerprint", "left"
    ).select("fingerprint", "count", coalesce("overall", "smallest").alias("smallest"))
    return join_group_aggregates(fingerprints_df, min_keys_df, ["fingerprint"]).drop(
        "count"
    )


def _compute_fingerprints(texts: TextBatch, shingle_words: int) -> np.ndarray:
    words = texts.words(_NON_WHITESPACE)
    first_words, lengths, shingle_counts = windows(words, shingle_words)

    # Collapse whitespace to single spaces so that each shingle is a contiguous slice of the text.
    normalised = texts.translated(_NORMALISATION_TABLE)
    is_extra_space = normalised == 0x20
    is_extra_space[1:] &= normalised[:-1] == 0x20
    extra_spaces = np.flatnonzero(is_extra_space)
    normalised = np.delete(normalised, extra_spaces).tobytes()
    offsets = np.stack(
        [words.starts[first_words], words.ends[first_words + lengths - 1]]
    )
    starts, ends = map(memoryview, offsets - np.searchsorted(extra_spaces, offsets))
    shingles = (normalised[start:end] for start, end in zip(starts, ends))
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_words)
    )

    bin_offsets = counts_to_segment_ids(shingle_counts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()
