"""Pipeline stages from raw documents to packed sequences, each consuming the previous output.

All stages except ``pack_sequences`` preserve their input columns. Labels and the benchmark are read
from ``data_dir``. See each stage's underlying operator for how edge cases are handled.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from curbwatch.llm import (
    decontamination,
    packing,
    policy,
    quality,
    secret_scan,
    simhash,
)
from curbwatch.llm.columns import unique_column_name
from curbwatch.llm.corpus import Corpus


def drop_junk(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and blank texts.

    If none of ``docs`` is labelled, only null and blank texts are dropped.
    """
    model = quality.fit_quality(
        docs, policy.labels_to_grades(Corpus(spark, data_dir).labels)
    )
    return quality.select_by_quality(docs, model, policy.MIN_GRADE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=4, radius=4)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove benchmark passages from texts and drop documents with no remaining content."""
    benchmark = Corpus(spark, data_dir).benchmark
    return _apply_text_edit(
        docs, lambda df: decontamination.remove_contamination(df, benchmark)
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace credentials with masks showing their verdict (e.g. live), keeping all rows."""
    return _apply_text_edit(
        docs, lambda df: secret_scan.redact_secrets(df, policy.OWNERSHIP)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids`` and position in a sequence."""
    chunks_df = packing.tokenize_into_chunks(
        docs, policy.packing_vocabulary(), policy.SEQUENCE_TOKENS
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packing.pack(chunks_df, policy.SEQUENCE_TOKENS).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _apply_text_edit(
    docs: DataFrame, edit_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``edit_fn`` and update ``n_chars``, if present, where the text length changed."""
    if "n_chars" not in docs.columns:
        return edit_fn(docs)
    old_length_col = unique_column_name(docs, "length")
    length = F.length("text").cast(docs.schema["n_chars"].dataType)
    n_chars = when(length != col(old_length_col), length).otherwise(col("n_chars"))
    return (
        edit_fn(docs.withColumn(old_length_col, length))
        .withColumn("n_chars", n_chars)
        .drop(old_length_col)
    )
