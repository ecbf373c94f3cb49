"""Size-limited sampling of labelled documents for classifier training."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, xxhash64

from curbwatch.llm.columns import null_to_empty
from curbwatch.workspace import discarding_intermediates, materialize


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text bytes for a training sample."""

    rows: int = 10_000
    text_bytes: int = 32 << 20


@dataclass(frozen=True)
class Sample:
    """Untruncated texts with their document ids and labels."""

    doc_ids: pa.Array
    texts: pa.Array
    labels: np.ndarray


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits
) -> Sample:
    """Sample documents that have a ``label`` in ``labels``, in id hash order, up to ``limits``.

    The sample is independent of partitioning. Null ids and labels are dropped. A document yields
    one example per distinct label. If an id has several texts, the lexicographically first is used.
    """
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    valid_labels = valid_labels.join(
        documents.select("doc_id").distinct(), "doc_id", "semi"
    )
    candidates = (
        valid_labels.orderBy(xxhash64("doc_id"), "doc_id", "label")
        .limit(limits.rows)
        .toArrow()
    )
    ranked_ids = candidates.select(["doc_id"]).append_column(
        "turn", pa.array(np.arange(len(candidates)))
    )

    spark = documents.sparkSession
    texts = documents.select("doc_id", null_to_empty("text").alias("text"))
    with discarding_intermediates(spark):
        texts = texts.join(broadcast(spark.createDataFrame(ranked_ids)), "doc_id")
        texts = texts.groupBy("turn").agg(F.min("text").alias("text"))
        texts = materialize(
            texts.coalesce(spark.sparkContext.defaultParallelism), "sample"
        )
        texts = texts.filter(octet_length("text") <= limits.text_bytes)
        sizes = (
            texts.select("turn", octet_length("text").alias("size"))
            .toArrow()
            .sort_by("turn")
        )
        ranks_in_budget = sizes["turn"].to_numpy()[
            np.cumsum(sizes["size"]) <= limits.text_bytes
        ]
        sampled = (
            texts.filter(col("turn") <= int(ranks_in_budget.max(initial=-1)))
            .toArrow()
            .sort_by("turn")
        )
    doc_ids, sampled_labels = candidates.take(sampled["turn"]).columns
    return Sample(
        doc_ids.combine_chunks(),
        sampled["text"].combine_chunks(),
        sampled_labels.to_numpy(),
    )
