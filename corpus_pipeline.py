"""Pipeline that filters, deduplicates, cleans and packs raw documents into training sequences."""

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from curbwatch.llm import stages
from curbwatch.llm.corpus import Corpus
from curbwatch.workspace import (
    discarding_intermediates,
    exists,
    intermediate_folder,
    new_folder,
    publish_folder,
)

STAGES = [
    ("quality_classifier", stages.drop_junk),
    ("simhash_near_dedup", stages.drop_near_copies),
    ("benchmark_decontamination", stages.cut_benchmark_passages),
    ("secret_scans", stages.mask_secrets),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply the ``STAGES`` to the documents of the corpus in ``sf_dir``.

    Each stage writes its result as Parquet for the next stage to read, and its intermediate tables
    are deleted once the write completes. Only the final result is retained in the shared folder.

    If ``output`` is set, every result is checkpointed there under its stage name instead, and an
    interrupted run resumes after its last completed stage. Use a new folder if the corpus changes.
    """
    docs = Corpus(spark, sf_dir).documents
    with discarding_intermediates(spark):
        for name, stage in STAGES:
            make_shared_path = (
                new_folder if name == STAGES[-1][0] else intermediate_folder
            )
            result_path = (
                f"{output}/{name}" if output else make_shared_path(spark, name)
            )
            if not exists(spark, result_path):
                staging_path = (
                    f"{output}/_{name}-{uuid4().hex}" if output else result_path
                )
                with discarding_intermediates(spark):
                    stage(spark, docs, sf_dir).write.parquet(staging_path)
                if output:
                    publish_folder(spark, staging_path, result_path)
            docs = spark.read.parquet(result_path)
    return docs
