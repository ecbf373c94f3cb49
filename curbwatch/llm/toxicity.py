"""Toxicity scores from a convolutional classifier, with a flagging threshold for each language."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from curbwatch.llm.columns import null_to_empty
from curbwatch.llm.sampling import SampleLimits, sample_labelled_documents
from curbwatch.llm.text_cnn import TextCNN
from curbwatch.llm.texts import TextBatch
from curbwatch.operators.joins import join_dimension
from curbwatch.workspace import materialize

DEFAULT_THRESHOLD = 0.5

# One fold of the labelled documents is held out from training for threshold calibration.
_CALIBRATION_FOLDS = 8
_THRESHOLD_STEPS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """A trained ``network`` and its held-out labels, ``unseen`` (``doc_id``, ``label``)."""

    network: TextCNN
    unseen: DataFrame


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, limits: SampleLimits = SampleLimits()
) -> ToxicityModel:
    """Train a text-only classifier, with ``toxic`` = 1 in ``labels`` as the positive class.

    Training uses a sample capped by ``limits``; see ``sample_labelled_documents``. Null labels are
    ignored, and a document with conflicting labels is treated as toxic.
    """
    doc_labels = labels.select(
        "doc_id", (col("toxic").cast("int") == 1).alias("label")
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    is_holdout = pmod(xxhash64(lit("calibration"), "doc_id"), _CALIBRATION_FOLDS) == 0
    sample = sample_labelled_documents(
        documents, doc_labels.filter(~is_holdout), limits
    )
    train_ids = documents.sparkSession.createDataFrame(
        pa.table({"doc_id": sample.doc_ids})
    )
    holdout_labels = doc_labels.join(broadcast(train_ids), "doc_id", "anti")
    return ToxicityModel(TextCNN.fit(sample.texts, sample.labels), holdout_labels)


def toxicity_score(text: Column | str, network: TextCNN) -> Column:
    """Score the full text from 0 to 1, treating null as an empty string."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [network.scores(chunk) for chunk in TextBatch.of(texts).chunks()]
            )
        )

    return score(null_to_empty(text))


def flag_toxic(
    documents: DataFrame, model: ToxicityModel, min_examples: int = 10
) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``score``, ``threshold`` and ``flagged`` for each row.

    Thresholds come from ``calibrate_thresholds`` on all labelled documents not used in training;
    languages with too few examples use the default. A null language is its own group, duplicate
    rows are preserved, and other columns are ignored. Texts are read once and never shuffled.
    """
    score = toxicity_score("text", model.network).alias("score")
    scored = materialize(documents.select("doc_id", "lang", score), "toxicity")
    thresholds = calibrate_thresholds(scored.join(model.unseen, "doc_id"), min_examples)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = struct("lang").alias("language")
    lookup_df = thresholds.select(join_key, "threshold")
    threshold = coalesce("threshold", lit(DEFAULT_THRESHOLD))
    return join_dimension(
        scored.select("*", join_key), lookup_df, ["language"], "left"
    ).select(
        *scored.columns,
        threshold.alias("threshold"),
        (col("score") >= threshold).alias("flagged"),
    )


def calibrate_thresholds(examples: DataFrame, min_examples: int) -> DataFrame:
    """Find the ``threshold`` on ``score`` that maximises F1 for the boolean ``label``, per ``lang``.

    Thresholds are multiples of 0.01, and ties go to the one nearest the default. Only languages
    with at least ``min_examples`` of each class are returned. The search runs on a score histogram.
    """
    score_bin = least(floor(col("score") * _THRESHOLD_STEPS), lit(_THRESHOLD_STEPS - 1))
    histogram = examples.groupBy("lang", score_bin.alias("step")).agg(
        count_if("label").alias("toxic"), count_if(~col("label")).alias("clean")
    )
    candidates = explode(sequence(lit(1), lit(_THRESHOLD_STEPS - 1)))
    is_flagged = (col("step") >= col("candidate")).cast("int")
    confusion_counts = (
        histogram.withColumn("candidate", candidates)
        .groupBy("lang", "candidate")
        .agg(
            F.sum(is_flagged * col("toxic")).alias("caught"),
            F.sum(is_flagged * (col("toxic") + col("clean"))).alias("flagged"),
            F.sum("toxic").alias("toxic"),
            F.sum("clean").alias("clean"),
        )
        .filter(least("toxic", "clean") >= max(min_examples, 1))
    )
    threshold = col("candidate") / _THRESHOLD_STEPS
    f1 = 2 * col("caught") / (col("flagged") + col("toxic"))
    sort_key = struct(f1, -F.abs(threshold - DEFAULT_THRESHOLD), threshold)
    return confusion_counts.groupBy("lang").agg(
        max_by(threshold, sort_key).alias("threshold")
    )
