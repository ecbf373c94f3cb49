"""Impute missing or invalid traffic density labels from vehicle counts and speeds."""

from datetime import datetime

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, coalesce, col, get, lit, try_divide, when

from curbwatch.functions.clock import to_epoch_second
from curbwatch.functions.numeric import ordinal_to_label, label_to_ordinal
from curbwatch.operators.joins import join_dimension
from curbwatch.schemas import DENSITIES
from curbwatch.session import small_task_settings
from curbwatch.workspace import materialize

# Each feature is a measure divided by its per-sensor mean.
_FEATURES = {"relative_speed": "avg_speed", "relative_load": "vehicle_count"}
# A Parquet row group is the smallest unit a task can read.
_SMALL_ROW_GROUPS = {"parquet.block.size": str(4 << 20)}


def predict_density(events: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on labelled events before ``cutoff`` and return ``predicted_density`` for the rest.

    ``role`` is TEST for events with a valid label to evaluate against, and FILL otherwise.

    Speed and count are normalised by each sensor's means, because 50 km/h is free flow on a side
    street but congestion on a motorway. Sensors without history use the average of those means.
    A decision tree is fitted on the two ratios with inverse-frequency class weights.
    """
    is_labelled = col("traffic_density").isin(*DENSITIES).eqNullSafe(True)
    is_training = is_labelled & (col("epoch_second") < to_epoch_second(cutoff))
    measures = _FEATURES.values()
    sensor_means = materialize(
        events.filter(is_training)
        .groupBy("sensor_id")
        .agg(*(avg(measure).alias(f"usual_{measure}") for measure in measures)),
        "usual-traffic",
    )
    global_means = sensor_means.agg(
        *(avg(f"usual_{measure}").alias(measure) for measure in measures)
    ).first()

    def ratio_to_mean(measure: str) -> Column:
        mean = coalesce(f"usual_{measure}", lit(global_means[measure]))
        return coalesce(try_divide(measure, mean), lit(0))

    features_df = join_dimension(
        events, sensor_means, ["sensor_id"], "left"
    ).withColumns({name: ratio_to_mean(measure) for name, measure in _FEATURES.items()})
    predictions = _with_prediction(
        features_df.filter(~is_training), training=features_df.filter(is_training)
    )
    return predictions.select(
        "event_id",
        "sensor_id",
        "event_ts",
        "vehicle_count",
        "avg_speed",
        "traffic_density",
        when(is_labelled, "TEST").otherwise("FILL").alias("role"),
        "predicted_density",
    )


def _with_prediction(events: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``predicted_density``, defaulting to the lowest density if ``training`` is empty."""
    label = label_to_ordinal(col("traffic_density"), DENSITIES).alias("label")
    examples = materialize(
        training.select(*_FEATURES, label), "examples", **_SMALL_ROW_GROUPS
    )
    class_counts = dict(examples.groupBy("label").count().collect())
    if not class_counts:
        return events.withColumn("predicted_density", lit(DENSITIES[0]))

    class_weights = lit(
        [1 / class_counts.get(level, 1) for level in range(len(DENSITIES))]
    )
    assembler = VectorAssembler(inputCols=list(_FEATURES), outputCol="features")
    tree = DecisionTreeClassifier(weightCol="weight", maxDepth=6, maxBins=128, seed=0)
    weighted = assembler.transform(
        examples.withColumn("weight", get(class_weights, "label"))
    )
    # Training caches each partition as one block, at about eight times its size on disk.
    with small_task_settings(examples):
        model = tree.fit(weighted)
    density = ordinal_to_label(col("prediction").cast("int"), DENSITIES)
    return model.transform(assembler.transform(events)).withColumn(
        "predicted_density", density
    )
