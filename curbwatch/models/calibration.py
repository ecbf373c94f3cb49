"""Estimate each sensor's constant temperature bias relative to the other sensors in its zone.

Temperature is modelled as a level per zone-hour plus a bias per sensor, minimising the squared
errors plus the squared biases. Given the levels, a sensor's optimal bias is its summed error
divided by (reading count + 1). Substituting that leaves one linear system per zone, with one
unknown per hour regardless of the number of sensors.

The systems are solved in parallel with matrix-free conjugate gradients. Each iteration needs one
matrix-vector product, computed in a single pass over the sensor-hour counts that shuffles only
zone-hour sums. Once a zone converges, it is excluded from further iterations.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit

from curbwatch.functions.numeric import ratio_of_sums
from curbwatch.operators.joins import join_group_aggregates
from curbwatch.session import cached, task_slots
from curbwatch.workspace import (
    discarding_intermediates,
    intermediate_folder,
    materialize,
)

_ZONE_HOUR = ["zone_id", "epoch_hour"]


def estimate_sensor_biases(
    readings: DataFrame,
    sensor_zones: DataFrame,
    tolerance: float = 0.01,
    max_iterations: int = 1000,
) -> DataFrame:
    """Estimate each sensor's ``bias`` in degrees, provably within ``tolerance`` of the optimum.

    Solver state is materialized after each iteration, so losing an executor costs one iteration.
    These intermediates are deleted at the end.
    """
    spark = readings.sparkSession
    output_path = intermediate_folder(spark, "biases")
    # Centring the biases afterwards can double their error.
    has_converged = col("error_bound") <= tolerance / 2
    with discarding_intermediates(spark), cached(
        _aggregate_sensor_hours(readings, sensor_zones)
    ) as sensor_hours:
        states = [materialize(_initial_solver_state(sensor_hours), "levels")]
        while not (unconverged := states[-1].filter(~has_converged)).isEmpty():
            if len(states) > max_iterations:
                raise RuntimeError(
                    f"the biases did not settle within {max_iterations} steps"
                )
            states.append(
                materialize(_line_search_step(sensor_hours, unconverged), "levels")
            )
        converged = reduce(DataFrame.unionByName, states).filter(has_converged)
        biases = _estimate_biases(
            sensor_hours, converged.select(*_ZONE_HOUR, "count", "level")
        )
        biases.write.parquet(output_path)
    return _centre_biases(spark.read.schema(biases.schema).parquet(output_path))


def _aggregate_sensor_hours(readings: DataFrame, sensor_zones: DataFrame) -> DataFrame:
    """Return the count (``weight``) and mean temperature per sensor-hour, partitioned by sensor."""
    return (
        readings.groupBy("sensor_id", "epoch_hour")
        .agg(count("*").alias("weight"), avg("temperature").alias("temperature"))
        .repartition(task_slots(readings.sparkSession), "sensor_id")
        .join(sensor_zones, "sensor_id")
        .withColumn("readings", F.sum("weight").over(Window.partitionBy("sensor_id")))
    )


def _initial_solver_state(sensor_hours: DataFrame) -> DataFrame:
    """Build the solver state, one row per zone-hour, with each level set to the hourly mean."""
    weight = col("weight")
    means = sensor_hours.groupBy(*_ZONE_HOUR).agg(
        count("*").alias("count"),
        F.sum(weight).alias("hour_weight"),
        F.max(weight).alias("heaviest"),
        F.sum(weight / (col("readings") + 1)).alias("row_sum"),
        ratio_of_sums(weight * col("temperature"), weight).alias("level"),
    )
    state = _with_bias_adjusted_error(
        sensor_hours, materialize(means, "levels"), _error(), "residual"
    )
    return _with_next_direction(
        state.withColumns({"direction": lit(0.0), "energy": lit(1.0)})
    )


def _line_search_step(sensor_hours: DataFrame, state: DataFrame) -> DataFrame:
    """Update each zone's levels with an exact line search along ``direction``."""
    direction = col("direction")
    matvec = col("image")
    step_size = col("energy") / _zone_total(direction * matvec)
    updated = _with_bias_adjusted_error(
        sensor_hours, state, direction, "image"
    ).withColumns(
        {
            "level": col("level") + step_size * direction,
            "residual": col("residual") - step_size * matvec,
        }
    )
    return _with_next_direction(updated.drop("image"))


def _with_bias_adjusted_error(
    sensor_hours: DataFrame, state: DataFrame, error: Column, output_col: str
) -> DataFrame:
    """Add each zone-hour's weighted sum of ``error``, net of the optimal biases, to ``state``."""
    weight = col("weight")
    bias = F.sum(weight * error).over(Window.partitionBy("sensor_id")) / (
        col("readings") + 1
    )
    value_cols = [
        column for column in [*state.columns, output_col] if column not in _ZONE_HOUR
    ]
    return (
        join_group_aggregates(sensor_hours, state, _ZONE_HOUR)
        .select(*_ZONE_HOUR, (weight * (error - bias)).alias(output_col))
        .unionByName(state, allowMissingColumns=True)
        .groupBy(*_ZONE_HOUR)
        .sum(*value_cols)
        .toDF(*_ZONE_HOUR, *value_cols)
    )


def _with_next_direction(state: DataFrame) -> DataFrame:
    """Update ``direction`` from the preconditioned residual and recompute ``error_bound``.

    Raising all levels and lowering all biases equally barely changes the errors, which slows
    convergence. The preconditioner therefore solves for that common shift directly.

    The normal equations of the biases have no positive off-diagonal entries, and each row sums to
    1. The error of any bias is therefore bounded by their largest residual, where a sensor's
    residual is its share of the residuals of the hours it reported in.
    """
    residual = col("residual")
    preconditioned = col("guess")
    mean_residual = residual / col("hour_weight")
    squared_norm = _zone_total(residual * preconditioned)
    return (
        state.withColumn(
            "guess", mean_residual + _zone_total(residual) / _zone_total("row_sum")
        )
        .withColumns(
            {
                "direction": preconditioned
                + squared_norm / col("energy") * col("direction"),
                "energy": squared_norm,
                "error_bound": _zone_total(F.abs(mean_residual) * col("heaviest")),
            }
        )
        .drop("guess")
    )


def _estimate_biases(sensor_hours: DataFrame, levels: DataFrame) -> DataFrame:
    return (
        join_group_aggregates(sensor_hours, levels, _ZONE_HOUR)
        .groupBy("sensor_id", "zone_id", "readings")
        .agg((F.sum(col("weight") * _error()) / (col("readings") + 1)).alias("bias"))
    )


def _centre_biases(biases: DataFrame) -> DataFrame:
    """Centre each zone's biases so that they sum to 0, as they do in the exact solution."""
    zone_means = biases.groupBy("zone_id").agg(
        count("*").alias("count"), avg("bias").alias("mean")
    )
    return join_group_aggregates(biases, zone_means, ["zone_id"]).select(
        "sensor_id", "zone_id", "readings", (col("bias") - col("mean")).alias("bias")
    )


def _error() -> Column:
    return col("temperature") - col("level")


def _zone_total(value: Column | str) -> Column:
    return F.sum(value).over(Window.partitionBy("zone_id"))
