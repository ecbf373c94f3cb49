"""Solve small symmetric linear systems, one per row, in generated code without leaving the JVM.

Each intermediate value is stored in its own column to keep expression trees small.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, sqrt, try_divide


def _factor_column_name(i: int, j: int) -> str:
    return f"cholesky_{i}_{j}"


def factor_column_names(size: int) -> list[str]:
    """Return the names of the columns added by ``with_cholesky``."""
    return [_factor_column_name(i, j) for i in range(size) for j in range(i + 1)]


def with_cholesky(
    df: DataFrame, lower_triangle: Sequence[Sequence[Column]]
) -> DataFrame:
    """Add the Cholesky factor L of a positive definite matrix, given its lower triangle."""
    for i, entries in enumerate(lower_triangle):
        for j, entry in enumerate(entries):
            residual = entry - sum(
                col(_factor_column_name(i, k)) * col(_factor_column_name(j, k))
                for k in range(j)
            )
            value = (
                sqrt(residual)
                if i == j
                else try_divide(residual, _factor_column_name(j, j))
            )
            df = df.withColumn(_factor_column_name(i, j), value)
    return df


def with_whitened_vector(
    df: DataFrame, vector: Sequence[Column], output_cols: Sequence[str]
) -> DataFrame:
    """Solve L y = ``vector`` and add y as ``output_cols``. Its norm is the Mahalanobis distance."""
    for i, name in enumerate(output_cols):
        residual = vector[i] - sum(
            col(_factor_column_name(i, k)) * col(output_cols[k]) for k in range(i)
        )
        df = df.withColumn(name, try_divide(residual, _factor_column_name(i, i)))
    return df


def with_solution(
    df: DataFrame, vector: Sequence[Column], output_cols: Sequence[str]
) -> DataFrame:
    """Solve the factored system L L^T x = ``vector`` and add x as ``output_cols``."""
    df = with_whitened_vector(df, vector, output_cols)
    for i in reversed(range(len(output_cols))):
        solved_sum = sum(
            col(_factor_column_name(k, i)) * col(output_cols[k])
            for k in range(i + 1, len(output_cols))
        )
        df = df.withColumn(
            output_cols[i],
            try_divide(col(output_cols[i]) - solved_sum, _factor_column_name(i, i)),
        )
    return df
