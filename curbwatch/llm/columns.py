"""Column expressions and naming helpers shared by the operators."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    when,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression captured by a lambda for every array element.
    """
    return transform(F.array(value), body)[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute the inclusive prefix scan of an array with an associative ``combine`` function.

    Doubling the stride takes O(n log n) steps; appending to an accumulator copies O(n^2) values.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(acc[i - stride], x))
        )

    def get_levels(array: Column) -> Column:
        return sequence(lit(0), log2(greatest(size(array), lit(1))).cast("int"))

    return let(values, lambda array: aggregate(get_levels(array), array, scan_step))


def slice_utf8(utf8: Column, start: Column, end: Column) -> Column:
    """Slice text by byte offsets, avoiding the scan from the start of a string ``substring``."""
    return substring(utf8, start + 1, end - start).cast("string")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while any(existing.startswith(name) for existing in existing_names):
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, replacing any with the same name."""
    temp_col = unique_column_name(df, "fields")
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.fieldNames()
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )
