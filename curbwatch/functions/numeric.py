"""Small numeric helpers shared by the jobs."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, get, lit, try_divide, when


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def sum_or_zero(value: Column | str) -> Column:
    """Sum a column, returning 0 when it has no non-null values."""
    return coalesce(F.sum(value), lit(0))


def ratio_of_sums(numerator: Column | str, denominator: Column | str) -> Column:
    """Compute a mean from partial sums and counts, returning null when the total count is 0."""
    return try_divide(F.sum(numerator), F.sum(denominator))


def label_to_ordinal(label: Column, labels: Sequence[str]) -> Column:
    """Return the zero-based index of ``label`` in ``labels``, or null if it is not found."""
    return coalesce(
        *(when(label == name, ordinal) for ordinal, name in enumerate(labels))
    )


def ordinal_to_label(ordinal: Column, labels: Sequence[str]) -> Column:
    """Return the label at the zero-based index ``ordinal`` in ``labels``."""
    return get(array(*map(lit, labels)), ordinal)
