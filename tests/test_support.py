"""Tests that `assert_matches_sql`, which most tests depend on, detects small differences."""

import pytest

from tests.support import assert_matches_sql

SQL = "SELECT name, value::DOUBLE AS value FROM (VALUES ('a', 0.3), ('a', 0.3)) t(name, value)"
SCHEMA = "name string, value double"


def test_floating_point_error_is_tolerated(spark, empty_dir):
    df = spark.createDataFrame([("a", 0.3), ("a", 0.1 + 0.2)], SCHEMA)
    assert assert_matches_sql(df, SQL, empty_dir) == 2


@pytest.mark.parametrize(
    "others", [[], [("a", 0.3)] * 2, [("a", 0.300001)], [("a", None)], [("a ", 0.3)]]
)
def test_row_count_or_value_mismatch_fails(spark, empty_dir, others):
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spark.createDataFrame([("a", 0.3), *others], SCHEMA), SQL, empty_dir
        )
