"""Validation rules for each feed, one per column.

Null fails every rule. NaN fails every bounded range check, but passes the pressure and area lower
bounds because Spark orders it above all numbers. Those two rules allow NaN explicitly: Parquet
statistics exclude NaN, so pushing down a bare ``>`` could skip row groups that contain it.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, isnan, when

from curbwatch.schemas import STATUSES

Rules = dict[str, Column]


def sensor_rules() -> Rules:
    """Return rules requiring valid coordinates and a known status."""
    return {
        "latitude": col("latitude").between(-90, 90),
        "longitude": col("longitude").between(-180, 180),
        "status": col("status").isin(*STATUSES),
    }


def weather_rules() -> Rules:
    """Return rules requiring plausible temperature (Celsius), humidity (%) and pressure (hPa)."""
    return {
        "temperature": col("temperature").between(-50, 60),
        "humidity": col("humidity").between(0, 100),
        "pressure": (col("pressure") > 800) | isnan("pressure"),
    }


def traffic_rules() -> Rules:
    """Return rules requiring a non-negative vehicle count and a plausible speed in km/h."""
    return {
        "vehicle_count": col("vehicle_count") >= 0,
        "avg_speed": col("avg_speed").between(0, 200),
    }


def zone_rules() -> Rules:
    """Return rules requiring a non-negative population and a positive area."""
    return {
        "population": col("population") >= 0,
        "area_km2": (col("area_km2") > 0) | isnan("area_km2"),
    }


def passes_all_rules(rules: Rules) -> Column:
    """Return whether a row passes all rules.

    Intended for filters: it supports predicate pushdown, and may be null instead of false.
    """
    return reduce(and_, rules.values())


def fails_any_rule(rules: Rules) -> Column:
    """Return whether a row fails at least one rule. The result is never null."""
    return ~passes_all_rules(rules).eqNullSafe(True)


def invalid_column_names(rules: Rules) -> Column:
    """Return the comma-separated names of the columns that fail validation."""
    names = (when(~rule.eqNullSafe(True), name) for name, rule in rules.items())
    return concat_ws(",", *names)
