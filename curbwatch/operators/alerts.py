"""Alert rules. A row triggers at most one alert, from the highest-priority rule it matches.

Each rule returns a column that holds the alert type for matching rows and null otherwise.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, when

from curbwatch.schemas import INCIDENTS

AlertRule = Callable[[], Column]

# All alert types, in descending order of priority.
ALERT_TYPES = (
    "SENSOR_OFFLINE",
    "SENSOR_MAINTENANCE",
    "WEATHER_EXTREME",
    "TRAFFIC_CRITICAL",
    *INCIDENTS,
)


def sensor_down() -> Column:
    """Return SENSOR_OFFLINE or SENSOR_MAINTENANCE based on ``status``."""
    status = col("status")
    return when(status.isin("OFFLINE", "MAINTENANCE"), concat(lit("SENSOR_"), status))


def weather_extreme() -> Column:
    """Return WEATHER_EXTREME when the ``weather_alert`` flag is set."""
    return when(col("weather_alert") == 1, "WEATHER_EXTREME")


def traffic_critical() -> Column:
    """Return TRAFFIC_CRITICAL when ``traffic_density`` is CRITICAL."""
    return when(is_critical(), "TRAFFIC_CRITICAL")


def road_incident() -> Column:
    """Return ACCIDENT, ROADWORK or JAM based on ``incident_type``."""
    return when(col("incident_type").isin(*INCIDENTS), col("incident_type"))


ALL_RULES = (sensor_down, weather_extreme, traffic_critical, road_incident)
WEATHER_FEED_RULES = (sensor_down, weather_extreme)
TRAFFIC_FEED_RULES = (sensor_down, traffic_critical, road_incident)
ROAD_RULES = (traffic_critical, road_incident)


def is_critical() -> Column:
    """Return whether an event reports critical density; never null."""
    return col("traffic_density").eqNullSafe("CRITICAL")


def is_accident() -> Column:
    """Return whether an event reports an accident; never null."""
    return col("incident_type").eqNullSafe("ACCIDENT")


def matches_any_rule(rules: Sequence[AlertRule]) -> Column:
    """Return whether a row matches any of the ``rules``; never null."""
    return coalesce(*(rule() for rule in rules)).isNotNull()


def generate_alerts(df: DataFrame, rules: Sequence[AlertRule] = ALL_RULES) -> DataFrame:
    """Return batch or streaming rows that match a rule, with ``alert_type`` from the first match."""
    alert_type = coalesce(*(rule() for rule in rules))
    return df.withColumn("alert_type", alert_type).dropna(subset="alert_type")
