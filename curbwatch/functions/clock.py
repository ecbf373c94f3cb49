"""Wall-clock timestamp helpers that are independent of the session time zone.

Devices report local time without a time zone. Spark's ``to_timestamp``, ``date_trunc``,
``date_format`` and ``timestampdiff`` convert through the session time zone, which shifts times that
fall into a daylight-saving gap. Timestamps therefore use ``timestamp_ntz``, and arithmetic uses
offsets from the wall-clock epoch, 1970-01-01 00:00.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    when,
)

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS = 1_000_000

EPOCH = datetime(1970, 1, 1)

_SECOND_INTERVAL = "INTERVAL '1' SECOND"
_MICROSECOND_INTERVAL = "INTERVAL '0.000001' SECOND"

# Matches yyyyMMddHHmmss, excluding year 0 and second 60, both of which Spark would accept.
_DEVICE_TIMESTAMP_PATTERN = r"\A(?!0000)\d{12}[0-5]\d\z"
# Extracting fields with integer arithmetic is about twice as fast as Spark's pattern parser.
_PARSE_TIMESTAMP_SQL = """
    try_make_timestamp_ntz(
        _digits div 10000000000, _digits div 100000000 % 100, _digits div 1000000 % 100,
        _digits div 10000 % 100, _digits div 100 % 100, int(_digits % 100))
"""


def timestamp_ntz_literal(dt: datetime) -> Column:
    """Convert a Python datetime to a ``timestamp_ntz`` literal."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def to_epoch_second(dt: datetime) -> int:
    """Convert a Python datetime to whole wall-clock epoch seconds."""
    return (dt - EPOCH) // timedelta(seconds=1)


def from_epoch_second(seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + seconds * expr(_SECOND_INTERVAL)


def from_epoch_hour(hours: Column) -> Column:
    """Convert wall-clock epoch hours to the ``timestamp_ntz`` at the start of the hour."""
    return from_epoch_second(hours.cast("long") * HOUR)


def from_epoch_micros(micros: Column) -> Column:
    """Convert wall-clock epoch microseconds to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + micros * expr(_MICROSECOND_INTERVAL)


def epoch_micros(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock epoch microseconds without losing precision."""
    return call_function(
        "div", timestamp - timestamp_ntz_literal(EPOCH), expr(_MICROSECOND_INTERVAL)
    )


def epoch_second(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to wall-clock epoch seconds, rounding down."""
    return floor_div(epoch_micros(timestamp), MICROS)


def floor_div(value: Column, divisor: int) -> Column:
    """Divide integers, rounding towards negative infinity. Exact for every 64-bit value."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def date_from_epoch_second(seconds: Column) -> Column:
    """Convert wall-clock epoch seconds to a date."""
    return date_from_unix_date(floor_div(seconds, DAY).cast("int"))


def hour_of_day(epoch_hour: Column) -> Column:
    """Return the hour of day (0-23) for an epoch hour."""
    return pmod(epoch_hour, lit(24)).cast("int")


def format_iso_date(date_str: Column) -> Column:
    """Reformat a string's yyyyMMdd prefix as yyyy-MM-dd."""
    return concat_ws(
        "-", date_str.substr(1, 4), date_str.substr(5, 2), date_str.substr(7, 2)
    )


def parse_compact_date(date_str: Column) -> Column:
    """Parse an eight-digit yyyyMMdd string as a date, returning null if it is invalid."""
    return when(
        date_str.rlike(r"\A(?!0000)\d{8}\z"), format_iso_date(date_str).try_cast("date")
    )


def with_event_ts(df: DataFrame) -> DataFrame:
    """Add ``event_ts``, parsed from a 14-digit yyyyMMddHHmmss ``timestamp``, or null if invalid."""
    raw_ts = col("timestamp")
    return (
        df.withColumn(
            "_digits",
            when(raw_ts.rlike(_DEVICE_TIMESTAMP_PATTERN), raw_ts.try_cast("long")),
        )
        # Exploding a one-element array stops Catalyst from inlining the parse into later filters.
        .withColumn("event_ts", expr(f"explode(array({_PARSE_TIMESTAMP_SQL}))")).drop(
            "_digits"
        )
    )


def with_event_time(df: DataFrame) -> DataFrame:
    """Add ``event_ts`` and a yyyy-MM-dd ``date`` string; both are null for invalid timestamps."""
    is_valid = col("event_ts").isNotNull()
    return with_event_ts(df).withColumn(
        "date", when(is_valid, format_iso_date(col("timestamp")))
    )


def with_installation_dt(sensors: DataFrame) -> DataFrame:
    """Add ``installation_dt``, parsed from ``installation_date``."""
    return sensors.withColumn(
        "installation_dt", parse_compact_date(col("installation_date"))
    )
