"""Time slots, peak hours, weekdays and extreme weather, as built-in expressions."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    floor,
    isnan,
    last_day,
    least,
    lit,
    make_date,
    weekday,
    when,
)

from curbwatch.functions.numeric import ordinal_to_label

# The four six-hour slots of a day, from midnight.
TIME_SLOTS = ("Night", "Morning", "Afternoon", "Evening")
# The morning and evening rush hours.
PEAK_HOURS = (7, 8, 9, 17, 18, 19)
WEEKDAYS = (
    "MONDAY",
    "TUESDAY",
    "WEDNESDAY",
    "THURSDAY",
    "FRIDAY",
    "SATURDAY",
    "SUNDAY",
)

# Weather is extreme strictly beyond these limits, in degrees Celsius and km/h.
FROST_BELOW = 0
HEAT_ABOVE = 35
WIND_ABOVE = 50

# The metrics of a row whose timestamp is missing or unusable.
UNKNOWN_METRICS = {
    "time_slot": "Unknown",
    "is_peak_hour": 0,
    "weather_alert": 0,
    "day_of_week": "Unknown",
}

# Metrics need only yyyyMMddHH. Each piece may spend its first character on a sign.
_TIMESTAMP_PREFIX_PATTERN = r"""(?x) \A
    (?![0+]000) [\d+]\d{3}          # year, from 1
    (?:[0+][1-9]|1[0-2])            # month
    (?:[0+][1-9]|[12]\d|3[01])      # day, whatever the month's length
    [\d+-]\d                        # hour, any integer
"""


def time_slot(hour: Column) -> Column:
    """The slot of an hour; hours outside the day count as the last slot."""
    return coalesce(
        ordinal_to_label(floor(hour / 6).cast("int"), TIME_SLOTS), lit(TIME_SLOTS[-1])
    )


def is_peak(hour: Column) -> Column:
    """Whether an hour of the day is a rush hour."""
    return hour.isin(*PEAK_HOURS)


def weekday_name(day: Column) -> Column:
    """The upper-case English weekday of a date, whatever the locale."""
    return ordinal_to_label(weekday(day), WEEKDAYS)


def extreme_weather_conditions() -> dict[str, Column]:
    """The condition of each kind of extreme weather. Null and NaN meet none."""
    temperature = col("temperature")
    wind = col("wind_speed")
    return {
        "FROST": temperature < FROST_BELOW,
        "HEAT": (temperature > HEAT_ABOVE) & ~isnan(temperature),
        "WIND": (wind > WIND_ABOVE) & ~isnan(wind),
    }


def is_extreme_weather() -> Column:
    """Whether a reading shows frost, heat or strong wind; may be null instead of false."""
    return reduce(or_, extreme_weather_conditions().values())


def with_reading_metrics(readings: DataFrame) -> DataFrame:
    """Add ``time_slot``, ``is_peak_hour``, ``weather_alert`` and ``day_of_week``.

    These are more forgiving than ``event_ts``: they look only at the first ten characters of
    ``timestamp``, and take a day beyond the month's end as its last day. Where even that fails the
    row gets ``UNKNOWN_METRICS``, so extreme weather without a usable time raises no flag.
    """
    text, hour = col("timestamp"), col("_hour")

    def piece(start: int, length: int) -> Column:
        return text.substr(start, length).try_cast("int")

    month_start = make_date(piece(1, 4), piece(5, 2), lit(1))
    day = least(date_add(month_start, piece(7, 2) - 1), last_day(month_start))
    known = {
        "time_slot": time_slot(hour),
        "is_peak_hour": is_peak(hour).cast("int"),
        "weather_alert": is_extreme_weather().eqNullSafe(True).cast("int"),
        "day_of_week": weekday_name(day),
    }
    metrics = {
        name: when(hour.isNotNull(), known[name]).otherwise(unknown)
        for name, unknown in UNKNOWN_METRICS.items()
    }
    return (
        readings.withColumn(
            "_hour", when(text.rlike(_TIMESTAMP_PREFIX_PATTERN), piece(9, 2))
        )
        .withColumns(metrics)
        .drop("_hour")
    )
