"""Test column expressions against Python reference code. All malformed inputs are synthetic."""

import calendar
import math
import random
import re
from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from curbwatch.functions import clock, geo, linalg
from curbwatch.functions.metrics import UNKNOWN_METRICS, WEEKDAYS, with_reading_metrics
from tests.made_up import reading, sensor
from tests.support import assert_same_rows

NAN, INF = float("nan"), float("inf")

EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "20240310023000",
    "20241103013000",
    "20240229235959",
    "20230229120000",
    "19000229060000",
    "20240431120000",
    "20240310240000",
    "20240310235960",
    "00000101000000",
    "00010101000000",
    "15821010120000",
    "99991231235959",
    "20240310",
    "2024031099",
    "20240310-1",
    "20240310-0",
    "+024+3+1+8",
    "20240310101500\n",
    " 20240310101500",
    "２０２４０３１０１０１５００",
]


def generate_timestamp_strings() -> list[str | None]:
    """Return the edge cases plus random timestamps with up to two characters mutated."""
    rng = random.Random(1)

    def generate_mutated_timestamp() -> str:
        timestamp = datetime(1999, 1, 1) + timedelta(seconds=rng.randrange(10**9))
        characters = list(f"{timestamp:%Y%m%d%H%M%S}")
        for _ in range(rng.randrange(3)):
            characters[rng.randrange(14)] = rng.choice([*"01236+-. x", ""])
        return "".join(characters)

    return EDGE_CASE_TIMESTAMPS + [generate_mutated_timestamp() for _ in range(3000)]


def parse_timestamp_or_none(text: str | None) -> datetime | None:
    match = re.fullmatch(r"([0-9]{4})" + r"([0-9]{2})" * 5, text or "")
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def expected_hot_reading_metrics(text: str | None) -> tuple:
    parts = [
        (text or "")[start:end] for start, end in ((0, 4), (4, 6), (6, 8), (8, 10))
    ]
    if len(parts[-1]) == 2 and all(
        re.fullmatch(r"[+-]?[0-9]+", part) for part in parts
    ):
        year, month, day, hour = map(int, parts)
        if year >= 1 and 1 <= month <= 12 and 1 <= day <= 31:
            day = min(day, calendar.monthrange(year, month)[1])
            time_slot = {0: "Night", 1: "Morning", 2: "Afternoon"}.get(
                hour // 6, "Evening"
            )
            is_peak_hour = 7 <= hour <= 9 or 17 <= hour <= 19
            return (
                time_slot,
                int(is_peak_hour),
                1,
                WEEKDAYS[date(year, month, day).weekday()],
            )
    return "Unknown", 0, 0, "Unknown"


def test_parses_only_valid_fourteen_digit_timestamps(city):
    weather = city(
        weather_readings=[
            reading(timestamp=text) for text in generate_timestamp_strings()
        ]
    ).weather
    cases = [
        (text, parse_timestamp_or_none(text)) for text in generate_timestamp_strings()
    ]
    assert_same_rows(
        clock.with_event_time(weather).select("timestamp", "event_ts", "date"),
        [(text, ts, ts and ts.date().isoformat()) for text, ts in cases],
    )


def test_metrics_use_only_first_ten_timestamp_characters(city):
    rows = [
        reading(timestamp=text, temperature=40.0)
        for text in generate_timestamp_strings()
    ]
    metrics_df = with_reading_metrics(city(weather_readings=rows).weather)
    assert_same_rows(
        metrics_df.select("timestamp", *UNKNOWN_METRICS),
        [
            (text, *expected_hot_reading_metrics(text))
            for text in generate_timestamp_strings()
        ],
    )


def test_extreme_weather_thresholds_are_exclusive(city):
    cases = [
        (0.0, 50.0, 0),
        (35.0, None, 0),
        (NAN, NAN, 0),
        (None, None, 0),
        (-0.1, NAN, 1),
        (35.1, None, 1),
        (NAN, 50.1, 1),
        (None, INF, 1),
    ]
    rows = [
        reading(temperature=temperature, wind_speed=wind)
        for temperature, wind, _ in cases
    ]
    metrics_df = with_reading_metrics(city(weather_readings=rows).weather)
    assert_same_rows(
        metrics_df.select("temperature", "wind_speed", "weather_alert"), cases
    )


def test_parses_only_valid_installation_dates(city):
    invalid_dates = [
        None,
        "",
        "20230229",
        "2023051",
        "20230517 ",
        "00000101",
        "+0230517",
        "2023-5-1",
    ]
    cases = [("20240229", date(2024, 2, 29)), *((text, None) for text in invalid_dates)]
    sensors = city(
        sensors=[sensor(installation_date=text) for text, _ in cases]
    ).sensors
    parsed_df = clock.with_installation_dt(sensors)
    assert_same_rows(parsed_df.select("installation_date", "installation_dt"), cases)


def test_wall_clock_arithmetic_is_exact_and_ignores_daylight_saving(city):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 1),
        datetime(1969, 12, 31, 23, 59, 59, 500_000),
        datetime(9999, 12, 31, 23, 59, 59, 999_999),
    ]
    weather = city(
        weather_readings=[reading(received_at=ts) for ts in timestamps]
    ).weather
    received_at = col("received_at")
    seconds = clock.epoch_second(received_at)
    assert_same_rows(
        weather.select(
            clock.from_epoch_micros(clock.epoch_micros(received_at)),
            seconds,
            clock.date_from_epoch_second(seconds),
            clock.hour_of_day(clock.floor_div(seconds, clock.HOUR)),
        ),
        [(ts, clock.to_epoch_second(ts), ts.date(), ts.hour) for ts in timestamps],
    )


@pytest.mark.parametrize(
    ("places", "degrees"),
    [((0, 179.5, 0, -179.5), 1), ((90, 10, 90, -170), 0), ((48, 11, -48, -169), 180)],
)
def test_great_circle_distance_handles_antimeridian_pole_and_antipode(
    spark, places, degrees
):
    (distance_m,) = spark.range(1).select(geo.great_circle_m(*map(lit, places))).first()
    assert distance_m == pytest.approx(
        math.radians(degrees) * geo.EARTH_RADIUS_M, abs=0.5
    )


def test_solves_a_symmetric_system_per_row(spark):
    factors = np.random.default_rng(3).normal(size=(4, 6))
    matrix = factors @ factors.T
    vector = [1.0, -2.0, 0.0, 7.0]
    lower_triangle = [
        [lit(entry) for entry in row[: i + 1]] for i, row in enumerate(matrix.tolist())
    ]
    cholesky_df = linalg.with_cholesky(spark.range(1), lower_triangle)
    solution_df = linalg.with_solution(cholesky_df, [*map(lit, vector)], list("abcd"))
    assert list(solution_df.select(*"abcd").first()) == pytest.approx(
        np.linalg.solve(matrix, vector)
    )
