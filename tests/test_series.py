"""Tests of order-dependent operators against sequential implementations, across block sizes."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor

from curbwatch.operators import series
from curbwatch.operators.asof import as_of_join
from curbwatch.operators.throttle import throttle
from tests.support import assert_same_rows, physical_plan

BLOCK_SIZES = [1, 7, 1000]


def generate_random_series(seed: int) -> dict[str, list[int]]:
    """Generate sorted dense, sparse and single-point series with duplicate and negative times."""
    rng = random.Random(seed)
    sizes = {"dense": 600, "sparse": 40, "": 12, "single": 1}
    return {
        key: sorted(rng.choices(range(-150, 150), k=size))
        for key, size in sizes.items()
    }


def create_series_df(spark, times_by_key: dict[str, list[int]]):
    rows = [(key, time) for key, times in times_by_key.items() for time in times]
    return spark.createDataFrame(rows, "key string, instant long")


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_consecutive_intervals(spark, block_size):
    data = generate_random_series(1)
    assert_same_rows(
        series.consecutive_intervals(
            create_series_df(spark, data), ["key"], "instant", block_size
        ),
        [
            (key, *pair)
            for key, times in data.items()
            for pair in pairwise(sorted(set(times)))
        ],
    )


@pytest.mark.parametrize("block_size", BLOCK_SIZES)
def test_runs(spark, block_size):
    rng, rows, expected = random.Random(2), [], []
    for key, times in generate_random_series(2).items():
        key_runs = []
        for time in sorted(set(times)):
            value = rng.random() < 0.85
            rows.append((key, time, value, 1))
            if key_runs and key_runs[-1][0] == value and time - key_runs[-1][-1] <= 4:
                key_runs[-1].append(time)
            else:
                key_runs.append([value, time])
        for (value, *run), next_run in pairwise([*key_runs, None]):
            expected.append(
                (key, value, run[0], run[-1], next_run and next_run[1], len(run))
            )
    runs = series.runs(
        spark.createDataFrame(
            rows, "key string, instant long, value boolean, points long"
        ),
        ["key"],
        "instant",
        "value",
        block_size,
        {"points": F.sum},
        max_step=4,
        keep=col("points") >= 3,
    )
    assert_same_rows(runs, [run for run in expected if run[-1] >= 3])


@pytest.mark.parametrize("gap", [1, 6])
def test_sessionize(spark, gap):
    expected = []
    for key, times in generate_random_series(3).items():
        for start in times:
            end = start + start % 4
            if expected and expected[-1][0] == key and start - expected[-1][2] <= gap:
                expected[-1][2] = max(expected[-1][2], end)
            else:
                expected.append([key, start, end])
    intervals = create_series_df(spark, generate_random_series(3)).selectExpr(
        "key", "instant AS start", "instant + pmod(instant, 4) AS end"
    )
    assert_same_rows(series.sessionize(intervals, ["key"], gap), expected)


def test_exact_percentiles(spark):
    data = generate_random_series(4)
    percentiles = (1, 50, 99, 100)
    block = floor(col("instant") / 20)
    histogram = series.cumulative_histogram(
        create_series_df(spark, data), ["key"], "instant", block
    )
    assert_same_rows(
        histogram.groupBy("key").agg(
            *(series.percentile_of("instant", p) for p in percentiles)
        ),
        [
            (key, *(values[math.ceil(p * len(values) / 100) - 1] for p in percentiles))
            for key, values in data.items()
        ],
    )


@pytest.mark.parametrize(("block_size", "tolerance"), [(1, None), (7, 9), (1000, 0)])
def test_as_of_join(spark, block_size, tolerance):
    left_times = generate_random_series(5) | {"unknown": [3]}
    right_times = generate_random_series(6)

    def find_latest_match(key: str, time: int) -> int | None:
        lower_bound = -math.inf if tolerance is None else time - tolerance
        return max(
            (t for t in right_times.get(key, []) if lower_bound <= t <= time),
            default=None,
        )

    timeline = create_series_df(spark, right_times).distinct()
    joined = as_of_join(
        create_series_df(spark, left_times),
        timeline,
        ["key"],
        "instant",
        block_size,
        tolerance,
    )
    assert_same_rows(
        joined.select("key", "instant", "latest.instant"),
        [
            (key, time, find_latest_match(key, time))
            for key, times in left_times.items()
            for time in times
        ],
    )


def expected_throttled_rows(
    times_by_key: dict[str, list[int]], cooldown: int
) -> list[list]:
    emitted = []
    for key, times in times_by_key.items():
        for time in times:
            if (
                not emitted
                or emitted[-1][0] != key
                or time >= emitted[-1][1] + cooldown
            ):
                emitted.append([key, time, 0])
            elif time > emitted[-1][1]:
                emitted[-1][2] += 1
    return emitted


@pytest.mark.parametrize("quiet", [1, 17, 40, 1000])
def test_throttle(spark, quiet):
    data = generate_random_series(7)
    throttled = throttle(create_series_df(spark, data), ["key"], quiet)
    assert_same_rows(throttled.drop("is_new"), expected_throttled_rows(data, quiet))
    assert "Pandas" not in physical_plan(throttled)


def test_throttle_resumes_from_previous_state(spark):
    data = generate_random_series(8) | {"cut between copies": [5, 5, 5, 5]}
    previous = expected_throttled_rows(
        {key: times[: len(times) // 2] for key, times in data.items()}, 40
    )
    state_rows = list({row[0]: row for row in previous}.values())
    resumed = throttle(
        create_series_df(
            spark, {key: times[len(times) // 2 :] for key, times in data.items()}
        ),
        ["key"],
        40,
        spark.createDataFrame(state_rows, "key string, instant long, suppressed long"),
    )
    finalized = [row for row in previous if row not in state_rows]
    assert_same_rows(
        finalized + resumed.drop("is_new").collect(), expected_throttled_rows(data, 40)
    )
