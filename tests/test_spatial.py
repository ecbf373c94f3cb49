"""Tests comparing proximity searches with brute-force results on dense and edge-case locations."""

import math
import random
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from curbwatch.operators import spatial
from curbwatch.operators.components import connected_components
from tests.support import assert_same_rows, list_scratch_tables

SCHEMA = "sensor_id string, latitude double, longitude double, weight long"
RADIUS_M = 300


@pytest.fixture(scope="module")
def places() -> list[tuple]:
    """Generate sparse, dense, coincident, chained, polar and antimeridian points."""
    rng = random.Random(11)
    coords = [(48 + rng.random() * 0.03, 11 + rng.random() * 0.05) for _ in range(120)]
    coords += [
        (48.01 + rng.random() * 2e-4, 11.01 + rng.random() * 2e-4) for _ in range(60)
    ]
    coords += [(0.0, 0.0)] * 30
    coords += [(50 + 0.00269 * step, 8.0) for step in range(60)]
    coords += [(90 - rng.random() * 0.004, rng.uniform(-180, 180)) for _ in range(10)]
    coords += [
        (-10.0, longitude) for longitude in (179.998, 180.0, -180.0, -179.998, -179.99)
    ]
    rng.shuffle(coords)
    return [
        (f"p{i:03}", *coord, rng.choice([1, 1, 2])) for i, coord in enumerate(coords)
    ]


def great_circle_distance_m(a: tuple, b: tuple) -> float:
    def to_unit_vector(point: tuple) -> tuple:
        lat, lon = map(math.radians, point[1:3])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        2 * 6_371_000 * math.asin(math.dist(to_unit_vector(a), to_unit_vector(b)) / 2)
    )


def expected_clusters(points: list[tuple]) -> dict[str, set[str]]:
    clusters = {point[0]: {point[0]} for point in points}
    for a in points:
        for b in points:
            if b[0] not in clusters[a[0]] and great_circle_distance_m(a, b) <= RADIUS_M:
                merged = clusters[a[0]] | clusters[b[0]]
                clusters.update(dict.fromkeys(merged, merged))
    return clusters


def test_nearest_points(spark, places):
    query_points = [*places[::2], ("remote", -60.0, 70.0, 1)]
    candidates = places[1::2]
    expected = [
        (a[0], *min((round(great_circle_distance_m(a, b)), b[0]) for b in candidates))
        for a in query_points
    ]
    nearest_df = spatial.find_nearest_points(
        spark.createDataFrame(query_points, SCHEMA),
        spark.createDataFrame(candidates, SCHEMA),
    )
    assert_same_rows(
        nearest_df.select("sensor_id", "distance_m", "nearest_id"), expected
    )


def test_nearest_points_without_candidates(spark, places):
    query_df = spark.createDataFrame(places[:1], SCHEMA)
    assert_same_rows(
        spatial.find_nearest_points(query_df, query_df.limit(0)), [("p000", None, None)]
    )


def test_single_linkage_clusters_respect_grouping_columns(spark, places):
    expected = [
        (sensor_id, min(cluster), len(cluster))
        for weight in (1, 2)
        for sensor_id, cluster in expected_clusters(
            [point for point in places if point[3] == weight]
        ).items()
    ]
    clusters_df = spatial.single_linkage_clusters(
        spark.createDataFrame(places, SCHEMA), RADIUS_M, ["weight"]
    )
    assert_same_rows(
        clusters_df.select("sensor_id", "group_id", "group_size"), expected
    )


def test_weighted_dbscan(spark, places):
    neighbors = {
        a: [b for b in places if great_circle_distance_m(a, b) <= RADIUS_M]
        for a in places
    }
    core_clusters = expected_clusters(
        [point for point in places if sum(b[3] for b in neighbors[point]) >= 5]
    )
    expected = []
    for point in places:
        cluster_id = min(
            (
                min(core_clusters[b[0]])
                for b in neighbors[point]
                if b[0] in core_clusters
            ),
            default=None,
        )
        role = (
            "CORE" if point[0] in core_clusters else "BORDER" if cluster_id else "NOISE"
        )
        expected.append((point[0], point[3], role, cluster_id))
    assert {row[2] for row in expected} == {"CORE", "BORDER", "NOISE"}
    points_df = spark.createDataFrame(places, SCHEMA)
    assert_same_rows(
        spatial.weighted_dbscan(points_df, "weight", RADIUS_M, 5), expected
    )


def test_connected_components_on_path_and_star_graphs(spark):
    edges = [
        *pairwise(range(400)),
        *((1000, leaf) for leaf in range(1001, 1200)),
        (2000, 2000),
    ]
    labels_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    stats_df = labels_df.groupBy("component").agg(
        F.min("node"), F.max("node"), F.count("*")
    )
    assert_same_rows(
        stats_df.drop("component"), [(0, 399, 400), (1000, 1199, 200), (2000, 2000, 1)]
    )


@pytest.mark.parametrize(("radius_m", "count"), [(RADIUS_M, 7), (20_000, 20)])
def test_greedy_cover(spark, places, radius_m, count):
    uncovered, expected = places, []
    while uncovered and len(expected) < count:
        coverage = {
            a: [
                b for b in uncovered if round(great_circle_distance_m(a, b)) <= radius_m
            ]
            for a in places
        }
        gains = {
            point: sum(other[3] for other in covered)
            for point, covered in coverage.items()
        }
        best = max(places, key=gains.get)
        expected.append(
            (len(expected) + 1, *best[:3], len(coverage[best]), gains[best])
        )
        uncovered = [point for point in uncovered if point not in coverage[best]]
    points_df = spark.createDataFrame(places, SCHEMA)
    tables_before = list_scratch_tables(spark)
    assert_same_rows(
        spatial.greedy_cover(points_df, "weight", radius_m, count), expected
    )
    assert list_scratch_tables(spark) == tables_before
