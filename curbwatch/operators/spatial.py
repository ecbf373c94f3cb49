"""Exact geospatial proximity searches that avoid all-pairs comparison at any point density.

Points (``sensor_id``, ``latitude``, ``longitude``) are indexed in an Earth-centred grid of cubic cells.
Each cell is summarised by its bounding box and a representative point (``delegate``), the one with
the smallest id. These give a lower and an upper bound on the distance to the cell's nearest point.
A search descends into sub-cells only while the bounds are inconclusive, so a dense cluster of
points costs only a few rows per query point.
"""

import math
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    floor,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    lit,
    pmod,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from curbwatch.functions import geo
from curbwatch.operators.components import connected_components
from curbwatch.operators.joins import join_group_aggregates, join_dimension
from curbwatch.workspace import discarding_intermediates, materialize

_AXES = ("x", "y", "z")
# Number of sub-cells per cell along each axis. A power of two keeps the grids exactly nested.
_CELL_SPLIT_FACTOR = 8
# Points this close are treated as co-located. Also pads bounding boxes against floating-point error.
_COLOCATION_TOLERANCE_M = 1e-6
# Candidate initial cell sizes for nearest-neighbour search, from the whole Earth down to a metre.
_START_SIDES_M = [float(_CELL_SPLIT_FACTOR**power) for power in range(8, -1, -1)]
# The search starts on the finest grid with at most roughly this many occupied cells.
_START_CELLS = 128
# Approximate maximum number of points per tile. Denser cells are salted into multiple tiles.
_TILE_POINTS = 256
_COVER_SUMS = ("points", "weight")
_SELECTED_POINTS_SCHEMA = pa.schema(
    {"position": pa.int32(), "sensor_id": pa.string()}
    | dict.fromkeys(("latitude", "longitude"), pa.float64())
    | dict.fromkeys(_COVER_SUMS, pa.int64())
)


def find_nearest_points(query_points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return ``nearest_id`` and ``distance_m`` for each query point, with no distance limit.

    Distances are rounded to whole metres, and ties after rounding are broken by the smallest id.
    Both columns are null if there are no candidates.
    """
    query_points = materialize(_with_cartesian_coordinates(query_points), "searchers")
    candidates = materialize(_with_cartesian_coordinates(candidates), "candidates")
    side_m, start_cells = _starting_cells(candidates)

    def build_sort_key(distance: Column) -> Column:
        rounded_distance = floor(distance + 0.5).alias("distance_m")
        return struct(rounded_distance, col("delegate.sensor_id").alias("nearest_id"))

    upper_bound = build_sort_key(_distance_to("delegate"))
    lower_bound = build_sort_key(geo.chord_to_arc(_chord_to_box()))
    query_window = Window.partitionBy("sensor_id")
    initial_state = query_points.withColumn(
        "best", lit(None).cast("struct<distance_m: bigint, nearest_id: string>")
    )
    partial_results = [initial_state.select("sensor_id", "best")]
    frontier = initial_state.withColumn("parent", explode(start_cells))
    while not frontier.isEmpty():
        visited = materialize(
            join_dimension(
                frontier, _summarize_cells(candidates, [], side_m), ["parent"]
            )
            .withColumn("at_best", lower_bound)
            .filter(col("best").isNull() | (col("at_best") < col("best")))
            .withColumn("best", least("best", F.min(upper_bound).over(query_window)))
            .filter(col("at_best") <= col("best"))
            .withColumn("undecided", col("spread") & (col("at_best") < col("best")))
            .select(*initial_state.columns, "undecided", col("cell").alias("parent")),
            "visited-cells",
        )
        partial_results.append(visited.select("sensor_id", "best"))
        frontier = visited.filter("undecided").drop("undecided")
        side_m /= _CELL_SPLIT_FACTOR
    return (
        reduce(DataFrame.unionByName, partial_results)
        .groupBy("sensor_id")
        .agg(F.min("best").alias("best"))
        .select("sensor_id", "best.nearest_id", "best.distance_m")
    )


def single_linkage_clusters(
    points: DataFrame, radius_m: float, scope: Sequence[str] = ()
) -> DataFrame:
    """Cluster points by single linkage with a distance threshold of ``radius_m``, inclusive.

    Only points with equal ``scope`` columns are linked. Each point gets ``group_id``, the smallest
    id in its cluster, and ``group_size``.

    Cells are small enough that the points in each form a clique. This reduces the problem to
    connected components on a bounded-degree graph of cells, where one pair of points within the
    radius is enough to establish an edge.
    """
    side_m = _clique_side(radius_m)
    points = materialize(
        _with_cartesian_coordinates(points, *scope).withColumn("home", _cell(side_m)),
        "points",
    )
    edges = _cell_links(points, radius_m, scope)

    def node_key(cell_col: str) -> Column:
        return struct(*scope, col(cell_col).alias("cell"))

    components = connected_components(
        edges.select(node_key("home"), node_key("target")).toDF("a", "b")
    )
    members = points.select(*scope, "sensor_id", node_key("home").alias("node"))
    members = join_dimension(members, components, ["node"], "left").select(
        *scope, "sensor_id", coalesce("component", "node").alias("component")
    )
    members = materialize(members, "members")
    clusters = members.groupBy("component").agg(
        F.min("sensor_id").alias("group_id"), F.count("*").alias("group_size")
    )
    return join_group_aggregates(
        members, clusters, ["component"], size="group_size"
    ).drop("component")


def weighted_dbscan(
    points: DataFrame, weight_col: str, radius_m: float, min_weight: int
) -> DataFrame:
    """Run weighted DBSCAN and return each point's weight, ``role`` and ``cluster_id``.

    A point is CORE if the total weight of its neighbourhood, including itself, is at least
    ``min_weight``. Other points are BORDER if they have a CORE neighbour, and NOISE otherwise.
    Weights must be positive integers. A cluster's id is its smallest core point id, and a border
    point is assigned to the adjacent cluster with the smallest id.

    If a cell's total weight reaches ``min_weight``, all its points are core. Neighbours are listed
    only for points in the remaining cells. Each has fewer than ``min_weight`` points, so the number
    of neighbour pairs stays linear in the input size.
    """
    cell = _cell(_clique_side(radius_m))
    points = materialize(
        _with_cartesian_coordinates(points, weight_col).withColumn("cell", cell),
        "points",
    )
    is_dense = (F.sum(weight_col) >= min_weight).alias("heavy")
    cell_stats = points.groupBy("cell").agg(F.count("*").alias("count"), is_dense)
    points = materialize(
        join_group_aggregates(points, cell_stats, ["cell"]).drop("cell", "count"),
        "weighed-points",
    )
    sparse_points = points.filter(~col("heavy"))
    neighbours = materialize(
        _find_neighbours(sparse_points, points, radius_m), "neighbours"
    )

    sparse_cores = (
        neighbours.groupBy("sensor_id", "latitude", "longitude")
        .agg(F.sum(col("neighbour")[weight_col]).alias("support"))
        .filter(col("support") >= min_weight)
        .drop("support")
    )
    cores = (
        points.filter("heavy").select(*sparse_cores.columns).unionByName(sparse_cores)
    )
    cores = materialize(
        single_linkage_clusters(cores, radius_m).select("sensor_id", "group_id"),
        "cores",
    )
    adjacent_clusters = (
        neighbours.select("sensor_id", col("neighbour.sensor_id").alias("core_id"))
        .join(cores.withColumnRenamed("sensor_id", "core_id"), "core_id")
        .groupBy("sensor_id")
        .agg(F.min("group_id").alias("nearby_group_id"))
    )
    role = (
        when(col("group_id").isNotNull(), "CORE")
        .when(col("nearby_group_id").isNotNull(), "BORDER")
        .otherwise("NOISE")
    )
    return (
        points.join(cores, "sensor_id", "left")
        .join(adjacent_clusters, "sensor_id", "left")
        .select(
            "sensor_id",
            weight_col,
            role.alias("role"),
            coalesce("group_id", "nearby_group_id").alias("cluster_id"),
        )
    )


def greedy_cover(
    points: DataFrame, weight_col: str, radius_m: int, max_points: int
) -> DataFrame:
    """Greedily select up to ``max_points`` points, each maximising the newly covered weight.

    A point covers those within ``radius_m``, with distances rounded to whole metres. Weights must
    be positive integers, and ties are broken by the smallest id. Each selected point has its
    1-based ``position``, and the number of ``points`` and total ``weight`` that it newly covers.

    Marginal gains are computed once, from cell aggregates rather than point pairs. After each
    selection, only the gains of nearby points are updated. Only the selected rows are collected to
    the driver, and all intermediate tables are cleaned up.
    """
    spark = points.sparkSession
    with discarding_intermediates(spark):
        selected = _select_cover_points(points, weight_col, radius_m, max_points)
    rows = [
        {"position": position, **row.asDict()}
        for position, row in enumerate(selected, start=1)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, _SELECTED_POINTS_SCHEMA))


def _select_cover_points(
    points: DataFrame, weight_col: str, radius_m: int, max_points: int
) -> list[Row]:
    uncovered = points.groupBy("latitude", "longitude").agg(
        F.min("sensor_id").alias("sensor_id"),
        F.count("*").alias("points"),
        F.sum(weight_col).alias("weight"),
    )
    uncovered = _assign_tiles(
        materialize(
            _with_cartesian_coordinates(uncovered, "points", "weight"), "spots"
        ),
        radius_m,
    )
    threshold_m = radius_m + 0.5
    gain_updates = _sum_within_radius(uncovered, uncovered, radius_m)
    selected: list[Row] = []
    while len(selected) < max_points:
        gains = gain_updates.groupBy("sensor_id", "latitude", "longitude", *_AXES).agg(
            F.sum("points").alias("points"), F.sum("weight").alias("weight")
        )
        gains = materialize(gains.filter(col("weight") > 0), "gains")
        best = gains.drop(*_AXES).orderBy(desc("weight"), "sensor_id").first()
        if best is None:
            break
        selected.append(best)
        best_coords = map(lit, (best.latitude, best.longitude))
        distance = geo.great_circle_m(*best_coords, col("latitude"), col("longitude"))
        covered = uncovered.filter(distance < threshold_m)
        uncovered = uncovered.filter(distance >= threshold_m)
        overlap = _sum_within_radius(
            gains.filter(distance <= 2 * threshold_m + 1), covered, radius_m
        )
        gain_updates = gains.union(
            overlap.withColumns({name: -overlap[name] for name in _COVER_SUMS})
        )
    return selected


def _assign_tiles(points: DataFrame, radius_m: float) -> DataFrame:
    """Assign each point to a coarse ``block`` and a ``tile`` (a salted cell) within that block.

    A radius search uses aggregates for cells fully inside the circle and checks individual points
    on its boundary. Cells are sized to roughly balance these two costs in the densest block.
    """
    side_m = 2.0 * radius_m
    (max_block_points,) = (
        points.groupBy(_cell(side_m)).count().agg(F.max("count")).first()
    )
    splits = 2 ** round(math.log2(max_block_points or 1) / 3)
    points = points.withColumns(
        {"block": _cell(side_m), "cell": _cell(side_m / splits)}
    )
    salt = pmod(xxhash64("sensor_id"), ceil(col("count") / _TILE_POINTS))
    with_counts = join_group_aggregates(
        points, points.groupBy("cell").count(), ["cell"]
    )
    return materialize(
        with_counts.withColumn("tile", struct("cell", salt.alias("part"))), "tiles"
    )


def _sum_within_radius(
    query_points: DataFrame, tiled_points: DataFrame, radius_m: int
) -> DataFrame:
    """Sum ``points`` and ``weight`` within the radius, with one row per query point and tile in range."""
    tiles = tiled_points.groupBy("block", "tile").agg(
        collect_list(struct("latitude", "longitude", *_COVER_SUMS)).alias("members"),
        *(F.sum(name).alias(name) for name in _COVER_SUMS),
        *_bounding_box(),
    )
    threshold_m = radius_m + 0.5
    point_cols = ["sensor_id", "latitude", "longitude", *_AXES]
    max_offsets = [
        greatest(col(a) - col(f"{a}_low"), col(f"{a}_high") - col(a)) for a in _AXES
    ]
    is_inside = sqrt(sum(offset * offset for offset in max_offsets)) < geo.arc_to_chord(
        radius_m
    )
    boundary_matches = when(
        ~is_inside, F.filter("members", lambda point: _distance_to(point) < threshold_m)
    )

    def sum_covered(name: str) -> Column:
        boundary_sum = aggregate(
            f"on_rim.{name}", lit(0).cast("long"), lambda acc, x: acc + x
        )
        return coalesce(boundary_sum, name).alias(name)

    probes = _explode_nearby_cells(
        query_points.select(point_cols), threshold_m, 2.0 * radius_m, "block"
    )
    return (
        join_dimension(probes, tiles, ["block"])
        .filter(_chord_to_box() <= geo.arc_to_chord(threshold_m))
        .withColumn("on_rim", boundary_matches)
        .select(*point_cols, *map(sum_covered, _COVER_SUMS))
    )


def _with_cartesian_coordinates(points: DataFrame, *extra_cols: str) -> DataFrame:
    coords = geo.to_cartesian(col("latitude"), col("longitude"))
    return points.select(*extra_cols, "sensor_id", "latitude", "longitude").withColumns(
        coords
    )


def _cell(side_m: float) -> Column:
    return struct(*(floor(col(axis) / side_m).alias(axis) for axis in _AXES))


def _clique_side(radius_m: float) -> float:
    """Return the side length of a cell whose diagonal is just within ``radius_m``."""
    return (geo.arc_to_chord(radius_m) - _COLOCATION_TOLERANCE_M) / math.sqrt(3)


def _summarize_cells(
    points: DataFrame, scope: Sequence[str], side_m: float
) -> DataFrame:
    """Return the ``parent``, bounding box and representative point of each occupied ``cell``.

    ``spread`` is true if the cell's points are not all co-located.
    """
    extent = greatest(*(col(f"{axis}_high") - col(f"{axis}_low") for axis in _AXES))
    return (
        points.groupBy(
            *scope,
            _cell(side_m * _CELL_SPLIT_FACTOR).alias("parent"),
            _cell(side_m).alias("cell"),
        )
        .agg(
            F.min(struct("sensor_id", "latitude", "longitude")).alias("delegate"),
            *_bounding_box(),
        )
        .withColumn("spread", extent > _COLOCATION_TOLERANCE_M)
    )


def _bounding_box() -> list[Column]:
    """Return aggregate expressions for the bounding box of a group of points."""
    bounds = (("low", F.min), ("high", F.max))
    return [
        agg_func(axis).alias(f"{axis}_{bound}")
        for bound, agg_func in bounds
        for axis in _AXES
    ]


def _chord_to_box() -> Column:
    """Return a lower bound on the chord distance from the row's point to its bounding box."""
    offsets = [
        col(axis) - least(greatest(axis, f"{axis}_low"), f"{axis}_high")
        for axis in _AXES
    ]
    return sqrt(sum(offset * offset for offset in offsets)) - _COLOCATION_TOLERANCE_M


def _distance_to(other: Column | str) -> Column:
    target = col(other) if isinstance(other, str) else other
    return geo.great_circle_m(
        col("latitude"), col("longitude"), target["latitude"], target["longitude"]
    )


def _starting_cells(points: DataFrame) -> tuple[float, Column]:
    """Return the initial cell side length and an array of the occupied cells' parents.

    Uses the finest grid whose estimated number of occupied cells is at most ``_START_CELLS``.
    """
    hashed_cells = (xxhash64(_cell(side_m)) for side_m in _START_SIDES_M)
    cell_counts = points.agg(
        *(hll_sketch_estimate(hll_sketch_agg(cell)) for cell in hashed_cells)
    ).first()
    side_m = min(
        side_m
        for side_m, count in zip(_START_SIDES_M, cell_counts)
        if count <= _START_CELLS
    )
    parents = points.select(_cell(side_m * _CELL_SPLIT_FACTOR)).distinct().collect()
    cells = array(*(struct(*map(lit, parent[0])) for parent in parents))
    return side_m, cells.cast("array<struct<x: bigint, y: bigint, z: bigint>>")


def _explode_nearby_cells(
    points: DataFrame, radius_m: float, side_m: float, output_col: str
) -> DataFrame:
    """Explode each point into one row per cell overlapping the bounding box of its search radius.

    Produces at most 8 rows per point when cells are wider than the search diameter.
    """
    padded_m = radius_m + _COLOCATION_TOLERANCE_M
    for axis in _AXES:
        low = floor((col(axis) - padded_m) / side_m)
        high = floor((col(axis) + padded_m) / side_m)
        points = points.withColumn(f"_{axis}", explode(sequence(low, high)))
    cell = struct(*(col(f"_{axis}").alias(axis) for axis in _AXES))
    return points.withColumn(output_col, cell).drop(*(f"_{axis}" for axis in _AXES))


def _find_neighbours(
    sparse_points: DataFrame, points: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each sparse point with every ``neighbour`` in ``points`` within the radius, including itself."""
    side_m = 2 * radius_m
    candidates = points.select(
        _cell(side_m).alias("block"), struct("*").alias("neighbour")
    )
    return (
        join_dimension(
            candidates,
            _explode_nearby_cells(sparse_points, radius_m, side_m, "block"),
            ["block"],
        )
        .filter(_distance_to("neighbour") <= radius_m)
        .select("sensor_id", "latitude", "longitude", "neighbour")
    )


def _cell_links(points: DataFrame, radius_m: float, scope: Sequence[str]) -> DataFrame:
    """Return the edges (``home``, ``target``) between cells with a pair of points within ``radius_m``."""
    side_m = _clique_side(radius_m)
    edge_keys = [*scope, "home", "target"]
    probes = points.drop("sensor_id").distinct()
    frontier = _explode_nearby_cells(
        probes, radius_m, side_m * _CELL_SPLIT_FACTOR, "parent"
    )
    edges: list[DataFrame] = []
    while not edges or not frontier.isEmpty():
        candidates = join_dimension(
            frontier, _summarize_cells(points, scope, side_m), [*scope, "parent"]
        )
        if not edges:
            candidates = candidates.withColumn("target", col("cell")).filter(
                col("home") < col("target")
            )
        visited = materialize(
            candidates.filter(_chord_to_box() <= geo.arc_to_chord(radius_m))
            .withColumn("linked", _distance_to("delegate") <= radius_m)
            .filter(col("linked") | col("spread"))
            .select(*probes.columns, "target", "linked", col("cell").alias("parent")),
            "visited-cells",
        )
        edges.append(visited.filter("linked").select(*edge_keys).distinct())
        frontier = visited.filter(~col("linked")).join(edges[-1], edge_keys, "anti")
        side_m /= _CELL_SPLIT_FACTOR
    return reduce(DataFrame.unionByName, edges)
