"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from curbwatch.operators.joins import join_dimension
from curbwatch.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` in the undirected edges (``a``, ``b``).

    The graph is contracted until no edges remain: each node takes the label with the smallest hash
    among itself and its neighbours. Rehashing on each iteration shrinks long chains geometrically,
    so the iteration count grows with the logarithm of a component's size, not with its diameter
    (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local Contractions", 2018).
    """
    edges = materialize(_normalize_edges(edges, "a", "b"), "edges")
    label_mappings: list[DataFrame] = []
    while not label_mappings or not edges.isEmpty():
        mapping = materialize(
            _min_neighbour_labels(edges, seed=len(label_mappings)), "node-names"
        )
        label_mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        relabelled = relabelled.filter(col("new_a") != col("new_b"))
        edges = materialize(_normalize_edges(relabelled, "new_a", "new_b"), "edges")

    # Compose the mappings in reverse, smallest first, so the full node list is joined only once.
    labels = label_mappings.pop()
    for mapping in reversed(label_mappings):
        labels = join_dimension(
            mapping, labels.toDF("component", "final"), ["component"], "left"
        ).select("node", coalesce("final", "component").alias("component"))
    return labels


def _normalize_edges(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    return (
        edges.select(least(src_col, dst_col), greatest(src_col, dst_col))
        .toDF("a", "b")
        .distinct()
    )


def _min_neighbour_labels(edges: DataFrame, seed: int) -> DataFrame:
    def rank_by_hash(node_col: str) -> Column:
        return struct(
            xxhash64(lit(seed), node_col).alias("rank"), col(node_col).alias("name")
        )

    return (
        edges.select(
            explode(array("a", "b")).alias("node"),
            least(rank_by_hash("a"), rank_by_hash("b")).alias("offer"),
        )
        .groupBy("node")
        .agg(F.min("offer")["name"].alias("component"))
    )
