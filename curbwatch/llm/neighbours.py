"""Approximate maximum inner product search (MIPS) over balanced posting lists.

The design follows Chen et al., "SPANN", 2021. Vectors near a cluster boundary are replicated across
several lists. A query searches a centroid graph and probes only the lists whose centroid is within
a ratio of the nearest centroid's distance. The ratio is tuned against brute force to a target recall.

Input tables need ``vec_id`` and ``embedding``; other columns are ignored. Rows with a null id are
dropped, as are vectors that are null, zero, contain a null or non-finite value, or differ from the
most common indexed dimension. Duplicate ids are resolved by keeping the smallest vector.
"""

from __future__ import annotations

import logging
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    broadcast,
    col,
    count,
    desc,
    explode,
    hypot,
    lit,
    size,
    xxhash64,
)

from curbwatch.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    split_into_blocks,
)
from curbwatch.llm.texts import counts_to_offsets
from curbwatch.llm.vector_scan import (
    BLOCK_ROWS,
    as_matrix,
    find_top_k,
    find_top_k_broadcast,
)
from curbwatch.workspace import materialize

_log = logging.getLogger(__name__)

_SAMPLE_ROWS_PER_LIST = 8
# Candidate pruning ratios; the last one probes every list.
_DISTANCE_RATIOS = (*(1 + 1e-4 * 1.05 ** np.arange(240)), np.inf)
_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"


@dataclass(frozen=True)
class IndexSettings:
    """Index build parameters.

    Centroids are fitted on at most ``sample_rows`` vectors, with one centroid per ``list_rows``
    input rows if the sample is large enough. Each vector is then assigned to up to ``replicas``
    centroids, all within ``border_ratio`` times the distance to its nearest centroid.
    """

    list_rows: int = 64
    sample_rows: int = 32_768
    replicas: int = 4
    border_ratio: float = 1.15


@dataclass(frozen=True)
class _InvertedListRouter:
    """Routes vectors and queries to posting lists, returning one boolean mask row for each.

    An extra coordinate maps all vectors onto the unit sphere, where a query's nearest neighbour is
    the vector with the largest inner product (Bachrach et al., 2014).
    """

    graph: CentroidGraph
    longest: float
    settings: IndexSettings

    def lists_holding(self, vectors: np.ndarray) -> np.ndarray:
        points = _lift_to_unit_sphere(vectors, self.longest)
        return self.graph.assign(
            points, self.settings.border_ratio, self.settings.replicas
        )

    def lists_to_read(self, queries: np.ndarray, ratio: float) -> np.ndarray:
        queries = queries / np.abs(queries).max(axis=1, keepdims=True)
        queries /= np.linalg.norm(queries, axis=1, keepdims=True)
        return self.graph.search(np.pad(queries, ((0, 0), (0, 1))), ratio)

    def column(self, select_lists: Callable[[np.ndarray], np.ndarray]) -> Column:
        """Return the ids of the lists that ``select_lists`` selects for each row's ``vector``."""
        num_lists = len(self.graph.centroids)

        def mask_to_list_ids(mask: np.ndarray) -> pa.ListArray:
            offsets = counts_to_offsets(mask.sum(axis=1)).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, np.nonzero(mask)[1].astype(np.int32)
            )

        @arrow_udf("array<int>")
        def route_vectors(vectors: pa.Array) -> pa.Array:
            blocks = split_into_blocks(as_matrix(vectors), num_lists)
            return pa.concat_arrays(
                [mask_to_list_ids(select_lists(block)) for block in blocks]
            )

        return route_vectors("vector")


@dataclass(frozen=True)
class VectorIndex:
    """An inverted index holding each vector's posting list assignments and each list's size."""

    postings: DataFrame
    sizes: np.ndarray
    dimensions: int
    router: _InvertedListRouter | None

    @classmethod
    def build(
        cls, embeddings: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> VectorIndex:
        """Index the valid vectors in ``embeddings``. If there are none, searches return no rows."""
        dimensions, num_vectors, max_norm = _compute_vector_stats(embeddings)
        vectors = materialize(_prepare_vectors(embeddings, dimensions), "vectors")
        if not num_vectors:
            return cls(vectors, np.zeros(0), dimensions, None)
        sample = np.unique(
            as_matrix(_sample_vectors(vectors, settings.sample_rows)["vector"]), axis=0
        )
        num_lists = max(
            min(
                num_vectors // settings.list_rows, len(sample) // _SAMPLE_ROWS_PER_LIST
            ),
            1,
        )
        graph = CentroidGraph.over(
            fit_balanced_centroids(_lift_to_unit_sphere(sample, max_norm), num_lists)
        )
        router = _InvertedListRouter(graph, max_norm, settings)

        postings = vectors.withColumn("lists", router.column(router.lists_holding))
        postings = materialize(postings, "postings")
        entries = postings.select(explode("lists").alias("list"))
        list_counts = entries.groupBy("list").count().toArrow()
        sizes = np.bincount(list_counts["list"], list_counts["count"], num_lists)
        return cls(postings, sizes, dimensions, router)

    def search(
        self, queries: DataFrame, k: int, recall: float = 0.97, trial_queries: int = 256
    ) -> DataFrame:
        """Return each query's approximate top ``k``, in the format of ``find_exact_neighbours``.

        List pruning is tuned to reach ``recall`` on a sample of ``trial_queries`` queries. A query
        whose lists might contain fewer than ``k`` other vectors falls back to probing all lists.
        """
        spark = queries.sparkSession
        router = self.router
        sizes = self.sizes
        queries = materialize(_prepare_vectors(queries, self.dimensions), "queries")
        query_sample = _sample_vectors(queries, trial_queries)
        if router is None or not len(query_sample):
            return spark.createDataFrame([], _RESULT_SCHEMA)
        ratio = self._tuned_ratio(query_sample, k, recall)

        def select_lists(block: np.ndarray) -> np.ndarray:
            mask = router.lists_to_read(block, ratio)
            return mask | (mask @ sizes <= k * router.settings.replicas)[:, None]

        probes = materialize(
            queries.withColumn("lists", router.column(select_lists)), "probes"
        )
        num_shards = max(
            spark.sparkContext.defaultParallelism, int(sizes.sum()) // BLOCK_ROWS
        )
        return find_top_k(self.postings, probes, k, -(-len(sizes) // num_shards))

    def _tuned_ratio(self, query_sample: pa.Table, k: int, recall: float) -> float:
        """Return the smallest distance ratio that reaches ``recall`` on the sampled queries."""
        router, num_lists = self.router, len(self.sizes)
        ground_truth = find_top_k_broadcast(self.postings, query_sample, k)
        ground_truth = broadcast(
            ground_truth.select("query_id", col("vec_id").alias("id"))
        )
        ground_truth = (
            self.postings.join(ground_truth, "id").select("query_id", "lists").toArrow()
        )
        lists = ground_truth["lists"].combine_chunks()
        match_indices = lists.value_parent_indices().to_numpy()
        list_ids = lists.flatten().to_numpy()
        query_indices = pc.index_in(
            ground_truth["query_id"], query_sample["id"]
        ).to_numpy()[match_indices]
        blocks = split_into_blocks(as_matrix(query_sample["vector"]), num_lists)

        def recall_at(ratio: float) -> float:
            mask = np.vstack([router.lists_to_read(block, ratio) for block in blocks])
            num_missed = len(ground_truth) - len(
                np.unique(match_indices[mask[query_indices, list_ids]])
            )
            return 1 - num_missed / max(len(ground_truth), 1)

        ratio = _DISTANCE_RATIOS[
            bisect_left(_DISTANCE_RATIOS[:-1], recall, key=recall_at)
        ]
        _log.info(
            "a distance ratio of %.4f gives a recall of %.3f", ratio, recall_at(ratio)
        )
        return ratio


def find_exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int
) -> DataFrame:
    """Find each query's top ``k`` vectors by inner product, using a blockwise brute-force scan.

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and a double-precision ``score``. Ties are
    broken by the smaller id, and the vector with the query's own id is excluded.
    """
    dimensions, _, _ = _compute_vector_stats(embeddings)
    vectors, queries = (
        materialize(_prepare_vectors(df, dimensions)) for df in (embeddings, queries)
    )
    single_list = {"lists": array(lit(0))}
    return find_top_k(
        vectors.withColumns(single_list), queries.withColumns(single_list), k
    )


def _filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``id``, ``vector`` and L2 norm (``length``) for rows with an id and a valid norm.

    The norm must be positive and finite, which rules out any null or non-finite element.
    """
    norm = aggregate("embedding", lit(0.0), lambda acc, x: hypot(acc, x))
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"),
        col("embedding").alias("vector"),
        norm.alias("length"),
    )
    has_valid_norm = (col("length") > 0) & (col("length") < float("inf"))
    return vectors.filter(col("id").isNotNull() & has_valid_norm)


def _compute_vector_stats(embeddings: DataFrame) -> tuple[int, int, float]:
    """Return the most common dimension, with the count and maximum norm of those vectors."""
    stats = _filter_valid_vectors(embeddings).groupBy(
        size("vector").alias("dimensions")
    )
    stats = stats.agg(count("*").alias("vectors"), F.max("length"))
    return tuple(stats.orderBy(desc("vectors"), "dimensions").first() or (0, 0, 0.0))


def _prepare_vectors(embeddings: DataFrame, dimensions: int) -> DataFrame:
    valid_vectors = _filter_valid_vectors(embeddings).filter(
        size("vector") == dimensions
    )
    return valid_vectors.groupBy("id").agg(F.min("vector").alias("vector"))


def _sample_vectors(vectors: DataFrame, max_rows: int) -> pa.Table:
    """Sample vectors by lowest id hash. Only ids are sorted, and at most ``max_rows`` broadcast."""
    sampled_ids = vectors.select("id").orderBy(xxhash64("id")).limit(max_rows)
    return vectors.join(broadcast(sampled_ids), "id").toArrow().sort_by("id")


def _lift_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    extra_coordinate = np.sqrt(
        np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0)
    )
    return np.hstack([scaled, extra_coordinate])
