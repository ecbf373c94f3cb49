"""The exact scan stage of vector search, which scores each query against its probed posting lists.

Both inputs have ``id``, ``vector`` and ``lists`` columns. Adjacent lists are grouped into shards,
so a row is shuffled once per shard instead of once per list. A shard with many rows on either side
is split into a grid of blocks, which bounds each task's memory and runtime regardless of skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    floor,
    transform,
)

from curbwatch.llm.centroids import split_into_blocks
from curbwatch.operators.joins import HotKeySalting

BLOCK_ROWS = 32_768

_QUERY_BLOCK_ROWS = 4096
_MATCH_FIELDS = "query_id long, vec_id long, score double"
_MATCH_ARROW_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


def find_top_k(
    postings: DataFrame,
    probes: DataFrame,
    k: int,
    lists_per_shard: int = 1,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the top ``k`` (``rank``, ``vec_id``, ``score``) per ``query_id`` from its lists."""
    postings, posting_salt = _group_by_shard(
        postings, lists_per_shard, block_rows, "block"
    )
    probes, probe_salt = _group_by_shard(
        probes, lists_per_shard, min(block_rows, _QUERY_BLOCK_ROWS), "lane"
    )
    cell_keys = ["shard", posting_salt.column, probe_salt.column]
    cols = [*cell_keys, "id", "vector", "lists"]
    salted_postings = (
        probe_salt.copy(posting_salt.deal(postings, "id")).select(*cols).toDF(*cols)
    )
    salted_probes = (
        posting_salt.copy(probe_salt.deal(probes, "id")).select(*cols).toDF(*cols)
    )
    matches = (
        salted_postings.groupBy(*cell_keys)
        .cogroup(salted_probes.groupBy(*cell_keys))
        .applyInArrow(
            lambda vectors, queries: _search_cell(vectors, queries, k), _MATCH_FIELDS
        )
    )
    return _rank_matches(matches, k)


def find_top_k_broadcast(vectors: DataFrame, queries: pa.Table, k: int) -> DataFrame:
    """Like ``find_top_k``, but send a few queries to each task and scan all ``vectors`` unshuffled."""

    def assign_single_list(table: pa.Table) -> pa.Table:
        return table.append_column("lists", pa.repeat(pa.scalar([0]), len(table)))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for postings in map(pa.table, batches):
            yield from _search_cell(
                assign_single_list(postings), assign_single_list(queries), k
            ).to_batches()

    return _rank_matches(
        vectors.select("id", "vector").mapInArrow(scan_partition, _MATCH_FIELDS), k
    )


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    # A vector found in several lists has the same score in each, so its duplicates share a rank.
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", dense_rank().over(window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", "vec_id", "score").distinct()


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length Arrow lists to a float64 matrix with one row per list."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64).reshape(len(vectors), -1)


def _group_by_shard(
    df: DataFrame, lists_per_shard: int, block_rows: int, salt_col: str
) -> tuple[DataFrame, HotKeySalting]:
    """Explode each row's lists by ``shard``, and build the salting that splits shards into blocks."""

    def get_shard_id(list_id: Column) -> Column:
        return floor(list_id / lists_per_shard)

    shards = explode(array_distinct(transform("lists", get_shard_id)))
    df = df.withColumn("shard", shards).withColumn(
        "lists",
        F.filter("lists", lambda list_id: get_shard_id(list_id) == col("shard")),
    )
    num_blocks = ceil(count("*") / block_rows).cast("int").alias("width")
    # Safe to collect: the number of shards is bounded by the number of centroids.
    block_counts = df.sparkSession.createDataFrame(
        df.groupBy("shard").agg(num_blocks).toArrow()
    )
    return df, HotKeySalting(block_counts, ["shard"], salt_col)


def _search_cell(postings: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    if not len(postings) or not len(queries):
        return _MATCH_ARROW_SCHEMA.empty_table()
    postings = _limit_duplicate_vectors(postings.sort_by("id"), k + 1)
    vectors = as_matrix(postings["vector"])
    query_vectors = as_matrix(queries["vector"])
    query_idx, vec_idx = _find_candidate_pairs(
        query_vectors,
        _group_rows_by_list(queries),
        vectors,
        _group_rows_by_list(postings),
        k + 1,
    )

    # Sum in a fixed order so a pair gets the same floating-point score in every cell.
    scores = np.zeros(len(query_idx))
    for query_component, vec_component in zip(query_vectors.T.copy(), vectors.T.copy()):
        scores += query_component.take(query_idx) * vec_component.take(vec_idx)
    query_ids = queries["id"].to_numpy()[query_idx]
    vec_ids = postings["id"].to_numpy()[vec_idx]
    order = np.lexsort((vec_ids, -scores, query_idx))
    order = order[(query_ids != vec_ids)[order]]
    top_k = order[_positions_within_runs(query_idx[order]) < k]
    return pa.table(
        [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_MATCH_ARROW_SCHEMA
    )


def _find_candidate_pairs(
    query_vectors: np.ndarray,
    queries_by_list: dict[int, np.ndarray],
    vectors: np.ndarray,
    postings_by_list: dict[int, np.ndarray],
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Find index pairs that share a list and may be in a query's top ``k``, allowing for rounding."""
    tolerance = 1e-12 * np.abs(query_vectors).sum(axis=1) * np.abs(vectors).max()
    cutoffs = np.full(len(query_vectors), -np.inf)
    candidates = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    for list_id in queries_by_list.keys() & postings_by_list.keys():
        vec_idx = postings_by_list[list_id]
        list_vectors = vectors[vec_idx].T
        for query_idx in split_into_blocks(queries_by_list[list_id], len(vec_idx)):
            scores = query_vectors[query_idx] @ list_vectors
            if len(vec_idx) >= k:
                kth_scores = np.partition(scores, -k)[:, -k]
                cutoffs[query_idx] = np.maximum(
                    cutoffs[query_idx], kth_scores - tolerance[query_idx]
                )
            hit_rows, hit_cols = np.nonzero(scores >= cutoffs[query_idx, None])
            candidates.append(
                (query_idx[hit_rows], vec_idx[hit_cols], scores[hit_rows, hit_cols])
            )
    query_idx, vec_idx, scores = map(np.concatenate, zip(*candidates))
    pairs = np.sort((query_idx * len(vectors) + vec_idx)[scores >= cutoffs[query_idx]])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], len(vectors))


def _limit_duplicate_vectors(postings: pa.Table, max_copies: int) -> pa.Table:
    """Keep only the first ``max_copies`` of each vector, since ties go to the smaller id."""
    vectors = as_matrix(postings["vector"])
    _, group_ids = np.unique(
        vectors.view(f"V{vectors.strides[0]}").ravel(), return_inverse=True
    )
    order = np.argsort(group_ids, kind="stable")
    return postings.take(order[_positions_within_runs(group_ids[order]) < max_copies])


def _group_rows_by_list(table: pa.Table) -> dict[int, np.ndarray]:
    lists = table["lists"].combine_chunks()
    list_ids = lists.flatten().to_numpy()
    order = np.argsort(list_ids, kind="stable")
    unique_ids, group_starts = np.unique(list_ids[order], return_index=True)
    row_indices = lists.value_parent_indices().to_numpy()[order]
    return dict(zip(unique_ids.tolist(), np.split(row_indices, group_starts[1:])))


def _positions_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)
