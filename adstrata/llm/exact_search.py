"""Exact top-k search that prunes candidates using per-segment means and standard deviations, coarse to fine.

For vectors split into segments of n components with means m and standard deviations s (Hwang, Han and Ahn,
"A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding", 2012):

    |x - q|^2  >=  sum of n * ((m_x - m_q)^2 + (s_x - s_q)^2)

The statistics preserve a vector's norm, and 2 x.q = |x|^2 + |q|^2 - |x - q|^2. This lower bound on the distance
therefore gives an upper bound on the inner product: the sum of n * (m_x * m_q + s_x * s_q).
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from adstrata.llm.batches import to_matrix
from adstrata.llm.tables import EMBEDDINGS
from adstrata.llm.vectors import (
    Vectors,
    select_top_k,
    cogroup_shards_with_queries,
    is_finite,
    merge_shards,
)
from adstrata.sources.snapshot import read_table

SEGMENT_LENGTHS = (16, 4, 2)
_QUERY_BATCH_SIZE = 256
_CANDIDATE_BATCH_SIZE = 2_048
_COMPONENT_BATCH_SIZE = 2**16
_DENSITY_THRESHOLD = 1 / 16
# Tolerance added to each bound, relative to the product of the two norms. Far larger than any rounding error.
_BOUND_EPSILON = 1e-9


def exact_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    segment_lengths: Sequence[int] = SEGMENT_LENGTHS,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top `k` neighbours by inner product: `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id, and
    ties go to the smaller id. Scores are longs if both inputs hold integers, and doubles otherwise.

    A row is dropped if its id or vector is null, or a component is null or non-finite. For duplicate ids, the
    smallest vector is kept. Shorter vectors are zero-padded. If either input is empty, so is the result.
    Each task holds about `shard_rows` vectors and `block_rows` queries.
    """
    is_integral = all(
        isinstance(df.schema["embedding"].dataType.elementType, IntegralType)
        for df in (vectors, queries)
    )
    dtype, score_type = (np.int64, "long") if is_integral else (np.float64, "double")
    corpus_vectors = Vectors.of(vectors)
    query_vectors = Vectors.of(queries)
    width = max(corpus_vectors.width, query_vectors.width)

    def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
        candidates, block_queries = (
            _VectorsWithStats(
                table["vec_id"].to_numpy(),
                to_matrix(table["embedding"], width).astype(dtype),
                segment_lengths,
            )
            for table in (shard, query_block)
        )
        query_batches = np.array_split(
            np.arange(len(query_block)), len(query_block) // _QUERY_BATCH_SIZE + 1
        )
        results = [
            _scan_top_k(candidates, block_queries, batch, k) for batch in query_batches
        ]
        query_indices, ids, scores = map(np.concatenate, zip(*results, strict=True))
        return pa.table(
            {
                "query_id": block_queries.ids[query_indices],
                "vec_id": ids,
                "score": scores,
            }
        )

    cogrouped = cogroup_shards_with_queries(
        *corpus_vectors.split("shard", shard_rows), query_vectors, block_rows
    )
    return merge_shards(
        cogrouped.applyInArrow(
            search_shard, f"query_id long, vec_id long, score {score_type}"
        ),
        k,
    )


def compute_segment_statistics(matrix: np.ndarray, length: int) -> np.ndarray:
    """Compute per-segment means and standard deviations, scaled so the inner product of two rows is their bound."""
    starts = np.arange(0, matrix.shape[1], length)
    sizes = np.diff(starts, append=matrix.shape[1])
    means = np.add.reduceat(matrix, starts, axis=1, dtype=np.float64) / sizes
    sums_of_squares = np.add.reduceat(
        (matrix - np.repeat(means, sizes, axis=1)) ** 2, starts, axis=1
    )
    return np.hstack([means * np.sqrt(sizes), np.sqrt(sums_of_squares)])


def exact_top_k(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for every 50th embedding, quantized to integer units of 1/256."""
    finite_embeddings = read_table(spark, sf_dir, EMBEDDINGS).filter(
        is_finite(F.col("embedding"))
    )
    quantized = finite_embeddings.withColumn(
        "embedding", F.transform("embedding", lambda value: F.floor(value * 256))
    )
    return exact_neighbours(quantized, quantized.filter(F.col("vec_id") % 50 == 0), k=5)


class _VectorsWithStats:
    """Vectors with their segment statistics at each resolution. A final column adds the tolerance to every bound."""

    def __init__(
        self, ids: np.ndarray, matrix: np.ndarray, segment_lengths: Sequence[int]
    ):
        self.ids, self.matrix = ids, matrix
        tolerance = np.linalg.norm(matrix, axis=1, keepdims=True) * _BOUND_EPSILON**0.5
        self.levels = [
            np.hstack([compute_segment_statistics(matrix, length), tolerance])
            for length in segment_lengths
        ]


def _scan_top_k(
    candidates: _VectorsWithStats, queries: _VectorsWithStats, run: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Find a shard's top `k` for the query indices in `run`, pruning on each query's k-th best score so far."""
    top_k = run[:0], candidates.ids[:0], np.empty(0, candidates.matrix.dtype)
    thresholds = np.full(len(run), -np.inf)
    for batch in _iter_growing_slices(len(candidates.ids), 8 * k):
        rows, columns = np.nonzero(queries.ids[run, None] != candidates.ids[batch])
        for query_stats, candidate_stats in zip(
            queries.levels, candidates.levels, strict=True
        ):
            keep_mask = ~(
                _bounds(query_stats[run], candidate_stats[batch], rows, columns)
                < thresholds[rows]
            )
            rows = rows[keep_mask]
            columns = columns[keep_mask]
        scores = _products(queries.matrix[run], candidates.matrix[batch], rows, columns)
        meets_threshold = scores >= thresholds[rows]
        matches = (
            run[rows[meets_threshold]],
            candidates.ids[batch][columns[meets_threshold]],
            scores[meets_threshold],
        )
        top_k = select_top_k(*map(np.append, top_k, matches), k)
        starts = np.searchsorted(top_k[0], run)
        stops = np.searchsorted(top_k[0], run, side="right")
        has_k_results = stops - starts == k
        thresholds[has_k_results] = top_k[2][stops[has_k_results] - 1]
    return top_k


def _bounds(
    query_stats: np.ndarray,
    candidate_stats: np.ndarray,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    """Compute each pair's upper bound. When many pairs remain, a full matrix product is faster than `_products`."""
    if len(rows) > _DENSITY_THRESHOLD * len(query_stats) * len(candidate_stats):
        return (query_stats @ candidate_stats.T)[rows, columns]
    return _products(query_stats, candidate_stats, rows, columns)


def _products(
    queries: np.ndarray, candidates: np.ndarray, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute the inner product of `queries[row]` and `candidates[column]` for each pair."""
    pair_batches = np.array_split(
        np.array([rows, columns]),
        len(rows) * queries.shape[1] // _COMPONENT_BATCH_SIZE + 1,
        axis=1,
    )
    return np.concatenate(
        [
            np.einsum("ij,ij->i", queries[row_idx], candidates[col_idx])
            for row_idx, col_idx in pair_batches
        ]
    )


def _iter_growing_slices(count: int, initial_size: int) -> Iterator[slice]:
    """Yield growing slices over `count` items. They start small because pruning needs an initial threshold."""
    start, size = 0, initial_size
    while start < count:
        yield slice(start, start + size)
        start = start + size
        size = min(2 * size, _CANDIDATE_BATCH_SIZE)
