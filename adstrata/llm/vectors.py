"""Helpers shared by both vector searches: input validation, cogrouping shards with query blocks, and top-k merging."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.group_ops import PandasCogroupedOps

from adstrata.session import materialize, get_parallelism


@dataclass(frozen=True)
class Vectors:
    """Materialized `rows` of `vec_id` and `embedding`, with their `count` and maximum dimension (`width`)."""

    rows: DataFrame
    count: int
    width: int

    @classmethod
    def of(cls, df: DataFrame) -> "Vectors":
        """Filter to rows with a non-null id and a finite vector, and deduplicate by id, keeping the smallest vector."""
        valid_rows = df.where(
            F.col("vec_id").isNotNull() & is_finite(F.col("embedding"))
        )
        by_id = valid_rows.groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        rows = materialize(by_id.agg(F.min("embedding").alias("embedding")))
        count, max_dim = rows.agg(F.count("*"), F.max(F.size("embedding"))).first()
        return cls(rows, count, max_dim or 1)

    def split(self, bucket_col: str, rows_per_bucket: int) -> tuple[DataFrame, int]:
        """Add a bucket column from a hash of the id, and return the rows and the number of buckets.

        The embedding is not hashed, so duplicate vectors do not cause skew.
        """
        num_buckets = max(1, math.ceil(self.count / rows_per_bucket))
        return (
            self.rows.withColumn(
                bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(num_buckets))
            ),
            num_buckets,
        )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains no null, NaN or infinite values."""
    all_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def cogroup_shards_with_queries(
    shards: DataFrame, num_shards: int, queries: Vectors, rows_per_block: int
) -> PandasCogroupedOps:
    """Cogroup every `shard` with every query block. Nothing is broadcast, and each group is bounded in size."""
    blocks, num_blocks = queries.split("block", rows_per_block)
    # Groups are small but compute-heavy, so pin the partition count to prevent size-based coalescing.
    num_partitions = (
        min(num_shards * num_blocks, get_parallelism(shards.sparkSession)) * 2
    )

    def replicate_and_group(df: DataFrame, key_col: str, num_copies: int):
        replicated = df.withColumn(
            key_col, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_copies - 1)))
        )
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    return replicate_and_group(shards, "block", num_blocks).cogroup(
        replicate_and_group(blocks, "shard", num_shards)
    )


def select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the top `k` entries per query, sorted by query, then descending score, then vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    ranks = np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
    top_indices = order[ranks < k]
    return query_ids[top_indices], vec_ids[top_indices], scores[top_indices]


def merge_shards(shard_results: DataFrame, k: int) -> DataFrame:
    """Merge shard results into the top `k` per query. Spark applies the limit in each task before the shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return shard_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).where(F.col("rank") <= k)


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of `exact` neighbours present in `retrieved`, or 1 if `exact` is empty."""
    hits = retrieved.select("query_id", "vec_id", F.lit(1).alias("hit"))
    hit_rate = (
        exact.join(hits, ["query_id", "vec_id"], "left")
        .agg(F.avg(F.zeroifnull("hit")))
        .first()[0]
    )
    return 1.0 if hit_rate is None else hit_rate
