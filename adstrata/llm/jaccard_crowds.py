"""Resolve pairs in oversized LSH buckets without pairwise comparison, at a cost linear in the number of documents.

Oversized buckets come from near-duplicates and from distinct texts that share a template. Each document in such
a bucket is evaluated once against the threshold t, and may be assigned a status (the `standing` column). All three
rules are exact.

- `CLOSE`: it lacks m of a centre's c shingles and adds e, with m + t e <= (1 - t) c / 2. Two such documents share
  at least c - m - m' of at most c + e + e' shingles, so all documents close to the same centre are linked.
- `APART`: more than (1 - t) / (1 + t) of its shingles are exclusive, meaning no other evaluated document has them.
  A link requires an overlap of t / (1 + t) of the combined sizes, so no two such documents are linked.
- `ALONE`: more than 1 - t of its shingles are exclusive, so it is not linked to any evaluated document.

A cluster (the `circle` column) is a set of documents whose pairs are resolved by these rules: either those `CLOSE`
to the same centre, or all those that are `APART` or `ALONE`.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstrata.llm.jaccard_tiles import (
    BUCKET_KEYS,
    EPSILON,
    CENTRE_COMPARISON_SCHEMA,
    JaccardComparator,
)
from adstrata.llm.tables import deterministic_uniform
from adstrata.operators.joins import join_summary, union_by_name
from adstrata.schemas import Table
from adstrata.session import materialize

CLOSE, APART, ALONE = "close", "apart", "alone"
CLUSTERS = Table(
    "circles", {"doc_id": "bigint", "circle": "bigint", "standing": "string"}
)
_CENTRE_SAMPLE_SIZE = 15


def assign_candidate_groups(oversized_buckets: DataFrame) -> DataFrame:
    """Assign each `doc_id` a group id (`crowd`): the document in its buckets with the largest total bucket size."""
    weighted_members = oversized_buckets.join(
        oversized_buckets.groupBy("doc_id").agg(F.sum("size").alias("company")),
        "doc_id",
    )
    bucket_leaders = weighted_members.groupBy(*BUCKET_KEYS).agg(
        F.max(F.struct("company", "doc_id")).alias("leader")
    )
    return (
        join_summary(oversized_buckets, bucket_leaders, BUCKET_KEYS)
        .groupBy("doc_id")
        .agg(F.max("leader")["doc_id"].alias("crowd"))
    )


def find_clusters(texts: DataFrame, comparator: JaccardComparator) -> DataFrame:
    """Cluster materialized rows of `doc_id`, `crowd` and `text`, returning only the documents assigned a status.

    The cluster id (`circle`) is the smallest `doc_id` in the cluster. Each candidate group's centre is computed from
    a small sample of its members. A poor centre only leaves more pairs to compare.
    """
    sample_rank = F.row_number().over(
        Window.partitionBy("crowd").orderBy(deterministic_uniform("centre"))
    )
    grouped_samples = (
        texts.withColumn("drawn", sample_rank)
        .filter(F.col("drawn") <= _CENTRE_SAMPLE_SIZE)
        .groupBy("crowd")
    )
    # Wrap the method in a lambda, or Spark would count `self` as the grouping key parameter.
    centres = materialize(
        grouped_samples.applyInArrow(
            lambda rows: comparator.centre(rows), "crowd long, centre array<long>"
        )
    )
    centre_comparisons = materialize(
        join_summary(texts, centres, ["crowd"]).mapInArrow(
            comparator.measure, CENTRE_COMPARISON_SCHEMA
        )
    )

    exclusive_ratio = F.col("own") / F.col("shingles") - EPSILON
    max_distance = 1 - comparator.threshold
    status = F.when(F.col("close"), CLOSE).when(exclusive_ratio > max_distance, ALONE)
    status = status.when(
        exclusive_ratio > max_distance / (1 + comparator.threshold), APART
    ).alias("standing")
    cluster_key = F.struct(
        "close", F.when(F.col("close"), F.col("crowd")).otherwise(0)
    ).alias("around")
    classified_docs = centre_comparisons.join(
        _count_exclusive_shingles(centre_comparisons, centres), "doc_id", "left"
    ).select("doc_id", status, cluster_key)
    clustered_docs = materialize(classified_docs.dropna(subset="standing"))
    cluster_ids = clustered_docs.groupBy("around").agg(F.min("doc_id").alias("circle"))
    return materialize(
        join_summary(clustered_docs, cluster_ids, ["around"]).select(*CLUSTERS.columns)
    )


def build_intra_cluster_links(
    clusters: DataFrame, representatives: DataFrame
) -> DataFrame:
    """Return each `CLOSE` member with its cluster id and the number of documents that the other members represent."""
    members = clusters.filter(F.col("standing") == CLOSE).join(
        representatives.select("doc_id", "copies"), "doc_id"
    )
    cluster_totals = members.groupBy("circle").agg(F.sum("copies").alias("total"))
    return join_summary(members, cluster_totals, ["circle"]).selectExpr(
        "doc_id", "circle", "total - copies"
    )


def _count_exclusive_shingles(
    centre_comparisons: DataFrame, centres: DataFrame
) -> DataFrame:
    """Count each document's shingles that occur in no other text or centre, as `own`. Zero counts are omitted."""
    occurrences = union_by_name(
        centre_comparisons.select(F.explode("added").alias("shingle"), "doc_id"),
        centres.select(F.explode("centre").alias("shingle")),
    )
    shingle_counts = occurrences.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.max("doc_id").alias("doc_id")
    )
    return (
        shingle_counts.filter("holders = 1 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.count("*").alias("own"))
    )
