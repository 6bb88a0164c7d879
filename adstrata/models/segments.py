"""K-means clustering of users into interest segments, based on the site sections where they see ads.

Profiles and centroids are sparse tables with one row per section, so they scale to any number of sections.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import most_frequent, row_count
from adstrata.functions.urls import extract_section
from adstrata.operators.joins import join_summary
from adstrata.schemas import SILVER, Table
from adstrata.session import materialize
from adstrata.sources.snapshot import create_temp_warehouse, read_table
from adstrata.sources.warehouse import Warehouse

NUM_SEGMENTS = 8
# K-means stops once at most this fraction of users would be reassigned to another segment.
CONVERGENCE_TOLERANCE = 0.015

SEGMENT_PROFILES = Table(
    "segment_profiles", {"segment": "int", "section": "string", "mean_share": "double"}
)


def segment_users(
    warehouse: Warehouse, silver: DataFrame, tolerance: float = CONVERGENCE_TOLERANCE
) -> DataFrame:
    """Cluster users, store the centroids, and return each user's segment and squared distance to its centroid.

    The loop terminates because every iteration that reassigns users reduces the total squared distance.
    """
    user_sections = silver.select(
        "user_id", extract_section("page_url").alias("section")
    ).dropna()
    visits = materialize(
        user_sections.groupBy("user_id", "section").agg(row_count("visits"))
    )
    assignments = _init_segments(visits)
    while True:
        profiles = visits.join(assignments, "user_id").withColumn(
            "share", F.col("visits") / F.col("row_count")
        )
        centroids = materialize(_compute_centroids(profiles, assignments))
        distances = materialize(_compute_centroid_distances(profiles, centroids))
        num_to_reassign, num_users = distances.agg(
            F.count_if(F.col("nearest") != F.col("segment")), row_count()
        ).first()
        if num_to_reassign <= tolerance * num_users:
            break
        assignments = distances.select(
            "user_id", "row_count", F.col("nearest").alias("segment")
        )
    with warehouse.transaction() as tx:
        tx.replace(SEGMENT_PROFILES, centroids)
    return distances.drop("nearest")


def audience_segments(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each user to one of eight interest segments based on the site sections where they see ads.

    A user's profile is the fraction of their silver rows in each section (the first component of the URL path).
    `squared_distance` is measured from the profile to the segment centroid, which is stored in `segment_profiles`.
    """
    return segment_users(
        create_temp_warehouse(spark), read_table(spark, sf_dir, SILVER)
    )


def _init_segments(visits: DataFrame) -> DataFrame:
    """Assign initial segments by top section. The most common sections get one each, and the rest share the last."""
    top_section = most_frequent("section", "visits").alias("favourite")
    users = materialize(
        visits.groupBy("user_id").agg(F.sum("visits").alias("row_count"), top_section)
    )
    seed_sections = (
        users.groupBy("favourite")
        .count()
        .orderBy(F.desc("count"), "favourite")
        .take(NUM_SEGMENTS - 1)
    )
    segment_exprs = [
        F.when(F.col("favourite") == row["favourite"], segment)
        for segment, row in enumerate(seed_sections)
    ]
    return users.select(
        "user_id",
        "row_count",
        F.coalesce(*segment_exprs, F.lit(NUM_SEGMENTS - 1)).alias("segment"),
    )


def _compute_centroids(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    segment_sizes = F.broadcast(assignments.groupBy("segment").agg(row_count("size")))
    totals = (
        profiles.groupBy("segment", "section")
        .agg(F.sum("share").alias("total"))
        .join(segment_sizes, "segment")
    )
    return totals.select(
        "segment", "section", (F.col("total") / F.col("size")).alias("mean_share")
    )


def _compute_centroid_distances(profiles: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each user's `squared_distance` to their assigned centroid, along with the `nearest` segment."""
    mean, share = F.col("mean_share"), F.col("share")
    squared_norms = dict(centroids.groupBy("segment").agg(F.sum(mean * mean)).collect())
    means_by_segment = F.map_from_entries(
        F.collect_list(F.struct("segment", "mean_share"))
    )
    section_means = centroids.groupBy("section").agg(means_by_segment.alias("means"))

    def squared_distance_to(segment: int) -> Column:
        segment_mean = F.coalesce(F.try_element_at("means", F.lit(segment)), F.lit(0.0))
        return F.sum(share * (share - 2 * segment_mean)) + squared_norms.get(
            segment, float("inf")
        )

    grouped_by_user = join_summary(profiles, section_means, ["section"]).groupBy(
        "user_id", "row_count", "segment"
    )
    distances = grouped_by_user.agg(
        F.array(*map(squared_distance_to, range(NUM_SEGMENTS))).alias("distances")
    )
    current_distance = F.get("distances", F.col("segment"))
    min_distance = F.array_min("distances")
    # Do not reassign a user over a floating-point rounding difference.
    nearest = F.when(
        min_distance < current_distance - 1e-12,
        F.array_position("distances", min_distance) - 1,
    ).otherwise(F.col("segment"))
    return distances.select(
        "user_id",
        "row_count",
        "segment",
        F.greatest(current_distance, F.lit(0.0)).alias("squared_distance"),
        nearest.cast("int").alias("nearest"),
    )
