"""Audience overlap between advertisers: shared user counts and candidate pairs for similarity joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.operators.joins import join_summary
from adstrata.operators.timeline import Timeline, total
from adstrata.session import materialize, get_parallelism

TILE_SIZE = 256
# Log base for bucketing audience sizes. With this value, each size up to 7 gets its own bucket.
_SIZE_CLASS_LOG_BASE = 1.2


def build_advertiser_lists(
    audiences: DataFrame, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Collect each user's sorted `advertisers` into chunks numbered by `part`.

    `audiences` must hold distinct, materialized (`user_id`, `advertiser`) rows. Any extra columns are also used
    as grouping keys. No chunk exceeds `tile_size`, even for a crawler that saw every advertiser.
    """
    keys = audiences.drop("advertiser").columns
    indexed = (
        Timeline.of(audiences, keys, ["advertiser"])
        .looking_back(before=total(F.lit(1)))
        .rows
    )
    chunks = indexed.groupBy(
        *keys, F.expr(f"zeroifnull(before) div {tile_size} + 1").alias("part")
    )
    return materialize(
        chunks.agg(F.sort_array(F.collect_list("advertiser")).alias("advertisers"))
    )


def count_shared_users(chunks: DataFrame) -> DataFrame:
    """Count shared users for each overlapping advertiser pair, given the output of `build_advertiser_lists`.

    This is a tiled sparse matrix product with two chunks per tile. Tiles are distributed across all tasks to
    avoid skew from crawlers. Only chunks and partial counts are shuffled, never one row per user and pair.
    """
    later_chunks = chunks.filter(F.col("part") > 1).toDF(
        "user_id", "later_part", "partners"
    )
    off_diagonal_tiles = (
        chunks.join(later_chunks, "user_id")
        .filter(F.col("part") < F.col("later_part"))
        .select("advertisers", "partners")
    )
    diagonal_tiles = chunks.filter(F.size("advertisers") > 1).select(
        "advertisers", F.col("advertisers").alias("partners")
    )
    return _count_pairs(diagonal_tiles.union(off_diagonal_tiles))


def find_candidate_pairs(
    samples: DataFrame,
    sample_size: int,
    min_similarity: float,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the advertiser pairs whose Jaccard similarity could reach `min_similarity`.

    `samples` holds up to `sample_size` `user_id` rows per `advertiser`, with the full audience size in `users`.
    At threshold t, audiences of sizes a and b must share t / (1 + t) * (a + b) users. With users sorted by
    ascending frequency, that many must remain on both sides from the first shared user onward, which bounds the
    other audience's size (the positional filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
    Detection", 2008). Advertisers are bucketed by their size and that bound, and only compatible buckets are
    paired. A crawler sorts last in every audience, so it only generates pairs that it alone makes similar.
    """
    with_frequency = join_summary(
        samples, samples.groupBy("user_id").agg(row_count("advertisers")), ["user_id"]
    )
    suffix_length = F.row_number().over(
        Window.partitionBy("advertiser").orderBy(F.desc("advertisers"), "user_id")
    )
    audience_size = F.col("users")
    # A sample at its size cap holds only some of the shared users, so this many may suffice for any partner size.
    skip_positional_filter = suffix_length / sample_size >= min_similarity
    max_partner_size = F.when(
        skip_positional_filter, audience_size / min_similarity
    ).otherwise(suffix_length * (1 + 1 / min_similarity) - audience_size)
    with_limit = with_frequency.withColumn("limit", F.floor(max_partner_size + 1e-6))
    prefix_entries = with_limit.filter(
        (F.col("limit") >= 1) & (F.col("limit") / audience_size >= min_similarity)
    )
    bucket_cols = [
        _size_class(audience_size).alias("size"),
        _size_class(F.col("limit")).alias("limit"),
    ]
    chunks = build_advertiser_lists(
        materialize(prefix_entries.select("user_id", *bucket_cols, "advertiser")),
        tile_size,
    )
    partner_chunks = chunks.toDF(
        "user_id", "other_size", "other_limit", "other_part", "partners"
    )
    pair_condition = "size <= other_limit AND other_size <= limit AND advertisers[0] < element_at(partners, -1)"
    return _count_pairs(
        chunks.join(partner_chunks, "user_id").filter(pair_condition)
    ).drop("shared_users")


def _count_pairs(tiles: DataFrame) -> DataFrame:
    """Count the tiles containing each pair from `advertisers` and `partners`, where `advertiser_a < advertiser_b`."""
    repartitioned = tiles.select("advertisers", "partners").repartition(
        get_parallelism(tiles.sparkSession)
    )
    exploded = repartitioned.select(
        F.explode("advertisers").alias("advertiser_a"), "partners"
    )
    pairs = exploded.select("advertiser_a", F.explode("partners").alias("advertiser_b"))
    ordered_pairs = pairs.filter(F.col("advertiser_a") < F.col("advertiser_b"))
    return ordered_pairs.groupBy("advertiser_a", "advertiser_b").agg(
        row_count("shared_users")
    )


def _size_class(size: Column) -> Column:
    return F.floor(F.log(_SIZE_CLASS_LOG_BASE, size))
