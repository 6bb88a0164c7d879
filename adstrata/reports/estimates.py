"""Approximate audience metrics based on sketches, whose size is bounded regardless of user count."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count, sum_counters
from adstrata.operators.joins import semi_join, anti_join, union_by_name
from adstrata.operators.overlap import find_candidate_pairs
from adstrata.plans.changes import consume_changes
from adstrata.reports.audiences import get_audience_pairs, join_advertiser_metrics
from adstrata.schemas import SILVER, Table
from adstrata.session import materialize, materialized, get_parallelism, with_settings
from adstrata.sources.snapshot import create_temp_warehouse, read_table
from adstrata.sources.warehouse import Transaction, Warehouse
from adstrata.vocabulary import IMPRESSION

# HyperLogLog sketches of at most 16 KB, with a standard error of 0.8%.
HLL_PRECISION = 14
# Users sampled per audience, which keeps the similarity error within about 0.02.
SAMPLE_SIZE = 512
MIN_SIMILARITY = 0.15

# By default, Spark falls back from hash to sort-based aggregation once a task holds more than 128 sketches.
_SKETCH_AGG_SETTINGS = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "8192"
}

DAILY_REACH = Table(
    "daily_reach", {"advertiser": "string", "event_date": "date", "users": "binary"}
)
_SKETCH_KEY = ["advertiser", "event_date"]


def upsert_daily_sketches(warehouse: Warehouse, silver: DataFrame) -> DataFrame:
    """Merge users with an impression into the stored sketch for each advertiser and day, and return the table.

    Idempotent: reprocessing the same rows has no effect.
    """
    with warehouse.transaction() as tx:
        return _merge_sketches(tx, tx.read(DAILY_REACH), _select_impressions(silver))


def update_daily_sketches(warehouse: Warehouse) -> DataFrame:
    """Incrementally apply the changes to silver since the last call, and return the updated sketches.

    HLL sketches do not support deletes, so any advertiser and day with removed rows is rebuilt.
    """
    with warehouse.transaction() as tx:
        changes = consume_changes(tx, SILVER, DAILY_REACH)
        existing_sketches = tx.read(DAILY_REACH)
        new_impressions = _select_impressions(changes.gained)
        if changes.lost is None:
            return _merge_sketches(tx, existing_sketches, new_impressions)
        with materialized(
            _select_impressions(changes.lost).select(*_SKETCH_KEY).distinct()
        ) as stale_keys:
            rebuild_impressions = semi_join(
                _select_impressions(tx.read(SILVER)), stale_keys
            )
            return _merge_sketches(
                tx,
                anti_join(existing_sketches, stale_keys),
                new_impressions.union(rebuild_impressions),
            )


def estimate_reach_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate each advertiser's `reach` over an inclusive date range, using only the daily sketches."""
    sketches_in_range = sketches.filter(
        F.col("event_date").between(start_date, end_date)
    )
    return sketches_in_range.groupBy("advertiser").agg(
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("reach")
    )


def rolling_reach(sketches: DataFrame) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative reach per advertiser and day."""
    window = Window.partitionBy("advertiser").orderBy(F.unix_date("event_date"))
    return sketches.select(
        "advertiser",
        "event_date",
        F.hll_sketch_estimate("users").alias("day_reach"),
        F.hll_sketch_estimate(
            F.hll_union_agg("users").over(window.rangeBetween(-6, 0))
        ).alias("week_reach"),
        F.hll_sketch_estimate(F.hll_union_agg("users").over(window)).alias(
            "total_reach"
        ),
    )


def estimate_segment_reach(silver: DataFrame) -> DataFrame:
    """Count rows and estimate distinct users over a cube of gender, income and location."""
    keys = ["gender", "income", "location"]
    sketches = materialize(_build_sketches(silver.dropna(subset="user_id"), keys))
    cube = sketches.cube(*keys).agg(
        F.grouping_id().cast("int").alias("total_mask"),
        *sum_counters(["row_count"]),
        F.hll_sketch_estimate(F.hll_union_agg("users")).alias("reach"),
    )
    return cube.select("total_mask", *keys, "row_count", "reach")


def find_similar_audiences(
    silver: DataFrame, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Find advertiser pairs whose audiences have an estimated Jaccard index of at least `min_similarity`.

    Each audience is sampled by keeping the users with the lowest hashes (bottom-k MinHash); small audiences
    are kept in full. Only the pairs returned by `find_candidate_pairs` are compared.
    """
    members = materialize(
        get_audience_pairs(silver).withColumn("user_id", F.xxhash64("user_id"))
    )
    hash_rank = F.row_number().over(Window.partitionBy("advertiser").orderBy("user_id"))
    sampled = materialize(
        members.withColumn("position", hash_rank).filter(
            F.col("position") <= SAMPLE_SIZE
        )
    )
    sizes = materialize(members.groupBy("advertiser").agg(row_count("users")))
    samples = sampled.groupBy("advertiser").agg(
        F.collect_list("user_id").alias("sample")
    )

    candidates = join_advertiser_metrics(
        find_candidate_pairs(
            sampled.join(sizes, "advertiser"), SAMPLE_SIZE, min_similarity
        ),
        sizes,
    )
    size_filtered = candidates.filter(
        F.least("users_a", "users_b") / F.greatest("users_a", "users_b")
        >= min_similarity
    )
    # Pairs are small but expensive to score, so without a repartition Spark would run them in too few tasks.
    repartitioned = size_filtered.repartition(get_parallelism(silver.sparkSession))
    scored = join_advertiser_metrics(repartitioned, samples).select(
        "advertiser_a", "advertiser_b", _estimate_jaccard().alias("jaccard")
    )
    return scored.filter(F.col("jaccard") >= min_similarity)


def approx_rolling_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each advertiser's daily, seven-day and cumulative reach from stored daily sketches.

    Reach is the number of distinct users with an impression. It is not additive across days, but its sketches
    can be merged. Returns one row per advertiser and day with an impression; the standard error is below 1%.
    """
    return rolling_reach(
        upsert_daily_sketches(
            create_temp_warehouse(spark), read_table(spark, sf_dir, SILVER)
        )
    )


def approx_segment_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate distinct users for every combination of gender, income and location, for planning.

    A rolled-up column is null and has its bit set in `total_mask`: 4 for gender, 2 for income and 1 for
    location. `row_count` is exact, and `reach` has a standard error below 1%.
    """
    return estimate_segment_reach(read_table(spark, sf_dir, SILVER))


def approx_similar_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find advertisers whose audiences overlap substantially.

    Returns one row per pair with an estimated Jaccard index of at least 0.15, with the two names in ascending
    order. The index is exact for audiences of up to 512 users.
    """
    return find_similar_audiences(read_table(spark, sf_dir, SILVER))


def _select_impressions(silver: DataFrame) -> DataFrame:
    impressions = silver.filter(is_event(IMPRESSION))
    return impressions.selectExpr(
        "advertiser", "date(cleaning_time) AS event_date", "user_id"
    ).dropna()


def _build_sketches(df: DataFrame, keys: list[str]) -> DataFrame:
    (configured_df,) = with_settings(_SKETCH_AGG_SETTINGS, df)
    return configured_df.groupBy(*keys).agg(
        row_count(), F.hll_sketch_agg("user_id", HLL_PRECISION).alias("users")
    )


def _merge_sketches(
    tx: Transaction, existing_sketches: DataFrame, impressions: DataFrame
) -> DataFrame:
    combined = union_by_name(
        _build_sketches(impressions, _SKETCH_KEY), existing_sketches
    )
    return tx.replace(
        DAILY_REACH,
        combined.groupBy(*_SKETCH_KEY).agg(F.hll_union_agg("users").alias("users")),
    )


def _estimate_jaccard() -> Column:
    """Estimate the Jaccard index of two audiences from their sizes and samples.

    The sample with the lower hash threshold sets the scale factor, because the other sample contains every
    shared user up to that threshold.
    """

    def hash_threshold(side: str) -> Column:
        return F.when(
            F.col(f"users_{side}") > SAMPLE_SIZE, F.array_max(f"sample_{side}")
        ).otherwise(2**63 - 1)

    reference_size = F.when(
        hash_threshold("a") < hash_threshold("b"), F.col("users_a")
    ).otherwise(F.col("users_b"))
    scaled_overlap = F.size(F.array_intersect("sample_a", "sample_b")) * F.greatest(
        reference_size / SAMPLE_SIZE, F.lit(1)
    )
    intersection_size = F.least(scaled_overlap, "users_a", "users_b")
    return intersection_size / (F.col("users_a") + F.col("users_b") - intersection_size)
