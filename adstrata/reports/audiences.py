"""Exact audience metrics for advertisers: reach, overlap and retention."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count
from adstrata.functions.numbers import safe_divide
from adstrata.operators.joins import join_summary
from adstrata.operators.overlap import build_advertiser_lists, count_shared_users
from adstrata.schemas import SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import IMPRESSION

EFFECTIVE_FREQUENCY = 3


def get_audience_pairs(silver: DataFrame) -> DataFrame:
    """Return the distinct (advertiser, user) pairs."""
    return (
        silver.filter("advertiser IS NOT NULL AND user_id IS NOT NULL")
        .select("advertiser", "user_id")
        .distinct()
    )


def join_advertiser_metrics(
    pairs: DataFrame, advertiser_metrics: DataFrame
) -> DataFrame:
    """Join `advertiser_metrics` to both sides of each advertiser pair, with the column suffixes `_a` and `_b`."""
    for side in ("a", "b"):
        renamed = advertiser_metrics.toDF(
            *[f"{name}_{side}" for name in advertiser_metrics.columns]
        )
        pairs = join_summary(pairs, renamed, [f"advertiser_{side}"])
    return pairs


def compute_reach_metrics(silver: DataFrame) -> DataFrame:
    """Compute impression reach and frequency per advertiser.

    The median is computed from a frequency histogram to avoid sorting each advertiser's users.
    """
    frequency = F.col("frequency")
    users = F.col("users")
    impressions = silver.filter(is_event(IMPRESSION)).filter(
        "advertiser IS NOT NULL AND user_id IS NOT NULL"
    )
    pairs = impressions.groupBy("advertiser", "user_id").agg(row_count("frequency"))
    histogram = pairs.groupBy("advertiser", "frequency").agg(row_count("users"))
    advertiser_window = Window.partitionBy("advertiser")
    at_or_above_median = 2 * F.sum(users).over(
        advertiser_window.orderBy(frequency)
    ) >= F.sum(users).over(advertiser_window)
    metrics = (
        histogram.withColumn("past_middle", at_or_above_median)
        .groupBy("advertiser")
        .agg(
            F.sum(users).alias("reach"),
            F.sum(F.when(frequency >= EFFECTIVE_FREQUENCY, users).otherwise(0)).alias(
                "reach_3_plus"
            ),
            safe_divide(F.sum(users * frequency), F.sum(users)).alias("mean_frequency"),
            F.min(F.when(F.col("past_middle"), frequency)).alias("median_frequency"),
            F.max(frequency).alias("max_frequency"),
        )
    )

    has_one_advertiser = (F.sum(frequency) == F.max(frequency)).alias("is_exclusive")
    per_user = pairs.groupBy("user_id").agg(
        has_one_advertiser, F.min("advertiser").alias("advertiser")
    )
    exclusive_reach = (
        per_user.filter("is_exclusive")
        .groupBy("advertiser")
        .agg(row_count("exclusive_reach"))
    )
    joined = metrics.join(exclusive_reach, "advertiser", "left").fillna(
        {"exclusive_reach": 0}
    )
    return joined.select(
        "advertiser",
        "reach",
        "reach_3_plus",
        "exclusive_reach",
        "mean_frequency",
        "median_frequency",
        "max_frequency",
    )


def compute_audience_overlap(silver: DataFrame) -> DataFrame:
    """Compute the shared user count, audience sizes and Jaccard index for each advertiser pair with a common user."""
    members = materialize(get_audience_pairs(silver))
    audience_sizes = members.groupBy("advertiser").agg(row_count("users"))
    pairs = join_advertiser_metrics(
        count_shared_users(build_advertiser_lists(members)), audience_sizes
    )
    jaccard = safe_divide(
        "shared_users", F.col("users_a") + F.col("users_b") - F.col("shared_users")
    )
    return pairs.select(
        "advertiser_a",
        "advertiser_b",
        "shared_users",
        "users_a",
        "users_b",
        jaccard.alias("jaccard"),
    )


def compute_weekly_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention per advertiser, with users grouped into cohorts by their first active week."""
    week_start = F.trunc(F.col("cleaning_time").cast("date"), "week").alias("week")
    # Deduplicate to one row per advertiser, user and week, regardless of event volume.
    activity = silver.select("advertiser", "user_id", week_start).dropna().distinct()
    with_cohort = activity.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("advertiser", "user_id"))
    )
    week_offset = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset")
    )
    active_counts = with_cohort.groupBy("advertiser", "cohort_week", week_offset).agg(
        row_count("active_users")
    )
    cohort_window = Window.partitionBy("advertiser", "cohort_week")
    with_cohort_size = active_counts.withColumn(
        "cohort_users", F.max("active_users").over(cohort_window)
    )
    return with_cohort_size.withColumn(
        "retention", safe_divide("active_users", "cohort_users")
    )


def reach_and_frequency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact reach and frequency of each advertiser.

    A user's frequency is their impression count for the advertiser in silver. `reach_3_plus` counts users
    with at least three impressions, and `exclusive_reach` counts those who saw no other advertiser. With an
    even number of users, the median is the lower of the two middle frequencies.
    """
    return compute_reach_metrics(read_table(spark, sf_dir, SILVER))


def audience_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the exact number of users shared by each pair of advertisers.

    All event types count. Pairs with no common user are omitted, and the names in a pair are in ascending order.
    A single user who saw every advertiser produces every possible pair, so use `approx_similar_audiences`
    when the number of advertisers is very large.
    """
    return compute_audience_overlap(read_table(spark, sf_dir, SILVER))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return how many users in each advertiser's weekly cohort of new users are active in later weeks.

    Weeks start on Monday and are based on routing time. There is one row per advertiser, `cohort_week` and
    `week_offset` in which a user from the cohort has any event for that advertiser.
    """
    return compute_weekly_retention(read_table(spark, sf_dir, SILVER))
