"""Graph analysis of ad traffic: click ring detection and PageRank over page transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count, sum_counters
from adstrata.functions.times import HALF_HOUR, is_within_interval
from adstrata.operators.graphs import connected_components, page_rank
from adstrata.operators.joins import join_summary
from adstrata.operators.timeline import Timeline, running_max
from adstrata.schemas import BRONZE, SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import CLICK, IMPRESSION

RING_BURST_CLICKS = 3
TRANSITION_WINDOW = HALF_HOUR
DAMPING = 0.85
RANK_TOLERANCE = 1e-7


def find_click_rings(silver: DataFrame) -> DataFrame:
    """Find connected components of users linked by click bursts on the same pages."""
    burst_keys = ["user_id", "page_url", "cleaning_time"]
    click_counts = (
        silver.filter(is_event(CLICK))
        .select(*burst_keys)
        .dropna()
        .groupBy(*burst_keys)
        .agg(row_count())
    )
    user_pages = materialize(
        click_counts.filter(F.col("row_count") >= RING_BURST_CLICKS)
        .select("user_id", "page_url")
        .distinct()
    )

    # Represent each page by its minimum user ID, giving one edge per user-page link instead of one per user pair.
    pages = user_pages.groupBy("page_url").agg(F.min("user_id").alias("node"))
    components = connected_components(
        join_summary(user_pages, pages, ["page_url"]).withColumnRenamed(
            "user_id", "other"
        )
    )
    with_page_counts = components.join(
        pages.groupBy("node").agg(row_count("page_count")), "node", "left"
    )
    ring_sizes = with_page_counts.groupBy("component").agg(
        row_count("user_count"), *sum_counters(["page_count"])
    )
    return join_summary(components, ring_sizes, ["component"]).select(
        F.col("node").alias("user_id"),
        F.col("component").alias("ring_id"),
        "user_count",
        "page_count",
    )


def count_page_transitions(bronze: DataFrame) -> DataFrame:
    """Count impressions by `page_url` and previous page (`came_from`, null if there was no transition)."""
    order_by = ["ingestion_time", "id"]
    impressions = (
        bronze.filter(is_event(IMPRESSION))
        .select("user_id", "page_url", *order_by)
        .dropna()
    )
    timeline = Timeline.of(impressions, ["user_id"], order_by).looking_back(
        previous=running_max(F.struct(*order_by, "page_url"))
    )
    previous_url = F.col("previous.page_url")
    within_window = is_within_interval(
        F.col("previous.ingestion_time"), F.col("ingestion_time"), TRANSITION_WINDOW
    )
    source_url = F.when(
        within_window & (previous_url != F.col("page_url")), previous_url
    ).alias("came_from")
    return timeline.rows.groupBy("page_url", source_url).agg(row_count("weight"))


def rank_pages(bronze: DataFrame) -> DataFrame:
    """Return each page's inbound transition count and its PageRank in the page transition graph."""
    transitions = materialize(count_page_transitions(bronze))
    inbound_count = F.sum(
        F.when(F.col("came_from").isNotNull(), F.col("weight")).otherwise(0)
    ).alias("move_count")
    # Use numeric node IDs so PageRank does not shuffle URLs. The IDs are only stable once materialized.
    pages = materialize(
        transitions.groupBy("page_url")
        .agg(inbound_count)
        .withColumn("node", F.monotonically_increasing_id())
    )
    # Force a sort-merge join: URLs compress so well that Spark would broadcast far more data than its threshold intends.
    pages = pages.hint("merge")
    sources = pages.select(
        F.col("page_url").alias("came_from"), F.col("node").alias("source")
    )
    targets = pages.select("page_url", F.col("node").alias("target"))
    edges = (
        transitions.join(sources, "came_from")
        .join(targets, "page_url")
        .select("source", "target", "weight")
    )
    ranks = page_rank(pages.select("node"), materialize(edges), DAMPING, RANK_TOLERANCE)
    return pages.join(ranks, "node").select(
        "page_url", "move_count", F.col("rank").alias("importance")
    )


def click_rings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Detect groups of users connected by click bursts on the same pages.

    Three or more clicks on a page in one routing run link a user to that page. A ring is a connected component
    of these links, identified by its minimum user ID. Returns one row per user in a ring of two or more users.
    """
    return find_click_rings(read_table(spark, sf_dir, SILVER))


def page_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank ad-serving pages by user navigation to guide ad placement.

    A transition occurs when a user's next bronze impression is on a different page within 30 minutes.
    `importance` is the PageRank over these transitions (damping factor 0.85) and sums to 1 across all pages.
    """
    return rank_pages(read_table(spark, sf_dir, BRONZE))
