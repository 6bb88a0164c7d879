"""Page selection for advertiser reach, using greedy maximum coverage."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count, frequency_sort_key
from adstrata.functions.urls import extract_page
from adstrata.operators.joins import union_by_name
from adstrata.schemas import SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import IMPRESSION

PLAN_LENGTH = 10


def plan_pages(silver: DataFrame, max_pages: int = PLAN_LENGTH) -> DataFrame:
    """Greedily select up to `max_pages` pages per advertiser by incremental reach.

    Each iteration selects one page for every advertiser in a single pass over the unreached users. Only
    aggregated counts are grouped by advertiser, so a large advertiser does not become a hot key.
    """
    impressions = silver.filter(is_event(IMPRESSION)).select(
        "advertiser", extract_page("page_url").alias("page"), "user_id"
    )
    unreached = materialize(impressions.dropna().distinct())
    audience_sizes = unreached.groupBy("advertiser").agg(
        F.count_distinct("user_id").alias("users")
    )
    selections = [_select_best_pages(unreached)]
    while len(selections) < max_pages and not selections[-1].isEmpty():
        reached = unreached.join(selections[-1], ["advertiser", "page"], "left_semi")
        unreached = materialize(
            unreached.join(reached, ["advertiser", "user_id"], "left_anti")
        )
        selections.append(_select_best_pages(unreached))

    plans = union_by_name(
        *[
            df.withColumn("pick_number", F.lit(rank))
            for rank, df in enumerate(selections, start=1)
        ]
    )
    cumulative_reach = F.sum("added_users").over(
        Window.partitionBy("advertiser").orderBy("pick_number")
    )
    with_reach = plans.join(audience_sizes, "advertiser").withColumn(
        "reached_users", cumulative_reach
    )
    reach_share = F.expr("reached_users / users AS reach_share")
    return with_reach.select(
        "advertiser", "pick_number", "page", "added_users", "reached_users", reach_share
    )


def page_reach_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build a plan of up to ten pages per advertiser that greedily maximizes unique user reach.

    A page is a URL without its query and fragment. It reaches the users with an impression for the advertiser
    on that page. Ties are broken by ascending page. A plan stops early once its `reach_share` is 1.
    """
    return plan_pages(read_table(spark, sf_dir, SILVER))


def _select_best_pages(unreached: DataFrame) -> DataFrame:
    marginal_gains = unreached.groupBy("advertiser", "page").agg(row_count("gain"))
    best_pages = marginal_gains.groupBy("advertiser").agg(
        F.min(frequency_sort_key("page", "gain")).alias("best")
    )
    return materialize(
        best_pages.selectExpr(
            "advertiser", "best.value AS page", "-best.rarity AS added_users"
        )
    )
