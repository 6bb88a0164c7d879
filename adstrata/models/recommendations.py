"""Per-user recommendations of the advertisers most likely to receive a first click.

The score is the user's expected exposure to an advertiser multiplied by the advertiser's click rate. Exposure
is the user's own event count, smoothed with a prior based on the overall traffic distribution.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import counts, row_count, sum_counters
from adstrata.functions.times import timestamp_literal
from adstrata.models.response import HOLDOUT_START
from adstrata.operators.ids import with_sequential_ids
from adstrata.schemas import SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table

NUM_RECOMMENDATIONS = 5
# Pseudo-count of average-traffic rows used to smooth user histories and advertiser click rates.
PRIOR_ROWS = 30

_BLOCK_SIZE = 4_096
_COUNTERS = ["row_count", "click_count"]


def recommend(silver: DataFrame, top_k: int = NUM_RECOMMENDATIONS) -> DataFrame:
    """For each user with a click, return the `top_k` advertisers that only other users have clicked.

    Unseen advertisers rank in the same order for every user. The exact top k are therefore among the advertisers
    the user has seen plus the top of that global ranking, which avoids a user-advertiser cross join.
    """
    keys = ["user_id", "advertiser"]
    history = materialize(
        silver.dropna(subset=keys)
        .groupBy(*keys)
        .agg(row_count(), *counts(["click_count"]))
    )
    advertisers = materialize(
        with_sequential_ids(
            _get_clicked_advertisers(history), ["obscurity", "advertiser"], after=0
        )
    )

    users_with_clicks = (
        history.filter(F.col("click_count") > 0)
        .groupBy("user_id")
        .agg(row_count("clicked"))
    )
    # Generate ranks in blocks to keep the arrays small, even for a crawler that clicked every advertiser.
    max_rank_sql = f"clicked + {top_k}"
    rank_blocks = users_with_clicks.selectExpr(
        "*", f"explode(sequence(1, {max_rank_sql}, {_BLOCK_SIZE})) AS first"
    )
    top_ranks = rank_blocks.selectExpr(
        "user_id",
        f"explode(sequence(first, least(first + {_BLOCK_SIZE - 1}, {max_rank_sql}))) AS id",
    )
    global_candidates = top_ranks.join(advertisers, "id").select(*keys)
    candidates = history.join(users_with_clicks, "user_id", "left_semi").unionByName(
        global_candidates, allowMissingColumns=True
    )
    unclicked = (
        candidates.groupBy(*keys)
        .agg(*sum_counters(_COUNTERS))
        .filter(F.col("click_count") == 0)
    )

    score = (F.col("row_count") + PRIOR_ROWS * F.col("traffic_share")) * F.col(
        "click_rate"
    )
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("score"), "id")
    )
    ranked = (
        unclicked.join(advertisers, "advertiser")
        .withColumn("score", score)
        .withColumn("list_position", rank)
    )
    return ranked.filter(F.col("list_position") <= top_k).select(
        "user_id", "list_position", "advertiser", "score"
    )


def advertiser_recommendations(
    spark: SparkSession, sf_dir: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Recommend the top five advertisers that each user had not clicked before `as_of`.

    Only users and advertisers with at least one click are eligible. Recommendations are ranked by descending
    `score`. A user gets fewer than five only if too few eligible advertisers remain.
    """
    return recommend(
        read_table(spark, sf_dir, SILVER).filter(
            F.col("cleaning_time") < timestamp_literal(as_of)
        )
    )


def _get_clicked_advertisers(history: DataFrame) -> DataFrame:
    """Return advertisers with at least one click. Lower `obscurity` means a higher score for unexposed users."""
    advertisers = materialize(
        history.groupBy("advertiser").agg(*sum_counters(_COUNTERS))
    )
    total_rows, total_clicks = advertisers.agg(*sum_counters(_COUNTERS)).first()
    traffic_share = F.col("row_count") / max(total_rows, 1)
    click_rate = (
        F.col("click_count") + PRIOR_ROWS * total_clicks / max(total_rows, 1)
    ) / (F.col("row_count") + PRIOR_ROWS)
    return advertisers.filter(F.col("click_count") > 0).select(
        "advertiser",
        traffic_share.alias("traffic_share"),
        click_rate.alias("click_rate"),
        (-traffic_share * click_rate).alias("obscurity"),
    )
