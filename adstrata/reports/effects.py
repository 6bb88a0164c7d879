"""Attribution of week-over-week changes in each advertiser's click-through rate (CTR)."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import counts, is_event
from adstrata.operators.joins import join_summary
from adstrata.schemas import SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import CLICK, IMPRESSION

_WEEK_KEY = ["advertiser", "week_start"]


def pair_consecutive_weeks(silver: DataFrame) -> DataFrame:
    """Count impressions and clicks per advertiser, week and campaign, alongside the previous week's counts.

    `shown_0` and `clicked_0` cover the current week; `shown_1` and `clicked_1` cover the previous week.
    """
    events = silver.filter(is_event(IMPRESSION, CLICK)).dropna(
        subset=["advertiser", "cleaning_time"]
    )
    with_week = events.withColumn(
        "week_start", F.trunc(F.col("cleaning_time").cast("date"), "week")
    )
    weekly = with_week.groupBy(*_WEEK_KEY, "campaign").agg(
        *counts(["impression_count", "click_count"])
    )
    exploded = weekly.withColumn("age", F.explode(F.lit([0, 1]))).withColumn(
        "week_start", F.expr("week_start + 7 * age")
    )
    return exploded.groupBy(*_WEEK_KEY, "campaign").agg(
        *[
            F.expr(f"sum(if(age = {age}, impression_count, 0)) AS shown_{age}")
            for age in (0, 1)
        ],
        *[
            F.expr(f"sum(if(age = {age}, click_count, 0)) AS clicked_{age}")
            for age in (0, 1)
        ],
    )


def compute_rate_and_mix_effects(week_pairs: DataFrame) -> DataFrame:
    """Decompose each campaign's contribution to the CTR change into a rate effect and a traffic mix effect."""
    totals = week_pairs.groupBy(*_WEEK_KEY).agg(
        *[F.sum(f"shown_{age}").alias(f"all_{age}") for age in (0, 1)]
    )
    with_totals = join_summary(
        week_pairs, totals.filter("all_0 > 0 AND all_1 > 0"), _WEEK_KEY
    )
    (share, prev_share), (rate, prev_rate), (contribution, prev_contribution) = (
        [F.try_divide(f"{numerator}_{age}", f"{denominator}_{age}") for age in (0, 1)]
        for numerator, denominator in [
            ("shown", "all"),
            ("clicked", "shown"),
            ("clicked", "all"),
        ]
    )
    return with_totals.select(
        *_WEEK_KEY,
        "campaign",
        (contribution - prev_contribution).alias("total_effect"),
        F.zeroifnull((rate - prev_rate) * (share + prev_share) / 2).alias(
            "rate_effect"
        ),
        F.coalesce(
            (share - prev_share) * (rate + prev_rate) / 2,
            contribution - prev_contribution,
        ).alias("mix_effect"),
    )


def ctr_change_drivers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each advertiser's week-over-week CTR change to its campaigns.

    Returns one row per campaign and week (starting Monday) where the advertiser had impressions in both that week
    and the previous one. `total_effect` sums to the CTR change across the advertiser's campaigns. `rate_effect`
    comes from the campaign's own CTR and `mix_effect` from its share of impressions. If a campaign has
    impressions in only one of the two weeks, its entire effect is attributed to mix.
    """
    return compute_rate_and_mix_effects(
        materialize(pair_consecutive_weeks(read_table(spark, sf_dir, SILVER)))
    )
