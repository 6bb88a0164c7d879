"""Forecast daily impressions by splitting each weekday's overall volume by the advertisers' recent shares.

Weekday seasonality is pooled across advertisers to reduce noise in the forecasts of small advertisers.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event
from adstrata.functions.numbers import safe_divide
from adstrata.models.response import HOLDOUT_START
from adstrata.reports.trends import compute_daily_counts
from adstrata.schemas import SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import IMPRESSION

HORIZON_DAYS = 7
# Half-life of the exponential decay used to weight past days.
HALF_LIFE_DAYS = 7


def forecast_impressions(silver: DataFrame, start_date: date) -> DataFrame:
    """Return daily forecast and actual counts from `start_date` for each advertiser with earlier impressions."""
    day = F.col("event_date")
    impressions = F.col("impression_count")
    daily_counts = materialize(
        compute_daily_counts(silver.filter(is_event(IMPRESSION)))
    )
    history = daily_counts.filter(day < start_date)
    decay = F.pow(0.5, F.datediff(F.lit(start_date), day) / HALF_LIFE_DAYS)
    weighted_volume = F.sum(decay * impressions)
    weekday = F.weekday(day).alias("weekday")

    daily_totals = history.groupBy(day).agg(
        F.sum(impressions).alias("impression_count")
    )
    weekday_volumes = daily_totals.groupBy(weekday).agg(
        safe_divide(weighted_volume, F.sum(decay)).alias("volume")
    )
    total_volume, avg_daily_volume = daily_totals.agg(
        weighted_volume, safe_divide(weighted_volume, F.sum(decay))
    ).first()
    shares = history.groupBy("advertiser").agg(
        safe_divide(weighted_volume, F.lit(total_volume)).alias("share")
    )

    horizon = F.sequence(
        F.lit(start_date), F.lit(start_date + timedelta(days=HORIZON_DAYS - 1))
    )
    forecast_days = shares.withColumn("event_date", F.explode(horizon)).select(
        "*", weekday
    )
    joined = forecast_days.join(F.broadcast(weekday_volumes), "weekday", "left").join(
        daily_counts, ["advertiser", "event_date"], "left"
    )
    forecast = F.col("share") * F.coalesce("volume", F.lit(avg_daily_volume))
    return joined.select(
        "advertiser",
        "event_date",
        F.coalesce(impressions, F.lit(0)).alias("actual_count"),
        F.coalesce(forecast, F.lit(0.0)).alias("forecast_count"),
    )


def impression_forecast(
    spark: SparkSession, sf_dir: str, as_of: date = HOLDOUT_START
) -> DataFrame:
    """Forecast each advertiser's daily impressions for the week starting at `as_of`, alongside the actuals.

    Returns seven rows per advertiser with an earlier impression. The forecast uses only the days before `as_of`.
    """
    return forecast_impressions(read_table(spark, sf_dir, SILVER), as_of)
