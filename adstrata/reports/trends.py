"""Advertiser time series. Events are pre-aggregated by day or hour, so window functions never run on raw events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import (
    EVENT_COUNTERS,
    counts,
    rates,
    frequency_sort_key,
)
from adstrata.functions.numbers import safe_divide
from adstrata.functions.times import HOUR, next_bucket_start
from adstrata.operators.gold import TALLY_KEY, tally
from adstrata.schemas import SILVER
from adstrata.sources.snapshot import read_table

ANOMALY_MIN_CLICKS = 5
ANOMALY_DEVIATIONS = 3


def compute_daily_counts(silver: DataFrame) -> DataFrame:
    """Count events by type per advertiser and routing date."""
    events = silver.dropna(subset=["advertiser", "cleaning_time"])
    return events.groupBy(
        "advertiser", F.col("cleaning_time").cast("date").alias("event_date")
    ).agg(*counts())


def compute_rate_trend(silver: DataFrame) -> DataFrame:
    """Compute daily and trailing seven-day rates for every date from an advertiser's first event to its last."""
    day = F.col("event_date")
    gap_end_date = F.date_sub(
        F.lead(day).over(Window.partitionBy("advertiser").orderBy(day)), 1
    )
    date_ranges = compute_daily_counts(silver).withColumn(
        "days", F.sequence(day, F.coalesce(gap_end_date, day))
    )
    date_spine = date_ranges.select(
        "advertiser",
        F.posexplode("days").alias("quiet_for", "event_date"),
        *EVENT_COUNTERS,
    )
    zero_filled_counts = {
        name: F.when(F.col("quiet_for") == 0, F.col(name)).otherwise(0)
        for name in EVENT_COUNTERS
    }

    impressions, clicks, conversions = [
        _sum_over_days(name, -6, 0) for name in EVENT_COUNTERS
    ]
    rates_7d = [
        safe_divide(clicks, impressions).alias("ctr_7d"),
        safe_divide(conversions, impressions).alias("conversion_rate_7d"),
    ]
    return (
        date_spine.withColumns(zero_filled_counts)
        .drop("quiet_for")
        .select("*", *rates(["ctr"]), *rates_7d)
    )


def find_anomalous_days(silver: DataFrame) -> DataFrame:
    """Find days whose clicks are more than three Poisson standard deviations from the prior seven-day baseline."""
    daily_counts = compute_daily_counts(silver).withColumns(
        {
            "past_clicks": _sum_over_days("click_count", -7, -1),
            "past_impressions": _sum_over_days("impression_count", -7, -1),
        }
    )
    # Scale both sides by past impressions, so that the comparisons use exact integer arithmetic.
    scale = F.col("past_impressions").cast("decimal(38, 0)")
    expected = F.col("impression_count").cast("decimal(38, 0)") * F.col("past_clicks")
    residual = F.col("click_count") * scale - expected
    has_min_clicks = (F.col("click_count") >= ANOMALY_MIN_CLICKS) | (
        expected >= ANOMALY_MIN_CLICKS * scale
    )
    # A squared residual that overflows 38 digits exceeds any threshold, so treat it as an outlier.
    is_outlier = F.coalesce(
        F.try_multiply(residual, residual) > ANOMALY_DEVIATIONS**2 * expected * scale,
        F.lit(True),
    )
    return daily_counts.filter((scale > 0) & has_min_clicks & is_outlier).select(
        "advertiser",
        "event_date",
        "impression_count",
        "click_count",
        safe_divide(expected.cast("double"), "past_impressions").alias(
            "expected_clicks"
        ),
        F.when(residual > 0, "high").otherwise("low").alias("direction"),
    )


def compute_gold_by_hour(silver: DataFrame) -> DataFrame:
    """Compute each advertiser's cumulative rates and top location and campaign at each hourly refresh with new rows.

    Running counts never decrease, so the top value at any hour is the one with the highest running count so far.
    A location or campaign therefore needs a row only for the hours in which it occurs. The window functions run
    on these aggregates rather than raw events, and share one shuffle.
    """
    events = silver.dropna(subset=["advertiser", "cleaning_time"])
    hourly_counts = tally(
        events.withColumn(
            "refresh_time", next_bucket_start(F.col("cleaning_time"), HOUR)
        ),
        "refresh_time",
    )
    running_count = F.sum("row_count").over(
        Window.partitionBy(*TALLY_KEY).orderBy("refresh_time")
    )

    advertiser_window = Window.partitionBy("advertiser").orderBy("refresh_time")
    cumulative_window = advertiser_window.rowsBetween(Window.unboundedPreceding, 0)
    counters = {
        name: F.sum(F.when(F.col("by_campaign"), F.col(name)))
        for name in ["row_count", *EVENT_COUNTERS]
    }
    with_running_count = hourly_counts.repartition("advertiser").withColumn(
        "so_far", running_count
    )
    cumulative_metrics = with_running_count.withColumns(
        {
            **{
                name: counter.over(cumulative_window)
                for name, counter in counters.items()
            },
            **{
                name: F.min(frequency_sort_key(name, "so_far")).over(cumulative_window)[
                    "value"
                ]
                for name in ("location", "campaign")
            },
            "ends_hour": ~F.lead("refresh_time")
            .over(advertiser_window)
            .eqNullSafe(F.col("refresh_time")),
        }
    )
    return cumulative_metrics.filter("ends_hour").select(
        "advertiser",
        "refresh_time",
        "row_count",
        *rates(),
        F.col("location").alias("city_most_engaged"),
        F.col("campaign").cast("string").alias("campaign_most_engaged"),
    )


def daily_rate_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each advertiser's daily and trailing seven-day rates, filling in days without events.

    Returns one row per day from the advertiser's first routing date to its last. The seven-day rates are ratios
    of seven-day sums, so low-traffic days carry less weight than high-traffic days.
    """
    return compute_rate_trend(read_table(spark, sf_dir, SILVER))


def ctr_anomalies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the days on which an advertiser received far more or fewer clicks than its recent CTR predicts.

    Expected clicks are the day's impressions times the CTR of the previous seven days. A day is flagged as
    `high` or `low` if its clicks differ from that by more than three Poisson standard deviations, and either
    the actual or the expected count is at least five.
    """
    return find_anomalous_days(read_table(spark, sf_dir, SILVER))


def gold_hourly_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconstruct the history of hourly refreshes, since gold stores only its latest state.

    Returns one row per advertiser and hour with new silver rows, labeled by the end of that hour. The event
    ratios and the most engaged location and campaign are cumulative over all of its rows up to that time.
    """
    return compute_gold_by_hour(read_table(spark, sf_dir, SILVER))


def _sum_over_days(counter: str, start_offset: int, end_offset: int) -> Column:
    """Sum a counter per advertiser over an inclusive range of calendar days, relative to the current row's date."""
    window = (
        Window.partitionBy("advertiser")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(start_offset, end_offset)
    )
    return F.sum(counter).over(window)
