"""User journey reports per advertiser: repeat clicks, ad fatigue, funnel and conversion delay."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import counts, is_event, rates, row_count
from adstrata.functions.numbers import safe_divide
from adstrata.functions.times import HALF_HOUR, is_within_interval, seconds_between
from adstrata.operators.timeline import Timeline, running_max, running_min, total
from adstrata.schemas import BRONZE
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import CLICK, CONVERSION, EVENT_NAMES, IMPRESSION

JOURNEY_KEY = ["user_id", "advertiser"]
JOURNEY_ORDER = ["ingestion_time", "id"]

REPEAT_CLICK_WINDOW = timedelta(seconds=60)
RESPONSE_WINDOW = HALF_HOUR
MAX_EXPOSURE_NUMBER = 10
DELAY_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


def get_journey_steps(bronze: DataFrame, condition: Column) -> DataFrame:
    """Return the bronze rows that match `condition` and have non-null journey key and ordering columns."""
    return bronze.filter(condition).dropna(subset=[*JOURNEY_KEY, *JOURNEY_ORDER])


def build_journeys(bronze: DataFrame, condition: Column) -> Timeline:
    """Build a timeline per user and advertiser from `get_journey_steps`, in ingestion order."""
    return Timeline.of(get_journey_steps(bronze, condition), JOURNEY_KEY, JOURNEY_ORDER)


def step_if(event_name: str, *extra_columns: str) -> Column:
    """Return a struct of the journey ordering columns and `extra_columns` for matching events, otherwise null."""
    return F.when(is_event(event_name), F.struct(*JOURNEY_ORDER, *extra_columns))


def compute_deduplicated_ctr(bronze: DataFrame) -> DataFrame:
    """Compute each advertiser's click-through rate with and without repeat clicks."""
    time = F.col("ingestion_time")
    clicks = (
        build_journeys(bronze, is_event(CLICK))
        .looking_back(previous_time=running_max(time))
        .rows
    )
    repeat_clicks = clicks.filter(
        is_within_interval(F.col("previous_time"), time, REPEAT_CLICK_WINDOW)
    )
    totals = (
        bronze.dropna(subset="advertiser")
        .groupBy("advertiser")
        .agg(*counts(["impression_count", "click_count"]))
    )
    joined = totals.join(
        repeat_clicks.groupBy("advertiser").agg(row_count("repeat_count")),
        "advertiser",
        "left",
    )
    filtered_ctr = safe_divide(
        F.col("click_count") - F.col("repeat_count"), "impression_count"
    )
    return joined.fillna({"repeat_count": 0}).select(
        "*", *rates(["ctr"]), filtered_ctr.alias("filtered_ctr")
    )


def compute_response_by_exposure(bronze: DataFrame) -> DataFrame:
    """Compute the click rate per advertiser and exposure number (a user's first impression, second, and so on)."""
    is_impression = is_event(IMPRESSION)
    steps = build_journeys(bronze, is_event(IMPRESSION, CLICK)).looking_back(
        shown_before=total(is_impression.cast("int")),
        previous=running_max(
            F.struct(*JOURNEY_ORDER, is_impression.alias("is_impression"))
        ),
    )
    # Attribute each click to the exposure number of the immediately preceding impression.
    follows_impression = F.col("previous.is_impression") & is_within_interval(
        F.col("previous.ingestion_time"), F.col("ingestion_time"), RESPONSE_WINDOW
    )
    running_impressions = F.coalesce("shown_before", F.lit(0)) + is_impression.cast(
        "int"
    )
    exposure = (
        F.least(running_impressions, F.lit(MAX_EXPOSURE_NUMBER))
        .cast("int")
        .alias("exposure")
    )
    groups = steps.rows.filter(is_impression | follows_impression).groupBy(
        "advertiser", exposure
    )
    exposure_counts = groups.agg(
        *counts(["impression_count"]), F.count_if(~is_impression).alias("clicked_count")
    )
    return exposure_counts.withColumn(
        "click_rate", safe_divide("clicked_count", "impression_count")
    )


def compute_funnel(bronze: DataFrame) -> DataFrame:
    """Count each advertiser's users at each stage of the ordered impression, click and conversion funnel."""
    steps = build_journeys(bronze, is_event(*EVENT_NAMES)).looking_back(
        first_impression=running_min(step_if(IMPRESSION)),
        last_click=running_max(step_if(CLICK)),
    )
    depth = (
        F.when(is_event(IMPRESSION), 1)
        .when(is_event(CLICK) & F.col("first_impression").isNotNull(), 2)
        .when(
            is_event(CONVERSION) & (F.col("last_click") > F.col("first_impression")), 3
        )
    )
    user_depths = (
        steps.rows.groupBy(*JOURNEY_KEY)
        .agg(F.max(depth).alias("depth"))
        .dropna(subset="depth")
    )
    stages = ["viewed_users", "clicked_users", "converted_users"]
    stage_counts = [
        F.count_if(F.col("depth") >= depth).alias(name)
        for depth, name in enumerate(stages, start=1)
    ]
    step_rates = {
        "click_step_rate": safe_divide("clicked_users", "viewed_users"),
        "conversion_step_rate": safe_divide("converted_users", "clicked_users"),
    }
    return user_depths.groupBy("advertiser").agg(*stage_counts).withColumns(step_rates)


def compute_conversion_delays(bronze: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Compute approximate quantiles of the time from last click to conversion, per advertiser.

    The relative rank error of each quantile is at most `1 / accuracy`.
    """
    time = F.col("ingestion_time")
    steps = get_journey_steps(bronze, is_event(CLICK, CONVERSION)).withColumn(
        "converts", is_event(CONVERSION)
    )
    # Sort conversions after clicks, so that a click with the same timestamp counts regardless of its id.
    timeline = Timeline.of(steps, JOURNEY_KEY, ["ingestion_time", "converts", "id"])
    with_click_time = timeline.looking_back(
        click_time=running_max(F.when(~F.col("converts"), time))
    ).rows
    conversions = with_click_time.filter("converts").dropna(subset="click_time")
    quantiles = F.percentile_approx(
        seconds_between(F.col("click_time"), time),
        [*DELAY_QUANTILES.values()],
        accuracy,
    )
    return conversions.groupBy("advertiser").agg(
        row_count("delay_count"),
        *[quantiles[index].alias(name) for index, name in enumerate(DELAY_QUANTILES)],
    )


def repeat_click_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each advertiser's click-through rate before and after deduplicating double clicks and bursts.

    A click in bronze is a repeat if the same user clicked the same advertiser at most a minute earlier, on
    any page. Clicks without a user or timestamp are never treated as repeats.
    """
    return compute_deduplicated_ctr(read_table(spark, sf_dir, BRONZE))


def frequency_response(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure ad fatigue: how the click rate changes with each additional impression.

    Returns one row per advertiser and `exposure`, the impression's sequence number for that user and
    advertiser, capped at ten. An impression counts as clicked if a click follows within thirty minutes and
    before the next impression.
    """
    return compute_response_by_exposure(read_table(spark, sf_dir, BRONZE))


def ordered_funnel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the users who went from impression to click to conversion in that order, per advertiser.

    Events are ordered by ingestion time and id in bronze. Other events may occur between steps, campaigns
    may differ, and there is no time limit. Each step's rate is relative to the users in the previous step.
    """
    return compute_funnel(read_table(spark, sf_dir, BRONZE))


def approx_conversion_delay(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate each advertiser's click-to-conversion delay, to help choose attribution windows.

    The delay is measured from the user's last click on that advertiser, with no lookback limit. Conversions
    without a preceding click are excluded. `delay_count` is exact, and the three quantiles are approximate.
    """
    return compute_conversion_delays(read_table(spark, sf_dir, BRONZE))
