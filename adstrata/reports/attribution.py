"""Attribute conversions to preceding impressions and clicks without a many-to-many join."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count
from adstrata.functions.numbers import safe_divide
from adstrata.functions.times import WEEK, is_within_interval, seconds_between
from adstrata.operators.timeline import Timeline, running_max, total
from adstrata.reports.journeys import (
    JOURNEY_KEY,
    get_journey_steps,
    build_journeys,
    step_if,
)
from adstrata.schemas import BRONZE
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import CLICK, CONVERSION, EVENT_NAMES, IMPRESSION

LOOKBACK = WEEK

# Sweep-line point types: the start of a conversion's lookback window, a touch, and the end of the window.
_OPENS, _TOUCH, _CLOSES = 1, 0, -1


def is_campaign_touch() -> Column:
    return is_event(IMPRESSION, CLICK) & F.col("campaign").isNotNull()


def attribute_last_touch(bronze: DataFrame) -> DataFrame:
    """Attribute each conversion to the last click in the preceding week, falling back to the last impression."""
    time = F.col("ingestion_time")
    steps = build_journeys(bronze, is_event(*EVENT_NAMES)).looking_back(
        click=running_max(step_if(CLICK, "campaign", "event_name")),
        impression=running_max(step_if(IMPRESSION, "campaign", "event_name")),
    )
    recent_touches = [
        F.when(is_within_interval(touch["ingestion_time"], time, LOOKBACK), touch)
        for touch in (F.col("click"), F.col("impression"))
    ]
    journey_events = steps.rows.withColumn("touch", F.coalesce(*recent_touches))
    incomplete_events = bronze.filter(
        F.col("user_id").isNull() | F.col("advertiser").isNull() | time.isNull()
    )
    conversions = journey_events.unionByName(
        incomplete_events, allowMissingColumns=True
    ).filter(is_event(CONVERSION))
    return conversions.select(
        F.col("id").alias("conversion_id"),
        *JOURNEY_KEY,
        F.coalesce("touch.event_name", F.lit("none")).alias("touch_type"),
        F.col("touch.id").alias("touch_id"),
        F.col("touch.campaign").alias("touch_campaign"),
        seconds_between(F.col("touch.ingestion_time"), time).alias("delay_seconds"),
    )


def attribute_linear_credit(bronze: DataFrame) -> DataFrame:
    """Compute credit per campaign, splitting each conversion equally among its touches.

    Uses one sweep-line pass per journey. A conversion's share is added when its lookback window opens and
    subtracted when it closes, so each touch is credited with the running total. The cost is linear in the
    number of touches and conversions in a journey.
    """
    campaign_key = ["advertiser", "campaign"]
    edge = F.col("edge")
    points = materialize(_build_sweep_points(bronze))
    touches = points.filter(edge == _TOUCH)
    window_bounds = points.filter(edge != _TOUCH)

    touches_in_window = -F.sum(edge * F.col("touches_before")).over(
        Window.partitionBy("conversion_id")
    )
    # Use decimals so that shares cancel exactly when their window closes.
    shares = window_bounds.withColumn(
        "share", safe_divide(edge, touches_in_window).cast("decimal(38, 26)")
    )
    sweep = Timeline.of(
        shares.unionByName(touches, allowMissingColumns=True), JOURNEY_KEY, ["position"]
    )
    credited = sweep.looking_back(per_touch=total(F.col("share"))).rows.filter(
        edge == _TOUCH
    )
    credit = F.sum(F.col("per_touch").cast("double") * F.col("row_count")).alias(
        "credit"
    )

    # Windows close in the order they open. To count each conversion once per campaign, count only
    # the open windows that had not yet opened at the campaign's previous touch.
    campaign_timeline = Timeline.of(touches, [*JOURNEY_KEY, "campaign"], ["position"])
    window_counts = campaign_timeline.looking_back(
        met=running_max(F.col("opened"))
    ).rows
    assisted = F.sum(F.col("opened") - F.greatest("closed", "met")).alias(
        "assisted_count"
    )
    return (
        credited.groupBy(*campaign_key)
        .agg(credit)
        .join(window_counts.groupBy(*campaign_key).agg(assisted), campaign_key)
    )


def last_touch_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Attribute each conversion to the user's last click for that advertiser, falling back to the last impression.

    Returns one row per conversion in bronze, with the credited touch's id and campaign and the delay. The lookback
    window is seven days, and events are ordered by ingestion time and id. `touch_type` is `none` if the window
    has no touch, or if the user, advertiser or time is null.
    """
    return attribute_last_touch(read_table(spark, sf_dir, BRONZE))


def linear_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return credit per campaign, splitting each conversion equally among the touches in the preceding week.

    A touch is an impression or click with the same user and advertiser and a non-null campaign. It can receive
    credit from several conversions. `assisted_count` is the number of conversions a campaign contributed to.
    """
    return attribute_linear_credit(read_table(spark, sf_dir, BRONZE))


def _build_sweep_points(bronze: DataFrame) -> DataFrame:
    """Return the start and end points of every lookback window, and per-campaign touch counts between them.

    Each point has its `position` in the journey and the number of windows `opened` and `closed` before it.
    """
    time = F.col("ingestion_time")
    is_conversion = is_event(CONVERSION)
    edges = F.when(is_conversion, F.lit([_OPENS, _CLOSES])).otherwise(F.lit([_TOUCH]))
    is_start, is_touch, is_end = [
        F.col("edge") == edge for edge in (_OPENS, _TOUCH, _CLOSES)
    ]
    points = get_journey_steps(bronze, is_conversion | is_campaign_touch()).withColumn(
        "edge", F.explode(edges)
    )
    # A touch exactly one week earlier still counts, so a window start sorts before rows with the same timestamp.
    timestamped = points.withColumns(
        {
            "time": F.when(is_start, time - F.lit(LOOKBACK)).otherwise(time),
            "is_row": ~is_start,
        }
    )

    counter_flags = {"opened": is_start, "closed": is_end, "touches_before": is_touch}
    timeline = Timeline.of(timestamped, JOURNEY_KEY, ["time", "is_row", "id"])
    running_counts = timeline.looking_back(
        **{name: total(flag.cast("int")) for name, flag in counter_flags.items()}
    )
    window_points = running_counts.rows.fillna(0, list(counter_flags)).filter(
        ~is_touch | (F.col("opened") > F.col("closed"))
    )
    groups = window_points.groupBy(
        *JOURNEY_KEY,
        "opened",
        "closed",
        "edge",
        F.when(is_touch, F.col("campaign")).alias("campaign"),
        F.when(~is_touch, F.col("id")).alias("conversion_id"),
    )
    position = 2 * (F.col("opened") + F.col("closed")) + F.abs("edge")
    return groups.agg(
        row_count(),
        F.min("touches_before").alias("touches_before"),
        position.alias("position"),
    )
