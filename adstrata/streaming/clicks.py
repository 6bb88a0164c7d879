"""Streaming attribution of clicks to impressions.

A stream-stream join would pair every click with every impression in range, and could only emit unmatched
clicks after the watermark passes. Instead, each batch recomputes just the clicks it can affect.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event
from adstrata.functions.times import HALF_HOUR, is_within_interval, time_bucket_index
from adstrata.operators.joins import join_summary, value_range
from adstrata.operators.parsing import parse_events
from adstrata.operators.timeline import Timeline, running_max
from adstrata.schemas import AD_EVENTS, MESSAGE_KEY, Table
from adstrata.session import cached
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.sources.warehouse import Transaction
from adstrata.streaming.changelog import ChangeLog
from adstrata.streaming.job import Batch, StreamJob
from adstrata.vocabulary import CLICK, IMPRESSION

MATCH_WINDOW = HALF_HOUR

_AD_KEY_COLUMNS = {"user_id": "bigint", "advertiser": "string", "campaign": "int"}
_CLICK_COLUMNS = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    **_AD_KEY_COLUMNS,
    "click_time": "timestamp_ntz",
}

SEEN_IMPRESSIONS = Table(
    "seen_impressions", {"impression_time": "timestamp_ntz", **_AD_KEY_COLUMNS}
)
CLICK_MATCHES = ChangeLog(
    Table("click_matches", {**_CLICK_COLUMNS, "impression_time": "timestamp_ntz"}),
    list(_CLICK_COLUMNS),
)


def match_latest_impressions(events: DataFrame) -> DataFrame:
    """Match each click to the latest impression with the same ad key within the match window, or null if none.

    Each row of `events` has either a `click_time` or an `impression_time`.
    """
    with_sort_keys = events.withColumns(
        {
            "time": F.coalesce("click_time", "impression_time"),
            "is_click": F.col("click_time").isNotNull(),
            "tie": F.xxhash64(*MESSAGE_KEY),
        }
    )
    timeline = Timeline.of(
        with_sort_keys, list(_AD_KEY_COLUMNS), ["time", "is_click", "tie"]
    )
    clicks = timeline.looking_back(
        latest=running_max(F.col("impression_time"))
    ).rows.filter("is_click")
    in_window = is_within_interval(F.col("latest"), F.col("click_time"), MATCH_WINDOW)
    return clicks.select(
        *_CLICK_COLUMNS, F.when(in_window, F.col("latest")).alias("impression_time")
    )


def click_matching_job(messages: DataFrame) -> StreamJob:
    """Build a job that matches clicks to impressions and updates the matches when late impressions arrive."""

    def process_batch(tx: Transaction, batch: Batch) -> None:
        with cached(batch.rows) as events:
            min_time, max_time = value_range(events, "msg_time")
            window = F.lit(MATCH_WINDOW)
            impressions = events.filter(is_event(IMPRESSION)).dropna(
                subset=list(_AD_KEY_COLUMNS)
            )
            impressions = tx.append(
                SEEN_IMPRESSIONS,
                impressions.withColumnRenamed("msg_time", "impression_time"),
            )

            existing = tx.read(CLICK_MATCHES.table).filter(
                F.col("click_time").between(min_time, max_time + window)
            )
            affected_clicks = _filter_to_nearby_slots(
                existing, "click_time", impressions, "impression_time", step=1
            )
            new_clicks = events.filter(is_event(CLICK)).withColumnRenamed(
                "msg_time", "click_time"
            )
            clicks = (
                new_clicks.select(*_CLICK_COLUMNS)
                .union(affected_clicks.select(*_CLICK_COLUMNS))
                .distinct()
            )

            in_range = F.col("impression_time").between(
                min_time - window, max_time + window
            )
            candidates = _filter_to_nearby_slots(
                tx.read(SEEN_IMPRESSIONS).filter(in_range),
                "impression_time",
                clicks,
                "click_time",
                -1,
            )
            with cached(
                clicks.unionByName(candidates.distinct(), allowMissingColumns=True)
            ) as events_to_match:
                CLICK_MATCHES.record(tx, match_latest_impressions(events_to_match))

    events = parse_events(messages, [*MESSAGE_KEY, "msg_time"]).filter(
        is_event(IMPRESSION, CLICK)
    )
    return StreamJob(
        "click_matching",
        events.select(*MESSAGE_KEY, "msg_time", "event_name", *_AD_KEY_COLUMNS),
        process_batch,
    )


def stream_click_matching(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every click on the topic with the time of its attributed impression, or null if unmatched.

    A click is attributed to the latest impression for the same user, advertiser and campaign in the thirty minutes
    up to the click, regardless of arrival order. Unmatched clicks suggest lost impressions or fraud. Redelivered
    clicks are deduplicated.
    """
    job = click_matching_job(stream_table(spark, sf_dir, AD_EVENTS))
    return CLICK_MATCHES.current(job.drain(create_temp_warehouse(spark)))


def _filter_to_nearby_slots(
    df: DataFrame, time_col: str, other_df: DataFrame, other_time_col: str, step: int
) -> DataFrame:
    """Semi-join `df` to `other_df` on ad key, matching the other row's time slot or that slot plus `step`."""
    slots = F.explode(
        F.array(_time_slot(other_time_col), _time_slot(other_time_col) + step)
    )
    join_keys = other_df.select(*_AD_KEY_COLUMNS, slots.alias("slot")).distinct()
    return join_summary(
        df.withColumn("slot", _time_slot(time_col)),
        join_keys,
        join_keys.columns,
        "left_semi",
    ).drop("slot")


def _time_slot(time_col: str) -> Column:
    return time_bucket_index(F.col(time_col), MATCH_WINDOW)
