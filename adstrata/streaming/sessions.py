"""Streaming sessionization of user events.

Spark's `session_window` needs a watermark to emit sessions, which drops late messages. Here each batch
updates a sessions table instead, so a late message can still merge two existing sessions.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import EVENT_COUNTERS, counts, row_count, sum_counters
from adstrata.functions.times import HALF_HOUR, is_within_interval, time_bucket_index
from adstrata.operators.joins import value_range
from adstrata.operators.parsing import parse_events
from adstrata.schemas import AD_EVENTS, Table
from adstrata.session import cached
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.sources.warehouse import Transaction
from adstrata.streaming.changelog import ChangeLog
from adstrata.streaming.job import Batch, StreamJob

SESSION_GAP = HALF_HOUR

_COUNTERS = ["row_count", *EVENT_COUNTERS]
_SESSION_KEY_COLUMNS = {
    "user_id": "bigint",
    "session_start": "timestamp_ntz",
    "session_end": "timestamp_ntz",
}
USER_SESSIONS = ChangeLog(
    Table(
        "user_sessions", {**_SESSION_KEY_COLUMNS, **dict.fromkeys(_COUNTERS, "bigint")}
    ),
    list(_SESSION_KEY_COLUMNS),
)


def build_partial_sessions(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by user and time bucket.

    The bucket width equals the session gap, so a user's events in one bucket always share a session.
    Even a crawler is reduced to one row per bucket before the shuffle.
    """
    time_buckets = events.groupBy(
        "user_id", time_bucket_index(F.col("msg_time"), SESSION_GAP).alias("slot")
    )
    bounds = [
        F.min("msg_time").alias("session_start"),
        F.max("msg_time").alias("session_end"),
    ]
    return time_buckets.agg(*bounds, row_count(), *counts()).drop("slot")


def merge_partial_sessions(partial_sessions: DataFrame) -> DataFrame:
    """Merge each user's partial sessions that overlap or are at most `SESSION_GAP` apart."""
    user_window = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = partial_sessions.withColumn(
        "opens",
        ~is_within_interval(max_previous_end, F.col("session_start"), SESSION_GAP),
    )
    sessions = flagged.withColumn(
        "session", F.count_if("opens").over(user_window)
    ).groupBy("user_id", "session")
    bounds = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
    ]
    return sessions.agg(*bounds, *sum_counters(_COUNTERS)).drop("session")


def sessions_job(messages: DataFrame) -> StreamJob:
    """Build a job that maintains each user's sessions, including open ones."""

    def process_batch(tx: Transaction, batch: Batch) -> None:
        with cached(build_partial_sessions(batch.rows)) as partial_sessions:
            mergeable = USER_SESSIONS.current(
                tx,
                lambda changelog: _find_mergeable_sessions(changelog, partial_sessions),
            )
            USER_SESSIONS.record(
                tx,
                merge_partial_sessions(partial_sessions.unionByName(mergeable)),
                retract=mergeable,
            )

    events = parse_events(messages, ["msg_time"]).select(
        "user_id", "msg_time", "event_name"
    )
    return StreamJob("user_sessions", events.dropna(subset="user_id"), process_batch)


def stream_user_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sessionize the topic's events, ending a session after more than 30 minutes of inactivity.

    Returns one row per user and session, including open ones, with its first and last `msg_time` and event counts.
    Duplicate and rejected messages are also counted.
    """
    job = sessions_job(stream_table(spark, sf_dir, AD_EVENTS))
    return USER_SESSIONS.current(job.drain(create_temp_warehouse(spark)))


def _find_mergeable_sessions(
    sessions: DataFrame, partial_sessions: DataFrame
) -> DataFrame:
    """Return the stored sessions within `SESSION_GAP` of the time range of their user's new partial sessions."""
    gap = F.lit(SESSION_GAP)
    start = F.col("session_start")
    end = F.col("session_end")
    earliest_start, _ = value_range(partial_sessions, "session_start")
    user_ranges = partial_sessions.groupBy(F.col("user_id").alias("active_user")).agg(
        (F.min(start) - gap).alias("since"), (F.max(end) + gap).alias("until")
    )
    join_condition = (
        (F.col("user_id") == F.col("active_user"))
        & (end >= F.col("since"))
        & (start <= F.col("until"))
    )
    return sessions.filter(end >= earliest_start - gap).join(
        user_ranges, join_condition, "left_semi"
    )
