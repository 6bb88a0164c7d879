"""Streaming metrics over event-time windows. A late message updates the window of its event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import (
    EVENT_COUNTERS,
    EVENT_RATES,
    counts,
    rates,
    row_count,
)
from adstrata.functions.numbers import safe_divide
from adstrata.functions.quality import is_rejected, reject_conditions
from adstrata.operators.parsing import parse_events
from adstrata.schemas import AD_EVENTS, Table
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.streaming.changelog import ChangeLog
from adstrata.streaming.job import StreamJob

WINDOW_RATES = ChangeLog(
    Table(
        "window_rates",
        {
            "window_start": "timestamp_ntz",
            "advertiser": "string",
            **dict.fromkeys(EVENT_COUNTERS, "bigint"),
            **dict.fromkeys(EVENT_RATES, "double"),
        },
    ),
    ["window_start", "advertiser"],
)

REJECT_MONITOR = ChangeLog(
    Table(
        "reject_monitor",
        {
            "window_start": "timestamp_ntz",
            "row_count": "bigint",
            "unknown_gender_count": "bigint",
            "undefined_region_count": "bigint",
            "unknown_income_count": "bigint",
            "rejected_count": "bigint",
            "reject_rate": "double",
        },
    ),
    ["window_start"],
)


def window_rates_job(messages: DataFrame) -> StreamJob:
    """Build a job that maintains counts and rates of clean events per advertiser and 10-minute tumbling window."""
    clean_events = parse_events(messages, ["msg_time"]).filter(~is_rejected())
    window_counts = clean_events.groupBy(
        F.window("msg_time", "10 minutes"), "advertiser"
    ).agg(*counts())
    return _window_job(WINDOW_RATES, window_counts.select("*", *rates()))


def reject_monitor_job(messages: DataFrame) -> StreamJob:
    """Build a job that maintains the reject rate and counts per reject condition over a 1-hour sliding window."""
    events = parse_events(messages, ["msg_time"])
    window_counts = events.groupBy(F.window("msg_time", "1 hour", "10 minutes")).agg(
        row_count(),
        *[
            F.count_if(condition).alias(f"{name}_count")
            for name, condition in reject_conditions().items()
        ],
        F.count_if(is_rejected()).alias("rejected_count"),
    )
    return _window_job(
        REJECT_MONITOR,
        window_counts.withColumn(
            "reject_rate", safe_divide("rejected_count", "row_count")
        ),
    )


def stream_window_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole topic and return click and conversion rates per advertiser and 10-minute window.

    As in gold, only messages that pass the quality rule are counted. Windows are based on `msg_time`, and
    null advertisers form their own group.
    """
    job = window_rates_job(stream_table(spark, sf_dir, AD_EVENTS))
    return WINDOW_RATES.current(job.drain(create_temp_warehouse(spark)))


def stream_reject_monitor(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the whole topic and return the reject rate for each 1-hour sliding window.

    Windows slide every 10 minutes and count all deliveries, including malformed ones. Per-condition counts show
    what causes an increase; one message can match several reject conditions.
    """
    job = reject_monitor_job(stream_table(spark, sf_dir, AD_EVENTS))
    return REJECT_MONITOR.current(job.drain(create_temp_warehouse(spark)))


def _window_job(changelog: ChangeLog, window_metrics: DataFrame) -> StreamJob:
    updates = window_metrics.withColumn("window_start", F.col("window.start"))
    return StreamJob(
        changelog.result.name,
        updates,
        lambda tx, batch: changelog.record(tx, batch.rows),
    )
