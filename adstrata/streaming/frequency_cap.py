"""Streaming detection of daily frequency cap breaches per user and advertiser."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, sum_counters
from adstrata.operators.joins import semi_join, value_range
from adstrata.operators.parsing import parse_events
from adstrata.schemas import AD_EVENTS, Table
from adstrata.session import cached
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.sources.warehouse import Transaction, Warehouse
from adstrata.streaming.changelog import ChangeLog
from adstrata.streaming.job import Batch, StreamJob
from adstrata.vocabulary import IMPRESSION

DAILY_CAP = 3

_EXPOSURE_KEY_COLUMNS = {
    "user_id": "bigint",
    "advertiser": "string",
    "event_date": "date",
}
DAILY_EXPOSURE = ChangeLog(
    Table(
        "daily_exposure",
        {
            **_EXPOSURE_KEY_COLUMNS,
            "impression_count": "bigint",
            "earliest": "array<timestamp_ntz>",
        },
    ),
    list(_EXPOSURE_KEY_COLUMNS),
)


def merge_exposure(existing: DataFrame, impressions: DataFrame, cap: int) -> DataFrame:
    """Merge new impressions into the count and `earliest` cap + 1 timestamps per user, advertiser and date.

    Spark also applies the row number limit before the shuffle, which limits skew from hot users.
    """
    times = impressions.select(*_EXPOSURE_KEY_COLUMNS, "msg_time").union(
        existing.select(*_EXPOSURE_KEY_COLUMNS, F.explode("earliest"))
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_EXPOSURE_KEY_COLUMNS).orderBy("msg_time")
    )
    first_n = times.withColumn("position", row_number).filter(
        F.col("position") <= cap + 1
    )
    earliest = first_n.groupBy(*_EXPOSURE_KEY_COLUMNS).agg(
        F.sort_array(F.collect_list("msg_time")).alias("earliest")
    )
    counts = existing.select(*_EXPOSURE_KEY_COLUMNS, "impression_count").union(
        impressions.select(*_EXPOSURE_KEY_COLUMNS, F.lit(1))
    )
    return (
        counts.groupBy(*_EXPOSURE_KEY_COLUMNS)
        .agg(*sum_counters(["impression_count"]))
        .join(earliest, list(_EXPOSURE_KEY_COLUMNS))
    )


def frequency_cap_job(messages: DataFrame, cap: int = DAILY_CAP) -> StreamJob:
    """Build a job that tracks daily exposure per user and advertiser. Late data can move a breach time earlier."""

    def process_batch(tx: Transaction, batch: Batch) -> None:
        with cached(batch.rows) as impressions:
            in_date_range = F.col("event_date").between(
                *value_range(impressions, "event_date")
            )
            batch_keys = impressions.select(*_EXPOSURE_KEY_COLUMNS).distinct()
            existing = DAILY_EXPOSURE.current(
                tx, lambda log: semi_join(log.filter(in_date_range), batch_keys)
            )
            DAILY_EXPOSURE.record(tx, merge_exposure(existing, impressions, cap))

    impression_events = parse_events(messages, ["msg_time"]).filter(
        is_event(IMPRESSION)
    )
    keyed_impressions = impression_events.withColumn(
        "event_date", F.col("msg_time").cast("date")
    ).select(*_EXPOSURE_KEY_COLUMNS, "msg_time")
    return StreamJob("frequency_cap", keyed_impressions.dropna(), process_batch)


def cap_breaches(warehouse: Warehouse, cap: int = DAILY_CAP) -> DataFrame:
    """Return the exposures that exceed the cap, each with the time of the first impression over it."""
    # Counts only increase, so filtering before deduplication cannot drop the latest entry for a breach.
    breaches = DAILY_EXPOSURE.current(
        warehouse, lambda log: log.filter(F.col("impression_count") > cap)
    )
    return breaches.select(
        *_EXPOSURE_KEY_COLUMNS,
        "impression_count",
        F.get("earliest", cap).alias("breach_time")
    )


def stream_frequency_cap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each (user, advertiser, date) on the topic with more impressions than the daily cap.

    Each row includes `impression_count` and `breach_time`, the time the fourth impression was sent. Dates are
    derived from `msg_time`. Duplicate and rejected messages are also counted.
    """
    job = frequency_cap_job(stream_table(spark, sf_dir, AD_EVENTS))
    return cap_breaches(job.drain(create_temp_warehouse(spark)))
