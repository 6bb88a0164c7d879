"""Streaming detection of users who are new to an advertiser."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.operators.joins import union_by_name
from adstrata.operators.parsing import parse_events
from adstrata.schemas import AD_EVENTS, EVENT_LAYERS, Table
from adstrata.session import materialized, get_parallelism
from adstrata.sources.buckets import bucketed, write_bucketed
from adstrata.sources.snapshot import create_temp_warehouse, read_tables, stream_table
from adstrata.sources.warehouse import Transaction, new_folder_name
from adstrata.streaming.changelog import ChangeLog
from adstrata.streaming.job import Batch, StreamJob

_PAIR_COLUMNS = {"advertiser": "string", "user_id": "bigint"}

# One row per historical pair, plus one per user under `_ANY_ADVERTISER`. Keys are unique, so there are no hot keys.
KNOWN_AUDIENCE = Table("known_audience", {"user_id": "bigint", "met_by": "string"})
_ANY_ADVERTISER = ""
_BUCKET_COUNT_MARK = "known_audience:buckets"
NEW_AUDIENCE = ChangeLog(
    Table(
        "new_audience",
        {
            **_PAIR_COLUMNS,
            "first_seen": "timestamp_ntz",
            "row_count": "bigint",
            "known_user": "boolean",
        },
    ),
    list(_PAIR_COLUMNS),
)


def find_new_pairs(pairs: DataFrame, known_audience: DataFrame) -> DataFrame:
    """Return the pairs missing from `known_audience`, flagging users seen with another advertiser as `known_user`.

    `known_audience` is scanned once. It is bucketed by the join key, so it is not shuffled regardless of batch size.
    """
    matches = known_audience.join(
        _with_lookup_keys(pairs).hint("shuffle_hash"), list(KNOWN_AUDIENCE.columns)
    )
    best_matches = matches.groupBy(*_PAIR_COLUMNS).agg(F.max("met_by").alias("met_by"))
    new_pairs = pairs.join(best_matches, list(_PAIR_COLUMNS), "left").filter(
        F.coalesce("met_by", F.lit(_ANY_ADVERTISER)) == _ANY_ADVERTISER
    )
    return new_pairs.withColumn("known_user", F.col("met_by").isNotNull())


def new_audience_job(messages: DataFrame, history: Sequence[DataFrame]) -> StreamJob:
    """Build a job that tracks the streamed (advertiser, user) pairs not found in any `history` table.

    The first batch stores the distinct historical pairs, so later batches do not rescan the history.
    """

    def process_batch(tx: Transaction, batch: Batch) -> None:
        spark = batch.rows.sparkSession
        locate = tx.warehouse.locate
        if batch.number == 0:
            history_pairs = union_by_name(
                *[table.select(*_PAIR_COLUMNS) for table in history]
            )
            folder = new_folder_name(KNOWN_AUDIENCE)
            tx.marks[_BUCKET_COUNT_MARK] = get_parallelism(spark)
            write_bucketed(
                _with_lookup_keys(history_pairs),
                KNOWN_AUDIENCE,
                locate(folder),
                tx.marks[_BUCKET_COUNT_MARK],
            )
            tx.withdraw_folders(KNOWN_AUDIENCE, tx.folders(KNOWN_AUDIENCE))
            tx.append_folders(KNOWN_AUDIENCE, [folder])
        (folder,) = tx.folders(KNOWN_AUDIENCE)
        bucketed_table = bucketed(
            spark, KNOWN_AUDIENCE, locate(folder), tx.marks[_BUCKET_COUNT_MARK]
        )
        with bucketed_table as known_audience, materialized(
            batch.rows
        ) as updated_pairs:
            NEW_AUDIENCE.record(tx, find_new_pairs(updated_pairs, known_audience))

    events = parse_events(messages, ["msg_time"]).dropna(subset=list(_PAIR_COLUMNS))
    pairs = events.groupBy(*_PAIR_COLUMNS).agg(
        F.min("msg_time").alias("first_seen"), row_count()
    )
    return StreamJob("new_audience", pairs, process_batch)


def stream_new_audience(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the (advertiser, user) pairs in the topic that are not in any stored layer.

    Each pair has its `first_seen` time and its row count in the stream. `known_user` distinguishes
    users who are only new to this advertiser from entirely new users.
    """
    job = new_audience_job(
        stream_table(spark, sf_dir, AD_EVENTS),
        read_tables(spark, sf_dir, *EVENT_LAYERS),
    )
    return NEW_AUDIENCE.current(job.drain(create_temp_warehouse(spark)))


def _with_lookup_keys(pairs: DataFrame) -> DataFrame:
    """Explode each pair into its two `KNOWN_AUDIENCE` join keys: any-advertiser and advertiser-specific."""
    met_by = F.explode(
        F.array(F.lit(_ANY_ADVERTISER), F.concat(F.lit("="), "advertiser"))
    ).alias("met_by")
    return pairs.select(*_PAIR_COLUMNS, met_by).dropna(
        subset=list(KNOWN_AUDIENCE.columns)
    )
