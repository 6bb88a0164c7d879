"""Streaming versions of bronze-to-silver routing and the gold refresh."""

from contextlib import ExitStack
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from adstrata.functions.times import utc_now
from adstrata.operators.gold import (
    TALLY_COLUMNS,
    TALLY_KEY,
    add_tallies,
    advertiser_totals,
    from_stored,
    gold_figures,
    tally,
    to_stored,
)
from adstrata.operators.joins import semi_join, anti_join
from adstrata.operators.routing import union_targets
from adstrata.plans.route import append_routed
from adstrata.schemas import (
    AD_EVENTS,
    BRONZE,
    GOLD,
    ROUTED_FIELDS,
    SILVER,
    SILVER_NOK,
    Table,
)
from adstrata.session import materialized, run_concurrently
from adstrata.sources.snapshot import create_temp_warehouse, stream_table
from adstrata.sources.warehouse import Transaction, get_partition_value
from adstrata.streaming.changelog import ChangeLog
from adstrata.streaming.ingest import ingest_job
from adstrata.streaming.job import Batch, StreamJob, follow_table

# Live gold and its partial aggregates are hash-partitioned by advertiser, so a batch reads only affected buckets.
NUM_BUCKETS = 16
_BUCKET_EXPR = f"pmod(hash(advertiser), {NUM_BUCKETS})"
_BUCKETED_GOLD = replace(GOLD, folder_per=("bucket", _BUCKET_EXPR))
GOLD_TALLIES = ChangeLog(
    Table("gold_tallies", TALLY_COLUMNS, ("bucket", _BUCKET_EXPR)),
    list(TALLY_KEY),
    refold=True,
)


def routing_job(bronze: DataFrame) -> StreamJob:
    """Build a job that routes bronze rows. Stream progress replaces the row flags, so bronze is not rewritten."""

    def process_batch(tx: Transaction, batch: Batch) -> None:
        append_routed(tx, batch.rows)

    return StreamJob("routing", bronze, process_batch)


def live_gold_job(silver: DataFrame) -> StreamJob:
    """Build a job that incrementally updates gold from a stream of silver rows.

    Each batch reads the stored partial aggregates for its advertisers once, appends the updated ones to the
    change log, and recomputes only those advertisers' gold rows.
    """

    def process_batch(tx: Transaction, batch: Batch) -> None:
        with ExitStack() as stack:
            merged_aggs = updated_aggs = batch_aggs = stack.enter_context(
                materialized(tally(batch.rows))
            )
            advertisers = batch_aggs.select("advertiser").distinct()
            # Unbucketed folders come from a full refresh and may contain any advertiser.
            buckets = {
                None,
                *(
                    str(bucket)
                    for (bucket,) in batch_aggs.selectExpr(_BUCKET_EXPR)
                    .distinct()
                    .collect()
                ),
            }
            log_folders, gold_folders = (
                [
                    folder
                    for folder in tx.folders(table)
                    if get_partition_value(folder, "bucket") in buckets
                ]
                for table in (GOLD_TALLIES.table, GOLD)
            )
            if log_folders:
                existing_aggs = GOLD_TALLIES.current(
                    tx, lambda log: semi_join(log, advertisers), log_folders
                )
                merged_aggs = stack.enter_context(
                    materialized(add_tallies(existing_aggs.unionByName(batch_aggs)))
                )
                updated_aggs = semi_join(merged_aggs, batch_aggs.select(*TALLY_KEY))
            unchanged_gold = anti_join(
                tx.withdraw_folders(GOLD, gold_folders), advertisers
            )
            gold = unchanged_gold.unionByName(
                to_stored(gold_figures(advertiser_totals(merged_aggs)), utc_now())
            )
            writes = lambda: GOLD_TALLIES.record(tx, updated_aggs), lambda: tx.append(
                _BUCKETED_GOLD, gold
            )
            run_concurrently(tx.warehouse.spark, *writes)

    return StreamJob("live_gold", silver, process_batch)


def stream_route_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Route the bronze stream into two initially empty target tables and return their union.

    Uses the same rules as `route_bronze_to_silver`. Each batch is committed to both targets atomically.
    """
    warehouse = routing_job(stream_table(spark, sf_dir, BRONZE)).drain(
        create_temp_warehouse(spark)
    )
    routed = union_targets(warehouse.read(SILVER), warehouse.read(SILVER_NOK))
    return routed.select("id", "target_table", *ROUTED_FIELDS, "location")


def stream_live_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream all of silver into gold and return the resulting gold table.

    After every batch, gold matches the result of `refresh_gold` over the rows read so far.
    """
    warehouse = live_gold_job(stream_table(spark, sf_dir, SILVER)).drain(
        create_temp_warehouse(spark)
    )
    return from_stored(warehouse.read(GOLD))


def stream_topic_to_gold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build gold with three chained streams: topic to bronze, bronze to silver, and silver to gold.

    The result matches `first_start_to_gold`, but gold lags the topic by a few batches rather than
    up to an hour, and bronze is never rewritten.
    """
    warehouse = ingest_job(stream_table(spark, sf_dir, AD_EVENTS)).drain(
        create_temp_warehouse(spark)
    )
    follow_table(warehouse, BRONZE, routing_job).drain(warehouse)
    follow_table(warehouse, SILVER, live_gold_job).drain(warehouse)
    return from_stored(warehouse.read(GOLD))
