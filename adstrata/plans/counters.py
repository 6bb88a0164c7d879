"""Maintain a table of gold's ten counters per advertiser incrementally, without full recomputes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import COUNTERS, counts, row_count, sum_counters
from adstrata.operators.gold import TALLY_KEY, tally
from adstrata.operators.routing import routing_destination, get_rows_to_route
from adstrata.schemas import EVENT_LAYERS, SILVER, Table
from adstrata.sources.snapshot import create_temp_warehouse, read_table, read_tables
from adstrata.sources.warehouse import Warehouse

# `merge_action` records what the latest merge did to the row.
ADVERTISER_COUNTERS = Table(
    "advertiser_counters",
    {
        "advertiser": "string",
        **dict.fromkeys(COUNTERS, "bigint"),
        "merge_action": "string",
    },
)
_LAST_INCREMENT = "advertiser_counters:increment"


def compute_advertiser_counters(events: DataFrame) -> DataFrame:
    """Compute the event, gender and income counters per advertiser in a single aggregation."""
    return events.groupBy("advertiser").agg(row_count(), *counts(COUNTERS))


def merge_counters(
    warehouse: Warehouse, events: DataFrame, increment_number: int
) -> DataFrame:
    """Add the counts of `events` to the stored counters, and return the table.

    The caller supplies an increasing `increment_number`. A number at or below the last one applied is a no-op,
    which makes the merge idempotent.
    """
    with warehouse.transaction() as tx:
        if increment_number > tx.marks.get(_LAST_INCREMENT, increment_number - 1):
            combined = tx.read(ADVERTISER_COUNTERS).unionByName(
                compute_advertiser_counters(events), allowMissingColumns=True
            )
            is_stored = F.col("merge_action").isNotNull()
            action = (
                F.when(F.every(is_stored), "kept")
                .when(F.some(is_stored), "updated")
                .otherwise("inserted")
            )
            merged = combined.groupBy("advertiser").agg(
                *sum_counters(COUNTERS), action.alias("merge_action")
            )
            tx.replace(ADVERTISER_COUNTERS, merged)
            tx.marks[_LAST_INCREMENT] = increment_number
        return tx.read(ADVERTISER_COUNTERS)


def gold_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts underlying each advertiser's gold ratios, which show the sample size of each ratio.

    One row per advertiser in silver, including null, with the total row count and the counts per event name,
    gender and income band.
    """
    return compute_advertiser_counters(read_table(spark, sf_dir, SILVER))


def engagement_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the counts that gold uses to select each advertiser's most engaged location and campaign.

    One row per advertiser and location, plus one per advertiser and campaign, flagged `by_campaign`. Silver rows
    with no location or campaign are counted under null, which gold ignores.
    """
    return tally(read_table(spark, sf_dir, SILVER)).select(*TALLY_KEY, "row_count")


def merge_advertiser_counters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store silver's counters, then upsert the counts of the rows that routing would add to silver.

    Counters are additive, so history is not recomputed. Returns one row per advertiser, including null, with
    its ten counters. `merge_action` records whether merging the backlog `inserted` the row, `updated` it or
    `kept` it unchanged.
    """
    bronze, silver, silver_nok = read_tables(spark, sf_dir, *EVENT_LAYERS)
    warehouse = create_temp_warehouse(spark)
    merge_counters(warehouse, silver, increment_number=0)
    backlog = get_rows_to_route(bronze, silver, silver_nok).filter(
        routing_destination() == SILVER.name
    )
    return merge_counters(warehouse, backlog, increment_number=1)
