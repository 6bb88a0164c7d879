"""Dry-run previews of gold after canonicalizing advertiser names or routing the backlog. Nothing is published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import COUNTERS, counts, row_count, sum_counters
from adstrata.operators.gold import (
    add_tallies,
    advertiser_totals,
    counted_once,
    gold_figures,
    gold_ratios,
    tally,
)
from adstrata.operators.joins import join_summary
from adstrata.operators.routing import routing_destination, get_rows_to_route
from adstrata.operators.spellings import with_canonical_spelling
from adstrata.schemas import EVENT_LAYERS, SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table, read_tables


def preview_gold_with_canonical_names(silver: DataFrame) -> DataFrame:
    """Compute gold metrics by canonical advertiser name. Names are mapped on partial aggregates, not on events."""
    aggregates = materialize(tally(silver))
    name_mapping = with_canonical_spelling(
        aggregates.groupBy("advertiser").agg(counted_once("row_count"))
    )
    joined = join_summary(
        aggregates,
        name_mapping.select("advertiser", "main_spelling"),
        ["advertiser"],
        "left",
    )
    canonicalized = joined.withColumn(
        "advertiser", F.coalesce("main_spelling", "advertiser")
    )
    return gold_figures(advertiser_totals(add_tallies(canonicalized)))


def preview_ratio_changes(silver: DataFrame, backlog: DataFrame) -> DataFrame:
    """Return current and next values per advertiser and gold ratio that changes if `backlog` is added to silver."""
    silver_counts, backlog_counts = [
        df.groupBy("advertiser").agg(row_count(count_column), *counts(COUNTERS))
        for df, count_column in [(silver, "silver_count"), (backlog, "backlog_count")]
    ]
    scenarios = silver_counts.withColumn("is_next", F.explode(F.lit([False, True])))
    scenarios = scenarios.unionByName(
        backlog_counts.withColumn("is_next", F.lit(True)), allowMissingColumns=True
    )
    totals = scenarios.groupBy("advertiser", "is_next").agg(
        *sum_counters(["silver_count", "backlog_count", *COUNTERS])
    )

    id_columns = ["advertiser", "is_next", "silver_count", "backlog_count"]
    metric_values = totals.unpivot(id_columns, gold_ratios(), "metric", "value")
    comparison = metric_values.groupBy("advertiser", "metric").agg(
        F.max(F.when(~F.col("is_next"), F.col("value"))).alias("current_value"),
        F.max(F.when(F.col("is_next"), F.col("value"))).alias("next_value"),
        F.max("silver_count").alias("silver_count"),
        F.max("backlog_count").alias("backlog_count"),
    )
    return comparison.filter(~F.col("current_value").eqNullSafe(F.col("next_value")))


def gold_by_main_spelling(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Preview gold with one row per canonical advertiser name.

    Spelling variants are merged as in `advertiser_spelling_variants`. The columns match those of `refresh_gold`.
    """
    return preview_gold_with_canonical_names(read_table(spark, sf_dir, SILVER))


def backlog_gold_impact(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Show how stale gold is during an outage by listing the ratios that will change once the backlog is routed.

    Returns one row per advertiser and affected `metric`, with its current and next values and their row counts.
    """
    bronze, silver, silver_nok = read_tables(spark, sf_dir, *EVENT_LAYERS)
    return preview_ratio_changes(
        silver,
        get_rows_to_route(bronze, silver, silver_nok).filter(
            routing_destination() == SILVER.name
        ),
    )
