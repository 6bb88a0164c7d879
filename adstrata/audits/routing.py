"""Routing audits: backlog, primary key conflicts, reconciliation and latency."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.functions.quality import is_pending, is_rejected
from adstrata.functions.times import (
    HOUR,
    TEN_MINUTES,
    floor_time,
    next_bucket_start,
    seconds_between,
)
from adstrata.operators.ids import compare_ids
from adstrata.operators.joins import union_by_name
from adstrata.operators.quantiles import compute_exact_percentiles
from adstrata.operators.routing import (
    to_routed_rows,
    union_targets,
    pending,
    union_targets_in_id_range,
)
from adstrata.schemas import BRONZE, EVENT_LAYERS, ROUTED_FIELDS
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table, read_tables


def summarize_layers(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Compute row and pending counts and the id and time ranges of each layer, including empty layers."""
    waiting_since = F.when(is_pending(), F.col("ingestion_time")).alias("waiting_since")
    all_layers = union_by_name(
        bronze.select(
            "id",
            "ingestion_time",
            F.lit(BRONZE.name).alias("layer"),
            "processed",
            waiting_since,
        ),
        union_targets(silver, silver_nok).selectExpr(
            "id", "cleaning_time", "target_table AS layer"
        ),
        bronze.sparkSession.range(1).select(
            F.explode(F.lit([table.name for table in EVENT_LAYERS])).alias("layer")
        ),
    )
    stored_at = F.coalesce("ingestion_time", "cleaning_time")
    return all_layers.groupBy("layer").agg(
        F.count("id").alias("row_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
        F.min(stored_at).alias("first_stored"),
        F.max(stored_at).alias("last_stored"),
        F.count_if(is_pending()).alias("pending_count"),
        F.min("waiting_since").alias("waiting_since"),
    )


def compute_backlog_by_run(bronze: DataFrame) -> DataFrame:
    """Count pending rows by the routing run that should have processed them, with a running total."""
    due_time = next_bucket_start(F.col("ingestion_time"), TEN_MINUTES).alias("due_time")
    by_run = pending(bronze).groupBy(due_time)
    run_counts = by_run.agg(
        row_count("pending_count"),
        F.count_if(~is_rejected()).alias("clean_count"),
        F.count_if(is_rejected()).alias("rejected_count"),
    )
    # An unpartitioned window is safe here: there are only 144 runs a day, regardless of data volume.
    cumulative_window = Window.orderBy(F.asc_nulls_last("due_time"))
    return run_counts.withColumn(
        "backlog_count", F.sum("pending_count").over(cumulative_window)
    )


def find_id_conflicts(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Find ids that appear in at least two of pending bronze, silver and silver_nok."""
    conflicts = compare_ids(
        "(is_pending & (in_silver | in_silver_nok)) | (in_silver & in_silver_nok)",
        pending(bronze).select(
            "id", F.lit(True).alias("is_pending"), is_rejected().alias("rejected")
        ),
        silver.selectExpr("id", "true AS in_silver"),
        silver_nok.selectExpr("id", "true AS in_silver_nok"),
    )
    blocks_insert = F.expr("is_pending AND if(rejected, in_silver_nok, in_silver)")
    return conflicts.withColumn("blocks_insert", blocks_insert).drop("rejected")


def find_routing_errors(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Find processed bronze rows that do not appear exactly once, unchanged, in the expected target table."""
    content = F.struct(*ROUTED_FIELDS, "location")
    processed = bronze.filter("processed")
    expected = to_routed_rows(processed).select(
        "id", F.col("target_table").alias("expected_table"), content.alias("expected")
    )
    actual = union_targets_in_id_range(processed, silver, silver_nok).select(
        "id", "target_table", content.alias("stored")
    )
    match_count = F.count("target_table")
    finding = (
        F.when(match_count == 0, "missing")
        .when(match_count > 1, "in_both")
        .when(F.some(F.col("target_table") != F.col("expected_table")), "wrong_table")
        .when(F.some(F.col("stored") != F.col("expected")), "changed")
    )
    reconciled = (
        expected.join(actual, "id", "left")
        .groupBy("id", "expected_table")
        .agg(finding.alias("finding"))
    )
    return reconciled.dropna(subset="finding")


def compute_hourly_latency(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Compute exact statistics per ingestion hour on the latency from ingestion to first routing."""
    ingested = bronze.select("id", "ingestion_time").dropna()
    routed = ingested.join(
        union_targets_in_id_range(ingested, silver, silver_nok).dropna(
            subset="cleaning_time"
        ),
        "id",
    )
    latency = seconds_between(F.col("ingestion_time"), F.min("cleaning_time")).alias(
        "wait"
    )
    hour = floor_time(F.col("ingestion_time"), HOUR).alias("ingestion_hour")
    latencies = materialize(
        routed.groupBy("id", "ingestion_time").agg(latency).select(hour, "wait")
    )

    totals = latencies.groupBy("ingestion_hour").agg(
        row_count("routed_count"),
        F.max("wait").alias("max_seconds"),
        F.count_if(F.col("wait") > TEN_MINUTES.total_seconds()).alias("overdue_count"),
    )
    percentiles = compute_exact_percentiles(
        latencies, ["ingestion_hour"], "wait", {"p50_seconds": 50, "p95_seconds": 95}
    )
    return totals.join(percentiles, "ingestion_hour").select(
        "ingestion_hour",
        "routed_count",
        "p50_seconds",
        "p95_seconds",
        "max_seconds",
        "overdue_count",
    )


def layer_status(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size and freshness of bronze, silver and silver_nok, as the primary health check.

    A stale `last_stored` in bronze means that ingestion has stopped. An old `waiting_since`, the ingestion time
    of the oldest pending row, means that routing has stopped.
    """
    return summarize_layers(*read_tables(spark, sf_dir, *EVENT_LAYERS))


def pending_backlog(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the routing backlog by the ten-minute run that should have processed each pending row.

    Returns one row per `due_time`, with the expected clean and rejected counts. `backlog_count` is the running
    total of pending rows. Rows without an ingestion time are counted last, under a null `due_time`.
    """
    return compute_backlog_by_run(read_table(spark, sf_dir, BRONZE))


def primary_key_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the ids that would violate a target table's primary key or double-count an event.

    An id is listed if it appears in at least two of pending bronze, silver and silver_nok.
    `blocks_insert` flags pending ids that already exist in their target table.
    """
    return find_id_conflicts(*read_tables(spark, sf_dir, *EVENT_LAYERS))


def reconcile_layers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the processed bronze rows that are missing, duplicated, misrouted or changed in the silver tables.

    Returns one row per mismatched `id`, with the table that the quality rule selects and the first applicable
    `finding`: `missing`, `in_both`, `wrong_table` or `changed`. Silver rows no longer in bronze are not checked.
    """
    return find_routing_errors(*read_tables(spark, sf_dir, *EVENT_LAYERS))


def routing_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report hourly routing latency against the ten-minute schedule.

    Returns one row per ingestion hour, with the exact median, 95th percentile and maximum in seconds, and the
    number of rows with latency over ten minutes. An id in both target tables uses the earlier routing time.
    """
    return compute_hourly_latency(*read_tables(spark, sf_dir, *EVENT_LAYERS))
