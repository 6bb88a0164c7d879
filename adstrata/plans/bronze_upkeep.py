"""Bronze maintenance: repair `processed` flags, deduplicate replayed rows and archive routed rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.times import TEN_MINUTES, is_within_interval, seconds_between
from adstrata.operators.ids import compare_ids
from adstrata.operators.joins import semi_join
from adstrata.operators.routing import get_routed_ids
from adstrata.operators.timeline import Timeline, running_max
from adstrata.schemas import BRONZE, BRONZE_ARCHIVE, EVENT_FIELDS, EVENT_LAYERS
from adstrata.session import materialize, run_concurrently
from adstrata.sources.snapshot import create_working_copy
from adstrata.sources.warehouse import Transaction, Warehouse, get_partition_value


def find_flag_mismatches(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Return the bronze ids whose `processed` flag is null or contradicts the target tables, with old and new flags."""
    flags = bronze.selectExpr(
        "id",
        "processed AS done",
        "NOT processed AS waiting",
        "processed IS NULL AS unset",
    )
    mismatches = compare_ids(
        "(done & ~routed) | (waiting & routed) | unset",
        flags,
        get_routed_ids(bronze, silver, silver_nok),
    )
    return mismatches.selectExpr(
        "id", "if(unset, NULL, done) AS old_processed", "routed AS new_processed"
    )


def repair_flags(warehouse: Warehouse) -> DataFrame:
    """Correct the `processed` flags so that only rows missing from the targets are routed again; return the changes."""
    with warehouse.transaction() as tx:
        changes = materialize(find_flag_mismatches(*map(tx.read, EVENT_LAYERS)))
        affected = tx.withdraw(
            BRONZE, lambda bronze: semi_join(bronze, changes.select("id"))
        )
        repaired = affected.join(changes, "id", "left")
        tx.append(
            BRONZE,
            repaired.withColumn("processed", F.coalesce("new_processed", "processed")),
        )
    return changes


def find_replays(bronze: DataFrame) -> DataFrame:
    """Return the rows ingested up to ten minutes after an identical event, each with the id of the retained row."""
    ingestion_time = F.col("ingestion_time")
    is_replay = is_within_interval(F.col("previous_time"), ingestion_time, TEN_MINUTES)
    timeline = (
        Timeline.of(
            bronze.filter(ingestion_time.isNotNull()),
            list(EVENT_FIELDS),
            ["ingestion_time", "id"],
        )
        .looking_back(previous_time=running_max(ingestion_time))
        .looking_back(
            kept=running_max(F.when(~is_replay, F.struct("ingestion_time", "id")))
        )
    )
    return timeline.rows.filter(is_replay).select(
        "id",
        F.col("kept.id").alias("kept_id"),
        seconds_between(F.col("kept.ingestion_time"), ingestion_time).alias(
            "delay_seconds"
        ),
    )


def remove_replays(warehouse: Warehouse) -> DataFrame:
    """Delete the duplicates that retried batches wrote to bronze under new ids, and return them."""
    with warehouse.transaction() as tx:
        replays = materialize(find_replays(tx.read(BRONZE)))
        tx.delete(BRONZE, replays.select("id"))
    return replays


def archive(warehouse: Warehouse) -> None:
    """Atomically move processed bronze rows to the archive if they have an ingestion time and exist in a target.

    Dates that already exist in the archive are rewritten, so that it keeps one folder per date.
    """
    is_candidate = (
        F.col("processed").eqNullSafe(True) & F.col("ingestion_time").isNotNull()
    )
    with warehouse.transaction() as tx:
        bronze, silver, silver_nok = map(tx.read, EVENT_LAYERS)
        candidate_ids = bronze.filter(is_candidate).selectExpr("id", "true AS flagged")
        # Nearly all candidates were routed, so joining on the unrouted ids keeps that side of the join small.
        unrouted_ids = materialize(
            compare_ids(
                "flagged & ~routed",
                candidate_ids,
                get_routed_ids(candidate_ids, silver, silver_nok),
            )
        )

        def filter_archivable(df: DataFrame, archivable: bool = True) -> DataFrame:
            joined = df.join(
                unrouted_ids.selectExpr("id", "true AS is_lost"), "id", "left"
            )
            return joined.filter(
                (is_candidate & F.col("is_lost").isNull()) == archivable
            ).drop("is_lost")

        affected = tx.withdraw(BRONZE, filter_archivable)
        already_archived = tx.withdraw_folders(
            BRONZE_ARCHIVE, _archive_folders_for(tx, filter_archivable(affected))
        )
        run_concurrently(
            warehouse.spark,
            lambda: tx.append(
                BRONZE_ARCHIVE,
                already_archived.unionByName(filter_archivable(affected)),
            ),
            lambda: tx.append(BRONZE, filter_archivable(affected, archivable=False)),
        )


def reconcile_archive(bronze: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the archive and bronze row counts and the archived id range for each ingestion date."""
    retained = bronze.select("ingestion_time", F.col("id").alias("kept_id"))
    combined = archived.select("ingestion_time", "id").unionByName(
        retained, allowMissingColumns=True
    )
    return combined.groupBy(
        F.col("ingestion_time").cast("date").alias("ingestion_date")
    ).agg(
        F.count("id").alias("archived_count"),
        F.count("kept_id").alias("kept_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def repair_processed_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reconcile the `processed` flags in a copy of bronze with the target tables, and return the changes.

    An incorrect true flag drops its event, and an incorrect false flag queues it for routing again. After the
    repair, a row is flagged if and only if its id exists in either target; content is not compared. Returns one
    row per changed `id`, with the old flag, which may be null, and the new one.
    """
    return repair_flags(create_working_copy(spark, sf_dir, *EVENT_LAYERS))


def remove_replayed_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove replayed rows from a copy of bronze, and return each with the id of the retained row.

    A retried ingest batch writes its events again under new ids. A row is a replay if all nine fields match
    (null-safe) those of a row ingested up to ten minutes earlier, so a chain of replays can span longer than that.
    Genuine repeat events are indistinguishable and are also removed. Rows without an ingestion time are always kept.
    """
    return remove_replays(create_working_copy(spark, sf_dir, BRONZE))


def archive_processed_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the routed rows in a copy of bronze, and return the archived and retained counts per date.

    Routing scans bronze on every run, so bronze should hold little more than the pending rows. A row is archived
    only if it is flagged as processed, has an ingestion time and exists in a target table. The counts and the
    archived id range are read back from the written tables.
    """
    warehouse = create_working_copy(spark, sf_dir, *EVENT_LAYERS)
    archive(warehouse)
    return reconcile_archive(warehouse.read(BRONZE), warehouse.read(BRONZE_ARCHIVE))


def _archive_folders_for(tx: Transaction, df: DataFrame) -> list[str]:
    """Return the archive folders for the dates in `df`, matched by name to avoid scanning the archive."""
    if not tx.folders(BRONZE_ARCHIVE):
        return []
    dates = {
        day
        for (day,) in df.selectExpr("string(date(ingestion_time))").distinct().collect()
    }
    return [
        folder
        for folder in tx.folders(BRONZE_ARCHIVE)
        if get_partition_value(folder, "date") in dates
    ]
