"""Recover events by repairing the silver tables from bronze and releasing quarantined messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.quality import exceeds_length_limit
from adstrata.functions.times import utc_now
from adstrata.functions.urls import extract_page
from adstrata.operators.ids import with_unique_ids
from adstrata.operators.joins import semi_join, anti_join
from adstrata.operators.parsing import parse_events
from adstrata.operators.routing import to_routed_rows, union_targets_in_id_range
from adstrata.plans.layers import LAST_ROUTED_ID, get_last_id, get_last_routed_id
from adstrata.plans.load import append_to_bronze
from adstrata.schemas import (
    AD_EVENTS,
    BRONZE,
    EVENT_FIELDS,
    EVENT_LAYERS,
    INGEST_QUARANTINE,
    MESSAGE_KEY,
    ROUTED_FIELDS,
    ROUTING_QUARANTINE,
    TARGETS,
    TEXT_FIELDS,
    Table,
)
from adstrata.session import materialize, run_concurrently
from adstrata.sources.snapshot import (
    create_temp_warehouse,
    stream_table,
    create_working_copy,
)
from adstrata.sources.warehouse import Transaction, Warehouse
from adstrata.streaming.ingest import ingest_job

_REPAIR_KEY = ["id", "target_table"]


def plan_repairs(expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the `repair_action` and the row to write or delete for each id and target that differs from `expected`."""
    content = F.struct(*ROUTED_FIELDS, "location")
    metadata = F.struct("cleaning_time", "processed")
    row = F.struct(content.alias("content"), metadata.alias("stamps"))
    compared = expected.select(
        "id", F.col("target_table").alias("right_table"), row.alias("wanted")
    )
    for table in TARGETS:
        target_rows = stored.filter(F.col("target_table") == table.name).select(
            "id", row.alias(table.name)
        )
        compared = compared.join(target_rows, "id", "left")
    unpivoted = compared.unpivot(
        ["id", "right_table", "wanted"], None, "target_table", "found"
    )
    is_expected_target = F.col("target_table") == F.col("right_table")
    is_missing = F.isnull("found")
    action = (
        F.when(is_expected_target & is_missing, "inserted")
        .when(
            is_expected_target & (F.col("found.content") != F.col("wanted.content")),
            "updated",
        )
        .when(~is_expected_target & ~is_missing, "deleted")
    )
    repairs = unpivoted.select(
        *_REPAIR_KEY,
        action.alias("repair_action"),
        F.when(is_expected_target, F.col("wanted.content"))
        .otherwise(F.col("found.content"))
        .alias("content"),
        F.coalesce("found.stamps", "wanted.stamps").alias("stamps"),
    )
    return repairs.dropna(subset="repair_action").select(
        *_REPAIR_KEY, "repair_action", "content.*", "stamps.*"
    )


def repair_silver(warehouse: Warehouse) -> DataFrame:
    """Reconcile both silver tables with the processed bronze rows in one commit, and return the changes."""
    metadata = {"cleaning_time": utc_now(), "processed": F.lit(False)}
    with warehouse.transaction() as tx:
        processed = tx.read(BRONZE).filter("processed")
        expected = to_routed_rows(processed).withColumns(metadata)
        too_long = exceeds_length_limit(["location"])
        repairs = materialize(
            plan_repairs(
                expected.filter(~too_long),
                union_targets_in_id_range(processed, *map(tx.read, TARGETS)),
            )
        )
        tx.append(
            ROUTING_QUARANTINE,
            anti_join(
                expected.filter(too_long), tx.read(ROUTING_QUARANTINE).select("id")
            ),
        )
        if (max_id := repairs.agg(F.max("id")).first()[0]) is not None:
            tx.marks[LAST_ROUTED_ID] = max(max_id, get_last_routed_id(tx))
            run_concurrently(
                warehouse.spark,
                *[partial(_apply_repairs, tx, table, repairs) for table in TARGETS],
            )
    return repairs


def release(warehouse: Warehouse) -> DataFrame:
    """Move quarantined messages to bronze if they fit once an oversized `page_url` is stripped of its query and fragment.

    Returns every message that was in quarantine, with its fields after stripping and a `released` flag.
    """
    url = F.when(
        exceeds_length_limit(["page_url"]), extract_page("page_url")
    ).otherwise(F.col("page_url"))
    with warehouse.transaction() as tx:
        events = parse_events(
            tx.read(INGEST_QUARANTINE), list(INGEST_QUARANTINE.columns)
        ).withColumn("page_url", url)
        flagged = events.withColumn("released", ~exceeds_length_limit(TEXT_FIELDS))
        released = flagged.filter("released").withColumn("ingestion_time", utc_now())
        if not released.isEmpty():
            append_to_bronze(tx, with_unique_ids(released, get_last_id(tx)))
            tx.withdraw_folders(INGEST_QUARANTINE, tx.folders(INGEST_QUARANTINE))
            tx.append(INGEST_QUARANTINE, flagged.filter("NOT released"))
    return flagged


def repair_silver_from_bronze(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair copies of the silver tables from bronze and return the fixes for the mismatches `reconcile_layers` finds.

    Each processed bronze row is `inserted` if missing from its expected table, `updated` if its values differ
    there, and `deleted` from the other table. Returns one row per changed id and table, with the values written or
    removed. A row whose location is too long is quarantined instead, and all other ids are left unchanged.
    """
    repairs = repair_silver(create_working_copy(spark, sf_dir, *EVENT_LAYERS))
    return repairs.select(*_REPAIR_KEY, "repair_action", *ROUTED_FIELDS, "location")


def release_quarantine(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest the topic, then recover the messages that were quarantined only because of a long query string.

    Returns one row per quarantined delivery, with its nine fields after URL stripping and whether it was `released`
    to bronze. The remaining messages stay in quarantine unchanged.
    """
    warehouse = ingest_job(stream_table(spark, sf_dir, AD_EVENTS)).drain(
        create_temp_warehouse(spark)
    )
    return release(warehouse).select(*MESSAGE_KEY, "released", *EVENT_FIELDS)


def _apply_repairs(tx: Transaction, table: Table, repairs: DataFrame) -> None:
    table_repairs = repairs.filter(F.col("target_table") == table.name)
    stale_ids = table_repairs.filter("repair_action != 'inserted'").select("id")
    unchanged = anti_join(
        tx.withdraw(table, lambda stored: semi_join(stored, stale_ids)), stale_ids
    )
    tx.append(
        table,
        unchanged.union(
            table.conform(table_repairs.filter("repair_action != 'deleted'"))
        ),
    )
