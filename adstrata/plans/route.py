"""Route pending bronze rows to silver or silver_nok. The job runs every ten minutes."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.times import utc_now
from adstrata.operators.routing import (
    TOO_LONG_PREFIX,
    to_routed_rows,
    union_targets,
    routing_destination,
    mark_processed,
    pending,
    find_already_routed_ids,
)
from adstrata.plans.layers import LAST_ROUTED_ID, get_last_routed_id
from adstrata.schemas import (
    BRONZE,
    EVENT_LAYERS,
    ROUTED_FIELDS,
    ROUTING_QUARANTINE,
    SILVER,
    TARGETS,
)
from adstrata.session import materialized, run_concurrently
from adstrata.sources.snapshot import create_working_copy
from adstrata.sources.warehouse import Transaction, Warehouse

_ROUTED_VERSION_MARK = "routed_at_version"
_PROCESSED_FOLDERS_MARK = "bronze:folders_without_pending_rows"


def append_routed(
    tx: Transaction, bronze: DataFrame, id_bounds: Sequence[int | None] = ()
) -> DataFrame:
    """Append the pending rows that are not yet in any target, and return them with their `target_table`.

    Passing `id_bounds` avoids a scan. If given, it must include the minimum and maximum pending id.
    """
    metadata = {
        "cleaning_time": utc_now(),
        "processed": F.lit(False),
        "bound_for": routing_destination(),
    }
    with _unrouted_rows(tx, pending(bronze), id_bounds) as unrouted:
        folders = tx.write_split(
            SILVER, to_routed_rows(unrouted).withColumns(metadata), "bound_for"
        )
    if folders:
        # Concurrent runs could add the same id. Only one of them can advance the mark.
        tx.marks[_ROUTED_VERSION_MARK] = tx.version
    quarantine_folders = [folders[TOO_LONG_PREFIX + table.name] for table in TARGETS]
    if any(quarantine_folders):
        # Upsert, because repairing the processed flags causes quarantined rows to be reprocessed.
        tx.upsert(
            ROUTING_QUARANTINE,
            union_targets(*map(tx.read_folders, TARGETS, quarantine_folders)),
            ["id"],
        )
    return union_targets(
        *[tx.append_folders(table, folders[table.name]) for table in TARGETS]
    )


def route(warehouse: Warehouse) -> DataFrame:
    """Route all pending bronze rows and mark them processed in one commit. Return the rows added to the targets.

    Only bronze folders added since the last run are scanned, and only those that contain a
    pending row are rewritten.
    """
    spark = warehouse.spark
    with warehouse.transaction() as tx:
        new_folders = sorted(
            set(tx.folders(BRONZE)).difference(
                tx.marks.get(_PROCESSED_FOLDERS_MARK, [])
            )
        )
        if pending_folders := warehouse.folders_with(
            BRONZE, new_folders, pending, range_of="id"
        ):
            bronze = tx.withdraw_folders(BRONZE, list(pending_folders))
            id_bounds = list(chain(*pending_folders.values()))
            added, _ = run_concurrently(
                spark,
                lambda: append_routed(tx, bronze, id_bounds),
                lambda: tx.append(BRONZE, mark_processed(bronze)),
            )
        else:
            added = union_targets(*[table.empty(spark) for table in TARGETS])
        if new_folders:
            tx.marks[_PROCESSED_FOLDERS_MARK] = tx.folders(BRONZE)
    return added


def route_bronze_to_silver(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run routing once on copies of the stored layers and return the rows added to the two targets.

    A pending row goes to silver_nok if its gender or income is `unknown` or its region is `undefined`. All other
    rows, including those with nulls, go to silver. Region and country are combined into `location`. A row whose id
    is already in a target is skipped, and one whose location is too long is quarantined. All pending rows are
    marked processed in the same commit, so the job is idempotent.
    """
    added = route(create_working_copy(spark, sf_dir, *EVENT_LAYERS))
    return added.select("id", "target_table", *ROUTED_FIELDS, "location", "processed")


def bronze_after_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a copy of bronze after one routing run.

    Every pending row is marked processed, even if it was skipped or quarantined. Null flags and all other
    columns are unchanged.
    """
    warehouse = create_working_copy(spark, sf_dir, *EVENT_LAYERS)
    route(warehouse)
    return warehouse.read(BRONZE)


@contextmanager
def _unrouted_rows(
    tx: Transaction, waiting: DataFrame, id_bounds: Sequence[int | None]
) -> Iterator[DataFrame]:
    """Yield the pending rows that are not in any target. The result is only valid inside the `with` block."""
    if id_range := _get_lookup_id_range(tx, waiting, id_bounds):
        in_range = F.col("id").between(*id_range)
        routed = union_targets(*map(tx.read, TARGETS)).filter(in_range)
        with materialized(
            find_already_routed_ids(waiting.filter(in_range), routed)
        ) as routed_ids:
            yield waiting.join(routed_ids, "id", "left_anti")
    else:
        yield waiting


def _get_lookup_id_range(
    tx: Transaction, waiting: DataFrame, id_bounds: Sequence[int | None]
) -> tuple[int, int] | None:
    """Return the range of pending ids at or below the routing high-water mark, if any, and advance the mark.

    Normally there are none and the targets are not even listed, so the cost of a run does not grow with the history.
    """
    if LAST_ROUTED_ID not in tx.marks and not any(map(tx.folders, TARGETS)):
        return None
    if not (
        ids := set(id_bounds or waiting.selectExpr("min(id)", "max(id)").first())
        - {None}
    ):
        return None
    min_id, max_id = min(ids), max(ids)
    last_routed_id = get_last_routed_id(tx, search_from=min_id)
    tx.marks[LAST_ROUTED_ID] = max(max_id, last_routed_id)
    return (min_id, min(max_id, last_routed_id)) if min_id <= last_routed_id else None
