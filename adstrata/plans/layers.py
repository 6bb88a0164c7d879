"""Create the four layers, attach historical data to them, and track their id high-water marks."""

from collections.abc import Sequence
from functools import reduce
from itertools import chain
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.operators.ids import compare_ids, find_duplicate_ids
from adstrata.operators.joins import union_by_name
from adstrata.schemas import (
    BRONZE,
    BRONZE_ARCHIVE,
    LAYERS,
    ROUTING_QUARANTINE,
    TARGETS,
    Table,
)
from adstrata.sources.warehouse import Transaction, Warehouse, list_external_folders

LAST_ID = "last_id"
LAST_ROUTED_ID = "last_routed_id"

_NON_TARGET_TABLES = (BRONZE, BRONZE_ARCHIVE, ROUTING_QUARANTINE)


class IdRange(NamedTuple):
    """Row count and minimum and maximum id of a layer's incoming rows."""

    row_count: int
    low: int | None
    high: int | None


class KeyCheck(NamedTuple):
    """Result of a primary key check: the number of incoming rows and of conflicting ids."""

    offered_count: int
    conflict_count: int
    first_conflict_id: int | None

    @property
    def accepted(self) -> bool:
        return self.conflict_count == 0

    def require_accepted(self, table: Table) -> None:
        if not self.accepted:
            raise ValueError(
                f"{self.conflict_count} ids repeat in {table.name}, from id {self.first_conflict_id} on"
            )


def create_layers(warehouse: Warehouse) -> None:
    """Create bronze, silver, silver_nok and gold where they are absent."""
    with warehouse.transaction() as tx:
        for table in LAYERS:
            tx.create(table)


def attach_layer(warehouse: Warehouse, table: Table, *paths: str) -> None:
    """Call `try_attach_layer` and raise on a key conflict. Paths that are already attached are skipped."""
    attached = set(warehouse.folders(table))
    new_paths = [
        path
        for path in paths
        if not attached.issuperset(list_external_folders(warehouse.spark, path))
    ]
    try_attach_layer(warehouse, table, new_paths).require_accepted(table)


def try_attach_layer(
    warehouse: Warehouse, table: Table, paths: Sequence[str]
) -> KeyCheck:
    """Atomically attach external Parquet data to a layer. Nothing is attached if any id would be duplicated.

    The data is read in place and must not change afterwards. New ids are assigned above its maximum id.
    """
    for path in paths:
        source_columns = warehouse.spark.read.parquet(path).columns
        if missing := [name for name in table.columns if name not in source_columns]:
            raise ValueError(
                f"{path} lacks these columns of {table.name}: {', '.join(missing)}"
            )
    folder_groups = [list_external_folders(warehouse.spark, path) for path in paths]
    with warehouse.transaction() as tx:
        incoming = union_by_name(
            table.empty(warehouse.spark),
            *[tx.read_folders(table, folders) for folders in folder_groups],
        )
        id_range = _compute_id_range(table, incoming)
        check = check_keys(tx, table, incoming, id_range)
        if check.accepted and folder_groups:
            tx.append_folders(table, list(chain(*folder_groups)))
            # Concurrent transactions could attach the same id. Only one of them can advance the mark.
            tx.marks[f"{table.name}:attached_at_version"] = tx.version
            reserve_stored_ids(tx, table, id_range.high)
    return check


def check_keys(
    tx: Transaction, table: Table, incoming: DataFrame, id_range: IdRange | None = None
) -> KeyCheck:
    """Check for incoming ids that are duplicated or already in the layer. For bronze, archived ids also count."""
    count, min_id, max_id = id_range or _compute_id_range(table, incoming)
    tables = [BRONZE, BRONZE_ARCHIVE] if table == BRONZE else [table]
    ids = incoming.select("id")
    if any(map(tx.folders, tables)):
        stored = (
            union_by_name(*map(tx.read, tables))
            .filter(F.col("id").between(min_id, max_id))
            .selectExpr("id", "true AS stored")
        )
        conflicts = compare_ids(
            "offered & stored", incoming.selectExpr("id", "true AS offered"), stored
        )
        # Add already stored ids as extra occurrences, so a single aggregation finds both kinds of conflict.
        ids = union_by_name(ids, conflicts.select("id"))
    return KeyCheck(
        count, *find_duplicate_ids(ids).selectExpr("count(*)", "min(id)").first()
    )


def reserve_stored_ids(
    tx: Transaction, table: Table | None = None, known_id: int | None = None
) -> None:
    """Advance the high-water marks over externally assigned ids, so new ids start above them and routing checks them.

    Only scans ids above the current marks and above `known_id`, an id that `table` is known to contain.
    """
    max_routed_id = _find_max_id(
        tx,
        TARGETS,
        tx.marks.get(LAST_ROUTED_ID),
        known_id if table in TARGETS else None,
    )
    tx.marks[LAST_ID] = _find_max_id(
        tx, _NON_TARGET_TABLES, tx.marks.get(LAST_ID, 0), known_id, max_routed_id
    )
    tx.marks[LAST_ROUTED_ID] = max_routed_id or 0


def get_last_id(tx: Transaction) -> int:
    """Return the highest id assigned so far. The tables are scanned only if no load has recorded it yet."""
    if LAST_ID in tx.marks:
        return tx.marks[LAST_ID]
    # Ids are assigned in bronze, so filtering on its maximum skips most data in the downstream tables.
    return (
        _find_max_id(
            tx,
            [*TARGETS, BRONZE_ARCHIVE, ROUTING_QUARANTINE],
            _find_max_id(tx, [BRONZE]),
        )
        or 0
    )


def get_last_routed_id(tx: Transaction, search_from: int | None = None) -> int:
    """Like `get_last_id`, for silver and silver_nok. A scan skips ids up to `search_from`, treating them as routed."""
    return (
        tx.marks[LAST_ROUTED_ID]
        if LAST_ROUTED_ID in tx.marks
        else _find_max_id(tx, TARGETS, search_from) or 0
    )


def _compute_id_range(table: Table, incoming: DataFrame) -> IdRange:
    count, id_count, min_id, max_id = incoming.selectExpr(
        "count(*)", "count(id)", "min(id)", "max(id)"
    ).first()
    if id_count < count:
        raise ValueError(f"a row for {table.name} has no id")
    return IdRange(count, min_id, max_id)


def _find_max_id(
    tx: Transaction, tables: Sequence[Table], *known_ids: int | None
) -> int | None:
    """Return the maximum id across `known_ids` and the tables. Predicate pushdown skips data below a known id."""
    lower_bound = max((value for value in known_ids if value is not None), default=None)
    if not (
        id_dfs := [tx.read(table).select("id") for table in tables if tx.folders(table)]
    ):
        return lower_bound
    ids = reduce(DataFrame.union, id_dfs)
    (max_id,) = (
        (ids if lower_bound is None else ids.filter(F.col("id") > lower_bound))
        .agg(F.max("id"))
        .first()
    )
    return lower_bound if max_id is None else max_id
