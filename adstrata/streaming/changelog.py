"""Append-only change logs for keyed streaming results (merge-on-read).

A late message can update a row of any age. Rewriting the table would make the cost of each batch grow
with table size, so batches append their changes and readers select the latest row per key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstrata.schemas import Table
from adstrata.sources.warehouse import Transaction, Warehouse

# After this many batches, compact their folders into one write, keeping only their latest row per key.
FOLD_AFTER = 256


@dataclass(frozen=True)
class ChangeLog:
    """A change log for the `result` table, keyed by `key`.

    Time-based keys soon stop changing, so by default each folder is compacted only once. Compaction cost stays
    constant as the log grows, and time filters can still skip old files. For keys that are updated
    indefinitely, set `refold` to include previously compacted folders, which keeps the log as small as the result.
    """

    result: Table
    key: Sequence[str]
    refold: bool = False

    @property
    def table(self) -> Table:
        return replace(
            self.result,
            columns={
                **self.result.columns,
                "revision": "bigint",
                "retracted": "boolean",
            },
        )

    def current(
        self,
        tables: Warehouse | Transaction,
        key_filter: Callable[[DataFrame], DataFrame] = lambda log: log,
        folders: Sequence[str] | None = None,
    ) -> DataFrame:
        """Return the latest row per key from the whole log or the given `folders`, excluding retracted keys.

        `key_filter` is applied before deduplication and must only reference key columns.
        """
        folders = tables.folders(self.table) if folders is None else folders
        log = tables.read_folders(self.table, folders)
        if folders:
            log = key_filter(log)
        # Only a later batch can supersede a row, so a single write needs no deduplication.
        if _count_writes(folders) > 1:
            log = self._newest(log)
        return log.filter(~F.col("retracted")).select(*self.result.columns)

    def record(
        self, tx: Transaction, rows: DataFrame, retract: DataFrame | None = None
    ) -> DataFrame:
        """Delete the keys in `retract`, then upsert `rows` and return them as written."""
        self._fold_if_due(tx)
        entries = self._entries(rows, tx.version + 1, retracted=False)
        if retract is not None:
            entries = entries.unionByName(
                self._entries(retract, tx.version + 1, retracted=True)
            )
        return (
            tx.append(self.table, entries)
            .filter(~F.col("retracted"))
            .select(*self.result.columns)
        )

    def _fold_if_due(self, tx: Transaction) -> None:
        mark_key = f"{self.result.name}:folded_folders"
        folders_to_compact = tx.folders(self.table)[tx.marks.get(mark_key, 0) :]
        if _count_writes(folders_to_compact) >= FOLD_AFTER:
            # Keep tombstones, since the rows they delete may be in a previously compacted folder.
            tx.append(
                self.table,
                self._newest(tx.withdraw_folders(self.table, folders_to_compact)),
            )
            if not self.refold:
                tx.marks[mark_key] = len(tx.folders(self.table))

    def _newest(self, log: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(
            F.desc("revision"), "retracted"
        )
        return (
            log.withColumn("age", F.row_number().over(newest_first))
            .filter("age = 1")
            .drop("age")
        )

    def _entries(self, rows: DataFrame, revision: int, retracted: bool) -> DataFrame:
        metadata_cols = {"revision": F.lit(revision), "retracted": F.lit(retracted)}
        return self.result.conform(rows).withColumns(metadata_cols)


def _count_writes(folders: Sequence[str]) -> int:
    """Count the distinct writes that produced `folders`. A partitioned write can produce several folders."""
    return len({folder.split("/")[1] for folder in folders})
