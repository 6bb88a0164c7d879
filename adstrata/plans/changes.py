"""Detect the rows added to and removed from a source table since a derived table was last refreshed.

Changes are tracked by folder, never by timestamp, so recovered, attached, corrected and misdated rows are included.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from adstrata.schemas import Table
from adstrata.sources.warehouse import Transaction

# Once this fraction of the bytes has been replaced, a full refresh is much cheaper than retracting the old rows.
_FULL_REFRESH_THRESHOLD = 2 / 3


@dataclass(frozen=True)
class Changes:
    """The rows in a table's added folders (`gained`) and removed folders (`lost`, or None if none were removed).

    A rewritten folder appears on both sides, including its unchanged rows.
    """

    gained: DataFrame
    lost: DataFrame | None = None


def consume_changes(tx: Transaction, source: Table, derived: Table) -> Changes:
    """Return the changes in `source` not yet applied to `derived`. The checkpoint advances when `tx` commits.

    Falls back to a full refresh if that reads less data or a removed folder has been cleaned up: `derived` is
    truncated and all of `source` is returned as `gained`.
    """
    checkpoint_key = f"{derived.name}:folders"
    get_size = tx.warehouse.size
    previous_sizes = tx.marks.get(checkpoint_key, {})
    current_sizes = tx.marks[checkpoint_key] = {
        folder: previous_sizes.get(folder) or get_size(folder)
        for folder in tx.folders(source)
    }
    removed_folders = sorted(previous_sizes.keys() - current_sizes.keys())
    exceeds_threshold = sum(
        previous_sizes[folder] for folder in removed_folders
    ) > _FULL_REFRESH_THRESHOLD * sum(previous_sizes.values())
    if (
        not previous_sizes
        or exceeds_threshold
        or any(get_size(folder) != previous_sizes[folder] for folder in removed_folders)
    ):
        tx.withdraw_folders(derived, tx.folders(derived))
        return Changes(tx.read(source))
    added_rows = tx.read_folders(
        source, [folder for folder in current_sizes if folder not in previous_sizes]
    )
    return Changes(
        added_rows,
        tx.read_folders(source, removed_folders) if removed_folders else None,
    )
