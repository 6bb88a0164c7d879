"""Compact small files and find folders that no table references any more."""

import math
import posixpath
import time
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import chain
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.functions.quality import is_pending
from adstrata.operators.joins import union_by_name
from adstrata.schemas import (
    EVENT_LAYERS,
    INGEST_QUARANTINE,
    ROUTING_QUARANTINE,
    TIMESTAMP_COLUMN_BY_LAYER,
    Table,
)
from adstrata.session import run_concurrently, with_settings
from adstrata.sources.warehouse import (
    Transaction,
    Warehouse,
    is_external,
    get_partition_value,
)

SMALL_FOLDER_BYTES = 2**30
FILE_BYTES = 2**28

_DATE_COLUMN = "row_date"
# Spark's folder name for a null partition value.
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# An append that spans midnight is read once for each of its two days. One with more days is read once and shuffled.
_MAX_READS_PER_FOLDER = 2
# Limits task size: every task carries the plan of its whole write, which has one scan per output file.
_FILES_PER_WRITE = 32
# Spark would otherwise run a union of single partitions as one task.
_TASK_PER_FILE_SETTINGS = {"spark.sql.unionOutputPartitioning": "false"}


class _DayFragment(NamedTuple):
    """Statistics for one day's rows within one folder."""

    day: str
    first_id: int
    row_count: int
    folder: str


def compact(
    warehouse: Warehouse, table: Table, threshold_bytes: int = SMALL_FOLDER_BYTES
) -> None:
    """Compact the small folders produced by frequent batches, without changing the table's rows."""
    with warehouse.transaction() as tx:
        folder_sizes = {
            folder: warehouse.size(folder)
            for folder in tx.folders(table)
            if not is_external(folder)
        }
        small_folders = {
            folder: size
            for folder, size in folder_sizes.items()
            if size < threshold_bytes
        }
        if len(small_folders) > 1:
            tx.withdraw_folders(table, list(small_folders))
            # The row index acts as a salt, so that the rows of a hot key can be split across partitions.
            df = warehouse.read_folders(
                table, list(small_folders), "_metadata.row_index"
            )
            # Sorting by the leading column, an id or a timestamp, preserves data skipping for range filters on it.
            sort_col = df.columns[0]
            num_files = math.ceil(sum(small_folders.values()) / FILE_BYTES)
            tx.append(
                table,
                df.repartitionByRange(
                    num_files, sort_col, "row_index"
                ).sortWithinPartitions(sort_col),
            )


def compact_by_day(
    warehouse: Warehouse, layer: Table, file_bytes: int = FILE_BYTES
) -> None:
    """Compact a layer's appends into one folder per `row_date`, with files of about `file_bytes`. Rows are unchanged.

    Partitions with no new rows and attached external data are left untouched. Concurrent appends are safe.
    """
    with warehouse.transaction() as tx:
        day_by_folder = {
            folder: get_partition_value(folder, _DATE_COLUMN)
            for folder in tx.folders(layer)
            if not is_external(folder)
        }
        if not (
            unpartitioned_folders := [
                folder for folder, day in day_by_folder.items() if day is None
            ]
        ):
            return
        fragments = _detach_fragments(tx, layer, unpartitioned_folders)
        affected_days = {fragment.day for fragment in fragments}
        if affected_partitions := [
            folder for folder, day in day_by_folder.items() if day in affected_days
        ]:
            fragments += _detach_fragments(tx, layer, affected_partitions)
        if fragments:
            estimated_files = (
                sum(map(warehouse.size, unpartitioned_folders + affected_partitions))
                / file_bytes
            )
            _write_daily_partitions(
                tx, layer, _plan_writes(tx, layer, fragments, estimated_files)
            )


def compact_main_tables(warehouse: Warehouse, file_bytes: int = FILE_BYTES) -> None:
    """Compact every table that ingestion and routing append to. A daily run keeps each to about one folder per day."""
    for layer in EVENT_LAYERS:
        compact_by_day(warehouse, layer, file_bytes)
    for quarantine in (INGEST_QUARANTINE, ROUTING_QUARANTINE):
        compact(warehouse, quarantine)


def compute_daily_stats(df: DataFrame, layer: Table) -> DataFrame:
    """Compute a layer's counts and id range per `row_date`. Compaction must leave these unchanged."""
    return df.groupBy(
        F.col(TIMESTAMP_COLUMN_BY_LAYER[layer.name]).cast("date").alias(_DATE_COLUMN)
    ).agg(
        row_count(),
        F.count_if(is_pending()).alias("unprocessed_count"),
        F.count_distinct("user_id").alias("user_count"),
        F.min("id").alias("first_id"),
        F.max("id").alias("last_id"),
    )


def find_unused_folders(
    warehouse: Warehouse, retention: timedelta = timedelta(0)
) -> list[str]:
    """List the folders that were replaced, or orphaned by an interrupted job, at least `retention` ago.

    Nothing is deleted. They are safe to remove if no job runs, and no stream lags, for longer than `retention`.
    """
    cutoff = time.time() - retention.total_seconds()
    referenced = {
        folder
        for commit in warehouse.commits_since(cutoff)
        for folder in chain(*commit.folders.values())
    }
    # The subfolders of a partitioned write are replaced individually.
    referenced_parents = {posixpath.dirname(folder) for folder in referenced}
    tables = filter(warehouse.root.exists, warehouse.latest().folders)
    write_folders = [
        folder for table in tables for folder in warehouse.root.subfolders(table)
    ]
    folders = chain(
        *[
            warehouse.root.subfolders(path) if path in referenced_parents else [path]
            for path in write_folders
        ]
    )
    unused = [
        folder
        for folder in folders
        if folder not in referenced and warehouse.root.changed_at(folder) <= cutoff
    ]
    return list(map(warehouse.locate, unused))


def _with_row_date(df: DataFrame, layer: Table) -> DataFrame:
    return df.withColumn(
        _DATE_COLUMN, F.col(TIMESTAMP_COLUMN_BY_LAYER[layer.name]).cast("date")
    )


def _date_partition_value() -> Column:
    return F.coalesce(F.col(_DATE_COLUMN).cast("string"), F.lit(_NULL_DATE_PARTITION))


def _detach_fragments(
    tx: Transaction, layer: Table, folders: list[str]
) -> list[_DayFragment]:
    """Detach the folders from the layer and return their fragments. Collects one row per folder and day."""
    df = _with_row_date(tx.withdraw_folders(layer, folders), layer)
    file_stats = df.groupBy(
        _DATE_COLUMN, F.col("_metadata.file_path").alias("file")
    ).agg(F.min("id").alias("id"), row_count())
    by_fragment = file_stats.groupBy(
        _date_partition_value(), F.regexp_replace("file", "/[^/]*$", "")
    )
    fragment_stats = by_fragment.agg(
        F.zeroifnull(F.min("id")), F.sum("row_count")
    ).collect()
    return [
        _DayFragment(day, first_id, count, tx.warehouse.folder_at(uri))
        for day, uri, first_id, count in fragment_stats
    ]


def _plan_writes(
    tx: Transaction, layer: Table, fragments: list[_DayFragment], estimated_files: float
) -> list[DataFrame]:
    """Plan writes of whole days, with one partition per output file, for fragments totalling `estimated_files` files.

    Each task reads the fragments for its file directly from their folders. A day is shuffled only if one of its
    fragments is too large for a file, or is in a folder that spans many days.
    """

    def read_fragments(selected: list[_DayFragment]) -> DataFrame:
        return _with_row_date(
            tx.read_folders(layer, sorted({fragment.folder for fragment in selected})),
            layer,
        )

    total_rows = sum(fragment.row_count for fragment in fragments)
    days_per_folder = Counter(fragment.folder for fragment in fragments)
    fragments_by_day = defaultdict(list)
    direct_reads = []
    shuffle_file_counts = {}
    for fragment in sorted(fragments):
        fragments_by_day[fragment.day].append(fragment)
    for day, day_fragments in fragments_by_day.items():
        num_rows = sum(fragment.row_count for fragment in day_fragments)
        num_files = math.ceil(estimated_files * num_rows / total_rows)
        rows_per_file = math.ceil(num_rows / num_files)
        if any(
            fragment.row_count > rows_per_file
            or days_per_folder[fragment.folder] > _MAX_READS_PER_FOLDER
            for fragment in day_fragments
        ):
            shuffle_file_counts[day] = num_files
        else:
            day_filter = F.col(_DATE_COLUMN).eqNullSafe(
                F.lit(None if day == _NULL_DATE_PARTITION else day).cast("date")
            )
            direct_reads.append(
                [
                    read_fragments(group).filter(day_filter).coalesce(1)
                    for group in _group_fragments(day_fragments, rows_per_file)
                ]
            )

    num_batches = min(
        len(direct_reads), math.ceil(sum(map(len, direct_reads)) / _FILES_PER_WRITE)
    )
    write_dfs = [
        union_by_name(*chain(*direct_reads[offset::num_batches]))
        for offset in range(num_batches)
    ]
    if shuffle_file_counts:
        write_dfs.append(
            _repartition_by_day(
                read_fragments(
                    [
                        fragment
                        for fragment in fragments
                        if fragment.day in shuffle_file_counts
                    ]
                ),
                shuffle_file_counts,
            )
        )
    return with_settings(_TASK_PER_FILE_SETTINGS, *write_dfs)


def _group_fragments(
    fragments: list[_DayFragment], max_rows: int
) -> list[list[_DayFragment]]:
    """Pack consecutive fragments into groups of at most `max_rows` rows."""
    groups, remaining_capacity = [], 0
    for fragment in fragments:
        if fragment.row_count > remaining_capacity:
            groups.append([])
            remaining_capacity = max_rows
        groups[-1].append(fragment)
        remaining_capacity -= fragment.row_count
    return groups


def _repartition_by_day(df: DataFrame, files_per_day: dict[str, int]) -> DataFrame:
    """Repartition the rows of each day in `files_per_day` into one partition per output file.

    Days never share a file, so each single-file day gets its own task. Larger days are range-partitioned by id.
    """
    day_col = _date_partition_value()
    single_file_days = sorted(day for day in files_per_day if files_per_day[day] == 1)
    multi_file_days = sorted(day for day in files_per_day if files_per_day[day] > 1)
    repartitioned = []
    if single_file_days:
        partition_id = (
            F.array_position(F.lit(single_file_days), day_col).cast("int") - 1
        )
        repartitioned.append(
            df.filter(day_col.isin(single_file_days)).repartitionById(
                len(single_file_days), partition_id
            )
        )
    if multi_file_days:
        repartitioned.append(
            df.filter(day_col.isin(multi_file_days)).repartitionByRange(
                sum(map(files_per_day.get, multi_file_days)), _DATE_COLUMN, "id"
            )
        )
    return union_by_name(*repartitioned)


def _write_daily_partitions(
    tx: Transaction, layer: Table, write_dfs: list[DataFrame]
) -> None:
    """Append the rows to the layer as one folder per day, with every file sorted by id."""

    def write(df: DataFrame) -> list[str]:
        return list(
            chain(
                *tx.write_split(
                    layer, df.sortWithinPartitions(_DATE_COLUMN, "id"), _DATE_COLUMN
                ).values()
            )
        )

    written_folders = run_concurrently(
        tx.warehouse.spark, *[lambda df=df: write(df) for df in write_dfs]
    )
    tx.append_folders(layer, sorted(chain(*written_folders), key=posixpath.basename))
