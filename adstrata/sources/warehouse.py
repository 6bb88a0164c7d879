"""Parquet tables with atomic transactions, backed by a commit log.

Spark writes each change to a new folder. A small versioned commit file then lists the folders that make up
each table. Readers use the latest commit, so they never see partial writes, and a job that fails before
committing has no effect. Folders are never modified or deleted.

    <root>/bronze/<write>/part-*.parquet
    <root>/silver/<write>/bound_for=silver_nok/part-*.parquet
    <root>/_commits/0000000042/commit.json
"""

import copy
import json
import logging
import posixpath
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from pathlib import PurePosixPath
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.operators.joins import semi_join, anti_join, union_by_name
from adstrata.schemas import Table
from adstrata.sources.files import Folder

logger = logging.getLogger(__name__)

_COMMIT_FILE = "commit.json"
# Separates an external dataset's base path from the partition path, which encodes column values.
_PARTITION_SEPARATOR = "/./"
# An empty write produces a single schema-only file, which is well below this size.
_EMPTY_WRITE_BYTES = 2**14


class ConflictError(RuntimeError):
    """A concurrent job committed a conflicting change. This transaction was not committed and is safe to retry."""


@dataclass
class Commit:
    """The contents of a commit file.

    `marks` holds job progress markers, which are committed atomically with the data. `appended` lists
    the folders added by this commit's append-only changes, for streams that follow a table.
    """

    version: int = 0
    columns: dict[str, dict[str, str]] = field(default_factory=dict)
    folders: dict[str, list[str]] = field(default_factory=dict)
    marks: dict[str, Any] = field(default_factory=dict)
    appended: dict[str, list[str]] = field(default_factory=dict)


class Warehouse:
    """A collection of transactional tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._last_seen = 0

    def latest(self) -> Commit:
        """Return the latest commit. Versions are contiguous, so exponential search avoids a directory listing."""
        version, step = self._last_seen, 1
        while step:
            if self.root.exists(_commit_folder(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        self._last_seen = version
        return self.commit(version) if version else Commit()

    def commit(self, version: int) -> Commit:
        return Commit(
            **json.loads(
                self.root.read_text(f"{_commit_folder(version)}/{_COMMIT_FILE}")
            )
        )

    def commits_since(self, timestamp: float) -> Iterator[Commit]:
        """Yield the commits that were current at or after `timestamp` (epoch seconds), newest first."""
        for version in range(self.latest().version, 0, -1):
            yield self.commit(version)
            if self.root.changed_at(_commit_folder(version)) <= timestamp:
                return

    def folders(self, table: Table) -> list[str]:
        return self.latest().folders.get(table.name, [])

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed snapshot of the table. Later commits do not affect the result."""
        return self.read_folders(table, self.folders(table))

    def read_folders(
        self, table: Table, folders: Sequence[str], *extra_exprs: str
    ) -> DataFrame:
        """Read the given folders of a table. `extra_exprs` can select additional `_metadata` expressions."""
        if not folders:
            return table.empty(self.spark)
        # Spark's partition discovery supports only one base path per read.
        paths_by_base = defaultdict(list)
        for folder in folders:
            paths_by_base[folder.rpartition(_PARTITION_SEPARATOR)[0]].append(
                self.locate(folder)
            )
        readers = {
            base: self.spark.read.options(**{"basePath": base} if base else {})
            for base in paths_by_base
        }
        dfs = [
            readers[base].schema(table.ddl).parquet(*paths)
            for base, paths in paths_by_base.items()
        ]
        return union_by_name(
            *[df.selectExpr(*table.columns, *extra_exprs) for df in dfs]
        )

    def folders_with(
        self,
        table: Table,
        folders: list[str],
        filter_fn: Callable[[DataFrame], DataFrame],
        range_of: str | None = None,
    ) -> dict[str, list]:
        """Return the `folders` that contain rows matching `filter_fn`. Collects one row per folder to the driver.

        Each folder maps to the min and max of the `range_of` column over its matching rows. If only one folder is
        given, the scan stops at the first match and no bounds are returned.
        """
        if len(folders) <= 1:
            return {
                folder: []
                for folder in folders
                if not filter_fn(self.read_folders(table, folders)).isEmpty()
            }
        # An external path may be a single file, which is matched by its own path rather than its parent folder.
        external_names = [
            posixpath.basename(folder)
            for folder in filter(is_external, folders)
            if _PARTITION_SEPARATOR not in folder
        ]
        matched = filter_fn(
            self.read_folders(table, folders, "_metadata.file_path AS _file")
        )
        range_col = F.col(range_of) if range_of else F.lit(None)
        file_stats = matched.groupBy("_file").agg(
            F.min(range_col).alias("low"), F.max(range_col).alias("high")
        )
        file = F.expr("url_decode(replace(_file, '+', '%2B'))")
        external_paths = F.when(
            F.substring_index(file, "/", -1).isin(external_names), F.array(file)
        ).otherwise(F.array())
        exploded = file_stats.withColumn(
            "owner",
            F.explode(
                F.array_append(external_paths, F.regexp_replace(file, "/[^/]*$", ""))
            ),
        )
        path_stats = exploded.groupBy("owner").agg(F.min("low"), F.max("high"))
        bounds_by_path = {
            _strip_scheme(path): bounds for path, *bounds in path_stats.collect()
        }
        return {
            folder: bounds_by_path[path]
            for folder in folders
            if (path := _strip_scheme(self.locate(folder))) in bounds_by_path
        }

    def locate(self, folder: str) -> str:
        return folder if is_external(folder) else f"{self.root.path}/{folder}"

    def folder_at(self, uri: str) -> str:
        """The name of a folder under the root, from its address as `_metadata.file_path` encodes it."""
        return str(
            _strip_scheme(unquote(uri)).relative_to(_strip_scheme(self.root.path))
        )

    def size(self, folder: str) -> int:
        return Folder(self.spark, self.locate(folder)).size()

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Open a transaction that commits atomically on exit, or aborts if the block raises."""
        transaction = Transaction(self, self.latest())
        yield transaction
        while transaction.has_changes:
            commit = transaction.on_top_of(self.latest())
            if self.root.claim(
                _commit_folder(commit.version), _COMMIT_FILE, json.dumps(asdict(commit))
            ):
                change_summary = (
                    ", ".join(transaction.changed_tables) or "progress only"
                )
                logger.info(
                    "published version %d of %s: %s",
                    commit.version,
                    self.root.path,
                    change_summary,
                )
                return


class Transaction:
    """A set of staged, uncommitted changes. Reads see the base snapshot plus these changes."""

    def __init__(self, warehouse: Warehouse, base: Commit):
        self.warehouse = warehouse
        self.version = base.version
        self._base = base
        self._draft = copy.deepcopy(base)
        self._replaced: set[str] = set()

    @property
    def marks(self) -> dict[str, Any]:
        return self._draft.marks

    @property
    def has_changes(self) -> bool:
        return self._draft != self._base

    @property
    def changed_tables(self) -> list[str]:
        return [
            name
            for name, folders in self._draft.folders.items()
            if folders != self._base.folders.get(name)
        ]

    def folders(self, table: Table) -> list[str]:
        return list(self._draft.folders.get(table.name, []))

    def read(self, table: Table) -> DataFrame:
        return self.read_folders(table, self.folders(table))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        return self.warehouse.read_folders(table, folders)

    def create(self, table: Table) -> None:
        """Declare the table if it is absent, and refuse one that exists with other columns."""
        if self._draft.columns.setdefault(table.name, table.columns) != table.columns:
            raise ValueError(
                f"{table.name} exists with other columns: {self._draft.columns[table.name]}"
            )
        self._draft.folders.setdefault(table.name, [])

    def attach(self, table: Table, path: str) -> None:
        """Register external Parquet data with the table. It is read in place, with copy-on-write per partition."""
        self.create(table)
        self._draft.folders[table.name] += _exclude_folders(
            list_external_folders(self.warehouse.spark, path), self.folders(table)
        )

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append `df` to the table and return the written rows."""
        if table.folder_per:
            partition_col, partition_expr = table.folder_per
            partitions = self.write_split(
                table,
                df.withColumn(partition_col, F.expr(partition_expr)),
                partition_col,
            )
            return self.append_folders(
                table, [folder for folders in partitions.values() for folder in folders]
            )
        folder = new_folder_name(table)
        table.conform(df).write.parquet(self.warehouse.locate(folder))
        is_empty = (
            self.warehouse.size(folder) < _EMPTY_WRITE_BYTES
            and self.read_folders(table, [folder]).isEmpty()
        )
        return self.append_folders(table, [] if is_empty else [folder])

    def write_split(
        self, table: Table, df: DataFrame, partition_col: str
    ) -> dict[str, list[str]]:
        """Write `df` with the schema of `table`, partitioned by `partition_col`, in a single pass.

        Return the folders for each partition value. They belong to no table until passed to `append_folders`.
        """
        parent = new_folder_name(table)
        folders = defaultdict(list)
        table.conform(df, partition_col).write.partitionBy(partition_col).parquet(
            self.warehouse.locate(parent)
        )
        for folder in self.warehouse.root.subfolders(parent):
            folders[get_partition_value(folder, partition_col)].append(folder)
        return folders

    def append_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Add folders written by this transaction to the table and return their rows."""
        self.create(table)
        self._draft.folders[table.name] += folders
        return self.read_folders(table, folders)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table with `df` and return the written rows."""
        self.withdraw_folders(table, self.folders(table))
        self._replaced.add(table.name)
        return self.append(table, df)

    def withdraw(
        self, table: Table, filter_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Remove folders with rows matching `filter_fn` from the table and return all rows in those folders.

        The caller must re-append any rows to retain. This way an update rewrites only the affected folders.
        """
        affected = list(
            self.warehouse.folders_with(table, self.folders(table), filter_fn)
        )
        return (
            self.withdraw_folders(table, affected)
            if affected
            else table.empty(self.warehouse.spark)
        )

    def withdraw_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Remove the given folders from the table and return their rows."""
        self.create(table)
        self._draft.folders[table.name] = _exclude_folders(self.folders(table), folders)
        return self.read_folders(table, folders)

    def delete(self, table: Table, keys: DataFrame) -> DataFrame:
        """Delete and return the rows that match `keys`, using all of its columns as the join key."""
        affected = self.withdraw(table, lambda existing: semi_join(existing, keys))
        self.append(table, anti_join(affected, keys))
        return semi_join(affected, keys)

    def upsert(self, table: Table, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Insert the rows of `df`, replacing existing rows that match on `key_cols`. Matching is null-safe."""
        keys = df.select(*key_cols)
        affected = self.withdraw(table, lambda existing: semi_join(existing, keys))
        self.append(table, anti_join(affected, keys).unionByName(table.conform(df)))

    def on_top_of(self, latest: Commit) -> Commit:
        """Return a commit that rebases these changes onto `latest`, which may include concurrent writes."""
        commit = Commit(
            latest.version + 1,
            {**latest.columns, **self._draft.columns},
            dict(latest.folders),
        )
        for name, staged_folders in self._draft.folders.items():
            base_folders = self._base.folders.get(name, [])
            latest_folders = latest.folders.get(name, [])
            removed = _exclude_folders(base_folders, staged_folders)
            added = _exclude_folders(staged_folders, base_folders)
            if _exclude_folders(removed, latest_folders) or (
                name in self._replaced and latest_folders != base_folders
            ):
                raise ConflictError(f"another job changed {name} first")
            commit.folders[name] = _exclude_folders(latest_folders, removed) + added
            if added and not removed:
                commit.appended[name] = added
        updated_marks = {
            name: value
            for name, value in self.marks.items()
            if value != self._base.marks.get(name)
        }
        for name in updated_marks:
            if latest.marks.get(name) != self._base.marks.get(name):
                raise ConflictError(f"another job advanced {name} first")
        commit.marks = {**latest.marks, **updated_marks}
        return commit


def list_external_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the folder entries for external Parquet data: one per partition, or just one if unpartitioned."""
    if _PARTITION_SEPARATOR in path and is_external(path):
        return [path]
    source = Folder(spark, path)
    return [
        f"{source.path}{_PARTITION_SEPARATOR}{partition.lstrip('/')}"
        for partition in source.partitions()
    ] or [source.path]


def is_external(folder: str) -> bool:
    """Return whether the folder was attached by its full URI rather than written under the warehouse root."""
    return ":/" in folder


def get_partition_value(folder: str, partition_col: str) -> str | None:
    """Return the folder's `partition_col` value, or None if it is external or not partitioned by that column."""
    name, _, value = posixpath.basename(folder).partition("=")
    return value if name == partition_col and not is_external(folder) else None


def new_folder_name(table: Table) -> str:
    """Generate a unique folder name for a write to the table."""
    return f"{table.name}/{uuid.uuid4().hex}"


def _commit_folder(version: int) -> str:
    return f"_commits/{version:010d}"


def _exclude_folders(folders: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_set = set(excluded)
    return [folder for folder in folders if folder not in excluded_set]


def _strip_scheme(uri: str) -> PurePosixPath:
    """Strip the URI scheme and the slashes after it, since Spark and Hadoop use different numbers of slashes."""
    return PurePosixPath(uri.partition(":")[2].lstrip("/"))
