"""Run streaming jobs that write to the warehouse with exactly-once semantics."""

import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adstrata.schemas import Table
from adstrata.sources.files import Folder
from adstrata.sources.warehouse import ConflictError, Transaction, Warehouse

# Late data is always accepted, so there is no watermark to evict state. RocksDB keeps the state off-heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric requires an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a local disk, the default checkpoint file manager spawns several processes for every rename.
LOCAL_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}
# Retry a batch that conflicts with a concurrent maintenance job instead of failing the stream.
MAX_BATCH_ATTEMPTS = 3

_STREAM_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A micro-batch. After a restart, Spark may replay the last batch with the same `query_id` and `number`."""

    rows: DataFrame
    query_id: str
    number: int


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the function that applies each micro-batch to the warehouse."""

    name: str
    stream: DataFrame
    apply: Callable[[Transaction, Batch], None]

    def start(
        self,
        warehouse: Warehouse,
        interval: timedelta | None = None,
        progress: str | None = None,
    ) -> StreamingQuery:
        """Start the query with the given trigger `interval`. Without one, process all available data and stop.

        `progress` is the checkpoint location, which defaults to a folder under the warehouse. Each batch ID
        is committed atomically with its data, so replayed batches are detected.
        """

        def commit_with_retry(batch_df: DataFrame, batch_id: int) -> None:
            batch = Batch(
                batch_df,
                warehouse.spark.sparkContext.getLocalProperty("sql.streaming.queryId"),
                batch_id,
            )
            for attempts_left in reversed(range(MAX_BATCH_ATTEMPTS)):
                try:
                    return self._commit_once(warehouse, batch)
                except ConflictError:
                    if not attempts_left:
                        raise

        trigger = (
            {"processingTime": f"{interval.total_seconds()} seconds"}
            if interval
            else {"availableNow": True}
        )
        writer = (
            self.stream.writeStream.outputMode("update")
            .trigger(**trigger)
            .foreachBatch(commit_with_retry)
        )
        checkpoint_path = Folder(
            warehouse.spark, progress or warehouse.locate(f"_progress/{self.name}")
        ).path
        defaults = STATE_SETTINGS | (
            LOCAL_DISK_SETTINGS if checkpoint_path.startswith("file:") else {}
        )
        with _stream_start_defaults(self.stream.sparkSession, defaults):
            return writer.start(checkpointLocation=checkpoint_path)

    def drain(self, warehouse: Warehouse, progress: str | None = None) -> Warehouse:
        """Process all currently available data and return the warehouse."""
        self.start(warehouse, progress=progress).awaitTermination()
        return warehouse

    def _commit_once(self, warehouse: Warehouse, batch: Batch) -> None:
        mark_key = f"{self.name}:{batch.query_id}"
        with warehouse.transaction() as tx:
            if batch.number <= tx.marks.get(mark_key, -1):
                # A replayed batch must still be evaluated so that stateful operators save their state.
                batch.rows.write.format("noop").mode("append").save()
                return
            self.apply(tx, batch)
            if tx.has_changes:
                tx.marks[mark_key] = batch.number


def follow_table(
    warehouse: Warehouse, table: Table, job_factory: Callable[[DataFrame], StreamJob]
) -> StreamJob:
    """Build a job that processes a table's current snapshot, then incrementally processes appended rows.

    The rate stream only triggers batches. Each batch reads the commits since the last version it processed, so
    its cost does not grow with the commit history. The job from `job_factory` must do all its work per batch.
    Updates, deletes and compactions are not propagated.
    """
    trigger_stream = (
        warehouse.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    job = job_factory(trigger_stream)
    name, last_idle_version = f"{job.name}_following_{table.name}", 0

    def process_batch(tx: Transaction, batch: Batch) -> None:
        nonlocal last_idle_version
        if name in tx.marks:
            new_commits = map(
                warehouse.commit,
                range(max(tx.marks[name], last_idle_version) + 1, tx.version + 1),
            )
            folders = [
                folder
                for commit in new_commits
                for folder in commit.appended.get(table.name, [])
            ]
        else:
            folders = tx.folders(table)
        if folders:
            job.apply(
                tx,
                Batch(
                    warehouse.read_folders(table, folders), batch.query_id, batch.number
                ),
            )
            tx.marks[name] = tx.version
        else:
            last_idle_version = tx.version

    return StreamJob(name, trigger_stream, process_batch)


@contextmanager
def _stream_start_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. A stream only needs them at startup, when it copies them."""
    with _STREAM_START_LOCK:
        unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, defaults[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
