"""Spark session setup and materialization of intermediate results that survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from adstrata.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Without this, AQE cannot coalesce the small shuffle partitions of a cached result.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Lets a task write several output partitions concurrently instead of sorting its rows by partition first.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Recording a Python call site for every column costs more than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "adstrata", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create the Spark session for the jobs. Master, resources and connector jars are left to `spark-submit`."""
    settings = {**SESSION_SETTINGS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in the driver JVM."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. Falls back to a temporary folder only in local mode."""
    folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not folder:
        if not is_local(spark):
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="adstrata-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared folder."""
    return f"{get_shared_folder(spark)}/adstrata/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Eagerly compute `rows` and truncate the lineage by writing Parquet to the shared folder.

    Later reads get column pruning, and joins get accurate size statistics. The files are deleted on process exit.
    """
    folder, materialized_df = _write_scratch(rows, compression)
    folder.remove_at_exit()
    return materialized_df


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files when the block exits, so that streaming batches do not leak them."""
    folder, materialized_df = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        folder.remove()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks in one do not leave the cluster idle."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within a block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def with_settings(overrides: Mapping[str, str], *dfs: DataFrame) -> list[DataFrame]:
    """Rebind the DataFrames to an isolated session, so that queries derived from them run with `overrides`.

    All other settings are inherited from the original session, which is not affected.
    """
    spark = dfs[0].sparkSession
    isolated_session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **overrides}.items():
        isolated_session.conf.set(key, value)

    def rebind(rows: DataFrame) -> DataFrame:
        view_name = f"moving_{uuid.uuid4().hex}"
        rows.createGlobalTempView(view_name)
        try:
            return isolated_session.table(
                f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
            )
        finally:
            spark.catalog.dropGlobalTempView(view_name)

    return list(map(rebind, dfs))


def _write_scratch(
    rows: DataFrame, compression: str | None = None
) -> tuple[Folder, DataFrame]:
    """Write `rows` to a new scratch folder and return it with a DataFrame that reads it. Fails if the folder exists."""
    folder = Folder(rows.sparkSession, new_scratch_folder(rows.sparkSession, "rows"))
    rows.write.mode("errorifexists").parquet(folder.path, compression=compression)
    return folder, rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
