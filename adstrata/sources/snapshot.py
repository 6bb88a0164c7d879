"""Readers for `sf_dir`, the read-only input directory of a named query.

It is either a snapshot, with one `<table>.parquet` file or folder per table, or the root of a warehouse.
"""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from adstrata.schemas import Table
from adstrata.session import new_scratch_folder, get_parallelism
from adstrata.sources.files import Folder
from adstrata.sources.warehouse import Warehouse

# Limits micro-batch size so that a large backlog does not overload the executors.
BATCH_BYTES_PER_TASK = 2**28


def table_path(sf_dir: str, table: Table) -> str:
    return posixpath.join(sf_dir, f"{table.name}.parquet")


def read_table(spark: SparkSession, sf_dir: str, table: Table) -> DataFrame:
    return read_tables(spark, sf_dir, table)[0]


def read_tables(spark: SparkSession, sf_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from a single consistent version."""
    warehouse = Warehouse(spark, sf_dir)
    committed_folders = warehouse.latest().folders

    def read(table: Table) -> DataFrame:
        if table.name in committed_folders:
            return warehouse.read_folders(table, committed_folders[table.name])
        return (
            spark.read.schema(table.ddl)
            .parquet(table_path(sf_dir, table))
            .selectExpr(*table.columns)
        )

    return list(map(read, tables))


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a stream reader that processes each file once, in micro-batches of bounded size."""
    # By default Spark ignores new files over a week older than the latest one, which could skip restored files.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option(
        "maxBytesPerTrigger", BATCH_BYTES_PER_TASK * get_parallelism(spark)
    )


def stream_files(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a single Parquet file or a folder of incoming Parquet files, oldest first."""
    source = Folder(spark, path)
    if not source.exists():
        raise FileNotFoundError(f"there is nothing to stream at {path}")
    parent, name = posixpath.split(source.path)
    # The file source only accepts a single file as a glob pattern.
    source_path = (
        posixpath.join(parent, f"{{{name}}}") if source.is_file() else source.path
    )
    return (
        file_stream_reader(spark, files_per_batch)
        .schema(table.ddl)
        .parquet(source_path)
        .selectExpr(*table.columns)
    )


def stream_table(spark: SparkSession, sf_dir: str, table: Table) -> DataFrame:
    """Stream a snapshot table. For warehouse tables, see `streaming.job.follow_table`."""
    return stream_files(spark, table_path(sf_dir, table), table)


def create_working_copy(spark: SparkSession, sf_dir: str, *tables: Table) -> Warehouse:
    """Shallow-clone the given tables into a temporary warehouse. Writes to it do not affect `sf_dir`."""
    source = Warehouse(spark, sf_dir)
    working_copy = create_temp_warehouse(spark)
    committed_paths = {
        name: map(source.locate, folders)
        for name, folders in source.latest().folders.items()
    }
    with working_copy.transaction() as tx:
        for table in tables:
            for path in committed_paths.get(table.name, [table_path(sf_dir, table)]):
                tx.attach(table, path)
    return working_copy


def create_temp_warehouse(spark: SparkSession) -> Warehouse:
    """Create a warehouse in the shared scratch folder. The warehouse is deleted when this process exits."""
    warehouse = Warehouse(spark, new_scratch_folder(spark, "warehouse"))
    warehouse.root.remove_at_exit()
    return warehouse
