"""Parquet folders that are bucketed by a key, so that a join on that key shuffles only the other side."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from adstrata.schemas import Table


def write_bucketed(df: DataFrame, table: Table, path: str, buckets: int) -> None:
    """Write the distinct rows to a new folder, bucketed by all the table's columns, with one file per bucket."""
    repartitioned = table.conform(df).distinct().repartition(buckets, *table.columns)
    with _temporary_table_name(df.sparkSession, table) as name:
        repartitioned.write.bucketBy(buckets, *table.columns).saveAsTable(
            name, format="parquet", path=path
        )


@contextmanager
def bucketed(
    spark: SparkSession, table: Table, path: str, buckets: int
) -> Iterator[DataFrame]:
    """Yield the output of `write_bucketed` as a table that is registered for the duration of a block.

    Registration is needed because Spark reads bucketing metadata only from its catalog.
    """
    with _temporary_table_name(spark, table) as name:
        bucket_spec = (
            f"CLUSTERED BY ({', '.join(table.columns)}) INTO {buckets} BUCKETS"
        )
        spark.sql(
            f"CREATE TABLE {name} ({table.ddl}) USING parquet {bucket_spec} LOCATION :path",
            {"path": path},
        )
        yield spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession, table: Table) -> Iterator[str]:
    """Yield a unique name for an external table, and drop the table on exit. Its data files are preserved."""
    name = f"{table.name}_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
