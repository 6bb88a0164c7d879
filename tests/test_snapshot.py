"""Test input tables with Hive-style partitioning, the usual layout for large tables."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from adstrata.catalog import QUERIES
from adstrata.plans.layers import attach_layer
from adstrata.schemas import AD_EVENTS, BRONZE, SILVER, SILVER_NOK
from adstrata.sources.snapshot import read_table, table_path, create_working_copy
from adstrata.sql import load_statement
from tests.builders import make_df, silver_row
from tests.comparison import assert_matches_sql, to_sorted_tuples

# `shard` is not in the table schema. The other partition columns are, but their values are stored only in directory names.
PARTITIONS = [
    (AD_EVENTS, "msg_partition"),
    (BRONZE, "processed"),
    (SILVER, "campaign"),
    (SILVER_NOK, "shard"),
]


@pytest.fixture(scope="module")
def partitioned_folder(spark, awkward_folder, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("partitioned"))
    for table, partition_col in PARTITIONS:
        df = read_table(spark, awkward_folder, table).withColumn(
            "shard", F.hash("*") % 2
        )
        df.write.parquet(table_path(folder, table), partitionBy=partition_col)
    return folder


@pytest.mark.parametrize(
    "name",
    [
        "resume_stored_layers",
        "purge_click_spammers",
        "rejection_bias",
        "stream_route_bronze",
    ],
)
def test_partitioning_does_not_change_query_results(
    spark, partitioned_folder, awkward_folder, name
):
    assert_matches_sql(
        QUERIES[name](spark, partitioned_folder), load_statement(name), awkward_folder
    )


def test_attach_layer_rejects_data_with_missing_columns(warehouse, partitioned_folder):
    with pytest.raises(ValueError, match="location, cleaning_time"):
        attach_layer(warehouse, SILVER, table_path(partitioned_folder, BRONZE))
    assert warehouse.folders(SILVER) == []


def test_delete_rewrites_only_the_affected_partition(spark, warehouse, tmp_path):
    advertisers = ["Acme", "a+b/c 100%", None]
    path = str(tmp_path / "dated + 100%")
    rows = [
        silver_row(
            n,
            advertiser=advertisers[n % 3],
            cleaning_time=datetime(2025, 3, 1 + n // 6),
        )
        for n in range(24)
    ]
    silver_df = make_df(spark, SILVER, rows).withColumn(
        "day", F.expr("date(cleaning_time)")
    )
    silver_df.write.parquet(path, partitionBy=["day", "advertiser"])
    attach_layer(warehouse, SILVER, path)
    original_folders = warehouse.folders(SILVER)
    with warehouse.transaction() as tx:
        tx.delete(SILVER, spark.range(7, 8))
    *unchanged_folders, rewritten_folder = warehouse.folders(SILVER)
    assert (
        len(original_folders),
        len(set(original_folders) & set(unchanged_folders)),
    ) == (12, 11)
    assert to_sorted_tuples(
        warehouse.read_folders(SILVER, [rewritten_folder]).select("id", "advertiser")
    ) == [(10, advertisers[1])]
    expected = to_sorted_tuples(SILVER.conform(silver_df.filter("id != 7")))
    assert to_sorted_tuples(warehouse.read(SILVER)) == expected
    assert (
        to_sorted_tuples(
            create_working_copy(spark, warehouse.root.path, SILVER).read(SILVER)
        )
        == expected
    )
