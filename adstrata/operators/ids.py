"""Distributed event ID generation, duplicate ID detection and ID set comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.operators.joins import union_by_name
from adstrata.operators.timeline import Timeline, total

# `monotonically_increasing_id` stores a row's position within its partition in the lower 33 bits.
_POSITION_MASK = 2**33 - 1
# Adjacent rows get consecutive IDs, which keeps files small and `compare_ids` cheap.
ID_BLOCK_SIZE = 1_024


def with_unique_ids(df: DataFrame, after: int) -> DataFrame:
    """Add a unique `id` greater than `after`, without a shuffle or a counting pass.

    Each of the n partitions takes every n-th block of IDs, so uneven partitions leave gaps. The IDs
    are only stable once the rows are written.
    """
    num_partitions = max(df.rdd.getNumPartitions(), 1)
    partition_id = F.spark_partition_id()
    checked_partition_id = F.when(
        partition_id < num_partitions, partition_id
    ).otherwise(F.raise_error("the input was split anew"))
    indexed = df.withColumn(
        "id", F.monotonically_increasing_id().bitwiseAND(_POSITION_MASK)
    )
    block = F.expr(f"id div {ID_BLOCK_SIZE}")
    offset = F.col("id") % ID_BLOCK_SIZE
    return indexed.withColumn(
        "id",
        (block * num_partitions + checked_partition_id) * ID_BLOCK_SIZE
        + offset
        + after
        + 1,
    )


def with_sequential_ids(
    df: DataFrame, order_by: Sequence[str], after: int
) -> DataFrame:
    """Add a gapless sequential `id` starting at `after + 1`, ordered by the `order_by` columns."""
    indexed = Timeline.of(df, [], order_by).looking_back(id=total(F.lit(1))).rows
    return indexed.withColumn("id", F.coalesce("id", F.lit(0)) + after + 1)


def find_duplicate_ids(df: DataFrame) -> DataFrame:
    """Return the IDs that appear in more than one row, with their `row_count`."""
    return df.groupBy("id").agg(row_count()).filter(F.col("row_count") > 1)


def compare_ids(condition: str, *dfs: DataFrame) -> DataFrame:
    """Return the IDs that satisfy a set membership condition, with a boolean column for each set.

    Each DataFrame has an `id` and boolean columns that flag membership in the set of the same name. `condition`
    combines those names with `&`, `|` and `~`, and must require membership in at least one set.

    Each block of 64 consecutive IDs is packed into a bitmap. Because IDs are nearly sequential, this shuffles
    far fewer rows than a join on `id`.
    """
    memberships = union_by_name(*dfs)
    set_names = [name for name in memberships.columns if name != "id"]
    bitmaps = [
        F.expr(f"bit_or(if({name}, shiftleft(1L, int(id & 63)), 0L)) AS {name}")
        for name in set_names
    ]
    blocks = (
        memberships.groupBy(F.shiftright("id", 6).alias("block"))
        .agg(*bitmaps)
        .withColumn("met", F.expr(condition))
    )
    matched_bits = (
        blocks.filter("met != 0")
        .selectExpr("*", "explode(sequence(0, 63)) AS bit")
        .filter("getbit(met, bit) = 1")
    )
    return matched_bits.selectExpr(
        "block * 64 + bit AS id",
        *[f"getbit({name}, bit) = 1 AS {name}" for name in set_names],
    )
