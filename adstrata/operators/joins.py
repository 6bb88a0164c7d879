"""Join and union helpers shared across jobs.

None of them forces a broadcast. Spark broadcasts a side only when it knows that side is small. Otherwise it
shuffles and lets adaptive query execution (AQE) split skewed partitions.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` that match a row of `keys_df` on all its columns, using null-safe equality."""
    return _null_safe_join(df, keys_df, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of `df` with no null-safe match in `keys_df` (the complement of `semi_join`)."""
    return _null_safe_join(df, keys_df, "left_anti")


def join_summary(
    df: DataFrame, summary_df: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a potentially skewed DataFrame to a summary aggregated by the join key.

    By default, Spark runs the join in the same stage as the aggregation, where AQE cannot split skewed
    partitions. Rebalancing the summary moves the join to its own stage, enabling skew join optimization.
    """
    return df.join(summary_df.hint("rebalance"), list(on), how)


def value_range(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, both null if it has no non-null values.

    Filtering the stored side of a join on these bounds lets Parquet predicate pushdown skip non-matching history.
    """
    data_type = df.schema[column].dataType
    min_value, max_value = df.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return F.lit(min_value).cast(data_type), F.lit(max_value).cast(data_type)


def _null_safe_join(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    renamed_keys = keys_df.toDF(*[f"_wanted_{name}" for name in keys_df.columns])
    return df.join(
        renamed_keys,
        [F.col(name).eqNullSafe(F.col(f"_wanted_{name}")) for name in keys_df.columns],
        how,
    )
