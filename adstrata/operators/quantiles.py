"""Exact percentiles of large groups, without sorting a group's rows in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.operators.joins import join_summary


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute nearest-rank percentiles per key: one column per percentile p, with the value at rank ceil(p * n / 100).

    Rows are first aggregated into value counts. A histogram with integer bins then locates the bin containing
    each rank, so only the values in those bins are sorted. Keys and values must not be null.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(row_count())
        .withColumn("bin", F.floor(value_col))
    )
    histogram = value_counts.groupBy(*keys, "bin").agg(
        F.sum("row_count").alias("bin_size")
    )
    key_window = Window.partitionBy(*keys)
    cumulative_histogram = histogram.withColumns(
        {
            "below": F.sum("bin_size").over(key_window.orderBy("bin"))
            - F.col("bin_size"),
            "size": F.sum("bin_size").over(key_window),
        }
    )
    target_bins = (
        cumulative_histogram.withColumn(
            "percent", F.explode(F.lit(sorted(set(percentiles.values()))))
        )
        .withColumn("position", F.expr("(percent * size + 99) div 100 - below"))
        .filter(F.col("position").between(1, F.col("bin_size")))
    )

    bin_values = join_summary(value_counts, target_bins, [*keys, "bin"])
    reaches_rank = F.sum("row_count").over(
        Window.partitionBy(*keys, "percent").orderBy(value_col)
    ) >= F.col("position")
    candidates = bin_values.withColumn("reached", reaches_rank).filter("reached")
    agg_exprs = [
        F.min(F.when(F.col("percent") == p, F.col(value_col))).alias(name)
        for name, p in percentiles.items()
    ]
    return candidates.groupBy(*keys).agg(*agg_exprs)
