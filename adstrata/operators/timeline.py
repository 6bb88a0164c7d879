"""Skew-resistant running aggregates over each key's ordered rows.

A plain window sorts all rows of one key in one task, so a crawler with a third of the traffic stalls the
job. A `Timeline` samples the rows, range-partitions each hot key into slices of similar size, and runs the
window per slice. Partial aggregates from the key's other slices are passed to each slice as one extra seed row.
The result is exact for any slice boundaries, and without hot keys the plan is a plain window.
The repartition is explicit, so that aggregate inputs are computed after the shuffle and add no shuffle data.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adstrata.session import get_parallelism

MIN_SLICE_ROWS = 1_000
MAX_SLICE_ROWS = 5_000_000
MAX_SLICES = 16_384
SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 16


class RunningAggregate(NamedTuple):
    """An aggregate function and its per-row input. The function must also be able to merge its partial results."""

    fold: Callable[[str], Column]
    value: Column


def total(value: Column) -> RunningAggregate:
    return RunningAggregate(F.sum, value)


def running_max(value: Column) -> RunningAggregate:
    """Track the maximum non-null value. For a struct that starts with the order columns, this is the latest one."""
    return RunningAggregate(F.max, value)


def running_min(value: Column) -> RunningAggregate:
    return RunningAggregate(F.min, value)


@dataclass(frozen=True)
class Timeline:
    """Rows partitioned by `keys` and sorted by `order`. Create instances with `Timeline.of`."""

    sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> Self:
        """Build a timeline, slicing any hot keys. `rows` is read twice for this, so it should be a scan or materialized.

        Keys may be null; order columns must not be. Without keys, the whole table is one timeline.
        """
        key_hash = F.xxhash64(F.lit(0), *keys)
        sort_key = F.struct(*order)
        boundaries_df = _sample_slice_boundaries(
            rows.select(key_hash.alias("_hash"), sort_key.alias("_position"))
        )
        boundaries = boundaries_df.toArrow()
        if boundaries.num_rows == 0:
            return cls(rows.repartition(*keys) if keys else rows, keys, order)

        # Safe to broadcast: there are at most 2 * MAX_SLICES boundaries, regardless of table size.
        hot_keys = F.broadcast(
            rows.sparkSession.createDataFrame(boundaries, boundaries_df.schema)
        )
        sliced = rows.join(hot_keys, key_hash == F.col("_hash"), "left")
        sliced = sliced.withColumns(
            {"_is_hot": F.col("_hash").isNotNull(), "_slice": F.lit(0)}
        )
        max_boundaries = max(
            len(key_boundaries) for key_boundaries in boundaries["_cuts"]
        )
        # Binary search for the number of boundaries at or before the row, unrolled to stay within codegen.
        for bit in reversed(range(max_boundaries.bit_length())):
            candidate_slice = F.col("_slice") + 2**bit
            reaches_boundary = F.try_element_at("_cuts", candidate_slice) <= sort_key
            sliced = sliced.withColumn(
                "_slice",
                F.when(reaches_boundary, candidate_slice).otherwise(F.col("_slice")),
            )
        return cls(sliced.drop("_hash", "_cuts"), keys, order)

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop("_is_hot", "_slice")

    def looking_back(self, **aggregates: RunningAggregate) -> Self:
        """Add a column for each aggregate over the key's preceding rows; null if there are none."""
        return self._fold(aggregates, F.asc_nulls_first)

    def looking_ahead(self, **aggregates: RunningAggregate) -> Self:
        """Add a column for each aggregate over the key's following rows; null if there are none."""
        return self._fold(aggregates, F.desc_nulls_first)

    def _fold(
        self,
        aggregates: dict[str, RunningAggregate],
        sort_direction: Callable[[str], Column],
    ) -> Self:
        def apply_window(
            df: DataFrame, partition_cols: Sequence[str], order: Sequence[str]
        ) -> DataFrame:
            window = Window.partitionBy(*partition_cols).orderBy(
                *map(sort_direction, order)
            )
            window = window.rowsBetween(Window.unboundedPreceding, -1)
            return df.withColumns(
                {
                    name: agg_fn(name).over(window)
                    for name, (agg_fn, _) in aggregates.items()
                }
            )

        rows = self.sliced.withColumns(
            {name: value for name, (_, value) in aggregates.items()}
        )
        if "_slice" not in rows.columns:
            return replace(self, sliced=apply_window(rows, self.keys, self.order))

        slice_keys = [*self.keys, "_slice"]
        # A filter on `_slice` would be pushed down through the binary search, tripling in size at each step.
        hot_slices = rows.filter("_is_hot").groupBy(*slice_keys)
        partial_aggs = hot_slices.agg(
            *[agg_fn(name).alias(name) for name, (agg_fn, _) in aggregates.items()]
        )
        seeds = apply_window(partial_aggs, self.keys, ["_slice"]).select(
            *slice_keys, F.struct(*aggregates).alias("_seed")
        )
        shuffled = self.sliced.unionByName(seeds, allowMissingColumns=True).repartition(
            *slice_keys
        )
        # A seed row has null order columns, so it sorts before the data rows of its slice.
        is_data_row = F.col(self.order[0]).isNotNull()
        seed = F.col("_seed")
        inputs = {
            name: F.when(is_data_row, value).otherwise(seed[name])
            for name, (_, value) in aggregates.items()
        }
        aggregated = apply_window(
            shuffled.withColumns(inputs).drop("_seed"), slice_keys, self.order
        )
        return replace(self, sliced=aggregated.filter(is_data_row))


def _sample_slice_boundaries(sort_keys: DataFrame) -> DataFrame:
    """Estimate slice boundaries from a sample. Returns one row per hot key with its sorted boundaries."""
    row_count = sort_keys.count()
    target_rows = min(
        row_count / (SLICES_PER_TASK * get_parallelism(sort_keys.sparkSession)),
        MAX_SLICE_ROWS,
    )
    rows_per_slice = max(target_rows, MIN_SLICE_ROWS, row_count / MAX_SLICES)

    sample = sort_keys.sample(fraction=SAMPLES_PER_SLICE / rows_per_slice, seed=0)
    sorted_samples = F.sort_array(F.collect_list("_position"))
    boundaries = F.filter(
        sorted_samples, lambda _, index: (index + 1) % SAMPLES_PER_SLICE == 0
    )
    # The limit is twice the expected sample size. It only guarantees the cap on boundaries and drops no output rows.
    per_key = (
        sample.limit(2 * SAMPLES_PER_SLICE * MAX_SLICES)
        .groupBy("_hash")
        .agg(boundaries.alias("_cuts"))
    )
    return per_key.filter(F.size("_cuts") > 0)
