"""Assign bronze rows to their target tables and identify the rows that are already routed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adstrata.functions.quality import (
    exceeds_length_limit,
    is_pending,
    location,
    target_table,
)
from adstrata.operators.ids import compare_ids
from adstrata.operators.joins import value_range
from adstrata.schemas import ROUTED_FIELDS, SILVER, SILVER_NOK
from adstrata.session import materialize

TOO_LONG_PREFIX = "too_long_for_"


def pending(bronze: DataFrame) -> DataFrame:
    return bronze.filter(is_pending())


def mark_processed(bronze: DataFrame) -> DataFrame:
    """Flag the pending rows as processed. A null flag stays null."""
    return bronze.withColumn("processed", is_pending() | F.col("processed"))


def to_routed_rows(bronze: DataFrame) -> DataFrame:
    """Project bronze rows to the silver layout, with the `target_table` chosen by the quality rule."""
    return bronze.select(
        "id",
        target_table().alias("target_table"),
        *ROUTED_FIELDS,
        location().alias("location")
    )


def union_targets(silver: DataFrame, silver_nok: DataFrame) -> DataFrame:
    """Union both silver tables, tagging each row with its table's name in `target_table`."""
    tagged_silver = silver.withColumn("target_table", F.lit(SILVER.name))
    return tagged_silver.unionByName(
        silver_nok.withColumn("target_table", F.lit(SILVER_NOK.name))
    )


def union_targets_in_id_range(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Filter `union_targets` to the id range of `bronze`, so that a join on id skips older history."""
    return union_targets(silver, silver_nok).filter(
        F.col("id").between(*value_range(bronze, "id"))
    )


def get_routed_ids(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Return the ids from `union_targets_in_id_range` as the `routed` set for `compare_ids`."""
    return union_targets_in_id_range(bronze, silver, silver_nok).selectExpr(
        "id", "true AS routed"
    )


def find_already_routed_ids(
    pending_rows: DataFrame, routed_rows: DataFrame
) -> DataFrame:
    """Return the ids in `pending_rows` that also exist in `routed_rows`.

    Materialize the result before joining. If it is small, Spark then broadcasts it and avoids shuffling the events.
    """
    id_sets = pending_rows.selectExpr("id", "true AS waiting"), routed_rows.selectExpr(
        "id", "true AS routed"
    )
    return compare_ids("waiting & routed", *id_sets)


def get_rows_to_route(
    bronze: DataFrame, silver: DataFrame, silver_nok: DataFrame
) -> DataFrame:
    """Apply `to_routed_rows` to the pending rows whose id is not yet in either target table."""
    pending_rows = pending(bronze)
    routed_ids = materialize(
        find_already_routed_ids(
            pending_rows, union_targets_in_id_range(pending_rows, silver, silver_nok)
        )
    )
    return to_routed_rows(pending_rows.join(routed_ids, "id", "left_anti"))


def routing_destination() -> Column:
    """Return a `to_routed_rows` row's target table name, with `TOO_LONG_PREFIX` if its location is too long."""
    return F.concat(
        F.when(exceeds_length_limit(["location"]), TOO_LONG_PREFIX).otherwise(""),
        "target_table",
    )
