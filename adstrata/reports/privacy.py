"""K-anonymous audience metrics that can be shared with advertisers: every row covers a minimum number of users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import EVENT_COUNTERS, counts, row_count, sum_counters
from adstrata.operators.joins import semi_join, union_by_name
from adstrata.schemas import SILVER, Table
from adstrata.session import materialize
from adstrata.sources.snapshot import create_working_copy
from adstrata.sources.warehouse import Warehouse

MIN_USERS = 10
# Suppressed in order from last to first.
QUASI_IDENTIFIERS = ["gender", "income", "location"]

_COUNTERS = ["row_count", *EVENT_COUNTERS]
AUDIENCE_REPORT = Table(
    "audience_report",
    {
        "advertiser": "string",
        "hidden_fields": "int",
        **dict.fromkeys(QUASI_IDENTIFIERS, "string"),
        **dict.fromkeys(["user_count", *_COUNTERS], "bigint"),
    },
)


def build_k_anonymous_groups(
    silver: DataFrame, min_users: int = MIN_USERS
) -> DataFrame:
    """Build groups of at least `min_users` users, regrouping smaller ones with one fewer quasi-identifier each pass.

    Events are pre-aggregated to one row per group and user, so neither a heavy user nor a large group is a hot key.
    """
    remaining = silver.dropna(subset=["advertiser", "user_id"])
    agg_exprs = [row_count(), *counts()]
    anonymous_groups = []
    for num_suppressed in range(len(QUASI_IDENTIFIERS) + 1):
        keys = [
            "advertiser",
            *QUASI_IDENTIFIERS[: len(QUASI_IDENTIFIERS) - num_suppressed],
        ]
        members = materialize(remaining.groupBy(*keys, "user_id").agg(*agg_exprs))
        groups = members.groupBy(*keys).agg(
            row_count("user_count"), *sum_counters(_COUNTERS)
        )
        has_min_users = F.col("user_count") >= min_users
        anonymous_groups.append(
            groups.filter(has_min_users).withColumn(
                "hidden_fields", F.lit(num_suppressed)
            )
        )
        remaining = semi_join(
            members, groups.filter(~has_min_users).select(*keys).hint("rebalance")
        )
        agg_exprs = sum_counters(_COUNTERS)
    return union_by_name(*anonymous_groups)


def publish_audience_report(warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored audience report and return it. The report contains no user ids."""
    with warehouse.transaction() as tx:
        return tx.replace(AUDIENCE_REPORT, build_k_anonymous_groups(tx.read(SILVER)))


def private_audience_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report each advertiser's audience by gender, income and location, with at least ten users per row.

    Undersized groups are generalized by suppressing location, then income, then gender. `hidden_fields` counts
    the suppressed fields, which distinguishes them from nulls in the source data. Groups that are still too
    small are omitted. Each event counts toward at most one row, but a user may count toward several.
    """
    return publish_audience_report(create_working_copy(spark, sf_dir, SILVER))
