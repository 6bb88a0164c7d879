"""A type 2 slowly changing dimension (SCD) of each user's gender, income and location."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.times import timestamp_literal
from adstrata.operators.joins import union_by_name
from adstrata.operators.timeline import Timeline, running_max, running_min, total
from adstrata.plans.changes import Changes, consume_changes
from adstrata.schemas import SILVER, Table
from adstrata.session import materialized
from adstrata.sources.snapshot import create_temp_warehouse, read_table
from adstrata.sources.warehouse import Transaction, Warehouse

PROFILE_COLUMNS = ["gender", "income", "location"]
USER_PROFILES = Table(
    "user_profiles",
    {
        "user_id": "bigint",
        "version_number": "int",
        **dict.fromkeys(PROFILE_COLUMNS, "string"),
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
        # Set on the current version only. Used to distinguish in-order rows from late-arriving ones.
        "last_seen": "timestamp_ntz",
    },
    # Closed versions rarely change. Partition them separately so that a regular merge does not rewrite them.
    folder_per=("is_current", "valid_to IS NULL"),
)


def get_profile_observations(silver: DataFrame) -> DataFrame:
    """Return the latest complete profile per user and `cleaning_time`."""
    grouped = _select_complete_profiles(silver).groupBy(
        "user_id", F.col("cleaning_time").alias("valid_from")
    )
    return grouped.agg(F.max_by(F.struct(*PROFILE_COLUMNS), "id").alias("seen")).select(
        "user_id", "valid_from", "seen.*"
    )


def build_profile_versions(observations: DataFrame) -> DataFrame:
    """Build profile versions from each user's current version, if any, and their later observations."""
    valid_from = F.col("valid_from")
    profile = F.struct(*PROFILE_COLUMNS)
    has_changed = ~profile.eqNullSafe(F.col("previous.profile"))
    version_increment = F.when(has_changed, F.coalesce("version_number", F.lit(1)))
    timeline = (
        Timeline.of(observations, ["user_id"], ["valid_from"])
        .looking_back(
            previous=running_max(F.struct(valid_from, profile.alias("profile")))
        )
        .looking_back(earlier_versions=total(version_increment))
        .looking_ahead(
            next_start=running_min(F.when(has_changed, valid_from)),
            latest=running_max(valid_from),
        )
    )
    return timeline.rows.filter(has_changed).withColumns(
        {
            "version_number": F.zeroifnull("earlier_versions") + version_increment,
            "valid_to": F.col("next_start"),
            "last_seen": F.when(
                F.isnull("next_start"), F.coalesce("latest", "last_seen", valid_from)
            ),
        }
    )


def apply_changes(tx: Transaction, changes: Changes, silver: DataFrame) -> None:
    """Update the profile history to match `silver`, given the `changes` since the last merge.

    New rows usually just extend a user's history. If a user has a deleted or late-arriving row, their history
    is rebuilt from all their rows.
    """
    current = tx.withdraw(
        USER_PROFILES, lambda stored: stored.filter("valid_to IS NULL")
    )
    with materialized(_find_users_to_rebuild(changes, current)) as users_to_rebuild:
        observations = union_by_name(get_profile_observations(changes.gained), current)
        if not users_to_rebuild.isEmpty():
            tx.delete(USER_PROFILES, users_to_rebuild)
            rebuilt = get_profile_observations(
                silver.join(users_to_rebuild, "user_id", "left_semi")
            )
            observations = union_by_name(
                observations.join(users_to_rebuild, "user_id", "left_anti"), rebuilt
            )
        with materialized(observations) as materialized_observations:
            tx.append(USER_PROFILES, build_profile_versions(materialized_observations))


def merge_profiles(warehouse: Warehouse) -> DataFrame:
    """Merge silver's changes since the last merge and return the history. The result matches a full rebuild."""
    with warehouse.transaction() as tx:
        apply_changes(tx, consume_changes(tx, SILVER, USER_PROFILES), tx.read(SILVER))
        return tx.read(USER_PROFILES).drop("last_seen")


def user_profile_history(
    spark: SparkSession, sf_dir: str, split: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Return all user profile versions, loading the rows before `split` and then merging the rest incrementally.

    The result supports point-in-time lookups. Only rows with gender, income and location are used, and only a
    user's latest row per routing run. Every change opens a new version, even one that restores earlier values.
    `valid_to` is null for the current version. The result does not depend on `split`.
    """
    silver = read_table(spark, sf_dir, SILVER)
    warehouse = create_temp_warehouse(spark)
    is_before_split = F.col("cleaning_time") < timestamp_literal(split)
    for batch_filter, snapshot in [
        (is_before_split, silver.filter(is_before_split)),
        (~is_before_split, silver),
    ]:
        with warehouse.transaction() as tx:
            apply_changes(tx, Changes(silver.filter(batch_filter)), snapshot)
    return warehouse.read(USER_PROFILES).drop("last_seen")


def _select_complete_profiles(silver: DataFrame) -> DataFrame:
    return silver.select("id", "user_id", "cleaning_time", *PROFILE_COLUMNS).dropna()


def _find_users_to_rebuild(changes: Changes, current: DataFrame) -> DataFrame:
    earliest_times = (
        _select_complete_profiles(changes.gained)
        .groupBy("user_id")
        .agg(F.min("cleaning_time").alias("earliest"))
    )
    users = (
        earliest_times.join(current, "user_id")
        .filter("earliest <= last_seen")
        .select("user_id")
    )
    return (
        users
        if changes.lost is None
        else users.union(
            _select_complete_profiles(changes.lost).select("user_id")
        ).distinct()
    )
