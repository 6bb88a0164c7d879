"""Corrections to routed history: recover rejected events, apply a stricter quality rule and purge click spammers."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count, sum_counters
from adstrata.operators.ids import compare_ids
from adstrata.operators.joins import join_summary, union_by_name
from adstrata.schemas import EVENT_LAYERS, ROUTED_FIELDS, SILVER, SILVER_NOK
from adstrata.session import materialize, run_concurrently
from adstrata.sources.snapshot import create_working_copy
from adstrata.sources.warehouse import Warehouse
from adstrata.vocabulary import (
    CLEAN_SEPARATOR,
    CLICK,
    GENDERS,
    INCOME_BANDS,
    REJECTED_SEPARATOR,
    UNDEFINED_REGION,
    UNKNOWN,
)

SPAM_BURST_CLICKS = 5


def recoverable(silver: DataFrame, silver_nok: DataFrame) -> DataFrame:
    """Return rejected rows with missing values imputed from the user's latest complete silver row (`donor_id`)."""
    complete_rows = silver.dropna(subset=["user_id", "location"]).filter(
        F.col("gender").isin(*GENDERS) & F.col("income").isin(*INCOME_BANDS)
    )
    latest_profile = F.max(F.struct("id", "gender", "income", "location"))
    donors = complete_rows.groupBy("user_id").agg(latest_profile.alias("donor"))
    id_sets = silver.selectExpr("id", "true AS clean"), silver_nok.selectExpr(
        "id", "true AS rejected"
    )
    rejected = silver_nok.join(
        materialize(compare_ids("clean & rejected", *id_sets)), "id", "left_anti"
    )

    def impute(name: str, is_missing: Column, existing_value: Column) -> Column:
        return F.when(is_missing, F.col("donor")[name]).otherwise(existing_value)

    gender = F.col("gender")
    income = F.col("income")
    location = F.col("location")
    is_location_missing = location.isNull() | location.startswith(
        UNDEFINED_REGION + REJECTED_SEPARATOR
    )
    imputed_cols = {
        "gender": impute("gender", gender == UNKNOWN, gender),
        "income": impute("income", income == UNKNOWN, income),
        "location": impute(
            "location",
            is_location_missing,
            _replace_last_separator(REJECTED_SEPARATOR, CLEAN_SEPARATOR),
        ),
        "donor_id": F.col("donor.id"),
    }
    return (
        join_summary(rejected, donors, ["user_id"])
        .withColumns(imputed_cols)
        .drop("donor")
    )


def recover(warehouse: Warehouse) -> DataFrame:
    """Move the recoverable rows from silver_nok to silver in one commit, and return them."""
    with warehouse.transaction() as tx:
        recovered = materialize(recoverable(tx.read(SILVER), tx.read(SILVER_NOK)))
        ids = recovered.select("id")
        run_concurrently(
            warehouse.spark,
            lambda: tx.append(SILVER, recovered),
            lambda: tx.delete(SILVER_NOK, ids),
        )
    return recovered


def strict_rejection_reason() -> Column:
    """Return the name of a silver row's first field that is null, blank or a placeholder variant; null if all pass."""
    region_end_pattern = rf"\z|(?={CLEAN_SEPARATOR})(?!.+{CLEAN_SEPARATOR})"
    return (
        F.when(_is_blank_or_placeholder("gender", UNKNOWN), "gender")
        .when(_is_blank_or_placeholder("income", UNKNOWN), "income")
        .when(
            _is_blank_or_placeholder("location", UNDEFINED_REGION, region_end_pattern),
            "location",
        )
    )


def strict_failures(silver: DataFrame) -> DataFrame:
    """Return the rows that have a `strict_rejection_reason`, with the location in silver_nok's format."""
    invalid_rows = silver.withColumn("reason", strict_rejection_reason()).dropna(
        subset="reason"
    )
    return invalid_rows.withColumn(
        "location", _replace_last_separator(CLEAN_SEPARATOR, REJECTED_SEPARATOR)
    )


def reroute(warehouse: Warehouse) -> DataFrame:
    """Move the rows that fail the stricter rule from silver to silver_nok in one commit, and return them."""
    with warehouse.transaction() as tx:
        affected = tx.withdraw(SILVER, strict_failures)
        rerouted = materialize(strict_failures(affected))
        run_concurrently(
            warehouse.spark,
            lambda: tx.append(
                SILVER, affected.filter(strict_rejection_reason().isNull())
            ),
            lambda: tx.upsert(SILVER_NOK, rerouted, ["id"]),
        )
    return rerouted


def find_click_spammers(
    silver: DataFrame, min_clicks: int = SPAM_BURST_CLICKS
) -> DataFrame:
    """Return the users with at least `min_clicks` clicks in one routing run."""
    clicks = silver.filter(is_event(CLICK)).dropna(subset=["user_id", "cleaning_time"])
    clicks_per_run = clicks.groupBy("user_id", "cleaning_time").agg(row_count())
    return (
        clicks_per_run.filter(F.col("row_count") >= min_clicks)
        .select("user_id")
        .distinct()
    )


def purge_spammers(warehouse: Warehouse) -> DataFrame:
    """Delete all click spammers' rows from the three layers in one commit, and return the deleted counts per user."""
    with warehouse.transaction() as tx:
        spammers = materialize(find_click_spammers(tx.read(SILVER)))
        layers = {f"{table.name}_deleted": tx.read(table) for table in EVENT_LAYERS}
        run_concurrently(
            warehouse.spark,
            *[partial(tx.delete, table, spammers) for table in EVENT_LAYERS],
        )
    # Aggregate before joining to avoid skew: one spammer may account for much of a table.
    events = union_by_name(
        *[df.selectExpr("user_id", f"1 AS {counter}") for counter, df in layers.items()]
    )
    return (
        events.groupBy("user_id").agg(*sum_counters(layers)).join(spammers, "user_id")
    )


def recover_rejected_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Repair rejected events from each user's latest clean profile, and return the rows added to silver.

    The donor is the user's silver row with the highest id that has a valid gender, a valid income and a
    location. Only values marked as unknown or undefined, and null locations, are imputed from it.
    Rows without a donor, and ids that already exist in silver, stay in silver_nok.
    """
    recovered = recover(create_working_copy(spark, sf_dir, SILVER, SILVER_NOK))
    return recovered.select("id", *ROUTED_FIELDS, "location", "donor_id")


def reroute_after_rule_change(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stricter quality rule to stored history, and return the rows removed from silver with the reason.

    Routing accepts nulls, blanks and placeholders with padding or different casing. The stricter rule also
    rejects those. Rerouted rows are converted to silver_nok's location format and upserted there by id.
    `reason` is the first of gender, income and location that fails.
    """
    rerouted = reroute(create_working_copy(spark, sf_dir, SILVER, SILVER_NOK))
    return rerouted.select("id", *ROUTED_FIELDS, "location", "reason")


def purge_click_spammers(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delete click spammers from copies of the layers, and return the deleted row counts per user.

    A user with five or more clicks in one routing run of silver is a spammer, whose traffic would distort every rate.
    All their events, regardless of type or age, are deleted from bronze and both silver tables in one commit.
    """
    return purge_spammers(create_working_copy(spark, sf_dir, *EVENT_LAYERS))


def _replace_last_separator(separator: str, replacement: str) -> Column:
    """Replace the last separator in `location`. Earlier ones are part of the region name."""
    return F.regexp_replace("location", rf"(?s)^(.*){separator}", f"$1{replacement}")


def _is_blank_or_placeholder(
    column: str, placeholder: str, end_pattern: str = r"\z"
) -> Column:
    """Check whether `column` is null, or contains only spaces and an optional placeholder up to `end_pattern`."""
    # Unlike `lower`, the (?i) flag case-folds ASCII letters only.
    return F.isnull(column) | F.col(column).rlike(
        rf"(?is)^ *(?:{placeholder} *)?(?:{end_pattern})"
    )
