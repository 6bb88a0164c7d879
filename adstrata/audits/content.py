"""Event content audits: column profiles, values that gold ignores, and the impact of rejected rows."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count, sum_counters
from adstrata.functions.numbers import safe_divide
from adstrata.functions.quality import reject_conditions
from adstrata.operators.routing import union_targets
from adstrata.operators.spellings import with_canonical_spelling
from adstrata.schemas import BRONZE, EVENT_FIELDS, SILVER, SILVER_NOK
from adstrata.sources.snapshot import read_table, read_tables
from adstrata.vocabulary import CLICK, EVENT_NAMES, GENDERS, IMPRESSION, INCOME_BANDS

ALLOWED_VALUES = {"event_name": EVENT_NAMES, "gender": GENDERS, "income": INCOME_BANDS}


def profile_fields_by_day(bronze: DataFrame) -> DataFrame:
    """Compute null, empty and distinct counts and the maximum length of each event field per ingestion date."""
    string_columns = [F.col(name).cast("string") for name in EVENT_FIELDS]
    events = bronze.select(
        F.col("ingestion_time").cast("date").alias("ingestion_date"), *string_columns
    )
    unpivoted = events.unpivot(
        "ingestion_date", list(EVENT_FIELDS), "field_name", "value"
    )
    value_counts = unpivoted.groupBy("ingestion_date", "field_name", "value").agg(
        row_count()
    )

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("row_count")).otherwise(0))

    return value_counts.groupBy("ingestion_date", "field_name").agg(
        *sum_counters(["row_count"]),
        count_rows_where(F.col("value").isNull()).alias("null_count"),
        count_rows_where(F.col("value") == "").alias("empty_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
    )


def find_unrecognised_values(silver: DataFrame) -> DataFrame:
    """Find values outside `ALLOWED_VALUES`, with row and advertiser counts and first and last seen times."""
    unrecognised_values_array = F.array(
        *[
            F.when(
                ~F.col(name).isin(*allowed).eqNullSafe(True),
                F.struct(F.lit(name), F.col(name).alias("value")),
            )
            for name, allowed in ALLOWED_VALUES.items()
        ]
    )
    exploded = silver.select(
        "advertiser",
        "cleaning_time",
        F.inline(unrecognised_values_array).alias("field_name", "field_value"),
    )
    by_value = exploded.dropna(subset="field_name").groupBy("field_name", "field_value")
    return by_value.agg(
        row_count(),
        F.count_distinct("advertiser").alias("advertiser_count"),
        F.min("cleaning_time").alias("first_seen"),
        F.max("cleaning_time").alias("last_seen"),
    )


def find_advertiser_name_variants(silver: DataFrame) -> DataFrame:
    """Find advertiser names that differ from another only in Unicode form, case or spacing."""
    return with_canonical_spelling(silver.groupBy("advertiser").agg(row_count()))


def summarize_reject_reasons(bronze: DataFrame) -> DataFrame:
    """Count each advertiser's rows by combination of failed quality checks."""
    conditions = reject_conditions()
    reason_counts = (
        bronze.withColumns(conditions)
        .groupBy("advertiser", *conditions)
        .agg(row_count())
    )
    advertiser_total = F.sum("row_count").over(Window.partitionBy("advertiser"))
    return reason_counts.withColumn(
        "row_share", safe_divide("row_count", advertiser_total)
    )


def compare_ctr_by_quality(silver: DataFrame, silver_nok: DataFrame) -> DataFrame:
    """Compute each advertiser's click-through rate over clean, rejected and all rows."""

    def ctr(condition: Column) -> Column:
        return safe_divide(
            F.count_if(condition & is_event(CLICK)),
            F.count_if(condition & is_event(IMPRESSION)),
        )

    is_clean = F.col("target_table") == SILVER.name
    all_rows = F.lit(True)
    by_advertiser = union_targets(silver, silver_nok).groupBy("advertiser")
    return by_advertiser.agg(
        F.count_if(is_clean).alias("clean_count"),
        F.count_if(~is_clean).alias("rejected_count"),
        safe_divide(F.count_if(~is_clean), F.count("*")).alias("reject_rate"),
        ctr(is_clean).alias("clean_ctr"),
        ctr(~is_clean).alias("rejected_ctr"),
        ctr(all_rows).alias("overall_ctr"),
        safe_divide(ctr(is_clean), ctr(all_rows)).alias("ctr_bias"),
    )


def bronze_column_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the nine event fields by day to detect changes in the feed.

    Returns one row per ingestion date and field, with null and empty counts, the exact distinct count and
    the maximum length. Numeric fields are profiled as strings, and rows without an ingestion time are
    grouped under a null date.
    """
    return profile_fields_by_day(read_table(spark, sf_dir, BRONZE))


def unrecognised_values(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the event, gender and income values in silver that no gold ratio counts.

    Gold uses exact matching, so it silently ignores `click`, padded values and nulls. Returns one row per field
    and value, with its row count, advertiser count, and first and last routing times.
    """
    return find_unrecognised_values(read_table(spark, sf_dir, SILVER))


def advertiser_spelling_variants(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List the advertisers that span multiple gold rows because of inconsistent spelling.

    Names are grouped if they differ only in Unicode composition, case or spacing. Returns one row per
    variant, with the group's most frequent spelling (`main_spelling`) and the row counts of both.
    """
    return find_advertiser_name_variants(read_table(spark, sf_dir, SILVER))


def reject_reasons(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report which quality checks, alone or in combination, reject each advertiser's rows.

    Returns one row per advertiser and combination of failed checks in bronze, with its share of the
    advertiser's rows. Clean rows appear under the combination with no failures.
    """
    return summarize_reject_reasons(read_table(spark, sf_dir, BRONZE))


def rejection_bias(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure how much excluding rejected rows biases each advertiser's click-through rate.

    Gold is built from silver only. Returns one row per advertiser in silver or silver_nok, with its reject rate
    and its CTR over clean, rejected and all rows. A `ctr_bias` above 1 means that gold overstates the CTR.
    """
    return compare_ctr_by_quality(*read_tables(spark, sf_dir, SILVER, SILVER_NOK))
