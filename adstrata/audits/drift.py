"""Detect distribution drift in the feed, for example when a producer starts to mislabel a field."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import row_count
from adstrata.operators.joins import join_summary
from adstrata.schemas import BRONZE
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table

MONITORED_FIELDS = ["event_name", "advertiser", "gender", "income", "region", "country"]

_DATE_FIELD_KEYS = ["ingestion_date", "field_name"]


def compute_daily_distributions(bronze: DataFrame) -> DataFrame:
    """Compute the daily `share` of rows for each `value` of each monitored field. Null counts as a value."""
    events = bronze.filter("ingestion_time IS NOT NULL").withColumn(
        "ingestion_date", F.expr("date(ingestion_time)")
    )
    unpivoted = events.unpivot(
        "ingestion_date", MONITORED_FIELDS, "field_name", "value"
    )
    value_counts = materialize(
        unpivoted.groupBy(*_DATE_FIELD_KEYS, "value").agg(row_count())
    )
    daily_totals = value_counts.groupBy(*_DATE_FIELD_KEYS).agg(
        F.sum("row_count").alias("day_rows")
    )
    with_totals = join_summary(value_counts, daily_totals, _DATE_FIELD_KEYS)
    return with_totals.selectExpr(
        *_DATE_FIELD_KEYS, "value", "row_count / day_rows AS share"
    )


def compute_daily_drift(distributions: DataFrame) -> DataFrame:
    """Compare `compute_daily_distributions` output day over day, where both days have data."""
    with_offsets = distributions.withColumn("days_later", F.explode(F.lit([0, 1])))
    shifted = with_offsets.withColumn(
        "ingestion_date", F.date_add("ingestion_date", "days_later")
    )
    share_pairs = shifted.groupBy(*_DATE_FIELD_KEYS, "value").agg(
        F.expr("max(if(days_later = 0, share, 0)) AS share"),
        F.expr("max(if(days_later = 1, share, 0)) AS previous_share"),
    )
    field_drift = share_pairs.groupBy(*_DATE_FIELD_KEYS).agg(
        F.expr("max(share) > 0 AND max(previous_share) > 0 AS has_both_days"),
        F.expr("sum(abs(share - previous_share)) / 2 AS drift"),
        F.expr(
            "min(struct(previous_share - share AS loss, value AS rising_value, previous_share, share)) AS riser"
        ),
    )
    return (
        field_drift.filter("has_both_days")
        .select(*_DATE_FIELD_KEYS, "drift", "riser.*")
        .drop("loss")
    )


def feed_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measure day-over-day drift in the value distribution of each monitored bronze field.

    Returns one row per ingestion date and field. `drift` is the total variation distance from the previous
    day's distribution: 0 if identical, 1 if disjoint. `rising_value` is the value (possibly null) whose share
    increased the most, reported with its share on both days.
    """
    return compute_daily_drift(
        compute_daily_distributions(read_table(spark, sf_dir, BRONZE))
    )
