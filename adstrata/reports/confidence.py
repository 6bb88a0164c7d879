"""Confidence intervals for gold rates. Small advertisers have few rows, so their rates are noisy."""

from statistics import NormalDist

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import EVENT_RATES, counts
from adstrata.schemas import SILVER
from adstrata.sources.snapshot import read_table


def compute_rate_intervals(silver: DataFrame, confidence: float = 0.95) -> DataFrame:
    """Compute each advertiser's event rates and their score intervals.

    A click may have no matching impression, so a rate can exceed 1. The numerator is therefore modeled as a
    Poisson count rather than a binomial one.
    """
    rate_structs = [
        F.expr(
            f"struct('{name}' AS metric, {numerator} AS numerator, {denominator} AS denominator)"
        )
        for name, (numerator, denominator) in EVENT_RATES.items()
    ]
    metrics = (
        silver.groupBy("advertiser")
        .agg(*counts())
        .select("advertiser", F.inline(F.array(*rate_structs)))
    )

    z = NormalDist().inv_cdf((1 + confidence) / 2)
    numerator = F.col("numerator")
    denominator = F.col("denominator")
    upper_count = numerator + z**2 / 2 + z * F.sqrt(numerator + z**2 / 4)
    lower_count = F.pow(numerator, 2) / upper_count
    estimates = {
        "rate": numerator / denominator,
        "lower_bound": lower_count / denominator,
        "upper_bound": upper_count / denominator,
    }
    return metrics.filter(denominator > 0).withColumns(estimates)


def gold_rate_intervals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return gold's three event rates with 95% confidence intervals, to distinguish real differences from noise.

    There is one row per advertiser and `metric` that gold can compute, with its numerator and denominator.
    Fewer events give a wider interval between `lower_bound` and `upper_bound`.
    """
    return compute_rate_intervals(read_table(spark, sf_dir, SILVER))
