"""Markov chain attribution: measure each campaign's removal effect on its advertiser's journeys.

Spark aggregates the journeys into transition counts between campaigns, so the size of each chain depends on the
advertiser's number of campaigns, not its traffic. One matrix inverse then gives the effect of every campaign:
the probability of reaching it times the probability of converting from there. The inverse is computed
blockwise, and a typical chain fits in a single tile.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count
from adstrata.operators.joins import join_summary
from adstrata.operators.matrices import invert_matrices
from adstrata.operators.timeline import running_max
from adstrata.reports.attribution import is_campaign_touch
from adstrata.reports.journeys import JOURNEY_ORDER, build_journeys
from adstrata.schemas import BRONZE
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import CONVERSION

# If less than this fraction of conversions remains after removing a campaign, subtracting the loss suffers from
# catastrophic cancellation. In that case the chain is solved again without the campaign.
_EPSILON = 1e-4


def count_journey_transitions(bronze: DataFrame) -> DataFrame:
    """Count each advertiser's transitions (`steps`) from campaign `source` to campaign `target`.

    A null source marks the start of a journey and a null target marks a conversion. A journey that enters
    a campaign and has no outgoing transition did not convert.
    """
    journeys = build_journeys(bronze, is_event(CONVERSION) | is_campaign_touch())
    target = F.when(is_campaign_touch(), F.col("campaign")).alias("target")
    with_previous = journeys.looking_back(
        previous=running_max(F.struct(*JOURNEY_ORDER, target))
    ).rows
    transitions = with_previous.select(
        "advertiser", F.col("previous.target").alias("source"), target
    )
    return (
        transitions.dropna(how="all", subset=["source", "target"])
        .groupBy(*transitions.columns)
        .agg(row_count("steps"))
    )


def compute_removal_effects(transitions: DataFrame) -> DataFrame:
    """Compute the conversion probability with and without each campaign, for advertisers with a conversion.

    The matrix holds transition counts rather than probabilities.
    """
    transitions = materialize(transitions)
    advertiser_counts = transitions.groupBy("advertiser").agg(
        F.expr("sum(steps) FILTER (WHERE source IS NULL) AS journeys"),
        F.expr("sum(steps) FILTER (WHERE target IS NULL) AS conversions"),
    )
    totals = advertiser_counts.filter("conversions > 0")
    transitions = join_summary(transitions, totals, ["advertiser"], "left_semi")
    starts = transitions.filter("source IS NULL").selectExpr(
        "advertiser", "target AS row", "steps AS started"
    )
    conversions = transitions.filter("target IS NULL").selectExpr(
        "advertiser", "source AS column", "steps AS converted"
    )
    visits = transitions.selectExpr(
        "advertiser", "target AS row", "target AS column", "steps"
    )
    entries = visits.union(
        transitions.selectExpr("advertiser", "source", "target", "-steps")
    ).dropna()
    matrix = entries.groupBy("advertiser", "row", "column").agg(
        F.expr("double(sum(steps)) AS value")
    )

    inverse = invert_matrices(matrix, ["advertiser"]).join(
        conversions, ["advertiser", "column"], "left"
    )
    lost_conversions = F.expr(
        "zeroifnull(sum(value * converted)) / max(value) FILTER (WHERE row = column) AS lost"
    )
    losses = inverse.groupBy("advertiser", F.col("row").alias("campaign")).agg(
        lost_conversions
    )
    effects = materialize(
        losses.join(totals, "advertiser").withColumn(
            "remaining", F.expr("conversions - lost")
        )
    )

    key_cols = ["advertiser", "campaign"]
    to_recompute = effects.filter(
        F.col("remaining") < _EPSILON * F.col("conversions")
    ).select(*key_cols)
    reduced_inverse = invert_matrices(
        matrix.join(to_recompute, "advertiser").filter("campaign NOT IN (row, column)"),
        key_cols,
    )
    flows = reduced_inverse.join(starts, ["advertiser", "row"]).join(
        conversions, ["advertiser", "column"]
    )
    recomputed = to_recompute.join(
        flows.groupBy(*key_cols).agg(
            F.expr("sum(started * value * converted) AS recount")
        ),
        key_cols,
        "left",
    )
    return effects.join(recomputed.fillna({"recount": 0}), key_cols, "left").selectExpr(
        *key_cols,
        "conversions / journeys AS base_probability",
        "least(greatest(coalesce(recount, remaining), 0), conversions) / journeys AS probability_without",
    )


def markov_attribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate how much each advertiser's conversion probability would drop without each of its campaigns.

    A journey is a user's touches for one advertiser up to a conversion, or up to the last touch if none follows.
    `base_probability` is the fraction of journeys that convert. `probability_without` is the conversion probability
    when reaching the campaign ends the journey. Advertisers without a converting journey are excluded.
    """
    return compute_removal_effects(
        count_journey_transitions(read_table(spark, sf_dir, BRONZE))
    )
