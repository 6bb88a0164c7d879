"""Gold metrics broken down by income, location, campaign, page and demographic group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adstrata.functions.counters import (
    EVENT_COUNTERS,
    INCOME_COUNTERS,
    counts,
    most_frequent,
    rates,
    row_count,
    sum_counters,
)
from adstrata.functions.numbers import try_parse_integer, safe_divide
from adstrata.functions.quality import is_rejected
from adstrata.functions.urls import extract_page
from adstrata.operators.parsing import raw_field, split_fields
from adstrata.schemas import AD_EVENTS, BRONZE, SILVER
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import INCOME_BANDS


def compute_income_distribution(silver: DataFrame) -> DataFrame:
    """Return five rows per advertiser: each income band's share, and its ratio to the band's share of all traffic."""
    advertisers = (
        silver.dropna(subset="advertiser")
        .groupBy("advertiser")
        .agg(*counts(INCOME_COUNTERS))
    )
    band_columns = [
        F.col(counter).alias(band)
        for counter, band in zip(INCOME_COUNTERS, INCOME_BANDS, strict=True)
    ]
    with_totals = advertisers.withColumn(
        "banded_count", sum(map(F.col, INCOME_COUNTERS))
    )
    bands = with_totals.unpivot(
        ["advertiser", "banded_count"], band_columns, "income", "band_count"
    )
    overall_shares = bands.groupBy("income").agg(
        safe_divide(F.sum("band_count"), F.sum("banded_count")).alias("overall")
    )

    share = safe_divide("band_count", "banded_count")
    return bands.join(F.broadcast(overall_shares), "income").select(
        "advertiser",
        "income",
        "band_count",
        share.alias("band_share"),
        safe_divide(share, "overall").alias("audience_index"),
    )


def get_top_locations(silver: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return each advertiser's top locations, up to `max_rank`. Tied locations share a rank and are all included."""
    locations = (
        silver.select("advertiser", "location")
        .dropna()
        .groupBy("advertiser", "location")
        .agg(row_count())
    )
    rank = F.rank().over(Window.partitionBy("advertiser").orderBy(F.desc("row_count")))
    top_ranked = locations.withColumn("location_rank", rank).filter(
        F.col("location_rank") <= max_rank
    )
    totals = locations.groupBy("advertiser").agg(F.sum("row_count").alias("total"))
    return (
        top_ranked.join(totals, "advertiser")
        .withColumn("location_share", safe_divide("row_count", "total"))
        .drop("total")
    )


def rank_campaigns(silver: DataFrame) -> DataFrame:
    """Compute each campaign's counts, rates, rank by volume and CTR lift over the advertiser's other campaigns."""
    keys = ["advertiser", "campaign"]
    campaigns = (
        silver.dropna(subset=keys)
        .groupBy(*keys)
        .agg(row_count(), *counts())
        .select("*", *rates())
    )
    advertiser_window = Window.partitionBy("advertiser")
    baseline_counts = [
        F.sum(name).over(advertiser_window) - F.col(name)
        for name in ("click_count", "impression_count")
    ]
    return campaigns.withColumns(
        {
            "campaign_rank": F.row_number().over(
                advertiser_window.orderBy(F.desc("row_count"), "campaign")
            ),
            "ctr_lift": safe_divide("ctr", safe_divide(*baseline_counts)),
        }
    )


def aggregate_listed_campaigns(messages: DataFrame) -> DataFrame:
    """Count events per advertiser and campaign, including every campaign a message lists, not just the first."""
    campaign_ids = F.transform(
        F.split(raw_field("campaign"), " "),
        lambda token: try_parse_integer(token, "int"),
    )
    exploded = split_fields(messages).select(
        raw_field("advertiser").alias("advertiser"),
        raw_field("event_name").alias("event_name"),
        F.posexplode(F.array_distinct(campaign_ids)).alias("position", "campaign"),
    )
    campaigns = exploded.dropna(subset="campaign").groupBy("advertiser", "campaign")
    return campaigns.agg(
        row_count("listed_count"),
        F.count_if(F.col("position") == 0).alias("first_count"),
        *counts(["impression_count", "click_count"]),
    ).select("*", *rates(["ctr"]))


def compute_geography_rollup(bronze: DataFrame) -> DataFrame:
    """Count valid events per advertiser, country and region, with subtotals identified by `geo_level`."""
    keys = ["advertiser", "country", "region"]
    regions = bronze.filter(~is_rejected()).groupBy(*keys).agg(*counts())
    level = F.when(F.grouping("region") == 0, "region").when(
        F.grouping("country") == 0, "country"
    )
    subtotals = regions.groupingSets([keys, keys[:2], keys[:1]], *keys)
    rollup = subtotals.agg(
        level.otherwise("advertiser").alias("geo_level"), *sum_counters()
    )
    return rollup.select("geo_level", *keys, *EVENT_COUNTERS, *rates(["ctr"]))


def compute_page_metrics(silver: DataFrame) -> DataFrame:
    """Compute event counts, distinct users and the most frequent advertiser per page.

    Rows are pre-aggregated by (page, user) and (page, advertiser) to reduce skew from hot pages.
    """
    views = silver.dropna(subset="page_url").withColumn(
        "page", extract_page("page_url")
    )
    groups = views.groupingSets(
        [["page", "user_id"], ["page", "advertiser"]], "page", "user_id", "advertiser"
    )
    partial_counts = groups.agg(
        (F.grouping("advertiser") == 0).alias("by_advertiser"), row_count(), *counts()
    )
    pages = partial_counts.groupBy("page").agg(
        *[
            F.sum(F.when(F.col("by_advertiser"), F.col(name))).alias(name)
            for name in EVENT_COUNTERS
        ],
        F.count("user_id").alias("user_count"),
        most_frequent("advertiser").alias("top_advertiser"),
    )
    return pages.select(
        "page", *EVENT_COUNTERS, *rates(["ctr"]), "user_count", "top_advertiser"
    )


def compute_demographic_cube(silver: DataFrame) -> DataFrame:
    """Compute counts and rates for every subset of the advertiser, gender and income dimensions.

    Events are pre-aggregated at the finest grain, so the cube's eightfold expansion applies only to the aggregates.
    """
    keys = ["advertiser", "gender", "income"]
    counters = ["row_count", *EVENT_COUNTERS]
    base_counts = silver.groupBy(*keys).agg(row_count(), *counts())
    cube = base_counts.cube(*keys).agg(
        F.grouping_id().cast("int").alias("total_mask"), *sum_counters(counters)
    )
    return cube.select("total_mask", *keys, *counters, *rates())


def income_shares_all_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each advertiser's income distribution over a common denominator, compared with that of all traffic.

    Unlike gold's income rates, these five shares sum to 1. Incomes outside the bands are excluded. An
    `audience_index` above 1 means that the band is overrepresented relative to all advertisers.
    """
    return compute_income_distribution(read_table(spark, sf_dir, SILVER))


def top_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each advertiser's top five locations by engagement, including ties.

    Gold reports only the top location, not how close the others are. Locations are ranked by silver row count
    across all event types. Ties share a rank, so more than five can be returned.
    """
    return get_top_locations(read_table(spark, sf_dir, SILVER))


def campaign_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three event rates per campaign, ranked by engagement within each advertiser.

    Engagement is the silver row count, so rank 1 is gold's most engaged campaign. `ctr_lift` is a
    campaign's CTR divided by the pooled CTR of the advertiser's other campaigns.
    """
    return rank_campaigns(read_table(spark, sf_dir, SILVER))


def all_listed_campaigns(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count events for every campaign a message lists, including campaigns dropped during ingestion.

    Returns one row per advertiser and campaign on the topic. `listed_count` counts the deliveries that list it in
    any position, and `first_count` those that list it first. Bronze keeps only the first campaign.
    """
    return aggregate_listed_campaigns(read_table(spark, sf_dir, AD_EVENTS))


def geography_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each advertiser's engagement by region and country, with subtotals.

    Reads the bronze rows that pass the quality rule, because silver does not store region and country
    separately. `geo_level` distinguishes subtotals from nulls in the data.
    """
    return compute_geography_rollup(read_table(spark, sf_dir, BRONZE))


def page_performance(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return ad performance metrics and the most frequent advertiser for each page.

    A page is a URL in silver without its query string and fragment. `user_count` is exact, and ties between
    advertisers are broken by name in ascending order.
    """
    return compute_page_metrics(read_table(spark, sf_dir, SILVER))


def demographic_cube(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the three event rates for every combination of advertiser, gender and income, for dashboards.

    A rolled-up dimension is null. `total_mask` distinguishes this from a null in the data: bits 4, 2 and 1
    represent advertiser, gender and income, so 7 is the grand total.
    """
    return compute_demographic_cube(read_table(spark, sf_dir, SILVER))
