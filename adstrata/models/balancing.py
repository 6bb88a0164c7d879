"""Weight each advertiser's traffic to the overall gender and income mix by raking (iterative proportional fitting).

A row's weight is its gender factor times its income factor. Each advertiser has only ten cell counts and
seven factors, so raking runs within a single row, with no shuffle per iteration.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import sum_counters
from adstrata.functions.numbers import safe_divide
from adstrata.schemas import SILVER
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import GENDERS, INCOME_BANDS

RAKING_PASSES = 20

# Names of the ten contingency table cells, indexed by gender and then by income band.
_CELLS_BY_GENDER = [
    [f"rows_{i}_{j}" for j in range(len(INCOME_BANDS))] for i in range(len(GENDERS))
]
_CELLS_BY_INCOME = list(zip(*_CELLS_BY_GENDER, strict=True))
_CELLS = {
    name: (i, j)
    for i, names in enumerate(_CELLS_BY_GENDER)
    for j, name in enumerate(names)
}


def compute_raking_weights(
    silver: DataFrame, num_passes: int = RAKING_PASSES
) -> DataFrame:
    """Compute the row `weight` per advertiser, gender and income by alternately fitting both margins."""
    advertisers = materialize(_cell_counts(silver))
    overall_counts = advertisers.agg(*sum_counters(_CELLS)).first()
    margins = F.flatten(
        F.array_repeat(
            F.array(
                _margin(_CELLS_BY_GENDER, overall_counts),
                _margin(_CELLS_BY_INCOME, overall_counts),
            ),
            num_passes,
        )
    )
    ones = F.array_repeat(F.lit(1.0), len(INCOME_BANDS)).cast("array<double>")
    factors = F.aggregate(
        margins, F.struct(ones.alias("earlier"), ones.alias("latest")), _fit_margin
    )

    cells = [
        F.struct(
            F.lit(GENDERS[gender_idx]).alias("gender"),
            F.lit(INCOME_BANDS[income_idx]).alias("income"),
            F.col(name).alias("row_count"),
            F.expr(
                f"factors.earlier[{gender_idx}] * factors.latest[{income_idx}] AS weight"
            ),
        )
        for name, (gender_idx, income_idx) in _CELLS.items()
    ]
    raked = advertisers.withColumn("factors", factors).select(
        "advertiser", F.inline(F.array(*cells))
    )
    return raked.filter(F.col("row_count") > 0)


def audience_balancing_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute weights that match every advertiser to the overall gender and income mix, so rates are comparable.

    Returns one row per advertiser, valid gender and income band in silver, with the per-row weight after
    twenty passes over both margins. An advertiser missing a gender or income band cannot fully match the targets.
    """
    return compute_raking_weights(read_table(spark, sf_dir, SILVER))


def _cell_counts(silver: DataFrame) -> DataFrame:
    """Count each advertiser's rows in the ten gender-by-income cells, with the total as `size`."""
    count_exprs = [
        F.count_if(
            (F.col("gender") == GENDERS[gender_idx])
            & (F.col("income") == INCOME_BANDS[income_idx])
        ).alias(name)
        for name, (gender_idx, income_idx) in _CELLS.items()
    ]
    advertisers = (
        silver.dropna(subset="advertiser").groupBy("advertiser").agg(*count_exprs)
    )
    return advertisers.withColumn("size", F.expr(" + ".join(_CELLS)))


def _margin(cells_by_category: Sequence[Sequence[str]], overall_counts: Row) -> Column:
    """Build a margin: for each gender or income band, its `counts` across the other field and its `target` total."""
    categories = []
    for names in cells_by_category:
        share = sum(overall_counts[name] for name in names) / max(
            sum(overall_counts), 1
        )
        categories.append(
            F.struct(
                F.array(*names).alias("counts"), (F.col("size") * share).alias("target")
            )
        )
    return F.array(*categories)


def _fit_margin(factors: Column, margin: Column) -> Column:
    """Compute the factors that scale `margin` to its targets, given the other field's `latest` factors."""

    def compute_factor(category: Column) -> Column:
        weighted = F.zip_with(
            category["counts"],
            factors["latest"],
            lambda count, factor: count * F.zeroifnull(factor),
        )
        return safe_divide(
            category["target"],
            F.aggregate(weighted, F.lit(0.0), lambda acc, x: acc + x),
        )

    return F.struct(
        factors["latest"].alias("earlier"),
        F.transform(margin, compute_factor).alias("latest"),
    )
