"""Counter aggregations shared by all reports, and the rates derived from them."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstrata.functions.numbers import safe_divide
from adstrata.vocabulary import EVENT_NAMES, GENDERS, INCOME_BANDS

EVENT_COUNTERS = ("impression_count", "click_count", "conversion_count")
GENDER_COUNTERS = ("male_count", "female_count")
INCOME_COUNTERS = (
    "income_25k_below_count",
    "income_25k_50k_count",
    "income_50k_75k_count",
    "income_75k_99k_count",
    "income_100k_above_count",
)

# Maps each counter to its source column and the value it counts.
COUNTERS = {
    counter: (column, value)
    for column, counters, values in [
        ("event_name", EVENT_COUNTERS, EVENT_NAMES),
        ("gender", GENDER_COUNTERS, GENDERS),
        ("income", INCOME_COUNTERS, INCOME_BANDS),
    ]
    for counter, value in zip(counters, values, strict=True)
}

# Maps each rate to its numerator and denominator columns.
EVENT_RATES = {
    "ctr": ("click_count", "impression_count"),
    "conversion_rate": ("conversion_count", "impression_count"),
    "conversion_click_rate": ("conversion_count", "click_count"),
}


def is_event(*event_names: str) -> Column:
    return F.col("event_name").isin(*event_names)


def row_count(name: str = "row_count") -> Column:
    return F.expr(f"count(*) AS {name}")


def counts(counters: Iterable[str] = EVENT_COUNTERS) -> list[Column]:
    """Build aggregate expressions that compute the given counters from event rows."""
    definitions = {name: COUNTERS[name] for name in counters}
    return [
        F.expr(f"count_if({column} = '{value}') AS {name}")
        for name, (column, value) in definitions.items()
    ]


def sum_counters(counters: Iterable[str] = EVENT_COUNTERS) -> list[Column]:
    """Build aggregate expressions that roll up pre-aggregated counters, keeping their column names."""
    return [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in counters]


def rates(names: Iterable[str] = EVENT_RATES) -> list[Column]:
    """Compute the given event rates from counter columns. A rate is null if its denominator is zero."""
    return [safe_divide(*EVENT_RATES[name]).alias(name) for name in names]


def frequency_sort_key(value_col: str, count_col: str) -> Column:
    """Build a sort key that orders by count descending, then value ascending. Null values get a null key."""
    return F.expr(
        f"CASE WHEN {value_col} IS NOT NULL THEN struct(-{count_col} AS rarity, {value_col} AS value) END"
    )


def most_frequent(value_col: str, count_col: str = "row_count") -> Column:
    """Aggregate value counts to the most frequent non-null value, breaking ties by the smallest value."""
    return F.min(frequency_sort_key(value_col, count_col))["value"]
