"""Data quality rules that separate valid events from rejected ones, and the text length check."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from adstrata.schemas import SILVER, SILVER_NOK
from adstrata.vocabulary import (
    CLEAN_SEPARATOR,
    REJECTED_SEPARATOR,
    TEXT_LIMIT,
    UNDEFINED_REGION,
    UNKNOWN,
)


def reject_conditions() -> dict[str, Column]:
    """Return the three rejection conditions, keyed by reason. A null field never causes a rejection."""
    return {
        "unknown_gender": F.col("gender").eqNullSafe(UNKNOWN),
        "undefined_region": F.col("region").eqNullSafe(UNDEFINED_REGION),
        "unknown_income": F.col("income").eqNullSafe(UNKNOWN),
    }


def is_rejected() -> Column:
    return reduce(or_, reject_conditions().values())


def is_pending() -> Column:
    """Return whether a bronze row has yet to be routed. False if the `processed` flag is null."""
    return F.col("processed").eqNullSafe(False)


def target_table() -> Column:
    """Return the name of the table that an event is routed to."""
    return F.when(is_rejected(), SILVER_NOK.name).otherwise(SILVER.name)


def location() -> Column:
    """Concatenate region and country with the separator of the event's target table. Null if either is null."""
    separator = F.when(is_rejected(), REJECTED_SEPARATOR).otherwise(CLEAN_SEPARATOR)
    return F.concat("region", separator, "country")


def exceeds_length_limit(columns: Sequence[str]) -> Column:
    """Return whether any of the text columns is too long to be stored. Never null."""
    return F.greatest(F.lit(0), *[F.length(name) for name in columns]) > TEXT_LIMIT
