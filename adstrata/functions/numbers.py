"""Numeric helpers for parsing untrusted strings, safe division and rate formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_DIGITS_PATTERN = r"^[0-9]++\z"
_DECIMAL_PATTERN = r"^\s*+(?<sign>[+-]?)(?=[0-9.])(?<whole>[0-9]*+)(?:\.[0-9]*+)?\s*+\z"

_SCIENTIFIC_NOTATION_THRESHOLD = 1e-4


def try_parse_integer(text: Column, data_type: str) -> Column:
    """Parse the integer part of a decimal string as `data_type`, returning null on invalid input or overflow.

    Surrounding whitespace and a sign are allowed, and either side of the decimal point may be empty. The result
    does not depend on the session's ANSI mode.
    """
    integer_part = F.regexp_replace(text, _DECIMAL_PATTERN, "${sign}0${whole}")
    return (
        F.when(text.rlike(_DIGITS_PATTERN), text)
        .when(text.rlike(_DECIMAL_PATTERN), integer_part)
        .try_cast(data_type)
    )


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the quotient as a double, or null if the denominator is zero."""
    return F.try_divide(numerator, denominator)


def format_rate(rate: Column) -> Column:
    """Format `rate` as the shortest string that round-trips: '0', '10', '0.0005', or '1.2e-05' below 0.0001.

    A plain cast is not enough, because the JVM prints a redundant digit for some values.
    """
    candidates = [F.format_string(f"%.{digits - 1}e", rate) for digits in (15, 16, 17)]
    shortest = F.coalesce(
        *[F.when(text.try_cast("double") == rate, text) for text in candidates]
    )
    scientific = F.regexp_replace(shortest, r"\.?0*e", "e")
    fixed_point = F.regexp_replace(
        shortest.cast("decimal(38, 20)").cast("string"), r"\.?0*$", ""
    )
    return (
        F.when(rate == 0, "0")
        .when(rate < _SCIENTIFIC_NOTATION_THRESHOLD, scientific)
        .otherwise(fixed_point)
    )
