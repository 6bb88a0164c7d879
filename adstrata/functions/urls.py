"""Column expressions for parsing page URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_page(url: Column | str) -> Column:
    """Return the URL without its query string and fragment."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)


def extract_section(url: Column | str) -> Column:
    """Return the possibly empty segment between a URL's leading slash and the next. Null if either slash is missing."""
    has_section = F.startswith(url, F.lit("/")) & (F.locate("/", url, 2) > 0)
    return F.when(
        has_section, F.substring_index(F.substring_index(url, "/", 2), "/", -1)
    )
