"""Detect spelling variants of advertiser names."""

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def with_canonical_spelling(advertiser_counts: DataFrame) -> DataFrame:
    """Return the advertiser names that have spelling variants, each with its canonical spelling.

    Expects one row per `advertiser` with its `row_count`. Names are grouped if they differ only in Unicode
    normalization, case or spacing. Adds the group's most frequent spelling as `main_spelling` and its total
    row count as `group_row_count`.
    """

    @F.pandas_udf(StringType())
    def normalize_nfc(names: pd.Series) -> pd.Series:
        return names.map(lambda name: unicodedata.normalize("NFC", name))

    normalized_name = F.regexp_replace(
        F.trim(F.lower(normalize_nfc("advertiser"))), " +", " "
    )
    name_window = Window.partitionBy("plain_name")
    normalized = advertiser_counts.dropna(subset="advertiser").withColumn(
        "plain_name", normalized_name
    )
    grouped = normalized.select(
        "advertiser",
        "row_count",
        F.first("advertiser")
        .over(name_window.orderBy(F.desc("row_count"), "advertiser"))
        .alias("main_spelling"),
        F.sum("row_count").over(name_window).alias("group_row_count"),
    )
    return grouped.where(F.col("group_row_count") > F.col("row_count"))
