"""Infer a user's gender and income from the site sections and advertisers they see.

The model is count-based naive Bayes. Each user's own contribution is subtracted before
scoring, which gives exact leave-one-out predictions from a single fit.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import (
    COUNTERS,
    GENDER_COUNTERS,
    INCOME_COUNTERS,
    counts,
)
from adstrata.functions.urls import extract_section
from adstrata.operators.joins import join_summary
from adstrata.schemas import SILVER, SILVER_NOK
from adstrata.session import materialize
from adstrata.sources.snapshot import read_tables

# Each class is identified by the name of its counter column.
CLASSES = {"gender": GENDER_COUNTERS, "income": INCOME_COUNTERS}
_ALL_CLASSES = [*GENDER_COUNTERS, *INCOME_COUNTERS]

# Pseudo-count that shrinks each feature's class distribution toward the overall one, damping rare features.
SMOOTHING = 200


def infer_demographics(events: DataFrame) -> DataFrame:
    """Return a gender row and an income row per user, with the `known_value`, if any, and the `predicted_value`."""
    features = materialize(_build_user_features(events))
    known_labels = [
        _argmax_class(
            {name: F.nullifzero(F.sum(name)) for name in CLASSES[field]}
        ).alias(field)
        for field in CLASSES
    ]
    users = materialize(
        features.groupBy("user_id").agg(
            *known_labels, F.sum("weight").alias("user_weight")
        )
    )
    totals = [
        F.struct(*_class_sums(amount)) for amount in (F.lit(1), F.col("user_weight"))
    ]
    users_per_class, weight_per_class = users.agg(*totals).first()

    weight = F.col("weight")
    labelled = features.select("user_id", "feature", "weight").join(users, "user_id")
    model = labelled.groupBy("feature").agg(*_class_sums(weight))

    def leave_one_out_weight(name: str) -> Column:
        return (
            (weight_per_class[name] or 0)
            + 1
            - _amount_if_in_class(name, F.col("user_weight"))
        )

    def log_odds(field: str, name: str) -> Column:
        class_share = leave_one_out_weight(name) / sum(
            map(leave_one_out_weight, CLASSES[field])
        )
        log_likelihood = weight * F.log(
            (F.col(name) - _amount_if_in_class(name, weight)) / class_share + SMOOTHING
        )
        return F.log(
            (users_per_class[name] or 0) + 1 - _amount_if_in_class(name, F.lit(1))
        ) + F.sum(log_likelihood)

    scores = [
        log_odds(field, name).alias(name)
        for field in CLASSES
        for name in CLASSES[field]
    ]
    scored = (
        join_summary(labelled, model, ["feature"])
        .groupBy("user_id", *CLASSES)
        .agg(*scores)
    )
    predictions = [
        F.struct(
            F.lit(field).alias("field_name"),
            F.col(field).alias("known_value"),
            _argmax_class({name: F.col(name) for name in names}).alias(
                "predicted_value"
            ),
        )
        for field, names in CLASSES.items()
    ]
    return scored.select("user_id", F.inline(F.array(*predictions)))


def infer_unknown_demographics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer every user's gender and income band, so that rejected traffic can be profiled too.

    Returns two rows per user in silver or silver_nok, one per field. `known_value` is the user's most frequently
    reported valid value, if any. It never leaks into that user's `predicted_value`, so the two can be compared to
    evaluate the model.
    """
    silver, silver_nok = read_tables(spark, sf_dir, SILVER, SILVER_NOK)
    return infer_demographics(silver.union(silver_nok))


def _build_user_features(events: DataFrame) -> DataFrame:
    """Return one row per (user, section) and (user, advertiser), with a `weight` and counts of reported classes.

    Weights are log-scaled event counts, so a crawler cannot dominate the model. They are
    integers, so the leave-one-out subtraction is exact.
    """
    user_events = events.dropna(subset="user_id").withColumn(
        "section", extract_section("page_url")
    )
    groups = user_events.groupingSets(
        [["user_id", "section"], ["user_id", "advertiser"]],
        "user_id",
        "section",
        "advertiser",
    )
    return groups.agg(
        F.xxhash64(F.grouping_id(), "section", "advertiser").alias("feature"),
        F.ceil(F.log2(F.count("*") + 1)).alias("weight"),
        *counts(_ALL_CLASSES),
    ).drop("section", "advertiser")


def _amount_if_in_class(class_name: str, amount: Column) -> Column:
    """Return `amount` if the user is known to be in the class, otherwise 0."""
    field, value = COUNTERS[class_name]
    return F.when(F.col(field) == value, amount).otherwise(0)


def _class_sums(amount: Column) -> list[Column]:
    """Build aggregate expressions that sum `amount` over the labelled users of each class."""
    return [
        F.sum(_amount_if_in_class(name, amount)).alias(name) for name in _ALL_CLASSES
    ]


def _argmax_class(scores: dict[str, Column]) -> Column:
    """Return the value of the class with the highest non-null score, breaking ties by the smallest value."""
    ranked = [
        F.when(
            score.isNotNull(),
            F.struct((-score).alias("rank"), F.lit(COUNTERS[name][1]).alias("value")),
        )
        for name, score in scores.items()
    ]
    return F.least(*ranked)["value"]
