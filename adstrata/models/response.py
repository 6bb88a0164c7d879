"""Logistic regression models that predict clicks and conversions from advertiser, audience and page features."""

from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.functions.counters import is_event, row_count
from adstrata.functions.times import DAY, is_within_interval, timestamp_literal
from adstrata.functions.urls import extract_page, extract_section
from adstrata.operators.joins import union_by_name
from adstrata.operators.timeline import Timeline, running_min
from adstrata.schemas import SILVER
from adstrata.session import (
    materialize,
    materialized,
    new_scratch_folder,
    run_concurrently,
)
from adstrata.sources.snapshot import read_table
from adstrata.vocabulary import CLICK, CONVERSION, IMPRESSION

HOLDOUT_START = date(2025, 3, 24)
CONVERSION_WINDOW = DAY

# Feature hashing fixes the number of coefficients regardless of advertiser and page cardinality.
NUM_FEATURES = 2**16
MAX_ITERATIONS = 25
VALIDATION_FRACTION = 0.25
# Each concurrent fit caches its own copy of the training examples, at about 140 bytes per example.
CACHED_CASES_PER_CORE = 5_000_000


class Prior(NamedTuple):
    """Gaussian prior on each coefficient, which shrinks estimates for rare feature values toward the average.

    `deviation` is the standard deviation. `advertiser_weights` is the number of copies of the advertiser feature.
    Extra copies widen the prior for that feature only and reduce the impact of its hash collisions.
    """

    deviation: float
    advertiser_weights: int


PRIORS = [
    Prior(stddev, num_weights) for stddev in (0.15, 0.5) for num_weights in (1, 4)
]


def train(events: DataFrame, label_col: str, model_path: str) -> PipelineModel:
    """Train a classifier for the boolean column `label_col` and save it to `model_path`, which must not exist.

    The prior is also tuned on `events`. Load the saved model with `PipelineModel.load` to pass it to `score`.
    """
    with materialized(
        _hash_features(_build_weighted_examples(events, label_col))
    ) as examples:
        prior = choose_prior(examples)
        model = PipelineModel(
            [_build_hasher(prior.advertiser_weights, "features"), _fit(examples, prior)]
        )
    model.save(model_path)
    return model


def choose_prior(examples: DataFrame) -> Prior:
    """Return the prior in `PRIORS` with the lowest log loss on the `is_recent` validation split."""
    spark = examples.sparkSession
    train_df = examples.filter("NOT is_recent")
    label_probability = vector_to_array("probability")[F.col("label").cast("int")]

    def compute_log_loss(prior: Prior) -> float:
        scored = _fit(train_df, prior).transform(
            _select_training_columns(examples.filter("is_recent"), prior)
        )
        return scored.agg(
            F.zeroifnull(F.sum(-F.log(label_probability) * F.col("weight")))
        ).first()[0]

    # Limit concurrency so large fits do not evict each other's cached examples to disk and reread them every iteration.
    concurrency = max(
        1,
        CACHED_CASES_PER_CORE
        * spark.sparkContext.defaultParallelism
        // train_df.count(),
    )
    losses = []
    for start in range(0, len(PRIORS), concurrency):
        losses += run_concurrently(
            spark,
            *[
                partial(compute_log_loss, prior)
                for prior in PRIORS[start : start + concurrency]
            ],
        )
    return PRIORS[losses.index(min(losses))]


def score(model: PipelineModel, events: DataFrame, column: str) -> DataFrame:
    """Add the predicted probability to `events` as `column`. Null and unseen feature values are scored normally."""
    scored = model.transform(events.withColumns(_build_feature_columns()))
    return scored.select(
        *events.columns, vector_to_array("probability")[1].alias(column)
    )


def score_since(silver: DataFrame, model_path: str, start_date: date) -> DataFrame:
    """Score rows routed on or after `start_date` with a saved model, adding a `probability` column."""
    recent_events = silver.filter(
        F.col("cleaning_time") >= timestamp_literal(start_date)
    )
    return score(PipelineModel.load(model_path), recent_events, "probability")


def label_clicks(silver: DataFrame) -> DataFrame:
    """Return impressions and clicks that have a `cleaning_time`, with an `is_click` label."""
    events = silver.filter(is_event(IMPRESSION, CLICK)).dropna(subset="cleaning_time")
    return events.withColumn("is_click", is_event(CLICK))


def label_conversions(silver: DataFrame) -> DataFrame:
    """Label each click as `converted` if a conversion for the same user and advertiser follows within a day."""
    keys = ["user_id", "advertiser"]
    cleaning_time = F.col("cleaning_time")
    events = silver.filter(is_event(CLICK, CONVERSION)).dropna(
        subset=[*keys, "cleaning_time"]
    )
    # Sort conversions after clicks so that a conversion in the same routing run is attributed to the click.
    order_by = ["cleaning_time", "converts", "id"]
    timeline = Timeline.of(
        events.withColumn("converts", is_event(CONVERSION)), keys, order_by
    )
    with_next_conversion = timeline.looking_ahead(
        next_conversion=running_min(F.when(F.col("converts"), cleaning_time))
    ).rows
    converted = is_within_interval(
        cleaning_time, F.col("next_conversion"), CONVERSION_WINDOW
    )
    return with_next_conversion.filter(~F.col("converts")).select(
        *silver.columns, converted.alias("converted")
    )


def click_model(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Train a click model on events before `as_of` and score events on or after it.

    Returns one row per holdout impression or click in silver, with its actual label and predicted probability.
    The model is saved to `model_path`, which defaults to a new path in the shared folder.
    """
    events = label_clicks(read_table(spark, sf_dir, SILVER))
    cleaning_time = F.col("cleaning_time")
    model = train(
        events.filter(cleaning_time < timestamp_literal(as_of)),
        "is_click",
        model_path or new_scratch_folder(spark, "model"),
    )
    scored = score(
        model,
        events.filter(cleaning_time >= timestamp_literal(as_of)),
        "click_probability",
    )
    return scored.select("id", "is_click", "click_probability")


def conversion_model(
    spark: SparkSession,
    sf_dir: str,
    as_of: date = HOLDOUT_START,
    model_path: str | None = None,
) -> DataFrame:
    """Predict which clicks on or after `as_of` convert within a day.

    The training data ends one day before `as_of` to prevent label leakage from the holdout period.
    """
    clicks = materialize(label_conversions(read_table(spark, sf_dir, SILVER)))
    cleaning_time = F.col("cleaning_time")
    train_df = clicks.filter(
        cleaning_time < timestamp_literal(as_of - CONVERSION_WINDOW)
    )
    model = train(
        train_df, "converted", model_path or new_scratch_folder(spark, "model")
    )
    scored = score(
        model,
        clicks.filter(cleaning_time >= timestamp_literal(as_of)),
        "conversion_probability",
    )
    return scored.select("id", "converted", "conversion_probability")


def _build_weighted_examples(events: DataFrame, label_col: str) -> DataFrame:
    """Aggregate identical events into weighted examples, flagging the last `VALIDATION_FRACTION` of days `is_recent`."""
    day = F.unix_date(F.col("cleaning_time").cast("date"))
    cutoff_day = events.agg(
        F.max(day) - VALIDATION_FRACTION * (F.max(day) - F.min(day))
    ).first()[0]
    input_cols = [
        "advertiser",
        "campaign",
        "gender",
        "income",
        "location",
        extract_page("page_url").alias("page_url"),
    ]
    label_and_split_cols = [
        F.col(label_col).cast("double").alias("label"),
        (day > F.lit(cutoff_day)).alias("is_recent"),
    ]
    # Add a half-weight pseudo-example per class so the fit is well defined when a class is missing from the data.
    pseudo_exprs = ["double(id) AS label", "false AS is_recent", "0.5D AS weight"]
    pseudo_examples = events.sparkSession.range(2, numPartitions=1).selectExpr(
        *pseudo_exprs
    )
    return union_by_name(
        events.groupBy(*input_cols, *label_and_split_cols).agg(row_count("weight")),
        pseudo_examples,
    )


def _hash_features(examples: DataFrame) -> DataFrame:
    """Replace the input columns with the hashed feature vectors required by `PRIORS`.

    Hashing costs more than fitting, and each fit scans its input twice, so the vectors are worth materializing.
    """
    vector_cols = {
        prior.advertiser_weights: f"features_{prior.advertiser_weights}"
        for prior in PRIORS
    }
    hashers = PipelineModel(
        [
            _build_hasher(num_weights, column)
            for num_weights, column in vector_cols.items()
        ]
    )
    return hashers.transform(examples.withColumns(_build_feature_columns())).select(
        "label", "is_recent", "weight", *vector_cols.values()
    )


def _build_hasher(advertiser_weights: int, column: str) -> FeatureHasher:
    return FeatureHasher(
        numFeatures=NUM_FEATURES,
        inputCols=list(_build_feature_columns(advertiser_weights)),
        outputCol=column,
    )


def _select_training_columns(examples: DataFrame, prior: Prior) -> DataFrame:
    return examples.select(
        "label",
        "weight",
        F.col(f"features_{prior.advertiser_weights}").alias("features"),
    )


def _fit(examples: DataFrame, prior: Prior) -> LogisticRegressionModel:
    estimator = LogisticRegression(
        weightCol="weight",
        rawPredictionCol="",
        predictionCol="",
        regParam=1 / (prior.deviation**2 * examples.agg(F.sum("weight")).first()[0]),
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
    )
    return estimator.fit(_select_training_columns(examples, prior))


def _build_feature_columns(
    advertiser_weights: int = max(PRIORS).advertiser_weights,
) -> dict[str, Column]:
    return {
        **{
            f"feature_advertiser_{i}": F.col("advertiser")
            for i in range(advertiser_weights)
        },
        "feature_campaign": F.concat(
            F.col("campaign").cast("string"), F.lit(" "), "advertiser"
        ),
        "feature_gender": F.col("gender"),
        "feature_income": F.col("income"),
        "feature_location": F.col("location"),
        "feature_section": extract_section(extract_page("page_url")),
        "feature_page": extract_page("page_url"),
    }
