"""Score text quality with ordinal regression: a linear score over hashed features and ordered grade thresholds.

This is the cumulative-link model of McCullagh (1980): P(grade > k) = sigmoid(weights . features - thresholds[k]).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.batches import from_matrix, apply_text_udf
from adstrata.llm.linear import (
    MAX_CELLS,
    SparseRows,
    collect_examples,
    hash_word_features,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from adstrata.llm.tables import LABELS, in_fold, read_documents
from adstrata.llm.words import Words, count_pairs, mix64
from adstrata.sources.snapshot import read_table

NUM_FEATURES = 2**18
JUNK, OFFENSIVE, GOOD = range(3)
HOLDOUT_FOLD = (2, 4)
_SHAPE_FEATURE_VALUE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Ordinal model with hashed-feature `weights` shared by all grades and increasing `thresholds` between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        grades: int,
        max_rows: int = 10_000,
        max_cells: int = MAX_CELLS,
        l2_penalty: float = 0.1,
    ) -> "QualityModel":
        """Train on `ratings` (`doc_id`, `grade`), where `grade` ranges from 0 to `grades - 1`.

        Training uses a sample of at most `max_rows` rated documents and `max_cells` feature values. Null and
        out-of-range grades are ignored, and the highest grade is used when an id has several. With no valid
        ratings, the model predicts a uniform distribution over the grades.
        """
        labels = ratings.filter(F.col("grade").between(0, grades - 1)).selectExpr(
            "doc_id", "int(grade) AS label"
        )
        features, train_labels = collect_examples(
            sample_labelled_documents(docs, labels, max_rows), text_features, max_cells
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            weights = params[:NUM_FEATURES]
            gaps = params[NUM_FEATURES:]
            # Add one all-zero pseudo-example per grade to keep the thresholds finite and distinct.
            scores = np.append(features.times(weights), np.zeros(grades))
            targets = np.append(train_labels, np.arange(grades))
            loss, grad_scores, grad_thresholds = ordinal_loss(
                scores, _gaps_to_thresholds(gaps), targets
            )
            grad_gaps = grad_thresholds[::-1].cumsum()[::-1] * np.append(
                1, sigmoid(gaps[1:])
            )
            grad_weights = (
                features.gradient(grad_scores[: len(train_labels)], NUM_FEATURES)
                + l2_penalty * weights
            )
            return loss + l2_penalty / 2 * weights @ weights, np.append(
                grad_weights, grad_gaps
            )

        fitted_params = minimise(
            objective, np.zeros(NUM_FEATURES + grades - 1), steps=100
        )
        return cls(
            fitted_params[:NUM_FEATURES].astype(np.float32),
            _gaps_to_thresholds(fitted_params[NUM_FEATURES:]),
        )

    def rate(
        self, docs: DataFrame, min_grade: int, min_probability: float = 0.5
    ) -> DataFrame:
        """Add `expected_grade`, the `tail_probability` P(grade >= `min_grade`), and a `keep` flag to every row.

        `keep` is true when that probability is at least `min_probability`. Scores depend only on the full text,
        and null text is treated as empty. Rows are scored independently without a shuffle, so duplicates are
        preserved. Other columns pass through unless they share a name with one of the three new columns.
        """

        def predict_tail_probs(texts: pa.Array) -> pa.Array:
            return from_matrix(
                sigmoid(
                    text_features(texts).times(self.weights)[:, None] - self.thresholds
                )
            )

        tail_probs = apply_text_udf(predict_tail_probs, "array<double>")
        min_grade_prob = (
            F.zeroifnull(F.get(tail_probs, min_grade - 1))
            if min_grade > 0
            else F.lit(1.0)
        )
        expected_grade = sum(tail_probs[grade] for grade in range(len(self.thresholds)))
        return docs.withColumns(
            {
                "expected_grade": expected_grade,
                "tail_probability": min_grade_prob,
                "keep": min_grade_prob >= min_probability,
            }
        )


def text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed word features, plus shape features that capture bucketed length and repetition statistics."""
    words = Words.of(pc.utf8_lower(texts))
    word_features = hash_word_features(words, NUM_FEATURES)
    num_texts = len(texts)
    lines = pc.split_pattern(texts, "\n")
    line_counts = lines.value_lengths().to_numpy()
    word_counts = np.maximum(words.sizes, 1)
    distinct_line_rows, _, _ = count_pairs(
        np.repeat(np.arange(num_texts), line_counts),
        lines.flatten().dictionary_encode().indices.to_numpy(),
    )
    shape_buckets = np.column_stack(
        [
            4 * np.log2(words.sizes + 1),
            4 * np.log2(pc.utf8_length(texts).to_numpy() / word_counts + 1),
            2 * np.log2(word_counts / line_counts + 1),
            10 * np.bincount(word_features[0], minlength=num_texts) / word_counts,
            10 * np.bincount(distinct_line_rows, minlength=num_texts) / line_counts,
        ]
    ).astype(np.uint64)
    num_stats = shape_buckets.shape[1]
    feature_ids = (
        mix64(
            shape_buckets * np.uint64(num_stats) + np.arange(num_stats, dtype=np.uint64)
        )
        % np.uint64(NUM_FEATURES)
    ).ravel()
    shape_features = (
        np.repeat(np.arange(num_texts), num_stats),
        feature_ids.astype(np.int64),
        np.full(len(feature_ids), _SHAPE_FEATURE_VALUE),
    )
    return SparseRows.of(num_texts, word_features, shape_features)


def ordinal_loss(
    scores: np.ndarray, thresholds: np.ndarray, grades: np.ndarray
) -> tuple:
    """Return the negative log-likelihood of `grades` and its gradients with respect to `scores` and `thresholds`."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    prob_at_least = sigmoid(scores - bounds[grades])
    prob_above = sigmoid(scores - bounds[grades + 1])
    likelihoods = np.maximum(prob_at_least - prob_above, 1e-15)
    lower_term = prob_at_least * (1 - prob_at_least) / likelihoods
    upper_term = prob_above * (1 - prob_above) / likelihoods
    grad_bounds = np.bincount(grades, lower_term, len(bounds)) - np.bincount(
        grades + 1, upper_term, len(bounds)
    )
    return -np.log(likelihoods).sum(), upper_term - lower_term, grad_bounds[1:-1]


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Map the `quality` and `toxic` flags to a grade: `JUNK` if low quality, else `OFFENSIVE` if toxic, else `GOOD`."""
    toxicity_grade = F.when(F.col("toxic") == 1, OFFENSIVE).when(
        F.col("toxic") == 0, GOOD
    )
    grade = F.when(F.col("quality") == 0, JUNK).when(
        F.col("quality") == 1, toxicity_grade
    )
    return labels.select("doc_id", grade.alias("grade"))


def predict_quality_grades(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's expected grade, its probability of not being `JUNK`, and whether to keep it.

    The quarter of the ratings in `HOLDOUT_FOLD` is excluded from training so it can be used to evaluate accuracy.
    """
    docs = read_documents(spark, sf_dir)
    labels = read_table(spark, sf_dir, LABELS)
    model = QualityModel.fit(
        docs, grades_from_flags(labels.filter(~in_fold(*HOLDOUT_FOLD))), grades=GOOD + 1
    )
    return model.rate(docs, min_grade=OFFENSIVE).select(
        "doc_id", "expected_grade", "tail_probability", "keep"
    )


def _gaps_to_thresholds(gaps: np.ndarray) -> np.ndarray:
    """Convert unconstrained values to increasing thresholds: keep the first and add the rest as softplus increments."""
    return np.cumsum(np.append(gaps[:1], np.logaddexp(0, gaps[1:])))
