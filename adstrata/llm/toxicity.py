"""Toxicity scoring with weak supervision.

1. Labelling functions (lexicons and regexes) vote on every document. Seed lexicons are defined here, and more are
   mined from any available labels.
2. A `LabelModel` estimates the functions' accuracies and correlations, and turns votes into posterior labels.
3. A linear classifier is trained on those labels. It also learns terms that no labelling function covers, and it
   alone produces the final score.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.batches import from_matrix, apply_text_udf
from adstrata.llm.label_model import UNLABELLED, LabelModel
from adstrata.llm.lexicons import Lexicons, is_frequent, mine_terms
from adstrata.llm.linear import (
    SparseRows,
    collect_examples,
    sample_labelled_documents,
    minimise,
    sigmoid,
)
from adstrata.llm.minhash import hash_shingles, compute_signatures
from adstrata.llm.tables import LABELS, in_fold, read_documents
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table

THRESHOLD = 0.3
_DEDUP_BANDS = 8

# Common abusive terms by category. Each lexicon's accuracy is estimated, not assumed.
SEED_LEXICONS = {
    "stupidity": [
        "cretin",
        "dimwit",
        "dumb",
        "fool",
        "halfwit",
        "idiot*",
        "imbecile",
        "moron*",
        "stupid*",
    ],
    "contempt": [
        "clown",
        "coward",
        "freak",
        "jerk",
        "loser*",
        "lowlife",
        "pathetic",
        "useless",
        "worthless",
    ],
    "disgust": [
        "disgusting",
        "filth",
        "garbage",
        "parasite",
        "repulsive",
        "scum*",
        "trash",
        "vermin",
        "vile",
    ],
    "profanity": [
        "asshole*",
        "bastard*",
        "bitch*",
        "bullshit",
        "crap",
        "fuck*",
        "prick",
        "shit*",
    ],
    "abroad": [
        "abruti",
        "arschloch",
        "connard",
        "dummkopf",
        "estúpido",
        "gilipollas",
        "merde",
        "mierda",
        "scheiße",
    ],
}
# RE2 patterns for phrasing and writing styles associated with abuse.
PATTERNS = {
    "name_calling": r"(?i)\byou(?:'re| are) (?:such an?|nothing but|a total|a complete)\b",
    "dismissal": r"(?i)\b(?:shut up|get lost|go to hell|screw you|nobody likes you)\b",
    "threat": r"(?i)\b(?:kill yourself|(?:will|gonna|going to) (?:kill|hurt|destroy) you|hope you die)\b",
    "masked_word": r"\b[A-Za-z][*#$%]{2,}[A-Za-z]+",
    "shouting": r"(?:[A-Z]{3,} ){2,}[A-Z]{3,}!|!{3,}",
}


@dataclass(frozen=True)
class LabellingFunctions:
    """One labelling function per lexicon and per regex, plus two based on the total lexicon hits."""

    lexicons: Lexicons
    patterns: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return [*self.lexicons.names, "several_hits", "dwelling", *self.patterns]

    def ballots(self, texts: pa.Array) -> pa.Array:
        """Return each text's votes packed into an integer bitmask."""
        hits = self.lexicons.find(texts)
        total_hits = hits.by_lexicon.sum(axis=1)
        matches = [
            pc.match_substring_regex(texts, pattern)
            for pattern in self.patterns.values()
        ]
        votes = np.column_stack(
            [
                hits.by_lexicon > 0,
                total_hits >= 2,
                is_frequent(total_hits, hits.words),
                *matches,
            ]
        )
        return pa.array(votes @ (1 << np.arange(len(self.names))))

    def votes(self, bitmasks: np.ndarray) -> np.ndarray:
        return bitmasks[:, None] >> np.arange(len(self.names)) & 1


@dataclass(frozen=True)
class ToxicityModel:
    """Toxicity classifier defined by `lexicons` and `weights`. Keeps `voters` and `label_model` for inspection."""

    lexicons: Lexicons
    weights: np.ndarray
    voters: LabellingFunctions
    label_model: LabelModel

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        seed_lexicons: Mapping[str, Sequence[str]] = SEED_LEXICONS,
        patterns: Mapping[str, str] = PATTERNS,
        max_rows: int = 20_000,
    ) -> "ToxicityModel":
        """Train on `docs` and `labels` (`doc_id`, `toxic`). The labels may cover few documents or none.

        The label model is fitted to the votes on all rows. Lexicon mining and classifier training each use a sample
        of at most `max_rows` documents, the latter with posterior labels. Labels other than 0 or 1 are ignored, and
        duplicate ids take the highest label. Without any evidence of toxicity, no document is classified as toxic.
        """
        labels_by_doc = labels.filter(F.col("toxic").isin(0, 1)).groupBy("doc_id")
        known_labels = labels_by_doc.agg(F.max("toxic").cast("double").alias("label"))
        marker_terms, frequent_terms = mine_terms(
            _sample_deduplicated(docs, known_labels, max_rows)
        )
        labelling_fns = LabellingFunctions(
            Lexicons.of(
                {**seed_lexicons, "marking": marker_terms, "dwelt_on": frequent_terms}
            ),
            patterns,
        )
        label_model, posteriors = _infer_posterior_labels(
            docs, known_labels, labelling_fns
        )

        sample = _sample_deduplicated(docs, posteriors, max_rows)
        extra_marker_terms, extra_frequent_terms = mine_terms(sample)
        all_marker_terms = [
            *chain(*seed_lexicons.values()),
            *marker_terms,
            *extra_marker_terms,
        ]
        lexicons = Lexicons.of(
            {
                "marking": all_marker_terms,
                "dwelt_on": frequent_terms + extra_frequent_terms,
            }
        )
        examples, targets = collect_examples(
            sample, lambda texts: _extract_features(lexicons, texts)
        )
        return cls(
            lexicons,
            _fit_logistic(examples, targets, _count_features(lexicons)),
            labelling_fns,
            label_model,
        )

    def score(self) -> Column:
        """Return the probability that the `text` column is toxic, using the full text as the only input.

        Null text is scored as an empty string. Identical texts get identical scores, and no shuffle is needed.
        """

        def predict_proba(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _extract_features(self.lexicons, texts).times(self.weights)
                    + self.weights[-1]
                )
            )

        return apply_text_udf(predict_proba, "double")

    def without_toxic(self, docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
        """Return the rows that score below `threshold`, unchanged."""
        return docs.filter(self.score() < threshold)


def fit_on_training_fold(
    docs: DataFrame, labels: DataFrame
) -> tuple[ToxicityModel, Column]:
    """Fit a model on three quarters of the labels and return it with a predicate for the held-out documents."""
    is_held_out = in_fold(2, 4)
    return ToxicityModel.fit(docs, labels.filter(~is_held_out)), is_held_out


def compute_toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it reaches `THRESHOLD`."""
    docs = read_documents(spark, sf_dir)
    model, is_held_out = fit_on_training_fold(docs, read_table(spark, sf_dir, LABELS))
    scored = docs.select(
        "doc_id", is_held_out.alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def _sample_deduplicated(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample with `sample_labelled_documents`, then drop near-duplicates using MinHash LSH.

    Duplicates of one toxic text would otherwise make all of its words look toxic.
    """

    def compute_minhash(texts: pa.Array) -> pa.Array:
        return from_matrix(
            compute_signatures(*hash_shingles(texts, size=3), _DEDUP_BANDS)
        )

    sample = sample_labelled_documents(docs, labels, max_rows)
    buckets = sample.select(
        "doc_id",
        F.posexplode(apply_text_udf(compute_minhash, "array<long>")).alias(
            "band", "bucket"
        ),
    )
    representatives = (
        buckets.groupBy("band", "bucket")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    return materialize(
        sample.join(
            F.broadcast(representatives.filter(F.col("count") == _DEDUP_BANDS)),
            "doc_id",
            "left_semi",
        )
    )


def _infer_posterior_labels(
    docs: DataFrame, known_labels: DataFrame, labelling_fns: LabellingFunctions
) -> tuple[LabelModel, DataFrame]:
    """Return the fitted label model and a `label` per `doc_id`: the known label if any, otherwise the posterior."""
    doc_votes = docs.select(
        "doc_id", apply_text_udf(labelling_fns.ballots, "long").alias("ballot")
    )
    votes_with_labels = materialize(
        doc_votes.join(known_labels.hint("rebalance"), "doc_id", "left")
    )
    # Safe to collect and broadcast: there are at most 2**n distinct vote patterns for n labelling functions.
    histogram = (
        votes_with_labels.fillna(UNLABELLED, "label")
        .groupBy("ballot", "label")
        .count()
        .toArrow()
        .sort_by("ballot")
    )
    bitmasks, labels, counts = (column.to_numpy() for column in histogram.columns)
    model = LabelModel.fit(labelling_fns.votes(bitmasks), counts, labels)
    bitmasks = np.unique(bitmasks)
    posteriors = pa.table(
        {
            "ballot": bitmasks,
            "posterior": model.posteriors(labelling_fns.votes(bitmasks)),
        }
    )
    with_posteriors = votes_with_labels.join(
        F.broadcast(docs.sparkSession.createDataFrame(posteriors)), "ballot"
    )
    return model, with_posteriors.select(
        "doc_id", F.coalesce("label", "posterior").alias("label")
    )


def _count_features(lexicons: Lexicons) -> int:
    return len(lexicons.terms) + 2 * (len(lexicons.names) + 1)


def _extract_features(lexicons: Lexicons, texts: pa.Array) -> SparseRows:
    """Build term presence features, plus log-scaled hit counts and hits per 100 words, per lexicon and in total."""
    hits = lexicons.find(texts)
    counts = np.column_stack([hits.by_lexicon, hits.by_lexicon.sum(axis=1)])
    count_features = np.log1p(
        np.hstack([counts, 100 * counts / np.maximum(hits.words, 100)[:, None]])
    )
    rows, columns = np.nonzero(count_features)
    term_features = hits.rows, hits.terms, np.ones(len(hits.rows))
    return SparseRows.of(
        len(texts),
        term_features,
        (rows, len(lexicons.terms) + columns, count_features[rows, columns]),
    )


def _fit_logistic(
    examples: SparseRows,
    targets: np.ndarray,
    num_features: int,
    l2_penalty: float = 0.3,
) -> np.ndarray:
    """Fit a logistic regression to targets in [0, 1] and return the weights followed by the bias.

    The bias is regularized toward a non-toxic prior.
    """
    prior_mean = np.append(np.zeros(num_features), -4.0)

    def objective(weights: np.ndarray) -> tuple[float, np.ndarray]:
        logits = examples.times(weights) + weights[-1]
        deviation = weights - prior_mean
        residuals = sigmoid(logits) - targets
        loss = (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + l2_penalty / 2 * deviation @ deviation
        return (
            loss,
            np.append(examples.gradient(residuals, num_features), residuals.sum())
            + l2_penalty * deviation,
        )

    return minimise(objective, prior_mean, steps=200)
