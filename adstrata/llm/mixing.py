"""Resample a corpus to target domain weights when domain membership is probabilistic.

A classifier assigns each document posterior probabilities over the domains. A document sampled at `rate` contributes
an expected rate * tokens * posterior to each domain, and the rates are fitted so that these totals meet the targets.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adstrata.llm.batches import (
    from_matrix,
    apply_text_udf,
    sum_partition_arrays,
    to_matrix,
)
from adstrata.llm.linear import (
    MAX_CELLS,
    SparseRows,
    collect_examples,
    hash_word_features,
    sample_labelled_documents,
    minimise,
)
from adstrata.llm.tables import deterministic_uniform, read_documents
from adstrata.llm.words import Words
from adstrata.session import materialize

NUM_FEATURES = 2**16
OTHER_DOMAIN = "(other)"
# Target fraction of training tokens for each language.
LANGUAGE_WEIGHTS = {"en": 0.50, "de": 0.18, "fr": 0.18, "es": 0.14}
# With posteriors below 1, a domain's full token count is unattainable, so the default budget leaves a margin.
_HEADROOM = 0.95


@dataclass(frozen=True)
class DomainClassifier:
    """Softmax regression on hashed word features. Row `d` of `weights` is for `domains[d]`, with the bias last."""

    domains: list[str]
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        domains: Sequence[str],
        max_rows: int = 5_000,
        max_cells: int = MAX_CELLS,
        l2_penalty: float = 0.01,
    ) -> "DomainClassifier":
        """Train on `labels` (`doc_id`, `domain`), using at most `max_rows` documents and `max_cells` feature values.

        Null labels are ignored, and labels not in `domains` map to `OTHER_DOMAIN`. Only domains with a training
        example become classes. With no examples, every text is classified as `OTHER_DOMAIN`.
        """
        domain = F.col("domain")
        label_col = (
            F.when(domain.isin(*domains), domain)
            .when(domain.isNotNull(), OTHER_DOMAIN)
            .alias("label")
        )
        sample = sample_labelled_documents(
            docs, labels.select("doc_id", label_col), max_rows
        )
        features, train_labels = collect_examples(
            sample, lambda texts: _extract_features(texts)[0], max_cells
        )
        classes = sorted(set(train_labels)) or [OTHER_DOMAIN]
        one_hot = np.array([train_labels == name for name in classes]).reshape(
            len(classes), len(train_labels)
        )

        def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
            log_probs = _log_posteriors(features, params.reshape(len(classes), -1))
            grads = [
                np.append(features.gradient(row, NUM_FEATURES), row.sum())
                for row in np.exp(log_probs) - one_hot
            ]
            return (
                l2_penalty / 2 * params @ params - log_probs[one_hot].sum(),
                np.concatenate(grads) + l2_penalty * params,
            )

        fitted_params = minimise(
            objective, np.zeros(len(classes) * (NUM_FEATURES + 1)), steps=40
        )
        return cls(classes, fitted_params.reshape(len(classes), -1).astype(np.float32))

    def memberships(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's token count (measured in words) and its row of domain posteriors."""
        features, token_counts = _extract_features(texts)
        return token_counts, np.exp(_log_posteriors(features, self.weights)).T


@dataclass(frozen=True)
class DescentHistory:
    """Projected gradient descent steps that can be replayed to compute any document's sampling rate.

    Each step records the momentum and each domain's relative excess over its target. No per-document rates are
    stored between steps, so a failed task can simply be retried.
    """

    start: float
    max_rate: float
    steps: tuple[tuple[float, np.ndarray], ...] = ()

    def rates(self, posteriors: np.ndarray) -> np.ndarray:
        rates = prev_rates = np.full(len(posteriors), self.start)
        for momentum, excess in self.steps:
            unclipped = rates + momentum * (rates - prev_rates) - posteriors @ excess
            rates, prev_rates = np.clip(unclipped, 0, self.max_rate), rates
        return rates


@dataclass(frozen=True)
class Mixture:
    """Fitted sampling rates, with per-domain token `targets` and the `expected` totals under those rates."""

    classifier: DomainClassifier
    descent: DescentHistory
    targets: dict[str, float]
    expected: dict[str, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        classifier: DomainClassifier,
        weights: Mapping[str, float],
        max_rate: float = 1.0,
        total_tokens: float | None = None,
        tolerance: float = 1e-3,
        max_steps: int = 60,
    ) -> "Mixture":
        """Fit sampling rates in [0, `max_rate`] that split `total_tokens` across domains according to `weights`.

        The default budget is the largest that the scarcest domain allows, capped at the corpus size. Domains
        without a weight have a target of zero. Weights of domains unknown to the classifier are redistributed;
        if no weighted domain remains, the existing proportions are kept. Infeasible targets are met as closely
        as possible, and `expected` reports the resulting totals.

        The rates minimise the sum over domains of (expected - target)^2 / available tokens. Each descent step runs
        one aggregation over all document posteriors. The convergence `tolerance` is relative to `total_tokens`.
        """
        if any(weight < 0 for weight in weights.values()):
            raise ValueError("a weight cannot be negative")
        memberships = _compute_memberships(docs, classifier)
        num_domains = len(classifier.domains)
        available = _expected_totals(memberships, DescentHistory(1.0, 1.0), num_domains)
        target_weights = np.array(
            [weights.get(domain, 0.0) for domain in classifier.domains]
        )
        fractions = (
            target_weights / target_weights.sum()
            if target_weights.any()
            else available / max(available.sum(), 1)
        )
        if total_tokens is None:
            total_tokens = np.min(
                _HEADROOM
                * max_rate
                * available[fractions > 0]
                / fractions[fractions > 0],
                initial=available.sum(),
            )
        targets = fractions * total_tokens

        descent = DescentHistory(
            min(max_rate, total_tokens / available.sum()) if available.any() else 0.0,
            max_rate,
        )
        totals = prev_totals = descent.start * available
        for step in range(max_steps):
            stalled = (
                step > 0
                and np.abs(totals - prev_totals).max()
                <= tolerance * total_tokens / max_steps
            )
            if stalled or np.abs(totals - targets).max() <= tolerance * total_tokens:
                break
            # Each document's gradient is divided by its token count, so step size 1 is stable for any posteriors.
            momentum = step / (step + 3)
            excess = (
                totals + momentum * (totals - prev_totals) - targets
            ) / np.maximum(available, 1e-9)
            descent = DescentHistory(
                descent.start, max_rate, (*descent.steps, (momentum, excess))
            )
            totals, prev_totals = (
                _expected_totals(memberships, descent, num_domains),
                totals,
            )
        by_domain = [
            dict(zip(classifier.domains, values.tolist(), strict=True))
            for values in (targets, totals)
        ]
        return cls(classifier, descent, *by_domain)

    def rates(self, docs: DataFrame) -> DataFrame:
        """Add `n_tokens`, the most likely `domain`, `posteriors`, the sampling `rate` and the number of `copies`.

        `copies` is the rate stochastically rounded using a hash of `doc_id`, so it is unbiased and reproducible.
        Rows with the same id, including null, use the same random value. Texts are not truncated. Null or blank
        texts have no tokens and a rate of 0. Other columns pass through unless they share a name with a new column.
        """

        def compute_rates(texts: pa.Array) -> pa.Array:
            token_counts, posteriors = self.classifier.memberships(texts)
            top_domains = pa.array(self.classifier.domains).take(
                posteriors.argmax(axis=1)
            )
            columns = [
                token_counts,
                top_domains,
                from_matrix(posteriors),
                self.descent.rates(posteriors) * (token_counts > 0),
            ]
            return pa.StructArray.from_arrays(columns, field_names)

        field_names = ["n_tokens", "domain", "posteriors", "rate"]
        result = apply_text_udf(
            compute_rates,
            "struct<n_tokens: long, domain: string, posteriors: array<double>, rate: double>",
        )
        copies = F.floor(result["rate"] + deterministic_uniform("mixture")).cast("int")
        return docs.withColumns(
            {**{name: result[name] for name in field_names}, "copies": copies}
        )

    def sample(self, docs: DataFrame) -> DataFrame:
        """Resample `docs` without a shuffle, emitting each row `copies` times as computed by `rates`."""
        with_rates = self.rates(
            docs.select("doc_id", "text", F.struct("*").alias("row"))
        )
        return with_rates.select(F.inline(F.array_repeat("row", F.col("copies"))))


def fit_language_mixture(docs: DataFrame, max_rate: float) -> Mixture:
    """Fit a mixture to `LANGUAGE_WEIGHTS`. `lang` is only used to train the classifier, so it may contain nulls."""
    classifier = DomainClassifier.fit(
        docs, docs.selectExpr("doc_id", "lang AS domain"), list(LANGUAGE_WEIGHTS)
    )
    return Mixture.fit(docs, classifier, LANGUAGE_WEIGHTS, max_rate)


def compute_mixture_rates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute per-document sampling rates, capped at 4, targeting a same-size corpus with `LANGUAGE_WEIGHTS`."""
    docs = read_documents(spark, sf_dir)
    with_rates = fit_language_mixture(docs, max_rate=4.0).rates(docs)
    posterior = F.array_max("posteriors").alias("posterior")
    return with_rates.select(
        "doc_id", "source", "n_tokens", "domain", posterior, "rate", "copies"
    )


def _extract_features(texts: pa.Array) -> tuple[SparseRows, np.ndarray]:
    words = Words.of(pc.utf8_lower(texts))
    return (
        SparseRows.of(len(texts), hash_word_features(words, NUM_FEATURES)),
        words.sizes,
    )


def _log_posteriors(features: SparseRows, weights: np.ndarray) -> np.ndarray:
    """Return log posteriors with one row per domain and one column per text."""
    scores = np.array([features.times(row) + row[-1] for row in weights])
    return scores - np.logaddexp.reduce(scores, axis=0)


def _compute_memberships(docs: DataFrame, classifier: DomainClassifier) -> DataFrame:
    """Materialize each document's `tokens` and `posteriors` so that descent steps do not reread the text."""

    def classify(texts: pa.Array) -> pa.Array:
        token_counts, posteriors = classifier.memberships(texts)
        return pa.StructArray.from_arrays(
            [token_counts, from_matrix(posteriors)], ["tokens", "posteriors"]
        )

    membership = apply_text_udf(
        classify, "struct<tokens: long, posteriors: array<double>>"
    )
    return materialize(
        docs.select(membership.alias("found")).select("found.*").hint("rebalance")
    )


def _expected_totals(
    memberships: DataFrame, descent: DescentHistory, num_domains: int
) -> np.ndarray:
    def sum_expected_tokens(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        total = np.zeros(num_domains)
        for batch in batches:
            posteriors = to_matrix(batch["posteriors"], num_domains)
            total += (
                descent.rates(posteriors) * batch["tokens"].to_numpy()
            ) @ posteriors
        return total

    return sum_partition_arrays(memberships, sum_expected_tokens, num_domains)
