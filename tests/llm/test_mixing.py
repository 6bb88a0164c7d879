import random
from collections import Counter

import numpy as np
import pytest

from adstrata.llm.mixing import OTHER_DOMAIN, DomainClassifier, Mixture
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

WEIGHTS = {"en": 2, "de": 1, "fr": 1}


@pytest.fixture(scope="module")
def docs(spark):
    """A corpus skewed towards one language. About a third of the documents are labelled; the last 100 are bilingual."""
    rng = random.Random(0)
    languages = rng.choices(list(WEIGHTS), [8, 1, 1], k=1_500)
    texts = [
        generate_text(rng, rng.randrange(20, 80), language) for language in languages
    ]
    bilingual_texts = [
        f"{generate_text(rng, 30, 'de')} {generate_text(rng, 30, 'fr')}"
        for _ in range(100)
    ]
    labels = [
        language if index % 3 == 0 else None for index, language in enumerate(languages)
    ]
    return documents(
        spark,
        texts + bilingual_texts,
        domain=labels + [None] * 100,
        spoken=languages + [None] * 100,
    )


@pytest.fixture(scope="module")
def classifier(docs) -> DomainClassifier:
    return DomainClassifier.fit(docs, docs, list(WEIGHTS))


def sum_by_domain(rows: list, classifier: DomainClassifier, weight_column: str) -> dict:
    token_totals = sum(
        row[weight_column] * row["n_tokens"] * np.array(row["posteriors"])
        for row in rows
    )
    return dict(zip(classifier.domains, token_totals, strict=True))


@pytest.mark.parametrize("max_rate", [1.0, 4.0])
def test_expected_and_sampled_token_totals_match_targets(docs, classifier, max_rate):
    mixture = Mixture.fit(docs, classifier, WEIGHTS, max_rate)
    rows = mixture.rates(docs).collect()
    assert (
        mixture.targets["en"] == 2 * mixture.targets["de"] == 2 * mixture.targets["fr"]
    )
    assert sum_by_domain(rows, classifier, "rate") == pytest.approx(mixture.expected)
    assert mixture.expected == pytest.approx(mixture.targets, rel=0.005)
    assert sum_by_domain(rows, classifier, "copies") == pytest.approx(
        mixture.targets, rel=0.1
    )
    assert all(
        0 <= row["rate"] <= max_rate and abs(row["copies"] - row["rate"]) < 1
        for row in rows
    )
    sampled_counts = Counter(
        row["doc_id"] for row in mixture.sample(docs.repartition(5)).collect()
    )
    assert sampled_counts == {
        row["doc_id"]: row["copies"] for row in rows if row["copies"]
    }


def test_unlabelled_texts_are_classified_and_bilingual_texts_get_soft_posteriors(
    docs, classifier
):
    rows = Mixture.fit(docs, classifier, WEIGHTS, max_steps=0).rates(docs).collect()
    assert all(row["domain"] == row["spoken"] for row in rows if row["spoken"])
    assert np.mean([max(row["posteriors"]) for row in rows if not row["spoken"]]) < 0.8


def test_infeasible_target_is_sampled_at_max_rate(docs, classifier):
    mixture = Mixture.fit(docs, classifier, WEIGHTS, total_tokens=60_000)
    assert mixture.expected["de"] < 0.8 * mixture.targets["de"]
    assert mixture.expected["en"] == pytest.approx(30_000, rel=0.01)
    assert {
        row["rate"] for row in mixture.rates(docs).filter("spoken = 'de'").collect()
    } == {1.0}


def test_drops_unweighted_domains_and_redistributes_weight_of_empty_domains(docs):
    classifier = DomainClassifier.fit(docs, docs, ["en", "de", "xx"])
    mixture = Mixture.fit(
        docs, classifier, {"en": 1, "de": 1, "xx": 5}, total_tokens=10_000
    )
    assert mixture.targets == {OTHER_DOMAIN: 0, "de": 5_000, "en": 5_000}
    assert mixture.sample(docs).filter("spoken = 'fr'").count() == 0


def test_handles_null_blank_long_and_duplicate_rows(spark, docs, classifier):
    rng = random.Random(1)
    mixture = Mixture.fit(docs, classifier, WEIGHTS, max_rate=4.0)
    long_text = f"{generate_text(rng, 2_000)} {generate_text(rng, 200_000, 'fr')}"
    edge_case_docs = with_clashing_columns(
        documents(
            spark, [None, " ", long_text, "sch ung", "sch ung"], ids=[0, 1, None, 3, 3]
        )
    )
    rows = collect_by_id(mixture.rates(edge_case_docs))
    assert [
        (rows[n]["n_tokens"], rows[n]["rate"], rows[n]["copies"]) for n in (0, 1)
    ] == [(0, 0, 0)] * 2
    assert (rows[None]["n_tokens"], rows[None]["domain"], rows[None]["row"]) == (
        202_000,
        "fr",
        "extra",
    )
    sampled = mixture.sample(edge_case_docs)
    assert sampled.columns == edge_case_docs.columns
    assert (
        sampled.filter("doc_id = 3 AND rate = 'extra'").count()
        == 2 * rows[3]["copies"]
        > 0
    )


def test_handles_unlabelled_and_empty_input_and_rejects_negative_weights(spark):
    unlabelled_docs = documents(spark, ["some words"] * 9, domain=[None] * 9)
    empty_docs = documents(spark, [], domain=[])
    classifier = DomainClassifier.fit(unlabelled_docs, unlabelled_docs, list(WEIGHTS))
    assert (
        Mixture.fit(unlabelled_docs, classifier, WEIGHTS)
        .sample(unlabelled_docs)
        .count()
        == 9
    )
    assert (
        Mixture.fit(empty_docs, classifier, WEIGHTS).sample(empty_docs).collect() == []
    )
    with pytest.raises(ValueError, match="negative"):
        Mixture.fit(empty_docs, classifier, {"en": -1})
