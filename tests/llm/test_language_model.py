import math
import random
import re
import string
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from adstrata.llm.language_model import LanguageModel, compute_language_model_scores
from adstrata.llm.log_bilinear import LogBilinear
from adstrata.llm.tables import DOCUMENTS
from adstrata.sources.snapshot import read_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
)

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def tokens(text: str | None) -> list:
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWERCASE_MAP)),
        None,
    ]


def brute_force_scores(texts: list, train_texts: list) -> list[tuple]:
    """Compute reference `n_tokens`, `n_known` and `base_score` values from smoothed unigram counts."""
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    counts_per_text = [[counts[token] for token in tokens(text)] for text in texts]
    return [
        (
            len(c),
            sum(map(bool, c)),
            pytest.approx(sum(math.log10((n + 0.5) / smoothed_total) for n in c)),
        )
        for c in counts_per_text
    ]


def random_word_sequence(rng: random.Random, length: int) -> list[str]:
    """Generate numbered words whose index increases by one or two at each step, modulo 30."""
    return [
        f"w{index % 30}"
        for index in np.cumsum([rng.randrange(30), *rng.choices([1, 2], k=length)])
    ]


def random_network() -> LogBilinear:
    network = LogBilinear.untrained(
        np.array([0.5, 0.3, 0.15, 0.05]), context=2, dimensions=3
    )
    return replace(
        network, state=np.random.default_rng(0).normal(0, 0.5, network.state.shape)
    )


def test_counts_match_brute_force_for_any_rare_token_cutoff(spark):
    rng = random.Random(0)
    edge_cases = [
        None,
        "",
        " \t\x0b\x0c\r\n",
        "É é x A\x1cb \0",
        generate_text(rng, 120_000, "fr"),
    ]
    train_texts = [*(generate_text(rng, 50).title() for _ in range(60)), *edge_cases]
    texts = [*train_texts, "never seen TH", generate_text(rng, 80, "de")]
    model = LanguageModel.fit(
        with_clashing_columns(documents(spark, train_texts)), symbol_count=24, rounds=1
    )
    docs = with_clashing_columns(documents(spark, texts))
    low_cutoff_rows, high_cutoff_rows = (
        model.score(docs, cutoff).orderBy("doc_id").collect() for cutoff in (3, 10_000)
    )
    assert (
        [row[1:4] for row in low_cutoff_rows]
        == brute_force_scores(texts, train_texts)
        == [row[1:4] for row in high_cutoff_rows]
    )
    assert [row["score"] for row in low_cutoff_rows] == pytest.approx(
        [row["score"] for row in high_cutoff_rows]
    )


def test_model_learns_word_order(spark):
    rng = random.Random(1)
    model = LanguageModel.fit(
        documents(spark, [" ".join(random_word_sequence(rng, 400)) for _ in range(900)])
    )
    ordered = random_word_sequence(rng, 200)
    rows = collect_by_id(
        model.score(
            documents(
                spark, [" ".join(ordered), " ".join(rng.sample(ordered, len(ordered)))]
            )
        )
    )
    assert rows[0]["base_score"] == pytest.approx(rows[1]["base_score"])
    assert rows[1]["score"] < rows[1]["base_score"]
    assert 2 < 10 ** (-rows[0]["score"] / rows[0]["n_tokens"]) < 3


def test_token_probabilities_sum_to_one(spark):
    model = LanguageModel.fit(
        documents(spark, ["a a a b b xen yen zen zen other", "a b"]),
        symbol_count=5,
        rounds=1,
    )
    assert (model.symbols.tokens.to_pylist(), model.symbols.endings.to_pylist()) == (
        ["a", "b"],
        ["en", ""],
    )
    # Without context, the end-of-text token has the same probability as the empty text, so it can be divided out.
    model = replace(model, network=LogBilinear.untrained(model.network.shares, 2, 2))
    words = ["a", "b", "xen", "yen", "zen", "other", "unseen", "unknown"]
    scores = [
        row["score"]
        for row in model.score(documents(spark, ["", *words]))
        .orderBy("doc_id")
        .collect()
    ]
    unreachable_mass = 0.5 / model.symbols.masses.sum()
    assert 10 ** scores[0] + sum(
        10 ** (score - scores[0]) for score in scores[1:]
    ) == pytest.approx(1 - unreachable_mass)


@pytest.mark.parametrize("scale", [1, 12])
def test_network_is_normalised_in_every_context(scale):
    network = random_network()
    network.state[:] *= scale
    for context in ([], [3], [0, 2, 1]):
        log_probs = [
            network.log_probabilities(np.array([4, 4, *context, symbol]))[-1]
            for symbol in range(4)
        ]
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-6 * scale**3)


def test_gradient_matches_finite_differences():
    network = random_network()
    noise = np.array([[0, 0, 2], [1, 3, 0]])
    contexts = np.array([[4, 4], [4, 1], [1, 1], [1, 3]])
    targets = np.array([1, 1, 3, 0])

    def compute_loss(params: np.ndarray) -> float:
        input_embeddings, position_weights, output_embeddings = np.split(
            params[:-4].reshape(-1, 3), [5, 11]
        )
        logits = (
            input_embeddings[contexts].reshape(4, -1)
            @ position_weights
            @ output_embeddings.T
            + params[-4:]
            - np.log(3)
        )
        rows = np.arange(4)
        target_logits = logits[rows, targets]
        noise_logits = logits[rows[:, None], noise[rows // 2]]
        return (
            np.logaddexp(0, -target_logits).sum() + np.logaddexp(0, noise_logits).sum()
        )

    params = network.state[0]
    numerical_gradient = [
        (compute_loss(params + step) - compute_loss(params - step)) / 2e-6
        for step in 1e-6 * np.eye(len(params))
    ]
    assert network.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-6
    )


def test_duplicate_rows_are_each_counted_and_scored(spark):
    docs = documents(spark, ["a b", "a b", "b rare"], ids=[1, 1, None])
    model = LanguageModel.fit(docs, rounds=1)
    rows = model.score(docs, carried_tokens=1).orderBy("doc_id").collect()
    assert (model.total, model.distinct) == (9, 4)
    assert [row[:3] for row in rows] == [(None, 3, 3), (1, 3, 3), (1, 3, 3)]
    assert rows[1]["score"] == pytest.approx(rows[2]["score"])


def test_handles_empty_corpus(spark):
    model = LanguageModel.fit(documents(spark, []), rounds=1)
    assert model.score(documents(spark, ["any words"])).collect() == [
        (0, 3, 0, pytest.approx(0), pytest.approx(0))
    ]
    assert model.score(documents(spark, [])).collect() == []


def test_model_beats_unigram_baseline_on_held_out_sample_documents(
    spark, sample_folder
):
    docs = read_table(spark, sample_folder, DOCUMENTS).orderBy("doc_id").collect()
    rows = (
        compute_language_model_scores(spark, sample_folder).orderBy("doc_id").collect()
    )
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    train_texts = [
        doc["text"]
        for doc, is_held_out in zip(docs, held_out, strict=True)
        if not is_held_out
    ]
    assert [row["held_out"] for row in rows] == held_out
    assert {row["train_tokens"] for row in rows} == {
        sum(len(tokens(text)) for text in train_texts)
    }
    expected = brute_force_scores([doc["text"] for doc in docs], train_texts)
    assert [
        (row["n_tokens"], row["n_known"], row["base_score"]) for row in rows
    ] == expected
    assert (
        np.mean([row["score"] > row["base_score"] for row in rows if row["held_out"]])
        > 0.95
    )
