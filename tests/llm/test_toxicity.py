"""The toxic texts in these tests are synthetic, built from mild insults and invented words."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adstrata.llm.label_model import UNLABELLED, LabelModel
from adstrata.llm.lexicons import Lexicons
from adstrata.llm.tables import LABELS, in_fold
from adstrata.llm.toxicity import (
    PATTERNS,
    SEED_LEXICONS,
    ToxicityModel,
    LabellingFunctions,
    fit_on_training_fold,
    compute_toxicity_scores,
)
from adstrata.sources.snapshot import read_table
from tests.llm.corpus import (
    documents,
    replace_random_words,
    make_integer_df,
    generate_text,
    with_clashing_columns,
)

KNOWN_INSULTS = ["idiot", "Moron!", "scum", "pathetic,", "loser"]
INVENTED_INSULTS = ["grawlix", "grawlox", "grawlum", "nittle", "quimp"]


def make_corpus(seed: int, count: int, insults: list[str], each: int = 3) -> list[str]:
    """Generate `count` texts, with `each` insults in every tenth text."""
    rng = random.Random(seed)
    return [
        replace_random_words(
            rng, generate_text(rng, 80), rng.choices(insults, k=each * (n % 10 == 0))
        )
        for n in range(count)
    ]


def collect_scores(spark, model: ToxicityModel, texts: list) -> np.ndarray:
    scored_df = documents(spark, texts).select("doc_id", model.score())
    return np.array([score for _, score in sorted(scored_df.collect())])


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    docs_df = with_clashing_columns(
        documents(
            spark, [*make_corpus(0, 800, INVENTED_INSULTS + KNOWN_INSULTS), None, ""]
        )
    )
    edge_case_labels = [(0, 1), (1, None), (2, 7), (None, 1), (800, 0), (9_999, 1)]
    return ToxicityModel.fit(
        docs_df,
        make_integer_df(
            spark,
            "toxic",
            [*((n, int(n % 10 == 0)) for n in range(400)), *edge_case_labels],
        ),
    )


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.random(40_000) < 0.2
    vote_probs = np.where(
        true_labels[:, None],
        [0.9, 0.7, 0.6, 0.8, 0.7, 0.5],
        [0.02, 0.05, 0.01, 0.03, 0.02, 0.1],
    )
    votes = (rng.random(vote_probs.shape) < vote_probs).astype(int)[
        :, [0, 1, 2, 3, 4, 5, 5, 5]
    ]
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(patterns, counts, np.full(len(counts), UNLABELLED))
    assert model.accuracies() == pytest.approx(
        (votes == true_labels[:, None]).mean(axis=0), abs=0.02
    )
    assert (model.correlations()[5, 6], model.correlations()[0, 1]) == pytest.approx(
        (1, 0), abs=0.1
    )
    correlated_posterior, independent_posterior = model.posteriors(
        np.array([[0, 0, 0, 0, 0, 1, 1, 1], [1, 1, 1, 0, 0, 0, 0, 0]])
    )
    assert correlated_posterior < 0.05
    assert independent_posterior > 0.95


def test_each_labelling_function_matches_only_its_own_signal():
    labelling_functions = LabellingFunctions(Lexicons.of(SEED_LEXICONS), PATTERNS)
    cases = {
        "a scunthorpe classic about an idiom": set(),
        "«IDIOTS»,vile.": {"stupidity", "disgust", "several_hits", "dwelling"},
        "you are such a d**k, shut up": {"name_calling", "masked_word", "dismissal"},
        "I will hurt you!!!": {"threat", "shouting"},
    }
    votes = labelling_functions.votes(
        labelling_functions.ballots(pa.array(["padding", *cases])[1:]).to_numpy()
    )
    assert [
        set(np.array(labelling_functions.names)[row == 1]) for row in votes
    ] == list(cases.values())


@pytest.mark.parametrize("insults", [KNOWN_INSULTS, INVENTED_INSULTS])
def test_classifies_held_out_texts_with_seed_and_mined_words(spark, model, insults):
    assert (
        (collect_scores(spark, model, make_corpus(1, 300, insults)) >= 0.3)
        == (np.arange(300) % 10 == 0)
    ).all()


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    texts = make_corpus(2, 800, [*KNOWN_INSULTS, "nittle", "quimp"], each=8)
    unsupervised_model = ToxicityModel.fit(
        documents(spark, texts), make_integer_df(spark, "toxic", [])
    )
    assert not unsupervised_model.voters.ballots(pa.array(["nittle quimp"]))[0].as_py()
    predictions = (
        collect_scores(
            spark, unsupervised_model, make_corpus(3, 100, ["nittle", "quimp"], each=8)
        )
        >= 0.3
    )
    assert (predictions == (np.arange(100) % 10 == 0)).all()


def test_toxic_near_duplicates_do_not_bias_model_against_benign_words(spark):
    rng = random.Random(4)
    toxic_text = f"{generate_text(rng, 150, 'de')} idiot scum loser"
    texts = [
        *make_corpus(5, 400, KNOWN_INSULTS),
        *(replace_random_words(rng, toxic_text, [f"v{n}"]) for n in range(200)),
    ]
    labels_df = make_integer_df(
        spark,
        "toxic",
        [(n, int(n < 600 and (n % 10 == 0 or n >= 400))) for n in range(620)],
    )
    clean_texts = [generate_text(rng, 100, "de") for _ in range(100)]
    model = ToxicityModel.fit(documents(spark, texts + clean_texts[:20]), labels_df)
    assert (collect_scores(spark, model, clean_texts[20:]) < 0.3).all()


def test_benign_word_sharing_a_prefix_with_an_insult_is_not_flagged(spark):
    rng = random.Random(8)
    base_text, *clean_texts = (
        replace_random_words(rng, generate_text(rng, 80, "es"), ["los"] * 4)
        for _ in range(41)
    )
    texts = [
        *make_corpus(9, 300, KNOWN_INSULTS),
        f"{base_text} idiot scum",
        *clean_texts,
    ]
    labels_df = make_integer_df(
        spark, "toxic", [(n, int(n % 10 == 0)) for n in range(301)]
    )
    model = ToxicityModel.fit(documents(spark, texts), labels_df)
    assert (collect_scores(spark, model, texts[300:]) >= 0.3).tolist() == [True] + [
        False
    ] * 40


def test_handles_edge_case_rows_and_insults_at_end_of_long_text(spark, model):
    long_text = generate_text(random.Random(6), 150_000)
    null_score, empty_score, clean_score, toxic_score = collect_scores(
        spark,
        model,
        [
            None,
            "",
            long_text,
            f"{long_text} {' '.join(KNOWN_INSULTS + INVENTED_INSULTS)}",
        ],
    )
    assert 0 < null_score == empty_score < 0.05
    assert clean_score < 0.3 <= toxic_score <= 1
    docs_df = with_clashing_columns(
        documents(
            spark, [None, "fine", "fine", "idiot scum loser"], ids=[None, 1, 1, 2]
        )
    )
    filtered_df = model.without_toxic(docs_df)
    assert (filtered_df.columns, filtered_df.count()) == (docs_df.columns, 3)


def test_model_fitted_on_empty_corpus_rejects_nothing(spark):
    empty_model = ToxicityModel.fit(
        documents(spark, []), make_integer_df(spark, "toxic", [])
    )
    assert collect_scores(spark, empty_model, ["some words"]) < 0.3
    assert empty_model.without_toxic(documents(spark, [])).collect() == []


def test_held_out_labels_do_not_leak_into_training(spark):
    docs_df = documents(spark, make_corpus(7, 300, INVENTED_INSULTS))
    labels_df = make_integer_df(
        spark, "toxic", [(n, int(n % 10 == 0)) for n in range(300)]
    )
    flipped_df = labels_df.withColumn(
        "toxic", F.when(in_fold(2, 4), 1 - F.col("toxic")).otherwise(F.col("toxic"))
    )
    (flipped_model, _), (baseline_model, _) = fit_on_training_fold(
        docs_df, flipped_df
    ), fit_on_training_fold(docs_df, labels_df)
    assert flipped_model.weights == pytest.approx(baseline_model.weights)


def test_accuracy_on_held_out_sample_labels(spark, sample_folder):
    labels_df = read_table(spark, sample_folder, LABELS)
    scored_df = (
        compute_toxicity_scores(spark, sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    positive_rate_by_label = dict(
        scored_df.groupBy("toxic").agg(F.avg("predicted")).collect()
    )
    assert positive_rate_by_label[1] > 0.7
    assert positive_rate_by_label[0] < 0.02
