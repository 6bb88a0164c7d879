import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from adstrata.llm.linear import collect_examples, sample_labelled_documents
from adstrata.llm.quality import (
    HOLDOUT_FOLD,
    QualityModel,
    ordinal_loss,
    predict_quality_grades,
    text_features,
)
from adstrata.llm.tables import LABELS, in_fold
from adstrata.sources.snapshot import read_table
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    make_integer_df,
    generate_text,
    with_clashing_columns,
)

NUM_GRADES = 4


def make_graded_text(rng: random.Random, grade: int) -> str:
    """Generate a text of the given quality grade; lower grades contain more noise tokens."""
    return replace_random_words(
        rng,
        generate_text(rng, 100),
        rng.choices(["|", "click", "$$$"], k=20 * (NUM_GRADES - 1 - grade)),
    )


@pytest.fixture(scope="module")
def model(spark) -> QualityModel:
    rng = random.Random(0)
    docs = with_clashing_columns(
        documents(
            spark, [*(make_graded_text(rng, n % NUM_GRADES) for n in range(400)), None]
        )
    )
    edge_case_labels = [(0, 0), (1, None), (2, 99), (None, 1), (400, 0), (12_345, 2)]
    return QualityModel.fit(
        docs,
        make_integer_df(
            spark,
            "grade",
            [*((n, n % NUM_GRADES) for n in range(400)), *edge_case_labels],
        ),
        NUM_GRADES,
    )


def test_predicts_grades_of_held_out_texts(spark, model):
    rng = random.Random(1)
    rows = model.rate(
        documents(spark, [make_graded_text(rng, n % NUM_GRADES) for n in range(200)]),
        min_grade=2,
    ).collect()
    assert (np.diff(model.thresholds) > 0).all()
    assert (
        np.mean(
            [abs(row["expected_grade"] - row["doc_id"] % NUM_GRADES) for row in rows]
        )
        < 0.2
    )
    assert (
        np.mean([row["keep"] == (row["doc_id"] % NUM_GRADES >= 2) for row in rows])
        > 0.95
    )


def test_tail_probabilities_decrease_and_sum_to_expected_grade(spark, model):
    docs = documents(spark, [make_graded_text(random.Random(2), 1)])
    rows = [model.rate(docs, grade).first() for grade in range(NUM_GRADES + 1)]
    tail_probs = [row["tail_probability"] for row in rows]
    assert tail_probs == sorted(tail_probs, reverse=True)
    assert (tail_probs[0], tail_probs[-1], sum(tail_probs[1:])) == (
        1,
        0,
        pytest.approx(rows[0]["expected_grade"]),
    )


def test_gradients_match_finite_differences():
    point = np.array([0.3, -1.0, 2.0, 0.1, -1.0, 0.2, 1.5])
    grades = np.array([0, 1, 3, 2])
    _, *gradients = ordinal_loss(point[:4], point[4:], grades)
    perturbed = [
        [np.split(point + sign * step, [4]) for sign in (1, -1)]
        for step in 1e-6 * np.eye(7)
    ]
    losses = [[ordinal_loss(*args, grades)[0] for args in pair] for pair in perturbed]
    assert np.concatenate(gradients) == pytest.approx(
        [(loss_plus - loss_minus) / 2e-6 for loss_plus, loss_minus in losses], abs=1e-6
    )


def test_rates_all_edge_case_rows_without_truncating_long_texts(spark, model):
    clean_text = make_graded_text(random.Random(3), 3)
    texts = [
        None,
        "",
        clean_text,
        clean_text,
        clean_text * 100 + " | click $$$" * 100_000,
    ]
    predictions = model.rate(
        with_clashing_columns(documents(spark, texts, ids=[None, 1, 2, 2, 3])),
        min_grade=2,
    )
    rows = collect_by_id(predictions)
    assert predictions.count() == 5
    assert rows[None]["expected_grade"] == rows[1]["expected_grade"]
    assert (rows[2]["keep"], rows[3]["keep"], rows[3]["score"]) == (
        True,
        False,
        "extra",
    )


def test_grade_distribution_is_uniform_without_labels(spark):
    untrained_model = QualityModel.fit(
        documents(spark, []), make_integer_df(spark, "grade", []), NUM_GRADES
    )
    assert untrained_model.rate(documents(spark, ["any"]), 1).first()[
        "tail_probability"
    ] == pytest.approx(0.75, abs=1e-3)
    assert untrained_model.rate(documents(spark, []), 1).collect() == []


def test_training_sample_respects_size_limits_and_is_independent_of_partitioning(spark):
    docs = documents(spark, ["three short words"] * 900)
    labels = make_integer_df(spark, "label", [(n, 1) for n in range(2_000)])
    sample = sample_labelled_documents(docs, labels, 50)
    assert sample.count() == 50
    assert collect_by_id(sample) == collect_by_id(
        sample_labelled_documents(docs.repartition(5), labels, 50)
    )
    assert len(collect_examples(sample, text_features, max_cells=85)[1]) == 10


def test_accuracy_on_held_out_sample_labels(spark, sample_folder):
    labels = read_table(spark, sample_folder, LABELS)
    predictions = (
        predict_quality_grades(spark, sample_folder)
        .filter(in_fold(*HOLDOUT_FOLD))
        .join(labels, "doc_id")
    )
    keep_rates = dict(
        predictions.groupBy("quality").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[1] > 0.97
    assert keep_rates[0] < 0.25
