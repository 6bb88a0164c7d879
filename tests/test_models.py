"""Test deterministic models against brute-force references and the other models on holdout data."""

import itertools
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import functions as F

from adstrata.models import response
from adstrata.models.balancing import audience_balancing_weights
from adstrata.models.demographics import infer_demographics, infer_unknown_demographics
from adstrata.models.forecast import forecast_impressions, impression_forecast
from adstrata.models.markov import (
    count_journey_transitions,
    markov_attribution,
    compute_removal_effects,
)
from adstrata.models.networks import click_rings, page_importance
from adstrata.models.recommendations import advertiser_recommendations
from adstrata.models.response import (
    HOLDOUT_START,
    PRIORS,
    click_model,
    conversion_model,
    score,
    train,
)
from adstrata.models.segments import SEGMENT_PROFILES, segment_users
from adstrata.operators import matrices
from adstrata.schemas import BRONZE, SILVER
from adstrata.sources.snapshot import read_table
from adstrata.sql import expand_includes, load_statement
from adstrata.vocabulary import GENDERS, INCOME_BANDS
from tests import brute_force
from tests.builders import bronze_row, make_df, silver_row, write_snapshot
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples

HOLDOUT = pd.Timestamp(HOLDOUT_START)


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def assert_comparable_to_advertiser_baseline(
    train_df: pd.DataFrame,
    holdout_df: pd.DataFrame,
    scored_df: pd.DataFrame,
    margin: float,
):
    """Assert that `scored_df` has the holdout ids and labels, with an AUC at most `margin` below the advertiser-mean baseline."""
    holdout_df = holdout_df.set_index("id").sort_index()
    labels, scores = [
        column for _, column in scored_df.set_index("id").sort_index().items()
    ]
    assert labels.to_dict() == holdout_df["label"].to_dict()
    assert scores.between(0, 1).all()
    baseline = (
        holdout_df["advertiser"]
        .map(train_df.groupby("advertiser")["label"].mean())
        .fillna(train_df["label"].mean())
    )
    assert (
        area_under_curve(labels, scores) >= area_under_curve(labels, baseline) - margin
    )
    assert scores.mean() == pytest.approx(train_df["label"].mean(), rel=0.25)


def test_markov_attribution(spark, folder):
    paths_sql = load_statement("campaign_paths")
    chains = defaultdict(Counter)
    for advertiser, path in to_sorted_tuples(run_sql(paths_sql, folder)):
        for source, target in itertools.pairwise(["success", *path, "failure"]):
            if source != "success" or target not in ("success", "failure"):
                chains[advertiser][
                    "start" if source == "success" else source, target
                ] += 1
    expected = [
        (
            advertiser,
            int(state),
            base_probability,
            brute_force.success_probability(transitions, blocked=state),
        )
        for advertiser, transitions in chains.items()
        if (base_probability := brute_force.success_probability(transitions))
        for state in {source for source, _ in transitions} - {"start"}
    ]
    assert_same_rows(
        to_sorted_tuples(markov_attribution(spark, folder)),
        sorted(expected, key=lambda row: [*map(repr, row[:2])]),
    )


def test_removal_effects_match_for_single_and_multiple_tiles(
    spark, awkward_folder, monkeypatch
):
    # In the added chain, one conversion in a million bypasses campaign 1.
    rare_transitions = [
        (None, 1, 10**6),
        (1, None, 10**6),
        (None, 2, 3),
        (2, 3, 2),
        (3, 2, 1),
        (3, None, 1),
    ]
    transitions_df = count_journey_transitions(
        read_table(spark, awkward_folder, BRONZE)
    )
    transitions_df = transitions_df.union(
        spark.createDataFrame(
            [("Rare", *row) for row in rare_transitions], transitions_df.schema
        )
    )
    single_tile_effects = to_sorted_tuples(compute_removal_effects(transitions_df))
    assert {row[:2]: row[3] for row in single_tile_effects}["Rare", 1] == pytest.approx(
        1 / (10**6 + 3), rel=1e-9
    )
    monkeypatch.setattr(matrices, "BAND_SIZE", 3)
    assert_same_rows(
        to_sorted_tuples(compute_removal_effects(transitions_df)), single_tile_effects
    )


@pytest.mark.parametrize("band_size", [1, 3])
def test_removing_campaign_on_every_converting_path_gives_zero_probability(
    spark, monkeypatch, band_size
):
    monkeypatch.setattr(matrices, "BAND_SIZE", band_size)
    journeys = {1: [1, 2, 2, 1, 2, None], 2: [1, 3, 1], 3: [3, 2, 3, 3, 2, None, 1]}
    events = [
        (user, campaign)
        for user, campaigns in journeys.items()
        for campaign in campaigns
    ]
    rows = [
        bronze_row(
            row_id,
            user_id=user,
            campaign=campaign,
            event_name="Click" if campaign else "Downstream Conversion",
        )
        for row_id, (user, campaign) in enumerate(events)
    ]
    transitions_df = count_journey_transitions(make_df(spark, BRONZE, rows))
    effects = {
        row[1]: row[2:]
        for row in to_sorted_tuples(compute_removal_effects(transitions_df))
    }
    assert effects[2] == (0.5, 0.0)
    assert 0 < effects[1][1] < 0.5


def test_click_rings(spark, folder):
    edges_sql = load_statement("burst_links")
    expected = []
    for component in brute_force.connected_components(
        to_sorted_tuples(run_sql(edges_sql, folder))
    ):
        users = [node for node in component if isinstance(node, int)]
        expected += [
            (user, min(users), len(users), len(component) - len(users))
            for user in users
            if len(users) > 1
        ]
    assert sorted(to_sorted_tuples(click_rings(spark, folder))) == sorted(expected)


def test_page_importance(spark, folder):
    transitions_sql = load_statement("page_steps")
    transitions = to_sorted_tuples(run_sql(transitions_sql, folder))
    edges = [(source, target) for source, target in transitions if source != target]
    expected = brute_force.page_rank({page for _, page in transitions}, Counter(edges))
    pages = to_sorted_tuples(page_importance(spark, folder))
    assert {page: importance for page, _, importance in pages} == pytest.approx(
        expected, rel=2e-7
    )
    assert {page: count for page, count, _ in pages if count} == Counter(
        target for _, target in edges
    )


def test_balancing_weights(spark, folder):
    cells_sql = load_statement("demographic_cells")
    cells = {row[:3]: row[3] for row in to_sorted_tuples(run_sql(cells_sql, folder))}
    weights = brute_force.rake(cells, passes=20)
    expected = [(*cell, count, weights[cell]) for cell, count in cells.items()]
    assert_same_rows(
        to_sorted_tuples(audience_balancing_weights(spark, folder)), expected
    )


def test_click_model_is_comparable_to_baseline_on_holdout(spark, sample_folder):
    events_sql = load_statement("labelled_events")
    events_df = run_sql(events_sql, sample_folder).to_pandas()
    train_mask = events_df["cleaning_time"] < HOLDOUT
    scored_df = click_model(spark, sample_folder).toArrow().to_pandas()
    assert_comparable_to_advertiser_baseline(
        events_df[train_mask], events_df[~train_mask], scored_df, margin=0.03
    )


def test_model_trained_without_clicks_scores_consistently_across_labels_and_reload(
    spark, tmp_path
):
    holdout_fields = {"cleaning_time": datetime(2025, 3, 24)}
    null_fields = dict.fromkeys(
        ["advertiser", "campaign", "gender", "income", "location", "page_url"]
    )
    row_overrides = [
        {},
        holdout_fields,
        {**holdout_fields, "event_name": "Click"},
        {**holdout_fields, **null_fields},
    ]
    rows = [
        silver_row(row_id, **overrides)
        for row_id, overrides in enumerate(row_overrides, start=1)
    ]
    folder = write_snapshot(tmp_path, silver=rows)
    model_path = str(tmp_path / "model")
    scores = {
        row_id: probability
        for row_id, _, probability in to_sorted_tuples(
            click_model(spark, folder, model_path=model_path)
        )
    }
    assert scores[2] == scores[3]
    assert all(0 < probability < 0.5 for probability in scores.values())
    rescored_df = score(
        PipelineModel.load(model_path), make_df(spark, SILVER, rows[1:]), "chance"
    )
    assert dict(to_sorted_tuples(rescored_df.select("id", "chance"))) == scores


@pytest.mark.parametrize("lasting", [False, True])
def test_prior_is_selected_by_validation_on_last_training_days(
    spark, tmp_path, lasting
):
    def is_clicked(advertiser: int, day: int) -> bool:
        return (advertiser % 2 == 0) == (lasting or day < 7)

    rows = [
        silver_row(
            0,
            advertiser=str(advertiser),
            cleaning_time=datetime(2025, 3, day),
            processed=is_clicked(advertiser, day),
        )
        for advertiser in range(20)
        for day in range(1, 9)
    ]
    lr_model = train(
        make_df(spark, SILVER, rows), "processed", str(tmp_path / "model")
    ).stages[-1]
    prior_stddev = (lr_model.getRegParam() * (len(rows) + 1)) ** -0.5
    assert prior_stddev == pytest.approx((max if lasting else min)(PRIORS).deviation)


def test_large_fits_run_sequentially_on_prehashed_features(
    spark, tmp_path, monkeypatch, capsys
):
    original_fit = LogisticRegression.fit
    active_fits = []
    concurrent_counts = []

    def spy_fit(estimator, train_df):
        active_fits.append(estimator)
        train_df.explain()
        model = original_fit(estimator, train_df)
        concurrent_counts.append(len(active_fits))
        active_fits.remove(estimator)
        return model

    monkeypatch.setattr(LogisticRegression, "fit", spy_fit)
    monkeypatch.setattr(response, "CACHED_CASES_PER_CORE", 0)
    rows = [
        silver_row(day, cleaning_time=datetime(2025, 3, day), processed=day % 2 == 0)
        for day in range(1, 9)
    ]
    train(make_df(spark, SILVER, rows), "processed", str(tmp_path / "model"))
    plans = capsys.readouterr().out
    assert concurrent_counts == [1] * (len(PRIORS) + 1)
    assert (plans.count("FileScan"), plans.count("UDF")) == (len(concurrent_counts), 0)


CLICKS_SQL = load_statement("labelled_clicks")


def test_conversion_model_is_comparable_to_baseline_on_holdout(spark, sample_folder):
    clicks_df = run_sql(CLICKS_SQL, sample_folder).to_pandas()
    train_mask = clicks_df["cleaning_time"] < HOLDOUT - timedelta(days=1)
    holdout_mask = clicks_df["cleaning_time"] >= HOLDOUT
    scored_df = conversion_model(spark, sample_folder).toArrow().to_pandas()
    assert_comparable_to_advertiser_baseline(
        clicks_df[train_mask], clicks_df[holdout_mask], scored_df, margin=0.05
    )


def test_conversion_labels_at_day_boundaries(spark, awkward_folder, small_slices):
    expected = run_sql(
        f"SELECT id, label FROM ({CLICKS_SQL}) WHERE cleaning_time >= '{HOLDOUT}'",
        awkward_folder,
    )
    assert to_sorted_tuples(
        conversion_model(spark, awkward_folder).dropna().select("id", "converted")
    ) == to_sorted_tuples(expected)


def test_known_demographics_use_most_frequent_valid_value_per_user(spark, folder):
    known_sql = load_statement("known_demographics")
    inferred = to_sorted_tuples(infer_unknown_demographics(spark, folder))
    assert [row[:3] for row in inferred] == to_sorted_tuples(run_sql(known_sql, folder))
    assert all(
        predicted in {"gender": GENDERS, "income": INCOME_BANDS}[field]
        for _, field, _, predicted in inferred
    )


def test_inferred_demographics_beat_majority_class_baseline(spark, sample_folder):
    labelled_df = (
        infer_unknown_demographics(spark, sample_folder).dropna().toArrow().to_pandas()
    )
    for field, margin in [("gender", 0.10), ("income", 0.02)]:
        users_df = labelled_df[labelled_df["field_name"] == field]
        accuracy = (users_df["known_value"] == users_df["predicted_value"]).mean()
        assert (
            accuracy
            >= users_df["known_value"].value_counts(normalize=True).max() + margin
        )


def test_user_labels_do_not_leak_into_own_prediction(spark):
    other_rows = [
        silver_row(user, user_id=user, gender=GENDERS[user], income=INCOME_BANDS[user])
        for user in (0, 1)
    ]
    predictions = []
    for gender, income in [("Male", INCOME_BANDS[0]), ("Female", INCOME_BANDS[1])]:
        user_rows = [
            silver_row(
                9, user_id=9, advertiser="Only Mine", gender=gender, income=income
            )
        ] * 50
        inferred_df = infer_demographics(make_df(spark, SILVER, other_rows + user_rows))
        predictions.append(
            to_sorted_tuples(inferred_df.where("user_id = 9").drop("known_value"))
        )
    assert predictions[0] == predictions[1]


def test_audience_segments(spark, warehouse, folder):
    sections_sql = load_statement("user_sections")
    sections_df = run_sql(sections_sql, folder).to_pandas()
    visits = pd.crosstab(sections_df["user_id"], sections_df["section"])
    profiles = visits.div(visits.sum(axis=1), axis=0)
    segmented_df = segment_users(warehouse, read_table(spark, folder, SILVER))
    users_df = segmented_df.toArrow().to_pandas().set_index("user_id").sort_index()
    assert users_df["row_count"].to_dict() == visits.sum(axis=1).to_dict()
    assert users_df["segment"].between(0, 7).all()

    centroids = profiles.groupby(users_df["segment"]).mean()
    stored_centroids = {
        (segment, section): share
        for segment, section, share in to_sorted_tuples(
            warehouse.read(SEGMENT_PROFILES)
        )
    }
    assert stored_centroids == pytest.approx(
        {key: share for key, share in centroids.stack().items() if share}
    )
    assigned_sq_dist = (
        (profiles - centroids.loc[users_df["segment"]].to_numpy()) ** 2
    ).sum(axis=1)
    assert np.allclose(users_df["squared_distance"], assigned_sq_dist, atol=1e-12)
    nearest_sq_dist = (
        ((profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert (assigned_sq_dist <= nearest_sq_dist + 1e-12).mean() >= 0.98

    top_section = profiles.idxmax(axis=1)
    baseline_segments = top_section.where(
        top_section.isin(top_section.value_counts().index[:7]), "/other"
    )
    assert (
        assigned_sq_dist.sum()
        <= 1.5
        * ((profiles - profiles.groupby(baseline_segments).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def split_clicks_at_holdout(folder) -> tuple[dict[int, set], dict[int, set]]:
    clicks_sql = f"""
        SELECT user_id, advertiser, cleaning_time >= '{HOLDOUT}' AS later FROM silver
        WHERE event_name = 'Click' AND COLUMNS(['user_id', 'advertiser', 'cleaning_time']) IS NOT NULL"""
    splits = {}, {}
    for user, advertiser, is_holdout in to_sorted_tuples(run_sql(clicks_sql, folder)):
        splits[is_holdout].setdefault(user, set()).add(advertiser)
    return splits


def collect_recommendations(spark, folder) -> dict[int, list[tuple]]:
    recommendations = defaultdict(list)
    for user, *entry in sorted(
        to_sorted_tuples(advertiser_recommendations(spark, folder))
    ):
        recommendations[user].append(entry)
    return recommendations


def test_recommendations_are_complete_rankings_of_unclicked_advertisers(spark, folder):
    train_clicks, _ = split_clicks_at_holdout(folder)
    candidates = set().union(*train_clicks.values())
    recommendations = collect_recommendations(spark, folder)
    assert recommendations.keys() == {
        user for user, clicked in train_clicks.items() if candidates - clicked
    }
    for user, entries in recommendations.items():
        ranks, advertisers, scores = map(list, zip(*entries, strict=True))
        assert ranks == list(range(1, min(5, len(candidates - train_clicks[user])) + 1))
        assert len(set(advertisers) & (candidates - train_clicks[user])) == len(
            advertisers
        )
        assert scores == sorted(scores, reverse=True)


def test_recommendations_beat_popularity_baseline_on_holdout(spark, sample_folder):
    train_clicks, holdout_clicks = split_clicks_at_holdout(sample_folder)
    popular = [
        name
        for name, _ in Counter(
            itertools.chain(*map(sorted, train_clicks.values()))
        ).most_common()
    ]
    model_hits = baseline_hits = 0
    for user, entries in collect_recommendations(spark, sample_folder).items():
        model_hits += any(
            advertiser in holdout_clicks.get(user, ()) for _, advertiser, _ in entries
        )
        baseline_hits += any(
            name in holdout_clicks.get(user, ())
            for name in [n for n in popular if n not in train_clicks[user]][:5]
        )
    assert model_hits > baseline_hits > 0


def test_forecast_beats_seasonal_naive_baseline(spark, sample_folder):
    daily_sql = "SELECT advertiser, event_date, impression_count FROM {{daily_counts}} WHERE impression_count > 0"
    actual = Counter(
        {
            row[:2]: row[2]
            for row in to_sorted_tuples(
                run_sql(expand_includes(daily_sql), sample_folder)
            )
        }
    )
    holdout_days = [HOLDOUT_START + timedelta(days=day) for day in range(7)]
    expected = {
        (name, day): actual[name, day]
        for name, event_date in actual
        if event_date < HOLDOUT_START
        for day in holdout_days
    }
    rows = to_sorted_tuples(impression_forecast(spark, sample_folder))
    assert sorted(row[:3] for row in rows) == sorted(
        (*key, count) for key, count in expected.items()
    )
    baseline_error = sum(
        abs(count - actual[name, day - timedelta(days=7)])
        for name, day, count, _ in rows
    )
    assert (
        sum(abs(count - forecast) for *_, count, forecast in rows)
        < 0.9 * baseline_error
    )


def test_forecast_does_not_leak_future_data(spark, awkward_folder):
    silver_df = read_table(spark, awkward_folder, SILVER)
    train_df = silver_df.where(F.col("cleaning_time").cast("date") < HOLDOUT_START)
    with_future, without_future = [
        to_sorted_tuples(forecast_impressions(df, HOLDOUT_START).drop("actual_count"))
        for df in (silver_df, train_df)
    ]
    assert_same_rows(with_future, without_future)
    assert all(0 <= forecast < float("inf") for *_, forecast in without_future)
