"""Test reports and audits on small datasets against hand-calculated results."""

from collections import defaultdict
from datetime import date, timedelta

import pytest

from adstrata.audits.drift import feed_drift
from adstrata.audits.routing import layer_status
from adstrata.audits.topic import sender_health
from adstrata.models.placement import page_reach_plan
from adstrata.reports.confidence import gold_rate_intervals
from adstrata.reports.effects import ctr_change_drivers
from adstrata.reports.previews import backlog_gold_impact, gold_by_main_spelling
from adstrata.reports.privacy import private_audience_report
from tests.builders import (
    DEFAULT_TIME,
    bronze_row,
    make_message,
    make_payload,
    silver_row,
    write_snapshot,
)
from tests.comparison import assert_same_rows, run_sql, to_sorted_tuples

CLICK_FIELDS = {"event_name": "Click"}


@pytest.fixture
def report(spark, tmp_path):
    """Return a query runner that builds bronze and silver rows from overrides of the default row."""

    def run_query(query, ad_events=(), bronze=(), silver=()):
        layers = {
            "bronze": [
                bronze_row(row_id, **overrides)
                for row_id, overrides in enumerate(bronze, start=1_000)
            ],
            "silver": [
                silver_row(row_id, **overrides)
                for row_id, overrides in enumerate(silver)
            ],
        }
        return query(
            spark, write_snapshot(tmp_path, ad_events=list(ad_events), **layers)
        )

    return run_query


def test_drift_measures_distribution_shift_between_consecutive_days_only(report):
    genders = {
        0: ["Male", "Male", "Male", "Female"],
        1: ["Male", "Female", None, None],
        3: ["Male"],
    }
    bronze = [
        {"gender": value, "ingestion_time": DEFAULT_TIME + timedelta(day)}
        for day in genders
        for value in genders[day]
    ]
    drift_df = report(feed_drift, bronze=bronze)
    assert to_sorted_tuples(drift_df.filter("drift > 0")) == [
        (date(2025, 3, 21), "gender", 0.5, None, 0.0, 0.5)
    ]
    assert drift_df.count() == 6


def test_sender_health_groups_by_raw_message_key(report):
    # The senders and malformed payloads are synthetic.
    payloads = [
        make_payload(),
        b"cut short",
        make_payload(gender="unknown"),
        make_payload(region="r" * 256),
    ]
    messages = [
        make_message(n, payload, msg_key=b"FF", msg_time=DEFAULT_TIME + timedelta(n))
        for n, payload in enumerate(payloads)
    ]
    assert to_sorted_tuples(
        report(
            sender_health,
            [
                *messages,
                make_message(8, make_payload(), msg_key=b"\xff"),
                make_message(9, None),
            ],
        )
    ) == [
        ("FF", False, 4, 1, 1, 1, 0.25, DEFAULT_TIME, DEFAULT_TIME + timedelta(3)),
        ("FF", True, 1, 0, 0, 0, 1.0, DEFAULT_TIME, DEFAULT_TIME),
        (None, False, 1, 1, 0, 0, 0.0, DEFAULT_TIME, DEFAULT_TIME),
    ]


def test_rate_intervals_match_poisson_score_bounds(report):
    intervals = {
        row[1]: row[2:]
        for row in to_sorted_tuples(
            report(gold_rate_intervals, silver=[{}] * 100 + [CLICK_FIELDS] * 4)
        )
    }
    # The bounds solve (count - x)^2 = 1.96^2 * x.
    assert intervals["ctr"] == pytest.approx(
        (4, 100, 0.04, 0.015555, 0.102859), abs=1e-6
    )
    assert intervals["conversion_click_rate"] == pytest.approx(
        (0, 4, 0, 0, 0.960365), abs=1e-6
    )


def test_backlog_gold_impact_counts_only_valid_unprocessed_rows(report):
    bronze = [
        CLICK_FIELDS,
        {**CLICK_FIELDS, "processed": True},
        {**CLICK_FIELDS, "income": "unknown"},
        {**CLICK_FIELDS, "region": "r" * 255},
    ]
    impact_df = report(
        backlog_gold_impact, bronze=bronze, silver=[{}, {}, CLICK_FIELDS]
    )
    assert to_sorted_tuples(impact_df) == [("Acme", "ctr", 0.5, 1.0, 3, 1)]


def test_advertiser_variants_aggregate_under_most_frequent_spelling(report):
    silver = [
        {},
        {},
        {"advertiser": "ACME", "campaign": 1},
        {"advertiser": " acme", **CLICK_FIELDS},
        {"advertiser": "Bolt"},
    ]
    gold_df = report(gold_by_main_spelling, silver=silver).select(
        "advertiser", "ctr", "campaign_most_engaged"
    )
    assert to_sorted_tuples(gold_df) == [("Acme", 1 / 3, "3"), ("Bolt", 0.0, "3")]


def test_layer_status_includes_empty_layer(report):
    earlier = DEFAULT_TIME - timedelta(hours=1)
    assert to_sorted_tuples(
        report(
            layer_status,
            bronze=[{"ingestion_time": earlier, "processed": True}, {}],
            silver=[{}],
        )
    ) == [
        ("bronze", 2, 1_000, 1_001, earlier, DEFAULT_TIME, 1, DEFAULT_TIME),
        ("silver", 1, 0, 0, DEFAULT_TIME, DEFAULT_TIME, 0, None),
        ("silver_nok", 0, None, None, None, None, 0, None),
    ]


def test_small_groups_are_generalized_until_they_have_ten_users(report):
    same_group = [{"user_id": user} for user in (*range(10), 0)]
    distinct_locations = [
        {"user_id": user, "location": f"Place {user}"} for user in range(10)
    ]
    below_threshold = [
        {"user_id": user % 9, "gender": "Male", **CLICK_FIELDS} for user in range(30)
    ]
    assert to_sorted_tuples(
        report(
            private_audience_report,
            silver=same_group + distinct_locations + below_threshold,
        )
    ) == [
        ("Acme", 0, "Female", "100k+", "Northshire - XA", 10, 11, 11, 0, 0),
        ("Acme", 1, "Female", "100k+", None, 10, 10, 10, 0, 0),
    ]


def test_rate_and_mix_effects_sum_to_ctr_change(report):
    traffic = {
        (0, 1): (2, 1),
        (0, 2): (2, 0),
        (1, 1): (6, 3),
        (1, 2): (2, 1),
        (1, None): (0, 1),
        (3, 1): (5, 5),
    }
    silver = [
        {
            "campaign": campaign,
            "cleaning_time": DEFAULT_TIME + timedelta(weeks=week),
            **event,
        }
        for (week, campaign), (impressions, clicks) in traffic.items()
        for event in [{}] * impressions + [CLICK_FIELDS] * clicks
    ]
    effects_df = report(ctr_change_drivers, silver=silver)
    assert to_sorted_tuples(effects_df.select("week_start").distinct()) == [
        (date(2025, 3, 24),)
    ]
    by_campaign = {row[2]: row[3:] for row in to_sorted_tuples(effects_df)}
    assert by_campaign == {
        1: (1 / 8, 0, 1 / 8),
        2: (1 / 8, 3 / 16, -1 / 16),
        None: (1 / 8, 0, 1 / 8),
    }


def test_page_reach_plan_matches_greedy_max_coverage(spark, folder):
    impressions_sql = "SELECT advertiser, regexp_extract(page_url, '^[^?#]*'), user_id FROM silver WHERE event_name = 'Impression'"
    audiences = defaultdict(lambda: defaultdict(set))
    expected = []
    for advertiser, page, user in filter(
        lambda row: None not in row, to_sorted_tuples(run_sql(impressions_sql, folder))
    ):
        audiences[advertiser][page].add(user)
    for advertiser, users_by_page in audiences.items():
        all_users, reached = set().union(*users_by_page.values()), set()
        for rank in range(1, 11):
            neg_gain, page = min(
                (-len(users - reached), page) for page, users in users_by_page.items()
            )
            reached |= users_by_page[page]
            expected += [
                (
                    advertiser,
                    rank,
                    page,
                    -neg_gain,
                    len(reached),
                    len(reached) / len(all_users),
                )
            ] * (neg_gain < 0)
    assert_same_rows(
        sorted(to_sorted_tuples(page_reach_plan(spark, folder))), sorted(expected)
    )
