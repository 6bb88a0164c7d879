"""Compare approximate query results with exact results."""

import math
from datetime import date

import pytest

from adstrata.reports.estimates import (
    upsert_daily_sketches,
    approx_rolling_reach,
    approx_segment_reach,
    approx_similar_audiences,
    estimate_reach_between,
    find_similar_audiences,
)
from adstrata.reports.journeys import approx_conversion_delay
from adstrata.sql import load_statement
from adstrata.streaming.heavy_pages import approx_heavy_pages
from tests.comparison import run_sql, to_sorted_tuples


def index_by_key(data, num_key_columns: int) -> dict[tuple, tuple]:
    rows = to_sorted_tuples(data)
    indexed = {row[:num_key_columns]: row[num_key_columns:] for row in rows}
    assert 0 < len(indexed) == len(rows)
    return indexed


def assert_close_counts(pairs: list[tuple[int, int]]) -> None:
    assert all(
        estimate >= 1 and abs(estimate - exact) <= max(0.15 * exact, 3)
        for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def test_rolling_reach(spark, folder):
    exact_sql = load_statement("exact_rolling_reach")
    exact = index_by_key(run_sql(exact_sql, folder), 2)
    estimated = index_by_key(approx_rolling_reach(spark, folder), 2)
    assert estimated.keys() == exact.keys()
    for window_index in range(3):
        assert_close_counts(
            [(estimated[key][window_index], exact[key][window_index]) for key in exact]
        )


def test_daily_sketches_have_bounded_size_and_support_range_queries(spark, warehouse):
    # Ten days with 100,000 users each, of whom half return the next day.
    silver_df = spark.range(1_000_000).selectExpr(
        "'Acme' AS advertiser",
        "'Impression' AS event_name",
        "id - id div 100000 * 50000 AS user_id",
        "make_timestamp_ntz(2025, 3, int(1 + id div 100000), 0, 0, 0) AS cleaning_time",
    )
    upsert_daily_sketches(warehouse, silver_df.filter("user_id < 300000"))
    sketches_df = upsert_daily_sketches(
        warehouse, silver_df.filter("user_id >= 200000")
    )
    assert [len(row["users"]) < 17_000 for row in sketches_df.collect()] == [True] * 10
    assert estimate_reach_between(
        sketches_df, date(2025, 3, 3), date(2025, 3, 7)
    ).first()["reach"] == pytest.approx(300_000, 0.03)


def test_segment_reach(spark, folder):
    exact_sql = load_statement("exact_segment_reach")
    exact = index_by_key(run_sql(exact_sql, folder), 4)
    estimated = index_by_key(approx_segment_reach(spark, folder), 4)
    assert {key: row_count for key, (row_count, _) in estimated.items()} == {
        key: row_count for key, (row_count, _) in exact.items()
    }
    assert_close_counts([(estimated[key][1], exact[key][1]) for key in exact])


def test_similar_audiences(spark, folder):
    exact = {
        pair: metrics[-1]
        for pair, metrics in index_by_key(
            run_sql(load_statement("audience_overlap"), folder), 2
        ).items()
    }
    estimated = {
        pair: jaccard
        for pair, (jaccard,) in index_by_key(
            approx_similar_audiences(spark, folder), 2
        ).items()
    }
    similar_pairs = {pair for pair, jaccard in exact.items() if jaccard >= 0.2}
    assert len(similar_pairs & estimated.keys()) >= 0.95 * len(similar_pairs) > 0
    assert all(
        exact[pair] >= 0.05 and 0.15 <= jaccard <= 1
        for pair, jaccard in estimated.items()
    )
    assert sum(
        abs(exact[pair] - jaccard) <= 0.07 for pair, jaccard in estimated.items()
    ) >= 0.95 * len(estimated)


def test_finds_similar_audiences_much_larger_than_sketch_size(spark):
    # Each of 30 audiences shares a third of its 30,000 users with the next, giving a Jaccard similarity of 0.2.
    silver_df = spark.range(900_000).selectExpr(
        "string(100 + id div 30000) AS advertiser",
        "id - id div 30000 * 10000 AS user_id",
    )
    expected = {
        (str(advertiser_id), str(advertiser_id + 1)): (pytest.approx(0.2, abs=0.05),)
        for advertiser_id in range(100, 129)
    }
    assert index_by_key(find_similar_audiences(silver_df), 2) == expected


def test_matches_audience_with_its_quarter_size_subset_at_any_scale(spark):
    sizes_df = spark.createDataFrame(
        [(size,) for size in (4, 400, 1_600, 100_000)], "size int"
    )
    users_df = sizes_df.selectExpr("size", "explode(sequence(1, size)) AS n")
    advertiser_expr = "explode(if(n % 4 = 0, array(size || ' all', size || ' some'), array(size || ' all'))) AS advertiser"
    estimated = index_by_key(
        find_similar_audiences(
            users_df.selectExpr("size * 1000000L + n AS user_id", advertiser_expr)
        ),
        2,
    )
    assert estimated == {
        (f"{size} all", f"{size} some"): (pytest.approx(0.25, abs=0.07),)
        for (size,) in sizes_df.collect()
    }


def test_heavy_pages(spark, folder):
    exact_sql = load_statement("exact_page_counts")
    exact = dict(to_sorted_tuples(run_sql(exact_sql, folder)))
    total = sum(exact.values())
    heavy_hitters = to_sorted_tuples(approx_heavy_pages(spark, folder))
    assert {page for page, count in exact.items() if count > total / 200} <= {
        row[0] for row in heavy_hitters
    }
    for page, estimate, reported_total in heavy_hitters:
        assert reported_total == total
        assert exact[page] >= total / 400
        assert abs(estimate - exact[page]) <= total / 1000


def test_conversion_delay(spark, folder):
    exact_sql = load_statement("sorted_conversion_delays")
    exact = index_by_key(run_sql(exact_sql, folder), 1)
    estimated = index_by_key(approx_conversion_delay(spark, folder), 1)
    assert estimated.keys() == exact.keys()
    for advertiser, (delays,) in exact.items():
        count, *quantiles = estimated[advertiser]
        assert count == len(delays)
        assert quantiles == sorted(quantiles)
        for q, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = max(math.floor((q - 0.01) * count), 1)
            max_rank = min(math.ceil((q + 0.01) * count + 1), count)
            assert delays[min_rank - 1] <= value <= delays[max_rank - 1]
