"""Test the general-purpose operators against brute-force references."""

import itertools
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from adstrata.operators import graphs, matrices
from adstrata.operators.ids import (
    compare_ids,
    find_duplicate_ids,
    with_sequential_ids,
    with_unique_ids,
)
from adstrata.operators.overlap import (
    build_advertiser_lists,
    find_candidate_pairs,
    count_shared_users,
)
from adstrata.operators.quantiles import compute_exact_percentiles
from adstrata.operators.timeline import Timeline, running_max, running_min, total
from adstrata.session import with_settings
from tests import brute_force
from tests.comparison import column_values, to_sorted_tuples


def table(spark, names: str, rows):
    return spark.createDataFrame(
        pa.table(dict(zip(names.split(), zip(*rows, strict=True), strict=True)))
    )


@pytest.mark.parametrize("sliced", [False, True])
def test_timeline_matches_native_window_functions(spark, request, sliced):
    if sliced:
        request.getfixturevalue("small_slices")
    rng = random.Random(0)
    keys = rng.choices(["hot", None, *"abcdefghij"], [10, 10] + [1] * 10, k=900)
    rows = [
        (key, rng.randrange(4), n, rng.choice([None, rng.randrange(-999, 999)]))
        for n, key in enumerate(keys)
    ]
    df = table(spark, "key time id value", rows)
    value_col = F.col("value")

    timeline = Timeline.of(df, ["key"], ["time", "id"])
    assert ("_slice" in timeline.sliced.columns) == sliced
    aggregated = timeline.looking_back(
        sum=total(value_col), max=running_max(value_col)
    ).looking_ahead(min=running_min(F.col("sum")))

    window = Window.partitionBy("key").orderBy("time", "id")
    preceding = window.rowsBetween(-len(keys), -1)
    following = window.rowsBetween(1, len(keys))
    expected_df = df.withColumns(
        {
            "sum": F.sum(value_col).over(preceding),
            "max": F.max(value_col).over(preceding),
        }
    )
    assert to_sorted_tuples(aggregated.rows) == to_sorted_tuples(
        expected_df.withColumn("min", F.min("sum").over(following))
    )


def test_sequential_ids_have_no_gaps_across_slices(spark):
    numbered_df = with_sequential_ids(
        spark.range(20_000).select((-F.col("id")).alias("rank")), ["rank"], after=7
    )
    assert to_sorted_tuples(
        numbered_df.select(F.col("id") - F.col("rank")).distinct()
    ) == [(20_007,)]


def test_unique_ids_do_not_collide_across_skewed_partitions(spark):
    df = (
        spark.range(1_000, numPartitions=7)
        .filter("id < 150 OR id > 990")
        .toDF("source")
    )
    ids = column_values(with_unique_ids(df, after=50), "id")
    assert len(set(ids)) == len(ids) == 159
    assert ids[0] == 51


def test_unique_ids_are_assigned_in_contiguous_ranges(spark):
    ids_df = with_unique_ids(
        spark.range(10_000, numPartitions=3).toDF("source"), after=0
    )
    assert find_duplicate_ids(ids_df).isEmpty()
    assert ids_df.select(F.col("id") - F.col("source")).distinct().count() <= 12


def test_duplicate_ids_are_reported_with_their_count(spark):
    assert to_sorted_tuples(
        find_duplicate_ids(table(spark, "id", [(1,), (2,), (2,), (2,)]))
    ) == [(2, 3)]


def test_compare_ids_matches_symmetric_difference(spark):
    rng = random.Random(0)
    ids = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40 + 63]
    flags = {row_id: rng.choice([True, False, None]) for row_id in ids} | dict.fromkeys(
        ids[-3:], True
    )
    listed_ids = rng.choices(ids[:-3], k=200)
    dfs = table(spark, "id flagged", flags.items()), table(
        spark, "id listed", [(n, True) for n in listed_ids]
    )
    expected = [
        (n, bool(flags[n]), n in listed_ids)
        for n in sorted(ids)
        if bool(flags[n]) != (n in listed_ids)
    ]
    assert (
        sorted(
            to_sorted_tuples(
                compare_ids("(flagged & ~listed) | (listed & ~flagged)", *dfs)
            )
        )
        == expected
    )


def test_percentiles_are_exact(spark):
    rng = random.Random(0)
    groups = {
        size: [round(rng.gauss(0, 3), 1) for _ in range(size)]
        for size in (1, 2, 19, 20, 21, 500)
    }
    df = table(
        spark,
        "key value",
        [(key, value) for key, values in groups.items() for value in values],
    )
    percentiles = {"p1": 1, "p50": 50, "p95": 95, "p100": 100}
    assert {
        key: values
        for key, *values in to_sorted_tuples(
            compute_exact_percentiles(df, ["key"], "value", percentiles)
        )
    } == {
        size: [sorted(values)[-(-p * size // 100) - 1] for p in percentiles.values()]
        for size, values in groups.items()
    }


def test_count_shared_users_handles_user_spanning_multiple_tiles(spark):
    rng = random.Random(0)
    advertisers_by_user = {
        user: sorted(rng.sample(range(30), 30 if user == 0 else rng.randint(1, 9)))
        for user in range(40)
    }
    df = table(
        spark,
        "user_id advertiser",
        [(user, f"{n:02}") for user, ids in advertisers_by_user.items() for n in ids],
    )
    expected = Counter(
        (f"{a:02}", f"{b:02}")
        for ids in advertisers_by_user.values()
        for a, b in itertools.combinations(ids, 2)
    )
    assert {
        (a, b): count
        for a, b, count in to_sorted_tuples(
            count_shared_users(build_advertiser_lists(df, tile_size=4))
        )
    } == expected


@pytest.mark.parametrize("min_similarity", [0.15, 0.5])
def test_candidate_pairs_include_all_similar_pairs(spark, min_similarity):
    rng, crawler_id = random.Random(0), -1
    samples = {
        advertiser: {crawler_id, *rng.sample(range(60), rng.randrange(25))}
        for advertiser in range(80)
    }
    rows = [
        (advertiser, user, len(users))
        for advertiser, users in samples.items()
        for user in users
    ]
    candidates = to_sorted_tuples(
        find_candidate_pairs(
            table(spark, "advertiser user_id users", rows),
            512,
            min_similarity,
            tile_size=2,
        )
    )
    jaccard = {
        (a, b): len(samples[a] & samples[b]) / len(samples[a] | samples[b])
        for a in samples
        for b in samples
    }
    assert (
        set(candidates)
        >= {
            (a, b)
            for (a, b), similarity in jaccard.items()
            if a < b and similarity >= min_similarity
        }
        != set()
    )


def test_shared_crawler_yields_candidate_pairs_only_when_similarity_meets_threshold(
    spark,
):
    audiences_df = spark.range(12_000).selectExpr(
        "id div 6 AS advertiser", "if(id % 6 = 0, -1, id) AS user_id", "6 AS users"
    )
    assert find_candidate_pairs(audiences_df, 512, 0.15).count() == 0
    crawler_only_df = table(spark, "advertiser user_id users", [(-1, -1, 1)])
    assert (
        find_candidate_pairs(audiences_df.union(crawler_only_df), 512, 0.15).count()
        == 2_000
    )


def test_single_and_multi_band_inverses_match_numpy_and_preserve_sparsity(
    spark, monkeypatch
):
    monkeypatch.setattr(matrices, "BAND_SIZE", 5)
    rng, input_matrices = np.random.default_rng(0), {}
    for size in (1, 4, 14):
        sparse = rng.random((size, size)) * (rng.random((size, size)) < 0.12)
        input_matrices[size] = np.diag(sparse.sum(axis=1) + 1) - sparse
    entries = [
        (size, *index, value)
        for size, matrix in input_matrices.items()
        for index, value in np.ndenumerate(matrix)
        if value
    ]
    inverses_df = matrices.invert_matrices(
        table(spark, "size row column value", entries), ["size"]
    )
    expected = {
        size: np.ndenumerate(np.linalg.inv(matrix))
        for size, matrix in input_matrices.items()
    }
    non_zero = {
        (size, *index): value
        for size in expected
        for index, value in expected[size]
        if value > 1e-14
    }
    assert {
        entry[:3]: entry[3] for entry in to_sorted_tuples(inverses_df)
    } == pytest.approx(non_zero)


def test_connected_components_handle_long_path_and_star_graphs(spark):
    rng = random.Random(0)
    path_nodes = rng.sample(range(100), 100)
    edges = [
        *itertools.pairwise(path_nodes),
        *[(999, leaf) for leaf in range(200, 400)],
        (500, 500),
        (501, 502),
        (502, 501),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(50)]
    expected = {
        node: min(component)
        for component in brute_force.connected_components(edges)
        if len(component) > 1
        for node in component
    }
    assert (
        dict(
            to_sorted_tuples(
                graphs.connected_components(table(spark, "node other", edges))
            )
        )
        == expected
    )


@pytest.mark.parametrize("shape", ["traps", "path"])
def test_page_rank_converges(spark, monkeypatch, shape):
    monkeypatch.setattr(graphs, "EDGES_PER_LANE", 4)
    weights = {(0, 1): 1, (1, 2): 1}
    if shape == "traps":
        weights |= {(0, target): target for target in range(3, 25)} | {
            (3, 4): 1,
            (4, 3): 1,
            (9, 0): 1,
        }
        weights |= {(5, 6): 1, (6, 7): 1, (7, 5): 1}
    edges_df = table(
        spark,
        "source target weight",
        [(*edge, weight) for edge, weight in weights.items()],
    )
    ranks_df = graphs.page_rank(
        spark.range(30).toDF("node"), edges_df, damping=0.85, tolerance=1e-9
    )
    assert dict(to_sorted_tuples(ranks_df)) == pytest.approx(
        brute_force.page_rank(range(30), weights), rel=2e-9
    )
    assert np.isclose(sum(column_values(ranks_df, "rank")), 1)


def test_page_rank_caps_stages_at_one_task_per_core(spark, monkeypatch):
    monkeypatch.setattr(graphs, "MIN_LINKS_PER_TASK", 1)
    sc = spark.sparkContext
    num_cores = spark.sparkContext.defaultParallelism
    nodes_df = spark.range(3 * num_cores, numPartitions=1).toDF("node")
    edges_df = nodes_df.filter("node > 0").selectExpr(
        "node AS source", "0L AS target", "1 AS weight"
    )
    nodes_df, edges_df = with_settings(
        {"spark.sql.shuffle.partitions": str(2 * num_cores)}, nodes_df, edges_df
    )
    sc.setLocalProperty("spark.jobGroup.id", "ranking")
    try:
        ranks_df = graphs.page_rank(nodes_df, edges_df, damping=0.85, tolerance=1e-9)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    expected = brute_force.page_rank(
        range(3 * num_cores), {(node, 0): 1 for node in range(1, 3 * num_cores)}
    )
    assert dict(to_sorted_tuples(ranks_df)) == pytest.approx(expected, rel=2e-9)

    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("ranking")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    assert (
        max(stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage)
        == num_cores
    )
