import math
from collections import Counter
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from adstrata.llm import exact_search
from adstrata.llm.exact_search import exact_neighbours, compute_segment_statistics
from adstrata.llm.graph_search import build_index, nearest_neighbours, search_index
from adstrata.llm.small_world import NO_NODE, SmallWorld
from adstrata.llm.tables import EMBEDDINGS
from adstrata.llm.vectors import recall
from adstrata.sources.snapshot import read_table
from tests.llm.corpus import with_clashing_columns

INVALID_VECTOR_ROWS = [
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
    (None, [9.0, 9.0]),
]


def table(spark, rows, element_type=pa.float64()):
    ids = [row[0] for row in rows]
    vectors = [row[1] for row in rows]
    columns = {
        "vec_id": pa.array(ids, pa.int64()),
        "embedding": pa.array(vectors, pa.list_(element_type)),
    }
    return spark.createDataFrame(pa.table(columns))


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def brute_force_top_k(matrix: np.ndarray, queries, k: int) -> list[tuple]:
    result = []
    for query_id in queries:
        scores = matrix @ matrix[query_id]
        neighbours = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ]
        result += [
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(neighbours[:k], start=1)
        ]
    return result


def by_graph(vectors, queries, k):
    return search_index(build_index(vectors), queries, k)


def test_upper_bounds_hold_and_tighten_from_coarse_to_fine():
    matrix = np.random.default_rng(0).normal(size=(50, 37))
    bounds = [
        compute_segment_statistics(matrix, length)
        @ compute_segment_statistics(matrix, length).T
        for length in (16, 4, 2)
    ]
    for coarse, fine in zip(bounds, [*bounds[1:], matrix @ matrix.T], strict=True):
        assert (coarse >= fine - 1e-9).all()
        assert coarse.mean() > fine.mean()


@pytest.mark.parametrize("largest", [2, 300, 2**29])
def test_exact_search_matches_brute_force_across_shards_and_blocks(spark, largest):
    matrix = np.random.default_rng(1).integers(-largest, largest, size=(900, 11))
    matrix[::3] = matrix[0]
    vectors = table(spark, list(enumerate(matrix.tolist())), pa.int64())
    result = exact_neighbours(
        vectors, vectors.filter("vec_id % 10 = 0"), 5, shard_rows=300, block_rows=40
    )
    assert collect_sorted(result) == brute_force_top_k(matrix, range(0, 900, 10), 5)


def test_each_resolution_prunes_candidates_before_exact_scoring():
    random_walks = np.random.default_rng(5).normal(size=(6_000, 64)).cumsum(axis=1)
    random_walks /= np.linalg.norm(random_walks, axis=1, keepdims=True)
    vectors = exact_search._VectorsWithStats(
        np.arange(len(random_walks)), random_walks, (16, 4, 2)
    )
    pair_counts = Counter()

    def make_spy(function, name: str):
        def spy(query_matrix, candidate_matrix, rows, columns):
            pair_counts[name, query_matrix.shape[1]] += len(rows)
            return function(query_matrix, candidate_matrix, rows, columns)

        return spy

    spies = {
        name: make_spy(getattr(exact_search, name), name)
        for name in ("_bounds", "_products")
    }
    with mock.patch.multiple(exact_search, **spies):
        _, ids, _ = exact_search._scan_top_k(vectors, vectors, np.arange(100), 5)
    coarse, medium, fine = (pair_counts["_bounds", width] for width in (9, 33, 65))
    assert ids.tolist() == [
        row[2] for row in brute_force_top_k(vectors.matrix, range(100), 5)
    ]
    assert coarse / 5 > medium > fine > pair_counts["_products", 64]


@pytest.mark.parametrize("search", [exact_neighbours, by_graph])
def test_handles_edge_case_rows_ties_and_fewer_than_k_candidates(spark, search):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [5.0, 5.0]),
        (3, [2.0]),
        (4, [-1.0, 7.0]),
        *INVALID_VECTOR_ROWS,
    ]
    vectors = with_clashing_columns(table(spark, rows))
    result = search(vectors, vectors.filter("vec_id = 1 OR vec_id >= 90"), 10)
    assert collect_sorted(result) == [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0)]


@pytest.mark.parametrize("search", [exact_neighbours, by_graph])
def test_returns_no_rows_for_empty_inputs_or_self_matches(spark, search):
    single_vector = table(spark, [(1, [1.0])])
    empty = table(spark, [])
    assert [
        collect_sorted(search(*pair, 3))
        for pair in [
            (single_vector, empty),
            (empty, single_vector),
            (single_vector, single_vector),
        ]
    ] == [[], [], []]


def test_zero_vectors_are_included_only_in_exact_search(spark):
    vectors = table(spark, [(1, [0.0, 0.0]), (2, [1.0, 1.0])])
    assert collect_sorted(exact_neighbours(vectors, vectors, 3)) == [
        (1, 1, 2, 0.0),
        (2, 1, 1, 0.0),
    ]
    assert collect_sorted(by_graph(vectors, vectors, 3)) == []


def test_graph_has_shrinking_layers_and_valid_neighbour_lists():
    graph = SmallWorld.build(
        np.random.default_rng(2).normal(size=(700, 8)), degree=8, beam=32
    )
    assert [layer.shape for layer in graph.layers] == [
        (700, 16),
        (87, 8),
        (10, 8),
        (1, 8),
    ]
    for layer in graph.layers[:-1]:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE]
            assert 0 < len(neighbours) == len(set(neighbours) - {node})
            assert neighbours.max() < len(layer)


@pytest.mark.parametrize(
    "shape", ["even", "clustered", "unequal norms", "one hot vector", "near copies"]
)
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(4_000, 48))
    if shape == "clustered":
        matrix = (
            0.2 * matrix + rng.normal(size=(25, 48))[rng.integers(25, size=len(matrix))]
        )
    if shape == "unequal norms":
        matrix *= rng.lognormal(size=(len(matrix), 1))
    if shape == "one hot vector":
        matrix[::3] = matrix[0]
    if shape == "near copies":
        matrix[::3] = matrix[0] + 1e-3 * matrix[::3]
    vectors = table(spark, list(enumerate(matrix.tolist())))
    result = collect_sorted(
        search_index(
            build_index(vectors, shard_rows=2_000),
            vectors.filter("vec_id % 40 = 0"),
            20,
        )
    )
    ground_truth = {
        (query_id, vec_id)
        for query_id, _, vec_id, _ in brute_force_top_k(matrix, range(0, 4_000, 40), 20)
    }
    assert len(
        ground_truth & {(query_id, vec_id) for query_id, _, vec_id, _ in result}
    ) >= 0.95 * len(ground_truth)
    assert [row[3] for row in result] == pytest.approx(
        [matrix[row[0]] @ matrix[row[2]] for row in result], rel=1e-12
    )


def test_index_round_trips_through_parquet(spark, tmp_path):
    vectors = table(
        spark, list(enumerate(np.random.default_rng(4).normal(size=(300, 6)).tolist()))
    )
    index = build_index(vectors, shard_rows=100)
    index.write.parquet(str(tmp_path / "index"))
    loaded_index = spark.read.parquet(str(tmp_path / "index"))
    assert sorted(
        vec_id for row in loaded_index.collect() for vec_id in row["ids"]
    ) == list(range(300))
    assert collect_sorted(
        search_index(loaded_index, vectors, 3, block_rows=70)
    ) == collect_sorted(search_index(index, vectors, 3))


def test_recall_on_sample_embeddings(spark, sample_folder):
    embeddings = read_table(spark, sample_folder, EMBEDDINGS)
    ground_truth = exact_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), 20
    )
    assert recall(nearest_neighbours(spark, sample_folder), ground_truth) >= 0.95
    assert recall(ground_truth.filter("rank <= 5"), ground_truth) == 0.25
