import random
from itertools import combinations
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from adstrata.llm import jaccard, minhash
from adstrata.llm.jaccard import JaccardJoin
from adstrata.llm.jaccard_crowds import ALONE, APART, CLOSE, find_clusters
from adstrata.llm.jaccard_tiles import JaccardComparator
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    with_clashing_columns,
)


def shingles(text: str | None) -> set:
    words = (text or "").lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_links(texts: list) -> dict[tuple[int, int], float]:
    shingle_sets = [
        (doc_id, shingle_set)
        for doc_id, text in enumerate(texts)
        if (shingle_set := shingles(text))
    ]
    similarities = {
        (i, j): len(a & b) / len(a | b)
        for (i, a), (j, b) in combinations(shingle_sets, 2)
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def brute_force_classes(texts: list) -> list[tuple]:
    links = brute_force_links(texts)
    class_ids = np.arange(len(texts))
    for pair in links:
        min_id, max_id = sorted(class_ids[list(pair)])
        class_ids[class_ids == max_id] = min_id
    degrees = np.bincount(
        [doc_id for pair in links for doc_id in pair], minlength=len(texts)
    )
    return list(zip(range(len(texts)), class_ids, degrees, strict=True))


def classes(spark, texts, ids=None, **join_options) -> list[tuple]:
    return sorted(
        map(
            tuple,
            JaccardJoin(**join_options).classes(documents(spark, texts, ids)).collect(),
        )
    )


def count_tile_rows(spark, texts: list) -> int:
    """Check the join result against brute force and return the total row count across all tiles."""
    with mock.patch.object(jaccard, "_by_tile", wraps=jaccard._by_tile) as by_tile_spy:
        assert classes(spark, texts, part_docs=16) == brute_force_classes(texts)
    return by_tile_spy.call_args_list[0].args[0].count()


def make_templated_texts(unique_word_counts: list[int]) -> list[str]:
    """Build texts that share 80 template shingles and have one extra shingle per unique word."""
    template = [f"common{i}" for i in range(84)]
    return [
        " ".join(template + [f"own{n}x{i}" for i in range(size)])
        for n, size in enumerate(unique_word_counts)
    ]


@pytest.fixture(scope="module")
def texts() -> list:
    """Near-duplicates above and below the threshold, a chain of revisions, a shared passage, and short texts."""
    rng = random.Random(0)
    original = generate_text(rng, 150)
    passage = generate_text(rng, 60)
    versions = [generate_text(rng, 120)]
    for _ in range(25):
        versions.append(replace_random_words(rng, versions[-1], ["new", "words"]))
    near_duplicates = [
        replace_random_words(rng, original, ["other"] * rng.randrange(5))
        for _ in range(120)
    ]
    overlapping = [
        f"{passage} {generate_text(rng, rng.randrange(3, 40))}" for _ in range(60)
    ]
    edge_cases = [
        None,
        None,
        "",
        " \n",
        "two words",
        "Two\tWORDS ",
        "two words more",
        "a " * 9,
        "a " * 20,
        original.upper(),
    ]
    return rng.sample([*versions, *near_duplicates, *overlapping, *edge_cases], 216)


@pytest.mark.parametrize("settings", [{}, {"part_docs": 16}, {"part_shingles": 3_000}])
def test_classes_and_link_counts_match_brute_force_for_any_bucket_split(
    spark, texts, settings
):
    assert classes(spark, texts, **settings) == brute_force_classes(texts)


def test_pairs_and_membership_cover_all_links_between_distinct_texts(spark, texts):
    links, membership = JaccardJoin(part_docs=32).pairs(documents(spark, texts))
    representatives = dict(map(tuple, membership.collect()))
    expected = {
        (*sorted((representatives[i], representatives[j])), similarity)
        for (i, j), similarity in brute_force_links(texts).items()
        if representatives[i] != representatives[j]
    }
    assert sorted(map(tuple, links.collect())) == sorted(expected)


def test_tile_rows_scale_linearly_with_near_duplicate_cluster_size(spark, monkeypatch):
    def count_cluster_tile_rows(size: int) -> int:
        rng = random.Random(2)
        original = generate_text(rng, 250)
        near_duplicates = [
            replace_random_words(rng, original, [f"stamp{n}"] * 2) for n in range(size)
        ]
        return count_tile_rows(
            spark,
            [
                replace_random_words(rng, original, ["far"] * 5),
                *near_duplicates,
                *near_duplicates[:9],
            ],
        )

    monkeypatch.setattr(jaccard, "BROADCAST_IDS", 0)
    assert count_cluster_tile_rows(600) < 5 * count_cluster_tile_rows(150)


@pytest.mark.parametrize(
    "own_words",
    [[9], [11], [2, 21]],
    ids=["just linked", "just unlinked", "copies and others"],
)
def test_templated_texts_need_few_comparisons(spark, own_words):
    texts = make_templated_texts(own_words * 200)
    assert count_tile_rows(spark, texts) < len(texts)


def test_finds_all_links_at_cluster_status_boundaries(spark):
    texts = [
        *make_templated_texts(list(range(26)) * 4),
        f"{make_templated_texts([0] * 25 + [25])[-1]} more",
    ]
    assert classes(spark, texts, part_docs=16) == brute_force_classes(texts)


def test_cluster_statuses_match_brute_force_for_arbitrary_candidate_groups(
    spark, texts
):
    texts = [
        text
        for text in [*texts, *make_templated_texts(list(range(26)))]
        if shingles(text)
    ]
    group_key = F.when(F.col("text").startswith("common"), -1).otherwise(
        F.col("doc_id") % 2
    )
    cluster_rows = find_clusters(
        documents(spark, texts).withColumn("crowd", group_key),
        JaccardComparator(0.8, 5, 32, {}),
    ).collect()
    links = brute_force_links(texts)
    assert {row["standing"] for row in cluster_rows} == {CLOSE, APART, ALONE}
    assert not {row["doc_id"] for row in cluster_rows if row["standing"] == ALONE} & {
        doc_id for pair in links for doc_id in pair
    }
    for left, right in combinations(sorted(cluster_rows), 2):
        if left["circle"] == right["circle"]:
            assert ((left["doc_id"], right["doc_id"]) in links) == (
                left["standing"] == CLOSE
            )


def test_similarity_threshold_is_inclusive(spark):
    sizes = [("a", 84), ("a", 104), ("b", 83), ("b", 104)]
    texts = [" ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in sizes]
    assert classes(spark, texts) == [(0, 0, 1), (1, 0, 1), (2, 2, 0), (3, 3, 0)]


def test_long_texts_are_compared_without_truncation(spark):
    rng = random.Random(1)
    prefix = generate_text(rng, 60_000)
    suffix = generate_text(rng, 90_000)
    texts = [
        f"{prefix} {suffix}",
        f"{prefix} {generate_text(rng, 90_000)}",
        f"{generate_text(rng, 5_000)} {prefix} {suffix}",
    ]
    assert classes(spark, texts) == [(0, 0, 1), (1, 1, 0), (2, 0, 1)]


def test_classes_collapse_duplicate_ids_and_exclude_null_ids(spark):
    assert classes(spark, ["same text"] * 4, ids=[7, 7, -3, None]) == [
        (-3, -3, 1),
        (7, -3, 1),
    ]
    assert classes(spark, ["one text", "another"], ids=[7, 7]) == [(7, 7, 0)]
    assert classes(spark, []) == []


def test_deduplicate_keeps_one_row_per_class_and_preserves_columns(spark):
    docs = with_clashing_columns(
        documents(
            spark, ["same", "same", "SAME", None, "", "other"], ids=[1, 1, 2, 3, 4, 5]
        )
    )
    deduplicated = JaccardJoin().deduplicate(docs)
    assert deduplicated.columns == docs.columns
    assert sorted(row["doc_id"] for row in deduplicated.collect()) == [1, 3, 4, 5]


def test_deduplicate_keeps_rows_with_null_ids(spark):
    deduplicated = JaccardJoin().deduplicate(
        documents(spark, ["named", "nameless", "nameless too"], ids=[1, None, None])
    )
    assert sorted(row["text"] for row in deduplicated.collect()) == [
        "named",
        "nameless",
        "nameless too",
    ]


def test_posterior_matches_numerical_integration():
    grid = (np.arange(100_000) + 0.5) / 100_000
    for matches in (10, 22, 30):
        density = grid**matches * (1 - grid) ** (32 - matches)
        assert minhash.chance_of_reaching(0.8, matches, 32) == pytest.approx(
            density[80_000:].sum() / density.sum()
        )


def test_pruning_drops_dissimilar_pairs_and_keeps_pairs_at_threshold():
    def count_retained_pairs(shared_shingles: int) -> int:
        texts = [
            " ".join(f"w{pair}x{n}" for n in range(size + 4))
            for pair in range(300)
            for size in (shared_shingles, 100)
        ]
        hashes, offsets = minhash.hash_shingles(pa.array(texts), 5)
        signatures = minhash.compute_signatures(hashes, offsets, 32)
        left = np.arange(0, 600, 2)
        values = signatures.view(np.uint16)
        assert (values[left] == values[left + 1]).mean() == pytest.approx(
            shared_shingles / 100, abs=0.01
        )
        return len(
            minhash.prune_candidate_pairs(
                signatures, left, left + 1, minhash.compute_min_matches(0.8, 1e-8, 128)
            )[0]
        )

    assert (count_retained_pairs(80), count_retained_pairs(35)) == (300, 0)
