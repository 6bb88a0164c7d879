import random

import pytest

from adstrata.llm.lines import remove_repeated_lines
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    collect_by_id,
    documents,
    with_clashing_columns,
)


def clean_texts(spark, texts, ids=None, window=3) -> list:
    rows = remove_repeated_lines(documents(spark, texts, ids), window).collect()
    return [
        row["text"]
        for row in sorted(
            rows, key=lambda row: (row["doc_id"] is not None, row["doc_id"])
        )
    ]


def brute_force_line_dedup(texts: list[str], window: int) -> list[str]:
    seen, results = set(), []
    for text in texts:
        lines, removed_indices = text.split("\n"), set()
        nonblank_indices = [index for index, line in enumerate(lines) if line.strip()]
        for start in range(len(nonblank_indices) - window + 1):
            window_indices = nonblank_indices[start : start + window]
            key = tuple(lines[index].strip() for index in window_indices)
            if key in seen:
                removed_indices.update(range(window_indices[0], window_indices[-1] + 1))
            seen.add(key)
        results.append(
            "\n".join(
                line for index, line in enumerate(lines) if index not in removed_indices
            )
        )
    return results


@pytest.mark.parametrize("window", [1, 2, 3])
def test_line_dedup_matches_brute_force(spark, window):
    rng = random.Random(window)
    lines = [*"abcdef", "", " ", " a\t", "b\r", "é"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(150)]
    assert clean_texts(spark, texts, window=window) == brute_force_line_dedup(
        texts, window
    )


def test_merges_overlapping_windows_and_keeps_repeats_shorter_than_window(spark):
    rows = collect_by_id(
        remove_repeated_lines(
            documents(spark, ["a\nb\nc\nd", "x\na\nb\n\nc\nd\ny\nb\nc\nd", "a\nb\nz"])
        )
    )
    assert [rows[doc_id]["text"] for doc_id in range(3)] == [
        "a\nb\nc\nd",
        "x\ny",
        "a\nb\nz",
    ]
    assert (rows[1]["removed_spans"], rows[1]["removed_lines"]) == ([(1, 5), (7, 9)], 8)
    assert (rows[0]["removed_spans"], rows[0]["removed_lines"]) == ([], 0)


def test_null_empty_and_short_texts_are_unchanged(spark):
    texts = [None, None, "", "\n\n\n\n", "\n\n\n\n", "a\nb", "a\nb"]
    assert clean_texts(spark, texts) == texts


def test_duplicate_rows_count_as_one_document_and_null_ids_sort_first(spark):
    assert clean_texts(spark, ["a\nb\nc"] * 4, ids=[1, 1, 2, 2]) == [
        "a\nb\nc",
        "a\nb\nc",
        "",
        "",
    ]
    assert clean_texts(spark, ["a\nb\nc", "n\na\nb\nc"], ids=[-5, None]) == [
        "n\na\nb\nc",
        "",
    ]


def test_distinct_texts_with_same_id_get_separate_spans(spark):
    texts = ["a\nb\nc", "a\nb\nc\nx", "p\nq\nr\ns"]
    assert sorted(clean_texts(spark, texts, ids=[0, 1, 1])) == [
        "a\nb\nc",
        "p\nq\nr\ns",
        "x",
    ]


def test_long_texts_are_processed_without_truncation(spark):
    body = "\n".join(f"line {index}" for index in range(60_000))
    assert clean_texts(spark, ["a\nb\nc", f"{body}\na\nb\nc", f"{body}\nend"]) == [
        "a\nb\nc",
        body,
        "end",
    ]


def test_preserves_extra_columns_and_handles_empty_input(spark):
    docs = with_clashing_columns(documents(spark, ["a\nb\nc"] * 2))
    result = remove_repeated_lines(docs)
    assert result.columns == [*docs.columns, "removed_spans", "removed_lines"]
    assert {row[name] for row in result.collect() for name in CLASHING_COLUMNS} == {
        "extra"
    }
    assert remove_repeated_lines(result).columns == result.columns
    assert clean_texts(spark, []) == []
