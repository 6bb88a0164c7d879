"""End-to-end pipeline tests on a synthetic corpus with injected data quality issues."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from adstrata.llm.mixing import LANGUAGE_WEIGHTS
from adstrata.llm.packing import assemble_sequences
from adstrata.llm.tables import DOCUMENTS, LABELS
from adstrata.session import materialize
from adstrata.sources.snapshot import read_table, table_path
from tests.llm.corpus import (
    collect_by_id,
    documents,
    replace_random_words,
    make_integer_df,
    generate_text,
    with_clashing_columns,
)

CLEAN, TOXIC = range(900), range(900, 960)
EXACT_COPY, QUOTING, ONE_LINE, NEAR_COPY, NULL, EMPTY, LONG, REPEATED = range(960, 968)


def write_tables(folder, docs, labels) -> str:
    docs_with_metadata = docs.withColumns(
        {"source": F.lit(None), "n_chars": F.length("text")}
    )
    DOCUMENTS.conform(docs_with_metadata).write.parquet(
        table_path(str(folder), DOCUMENTS)
    )
    LABELS.conform(labels.withColumn("quality", F.lit(None))).write.parquet(
        table_path(str(folder), LABELS)
    )
    return str(folder)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    rng = random.Random(0)
    languages = rng.choices(list(LANGUAGE_WEIGHTS), [5, 3, 1, 1], k=len(CLEAN))
    clean = [generate_text(rng, 96, language) for language in languages]
    toxic = [
        replace_random_words(rng, generate_text(rng, 60), ["idiot", "scum", "loser"])
        for _ in TOXIC
    ]
    line = generate_text(rng, 200, line_words=200)
    duplicate_text = generate_text(rng, 50)
    edge_cases = [
        clean[0],
        f"own words\n{clean[1]}",
        line,
        replace_random_words(rng, line, ["new"]),
        None,
        "",
        "long" * 50_000,
    ]
    texts = [
        *clean,
        *toxic,
        *edge_cases,
        duplicate_text,
        duplicate_text,
        generate_text(rng, 50),
    ]
    ids = [*range(968), REPEATED, None]
    docs = documents(
        spark, texts, ids, lang=languages + [None] * (len(texts) - len(CLEAN))
    )
    labels = make_integer_df(
        spark, "toxic", [(n, int(n in TOXIC)) for n in range(0, 960, 2)]
    )
    return write_tables(tmp_path_factory.mktemp("corpus"), docs, labels)


@pytest.fixture(scope="module")
def results(spark, tables) -> dict:
    """Return the input (with extra columns) and each stage's output, keyed by stage name."""
    docs = with_clashing_columns(read_table(spark, tables, DOCUMENTS))
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, tables))
    return stage_outputs


def count_dropped(results: dict, from_stage: str, to_stage: str) -> Counter:
    counts_before, counts_after = (
        Counter(row[0] for row in results[name].select("doc_id").collect())
        for name in (from_stage, to_stage)
    )
    assert not counts_after - counts_before
    return counts_before - counts_after


def test_all_stages_except_last_preserve_schema(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert results[name].dtypes == results["input"].dtypes


def test_toxicity_filter_drops_only_toxic_documents(results):
    assert count_dropped(results, "input", "toxicity") == Counter(TOXIC)


def test_line_dedup_removes_repeated_lines_and_drops_only_emptied_documents(results):
    before = collect_by_id(results["toxicity"])
    after = collect_by_id(results["line_dedup"])
    assert count_dropped(results, "toxicity", "line_dedup") == Counter([EXACT_COPY])
    assert [doc_id for doc_id, row in after.items() if row != before[doc_id]] == [
        QUOTING
    ]
    assert (after[QUOTING]["text"], after[QUOTING]["n_chars"]) == ("own words", 9)


def test_jaccard_join_keeps_one_document_per_duplicate_group(results):
    assert count_dropped(results, "line_dedup", "jaccard_join") == Counter(
        [NEAR_COPY, REPEATED]
    )


def test_language_proportions_match_target_weights(results):
    assert {NULL, EMPTY} < set(count_dropped(results, "jaccard_join", "mixing"))
    counts = Counter(
        row["lang"] for row in results["mixing"].dropna(subset="lang").collect()
    )
    assert {
        name: count / counts.total() for name, count in counts.items()
    } == pytest.approx(LANGUAGE_WEIGHTS, abs=0.04)


def test_cli_packs_exactly_the_retained_documents(
    spark, tables, results, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda _: spark)
    corpus_pipeline.main([tables, str(tmp_path / "sequences")])
    written = spark.read.parquet(str(tmp_path / "sequences"))
    assert sorted(written.collect()) == sorted(
        assemble_sequences(results["packing"]).collect()
    )
    assert (
        collect_by_id(results["packing"]).keys()
        == collect_by_id(results["mixing"]).keys()
    )


def test_empty_tables_produce_no_sequences(spark, tmp_path):
    tables = write_tables(
        tmp_path, documents(spark, [], lang=[]), make_integer_df(spark, "toxic", [])
    )
    assert corpus_pipeline.run(spark, tables).collect() == []
