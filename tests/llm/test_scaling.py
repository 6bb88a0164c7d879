"""Tests for the query plan properties that the operators need to scale on a large cluster."""

import re
import subprocess
import sys

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from adstrata.llm import packing
from adstrata.llm.batches import iter_text_chunks, rebatch_by_group
from adstrata.llm.exact_search import exact_top_k
from adstrata.llm.graph_search import nearest_neighbours
from adstrata.llm.lines import find_repeated_spans
from adstrata.llm.quality import NUM_FEATURES, QualityModel
from adstrata.llm.tables import read_documents
from adstrata.session import get_parallelism, with_settings

ZERO_MODEL = QualityModel(np.zeros(NUM_FEATURES), np.zeros(1))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [exact_top_k, nearest_neighbours])
def test_search_avoids_broadcast_and_applies_partial_top_k_before_merge(
    spark, sample_folder, plan_of, query
):
    plan = plan_of(query(spark, sample_folder))
    assert not re.search("Broadcast|Cartesian|NestedLoop", plan)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_rating_reads_two_columns_in_one_python_pass_without_shuffle(
    spark, sample_folder, plan_of
):
    predictions = ZERO_MODEL.rate(read_documents(spark, sample_folder), min_grade=1)
    plan = plan_of(
        predictions.select("doc_id", "expected_grade", "tail_probability", "keep")
    )
    assert (
        plan.count("ArrowEvalPython"),
        plan.count("apply("),
        plan.count("Exchange"),
    ) == (1, 1, 0)
    assert "struct<doc_id:bigint,text:string>" in plan


def test_frequently_repeated_passage_triggers_skew_join(spark, plan_of):
    skew_join_conf = {
        # Identical hashes compress well, so their partition only looks skewed by size when there are many partitions.
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    text = F.concat(F.lit("a\nb\n"), F.expr("string(if(id % 3 = 0, 0, id))")).alias(
        "text"
    )
    (docs,) = with_settings(
        skew_join_conf,
        spark.range(60_000, numPartitions=8).select(F.col("id").alias("doc_id"), text),
    )
    spans = find_repeated_spans(docs)
    assert len(spans.toArrow()) == 19_999
    plan = plan_of(spans)
    assert "skew=true" in plan
    assert "Python" not in plan


def test_ranking_spreads_skewed_chunk_length_across_buckets(spark):
    lengths = np.where(np.arange(30_000) % 3 == 0, 64, np.arange(30_000) % 63 + 1)
    columns = {
        "doc_id": np.arange(30_000),
        "start": 0 * lengths,
        "length": lengths,
        "doc_tokens": lengths,
    }
    ranked = packing._rank_within_length(
        spark.createDataFrame(pa.table(columns)), np.bincount(lengths)
    )
    hot_key_rows = ranked.filter("length = 64").toArrow()
    assert sorted(hot_key_rows["rank"].to_pylist()) == list(range(10_000))
    assert (
        np.bincount(hot_key_rows["lane"].to_numpy()).max()
        < 30_000 / get_parallelism(spark) / 4
    )


def test_task_code_unpickles_without_library_installed(tmp_path):
    script = "import pickle, sys; sys.modules['adstrata'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(ZERO_MODEL),
        cwd=tmp_path,
        check=True,
    )


def test_rebatching_does_not_split_texts_or_groups():
    texts = pa.record_batch({"text": ["ab", "", "cd", "long text", "e"]})
    assert [chunk["text"].to_pylist() for chunk in iter_text_chunks([texts], 4)] == [
        ["ab", "", "cd"],
        ["long text"],
        ["e"],
    ]
    batches = pa.table({"key": [1, 1, 1, 1, 1, 2, 3, 3]}).to_batches(2)
    groups_per_batch = [
        np.split(batch["key"].to_numpy(), offsets[1:-1])
        for batch, offsets in rebatch_by_group(batches, ["key"])
    ]
    assert [group.tolist() for groups in groups_per_batch for group in groups] == [
        [1] * 5,
        [2],
        [3, 3],
    ]
