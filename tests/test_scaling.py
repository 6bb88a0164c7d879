"""Test the query plan properties that jobs need in order to scale on a large cluster."""

import re

import pytest
from pyspark.sql import functions as F

from adstrata.catalog import QUERIES
from adstrata.operators.joins import join_summary
from adstrata.operators.parsing import storable_events
from adstrata.operators.routing import get_routed_ids, get_rows_to_route
from adstrata.operators.timeline import Timeline, total
from adstrata.schemas import AD_EVENTS, EVENT_LAYERS
from adstrata.session import with_settings
from adstrata.sources.buckets import bucketed, write_bucketed
from adstrata.sources.snapshot import read_table, read_tables
from adstrata.streaming.new_audience import KNOWN_AUDIENCE, find_new_pairs


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_message_is_split_once_for_all_field_checks(spark, sample_folder, plan_of):
    plan = plan_of(storable_events(read_table(spark, sample_folder, AD_EVENTS)))
    assert plan.count("split(") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan


def test_routing_pushes_down_processed_and_id_filters(spark, sample_folder, plan_of):
    layers = read_tables(spark, sample_folder, *EVENT_LAYERS)
    bronze_filters, *_ = re.findall(
        r"PushedFilters: (.*)", plan_of(get_rows_to_route(*layers), "formatted")
    )
    target_filters = re.findall(
        r"PushedFilters: (.*)", plan_of(get_routed_ids(*layers), "formatted")
    )
    assert re.search(r"Equal\w*\(processed,", bronze_filters)
    assert ["GreaterThanOrEqual(id," in filters for filters in target_filters] == [
        True,
        True,
    ]


def test_routing_avoids_shuffle_when_few_events_are_already_routed(
    spark, sample_folder, plan_of
):
    plan = plan_of(get_rows_to_route(*read_tables(spark, sample_folder, *EVENT_LAYERS)))
    assert "LeftAnti" in plan
    assert "hashpartitioning" not in plan


def test_slice_lookup_is_not_inlined_into_filters(spark, plan_of):
    timeline = Timeline.of(spark.range(300_000), [], ["id"]).looking_back(
        before=total(F.lit(1))
    )
    assert (
        max(line.count("element_at") for line in plan_of(timeline.rows).splitlines())
        == 1
    )


def test_skewed_key_with_identical_timestamps_is_split_into_even_slices(spark):
    df = spark.range(300_000).selectExpr(
        "id", "if(id < 100000, -1, id) AS key", "0 AS time"
    )
    slice_counts_df = (
        Timeline.of(df, ["key"], ["time", "id"]).sliced.groupBy("key", "_slice").count()
    )
    assert slice_counts_df.agg(F.max("count")).first()[0] < 20_000


def test_join_summary_supports_aqe_skew_join(spark, plan_of):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(200_000, numPartitions=8).selectExpr(
        "xxhash64(id) AS value", "if(id < 150000, -1, id) AS key"
    )
    (df,) = with_settings(skew_join_conf, df)
    joined_df = join_summary(
        df, df.groupBy("key").agg(F.min("value").alias("least")), ["key"]
    )
    joined_df.toArrow()
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize(
    "name",
    ["audience_overlap", "approx_similar_audiences", "advertiser_recommendations"],
)
def test_pair_generation_avoids_cross_join(spark, awkward_folder, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop", plan_of(QUERIES[name](spark, awkward_folder))
    )


def test_known_audience_is_scanned_once_without_shuffle(spark, tmp_path, plan_of):
    path = str(tmp_path / "known")
    users_df = spark.range(1_000).toDF("user_id")
    write_bucketed(
        users_df.withColumn("met_by", F.lit("")), KNOWN_AUDIENCE, path, buckets=8
    )
    no_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    (pairs_df,) = with_settings(
        no_broadcast_conf, users_df.selectExpr("*", "string(user_id % 7) AS advertiser")
    )
    with bucketed(pairs_df.sparkSession, KNOWN_AUDIENCE, path, buckets=8) as known_df:
        plan_lines = plan_of(find_new_pairs(pairs_df, known_df)).splitlines()
    (scan_index,) = [
        index for index, line in enumerate(plan_lines) if "FileScan" in line
    ]
    assert "Bucketed: true" in plan_lines[scan_index]
    assert "Join" in next(
        line
        for line in reversed(plan_lines[:scan_index])
        if re.search("Join|Exchange", line)
    )
