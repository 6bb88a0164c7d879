"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import threading
import time
from collections import Counter
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from adstrata.operators.ids import find_duplicate_ids
from adstrata.operators.routing import union_targets
from adstrata.plans.housekeeping import compact_by_day
from adstrata.plans.route import route
from adstrata.schemas import AD_EVENTS, BRONZE, GOLD, ROUTED_FIELDS, SILVER, SILVER_NOK
from adstrata.sources.kafka import Subscription, subscribe
from adstrata.sources.snapshot import stream_files
from adstrata.streaming import service
from adstrata.streaming.clicks import CLICK_MATCHES, click_matching_job
from adstrata.streaming.frequency_cap import cap_breaches, frequency_cap_job
from adstrata.streaming.heavy_pages import PAGE_SUMMARY, heavy_pages, heavy_pages_job
from adstrata.streaming.job import follow_table
from adstrata.streaming.layers import (
    NUM_BUCKETS,
    GOLD_TALLIES,
    live_gold_job,
    routing_job,
)
from adstrata.streaming.new_audience import NEW_AUDIENCE, new_audience_job
from adstrata.streaming.repeats import UNIQUE_EVENTS, drop_repeats_job
from adstrata.streaming.sessions import USER_SESSIONS, sessions_job
from adstrata.streaming.windows import (
    REJECT_MONITOR,
    WINDOW_RATES,
    reject_monitor_job,
    window_rates_job,
)
from tests.builders import (
    DEFAULT_TIME,
    make_arrow_table,
    bronze_row,
    make_message,
    make_payload,
    silver_row,
    append_rows,
)
from tests.comparison import column_values, to_sorted_tuples
from tests.faults import INJECTED_FAILURE_MESSAGE, stop_at_commit


class LandingFolder:
    """A streaming source folder to which a test writes one file per micro-batch."""

    def __init__(self, spark, folder: Path, table=AD_EVENTS):
        self._folder = folder / "inbox"
        self._table = table
        self._folder.mkdir()
        self.stream = stream_files(spark, str(self._folder), table, files_per_batch=1)

    def deliver(self, rows: pa.Table | list[dict]) -> None:
        staging_path = self._folder / "_arriving"
        pq.write_table(
            make_arrow_table(self._table, rows) if isinstance(rows, list) else rows,
            staging_path,
        )
        staging_path.rename(self._folder / f"{time.time_ns()}.parquet")


def await_next_full_batch(query) -> None:
    """Block until a micro-batch that starts after this call has completed."""

    def get_last_batch_id() -> int:
        return query.lastProgress["batchId"] if query.lastProgress else -1

    target_batch_id = get_last_batch_id() + 2
    while get_last_batch_id() < target_batch_id:
        assert not query.awaitTermination(0.1)


def read_ingested(warehouse):
    assert find_duplicate_ids(warehouse.read(BRONZE)).isEmpty()
    return warehouse.read(BRONZE).drop("id", "ingestion_time")


def read_routed(warehouse):
    routed_df = union_targets(warehouse.read(SILVER), warehouse.read(SILVER_NOK))
    return routed_df.select("id", "target_table", *ROUTED_FIELDS, "location")


def test_late_message_merges_two_sessions(spark, warehouse, tmp_path):
    def make_message_at(minutes: int) -> dict:
        return make_message(
            minutes, make_payload(), msg_time=DEFAULT_TIME + timedelta(minutes=minutes)
        )

    landing = LandingFolder(spark, tmp_path)
    job = sessions_job(landing.stream)
    landing.deliver([make_message_at(0), make_message_at(60), make_message_at(91)])
    assert column_values(USER_SESSIONS.current(job.drain(warehouse)), "row_count") == [
        1,
        1,
        1,
    ]
    landing.deliver([make_message_at(30)])
    assert column_values(USER_SESSIONS.current(job.drain(warehouse)), "row_count") == [
        1,
        3,
    ]


def test_click_is_rematched_when_closer_impression_arrives_late(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path)
    job = click_matching_job(landing.stream)
    landing.deliver([make_message(0, make_payload(event_name="Click"))])
    assert column_values(
        CLICK_MATCHES.current(job.drain(warehouse)), "impression_time"
    ) == [None]
    for minutes_before, expected_minutes_before in [(30, 30), (5, 5), (10, 5)]:
        landing.deliver(
            [
                make_message(
                    minutes_before,
                    make_payload(),
                    msg_time=DEFAULT_TIME - timedelta(minutes=minutes_before),
                )
            ]
        )
        impression_times = column_values(
            CLICK_MATCHES.current(job.drain(warehouse)), "impression_time"
        )
        assert impression_times == [
            DEFAULT_TIME - timedelta(minutes=expected_minutes_before)
        ]


def test_heavy_page_estimates_stay_within_error_bound_with_few_counters(
    spark, warehouse, tmp_path
):
    num_counters = 20
    landing = LandingFolder(spark, tmp_path)
    exact_counts = Counter()
    for batch in range(3):
        pages = (
            ["/steady"] * 60
            + [f"/burst{batch}"] * 100 * batch
            + [f"/{batch}/{n % 40}" for n in range(210)]
        )
        exact_counts.update(pages)
        landing.deliver(
            [
                make_message(0, None),
                *[make_message(0, make_payload(page_url=page)) for page in pages],
            ]
        )
    job = heavy_pages_job(landing.stream, num_counters)
    with stop_at_commit(2, published=True):
        job.drain(warehouse)
    heavy_hitters = to_sorted_tuples(heavy_pages(job.drain(warehouse), one_in=7))
    assert warehouse.read(PAGE_SUMMARY).count() <= num_counters
    assert [page for page, _, _ in heavy_hitters] == ["/burst2", "/steady"]
    for page, estimate, total in heavy_hitters:
        assert total == exact_counts.total()
        assert 0 < exact_counts[page] - estimate <= total / (num_counters + 1)


def test_follow_table_routes_committed_appends_exactly_once(warehouse):
    append_rows(warehouse, BRONZE, [bronze_row(1)])
    route(warehouse)
    with stop_at_commit():
        append_rows(warehouse, BRONZE, [bronze_row(2)])
    append_rows(warehouse, BRONZE, [bronze_row(3)])
    bronze_folders = warehouse.folders(BRONZE)
    job = follow_table(warehouse, BRONZE, routing_job)
    assert column_values(job.drain(warehouse).read(SILVER), "id") == [1, 3]
    assert warehouse.folders(BRONZE) == bronze_folders
    commit_after_drain = warehouse.latest()
    assert job.drain(warehouse).latest() == commit_after_drain


def test_follow_table_resumes_from_last_version_across_compaction(warehouse):
    for row_id in range(5):
        append_rows(warehouse, SILVER, [silver_row(row_id)])
    follow_table(warehouse, SILVER, live_gold_job).drain(warehouse)
    resume_version = warehouse.latest().version
    compact_by_day(warehouse, SILVER)
    append_rows(warehouse, SILVER, [silver_row(5, event_name="Click")])
    with mock.patch.object(
        warehouse, "commit", wraps=warehouse.commit
    ) as read_commit_spy:
        for published in (False, True):
            with stop_at_commit(published=published):
                follow_table(warehouse, SILVER, live_gold_job).drain(warehouse)
        append_rows(warehouse, SILVER, [silver_row(6, event_name="Click")])
        follow_table(warehouse, SILVER, live_gold_job).drain(warehouse)
    assert (
        min(call.args[0] for call in read_commit_spy.call_args_list) == resume_version
    )
    assert column_values(warehouse.read(GOLD), "ctr") == [0.4]


def test_single_row_batch_reads_only_its_gold_and_tally_buckets(
    spark, warehouse, tmp_path
):
    landing = LandingFolder(spark, tmp_path, SILVER)
    job = live_gold_job(landing.stream)
    landing.deliver([silver_row(n, advertiser=str(n)) for n in range(200)])
    job.drain(warehouse)
    initial_folders = {*warehouse.folders(GOLD), *warehouse.folders(GOLD_TALLIES.table)}
    landing.deliver([silver_row(200, advertiser="7", event_name="Click")])
    with mock.patch.object(warehouse, "locate", wraps=warehouse.locate) as locate_spy:
        job.drain(warehouse)
    assert (
        len(initial_folders),
        len(initial_folders & {call.args[0] for call in locate_spy.call_args_list}),
    ) == (2 * NUM_BUCKETS, 2)
    assert len(initial_folders & set(warehouse.folders(GOLD))) == NUM_BUCKETS - 1
    assert column_values(warehouse.read(GOLD), "ctr") == [0] * 199 + [1]


def test_deduplication_state_excludes_payload(spark, warehouse, tmp_path):
    landing = LandingFolder(spark, tmp_path)
    landing.deliver(
        [
            make_message(0, value)
            for value in (make_payload(page_url="x" * 5_000), None, b"")
        ]
        * 3
    )
    assert (
        drop_repeats_job(landing.stream)
        .drain(warehouse, str(tmp_path / "progress"))
        .read(UNIQUE_EVENTS)
        .count()
        == 3
    )
    state_rows = (
        spark.read.format("statestore").load(str(tmp_path / "progress")).collect()
    )
    assert [len(repr(row)) < 300 for row in state_rows] == [True] * 3


def test_service_tolerates_failed_runs_until_consecutive_failure_limit(warehouse):
    transient_errors = [RuntimeError(INJECTED_FAILURE_MESSAGE)] * (
        service.MAX_FAILED_RUNS - 1
    )
    ingest_query = mock.Mock(isActive=True)
    mock_export = mock.Mock(side_effect=[*transient_errors, None])
    mock_route = mock.Mock(
        side_effect=[
            *[None] * service.MAX_FAILED_RUNS,
            *transient_errors,
            ZeroDivisionError,
        ]
    )
    jobs_patch = mock.patch.multiple(
        service, route=mock_route, refresh_incrementally=mock.Mock()
    )
    with jobs_patch, pytest.raises(ZeroDivisionError):
        service.serve(warehouse, ingest_query, after_refresh=mock_export)
    assert (mock_export.call_count, ingest_query.stop.call_count) == (
        service.MAX_FAILED_RUNS,
        1,
    )


def test_service_aligns_runs_to_wall_clock_intervals(warehouse):
    now, runs = [55 * 60.0], []
    ingest_query = mock.Mock()
    type(ingest_query).isActive = property(lambda _: now[0] < 125 * 60)
    ingest_query.awaitTermination = lambda seconds=0: now.append(now.pop() + seconds)
    with mock.patch.multiple(
        service,
        time=mock.Mock(time=lambda: now[0]),
        route=lambda _: runs.append(now[0] // 60),
        refresh_incrementally=lambda _: runs.append("gold"),
    ):
        service.serve(warehouse, ingest_query)
    assert runs == [
        55,
        "gold",
        60,
        "gold",
        70,
        80,
        90,
        100,
        110,
        120,
        "gold",
        130,
        "gold",
    ]


def test_service_compaction_keeps_folder_count_bounded(warehouse):
    now = [0.0]
    folder_counts = []
    ingest_query = mock.Mock()
    type(ingest_query).isActive = property(lambda _: len(folder_counts) < 10)

    def simulate_ingestion(seconds: float = 0) -> None:
        folder_counts.append(len(warehouse.folders(BRONZE) + warehouse.folders(SILVER)))
        append_rows(warehouse, BRONZE, [bronze_row(len(folder_counts))])
        now[0] += seconds

    ingest_query.awaitTermination = simulate_ingestion
    with mock.patch.object(service, "time", mock.Mock(time=lambda: now[0])):
        service.serve(warehouse, ingest_query, compact_every=timedelta(minutes=30))
    assert max(folder_counts) <= 7
    assert column_values(warehouse.read(SILVER), "id") == list(range(1, 12))


def test_subscription_starts_at_earliest_offset_and_prefixes_consumer_settings():
    options = Subscription(
        "one:9092,two:9092",
        group_id="ads",
        client_settings={"security.protocol": "SSL"},
    ).options()
    assert (
        options.items()
        >= {
            "kafka.bootstrap.servers": "one:9092,two:9092",
            "kafka.group.id": "ads",
            "kafka.security.protocol": "SSL",
            "subscribe": "ad_events",
            "startingOffsets": "earliest",
        }.items()
    )
    assert "kafka.group.id" not in Subscription("one:9092").options()


def test_subscribe_converts_kafka_records_to_messages_with_utc_timestamps(spark):
    sent_at = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    kafka_df = spark.createDataFrame(
        [(b"key", b"value", "ad_events", 7, 2**33, sent_at.replace(tzinfo=UTC), 0)],
        "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int",
    )
    mock_spark = mock.Mock()
    subscription = Subscription("one:9092")
    mock_format = mock_spark.readStream.format
    mock_format.return_value.options.return_value.load.return_value = kafka_df
    messages_df = subscribe(mock_spark, subscription)
    assert (
        mock_format.mock_calls
        == mock.call("kafka").options(**subscription.options()).load().call_list()
    )
    assert dict(messages_df.dtypes) == AD_EVENTS.columns
    assert to_sorted_tuples(messages_df) == [
        (2**33, 7, "ad_events", b"key", b"value", sent_at, 0)
    ]
