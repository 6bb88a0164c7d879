"""Test table state after maintenance jobs. Their return values are checked against SQL elsewhere."""

from datetime import datetime
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from adstrata.audits.routing import find_routing_errors
from adstrata.functions.times import timestamp_literal
from adstrata.plans.bronze_upkeep import archive, remove_replays, repair_flags
from adstrata.plans.corrections import purge_spammers, recover, reroute
from adstrata.plans.counters import merge_counters
from adstrata.plans.layers import attach_layer
from adstrata.plans.profiles import USER_PROFILES, merge_profiles
from adstrata.plans.repairs import release, repair_silver
from adstrata.plans.route import route
from adstrata.reports.estimates import rolling_reach, update_daily_sketches
from adstrata.schemas import (
    BRONZE,
    BRONZE_ARCHIVE,
    EVENT_LAYERS,
    INGEST_QUARANTINE,
    ROUTING_QUARANTINE,
    SILVER,
    SILVER_NOK,
)
from adstrata.sources.snapshot import read_table, table_path, create_working_copy
from adstrata.sql import load_statement
from tests.builders import (
    bronze_row,
    make_df,
    make_message,
    make_payload,
    silver_row,
    append_rows,
    write_snapshot,
)
from tests.comparison import assert_matches_sql, column_values, to_sorted_tuples
from tests.faults import stop_at_commit


@pytest.fixture
def stored(spark, awkward_folder):
    return create_working_copy(spark, awkward_folder, *EVENT_LAYERS)


def index_by_id(df) -> dict[int, dict]:
    records = df.toArrow().to_pylist()
    indexed = {record["id"]: record for record in records}
    assert len(indexed) == len(records)
    return indexed


def layers(warehouse) -> list[dict[int, dict]]:
    return [index_by_id(warehouse.read(table)) for table in EVENT_LAYERS]


def exclude_ids(rows: dict, ids) -> dict:
    return {row_id: row for row_id, row in rows.items() if row_id not in ids}


def test_repair_flags_updates_only_processed_column(stored):
    bronze, silver, silver_nok = layers(stored)
    assert not repair_flags(stored).isEmpty()
    expected = {
        row_id: {**row, "processed": row_id in silver or row_id in silver_nok}
        for row_id, row in bronze.items()
    }
    assert layers(stored) == [expected, silver, silver_nok]
    assert repair_flags(stored).isEmpty()


def test_remove_replays_deduplicates_bronze(stored):
    bronze = index_by_id(stored.read(BRONZE))
    replays = index_by_id(remove_replays(stored))
    assert replays
    assert index_by_id(stored.read(BRONZE)) == exclude_ids(bronze, replays)
    assert remove_replays(stored).isEmpty()


def test_recovered_rows_move_to_silver_exactly_once(stored):
    bronze, silver, silver_nok = layers(stored)
    with stop_at_commit():
        recover(stored)
    recovered = index_by_id(SILVER.conform(recover(stored)))
    assert recovered
    assert layers(stored) == [
        bronze,
        silver | recovered,
        exclude_ids(silver_nok, recovered),
    ]


def test_rerouted_rows_are_upserted_into_silver_nok(stored):
    bronze, silver, silver_nok = layers(stored)
    rerouted = index_by_id(SILVER.conform(reroute(stored)))
    assert rerouted.keys() & silver_nok.keys()
    assert layers(stored) == [
        bronze,
        exclude_ids(silver, rerouted),
        silver_nok | rerouted,
    ]
    assert reroute(stored).isEmpty()


def test_retried_purge_deletes_same_users_from_all_layers(stored):
    before = layers(stored)
    with stop_at_commit():
        purge_spammers(stored)
    spammer_ids = {row["user_id"] for row in purge_spammers(stored).collect()}
    assert spammer_ids
    assert layers(stored) == [
        {k: row for k, row in rows.items() if row["user_id"] not in spammer_ids}
        for rows in before
    ]
    assert purge_spammers(stored).isEmpty()


def test_archive_stores_each_row_once_partitioned_by_date(stored):
    with stop_at_commit():
        archive(stored)
    archive(stored)
    route(stored)
    initially_archived = index_by_id(stored.read(BRONZE_ARCHIVE))
    all_rows = index_by_id(stored.read(BRONZE)) | initially_archived
    archive(stored)
    archived = index_by_id(stored.read(BRONZE_ARCHIVE))
    assert len(archived) > len(initially_archived) > 0
    assert (
        index_by_id(stored.read(BRONZE).union(stored.read(BRONZE_ARCHIVE))) == all_rows
    )
    expected_partitions = sorted(
        {f"date={row['ingestion_time'].date()}" for row in archived.values()}
    )
    assert (
        sorted(folder.rpartition("/")[2] for folder in stored.folders(BRONZE_ARCHIVE))
        == expected_partitions
    )

    after_archive = stored.latest()
    archive(stored)
    assert stored.latest() == after_archive


def test_merge_counters_is_idempotent_per_increment(spark, warehouse):
    def make_events_df(*advertisers):
        return make_df(
            spark, SILVER, [silver_row(0, advertiser=name) for name in advertisers]
        )

    merge_counters(warehouse, make_events_df("Acme", None), increment_number=1)
    for _ in range(2):
        merged_df = merge_counters(
            warehouse, make_events_df(None, "Bolt"), increment_number=2
        )
        rows = to_sorted_tuples(
            merged_df.select(
                "advertiser", "impression_count", "male_count", "merge_action"
            )
        )
        assert rows == [
            ("Acme", 1, 0, "kept"),
            ("Bolt", 1, 0, "inserted"),
            (None, 2, 0, "updated"),
        ]


def test_profile_history_is_independent_of_batch_boundaries(
    spark, warehouse, awkward_folder, small_slices
):
    silver_df = read_table(spark, awkward_folder, SILVER)
    cleaning_time = F.col("cleaning_time")
    boundaries = [
        datetime.min,
        datetime(2025, 3, 9, 3),
        datetime(2025, 3, 17),
        datetime(2025, 3, 17),
        datetime.max,
    ]
    for start, end in pairwise(boundaries):
        with warehouse.transaction() as tx:
            tx.append(
                SILVER,
                silver_df.filter(
                    (cleaning_time >= timestamp_literal(start))
                    & (cleaning_time < timestamp_literal(end))
                ),
            )
        history_df = merge_profiles(warehouse)
    assert_matches_sql(
        history_df, load_statement("user_profile_history"), awkward_folder
    )


def test_merge_profiles_rewrites_closed_versions_only_for_late_arriving_rows(warehouse):
    def merge_locations(*updates: tuple[int, str]) -> list[str]:
        append_rows(
            warehouse,
            SILVER,
            [
                silver_row(day, location=location, cleaning_time=datetime(2025, 3, day))
                for day, location in updates
            ],
        )
        return [
            row["location"]
            for row in merge_profiles(warehouse).orderBy("version_number").collect()
        ]

    merge_locations((1, "a"), (2, "b"))
    closed_folder, current_folder = warehouse.folders(USER_PROFILES)
    assert merge_locations((3, "c"), (9, "c")) == ["a", "b", "c"]
    assert closed_folder in warehouse.folders(USER_PROFILES)
    assert current_folder not in warehouse.folders(USER_PROFILES)
    assert merge_locations((5, "d")) == ["a", "b", "c", "d", "c"]


def test_incremental_profiles_and_sketches_match_full_rebuild_after_each_change(
    spark, warehouse, tmp_path
):
    def make_dated_row(day: int, row_id: int, **overrides) -> dict:
        return silver_row(row_id, cleaning_time=datetime(2025, 3, day), **overrides)

    def refresh_derived_tables(target_warehouse) -> list:
        return [
            to_sorted_tuples(merge_profiles(target_warehouse)),
            to_sorted_tuples(rolling_reach(update_daily_sketches(target_warehouse))),
        ]

    backfill_path = table_path(
        write_snapshot(tmp_path, silver=[make_dated_row(1, -1, location="Before")]),
        SILVER,
    )
    spam_batch = [
        make_dated_row(4, 900, user_id=7),
        make_dated_row(4, 901),
        *(make_dated_row(4, 902 + n, user_id=7, event_name="Click") for n in range(5)),
    ]
    append_rows(
        warehouse,
        SILVER,
        [make_dated_row(2 + n % 9, n, user_id=100 + n % 300) for n in range(600)]
        + [make_dated_row(2, 800), make_dated_row(9, 801)],
    )
    append_rows(
        warehouse,
        SILVER_NOK,
        [
            make_dated_row(
                5, 802, gender="unknown", location="Elsewhere-XB", advertiser="Bolt"
            )
        ],
    )
    changes = [
        lambda: append_rows(warehouse, SILVER, spam_batch),
        lambda: recover(warehouse),
        lambda: purge_spammers(warehouse),
        lambda: attach_layer(warehouse, SILVER, backfill_path),
        lambda: append_rows(
            warehouse,
            SILVER,
            [silver_row(990, location="Future", cleaning_time=datetime(2099, 1, 1))],
        ),
        lambda: append_rows(
            warehouse,
            SILVER,
            [
                make_dated_row(20, 991, location="Later"),
                make_dated_row(20, 992, user_id=100, location="Moved"),
            ],
        ),
    ]
    previous = [None, None]
    for apply_change in changes:
        apply_change()
        fresh_warehouse = create_working_copy(spark, warehouse.root.path, SILVER)
        incremental = refresh_derived_tables(warehouse)
        rebuilt = refresh_derived_tables(fresh_warehouse)
        assert incremental == rebuilt
        assert incremental[0] != previous[0] and incremental[1] != previous[1]
        previous = incremental


def test_repair_silver_is_atomic_and_idempotent(stored):
    before = layers(stored)
    with stop_at_commit():
        repair_silver(stored)
    assert layers(stored) == before
    repairs = to_sorted_tuples(
        repair_silver(stored).select("target_table", "id", "repair_action")
    )
    assert {action for *_, action in repairs} == {"inserted", "updated", "deleted"}
    for table, old_rows, new_rows in zip(
        EVENT_LAYERS, before, layers(stored), strict=True
    ):
        actions = {
            row_id: action
            for table_name, row_id, action in repairs
            if table_name == table.name
        }
        assert exclude_ids(new_rows, actions) == exclude_ids(old_rows, actions)
        assert all(
            new_rows[row_id]["cleaning_time"] == old_rows[row_id]["cleaning_time"]
            for row_id in actions
            if actions[row_id] == "updated"
        )
    errors_df = find_routing_errors(*map(stored.read, EVENT_LAYERS))
    assert (
        index_by_id(errors_df).keys()
        <= index_by_id(stored.read(ROUTING_QUARANTINE)).keys()
    )
    after_repair = stored.latest()
    assert repair_silver(stored).isEmpty()
    assert stored.latest() == after_repair


def test_released_messages_move_to_bronze_once_and_others_stay_quarantined(warehouse):
    urls = ["/a?" + "q" * 300, "/a?" + "q" * 300, "/b" * 200 + "#f"]
    append_rows(warehouse, BRONZE, [bronze_row(5, page_url="/old")])
    append_rows(
        warehouse,
        INGEST_QUARANTINE,
        [
            make_message(n // 2, make_payload(page_url=url))
            for n, url in enumerate(urls)
        ],
    )
    with stop_at_commit():
        release(warehouse)
    assert column_values(release(warehouse), "released") == [False, True, True]
    assert column_values(release(warehouse), "released") == [False]
    pending_df = warehouse.read(BRONZE).filter("NOT processed")
    assert to_sorted_tuples(pending_df.select("id", "page_url")) == [
        (5, "/old"),
        (6, "/a"),
        (7, "/a"),
    ]
    assert column_values(warehouse.read(INGEST_QUARANTINE), "msg_value") == [
        make_payload(page_url=urls[2])
    ]


def test_row_reprocessed_after_flag_repair_is_quarantined_once(warehouse):
    append_rows(warehouse, BRONZE, [bronze_row(1, region="r" * 255)])
    route(warehouse)
    assert to_sorted_tuples(repair_flags(warehouse)) == [(1, True, False)]
    route(warehouse)
    assert warehouse.read(ROUTING_QUARANTINE).count() == 1
