"""Test the data written by loading, routing and refreshing, including crash recovery and idempotency."""

import os
import shutil
from collections import Counter
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from adstrata.plans.housekeeping import compact
from adstrata.plans.layers import (
    LAST_ID,
    LAST_ROUTED_ID,
    attach_layer,
    get_last_id,
    try_attach_layer,
)
from adstrata.plans.route import append_routed, route
from adstrata.schemas import (
    BRONZE,
    BRONZE_ARCHIVE,
    ROUTING_QUARANTINE,
    SILVER,
    SILVER_NOK,
)
from adstrata.session import get_shared_folder
from adstrata.sources.snapshot import read_table, table_path
from adstrata.sources.warehouse import ConflictError, Transaction
from tests.builders import (
    DEFAULT_TIME,
    bronze_row,
    silver_row,
    append_rows,
    write_snapshot,
)
from tests.comparison import column_values, to_sorted_tuples
from tests.effort import measured
from tests.faults import stop_at_commit


def write_silver_export(folder: Path, ids) -> str:
    return table_path(write_snapshot(folder, silver=list(map(silver_row, ids))), SILVER)


def test_attach_scans_only_new_export_and_skips_lower_ids(spark, warehouse, tmp_path):
    with measured(spark) as first_metrics:
        attach_layer(
            warehouse, SILVER, write_silver_export(tmp_path / "older", range(1_000))
        )
    with measured(spark) as second_metrics:
        attach_layer(
            warehouse,
            SILVER,
            write_silver_export(tmp_path / "newer", range(1_000, 1_010)),
        )
    assert (first_metrics.rows_read, second_metrics.rows_read) == (2 * 1_000, 3 * 10)
    assert [warehouse.latest().marks[name] for name in (LAST_ID, LAST_ROUTED_ID)] == [
        1_009,
        1_009,
    ]


def test_attach_counts_one_conflict_per_duplicate_or_existing_id(warehouse, tmp_path):
    def try_attach_ids(*ids: int | None):
        return try_attach_layer(
            warehouse, SILVER, [write_silver_export(tmp_path / str(len(ids)), ids)]
        )

    append_rows(warehouse, SILVER, list(map(silver_row, [-5, 2, 4, 4, 6, 6])))
    assert try_attach_ids(-9, -5, 1, 1, 2, 2, 3, 6, 7) == (9, 4, -5)
    with pytest.raises(ValueError, match="no id"):
        try_attach_ids(8, None, None)
    assert try_attach_ids() == (0, 0, None)
    assert try_attach_ids(3, 5) == (2, 0, None)
    assert sorted(column_values(warehouse.read(SILVER), "id")) == [
        -5,
        2,
        3,
        4,
        4,
        5,
        6,
        6,
    ]


def test_attach_advances_high_water_marks_to_cover_untracked_ids(warehouse, tmp_path):
    attach_layer(warehouse, SILVER, write_silver_export(tmp_path / "first", [-3]))
    assert [warehouse.latest().marks[name] for name in (LAST_ID, LAST_ROUTED_ID)] == [
        0,
        -3,
    ]
    append_rows(warehouse, SILVER_NOK, [silver_row(40)])
    append_rows(warehouse, BRONZE_ARCHIVE, [bronze_row(50)])
    attach_layer(warehouse, SILVER, write_silver_export(tmp_path / "second", [7]))
    assert [warehouse.latest().marks[name] for name in (LAST_ID, LAST_ROUTED_ID)] == [
        50,
        40,
    ]


def test_routing_applies_quality_rule_and_formats_location_per_target(warehouse):
    cases = [
        ({}, "silver", "Northshire - XA"),
        ({"gender": "unknown"}, "silver_nok", "Northshire-XA"),
        ({"region": "undefined"}, "silver_nok", "undefined-XA"),
        ({"income": "unknown", "gender": None}, "silver_nok", "Northshire-XA"),
        ({"gender": None, "income": None}, "silver", "Northshire - XA"),
        ({"gender": "Unknown", "income": "unknown "}, "silver", "Northshire - XA"),
        ({"region": ""}, "silver", " - XA"),
        ({"country": None}, "silver", None),
    ]
    append_rows(
        warehouse,
        BRONZE,
        [
            bronze_row(row_id, **overrides)
            for row_id, (overrides, *_) in enumerate(cases)
        ],
    )
    routed_df = route(warehouse)
    assert to_sorted_tuples(routed_df.select("id", "target_table", "location")) == [
        (n, *case[1:]) for n, case in enumerate(cases)
    ]
    assert len(set(column_values(routed_df, "cleaning_time"))) == 1


def test_routing_marks_all_pending_rows_processed_but_inserts_only_new_ids(warehouse):
    append_rows(warehouse, BRONZE, [bronze_row(1, processed=True)])
    processed_folder = warehouse.folders(BRONZE)[0]
    new_rows = [
        bronze_row(2),
        bronze_row(3),
        bronze_row(4, region="r" * 251),
        bronze_row(5, processed=None),
    ]
    append_rows(warehouse, BRONZE, new_rows)
    append_rows(warehouse, SILVER_NOK, [silver_row(3)])
    with stop_at_commit():
        route(warehouse)
    assert warehouse.read(SILVER).isEmpty()
    assert column_values(warehouse.read(BRONZE).filter("processed"), "id") == [1]

    assert column_values(route(warehouse), "id") == [2]
    processed_by_id = dict(
        to_sorted_tuples(warehouse.read(BRONZE).select("id", "processed"))
    )
    assert processed_by_id == {1: True, 2: True, 3: True, 4: True, 5: None}
    assert to_sorted_tuples(
        warehouse.read(SILVER_NOK).select("id", "cleaning_time")
    ) == [(3, DEFAULT_TIME)]
    assert to_sorted_tuples(
        warehouse.read(ROUTING_QUARANTINE).select("id", "target_table")
    ) == [(4, "silver")]
    assert processed_folder in warehouse.folders(BRONZE)

    after_first_run = warehouse.latest()
    assert route(warehouse).isEmpty()
    assert warehouse.latest() == after_first_run


def test_routed_files_match_schema_and_quarantine_records_target_table(warehouse):
    cases = [
        {},
        {"gender": "unknown"},
        {"region": "r" * 251},
        {"gender": "unknown", "region": "r" * 253},
    ]
    append_rows(
        warehouse,
        BRONZE,
        [bronze_row(row_id, **overrides) for row_id, overrides in enumerate(cases)],
    )
    route(warehouse)
    for row_id, table in enumerate([SILVER, SILVER_NOK]):
        (folder,) = warehouse.folders(table)
        arrow_table = pq.read_table(
            warehouse.locate(folder).removeprefix("file:"), partitioning=None
        )
        assert (arrow_table.column_names, arrow_table["id"].to_pylist()) == (
            list(table.columns),
            [row_id],
        )
    assert to_sorted_tuples(
        warehouse.read(ROUTING_QUARANTINE).select("id", "target_table")
    ) == [(2, "silver"), (3, "silver_nok")]


def test_routing_skips_history_scan_for_new_ids_but_deduplicates_old_ids(
    warehouse, tmp_path
):
    for row_id in (1, 5):
        append_rows(warehouse, BRONZE, [bronze_row(row_id)])
        route(warehouse)
    existing_folders = {*warehouse.folders(BRONZE), *warehouse.folders(SILVER)}
    append_rows(warehouse, BRONZE, [bronze_row(6)])
    with mock.patch.object(warehouse, "locate", wraps=warehouse.locate) as locate_spy:
        assert column_values(route(warehouse), "id") == [6]
    assert existing_folders.isdisjoint(
        call.args[0] for call in locate_spy.call_args_list
    )

    append_rows(warehouse, BRONZE, [bronze_row(6)])
    assert route(warehouse).isEmpty()
    attach_layer(
        warehouse,
        SILVER_NOK,
        table_path(write_snapshot(tmp_path, silver_nok=[silver_row(8)]), SILVER_NOK),
    )
    append_rows(warehouse, BRONZE, [bronze_row(7), bronze_row(8)])
    assert column_values(route(warehouse), "id") == [7]


def test_get_last_id_scans_other_tables_only_above_max_bronze_id(spark, warehouse):
    assert get_last_id(Transaction(warehouse, warehouse.latest())) == 0
    append_rows(warehouse, SILVER, list(map(silver_row, range(-1_010, -10))))
    assert get_last_id(Transaction(warehouse, warehouse.latest())) == -11
    append_rows(warehouse, BRONZE, [bronze_row(-10), bronze_row(None)])
    append_rows(warehouse, BRONZE_ARCHIVE, [bronze_row(-7)])
    with measured(spark) as metrics:
        assert get_last_id(Transaction(warehouse, warehouse.latest())) == -7
    assert metrics.rows_read == 3


def test_routing_after_outage_skips_old_silver_and_looks_up_only_old_ids(
    spark, warehouse
):
    append_rows(warehouse, SILVER, list(map(silver_row, range(10_000))))
    append_rows(warehouse, SILVER, [silver_row(10_001)])
    append_rows(warehouse, BRONZE, [bronze_row(10_000), bronze_row(10_001)])
    append_rows(warehouse, BRONZE, list(map(bronze_row, range(20_000, 30_000))))
    with measured(spark) as metrics:
        routed_df = route(warehouse)
    assert set(column_values(routed_df, "id")) == {10_000, *range(20_000, 30_000)}
    # The new rows are scanned three times: to find them, route them and mark them as processed.
    assert metrics.rows_read < 4 * 10_000
    assert warehouse.latest().marks[LAST_ROUTED_ID] == 29_999


@pytest.mark.parametrize(
    ("routed_id", "last_routed"), [(-9, 6), (-2, 6), (4, 6), (6, 6), (9, 9)]
)
def test_routing_preserves_null_and_duplicate_ids_unless_already_routed(
    warehouse, routed_id, last_routed
):
    append_rows(warehouse, SILVER_NOK, [silver_row(routed_id)])
    id_batches = [[None], [4, 4, None], [6, -2]]
    for ids in id_batches:
        append_rows(warehouse, BRONZE, list(map(bronze_row, ids)))
    append_rows(warehouse, BRONZE, [bronze_row(50, processed=None)])
    id_counts = Counter(row["id"] for row in route(warehouse).collect())
    assert id_counts == Counter(
        row_id for ids in id_batches for row_id in ids if row_id != routed_id
    )
    assert warehouse.latest().marks[LAST_ROUTED_ID] == last_routed
    assert warehouse.read(BRONZE).filter("NOT processed").isEmpty()


def test_routing_cleans_up_temporary_files(spark, warehouse):
    append_rows(warehouse, SILVER, [silver_row(5)])
    append_rows(warehouse, BRONZE, [bronze_row(4), bronze_row(5)])
    temp_folder = Path(urlparse(get_shared_folder(spark)).path)
    paths_before = set(temp_folder.glob("adstrata/*"))
    assert column_values(route(warehouse), "id") == [4]
    assert set(temp_folder.glob("adstrata/*")) == paths_before


def test_concurrent_routing_runs_cannot_insert_the_same_row(warehouse):
    append_rows(warehouse, BRONZE, [bronze_row(1)])
    with pytest.raises(ConflictError), warehouse.transaction() as stale_tx:
        append_routed(stale_tx, stale_tx.read(BRONZE))
        route(warehouse)
    assert column_values(warehouse.read(SILVER), "id") == [1]
