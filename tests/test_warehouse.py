import os
import shutil
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from adstrata.plans.housekeeping import compact, compact_by_day, find_unused_folders
from adstrata.plans.layers import create_layers
from adstrata.schemas import BRONZE, LAYERS, SILVER, Table
from adstrata.session import get_shared_folder
from adstrata.sources.snapshot import read_table, create_working_copy
from adstrata.sources.warehouse import ConflictError, Warehouse
from tests.builders import bronze_row, make_df, append_rows, write_snapshot
from tests.comparison import column_values, to_sorted_tuples
from tests.effort import measured
from tests.faults import stop_at_commit

NOTES = Table("notes", {"key": "string", "value": "int"})


def make_notes_df(spark, **values):
    return make_df(
        spark, NOTES, [{"key": key, "value": value} for key, value in values.items()]
    )


def read_file_ids_by_day(warehouse) -> dict[int | None, list[list[int]]]:
    """Return each bronze file's row ids in storage order, grouped by ingestion day of the month."""
    bronze_df = warehouse.read_folders(
        BRONZE, warehouse.folders(BRONZE), "_metadata.file_name", "_metadata.row_index"
    )
    files_by_day = defaultdict(lambda: defaultdict(list))
    for row in bronze_df.orderBy("file_name", "row_index").collect():
        files_by_day[row["ingestion_time"] and row["ingestion_time"].day][
            row["file_name"]
        ].append(row["id"])
    return {
        day: list(ids_by_file.values()) for day, ids_by_file in files_by_day.items()
    }


def make_rows_for_day(day: int | None, ids) -> list[dict]:
    return [
        bronze_row(row_id, ingestion_time=day and datetime(2025, 3, day))
        for row_id in ids
    ]


def test_create_layers_is_idempotent_and_uses_declared_schemas(warehouse):
    append_rows(warehouse, BRONZE, [bronze_row(1)])
    create_layers(warehouse)
    commit_after_create = warehouse.latest()
    create_layers(warehouse)
    assert warehouse.latest() == commit_after_create
    assert [len(commit_after_create.columns[table.name]) for table in LAYERS] == [
        12,
        11,
        11,
        13,
    ]
    assert [dict(warehouse.read(table).dtypes) for table in LAYERS] == [
        table.columns for table in LAYERS
    ]
    assert column_values(warehouse.read(BRONZE), "id") == [1]


def test_create_table_rejects_schema_mismatch(warehouse):
    create_layers(warehouse)
    with pytest.raises(
        ValueError, match="other columns"
    ), warehouse.transaction() as tx:
        tx.create(Table(BRONZE.name, SILVER.columns))


def test_changes_are_visible_outside_transaction_only_after_commit(spark, warehouse):
    with warehouse.transaction() as tx:
        tx.append(NOTES, make_notes_df(spark, a=1))
        assert tx.read(NOTES).count() == 1
        assert warehouse.read(NOTES).count() == 0
    previous_version_df = warehouse.read(NOTES)
    with pytest.raises(ZeroDivisionError), warehouse.transaction() as tx:
        tx.replace(NOTES, make_notes_df(spark, b=2))
        raise ZeroDivisionError
    assert to_sorted_tuples(warehouse.read(NOTES)) == [("a", 1)]
    with warehouse.transaction() as tx:
        tx.replace(NOTES, make_notes_df(spark, c=3))
    assert (
        to_sorted_tuples(previous_version_df),
        to_sorted_tuples(warehouse.read(NOTES)),
    ) == ([("a", 1)], [("c", 3)])


def test_upsert_rewrites_only_affected_folders(spark, warehouse):
    append_rows(warehouse, NOTES, [{"key": "a", "value": 1}])
    append_rows(warehouse, NOTES, [{"key": "b", "value": 2}, {"key": None, "value": 3}])
    unaffected_folder, affected_folder = warehouse.folders(NOTES)
    with warehouse.transaction() as tx:
        tx.upsert(
            NOTES,
            make_df(
                spark, NOTES, [{"key": None, "value": 4}, {"key": "c", "value": 5}]
            ),
            ["key"],
        )
    assert dict(to_sorted_tuples(warehouse.read(NOTES))) == {
        "a": 1,
        "b": 2,
        "c": 5,
        None: 4,
    }
    assert unaffected_folder in warehouse.folders(NOTES)
    assert affected_folder not in warehouse.folders(NOTES)


def test_concurrent_append_and_upsert_do_not_conflict(spark, warehouse):
    append_rows(warehouse, NOTES, [{"key": "a", "value": 1}])
    with warehouse.transaction() as tx:
        tx.upsert(NOTES, make_notes_df(spark, a=2), ["key"])
        append_rows(warehouse, NOTES, [{"key": "b", "value": 3}])
    assert to_sorted_tuples(warehouse.read(NOTES)) == [("a", 2), ("b", 3)]


def test_concurrent_upserts_conflict_on_second_commit(spark, warehouse):
    append_rows(warehouse, NOTES, [{"key": "a", "value": 1}])
    with pytest.raises(ConflictError), warehouse.transaction() as slow_tx:
        slow_tx.upsert(NOTES, make_notes_df(spark, a=2), ["key"])
        with warehouse.transaction() as fast_tx:
            fast_tx.upsert(NOTES, make_notes_df(spark, a=3), ["key"])
    assert to_sorted_tuples(warehouse.read(NOTES)) == [("a", 3)]


def test_concurrent_updates_to_same_progress_marker_conflict(warehouse):
    with pytest.raises(ConflictError), warehouse.transaction() as slow_tx:
        slow_tx.marks["position"] = 1
        with warehouse.transaction() as fast_tx:
            fast_tx.marks["position"] = 1


def test_concurrent_writers_do_not_lose_commits(spark, warehouse):
    def commit(writer_id: int) -> None:
        with Warehouse(spark, warehouse.root.path).transaction() as tx:
            tx.marks[str(writer_id)] = writer_id

    with ThreadPoolExecutor(8) as pool:
        list(pool.map(commit, range(24)))
    assert warehouse.latest().version == 24
    assert sorted(warehouse.latest().marks.values()) == list(range(24))


def test_working_copy_does_not_modify_source(spark, tmp_path):
    folder = write_snapshot(
        tmp_path / "snap shot 100%", bronze=[bronze_row(1), bronze_row(2)]
    )
    original_contents = {path: path.read_bytes() for path in Path(folder).iterdir()}
    working_copy = create_working_copy(spark, folder, BRONZE)
    with working_copy.transaction() as tx:
        assert column_values(tx.delete(BRONZE, spark.range(1, 2)), "id") == [1]
    assert column_values(working_copy.read(BRONZE), "id") == [2]
    assert {
        path: path.read_bytes() for path in Path(folder).iterdir()
    } == original_contents


def test_copied_warehouse_is_readable_as_snapshot(spark, warehouse, tmp_path):
    create_layers(warehouse)
    append_rows(warehouse, BRONZE, [bronze_row(1)])
    copy_path = str(
        shutil.copytree(
            warehouse.root.path.removeprefix("file:"), tmp_path / "elsewhere"
        )
    )
    assert column_values(read_table(spark, copy_path, BRONZE), "id") == [1]
    assert (
        "elsewhere"
        in read_table(spark, copy_path, BRONZE).select(F.input_file_name()).first()[0]
    )
    assert read_table(spark, copy_path, SILVER).collect() == []


def test_compaction_preserves_rows_and_leaves_replaced_folders_unused(warehouse):
    for row_id in (3, 1, 2):
        append_rows(warehouse, BRONZE, [bronze_row(row_id)])
    expected_rows = to_sorted_tuples(warehouse.read(BRONZE))
    replaced_folders = warehouse.folders(BRONZE)
    compact(warehouse, BRONZE)
    assert to_sorted_tuples(warehouse.read(BRONZE)) == expected_rows
    assert len(warehouse.read(BRONZE).inputFiles()) == 1
    assert warehouse.latest().appended == {}
    assert find_unused_folders(warehouse) == sorted(
        map(warehouse.locate, replaced_folders)
    )


def test_compaction_by_day_preserves_rows_and_skips_compacted_days(warehouse):
    def append(row_id: int, day: int | None) -> None:
        append_rows(
            warehouse,
            BRONZE,
            [bronze_row(row_id, ingestion_time=day and datetime(2025, 3, day))],
        )

    for row_id, day in enumerate([1, 2, None, 1, 2, None]):
        append(row_id, day)
    expected_rows = to_sorted_tuples(warehouse.read(BRONZE))
    with stop_at_commit():
        compact_by_day(warehouse, BRONZE)
    compact_by_day(warehouse, BRONZE)
    first_day_folder, *other_folders = warehouse.folders(BRONZE)
    assert (
        to_sorted_tuples(warehouse.read(BRONZE)),
        len(warehouse.read(BRONZE).inputFiles()),
    ) == (expected_rows, 3)

    append(6, 2)
    append(7, None)
    concurrent_row_ids = [8]
    original_size_fn = warehouse.size

    def get_size_with_concurrent_append(folder: str) -> int:
        if concurrent_row_ids:
            append(concurrent_row_ids.pop(), 1)
        return original_size_fn(folder)

    with mock.patch.object(warehouse, "size", get_size_with_concurrent_append):
        compact_by_day(warehouse, BRONZE)
    assert column_values(warehouse.read(BRONZE), "id") == list(range(9))
    assert set(warehouse.folders(BRONZE)) & {first_day_folder, *other_folders} == {
        first_day_folder
    }
    assert len(warehouse.folders(BRONZE)) == 4


def test_folder_is_reported_unused_only_after_retention_period(spark, warehouse):
    def backdate_files() -> None:
        for path in Path(warehouse.root.path.removeprefix("file:")).rglob("*"):
            os.utime(path, (1, 1))

    partitioned_table = Table("by_key", NOTES.columns, folder_per=("label", "key"))
    retention = timedelta(days=1)
    append_rows(warehouse, partitioned_table, [{"key": "a"}, {"key": "b"}])
    removed_folder, _ = warehouse.folders(partitioned_table)
    backdate_files()
    with warehouse.transaction() as tx:
        tx.withdraw_folders(partitioned_table, [removed_folder])
    with warehouse.transaction() as open_tx:
        open_tx.append(partitioned_table, make_notes_df(spark, c=1))
        assert find_unused_folders(warehouse, retention) == []
    backdate_files()
    assert find_unused_folders(warehouse, retention) == [
        warehouse.locate(removed_folder)
    ]


def test_compaction_uses_one_task_per_small_day_and_splits_large_day_by_id_range(
    warehouse,
):
    days = [1, 3, None] * 100 + [2] * 3_000
    rows = [
        bronze_row(-index, ingestion_time=day and datetime(2025, 3, day))
        for index, day in enumerate(days)
    ]
    append_rows(warehouse, BRONZE, rows)
    expected_rows = to_sorted_tuples(warehouse.read(BRONZE))
    compact_by_day(
        warehouse,
        BRONZE,
        file_bytes=sum(map(warehouse.size, warehouse.folders(BRONZE))) // 3,
    )
    assert to_sorted_tuples(warehouse.read(BRONZE)) == expected_rows

    bronze_df = warehouse.read_folders(
        BRONZE, warehouse.folders(BRONZE), "_metadata.file_name", "_metadata.row_index"
    )
    # The part number in a file name identifies the task that wrote the file.
    layout_df = bronze_df.selectExpr(
        "split(file_name, '-')[1] AS task",
        "day(ingestion_time) AS day",
        "row_index",
        "id",
    )
    ids_by_task_and_day = defaultdict(list)
    for task, day, _, row_id in layout_df.orderBy("task", "row_index").collect():
        ids_by_task_and_day[task, day].append(row_id)
    assert Counter(day for _, day in ids_by_task_and_day) == {1: 1, 2: 3, 3: 1, None: 1}
    assert len({task for task, _ in ids_by_task_and_day}) == len(ids_by_task_and_day)
    for target_day in set(days):
        ids = [
            row_id
            for (_, day), file_ids in ids_by_task_and_day.items()
            if day == target_day
            for row_id in file_ids
        ]
        assert ids == sorted(ids)


def test_compaction_merges_appends_for_small_and_large_days_without_shuffling_data(
    spark, warehouse
):
    for day, first_id in [(2, 300), (1, 0), (2, 100), (2, 400), (None, 500), (2, 200)]:
        append_rows(
            warehouse,
            BRONZE,
            make_rows_for_day(day, reversed(range(first_id, first_id + 100))),
        )
    with measured(spark) as metrics:
        compact_by_day(
            warehouse,
            BRONZE,
            file_bytes=sum(map(warehouse.size, warehouse.folders(BRONZE))) // 2,
        )
    assert read_file_ids_by_day(warehouse) == {
        1: [list(range(100))],
        2: [list(range(100, 300)), list(range(300, 500))],
        None: [list(range(500, 600))],
    }
    assert (
        len(
            {
                Path(file).name.split("-")[1]
                for file in warehouse.read(BRONZE).inputFiles()
            }
        )
        == 4
    )
    assert metrics.rows_shuffled <= 2 * 6
    assert metrics.rows_read == 2 * 600


@pytest.mark.parametrize("files_per_write", [1, 32])
def test_compaction_preserves_nulls_and_duplicates_when_folders_span_days(
    spark, tmp_path, monkeypatch, files_per_write
):
    monkeypatch.setattr("adstrata.plans.housekeeping._FILES_PER_WRITE", files_per_write)
    warehouse = Warehouse(spark, str(tmp_path / "é + 100%20"))
    append_rows(warehouse, BRONZE, make_rows_for_day(1, [7, 7, None]))
    append_rows(
        warehouse, BRONZE, make_rows_for_day(1, [7]) + make_rows_for_day(2, [-1])
    )
    append_rows(
        warehouse,
        BRONZE,
        make_rows_for_day(2, [3])
        + make_rows_for_day(3, [4])
        + make_rows_for_day(4, [5]),
    )
    append_rows(warehouse, BRONZE, [{}])
    expected_rows = Counter(warehouse.read(BRONZE).collect())
    compact_by_day(warehouse, BRONZE)
    assert Counter(warehouse.read(BRONZE).collect()) == expected_rows
    assert read_file_ids_by_day(warehouse) == {
        1: [[None, 7, 7, 7]],
        2: [[-1, 3]],
        3: [[4]],
        4: [[5]],
        None: [[None]],
    }
    assert len(warehouse.folders(BRONZE)) == 5


def test_compaction_drops_empty_folder(spark, warehouse):
    BRONZE.empty(spark).write.parquet(warehouse.locate("bronze/empty"))
    with warehouse.transaction() as tx:
        tx.append_folders(BRONZE, ["bronze/empty"])
    compact_by_day(warehouse, BRONZE)
    assert warehouse.folders(BRONZE) == []


def test_compaction_distributes_skewed_key_across_files(warehouse):
    for _ in range(2):
        append_rows(warehouse, NOTES, [{"key": "hot", "value": 0}] * 3_000)
    with mock.patch(
        "adstrata.plans.housekeeping.FILE_BYTES",
        sum(map(warehouse.size, warehouse.folders(NOTES))) / 4,
    ):
        compact(warehouse, NOTES)
    rows_per_file = column_values(
        warehouse.read(NOTES).groupBy("_metadata.file_path").count(), "count"
    )
    assert rows_per_file == pytest.approx([1_500] * 4, rel=0.5)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_must_be_configured_on_cluster(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_spark)
    mock_spark.conf.get.return_value = "hdfs:///shared/"
    assert get_shared_folder(mock_spark) == "hdfs:///shared"
