import pytest

from adstrata.schemas import Table
from adstrata.streaming import changelog
from tests.builders import make_df
from tests.comparison import to_sorted_tuples

NOTES = Table("notes", {"key": "string", "value": "int"})


@pytest.mark.parametrize("refold", [False, True])
def test_compaction_preserves_results_and_recompacts_only_on_request(
    spark, warehouse, monkeypatch, refold
):
    monkeypatch.setattr(changelog, "FOLD_AFTER", 2)
    log, expected, first_folders = changelog.ChangeLog(NOTES, ["key"], refold), {}, []
    for batch_id, (upserted_keys, retracted_keys) in enumerate(
        [("abc", ""), ("b", "b"), ("d", "a"), ("b", ""), ("e", "")]
    ):
        change_dfs = [
            make_df(spark, NOTES, [{"key": key, "value": batch_id} for key in keys])
            for keys in (upserted_keys, retracted_keys)
        ]
        with warehouse.transaction() as tx:
            log.record(tx, *change_dfs)
        expected = {
            key: value for key, value in expected.items() if key not in retracted_keys
        }
        expected |= dict.fromkeys(upserted_keys, batch_id)
        assert dict(to_sorted_tuples(log.current(warehouse))) == expected
        first_folders.append(warehouse.folders(log.table)[0])
    assert first_folders[1] != first_folders[2]
    assert (first_folders[2] != first_folders[4]) == refold
    assert len(warehouse.folders(log.table)) == (2 if refold else 3)
