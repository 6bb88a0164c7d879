import threading
from pathlib import Path
from urllib.parse import urlparse

import pytest

from adstrata.session import (
    materialize,
    materialized,
    get_shared_folder,
    run_concurrently,
    with_settings,
)


def test_with_settings_does_not_modify_original_session(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.adaptive.enabled": "false",
    }
    (df,) = with_settings(overrides, spark.range(100))
    assert df.repartition("id").rdd.getNumPartitions() == 3
    assert df.sparkSession.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
    assert [spark.conf.get(key, None) for key in overrides] == ["8", None]


def test_materialized_deletes_only_its_own_files_on_exit(spark):
    (retained_uri,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
    with materialized(spark.range(3, numPartitions=1)) as df:
        (temp_file,) = [Path(urlparse(uri).path) for uri in df.inputFiles()]
        assert temp_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
        assert df.count() == 3
    assert not temp_file.parent.exists()
    assert Path(urlparse(retained_uri).path).exists()


def test_actions_run_concurrently_and_propagate_errors(spark):
    barrier = threading.Barrier(2, timeout=60)
    assert sorted(run_concurrently(spark, barrier.wait, barrier.wait)) == [0, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
