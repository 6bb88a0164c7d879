import pytest

from adstrata import cli
from adstrata.catalog import QUERIES
from adstrata.schemas import BRONZE, GOLD, SILVER
from tests.builders import (
    make_message,
    make_payload,
    silver_row,
    append_rows,
    write_snapshot,
)
from tests.comparison import column_values


@pytest.fixture
def run(spark, warehouse, monkeypatch, capsys):
    """Run a CLI command against the test warehouse, check its exit status, and return its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(command: str, *options: str, status: int = 0) -> str:
        assert cli.main([command, warehouse.root.path, *options]) == status
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def snapshot(tmp_path) -> str:
    messages = [
        make_message(0, make_payload()),
        make_message(1, make_payload(advertiser="Bolt", gender="unknown")),
    ]
    return write_snapshot(
        tmp_path, ad_events=messages, silver=[silver_row(7, advertiser="Older")]
    )


def test_pipeline_commands_run_end_to_end(spark, warehouse, run, snapshot, tmp_path):
    run("init")
    run("attach", "silver", f"{snapshot}/silver.parquet")
    run("ingest", "--files", f"{snapshot}/ad_events.parquet", "--drain")
    run("route")
    assert "conversion_click_rate" in run("refresh", "--strict", status=1)
    assert "Acme" not in run("show", "gold")
    run("refresh")
    run("show", "gold", "--output", str(tmp_path / "gold"))
    assert column_values(spark.read.parquet(str(tmp_path / "gold")), "advertiser") == [
        "Acme",
        "Older",
    ]

    run("maintain", "archive")
    assert warehouse.read(BRONZE).isEmpty()
    assert run("compact") == ""
    assert "/bronze/" in run("compact", "--idle-hours", "0")
    cli.main(
        [
            "query",
            "rejection_bias",
            warehouse.root.path,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert column_values(
        spark.read.parquet(str(tmp_path / "report")), "rejected_count"
    ) == [0, 0, 1]


def test_serve_updates_gold_and_watch_writes_streaming_results(
    warehouse, run, snapshot
):
    source_args = ["--files", f"{snapshot}/ad_events.parquet", "--drain"]
    run("serve", *source_args)
    assert column_values(warehouse.read(GOLD), "advertiser") == ["Acme"]
    run("watch", "reject-monitor", *source_args)
    assert run("show", "reject_monitor").count("|0.5") == 6


def test_topic_can_be_audited_from_persisted_raw_messages(
    warehouse, run, snapshot, capsys
):
    source_args = ["--files", f"{snapshot}/ad_events.parquet", "--drain"]
    run("watch", "raw-messages", *source_args)
    cli.main(["query", "sender_health", warehouse.root.path])
    assert "|0.5" in capsys.readouterr().out
    run("watch", "heavy-pages", *source_args)
    assert "total_count" in run("show", "heavy_pages")


def test_gold_and_reach_refresh_incrementally(warehouse, run, snapshot):
    run("attach", "silver", f"{snapshot}/silver.parquet")
    for user_id in (1, 2):
        append_rows(warehouse, SILVER, [silver_row(user_id, user_id=user_id)])
        run("refresh", "--incremental")
        run("maintain", "sketch-reach")
    assert column_values(warehouse.read(GOLD), "advertiser") == ["Acme", "Older"]
    assert "|Acme|2025-03-20|2|2|2|" in run("show", "rolling_reach").replace(" ", "")


def test_missing_source_path_raises_instead_of_starting_empty_stream(run, snapshot):
    with pytest.raises(FileNotFoundError, match="ad_event.parquet"):
        run("ingest", "--files", f"{snapshot}/ad_event.parquet", "--drain")


def test_unknown_table_error_lists_available_tables(run):
    run("init")
    with pytest.raises(SystemExit, match="bronze, gold, silver, silver_nok"):
        run("show", "platinum")


def test_every_query_is_listed_with_its_summary(capsys):
    cli.main(["queries"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, summary in lines if summary.endswith(".")] == list(QUERIES)


def test_every_query_describes_its_result(capsys):
    for name in QUERIES:
        cli.main(["queries", name])
        assert "\n\n" in capsys.readouterr().out.strip(), name
