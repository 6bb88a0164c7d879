"""Ingest ad events, route them by quality, publish advertiser metrics, and run reports on them."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adstrata.catalog import QUERIES
from adstrata.models.response import score_since
from adstrata.plans import (
    bronze_upkeep,
    corrections,
    housekeeping,
    layers,
    load,
    repairs,
    transfer,
)
from adstrata.plans.end_to_end import run_pipeline
from adstrata.plans.profiles import merge_profiles
from adstrata.plans.refresh import refresh, refresh_if_complete, refresh_incrementally
from adstrata.plans.route import route
from adstrata.reports.estimates import DAILY_REACH, rolling_reach, update_daily_sketches
from adstrata.reports.privacy import publish_audience_report
from adstrata.schemas import AD_EVENTS, BRONZE, EVENT_LAYERS, SILVER, Table
from adstrata.session import build_session
from adstrata.sources.database import Database, database_transaction
from adstrata.sources.kafka import Subscription, subscribe
from adstrata.sources.snapshot import stream_files
from adstrata.sources.warehouse import Warehouse
from adstrata.streaming import (
    clicks,
    frequency_cap,
    heavy_pages,
    new_audience,
    repeats,
    sessions,
    windows,
)
from adstrata.streaming.ingest import database_ingest_job, ingest_job, raw_messages_job
from adstrata.streaming.job import StreamJob, follow_table
from adstrata.streaming.layers import GOLD_TALLIES, live_gold_job, routing_job
from adstrata.streaming.service import serve

Arguments = argparse.Namespace

TOPIC_STREAMS = {
    "raw-messages": raw_messages_job,
    "window-rates": windows.window_rates_job,
    "reject-monitor": windows.reject_monitor_job,
    "drop-repeats": repeats.drop_repeats_job,
    "click-matching": clicks.click_matching_job,
    "sessions": sessions.sessions_job,
    "frequency-cap": frequency_cap.frequency_cap_job,
    "heavy-pages": heavy_pages.heavy_pages_job,
}
LAYER_STREAMS = {"routing": (BRONZE, routing_job), "gold": (SILVER, live_gold_job)}
CHANGE_LOGS = (
    windows.WINDOW_RATES,
    windows.REJECT_MONITOR,
    clicks.CLICK_MATCHES,
    sessions.USER_SESSIONS,
    frequency_cap.DAILY_EXPOSURE,
    new_audience.NEW_AUDIENCE,
    GOLD_TALLIES,
)
# Views that `show` computes from stored tables at read time.
VIEWS = {
    **{log.result.name: log.current for log in CHANGE_LOGS},
    "cap_breaches": frequency_cap.cap_breaches,
    "heavy_pages": heavy_pages.heavy_pages,
    "rolling_reach": lambda warehouse: rolling_reach(warehouse.read(DAILY_REACH)),
}
STREAM_TABLES = (AD_EVENTS, repeats.UNIQUE_EVENTS, clicks.SEEN_IMPRESSIONS)
MAINTENANCE_TASKS = {
    "repair-flags": bronze_upkeep.repair_flags,
    "remove-replays": bronze_upkeep.remove_replays,
    "archive": bronze_upkeep.archive,
    "recover-rejected": corrections.recover,
    "reroute-strictly": corrections.reroute,
    "purge-spammers": corrections.purge_spammers,
    "repair-silver": repairs.repair_silver,
    "release-quarantine": repairs.release,
    "audience-report": publish_audience_report,
    "merge-profiles": merge_profiles,
    "sketch-reach": update_daily_sketches,
}


def main(argv: Sequence[str] | None = None) -> int:
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("adstrata").setLevel(logging.INFO)
    return arguments.run(arguments) or 0


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="adstrata", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    add_command("init", run_init, _add_warehouse_option)
    attach_parser = add_command("attach", run_attach, _add_warehouse_option)
    attach_parser.add_argument("layer", choices=[table.name for table in EVENT_LAYERS])
    attach_parser.add_argument(
        "paths", nargs="+", help="Parquet files or folders with the layer's columns"
    )
    add_command(
        "ingest",
        run_ingest,
        _add_warehouse_option,
        _add_source_options,
        _add_trigger_options,
    )
    add_command(
        "ingest-to-database",
        run_database_ingest,
        _add_warehouse_option,
        _add_source_options,
        _add_trigger_options,
        _add_jdbc_options,
    )
    add_command("load-archive", run_load_archive, _add_warehouse_option).add_argument(
        "path", help="dated folders of text"
    )
    add_command("backfill", run_backfill, _add_warehouse_option).add_argument(
        "path", help="messages as Parquet"
    )
    add_command("route", run_route, _add_warehouse_option)
    add_command("refresh", run_refresh, _add_warehouse_option, _add_refresh_options)
    add_command(
        "catch-up",
        run_catch_up,
        _add_warehouse_option,
        _add_source_options,
        _add_progress_option,
    )
    serve_parser = add_command(
        "serve",
        run_serve,
        _add_warehouse_option,
        _add_source_options,
        _add_trigger_options,
    )
    _add_jdbc_options(serve_parser, required=False)
    serve_parser.add_argument(
        "--route-every", type=_parse_seconds, default="600", metavar="SECONDS"
    )
    serve_parser.add_argument(
        "--refresh-every", type=_parse_seconds, default="3600", metavar="SECONDS"
    )
    watch_parser = add_command(
        "watch",
        run_watch,
        _add_warehouse_option,
        _add_source_options,
        _add_trigger_options,
    )
    watch_parser.add_argument("job", choices=[*TOPIC_STREAMS, "new-audience"])
    follow_parser = add_command(
        "follow", run_follow, _add_warehouse_option, _add_trigger_options
    )
    follow_parser.add_argument("job", choices=LAYER_STREAMS)
    follow_parser.set_defaults(every="600")
    add_command("maintain", run_maintain, _add_warehouse_option).add_argument(
        "job", choices=MAINTENANCE_TASKS
    )
    compact_parser = add_command("compact", run_compact, _add_warehouse_option)
    compact_parser.add_argument(
        "--idle-hours",
        type=float,
        default=24,
        help="list only folders unused for this long",
    )
    compact_parser.add_argument(
        "--file-bytes",
        type=int,
        default=housekeeping.FILE_BYTES,
        help="size of the layers' files",
    )
    add_command(
        "route-database", run_database_route, _add_warehouse_option, _add_jdbc_options
    )
    add_command("import-database", run_import, _add_warehouse_option, _add_jdbc_options)
    add_command("export-gold", run_export, _add_warehouse_option, _add_jdbc_options)
    add_command(
        "show", run_show, _add_warehouse_option, _add_output_options
    ).add_argument("table")
    query_parser = add_command("query", run_query, _add_output_options)
    query_parser.add_argument(
        "name",
        choices=QUERIES,
        metavar="name",
        help="one of those that `queries` lists",
    )
    query_parser.add_argument(
        "folder", help="a warehouse, or a folder with one <table>.parquet per table"
    )
    query_parser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="for models: learn from the days before this one",
    )
    query_parser.add_argument(
        "--model-path",
        help="for click_model and conversion_model: a new folder to save it in",
    )
    add_command("queries", run_queries).add_argument(
        "name", nargs="?", choices=QUERIES, metavar="name"
    )
    score_parser = add_command(
        "score", run_score, _add_warehouse_option, _add_output_options
    )
    score_parser.add_argument("model_path")
    score_parser.add_argument(
        "since", type=date.fromisoformat, help="the first day of routing to score"
    )
    return parser


def run_init(arguments: Arguments) -> None:
    """Create the four layers if they do not exist."""
    layers.create_layers(_build_warehouse(arguments))


def run_attach(arguments: Arguments) -> None:
    """Attach Parquet files to a layer, unless ids would be duplicated. The files must not change afterwards."""
    table = next(table for table in EVENT_LAYERS if table.name == arguments.layer)
    layers.attach_layer(_build_warehouse(arguments), table, *arguments.paths)


def run_ingest(arguments: Arguments) -> None:
    """Stream messages into bronze."""
    _start_stream(
        ingest_job(_read_message_stream(arguments)), arguments
    ).awaitTermination()


def run_database_ingest(arguments: Arguments) -> None:
    """Stream messages into a database's bronze table. Checkpoints and quarantined rows stay in the warehouse."""
    database = _build_database(arguments)
    with database_transaction(build_session(), database) as connection:
        connection.create_table(BRONZE)
    _start_stream(
        database_ingest_job(_read_message_stream(arguments), database), arguments
    ).awaitTermination()


def run_load_archive(arguments: Arguments) -> None:
    """Load archived text files into bronze."""
    load.load_archive(_build_warehouse(arguments), arguments.path)


def run_backfill(arguments: Arguments) -> None:
    """Bulk-load messages into bronze with serial ids."""
    load.backfill(
        _build_warehouse(arguments),
        build_session().read.schema(AD_EVENTS.ddl).parquet(arguments.path),
    )


def run_route(arguments: Arguments) -> None:
    """Route the pending bronze rows once."""
    route(_build_warehouse(arguments))


def run_refresh(arguments: Arguments) -> int:
    """Rebuild gold once."""
    if not arguments.strict:
        job = refresh_incrementally if arguments.incremental else refresh
        job(_build_warehouse(arguments))
        return 0
    undefined_ratios = refresh_if_complete(_build_warehouse(arguments))
    if undefined_ratios.isEmpty():
        return 0
    print("Gold was left as it is. Ratios with a zero denominator:")
    undefined_ratios.show(truncate=False)
    return 1


def run_catch_up(arguments: Arguments) -> None:
    """Ingest all available messages, route them and refresh gold, then stop."""
    run_pipeline(
        _build_warehouse(arguments), _read_message_stream(arguments), arguments.progress
    )


def run_serve(arguments: Arguments) -> None:
    """Ingest continuously, route every ten minutes and refresh gold hourly, optionally exporting it over JDBC."""
    export = (
        partial(transfer.export_gold, database=_build_database(arguments))
        if arguments.jdbc_url
        else None
    )
    ingest_query = _start_stream(ingest_job(_read_message_stream(arguments)), arguments)
    serve(
        _build_warehouse(arguments),
        ingest_query,
        arguments.route_every,
        arguments.refresh_every,
        export,
    )


def run_watch(arguments: Arguments) -> None:
    """Run a streaming job that continuously updates its result from the topic."""
    messages = _read_message_stream(arguments)
    if arguments.job in TOPIC_STREAMS:
        job = TOPIC_STREAMS[arguments.job](messages)
    else:
        job = new_audience.new_audience_job(
            messages, list(map(_build_warehouse(arguments).read, EVENT_LAYERS))
        )
    _start_stream(job, arguments).awaitTermination()


def run_follow(arguments: Arguments) -> None:
    """Route bronze or update gold with a streaming job instead of the `route` and `refresh` batch commands."""
    _start_stream(
        follow_table(_build_warehouse(arguments), *LAYER_STREAMS[arguments.job]),
        arguments,
    ).awaitTermination()


def run_maintain(arguments: Arguments) -> None:
    """Run one maintenance job on the stored layers."""
    MAINTENANCE_TASKS[arguments.job](_build_warehouse(arguments))


def run_compact(arguments: Arguments) -> None:
    """Compact small folders, then list the folders that are no longer referenced by any table."""
    warehouse = _build_warehouse(arguments)
    housekeeping.compact_main_tables(warehouse, arguments.file_bytes)
    for table in STREAM_TABLES:
        housekeeping.compact(warehouse, table)
    for folder in housekeeping.find_unused_folders(
        warehouse, timedelta(hours=arguments.idle_hours)
    ):
        print(folder)


def run_database_route(arguments: Arguments) -> None:
    """Route a database's pending bronze rows into the warehouse, and mark them as processed in the database."""
    transfer.route_from_database(
        _build_warehouse(arguments), _build_database(arguments)
    )


def run_import(arguments: Arguments) -> None:
    """Copy bronze, silver and silver_nok from a database into an empty warehouse."""
    transfer.import_layers(_build_warehouse(arguments), _build_database(arguments))


def run_export(arguments: Arguments) -> None:
    """Replace the gold table of a database with the published gold."""
    transfer.export_gold(_build_warehouse(arguments), _build_database(arguments))


def run_show(arguments: Arguments) -> None:
    """Print or export a warehouse table, or the current result of a stream."""
    warehouse = _build_warehouse(arguments)
    name = arguments.table
    table_schemas = warehouse.latest().columns
    if name in VIEWS:
        _write_or_show(VIEWS[name](warehouse), arguments)
    elif name in table_schemas:
        _write_or_show(warehouse.read(Table(name, table_schemas[name])), arguments)
    else:
        raise SystemExit(
            f"no table {name}; tables: {', '.join(sorted(table_schemas))}; results: {', '.join(VIEWS)}"
        )


def run_query(arguments: Arguments) -> None:
    """Run a named query. Queries that modify tables work on a copy, so this doubles as a dry run."""
    query = QUERIES[arguments.name]
    options = {
        name: getattr(arguments, name)
        for name in ("as_of", "model_path")
        if getattr(arguments, name)
    }
    for name in options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(f"{arguments.name} does not take --{name.replace('_', '-')}")
    _write_or_show(query(build_session(), arguments.folder, **options), arguments)


def run_score(arguments: Arguments) -> None:
    """Score silver rows with a saved click or conversion model."""
    _write_or_show(
        score_since(
            _build_warehouse(arguments).read(SILVER),
            arguments.model_path,
            arguments.since,
        ),
        arguments,
    )


def run_queries(arguments: Arguments) -> None:
    """List the named queries, or describe one of them."""
    if arguments.name:
        print(inspect.getdoc(QUERIES[arguments.name]))
        return
    for name, query in QUERIES.items():
        print(f"{name:30} {inspect.getdoc(query).splitlines()[0]}")


def _add_warehouse_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "warehouse", help="root folder of the tables, reachable by all executors"
    )


def _add_source_options(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--servers", help="Kafka bootstrap servers")
    source_group.add_argument(
        "--files",
        help="a Parquet file, or a folder in which they arrive, with the topic's columns",
    )
    parser.add_argument("--topic", default=Subscription.topic)
    parser.add_argument("--group-id", help="Kafka consumer group")
    parser.add_argument(
        "--starting-offsets",
        default=Subscription.starting_offsets,
        help="for a first start only",
    )
    parser.add_argument(
        "--kafka",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a consumer setting",
    )


def _add_trigger_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--every",
        type=_parse_seconds,
        default="60",
        metavar="SECONDS",
        help="default: %(default)s",
    )
    parser.add_argument(
        "--drain", action="store_true", help="stop once all that waits now is processed"
    )
    _add_progress_option(parser)


def _add_progress_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--progress",
        help="folder for the stream's progress; default: under the warehouse",
    )


def _add_refresh_options(parser: argparse.ArgumentParser) -> None:
    mode_group = parser.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--incremental",
        action="store_true",
        help="read only what has changed in silver",
    )
    mode_group.add_argument(
        "--strict",
        action="store_true",
        help="keep the old gold and exit with status 1 if a denominator is zero",
    )


def _add_jdbc_options(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument("--jdbc-url", required=required)
    parser.add_argument("--jdbc-driver", default=Database.driver)
    parser.add_argument("--user")
    parser.add_argument(
        "--password-file", type=Path, help="a file that holds the user's password"
    )


def _add_output_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        help="write all rows to this new Parquet folder instead of printing some",
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many to print; default: %(default)s"
    )


def _parse_seconds(text: str) -> timedelta:
    if not float(text) > 0:
        raise argparse.ArgumentTypeError("must be above 0")
    return timedelta(seconds=float(text))


def _build_warehouse(arguments: Arguments) -> Warehouse:
    return Warehouse(build_session(), arguments.warehouse)


def _read_message_stream(arguments: Arguments) -> DataFrame:
    if arguments.files:
        return stream_files(build_session(), arguments.files, AD_EVENTS)
    settings = dict(setting.partition("=")[::2] for setting in arguments.kafka)
    subscription = Subscription(
        arguments.servers,
        arguments.topic,
        arguments.group_id,
        arguments.starting_offsets,
        client_settings=settings,
    )
    return subscribe(build_session(), subscription)


def _build_database(arguments: Arguments) -> Database:
    password = (
        arguments.password_file.read_text().rstrip("\n")
        if arguments.password_file
        else None
    )
    return Database(arguments.jdbc_url, arguments.user, password, arguments.jdbc_driver)


def _start_stream(job: StreamJob, arguments: Arguments) -> StreamingQuery:
    return job.start(
        _build_warehouse(arguments),
        None if arguments.drain else arguments.every,
        arguments.progress,
    )


def _write_or_show(rows: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        rows.write.parquet(arguments.output)
    else:
        rows.show(arguments.rows, truncate=False)
